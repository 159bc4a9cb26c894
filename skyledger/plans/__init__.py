"""Jobs and reports, grouped by domain.

In each package, ``queries`` binds the DataFrame transformations in its sibling modules to the tables in a data
directory, and ``duckdb_sql`` provides independent SQL reference implementations for the tests.
"""
