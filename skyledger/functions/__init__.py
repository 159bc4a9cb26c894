"""Scalar functions that take and return Spark SQL expression strings, for use with ``selectExpr`` or ``expr``.

Strings compose inside SQL lambdas, and a projection over dozens of dirty fields needs only one JVM call, whereas
``Column`` objects would need thousands.
"""
