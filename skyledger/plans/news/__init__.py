"""Space news: the star schema, sentiment reports, and maintenance of a warehouse with its own numeric ids."""
