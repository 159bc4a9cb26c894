"""Near-Earth objects: the asteroid star schema, the current catalogue, approach reports and orbit positions."""
