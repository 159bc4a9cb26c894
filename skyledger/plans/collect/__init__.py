"""Collectors that convert responses from the three source APIs into snapshots in the landing directory."""
