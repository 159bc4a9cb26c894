"""Sources and sinks: input tables, raw JSON files, landed snapshots, stored tables, databases and web services."""
