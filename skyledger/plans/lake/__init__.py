"""Parse and profile the raw JSON documents in the landing directory."""
