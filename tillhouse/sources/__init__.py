"""Data sources and sinks: feeds, landing files, table storage and backups."""
