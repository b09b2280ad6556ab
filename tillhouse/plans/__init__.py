"""Pipeline orchestration: the table dependency graph and the end-to-end run."""
