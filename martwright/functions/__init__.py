"""Row-level expressions that use only built-in Spark functions."""
