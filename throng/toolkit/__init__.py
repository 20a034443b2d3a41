"""General-purpose Spark utilities: checkpoints, bounded collects, skew-safe joins and file system helpers."""
