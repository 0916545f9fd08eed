"""Readers and writers. All locations are passed as arguments and can be on any file system Spark can access."""
