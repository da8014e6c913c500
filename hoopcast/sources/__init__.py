"""Readers and writers. Callers supply paths, which may be on any file system Spark can access."""
