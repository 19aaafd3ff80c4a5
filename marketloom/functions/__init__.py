"""Row-level building blocks: SQL expressions for the JVM and array helpers for Python tasks."""
