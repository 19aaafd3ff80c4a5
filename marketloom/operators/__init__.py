"""Reusable DataFrame operators, independent of source tables and output sinks."""
