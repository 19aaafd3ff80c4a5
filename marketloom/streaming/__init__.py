"""Structured Streaming jobs that incrementally update an output table.

No job sets a watermark, so late data is never dropped. Each job stores its checkpoint next to its table, so restarting
it with the same output directory resumes where it stopped.
"""
