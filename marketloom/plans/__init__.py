"""End-to-end jobs that read sources, run operators and write tables and models to an output folder.

Every job can be rerun after an interruption or with new data. Each also has an entry point that needs only a session
and the source table folder; if ``output`` is omitted, it writes to a new folder under ``spark.checkpoint.dir``.
"""
