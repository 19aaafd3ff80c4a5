"""DuckDB reference SQL for the source data quality checks, used to compute expected results in tests."""

from marketloom.sources.queries import PROFILED_TABLES
from marketloom.sources.tables import SCHEMAS

_COLUMNS = [
    (table, ordinal, name, data_type)
    for table in PROFILED_TABLES
    for ordinal, (name, data_type) in enumerate(SCHEMAS[table].items(), start=1)
]

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
       count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
       distinct_count <= 1 AS is_constant
FROM (SELECT {f"CASE WHEN NOT isnan({name}) THEN {name} END" if data_type == "double" else name} AS v FROM {table})"""
    for table, ordinal, name, data_type in _COLUMNS
)

SOURCE_DUPLICATE_ROWS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows
FROM (SELECT count(*) AS row_count FROM {table}),
     (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}))"""
    for table in PROFILED_TABLES
)

SOURCE_NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS minimum, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS maximum
FROM (SELECT {name}::DOUBLE AS v FROM {table}) WHERE isfinite(v)"""
    for table, _, name, data_type in _COLUMNS
    if data_type != "string" and name not in ("customer_id", "unix_time")
)
