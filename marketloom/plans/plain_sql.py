"""DuckDB reference queries that give the expected results of the ingest and merge jobs in tests."""

from marketloom.ratings.plain_sql import current_ratings
from marketloom.sources.tables import CUSTOMER_SCHEMA, LEAD_SCHEMA, RATING_SCHEMA

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_CSV_SPLIT_SQL = f"""CASE WHEN regexp_full_match(raw_line || ',', '(?:{_CSV_FIELD_PATTERN})+') THEN [
    CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END
    FOR part IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN}', 1)
] ELSE [] END"""


def _verdicts(
    source_sql: str,
    split_sql: str,
    schema: dict[str, str],
    num_id_columns: int,
    extra_check: str = "",
) -> str:
    raw_fields = {
        name: f"nullif(fields[{index}], '')"
        for index, name in enumerate(schema, start=1)
    }
    patterns = {
        "int": "-?[0-9]+",
        "bigint": "-?[0-9]+",
        "double": r"-?[0-9]+(\.[0-9]+)?",
    }
    has_bad_value = " OR ".join(
        f"({raw_fields[name]} IS NOT NULL AND"
        f" (NOT regexp_full_match({raw_fields[name]}, '{patterns[dtype]}') OR try_cast({raw_fields[name]} AS {dtype}) IS NULL))"
        for name, dtype in schema.items()
        if dtype in patterns
    )
    cast_exprs = (
        f"CASE WHEN verdict = 'ok' THEN try_cast({raw_fields[name]} AS {dtype}) END AS {name}"
        for name, dtype in schema.items()
    )
    return f"""
SELECT line_id, verdict, {", ".join(cast_exprs)}
FROM (
    SELECT *, CASE WHEN len(fields) != {len(schema)} THEN 'bad_shape'
                   WHEN list_contains(fields[:{num_id_columns}], '') THEN 'missing_id'
                   WHEN {has_bad_value} THEN 'bad_value' {extra_check} ELSE 'ok' END AS verdict
    FROM (SELECT line_id, {split_sql} AS fields FROM {source_sql} AND raw_line != '')
)
"""


CUSTOMERS_INGEST = _verdicts(
    "customer_lines WHERE line_no != 1",
    "string_split(raw_line, chr(9))",
    CUSTOMER_SCHEMA,
    1,
)

LEADS_INGEST = _verdicts(
    "lead_lines WHERE line_no != 1", _CSV_SPLIT_SQL, LEAD_SCHEMA, 1
)

RATINGS_INGEST = _verdicts(
    "rating_lines WHERE true",
    "string_split(raw_line, ',')",
    RATING_SCHEMA,
    2,
    "WHEN coalesce(try_cast(fields[3] AS DOUBLE), 0) NOT BETWEEN 1 AND 5 THEN 'bad_rating'",
)

CUSTOMERS_MERGE_UPDATES = """
SELECT * EXCLUDE (update_id, updated_at), update_id, updated_at,
       if(customer_id IN (SELECT customer_id FROM customer_profiles), 'updated', 'inserted') AS outcome
FROM customer_updates QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL
SELECT DISTINCT *, NULL, NULL, 'unchanged' FROM customer_profiles ANTI JOIN customer_updates USING (customer_id)
"""

RATINGS_MERGE_DELIVERIES = f"""
WITH everything AS (
    SELECT * FROM ratings
    UNION ALL SELECT user_id, product_id, rating, unix_time FROM ({RATINGS_INGEST}) WHERE verdict = 'ok'
)
SELECT merged.*,
       CASE WHEN stored.rating IS NULL THEN 'inserted'
            WHEN stored.rating != merged.rating OR stored.unix_time IS DISTINCT FROM merged.unix_time THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({current_ratings("everything")}) AS merged
LEFT JOIN ({current_ratings("ratings")}) AS stored USING (user_id, product_id)
"""
