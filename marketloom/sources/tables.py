"""Source table schemas and their batch and streaming readers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = {
    "user_id": "string",
    "product_id": "string",
    "rating": "double",
    "unix_time": "bigint",
}
REQUEST_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "user_id": "string",
    "product_id": "string",
}

CUSTOMER_SCHEMA = {
    "customer_id": "bigint",
    "year_birth": "int",
    "education": "string",
    "marital_status": "string",
    "income": "double",
    "kidhome": "int",
    "teenhome": "int",
    "dt_customer": "string",
    "recency": "int",
    "mnt_wines": "double",
    "mnt_fruits": "double",
    "mnt_meat_products": "double",
    "mnt_fish_products": "double",
    "mnt_sweet_products": "double",
    "mnt_gold_prods": "double",
    "num_deals_purchases": "int",
    "num_web_purchases": "int",
    "num_catalog_purchases": "int",
    "num_store_purchases": "int",
    "num_web_visits_month": "int",
    "accepted_cmp1": "int",
    "accepted_cmp2": "int",
    "accepted_cmp3": "int",
    "accepted_cmp4": "int",
    "accepted_cmp5": "int",
    "response": "int",
    "complain": "int",
    "z_cost_contact": "int",
    "z_revenue": "int",
}

LEAD_FORM_SCHEMA = {
    "lead_id": "string",
    "age": "int",
    "current_occupation": "string",
    "first_interaction": "string",
    "profile_completed": "string",
    "website_visits": "int",
    "time_spent_on_website": "double",
    "page_views_per_visit": "double",
    "last_activity": "string",
    "print_media_type1": "string",
    "print_media_type2": "string",
    "digital_media": "string",
    "educational_channels": "string",
    "referral": "string",
}

LEAD_SCHEMA = LEAD_FORM_SCHEMA | {"status": "int"}

PERSONA_MEASURES = (
    "income",
    "age",
    "total_spending",
    "total_purchases",
    "total_campaigns",
    "num_web_purchases",
    "mnt_wines",
    "mnt_meat_products",
)

RAW_LINE_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "raw_line": "string",
}

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "rating_requests": REQUEST_SCHEMA,
    "rating_lines": RAW_LINE_SCHEMA,
    "customer_profiles": CUSTOMER_SCHEMA,
    "customer_updates": {"update_id": "bigint", "updated_at": "timestamp"}
    | CUSTOMER_SCHEMA,
    "customer_lines": RAW_LINE_SCHEMA,
    "personas": {"segment_id": "bigint", "segment_name": "string"}
    | dict.fromkeys(PERSONA_MEASURES, "double"),
    "leads": LEAD_SCHEMA,
    "open_leads": {"submission_id": "bigint", "submitted_at": "timestamp"}
    | LEAD_FORM_SCHEMA,
    "lead_lines": RAW_LINE_SCHEMA,
}

RATING_SCALE = (1.0, 5.0)


def get_schema_ddl(table: str) -> str:
    """Return the schema of a source table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the file or directory ``<folder>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(table_path(folder, table))


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream with the declared schema of ``table``."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a direct path to a single file, but accepts a glob that matches one.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))
