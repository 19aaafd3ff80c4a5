"""The customer queries stated plainly in DuckDB SQL, for the tests to compare with."""

from itertools import combinations

from marketloom.customers.prepare import (
    ACCOUNTING_COLUMNS,
    CAMPAIGN_COLUMNS,
    PURCHASE_COLUMNS,
    SPENDING_COLUMNS,
)
from marketloom.customers.reports import CHANNEL_COLUMNS
from marketloom.customers.segment_reports import PROFILE_METRICS
from marketloom.operators.plain_sql import (
    box_stats,
    correlations_sql,
    density,
    histogram,
    long_form,
    summary,
)
from marketloom.sources.tables import CUSTOMER_SCHEMA, PERSONA_MEASURES

_SOURCE_COLUMNS = [
    name
    for name, kind in CUSTOMER_SCHEMA.items()
    if kind != "string" and name not in ("customer_id", *ACCOUNTING_COLUMNS)
]
_DERIVED_COLUMNS = [
    "age",
    "tenure",
    "total_spending",
    "total_purchases",
    "total_campaigns",
    "spending_per_purchase",
]
_NUMERIC_COLUMNS = [*_SOURCE_COLUMNS, *_DERIVED_COLUMNS, "has_children"]
_FEATURE_COLUMNS = [name for name in _NUMERIC_COLUMNS if name != "year_birth"]

_FINITE_COLUMNS_SQL = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in ("income", *SPENDING_COLUMNS)
)
_ENROLLMENT_DATE_SQL = """CASE WHEN regexp_full_match(dt_customer, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dt_customer NOT LIKE '%0000'
    THEN try_strptime(dt_customer, '%d-%m-%Y')::DATE END"""
_CUSTOMERS_CTE = f"WITH customers AS (SELECT * REPLACE ({_FINITE_COLUMNS_SQL}) FROM (SELECT DISTINCT * FROM customer_profiles))"


def _total(columns: tuple[str, ...], kind: str) -> str:
    return " + ".join(f"coalesce({name}, 0)::{kind}" for name in columns)


def prepare_records_sql(records: str) -> str:
    return f"""
    SELECT *, 2024 - year_birth AS age, (DATE '2024-01-01' - {_ENROLLMENT_DATE_SQL})::INT AS tenure,
           {_total(SPENDING_COLUMNS, "DOUBLE")} AS total_spending, {_total(PURCHASE_COLUMNS, "BIGINT")} AS total_purchases,
           {_total(CAMPAIGN_COLUMNS, "BIGINT")} AS total_campaigns,
           total_spending / nullif(total_purchases + 1, 0) AS spending_per_purchase,
           coalesce(kidhome::BIGINT + teenhome > 0, false)::INT AS has_children
    FROM (
        SELECT * EXCLUDE (z_cost_contact, z_revenue)
                 REPLACE (coalesce(income, (SELECT median(income) FROM customers)) AS income)
        FROM (SELECT * REPLACE ({_FINITE_COLUMNS_SQL}) FROM {records})
    )
    WHERE income <= 200000 AND year_birth >= 1900"""


def nearest_persona_sql(records: str) -> str:
    squares = " + ".join(
        f"coalesce(pow((coalesce(r.{name}, m.{name}) - p.{name}) / nullif(s.{name}, 0), 2), 0)"
        for name in PERSONA_MEASURES
    )
    return f"""
    SELECT r.*, segment_id, segment_name, sqrt({squares}) AS distance
    FROM {records} AS r, personas AS p, medians AS m, deviations AS s
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 9), segment_id) = 1"""


def _format_feature_exprs(template: str) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in _FEATURE_COLUMNS)


_PREPARED_CTE = f"{_CUSTOMERS_CTE}, prepared AS ({prepare_records_sql('customers')})"

_SCALED_CTE = f"""{_PREPARED_CTE},
medians AS (SELECT {_format_feature_exprs("median({0}::DOUBLE)")} FROM prepared),
filled AS (SELECT customer_id, {_format_feature_exprs("coalesce(p.{0}, m.{0})")} FROM prepared AS p, medians AS m),
means AS (SELECT {_format_feature_exprs("avg({0})")} FROM filled),
deviations AS (SELECT {_format_feature_exprs("stddev_pop({0})")} FROM filled),
scaled AS (
    SELECT customer_id, {_format_feature_exprs("coalesce((f.{0} - m.{0}) / nullif(s.{0}, 0), 0)")}
    FROM filled AS f, means AS m, deviations AS s
)"""

_MEMBERS_CTE = f"{_SCALED_CTE}, members AS ({nearest_persona_sql('prepared')})"

UPDATED_SEGMENTS_CTE = f"""{_MEMBERS_CTE},
latest_updates AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1
),
updated_segments AS (
    SELECT customer_id, u.update_id, u.updated_at, segment_id, segment_name, distance
    FROM latest_updates AS u
    LEFT JOIN ({nearest_persona_sql(f"({prepare_records_sql('latest_updates')})")}) USING (customer_id)
)"""

CUSTOMERS_PREPARE = f"{_PREPARED_CTE} SELECT * FROM prepared"

CUSTOMERS_IMPUTE_KEEP_OUTLIERS = f"""{_CUSTOMERS_CTE}
SELECT customer_id,
       {", ".join(f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}" for name in (*_SOURCE_COLUMNS, "tenure_days"))}
FROM (SELECT *, max({_ENROLLMENT_DATE_SQL}) OVER () - {_ENROLLMENT_DATE_SQL} AS tenure_days FROM customers)
"""

_SOURCE_NUMERIC_COLUMNS = [
    name
    for name, kind in CUSTOMER_SCHEMA.items()
    if kind != "string" and name != "customer_id"
]

CUSTOMERS_DROP_CONSTANT_COLUMNS = f"""
WITH long AS (
    SELECT customer_id, unnest({_SOURCE_NUMERIC_COLUMNS}) AS column_name, unnest(range({len(_SOURCE_NUMERIC_COLUMNS)})) AS place,
           nullif(unnest([{", ".join(_SOURCE_NUMERIC_COLUMNS)}]::DOUBLE[]), 'nan') AS column_value
    FROM (SELECT DISTINCT * FROM customer_profiles)
)
SELECT customer_id, column_name, (dense_rank() OVER (ORDER BY place))::INT AS ordinal, column_value
FROM long WHERE place IN (SELECT place FROM long GROUP BY place HAVING min(column_value) < max(column_value))"""

CUSTOMERS_SCALED_FEATURES = f"{_SCALED_CTE} SELECT * FROM scaled"

CUSTOMERS_NUMERIC_SUMMARY = f"{_PREPARED_CTE}, {long_form('prepared', _NUMERIC_COLUMNS)} {summary(_NUMERIC_COLUMNS)}"

CUSTOMERS_PREVIEW = f"""{_PREPARED_CTE}
SELECT customer_id, (row_number() OVER (ORDER BY customer_id))::INT AS row_no, income, age, total_spending,
       total_purchases, total_campaigns, has_children
FROM prepared QUALIFY row_no <= 100
"""

CUSTOMERS_HISTOGRAMS = f"""{_PREPARED_CTE}, {long_form("prepared", ["income", *SPENDING_COLUMNS])},
{histogram("column_name", "CASE column_name WHEN 'income' THEN 40 ELSE 30 END")}
SELECT * EXCLUDE (n), n AS customers FROM bars
"""

EXACT_DENSITY_CURVES = f"{_PREPARED_CTE}, {long_form('prepared', ['income', *SPENDING_COLUMNS])}, {density('column_name', 0)}"

CUSTOMERS_BOX_STATS = f"""{_PREPARED_CTE}, {long_form("prepared", _NUMERIC_COLUMNS)}, {box_stats("column_name")}
SELECT * EXCLUDE (mean) FROM boxes
"""

CUSTOMERS_CORRELATIONS = f"""{_PREPARED_CTE}, {long_form("prepared", _NUMERIC_COLUMNS, "customer_id,")},
{correlations_sql("customer_id", _NUMERIC_COLUMNS)}
"""

CUSTOMERS_INCOME_BY_MARITAL_STATUS = f"""{_PREPARED_CTE},
vals AS (SELECT marital_status, income AS v FROM prepared), {box_stats("marital_status")}
SELECT * EXCLUDE (mean) FROM boxes
"""

CUSTOMERS_AGE_INCOME_GRID = f"""{_PREPARED_CTE}
SELECT CASE WHEN education IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY education NULLS LAST) - 1 END::INT
           AS education_code, *
FROM (
    SELECT floor(age / 5)::INT * 5 AS age_from, floor(income / 5000)::BIGINT * 5000 AS income_from, education,
           count(*) AS customers
    FROM prepared GROUP BY ALL
)
"""

CUSTOMERS_CHANNEL_PAIRS = _PREPARED_CTE + " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS value_a, {b} AS value_b, count(*) AS customers
FROM prepared WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"""
    for a, b in combinations(CHANNEL_COLUMNS, 2)
)

CAMPAIGN_ACCEPTANCE_RATES = f"""{_PREPARED_CTE}, {long_form("prepared", CAMPAIGN_COLUMNS)}
SELECT campaign, count(v) AS customers, coalesce(sum(v), 0)::BIGINT AS accepted, avg(v) AS rate,
       (row_number() OVER (ORDER BY avg(v) NULLS LAST, campaign))::INT AS rank
FROM (SELECT unnest({list(CAMPAIGN_COLUMNS)}) AS campaign) LEFT JOIN vals ON campaign = column_name GROUP BY campaign
"""

SEGMENT_ASSIGN = f"{_MEMBERS_CTE} SELECT customer_id, segment_id, segment_name, distance FROM members"

SEGMENT_SUMMARY = f"""{_MEMBERS_CTE}
SELECT segment_id, segment_name, count(*) AS customers, count(*) / (SELECT count(*) FROM prepared) AS share,
       avg(income) AS avg_income, avg(total_spending) AS avg_spending, avg(age) AS avg_age,
       avg(total_campaigns) AS avg_campaigns
FROM members GROUP BY segment_id, segment_name
"""

SEGMENT_PROFILES = f"""{_MEMBERS_CTE}, {long_form("members", PROFILE_METRICS, "segment_id,")}
SELECT *, (mean_value - avg(mean_value) OVER across) / (stddev_samp(mean_value) OVER across + 1e-9) AS z_score
FROM (
    SELECT segment_id, column_name AS metric, segment_name, avg(v) AS mean_value
    FROM (SELECT DISTINCT segment_id, segment_name FROM members)
    CROSS JOIN (SELECT unnest({list(PROFILE_METRICS)}) AS column_name)
    LEFT JOIN vals USING (segment_id, column_name) GROUP BY ALL
)
WINDOW across AS (PARTITION BY metric)
"""

SEGMENT_BOX_STATS = f"""{_MEMBERS_CTE}, {long_form("members", PROFILE_METRICS, "segment_id, segment_name,")},
{box_stats("segment_id, column_name, segment_name")}
SELECT * RENAME (column_name AS metric) FROM boxes
"""

SEGMENT_SPENDING_BY_CATEGORY = f"""
SELECT segment_id, metric[5:] AS category, segment_name, mean AS avg_spend,
       * EXCLUDE (segment_id, metric, segment_name, mean)
FROM ({SEGMENT_BOX_STATS}) WHERE starts_with(metric, 'mnt_')
"""

SEGMENT_INCOME_SPENDING_GRID = f"""{_MEMBERS_CTE}
SELECT segment_id, floor(income / 5000)::BIGINT * 5000 AS income_from,
       floor(total_spending / 100)::BIGINT * 100 AS spending_from, segment_name, count(*) AS customers
FROM members GROUP BY ALL
"""

SEGMENT_MIGRATION = f"""{UPDATED_SEGMENTS_CTE}
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment_id) AS share
FROM (
    SELECT m.segment_id AS from_segment_id,
           CASE WHEN u.update_id IS NULL THEN m.segment_id ELSE u.segment_id END AS to_segment_id,
           count(*) AS customers
    FROM (SELECT customer_id FROM customer_profiles UNION SELECT customer_id FROM customer_updates)
    LEFT JOIN members AS m USING (customer_id) LEFT JOIN updated_segments AS u USING (customer_id)
    GROUP BY ALL
)
"""


def _silhouette_sql(dissimilarity: str) -> str:
    return f"""{_MEMBERS_CTE},
points AS (
    SELECT customer_id, segment_id, array_value({", ".join(f"scaled.{name}" for name in _FEATURE_COLUMNS)}) AS point
    FROM scaled JOIN members USING (customer_id)
),
to_segments AS (
    SELECT a.customer_id, b.segment_id AS to_segment, avg({dissimilarity}) AS mean
    FROM points AS a JOIN points AS b ON a.customer_id != b.customer_id GROUP BY ALL
)
SELECT customer_id, segment_id, min(mean) FILTER (to_segment = segment_id) AS own_mean,
       min(mean) FILTER (to_segment != segment_id) AS other_mean,
       CASE WHEN other_mean IS NOT NULL
            THEN coalesce((other_mean - own_mean) / nullif(greatest(own_mean, other_mean), 0), 0) END AS silhouette
FROM points LEFT JOIN to_segments USING (customer_id) GROUP BY customer_id, segment_id
"""


SEGMENT_SILHOUETTE_SQUARED = _silhouette_sql("pow(array_distance(a.point, b.point), 2)")

EXACT_SEGMENT_SILHOUETTES = f"""
SELECT segment_id, count(*) AS customers, avg(s.silhouette) AS silhouette,
       sum(sum(s.silhouette)) OVER () / sum(count(*)) OVER () AS overall_silhouette
FROM ({_silhouette_sql("array_distance(a.point, b.point)")}) AS s GROUP BY segment_id
"""
