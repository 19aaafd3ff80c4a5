"""DuckDB SQL reference implementations of the lead queries, used for expected results in tests."""

from marketloom.leads.features import (
    ONE_HOT_COLUMNS,
    PASSTHROUGH_COLUMNS,
    SCALED_COLUMNS,
)
from marketloom.leads.prepare import CATEGORICAL_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from marketloom.operators.plain_sql import (
    box_stats,
    correlations_sql,
    density,
    long_form,
    summary,
)

_NUMERIC_COLUMNS = [*SCALED_COLUMNS, *PASSTHROUGH_COLUMNS, "status"]
_CLIP_TEMPLATE = "least(greatest({0}, quantile_cont({0}, 0.01) OVER ()), quantile_cont({0}, 0.99) OVER ())"


def _format_column_exprs(columns: tuple[str, ...], template: str) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in columns)


_PREPARED_CTE = f"""
WITH labelled AS (
    SELECT * REPLACE ({_format_column_exprs(MEASURE_COLUMNS, "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END")})
    FROM (SELECT DISTINCT * FROM leads WHERE status IN (0, 1))
),
filled AS (
    SELECT * REPLACE (
        {_format_column_exprs(MEASURE_COLUMNS, "coalesce({0}, median({0}) OVER ())")},
        {_format_column_exprs(CATEGORICAL_COLUMNS, "coalesce({0}, 'Unknown')")},
        {_format_column_exprs(FLAG_COLUMNS, "coalesce(lower(trim({0}, ' ')) IN ('yes', '1'), false)::INT")}
    ), row_number() OVER (PARTITION BY status ORDER BY md5(lead_id)) AS turn
    FROM labelled
),
prepared AS (
    SELECT * EXCLUDE (turn) REPLACE (
               {_format_column_exprs(MEASURE_COLUMNS, _CLIP_TEMPLATE)}
           ),
           list_position(['Low', 'Medium', 'High'], profile_completed) - 1 AS profile_completed_ord,
           (current_occupation = 'Professional')::INT AS is_professional,
           turn <= round(count(*) OVER (PARTITION BY status) / 5) AS is_test
    FROM filled
)"""

LEADS_PREPARE = f"{_PREPARED_CTE} SELECT * FROM prepared"

LEADS_PREVIEW = f"""{_PREPARED_CTE}
SELECT lead_id, (row_number() OVER (ORDER BY lead_id))::INT AS row_no, * EXCLUDE (lead_id, is_test)
FROM prepared QUALIFY row_no <= 100
"""

LEADS_NUMERIC_SUMMARY = f"{_PREPARED_CTE}, {long_form('prepared', _NUMERIC_COLUMNS)} {summary(_NUMERIC_COLUMNS)}"

LEADS_BOX_STATS_BEFORE_CLIPPING = f"""{_PREPARED_CTE}, {long_form("labelled", MEASURE_COLUMNS)}, {box_stats("column_name")}
SELECT * EXCLUDE (mean) FROM boxes
"""

LEADS_CV_FOLDS = f"""{_PREPARED_CTE}
SELECT lead_id, status, ((row_number() OVER (PARTITION BY status ORDER BY md5(lead_id)) - 1) % 5)::INT AS fold
FROM prepared WHERE NOT is_test
"""

LEADS_FEATURE_MATRIX = _PREPARED_CTE + " UNION ALL ".join(
    [
        *(
            f"""
SELECT lead_id, '{name}' AS feature, is_test,
       coalesce(({name} - mean) / coalesce(nullif(deviation, 0), 1), 0) AS feature_value
FROM prepared, (SELECT avg({name}) AS mean, stddev_pop({name}) AS deviation FROM prepared WHERE NOT is_test)"""
            for name in SCALED_COLUMNS
        ),
        *(
            f"SELECT lead_id, '{name}', is_test, {name} FROM prepared"
            for name in PASSTHROUGH_COLUMNS
        ),
        *(
            f"""
SELECT lead_id, '{name}_' || seen, is_test, ({name} = seen)::INT
FROM prepared, (SELECT DISTINCT {name} AS seen FROM prepared WHERE NOT is_test ORDER BY seen OFFSET 1)"""
            for name in ONE_HOT_COLUMNS
        ),
    ]
)

LEADS_VALUE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, {name} NULLS FIRST))::INT AS rank,
       {name} AS category, count(*) AS leads, count(*) / sum(count(*)) OVER () AS share
FROM leads GROUP BY {name} QUALIFY rank <= 10"""
    for name in (*CATEGORICAL_COLUMNS, *FLAG_COLUMNS)
)

LEADS_CLASS_BALANCE = f"""{_PREPARED_CTE}
SELECT scope, outcome AS status, label, count(*) FILTER (p.status = outcome) AS leads,
       avg((p.status = outcome)::INT) AS share
FROM (VALUES ('all'), ('train'), ('test')) AS scopes(scope)
CROSS JOIN (VALUES (0, 'Not Converted'), (1, 'Converted')) AS outcomes(outcome, label)
LEFT JOIN prepared AS p ON scope = 'all' OR (scope = 'test') = is_test
GROUP BY scope, outcome, label
"""

LEADS_CONVERSION_BY_CATEGORY = _PREPARED_CTE + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {name} AS category, count(*) AS leads, sum(status)::BIGINT AS converted,
       converted / count(*) AS rate, (row_number() OVER (ORDER BY sum(status) / count(*), {name}))::INT AS rank
FROM prepared GROUP BY {name}""" for name in CATEGORICAL_COLUMNS)

LEADS_CONVERSION_BY_CHANNEL = f"""{_PREPARED_CTE}, {long_form("prepared", FLAG_COLUMNS, "status,")}
SELECT channel, count(status) AS leads, count(*) FILTER (status = 1) AS converted, avg(status) AS rate,
       (row_number() OVER (ORDER BY avg(status) DESC NULLS LAST, channel))::INT AS rank
FROM (SELECT unnest({list(FLAG_COLUMNS)}) AS channel) LEFT JOIN vals ON channel = column_name AND v = 1 GROUP BY channel
"""

LEADS_BOX_STATS_BY_STATUS = f"""{_PREPARED_CTE}, {long_form("prepared", MEASURE_COLUMNS, "status,")},
{box_stats("column_name, status")}
SELECT * EXCLUDE (mean) FROM boxes
"""

EXACT_DENSITY_BY_STATUS = f"""{_PREPARED_CTE}, {long_form("prepared", MEASURE_COLUMNS, "status,")},
{density("column_name, status", 3)}
"""

LEADS_CORRELATIONS = f"{_PREPARED_CTE}, {long_form('prepared', _NUMERIC_COLUMNS, 'lead_id,')}, {correlations_sql('lead_id', _NUMERIC_COLUMNS)}"
