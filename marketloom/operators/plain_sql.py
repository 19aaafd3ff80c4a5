"""Reference implementations of the distribution reports in DuckDB SQL, used for expected results in tests.

Each template continues a ``WITH`` clause that defines a ``vals`` CTE with the key columns and a non-null value ``v``.
"""

from __future__ import annotations

from collections.abc import Sequence


def long_form(table: str, columns: Sequence[str], keep: str = "") -> str:
    """Build the ``vals`` CTE by unpivoting ``columns`` to one row per finite value."""
    selects = (
        f"SELECT {keep} '{name}' AS column_name, {name}::DOUBLE AS v FROM {table}"
        for name in columns
    )
    return f"vals AS (SELECT * FROM ({' UNION ALL '.join(selects)}) WHERE isfinite(v))"


def summary(columns: Sequence[str]) -> str:
    return f"""
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
       quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
FROM (SELECT unnest({list(columns)}) AS column_name) LEFT JOIN vals USING (column_name) GROUP BY column_name"""


def box_stats(keys: str) -> str:
    return f"""
boxes AS (
    SELECT {keys}, avg(v) AS mean, count(*) AS n, q1, median, q3, min(v) FILTER (inside) AS whisker_low,
           max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM vals JOIN (
            SELECT {keys}, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3
            FROM vals GROUP BY ALL
        ) USING ({keys})
    )
    GROUP BY ALL
)"""


def histogram(key: str, bins: str) -> str:
    return f"""
spans AS (
    SELECT {key}, {bins} AS bins, min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi
    FROM vals GROUP BY {key}
),
bars AS (
    SELECT {key}, bin::INT AS bin, lo + bin * (hi - lo) / bins AS bin_from,
           lo + (bin + 1) * (hi - lo) / bins AS bin_to, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
    LEFT JOIN (
        SELECT {key}, least(floor((v - lo) * bins / (hi - lo)), bins - 1)::BIGINT AS bin, count(*) AS n
        FROM vals JOIN spans USING ({key}) GROUP BY ALL
    ) USING ({key}, bin)
)"""


def density(keys: str, margin: int) -> str:
    """Build SQL for the exact kernel density estimate, which the library's binned estimate must closely match."""
    return f"""
grids AS (
    SELECT {keys}, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth, min(v) - {margin} * bandwidth AS lo,
           max(v) + {margin} * bandwidth AS hi
    FROM vals GROUP BY {keys} HAVING max(v) > min(v)
)
SELECT {keys}, point, x, bandwidth, avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
FROM (SELECT grids.*, i::INT AS point, lo + i * (hi - lo) / 199 AS x FROM grids, range(200) AS points(i))
JOIN vals USING ({keys})
GROUP BY {keys}, point, x, bandwidth"""


def correlations_sql(row_id: str, columns: Sequence[str]) -> str:
    return f"""
names AS (SELECT unnest({list(columns)}) AS name)
SELECT first.name AS column_a, second.name AS column_b, coalesce(n, 0) AS n, correlation
FROM names AS first JOIN names AS second ON first.name < second.name
LEFT JOIN (
    SELECT a.column_name AS name_a, b.column_name AS name_b, count(*) AS n,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
    FROM vals AS a JOIN vals AS b USING ({row_id}) GROUP BY 1, 2
) ON name_a = first.name AND name_b = second.name"""
