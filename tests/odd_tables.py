"""Edge-case variants of the source tables. All added rows are synthetic test data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.sources.tables import CUSTOMER_SCHEMA, SCHEMAS

NAN, INF = float("nan"), float("inf")
# The last two strings sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "it's",
    'say "hi", \\ twice',
    "${env:HOME}",
    "é",
    "é",
    "two\nlines",
    "～",
    "\U0001f600",
)
EDGE_CASE_DATES = (
    "31-02-2020",
    "1-1-2020",
    "01-01-2020\n",
    "2020-01-01",
    "29-02-2020",
    "01-01-0001",
    "01-01-202٣",
    "01-01-2030",
)
FIXED_TIMESTAMP = datetime(2024, 1, 5, 23, 30, tzinfo=UTC)


def _make_customer_rows(usual: dict) -> list[dict]:
    overrides = [
        dict.fromkeys(list(CUSTOMER_SCHEMA)[1:]),
        dict.fromkeys(list(CUSTOMER_SCHEMA)[2:]),
        {"income": NAN, "mnt_wines": INF, "mnt_fruits": -INF, "mnt_gold_prods": -0.0},
        {"income": INF},
        {"income": 200000.0, "year_birth": 1900},
        {"income": 200000.01},
        {"year_birth": -(2**31)},
        {"income": -7300.0, "year_birth": 2031, "mnt_wines": -9000.0},
        {
            "num_deals_purchases": -1,
            "num_web_purchases": 0,
            "num_catalog_purchases": 0,
            "num_store_purchases": None,
        },
        {"kidhome": 2**31 - 1, "teenhome": 2**31 - 1},
        *({"education": text, "marital_status": text} for text in EDGE_CASE_TEXTS),
        *({"dt_customer": date_text} for date_text in EDGE_CASE_DATES),
    ]
    usual = usual | {"year_birth": 1980, "income": 40000.0}
    return [
        usual | override | {"customer_id": 2**62 + i}
        for i, override in enumerate(overrides)
    ] * 2


def _make_update_rows(usual: dict) -> list[dict]:
    records = _make_customer_rows(usual)
    records = [
        record | {"customer_id": 2**62 + i // 2}
        for i, record in enumerate(records[: len(records) // 2])
    ]
    return [
        record | {"update_id": -i - 1, "updated_at": FIXED_TIMESTAMP}
        for i, record in enumerate(records)
    ] * 2


def _make_lead_rows(usual: dict) -> list[dict]:
    overrides = [
        dict.fromkeys(name for name in usual if name not in ("lead_id", "status")),
        {"time_spent_on_website": NAN, "page_views_per_visit": INF},
        {"time_spent_on_website": -INF, "age": -3, "website_visits": 2**31 - 1},
        {
            "referral": " yEs ",
            "digital_media": "1 ",
            "print_media_type1": "\tyes",
            "print_media_type2": "true",
        },
        *(
            {"current_occupation": text, "last_activity": text, "referral": text}
            for text in EDGE_CASE_TEXTS
        ),
    ]
    return [
        usual
        | override
        | {
            "lead_id": f"ü{n}",
            "status": n % 2,
            "submission_id": -n - 1,
            "submitted_at": FIXED_TIMESTAMP,
        }
        for n, override in enumerate(overrides)
    ] * 2


def _make_rating_rows(usual: dict) -> list[dict]:
    rows = [
        usual | {"rating": rating, "unix_time": 2**63 - 1}
        for rating in (NAN, INF, None, 0.999, 5.001, -0.0)
    ]
    timestamps = cycle((None, 0, -5, 4102444799, 4102444800, 1700000000, 1698796800))
    ratings = cycle((4.1, 1.0, 5.0, 3.5, 2.0, 4.0, 5.0, 3.0, 5.0, 4.5, 5.0))
    product_ids = [
        usual["product_id"],
        *EDGE_CASE_TEXTS,
        *(f"0{number}" for number in range(41)),
    ]
    for user_id in EDGE_CASE_TEXTS:
        for product_id in product_ids:
            rating = 4.1 if user_id in EDGE_CASE_TEXTS[:2] else next(ratings)
            rows.append(
                {
                    "user_id": user_id,
                    "product_id": product_id,
                    "rating": rating,
                    "unix_time": next(timestamps),
                }
            )
    return rows + rows[::7] + [row | {"rating": 2.5} for row in rows[200::9]]


def _make_request_rows(usual: dict) -> list[dict]:
    pairs = [
        (None, ""),
        ("nobody", "00"),
        ("", "nothing"),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        ("", ""),
    ]
    return [
        usual | {"request_id": -i - 1, "user_id": user_id, "product_id": product_id}
        for i, (user_id, product_id) in enumerate(pairs)
    ] * 2


def _line_row_factory(*raw_lines: str) -> Callable[[dict], list[dict]]:
    return lambda _: [
        {
            "line_id": -line_no,
            "file_name": "odd",
            "line_no": line_no,
            "raw_line": raw_line,
        }
        for line_no, raw_line in enumerate(("first line", "", " ", *raw_lines), start=1)
    ]


_NUMERIC_EDGE_CASES = (
    "+1",
    "1.",
    ".5",
    "1e0",
    " 1",
    "1\r",
    "1\n",
    "NaN",
    "٣",
    "-",
    "-0",
    "0003",
    "2147483648",
    "9" * 30,
    "3.50",
)
_QUOTING_EDGE_CASES = (
    '"a,b"',
    '""',
    '""""',
    '"a""b"',
    'a"b',
    '"a"b',
    '"a',
    '"""',
    ' "a"',
    '"' + 'x""' * 5000 + '"',
)
_LEAD_LINE_SUFFIX = ",Website,High,3,10.5,2,Email Activity,No,No,No,No,No,1"

_EDGE_CASE_FACTORIES = {
    "customer_profiles": _make_customer_rows,
    "customer_updates": _make_update_rows,
    "leads": _make_lead_rows,
    "open_leads": _make_lead_rows,
    "ratings": _make_rating_rows,
    "rating_requests": _make_request_rows,
    "rating_lines": _line_row_factory(
        *(",,,", "u,,1,1", "u,p,,1", '"u,p",3,1', "u,p,3,", "u,p,3,1,"),
        *(f"u,p,{number},1" for number in _NUMERIC_EDGE_CASES),
        *(f"u,q,1,{number}" for number in _NUMERIC_EDGE_CASES),
    ),
    "customer_lines": _line_row_factory(
        *("\t" * 28, "1" + "\t" * 28, "1" + "\t" * 29),
        *(f"1\t{number}" + "\t" * 27 for number in _NUMERIC_EDGE_CASES),
        *(f'1\t\t"\t \t{number}' + "\t" * 24 for number in _NUMERIC_EDGE_CASES),
    ),
    "lead_lines": _line_row_factory(
        *(f"L,30,{text}{_LEAD_LINE_SUFFIX}" for text in _QUOTING_EDGE_CASES),
        f'"",30,a{_LEAD_LINE_SUFFIX}',
        f'L,"30",a{_LEAD_LINE_SUFFIX}',
        f'L,"3,0",a{_LEAD_LINE_SUFFIX}',
        f'L,30,a{_LEAD_LINE_SUFFIX},"',
        f"L,30,a{_LEAD_LINE_SUFFIX},",
    ),
}


def _transform_tables(
    source_dir: str, target_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name == "personas" else transform(name, table),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def copy_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, appending rows with NaN, infinities, extreme values, edge-case strings, ties and malformed lines."""

    def append_edge_cases(name: str, table: pa.Table) -> pa.Table:
        edge_case_rows = _EDGE_CASE_FACTORIES[name](table.slice(0, 1).to_pylist()[0])
        return pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )

    return _transform_tables(source_dir, target_dir, append_edge_cases)


def copy_with_row_limit(source_dir: str, target_dir: Path, max_rows: int) -> str:
    """Copy the tables, limiting all except `personas` to their first `max_rows` rows (possibly zero)."""
    return _transform_tables(
        source_dir, target_dir, lambda _, table: table.slice(0, max_rows)
    )
