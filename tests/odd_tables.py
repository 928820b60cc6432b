"""Build a shuffled copy of the smallest tables with edge-case values, duplicate rows and a hot key.

All edge-case values below are synthetic.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tradeloom.config import GDP, POPULATION

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0, 0.125]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "NA",
    "xuv",
    " XUV",
    "XUV\n",
    "XUV\u00a0",
    "W00",
    "ÉTA",
    "A-B",
    "ALL",
    "\U0001f30d",
]
EDGE_CASE_YEARS = [
    None,
    "",
    "2015.0",
    "\t2016\n",
    "2.017e3",
    "+2018",
    "02019",
    "2015.5",
    "2015d",
    "0x7df",
    "3e9",
    "-3",
    "２０１５",
]
EDGE_CASE_CELLS = [
    None,
    "",
    "NA",
    " 7 ",
    "7\n",
    ".5",
    "5.",
    "1e999",
    "-0",
    "1",
    "1.0",
    "Infinity",
    "1f",
    "1,250",
    'a "b"',
    "٣",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    '"',
    "#x",
    "NA",
]

_TRADE_EDGE_CASES = {
    **dict.fromkeys(["qty", "net_wgt", "primary_value"], EDGE_CASE_NUMBERS),
    **dict.fromkeys(["reporter_iso", "partner_iso"], EDGE_CASE_CODES),
    **dict.fromkeys(
        ["type_code", "freq_code", "flow_code", "mot_code"], [None, "", "m"]
    ),
    "ref_period": EDGE_CASE_YEARS,
    "reporter_code": [None, "", "34", " 129", "0129", "-1"],
    "cmd_code": [None, "", "1", "01\n", "٠١", "12345", "TOTAL", "total", "*"],
    "cmd_desc": EDGE_CASE_TEXTS,
}
EDGE_CASES_BY_TABLE = {
    "trade_flows": _TRADE_EDGE_CASES,
    "trade_refetches": _TRADE_EDGE_CASES,
    "gravity_raw": {
        **dict.fromkeys(["iso3_o", "iso3_d"], EDGE_CASE_CODES),
        **dict.fromkeys(
            ["distw_harmonic", "contig", "comlang_off", "heg_o", "empire", "pact_type"],
            EDGE_CASE_CELLS,
        ),
        "ref_year": EDGE_CASE_YEARS,
    },
    "indicator_values": {
        "economy": EDGE_CASE_CODES,
        "time_code": [
            None,
            "YR",
            "YR2015\n",
            "YR02015",
            "YR+2015",
            "yr2015",
            "YR201501",
            "YR-3",
            "YR99999999999",
        ],
        "series": [None, GDP.lower()],
        "obs_value": EDGE_CASE_NUMBERS,
    },
    "indicator_catalog": {
        "series": [None, GDP, POPULATION],
        "description": [*EDGE_CASE_TEXTS, "Year", "a.b `c` ${d}"],
    },
    "country_mapping": {
        "iso3": EDGE_CASE_CODES,
        "country_code": [None, "", "\u2003", "7", "\t1234\u00a0", "129"],
    },
    "trade_chunks": {"csv_text": [None, "", "\n\n", "period\n2015\n\n2016,1\n"]},
}

_ALL_YEARS = list(range(2012, 2024))
EDGE_CASE_STUDIES = [
    (21, [], [], [], [], [], "AG2", "M", False, True),
    (
        22,
        [None, 2015, 2015],
        [None, "xuv", "All"],
        [None, "XOV"],
        [None, GDP],
        [None, "line_no"],
        "TOTAL",
        "X",
        True,
        False,
    ),
    (
        23,
        _ALL_YEARS,
        ["all"],
        ["all"],
        [GDP, GDP.lower(), "", "year"],
        ["ref_year", "iso3_o", "DIST"],
        "AG2",
        "M",
        False,
        True,
    ),
    (
        24,
        _ALL_YEARS,
        ["all", "all"],
        ["all", None],
        [POPULATION],
        ["all", "all"],
        "AG6",
        "M",
        False,
        True,
    ),
    (25, _ALL_YEARS, ["XUV"], ["all"], [], ["contig"], "AG6", "M", False, True),
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for name in (
        *EDGE_CASES_BY_TABLE,
        "trade_responses",
        "builtin_countries",
        "study_configs",
    ):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in EDGE_CASES_BY_TABLE:
            rows = _inject_duplicates(
                _inject_edge_cases(rows, EDGE_CASES_BY_TABLE[name], rng),
                table.schema[0],
                rng,
            )
        elif name == "study_configs":
            rows = rows[3:6] + [
                dict(zip(table.column_names, study)) for study in EDGE_CASE_STUDIES
            ]
        elif name == "trade_responses":
            rows += rows[:3] * 7
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _inject_edge_cases(
    rows: list[dict], edge_cases: dict[str, list], rng: random.Random
) -> list[dict]:
    return [
        row
        | {
            column: rng.choice(values)
            for column, values in edge_cases.items()
            if rng.random() < 0.03
        }
        for row in rows
    ]


def _inject_duplicates(
    rows: list[dict], first_column: pa.Field, rng: random.Random
) -> list[dict]:
    duplicates = rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 2]] * (
        len(rows) // 2
    )
    if pa.types.is_integer(first_column.type):
        duplicates = [
            row | {first_column.name: rng.getrandbits(64) - 2**63} for row in duplicates
        ]
    return rows + duplicates
