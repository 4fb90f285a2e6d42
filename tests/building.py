"""Builders for small test tables and workbooks. All data is synthetic, including the corrupted cells."""

import io
import math
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from regimewatch.operators.sheets import REQUIRED_HEADERS
from regimewatch.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from regimewatch.schema import INDICATORS, TABLE_SCHEMAS
from regimewatch.sources.literals import create_local_df

# Force the large-scale code paths on small tables: series are split into chunks and joins are salted.
LARGE_SCALE_CONF = {
    HOT_KEY_SETTING: 64,
    BROADCAST_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

HEADERS = list(REQUIRED_HEADERS)
# Names that differ only in case or whitespace, need quoting, or sort differently by code point and in UTF-16.
EDGE_CASE_NAMES = [
    "Aria",
    "aria",
    "Aria ",
    " Aria",
    "",
    'Bel, "Rep." of',
    "d'Or\\",
    "Канит",
    "Ａltland",
    "\U0001d400sia",
]

_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """A cell's attributes and content as XML, such as ``t="e"><v>#N/A</v>``."""


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2010."""
    return date(2010 + offset // 12, offset % 12 + 1, 1)


def make_table_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def make_panel_rows(values_by_country: dict[str, list]) -> list[tuple]:
    """Build monthly panel rows with the same value for all three indicators."""
    records = [
        (country, n, value)
        for country, values in values_by_country.items()
        for n, value in enumerate(values)
    ]
    return [
        (row_id, month(n), value, value, value, country)
        for row_id, (country, n, value) in enumerate(records)
    ]


def make_score_rows(
    scores_by_country: dict[str, list], months_apart: int = 1
) -> list[tuple]:
    """Build score rows from ``(crisis_prob, regime)`` pairs; ``None`` skips a period."""
    records = [
        (c, n, score)
        for c, scores in scores_by_country.items()
        for n, score in enumerate(scores)
        if score
    ]
    return [
        (i, month(n * months_apart), c, 0.0, 0.0, 0.0, *score)
        for i, (c, n, score) in enumerate(records)
    ]


def make_random_scores(n_countries: int, n_years: int = 6) -> list[tuple]:
    """Generate random yearly scores, so that no two pairs of countries have the same correlation."""
    rng = random.Random(7)
    scores = {
        f"Land {i}": [(rng.random(), 0) for _ in range(n_years)]
        for i in range(n_countries)
    }
    return make_score_rows(scores, months_apart=12)


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[table_name].names, row)) for row in rows],
        to_arrow_schema(TABLE_SCHEMAS[table_name]),
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write input tables as Parquet and return the folder. ``saved_models`` defaults to two sample models."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        {
            "saved_models": [
                _make_model_row("current", 1.0),
                _make_model_row("previous", 1.3),
            ]
        }
        | rows_by_table
    ).items():
        pq.write_table(to_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)


def workbook(
    sheets: dict[str, list[list]],
    use_shared_strings: bool = True,
    is_1904: bool = False,
) -> bytes:
    """Build an .xlsx file from rows of Python values; ``None`` omits a cell."""
    strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - (date(1904, 1, 1) if is_1904 else date(1899, 12, 30))).days}</v>'
        if not isinstance(value, str):
            return f"><v>{value!r}</v>"
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        return (
            f't="s"><v>{len(strings) - 1}</v>'
            if use_shared_strings
            else f't="inlineStr"><is>{strings[-1]}</is>'
        )

    def render_row(row_no: int, values: list) -> str:
        cells = (
            f'<c r="{_to_column_letters(n)}{row_no}" {render_cell(v)}</c>'
            for n, v in enumerate(values, 1)
            if v is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts = {}
    rel_targets = {"styles": "styles.xml", "sharedStrings": "/xl/sharedStrings.xml"}
    sheets_xml = ""
    for sheet_no, (name, rows) in enumerate(sheets.items(), 1):
        rows_xml = "".join(
            render_row(row_no, values)
            for row_no, values in enumerate(rows, 1)
            if values
        )
        parts[f"worksheets/{sheet_no}.xml"] = (
            f"<worksheet {_NAMESPACE}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        rel_targets[f"sheet{sheet_no}"] = f"worksheets/{sheet_no}.xml"
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="sheet{sheet_no}"/>'
    rels_xml = "".join(
        f'<Relationship Id="{i}" Type="{_RELATIONS}/{i}" Target="{t}"/>'
        for i, t in rel_targets.items()
    )
    workbook_xml = (
        f'<workbookPr date1904="{int(is_1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["workbook.xml"] = (
        f'<workbook {_NAMESPACE} xmlns:r="{_RELATIONS}">{workbook_xml}</workbook>'
    )
    parts["styles.xml"] = f"<styleSheet {_NAMESPACE}>{_STYLES}</styleSheet>"
    parts["sharedStrings.xml"] = (
        f"<sst {_NAMESPACE}>{''.join(f'<si>{text}</si>' for text in strings)}</sst>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def write_workbooks_with_edge_case_names(folder: Path) -> int:
    """Write one-row workbooks with edge-case paths, plus two empty files. Return the count of non-empty .xlsx files."""
    names = [
        "a b.xlsx",
        "B.XLSX",
        "_c.xlsx",
        ".d é.Xlsx",
        "_year=2010/e.xlsx",
        "_old/deep/f.xlsx",
        "_metadata/g.xlsx",
    ]
    contents = dict.fromkeys(
        [*names, "_notes.txt", "_xlsx"], workbook({"Aria": [HEADERS, [month(0), 1]]})
    )
    for name, content in (
        contents | {"_empty.xlsx": b"", "sub/empty.XLSX": b""}
    ).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return len(names)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, NaN, ties, duplicates and edge-case names, skewed toward one country and one date."""
    rng = random.Random(7)
    names = EDGE_CASE_NAMES + ["Velmora"] * 5

    def random_date(n_years: int, null_rate: float = 0.04) -> date | None:
        if rng.random() < null_rate:
            return None
        if rng.random() < 0.15:
            return month(14)
        return month(rng.randrange(12 * n_years)) - timedelta(rng.choice([0, 0, 1]))

    def random_value(missing_rate: float) -> float | None:
        return (
            rng.choice([None, math.nan])
            if rng.random() < missing_rate
            else round(rng.gauss(0, 2) ** 3, 2)
        )

    def random_timestamp() -> datetime:
        return datetime(2023, 12, 29) + timedelta(days=rng.randrange(6))

    panel = [
        (
            random_date(6),
            random_value(0.1),
            random_value(0.3),
            random_value(0.8),
            rng.choice(names),
        )
        for _ in range(700)
    ]
    panel += [
        (month(n), random_value(0), random_value(0), None, "No deficit")
        for n in range(15)
    ]
    panel += [(month(n), 0.1, 12345.678, random_value(0), "Flat") for n in range(15)]
    panel += [
        (None, 1.0, 1.0, 1.0, "Undated"),
        (month(0), 1.0, 2.0, 3.0, "Once"),
        (month(0), None, None, None, "Void"),
    ]

    def make_score(probability: float) -> tuple:
        return (
            *(round(rng.gauss(0, 1), 2) for _ in range(3)),
            probability,
            rng.choice([0, 0, 0, 1, 2, 2, 3]),
        )

    boundary_probs = [0.0, 0.2, 0.5, 1.0]
    scores = [
        (
            random_date(13),
            rng.choice(names),
            *make_score(rng.choice([rng.random(), rng.choice(boundary_probs)])),
        )
        for _ in range(700)
    ]
    scores += [(month(12 * n), "Constant", *make_score(0.3)) for n in range(13)]
    scores += [
        (month(12 * n), name, *make_score(n * n / 200))
        for n in range(13)
        for name in ("Twin", "twin", "Twin ")
    ]
    scores += [
        (None, "Undated", *make_score(0.5)),
        (month(200), "Once", 60.0, -60.0, 45.0, 1.0, 2),
    ]

    indicators = [*INDICATORS * 5, "debt_change", "CDS_Change"]
    feed = [
        (
            rng.choice(names),
            rng.choice(indicators),
            random_date(3),
            random_value(0.1),
            random_timestamp(),
        )
        for _ in range(1600)
    ]
    releases = _with_ids(feed, rng)

    country_lists = [
        None,
        [],
        ["Velmora"],
        [None, "Aria", "Aria", "nowhere", "Once"],
        EDGE_CASE_NAMES,
        ["Twin", "Constant", ""],
    ]
    risk_filters = [None, "ALL", "RED", "GREEN", "red"]
    watchlists = [
        (
            countries,
            risk_filter,
            rng.choice([None, "nowhere", *names]),
            rng.choice([None, True, False]),
        )
        for countries in country_lists
        for risk_filter in risk_filters
    ]
    return {
        "indicator_panel": _with_ids(panel, rng),
        "score_history": _with_ids(scores, rng),
        "indicator_feed": releases + rng.sample(releases, 100) + releases[:1] * 100,
        "watchlists": _with_ids(watchlists, rng),
        **_make_edge_case_text_tables(rng),
        "workbooks": _make_edge_case_workbooks(rng),
        "crisis_episodes": _make_edge_case_episodes(rng, names),
    }


def _make_edge_case_episodes(rng: random.Random, countries: list[str]) -> list[tuple]:
    start_dates = [month(rng.randrange(100)) for _ in range(40)]
    episodes = [
        (
            rng.choice(countries),
            start,
            start + timedelta(rng.choice([-9, 0, 30, 31, 200])),
        )
        for start in start_dates
    ]
    episodes += [
        ("Aria", month(50), None),
        ("Velmora", None, month(30)),
        ("nowhere", month(0), None),
    ]
    return _with_ids(episodes + episodes[:5], rng)


def _make_edge_case_workbooks(rng: random.Random) -> list[tuple]:
    def make_sheet(n_rows: int) -> list[list]:
        def make_pair(missing_rate: float) -> list:
            value = (
                rng.choice([None, "n/a"])
                if rng.random() < missing_rate
                else round(rng.gauss(0, 2), 2)
            )
            return [rng.choice([month(rng.randrange(40))] * 9 + ["tbd"]), value]

        return [
            HEADERS,
            *(
                [*make_pair(0.1), *make_pair(0.2), *make_pair(0.6)]
                for _ in range(n_rows)
            ),
        ]

    duplicate = workbook(
        {
            "Velmora": make_sheet(30),
            "Aria ": make_sheet(30),
            "Short": make_sheet(2),
            "Notes": [["no series"]],
        }
    )
    contents = [
        duplicate,
        workbook({"Velmora": make_sheet(25), "Aria": make_sheet(40)}, False, True),
        duplicate,
        duplicate[:80],
        None,
    ]
    return _with_ids(
        [("book.xlsx", datetime(2025, 1, 1), content) for content in contents], rng
    )


def _make_edge_case_text_tables(rng: random.Random) -> dict[str, list[tuple]]:
    dates = [str(month(n)) for n in range(20)]
    dates += ["2010-1-5", "2010-02-30", "2010-01", "31/01/2010", "tbd", " ", "", None]
    numbers = ["1", "-2.5", ".5", "7.", " +0.5 ", "1.2E-03"] * 3
    numbers += ["1,25", "NaN", "Infinity", "1d", "4%", " ", "", None]
    layouts = [
        HEADERS,
        HEADERS[:5],
        None,
        [None, *(f" {h.upper()}\t" for h in HEADERS)],
        [*HEADERS[::-1], "date1\xa0"],
    ]

    headers, rows = [], [(99, 2, ["2010-01-01", "1"])]
    for sheet_id in range(20):
        layout = layouts[sheet_id % len(layouts)]
        name = rng.choice(EDGE_CASE_NAMES[:5])
        uploaded_at = datetime(2025, rng.choice([3, 4, 5]), 1)
        headers.append((sheet_id, "book.xlsx", name, uploaded_at, layout))
        for row_no in range(2, rng.choice([2, 15, 15, 60])):
            cells = [
                rng.choice(dates if "date" in str(header).lower() else numbers)
                for header in layout or HEADERS
            ]
            rows.append((sheet_id, row_no, cells[: rng.choice([0, 3, 7, 7, 7, 7])]))

    def quote_field(text: str | None) -> str:
        needs_quotes = text is not None and (text == "" or "," in text or '"' in text)
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text or ""

    def make_csv(header: str, line_end: str) -> str:
        records = [
            [rng.choice(dates), rng.choice(EDGE_CASE_NAMES), *rng.choices(numbers, k=4)]
            for _ in range(40)
        ]
        return line_end.join(
            [
                header,
                *(
                    ",".join(map(quote_field, r[: rng.choice([0, 2, 4, 5, 5, 6])]))
                    for r in records
                ),
            ]
        )

    header_lines = [
        '\ufeffdate,country,Yield10y,"sovereign ""cds"", bp",Deficit',
        "date,country,cds_bond_basis,deficit",
        "date,country,bond,country,deficit cds",
        "Date,country,bond,cds,deficit",
        "date,country,bond,cds",
    ]
    texts = [make_csv(line, end) for line in header_lines for end in ("\n", "\r\n")] + [
        None,
        "",
        "\n",
        header_lines[1],
    ]
    files = [
        (file_id, "drop/_panel (1).csv", datetime(2025, 1, 1), text)
        for file_id, text in enumerate(texts)
    ]
    return {
        "sheet_headers": headers,
        "sheet_rows": rows + rng.sample(rows, 30),
        "panel_files": files,
    }


def _with_ids(rows: list[tuple], rng: random.Random) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-5, 10 * len(rows)), len(rows)), rows)
    ]


def _make_model_row(name: str, scale: float) -> tuple:
    means = [[-0.6, -0.6, -0.6], [-0.3, -0.3, 0.8], [1.0, 1.0, 1.0], [0.7, 0.7, -0.6]]
    cov_params = [(0.6, 0.05), (0.7, 0.1), (1.0, 0.2), (0.9, -0.1)]
    covariances = [
        np.where(np.eye(3), diagonal, off_diagonal).ravel().tolist()
        for diagonal, off_diagonal in cov_params
    ]
    return (
        name,
        [0.1, -0.1, 0.0],
        [scale, 0.9, 1.1],
        [0.35, 0.3, 0.15, 0.2],
        means,
        covariances,
    )


def _to_column_letters(col_no: int) -> str:
    return (
        ""
        if col_no == 0
        else _to_column_letters((col_no - 1) // 26) + chr(ord("A") + (col_no - 1) % 26)
    )
