"""Test workbook parsing and merging. The corrupt files are synthetic."""

import contextlib
import io
import logging
import random
import re
import shutil
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from regimewatch.operators.sheets import (
    SERIES_HEADERS,
    VALUES_PER_SALT,
    Sheets,
    align_series,
)
from regimewatch.plans.ingest import (
    decode_workbook_cells,
    ingest_folder,
    ingest_workbooks,
)
from regimewatch.sources.csv_tables import read_csv
from regimewatch.sources.storage import materialize
from regimewatch.sources.workbooks import Workbooks
from regimewatch.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Workbook
from tests.building import (
    HEADERS,
    RawCell,
    make_table_df,
    workbook,
    write_workbooks_with_edge_case_names,
    write_tables,
)
from tests.comparing import assert_same_rows, column

JAN = date(2010, 1, 1)
JAN_END = date(2010, 1, 31)
FEB = date(2010, 2, 1)


def write_uploads(input_dir, *contents):
    rows = [
        (workbook_id, "in box/same name.xlsx", datetime(2025, 1, 1), content)
        for workbook_id, content in enumerate(contents)
    ]
    return write_tables(input_dir, workbooks=rows)


@pytest.mark.parametrize("shared_text, is_1904", [(True, False), (False, True)])
def test_decodes_cell_types_and_positions(spark, tmp_path, shared_text, is_1904):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>Da</t></r><r><t>te_x000D_</t></r><rPh><t>guide</t></rPh></is>'
    )
    rows = [
        [" a & b ", None, JAN, "2010-01-01"],
        [],
        [
            0.1 + 0.2,
            True,
            RawCell('t="e"><v>#N/A</v>'),
            RawCell("><f>1+1</f><v>2</v>"),
            RawCell('s="1">'),
        ],
        [
            rich_text_cell,
            RawCell('s="2"><v>40179.75</v>'),
            RawCell('s="3"><v>40179</v>'),
            *[None] * 24,
            "far",
        ],
    ]
    input_dir = write_uploads(
        tmp_path, workbook({'R&D "x" ': rows}, shared_text, is_1904)
    )
    cells = decode_workbook_cells(spark, input_dir).collect()
    assert {cell.sheet_name for cell in cells} == {'R&D "x" '}
    assert sorted(cell[2:] for cell in cells) == [
        (1, 1, "text", None, None, " a & b "),
        (1, 3, "date", JAN, None, None),
        (1, 4, "text", None, None, "2010-01-01"),
        (3, 1, "number", None, 0.1 + 0.2, None),
        (3, 2, "boolean", None, None, "TRUE"),
        (3, 3, "error", None, None, "#N/A"),
        (3, 4, "number", None, 2.0, None),
        (4, 1, "text", None, None, "Date\r"),
        (4, 2, "date", date(2014, 1, 2) if is_1904 else JAN, None, None),
        (4, 3, "number", None, 40179.0, None),
        (4, 28, "text", None, None, "far"),
    ]


def test_fuzzed_workbook_parses_correctly_or_raises_corruption_error():
    rng = random.Random(2)
    content = workbook({"Aria": [HEADERS, [JAN, 1.5, "text", True]]})
    for _ in range(20_000):
        corrupted = bytearray(content)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(content))] = rng.choice(
                [0, 12, 14, 255, rng.randrange(256)]
            )
        with contextlib.suppress(*CORRUPT_WORKBOOK_ERRORS):
            for _, rows in Workbook(bytes(corrupted)).sheets():
                assert dict(rows)[2][2] == ("number", "1.5")


def test_ingest_aligns_series_and_reports_rejected_input(spark, tmp_path):
    aria_rows = [
        [" Date1\xa0", *HEADERS[1:], "DATE1"],
        [JAN, 1, FEB, " 20 ", "2010-1-31", "3E0", FEB],
        [FEB, 2, FEB, "n/a", "tbd", 9],
        [40179, 5, date(2010, 3, 1), JAN, None, 8],
    ]
    readable_workbook = workbook(
        {
            "Aria": aria_rows,
            "Lacking": [HEADERS[:3]],
            "Late header": [[], HEADERS],
            "Empty": [],
        }
    )
    corrupt_workbook = workbook({"Aria": aria_rows, "Broken": [[RawCell("><v>1</w>")]]})
    input_dir = write_uploads(
        tmp_path / "data",
        readable_workbook,
        readable_workbook[:200],
        b"not a workbook",
        b"",
        None,
        corrupt_workbook,
    )
    out_dir = f"{tmp_path}/out put"

    panel_df = ingest_workbooks(spark, input_dir, out_dir)
    assert Counter(map(tuple, panel_df.collect())) == Counter(
        [
            (0, JAN, 1.0, None, None, "Aria"),
            (0, JAN_END, None, None, 3.0, "Aria"),
            (0, FEB, 2.0, 20.0, None, "Aria"),
            (0, FEB, 2.0, None, None, "Aria"),
        ]
    )
    assert_same_rows(read_csv(spark, f"{out_dir}/panel", panel_df.schema), panel_df)
    assert column(spark.read.parquet(f"{out_dir}/unreadable_files"), "workbook_id") == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert column(
        spark.read.parquet(f"{out_dir}/skipped_sheets"), "missing_columns", "sheet_no"
    ) == [
        "cds_change,date3,deficit_change",
        ",".join(HEADERS),
        ",".join(HEADERS),
    ]
    reasons = column(spark.read.parquet(f"{out_dir}/rejected_values"), "reason")
    assert reasons == ["bad_date", "bad_date", "bad_number", "bad_number", "no_date"]


def test_logs_warning_when_folder_has_no_valid_sheet(spark, tmp_path, caplog):
    nested_dir = tmp_path / "in box" / "100% new"
    nested_dir.mkdir(parents=True)
    (nested_dir / "notes é.xlsx").write_bytes(workbook({"Notes": [["nothing here"]]}))
    (nested_dir / "empty one.xlsx").write_bytes(b"")
    (nested_dir / "readme.txt").write_text("not a workbook")
    with caplog.at_level(logging.WARNING):
        assert ingest_folder(spark, str(nested_dir.parent), f"{tmp_path}/out").isEmpty()
    assert "No valid sheet" in caplog.text
    (unreadable_file,) = spark.read.parquet(
        f"{tmp_path}/out/unreadable_files"
    ).collect()
    assert "empty" in unreadable_file.path


def test_workbooks_too_large_to_buffer_are_decoded_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("regimewatch.sources.workbooks._RECORDS_PER_BATCH", 2)
    rows = [[number] for number in range(300)]
    input_dir = write_uploads(
        tmp_path,
        workbook({"Aria": rows}),
        workbook({"Aria": rows, "Broken": [[RawCell("><v>1</w>")]]}),
    )
    assert column(decode_workbook_cells(spark, input_dir), "number_value") == list(
        range(300)
    )


def test_workbook_ids_differ_by_subfolder_and_are_independent_of_root_path(
    spark, tmp_path
):
    for name in ("north", "south"):
        (tmp_path / "here" / name).mkdir(parents=True)
        (tmp_path / "here" / name / "book.xlsx").write_bytes(
            workbook({}) if name == "north" else b""
        )
    shutil.copytree(tmp_path / "here", tmp_path / "far/a way")
    sources = [
        Workbooks.read(spark, f"{tmp_path}/{root_dir}")
        for root_dir in ("here", "far/a way")
    ]
    original_ids, copied_ids = (
        column(source.files(), "workbook_id") for source in sources
    )
    assert original_ids == copied_ids and len(set(original_ids)) == 2


def test_returns_empty_panel_without_uploads(spark, tmp_path):
    assert ingest_workbooks(spark, write_uploads(tmp_path)).isEmpty()


def test_ingest_workbooks_matches_brute_force_merge(spark, data_dir):
    cells = decode_workbook_cells(spark, data_dir).collect()
    file_contents = pq.read_table(f"{data_dir}/workbooks.parquet")[
        "file_bytes"
    ].to_pylist()
    archives = [
        zipfile.ZipFile(file)
        for file in map(io.BytesIO, filter(None, file_contents))
        if zipfile.is_zipfile(file)
    ]
    sheet_xml = [
        archive.read(name)
        for archive in archives
        for name in archive.namelist()
        if "worksheets/" in name
    ]
    assert len(cells) == sum(
        xml.count(b"</v>") + xml.count(b"</is>") for xml in sheet_xml
    )

    sheets = defaultdict(lambda: defaultdict(dict))
    for cell in cells:
        sheets[cell.workbook_id, cell.sheet_name][cell.col_no][cell.row_no] = next(
            v for v in cell[5:] if v is not None
        )
    expected = Counter()
    for (workbook_id, country), columns in sheets.items():
        columns_by_header = {
            str(columns[n].get(1)).strip().lower(): columns[n]
            for n in sorted(columns, reverse=True)
        }
        if not set(HEADERS) <= set(columns_by_header):
            continue
        values_by_date = defaultdict(lambda: ([], [], []))
        for series_index, (date_header, value_header) in enumerate(SERIES_HEADERS):
            for row_no, day in columns_by_header[date_header].items():
                values_by_date[_parse_date(day)][series_index].append(
                    _parse_number(columns_by_header[value_header].get(row_no))
                )
        for day, series_values in values_by_date.items():
            combinations = product(*(values or [None] for values in series_values))
            expected.update(
                (workbook_id, day, *c, country)
                for c in combinations
                if day and c != (None,) * 3
            )
    assert Counter(map(tuple, ingest_workbooks(spark, data_dir).collect())) == expected


def test_align_series_returns_cartesian_product_for_skewed_date(spark):
    bonds = [None, *map(float, range(3 * VALUES_PER_SALT))]
    cds = [0.5] * (VALUES_PER_SALT + 1)
    rows = [["2010-01-01", str(bond)] for bond in bonds] + [
        [None, None, "2010-01-01", "0.5"] for _ in cds
    ]
    rows += [["2010-02-01", "1", "2010-02-01", "2", "2010-02-01", "3"]]
    sheets = Sheets(
        make_table_df(
            spark,
            "sheet_headers",
            [(1, "book.xlsx", "Aria", datetime(2025, 1, 1), HEADERS)],
        ),
        make_table_df(
            spark,
            "sheet_rows",
            [(1, row_no, cells) for row_no, cells in enumerate(rows, 2)],
        ),
    )
    aligned_rows = align_series(materialize(sheets.entries()), sheets.key).collect()
    assert Counter(row[1:5] for row in aligned_rows) == Counter(
        [*product([JAN], bonds, cds, [None]), (FEB, 1.0, 2.0, 3.0)]
    )


def test_every_file_is_ingested_or_reported_regardless_of_name(spark, tmp_path):
    n_workbooks = write_workbooks_with_edge_case_names(tmp_path / "in box")
    panel_df = ingest_folder(spark, f"{tmp_path}/in box", f"{tmp_path}/out")
    assert len(set(column(panel_df, "workbook_id"))) == panel_df.count() == n_workbooks
    unreadable_paths = column(
        spark.read.parquet(f"{tmp_path}/out/unreadable_files"), "path"
    )
    assert [path.rpartition("/")[2] for path in unreadable_paths] == [
        "_empty.xlsx",
        "empty.XLSX",
    ]


def _parse_date(cell):
    try:
        return (
            cell
            if isinstance(cell, date)
            else datetime.strptime(str(cell), "%Y-%m-%d").date()
        )
    except ValueError:
        return None


def _parse_number(cell):
    try:
        return float(cell) if re.fullmatch(r"[ \d.eE+-]+", str(cell)) else None
    except (TypeError, ValueError):
        return None
