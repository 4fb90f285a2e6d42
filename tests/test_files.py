"""Tests for CSV input and output and the shared checkpoint directory. The malformed files are synthetic."""

import math
from datetime import date
from pathlib import Path

import pytest

from regimewatch.operators.indicators import find_indicator_columns
from regimewatch.plans.ingest import load_csv_folder
from regimewatch.plans.panel import export_sorted_panel, repair_panel
from regimewatch.sources.storage import exists, materialize, scratch_scope
from regimewatch.sources.tables import read_table
from tests.building import EDGE_CASE_NAMES, make_panel_rows, write_tables
from tests.comparing import column, read_csv_records


def test_export_is_sorted_across_files_and_overwrites_previous_output(
    spark, data_dir, tmp_path, configured
):
    output_dir = f"{tmp_path}/out"
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        n_rows = export_sorted_panel(spark, data_dir, output_dir).count()
    assert len(list(Path(output_dir, "sorted_panel").glob("part-*.csv"))) > 1
    assert [
        int(record["line_rank"])
        for record in read_csv_records(f"{output_dir}/sorted_panel")
    ] == list(range(1, n_rows + 1))

    countries = sorted([*EDGE_CASE_NAMES, "two\nlines", "#hash", "null"])
    small_data_dir = write_tables(
        tmp_path / "data",
        indicator_panel=make_panel_rows({country: [1e-300] for country in countries}),
    )
    export_df = export_sorted_panel(spark, small_data_dir, output_dir)
    assert column(export_df, "country", "line_rank") == countries
    assert set(column(export_df, "cds_change")) == {1e-300}
    assert [
        record["country"] for record in read_csv_records(f"{output_dir}/sorted_panel")
    ] == countries


def test_repair_accepts_csv_with_alternate_headers_and_no_row_ids(spark, tmp_path):
    (tmp_path / "indicator_panel.csv").write_text(
        "country,Yield10y,note,date,CDS.5,Deficit\n"
        "Aria,5,x,2010-03-01,,NaN\n"
        "Aria,,,2010-2-1 00:00:00,2,\n"
        "Aria,9,,tbd,9,9\n"
        "Aria,1,,2010-01-01,,\n"
    )
    filled_df = repair_panel(spark, str(tmp_path), f"{tmp_path}/out")
    assert [row[1:] for row in filled_df.orderBy("row_id").collect()] == [
        (date(2010, 3, 1), 5.0, 2.0, None, "Aria"),
        (date(2010, 2, 1), 3.0, 2.0, None, "Aria"),
        (date(2010, 1, 1), 1.0, 2.0, None, "Aria"),
    ]
    assert column(
        spark.read.parquet(f"{tmp_path}/out/remaining_gaps"), "n_missing", "column_name"
    ) == [0, 0, 3]
    records = read_csv_records(tmp_path / "out/filled_panel")
    assert [record["obs_date"] for record in records] == [
        "2010-03-01",
        "2010-02-01",
        "2010-01-01",
    ]


def test_parses_only_full_dates_and_reports_unparseable_values(spark, tmp_path):
    dates = ["40179", "2010-03", "2010-03-05T10:30:00", "01/31/2010", ""]
    lines = "".join(f"Aria,{text},1,1,1\n" for text in dates)
    (tmp_path / "indicator_panel.csv").write_text(
        "country,date,bond,cds,deficit\n" + lines
    )
    output_dir = f"{tmp_path}/out"
    assert column(repair_panel(spark, str(tmp_path), output_dir), "obs_date") == [
        date(2010, 3, 5)
    ]
    assert column(
        spark.read.parquet(f"{output_dir}/unreadable_dates"), "date_text"
    ) == ["01/31/2010", "2010-03", "40179"]
    assert column(
        repair_panel(spark, str(tmp_path), date_format="M/d/yyyy"), "obs_date"
    ) == [date(2010, 1, 31)]


def test_row_ids_follow_path_order_regardless_of_file_size(spark, tmp_path, configured):
    (tmp_path / "indicator_panel.csv").mkdir()
    for name, row_ids in {
        "a.csv": range(3),
        "b.csv": range(3, 900),
        "c.csv": range(900, 950),
    }.items():
        lines = "".join(f"Aria,2010-01-01,{row_id},1,1\n" for row_id in row_ids)
        (tmp_path / "indicator_panel.csv" / name).write_text(
            "country,date,bond,cds,deficit\n" + lines
        )
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 0,
        }
    ):
        panel_df = read_table(spark, str(tmp_path), "indicator_panel")
    assert (
        panel_df.where("row_id = bond_yield_change").count() == panel_df.count() == 950
    )


def test_finds_indicator_columns_by_keyword():
    indicator_columns = find_indicator_columns(
        ["Yield10y", "bond_x", "CDS5", "deficit"]
    )
    assert list(indicator_columns.values()) == ["Yield10y", "CDS5", "deficit"]
    with pytest.raises(ValueError, match="No cds column"):
        find_indicator_columns(["Yield10y", "deficit"])


def test_large_csv_preserves_line_numbers_across_partitions(
    spark, tmp_path, configured
):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    lines = ["" if n % 50 == 0 else f"2010-01-01,{n},1,2,Ária" for n in range(2, 3000)]
    (input_dir / "large.csv").write_bytes(
        "\r\n".join(["date,bond,cds,deficit,country", *lines, "a,b,c,d,e,f"]).encode()
    )
    (input_dir / "lacking.csv").write_text("date,bond,country\n2010-01-01,1,Aria\n")
    (input_dir / "empty.csv").write_text("")

    with configured({"spark.sql.files.maxPartitionBytes": 5000}):
        assert spark.read.text(str(input_dir)).rdd.getNumPartitions() > 10
        panel_df = load_csv_folder(spark, str(input_dir), f"{tmp_path}/out")
    matching_df = panel_df.where("line_no = bond_yield_change AND country = 'Ária'")
    assert matching_df.count() == panel_df.count() == sum(map(bool, lines))
    assert column(spark.read.parquet(f"{tmp_path}/out/overlong_lines"), "line_no") == [
        3000
    ]
    missing_columns = column(
        spark.read.parquet(f"{tmp_path}/out/skipped_files"), "missing_columns"
    )
    assert missing_columns == ["cds,deficit", "date,country,bond,cds,deficit"]


def test_loads_csv_files_with_uppercase_or_underscore_prefixed_names(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    for name in ("a.csv", "B.CSV", "_c.csv"):
        (tmp_path / "drop" / name).write_text(
            "date,bond,cds,deficit,country\r\n\r\nsoon,1,2,3,Ária\r\n"
        )
    panel_df = load_csv_folder(spark, f"{tmp_path}/drop", f"{tmp_path}/out")
    assert [row[1:] for row in panel_df.collect()] == [
        (3, None, 1.0, 2.0, 3.0, "Ária")
    ] * 3
    assert (
        column(spark.read.parquet(f"{tmp_path}/out/undated_lines"), "date_text")
        == ["soon"] * 3
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())
    assert column(materialized_df, "id") == [0, 1, 2]


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert all(exists(spark, file) for file in unscoped_files)
    assert scoped_files and not any(exists(spark, file) for file in scoped_files)
