"""Test that series partitioned in key order are written to sorted files without a second shuffle."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from regimewatch.operators.series import OrderedSeries, sort_with_row_number
from regimewatch.operators.skew import HOT_KEY_SETTING, fan_out_join
from regimewatch.sources.csv_tables import write_csv, write_csv_parts
from regimewatch.sources.storage import is_complete, write_parquet
from tests.comparing import assert_same_rows, read_csv_records


@pytest.fixture
def csv_plans(monkeypatch, capsys):
    """Capture the physical plan of every CSV write."""
    plans, original_csv = [], DataFrameWriter.csv

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_csv(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "csv", explain_and_write)
    return plans


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange ") - plan.count("BroadcastExchange ")


@pytest.mark.parametrize("keep_counts", [False, True], ids=["recounted", "kept"])
@pytest.mark.parametrize("hot_rows", [8000, 10**6], ids=["cut", "whole"])
def test_writes_long_short_and_null_key_series_in_order(
    spark, configured, tmp_path, hot_rows, keep_counts
):
    df = spark.range(36_000).selectExpr(
        "if(id % 3 = 0, 250, nullif(id % 500, 0)) AS key", "id"
    )
    with configured({HOT_KEY_SETTING: hot_rows}):
        series = (
            OrderedSeries.of(df, ["key"], ["id"], keep_counts)
            .in_key_order()
            .with_position("place")
        )
        write_csv_parts(series.sorted_parts("key", "id", "place"), f"{tmp_path}/out")
    expected = df.toPandas().fillna(0).sort_values(["key", "id"])
    expected["place"] = expected.groupby("key").cumcount() + 1
    actual = [
        [int(value or 0) for value in record.values()]
        for record in read_csv_records(tmp_path / "out")
    ]
    assert actual == expected.values.tolist() and is_complete(spark, f"{tmp_path}/out")
    assert series.is_cut == (hot_rows == 8000) and series.to_frame().columns == [
        "key",
        "id",
        "place",
    ]


@pytest.mark.parametrize("n_rows", [0, 6])
def test_keep_counts_handles_duplicates_and_empty_input(spark, n_rows):
    df = spark.range(n_rows).selectExpr("nullif(id % 3, 0) AS key", "id")
    series = OrderedSeries.of(
        df.union(df), ["key"], ["id"], keep_counts=True
    ).in_key_order()
    assert_same_rows(series.to_frame(), df.union(df))


def test_output_is_incomplete_when_last_part_fails(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        write_csv_parts(
            [spark.range(1), spark.range(1).selectExpr("int(raise_error('stopped'))")],
            f"{tmp_path}/out",
        )
    assert not is_complete(spark, f"{tmp_path}/out")


def test_row_numbers_are_consecutive_when_series_spans_multiple_files(
    spark, configured, tmp_path
):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 250 WHEN 1 THEN id % 500 + 1 END AS key", "id"
    )
    with configured({HOT_KEY_SETTING: 500}):
        write_csv(sort_with_row_number(df, ["key"], ["id"], "place"), f"{tmp_path}/out")
    expected = df.toPandas().fillna(0).sort_values(["key", "id"])
    expected["place"] = expected.groupby("key").cumcount() + 1
    actual = [
        [int(value or 0) for value in record.values()]
        for record in read_csv_records(tmp_path / "out")
    ]
    assert actual == expected.values.tolist()
    assert (
        max(
            len(file.read_text().splitlines())
            for file in (tmp_path / "out").glob("part-*.csv")
        )
        < 1500
    )


@pytest.mark.parametrize(
    "n_popular, is_spread", [(0, False), (5000, True)], ids=["even", "lopsided"]
)
def test_fan_out_join_repartitions_stored_input_only_when_skewed(
    spark, configured, tmp_path, capsys, n_popular, is_spread
):
    stored_df = write_parquet(spark.range(0, 800, numPartitions=8), f"{tmp_path}/rows")
    lookup_df = spark.range(800 + n_popular).selectExpr(
        "least(id, 799) AS id", "id AS member"
    )
    with configured({HOT_KEY_SETTING: 500}):
        joined_df = fan_out_join(stored_df, lookup_df, ["id"], is_stored=True)
    joined_df.explain()
    assert count_shuffles(capsys.readouterr().out) == int(is_spread)
    assert_same_rows(joined_df, lookup_df)
