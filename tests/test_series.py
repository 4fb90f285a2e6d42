"""Test that series splitting and key salting do not change window, rank, quantile or join results."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from regimewatch.operators.series import OrderedSeries, with_rank
from regimewatch.operators.skew import (
    HOT_KEY_SETTING,
    lookup_join,
    get_hot_key_split_size,
)
from regimewatch.sources.literals import create_local_df
from tests.comparing import assert_same_rows, column


def make_skewed_df(spark, n_rows=30_000):
    """Create a DataFrame in which a third of the rows share the same key and day."""
    return spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "if(id % 3 = 0, 0, id) AS day", "id"
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    series=st.lists(
        st.lists(st.none() | st.integers(-9, 9), min_size=13, max_size=60),
        min_size=1,
        max_size=3,
    ),
    hot_rows=st.integers(1, 12),
)
def test_split_series_match_brute_force(spark, configured, series, hot_rows):
    rows = [
        (key, position, value)
        for key, values in enumerate([*series, [5]])
        for position, value in enumerate(values)
    ]
    df = create_local_df(spark, rows, "key int, place int, value int").repartition(3)
    with configured({HOT_KEY_SETTING: hot_rows}):
        split_series = OrderedSeries.of(df, ["key"], ["place"])
        windows = {
            "trailing": f"sum(value) {split_series.over(preceding=5)}",
            "second_next": f"lead(value, 2) {split_series.over()}",
        }
        result = split_series.with_windows(windows, before=5, after=2).with_nearest(
            {"back": "value"}, {"ahead": "value"}
        )
        result = result.with_sums("place", running="so_far", total="in_all").to_frame()

    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        values = [row[2] for row in group]
        running_sums = list(accumulate(range(len(values))))
        for position in range(len(values)):
            frame = [
                value
                for value in values[max(0, position - 5) : position + 1]
                if value is not None
            ]
            scans = (values[position::-1], values[position:])
            prev_non_null, next_non_null = (
                next((value for value in scan if value is not None), None)
                for scan in scans
            )
            second_next = (values + [None, None])[position + 2]
            trailing_sum = sum(frame) if frame else None
            expected.append(
                (
                    key,
                    position,
                    trailing_sum,
                    second_next,
                    prev_non_null,
                    next_non_null,
                    running_sums[position],
                    running_sums[-1],
                )
            )
    assert split_series.is_cut
    columns = ["key", "place", *windows, "back", "ahead", "so_far", "in_all"]
    assert sorted(map(tuple, result.select(*columns).collect())) == expected


def test_hot_key_series_is_split_even_within_one_day(spark, configured):
    with configured({HOT_KEY_SETTING: 2000}):
        series = OrderedSeries.of(make_skewed_df(spark), ["key"], ["day", "id"])
        segment_sizes_df = (
            series.rows.unionByName(series.cut_rows).groupBy("key", "_segment").count()
        )
        assert segment_sizes_df.selectExpr(
            "max(count) <= 2000", "sum(count)"
        ).first() == (True, 30_000)
        assert segment_sizes_df.where("key >= 0 AND _segment > 0").count() < 5
        assert (
            series.with_position("place")
            .to_frame()
            .where("key = -1 AND place <> id / 3 + 1")
            .isEmpty()
        )


def test_short_series_are_not_split(spark):
    assert get_hot_key_split_size(make_skewed_df(spark), ["key"]) is None
    assert get_hot_key_split_size(make_skewed_df(spark).limit(0), ["key"]) is None


def test_default_threshold_detects_hot_key_in_large_table(spark):
    assert (
        get_hot_key_split_size(make_skewed_df(spark, 30_000_000), ["key"]) <= 2_000_000
    )


def test_global_row_numbers_and_ranks_have_no_gaps(spark, as_if_huge):
    df = make_skewed_df(spark, 900)
    numbered_df = OrderedSeries.of(df, ["key"], ["day", "id"]).numbered_overall("line")
    assert column(numbered_df, "line", "key", "day", "id") == list(range(1, 901))
    ranked_df = with_rank(df, "rank", highest="key", tie_break="id")
    assert column(ranked_df, "id", "rank") == [
        row.id for row in sorted(df.collect(), key=lambda r: (-r.key, r.id))
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = make_skewed_df(spark, 900).selectExpr("nullif(key, 7) AS key", "id")
    lookup_df = create_local_df(
        spark,
        [(-1, "a"), (-1, "b"), (1, "c"), (None, "d"), (9999, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )
