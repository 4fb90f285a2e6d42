"""Test that the revision profile shuffles releases once and counts each once, regardless of data distribution."""

from datetime import datetime

import pytest
from regimewatch.operators.skew import HOT_KEY_SETTING, build_hot_key_filter
from tests.building import month


def make_release(
    release_id: int,
    country: str | None,
    reading: float | None,
    received_day: int | None,
    indicator_name="cds_change",
) -> tuple:
    return (
        release_id,
        country,
        indicator_name,
        month(0),
        reading,
        received_day and datetime(2010, 1, received_day),
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_filter_matches_hot_key_with_few_false_positives(
    spark, configured, hot_key
):
    df = spark.range(10_000).selectExpr("id", f"if(id % 5 = 0, {hot_key}, id) AS key")
    with configured({HOT_KEY_SETTING: 1000}):
        assert build_hot_key_filter(df, ["id"]) is None
        non_hot_df = df.where(~build_hot_key_filter(df, ["key"]))
    assert (
        non_hot_df.where(f"key <=> {hot_key}").isEmpty() and non_hot_df.count() > 7800
    )
