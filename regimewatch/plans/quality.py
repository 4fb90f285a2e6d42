"""Data quality jobs that profile the panel and the feed before modelling."""

from pyspark.sql import DataFrame, SparkSession

from regimewatch.functions.columns import nan_to_null
from regimewatch.operators.feed import revision_profile
from regimewatch.operators.profiling import (
    attrition,
    calendar_audit,
    describe,
    missing_values,
)
from regimewatch.operators.quantiles import approximate_quartiles
from regimewatch.plans.scoring import shock_scores
from regimewatch.sources.tables import read_panel, read_table


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the panel's row count and the missing value count for each column."""
    return missing_values(read_panel(spark, data_dir))


def describe_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each indicator over the whole panel."""
    return describe(read_panel(spark, data_dir))


def audit_panel_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each country's series is monthly, with no missing months or duplicate dates."""
    return calendar_audit(read_panel(spark, data_dir))


def country_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's row count at every stage up to scoring, and the reason if it has no scored rows."""
    return attrition(read_panel(spark, data_dir), shock_scores(spark, data_dir))


def approx_indicator_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the raw feed for each country and indicator."""
    feed = nan_to_null(read_table(spark, data_dir, "indicator_feed"), ["reading"])
    return approximate_quartiles(feed, ["country", "indicator_name"], "reading")


def feed_revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-release delay and revision size statistics for each indicator."""
    return revision_profile(read_table(spark, data_dir, "indicator_feed"))
