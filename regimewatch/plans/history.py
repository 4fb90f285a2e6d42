"""Jobs that aggregate the score history by year, month and regime."""

from pyspark.sql import DataFrame, SparkSession

from regimewatch.operators import reports, timelines
from regimewatch.operators.sampling import sample_per_group
from regimewatch.operators.series import OrderedSeries, build_country_series
from regimewatch.schema import FOCUS_COUNTRY
from regimewatch.sources.csv_tables import write_csv
from regimewatch.sources.storage import resolve_output_folder
from regimewatch.sources.tables import read_dated_scores, read_table

SCATTER_POINTS_PER_REGIME = 500


def score_series(spark: SparkSession, data_dir: str) -> OrderedSeries:
    """Return the dated scores as one chronologically ordered series per country."""
    return build_country_series(
        read_table(spark, data_dir, "score_history"), "score_id"
    )


def yearly_crisis_trend(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Compute the mean crisis probability per year for one country."""
    return reports.yearly_trend(read_dated_scores(spark, data_dir), country)


def country_year_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate mean crisis probability by country and year. Writes ``matrix``, with a column per year."""
    out = resolve_output_folder(spark, "country_year_matrix", out_dir)
    grid, years = reports.build_year_grid(
        reports.compute_yearly_means(read_dated_scores(spark, data_dir))
    )
    write_csv(
        reports.pivot_years(grid, years, "mean_prob"),
        f"{out}/matrix",
        order=["country"],
    )
    return grid.na.fill({"n_rows": 0})


def worst_risk_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest risk level for each country and year."""
    return reports.build_worst_risk_grid(read_dated_scores(spark, data_dir))


def monthly_stress_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries at each risk level per month to detect global stress."""
    return reports.compute_stress_breadth(
        read_dated_scores(spark, data_dir), "score_id"
    )


def approx_countries_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of countries at each risk level, per year and overall."""
    return reports.count_countries_per_risk_level(read_dated_scores(spark, data_dir))


def regime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observation count and mean shocks for each regime."""
    return reports.summarize_regimes(read_table(spark, data_dir, "score_history"))


def regime_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bond shock, CDS shock and regime of every observation, for the full scatter plot."""
    return reports.regime_points(
        read_table(spark, data_dir, "score_history"), "score_id"
    )


def regime_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regime of every dated observation by country and date, for the timeline chart."""
    return reports.regime_timeline(read_dated_scores(spark, data_dir), "score_id")


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each country's spells (consecutive observations in the same regime)."""
    return timelines.find_regime_spells(score_series(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regime transition probabilities, pooled across all countries."""
    return timelines.compute_regime_transitions(score_series(spark, data_dir))


def regime_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by how often the next regime equals the current one."""
    return timelines.persistence(score_series(spark, data_dir))


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warning lead time for each crisis onset: how long the crisis probability was elevated before it."""
    onsets = timelines.compute_lead_times(score_series(spark, data_dir))
    return onsets.select(
        "score_id", "country", "obs_date", "n_warning_rows", "warned_from", "lead_days"
    )


def regime_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin bond and CDS shocks into a 2D grid and count the observations per regime and cell."""
    return reports.build_scatter_grid(read_table(spark, data_dir, "score_history"))


def regime_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SCATTER_POINTS_PER_REGIME
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` points per regime, so rare regimes stay visible in a scatter plot."""
    points = read_table(spark, data_dir, "score_history").select(
        "score_id", "regime", "bond_dev", "cds_dev"
    )
    return sample_per_group(points, "regime", "score_id", size)
