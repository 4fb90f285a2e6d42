"""Aggregate reports on scored observations by year, month and regime. Time-based reports expect non-null dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, when

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.functions.risk import ALL_LEVELS, RISK_LEVELS, risk_level, severity
from regimewatch.operators.alerts import with_risk_level
from regimewatch.operators.indicators import panel_sort_keys
from regimewatch.schema import CRISIS_REGIME, SHOCKS
from regimewatch.sources.storage import materialize

SCATTER_CELL_WIDTH = 0.25
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_yearly_means(scores_df: DataFrame) -> DataFrame:
    """Return the row count and mean crisis probability per country and calendar year."""
    grouped = scores_df.groupBy("country", *alias_columns(obs_year="year(obs_date)"))
    return grouped.agg(*alias_columns(n_rows="count(*)", mean_prob="avg(crisis_prob)"))


def yearly_trend(scores_df: DataFrame, country: str) -> DataFrame:
    """Return the yearly means for one country."""
    return compute_yearly_means(scores_df.where(col("country") == country)).drop(
        "country"
    )


def build_year_grid(yearly_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return a dense country-by-year grid, with nulls for missing combinations, and the list of observed years."""
    yearly_df = materialize(yearly_df)
    # The collected list and each country's map stay small: at most one entry per calendar year.
    years = yearly_df.selectExpr("sort_array(collect_set(obs_year))").collect()[0][0]
    metric_cols = ", ".join(yearly_df.drop("country", "obs_year").columns)
    year_map_agg = alias_columns(
        by_year=f"map_from_entries(collect_list(struct(obs_year, struct({metric_cols}))))"
    )
    explode_years_expr = (
        f"explode(CAST(array({', '.join(map(str, years))}) AS ARRAY<INT>)) AS obs_year"
    )
    grid_df = (
        yearly_df.groupBy("country")
        .agg(*year_map_agg)
        .selectExpr("*", explode_years_expr)
    )
    return (
        grid_df.selectExpr(
            "country", "obs_year", "inline_outer(array(by_year[obs_year]))"
        ),
        years,
    )


def pivot_years(grid_df: DataFrame, years: list[int], value_col: str) -> DataFrame:
    """Pivot a year grid for display, with one row per country and one column per year."""
    return (
        grid_df.groupBy("country").pivot("obs_year", years).agg(first(value_col))
        if years
        else grid_df.select("country")
    )


def build_worst_risk_grid(
    scores_df: DataFrame, fill: str | None = RISK_LEVELS[0]
) -> DataFrame:
    """Return the highest risk level per country and year. Years without data get ``fill`` and ``has_data`` false."""
    peaks_df = scores_df.groupBy(
        "country", *alias_columns(obs_year="year(obs_date)")
    ).agg(*alias_columns(peak="max(crisis_prob)"))
    grid_df = with_sql(build_year_grid(peaks_df)[0], {"has_data": "peak IS NOT NULL"})
    grid_df = grid_df.withColumn(
        "risk_level", when(col("has_data"), risk_level("peak")).otherwise(fill)
    )
    return grid_df.select(
        "country", "obs_year", severity().alias("severity"), "risk_level", "has_data"
    )


def compute_stress_breadth(scores_df: DataFrame, tiebreak_col: str) -> DataFrame:
    """Count countries per month and risk level, using only each country's latest observation in the month."""
    month_end_df = (
        scores_df.groupBy(
            "country", *alias_columns(month_start="trunc(obs_date, 'month')")
        )
        .agg(
            *alias_columns(
                closing=f"max(struct(obs_date, {tiebreak_col}, crisis_prob, regime))"
            )
        )
        .select("month_start", "closing.*")
    )
    count_aggs = {
        f"n_{level.lower()}": f"count_if(risk_level = '{level}')"
        for level in RISK_LEVELS
    }
    mean_aggs = {
        "crisis_share": f"avg(int(regime = {CRISIS_REGIME}))",
        "mean_prob": "avg(crisis_prob)",
    }
    return (
        with_risk_level(month_end_df)
        .groupBy("month_start")
        .agg(*alias_columns(n_countries="count(*)", **count_aggs, **mean_aggs))
    )


def count_countries_per_risk_level(scores_df: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct country counts per year and risk level.

    One HyperLogLog sketch is built per year and risk level. Totals, labelled ``ALL``, merge those sketches.
    """
    # Hash the country names because the sketch ignores empty strings.
    sketch_aggs = alias_columns(
        n_rows="count(*)", sketch=f"hll_sketch_agg(xxhash64(country), {_SKETCH_BITS})"
    )
    sketches_df = (
        with_risk_level(scores_df)
        .groupBy(*alias_columns(obs_year="year(obs_date)"), "risk_level")
        .agg(*sketch_aggs)
    )
    merge_aggs = alias_columns(
        n_rows="sum(n_rows)", n_countries="hll_sketch_estimate(hll_union_agg(sketch))"
    )
    return (
        sketches_df.cube("obs_year", "risk_level")
        .agg(*merge_aggs)
        .selectExpr(
            "string(obs_year) AS year_label", "risk_level", "n_rows", "n_countries"
        )
        .na.fill(ALL_LEVELS)
    )


def summarize_regimes(scores_df: DataFrame) -> DataFrame:
    """Return each regime's frequency rank, row count, row share, mean shocks and mean crisis probability."""
    mean_aggs = {f"mean_{shock}": f"avg({shock})" for shock in SHOCKS} | {
        "mean_prob": "avg(crisis_prob)"
    }
    regimes_df = scores_df.groupBy("regime").agg(
        *alias_columns(n_rows="count(*)", **mean_aggs)
    )
    # Unpartitioned windows are safe here because there is only one row per regime.
    rank_expr = "row_number() OVER (ORDER BY n_rows DESC, regime) AS frequency_rank"
    return regimes_df.selectExpr(
        "regime",
        rank_expr,
        "n_rows",
        "n_rows / sum(n_rows) OVER () AS row_share",
        *mean_aggs,
    )


def regime_points(scores_df: DataFrame, id_col: str) -> DataFrame:
    """Select each observation's bond shock, CDS shock and regime for a scatter plot."""
    return scores_df.select(id_col, "country", "bond_dev", "cds_dev", "regime")


def regime_timeline(scores_df: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return each observation's regime, sorted by country and date."""
    return scores_df.select(tiebreak_col, "country", "obs_date", "regime").orderBy(
        *panel_sort_keys(tiebreak_col)
    )


def build_scatter_grid(
    scores_df: DataFrame, cell_width: float = SCATTER_CELL_WIDTH
) -> DataFrame:
    """Bin the bond and CDS shocks into square cells and return each regime's row count and share per cell."""
    cell_cols = alias_columns(
        bond_cell=f"floor(bond_dev / {cell_width}D)",
        cds_cell=f"floor(cds_dev / {cell_width}D)",
    )
    counts_df = scores_df.groupBy("regime", *cell_cols).agg(
        *alias_columns(n_rows="count(*)")
    )
    return with_sql(
        counts_df,
        {"cell_share": "n_rows / sum(n_rows) OVER (PARTITION BY bond_cell, cds_cell)"},
    )
