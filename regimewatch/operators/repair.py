"""Missing-value imputation for indicator series. Only nulls count as missing; other values are never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.operators.indicators import drop_empty_rows
from regimewatch.operators.quantiles import exact_quantiles
from regimewatch.operators.series import OrderedSeries
from regimewatch.operators.skew import lookup_join
from regimewatch.schema import INDICATORS
from regimewatch.sources.storage import materialize


def repair_missing_values(
    series: OrderedSeries, columns: Sequence[str] = INDICATORS
) -> OrderedSeries:
    """Apply the default imputation: interpolate by row position, then drop rows where all ``columns`` are null.

    A subsequent median fill would have no effect, since nulls remain only in series that are entirely null.
    """
    return interpolate_by_position(series, columns).transform(drop_empty_rows, columns)


def interpolate_by_position(
    series: OrderedSeries, columns: Sequence[str] = INDICATORS
) -> OrderedSeries:
    """Interpolate as if the rows were evenly spaced."""
    interpolated = interpolate(series.with_position("_position"), "_position", columns)
    return interpolated.transform(lambda df: df.drop("_position"))


def interpolate(
    series: OrderedSeries, axis: str, columns: Sequence[str] = INDICATORS
) -> OrderedSeries:
    """Fill nulls by linear interpolation between the nearest non-null values along the numeric expression ``axis``.

    Leading and trailing nulls take the nearest value. If both neighbours share an ``axis`` value, the earlier is used.
    """
    point_exprs = {f"{c}_y": c for c in columns} | {
        f"{c}_x": f"if({c} IS NULL, NULL, {axis})" for c in columns
    }
    prev_exprs = {f"_{name}0": expr for name, expr in point_exprs.items()}
    next_exprs = {f"_{name}1": expr for name, expr in point_exprs.items()}

    def build_fill_expr(column: str) -> str:
        x0, y0, x1, y1 = (
            f"_{column}_{coordinate}" for coordinate in ("x0", "y0", "x1", "y1")
        )
        return f"coalesce({column}, {y0} + try_divide(({y1} - {y0}) * ({axis} - {x0}), {x1} - {x0}), {y0}, {y1})"

    return series.with_nearest(prev_exprs, next_exprs).transform(
        lambda df: with_sql(df, {c: build_fill_expr(c) for c in columns}).drop(
            *prev_exprs, *next_exprs
        )
    )


def forward_fill(
    series: OrderedSeries,
    columns: Sequence[str] = INDICATORS,
    date_col: str = "obs_date",
) -> OrderedSeries:
    """Fill nulls with the last non-null value and add ``stalest_days``, the age of the row's oldest value."""
    values = {f"_{c}_value": c for c in columns}
    dates = {f"_{c}_date": f"if({c} IS NULL, NULL, {date_col})" for c in columns}
    fill_exprs = dict(zip(columns, values)) | {
        "stalest_days": f"datediff({date_col}, least({', '.join(dates)}, NULL))"
    }
    return series.with_nearest(values | dates).transform(
        lambda df: with_sql(df, fill_exprs).drop(*values, *dates)
    )


def fill_median(
    panel_df: DataFrame, columns: Sequence[str] = INDICATORS, key_col: str = "country"
) -> DataFrame:
    """Fill nulls with the column's exact median within each ``key_col`` group."""
    long_df = panel_df.unpivot([key_col], list(columns), "_column", "_value")
    medians_df = exact_quantiles(
        long_df, [key_col, "_column"], "_value", {"_median": 0.5}
    )
    pivot_aggs = {
        f"_median_{c}": f"max(if(_column = '{c}', _median, NULL))" for c in columns
    }
    joined_df = lookup_join(
        panel_df,
        materialize(medians_df.groupBy(key_col).agg(*alias_columns(**pivot_aggs))),
        [key_col],
        "left",
    )
    return with_sql(
        joined_df, {c: f"coalesce({c}, _median_{c})" for c in columns}
    ).select(*panel_df.columns)


def resample_monthly(
    panel_df: DataFrame, columns: Sequence[str] = INDICATORS
) -> OrderedSeries:
    """Resample to monthly means from each country's first month to its last. Missing months get null values."""
    dated_df = panel_df.where("obs_date IS NOT NULL").withColumn(
        "month_start", trunc("obs_date", "month")
    )
    mean_aggs = {c: f"avg({c})" for c in columns}
    monthly_df = dated_df.groupBy("country", "month_start").agg(
        *alias_columns(n_rows="count(*)", **mean_aggs)
    )
    series = OrderedSeries(monthly_df, ["country"], ["month_start"])
    months_to_next = f"coalesce(int(months_between(lead(month_start) {series.over()}, month_start)), 1)"

    def add_missing_months(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_ahead", F.expr("explode(sequence(0, _gap - 1))")
        ).selectExpr(
            "country",
            "add_months(month_start, _ahead) AS month_start",
            "if(_ahead = 0, n_rows, 0) AS n_rows",
            *(f"if(_ahead = 0, {c}, NULL) AS {c}" for c in columns),
        )

    return series.with_windows({"_gap": months_to_next}, after=1).transform(
        add_missing_months
    )
