"""Convert country sheets, which hold three series side by side with separate date columns, into panel rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode_outer, expr, greatest, isnull, when

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.functions.text import (
    is_blank,
    normalize_headers,
    parse_date,
    parse_number,
)
from regimewatch.operators.indicators import drop_empty_rows
from regimewatch.operators.skew import fits_broadcast, lookup_join
from regimewatch.runtime import get_target_parallelism
from regimewatch.schema import INDICATORS, PANEL_COLUMNS
from regimewatch.sources.storage import materialize

# Required sheet headers, as (date, value) pairs.
SERIES_HEADERS = (
    ("date1", "bond_yield_change"),
    ("date2", "cds_change"),
    ("date3", "deficit_change"),
)
REQUIRED_HEADERS = tuple(header for pair in SERIES_HEADERS for header in pair)
# Approximate maximum number of values per series and date that one task joins with the other series.
VALUES_PER_SALT = 64


def validate_headers(sheets: DataFrame) -> DataFrame:
    """Add ``NAME_at`` (each required header's first position, 1-based), ``missing_columns`` and ``is_valid``."""
    sheets = sheets.withColumn("headers", normalize_headers("headers"))
    sheets = with_sql(
        sheets,
        {f"{h}_at": f"int(array_position(headers, '{h}'))" for h in REQUIRED_HEADERS},
    )
    missing_exprs = ", ".join(f"if({h}_at > 0, NULL, '{h}')" for h in REQUIRED_HEADERS)
    sheets = with_sql(sheets, {"missing_columns": f"concat_ws(',', {missing_exprs})"})
    return with_sql(sheets, {"is_valid": "missing_columns = ''"})


@dataclass(frozen=True)
class Sheets:
    """Raw sheet contents as strings. ``key`` identifies a sheet in both tables."""

    headers: DataFrame
    """One row per sheet, with ``sheet_name`` and the array ``headers``."""
    rows: DataFrame
    """The sheets' rows, with ``row_no`` and the array ``cells``."""
    key: Sequence[str] = ("sheet_id",)
    has_copies: bool = True
    """Whether ``rows`` may contain duplicates. Deduplication costs a shuffle."""

    def skipped(self) -> DataFrame:
        """Return the sheets that fail header validation, with their ``missing_columns``."""
        return (
            validate_headers(self.headers)
            .where("NOT is_valid")
            .select(*self.key, "sheet_name", "missing_columns")
        )

    def orphan_rows(self) -> DataFrame:
        """Return the rows whose sheet has no record in ``headers``."""
        unmatched_keys = (
            self.rows.select(*self.key)
            .distinct()
            .join(self.headers, list(self.key), "left_anti")
        )
        return self._joined_once(materialize(unmatched_keys), self.rows.columns)

    def entries(self) -> DataFrame:
        """Unpivot valid sheets to one entry per row and series, with raw text and parsed ``obs_date`` and ``reading``."""
        valid_sheets = validate_headers(self.headers).where("is_valid")
        header_positions = valid_sheets.selectExpr(
            *self.key, "sheet_name AS country", *(f"{h}_at" for h in REQUIRED_HEADERS)
        )
        cell_exprs = [
            f"try_element_at(cells, {header}_at) AS {header}"
            for header in REQUIRED_HEADERS
        ]
        wide_df = self._joined_once(
            header_positions, [*self.key, "row_no", "country", *cell_exprs]
        )
        stack_args = ", ".join(
            f"'{value}', {date}, {value}" for date, value in SERIES_HEADERS
        )
        unpivot_expr = f"stack({len(SERIES_HEADERS)}, {stack_args}) AS (indicator_name, date_text, value_text)"
        entries = wide_df.selectExpr(*self.key, "row_no", "country", unpivot_expr)
        return entries.withColumns(
            {"obs_date": parse_date("date_text"), "reading": parse_number("value_text")}
        )

    def _joined_once(self, sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the rows to ``sheets`` and select the ``columns`` expressions, deduplicating if needed.

        Duplicates would share one salt, so they are removed before a shuffle join. A broadcast join only narrows
        the data, so in that case they are removed afterwards.
        """
        deduplicate = (lambda df: df.distinct()) if self.has_copies else (lambda df: df)
        if fits_broadcast(sheets):
            return deduplicate(
                self.rows.join(broadcast(sheets), list(self.key)).selectExpr(*columns)
            )
        return lookup_join(deduplicate(self.rows), sheets, self.key).selectExpr(
            *columns
        )


def find_rejected_entries(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-blank entries with an invalid date or number, each with the first ``reason`` that applies."""
    reason = (
        when(is_blank("date_text"), "no_date")
        .when(isnull("obs_date"), "bad_date")
        .otherwise("bad_number")
    ).alias("reason")
    rejected = entries.where(~is_blank("value_text")).where(
        "obs_date IS NULL OR reading IS NULL"
    )
    return rejected.select(
        *key, "row_no", "indicator_name", "country", "date_text", "value_text", reason
    )


def align_series(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join each sheet's three series on the exact date, dropping rows whose values are all null.

    A repeated date yields the Cartesian product of its values. Values are counted per date first. Dates with
    few values are aggregated into three short arrays and exploded; only hot dates need salted joins.
    ``entries`` is read more than once, so pass a materialized DataFrame.
    """
    dated = entries.where("obs_date IS NOT NULL").drop("date_text", "value_text")
    join_keys = [*key, "country", "obs_date"]
    count_exprs = {
        f"n_{name}": f"count_if(indicator_name = '{name}')" for name in INDICATORS
    }
    hot_dates = (
        dated.groupBy(*join_keys)
        .agg(*alias_columns(**count_exprs))
        .where(greatest(*count_exprs) > VALUES_PER_SALT)
    )
    if hot_dates.isEmpty():
        aligned = _combine_with_arrays(dated, join_keys)
    else:
        hot_dates = materialize(hot_dates)
        with_counts = lookup_join(dated, hot_dates, join_keys, "left")
        is_hot = greatest(*count_exprs).isNotNull()
        unskewed = _combine_with_arrays(with_counts.where(~is_hot), join_keys)
        aligned = unskewed.union(
            _combine_with_salted_join(
                with_counts.where(is_hot), hot_dates, join_keys
            ).select(*unskewed.columns)
        )
    return drop_empty_rows(aligned.select(*key, *PANEL_COLUMNS))


def _combine_with_arrays(entries: DataFrame, join_keys: list[str]) -> DataFrame:
    # Wrap each reading in a struct so that collect_list keeps null readings.
    array_exprs = {
        name: f"collect_list(if(indicator_name = '{name}', struct(reading), NULL)).reading"
        for name in INDICATORS
    }
    combined = entries.groupBy(*join_keys).agg(*alias_columns(**array_exprs))
    for name in INDICATORS:
        combined = combined.withColumn(name, explode_outer(name))
    return combined


def _combine_with_salted_join(
    entries: DataFrame, hot_dates: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each series to ``hot_dates`` in turn, salted according to its count ``n_NAME`` on that date."""
    combined = hot_dates
    for name in INDICATORS:
        n_salts = f"n_{name} DIV {VALUES_PER_SALT} + 1"
        salted = entries.where(f"indicator_name = '{name}'").selectExpr(
            *join_keys,
            f"pmod(xxhash64(row_no), {n_salts}) AS slice",
            f"reading AS {name}",
            "true AS is_entry",
        )
        combined = (
            combined.withColumn("slice", expr(f"explode(sequence(0, {n_salts} - 1))"))
            .repartition(
                get_target_parallelism(hot_dates.sparkSession), *join_keys, "slice"
            )
            .join(salted, [*join_keys, "slice"], "left")
            .where(f"is_entry OR n_{name} = 0")
            .drop("is_entry")
        )
    return combined
