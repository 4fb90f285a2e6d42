"""Indicator column detection, null filtering and output sort order for panels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from regimewatch.schema import INDICATOR_BY_ROLE, INDICATORS, KEYWORDS_BY_ROLE


def find_indicator_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each indicator to the first column whose name contains one of its keywords; raise if none matches."""
    column_by_indicator = {}
    for role, keywords in KEYWORDS_BY_ROLE.items():
        matches = [
            name
            for name in columns
            if any(keyword in name.lower() for keyword in keywords)
        ]
        if not matches:
            raise ValueError(
                f"No {role} column: none of {list(columns)} contains {' or '.join(keywords)}."
            )
        column_by_indicator[INDICATOR_BY_ROLE[role]] = matches[0]
    return column_by_indicator


def drop_empty_rows(panel: DataFrame, columns: Sequence[str] = INDICATORS) -> DataFrame:
    """Drop rows where all of ``columns`` are null or NaN."""
    return panel.na.drop("all", subset=list(columns))


def drop_incomplete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    # Unlike na.drop, separate IS NOT NULL predicates can be pushed down to the scan.
    return rows.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def panel_sort_keys(
    *tiebreakers: str, newest_first: bool = False
) -> list[Column | str]:
    """Return the sort keys for a stored table: country, then date with nulls last, then any tiebreakers."""
    date_order = desc_nulls_last if newest_first else asc_nulls_last
    return ["country", date_order("obs_date"), *map(asc_nulls_last, tiebreakers)]
