"""Date parsing with inference of the day/month order."""

from pyspark.sql import DataFrame

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.functions.text import parse_date
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.storage import materialize

_YEAR_LAST_PATTERN = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})\z"


def with_inferred_dates(df: DataFrame, file_key: str) -> DataFrame:
    """Parse ``date_text`` into ``obs_date`` and record the parsing outcome in ``date_status``.

    Year-last dates use one day/month order per file: whichever yields more valid dates. Ties default to month-first
    with status ``assumed``. ``df`` is scanned twice, so pass a materialized DataFrame.
    """

    def reorder_date_sql(replacement: str) -> str:
        regex_args = f"trim(date_text), r'{_YEAR_LAST_PATTERN}'"
        return f"IF(rlike({regex_args}), regexp_replace({regex_args}, '{replacement}'), NULL)"

    date_exprs = {
        "year_first": "trim(date_text)",
        "month_first": reorder_date_sql("$4-$1-$3"),
        "day_first": reorder_date_sql("$4-$3-$1"),
    }
    candidates = with_sql(df, date_exprs).withColumns(
        {name: parse_date(name) for name in date_exprs}
    )
    format_stats = candidates.groupBy(file_key).agg(
        *alias_columns(day_lead="count(day_first) - count(month_first)")
    )
    joined = lookup_join(candidates, materialize(format_stats), [file_key])
    parsed = with_sql(
        joined,
        {"obs_date": "coalesce(year_first, IF(day_lead > 0, day_first, month_first))"},
    )
    status_expr = """CASE
        WHEN coalesce(trim(date_text), '') = '' THEN 'blank'
        WHEN obs_date IS NULL THEN 'unreadable'
        WHEN year_first IS NOT NULL THEN 'year_first'
        WHEN day_lead > 0 THEN 'day_first'
        WHEN day_lead < 0 THEN 'month_first'
        ELSE 'assumed' END"""
    return with_sql(parsed, {"date_status": status_expr}).drop(*date_exprs, "day_lead")
