"""Helpers for defining multiple columns as SQL expressions and for handling missing values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def alias_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def with_sql(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def quoted(name: str) -> str:
    """Backtick-quote an externally supplied column name so that it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN with null. Spark would otherwise include NaN in counts and propagate it through averages."""
    return with_sql(rows, {name: f"nanvl({name}, NULL)" for name in columns})


def deterministic_random(columns: Iterable[str], seed: int) -> Column:
    """Hash the seed and column values to a uniform number from 0 to 1 that is stable across task retries."""
    return expr(
        f"xxhash64({seed}, {', '.join(map(quoted, columns))}) / pow(2, 64) + 0.5"
    )
