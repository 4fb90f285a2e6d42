"""Helpers for passing input rows through an operator, regardless of column names or duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    to_json,
    xxhash64,
)

from regimewatch.functions.columns import quoted

INPUT_ROW_COL = "input_row"


def column(name: str) -> Column:
    """Return the column with this literal name, quoting any special characters."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return concat_ws(
        ":", column(id_col).cast("string"), F.hex(xxhash64(text_or_empty(text_col)))
    )


def group_key(*names: str) -> Column:
    """Build a null-safe composite join key from the given columns."""
    return to_json(
        array(*(column(name).cast("string") for name in names)).cast("array<string>")
    )


def pack_input_columns(
    df: DataFrame, input_cols: Sequence[str] | None = None, **working_cols: Column
) -> DataFrame:
    """Pack the input columns into one struct to avoid name collisions with an operator's working columns."""
    input_struct = (
        struct("*") if input_cols is None else struct(*map(column, input_cols))
    )
    return df.select(
        input_struct.alias(INPUT_ROW_COL),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``pack_input_columns`` and append the result columns, overwriting input columns with the same name."""
    overwritten_cols = {name.lower() for name in result_cols}
    input_cols = [
        name
        for name in df.schema[INPUT_ROW_COL].dataType.names
        if name.lower() not in overwritten_cols
    ]
    return df.select(
        *(col(INPUT_ROW_COL).getField(name).alias(name) for name in input_cols),
        *result_cols,
    )


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions, evaluating each only once per row.

    The optimizer may inline a projected expression into a filter or a lambda, where it would be re-evaluated for
    every array element. Wrapping the expressions in a generator prevents this.
    """
    fields_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields_sql})))")
