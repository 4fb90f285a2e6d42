"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from regimewatch.sources.literals import create_local_df

# Names that collide with the operators' internal columns, plus some that need escaping in SQL.
CONFLICTING_COLUMN_NAMES = (
    "id key input_row count _salt root level stratum words size shard slot group draw lane block epoch n_words "
    "n_tokens fingerprint kept blob_id secrets licenses personal_data confidence page a.b `tick"
).split()


def prose(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate text of random alphabetic words of realistic length."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size) + 10_000) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "etaoinshrd"))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs or from plain texts, which use their index as the id."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_df(spark, records, "doc_id bigint, text string").coalesce(2)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to the texts and append null and blank texts, null ids, a duplicate row and a duplicate id."""
    rows = list(enumerate([*texts, None, "", " \t\n"]))
    return [
        *rows,
        (None, texts[0]),
        (None, texts[-1]),
        (None, None),
        rows[0],
        (1, texts[-1]),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES`` not already present, plus a map column."""
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("settings"))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without Spark."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def normalize_row_order(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison. Rows may contain nulls."""
    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=repr,
    )
