import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from regimewatch.llm.jobs import read_corpus_table
from regimewatch.sources.storage import materialize
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    normalize_row_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir):
    edge_case_df = documents(
        spark, with_edge_case_rows([prose(80, 1), prose(30_000, 2)])
    ).withColumn("doc_id", col("doc_id") + 5000)
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, tiny_dir, "documents").unionByName(edge_case_df, True)
    )
    columns, stage_inputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage_inputs.append(normalize_row_order(docs_df.select("doc_id", "text")))
        assert docs_df.columns == columns, name
        docs_df = materialize(stage(spark, docs_df, tiny_dir))
    raw, filtered, deduplicated, decontaminated, mixed = stage_inputs

    assert set(filtered) <= {
        row for row in raw if not plain.compute_base_signals(row[1])[-1]
    }
    assert normalize_row_order(row[:1] for row in deduplicated) == normalize_row_order(
        {row[2:] for row in plain.simhash_groups(filtered)}
    )
    overlaps = plain.compute_overlap(
        deduplicated, read_stored_rows(tiny_dir, "benchmark", "item_id", "text")
    )
    assert decontaminated == [
        row for row, overlap in zip(deduplicated, overlaps) if not overlap[-1]
    ]
    assert (
        set(mixed) < set(decontaminated) < set(deduplicated) < set(filtered) < set(raw)
    )
    assert normalize_row_order(docs_df.select("doc_id", "text")) == mixed
    assert docs_df.select("shard", "slot").distinct().count() == len(mixed)


def test_run_handles_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_build_fails_fast_when_shards_exist(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    with pytest.raises(FileExistsError):
        corpus_pipeline.build(spark, f"{tmp_path}/never-read", str(tmp_path))
