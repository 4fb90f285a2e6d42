"""Build balanced training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the data directory. Texts are never
truncated, and empty input produces empty output. Extra columns are passed through, except that the last stage's output
columns overwrite input columns of the same name.
"""

from pyspark.sql import DataFrame, SparkSession

from regimewatch.cli import main
from regimewatch.functions.columns import alias_columns
from regimewatch.llm.decontamination import drop_contaminated
from regimewatch.llm.jobs import read_corpus_table, build_shard_manifest
from regimewatch.llm.mixing import resample_sources
from regimewatch.llm.quality import calibrate_cutoffs, drop_low_quality
from regimewatch.llm.sharding import write_shards
from regimewatch.llm.simhash import SimHashSettings, drop_near_duplicates
from regimewatch.sources.storage import exists, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality checks or the cutoffs calibrated on the labels.

    Null and empty texts are dropped. Duplicate rows get the same result, and a null language forms its own stratum.
    """
    return drop_low_quality(
        docs, calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form a single group. Null ids sort last, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=2))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once per epoch that includes it.

    Null is treated as a separate source. Null and empty texts have zero tokens, and duplicate rows are sampled together.
    """
    return resample_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a slot.

    Null and empty texts form a single group and count as 16 bytes per row. Rows with null or duplicate ids each get a slot.
    """
    return build_shard_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run all stages, write one Parquet directory per shard under ``out_dir/shards``, and return the shard sizes."""
    if exists(spark, shards_path := f"{out_dir}/shards"):
        raise FileExistsError(
            f"{shards_path} already exists; choose another output folder."
        )
    sharded = run(spark, data_dir)
    write_shards(sharded, shards_path)
    return (
        sharded.groupBy("shard")
        .agg(*alias_columns(n_documents="count(*)", n_bytes="sum(size)"))
        .orderBy("shard")
    )


if __name__ == "__main__":
    main(jobs={"build": build})
