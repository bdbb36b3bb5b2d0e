"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py <data folder> <new output folder>

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains the `labels` and `benchmark` tables. Every stage preserves all input columns and returns
an empty result for empty input. Null text is treated as an empty string, and each row is treated
as a separate document, even if its `doc_id` is null or duplicated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tuneloom.llm.decontamination import drop_contaminated
from tuneloom.llm.jaccard_join import drop_near_duplicates
from tuneloom.llm.mixing import MixtureConfig, assign_cyclic_weights, mix_sources
from tuneloom.llm.queries import toxicity_model
from tuneloom.llm.sharding import assign_shards, write_shards
from tuneloom.llm.tables import read_corpus_table
from tuneloom.llm.toxicity import drop_toxic
from tuneloom.session import build_session
from tuneloom.workspace import cleanup_scratch, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 5, 2 and 1."""
    return mix_sources(docs, MixtureConfig(assign_cyclic_weights(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, assigning all epochs of a document to the same shard."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the output shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    try:
        write_shards(run(build_session("corpus-pipeline"), args.data_dir), args.output)
    finally:
        cleanup_scratch()


if __name__ == "__main__":
    main()
