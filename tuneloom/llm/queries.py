"""Audit queries that run each corpus operator on its full table with production settings.

Every query takes a Spark session and a data directory. For operators that rewrite text, the query
reports a digest of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    trim,
)

from tuneloom.llm import warc
from tuneloom.llm.decontamination import find_contamination
from tuneloom.llm.exact_dedup import find_exact_duplicates
from tuneloom.llm.jaccard_join import find_near_duplicates
from tuneloom.llm.line_dedup import remove_repeated_lines
from tuneloom.llm.mixing import MixtureConfig, assign_cyclic_weights, plan_mix
from tuneloom.llm.pii import PII_KINDS, find_pii
from tuneloom.llm.sharding import assign_shards, record_bytes
from tuneloom.llm.substring_dedup import remove_repeated_passages
from tuneloom.llm.tables import read_corpus_table
from tuneloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tuneloom.llm.words import collapse_whitespace, text_or_empty
from tuneloom.workspace import materialize, new_scratch_path


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's runs of duplicate lines and a digest of the remaining text."""
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_lines=1
    )
    longest_run = array_max(transform("runs", lambda run: run["end"] - run["start"]))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed",
        coalesce(longest_run, lit(0)).cast("bigint").alias("longest_run"),
        sha2("text", 256).alias("kept_sha256"),
        "runs",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document, with cyclic source weights 5, 2, 1 and up to 3 epochs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(documents, MixtureConfig(assign_cyclic_weights(documents)))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, formatted as "kind:start:end".

    The per-kind counts and `base_sha256` cover only spans found in the raw text. `spans` also
    includes obfuscated spans, which are counted in `n_disguised`.
    """

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(raw_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    raw_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(raw_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (size("spans") - size(raw_spans)).cast("bigint").alias("n_disguised"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row kept among each document's exact duplicates, after collapsing whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because size-based sharding does not
    guarantee where a row would be assigned if another shard were added.
    """
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        sha2(text_or_empty(), 256).alias("digest"),
    )
    assigned = assign_shards(
        materialize(doc_stats), group=col("digest"), size=col("size")
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word runs that also occur under a smaller id; report word counts and a digest."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component (Jaccard >= 0.75 on 5-word shingles)."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id", "n_shingles", "component_id", "component_size", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 25% `held_out` split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report how each page was stored."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    with_size = records.withColumn("payload_bytes", length("payload").cast("bigint"))
    metadata = materialize(
        with_size.drop("payload", "headers", "path", "offset", "url")
    )
    return warc.resolve_revisits(metadata, "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir` that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
