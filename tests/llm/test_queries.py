"""Test the corpus queries and the pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_line_dedup, test_pii
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tuneloom.llm import queries, queries_sql
from tuneloom.workspace import materialize


@pytest.fixture(scope="module")
def texts(corpus_sql):
    return {
        row["doc_id"]: row["text"] or ""
        for row in corpus_sql("FROM documents").to_pylist()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["exact_dedup", "substring_dedup", "near_duplicates", "warc_round_trip"]
)
def test_query_matches_sql(spark, corpus_dir, corpus_sql, name):
    result = getattr(queries, name)(spark, corpus_dir).toArrow()
    expected = corpus_sql(getattr(queries_sql, name.upper()))
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_line_dedup_matches_brute_force(spark, corpus_dir, texts):
    expected = [
        (
            doc_id,
            num_lines,
            num_removed,
            max([0, *(run[1] - run[0] for run in runs)]),
            sha256(kept_text),
            runs,
        )
        for doc_id, kept_text, num_lines, num_removed, runs in test_line_dedup.brute_force_line_dedup(
            texts.items(), 1
        )
    ]
    assert_same_rows(queries.line_dedup(spark, corpus_dir), expected)


def test_line_dedup_removes_single_repeated_lines(spark, tmp_path):
    rows = [(1, "footer"), (2, "footer"), (3, "intro\nfooter\nbody\nintro")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.line_dedup(spark, str(tmp_path)).select(
            "doc_id", "n_removed", "kept_sha256"
        ),
        [(1, 0, sha256("footer")), (2, 1, sha256("")), (3, 2, sha256("intro\nbody"))],
    )


def test_pii_query_matches_brute_force(spark, corpus_dir, texts):
    def build_expected_row(doc_id, text):
        spans = test_pii.brute_force_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind, _ in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in test_pii.PII_RULES]
        return doc_id, *counts, sha256(serialized_spans), serialized_spans, 0

    assert_same_rows(
        queries.personal_data(spark, corpus_dir),
        map(build_expected_row, texts, texts.values()),
    )


def test_contamination_flags_documents_quoting_benchmark_items(
    spark, corpus_dir, corpus_sql
):
    expected = corpus_sql(
        r"""SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(
            regexp_replace(d.text, '\s+', ' ', 'g'),
            regexp_replace(b.text, '\s+', ' ', 'g')[:150])"""
    )
    flagged = queries.benchmark_contamination(spark, corpus_dir).filter("contaminated")
    flagged, expected = {row.doc_id for row in flagged.collect()}, set(
        expected["doc_id"].to_pylist()
    )
    assert expected and expected <= flagged and len(flagged) <= 1.1 * len(expected)


def test_toxicity_on_held_out_labels(spark, corpus_dir):
    """Only the largest sample has enough toxic examples for most insults to occur repeatedly."""
    sf_dir = Path(corpus_dir).with_name("sf0.1")
    scores_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, str(sf_dir)))
    }
    assert len(scores_by_id) == pq.read_metadata(sf_dir / "documents.parquet").num_rows
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores_by_id.items()
    )
    confusion_matrix = Counter(
        (label["toxic"], scores_by_id[label["doc_id"]]["predicted"])
        for label in pq.read_table(sf_dir / "labels.parquet").to_pylist()
        if scores_by_id[label["doc_id"]]["held_out"]
    )
    assert confusion_matrix[1, 1] >= 3 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_source_mix_meets_word_targets(spark, corpus_dir, texts):
    plan_rows = collect_dicts(queries.source_mix(spark, corpus_dir))
    shortfalls = {}
    assert {row["doc_id"]: row["size"] for row in plan_rows} == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    for row in plan_rows:
        shortfalls[row["source"]] = (
            shortfalls.get(row["source"], row["target"]) - row["taken"]
        )
    assert max(map(abs, shortfalls.values())) <= 0.5
    assert sum(row["size"] - row["taken"] for row in plan_rows) == round(
        sum(shortfalls.values())
    )


def test_shard_sizes_are_balanced(spark, corpus_dir, texts):
    shard_loads = Counter()
    for row in collect_dicts(queries.balanced_shards(spark, corpus_dir)):
        content = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
        shard_loads[row["shard"]] += row["size"]
    text_counts = Counter(texts.values())
    max_group_bytes = max(
        count * (len(text.encode()) + 8) for text, count in text_counts.items()
    )
    assert set(shard_loads) == set(range(24))
    assert max(shard_loads.values()) <= max(
        1.01 * min(shard_loads.values()), max_group_bytes
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, corpus_sql):
    benchmark_text = corpus_sql("SELECT max(text) AS text FROM benchmark")["text"][
        0
    ].as_py()
    clean_text = generate_text("plain", 200)
    # The insults are synthetic test data.
    rows_to_drop = [
        (1, "stupid idiot, moron and loser"),
        (2, replace_words(clean_text, 7)),
        (3, f"Quiz: {benchmark_text}"),
    ]
    rows = [(0, clean_text, "a"), *rows_to_drop, *make_edge_case_rows(100)]
    docs_df, id_counts = documents(spark, rows), [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == documents(spark, []).columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    dropped_by_stage = [
        before - after for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_by_stage[:3] == [{1: 1}, {2: 1, 120: 1, None: 1}, {3: 1}]
    assert id_counts[4][0] == 3 and id_counts[5] == id_counts[4]
    assert docs_df.columns[-2:] == ["shard", "slot"]


def test_stages_handle_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus_dir).count() == 0


def test_pipeline_keeps_one_id_per_text(spark, corpus_dir, texts):
    result_rows = collect_dicts(corpus_pipeline.run(spark, corpus_dir))
    assert {row["shard"] for row in result_rows} == set(range(24))
    doc_ids = {row["doc_id"] for row in result_rows}
    assert len({texts[doc_id] for doc_id in doc_ids}) == len(doc_ids) > len(texts) / 3
