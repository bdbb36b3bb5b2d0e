"""Test word hashing, materialized blocks, prefix sums and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, xxhash64

from tests.llm.support import documents, generate_text, words
from tests.support.compare import collect_dicts
from tests.support.sessions import configured
from tuneloom.llm.blocks import materialize_blocks
from tuneloom.llm.components import connected_components, find_local_roots
from tuneloom.llm.groups import with_prefix_sum
from tuneloom.llm.words import split_words
from tuneloom.workspace import materialize

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\xa0\0aaaaaaaaaaaabé😀", max_size=80)
)


@settings(database=None, deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = split_words(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert np.diff(tokenized.offsets).tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_block_size_is_bounded_and_text_is_never_shuffled(spark):
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(200)]
    blocks = materialize_blocks(
        documents(spark, rows).select("doc_id", "text"), block_bytes=10_000
    )
    messages_df = materialize(
        blocks.rows.filter("doc_id % 4 = 1").select("block", "row")
    )

    def count_rows(texts, messages):
        return {"texts": [len(texts)], "letters": [len(messages)]}

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_blocks = blocks.without(messages_df.filter("row % 2 = 0"))
        counts_df = filtered_blocks.visit(
            count_rows, "texts int, letters int", messages_df
        )
        plan = spark._jvm.PythonSQLUtils.explainString(
            counts_df._jdf.queryExecution(), "formatted"
        )
        counts = collect_dicts(counts_df)
    shuffles = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert shuffles and not any("text#" in node for node in shuffles)
    assert max(row["texts"] for row in counts) <= 6
    assert (
        sum(row["texts"] for row in counts)
        == 200 - messages_df.filter("row % 2 = 0").count()
    )
    expected_message_count = messages_df.join(
        filtered_blocks.rows, "block", "left_semi"
    ).count()
    assert sum(row["letters"] for row in counts) == expected_message_count > 40


def test_prefix_sums_accumulate_across_ranges(spark):
    df = spark.range(3000).select("id", least(col("id") % 9, lit(2)).alias("key"))
    df = df.withColumn("position", xxhash64("id"))
    running_totals = {}
    result_rows = collect_dicts(
        with_prefix_sum(df, "key", col("position"), [], "id", "before")
    )
    for row in sorted(result_rows, key=lambda row: row["position"]):
        assert row["before"] == running_totals.get(row["key"], 0)
        running_totals[row["key"]] = row["before"] + row["id"]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((90, leaf) for leaf in range(50, 90)), (95, 95)]
    expected = {node: 0 for node in range(1, 40)} | {node: 50 for node in range(51, 91)}
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == expected
    roots = find_local_roots(100, *np.array(edges).T)
    assert {node: root for node, root in enumerate(roots) if node != root} == expected
