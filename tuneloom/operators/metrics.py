"""Ranking metrics computed from the rank of each held-out track."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline_outer,
    lit,
    log2,
    struct,
    when,
)

CUTOFFS = (5, 10, 20)


def ranking_metrics(cases_df: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Compute hit rate and mean NDCG at each cutoff `k` from each case's 1-based `positive_rank`.

    Each case has one relevant track, so its ideal DCG is 1. Both metrics are null for empty input.
    """
    rank = col("positive_rank")
    metrics_at_k = (
        struct(
            lit(k).alias("k"),
            count("*").alias("cases"),
            avg((rank <= k).cast("double")).alias("hit_rate"),
            avg(when(rank <= k, 1 / log2(rank + 1)).otherwise(0.0)).alias("ndcg"),
        )
        for k in cutoffs
    )
    return cases_df.agg(array(*metrics_at_k).alias("metrics")).select(
        inline_outer("metrics")
    )
