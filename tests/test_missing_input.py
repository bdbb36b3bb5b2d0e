"""Empty tables produce empty or zero-valued results; missing tables raise an error."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tuneloom.plans.listing import get_builtin_queries

QUERIES = get_builtin_queries()
EXPECTED_WITHOUT_INPUT = {
    "ingest_stats": [(0, 0, 0, 0, 0)],
    "play_count_stats": [(0, 0, 0, 0, None, None, None, None)],
    "interaction_quality_profile": [
        (source, 0, 0, 0, 0, None) for source in ("listens", "derived", "full")
    ],
    "approx_listen_stats": [("all", 0, 0, 0, 0)],
    "model_loss": [(0, 0, None, None, None)],
    "ranking_metrics_full": [(k, 0, None, None) for k in (5, 10, 20)],
    "ranking_metrics_sampled": [(k, 0, None, None) for k in (5, 10, 20)],
    "ingest_listen_archives": [],
    "etl_listens_to_training_set": [],
    "training_samples": [],
    "approx_play_count_quantiles": [],
    "export_training_metrics": [],
    "popular_fallback": [],
    "serve_requests_with_cache": [],
    "stream_analytics_log": [],
    "daily_analytics_report": [],
    "discover_raw_schemas": [],
}


@pytest.mark.parametrize("name", ["implicit_ratings", "stream_decode_events"])
def test_missing_table_raises(spark, tmp_path, name):
    with pytest.raises((AnalysisException, FileNotFoundError), match=r"\.parquet"):
        QUERIES[name](spark, str(tmp_path))
