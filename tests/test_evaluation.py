"""Tests for the saved model's losses, ranks and metrics, and for replaying training logs."""

import math

import numpy as np
import pytest

from tests.support.compare import assert_same_rows
from tuneloom.model.catalogue import Catalogue
from tuneloom.model.store import read_model_tables
from tuneloom.operators.metrics import ranking_metrics
from tuneloom.sources.tables import read_table
from tuneloom.workspace import create_small_dataframe


def test_ranking_metrics_on_known_ranks_and_empty_input(spark):
    rows = [{"positive_rank": rank} for rank in (1, 3, 7, 21)]
    ranks_df = create_small_dataframe(spark, rows, "positive_rank int")
    assert_same_rows(
        ranking_metrics(ranks_df, [5, 10]), [(5, 4, 0.5, 0.375), (10, 4, 0.75, 11 / 24)]
    )
    assert_same_rows(
        ranking_metrics(ranks_df.filter("false"), [5]), [(5, 0, None, None)]
    )
