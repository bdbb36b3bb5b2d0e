"""Tests for the intermediate results stored by a micro-batch."""

from tests.support.compare import assert_same_rows
from tuneloom.sources import files
from tuneloom.streaming.batches import MicroBatch


def test_release_deletes_only_files_stored_by_that_batch(spark):
    first_batch, second_batch = (
        MicroBatch(spark.range(3), batch_id, f"batch-{batch_id}")
        for batch_id in range(2)
    )
    first_df = first_batch.store(first_batch.rows)
    second_df = second_batch.store(second_batch.rows)
    paths = first_df.inputFiles()
    assert paths and all(files.exists(spark, path) for path in paths)
    assert first_batch.store(first_batch.rows.filter("false")).count() == 0

    first_batch.release()
    assert not any(files.exists(spark, path) for path in paths)
    assert_same_rows(second_df, second_batch.rows)
    second_batch.release()
