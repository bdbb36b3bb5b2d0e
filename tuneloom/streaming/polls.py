"""Streaming jobs that publish events from polled listening-history API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    from_json,
    inline_outer,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tuneloom.functions.text import encode_base64_text
from tuneloom.operators.events import (
    parse_poll_responses,
    polled_listen_elements,
    explode_polled_listens,
)
from tuneloom.operators.ordering import number_rows
from tuneloom.streaming.batches import MicroBatch, read_appended, start_foreach_batch
from tuneloom.streaming.novelty import count_and_flag_new_keys

PUBLISHED_SCHEMA = (
    "poll_id bigint, listen_no int, user_id string, timestamp bigint, track_id string, "
    "track_name string, artist_name string, album_name string, duration_ms bigint, source string"
)
_LISTEN_KEY_COLUMNS = ("user_id", "timestamp", "track_id")
# Number of low bits of `seq` that hold the position in the batch; higher bits hold the batch number.
_POSITION_BITS = 36


def start_publishing(
    responses: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish every polled listen to `records/` and write batch metrics to `reports/`."""

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = batch.keep(parse_poll_responses(batch.rows))
        batch.append(
            to_keyed_records(explode_polled_listens(parsed_df)), f"{output}/records"
        )
        sent_count = coalesce(F.sum(array_size(polled_listen_elements())), lit(0))
        malformed_count = count_if(col("answer").isNull())
        aggregates = [
            sent_count.alias("records_sent"),
            malformed_count.alias("unreadable_responses"),
        ]
        batch.report(parsed_df, aggregates, f"{output}/reports")

    return start_foreach_batch(responses, checkpoint, process_batch, every)


def start_publishing_once(
    responses: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish deduplicated listens to `records/`, keeping the first polled version of each.

    A poll can return a listen that is weeks old, so deduplication state is never evicted.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.append(to_keyed_records(_get_new_listens(batch)), f"{output}/records")

    return start_foreach_batch(
        _count_listens(responses), checkpoint, process_batch, every, "update"
    )


def start_listen_producer(
    responses: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write deduplicated listens to the listen-event stream consumed by the feature jobs.

    Sequence numbers follow poll order and, within a poll, run from the oldest listen to the newest.
    """

    def process_batch(batch: MicroBatch) -> None:
        sort_columns = ["fetched_at", "poll_id", "timestamp", "listen_no"]
        listens = number_rows(
            _get_new_listens(batch), sort_columns, "place", batch.keep
        ).rows
        records = listens.select(
            (col("place") + (batch.number << _POSITION_BITS)).alias("seq"),
            col("user_id").alias("shard_key"),
            col("fetched_at").alias("arrived_at"),
            col("fetched_at").alias("delivered_at"),
            encode_base64_text(_serialize_event()).alias("data_b64"),
        )
        batch.append(records, folder)

    return start_foreach_batch(
        _count_listens(responses), checkpoint, process_batch, every, "update"
    )


def to_keyed_records(listens: DataFrame) -> DataFrame:
    """Convert listens to `key` (user ID) and JSON `value` columns for a message broker sink."""
    return listens.select(
        col("user_id").alias("key"), _serialize_event().alias("value")
    )


def read_published_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events written by `start_publishing` or `start_publishing_once`."""
    records = read_appended(spark, f"{output}/records", "key string, value string")
    return records.select(inline_outer(array(from_json("value", PUBLISHED_SCHEMA))))


def _serialize_event() -> Column:
    return to_json(struct(*StructType.fromDDL(PUBLISHED_SCHEMA).fieldNames()))


def _count_listens(responses: DataFrame) -> DataFrame:
    listens = explode_polled_listens(parse_poll_responses(responses))
    poll_order_struct = struct(
        *(name for name in listens.columns if name not in _LISTEN_KEY_COLUMNS)
    )
    return count_and_flag_new_keys(
        listens, *_LISTEN_KEY_COLUMNS, first=poll_order_struct
    )


def _get_new_listens(batch: MicroBatch) -> DataFrame:
    return batch.keep(
        batch.rows.filter("is_new").select(*_LISTEN_KEY_COLUMNS, "first.*")
    )
