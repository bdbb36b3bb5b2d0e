"""Streaming jobs that serve requests from a per-user cache and score only cache misses.

Each micro-batch's actions are ordered on a per-user timeline that starts with the user's cached
list. Requests and listens arrive on separate streams, and either may lag, so an action is buffered
until both streams have advanced past its timestamp. Results are therefore independent of batch
boundaries, provided each stream arrives in time order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tuneloom.model.catalogue import Catalogue
from tuneloom.model.releases import Release, Releases
from tuneloom.model.serving import (
    build_popularity_lists,
    build_recommendation_lists,
    resolve_users,
)
from tuneloom.operators.cache import (
    CACHE_TTL_SECONDS,
    classify_cache_requests,
    requests_to_cache_actions,
    request_log_entries,
    with_listen_actions,
)
from tuneloom.operators.events import decode_records
from tuneloom.operators.features import attach_features
from tuneloom.operators.ordering import NumberedRows
from tuneloom.operators.requests import parse_requests
from tuneloom.sources.analytics_log import append_to_log
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.streaming.batches import MicroBatch, read_appended, start_foreach_batch
from tuneloom.workspace import run_in_parallel

_RECOMMENDATION_FIELDS = "recommendations array<struct<track_id: string, score: double>>, model_version string"
CACHE_SCHEMA = (
    f"user_id string, {_RECOMMENDATION_FIELDS}, computed_by bigint, computed_at timestamp, created_at bigint, "
    "ttl bigint"
)
RESPONSE_SCHEMA = f"request_id bigint, user_id string, cached boolean, computed_by bigint, {_RECOMMENDATION_FIELDS}"
REJECTION_SCHEMA = "request_id bigint, reason string"
ENRICHED_REQUEST_SCHEMA = (
    "request_id bigint, user_id string, has_profile boolean, last_track string, "
    "last_artist string, listen_count bigint, exclude_items array<string>"
)
_PENDING_ACTION_SCHEMA = (
    "action string, user_id string, at bigint, request_id bigint, seq bigint, size int, "
    "refresh boolean"
)
# Sentinel size for the synthetic refresh request that represents a cached list on the timeline.
_STORED_ENTRY_MARKER = -1
# Sentinel release index for a list that was not computed by a model release in this batch.
_NO_RELEASE = -1
_LIST_KEY = ["user_id", "size", "release"]


def cache_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the recommendation cache table, keyed by user."""
    return KeyedTable(spark, path, ["user_id"], CACHE_SCHEMA)


@dataclass(frozen=True)
class RequestHandler:
    """Serves recommendation requests through a per-user cache.

    `models` is either a single model or a set of releases, in which case each request uses the
    latest release active when it arrived. If none was active, the list falls back to the top tracks
    in the popularity `chart` and has a null `model_version`.

    `size_field` names the request field that holds the list length, and `allow_refresh` controls
    whether a request may bypass the cache. If `features` is set, model recommendations exclude the
    user's last track. If `log_folder` is set, each cache miss is logged for analytics. If `max_lag`
    is set, actions wait for an idle stream only until the other is that many seconds past them.
    """

    models: Catalogue | Releases
    cache: KeyedTable
    size_field: str = "n_recommendations"
    allow_refresh: bool = True
    features: KeyedTable | None = None
    log_folder: str | None = None
    lifetime: int = CACHE_TTL_SECONDS
    chart: NumberedRows | None = None
    max_lag: int | None = None

    def start(
        self,
        requests: DataFrame,
        records: DataFrame | None,
        output: str | None,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Serve the `requests` stream. Each listen in `records` invalidates the user's cached list.

        Responses go to `<output>/responses` and rejected requests to `<output>/rejected`. Without
        `output`, only the cache is updated, and only lists still cached after the batch are scored.
        """
        actions = requests_to_cache_actions(
            parse_requests(requests), self.size_field, "readable"
        )
        if not self.allow_refresh:
            actions = actions.withColumn("refresh", lit(False))
        if records is not None:
            actions = with_listen_actions(actions, decode_records(records))
        pending_table = self._waiting(checkpoint)

        def process_batch(batch: MicroBatch) -> None:
            incoming_df = batch.store(batch.rows)
            ready_df, write_tasks = incoming_df.drop("readable"), []
            if records is not None:
                ready_df, pending_changes = self._in_step(
                    ready_df, pending_table.read(batch.id)
                )
                write_tasks.append(
                    lambda: pending_table.upsert(
                        pending_changes, batch.id, delete=col("due")
                    )
                )
            if output:
                write_tasks.append(
                    lambda: _write_rejections(batch, incoming_df, output)
                )
            run_in_parallel(
                incoming_df.sparkSession,
                lambda: self._serve(batch, ready_df, output),
                *write_tasks,
            )

        return start_foreach_batch(actions, checkpoint, process_batch, trigger_interval)

    def finish(self, output: str | None, checkpoint: str) -> None:
        """Flush all pending actions. Call once the query has ended and no more input will arrive."""
        pending_table = self._waiting(checkpoint)
        batch = MicroBatch(
            pending_table.read(), -1, f"{pending_table.last_commit_id()}-rest"
        )
        try:
            if not (pending_df := batch.store(batch.rows)).isEmpty():
                self._serve(batch, pending_df.drop("action"), output)
                pending_table.upsert(pending_df, batch.id, delete=True)
        finally:
            batch.release()

    def _waiting(self, checkpoint: str) -> KeyedTable:
        return KeyedTable(
            self.cache.spark,
            f"{checkpoint}/waiting",
            ["action"],
            _PENDING_ACTION_SCHEMA,
        )

    def _in_step(
        self, incoming_df: DataFrame, pending_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the actions before the watermark, and the pending table's inserts and deletes."""
        action_key = to_json(struct("request_id", "seq"))
        actions = incoming_df.withColumns(
            {"action": action_key, "new": lit(True)}
        ).unionByName(pending_df.withColumn("new", lit(False)))
        max_time_exprs = (
            F.max(when(isnotnull(key), col("at"))) for key in ("request_id", "seq")
        )
        max_times = [
            ts for ts in actions.agg(*max_time_exprs).first() if ts is not None
        ]
        watermarks = [min(max_times)] if len(max_times) == 2 else []
        if self.max_lag is not None:
            watermarks += [ts - self.max_lag * 1_000_000 for ts in max_times]
        actions = actions.withColumn(
            "due", col("at") < max(watermarks) if watermarks else lit(False)
        )
        return actions.filter("due").select(incoming_df.columns), actions.filter(
            "due != new"
        )

    def _serve(
        self, batch: MicroBatch, ready_df: DataFrame, output: str | None
    ) -> None:
        actions = ready_df.filter(col("user_id") != "")
        cache_entries = self.cache.lookup(actions, batch.id).withColumns(
            {"size": lit(_STORED_ENTRY_MARKER), "release": lit(_NO_RELEASE)}
        )
        timeline = actions.unionByName(
            _to_refresh_requests(cache_entries), allowMissingColumns=True
        )
        classified_df = batch.store(
            classify_cache_requests(timeline, self.lifetime, batch.store)
        )
        requests = classified_df.filter(col("size") != _STORED_ENTRY_MARKER)
        cache_changes = _get_cache_changes(classified_df, actions)

        lists = cache_entries.select(*_LIST_KEY, "recommendations", "model_version")
        release_index = lit(_NO_RELEASE)
        first_miss_at, last_miss_at = (
            requests.filter("miss").agg(F.min("at"), F.max("at")).first()
        )
        if first_miss_at is not None:
            releases = self._releases(first_miss_at, last_miss_at)
            release_index = _get_release_index(releases)
            to_serve_df = (
                requests
                if output or self.log_folder
                else cache_changes.filter(~col("deleted"))
            )
            list_keys = to_serve_df.select(
                "user_id", "source.size", release_index.alias("release")
            )
            list_keys = list_keys.filter(col("size") != _STORED_ENTRY_MARKER).distinct()
            new_lists = [
                self._model_lists(batch, list_keys, *indexed)
                for indexed in enumerate(releases)
            ]
            if not releases or first_miss_at < releases[-1].since:
                new_lists.append(self._chart_lists(list_keys))
            lists = batch.store(reduce(DataFrame.unionByName, [*new_lists, lists]))

        def join_lists(df: DataFrame) -> DataFrame:
            keyed_df = df.withColumns(
                {"size": col("source.size"), "release": release_index}
            )
            return keyed_df.join(lists, _LIST_KEY, "left")

        write_tasks = [lambda: self._store(batch, join_lists(cache_changes))]
        if output:
            write_tasks.append(
                lambda: _write_responses(batch, join_lists(requests), output)
            )
        if self.log_folder and first_miss_at is not None:
            responses = join_lists(requests).withColumn("size", size("recommendations"))
            log_entries = request_log_entries(responses)
            write_tasks.append(
                lambda: append_to_log(
                    batch.keep(log_entries), self.log_folder, batch.id
                )
            )
        run_in_parallel(ready_df.sparkSession, *write_tasks)

    def _releases(self, start_micros: int, end_micros: int) -> list[Release]:
        if isinstance(self.models, Catalogue):
            return [Release(start_micros, self.models)]
        return self.models.between(start_micros, end_micros)

    def _model_lists(
        self,
        batch: MicroBatch,
        list_keys: DataFrame,
        release_index: int,
        release: Release,
    ) -> DataFrame:
        list_keys = list_keys.filter(col("release") == release_index)
        model = release.catalogue.model
        if self.features is None:
            list_keys = list_keys.withColumn("left_out", lit(None).cast("string"))
        else:
            profiles = self.features.lookup(list_keys)
            last_tracks = profiles.select(
                "user_id", col("last_track").alias("left_out")
            )
            list_keys = list_keys.join(last_tracks, "user_id", "left")
        lists = build_recommendation_lists(
            release.catalogue, batch.store(resolve_users(list_keys, model.users))
        )
        return _with_model_version(lists, model.version)

    def _chart_lists(self, list_keys: DataFrame) -> DataFrame:
        if self.chart is None:
            raise LookupError(
                "No model is in service, and there is no chart to fall back on."
            )
        fallback_keys = list_keys.filter(col("release") == _NO_RELEASE)
        return _with_model_version(
            build_popularity_lists(self.chart, fallback_keys), None
        )

    def _store(self, batch: MicroBatch, cache_changes: DataFrame) -> None:
        computed_at = timestamp_micros("source.at")
        updates = cache_changes.withColumns(
            {
                "computed_by": col("source.request_id"),
                "computed_at": computed_at,
                "created_at": unix_seconds(computed_at),
                "ttl": unix_seconds(computed_at) + self.lifetime,
            }
        )
        self.cache.upsert(updates, batch.id, delete=col("deleted"))


def start_feature_lookup(
    requests: DataFrame,
    features: KeyedTable,
    output: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Enrich requests that have a user ID with the user's current features; append to `output`."""

    def process_batch(batch: MicroBatch) -> None:
        valid_requests = (
            parse_requests(batch.rows)
            .filter("handler_ok")
            .select("request_id", "user_id")
        )
        valid_requests = batch.keep(valid_requests)
        batch.append(
            attach_features(valid_requests, features.lookup(valid_requests)), output
        )

    return start_foreach_batch(requests, checkpoint, process_batch, trigger_interval)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses written by a `RequestHandler`."""
    return read_appended(spark, f"{output}/responses", RESPONSE_SCHEMA)


def read_served_tracks(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses, exploded to one row per request and `rank`."""
    entries = posexplode("recommendations").alias("place", "entry")
    rank = (col("place") + 1).alias("rank")
    exploded_df = read_responses(spark, output).select("*", entries)
    return exploded_df.select(
        "request_id", rank, "user_id", "entry.*", "cached", "model_version"
    )


def read_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Read the requests rejected by a `RequestHandler`, with the rejection reason."""
    return read_appended(spark, f"{output}/rejected", REJECTION_SCHEMA)


def _to_refresh_requests(cache_entries: DataFrame) -> DataFrame:
    return cache_entries.select(
        "user_id",
        unix_micros("computed_at").alias("at"),
        col("computed_by").alias("request_id"),
        "size",
        lit(True).alias("refresh"),
    )


def _get_cache_changes(classified_df: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per changed cache entry, with its latest `source` and a `deleted` flag."""
    listens = actions.filter(col("request_id").isNull()).select("user_id", "at")
    return (
        classified_df.select("user_id", "source")
        .unionByName(listens, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.max("source").alias("source"), F.max("at").alias("last_listen"))
        .withColumn(
            "deleted", coalesce(col("last_listen") > col("source.at"), lit(False))
        )
        .filter(col("deleted") | (col("source.size") != _STORED_ENTRY_MARKER))
    )


def _get_release_index(releases: list[Release]) -> Column:
    """Return the index in `releases` (newest first) of the release that computes a row's list."""
    index_expr = when(col("source.size") == _STORED_ENTRY_MARKER, _NO_RELEASE)
    for index, release in enumerate(releases):
        index_expr = index_expr.when(col("source.at") >= release.since, index)
    return index_expr.otherwise(_NO_RELEASE)


def _with_model_version(lists: DataFrame, version: str | None) -> DataFrame:
    version_col = lit(version).cast("string").alias("model_version")
    return lists.select(*_LIST_KEY, "recommendations", version_col)


def _write_responses(batch: MicroBatch, served_df: DataFrame, output: str) -> None:
    responses = served_df.select(
        "request_id",
        "user_id",
        (~col("miss")).alias("cached"),
        col("source.request_id").alias("computed_by"),
        "recommendations",
        "model_version",
    )
    batch.append(responses, f"{output}/responses")


def _write_rejections(batch: MicroBatch, incoming_df: DataFrame, output: str) -> None:
    reason = when(col("readable"), "no_user").otherwise("unreadable").alias("reason")
    rejected_df = incoming_df.filter(col("user_id").isNull() | (col("user_id") == ""))
    batch.append(rejected_df.select("request_id", reason), f"{output}/rejected")
