"""Precomputed recommendation lists, refreshed on invalidations from the user history job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from tuneloom.model.catalogue import Catalogue
from tuneloom.model.ranking import top_tracks
from tuneloom.model.scoring import filter_known_pairs
from tuneloom.operators.requests import DEFAULT_LIST_SIZE
from tuneloom.sources import files
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.tables import stream_files
from tuneloom.streaming.batches import MicroBatch, start_foreach_batch
from tuneloom.streaming.features import INVALIDATION_SCHEMA

_RECOMMENDATION_LIST_SCHEMA = (
    "user_id string, recommendations array<struct<rank: int, track_id: string, score: double>>, "
    "invalidations bigint, last_seq bigint"
)


def recommendation_list_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-user lists, with the count and last `seq` of invalidating events."""
    return KeyedTable(spark, path, ["user_id"], _RECOMMENDATION_LIST_SCHEMA)


@dataclass(frozen=True)
class RecommendationListUpdater:
    """Maintains each model user's top `size` tracks, excluding recent listens in `features`."""

    catalogue: Catalogue
    features: KeyedTable
    lists: KeyedTable
    size: int = DEFAULT_LIST_SIZE

    def seed(self) -> None:
        """Overwrite the table with an initial list for every user in the model."""
        users = self.catalogue.model.users.select("user_idx", "user_id").withColumns(
            {"invalidations": lit(0), "last_seq": lit(None).cast("bigint")}
        )
        self.lists.replace(self._with_lists(users, self.features.read()))

    def start(
        self,
        invalidation_folder: str,
        checkpoint: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 0,
    ) -> StreamingQuery:
        """Stream invalidations from a folder and recompute the affected users' lists.

        Lists are computed from the current history, so a late or replayed batch cannot restore a
        stale list. Redelivered invalidations are deduplicated by `last_seq`.
        """
        files.make_folder(self.lists.spark, invalidation_folder)
        stream = stream_files(
            self.lists.spark, invalidation_folder, INVALIDATION_SCHEMA, files_per_batch
        )
        return start_foreach_batch(stream, checkpoint, self._refresh, trigger_interval)

    def _refresh(self, batch: MicroBatch) -> None:
        existing_df = self.lists.lookup(batch.rows, batch.id).withColumnRenamed(
            "last_seq", "seen"
        )
        stale_users = batch.keep(
            batch.rows.distinct()
            .join(existing_df.drop("recommendations"), "user_id")
            .filter("seen IS NULL OR last_seq > seen")
            .groupBy("user_id")
            .agg(
                (F.max("invalidations") + F.sum("events")).alias("invalidations"),
                F.max("last_seq").alias("last_seq"),
            )
            .join(self.catalogue.model.users.select("user_idx", "user_id"), "user_id")
        )
        self.lists.upsert(
            self._with_lists(stale_users, self.features.lookup(stale_users)), batch.id
        )

    def _with_lists(self, users: DataFrame, profiles: DataFrame) -> DataFrame:
        recent_tracks = profiles.select(
            "user_id", explode("recent_tracks.track_id").alias("track_id")
        )
        excluded_pairs = filter_known_pairs(
            self.catalogue.model, recent_tracks.distinct()
        )
        list_sizes = users.select("user_idx", lit(self.size).alias("depth"))
        recommendations = sort_array(collect_list(struct("rank", "track_id", "score")))
        tracks_by_user = top_tracks(self.catalogue, list_sizes, excluded_pairs).groupBy(
            "user_idx"
        )
        return users.join(
            tracks_by_user.agg(recommendations.alias("recommendations")),
            "user_idx",
            "left",
        )
