"""Score users against the full catalogue without materializing the user-track cross join.

The catalogue is partitioned into blocks of bounded size. Each task loads one block as a matrix,
scores its users against it, and emits only the requested rows, such as each user's top k. A
single-block catalogue is broadcast. A larger one is cogrouped with the users by tile, where a tile
pairs one block with one user group. Both sides are packed into a few rows before being replicated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneloom.model.block import TrackBlock, UserBatch, UserGroup, parts
from tuneloom.model.cohorts import cohorts
from tuneloom.model.store import Model
from tuneloom.model.vectors import lists_to_matrix, combined_embedding
from tuneloom.operators.ordering import repartition_for_fanout, group_into_partitions
from tuneloom.workspace import get_task_slots

BLOCK_BYTES = 16 << 20
PAIRS_PER_TASK = 200_000_000
MAX_PAIRS_PER_GROUP = 1 << 17
_MIN_USERS_PER_GROUP = 32
_USERS_PER_BATCH = 10_000
_PACKS_PER_SIDE = 16
_GROUP_BYTES = 32 << 20
_TILES_PER_SLOT = 4

# Applied to one user group and block. Returns each output row's user index, then the output columns.
GroupFunction = Callable[[UserGroup], tuple[np.ndarray, ...]]


class Catalogue:
    """A model's tracks, with size statistics computed once and reused across scans."""

    def __init__(self, model: Model, block_bytes: int = BLOCK_BYTES):
        self.model = model
        row_bytes = 4 * model.network.architecture.width + 16 + octet_length("track_id")
        self.size, total_bytes = model.tracks.agg(
            F.count("*"), F.sum(row_bytes)
        ).collect()[0]
        self.blocks = math.ceil((total_bytes or 1) / block_bytes)
        self._tracks = model.tracks.select(
            "item_idx", "track_id", combined_embedding().alias("vector")
        )

    def block_of(self, item_idx_col: str = "item_idx") -> Column:
        """Return the ID of the block that a track hashes to."""
        return pmod(xxhash64(item_idx_col), lit(self.blocks)).cast("int").alias("block")

    def scan(
        self,
        group_fn: GroupFunction,
        output_ddl: str,
        users_df: DataFrame | None = None,
        played_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `group_fn` to all users and blocks.

        Returns `user_idx`, `user_id` and the columns declared in `output_ddl`.

        `users_df` has `user_idx` and any other columns that `group_fn` needs; None selects all the
        model's users. `played_df` holds the distinct (`user_idx`, `item_idx`) pairs to exclude. For
        users with a `bar` threshold, tracks whose logits cannot reach it may be pruned.
        """
        vectors_df = self.model.users.select(
            "user_idx", "user_id", combined_embedding().alias("vector")
        )
        num_users = (vectors_df if users_df is None else users_df).count()
        num_tasks = max(
            get_task_slots(vectors_df.sparkSession),
            math.ceil(num_users * self.size / PAIRS_PER_TASK),
        )
        if users_df is not None:
            vectors_df = vectors_df.join(users_df, "user_idx")
        if played_df is not None:
            played_df = played_df.groupBy("user_idx", self.block_of()).agg(
                collect_list("item_idx").alias("played")
            )

        schema = StructType.fromDDL(f"user_idx bigint, user_id string, {output_ddl}")
        if self.blocks > 1:
            return self._scan_tiles(
                vectors_df,
                played_df,
                self._groups(num_users, num_tasks),
                group_fn,
                schema,
            )
        if played_df is not None:
            vectors_df = vectors_df.join(played_df.drop("block"), "user_idx", "left")
        return self._scan_broadcast(vectors_df, num_tasks, group_fn, schema)

    def _groups(self, num_users: int, num_tasks: int) -> int:
        """Return the number of user groups.

        Each group replicates the catalogue, so add groups only to limit memory or use idle cores.
        """
        user_bytes = num_users * (4 * self.model.network.architecture.width + 64)
        num_tiles = min(
            num_tasks, _TILES_PER_SLOT * get_task_slots(self._tracks.sparkSession)
        )
        return math.ceil(max(num_tiles / self.blocks, user_bytes / _GROUP_BYTES))

    def _scan_broadcast(
        self,
        users_df: DataFrame,
        num_tasks: int,
        group_fn: GroupFunction,
        schema: StructType,
    ) -> DataFrame:
        network = self.model.network
        broadcast_tracks = self._broadcast
        arrow_schema = to_arrow_schema(schema)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _apply_to_user_groups(
                group_fn,
                TrackBlock(network, broadcast_tracks.value),
                batches,
                arrow_schema,
            )

        return users_df.repartition(num_tasks, "user_id").mapInArrow(
            scan_partition, schema
        )

    def _scan_tiles(
        self,
        users_df: DataFrame,
        played_df: DataFrame | None,
        num_groups: int,
        group_fn: GroupFunction,
        schema: StructType,
    ) -> DataFrame:
        network = self.model.network
        arrow_schema = to_arrow_schema(schema)

        def scan_tile(user_table: pa.Table, track_table: pa.Table) -> pa.Table:
            tile_users, block = _unpack_rows(user_table), TrackBlock(
                network, _unpack_rows(track_table)
            )
            if "played" in user_table.column_names:
                row_indices = pc.index_in(
                    tile_users["user_idx"], user_table["user_idx"]
                )
                tile_users = tile_users.append_column(
                    "played", user_table["played"].take(row_indices)
                )
            results = (
                _apply_to_user_groups(
                    group_fn,
                    cohort_block,
                    cohort.to_batches(_USERS_PER_BATCH),
                    arrow_schema,
                )
                for cohort, cohort_block in _split_into_cohorts(tile_users, block)
            )
            return pa.Table.from_batches(chain.from_iterable(results), arrow_schema)

        def group_by_tile(df: DataFrame) -> GroupedData:
            tile_id = (col("group") * self.blocks + col("block")).cast("int")
            return group_into_partitions(
                df.withColumn("tile", tile_id), "tile", num_groups * self.blocks
            )

        group_id = pmod(xxhash64("user_idx"), lit(num_groups)).alias("group")
        user_side_df = _packed(users_df, group_id).withColumn(
            "block", _explode_range(self.blocks)
        )
        if played_df is not None:
            user_side_df = user_side_df.unionByName(
                played_df.select("*", group_id), allowMissingColumns=True
            )
        track_side_df = _packed(self._tracks, self.block_of()).withColumn(
            "group", _explode_range(num_groups)
        )
        return (
            group_by_tile(user_side_df)
            .cogroup(group_by_tile(track_side_df))
            .applyInArrow(scan_tile, schema)
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        """The tracks as a broadcast variable. Use only when the catalogue fits in one block."""
        return self._tracks.sparkSession.sparkContext.broadcast(self._tracks.toArrow())


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _packed(df: DataFrame, key: Column) -> DataFrame:
    """Collect each key's rows into a few arrays, bucketed by a hash of the first column."""
    bucket = pmod(F.hash(df.columns[0]), lit(_PACKS_PER_SIDE)).alias("pack")
    keyed_df = df.select(key, bucket, struct("*").alias("row"))
    group_keys = keyed_df.columns[:2]
    return (
        repartition_for_fanout(keyed_df, *group_keys)
        .groupBy(group_keys)
        .agg(collect_list("row").alias("rows"))
        .drop("pack")
    )


def _unpack_rows(packed_table: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(packed_table["rows"].combine_chunks().flatten())


def _split_into_cohorts(
    users: pa.Table, block: TrackBlock
) -> Iterable[tuple[pa.Table, TrackBlock]]:
    if "bar" not in users.column_names:
        return [(users, block)]
    vectors = lists_to_matrix(users["vector"], block.vectors.shape[1])
    thresholds = users["bar"].to_numpy()
    return (
        (users.take(row_indices), cohort_block)
        for row_indices, cohort_block in cohorts(block, vectors, thresholds)
    )


def _apply_to_user_groups(
    group_fn: GroupFunction,
    block: TrackBlock,
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    num_tracks, width = block.vectors.shape
    for batch in batches if num_tracks else ():
        user_batch = UserBatch(block, lists_to_matrix(batch["vector"], width))
        for chunk in parts(
            len(batch), max(MAX_PAIRS_PER_GROUP // num_tracks, _MIN_USERS_PER_GROUP)
        ):
            user_indices, *output_columns = group_fn(
                UserGroup(user_batch, batch[chunk])
            )
            id_columns = (
                batch[chunk].select(["user_idx", "user_id"]).take(user_indices).columns
            )
            yield pa.record_batch([*id_columns, *output_columns], schema=schema)
