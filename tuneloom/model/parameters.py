"""Model weights and optimizer state stored as one table and distributed to shards of samples.

Each row holds one vector: a user embedding, a track embedding, or a chunk of the dense layers of
the same width. Samples are packed once into shards of bounded size. Each pass has three steps:

1. a join sends each shard the rows that its samples reference;
2. each shard processes its rows in NumPy and emits an update for each;
3. the updates are grouped by key and merged into the table.

If not all shards run in parallel, they run in rounds (`turn`), each starting from the results of
the previous one. In a large table, rounds skip rows they do not need until those are next due.

No step collects the whole model in one place, and a popular track costs one row per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tuneloom.model.network import Architecture, Network
from tuneloom.model.store import Model
from tuneloom.model.vectors import (
    from_bytes,
    lists_to_matrix,
    to_bytes,
    to_lists,
    combined_embedding,
)
from tuneloom.operators.ordering import group_into_partitions
from tuneloom.workspace import materialize, create_small_dataframe, get_task_slots

# Both limits are set by task memory. Larger shards reuse more tracks, so shuffle less per sample.
MAX_SHARD_SAMPLES = 1 << 21
MAX_SHARD_ROWS = 1 << 18
# Approximate maximum input size (table rows plus updates) of a task that merges updates.
FOLD_BYTES = 32 << 20
# With more parallel shards than this, updates are summed in a two-level aggregation.
FAN_IN = 32
# Row keys are encoded as index * KINDS + kind.
USER, TRACK, DENSE, KINDS = 0, 1, 2, 3
# The weights, and Adam's first and second moment estimates.
STATE_COLUMNS = ("weights", "mean", "square")
TABLE_SCHEMA = "key bigint, weights binary, mean binary, square binary"
_SAMPLE_ORDER = ("user_idx", "positive_idx", "slot")
_ROWS_PER_COPY = 8192
_PACKED_SHARD_SCHEMA = "shard int, keys array<bigint>, users binary, tracks binary, labels binary, positives binary"


@dataclass(frozen=True)
class ParameterLayout:
    """The architecture and dtype needed to serialize and deserialize parameter rows."""

    architecture: Architecture
    dtype: type = np.float32

    @property
    def row_bytes(self) -> int:
        """The size in bytes of one row's weights and optimizer state."""
        return (
            len(STATE_COLUMNS) * self.architecture.width * np.dtype(self.dtype).itemsize
        )

    def read(
        self,
        rows: pa.Table | pa.RecordBatch,
        columns: tuple[str, ...] = STATE_COLUMNS,
        order: np.ndarray | None = None,
    ) -> np.ndarray:
        """Decode binary columns into a writable (columns, rows, width) array, rows in `order`."""
        width = self.architecture.width
        state = np.empty((len(columns), len(rows), width), self.dtype)
        positions = np.arange(len(rows)) if order is None else np.argsort(order)
        for start in range(0, len(rows), _ROWS_PER_COPY):
            chunk = slice(start, start + _ROWS_PER_COPY)
            for matrix, name in zip(state, columns):
                matrix[positions[chunk]] = from_bytes(
                    rows[name][chunk], width, self.dtype
                )
        return state

    def write(
        self, keys: np.ndarray, state: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Encode parameter rows with any extra columns. The result shares memory with `state`."""
        rows = pa.table(
            {"key": keys, **dict(zip(STATE_COLUMNS, map(to_bytes, state))), **columns}
        )
        return pa.Table.from_batches(rows.to_batches(_ROWS_PER_COPY), rows.schema)


@dataclass(frozen=True)
class Parameters:
    """The table of all weights and their optimizer state, with its row count."""

    table: DataFrame
    size: int
    layout: ParameterLayout

    @classmethod
    def of(cls, model: Model, dtype: type = np.float32) -> Parameters:
        """Build the parameter table from a model's weights, with zeroed optimizer state."""
        layout = ParameterLayout(model.network.architecture, dtype)
        width = layout.architecture.width
        flat_weights = model.network.flat
        chunks = (
            np.pad(flat_weights, (0, -len(flat_weights) % width))
            .reshape(-1, width)
            .tolist()
        )
        dense = create_small_dataframe(
            model.users.sparkSession,
            (
                {"key": i * KINDS + DENSE, "vector": chunk}
                for i, chunk in enumerate(chunks)
            ),
            "key bigint, vector array<double>",
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                state = np.zeros((len(STATE_COLUMNS), len(batch), width), dtype)
                state[0] = lists_to_matrix(batch["vector"], width)
                yield from layout.write(batch["key"], state).to_batches()

        users = model.users.select(col("user_idx") * KINDS + USER, combined_embedding())
        tracks = model.tracks.select(
            col("item_idx") * KINDS + TRACK, combined_embedding()
        )
        vectors = dense.coalesce(1).union(users).union(tracks)
        table = materialize(vectors.mapInArrow(encode_batches, TABLE_SCHEMA))
        return cls(table, table.count(), layout)

    def stored_at(self, path: str) -> Parameters:
        """Load a parameter table with the same layout from `path`."""
        return replace(
            self, table=self.table.sparkSession.read.schema(TABLE_SCHEMA).parquet(path)
        )

    def as_model(self, users: DataFrame, tracks: DataFrame, version: str) -> Model:
        """Build a model by joining the weights to the user and track ID mappings."""
        layout = self.layout
        architecture = self.layout.architecture

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = layout.read(batch, ("weights",))[0].astype(np.float32)
                gmf, mlp = map(to_lists, np.hsplit(vectors, [architecture.gmf_size]))
                yield pa.record_batch({"key": batch["key"], "gmf": gmf, "mlp": mlp})

        def join_embeddings(
            mapping: DataFrame, idx_col: str, id_col: str, kind: int
        ) -> DataFrame:
            embeddings = self._weights(kind).mapInArrow(
                decode_batches, "key bigint, gmf array<float>, mlp array<float>"
            )
            keyed = mapping.select(
                idx_col, id_col, (col(idx_col) * KINDS + kind).alias("key")
            )
            return embeddings.join(keyed, "key").select(idx_col, id_col, "gmf", "mlp")

        dense = layout.read(self._weights(DENSE).toArrow().sort_by("key"), ("weights",))
        return Model(
            join_embeddings(users, "user_idx", "user_id", USER),
            join_embeddings(tracks, "item_idx", "track_id", TRACK),
            Network(
                architecture,
                dense.ravel()[: architecture.dense_size].astype(np.float64),
            ),
            version,
        )

    def _weights(self, kind: int) -> DataFrame:
        return self.table.filter(_key_kind() == kind).select("key", "weights")


class Shard(NamedTuple):
    """One shard's data within a task. `users` and `tracks` index each sample's rows in `state`.

    `positives` is populated only for tiled shards: the track index of each sample's positive pair.
    """

    number: int
    users: np.ndarray
    tracks: np.ndarray
    labels: np.ndarray
    positives: np.ndarray
    keys: np.ndarray
    state: np.ndarray
    first_dense: int
    network: Network


class Shards:
    """Samples packed into shards, with the parameter keys that each shard needs.

    A positive pair is co-located with its negatives. With `by_user`, a user's pairs are co-located
    too, unless they would fill more than a quarter of a shard; such users are salted across shards.

    `abreast` maps the minimum number of shards that fit in memory to the number to run in parallel
    (`width`). Without it, all shards run in parallel, with one per task slot.

    When the catalogue is too large for one shard, nearly every negative needs its own row. `tiled`
    then allows a pair to be separated from its negatives: each shard takes the samples of one user
    group in one of several track `blocks`, so that each row is reused by many samples.
    """

    def __init__(
        self,
        samples: DataFrame,
        min_samples: int,
        by_user: bool = True,
        abreast: Callable[[int], int] | None = None,
        tiled: bool = False,
    ):
        """`samples` is read twice, so materialize it first."""
        self.samples, self.pairs, num_users, num_tracks = samples.agg(
            count("*"),
            count_if(col("slot") == 0),
            approx_count_distinct("user_idx"),
            approx_count_distinct("item_idx"),
        ).collect()[0]
        shard_count = partial(
            count_shards, self.samples, num_users, num_tracks, min_samples=min_samples
        )
        slots = (
            abreast(shard_count(1)) if abreast else get_task_slots(samples.sparkSession)
        )
        num_groups, self.blocks = shard_count(slots), 1
        tile_grid = count_tiles(self.samples, num_users, num_tracks)
        if (
            tiled
            and 2 * num_tracks > MAX_SHARD_ROWS
            and math.prod(tile_grid) < 2 * shard_count(1)
        ):
            (num_groups, self.blocks), by_user = tile_grid, True
        self.count = num_groups * self.blocks
        self.width = min(slots, self.count) if abreast else self.count
        self.turns = self.count // self.width
        num_salts = floor(col("user_pairs") * (4 * num_groups / max(self.pairs, 1))) + 1
        salt = pmod(xxhash64("positive_idx"), num_salts if by_user else lit(num_groups))
        group = pmod(xxhash64("user_idx") % num_groups + salt, lit(num_groups))
        shard = group * self.blocks + pmod(F.hash("item_idx"), lit(self.blocks))
        sharded = samples.select(
            shard.cast("int").alias("shard"), *_SAMPLE_ORDER, "item_idx", "label"
        )
        is_tile = self.blocks > 1
        grouped = group_into_partitions(sharded, "shard", self.count)
        self._packed = materialize(
            grouped.applyInArrow(
                lambda table: _pack_shard(table, is_tile), _PACKED_SHARD_SCHEMA
            )
        )
        self._routes = materialize(
            self._packed.select("shard", explode("keys").alias("key"))
        )

    @cached_property
    def rows(self) -> int:
        """The total number of user and track row copies needed across all shards."""
        return self._routes.count()

    @cached_property
    def handovers(self) -> DataFrame:
        """For each `key` and round that holds it (`turn`), the next round to need it (`due`), if any.

        The first round holds every row; later rounds hold only the rows that their shards need.
        """
        due = floor(col("shard") / self.width).cast("int").alias("due")
        previous_turn = lag("due", 1, 0).over(Window.partitionBy("key").orderBy("due"))
        key_turns = self._routes.select("key", due).repartition("key").distinct()
        transitions = key_turns.withColumn("turn", previous_turn).filter(col("due") > 0)
        return materialize(transitions.sortWithinPartitions("turn"))

    def run(
        self,
        parameters: Parameters,
        shard_fn: Callable[[Shard], pa.Table],
        schema: str,
        columns: tuple[str, ...] = ("weights",),
        turn: int | None = None,
    ) -> DataFrame:
        """Apply `shard_fn` to the shards of round `turn`, or all, loading parameter `columns`."""
        layout = parameters.layout

        def process_shard(packed: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(packed):
                return pa.table({})
            shard = packed.to_pylist()[0]
            keys = rows["key"].to_numpy()
            is_dense = keys % KINDS == DENSE
            order = np.lexsort((keys, is_dense))
            state = layout.read(rows, columns, order)
            first_dense = len(keys) - int(is_dense.sum())
            flat_weights = state[0, first_dense:].reshape(-1)[
                : layout.architecture.dense_size
            ]
            return shard_fn(
                Shard(
                    number=shard["shard"],
                    users=np.frombuffer(shard["users"], np.int32),
                    tracks=np.frombuffer(shard["tracks"], np.int32),
                    labels=np.frombuffer(shard["labels"]).astype(layout.dtype),
                    positives=np.frombuffer(shard["positives"], np.int64),
                    keys=keys[order],
                    state=state,
                    first_dense=first_dense,
                    network=Network(layout.architecture, flat_weights),
                )
            )

        first_shard, num_shards = (
            (0, self.count) if turn is None else (turn * self.width, self.width)
        )
        bounds = lit(first_shard), lit(first_shard + num_shards - 1)
        table = parameters.table.select("key", *columns)
        is_active = col("shard").between(*bounds)
        dense = table.filter(_key_kind() == DENSE).withColumn(
            "shard", explode(sequence(*bounds))
        )
        shard_params = table.join(self._routes.filter(is_active), "key").unionByName(
            dense
        )
        packed = group_into_partitions(
            self._packed.filter(is_active).drop("keys"), "shard", num_shards
        )
        cogrouped = packed.cogroup(
            group_into_partitions(shard_params, "shard", num_shards)
        )
        return cogrouped.applyInArrow(process_shard, schema)


def count_shards(
    samples: int, users: int, tracks: int, slots: int, min_samples: int
) -> int:
    """Return one shard per task slot while each gets `min_samples`, or more to fit in memory."""
    # Users are split across shards. A shard may need every track, but at most one per sample.
    shards_for_rows = (users + samples) / MAX_SHARD_ROWS
    if tracks < MAX_SHARD_ROWS:
        shards_for_rows = min(shards_for_rows, users / (MAX_SHARD_ROWS - tracks))
    min_shards = math.ceil(max(shards_for_rows, samples / MAX_SHARD_SAMPLES, 1))
    if min_shards > slots:
        return math.ceil(min_shards / slots) * slots
    return max(min_shards, min(slots, samples // min_samples))


def count_tiles(samples: int, users: int, tracks: int) -> tuple[int, int]:
    """Return (user groups, track blocks) so tiles fit in a task. Square tiles need fewest rows."""
    num_tiles = max(math.ceil(samples / MAX_SHARD_SAMPLES), 1)
    square_groups = min(round(math.sqrt(num_tiles * users / max(tracks, 1))), num_tiles)
    num_groups = max(square_groups, math.ceil(2 * users / MAX_SHARD_ROWS), 1)
    return num_groups, math.ceil(
        max(num_tiles / num_groups, 2 * tracks / MAX_SHARD_ROWS)
    )


def fold_updates(
    parameters: Parameters,
    updates: DataFrame,
    combine: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table],
    totals: tuple[str, ...],
    shards: Shards,
    path: str,
    ended_turn: int | None = None,
) -> dict[str, float]:
    """Merge the shards' updates into the table, write it to a new `path`, and return the `totals`.

    `combine` receives a block of parameter rows, their updates in deterministic order, and the row
    index of each update. It returns the updated rows, with one extra column per total. Updates
    must be additive, since they are pre-aggregated into partial sums when there are many shards.

    With `ended_turn`, each row is instead appended to the `pending_updates_folder` of the next
    round that needs it, or of the last round if none does.
    """
    shuffle_bytes = (
        parameters.size + shards.rows / shards.turns
    ) * parameters.layout.row_bytes
    num_tasks = max(shards.width, math.ceil(shuffle_bytes / FOLD_BYTES))

    def merge(rows: pa.Table, row_updates: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        row_updates = row_updates.sort_by(
            [("key", "ascending"), ("shard", "ascending")]
        )
        return combine(
            rows, row_updates, np.searchsorted(rows["key"], row_updates["key"])
        )

    def merge_and_route(rows: pa.Table, row_updates: pa.Table) -> pa.Table:
        transitions = rows.select(["key", "due"]).drop_null()
        merged = merge(rows.filter(rows["due"].is_null()), row_updates)
        positions = pc.index_in(merged["key"], transitions["key"].combine_chunks())
        return merged.append_column("due", transitions["due"].take(positions))

    def group_by_block(df: DataFrame, *salt: Column):
        block = pmod(xxhash64("key", *salt), lit(num_tasks)).cast("int")
        return group_into_partitions(df.withColumn("block", block), "block", num_tasks)

    if shards.width > FAN_IN:
        layout = parameters.layout
        salted = group_by_block(updates, floor(col("shard") / FAN_IN))
        updates = salted.applyInArrow(
            lambda table: _sum_updates_by_key(layout, table), updates.schema
        )
    schema = ", ".join([TABLE_SCHEMA, *(f"{name} double" for name in totals)])
    if ended_turn is None:
        merged = (
            group_by_block(parameters.table)
            .cogroup(group_by_block(updates))
            .applyInArrow(merge, schema)
        )
    else:
        transitions = shards.handovers.filter(col("turn") == ended_turn).drop("turn")
        grouped = group_by_block(
            parameters.table.unionByName(transitions, allowMissingColumns=True)
        )
        routed = grouped.cogroup(group_by_block(updates)).applyInArrow(
            merge_and_route, f"{schema}, due int"
        )
        default_due = when(_key_kind() == DENSE, ended_turn + 1).otherwise(
            shards.turns - 1
        )
        merged = routed.withColumn("due", coalesce("due", default_due)).hint(
            "rebalance", "due"
        )
    observation = Observation()
    observed = merged.observe(
        observation, *(F.sum(name).alias(name) for name in totals)
    )
    writer = observed.drop(*totals).write.option("parquet.enable.dictionary", False)
    partition_col = None if ended_turn is None else "due"
    writer.parquet(path, mode="append", partitionBy=partition_col, compression="none")
    return observation.get


def pending_updates_folder(path: str, turn: int) -> str:
    """Return the partition directory where `fold_updates` writes the rows due in round `turn`."""
    return f"{path}/due={turn}"


def _sum_updates_by_key(layout: ParameterLayout, updates: pa.Table) -> pa.Table:
    """Sum the updates for each key, keeping the lowest contributing shard number."""
    updates = updates.drop_columns("block").sort_by(
        [("key", "ascending"), ("shard", "ascending")]
    )
    _, starts = np.unique(updates["key"], return_index=True)

    def aggregate_column(name: str) -> pa.Array | np.ndarray:
        if name in ("key", "shard"):
            return updates[name].take(starts)
        if pa.types.is_binary(updates[name].type):
            return to_bytes(np.add.reduceat(layout.read(updates, (name,))[0], starts))
        return np.add.reduceat(updates[name].to_numpy(), starts)

    return pa.table({name: aggregate_column(name) for name in updates.column_names})


def _key_kind() -> Column:
    return pmod("key", lit(KINDS))


def _pack_shard(samples: pa.Table, is_tile: bool) -> pa.Table:
    order = np.lexsort([samples[name].to_numpy() for name in reversed(_SAMPLE_ORDER)])
    kinds = {"user_idx": USER, "item_idx": TRACK}
    indices = {name: samples[name].unique() for name in kinds}
    keys = np.sort(
        np.concatenate([indices[n].to_numpy() * KINDS + kinds[n] for n in kinds])
    )

    def encode_row_indices(name: str) -> bytes:
        row_indices = np.searchsorted(
            keys, indices[name].to_numpy() * KINDS + kinds[name]
        )
        positions = pc.index_in(samples[name], indices[name]).to_numpy()
        return row_indices.astype(np.int32)[positions[order]].tobytes()

    positives = samples["positive_idx"].to_numpy()[order] if is_tile else ()
    return pa.table(
        {
            "shard": samples["shard"][:1],
            "keys": to_lists(keys[None]),
            "users": [encode_row_indices("user_idx")],
            "tracks": [encode_row_indices("item_idx")],
            "labels": [samples["label"].to_numpy()[order].tobytes()],
            "positives": [np.asarray(positives, np.int64).tobytes()],
        }
    )
