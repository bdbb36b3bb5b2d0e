"""Verify sets that share a signature in bounded-size tiles, without shuffling one row per pair.

Every set is assigned to one cell, a small bucket in which similar sets tend to be co-located. A tile
is either a single cell or the sets from two cells that share a signature across them. Each task
computes a tile's candidate pairs and exact intersection sizes by matrix multiplication, so a set is
shuffled once per tile, regardless of how many signatures and candidates it has there.

The input `sets` has the columns `row`, `size`, `signatures`, `shareable` (the packed features that
may also occur in other sets), and `home` (a MinHash of those features).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tuneloom.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    offsets_to_list_indices,
    unpack_binary,
)
from tuneloom.llm.components import connected_components, find_local_roots
from tuneloom.llm.partenum import PartEnum
from tuneloom.llm.tasks import Columns, map_groups
from tuneloom.operators.ordering import repartition_for_fanout
from tuneloom.workspace import materialize

CELL_FEATURES = 1 << 18
# Fixed overhead added to each set's size, which limits a cell to about 500 sets.
_SET_FEATURES = 512
_MATRIX_COLUMNS = 4096
_LANES_PER_TOUR = 1024
_SEAT = ["row", "size", "signatures", "shareable", "cell", "label"]


def find_similarity_edges(
    sets: DataFrame, scheme: PartEnum, cell_features: int
) -> DataFrame:
    """Return one row per similar pair, with `left`, `right`, `intersection` and `union`."""
    labelled = _assign_cells(sets, cell_features).withColumn("label", col("row"))
    members = materialize(labelled.select(*_SEAT, lit(0).alias("weight")))

    def find_tile_edges(tile: pa.Table) -> Columns:
        left, right, intersection, union = _verify_candidate_pairs(tile, scheme)
        row_ids = tile["row"].to_numpy()
        return {
            "left": row_ids[left],
            "right": row_ids[right],
            "intersection": intersection,
            "union": union,
        }

    assignments = members.select(*_SEAT, _diagonal_tile()).unionByName(
        _assign_cross_cell_tiles(members, scheme)
    )
    return _map_tiles(
        assignments,
        find_tile_edges,
        "left bigint, right bigint, intersection bigint, union bigint",
    )


def find_components(sets: DataFrame, scheme: PartEnum, cell_features: int) -> DataFrame:
    """Return the `row` and connected `component` of each set.

    A component's ID is one of its row IDs, or the bitwise complement of one.

    Components are first resolved within each cell. When a `home` bucket spans several cells, its
    most representative set (the leader) is replicated to all of them, and the leaders are then
    compared with each other. This collapses a large cluster of near-duplicates to one label in
    linear time. Across cells, only sets that still have different labels are compared.
    """

    def label_local_components(tile: pa.Table) -> Columns:
        labels, roots = _find_tile_components(tile, scheme)
        label = roots[np.searchsorted(labels, tile["label"])]
        weight = np.where(label < 0, tile["lanes"], 0)
        relabelled = tile.drop(["label", "lanes", "resident", "tile"]).append_column(
            "label", [label]
        )
        relabelled = relabelled.append_column("weight", [weight]).filter(
            tile["resident"]
        )
        return dict(zip(relabelled.column_names, relabelled.columns))

    schema = (
        "row bigint, size bigint, signatures array<bigint>, shareable binary, cell bigint, "
        "leads boolean, label bigint, weight bigint"
    )
    members = materialize(
        _map_tiles(
            _assign_local_tiles(_assign_cells(sets, cell_features)),
            label_local_components,
            schema,
        )
    )
    if members.filter("leads").count() > 1:
        members = _merge_labels(members, materialize(members.filter("leads")), scheme)
    return _merge_labels(members, members, scheme).select(
        "row", col("label").alias("component")
    )


def _merge_labels(
    members: DataFrame, candidates: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Merge the labels of `members` that are connected by cross-cell edges among `candidates`."""

    def find_label_edges(tile: pa.Table) -> Columns:
        labels, roots = _find_tile_components(tile, scheme)
        return {"label": labels[roots != labels], "root": roots[roots != labels]}

    edges = _map_tiles(
        _assign_cross_cell_tiles(candidates, scheme),
        find_label_edges,
        "label bigint, root bigint",
    )
    merged = members.join(
        connected_components(edges).toDF("label", "root"), "label", "left"
    )
    return merged.withColumn("label", coalesce("root", "label")).drop("root")


def _shareable_count() -> Column:
    return (length("shareable") / 8).cast("bigint").alias("common")


def _diagonal_tile() -> Column:
    return array("cell", "cell").alias("tile")


def _assign_cells(sets: DataFrame, cell_features: int) -> DataFrame:
    """Assign each set to a cell, salting oversized `home` buckets across `lanes` cells.

    In each salted bucket, one set is chosen as the leader and flagged with `leads`.
    """
    bucket_stats = sets.groupBy("home").agg(
        ceil(F.sum(col("size") + _SET_FEATURES) / cell_features).alias("lanes"),
        max_by("row", _shareable_count() / col("size")).alias("leader"),
    )
    return (
        sets.join(materialize(bucket_stats.filter("lanes > 1")), "home", "left")
        .fillna({"lanes": 1})
        .withColumn("leads", col("row").eqNullSafe(col("leader")))
        .withColumn("cell", xxhash64("home", pmod(xxhash64("row"), "lanes")))
    )


def _assign_local_tiles(cells: DataFrame) -> DataFrame:
    """Assign each set to its own cell's tile, and replicate leaders to every cell of their bucket.

    Leaders get negative labels so that they take precedence when the minimum label is chosen.
    """
    max_salt = col("lanes") - 1
    batch_starts = explode(sequence(lit(0), max_salt, lit(_LANES_PER_TOUR)))
    salts = explode(
        sequence("tour", least(col("tour") + _LANES_PER_TOUR - 1, max_salt))
    )
    target_cell = xxhash64("home", "lane")
    leaders = (
        repartition_for_fanout(
            cells.filter("leads").withColumn("tour", batch_starts), "home", "tour"
        )
        .withColumn("lane", salts)
        .withColumn("resident", col("cell") == target_cell)
        .withColumns({"cell": target_cell, "label": bitwise_not("row")})
    )
    non_leaders = cells.filter("NOT leads").withColumns(
        {"resident": lit(True), "label": col("row")}
    )
    columns = [*_SEAT, "lanes", "leads", "resident", _diagonal_tile()]
    return non_leaders.select(columns).union(leaders.select(columns))


def _assign_cross_cell_tiles(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Assign each set to a tile with every other cell that shares a signature under another label.

    A set's signature is pruned if the set could not be similar even to the smallest set with that
    signature. The remaining postings are grouped by signature and cell. Groups that contain only
    the signature's dominant (`prevailing`) label are never joined with each other, so a large
    cluster that is already merged produces no pairs here.
    """
    set_metadata = members.withColumn("common", _shareable_count()).drop("shareable")
    postings = set_metadata.withColumn("signature", explode("signatures"))
    is_mixed = (F.min("cell") != F.max("cell")) & (F.min("label") != F.max("label"))
    signature_stats = postings.groupBy("signature").agg(
        max_by("label", "weight").alias("prevailing"),
        F.min("size").alias("smallest"),
        is_mixed.alias("mixed"),
    )
    groups = materialize(
        postings.join(materialize(signature_stats.filter("mixed")), "signature")
        .filter(scheme.similar(col("common"), expr("size + smallest - common")))
        .groupBy("signature", "cell", "prevailing")
        .agg(
            sort_array(collect_list("row")).alias("rows"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("sole"),
        )
    )

    def as_right_side(df: DataFrame) -> DataFrame:
        return df.select("signature", "cell", "sole").toDF(
            "signature", "host", "host_sole"
        )

    is_resolved = col("sole").eqNullSafe(col("prevailing"))
    unresolved = groups.filter(~is_resolved)
    group_pairs = unresolved.join(as_right_side(groups), "signature").unionByName(
        groups.filter(is_resolved).join(as_right_side(unresolved), "signature")
    )
    tile = sort_array(array("cell", "host")).alias("tile")
    assignments = materialize(
        group_pairs.filter("cell != host AND coalesce(sole != host_sole, true)")
        .groupBy("cell", "host")
        .agg(array_distinct(flatten(collect_set("rows"))).alias("rows"))
        .select(explode("rows").alias("row"), tile)
    )
    return assignments.join(members.select(_SEAT), "row")


def _map_tiles(
    seats: DataFrame, function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    return map_groups(
        repartition_for_fanout(seats, "tile").groupBy("tile"), function, schema
    )


def _find_tile_components(
    tile: pa.Table, scheme: PartEnum
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's sorted distinct labels and, for each, the minimum label in its component."""
    labels, node_ids = np.unique(tile["label"].to_numpy(), return_inverse=True)
    if len(labels) == 1:
        return labels, labels
    left, right, _, _ = _verify_candidate_pairs(tile, scheme)
    return (
        labels,
        labels[find_local_roots(len(labels), node_ids[left], node_ids[right])],
    )


def _verify_candidate_pairs(tile: pa.Table, scheme: PartEnum) -> tuple[np.ndarray, ...]:
    """Return the indices, intersection sizes and union sizes of similar pairs sharing a signature."""
    cells, labels, sizes = (tile[name].to_numpy() for name in ("cell", "label", "size"))
    left, right = (np.flatnonzero(cells == cell) for cell in tile["tile"][0].as_py())
    signatures = pc.list_flatten(tile["signatures"]).to_numpy()
    offsets = counts_to_offsets(pc.list_value_length(tile["signatures"]).to_numpy())
    i, j = np.nonzero(_compute_intersection_sizes(signatures, offsets, left, right))
    a, b = left[i], right[j]
    is_candidate = (labels[a] != labels[b]) & ((cells[a] != cells[b]) | (a < b))
    intersection = np.zeros(len(a), np.int64)
    if is_candidate.any():
        intersection = _compute_intersection_sizes(
            *unpack_binary(tile["shareable"], np.uint64), left, right
        )[i, j]
    union = sizes[a] + sizes[b] - intersection
    is_match = is_candidate & scheme.similar(intersection, union)
    return a[is_match], b[is_match], intersection[is_match], union[is_match]


def _compute_intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the `left` lists and the `right` lists."""
    order = np.argsort(values)
    row_idx = offsets_to_list_indices(offsets)[order]
    col_idx = np.cumsum(run_start_mask(values[order])) - 1
    chunk_bounds = np.flatnonzero(run_start_mask(col_idx // _MATRIX_COLUMNS))[1:]
    intersections = np.zeros((len(left), len(right)), np.int64)
    for rows, columns in zip(
        np.split(row_idx, chunk_bounds),
        np.split(col_idx % _MATRIX_COLUMNS, chunk_bounds),
    ):
        matrix = np.zeros((len(offsets) - 1, columns[-1] + 1), np.float32)
        matrix[rows, columns] = 1
        intersections += (matrix[left] @ matrix[right].T).astype(np.int64)
    return intersections
