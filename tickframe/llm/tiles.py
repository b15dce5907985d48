"""Connected components under a pairwise predicate within groups of any size, without enumerating all pairs.

Tasks compare tiles of bounded size and return only the edges that merge components. A group larger than one tile
is first hash-partitioned into tiles with two independent seeds, which connects a large cluster of similar members
in linear time. Only the outliers, the members outside the group's largest component, are then compared with all
other members. The components are therefore exact, and work is quadratic only in the outliers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickframe.llm.arrays import run_offsets
from tickframe.llm.components import connected_components, union_sets, with_component
from tickframe.operators.lookup import Lookup
from tickframe.storage import materialize

# A matcher takes a cell (the members of one or two tiles) and returns a pairwise predicate over its row indices.
Test = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Table], Test]

CELL_KEYS = ("group", "low", "high")
NUM_PROBES = 16


def components_within_groups(members_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``node, component`` rows for the edges that ``matcher`` finds within each ``group``.

    ``members_df`` must have ``group``, ``node``, ``load`` (the fraction of a tile the row occupies, at most 1) and
    any columns the matcher reads. A node may belong to several groups.
    """
    members_df = materialize(members_df, "group-members")
    large_groups = Lookup.of(
        members_df.groupBy("group")
        .agg(ceil(F.sum("load")).alias("tiles"))
        .filter("tiles > 1")
    )
    tile_count = col("tiles")
    tile_ids = when(tile_count.isNull(), array(lit(0))).otherwise(
        array(_assign_tile(0, tile_count), tile_count + _assign_tile(1, tile_count))
    )
    tiled_df = large_groups.attach(members_df, ["group"], "left").withColumn(
        "tile", explode(tile_ids)
    )
    edges_df = _find_new_edges(
        tiled_df.withColumns(
            {"low": tiled_df.tile, "high": tiled_df.tile, "component": tiled_df.node}
        ),
        matcher,
    )
    components_df = connected_components(edges_df)
    if large_groups.table.isEmpty():
        return components_df
    large_group_members_df = with_component(
        large_groups.attach(members_df, ["group"]), components_df
    )
    return connected_components(
        components_df.toDF("a", "b").union(
            _find_new_edges(_pair_unmatched_tiles(large_group_members_df), matcher)
        )
    )


def _assign_tile(seed: int, tile_count: Column) -> Column:
    return pmod(xxhash64("group", "node", lit(seed)), tile_count)


def _pair_unmatched_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate members to pair each outlier tile with every tile in its group. Outlier tiles are numbered first."""
    loads_df = members_df.groupBy("group", "component").agg(F.sum("load").alias("load"))
    tile_plan_df = loads_df.groupBy("group").agg(
        F.max(struct("load", "component"))["component"].alias("main"),
        ceil(F.max("load")).alias("main_tiles"),
        ceil(F.sum("load") - F.max("load")).alias("stray_tiles"),
    )
    planned_df = Lookup.of(tile_plan_df.filter("stray_tiles > 0")).attach(
        members_df, ["group"]
    )
    is_outlier = col("component") != col("main")
    outlier_tile_count = col("stray_tiles")
    main_tile_count = col("main_tiles")
    tile_id = when(is_outlier, _assign_tile(2, outlier_tile_count)).otherwise(
        outlier_tile_count + _assign_tile(2, main_tile_count)
    )
    paired_tile_ids = sequence(
        lit(0),
        when(is_outlier, outlier_tile_count + main_tile_count).otherwise(
            outlier_tile_count
        )
        - 1,
    )
    tiled_df = planned_df.select(
        "*", tile_id.alias("tile"), explode(paired_tile_ids).alias("partner")
    )
    return tiled_df.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )


def _find_new_edges(tiled_df: DataFrame, matcher: Matcher) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _regroup_by_cell(batches):
            a, b = np.concatenate(
                [_build_spanning_forest(cell, matcher) for cell in cells], axis=1
            )
            yield pa.record_batch({"a": a, "b": b})

    return (
        tiled_df.repartition(*CELL_KEYS)
        .sortWithinPartitions(*CELL_KEYS)
        .mapInArrow(emit_edges, "a long, b long")
    )


def _regroup_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Regroup sorted batches into cells. Most cells are too small to justify the overhead of a separate UDF call."""
    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        rows = pa.concat_tables([*pending, pa.table(batch)])
        offsets = run_offsets(*(rows[key].to_numpy() for key in CELL_KEYS))
        *complete, last = (
            rows.slice(start, end - start) for start, end in pairwise(offsets)
        )
        pending = [last]
        if complete:
            yield complete
    if pending:
        yield pending


def _build_spanning_forest(cell: pa.Table, matcher: Matcher) -> np.ndarray:
    """Return a spanning forest of the edges within one tile or between two, as two rows of input component ids."""
    component_ids, component_indices = np.unique(
        cell["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    tile_ids = cell["tile"].to_numpy()
    left, right = (
        np.flatnonzero(tile_ids == cell[side][0].as_py()) for side in ("low", "high")
    )
    predicate = matcher(cell)

    def union_matches(left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        if len(left_rows) and len(right_rows):
            rows, columns = np.nonzero(predicate(left_rows, right_rows))
            union_sets(
                roots,
                component_indices[left_rows[rows]],
                component_indices[right_rows[columns]],
            )

    # A few probe rows usually connect most of the cell, so pairs within the largest component can then be skipped.
    union_matches(left[:NUM_PROBES], right)
    if len(left := left[NUM_PROBES:]):
        is_main = (
            roots[component_indices] == np.bincount(roots[component_indices]).argmax()
        )
        union_matches(left[~is_main[left]], right)
        union_matches(left[is_main[left]], right[~is_main[right]])
    return np.stack([component_ids, component_ids[roots]])[
        :, roots != np.arange(len(component_ids))
    ]
