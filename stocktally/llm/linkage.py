"""Connected components of items that share a blocking key and match, without enumerating all candidate pairs."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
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

from stocktally.llm.arrays import map_partition_rows
from stocktally.llm.steps import stored, stored_step
from stocktally.operators.components import connected_components
from stocktally.operators.joins import skew_aware_join, semi_join

# Takes an array of labels and one tuple per additional item column, and calls `union_labels` on linked items.
Linker = Callable[..., None]

_TILE_KEYS = ["pivot", "low_block", "high_block"]
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})


def union_labels(labels: np.ndarray, left: int, right: int) -> None:
    """Merge two items' components in place by replacing the higher label with the lower one."""
    low, high = sorted((labels[left], labels[right]))
    labels[labels == high] = low


@stored_step
def shared_keys(keys: DataFrame) -> DataFrame:
    """Keep the rows whose key can produce a link, adding the key's minimum item as ``pivot``.

    ``keys`` has the columns ``item`` (long), ``key`` and ``leads``. Any two linked items must share a key for which
    at least one of them has ``leads`` set.
    """
    can_link = (count("*") > 1) & bool_or("leads")
    pivots = (
        keys.groupBy("key")
        .agg(F.min("item").alias("pivot"), can_link.alias("useful"))
        .filter("useful")
    )
    return skew_aware_join(keys, stored(pivots.drop("useful")), ["key"], "inner")


@stored_step
def link_items(
    items: DataFrame, shared: DataFrame, linker: Linker, block_size: int = 256
) -> DataFrame:
    """Return each ``item`` with ``root``, the minimum item in its component. Unlinked items may be omitted.

    ``items`` has a unique ``item`` plus the columns ``linker`` needs, and ``shared`` is the output of `shared_keys`.

    The first pass assigns one label to most of a large near-duplicate group in linear time. The second pass is
    exhaustive, but only for keys that still span multiple labels. A task holds at most about two blocks of items.
    """
    labels = _compute_initial_labels(items, shared, linker, block_size)
    tiles = _build_all_pairs_tiles(_find_mixed_label_groups(shared, labels), block_size)
    roots = connected_components(
        _link_within_tiles(tiles, items, linker)
    ).withColumnRenamed("node", "label")
    return skew_aware_join(labels, roots, ["label"]).select(
        "item", coalesce("root", "label").alias("root")
    )


def _compute_initial_labels(
    items: DataFrame, shared: DataFrame, linker: Linker, block_size: int
) -> DataFrame:
    """Assign each item a ``label``: its own id or that of a lower item in its component.

    Items are grouped by their minimum neighbour (the pivot) and compared block by block, with the pivot added to every
    block. For groups with multiple blocks, the process repeats on the items whose labels propagated to others.
    """
    members = stored(shared.groupBy("item").agg(F.min("pivot").alias("pivot")))
    labels = members.select("item", col("item").alias("label"))
    while True:
        members = members.filter("item != pivot")
        groups = members.groupBy("pivot").agg(
            ceil(count("*") / block_size).alias("blocks")
        )
        links = _link_within_tiles(_build_pivot_tiles(members, groups), items, linker)
        label_updates = stored(
            links.groupBy(col("node").alias("label")).agg(F.min("other").alias("lower"))
        )
        labels = skew_aware_join(labels, label_updates, ["label"]).select(
            "item", coalesce("lower", "label").alias("label")
        )
        large_groups = groups.filter("blocks > 1")
        if large_groups.count() == 0:
            return stored(labels)
        representatives = semi_join(
            members, label_updates.select(col("lower").alias("item")), ["item"]
        )
        members = stored(semi_join(representatives, large_groups, ["pivot"]))


@stored_step
def _find_mixed_label_groups(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the items of keys that span multiple labels, grouped by each key's minimum label as ``pivot``."""
    labelled = stored(shared.drop("pivot").join(labels, "item"))
    label_ranges = labelled.groupBy("key").agg(
        F.min("label").alias("pivot"), F.max("label").alias("highest")
    )
    mixed = skew_aware_join(
        labelled, label_ranges.filter("pivot < highest"), ["key"], "inner"
    )
    return mixed.groupBy("pivot", "item", "label").agg(bool_or("leads").alias("leads"))


def _build_pivot_tiles(non_pivot_items: DataFrame, groups: DataFrame) -> DataFrame:
    assigned = skew_aware_join(non_pivot_items, groups, ["pivot"]).select(
        "pivot", "item", pmod(xxhash64("item"), "blocks")
    )
    pivots = groups.select(
        "pivot", "pivot", explode(_range_array(lit(0), col("blocks")))
    )
    members = assigned.union(pivots).toDF("pivot", "item", "block")
    return members.select("pivot", "block", "block", "item", "item").toDF(
        *_TILE_KEYS, "item", "label"
    )


def _build_all_pairs_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign items to tiles: one tile for a small group, or one per pair of blocks for a large group.

    Blocks fall into three categories: items with the most frequent label, other items with ``leads`` set, and the
    rest. Pairs of blocks within the first category, or within the last, do not need to be compared.
    """
    size, leading = col("size"), col("leading")
    per_label = members.groupBy("pivot", "label").agg(
        count("*").alias("size"), count_if("leads").alias("leading")
    )
    groups = per_label.groupBy("pivot").agg(
        F.sum(size).alias("size"),
        F.sum(leading).alias("leading"),
        F.max(struct(size, leading, "label")).alias("top"),
    )
    top, zero = col("top"), lit(0)
    top_end = ceil(top["size"] / block_size)
    leading_end = top_end + ceil((leading - top["leading"]) / block_size)
    num_blocks = leading_end + ceil(
        (size - top["size"] - leading + top["leading"]) / block_size
    )
    has_top_label = col("label") == top["label"]
    with_block_range = skew_aware_join(members, groups, ["pivot"]).withColumns(
        {
            "start": when(has_top_label, zero)
            .when(col("leads"), top_end)
            .otherwise(leading_end),
            "end": when(has_top_label, top_end)
            .when(col("leads"), leading_end)
            .otherwise(num_blocks),
        }
    )
    start = col("start")
    end = col("end")
    is_small = size <= 2 * block_size
    block = when(is_small, zero).otherwise(start + pmod(xxhash64("item"), end - start))
    partner_blocks = (
        when(is_small, array(block))
        .when(
            col("leads") & ~has_top_label,
            array_remove(_range_array(zero, num_blocks), block),
        )
        .otherwise(concat(_range_array(zero, start), _range_array(end, num_blocks)))
    )
    paired = with_block_range.select(
        "pivot",
        "item",
        "label",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tiles = paired.select(
        "pivot",
        least("block", "partner"),
        greatest("block", "partner"),
        "item",
        "label",
    )
    return tiles.toDF(*_TILE_KEYS, "item", "label")


def _range_array(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start.cast("long"), end - 1)).otherwise(array())


def _link_within_tiles(tiles: DataFrame, items: DataFrame, linker: Linker) -> DataFrame:
    """Run the linker on each tile and emit a link from each changed label to its new value, at most one per item."""

    def emit_links(rows: Iterable[tuple]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(rows, key=lambda row: row[: len(_TILE_KEYS)]):
            old_labels, *columns = list(zip(*tile))[len(_TILE_KEYS) :]
            labels = np.array(old_labels)
            linker(labels, *columns)
            yield from {
                (old, new)
                for old, new in zip(old_labels, labels.tolist())
                if old != new
            }

    tile_items = skew_aware_join(tiles, items, ["item"], "inner").select(
        *_TILE_KEYS, "label", *items.drop("item").columns
    )
    return map_partition_rows(
        tile_items.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        emit_links,
        _LINK_SCHEMA,
    )
