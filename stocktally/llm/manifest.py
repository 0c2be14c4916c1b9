"""A Merkle manifest of a corpus: a single root digest, plus a short inclusion proof for each document.

Each row is a leaf. The leaves of a source, ordered by ascending ``doc_id``, form a tree whose root is the source's
*subroot*. The subroots, ordered by source, form a tree whose root is the corpus *root*. While a level has more than
one node, each group of ``arity`` consecutive nodes (the last may be smaller) is hashed into a parent node. Digests
are SHA-256 in lower-case hex.

Texts are hashed without being shuffled. Bitmaps assign each leaf a position, which determines its *tile* and its slot
in that tile. A tile is an array of slots that is reduced by several levels at once, so each shuffle shrinks a tree by
a factor of several hundred.

Unlike the other operators, this one never drops rows: null ids and the null source sort first, and rows with the same
id are ordered by leaf digest. Null is distinct from empty, and columns outside `DIGEST_FIELDS` are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    floor,
    get,
    inline,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    sha2,
    struct,
    transform,
    when,
)

from stocktally.llm.corpus import bind_once, read_table
from stocktally.llm.id_bitmaps import with_ranks
from stocktally.llm.steps import stored
from stocktally.operators.joins import skew_aware_join, flag_matches, anti_join
from stocktally.operators.ranking import assign_row_numbers

DIGEST_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_NODE_KEYS = ["tree", "position"]
_PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class TreeShape:
    """A node has up to ``arity`` children. A tile spans ``tile_levels`` levels, which does not affect the digests."""

    arity: int = 3
    tile_levels: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(f"impossible shape: {self}")

    @property
    def slots(self) -> int:
        return self.arity**self.tile_levels


@dataclass(frozen=True)
class Manifest:
    """The ``root`` digest (null for an empty corpus), the ``leaves``, and the ``paths`` from leaf tiles to the root."""

    root: str | None
    shape: TreeShape
    leaves: DataFrame
    paths: DataFrame

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. The ``root`` table is written last and acts as the completion marker."""
        self.leaves.write.parquet(f"{folder}/leaves.parquet")
        self.paths.write.parquet(f"{folder}/paths.parquet")
        metadata = {"root": lit(self.root).cast("string")} | {
            name: lit(value) for name, value in vars(self.shape).items()
        }
        self.leaves.sparkSession.range(1).withColumns(metadata).drop(
            "id"
        ).write.parquet(f"{folder}/root.parquet")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        root, *shape_args = read_table(spark, folder, "root").first()
        return cls(
            root,
            TreeShape(*shape_args),
            read_table(spark, folder, "leaves"),
            read_table(spark, folder, "paths"),
        )


def leaf_digest() -> Column:
    """Hash a row's `DIGEST_FIELDS`, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = (col(field).cast("string") for field in DIGEST_FIELDS)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Hash all documents in one scan and build their Merkle trees. Only the root digest is collected to the driver."""
    # The prefix distinguishes the null source from the empty one and makes null sort first.
    tree_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "tree"
    )
    hashed = stored(
        docs.select(tree_key, col("doc_id").cast("long"), leaf_digest().alias("node"))
    )
    leaves = with_ranks(hashed, "tree", "node")
    source_tiers = _build_tiers(stored(_compute_tile_roots(leaves, shape)), shape)

    numbered, num_sources = assign_row_numbers(
        source_tiers[-1].selectExpr("tree as source", "node"), ["source"], "number"
    )
    subroots = numbered.selectExpr(
        "'' as tree",
        "number - 1 as position",
        f"{num_sources}L as width",
        "node",
        "source",
    )
    top_tiers = _build_tiers(subroots, shape)
    root_row = top_tiers[-1].first()

    paths = top_tiers[-1].withColumn("proof", array().cast(_PROOF_TYPE))
    for nodes in reversed(top_tiers[:-1]):
        paths = _propagate_proofs(nodes, paths.select(*_NODE_KEYS, "proof"), shape)
    paths = paths.selectExpr(
        "source as tree", "0L as position", "node as subroot", "proof"
    )
    for nodes in reversed(source_tiers[:-1]):
        paths = _propagate_proofs(nodes, paths, shape).select(*paths.columns)
    return Manifest(
        root_row["node"] if root_row else None, shape, leaves, stored(paths)
    )


def build_proofs(manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    A proof has one step per level up to the root, holding the concatenated ``left`` and ``right`` sibling digests.
    """
    return _with_proofs(manifest.leaves, manifest)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the rows of `build_proofs` with ``folded_root``, the root recomputed from ``docs``, and ``verified``.

    A missing document has a null ``folded_root`` and fails verification. If several rows of ``docs`` have the leaf's
    id, an unchanged row is preferred, then the one with the smallest digest. Only digests are joined; proofs are
    expanded afterwards.
    """
    doc_digests = stored(
        docs.select(col("doc_id").cast("long"), leaf_digest().alias("node"))
    )
    min_digests = doc_digests.groupBy("doc_id").agg(F.min("node").alias("received"))
    leaves = flag_matches(
        skew_aware_join(manifest.leaves, min_digests, ["doc_id"]),
        doc_digests,
        ["node"],
        "intact",
    )
    leaves = leaves.withColumn("received", expr("if(intact, node, received)")).drop(
        "intact"
    )
    recomputed = _with_proofs(
        leaves,
        manifest,
        compute_root_from_proof(col("received"), col("proof")).alias("folded_root"),
    )
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def find_unlisted_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for the rows that were added or changed since the manifest was built."""
    doc_digests = docs.select("doc_id", leaf_digest().alias("leaf"))
    return anti_join(
        doc_digests, manifest.leaves.selectExpr("node as leaf"), ["leaf"]
    ).select("doc_id", "leaf")


def _with_proofs(
    leaves: DataFrame, manifest: Manifest, *extra_columns: Column
) -> DataFrame:
    root = lit(manifest.root).cast("string").alias("root")
    leaf_proofs = _propagate_proofs(leaves, manifest.paths, manifest.shape)
    return leaf_proofs.select(
        "doc_id", col("node").alias("leaf"), "subroot", root, "proof", *extra_columns
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Return ``nodes`` followed by successive tiers of tile roots, until every tree is reduced to one node."""
    tiers = [nodes]
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while max_width > shape.slots ** (len(tiers) - 1):
        tiers.append(stored(_compute_tile_roots(tiers[-1], shape)))
    return tiers


def _compute_tile_roots(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    tiles = _build_tiles(nodes.select(*_NODE_KEYS, "width", "node"), shape)
    return tiles.selectExpr(
        *_NODE_KEYS,
        f"(width - 1) div {shape.slots} + 1 as width",
        "element_at(levels, -1)[0] as node",
    )


def _build_tiles(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into tiles, each with its next-tier ``position``, its ``slots`` and the digests of all ``levels``.

    ``width`` is the node count of the whole tree, so even a partially filled tile can tell where the tree ends.
    """
    slot_index = (col("position") % shape.slots).cast("int")
    payload = struct(*nodes.drop("tree", "width").columns)
    grouped = nodes.groupBy(
        "tree", expr(f"position div {shape.slots}").alias("tile"), "width"
    ).agg(map_from_entries(collect_list(struct(slot_index, payload))).alias("held"))
    slots = transform(
        sequence(lit(0), F.size("held") - 1), lambda index: col("held")[index]
    )
    tiles = grouped.select(
        "tree", col("tile").alias("position"), "width", slots.alias("slots")
    )

    def compute_parents(level: Column) -> Column:
        starts = sequence(lit(0), F.size(level) - 1, lit(shape.arity))
        return transform(
            starts,
            lambda start: sha2(
                _concat_digests(level, start, start + shape.arity, shape.arity), 256
            ),
        )

    subtree_sizes = lit([shape.arity**level for level in range(shape.tile_levels)])
    levels = aggregate(
        F.filter(subtree_sizes, lambda size: size < col("width")),
        array("slots.node").cast("array<array<string>>"),
        lambda acc, _: array_append(
            acc, bind_once(element_at(acc, -1), compute_parents)
        ),
    )
    return tiles.withColumn("levels", levels)


def _propagate_proofs(
    nodes: DataFrame, paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add each node's ``proof``: the steps within its tile, followed by the tile's own proof from ``paths``."""

    def build_step(position: Column, level: Column, height: Column) -> Column:
        index = floor(position % shape.slots / F.pow(lit(shape.arity), height)).cast(
            "int"
        )

        def get_siblings(index: Column) -> Column:
            group_start = index - index % shape.arity
            left = _concat_digests(level, group_start, index, shape.arity - 1)
            right = _concat_digests(
                level, index + 1, group_start + shape.arity, shape.arity - 1
            )
            return struct(left.alias("left"), right.alias("right"))

        return bind_once(index, get_siblings)

    def with_steps(slot: Column) -> Column:
        non_root_levels = F.slice("levels", 1, F.size("levels") - 1)
        steps = transform(
            non_root_levels,
            lambda level, height: build_step(slot["position"], level, height),
        )
        return slot.withField("steps", steps)

    path_columns = paths.drop("position").columns
    exploded = (
        _build_tiles(nodes, shape)
        .join(paths, _NODE_KEYS)
        .select(*path_columns, inline(transform("slots", with_steps)))
    )
    return exploded.withColumn("proof", concat("steps", "proof")).drop("steps")


def _concat_digests(
    level: Column, start: Column, stop: Column, max_count: int
) -> Column:
    """Concatenate up to ``max_count`` digests from ``level[start:stop]``, skipping out-of-range indices."""
    return concat_ws(
        "",
        *(
            when(start + offset < stop, get(level, start + offset))
            for offset in range(max_count)
        ),
    )
