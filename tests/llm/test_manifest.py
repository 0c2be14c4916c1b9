from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from stocktally.llm.id_bitmaps import with_ranks
from stocktally.llm.manifest import (
    Manifest,
    TreeShape,
    build_manifest,
    build_proofs,
    find_unlisted_documents,
    verify_documents,
)
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import collect_sorted

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and, for each leaf, its left and right sibling hashes at every level."""
    paths, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % arity
            path.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, leaves_per_node = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], paths


def reference_merkle_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), arity) for group in groups
    ]
    root, upper_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], leaf_of(row), subroot, root, (*path, *upper_path))
        for group, (subroot, paths), upper_path in zip(groups, subtrees, upper_paths)
        for row, path in zip(group, paths)
    ]


def make_corpus_df(spark, rows: list[tuple]):
    return (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(3)
        .selectExpr("*", "1 as tree", "2 as node", "3 as position")
    )


def collect_proofs(manifest: Manifest) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof)))
        for row in build_proofs(manifest).collect()
    )


def test_ranks_match_sort_order_for_dense_sparse_duplicate_and_null_ids(spark, rng):
    ids = [
        *range(-70, 9000),
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
        -(2**63),
        2**63 - 1,
    ]
    ids += [None] * 40 + [63] * 40 + [4096]
    rows = [
        (rng.choice(["hot", "hot", "other"]), doc_id, tiebreaker)
        for tiebreaker, doc_id in enumerate(rng.sample(ids, len(ids)))
    ]
    expected = []
    for group in ("hot", "other"):
        sort_keys = sorted(
            (doc_id is not None, doc_id, tiebreaker)
            for name, doc_id, tiebreaker in rows
            if name == group
        )
        expected += [
            (tiebreaker, position, len(sort_keys))
            for position, (*_, tiebreaker) in enumerate(sort_keys)
        ]
    ranked_df = with_ranks(
        spark.createDataFrame(rows, "name string, doc_id long, tie int"), "name", "tie"
    )
    assert collect_sorted(ranked_df, "tie", "position", "width") == sorted(expected)


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)])
def test_proofs_match_reference_merkle_tree(spark, rng, shape):
    source_sizes = {
        None: 10,
        "": 9,
        "hot": 200,
        "é": 1,
        "￿": 2,
        "😀": 28,
        **{f"small{n}": n for n in range(1, 6)},
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (
            doc_id,
            source,
            rng.choice(["en", "", None]),
            rng.choice([0, -5, None]),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for doc_id, source in zip(rng.sample(range(-5000, 9000), len(sources)), sources)
    ]
    rows += [
        rows[50],
        (rows[60][0], "hot", "en", 1, random_text(rng, 30_000)),
        (None, "hot", None, None, None),
    ]
    assert collect_proofs(
        build_manifest(make_corpus_df(spark, rows), shape)
    ) == Counter(reference_merkle_proofs(rows, shape.arity))


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark):
    row = (1, "a", "en", 2, "hi")
    assert list(collect_proofs(build_manifest(make_corpus_df(spark, [row])))) == [
        (1, *[digest("1:11:a2:en1:22:hi")] * 3, ())
    ]
    empty_manifest = build_manifest(make_corpus_df(spark, []))
    assert (
        empty_manifest.root is None
        and verify_documents(make_corpus_df(spark, [row]), empty_manifest).collect()
        == []
    )


def test_saved_manifest_detects_modified_missing_and_added_documents(spark, tmp_path):
    rows = [(doc_id, "ab"[doc_id % 2], "en", 4, "text") for doc_id in range(12)] + [
        (11, "a", "en", 4, "twin")
    ]
    build_manifest(make_corpus_df(spark, rows)).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    modified_df = make_corpus_df(
        spark,
        [
            (0, "a", "en", 4, "test"),
            (1, "a", "en", 4, "text"),
            *rows[3:],
            (12, "a", "en", 0, ""),
        ],
    )
    verification_df = verify_documents(modified_df, manifest).withColumn(
        "is_there", col("folded_root").isNotNull()
    )
    assert collect_sorted(verification_df, "doc_id", "is_there", "verified") == [
        (n, n != 2, n > 2) for n in [*range(12), 11]
    ]
    assert collect_sorted(find_unlisted_documents(modified_df, manifest), "doc_id") == [
        (0,),
        (1,),
        (12,),
    ]
