from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

from stocktally.llm import queries
from stocktally.llm.sharding import assign_shards, link_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, add_dirty_rows
from tests.support import collect_sorted


def assert_balanced(rows: list, n_shards: int) -> None:
    mean_shard_size = sum(row.size for row in rows) / n_shards
    max_doc_size = max(row.size for row in rows)
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size)
            <= 0.02 * mean_shard_size + max_doc_size
        )


def shards_by_text(rows: list, texts) -> dict[str, set[int]]:
    shards = defaultdict(set)
    for row in rows:
        shards[texts[row.doc_id] or ""].add(row.shard)
    return shards


def test_colocates_duplicates_and_splits_oversized_groups(spark, rng):
    hot_text = random_text(rng, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *[hot_text] * 200,
        *[random_text(rng, 20) for _ in range(15)] * 3,
        *(random_text(rng, 20) for _ in range(350)),
    ]
    docs = add_dirty_rows(documents(spark, texts))
    rows = assign_shards(docs, link_exact_duplicates(docs), 6).collect()
    sizes = [len((text or "").encode()) + 1 for text in texts]
    assert sorted((row.doc_id, row.size) for row in rows) == list(enumerate(sizes))
    assert_balanced(rows, 6)
    assert [
        text for text, shards in shards_by_text(rows, texts).items() if len(shards) > 1
    ] == [hot_text]


def test_edge_cut_is_small_when_every_document_is_linked(spark):
    edges = [
        edge
        for start in range(0, 600, 6)
        for edge in combinations(range(start, start + 6), 2)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (1, 0), (2, 2), (3, None), (4, 9999)], "doc_id long, other_id long"
    )
    rows = assign_shards(
        documents(spark, ["text"] * 600), edges_df, 4, slack=0.05, passes=5
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert len(rows) == 600 and max(row.slot for row in rows) < 1.05 * 150
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.1 * len(edges)


def test_single_pass_matches_reference_label_propagation_regardless_of_row_order(
    spark, rng
):
    n_docs, n_shards = 60, 3
    edges = {
        tuple(sorted((node, (node + rng.randrange(1, 6)) % n_docs)))
        for node in [*range(n_docs)] * 2
    }
    neighbors = [
        [a + b - node for a, b in edges if node in (a, b)] for node in range(n_docs)
    ]
    hashes = (
        spark.range(n_docs)
        .selectExpr("xxhash64(id)", *(f"xxhash64(id, {n})" for n in range(n_shards)))
        .collect()
    )
    initial_shards = {
        node: rank * n_shards // n_docs
        for rank, node in enumerate(sorted(range(n_docs), key=hashes.__getitem__))
    }
    proposals = {}
    for node in range(n_docs):
        votes = Counter(initial_shards[neighbor] for neighbor in neighbors[node])
        target = max(votes, key=lambda shard: (votes[shard], hashes[node][1 + shard]))
        if gain := votes[target] - votes[initial_shards[node]]:
            proposals[node] = gain, node, target
    moves = {
        node: proposal[2]
        for node, proposal in proposals.items()
        if not any(
            initial_shards[neighbor] == proposal[2]
            and proposals.get(neighbor, ()) > proposal
            for neighbor in neighbors[node]
        )
    }
    docs = (
        documents(spark, ["text"] * n_docs)
        .orderBy("doc_id", ascending=False)
        .repartition(5)
    )
    assignments_df = assign_shards(
        docs,
        spark.createDataFrame(edges, "doc_id long, other_id long"),
        n_shards,
        slack=9,
        passes=1,
    )
    assert moves and collect_sorted(assignments_df, "doc_id", "shard") == sorted(
        (initial_shards | moves).items()
    )


def test_query_balances_shards_by_bytes(spark, tables, given_texts):
    rows = queries.balanced_shards(spark, tables).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        n: crc32(text.encode()) for n, text in given_texts.items()
    }
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_balanced(rows, 16)
    assert all(
        len(shards) == 1 for shards in shards_by_text(rows, given_texts).values()
    )
