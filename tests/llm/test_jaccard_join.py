import random
from collections import Counter

import numpy as np
import pytest

from stocktally.llm import queries
from stocktally.llm.jaccard_join import near_duplicate_groups
from stocktally.llm.linkage import link_items, shared_keys, union_labels
from stocktally.llm.prefix_tree import link_similar_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    replace_random_words,
    random_text,
    shingles,
    similar,
    add_dirty_rows,
    words,
)
from tests.support import collect_sorted


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    return [
        (index, len(shingle_sets[index]), root)
        for index, root in enumerate(components(shingle_sets, similar))
    ]


def test_clusters_match_brute_force_with_small_block_size(spark, rng):
    chain_words = words(rng, 200)
    base_text = random_text(rng, 90)
    template = random_text(rng, 80)
    long_text = random_text(rng, 30_000)
    boundary_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(chain_words[start : start + 70]) for start in range(0, 120, 8)),
        *(replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(60)),
        *(f"{template} {random_text(rng, rng.randint(9, 24))}" for _ in range(40)),
        *[base_text] * 20,
        long_text,
        replace_random_words(rng, long_text, 200),
    ]
    rng.shuffle(texts)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[-78:]),
    ]
    actual = collect_sorted(
        near_duplicate_groups(add_dirty_rows(documents(spark, texts)), block_size=4)
    )
    assert actual == brute_force_clusters(texts)
    assert [root for _, _, root in actual[-3:]] == [
        len(texts) - 3,
        len(texts) - 3,
        len(texts) - 1,
    ]


def test_query_matches_brute_force(spark, tables, given_texts):
    assert collect_sorted(
        queries.near_duplicates(spark, tables)
    ) == brute_force_clusters(list(given_texts.values()))


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_prefix_tree_matches_all_pairs_connected_components(percent):
    for seed in range(150):
        rng = random.Random(seed)
        sets = [
            set(rng.sample(range(9), rng.randint(1, 9)))
            for _ in range(rng.randint(1, 14))
        ]
        counts = Counter(token for tokens in sets for token in tokens)
        sorted_sets = [
            np.array(sorted((counts[token], token) for token in tokens))
            for tokens in sets
        ]
        sets = [
            tokens
            | {(index, unique_token) for unique_token in range(rng.randint(0, 1))}
            for index, tokens in enumerate(sets)
        ]
        labels = np.arange(len(sets))
        packed = [
            (entries[:, 1].tobytes(), entries[:, 0].astype(np.uint32).tobytes())
            for entries in sorted_sets
        ]
        link_similar_sets(
            labels, [len(tokens) for tokens in sets], *zip(*packed), percent
        )
        assert labels.tolist() == components(
            sets, lambda left, right: similar(left, right, percent)
        )


def test_large_group_takes_linear_work_in_bounded_tiles_when_first_item_is_an_outlier(
    spark,
):
    items_processed = spark.sparkContext.accumulator(0)

    def link_equal_kinds(labels, kinds):
        if len(labels) > 100:
            raise OverflowError("the tile is too large")
        items_processed.add(len(labels))
        for index, kind in enumerate(kinds):
            union_labels(labels, index, kinds.index(kind))

    items_df = spark.range(3000).selectExpr("id as item", "id % 1000 = 0 as kind")
    keys_df = shared_keys(items_df.selectExpr("item", "0 as key", "true as leads"))
    roots_df = link_items(items_df, keys_df, link_equal_kinds, block_size=25)
    assert Counter(root for _, root in collect_sorted(roots_df)) == {0: 3, 1: 2997}
    assert items_processed.value < 3 * 3000
