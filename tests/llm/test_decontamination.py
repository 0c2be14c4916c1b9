import numpy as np
import pyarrow.parquet as pq

from stocktally.llm import queries
from stocktally.llm.decontamination import (
    MatchConfig,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    add_dirty_rows,
)
from tests.support import collect_sorted


def test_smith_waterman_matches_reference_implementation(rng):
    for _ in range(300):
        item, passage = (rng.choices(range(4), k=rng.randrange(15)) for _ in range(2))
        scores = np.zeros((len(item) + 1, len(passage) + 1), int)
        for i, j in np.ndindex(len(item), len(passage)):
            diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        assert smith_waterman(np.array(item), np.array(passage)) == (
            scores.max(),
            scores.max(axis=0).argmax(),
        )


def test_detects_edited_copies_without_false_positives_regardless_of_block_size(
    spark, rng
):
    items = [random_text(rng, 40) for _ in range(6)]
    tokens = items[3].split()
    copies = [
        (0, items[0]),
        (1, items[1].upper().replace(" ", ", ")),
        (2, replace_random_words(rng, items[2], 10)),
        (
            3,
            " ".join(
                tokens[:8]
                + ["added", "words"]
                + tokens[8:17]
                + tokens[20:29]
                + ["more"]
                + tokens[29:]
            ),
        ),
        (4, " ".join(items[4].split()[10:23])),
        *[(5, items[5])] * 60,
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(reversed(tokens)),
        " ".join(tokens[:8]),
        " ".join(tokens[8:16]),
        random_text(rng, 30_000),
    ]
    texts = [
        f"{random_text(rng, 50)} {copy} {random_text(rng, 50)}" for _, copy in copies
    ] + clean_texts
    rows = [
        *enumerate(items),
        (0, items[0]),
        (6, None),
        (7, ""),
        (8, "two words"),
        (None, random_text(rng, 20)),
    ]
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 as block"
    )
    leaks_df = find_leaks(add_dirty_rows(documents(spark, texts)), benchmark_df)
    assert collect_sorted(leaks_df, "doc_id", "item_id") == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(copies)
    ]
    assert (
        collect_sorted(leaks_df.filter("doc_id < 2"), "end_word", "points", "score")
        == [(90, 80, 1.0)] * 2
    )
    assert collect_sorted(
        find_leaks(documents(spark, texts), benchmark_df, block_bytes=700)
    ) == collect_sorted(leaks_df)


def test_detects_copy_when_only_rare_word_is_replaced(spark, rng):
    items = [
        [f"word{item_id}x{position}" for position in range(length)]
        for item_id, length in enumerate([9, 14, 20])
    ]
    background = " ".join(f"{word} and" for item in items for word in item * 20)
    texts, rows = [], []
    for item_id, item in enumerate(items):
        rows.append((item_id, " ".join([*item[:4], "rarity", *item[5:]])))
        texts.append(
            " ".join(
                [
                    random_text(rng, 30),
                    *item[:4],
                    "changed",
                    *item[5:],
                    random_text(rng, 30),
                ]
            )
        )
    leaks_df = find_leaks(
        documents(spark, [*texts, background]),
        spark.createDataFrame(rows, "item_id long, text string"),
    )
    assert collect_sorted(leaks_df, "doc_id", "item_id", "points") == [
        (0, 0, 15),
        (1, 1, 25),
        (2, 2, 37),
    ]


def test_seeded_search_matches_brute_force_alignment(spark, rng):
    items = [random_text(rng, rng.randint(15, 40)) for _ in range(12)]
    copies = [
        replace_random_words(rng, item, rng.randrange(len(item.split()) * 2 // 3))
        for item in items * 6
    ]
    texts = [f"{random_text(rng, 80)} {copy} {random_text(rng, 80)}" for copy in copies]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, tokens in enumerate(np.array(item.split()) for item in items)
        if smith_waterman(tokens, np.array(text.split()))[0]
        >= MatchConfig().points_needed(len(tokens))
    ]
    # Each item appears twice, so every best match is a tie that must resolve to the lower item id.
    benchmark_df = spark.createDataFrame(
        list(enumerate(items * 2))[::-1], "item_id long, text string"
    )
    flagged_df = flag_contaminated(documents(spark, texts), benchmark_df).filter(
        "contaminated"
    )
    assert (
        20 < len(expected) < len(texts)
        and collect_sorted(flagged_df, "doc_id", "item_id") == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    empty_benchmark_df = spark.createDataFrame([], "item_id long, text string")
    flagged_df = flag_contaminated(
        documents(spark, ["a b c", None]), empty_benchmark_df
    )
    assert collect_sorted(flagged_df) == [
        (0, False, 0, None, 0.0),
        (1, False, 0, None, 0.0),
    ]


def test_query_flags_all_verbatim_copies_and_few_other_documents(spark, data_dir):
    folder = data_dir / "sf0.01"
    items = pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(folder / "documents.parquet").to_pylist()
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, str(folder)).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(verbatim_ids)
    )
