import re
from collections import Counter
from hashlib import sha256

import pytest

from stocktally.llm import queries
from stocktally.llm.difference_cover import longest_matches
from stocktally.llm.spans import remove_spans
from stocktally.llm.suffix_dedup import remove_repeated_words, find_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    add_dirty_rows,
)
from tests.support import collect_sorted


def brute_force_dedup(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[offset : offset + min_bytes])
        for data in encoded_texts
        for offset in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if counts[hash(data[offset : offset + min_bytes])] > 1:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


@pytest.mark.parametrize("lengths", [[20], [400, 200]], ids=str)
def test_removed_bytes_match_brute_force(spark, rng, lengths):
    length = lengths[0]
    passage, base_text, repeated_text = (random_text(rng, length) for _ in range(3))
    at_threshold, below_threshold, split_across_docs = (
        "".join(rng.choices("0123456789", k=size))
        for size in (length, length - 1, length)
    )
    excerpts = [
        passage[rng.randrange(length) :][: rng.randrange(2 * length)] for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{random_text(rng, 9)}{excerpt}{rng.random()}" for excerpt in excerpts),
        *(replace_random_words(rng, base_text, rng.randint(0, 6)) for _ in range(12)),
        *("".join(rng.choices("ab", k=600)) for _ in range(8)),
        *[
            f"<{at_threshold}>",
            f"({at_threshold})",
            f"<{below_threshold}>",
            f"({below_threshold})",
            split_across_docs[:10],
            split_across_docs[10:],
            split_across_docs,
        ],
        *[
            "-" * 20_000,
            "|" + "=-" * length,
            "".join(f"<tr><td>{row % 50}</td></tr>" for row in range(90)),
        ],
        *[
            "z" * length,
            "y" * (length + 1),
            "é😀x" * length,
            f"{repeated_text} and {repeated_text}",
            random_text(rng, 30_000),
        ],
    ]
    for size in [*lengths, lengths[-1] - 1] * 30:
        digits = "".join(rng.choices("0123456789", k=size))
        texts += [
            f"{random_text(rng, rng.randrange(40))}<{digits}>",
            f"{digits}){random_text(rng, rng.randrange(40))}",
        ]
    docs = documents(spark, texts)
    spans_df = find_repeated_spans(add_dirty_rows(docs), lengths, group_size=5)
    for length in lengths:
        deduped_rows = (
            remove_spans(docs, spans_df.filter(f"min_bytes = {length}"))
            .orderBy("doc_id")
            .collect()
        )
        assert [
            (list(map(tuple, row.removed_spans)), row.kept_bytes)
            for row in deduped_rows
        ] == brute_force_dedup(texts, length)


def test_removes_passages_meeting_min_word_count_regardless_of_word_length(spark, rng):
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 30_000)]
    expected = list(texts)
    for n_words in range(49, 61):
        passage = " ".join(rng.choices("abcdefghé", k=n_words))
        for variant in (passage, passage.replace(" a", ",\nA")):
            before = f"{random_text(rng, 30)} before{len(texts)}"
            after = f"after{len(texts)} {random_text(rng, 30)}"
            texts.append(f"{before} {variant} {after}")
            expected.append(f"{before}  {after}" if n_words > 50 else texts[-1])
    deduped_df = remove_repeated_words(add_dirty_rows(documents(spark, texts)), 51)
    assert collect_sorted(deduped_df, "doc_id", "kept_text") == list(
        enumerate(expected)
    )


def test_query_matches_brute_force(spark, tables, given_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            given_texts.items(), brute_force_dedup(list(given_texts.values()), 400)
        )
    ]
    n_removed_at_200 = [
        sum(end - start for start, end in spans)
        for spans, _ in brute_force_dedup(list(given_texts.values()), 200)
    ]
    assert collect_sorted(queries.exact_repeats(spark, tables)) == [
        (*row, n, n > 0) for row, n in zip(expected, n_removed_at_200)
    ]


@pytest.mark.parametrize("depth", [3, 27])
def test_finds_longest_match_for_each_suffix_across_buckets(spark, rng, depth):
    symbols = {
        (doc_id, position): int(rng.random() < doc_id % 4 / 6)
        for doc_id in range(24)
        for position in range(rng.randint(1, 70))
        if rng.random() < 0.97
    }
    prefixes_by_suffix = {}
    for doc_id, position in symbols:
        window = [
            symbols.get((doc_id, position + offset)) for offset in range(depth)
        ] + [None]
        prefixes_by_suffix[doc_id, position] = [
            tuple(window[:size]) for size in range(1, window.index(None) + 1)
        ]
    counts = Counter(
        prefix for prefixes in prefixes_by_suffix.values() for prefix in prefixes
    )
    expected = [
        (*suffix, sum(counts[prefix] > 1 for prefix in prefixes))
        for suffix, prefixes in prefixes_by_suffix.items()
    ]
    rows = [(*location, symbol) for location, symbol in symbols.items()]
    symbols_df = spark.createDataFrame(rows, "doc_id long, position int, symbol long")
    assert collect_sorted(longest_matches(symbols_df, depth, bucket_rows=6)) == expected


def test_remove_spans_merges_overlaps_and_drops_partial_utf8_characters_from_text(
    spark,
):
    spans_df = spark.createDataFrame(
        [(0, 2, 4), (0, 4, 5), (0, 3, 6)], "doc_id long, start int, end int"
    )
    result_df = remove_spans(documents(spark, ["aé-😀b", None]), spans_df)
    assert collect_sorted(
        result_df, "doc_id", "n_removed", "kept_bytes", "kept_text"
    ) == [
        (0, 4, b"a\xc3\x98\x80b", "ab"),
        (1, 0, b"", None),
    ]
