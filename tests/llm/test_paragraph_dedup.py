from collections import Counter

import pyarrow as pa

from stocktally.llm import queries
from stocktally.llm.paragraph_dedup import (
    remove_repeated_paragraphs,
    repeated_paragraphs,
    compute_slice_signatures,
    tune_bands,
)
from stocktally.llm.passages import ParagraphConfig
from stocktally.llm.phrase_holders import SlicePhraseIndex, answer
from stocktally.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    replace_random_words,
    random_text,
    shingles,
    similar,
    split,
    add_dirty_rows,
)
from tests.support import collect_sorted


def test_lsh_bands_meet_target_recall_within_hash_budget():
    bands, rows = tune_bands(0.75, 0.999)
    assert 1 - (1 - 0.75**rows) ** bands >= 0.999 > 1 - (1 - 0.75**rows) ** (bands - 1)
    assert rows > 1 and bands * rows <= 64


def test_line_clusters_match_brute_force(spark, rng):
    base_texts = [random_text(rng, rng.randint(60, 120)) for _ in range(12)]
    texts = [
        replace_random_words(rng, rng.choice(base_texts), rng.randint(0, 5))
        for _ in range(120)
    ]
    roots = components([shingles(text) for text in texts], similar)
    expected = [
        (index, root, index != root)
        for index, root in enumerate(roots)
        if roots.count(root) > 1
    ]
    duplicates_df = repeated_paragraphs(documents(spark, texts), ParagraphConfig())
    assert (
        collect_sorted(duplicates_df.filter("is_line"), "doc_id", "kept_in", "removed")
        == expected
    )


def test_removes_later_duplicates_at_any_position_and_preserves_other_text(spark, rng):
    line = random_text(rng, 100)
    passage = [f"w{i}" for i in range(51)]
    notice = "All rights reserved."
    unchanged_texts = [
        f"{random_text(rng, 50)}\n{line}\n{notice}",
        f"{random_text(rng, 70)} {' '.join(passage)} {random_text(rng, 70)}",
        *EDGE_CASE_TEXTS,
        f"{random_text(rng, 30_000)}\n{notice}",
    ]
    repeated_line = random_text(rng, 45)
    duplicate_texts = [
        f"intro\n{replace_random_words(rng, line, 2).replace('k', 'K')}\n{notice}",
        f"{repeated_line}\nthen\n{repeated_line}",
    ]
    duplicate_texts.append(" ".join(["spam"] * 200_000))
    contexts = [
        (f"{random_text(rng, 80)} before{i}", f"after{i} {random_text(rng, 80)}")
        for i in range(30)
    ]
    texts = (
        unchanged_texts
        + duplicate_texts
        + [f"{before} {' '.join(passage)} {after}" for before, after in contexts]
    )
    deduped_df = remove_repeated_paragraphs(add_dirty_rows(documents(spark, texts)))
    deduped_texts = [
        text for _, text in collect_sorted(deduped_df, "doc_id", "kept_text")
    ]
    # The notice is kept when it is the only repeated text, but removed when it ends a 45-word exact duplicate.
    assert deduped_texts[:-31] == [
        *unchanged_texts,
        "intro\n",
        f"{repeated_line}\nthen\n",
    ]
    assert deduped_texts[-31].split() == ["spam"] * 40
    for text, (before, after) in zip(deduped_texts[-30:], contexts):
        assert text == f"{before}  {after}"


def words_after_dedup(spark, texts: list[str]) -> list[list[str]]:
    deduped_df = remove_repeated_paragraphs(documents(spark, texts))
    return [
        text.split() for _, text in collect_sorted(deduped_df, "doc_id", "kept_text")
    ]


def numbered(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


def test_removes_near_duplicate_passages_within_a_line_and_across_short_lines(spark):
    long = numbered("long", 400)
    short = numbered("short", 70)
    quoted = numbered("quoted", 61)
    edited = [*short[:34], "changed", *short[35:]]
    retained = [quoted[:39], quoted[22:], quoted, long, short]
    retained.append(
        [word if position % 15 else "unlike" for position, word in enumerate(short)]
    )
    near_duplicates = [
        edited,
        [
            word + "\n" * (position % 8 == 0)
            for position, word in enumerate([*short[:36], "added", *short[36:]])
        ],
        short[:32] + short[33:],
        [
            word if position % 40 != 20 else "other"
            for position, word in enumerate(long)
        ],
        [*quoted[:30], "swapped", *quoted[31:]],
    ]
    contexts = [
        (numbered(f"before{i}", 90), numbered(f"after{i}", 90))
        for i in range(len(retained + near_duplicates))
    ]
    texts = [
        " ".join(before + passage + after)
        for passage, (before, after) in zip(retained + near_duplicates, contexts)
    ]
    deduped_words = words_after_dedup(spark, texts)
    assert deduped_words[: len(retained)] == [
        text.split() for text in texts[: len(retained)]
    ]
    assert deduped_words[len(retained) :] == [
        before + after for before, after in contexts[len(retained) :]
    ]


def test_removes_exact_duplicates_of_at_least_min_length_with_word_precision(spark):
    texts, expected = [], []
    for length in range(38, 64):
        passage = numbered(f"passage{length}", length)
        # The first document containing the passage's anchors is missing its last word.
        for variant, remaining in [
            (passage[:-1], None),
            (passage, passage[-1:]),
            (passage, []),
        ]:
            before = numbered(f"before{len(texts)}", 60)
            after = numbered(f"after{len(texts)}", 60)
            texts.append(" ".join(before + variant + after))
            expected.append(
                before
                + (
                    variant
                    if remaining is None or length - len(remaining) < 40
                    else remaining
                )
                + after
            )
    assert words_after_dedup(spark, texts) == expected


def test_inline_near_duplicate_recall_against_brute_force(spark, rng):
    passages = [random_text(rng, rng.randint(55, 160)) for _ in range(80)]
    originals = [
        f"{random_text(rng, 200)} {passage} {random_text(rng, 200)}"
        for passage in passages
    ]
    pairs = [
        (passage, replace_random_words(rng, passage, rng.randint(1, 3)))
        for passage in rng.choices(passages, k=150)
    ]
    contexts = [(random_text(rng, 150), random_text(rng, 150)) for _ in pairs]
    # Half of the originals are also duplicated in full, which must not mask the passages they contain.
    texts = (
        originals
        + originals[:40]
        + [
            f"{before} {copy} {after}"
            for (_, copy), (before, after) in zip(pairs, contexts)
        ]
    )
    deduped_words = words_after_dedup(spark, texts)
    assert deduped_words[:120] == [text.split() for text in originals] + [[]] * 40
    detected = [
        len(remaining) < 316
        for remaining, pair in zip(deduped_words[120:], pairs)
        if similar(*map(shingles, pair))
    ]
    assert len(detected) > 90 and sum(detected) >= 0.9 * len(detected)
    assert all(
        remaining[:147] == before.split()[:147]
        for remaining, (before, _) in zip(deduped_words[120:], contexts)
    )


def test_band_collisions_scale_linearly_with_shared_boilerplate(rng):
    boilerplate = [random_text(rng, 14) for _ in range(20)]

    def count_collisions(n_docs: int) -> int:
        texts = pa.array(
            [
                "\n".join([random_text(rng, 60), *rng.sample(boilerplate, 5)])
                for _ in range(n_docs)
            ]
        )
        ids = pa.array(range(n_docs))
        requests = pa.table(
            SlicePhraseIndex(
                ids.to_numpy(), split_words(texts), ParagraphConfig()
            ).questions(1)
        )
        responses = answer(requests.append_column("slice", [[0]]))["answers"][0].as_py()
        signatures = compute_slice_signatures(
            ids, texts, responses, ParagraphConfig()
        ).to_pylist()
        bands_by_digest = {
            row["digest"]: row["bands"] for row in signatures if row["bands"]
        }
        return sum(
            size * (size - 1) // 2
            for size in Counter(
                key for bands in bands_by_digest.values() for key in bands
            ).values()
        )

    assert count_collisions(3200) < 3200 * 4


def test_query_keeps_first_occurrences_and_removes_duplicate_shingles(
    spark, tables, given_texts
):
    def count_shingles(texts) -> Counter:
        return Counter(
            shingle
            for text in texts
            if len(split(text)) >= 40
            for shingle in shingles(text, 40)
        )

    rows = queries.paragraph_repeats(spark, tables).collect()
    assert all(row.has_repeats == (row.text != given_texts[row.doc_id]) for row in rows)
    before = count_shingles(given_texts.values())
    after = count_shingles(row.text for row in rows)
    assert after.total() - len(after) < 0.01 * (before.total() - len(before))
    assert len(before.keys() & after.keys()) > 0.9 * len(before)
