"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "sé", "ti", "vo", "zü", "an", "or"]

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\r\v\f",
    "one",
    "ONE",
    "two words",
    "Two\n\nwords ",
    "É é\u00a0ß \u2003 x\x1cy\x00z 漢字 😀 e\u0301 İ",
    "a a a a a a a a a a a a",
    "it's  <|endoftext|>  \n\n 12 x\u00a0 \u00a0y\u3000\n'll ",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random prose-like words, about 20% of which are stop words."""
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with ids from 0, plus extra columns whose names collide with those the operators use."""
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)
    colliding_columns = "size count start end item root score quality removed_spans n_removed row".split()
    return docs_df.selectExpr(
        "*", *(f"'extra' as {name}" for name in colliding_columns)
    )


def add_dirty_rows(docs_df: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with an existing id and null text, and rows with a null id."""
    sample_df = docs_df.filter("doc_id % 3 = 0")
    other_columns = [name for name in docs_df.columns if name not in ("doc_id", "text")]
    dirty_dfs = [
        sample_df,
        sample_df.selectExpr("doc_id", "null", *other_columns),
        sample_df.selectExpr("null", "text", *other_columns),
    ]
    return docs_df.union(
        dirty_dfs[0].union(dirty_dfs[1]).union(dirty_dfs[2]).coalesce(1)
    )


def split(text: str | None, lower: bool = True) -> list[str]:
    text = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (text.lower() if lower else text).decode())


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = split(text)
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def similar(one: set, other: set, percent: int = 75) -> bool:
    return bool(one) and 100 * len(one & other) >= percent * len(one | other)


def components(items: list, is_linked: Callable[[object, object], bool]) -> list[int]:
    """Label each item with the lowest index in its connected component, by brute-force pairwise comparison."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and is_linked(items[i], items[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots
