"""Quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    explode,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stocktally.llm.corpus import bind_once, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words in English, French, Spanish and German.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have
    de la le et les des en un du une que est pour par avec qui dans pas sur au
    el y los se las del por con no una para su es al lo
    der die und den von zu das sich mit auf für ist im dem nicht ein eine als
    """.split())


class Threshold(NamedTuple):
    """Inclusive bounds ``least`` and ``most`` on the count ``measure``, divided by the count ``per`` if given."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# Language-independent thresholds that every text must meet.
BASE_THRESHOLDS = (
    Threshold("length", "n_words", least=50),
    Threshold("repeated_words", "n_repeat_words", "n_words", most=0.5),
)

THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", "n_words", least=3, most=12),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("capitals", "n_capitals", "word_chars", most=0.4),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("repeated_line_text", "dup_line_bytes", "line_bytes", most=0.25),
    Threshold("line_length", "n_words", "n_lines", least=3),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace the ``quality`` struct column, without a shuffle or a UDF. Its fields are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals`` and ``n_stop_words``.
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (duplicates of an earlier line), and their sizes
      ``line_bytes`` and ``dup_line_bytes``.
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once in the text.
    - ``failed``: the names of the violated thresholds, and ``kept``: whether all thresholds passed.

    Each row is evaluated independently, even if it is a duplicate or has a null id. All counts of a null or empty
    text are 0, and a 0/0 ratio passes, so such a text fails only the length threshold.
    """
    # Wrapping in a generator stops the optimizer from inlining the expression into each downstream filter and column.
    return docs.withColumn(
        "quality", explode(array(_build_quality_struct(thresholds, stop_words)))
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, unchanged."""
    return docs.filter(_build_quality_struct(thresholds, stop_words)["kept"])


def _build_quality_struct(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def apply_thresholds(counts: Column) -> Column:
        violations = array(
            *(
                when(_violates_threshold(counts, threshold), threshold.name)
                for threshold in thresholds
            )
        )
        failed = array_compact(violations.cast("array<string>"))
        return counts.withField("failed", failed).withField("kept", size(failed) == 0)

    text = text_or_empty()
    tokens = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
        ).alias("lines"),
    )
    return bind_once(
        bind_once(
            tokens, lambda tokens: _counts(text, tokens.words, tokens.lines, stop_words)
        ),
        apply_thresholds,
    )


def _violates_threshold(counts: Column, threshold: Threshold) -> Column:
    value = counts[threshold.measure]
    denominator = counts[threshold.per] if threshold.per else lit(1)
    lower_bound, upper_bound = (
        lit(limit).cast("decimal(16,6)") * denominator
        for limit in (threshold.least, threshold.most)
    )
    return (value < lower_bound) | (value > upper_bound)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    case_variants = sorted(
        {
            convert_case(word)
            for word in stop_words
            for convert_case in (str.lower, str.capitalize, str.upper)
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(case_variants))),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "line_bytes": _total_bytes(lines),
        "dup_line_bytes": _total_bytes(lines) - _total_bytes(array_distinct(lines)),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _total_bytes(texts: Column) -> Column:
    return octet_length(array_join(texts, ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, found by sorting trigrams by hash and comparing neighbours."""

    def hash_trigram(start: Column) -> Column:
        return struct(
            xxhash64(words[start], words[start + 1], words[start + 2]).alias("key"),
            start.alias("start"),
        )

    def find_repeated_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram.key == get(trigrams, index - 1).key) | (
                trigram.key == get(trigrams, index + 1).key
            )

        return sort_array(F.filter(trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: F.least(start - get(starts, index - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), hash_trigram))
    return bind_once(bind_once(trigrams, find_repeated_starts), count_covered_words)
