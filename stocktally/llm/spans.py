"""Merge, extract and remove text spans, represented as 0-based, half-open ``[start, end)`` intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from stocktally.llm.corpus import bind_once, text_or_empty
from stocktally.llm.sparse_join import bloom_filter_join
from stocktally.llm.steps import stored


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans, grouped by ``keys``. Each group must belong to a single document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_ids = spans.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(window)
    )
    return (
        with_run_ids.groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def with_span_bytes(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's UTF-8 ``bytes``. Spans are grouped by document before the join to avoid copying text per span."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct(*spans.drop("doc_id").columns)).alias("spans")
    )
    text_bytes = col("text").cast("binary")

    def attach_bytes(data: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField("bytes", _part(data, span.start, span.end)),
        )

    return bloom_filter_join(texts, stored(spans_by_doc), "doc_id", "inner").select(
        "doc_id", inline(bind_once(text_bytes, attach_bytes))
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove UTF-8 byte spans from documents, which must have unique IDs. Adds or replaces these columns:

    - ``removed_spans``: the removed spans, merged and sorted, and ``n_removed``: their total length in bytes.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``kept_text``: the remaining text, without partial characters at span boundaries. Null if the text is null.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias(
        "removed_spans"
    )
    spans_by_doc = (
        merge_spans(spans.select("doc_id", "start", "end"), ["doc_id"])
        .groupBy("doc_id")
        .agg(sorted_spans)
    )
    removed = coalesce(
        "removed_spans", array().cast(spans_by_doc.schema["removed_spans"].dataType)
    )
    data = text_or_empty().cast("binary")
    has_no_spans = col("removed_spans").isNull()
    kept_bytes = bind_once(
        data, lambda data: _concat_remaining_text(data, removed, whole_characters=False)
    ).cast("binary")
    kept_text = bind_once(
        data, lambda data: _concat_remaining_text(data, removed, whole_characters=True)
    )
    columns = {
        "removed_spans": removed,
        "n_removed": aggregate(
            removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        "kept_bytes": when(has_no_spans, data).otherwise(kept_bytes),
        "kept_text": when(has_no_spans, col("text")).otherwise(kept_text),
    }
    return bloom_filter_join(
        docs.drop("removed_spans"), stored(spans_by_doc), "doc_id", "left"
    ).withColumns(columns)


def _part(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _concat_remaining_text(
    data: Column, spans: Column, whole_characters: bool
) -> Column:
    def extract_segment(start: Column, end: Column) -> Column:
        if whole_characters:
            start = _nearest_char_boundary(data, start, 1)
            end = _nearest_char_boundary(data, end, -1)
        return _part(data, start, end).cast("string")

    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    return array_join(zip_with(starts, ends, extract_segment), "")


def _nearest_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in ``direction`` that is not a UTF-8 continuation byte."""
    boundary = position + 3 * direction
    for offset in (2, 1, 0):
        candidate = position + offset * direction
        boundary = when(
            substring(data, candidate + 1, 1).between(b"\x80", b"\xbf"), boundary
        ).otherwise(candidate)
    return boundary
