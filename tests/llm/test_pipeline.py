from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from stocktally.llm import queries
from stocktally.llm.steps import stored
from stocktally.llm.url_filter import classify_urls
from stocktally.llm.word_cache import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    add_dirty_rows,
)
from tests.support import collect_sorted


def write_texts(path, id_column: str, texts: list[str]) -> None:
    columns = {
        id_column: pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), path)


def test_each_stage_processes_previous_stage_output(spark, rng, tmp_path):
    clean_text = random_text(rng, 300)
    passage = random_text(rng, 90)
    other_passage = random_text(rng, 90)
    benchmark_item = random_text(rng, 30)
    prefixes = [random_text(rng, 200) for _ in range(3)]
    texts = [
        clean_text,
        clean_text,
        replace_random_words(rng, clean_text, 3),
        f"{prefixes[0]} ({passage})",
        f"{prefixes[1]} [{passage}]{other_passage}",
        other_passage,
        f"{prefixes[2]} {replace_random_words(rng, benchmark_item, 3)}",
        random_text(rng, 100).upper(),
        random_text(rng, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    write_texts(tmp_path / "benchmark.parquet", "item_id", [benchmark_item])
    docs = input_df = add_dirty_rows(documents(spark, texts)).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    )
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        )
        if name != "bpe_encoding":
            assert docs.dtypes == input_df.dtypes
            assert docs.filter(
                "n_chars != length(text) or row != 'extra' or n_removed != 'extra'"
            ).isEmpty()
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 5, 6, 8],
        [0, 3, 4, 5, 6, 8],
        [0, 3, 4, 6, 8],
        [0, 3, 4, 8],
        [0, 3, 4, 8],
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    expected_texts = [clean_text, f"{prefixes[0]} ()", f"{prefixes[1]} []", texts[8]]
    assert [ids for _, ids in collect_sorted(docs, "doc_id", "ids")] == [
        tokenizer.encode(text).ids for text in expected_texts
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_texts(tmp_path / "documents.parquet", "doc_id", [])
    write_texts(tmp_path / "benchmark.parquet", "item_id", ["one two three four"])
    empty_pages_df = spark.createDataFrame([], "page_id long, url string")
    jobs = [
        corpus_pipeline.run,
        queries.exact_repeats,
        queries.near_duplicates,
        queries.paragraph_repeats,
        queries.packed_tokens,
        queries.benchmark_leaks,
        queries.balanced_shards,
        queries.language_model_scores,
        queries.quality_verdicts,
        queries.bpe_round_trip,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda job: job(spark.newSession(), str(tmp_path)).collect(), jobs)
        ) == [[]] * len(jobs)
    assert classify_urls(empty_pages_df, empty_pages_df).collect() == []
