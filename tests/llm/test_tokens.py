import json
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from stocktally.llm import bpe, queries
from stocktally.llm.arrays import split_text_batches
from stocktally.llm.bit_packing import (
    TokenFileReader,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from stocktally.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    write_token_files,
)
from stocktally.llm.word_cache import WordCache, tokenizer_path
from tests import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, add_dirty_rows
from tests.support import collect_sorted

FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u3000\x1c'sAé\u0301Σ1.漢😀",
    "  ",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = (
    strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
    | strategies.text()
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize(
    "kind, name",
    [
        (bpe.BytePairTokenizer, queries.BYTE_TOKENIZER),
        (LibraryEncoder, queries.WORD_TOKENIZER),
        (LibraryEncoder, queries.BYTE_TOKENIZER),
    ],
)
def test_encoding_matches_reference_for_arbitrary_text(kind, name):
    tokenizer = load_reference_tokenizer(name)
    encoder = kind(tokenizer.to_str())

    @settings(max_examples=300, deadline=None, database=None)
    @given(strategies.lists(TEXTS, min_size=1))
    def assert_matches_reference(texts):
        assert split_by_offsets(
            *encoder.encode(pa.array(texts))
        ) == reference_token_ids(tokenizer, texts)

    assert_matches_reference()


def test_encoding_matches_reference_for_concatenated_vocabulary_tokens():
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    rng = random.Random(1)
    texts = [
        tokenizer.decode(rng.choices(range(id_limit), k=4)).replace(" ", "")
        for id_limit in [500, 50_000] * 10_000
    ]
    texts += [char * count for char in "a=-.0" for count in range(1, 140)]
    assert split_by_offsets(
        *bpe.BytePairTokenizer(tokenizer.to_str()).encode(pa.array(texts))
    ) == reference_token_ids(tokenizer, texts)


def test_token_ids_are_independent_of_batching_and_cache_eviction(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 2000)
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    rng = random.Random(2)
    texts = [
        tokenizer.decode(rng.choices(range(2000), k=rng.choice([0, 5, 300])))
        for _ in range(100)
    ] * 2
    encoder = bpe.BytePairTokenizer(tokenizer.to_str())
    batches = list(split_text_batches([pa.record_batch({"text": texts})], 500))
    assert len(batches) > 50
    assert [
        ids
        for batch in batches
        for ids in split_by_offsets(*encoder.encode(batch["text"]))
    ] == reference_token_ids(tokenizer, texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer(load_reference_tokenizer(queries.WORD_TOKENIZER).to_str())


def test_full_cache_evicts_old_words_and_returns_correct_ids():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_as_lengths, max_bytes=200)
    for number in [*range(50), 0]:
        assert split_by_offsets(*cache.encode(pa.array([f"always {number}"]))) == [
            [6, len(f" {number}")]
        ]
    assert (cache_misses.count("always"), cache_misses.count(" 0")) == (1, 2)


def test_encode_decode_round_trips_every_row(spark, rng):
    docs_df = add_dirty_rows(
        documents(spark, [*EDGE_CASE_TEXTS, random_text(rng, 30_000), "x" * 50_000])
    )
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    rows = docs_df.collect()
    encoded_df = bpe.encode(docs_df, path)
    expected = reference_token_ids(
        load_reference_tokenizer(queries.BYTE_TOKENIZER), [row.text for row in rows]
    )
    assert [row.ids for row in encoded_df.collect()] == expected
    assert bpe.decode(encoded_df, path).collect() == [
        (row.doc_id, row.text or "") for row in rows
    ]


def test_decoding_invalid_ids_matches_reference(spark):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    df = spark.createDataFrame(
        [(0, None), (1, [None, 64, 10**6, -1]), (2, truncated_ids)],
        "doc_id long, ids array<int>",
    )
    decoded_df = bpe.decode(df, tokenizer_path(queries.BYTE_TOKENIZER))
    assert collect_sorted(decoded_df) == [
        (0, ""),
        (1, "a"),
        (2, tokenizer.decode(truncated_ids)),
    ]


def test_round_trip_query_matches_reference(spark, tables, given_texts):
    encoded = reference_token_ids(
        load_reference_tokenizer(queries.BYTE_TOKENIZER), given_texts.values()
    )
    assert collect_sorted(queries.bpe_round_trip(spark, tables)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(given_texts.items(), encoded)
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_at_exact_bit_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1)
    packed = pack_ids(ids, bits)
    assert packed == sum(
        int(value) << i * bits for i, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack_ids(packed, bits)[: len(ids)].tolist() == ids.tolist()
    assert (required_bit_width(2**bits), required_bit_width(2**bits + 1)) == (
        bits,
        bits + 1,
    )
    with pytest.raises(ValueError):
        pack_ids(ids + 1, bits)


def test_token_files_preserve_document_order_and_support_random_access(
    spark, rng, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, 300) for _ in range(30)),
    ]
    output_dir = tmp_path / "tokens 100%"
    path = tokenizer_path(queries.WORD_TOKENIZER)
    expected = [
        ids + [70_000]
        for ids in reference_token_ids(
            load_reference_tokenizer(queries.WORD_TOKENIZER), texts
        )
    ]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(
            add_dirty_rows(documents(spark, texts)), str(output_dir), path, 70_000
        )
    assert (manifest["bits"], len(manifest["files"])) == (17, 3)
    assert json.loads((output_dir / "manifest.json").read_text()) == manifest

    (output_dir / "tokens-of-a-lost-task.bin").write_bytes(b"cut short")
    assert collect_sorted(read_token_files(spark, str(output_dir))) == [
        (doc_id, sum(map(len, expected[:doc_id])), len(ids), ids)
        for doc_id, ids in enumerate(expected)
    ]
    for entry in manifest["files"]:
        reader = TokenFileReader(pa.memory_map(str(output_dir / entry["name"])))
        assert all(
            reader.document(doc_id).tolist() == expected[doc_id]
            for doc_id in reader.doc_ids
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), str(output_dir), path, 2)


def test_packed_tokens_query_matches_reference(spark, tables, given_texts):
    encoded = [
        ids + [2]
        for ids in reference_token_ids(
            load_reference_tokenizer(queries.WORD_TOKENIZER), given_texts.values()
        )
    ]
    assert collect_sorted(queries.packed_tokens(spark, tables)) == [
        (doc_id, sum(map(len, encoded[:i])), len(ids), crc32(np.array(ids, "<u4")))
        for i, (doc_id, ids) in enumerate(zip(given_texts, encoded))
    ]
