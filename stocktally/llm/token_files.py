"""Tokenise a corpus into bit-packed training files and read them back. See `bit_packing` for the file format."""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from stocktally.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    iter_chunk_ranges,
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from stocktally.llm.bit_packing import (
    TokenFileReader,
    required_bit_width,
    write_token_file,
)
from stocktally.llm.corpus import select_texts
from stocktally.llm.word_cache import WorkerSingleton, WordCache
from stocktally.sources.filesystem import SharedPath

MANIFEST_FILENAME = "manifest.json"
WORDS_PER_CALL = 1000


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> dict:
    """Write each document's token ids followed by ``end_id``, ordered by ``doc_id``, and return the manifest.

    Each shuffle partition streams one file, using the minimum bit width for the vocabulary. A null or empty text
    produces only ``end_id``. Each task attempt writes to a unique file name, and the manifest, published last,
    lists the committed files, so a lost executor or cancelled job cannot corrupt the output. ``output_dir`` must
    be on a file system accessible to both Spark and Arrow, and must not already contain a manifest.
    """
    spark = docs.sparkSession
    output_path = SharedPath(spark, output_dir)
    manifest_file = SharedPath(spark, f"{output_dir}/{MANIFEST_FILENAME}")
    if manifest_file.exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    output_path.make_folder()
    uri = str(output_path)
    encoder = WorkerSingleton(spark, tokenizer_file, LibraryEncoder)
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    bit_width = required_bit_width(max(end_id, *vocabulary.values()) + 1)

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = encoder.get().encode(batch["text"])
        return (
            batch["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], end_id),
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = map(encode_batch, split_text_batches(batches))
        if first_chunk := next(chunks, None):
            file_name = f"tokens-{uuid4().hex}.bin"
            fs, path = _resolve_path(uri, file_name)
            with fs.open_output_stream(path) as out:
                summary = write_token_file(out, chain([first_chunk], chunks), bit_width)
            yield pa.RecordBatch.from_pylist([{"name": file_name, **summary}])

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    summaries = sorted_texts.mapInArrow(
        write_partition,
        "name string, first_doc_id long, last_doc_id long, n_tokens long",
    )
    # Safe to collect: at most one row per shuffle partition, regardless of corpus size.
    written_files = sorted(summaries.collect(), key=lambda file: file.first_doc_id)
    file_offsets = lengths_to_offsets(
        [file.n_tokens for file in written_files]
    ).tolist()
    manifest = {
        "tokenizer": Path(tokenizer_file).name,
        "bits": bit_width,
        "end_id": end_id,
        "n_tokens": file_offsets[-1],
        "files": [
            file.asDict() | {"start": start}
            for file, start in zip(written_files, file_offsets)
        ],
    }
    if not manifest_file.publish_text(json.dumps(manifest, indent=1)):
        raise FileExistsError(f"{output_dir} already holds token files")
    return manifest


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``as_bytes`` is set.
    """
    uri = str(SharedPath(spark, input_dir))
    file_entries = json.loads(
        SharedPath(spark, f"{input_dir}/{MANIFEST_FILENAME}").read_text()
    )["files"]

    def iter_document_batches(
        reader: TokenFileReader, file_start: int
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in iter_chunk_ranges(reader.token_offsets, SLICE_BYTES // 4):
            offsets = reader.token_offsets[start : stop + 1]
            ids = reader.tokens(offsets[0], offsets[-1])
            local_offsets = offsets - offsets[0]
            ids_column = (
                to_binary_array(ids.astype("<u4"), local_offsets)
                if as_bytes
                else to_list_array(ids.astype(np.int32), local_offsets)
            )
            yield pa.record_batch(
                [
                    reader.doc_ids[start:stop],
                    file_start + offsets[:-1],
                    np.diff(offsets),
                    ids_column,
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            fs, path = _resolve_path(uri, file_entries[file_index]["name"])
            with fs.open_input_file(path) as source:
                yield from iter_document_batches(
                    TokenFileReader(source), file_entries[file_index]["start"]
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return spark.range(
        len(file_entries), numPartitions=max(len(file_entries), 1)
    ).mapInArrow(read_partition, schema)


class LibraryEncoder:
    """Encode with the `tokenizers` library, using a word cache if the tokenizer drops whitespace, else per text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if self._ids(" of the\n1\t.\r\n") == [
            *chain.from_iterable(map(self._ids, ["of", "the", "1", "."]))
        ]:
            # Register newline as a separator token so that one call can encode many words.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cache:
            return self._cache.encode(texts)
        ids = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        lines = [word.replace("\n", " ").lstrip(" ") + "\n" for word in words]
        chunks = (
            "".join(lines[start : start + WORDS_PER_CALL])
            for start in range(0, len(lines), WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.int32)
        newline_indices = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return to_list_array(
            np.delete(ids, newline_indices),
            np.append(0, newline_indices - np.arange(len(newline_indices))),
        )


def _resolve_path(dir_uri: str, file_name: str) -> tuple[FileSystem, str]:
    """Resolve a file under a Hadoop-style directory URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", f"{dir_uri}/{file_name}"), safe="/:@")
    )
