"""Byte-level BPE that encodes shared word prefixes only once.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). A prefix's encoding is therefore determined by its last token, which can be
derived from the last tokens of the shorter prefixes. This state is propagated down a trie of the distinct words.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from stocktally.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    iter_chunk_ranges,
    to_list_array,
    to_ragged_bytes,
    release_freed_memory,
    split_text_batches,
)
from stocktally.llm.corpus import text_or_empty
from stocktally.llm.word_cache import WorkerSingleton, WordCache

# Uncached words become Python objects many times their size, so the encoder uses smaller batches than other tasks.
ENCODE_BYTES = SLICE_BYTES // 4
# The cache is copied whenever it grows. Evicted words are re-encoded to the same ids.
CACHE_BYTES = 10 * 2**20


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    as_bytes: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``, matching the tokenizers library for the same file.

    ``ids`` is an array, or a binary of little-endian uint32 values if ``as_bytes`` is set. ``with_decoded`` adds a
    ``decoded`` column with the round-tripped text. Special tokens are not added, but those in the text get their ids.
    Null or empty text yields no ids. Rows are encoded independently, including duplicates and rows with a null id.
    """
    tokenizer = WorkerSingleton(docs.sparkSession, tokenizer_file, BytePairTokenizer)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, ENCODE_BYTES):
            ids, offsets = tokenizer.get().encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": (
                    to_binary_array(ids.astype("<u4"), offsets)
                    if as_bytes
                    else to_list_array(ids, offsets)
                ),
            }
            if with_decoded:
                columns["decoded"] = tokenizer.get().decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = f"doc_id long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if with_decoded else schema
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` array and return ``doc_id`` and ``text``.

    Null arrays, null ids and unknown ids decode to empty strings. Invalid UTF-8 becomes replacement characters.
    """
    tokenizer = WorkerSingleton(encoded.sparkSession, tokenizer_file, BytePairTokenizer)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.fill_null(-1).to_numpy()
            offsets = batch["ids"].offsets.to_numpy()
            for start, stop in iter_chunk_ranges(offsets, SLICE_BYTES):
                chunk_offsets = offsets[start : stop + 1]
                texts = tokenizer.get().decode(
                    ids[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    ids = coalesce("ids", array()).cast("array<int>").alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class BytePairTokenizer:
    """Per-worker tokenizer built from a plain byte-level BPE JSON definition. Token strings use one character per byte."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _validate_byte_level_bpe(spec)
        self._ids: dict[str, int] = spec["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._split_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"].pop("merges")
        )
        self._merges = MergeRules(pairs, self._ids)
        self._cache = WordCache(self._encode_pieces, CACHE_BYTES)

        char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in self._ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # The last entry is an empty placeholder for all unknown ids.
        self._bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        release_freed_memory()
        return self._cache.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        unknown_id = len(self._bytes) - 1
        data, token_offsets = to_ragged_bytes(
            self._bytes.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Split text pieces into words and special token ids, then encode the distinct words in one trie traversal."""
        parts: list[str | int] = []
        piece_offsets = [0]
        for piece in pieces:
            for segment in self._split_special(piece):
                if segment in self._special:
                    parts.append(self._special[segment])
                else:
                    parts += [word for word, _ in self._split_words(segment)]
            piece_offsets.append(len(parts))
        encodings: dict[str | int, list[int]] = {
            token_id: [token_id] for token_id in self._special.values()
        }
        for word, tokens in self._merges.encode_trie(
            _iter_trie_branches(set(parts) - encodings.keys())
        ):
            encodings[word] = [self._ids[token] for token in tokens]
        ids_by_part = pa.array(
            [encodings[part] for part in parts], pa.list_(pa.int32())
        )
        return pa.ListArray.from_arrays(
            ids_by_part.offsets.take(piece_offsets), ids_by_part.values
        )


class MergeRules:
    """BPE merge rules, where each token is produced by exactly one rule from previously defined tokens.

    Every worker holds these tables, so token strings are interned and identical suffix tuples are shared.
    """

    def __init__(self, pairs: Iterable[list[str]], tokens: Iterable[str]):
        interned = {token: token for token in chain(_build_byte_alphabet(), tokens)}
        self._rank_of_pair: dict[tuple[str, str], int] = {}
        # Maps each token that can appear in an encoding to (merge rank, left token, right token).
        self._origin = {char: (-1, "", "") for char in _build_byte_alphabet()}
        defined = set(self._origin)
        for rank, (left, right) in enumerate(pairs):
            if (
                left not in defined
                or right not in defined
                or left + right in defined
                or left + right not in interned
            ):
                raise ValueError(
                    f"merge {rank} must make a new token from earlier ones"
                )
            left, right, token = interned[left], interned[right], interned[left + right]
            defined.add(token)
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart(left, right)
            ):
                self._origin[token] = rank, left, right
                self._rank_of_pair[left, right] = rank

        def iter_suffix_tokens(prefix: str) -> Iterator[str]:
            return (
                interned[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in self._origin
            )

        # Maps each token prefix to the tokens that are suffixes of it, longest first.
        self._endings = {
            token: tuple(iter_suffix_tokens(token)) for token in self._origin
        }
        for prefix in (
            token[:length] for token in self._origin for length in range(2, len(token))
        ):
            if prefix not in self._endings:
                self._endings[prefix] = self._endings[next(iter_suffix_tokens(prefix))]

    def encode_trie(
        self, branches: Iterable[tuple[int, str]]
    ) -> Iterator[tuple[str, list[str]]]:
        """Traverse the branches from `_iter_trie_branches` depth-first and yield each word with its tokens.

        A node's state is the last token of its prefix, plus the longest suffix of that prefix that starts a token.
        The states along the current path form a stack, and each branch reuses those up to its branch point.
        """
        suffix_tokens = self._endings
        is_valid_pair = self._stay_apart
        last_tokens, suffix_stack = [""], [""]
        for depth, word in branches:
            del last_tokens[depth + 1 :], suffix_stack[depth + 1 :]
            suffix = suffix_stack[depth]
            for char in word[depth:]:
                depth += 1
                suffix += char
                while suffix not in suffix_tokens:
                    suffix = suffix[1:]
                for token in suffix_tokens[suffix]:
                    prev_token = last_tokens[depth - len(token)]
                    if not prev_token or is_valid_pair(prev_token, token):
                        last_tokens.append(token)
                        break
                suffix_stack.append(suffix)
            tokens = []
            while depth:
                tokens.append(last_tokens[depth])
                depth -= len(tokens[-1])
            yield word, tokens[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return True if no rule would merge across the two tokens. Undoes their boundary merges, latest first."""
        origin = self._origin
        rank_of_pair = self._rank_of_pair
        left_rank, _, left_tail = origin[left]
        right_rank, right_head, _ = origin[right]
        rank_limit = 2**29
        while rank_of_pair.get((left, right), rank_limit) >= rank_limit:
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
                left_rank, _, left_tail = origin[left]
            elif right_rank >= 0:
                # When a rule matches at two positions, the leftmost is merged first.
                rank_limit, right = right_rank + 1, right_head
                right_rank, right_head, _ = origin[right]
            else:
                return True
        return False


def _iter_trie_branches(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Yield the branches of an implicit trie of the words, depth-first, as (branch point depth, word).

    In sorted order, each word adds one branch, starting where its common prefix with the previous word ends.
    """
    prev_word = ""
    for word in sorted(words):
        depth = 0
        for prev_char, char in zip(prev_word, word):
            if prev_char != char:
                break
            depth += 1
        yield depth, word
        prev_word = word


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if that is visible, otherwise to the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ["single_word", "lstrip", "rstrip"]
        ),
        *(re.search(r"\s", token["content"]) for token in spec["added_tokens"]),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without a normalizer or further options"
        )
