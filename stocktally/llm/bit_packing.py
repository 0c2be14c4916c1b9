"""Token file format, shared by the tasks that write token files and the training loaders that read them.

All numbers are little-endian. A file contains, in order:

1. Blocks of `BLOCK_TOKENS` token ids (the last may be shorter), bit-packed at a fixed width, least significant bit first.
2. The index, as 64-bit integers: the document ids in ascending order, each document's token offset, and each
   block's byte offset. Both offset arrays end with the total.
3. The footer (`FOOTER_FORMAT`): bit width, ids per block, document count, block count and `MAGIC`.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from stocktally.llm.arrays import sliding_uint64, lengths_to_offsets

BLOCK_TOKENS = 4096
FOOTER_FORMAT = "<4q8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
MAGIC = b"TOKPACK1"


def required_bit_width(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack token ids. Eight ids fill exactly ``bit_width`` bytes, so packing is vectorized over eight lanes."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bit_width:
        raise ValueError(f"an id does not fit into {bit_width} bits")
    lanes = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((bit_width, len(lanes)), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        shifted = lanes[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bit_width + 7) // 8):
            packed[first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()


def unpack_ids(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of `pack_ids`. The result is zero-padded to a multiple of eight ids."""
    words = sliding_uint64(np.frombuffer(data, np.uint8))
    lanes = np.empty((len(data) // bit_width, 8), np.uint32)
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        lanes[:, lane] = (words[first_byte::bit_width] >> shift) & (2**bit_width - 1)
    return lanes.ravel()


def write_token_file(
    out: BinaryIO,
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    bit_width: int,
) -> dict:
    """Write one or more (document ids, token counts, tokens) chunks as a token file and return a summary."""
    doc_ids = []
    lengths = []
    pending_tokens = np.zeros(0, np.int32)
    bytes_written = 0
    for chunk_ids, chunk_lengths, tokens in chunks:
        doc_ids.append(np.array(chunk_ids))
        lengths.append(chunk_lengths)
        pending_tokens = np.concatenate([pending_tokens, tokens])
        full_blocks, pending_tokens = np.split(
            pending_tokens, [len(pending_tokens) - len(pending_tokens) % BLOCK_TOKENS]
        )
        bytes_written += out.write(pack_ids(full_blocks, bit_width))
    bytes_written += out.write(pack_ids(pending_tokens, bit_width))
    doc_ids = np.concatenate(doc_ids)
    token_offsets = lengths_to_offsets(np.concatenate(lengths))
    block_offsets = np.append(
        np.arange(0, bytes_written, BLOCK_TOKENS * bit_width // 8), bytes_written
    )
    out.write(
        np.concatenate([doc_ids, token_offsets, block_offsets]).astype("<i8").tobytes()
    )
    out.write(
        struct.pack(
            FOOTER_FORMAT,
            bit_width,
            BLOCK_TOKENS,
            len(doc_ids),
            len(block_offsets) - 1,
            MAGIC,
        )
    )
    return {
        "first_doc_id": int(doc_ids[0]),
        "last_doc_id": int(doc_ids[-1]),
        "n_tokens": int(token_offsets[-1]),
    }


class TokenFileReader:
    """Random-access reader for an open token file. Reads only the index and the requested blocks."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - FOOTER_BYTES
        footer = source.read_at(FOOTER_BYTES, index_end) if index_end >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.bits, self._block_tokens, num_docs, num_blocks, _ = struct.unpack(
            FOOTER_FORMAT, footer
        )
        index_bytes = 8 * (2 * num_docs + num_blocks + 2)
        index = np.frombuffer(
            source.read_at(index_bytes, index_end - index_bytes), "<i8"
        )
        self.doc_ids, self.token_offsets, self._block_offsets = np.split(
            index, [num_docs, 2 * num_docs + 1]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.token_offsets[-1]:
            raise IndexError(f"the file has no tokens {start} to {stop}")
        first_block, offset = divmod(start, self._block_tokens)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-stop // self._block_tokens)]
        ]
        return unpack_ids(
            self._source.read_at(byte_end - byte_start, byte_start), self.bits
        )[offset : offset + stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(*self.token_offsets[doc_index : doc_index + 2])
