"""Blocked Bloom filters (Putze et al., WEA 2007): all bits of a key lie in one 64-bit block, so a probe is one read.

Keys must be well-mixed unsigned 64-bit hashes. The low 32 bits select the block, leaving the high 32 bits free
for partitioning keys across multiple filters.
"""

import numpy as np

from stocktally.llm.arrays import mix64

NUM_HASHES = 6


def required_blocks(num_keys: int, bits_per_key: int) -> int:
    """Return the filter size in blocks. The false positive rate is about 1% at 12 bits per key and 0.4% at 16."""
    return num_keys * bits_per_key // 64 + 1


def block_indices(keys: np.ndarray, num_blocks: int | np.ndarray) -> np.ndarray:
    return (((keys & 0xFFFFFFFF) * np.asarray(num_blocks, np.uint64)) >> 32).view(
        np.int64
    )


def key_bit_masks(keys: np.ndarray) -> np.ndarray:
    hash_bits = mix64(keys)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(NUM_HASHES):
        masks |= np.uint64(1) << (hash_bits & 63)
        hash_bits >>= 6
    return masks


def might_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return, element-wise, whether each block has all bits of the corresponding key set."""
    masks = key_bit_masks(keys)
    return blocks & masks == masks
