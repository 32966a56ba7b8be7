"""Sets of word shingles, as sorted 64-bit hashes, and their MinHash signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from volute.llm.batches import (
    Words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_by_size,
    mix64,
)

# Number of shingles permuted at a time, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a batch of texts, stored as a flat array of hashes with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. Shorter texts give one, or none if they have no words."""
        words = Words.of(texts)
        # Zero padding after each text stops shingles from crossing into the next, and completes a short text's shingle.
        padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
        padded[
            np.arange(len(words.codes))
            + offsets_to_parent_indices(words.offsets) * width
        ] = words.hashes()
        hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
        word_counts = np.diff(words.offsets)
        starts = words.offsets[:-1] + np.arange(len(texts)) * width
        stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        shingle_sets = [
            _deduplicate_sorted(hashes[start:stop].view(np.int64))
            for start, stop in zip(starts, stops)
        ]
        return cls(
            np.concatenate(shingle_sets),
            sizes_to_offsets([len(shingles) for shingles in shingle_sets]),
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each shingle set."""
        shingle_sets = np.split(self.hashes, self.offsets[1:-1])
        return pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )

    def signatures(self, n_hashes: int, seed: int) -> np.ndarray:
        """Return a MinHash signature of ``n_hashes`` 16-bit values for each set. Empty sets get all zeros."""
        multipliers = np.random.default_rng(seed).integers(
            1 << 32, size=n_hashes, dtype=np.uint32
        ) | np.uint32(1)
        sizes = np.diff(self.offsets)
        shingles = self.hashes.astype(np.uint32)
        non_empty_rows = np.flatnonzero(sizes)
        signatures = np.zeros((len(sizes), n_hashes), np.uint16)
        for chunk in split_by_size(sizes[non_empty_rows], _BLOCK_SIZE):
            rows = non_empty_rows[chunk]
            block = shingles[self.offsets[rows[0]] : self.offsets[rows[-1] + 1]]
            starts = self.offsets[rows] - self.offsets[rows[0]]
            min_hashes = [
                np.minimum.reduceat(block * multiplier, starts)
                for multiplier in multipliers
            ]
            signatures[rows] = np.array(min_hashes).astype(np.uint16).T
        return signatures


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
