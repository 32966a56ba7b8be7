"""Feature extraction for the quality classifier: structural statistics, hashed words and hashed metadata."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volute.llm.batches import (
    Words,
    byte_lengths,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    flatten_bytes,
    mix64,
)

WORD_SLOTS, METADATA_SLOTS = 1 << 16, 1 << 10
N_FEATURE_SLOTS = WORD_SLOTS + METADATA_SLOTS
FEATURE_SCHEMA = "statistics array<float>, slots array<int>, values array<float>"

# Bytes that match none of these classes fall into an extra final class for symbols.
_BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    range(128, 256),
    b" \t",
    b"\r\n",
    b".?",
    b",;:",
)
N_STATISTICS = len(_BYTE_CLASSES) + 1 + 10


@dataclass(frozen=True)
class Features:
    """Per-document features: a dense ``statistics`` row and a non-empty sparse row of ``values`` indexed by ``slots``."""

    statistics: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.Array) -> "Features":
        """Extract features, with word values L2-normalised. ``metadata`` must have at least one hash per text."""
        words = Words.of(texts)
        hashes = words.hashes()
        doc_indices = offsets_to_parent_indices(words.offsets)
        word_keys = doc_indices * N_FEATURE_SLOTS + (
            hashes % np.uint64(WORD_SLOTS)
        ).astype(np.int64)
        metadata_slots = WORD_SLOTS + metadata.flatten().to_numpy() % METADATA_SLOTS
        metadata_keys = (
            metadata.value_parent_indices().to_numpy() * N_FEATURE_SLOTS
            + metadata_slots
        )
        keys, counts = np.unique(
            np.concatenate([word_keys, metadata_keys]), return_counts=True
        )
        rows, slots = np.divmod(keys, N_FEATURE_SLOTS)
        term_freqs = np.where(
            slots < WORD_SLOTS, counts / np.maximum(np.diff(words.offsets), 1)[rows], 0
        )
        offsets = sizes_to_offsets(np.bincount(rows))
        statistics = [
            *_byte_class_fractions(texts),
            *_word_statistics(words, hashes, doc_indices),
            np.maximum.reduceat(term_freqs, offsets[:-1]),
            np.bincount(rows, term_freqs > 0) / np.maximum(np.diff(words.offsets), 1),
            *_line_statistics(texts),
        ]
        values = np.where(slots < WORD_SLOTS, np.sqrt(term_freqs), 1).astype(np.float32)
        return cls(
            np.array(statistics, np.float32).T, slots.astype(np.int32), values, offsets
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Features":
        statistics, slots, values = (
            batch[name].flatten().to_numpy()
            for name in ("statistics", "slots", "values")
        )
        return cls(
            statistics.reshape(len(batch), -1),
            slots,
            values,
            sizes_to_offsets(batch["slots"].value_lengths()),
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        return {
            "statistics": to_list_array(
                self.statistics.ravel(), np.arange(len(self.offsets)) * N_STATISTICS
            ),
            "slots": to_list_array(self.slots, self.offsets),
            "values": to_list_array(self.values, self.offsets),
        }


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    class_by_byte = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES):
        class_by_byte[list(byte_values)] = class_id
    data, offsets = flatten_bytes(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + class_by_byte[data],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes).T / np.maximum(np.diff(offsets), 1)


def _word_statistics(
    words: Words, hashes: np.ndarray, doc_indices: np.ndarray
) -> list[np.ndarray]:
    """Return log word count, mean log word length, and the rates of short words, doubled words and repeated bigrams."""
    counts = np.diff(words.offsets)
    lengths = byte_lengths(words.distinct)[words.codes]
    same_doc = doc_indices[1:] == doc_indices[:-1]
    bigram_hashes = (mix64(hashes[:-1]) + hashes[1:])[same_doc] >> np.uint64(32)
    totals = [
        np.bincount(doc_indices, np.log(lengths), len(counts)),
        np.bincount(doc_indices, lengths <= 3, len(counts)),
        np.bincount(
            doc_indices[1:], same_doc & (hashes[1:] == hashes[:-1]), len(counts)
        ),
        _count_repeats(
            doc_indices[1:][same_doc], bigram_hashes.astype(np.int64), len(counts)
        ),
    ]
    return [np.log1p(counts), *(total / np.maximum(counts, 1) for total in totals)]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Return log mean line length, and the fractions of lines that end in a full stop and that are duplicates."""
    lines = pc.split_pattern(texts, "\n")
    doc_indices = lines.value_parent_indices().to_numpy()
    counts = lines.value_lengths().to_numpy()
    ends_with_period = pc.ends_with(lines.values, ".").to_numpy(zero_copy_only=False)
    n_duplicates = _count_repeats(
        doc_indices, lines.values.dictionary_encode().indices.to_numpy(), len(texts)
    )
    return [
        np.log1p(byte_lengths(texts) / counts),
        np.bincount(doc_indices, ends_with_period) / counts,
        n_duplicates / counts,
    ]


def _count_repeats(
    doc_indices: np.ndarray, items: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate 32-bit items in each text, excluding first occurrences."""
    keys = np.sort(doc_indices << 32 | items)
    return np.bincount(keys[1:] >> 32, keys[1:] == keys[:-1], n_texts)
