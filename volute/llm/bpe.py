"""Distributed BPE encoding using a tree merge, and decoding.

A text is recursively split at its midpoint, regardless of token boundaries, into short leaf chunks that separate
tasks encode in parallel. Adjacent encodings are then merged bottom-up: a window around the boundary is re-encoded,
and doubled until its outer halves exactly match the existing tokens on each side. A token sequence is the correct
encoding of its text if each adjacent pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023),
so the result is identical to encoding the whole text at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    to_binary_array,
    split_by_size,
    split_batches_by_bytes,
)
from volute.llm.codec import Codec, Vocabulary
from volute.llm.tables import get_field_ddl, select_doc_texts, with_stored_position

LEAF_CHARS = 32_768
# Half a window is longer than a special token plus the context the pre-tokenizer regex needs at any position.
_INITIAL_WINDOW = 96


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    leaf_chars: int = LEAF_CHARS,
    as_bytes: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row into ``(doc_id, n_tokens, ids)``. No special tokens are added.

    ``as_bytes`` packs the ids as little-endian 32-bit integers, the training shard format. ``with_decoded``
    decodes the ids back to text in the same pass and adds the result as ``decoded``.

    Null or empty texts produce no ids. Texts are never truncated, and only those longer than ``leaf_chars`` are
    shuffled. Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Empty input produces empty output.
    """
    texts = select_doc_texts(docs)
    is_leaf = F.length("text") <= leaf_chars
    output = _OutputColumns(get_field_ddl(docs, "doc_id"), as_bytes, with_decoded)

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in split_batches_by_bytes(batches, "text"):
            yield output.batch(codec, batch["doc_id"], *codec.encode(batch["text"]))

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in batches:
            for row, leaves in enumerate(batch["leaves"]):
                ids = merge_encodings(
                    codec, [np.frombuffer(leaf, np.int32) for leaf in leaves.as_py()]
                )
                encoded = output.batch(
                    codec, batch["doc_id"][row : row + 1], ids, np.array([0, len(ids)])
                )
                yield from [encoded] * batch["copies"][row].as_py()

    leaves_by_doc = (
        _encode_leaves(texts.filter(~is_leaf), vocabulary, leaf_chars)
        .groupBy("doc_id", "digest", "copies")
        .agg(
            F.array_sort(F.collect_list(F.struct("leaf", "ids")))["ids"].alias("leaves")
        )
    )
    short_encodings = texts.filter(is_leaf).mapInArrow(encode_short_docs, output.schema)
    return short_encodings.unionByName(
        leaves_by_doc.mapInArrow(merge_leaves, output.schema)
    )


def encode_ordered(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` to an ordered Parquet table, such as a mixture, returning ``(doc_id, n_tokens, ids, position)``.

    Neither reading nor encoding preserves row order, so ``position`` records each row's zero-based stored position.
    It is null if ``docs`` is not read directly from files.
    """
    indexed = with_stored_position(docs, "doc_id", "text").withColumn(
        "doc_id", F.struct("doc_id", "position")
    )
    return encode(indexed, vocabulary).select(
        "doc_id.doc_id", "n_tokens", "ids", "doc_id.position"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, text)``, keeping special tokens. ``ids`` must be an array.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Each input row produces one output row.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in split_by_size(sizes, SLICE_BYTES // 4):
                ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                texts = codec.decode(ids, sizes_to_offsets(sizes[row_slice]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    return encoded.select("doc_id", "ids").mapInArrow(
        decode_batches, f"{get_field_ddl(encoded, 'doc_id')}, text string"
    )


def merge_encodings(codec: Codec, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Recursively merge the encodings of consecutive chunks into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_encoding_pair(
        codec,
        merge_encodings(codec, leaves[:middle]),
        merge_encodings(codec, leaves[middle:]),
    )


def _merge_encoding_pair(
    codec: Codec, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left_width = right_width = _INITIAL_WINDOW
    while True:
        start = max(len(left) - left_width, 0)
        stop = min(right_width, len(right))
        while start > 0 and not codec.starts_character(left[start]):
            start -= 1
        while stop < len(right) and not codec.starts_character(right[stop]):
            stop += 1
        window = codec.encode_one(
            (codec.spell(left[start:]) + codec.spell(right[:stop])).decode()
        )
        left_matches = start == 0 or np.array_equal(
            window[: left_width // 2], left[start : start + left_width // 2]
        )
        right_matches = stop == len(right) or np.array_equal(
            window[-(right_width // 2) :], right[stop - right_width // 2 : stop]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[stop:]])
        left_width *= 1 if left_matches else 2
        right_width *= 1 if right_matches else 2


def _split_in_half(text: Column) -> Column:
    middle = F.shiftright(F.length(text), 1)
    return F.array(F.left(text, middle), F.substr(text, middle + 1))


def _encode_leaves(
    texts: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Split each long text evenly into 2**k chunks and encode them across the cluster, once per distinct row."""
    levels = F.sequence(F.lit(1), F.ceil(F.log2(F.length("text") / leaf_chars)))
    chunks = F.aggregate(
        levels,
        F.array("text"),
        lambda acc, _: F.flatten(F.transform(acc, _split_in_half)),
    )
    hashed = texts.withColumn("digest", F.md5("text"))
    leaves = hashed.select(
        "doc_id", "digest", F.posexplode(chunks).alias("leaf", "text")
    )
    leaves = leaves.groupBy(*leaves.columns).agg(F.count("*").alias("copies"))

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in split_batches_by_bytes(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "ids", to_binary_array(*codec.encode(batch["text"]))
            )

    schema = f"{get_field_ddl(texts, 'doc_id')}, digest string, leaf int, copies long, ids binary"
    return leaves.mapInArrow(encode_leaves, schema)


@dataclass(frozen=True)
class _OutputColumns:
    """Builds the output schema and record batches for the columns requested from ``encode``."""

    id_field: str
    as_bytes: bool
    with_decoded: bool

    @property
    def schema(self) -> str:
        fields = [
            self.id_field,
            "n_tokens long",
            "ids binary" if self.as_bytes else "ids array<int>",
        ]
        return ", ".join([*fields, "decoded string"] if self.with_decoded else fields)

    def batch(
        self, codec: Codec, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets).astype(np.int64),
            "ids": (
                to_binary_array(ids.astype("<u4"), offsets)
                if self.as_bytes
                else to_list_array(ids, offsets)
            ),
        }
        if self.with_decoded:
            columns["decoded"] = codec.decode(ids, offsets)
        return pa.record_batch(columns)
