"""Incremental token counts, updated after edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of pre-tokens, split at boundaries that no token can
cross, and each node stores the character and token counts of its subtree. An edit locates the affected leaves by
the character sums. Only those leaves are re-encoded, and the delta propagates to the root, which holds the
document's count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    split_batches_by_bytes,
)
from volute.llm.codec import Codec, Vocabulary, find_segment_bounds
from volute.llm.tables import get_field_ddl, select_doc_texts, sanitize_text
from volute.operators.joins import skew_aware_join

LEAF_BYTES = 128
# A leaf is split again once edits grow it beyond this many normal-sized leaves.
_MAX_LEAF_GROWTH_FACTOR = 4
_TREE_FIELDS = "text string, n_tokens long, added_tokens long, encoded_chars long, char_sums array<int>, token_sums array<int>"

Leaves = tuple[list[int], list[int]]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Count the tokens of each ``(doc_id, text)`` row and build its segment tree.

    Returns ``(doc_id, text, n_tokens, added_tokens, encoded_chars, char_sums, token_sums)``. The last two columns
    hold the tree; persist the result to pass it to ``apply_edits`` later. Null text is treated as empty and has no
    tokens. Long texts are not truncated. There is one output row per input row, including duplicates and rows with
    a null id. Empty input gives empty output.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in split_batches_by_bytes(batches, "text"):
            texts_with_leaves = zip(
                batch["text"].to_pylist(),
                _tokenize_leaves(codec, batch["text"], leaf_bytes),
            )
            trees = [
                TokenTree.grown(text, *leaves) for text, leaves in texts_with_leaves
            ]
            yield _trees_to_record_batch(batch["doc_id"], trees)

    return select_doc_texts(docs).mapInArrow(
        build_trees, f"{get_field_ddl(docs, 'doc_id')}, {_TREE_FIELDS}"
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply ``edits`` to the output of ``count_tokens``, reporting the tokens added and the characters re-encoded.

    An edit ``(doc_id, edit_id, start, length, replacement)`` replaces ``length`` characters from the zero-based
    ``start``. A document's edits are deduplicated and applied sequentially, ordered by those columns. Spans are
    clipped to the text. A null start appends, a null length inserts and a null replacement deletes. Edits with a
    null or unknown id are ignored; if several rows share an id, its edits apply to all of them.
    """
    edit_struct = F.struct(
        "edit_id", "start", "length", sanitize_text("replacement").alias("replacement")
    )
    edits_by_doc = edits.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    edits_by_doc = edits_by_doc.agg(
        F.sort_array(F.collect_set(edit_struct)).alias("edits")
    )

    def update_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in split_batches_by_bytes(batches, "text", limit=8 << 20):
            edited_trees = [
                _apply_tree_edits(row)
                for row in batch.drop_columns("doc_id").to_pylist()
            ]
            regions = pa.array(
                [region for tree in edited_trees for region in tree.stale_regions()],
                pa.string(),
            )
            new_leaves = _tokenize_leaves(codec, regions, leaf_bytes)
            for tree in edited_trees:
                tree.refresh(new_leaves)
            yield _trees_to_record_batch(batch["doc_id"], edited_trees)

    joined_df = skew_aware_join(
        trees.select("doc_id", "text", "char_sums", "token_sums"),
        edits_by_doc,
        "doc_id",
    )
    return joined_df.mapInArrow(
        update_trees, f"{get_field_ddl(trees, 'doc_id')}, {_TREE_FIELDS}"
    )


class TokenTree:
    """The segment tree of one document. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]):
        self.text = text
        self.chars = char_sums
        self.tokens = token_sums
        self.tokens_before = token_sums[1]
        self.encoded_chars = 0
        self._stale: set[int] = set()

    @classmethod
    def grown(
        cls, text: str, leaf_chars: list[int], leaf_tokens: list[int]
    ) -> "TokenTree":
        """Build the tree for a text that has just been encoded in full."""
        tree = cls(text, _build_sum_tree(leaf_chars), _build_sum_tree(leaf_tokens))
        tree.tokens_before, tree.encoded_chars = 0, len(text)
        return tree

    def replace(self, start: int, stop: int, replacement: str) -> None:
        """Replace a span of the text and merge the affected leaves into one stale leaf.

        The affected range includes one character on each side, so the stale leaf's boundaries are unchanged and no
        new token can cross them.
        """
        first_leaf, first_start = self._locate(max(start - 1, 0))
        last_leaf, last_start = self._locate(max(min(stop, len(self.text) - 1), 0))
        merged_length = (
            last_start
            + self.chars[last_leaf]
            - first_start
            + len(replacement)
            - (stop - start)
        )
        for leaf in range(first_leaf + 1, last_leaf + 1):
            self._set(leaf, 0, 0)
        self._set(first_leaf, merged_length, 0)
        self._stale.add(first_leaf)
        self.text = self.text[:start] + replacement + self.text[stop:]

    def stale_regions(self) -> Iterator[str]:
        for leaf in sorted(self._stale):
            start = self._start_of(leaf)
            yield self.text[start : start + self.chars[leaf]]

    def refresh(self, new_leaves: Iterator[Leaves]) -> None:
        """Consume one entry of ``new_leaves`` per stale region and update the sums."""
        oversized_leaves = []
        for leaf, (chars, tokens) in zip(sorted(self._stale), new_leaves):
            self._set(leaf, sum(chars), sum(tokens))
            self.encoded_chars += sum(chars)
            if len(chars) > _MAX_LEAF_GROWTH_FACTOR:
                oversized_leaves.append((leaf, chars, tokens))
        self._stale.clear()
        if oversized_leaves:
            self._split(oversized_leaves)

    def _split(self, oversized_leaves: list[tuple[int, list[int], list[int]]]) -> None:
        first_leaf = len(self.chars) // 2
        for leaf, chars, tokens in reversed(oversized_leaves):
            self.chars[leaf : leaf + 1], self.tokens[leaf : leaf + 1] = chars, tokens
        non_empty = [
            leaf for leaf in range(first_leaf, len(self.chars)) if self.chars[leaf]
        ]
        self.chars, self.tokens = (
            _build_sum_tree([sums[leaf] for leaf in non_empty])
            for sums in (self.chars, self.tokens)
        )

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the leaf that contains the character at ``position``, and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _start_of(self, node: int) -> int:
        start = 0
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return start

    def _set(self, node: int, n_chars: int, n_tokens: int) -> None:
        char_delta = n_chars - self.chars[node]
        token_delta = n_tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _apply_tree_edits(row: dict) -> TokenTree:
    tree = TokenTree(row["text"], row["char_sums"], row["token_sums"])
    for edit in row["edits"] or ():
        text_length = len(tree.text)
        start = (
            text_length
            if edit["start"] is None
            else min(max(edit["start"], 0), text_length)
        )
        tree.replace(
            start,
            min(start + max(edit["length"] or 0, 0), text_length),
            edit["replacement"],
        )
    return tree


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a segment tree of sums over ``leaves``, zero-padded to a power of two."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _tokenize_leaves(
    codec: Codec, texts: pa.Array, leaf_bytes: int
) -> Iterator[Leaves]:
    """Split each text into leaves and return their character and token counts."""
    data, offsets = flatten_bytes(texts)
    bounds = find_segment_bounds(data, offsets)
    relative_bounds = (
        bounds - offsets[np.searchsorted(offsets, bounds, side="right") - 1]
    )
    is_leaf_start = (relative_bounds == 0) | (
        np.diff(relative_bounds // leaf_bytes, prepend=0) > 0
    )
    leaf_bounds = bounds[is_leaf_start]
    token_counts = np.diff(
        sizes_to_offsets(codec.count(to_binary_array(data, bounds)))[is_leaf_start]
    ).tolist()
    char_counts = np.diff(
        leaf_bounds - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), leaf_bounds)
    ).tolist()
    first_leaves = np.searchsorted(leaf_bounds, offsets).tolist()
    return (
        (char_counts[start:stop], token_counts[start:stop])
        for start, stop in zip(first_leaves, first_leaves[1:])
    )


def _trees_to_record_batch(doc_ids: pa.Array, trees: list[TokenTree]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": pa.array([tree.text for tree in trees], pa.string()),
            "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
            "added_tokens": pa.array(
                [tree.tokens[1] - tree.tokens_before for tree in trees], pa.int64()
            ),
            "encoded_chars": pa.array(
                [tree.encoded_chars for tree in trees], pa.int64()
            ),
            "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_sums": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
        }
    )
