"""Document fingerprinting and span comparison using polynomial prefix hashes.

Prefix arrays are many times larger than their text, so each task builds them locally, one slice at a time,
and they are never persisted or shuffled.

All functions here treat null text as empty, hash texts of any length without truncation, use zero-based code point
positions, and return empty output for empty input.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.batches import split_batches_by_bytes
from volute.llm.prefix_hashes import PowerCache, PrefixHashes
from volute.llm.tables import get_field_ddl, select_doc_texts, sanitize_text
from volute.operators.joins import skew_aware_join

_SLICE_BYTES = 1 << 20
_REQUESTS_PER_ROW = 10_000
_COMPARISON_TYPES = {
    "fingerprint": "string",
    "common_prefix": "long",
    "common_suffix": "long",
    "likeness": "double",
}


def fingerprint(docs: DataFrame, compare_with: Sequence[str] = ()) -> DataFrame:
    """Return ``(doc_id, n_chars, fingerprint)`` for each ``(doc_id, text)`` row. Equal texts have equal fingerprints.

    Each column named in ``compare_with`` holds another text, such as a later revision. It is returned as a struct of
    its own ``fingerprint``, the lengths of the ``common_prefix`` and the non-overlapping ``common_suffix``, and
    ``likeness``: the fraction of the longer text they cover, which is 1 for equal texts, even empty ones.

    Produces one output row per input row, including rows with null or duplicate ids.
    """
    columns = ["text", *(f"other_{i}" for i in range(len(compare_with)))]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = PowerCache()
        for batch in split_batches_by_bytes(batches, *columns, limit=_SLICE_BYTES):
            hashes, starts, sizes = _compute_prefix_hashes(batch, columns, powers)
            fingerprints = hashes.fingerprints()
            n_rows = len(batch)
            result = {
                "doc_id": batch["doc_id"],
                "n_chars": sizes[0],
                "fingerprint": fingerprints[:n_rows],
            }
            for col_index in range(1, len(columns)):
                min_size, max_size = np.sort(sizes[[0, col_index]], axis=0)
                prefix_len = hashes.extensions(starts[0], starts[col_index], min_size)
                suffix_len = hashes.extensions(
                    *(starts + sizes)[[0, col_index]],
                    min_size - prefix_len,
                    backwards=True,
                )
                similarity = np.divide(
                    prefix_len + suffix_len,
                    max_size,
                    out=np.ones(n_rows),
                    where=max_size > 0,
                )
                arrays = [
                    fingerprints[col_index * n_rows :][:n_rows],
                    *map(pa.array, (prefix_len, suffix_len, similarity)),
                ]
                result[columns[col_index]] = pa.StructArray.from_arrays(
                    arrays, list(_COMPARISON_TYPES)
                )
            yield pa.record_batch(result)

    texts = [
        sanitize_text(source).alias(column)
        for source, column in zip(["text", *compare_with], columns)
    ]
    comparison_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _COMPARISON_TYPES.items()
    )
    fields = [
        "n_chars long",
        "fingerprint string",
        *(f"{column} struct<{comparison_ddl}>" for column in columns[1:]),
    ]
    hashed = docs.select("doc_id", *texts).mapInArrow(
        hash_batches, ", ".join([get_field_ddl(docs, "doc_id"), *fields])
    )
    return hashed.toDF("doc_id", "n_chars", "fingerprint", *compare_with)


def match_spans(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare spans of ``(doc_id, text)`` for each request ``(doc_id, start, other_id, other_start, length)``.

    Adds three columns: whether the two spans are ``equal``, and the longest common extension forwards (``ahead``) and
    backwards (``behind``) from the two starts. Equality takes constant time; each extension takes logarithmic time.

    A span that is out of bounds or has a null or negative length never matches; a null or out-of-bounds start also
    has zero-length extensions. Requests with a null or unknown id are dropped. Duplicate requests are preserved, and
    a request produces one result for every document row with a matching id.
    """
    pair_keys = ["doc_id", "other_id"]
    span_cols = ["start", "other_start", "length"]
    # Bucket the requests so that a text is shuffled once per bucket, while skewed pairs still split across tasks.
    bucket_counts = requests.groupBy(*pair_keys).agg(
        F.ceil(F.count("*") / _REQUESTS_PER_ROW).alias("parts")
    )
    request_counts = requests.groupBy(
        *pair_keys, *(F.col(name).cast("long").alias(name) for name in span_cols)
    ).count()
    buckets = skew_aware_join(
        request_counts, bucket_counts, pair_keys, "inner"
    ).groupBy(*pair_keys, F.pmod(F.xxhash64(*span_cols), "parts").alias("part"))
    buckets = buckets.agg(F.collect_list(F.struct(*span_cols, "count")).alias("spans"))
    buckets_with_text = buckets.join(select_doc_texts(docs), "doc_id").join(
        select_doc_texts(docs).toDF("other_id", "other_text"), "other_id"
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = PowerCache()
        for batch in split_batches_by_bytes(
            batches, "text", "other_text", limit=_SLICE_BYTES
        ):
            hashes, starts, sizes = _compute_prefix_hashes(
                batch, ["text", "other_text"], powers
            )
            spans, parent_rows = (
                batch["spans"].flatten(),
                batch["spans"].value_parent_indices().to_numpy(),
            )
            *positions, length = (
                spans.field(name).fill_null(-1).to_numpy() for name in span_cols
            )
            in_bounds = (
                (np.array(positions) >= 0) & (positions <= sizes[:, parent_rows])
            ).all(axis=0)
            positions = positions * in_bounds
            offsets = starts[:, parent_rows] + positions
            max_length = (sizes[:, parent_rows] - positions).min(axis=0) * in_bounds
            is_valid_span = in_bounds & (length >= 0) & (length <= max_length)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(parent_rows) for name in pair_keys},
                    **{name: spans.field(name) for name in [*span_cols, "count"]},
                    "equal": is_valid_span
                    & hashes.equal(*offsets, length * is_valid_span),
                    "ahead": hashes.extensions(*offsets, max_length),
                    "behind": hashes.extensions(
                        *offsets, positions.min(axis=0), backwards=True
                    ),
                }
            )

    request_ddl = ", ".join(
        get_field_ddl(request_counts, name) for name in request_counts.columns
    )
    results = buckets_with_text.mapInArrow(
        match_batches, f"{request_ddl}, equal boolean, ahead long, behind long"
    )
    return results.withColumn("count", F.explode(F.sequence(F.lit(1), "count"))).drop(
        "count"
    )


def _compute_prefix_hashes(
    batch: pa.RecordBatch, columns: list[str], powers: PowerCache
) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return the prefix hashes of the text columns, plus text start offsets and sizes with one row per column."""
    hashes = PrefixHashes(
        pa.concat_arrays([batch[column] for column in columns]), powers
    )
    return (
        hashes,
        hashes.offsets[:-1].reshape(len(columns), -1),
        np.diff(hashes.offsets).reshape(len(columns), -1),
    )
