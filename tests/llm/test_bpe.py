import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import make_arrow_table
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from volute.llm import bpe
from volute.llm.codec import Vocabulary
from volute.llm.queries import bpe_round_trip, resolve_tokenizer_path

PIECES = [
    "a",
    "the",
    " ",
    "\n",
    "'",
    "'ll",
    "s",
    "!",
    "7",
    "é",
    "😀",
    "漢",
    " ",
    " ",
    "\x85",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.tuples(st.sampled_from(PIECES), st.sampled_from([1, 1, 1, 2, 3, 301])),
    max_size=30,
).map(lambda runs: "".join(piece * repeats for piece, repeats in runs))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.lists(st.floats(0, 1), max_size=7))
def test_merged_chunks_match_full_text_encoding_for_any_split(
    vocabulary, tokenizer, text, split_fractions
):
    codec = vocabulary.codec()
    boundaries = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    ids, offsets = codec.encode(
        pa.array([text[start:stop] for start, stop in zip(boundaries, boundaries[1:])])
    )
    encoded_chunks = [ids[start:stop] for start, stop in zip(offsets, offsets[1:])]
    assert bpe.merge_encodings(codec, encoded_chunks).tolist() == encode_token_ids(
        tokenizer, text
    )


def test_merge_reencodes_only_a_small_window_of_text_without_spaces(
    vocabulary, tokenizer
):
    text = generate_text(3, 9_000).replace(" ", "")
    codec = vocabulary.codec()
    windows = []
    encode_one = codec.encode_one
    halves = [encode_one(text[:20_001]), encode_one(text[20_001:])]
    codec.encode_one = lambda window: windows.append(window) or encode_one(window)
    assert bpe.merge_encodings(codec, halves).tolist() == encode_token_ids(
        tokenizer, text
    )
    assert 0 < sum(map(len, windows)) < len(text) / 20


@pytest.mark.parametrize("leaf_chars", [700, bpe.LEAF_CHARS])
def test_edge_case_rows_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, tokenizer, leaf_chars
):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids", "leaf", "digest", "copies"
    )
    encoded = bpe.encode(docs, vocabulary, leaf_chars=leaf_chars)
    expected = [
        (doc_id, encode_token_ids(tokenizer, text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(encoded, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    assert_rows(
        bpe.decode(encoded, vocabulary),
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )


def test_positions_preserve_write_order(spark, vocabulary, tokenizer, tmp_path):
    rows = make_edge_case_rows()
    column_types = {
        "doc_id": "bigint",
        "text": "string",
        "_metadata": "string",
        "position": "string",
    }
    for part, part_rows in {
        7: rows[:2],
        8: [],
        99_999: rows[2:6],
        100_000: rows[6:],
    }.items():
        pq.write_table(
            make_arrow_table(column_types, part_rows),
            tmp_path / f"part-{part:05d}.parquet",
            row_group_size=2,
        )
    docs = with_conflicting_columns(
        spark.read.parquet(str(tmp_path)), "file", "row", "before"
    )
    expected = [
        (position, doc_id, encode_token_ids(tokenizer, text))
        for position, (doc_id, text) in enumerate(rows)
    ]
    assert_rows(
        bpe.encode_ordered(docs, vocabulary).select("position", "doc_id", "ids"),
        expected,
    )
    assert_rows(
        bpe.encode_ordered(documents(spark, [(1, None)]), vocabulary),
        [(1, 0, [], None)],
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, tokenizer
):
    invalid_utf8_ids = encode_token_ids(tokenizer, "😀")[:1] + [50256, 64]
    id_lists = [(1, None), (2, [64, None, -1, 99_999, 65]), (3, invalid_utf8_ids)]
    encoded = spark.createDataFrame(id_lists, "doc_id int, ids array<int>")
    expected = [
        (1, ""),
        (2, "ab"),
        (3, tokenizer.decode(invalid_utf8_ids, skip_special_tokens=False)),
    ]
    assert_rows(bpe.decode(encoded, vocabulary), expected)


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_digests(spark, sample_dir, sample_docs, tokenizer):
    def compute_digests(text):
        ids = encode_token_ids(tokenizer, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in to_tuples(sample_docs.select("doc_id", "text"))
    ]
    assert_rows(bpe_round_trip(spark, sample_dir), expected)
