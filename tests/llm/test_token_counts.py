import random

from tests.build import make_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import PIECES, encode_token_ids
from volute.llm.tables import stored
from volute.llm.token_counts import apply_edits, count_tokens


def make_edits_df(spark, rows):
    return make_df(
        spark,
        rows,
        doc_id="bigint",
        edit_id="bigint",
        start="bigint",
        length="bigint",
        replacement="string",
    )


def assert_counts(trees_df, tokenizer, texts):
    expected = [
        (doc_id, text or "", len(encode_token_ids(tokenizer, text)))
        for doc_id, text in texts
    ]
    assert_rows(trees_df.select("doc_id", "text", "n_tokens"), expected)


def test_edge_case_counts_match_reference_tokenizer(spark, vocabulary, tokenizer):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "n_tokens", "char_sums"
    )
    assert_counts(count_tokens(docs, vocabulary), tokenizer, make_edge_case_rows())


def test_counts_stay_exact_across_batches_of_random_edits(spark, vocabulary, tokenizer):
    rng = random.Random(5)
    texts = {
        doc_id: "".join(rng.choices([*PIECES, " ", " on"], k=doc_id))
        for doc_id in range(200)
    }
    trees_df = count_tokens(documents(spark, texts.items()), vocabulary, leaf_bytes=8)
    for _ in range(3):
        edits = []
        for edit_id, doc_id in enumerate(rng.choices(list(texts), k=900)):
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice([0, 0, 1, 2, 9, 70])
            replacement = "".join(
                rng.choices([*PIECES, " "], k=rng.choice([0, 1, 2, 60]))
            )
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edits.append((doc_id, edit_id, start, length, replacement))
        trees_df = stored(
            apply_edits(
                trees_df, make_edits_df(spark, edits[::-1]), vocabulary, leaf_bytes=8
            ),
            "trees",
        )
        assert_counts(trees_df, tokenizer, texts.items())
    for row in trees_df.collect():
        for sums in (row.char_sums, row.token_sums):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_only_edited_region_is_reencoded(spark, vocabulary):
    trees_df = count_tokens(
        documents(spark, [(1, generate_text(1, 20_000)), (2, generate_text(2, 50))]),
        vocabulary,
    )
    edited_df = apply_edits(
        trees_df, make_edits_df(spark, [(1, 1, 50_000, 3, "new")]), vocabulary
    )
    encoded_chars = dict(edited_df.select("doc_id", "encoded_chars").collect())
    assert 0 < encoded_chars[1] < 300 and encoded_chars[2] == 0


def test_handles_edge_case_edits(spark, vocabulary, tokenizer):
    rows = [
        (1, None),
        (2, "abc def"),
        (2, "abc def"),
        (3, "abc"),
        (4, "gone"),
        (None, "same"),
    ]
    trees_df = with_conflicting_columns(
        count_tokens(documents(spark, rows), vocabulary), "edits", "start"
    )
    edits = [
        (1, 1, 5, 5, "filled in"),
        *[(2, 1, None, None, "!")] * 2,
        (2, None, -4, 1, None),
        (3, 7, 1, -2, "y"),
        (3, 7, 0, 0, "x"),
        (4, 1, 0, 99, ""),
        (None, 1, 0, 1, "ignored"),
        (9, 1, 0, 1, "ignored"),
    ]
    expected = [
        (1, "filled in"),
        (2, "bc def!"),
        (2, "bc def!"),
        (3, "xyabc"),
        (4, ""),
        (None, "same"),
    ]
    assert_counts(
        apply_edits(trees_df, make_edits_df(spark, edits), vocabulary),
        tokenizer,
        expected,
    )


def test_handles_empty_tables(spark, vocabulary, tokenizer):
    empty_trees_df = count_tokens(documents(spark, []), vocabulary)
    empty_edits_df = make_edits_df(spark, [])
    assert apply_edits(empty_trees_df, empty_edits_df, vocabulary).isEmpty()
    trees_df = count_tokens(documents(spark, [(1, "as it was")]), vocabulary)
    assert_counts(
        apply_edits(trees_df, empty_edits_df, vocabulary), tokenizer, [(1, "as it was")]
    )
