import random
from os.path import commonprefix

from tests.build import make_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from volute.llm import fingerprints
from volute.llm.fingerprints import fingerprint, match_spans
from volute.llm.prefix_hashes import BASES, PRIMES


def polynomial_hash(text):
    hex_digest = ""
    for base, prime in zip(BASES, PRIMES.ravel().tolist()):
        value = 0
        for character in reversed(text or ""):
            value = (value * base + ord(character) + 1) % prime
        hex_digest += f"{value:08x}"
    return hex_digest


def common_prefix_length(first, second):
    return len(commonprefix([first, second]))


def make_span_requests_df(spark, rows):
    return make_df(
        spark,
        rows,
        **dict.fromkeys(
            ["doc_id", "other_id", "start", "other_start", "length"], "bigint"
        ),
    )


def test_fingerprint_matches_polynomial_hash_of_full_text(spark):
    rows = [*make_edge_case_rows(), (8, "\x00"), (9, "\U0010ffff" * 5_000)]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "n_chars"
    ).coalesce(2)
    assert_rows(
        fingerprint(docs),
        [(doc_id, len(text or ""), polynomial_hash(text)) for doc_id, text in rows],
    )


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    long_text = generate_text(1, 40_000)
    cases = {
        (None, ""): (0, 0, 1.0),
        ("same", "same"): (4, 0, 1.0),
        ("abc", None): (0, 0, 0.0),
        ("aaa", "aaaa"): (3, 0, 0.75),
        ("é😀 old end", "é😀 newer end"): (3, 4, 7 / 12),
        (long_text, f"{long_text[:1000]}#{long_text[1001:]}"): (
            1000,
            len(long_text) - 1001,
            1 - 1 / len(long_text),
        ),
    }
    docs = make_df(
        spark,
        [(n, *pair) for n, pair in enumerate(cases)],
        doc_id="bigint",
        text="string",
        later="string",
    )
    expected = [
        (n, polynomial_hash(later_text), *metrics)
        for n, ((_, later_text), metrics) in enumerate(cases.items())
    ]
    assert_rows(
        fingerprint(docs, compare_with=["later"]).select("doc_id", "later.*"), expected
    )


def test_match_spans_agrees_with_character_comparison(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_REQUESTS_PER_ROW", 20)
    rng = random.Random(4)
    texts = ["".join(rng.choices("a😀", [20, 1], k=200)) for _ in range(4)]
    requests = [
        (*rng.choices(range(4), k=2), *rng.choices(range(201), k=2), rng.randrange(25))
        for _ in range(2_000)
    ]
    expected = []
    for doc_id, other_id, start, other_start, length in requests:
        forward_len = common_prefix_length(
            texts[doc_id][start:], texts[other_id][other_start:]
        )
        backward_len = common_prefix_length(
            texts[doc_id][:start][::-1], texts[other_id][:other_start][::-1]
        )
        expected.append(
            (
                doc_id,
                other_id,
                start,
                other_start,
                length,
                length <= forward_len,
                forward_len,
                backward_len,
            )
        )
    assert_rows(
        match_spans(
            documents(spark, enumerate(texts)), make_span_requests_df(spark, requests)
        ),
        expected,
    )


def test_handles_edge_case_span_requests(spark):
    docs = documents(spark, [(1, "abab"), (2, None)])
    expected = [
        *[(1, 1, 0, 2, 2, True, 2, 0)] * 2,
        (1, 1, 0, 2, None, False, 2, 0),
        (1, 1, None, 2, 0, False, 0, 0),
        (1, 1, 5, 2, 0, False, 0, 0),
        (1, 2, 4, 0, 0, True, 0, 0),
    ]
    requests = make_span_requests_df(
        spark, [row[:5] for row in expected] + [(1, 9, 0, 0, 0), (None, 1, 0, 0, 0)]
    )
    assert_rows(
        match_spans(docs, with_conflicting_columns(requests, "count", "text")), expected
    )


def test_empty_input_returns_empty_result(spark):
    assert fingerprint(documents(spark, [])).isEmpty()
    assert match_spans(documents(spark, []), make_span_requests_df(spark, [])).isEmpty()
