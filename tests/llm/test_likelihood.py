import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from volute.llm import lattice
from volute.llm.lattice import Lattice, build_trie, read_pieces
from volute.llm.likelihood import LatticeModel
from volute.llm.queries import document_likelihoods, resolve_tokenizer_path

WORDS = ["a", "there", "untold", "é😀", "x▁y", "<unk>"]


@pytest.fixture(scope="module")
def pieces_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in pieces:
            yield from (
                [text[:length], *rest]
                for rest in enumerate_segmentations(text[length:], pieces)
            )


def score_segmentations(word, pieces):
    return [
        (path, math.prod(map(pieces.get, path)))
        for path in enumerate_segmentations(f" {word}".encode(), pieces)
    ]


def compute_baseline_scores(training_texts, rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    counts_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            i,
            len(c),
            np.count_nonzero(c),
            sum(math.log10((n + 1) / denominator) for n in c),
        )
        for i, c in counts_by_doc
    ]


@pytest.mark.parametrize("stretch", [3, 1_000])
def test_forward_backward_sums_over_all_segmentations(
    pieces_path, monkeypatch, stretch
):
    monkeypatch.setattr(lattice, "_STRETCH", stretch)
    pieces = read_pieces(pieces_path)
    word_probs = []
    expected_counts = Counter()
    for occurrences, word in enumerate(WORDS, 1):
        word_probs.append(
            sum(weight for _, weight in score_segmentations(word, pieces))
        )
        for path, weight in score_segmentations(word, pieces):
            for piece in path:
                expected_counts[piece] += occurrences * weight / word_probs[-1]
    word_lattice = Lattice(
        pa.array(WORDS), build_trie(list(pieces)), np.log(list(pieces.values()))
    )
    assert word_lattice.log_probabilities() == pytest.approx(np.log(word_probs))
    assert np.allclose(
        word_lattice.expected_counts(np.arange(1, len(WORDS) + 1)),
        [expected_counts[piece] for piece in pieces],
    )


def test_unigram_model_scores_are_read_as_log_probabilities(tmp_path):
    def serialize_piece(piece, probability, piece_type=1):
        """Serialize a piece in the SentencePiece protobuf format. Type 2 is the unknown piece."""
        piece_bytes = piece.encode()
        fields = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 0x15, math.log(probability), 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    # Synthetic vocabulary.
    weights = {"▁": 0.1, "▁a": 0.2, "▁ab": 0.3, "a": 0.15, "b": 0.24, "Ab": 0.01}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 1, piece_type=2)
        + b"".join(serialize_piece(*item) for item in weights.items())
    )
    pieces = read_pieces(str(path))
    scale = pieces[b" "] / 0.1
    assert b"Ab" not in pieces and pieces[b"z"] == pytest.approx(0.01 * scale, rel=1e-5)
    log_probs = Lattice(
        pa.array(["ab"]), build_trie(list(pieces)), np.log(list(pieces.values()))
    ).log_probabilities()
    assert np.exp(log_probs) == pytest.approx(
        [0.3 * scale + 0.2 * 0.24 * scale**2 + 0.1 * 0.15 * 0.24 * scale**3], rel=1e-5
    )


def test_empty_training_set_falls_back_to_vocabulary_prior(spark, pieces_path):
    model = LatticeModel.fit(documents(spark, []), pieces_path, prior_pieces=9)
    pieces = {piece: weight * 0.9 for piece, weight in read_pieces(pieces_path).items()}
    words_log_prob = sum(
        math.log10(sum(weight for _, weight in score_segmentations(word, pieces)))
        for word in WORDS
    )
    scored = model.score(
        documents(spark, [(1, " \n".join(WORDS).replace("there", "THere")), (2, None)])
    )
    assert_rows(scored, [(1, 7, 0, 0.0, words_log_prob - 1), (2, 1, 0, 0.0, -1.0)])
    assert model.score(documents(spark, [])).isEmpty()


def test_scores_edge_case_rows_at_any_broadcast_size(spark, pieces_path):
    model = LatticeModel.fit(
        documents(spark, make_edge_case_rows()[:6]), pieces_path, passes=1
    )
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "word", "score", "digest"
    )
    for num_broadcast_words in (0, 300, 100_000):
        scored = model.score(docs, num_broadcast_words).toArrow()
        assert_rows(
            scored.drop_columns("score"),
            compute_baseline_scores(
                [text for _, text in make_edge_case_rows()[:6]], make_edge_case_rows()
            ),
        )
        assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_training_improves_held_out_likelihood(
    spark, sample_dir, sample_docs, pieces_path
):
    rows = to_tuples(sample_docs.select("doc_id", "text"))
    train_docs = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    scored = document_likelihoods(spark, sample_dir).toArrow()
    expected = compute_baseline_scores(train_docs.values(), rows)
    num_train_tokens = sum(row[1] for row in expected if row[0] in train_docs)
    assert_rows(
        scored.drop_columns("score"),
        [
            (i, i not in train_docs, n, k, num_train_tokens, baseline)
            for i, n, k, baseline in expected
        ],
    )

    untrained = (
        LatticeModel.fit(sample_docs, pieces_path, passes=0)
        .score(sample_docs)
        .toArrow()
    )
    trained_score, untrained_score = (
        sum(
            score
            for doc_id, score in to_tuples(table.select(["doc_id", "score"]))
            if doc_id not in train_docs
        )
        for table in (scored, untrained)
    )
    assert 0.8 * untrained_score < trained_score < 0
