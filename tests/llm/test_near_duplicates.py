import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from volute.llm import crowds
from volute.llm.forest import LshForest, compute_region_depths
from volute.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from volute.llm.queries import near_duplicate_classes


def brute_force_classes(rows):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in rows}
    classes = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if (
            overlap
            and 100 * overlap >= 75 * (len(left_set) + len(right_set) - overlap)
            and right_id not in classes[left_id]
        ):
            merged = classes[left_id] | classes[right_id]
            classes.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in classes.items()
    ]


def make_skewed_corpus():
    """Build a corpus with many variants of one text, a long near-duplicate chain, and texts sharing only a passage."""
    rng, texts = random.Random(2), []
    for _ in range(400):
        words = generate_text(7, 150).split()[: rng.randint(125, 150)]
        for position in rng.sample(range(len(words)), rng.randint(0, 8)):
            words[position] = rng.choice(["up", "down", "aside"])
        texts.append(" ".join(words))
    chain_words = generate_text(8, 700).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        f"{generate_text(9, 60)} {generate_text(100 + i, rng.randint(3, 60))}"
        for i in range(300)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("forest", [LshForest(), LshForest(region_size=2)])
def test_duplicate_classes_match_brute_force_on_skewed_corpus(spark, forest):
    rows = make_skewed_corpus()
    assert_rows(
        find_duplicate_classes(documents(spark, rows), forest=forest).drop("n_rows"),
        brute_force_classes(rows),
    )


def test_duplicate_classes_match_brute_force_on_sample_corpus(
    spark, sample_dir, sample_docs
):
    expected = brute_force_classes(to_tuples(sample_docs.select("doc_id", "text")))
    assert_rows(near_duplicate_classes(spark, sample_dir), expected)
    assert not all(is_representative for *_, is_representative in expected)


def test_handles_threshold_boundary_short_texts_and_edge_case_rows(spark):
    rows = [
        (10, "a b c d e f g h"),
        (11, "A B\tC\nd e f g"),
        (12, "a b c d e f"),
        (13, "Two  words"),
        (14, "two words"),
        (15, "É"),
        (16, "é"),
        (17, "no id"),
    ]
    long_doc_shingle_count = brute_force_classes(make_edge_case_rows()[3:4])[0][1]
    edge_cases = [
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 1),
        (4, long_doc_shingle_count, 2),
        (5, 1, 2),
        (6, 1, 1),
        (7, 1, 1),
        (None, 1, 2),
    ]
    expected = [(*row, 1) for row in brute_force_classes(rows)] + [
        (doc_id, size, doc_id, True, n) for doc_id, size, n in edge_cases
    ]
    assert [row[2] for row in expected[:8]] == [10, 10, 12, 13, 13, 15, 16, 17]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()),
        "digest",
        "kept",
        "version",
        "crowded",
    )
    assert_rows(find_duplicate_classes(docs), expected)


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    text = generate_text(1, 80)
    rows = [
        (3, text + " more"),
        (2, text),
        (2, text),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "row").select(
        "row", "text", "doc_id", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_depth_increases_only_for_full_regions():
    prefixes = np.array([0, 4, 0, 4, 6, 7, 6, 5, 0, 0], np.int8)
    assert compute_region_depths(prefixes, 2).tolist() == [4, 4, 5, 7, 7, 7, 7, 6, 4]


def test_candidate_pairs_exclude_pairs_within_a_component(spark):
    postings = spark.range(3_000).selectExpr(
        "1 shingle", "id doc_id", "90 size", "99 reach", "sign(id) component"
    )
    assert crowds.generate_cross_component_pairs(postings).count() == 2_999
