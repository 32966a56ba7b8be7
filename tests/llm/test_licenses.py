import re

import pytest

from tests.build import get_executed_plan
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from volute.llm.licenses import UNKNOWN, LicenseClassifier

# Synthetic phrasings that are not among the classifier's reference notices.
UNSEEN_NOTICES = {
    "Copyright 2019 Jo Example. This library is released under the MIT license, see the file beside it.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file otherwise.': "Apache",
    "You can redistribute it and/or modify it\nunder the terms of the GNU General Public License as\n"
    "published by the Free Software Foundation.": "GPL",
    "The toolkit is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is released under the GNU Affero General Public License v3.": "AGPL",
    "Photos licensed under CC BY-SA 3.0": "CC-BY-SA",
    "THE DATA ARE LICENSED UNDER CC BY 4.0": "CC-BY",
    "© 2021 Example Press. All Rights Reserved": "proprietary",
    "Licensed under the Eclipse Public License, version 2.0.": UNKNOWN,
    "This project is licensed under the terms of the zlib license.": UNKNOWN,
    "He renewed his fishing license at the general store.": UNKNOWN,
    "MIT researchers released a study of public software.": UNKNOWN,
    "The best seats are reserved for those with voting rights.": UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier(sample_docs):
    return LicenseClassifier.fit(sample_docs)


def test_classifies_unseen_notices_without_false_positives(spark, classifier):
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 30)}.\n{text}\n\n{generate_text(-n, 9)}")
            for n, text in enumerate(UNSEEN_NOTICES)
        ],
    )
    assert_rows(
        classifier.scan(docs).select("doc_id", "family"),
        list(enumerate(UNSEEN_NOTICES.values())),
    )


def test_prediction_without_matching_notice_text_is_unconfirmed(spark, classifier):
    shuffled_text = "reserved rights all vorbehalten rechte alle réservés droits tous reservados derechos"
    (row,) = classifier.scan(documents(spark, [(1, shuffled_text)])).collect()
    assert row.family == UNKNOWN and [
        (f.family, f.confirmed) for f in row.findings
    ] == [("proprietary", False)]


def test_detects_all_sample_corpus_licenses_without_python_udfs(
    classifier, sample_docs
):
    markers = {
        "Apache": "Apache L",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT Li",
        "proprietary": "All rights",
    }
    rows = to_tuples(sample_docs.select("doc_id", "text"))
    expected = [
        (doc_id, [family for family, marker in markers.items() if marker in text])
        for doc_id, text in rows
    ]
    scanned = classifier.scan(sample_docs)
    assert_rows(scanned.select("doc_id", "families"), expected)
    assert any(families for _, families in expected) and not re.search(
        "Python|Pandas|Arrow", get_executed_plan(scanned)
    )


def test_handles_edge_case_rows(spark, classifier):
    dual_license_text = f"Released under the MIT License.\r\n{generate_text(1, 50_000)}.\nLicensed under the Apache License, Version 2.0."
    docs = with_conflicting_columns(
        documents(
            spark,
            [*make_edge_case_rows(), (9, dual_license_text), (9, dual_license_text)],
        ),
        "words",
        "gram",
        "family",
    )
    actual = classifier.scan(docs).select(
        "doc_id", "family", "families", "findings.paragraph"
    )
    expected_unknown = [
        (doc_id, UNKNOWN, [], []) for doc_id in dict(make_edge_case_rows())
    ]
    assert_rows(actual, [*expected_unknown, (9, "MIT", ["Apache", "MIT"], [0, 2])])


def test_fit_on_empty_corpus_returns_working_classifier(spark):
    classifier = LicenseClassifier.fit(documents(spark, []))
    assert classifier.scan(documents(spark, [])).isEmpty()
    assert (
        classifier.scan(documents(spark, [(1, "All rights reserved.")])).first().family
        == "proprietary"
    )
