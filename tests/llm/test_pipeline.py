from itertools import accumulate

import pyarrow.parquet as pq

import corpus_pipeline
from tests.build import make_arrow_table
from tests.compare import assert_rows, check_fleets_in_parallel, to_tuples
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.llm.test_bpe import encode_token_ids
from volute.llm.queries import read_table
from volute.llm.tables import stored

CONFLICTING_COLUMNS = {
    "kept": "string",
    "slot": "date",
    "label": "string",
    "ids": "double",
}
COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
    "n_chars": "bigint",
    **CONFLICTING_COLUMNS,
}


def write_corpus(data_dir, rows, labels):
    data_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(COLUMNS, rows), data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table({"doc_id": "bigint", "quality": "bigint"}, labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    clean_rows = [
        (n, generate_text(n, 60 + n), "hot" if n < 160 else f"small{n % 4}")
        for n in range(200)
    ]
    duplicate_rows = [
        (200 + n, text + " end" * (n % 2), source)
        for n, text, source in clean_rows[::9]
    ]
    # Synthetic low-quality documents, each a single repeated word.
    low_quality_rows = [
        (500 + n, f"{generate_text(n, 1)}!! " * (50 + n), "small0") for n in range(60)
    ]
    labels = [(row[0], 1) for row in clean_rows[::2]] + [
        (row[0], 0) for row in low_quality_rows[::2]
    ]
    data_dir = write_corpus(
        tmp_path, clean_rows + duplicate_rows + low_quality_rows, labels
    )

    docs, ids_by_stage = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(COLUMNS)
        docs = stored(stage(spark, docs, data_dir), name)
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in to_tuples(docs.select("doc_id")))
        )
    assert ids_by_stage[0] == [
        row[0] for row in clean_rows + duplicate_rows
    ] and ids_by_stage[1] == list(range(200))
    assert len(ids_by_stage[2]) == 80 + 40 and ids_by_stage[2][80:] == list(
        range(160, 200)
    )
    assert_rows(
        docs.select("doc_id", "ids"),
        [(n, encode_token_ids(tokenizer, clean_rows[n][1])) for n in ids_by_stage[2]],
    )

    positions, doc_ids = zip(*sorted(to_tuples(docs.select("position", "doc_id"))))
    cumulative_hot_counts = accumulate(clean_rows[n][2] == "hot" for n in doc_ids)
    assert positions == tuple(range(120))
    assert all(
        abs(hot_count - n_slots * 80 / 120) < 1
        for n_slots, hot_count in enumerate(cumulative_hot_counts, 1)
    )


def test_handles_edge_case_and_empty_corpora(spark, tmp_path):
    data_dirs = write_corpus(
        tmp_path / "odd", make_edge_case_rows(), [(None, None)]
    ), write_corpus(tmp_path / "empty", [], [])
    edge_case_result, empty_result = check_fleets_in_parallel(
        spark,
        lambda data_dir: corpus_pipeline.run(spark, data_dir)
        .select("doc_id")
        .toArrow(),
        *data_dirs,
    )
    assert_rows(edge_case_result, [(doc_id,) for doc_id in [*range(1, 8), None, None]])
    assert not len(empty_result)
