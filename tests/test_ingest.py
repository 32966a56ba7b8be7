"""Tests for ingesting files from disk. All malformed records are synthetic."""

import gzip
import os
import random
from pathlib import Path

import pytest

from tests.build import parse_timestamp, day, make_df, settings, write_files
from tests.compare import assert_rows, to_tuples
from volute.ingest import loads
from volute.ingest.delivery import Delivery, build_file_inventory, validate
from volute.ingest.records import LENIENT, STRICT
from volute.sources.fleet import Fleet
from volute.sources.schemas import ASSETS, FAULT_CODES, REPORTS, TELEMETRY
from volute.sources.tables import StoredTable


@pytest.fixture
def fleet(spark, tmp_path):
    return Fleet(spark, str(tmp_path / "fleet"))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    return lambda files: Delivery(
        spark, write_files(tmp_path_factory.mktemp("in") / "é +%41 [drop]", files)
    )


def reference_split_csv_line(line: str, lenient: bool) -> list[str] | None:
    """Split a CSV line into fields character by character. Return None if the quoting is malformed."""
    fields, remaining = [], list(line)

    def skip_spaces():
        while lenient and remaining[:1] == [" "]:
            remaining.pop(0)

    while True:
        skip_spaces()
        field = ""
        if remaining[:1] == ['"']:
            remaining.pop(0)
            while remaining[:1] != ['"'] or remaining[:2] == ['"', '"']:
                if not remaining:
                    return None
                field += (
                    remaining.pop(0)
                    if remaining[0] != '"'
                    else remaining.pop(0) and remaining.pop(0)
                )
            remaining.pop(0)
            skip_spaces()
            if remaining[:1] not in ([], [","]):
                return None
        else:
            trimmed_length = 0
            while remaining[:1] not in ([], [","]):
                char = remaining.pop(0)
                field += (
                    "".join(remaining and remaining.pop(0))
                    if lenient and char == "\\"
                    else char
                )
                trimmed_length = (
                    trimmed_length if lenient and char == " " else len(field)
                )
            field = field[:trimmed_length]
        fields.append(field)
        if not remaining:
            return fields
        remaining.pop(0)


@pytest.mark.parametrize("csv_format", [STRICT, LENIENT], ids=["strict", "lenient"])
def test_csv_parser_matches_reference_on_random_lines(deliver, csv_format):
    rng = random.Random(1)
    tokens = [
        ",",
        ",",
        ",",
        '"',
        '""',
        '"a,b"',
        " ",
        "\\",
        "é",
        "N/A",
        "null",
        "\t",
        "\u2028",
        "\rx",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(4000)]
    expected = []
    for line_number, line in enumerate(lines, start=2):
        fields = reference_split_csv_line(line, csv_format.forgiving)
        if fields is None or (len(fields) != 3 and not csv_format.forgiving):
            expected += [(line_number, None)] if line else []
        elif line:
            padded = (fields + [""] * 3)[:3]
            expected.append(
                (
                    line_number,
                    [
                        None if text in csv_format.null_words else text
                        for text in padded
                    ],
                )
            )

    records = deliver({"fault_codes/a.csv": "\n".join(["header", *lines])}).records(
        FAULT_CODES, csv_format
    )
    result = records.select("line_number", "reason", *FAULT_CODES.columns).orderBy(
        "line_number"
    )
    assert [
        (line_number, None if reason else values)
        for line_number, reason, *values in to_tuples(result)
    ] == expected


def test_long_field_is_not_truncated(deliver):
    text = 'a "quoted" word, ' * 20_000
    records = deliver(
        {"fault_codes/a.csv": 'h\nFC_1,"{}",SEAL'.format(text.replace('"', '""'))}
    ).records(FAULT_CODES)
    assert to_tuples(records.select("description", "accepted")) == [(text, True)]


def test_strict_load_rejects_entire_file_with_malformed_record(deliver, fleet):
    delivery = deliver(
        {
            "pump_telemetry/day 1/good+.csv": 'H\r\n"A",2024-03-10 02:30:00,1.5,,"",-2\r\n\r\nNULL,,,,,',
            "pump_telemetry/bad.csv": 'h\nB,,1,1,1,1\n\nB,,1e3,1,1,1\nB,1\n"B,,1,1,1,1\n',
            "pump_telemetry/header only.csv": "pump_id\n",
            "pump_telemetry/blank header.csv": "\nC,,,,,\n",
        }
    )
    for _ in range(2):
        loads.load_table(delivery, fleet, TELEMETRY)
    assert_rows(
        loads.get_table_with_lineage(fleet, TELEMETRY).read(),
        [
            (
                "A",
                parse_timestamp("2024-03-10 02:30"),
                1.5,
                None,
                None,
                -2.0,
                "pump_telemetry/day 1/good+.csv",
                2,
            ),
            ("NULL", None, None, None, None, None, "pump_telemetry/day 1/good+.csv", 4),
            ("C", None, None, None, None, None, "pump_telemetry/blank header.csv", 2),
        ],
    )
    assert_rows(
        loads.quarantine(fleet, TELEMETRY).read(),
        [
            (
                "pump_telemetry/bad.csv",
                4,
                "unreadable pump_vibration_rms",
                "B,,1e3,1,1,1",
            ),
            ("pump_telemetry/bad.csv", 5, "2 fields instead of 6", "B,1"),
            ("pump_telemetry/bad.csv", 6, "unclosed quote", '"B,,1,1,1,1'),
        ],
    )


def test_lenient_load_rejects_only_unparseable_lines(deliver, fleet):
    text = 'h\n A , "x, y" ,n/a, "1.5" ,2024-01-01,7,extra\nB,left\\, right\nC,m,1,1,2024-02-30,1\nD,m,1,1,,1.5'
    loads.load_table(deliver({"asset_master/a.csv": text}), fleet, ASSETS, LENIENT)
    assert_rows(
        fleet.assets,
        [
            ("A", "x, y", None, 1.5, day("2024-01-01"), 7),
            ("B", "left, right", *[None] * 4),
        ],
    )
    assert_rows(
        loads.quarantine(fleet, ASSETS).read().select("line_number"), [(4,), (5,)]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, deliver):
    lines = [
        (
            ""
            if line_number % 7 == 0
            else f"{line_number},,,,,{'x' if line_number == 2999 else 1}"
        )
        for line_number in range(1, 3001)
    ]
    delivery = deliver(
        {
            "asset_master/large.csv": "\r\n".join(lines),
            "asset_master/small.csv": "h\n2,,,,,",
        }
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = delivery.records(ASSETS).select("pump_id", "line_number", "accepted")
    assert_rows(
        records,
        [
            ("2", 2, True),
            *(
                (str(line_number), line_number, False)
                for line_number in range(2, 3001)
                if line_number % 7
            ),
        ],
    )


def test_validation_covers_empty_files_and_ignores_other_folders(
    spark, deliver, tmp_path
):
    files = {
        "incident_log/a.csv": "h\nI,P,2024-01-01,,\n\nI,P,N/A,,\nI\n",
        "fault_codes/x/b.csv": "",
        "misc/c.csv": "h\nx",
    }
    quarantine = StoredTable(spark, str(tmp_path))
    assert_rows(
        validate(deliver(files), quarantine),
        [
            ("incident_log/a.csv", "incident_log", 3, 2, 4, False),
            ("fault_codes/x/b.csv", "fault_codes", 0, 0, None, True),
        ],
    )
    reasons = quarantine.read().select("line_number", "reason")
    assert_rows(
        reasons, [(4, "unreadable incident_date"), (5, "1 fields instead of 5")]
    )


def test_missing_delivery_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Delivery(spark, str(tmp_path / "absent"))


def test_files_are_validated_loaded_and_merged_regardless_of_name(
    spark, deliver, fleet, tmp_path
):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_resent/d.csv",
        "révisé.csv",
        "x/y/z/e.csv._COPYING_",
        "plain.gz",
    ]
    delivery = deliver({f"asset_master/{name}": f"h\n{name},,,,," for name in names})
    Path(delivery.folder, "asset_master/f.csv.gz").write_bytes(
        gzip.compress(b"h\nf.csv.gz,,,,,")
    )
    expected = [(name,) for name in [*names, "f.csv.gz"]]
    validation_results = validate(
        delivery, StoredTable(spark, str(tmp_path / "bad"))
    ).select("file_path", "records")
    assert_rows(
        validation_results, [(f"asset_master/{name}", 1) for (name,) in expected]
    )
    for ingest in (loads.merge_table, loads.load_table):
        ingest(delivery, fleet, ASSETS)
        assert_rows(fleet.read(ASSETS).select("pump_id"), expected)


DOCUMENTS = {
    "a/b/c/d/R_PUMP_12_INC_3_PUMP_4.txt": "first\r\nsecond ✓\n\n",
    "révisé (2)/r_pump_1 [a+b] 100%.txt": "PUMP_9 is only named in the text",
    "marked_INC_5.txt": "\ufeffstarts with a byte order mark",
    "a/empty_PUMP_7.txt": "",
    "_resent/.PUMP_8.txt": "a name that most readers would pass over",
}


def test_reports_round_trip_unchanged(tmp_path, fleet):
    loads.load_reports(write_files(tmp_path / "PUMP_99 [in]", DOCUMENTS), fleet)
    expected_ids = [
        ("PUMP_12", "INC_3"),
        (None, None),
        (None, "INC_5"),
        ("PUMP_7", None),
        ("PUMP_8", None),
    ]
    assert_rows(
        fleet.read(REPORTS),
        [(*document, *ids) for document, ids in zip(DOCUMENTS.items(), expected_ids)],
    )


def test_inventory_lists_every_file_with_size_in_bytes(spark, tmp_path):
    areas = {
        "reports": write_files(tmp_path / "r é", DOCUMENTS),
        "none": write_files(tmp_path / "n", {}),
    }
    inventory = build_file_inventory(spark, areas)
    assert_rows(
        inventory,
        [("reports", name, len(text.encode())) for name, text in DOCUMENTS.items()],
    )


def test_merge_upserts_latest_record_and_is_idempotent(spark, deliver, fleet):
    before = make_df(
        spark,
        [("A", "old"), ("A", "older"), ("K", "kept"), ("K", "kept"), (None, "kept")],
        **ASSETS.types,
    )
    fleet.stored(ASSETS).replace(before)
    source_files = {
        "asset_master/a.csv": (
            2_000,
            "h\nA,first,,,,\nA,,,,,\nN,tied,,,,\n,no key,,,,",
        ),
        "asset_master/b.csv": (2_000, "h\nN,last path,,,,"),
        "asset_master/c.csv": (1_000, "h\nA,stale,,,,"),
        "asset_master/d.csv": (3_000, "h\nA,refused,,,,\nbroken"),
    }
    delivery = deliver({name: text for name, (_, text) in source_files.items()})
    for name, (mtime, _) in source_files.items():
        os.utime(Path(delivery.folder, name), (mtime, mtime))

    expected = [("A", None, "UPDATED"), ("N", "last path", "INSERTED")]
    expected += [(pump, "kept", "KEPT") for pump in ("K", "K", None)]
    for _ in range(2):
        merged = loads.merge_table(delivery, fleet, ASSETS)
        after = loads.with_merge_outcome(
            fleet.read(ASSETS), before, merged.rows, ASSETS
        )
        assert_rows(after.select("pump_id", "model", "outcome"), expected)
    assert to_tuples(loads.quarantine(fleet, ASSETS).read().select("line")) == [
        ("broken",)
    ]
