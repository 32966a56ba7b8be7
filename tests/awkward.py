"""A small fleet dataset of edge cases. All rows and reports are synthetic."""

import random
from datetime import timedelta
from pathlib import Path

from tests.build import parse_timestamp, day, make_report_rows, write_fleet

PUMP_IDS = ["PUMP_1", "PUMP_2", "PUMP_3", "PUMP_10", "pump_1", "PUMP_1 ", "", None]
INCIDENT_IDS = [f"INC_{number}" for number in range(1, 15)] + [None]
FAULT_CODES = ["FC_1", "FC_2", "FC_3", None]
DAYS = [
    day("2023-12-31"),
    day("2024-03-10"),
    day("2024-03-17"),
    day("2024-03-18"),
    day("2024-10-01"),
]
DAYS += [
    day("2024-10-31"),
    day("2024-11-01"),
    day("2024-11-15"),
    day("2024-11-30"),
    day("2024-12-01"),
    None,
]

# Reports are built by randomly sampling these lines, many of which are deliberately malformed.
REPORT_LINES = [
    *(
        "Report ID: R-1",
        "Report ID:",
        "Pump ID: PUMP_1",
        "Pump ID:  PUMP_2 ",
        "Technician: Zoë O'Neil",
    ),
    *(
        "Service Date: 2024-05-19",
        "Service Date: 2024-11-15 (night)",
        "Service Date: 2024-02-30",
    ),
    *(
        "Service Date: 2024-11-16",
        " Service Date: 2024-06-01",
        "Service Type: Repair: urgent",
    ),
    *(
        "Total Service Time: 4.5 hours",
        "Total Service Time: -1",
        "Total Service Time: 3.",
        "Report Filed: soon",
    ),
    *(
        "Next Scheduled Maintenance: 2024-11-30",
        "Next Scheduled Maintenance: 2024-12-01 (BOOK LIFT)",
    ),
    *(
        "Warranty Status: UNDER WARRANTY (parts)",
        "Warranty Status: OUT OF WARRANTY",
        "Warranty Status: unknown",
    ),
    *(
        "Report Filed: 2024-03-10 02:30:00 sharp",
        "Report Filed: 2024-03-10 24:00:00",
        "Technician Signature: Z.",
    ),
    *(
        "",
        "   ",
        "Mixed Case:",
        "A:",
        "NOT A HEADING: more",
        "Bearing",
        "failures, and seal\u2028leaks",
    ),
    "Reliability issues: BEARINGS' failure; a seal-leak. Predictive successes, ½ µF, class, s, ss, sses",
]
SECTION_LINES = {
    "EXECUTIVE SUMMARY:": [
        "Follows INC_2 and INC_13.",
        "See INC_3, INC_99, inc_4",
        "Preventive maintenance.",
    ],
    "ROOT CAUSE ANALYSIS:": [
        "  A dry bearing. Nothing else.",
        "",
        "Lines\u2028PARTS REPLACED:",
    ],
    "PARTS REPLACED:": [
        *(
            "- Seal (large) (Part #: S-1) twice",
            "- Seal (Part #: S-1)",
            "-  (Part #: X) (Part #: Y)",
        ),
        *(
            "- Shaft (Part #: )",
            "- Cut off (Part #: C-",
            "  - Indented (Part #: I-1)",
            "- None",
        ),
    ],
    "POST-SERVICE VERIFICATION:": [
        *(
            "- Vibration RMS: 2.5 mm/s (good)",
            "- Vibration: 3 MM/S",
            "- Vibration at 10:30: 9 mm/s",
        ),
        *(
            "- Flow rate: 44.1 l/s",
            "- flow rate: 1 L/s",
            "- Pressure: -3 psi",
            "- Pressure drop: 110 PSIG",
        ),
    ],
    "COST-BENEFIT ANALYSIS:": [
        *(
            "- Planned maintenance cost: $3,200.50 (quoted)",
            "- Planned maintenance cost: $ to follow",
        ),
        *(
            "- Estimated emergency repair cost: $1,000.5",
            "- Estimated emergency repair cost: $15,000",
        ),
    ],
    "RECOMMENDATIONS:": [
        "- **Plan RETIREMENT**  ",
        "- Retire it",
        "- pre_retirement",
        " retirements.",
        "",
    ],
}


def _report(rng: random.Random) -> str:
    lines = []
    for _ in range(rng.randrange(12)):
        heading = rng.choice(list(SECTION_LINES))
        lines += rng.choices(REPORT_LINES, k=rng.randrange(9))
        lines += [heading, *rng.choices(SECTION_LINES[heading], k=rng.randrange(5))]
    return rng.choice(["\n", "\r\n"]).join(lines)


def _random_vector(rng: random.Random) -> list | None:
    valid = [rng.gauss(0, 1) for _ in range(32)]
    return rng.choice(
        [valid] * 6
        + [[1.0] * 32, [2.0] * 32, None, [0.0] * 32, [1.0] * 31, [None, *valid[1:]]]
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with low-cardinality columns, so that nulls, ties, duplicates and conflicts are frequent."""
    rng = random.Random(seed)

    def sample_rows(count: int, *choices: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
        return rows + rows[::7]

    timestamps = [
        parse_timestamp(f"{date} 02:30") + timedelta(minutes=minutes)
        for date in DAYS[:-1]
        for minutes in (0, 29.99, 30)
    ]
    file_names = [
        rng.choice(
            ["a/R{}_{}_{}.txt"] * 5 + ["é (x)/R{}_{}_{}_PUMP_3.txt", "scan {}"]
        ).format(number, *ids)
        for number, ids in enumerate(
            sample_rows(50, PUMP_IDS, [*INCIDENT_IDS, "INC_99"])
        )
    ]
    search_texts = [
        "bearing failures",
        "Seal LEAKS, seal",
        "½ µF",
        "INC_2",
        "xylophone",
        "?!",
        "",
        None,
    ]
    overdue_reports = {
        f"PUMP_{n} late": "Service Date: 2024-03-01\nNext Scheduled Maintenance: 2024-03-10"
        for n in (1, 2, 10)
    }
    return {
        "assets": sample_rows(
            9,
            PUMP_IDS,
            ["M", "m", "É", None],
            [1.5, None],
            [0.0, -0.0, 2.0],
            DAYS,
            [900, 1201, 1401, None],
        ),
        "telemetry": sample_rows(
            400,
            [*PUMP_IDS, "PUMP_77"],
            [*timestamps, None],
            [0.0, 3.9, 4.9, 5.2, 5.0, 9.75, None],
            [0.0, -0.0, 41.9, 42.0, 90.1, None],
            [-14.7, 110.0, None],
            [1.5, None, None],
        ),
        "incidents": sample_rows(
            30,
            INCIDENT_IDS,
            PUMP_IDS,
            DAYS,
            ["LEAK", None],
            ["CRITICAL", "HIGH", "High", "LOW", None],
        )
        + [
            ("INC_50", "PUMP_1", None, None, "HIGH"),
            (None, "PUMP_1", None, None, "CRITICAL"),
        ]
        * 2,
        "fault_codes": sample_rows(
            6, FAULT_CODES, ["Hot", "Loud", None], ["SEAL", "MOTOR", None]
        ),
        "faults": sample_rows(
            60,
            ["FH_1", "FH_2", "FH_3", None],
            PUMP_IDS,
            [*FAULT_CODES, "FC_9"],
            DAYS,
            ["A", "a", None],
        ),
        "reports": make_report_rows(
            {name: _report(rng) for name in file_names} | overdue_reports
        ),
        "vectors": [(name, _random_vector(rng)) for name in file_names],
        "requests": [
            (request_id, *request, _random_vector(rng))
            for request_id, request in enumerate(
                sample_rows(
                    30,
                    search_texts,
                    [*PUMP_IDS, *[None] * 6],
                    ["INC_1", "INC_5", *[None] * 5],
                )
            )
        ],
    }


def write_edge_case_fleet(directory: Path, seed: int = 1) -> str:
    return write_fleet(directory, **generate_edge_case_tables(seed))
