"""Tests that run jobs on small synthetic inputs with hand-computed expected results."""

import datetime

import pytest

from tests.compare import assert_same_rows
from tests.tables import month as m
from warnpanel import jobs
from warnpanel.schema import FOREST, TARGET


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    """Build row dicts whose first column is a sequential ID starting at 1."""
    numbered_rows = enumerate(rows, start=1)
    return [
        dict(zip(columns.split(), (row_id, *row))) | constants
        for row_id, row in numbered_rows
    ]


def parse_datetime(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


# May has no flag, April's flag was corrected, and May and June have no indicators.
SERIES = {
    "indicator_rows": table(
        "row_id sasdate x",
        *[
            ("1/1/2020", "1"),
            ("2020-02-01", "NA"),
            ("3/1/2020", "4"),
            ("4/1/2020", "na"),
        ],
        *[
            ("7/1/2020", "7"),
            ("Transform:", "5"),
            ("7/15/2020", "inf"),
            ("1/1/0000", "9"),
        ],
    ),
    "recession_flags": table(
        "flag_id observation_date rec_flag",
        *[
            ("2020-01-01", "0"),
            ("2020-02-01", "1"),
            ("2020-03-01", " 1 "),
            ("2020-04-01", "1"),
        ],
        *[
            ("2020-04-01", "0"),
            ("2020-06-01", "1"),
            ("2020-07-01", "1"),
            ("0000-01-01", "1"),
        ],
        ("2020-07-01", "x"),
    ),
    "past_forecasts": table(
        f"forecast_id obs_date prob_recession prediction {TARGET} recession",
        *[(m(0), 0.8, 1.0, 1, 0), (m(1), 0.6, 1.0, 0, 1), (m(2), 0.4, 0.0, 1, 1)],
        *[(m(3), 0.4, 0.0, 0, 0), (m(4), 0.1, 0.0, 0, 0), (m(5), 1.5, 1.0, 1, 1)],
        model_name=FOREST,
    ),
}
SERIES_RESULTS = {
    "prepare_training_set": [
        (1, 1, 1, 1, m(0), [1.0], 0, 1),
        (2, 2, 1, 1, m(1), [2.5], 1, 0),
        (3, 3, 1, 1, m(2), [4.0], 1, 1),
    ],
    "horizon_audit": [
        (2, 2, 1, m(1), m(3), 2, 0, None),
        (3, 3, 1, m(2), m(6), 4, 1, 1),
    ],
    "calendar_gaps": [("indicators", 1, m(4), m(5), 2), ("flags", 1, m(4), m(4), 1)],
    "join_coverage_audit": [(1, 5, 1, 1, 7, 2)],
    "label_ahead_horizons": [
        (1, m(0), 0, 1, 0, None, None),
        (1, m(1), 1, 1, 1, None, None),
        (1, m(2), 1, 0, 1, None, None),
        (1, m(3), 0, 1, None, None, None),
        (1, m(5), 1, 1, None, None, None),
        (1, m(6), 1, None, None, None, None),
    ],
    "recession_episodes": [(1, m(1), m(2), 2, True), (1, m(5), m(6), 2, False)],
    "quarantine_indicator_rows": [
        (4, 1, "4/1/2020", "rejected_cells", ["x"]),
        (6, 1, "Transform:", "transform", []),
        (8, 1, "1/1/0000", "bad_date", []),
    ],
    "fill_with_economy_means": [
        (1, 1, 1, m(0), 0, [1.0]),
        (2, 1, 1, m(1), 1, [4.0]),
        (3, 1, 1, m(2), 0, [4.0]),
        (4, 1, 1, m(3), 1, [4.0]),
        (5, 1, 1, m(6), 0, [7.0]),
        (7, 1, 1, datetime.date(2020, 7, 15), 1, [4.0]),
    ],
    "model_scorecard": [(FOREST, 5, 0.75, 0.6, 0.6, 0.6, 0.6)],
    "roc_curve": [
        (FOREST, 0.8, 1, 0, 0.5, 0.0, 1.0),
        (FOREST, 0.6, 1, 1, 0.5, 1 / 3, 0.5),
        (FOREST, 0.4, 2, 2, 1.0, 2 / 3, 0.5),
        (FOREST, 0.1, 2, 3, 1.0, 1.0, 0.4),
    ],
    "best_alarm_threshold": [(1, FOREST, 0.8, 1, 0, 1, 2 / 3)],
    "calibration_table": [
        (FOREST, 1, 1, 0.1, 0.0, 0.01),
        (FOREST, 4, 2, 0.4, 0.5, 0.26),
        (FOREST, 6, 1, 0.6, 0.0, 0.36),
        (FOREST, 8, 1, 0.8, 1.0, 0.04),
    ],
    "baseline_comparison": [
        (FOREST, "model", 5, 0.6, 0.5, 1 / 3, 7 / 12),
        (FOREST, "never", 5, 0.6, 0.0, 0.0, 0.5),
        (FOREST, "persistence", 5, 0.6, 0.5, 1 / 3, 7 / 12),
    ],
    "alarm_spells": [(FOREST, 1, m(0), m(1), 2, 0.8, "hit")],
    "warning_lead_times": [(1, m(1), FOREST, 1, 1, 1)],
}

# January is redelivered exactly at its forecast cutoff, February is revised, March arrives late.
VERSIONS = {
    "indicator_rows": table(
        "row_id sasdate x received_at",
        *[
            ("1/1/2020", "1", parse_datetime("2020-02-10")),
            ("1/1/2020", "2", parse_datetime("2020-03-01")),
        ],
        *[
            ("2/1/2020", "NA", parse_datetime("2020-03-05")),
            ("3/1/2020", "9", parse_datetime("2021-01-01")),
        ],
    ),
    "indicator_revisions": table(
        "revision_id obs_date new_value published_at",
        *[
            (m(1), "3", parse_datetime("2020-04-15")),
            (m(0), "8", parse_datetime("2020-03-01")),
        ],
        indicator_name="x",
    ),
    "recession_flags": table(
        "flag_id observation_date rec_flag",
        *[("2020-04-01", "0"), ("2020-05-01", "1"), ("2020-06-01", "1")],
    ),
}
VERSIONS_RESULTS = {
    "point_in_time_training_set": [
        (1, m(0), m(2), [1.0], 0, 0),
        (1, m(1), m(3), [2.0], 1, 1),
        (1, m(2), m(4), [3.0], 1, 1),
    ],
    "merge_indicator_revisions": [
        (1, m(0), 2, 0, [2.0]),
        (1, m(1), 3, 1, [3.0]),
        (1, m(2), 4, 0, [9.0]),
    ],
}

# The second download duplicates the first without labels; the third drops column A and revises B.
_FIRST_FILE = (
    "sasdate,A,B\n1/1/2020,1,5\n2/1/2020,.,6\n3/1/2020,8\n4/1/2020,8\n5/1/2020,8"
)
DOWNLOADS = {
    "csv_deliveries": table(
        "delivery_id indicator_csv label_csv",
        (_FIRST_FILE, "date,flag\n" + "\n".join(f"{m(n)},{n % 2}" for n in range(5))),
        (_FIRST_FILE, None),
        ("sasdate,B\r\n2020-01-01,5.0\r\n2/1/2020,0\r\n2/1/2020,7", "date,flag"),
        received_at=parse_datetime("2024-01-01"),
    ),
    "indicator_catalog": table(
        "column_no indicator_name title", ("a", "A"), ("b", "B")
    ),
}
DOWNLOADS_RESULTS = {
    "prepare_csv_deliveries": [
        (1, 1, 1, m(0), [1.0, 5.0], 0, 1),
        (1, 2, 1, m(1), [1.0, 6.0], 1, 0),
    ],
    "revisions_from_deliveries": [
        (3, m(1), "b", 1, parse_datetime("2024-01-01"), 2, 6.0, 7.0)
    ],
    "header_drift": [(3, "A", 1, 2, "removed", 2, None), (3, "B", 1, 2, "moved", 3, 2)],
}

EXAMPLES = [
    (SERIES, SERIES_RESULTS),
    (VERSIONS, VERSIONS_RESULTS),
    (DOWNLOADS, DOWNLOADS_RESULTS),
]
CASES = {
    name: (inputs, rows)
    for inputs, results in EXAMPLES
    for name, rows in results.items()
}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(spark, tables, name):
    inputs, expected = CASES[name]
    for table_name, rows in inputs.items():
        tables.add(table_name, rows)
    assert_same_rows(jobs.JOBS[name](spark, tables.dir).collect(), expected)
