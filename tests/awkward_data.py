"""Small synthetic test dataset made up mostly of edge cases.

Each table is skewed towards one area and one month. The data includes tied timestamps, month-end
dates, sparse and negative ids, indicator names with dots and backticks, and many malformed strings.
"""

import calendar
import datetime
import math
import random

from tests.tables import month
from warnpanel.schema import FOREST, LOGISTIC

INDICATORS = ["output", "S&P 500", "rate p.a.", "odd`name", "constant", "empty"]

_EDGE_CASE_CELLS = [
    *(None, "", " ", ".", " NA ", "#N/A"),
    *("na", "1,204.5", "1d", "0x1p3", "1_000", "\t7", "7\n", "-nan", "1e", "٣", "--"),
    *(" 2 ", "+.5", "5.", "1E+2", "-0"),
]
_NON_FINITE_CELLS = ["NaN", "nan", "inf", "-Infinity", "1e999"]
_BAD_DATES = [
    *(None, "", "Transform:", " TRANSFORM: "),
    *("2/30/2021", "2020-1-01", " 1/1/2020", "4/1/23"),
    *("1/1/0000", "0000-01-01", "a note\nwith a line break"),
]
_FILE_NAMES = [
    *("part-0.csv", "part-.csv", "forecasts_bi.csv"),
    *("Part-1.csv", "part-2.csv.tmp", "_SUCCESS"),
]
_PROBABILITIES = [
    0.0,
    0.5,
    1.0,
    0.25,
    0.3,
    0.07125,
    0.01015,
    1e-300,
    1.5,
    -0.1,
    math.nan,
    None,
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "indicator_rows": [generator.indicator_row() for _ in range(400)]
        + _build_transform_code_rows(),
        "recession_flags": [generator.flag_row() for _ in range(300)],
        "csv_deliveries": [generator.delivery() for _ in range(200)],
        "indicator_revisions": generator.with_copies(
            [generator.revision() for _ in range(300)]
        ),
        "training_rows": [generator.training_row() for _ in range(400)],
        "past_forecasts": [generator.forecast() for _ in range(1500)],
        "export_files": [
            file for export_id in range(25) for file in generator.export(export_id)
        ],
        "indicator_catalog": [
            {
                "indicator_name": name,
                "column_no": column_no,
                "title": f" {name}, net (é%) ",
            }
            for column_no, name in enumerate(INDICATORS, start=1)
        ],
        "logistic_terms": [
            {"term": "intercept", "fill_value": 1.0, "std_dev": 1.0, "weight": 0.137},
            {"term": "retired", "fill_value": 2.0, "std_dev": 4.0, "weight": -0.5},
            {"term": "constant", "fill_value": 0.1, "std_dev": 0.0, "weight": 9.0},
            *(
                {"term": name, "fill_value": 0.0, "std_dev": 2.0, "weight": 1.0}
                for name in INDICATORS[:4]
            ),
        ],
        "forest_nodes": [
            node for tree_no in range(7) for node in generator.tree(tree_no)
        ],
        "events": [generator.event() for _ in range(900)],
    }


def _build_transform_code_rows() -> list[dict]:
    """Build the latest ``Transform:`` rows for a few areas, together covering every code."""
    received_at = datetime.datetime(2026, 1, 1)
    return [
        {
            "row_id": area_id,
            "area_id": area_id,
            "received_at": received_at,
            "sasdate": "Transform:",
        }
        | {name: str((2 * area_id + i) % 8) for i, name in enumerate(INDICATORS)}
        for area_id in (1, 2, 3)
    ]


class _RowGenerator(random.Random):
    def sometimes(self, probability: float, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows[:20], k=len(rows) // 2)
        self.shuffle(rows)
        return rows

    def keys(
        self, id_col: str, timestamp_col: str | None = None, areas: int = 6
    ) -> dict:
        area_id = self.sometimes(0.3, [1], self.randint(1, areas))
        row = {
            id_col: self.getrandbits(64) - 2**63,
            "economy_id": area_id % 3,
            "area_id": area_id,
        }
        if timestamp_col:
            offset = datetime.timedelta(
                weeks=self.randint(-3, 2), hours=self.choice([0, 0, 119])
            )
            row[timestamp_col] = self.sometimes(
                0.1,
                [datetime.datetime(2020, 9, 6)],
                datetime.datetime(2025, 1, 1) + offset,
            )
        return row

    def date(self) -> datetime.date:
        month_start = month(self.sometimes(0.15, [11], self.randrange(22)))
        last_day = calendar.monthrange(month_start.year, month_start.month)[1]
        return month_start.replace(
            day=self.sometimes(0.2, [15, last_day - 1, last_day, last_day], 1)
        )

    def date_text(self, *, iso_only: bool = False) -> str | None:
        day = self.date()
        us_dates = [f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"]
        text = self.sometimes(0.03 if iso_only else 0.6, us_dates, day.isoformat())
        return self.sometimes(0.08, _BAD_DATES, text)

    def cell(self, name: str | None) -> str | None:
        value = {"constant": "0.1", "empty": None}.get(
            name, str(self.randint(-6, 6) / 2)
        )
        if name in ("constant", "empty"):
            return self.sometimes(0.1, ["", "NA"], value)
        if name == "odd`name":
            value = self.sometimes(0.1, _NON_FINITE_CELLS, value)
        return self.sometimes(0.2, _EDGE_CASE_CELLS, value)

    def flag_text(self) -> str | None:
        return self.sometimes(
            0.12, [None, "", " 1 ", "2", "1.0", "\t0"], self.choice("01")
        )

    def indicator_row(self) -> dict:
        cells = {name: self.cell(name) for name in INDICATORS}
        return (
            self.keys("row_id", "received_at") | {"sasdate": self.date_text()} | cells
        )

    def flag_row(self) -> dict:
        flag = {
            "observation_date": self.date_text(iso_only=True),
            "rec_flag": self.flag_text(),
        }
        return self.keys("flag_id", "received_at", areas=7) | flag

    def file_text(self, rows: list[list], separator: str = ",") -> str | None:
        def format_field(text: str | None) -> str:
            text = (text or "").replace("\n", "")
            return f'"{text}"' if separator in text or self.random() < 0.05 else text

        header, *body = rows
        body = [
            self.sometimes(0.1, [row[:-1], row[:1], [*row, "9"], []], row)
            for row in body
        ]
        line_ending = self.choice(["\n", "\r\n"])
        lines = [separator.join(map(format_field, row)) for row in (header, *body)]
        content = line_ending.join(lines) + self.choice([line_ending, ""])
        return self.sometimes(0.1, [None, "", lines[0]], content)

    def delivery(self) -> dict:
        names = self.choices(INDICATORS, k=self.randint(0, 5))
        titles = [
            self.sometimes(0.2, ["", name.upper()], f" {name}, net (é%) ")
            for name in names
        ]
        indicator_rows = [[self.date_text(), *map(self.cell, names)] for _ in range(14)]
        label_rows = [
            [self.date_text(iso_only=True), self.flag_text()] for _ in range(25)
        ]
        return self.keys("delivery_id", "received_at") | {
            "indicator_csv": self.file_text([["sasdate", *titles], *indicator_rows]),
            "label_csv": self.file_text(
                [["observation_date", "rec_flag"], *label_rows]
            ),
        }

    def revision(self) -> dict:
        name = self.sometimes(0.1, [None, "OUTPUT", "output "], self.choice(INDICATORS))
        return self.keys("revision_id", "published_at") | {
            "obs_date": self.sometimes(0.05, [None], self.date()),
            "indicator_name": name,
            "new_value": self.cell(name),
        }

    def training_row(self) -> dict:
        target = int(self.random() < 0.3)
        missing_values = [None, math.nan, math.inf, -math.inf]
        return self.keys("sample_id") | {
            "obs_date": self.date(),
            "recession": self.sometimes(0.1, [None], self.randint(0, 1)),
            "target_recession_3m": target,
            "output": self.gauss(-target, 1),
            "S&P 500": self.sometimes(
                0.1, missing_values, 1e5 + self.randint(0, 5 + target)
            ),
            "rate p.a.": self.sometimes(0.4, [0.0, -0.0], self.gauss(target, 2)),
            "odd`name": self.sometimes(0.9, missing_values, self.random()),
            "constant": 0.1,
        }

    def forecast(self) -> dict:
        probability = self.sometimes(0.3, _PROBABILITIES, self.random())
        labels = [self.sometimes(0.1, [None, 2], self.randint(0, 1)) for _ in range(2)]
        prediction = float((probability or 0) > 0.5)
        return self.keys("forecast_id", "scored_at", areas=self.choice([6, 60])) | {
            "model_name": self.sometimes(
                0.02, ["random forest", ""], self.choice([FOREST, LOGISTIC])
            ),
            "obs_date": self.sometimes(0.03, [None], self.date()),
            "recession": labels[0],
            "target_recession_3m": labels[1],
            "prediction": self.sometimes(
                0.1, [None, math.nan, 0.5, 1 - prediction], prediction
            ),
            "prob_no_recession": self.sometimes(
                0.1, _PROBABILITIES, 1 - (probability or 0)
            ),
            "prob_recession": probability,
        }

    def export(self, export_id: int) -> list[dict]:
        files = []
        for name in self.sample(_FILE_NAMES, self.randint(1, 3)):
            decimal_mark, separator = (
                (",", ";") if name == "forecasts_bi.csv" else (".", ",")
            )
            header = ["date", "recession", "target", "prediction", "no", "yes"]
            rows = [self.export_line(decimal_mark) for _ in range(12)]
            file = {
                "file_name": name,
                "file_text": self.file_text([header, *rows], separator),
            }
            files.append(self.keys("file_id") | {"export_id": export_id} | file)
        return files

    def export_line(self, decimal_mark: str) -> list:
        numbers = [
            *self.choices(["0", "1", "1.0", " 0e0 "], k=3),
            "0.25",
            repr(self.random()),
        ]
        numbers = [
            self.sometimes(0.04, ["", "NaN", "2", "1e-7", "inf"], n) for n in numbers
        ]
        return [
            self.date_text(iso_only=True),
            *(n.replace(".", decimal_mark) for n in numbers),
        ]

    def tree(self, tree_no: int) -> list[dict]:
        return [
            {
                "tree_no": tree_no,
                "node_no": node_no,
                "indicator_name": self.sometimes(
                    0.15, [None, "retired"], self.choice(INDICATORS)
                ),
                "threshold": self.sometimes(0.1, [None], self.randint(-2, 2) / 2),
                "recession_share": self.random(),
            }
            for node_no in range(1, 32)
            if node_no == 1 or self.random() < 0.85
        ]

    def event(self) -> dict:
        second = self.sometimes(0.4, [30], self.randrange(60))
        timestamp = datetime.datetime(2024, 9, 8, 0, 30, second, 123456)
        return {
            "event_id": second % 7,
            "ts": self.sometimes(0.05, [None], timestamp),
            "event_type": self.choice(
                ["error", "click", "click", "Error", "error ", None]
            ),
        }
