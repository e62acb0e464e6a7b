"""Tests for column expressions. All malformed input here is synthetic."""

import itertools
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from warnpanel.functions.classification import weighted_metrics
from warnpanel.functions.numbers import percent_text
from warnpanel.functions.text import (
    are_rejected,
    parse_flag,
    parse_indicator_date,
    parse_iso_date,
    parse_number,
    parse_numbers,
    split_fields,
)

NUMBER = re.compile(
    r" *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *", re.I | re.A
)


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return apply_to_values


def test_parse_indicator_date_accepts_only_valid_us_and_iso_dates(apply):
    valid = {
        "1/1/1959": date(1959, 1, 1),
        "01/02/1959": date(1959, 1, 2),
        "1959-03-01": date(1959, 3, 1),
        "2/29/2020": date(2020, 2, 29),
    }
    invalid = [
        None,
        "",
        "bad",
        "Transform:",
        "2/29/2021",
        "13/1/2020",
        "1/1/59",
        "2020-1-1",
    ]
    invalid += [" 2020-01-01", "2020-01-01\n", "2020-01-01T00:00", "2020"]
    assert apply(parse_indicator_date, valid) == list(valid.values())
    assert set(apply(parse_indicator_date, invalid)) == {None}


def test_parse_iso_date_accepts_only_iso_format(apply):
    assert apply(parse_iso_date, ["1854-12-01", "12/1/1854"]) == [
        date(1854, 12, 1),
        None,
    ]


def test_parse_flag_accepts_only_zero_and_one(apply):
    flags = apply(parse_flag, ["0", " 1 ", "1.0", "2", "", "\t1", None])
    assert flags == [0, 1, None, None, None, None, None]


def test_number_parsing_matches_grammar_for_all_token_combinations(apply):
    tokens = [*"07.+-eE dfx\t#/", "N", "A", "NaN", "inf", "Infinity", "0x1p", ""]
    texts = sorted({"".join(parts) for parts in itertools.product(tokens, repeat=3)})
    expected = [float(text) if NUMBER.fullmatch(text) else None for text in texts]
    with_valid_item = apply(
        lambda text: parse_numbers(F.array(text, F.lit("1")))[0], texts
    )
    with_invalid_item = apply(
        lambda text: parse_numbers(F.array(text, F.lit("n/a")))[0], texts
    )
    for actual in (apply(parse_number, texts), with_valid_item, with_invalid_item):
        assert list(map(repr, actual)) == list(map(repr, expected))


def test_are_rejected_distinguishes_missing_value_markers_from_invalid_text(apply):
    numbers = dict.fromkeys(["1.5", "NaN", "-inf"], None)
    missing = dict.fromkeys([None, "", " ", ".", " NA ", "#N/A"], False)
    rejected = dict.fromkeys(["na", "N/A", "1,204.5", "1d", "..", "-"], True)
    cases = numbers | missing | rejected
    assert apply(are_rejected, [list(cases)], "array<string>") == [list(cases.values())]


def test_split_fields_preserves_quoted_delimiters(apply):
    fields = apply(split_fields, ['a,"b, c",,"",d', "a,,", ""])
    assert fields == [["a", "b, c", "", "", "d"], ["a", "", ""], [""]]


def test_percent_text_matches_python_formatting(apply):
    near_ties = [(basis_points + 0.5) / 10_000 for basis_points in range(10_000)]
    rng = random.Random(3)
    ratios = [0.0, 1.0, 1e-300, *near_ties, *(rng.random() for _ in range(2_000))]
    assert apply(percent_text, ratios, "double") == [f"{ratio:.2%}" for ratio in ratios]


def test_class_without_correct_predictions_contributes_zero_to_weighted_metrics(spark):
    confusion_df = spark.createDataFrame(
        [(158, 1, 2, 0)], "tn long, fp long, fn long, tp long"
    )
    metrics = confusion_df.select(*weighted_metrics()).first().asDict()
    expected = {"accuracy": 0.9814, "precision": 0.9752, "recall": 0.9814, "f1": 0.9783}
    assert metrics == pytest.approx(expected, abs=5e-5)
