"""Tests for column expressions against Python's parsers and arithmetic. All malformed input is synthetic."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, to_json, transform
from pyspark.sql.types import DecimalType, IntegerType

from starloom.functions import json_text, numbers, times
from starloom.functions.geometry import area_by_shape
from tests import by_hand, datasets
from tests.compare import collect_rows


def evaluate(spark, function, *rows, cast="string"):
    """Cast rows of strings to the ``cast`` type, apply a column function, and return the results in order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    columns = [f"c{i}" for i in range(len(rows[0]))]
    df = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in columns))
    return [
        value
        for (value,) in collect_rows(
            df.select(function(*[col(name).cast(cast) for name in columns]))
        )
    ]


def json_samples(count: int) -> list[str]:
    """Generate random JSON up to six levels deep, about half with a one-character mutation, plus fixed edge cases."""
    rng = random.Random(7)
    words = ["", "a", 'q"1', "\\", "é", "1", "-2", "true", "{", ":", "$1", "\n"]

    def generate_value(depth):
        choice = rng.random()
        if depth and choice < 0.4:
            return {
                rng.choice(words): generate_value(depth - 1)
                for _ in range(rng.randint(0, 3))
            }
        if depth and choice < 0.7:
            return [generate_value(depth - 1) for _ in range(rng.randint(0, 3))]
        return rng.choice([None, True, False, 0, -12, 1.5, 1e-7, 1e22, *words])

    def generate_sample():
        serialised = json.dumps(
            generate_value(6),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        pos = rng.randrange(len(serialised))
        mutated = (
            serialised[:pos]
            + rng.choice(["", *"{}[],:\"'\\0.e- \t\x01\xa0"])
            + serialised[pos + rng.randint(0, 1) :]
        )
        return rng.choice([serialised, mutated])

    malformed = [
        *"NaN 01 1. +1 1.5.3 1e1e1 1,2 [1,] /**/1 truefalse 1]]]],[[[[2 1]".split(),
        '{"a":1,}',
        "1 2",
        "\ufeff1",
    ]
    edge_cases = [
        *malformed,
        *(f"[[[[{text}]]]]" for text in malformed),
        "[[[[1]]]]] [[2]",
        "",
    ]
    return (
        [generate_sample() for _ in range(count)]
        + edge_cases
        + list(filter(None, datasets.PAYLOADS))
    )


def test_json_kind_and_skeleton_match_strict_parser(spark):
    samples = json_samples(6_000)
    expected = [by_hand.json_type(by_hand.load_json(sample)) for sample in samples]
    assert evaluate(spark, json_text.json_kind, *samples, None) == [
        *expected,
        "missing",
    ]
    skeletons = evaluate(spark, json_text.skeleton, *samples)
    assert [
        by_hand.json_type(by_hand.load_json(skeleton)) for skeleton in skeletons
    ] == expected


def test_json_validity_is_independent_of_nesting_depth(spark):
    samples = json_samples(1_500)
    expected = [
        by_hand.load_json(f"[[[[[[[{sample}]]]]]]]") is not by_hand.INVALID
        for sample in samples
    ]
    assert (
        evaluate(
            spark,
            json_text.is_json,
            *["[" * 1_001 + sample + "]" * 1_001 for sample in samples],
        )
        == expected
    )


def test_skeleton_preserves_keys_and_value_types(spark):
    document = '{"a1" : "x\\"", "b": [-2.5e3, true]}'
    assert evaluate(spark, json_text.skeleton, document) == [
        '{"a1" : "0", "b": [0, true]}'
    ]


def test_to_variant_accepts_only_valid_json(spark):
    samples = json_samples(6_000)
    outputs = evaluate(
        spark, lambda column: to_json(json_text.to_variant(column)), *samples
    )
    parsed = [
        (sample, output)
        for sample, output in zip(samples, outputs, strict=True)
        if output is not None
    ]
    assert len(parsed) > len(samples) / 2
    for sample, output in parsed:
        assert by_hand.load_json(sample) is not by_hand.INVALID
        assert json.loads(output) == json.loads(sample) or "Infinity" in output


def test_long_documents_do_not_overflow_stack(spark):
    long_json = json.dumps(
        {
            "text": "a\n" * 200_000,
            "list": [[[{"n": n}]] for n in range(20_000)],
            "last": 1.5,
        }
    )

    def extract_last_field(column):
        return json_text.number_text(
            json_text.members(json_text.parse_document(column), "last")["last"]
        )

    assert evaluate(spark, extract_last_field, long_json, long_json[:-1]) == [
        "1.5",
        None,
    ]


def test_object_entries_preserve_type_and_exact_value(spark):
    def describe_entries(column):
        entries = json_text.deduplicate_entries(
            json_text.object_entries(json_text.parse_document(column))
        )
        extractors = (
            json_text.node_kind,
            json_text.string_value,
            json_text.number_text,
        )
        return transform(
            entries,
            lambda entry: array(
                entry["key"], *[extract(entry["value"]) for extract in extractors]
            ),
        )

    samples = json_samples(3_000)
    for sample, actual in zip(
        samples, evaluate(spark, describe_entries, *samples), strict=True
    ):
        document = by_hand.load_json(sample)
        if not isinstance(document, dict):
            assert actual is None
            continue
        assert sorted(key for key, *_ in actual) == sorted(document)
        for key, value_type, string_value, number_text in actual:
            assert value_type == by_hand.json_type(document[key])
            assert string_value == (document[key] if value_type == "string" else None)
            assert (number_text and Decimal(number_text)) == (
                document[key] if value_type == "number" else None
            )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.parse_integer,
            {
                " \v+7\t\n\f\r": 7,
                "-007": -7,
                str(-(2**63)): -(2**63),
                "0" * 30 + "1": 1,
            },
        ),
        (
            numbers.parse_integer,
            dict.fromkeys(
                ["", "4.0", "1e3", "1_0", "٣", "\xa01", "- 1", str(2**63), None]
            ),
        ),
        (
            numbers.parse_count,
            {"1200": 1200, "1,200": 1200, "012": 12, ",".join(["999"] * 6): 10**18 - 1},
        ),
        (numbers.parse_count, dict.fromkeys(["", "12,00", "1200,000", ",200", "-5"])),
        (numbers.parse_count, dict.fromkeys(["9" * 19, "1" + ",000" * 6, "1\n"])),
    ],
)
def test_integer_and_count_parsing(spark, function, cases):
    assert evaluate(spark, function, *cases) == list(cases.values())


def test_assignment_cast_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    decimal_cases = {
        "1.005": "1.01",
        "-0.005": "-0.01",
        "0.004" + "9" * 60: "0",
        "1.5E+2": "150",
        "1e-999999999": "0",
    }
    overflow_inputs = ["99999999.995", "1e999999999999"]
    rounded = evaluate(
        spark,
        lambda value: numbers.assignment_cast(value, DecimalType(10, 2)),
        *decimal_cases,
        *overflow_inputs,
    )
    assert rounded == [*map(Decimal, decimal_cases.values()), None, None]

    int_cases = {
        "2.5": 3,
        "-2.5": -3,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "-2147483648.4": -(2**31),
    }
    assert evaluate(
        spark, lambda value: numbers.assignment_cast(value, IntegerType()), *int_cases
    ) == list(int_cases.values())


def test_engagement_score_is_exact_beyond_double_precision(spark):
    scores = evaluate(
        spark,
        numbers.engagement_score,
        ("6", "16", "4"),
        (str(10**18), "1", "0"),
        cast="bigint",
    )
    assert scores == [Decimal("8.67"), Decimal("333333333333333333.67")]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    end_dates = ["2001-02-28", "2001-03-01", "2004-02-29", "2000-02-28", None]
    ages = evaluate(
        spark,
        times.completed_years,
        *[("2000-02-29", end) for end in end_dates],
        cast="date",
    )
    assert ages == [0, 1, 4, None, None]


def test_time_arithmetic_ignores_dst_transition(spark):
    def compute_time_diffs(start, end):
        hour = timedelta(hours=1)
        return array(
            times.micros_between(start, end),
            times.time_bucket(end, hour) - times.time_bucket(start, hour),
        )

    dst_interval = ("2025-03-09 01:30:00", "2025-03-09 03:30:00.000001")
    assert evaluate(spark, compute_time_diffs, dst_interval, cast="timestamp_ntz") == [
        [7_200_000_001, 2]
    ]


def test_area_by_shape(spark):
    cases = {
        ("square", "4", None, None): 16,
        ("rectangle", "3", "-5", None): -15,
        ("triangle", "3", None, "5"): 7.5,
        ("circle", "10", None, None): 314,
        ("trapezoid", "3", "4", "5"): 17.5,
        ("Square", "4", "4", "4"): None,
    }
    assert evaluate(
        spark, lambda shape, a, b, h: area_by_shape(shape, a=a, b=b, h=h), *cases
    ) == list(cases.values())
