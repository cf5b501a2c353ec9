"""Test column expressions against hand-calculated values. Malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetide.functions import calendar, codes, delimited, parsing, statistics
from casetide.runtime import create_small_dataframe
from tests.support import BOM


def evaluate(spark, function, values, dtype="string") -> list:
    df = create_small_dataframe(spark, zip(values), f"x {dtype}")
    return [value for (value,) in df.select(function(F.col("x"))).collect()]


CASES = {
    parsing.parse_compact_date: {
        "20240131": date(2024, 1, 31),
        " 20240229 ": date(2024, 2, 29),
        **dict.fromkeys(
            ["20230229", "2024-01-31", "202401311", "20240131\n", "00000101", None]
        ),
        "": None,
    },
    parsing.parse_iso_date: {
        " 2024-01-31": date(2024, 1, 31),
        **dict.fromkeys(
            ["2024-02-30", "2024-1-31", "2024-01-31T00", "20240131", "2024", None]
        ),
    },
    parsing.parse_decimal_comma: {
        "1,5": 1.5,
        ",5": 0.5,
        " -2.5e1 ": -25.0,
        **dict.fromkeys(["NaN", "n/a", " NULL ", "-inf", "", None]),
    },
    parsing.parse_integer: {
        " 7 ": 7,
        "-3": -3,
        "+03": 3,
        **dict.fromkeys(["2.5", "317010.0", "1" * 19, "\t7", " ", "", None]),
    },
    parsing.extract_number: {
        "12,5": 12.5,
        "-3,2 mm": -3.2,
        ",5": 0.5,
        "1.234,56": 1.234,
        "1e5": 1.0,
        "2024-01-31": 2024.0,
        "Brand#17": 17.0,
        **dict.fromkeys(["abc", "-", None]),
    },
    codes.canonical_key: {
        "317010": "317010",
        " 317010.0 ": "317010",
        "7.0.0": "7.0",
        "007": "007",
        **dict.fromkeys(["", " ", ".0", None]),
    },
    codes.key_from_filename: {
        "317010.csv": "317010",
        "317010-north side.csv": "317010",
        "317010.new-1.csv": "317010",
        "317010_old.csv": "317010_old",
    },
    delimited.normalize_title: {
        "Código IBGE": "Código_IBGE",
        " TEMP. MEDIA  (°C) ": "TEMP_MEDIA_C",
        "Índice (%)": "Índice_",
        "(%)": "",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_and_normalizes_strings(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_malformed_measure_parses_to_nan_instead_of_null(spark):
    malformed = ["abc", "1.234,56", "12 mm", "1e999", "+inf", "0x1p3", "1f", "."]
    assert all(map(math.isnan, evaluate(spark, parsing.parse_decimal_comma, malformed)))


def test_strip_check_digit_uses_floor_division(spark):
    numbers = [3170107, 9, 0, -1, -10, -15, 2**63 - 1, -(2**63)]
    keys = evaluate(spark, codes.strip_check_digit, numbers, "bigint")
    assert keys == [str(number // 10) for number in numbers]


def test_calendar_features(spark):
    def build_feature_array(day):
        return F.array(*calendar.calendar_features(day).values())

    march, december = evaluate(
        spark, build_feature_array, [date(2024, 3, 8), date(2024, 12, 2)], "date"
    )
    assert march == pytest.approx([3, 4, 1, 0], abs=1e-12)
    assert december == pytest.approx([12, 0, 0, 1], abs=1e-12)


@pytest.mark.parametrize(
    ("pairs", "wanted"),
    [
        ([(1, 2), (2, 3), (3, 4)], (1, -0.5)),
        ([(1, 1), (1, 1)], (0, 1)),
        ([(1, 1), (1, 2)], (math.sqrt(0.5), 0)),
        ([(1, 3)], (2, None)),
        ([], (None, None)),
    ],
)
def test_rmse_and_r2(spark, pairs, wanted):
    scored_df = create_small_dataframe(spark, pairs, "y bigint, p double")
    actual = scored_df.agg(statistics.rmse("y", "p"), statistics.r2("y", "p")).first()
    assert tuple(actual) == pytest.approx(wanted)


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    max_long = 2**63 - 1
    pairs = [
        (max_long - 1, max_long),
        (max_long - 2, max_long - 1),
        (1, 3),
        (2, 6),
        (max_long // 3, max_long),
    ]
    pairs += [(max_long, 1), (1, max_long)]
    df = create_small_dataframe(spark, pairs, "a bigint, b bigint")
    actual = df.orderBy(
        statistics.fraction_sort_key(F.col("a"), F.col("b")), "a"
    ).collect()
    assert list(map(tuple, actual)) == sorted(
        pairs, key=lambda pair: (Fraction(*pair), pair)
    )


def parse_csv(content):
    def parse_fields(record):
        return F.transform(delimited.split_fields(record), delimited.unquote)

    return F.transform(delimited.split_records(content), parse_fields)


RECORDS = st.lists(
    st.lists(st.text('ab,"\n é', max_size=6), min_size=2, max_size=4), max_size=5
)
DIALECTS = st.tuples(
    st.sampled_from(["\n", "\r\n"]), st.sampled_from([0, 1]), st.booleans()
)


@given(files=st.lists(st.tuples(RECORDS, DIALECTS), min_size=20, max_size=40))
def test_csv_round_trip(spark, files):
    contents = []
    for records, (line_end, quoting, has_bom) in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        contents.append(BOM * has_bom + buffer.getvalue())
    assert evaluate(spark, parse_csv, contents) == [records for records, _ in files]


def test_parses_long_fields_and_unbalanced_quotes(spark):
    long_field = 'word, "quoted"\n' * 50_000
    escaped = long_field.replace('"', '""')
    contents = [f'1,"{escaped}",2\n3\n', '1,5" tall,2\n3,"cut off']
    assert evaluate(spark, parse_csv, contents) == [
        [["1", long_field, "2"], ["3"]],
        [["1", '5" tall', "2"], ["3", '"cut off']],
    ]
