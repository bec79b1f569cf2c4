"""Tests for row-level SQL expressions on hand-picked values. The malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossrank.functions import csv_fields, dates, numbers
from lossrank.functions.text import literal, quoted
from lossrank.runtime import create_small_df


def apply(spark, build_expr, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.selectExpr(build_expr("value")).collect()]


def assert_maps(spark, build_expr, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, build_expr, cases, data_type))) == cases


def test_parse_time_handles_mixed_formats_and_time_zones(spark):
    valid_cases = {
        "2007-08-26 19:09:29.263000000": datetime(2007, 8, 26, 19, 9, 29, 263000),
        "2019-12-31T23:59:59.9999999Z": datetime(2019, 12, 31, 23, 59, 59, 999999),
        "2010-01-01T02:00:00+02:00": datetime(2010, 1, 1),
        "2010-12-31 20:30:00.5-03:30": datetime(2011, 1, 1, 0, 0, 0, 500000),
        "2010-01-01 00:00:00-00:30": datetime(2010, 1, 1, 0, 30),
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        "  2020-02-29 ": datetime(2020, 2, 29),
        "01/02/2010": datetime(2010, 1, 2),
    }
    invalid_inputs = [
        None,
        "",
        "nan",
        "2019",
        "2019-1-5",
        "2019-02-30",
        "31/12/2018",
        "0000-01-01",
        "2019-01-01Z",
        "2019-01-01 10:00",
        "2019-01-01 24:00:00",
        "2019-01-01 10:00:60",
        "2019-01-01 10:00:00.",
        "2019-01-01 10:00:00.1234567890",
        "2019-01-01 10:00:00+25:00",
        "2019-01-01 10:00:00 UTC",
        "2019-01-01\n",
        "\t2019-01-01",
        "２０１９-01-01",
    ]
    assert_maps(spark, dates.parse_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_time_column_converts_timestamps_and_dates_to_utc(spark):
    df = spark.sql(
        "SELECT TIMESTAMP'2019-11-03 04:00:00Z' AS instant, DATE'2019-11-03' AS day"
    )
    times = df.selectExpr(
        *(dates.time_column(df, name) for name in ("instant", "day", "absent"))
    ).first()
    assert tuple(times) == (datetime(2019, 11, 3, 4), datetime(2019, 11, 3), None)


def test_epoch_micros_round_trip(spark):
    times = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2019, 3, 10, 2, 30),
        datetime.max,
    ]
    assert [
        dates.time_from_micros(micros)
        for micros in apply(spark, dates.epoch_micros, times, "timestamp_ntz")
    ] == times


def test_parses_numbers_and_booleans_from_raw_strings(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            "1,000",
            "1d",
            "2f",
            "NaN",
            "Infinity",
            "0x10",
            ".",
            "1e",
            "1\n",
            "1 2",
        ]
    )
    assert_maps(
        spark,
        numbers.parse_number,
        {" 12 ": 12.0, "4.5e3": 4500.0, "-.5": -0.5, "+7.": 7.0} | invalid_cases,
    )
    integer_cases = {
        "9007199254740993": 2**53 + 1,
        "3.6e1": 36,
        "1.5": None,
        "1e30": None,
    }
    assert_maps(spark, numbers.parse_integer, integer_cases | invalid_cases)
    assert_maps(
        spark,
        numbers.parse_boolean,
        {"True": True, "fALSE": False, "yes": None, "1": None, " true": None},
    )


def test_numeric_helpers_return_null_for_missing_or_invalid_values(spark):
    assert apply(
        spark, numbers.finite, [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, *[None] * 4]
    assert_maps(
        spark, numbers.clip_unit, {-2.0: 0.0, 0.4: 0.4, 7.0: 1.0, None: None}, "double"
    )
    assert apply(
        spark, numbers.probability, [0.0, 1.0, 1.1, -0.1, math.nan], "double"
    ) == [0.0, 1.0, *[None] * 3]


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = ["it's", "a\\b", "${spark.master}", "é\n😀", ""]
    values += [-(2**63), 0.1, -1e-300, math.inf, True, None, date(2020, 1, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).columns == [
        "a.b `c`"
    ]


@pytest.mark.parametrize(
    "line, fields",
    [
        ('"x ""y"", z",2', ['x "y", z', "2"]),
        ('a"b,c\\,"d\\"', ['a"b', "c\\", "d\\"]),
        (' a ,"",', [" a ", "", ""]),
        ('"' + '""' * 100_000 + '"', ['"' * 100_000]),
        ("1,2,3,", None),
        ('1,"cut off', None),
        ('1,"cut ""off""', None),
    ],
    ids=lambda value: str(value)[:20],
)
def test_csv_lines_are_parsed_or_flagged_as_malformed(spark, line, fields):
    def parse_line(column):
        return f"if({csv_fields.is_well_formed(column, 3)}, {csv_fields.split_fields(column)}, NULL)"

    assert apply(spark, parse_line, [line]) == [fields]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", " ", ",", '"', '""', "\n", "\r\n", "\\"]), max_size=14
        ),
        min_size=30,
    )
)
def test_csv_parsing_matches_stdlib_reader(spark, files):
    texts = ["".join(tokens) for tokens in files]

    def parse_file(column):
        fields_expr = f"if({csv_fields.is_well_formed('record')}, {csv_fields.split_fields('record')}, NULL)"
        return f"transform({csv_fields.split_records(column)}, record -> {fields_expr})"

    for text, records in zip(texts, apply(spark, parse_file, texts), strict=True):
        expected = [
            record
            for record in csv.reader(io.StringIO(text + "\nend", newline=""))
            if record
        ]
        assert records == expected[:-1] + ([] if expected[-1] == ["end"] else [None])
