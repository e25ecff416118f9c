import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions import lists, parsing, text, times
from tests.builders import at, make_df, collect_tuples


def evaluate(spark, function, values, value_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {value_type}")
    return [result for (result,) in collect_tuples(df.select(function("value")))]


CASES = {
    text.normalize_text: {
        "\t“Night”\n  Train ": '"Night" Train',
        "a\x0b\x0c\r\nb": "a b",
        "\u00a0O’Neil ": "\u00a0O’Neil ",
        " ": "",
        None: None,
    },
    text.normalize_code: {" tv   show ": "TV SHOW", "straße": "STRASSE", None: None},
    text.blank_to_null: {"": None, "   ": None, " a ": " a ", "\t": "\t", None: None},
    text.tidy_text: {" \t\n": None, " a ": "a"},
    text.has_content: {"\x0b ": False, None: False, "\u00a0": True},
    text.text_shape: {"Sep 09, 2021": "a 99, 9999", "1h30é": "9a99é"},
    parsing.parse_long_date: {
        "September 9, 2021": date(2021, 9, 9),
        "sEPTEMBER 09, 2021": date(2021, 9, 9),
        "February 29, 2024": date(2024, 2, 29),
        "February 29, 2023": None,
        "May 0, 2021": None,
        "May 1, 0000": None,
        "May 1, 21": None,
        "May 1, 20210": None,
        "May 1, 2021\u2028": None,
        "Sep 9, 2021": None,
        "2021-09-09": None,
    },
    parsing.lenient_int: {
        " 2020.7 ": 2020,
        "+02020": 2020,
        "-1": -1,
        "2020.": 2020,
        "\t1988\x0b": 1988,
        "2147483647": 2147483647,
        "2147483648": None,
        "2020\u0085": None,
        "٢٠٢٠": None,
        "20I9": None,
        "1e3": None,
        "": None,
    },
    parsing.extract_minutes: {
        " 90   MIN ": 90,
        "1h 30min": 1,
        "min\n45": 45,
        "0 min": 0,
        "min": None,
        "99999999999 min": None,
        "2 Seasons": None,
    },
    parsing.extract_seasons: {"2 Seasons, 45 min": 2, "1 SEASON": 1, "90 min": None},
    lists.list_entries: {
        " a b ,, UNKNOWN,unknown ,a b,\tc": ["a b", "unknown", "a b", "\tc"],
        ", ": [],
        None: None,
    },
    lists.distinct_entries: {"b, a, b": ["b", "a"], None: []},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_lenient_int_accepts_numeric_types(spark):
    assert evaluate(spark, parsing.lenient_int, [2020, 2**40], "bigint") == [2020, None]
    assert evaluate(spark, parsing.lenient_int, [2020.7], "double") == [2020]


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    timestamps = [at(microseconds=-1), at(hours=23, minutes=59)]
    days, hours = (
        evaluate(spark, f, timestamps, "timestamp")
        for f in (times.utc_day, times.utc_hour)
    )
    assert days == [date(2025, 9, 30), date(2025, 10, 1)]
    assert hours == [at(hours=-1), at(hours=23)]


def test_as_of_year_uses_given_date():
    assert times.as_of_year(date(2025, 12, 31)) == 2025


MESSY_CHARACTERS = " \t\n\r\x0b\x0c\u00a0“”’.,+-019aMinSeason😀"
messy_text = st.text(st.sampled_from(MESSY_CHARACTERS), max_size=30)


@settings(max_examples=5, deadline=None, database=None)
@given(values=st.lists(messy_text, min_size=50, max_size=100))
def test_tidy_text_is_idempotent_and_parsers_never_raise(spark, values):
    cleaned_col = text.tidy_text("value")
    parsers = (parsing.parse_long_date, parsing.lenient_int, parsing.extract_minutes)
    df = make_df(spark, [(value,) for value in values], "value string").select(
        "value",
        cleaned_col,
        text.tidy_text(cleaned_col),
        F.struct(*(parse("value") for parse in parsers)),
    )
    for value, cleaned_once, cleaned_twice, _ in collect_tuples(df):
        expected = re.sub(r"[ \t-\r]+", " ", re.sub("[“”]", '"', value)).strip(" ")
        assert cleaned_once == cleaned_twice == (expected or None)
