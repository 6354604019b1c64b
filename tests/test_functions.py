"""Edge case tests for column expressions."""

import csv
import io
import math
from datetime import date, time
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_remove, lit, struct, transform

from snaptide import schemas
from snaptide.functions import clock, parsing, quotes, titles
from snaptide.functions.delimited import csv_cells, split_csv_records
from snaptide.settings import (
    LOCAL_ZONE,
    CaptureWindow,
    FlagRule,
    GuestRule,
    Market,
    TitleRules,
)
from snaptide.sources.responses import parse_video_items
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    create_df,
    instant,
    wall,
)

PARSER_CASES = {
    parsing.decimal_number: {"1": 1.0, "-2.50": -2.5, "+1e3": 1000.0}
    | dict.fromkeys(
        [
            "",
            "1.",
            ".5",
            " 1",
            "1\n",
            "nan",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            "१",
            None,
        ]
    ),
    parsing.whole_number: {"3000000000": 3_000_000_000, "-1": -1}
    | dict.fromkeys(["1.0", "1e3", "9" * 19, " 1"]),
    parsing.file_date: {
        "video_data_2025-01-06.csv": date(2025, 1, 6),
        "a_2024-02-29.csv.bak": date(2024, 2, 29),
    }
    | dict.fromkeys(
        [
            "a_2025-02-29.csv",
            "a_2025-1-6.csv",
            "a_2025-01-06 (1).csv",
            "a_2025-01-06_copy.csv",
        ]
    )
    | {"a_0000-01-01.csv": None},
    parsing.wall_time: {"2025-03-09 02:30:00": wall("2025-03-09 02:30:00")}
    | dict.fromkeys(
        [
            "2025-02-03",
            "2025-02-03T09:15:00",
            "2025-02-03 24:00:00",
            "2025-02-03 09:15:60",
        ]
    ),
    parsing.duration_seconds: {
        "PT2H3M4S": 7384,
        "P1DT1S": 86401,
        "P1W": 604800,
        "P0D": 0,
        "PT1.5S": 1.5,
    }
    | dict.fromkeys(["", "P", "PT", "P1M", "P1Y", "45 min", "PT1S1M", None]),
    quotes.quote_price: {
        "23,559.95": 23559.95,
        "\n 912.60\N{NO-BREAK SPACE}": 912.6,
        "0.00": 0.0,
    }
    | dict.fromkeys(["", "₹1", "—", "1 000", None]),
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_accept_only_expected_formats(spark, reader):
    cases = PARSER_CASES[reader]
    assert dict(zip(cases, evaluate_column_function(spark, reader, cases))) == cases


def test_nearest_whole_rounds_half_to_even(spark):
    numbers = [2.5, 3.5, -0.5, math.nan, math.inf, 1e30, None]
    assert evaluate_column_function(
        spark, parsing.nearest_whole, numbers, "double"
    ) == [2, 4, 0, None, None, None, None]


def test_quote_time_uses_given_year_and_ignores_utc_offset(spark):
    cases = {
        "Feb 7, 9:15:00 AM GMT+5:30 · DEMO": wall("2025-02-07 09:15:00"),
        "dec 31, 12:00:01\N{NARROW NO-BREAK SPACE}pm GMT-5": wall(
            "2025-12-31 12:00:01"
        ),
        "JAN 01,  12:59:59 AM · DEMO GMT": wall("2025-01-01 00:59:59"),
        "Mar 9, 2:30:00 AM": wall("2025-03-09 02:30:00"),
    } | dict.fromkeys(
        [
            "Feb 29, 9:15:00 AM",
            "Feb 7, 13:15:00 PM",
            "Feb 7, 9:15:00",
            "Feb 7, 9:15:00 AM UTC",
            "Abc 7, 9:15:00 AM",
        ]
    )
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(
                    spark, partial(quotes.quote_time, year=lit(2025)), cases
                ),
            )
        )
        == cases
    )


def test_trading_session_includes_open_and_close_times(spark):
    times = [
        wall(f"2025-02-07 {text}")
        for text in ("09:14:59.999999", "09:15", "15:30", "15:30:00.000001")
    ]
    actual = evaluate_column_function(
        spark, partial(clock.in_session, market=Market()), times, "timestamp_ntz"
    )
    assert actual == [False, True, True, False]


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        (CaptureWindow(), [False, True, True, False, False]),
        (
            CaptureWindow(opens=time(23, 6), closes=time(0, 30)),
            [False, False, False, True, True],
        ),
    ],
)
def test_capture_window_includes_start_and_excludes_end(spark, window, expected):
    starts = [
        instant(f"2025-02-01 {text}")
        for text in ("22:59:59", "23:00", "23:05:59.9", "23:06", "00:10")
    ]
    assert (
        evaluate_column_function(
            spark, partial(clock.in_capture_window, window=window), starts, "timestamp"
        )
        == expected
    )


def test_local_time_is_unaffected_by_session_time_zone_dst(spark):
    texts = [
        "2025-03-09 02:30:00",
        "2025-11-02 14:00:00",
        "2025-11-02 15:00:00",
        "1969-12-31 23:59:59.5",
    ]
    actual = evaluate_column_function(
        spark,
        partial(clock.local_time, zone=LOCAL_ZONE),
        map(instant, texts),
        "timestamp",
    )
    assert actual == list(map(wall, texts))


def test_upcoming_expiries_include_same_day_expiry(spark):
    def get_expiry_folders(day):
        return transform(clock.upcoming_expiries(day, Market()), clock.expiry_folder)

    assert evaluate_column_function(
        spark, get_expiry_folders, [date(2025, 4, 10), date(2025, 12, 24)], "date"
    ) == [
        ["10-Apr-2025", "17-Apr-2025", "24-Apr-2025"],
        ["25-Dec-2025", "01-Jan-2026", "08-Jan-2026"],
    ]


def get_labels(spark, texts, rules):
    results = evaluate_column_function(
        spark,
        lambda title: struct(*titles.derive_title_labels(title, rules).values()),
        texts,
    )
    return {text: tuple(labels.values()) for text, labels in zip(texts, results)}


def test_default_title_rules(spark):
    cases = {
        "Studio Talk #1 - Ada Stone": ("Ada Stone", True, False, False),
        "Studio Talks #2 - Ann Lee-Roy": ("Ann Lee", True, False, False),
        "Studio Talk #3 -  Bo\N{NO-BREAK SPACE} ": (
            "Bo\N{NO-BREAK SPACE}",
            True,
            False,
            False,
        ),
        "studio talk #4 - Cy Dunn": ("-", True, False, False),
        "Studio Talk #5": ("", True, False, False),
        "Cage Show #6 with Al Beckwith": ("Al Beck", False, True, False),
        "Studio Talk - Watch Party - May 1": ("Watch Party", False, True, False),
        "Clip\n#8570 - Studio Toons": ("-", True, False, True),
        "Intro\nStudio Talk #7 - watch party": ("-", False, False, False),
        None: ("-", False, False, False),
    }
    assert get_labels(spark, cases, TitleRules()) == cases


def test_custom_title_rules_treat_regex_characters_as_literals(spark):
    rules = TitleRules(
        (GuestRule("Q.A", "|"),),
        "nobody",
        FlagRule(("q.a (",), ignore_case=True),
        FlagRule(),
    )
    cases = {
        "Q.A (1) | Eve": ("Eve", True, False, False),
        "QxA (2) | Eve": ("nobody", False, False, False),
    }
    assert get_labels(spark, cases, rules) == cases


def test_tags_text_matches_python_list_repr(spark):
    tag_lists = [[], ["talk", "it's"], ['say "hi"', "a\\b"], ["both ' and \""]]
    assert evaluate_column_function(
        spark, titles.tags_text, tag_lists, "array<string>"
    ) == list(map(str, tag_lists))


CSV_FIELD_STRATEGY = st.text(alphabet='a ,"\\\r\né', max_size=6)
CSV_FILE_STRATEGY = st.lists(
    st.lists(CSV_FIELD_STRATEGY, min_size=2, max_size=4), max_size=4
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(files=st.lists(CSV_FILE_STRATEGY, min_size=15, max_size=15))
def test_csv_round_trip(spark, files):
    def serialize_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        return buffer.getvalue()

    def parse_csv(content):
        return transform(array_remove(split_csv_records(content), ""), csv_cells)

    assert (
        evaluate_column_function(spark, parse_csv, map(serialize_csv, files)) == files
    )


def test_csv_parsing_handles_long_fields_and_unterminated_quotes(spark):
    long_text = 'a"",' * 200_000
    actual = evaluate_column_function(
        spark,
        lambda text: csv_cells(split_csv_records(text)[0]),
        [f'1,"{long_text}",2', '1,"12,5'],
    )
    assert actual == [["1", long_text.replace('""', '"'), "2"], ["1", '"12,5']]


def test_json_body_with_trailing_content_is_rejected(spark):
    # All bodies but the first are deliberately corrupted.
    suffixes = [" \n", ',"x":{"a":1}', ",{}", "]", ',{"nextPageToken":"1"}]', "}"]
    rows = [
        (n, instant("2025-02-01"), "p", '{"items":[{"id":"a"}]}' + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    assert_same_rows(
        parse_video_items(create_df(spark, schemas.RESPONSES, rows)).select(
            "response_id"
        ),
        [(0,)],
    )
