"""Edge case tests for dates, addresses, search terms and CSV formatting."""

import csv
import io
import itertools
import sqlite3
from contextlib import closing
from datetime import date, datetime

from pyspark.sql import functions as F

from chatstrata.functions import addresses, csv_format, dates
from chatstrata.functions.basics import ascii_lower
from tests.support import NEW_YEAR_NS, SECOND


def evaluate(spark, expression, cases, data_type):
    """Evaluate ``expression`` with each key of ``cases`` as the ``value`` column, returning results keyed by input."""
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_readable_date_ignores_session_time_zone(scaled_out):
    cases = {
        None: "Unknown",
        0: "Unknown",
        -978_307_200 * SECOND: "Unknown",
        -SECOND: "2000-12-31 23:59:59",
        -499: "2001-01-01 00:00:00",
        -500: "2000-12-31 23:59:59",
        700_000_000: "2001-01-01 00:00:00",
        NEW_YEAR_NS + 999_000_000: "2024-01-01 00:00:00",
        NEW_YEAR_NS + 999_999_999: "2024-01-01 00:00:01",
        dates.day_to_raw_date(date(2024, 3, 10)) + 9000 * SECOND: "2024-03-10 02:30:00",
        2**63 - 1: "2293-04-11 23:47:16",
        -(2**63): "1708-09-22 00:12:43",
    }

    assert evaluate(scaled_out, dates.readable_date("value"), cases, "long") == cases


def test_invalid_time_zone_names_fall_back_to_utc(spark):
    invalid_zones = [
        "europe/berlin",
        " Europe/Berlin",
        "PST",
        "+01:00",
        "UTC+1",
        "Local/Unknown",
        "",
        None,
    ]
    cases = {"Europe/Berlin": "Europe/Berlin", "Japan": "Japan"} | dict.fromkeys(
        invalid_zones, "UTC"
    )

    assert evaluate(spark, dates.zone_or_utc("value"), cases, "string") == cases


def test_addresses_are_normalized(spark):
    cases = {
        "+1 (555) 010-0001": "15550100001",
        " Ann.B@Example.com": " ann.b@example.com",
        "École Shop": "coleshop",
        "École@x": "École@x",
        "+++": None,
        None: None,
    }

    assert evaluate(spark, addresses.address("value"), cases, "string") == cases


def test_term_matching_follows_sqlite_like_semantics(spark):
    alphabet = ["a", "B", "É", "🎉", "\n", "\\", ".", "[", "%", "_"]
    terms = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    texts = ["", "ab", "Aab", "é🎉b", "a\nb", "a\\.[%", "É_a", "b🎉🎉a"]
    pairs = list(itertools.product(texts, terms))
    with closing(sqlite3.connect(":memory:")) as conn:
        expected = {
            pair
            for pair in pairs
            if conn.execute("SELECT ? LIKE '%' || ? || '%'", pair).fetchone()[0]
        }

    is_match = addresses.contains_term(
        ascii_lower("text"), addresses.normalize_search_term("term")
    )

    assert (
        set(
            map(
                tuple,
                spark.createDataFrame(pairs, ["text", "term"])
                .filter(is_match)
                .collect(),
            )
        )
        == expected
    )


def test_many_wildcards_do_not_backtrack(spark):
    is_match = addresses.contains_term(F.lit("a" * 300), F.col("value"))
    cases = {"a%" * 100 + "b": False, "a%" * 100: True}

    assert evaluate(spark, is_match, cases, "string") == cases


def test_csv_records_match_stdlib_writer(spark):
    cases = {}
    for value in [
        "a,b",
        'a"b',
        "a\\b",
        "a\nb",
        "a\rb",
        "a\r\nb",
        " padded ",
        "🎉",
        "",
        None,
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([value, "end"])
        cases[value] = buffer.getvalue()

    assert (
        evaluate(
            spark,
            csv_format.format_csv_record(["value", F.lit("end")]),
            cases,
            "string",
        )
        == cases
    )


def test_file_names_keep_only_safe_characters(spark):
    sanitized_names = {
        "+1 (555) 010-0001 ": "1 555 010-0001",
        " a.b@x_y": " abx_y",
        "É½/../x": "É½x",
        "+++": "",
        None: "None",
    }
    cases = {
        contact: f"messages_{name}_20250201_000000.csv"
        for contact, name in sanitized_names.items()
    }

    assert (
        evaluate(
            spark,
            csv_format.export_file_name("value", datetime(2025, 2, 1)),
            cases,
            "string",
        )
        == cases
    )
