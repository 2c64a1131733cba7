"""Test column expressions against Python reference results. Malformed inputs are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillhouse.functions import dates, delimited, money, text
from tillhouse.schemas import COUNT, DATE, TIMESTAMP, MONEY, TEXT, TOTAL, build_schema
from tillhouse.session import create_small_dataframe
from tillhouse.sources.exports import parse_lines


def evaluate(spark, expression, values, data_type=TEXT) -> list:
    df = create_small_dataframe(spark, zip(values), build_schema(x=data_type))
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_price(spark, ansi):
    valid_cases = {
        "$19.99": "19.99",
        "19.99$": "19.99",
        "1$9$": "19",
        " \t$ 7.5\r\n": "7.50",
        "-$3": "-3",
        ".75": "0.75",
        "+6.": "6",
        "2.5e2": "250",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 60: "1.00",
        "0" * 60 + "1.5": "1.50",
        "0." + "0" * 50 + "1E+52": "10",
        "99999999.994": "99999999.99",
        "0e999": "0",
        "1e-99999999999999999999": "0",
    }
    invalid_inputs = [
        None,
        "",
        "$",
        ".",
        "-",
        "1e",
        "e1",
        "- 1",
        "1 2",
        "$1,299.00",
        "NaN",
        "Infinity",
    ]
    invalid_inputs += [
        "17.5d",
        "0x10",
        "€14",
        " 1",
        "١",
        "99999999.995",
        "1e8",
        "1e99999999999",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, money.parse_price(F.col("x")), [*valid_cases, *invalid_inputs]
        )
    assert parsed == [
        *map(Decimal, valid_cases.values()),
        *[None] * len(invalid_inputs),
    ]


def test_mean_rounds_half_up_and_threshold_comparison_is_exact(spark):
    rows = [
        ("0.01", 32, "0"),
        ("-0.01", 32, "0"),
        ("20.00", 3, "10.00"),
        ("20.00", 3, "10.01"),
    ]
    df = create_small_dataframe(
        spark,
        [(Decimal(total), n, Decimal(sale)) for total, n, sale in rows]
        + [(None, 0, None)],
        build_schema(summed=TOTAL, n=COUNT, sale=MONEY),
    )
    mean = money.mean_amount(df.summed, df.n).cast("string")
    exceeds_threshold = money.exceeds_mean(df.sale, 1.5, df.summed, df.n)
    assert [tuple(row) for row in df.select(mean, exceeds_threshold).collect()] == [
        ("0.000313", False),
        ("-0.000313", True),
        ("6.666667", False),
        ("6.666667", True),
        (None, None),
    ]


def test_parse_date(spark):
    valid_cases = {
        "2019-04-07": dt.date(2019, 4, 7),
        "  04/07/2019 ": dt.date(2019, 4, 7),
        "2000-02-29": dt.date(2000, 2, 29),
        "1000-01-01": dt.date(1000, 1, 1),
        "1582-10-10": dt.date(1582, 10, 10),
        "2011-12-30": dt.date(2011, 12, 30),
        "12/31/9999": dt.date(9999, 12, 31),
    }
    invalid_inputs = [
        None,
        "",
        "2019-4-7",
        "1900-02-29",
        "31/12/2019",
        "0999-01-01",
        "2019-00-10",
    ]
    invalid_inputs += [
        "2019-04-07 tbc",
        "2019-04-07\n",
        "\t2019-04-07",
        "20190407",
        "２０１９-04-07",
    ]
    # This time zone skipped 30 December 2011 altogether.
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        parsed = evaluate(
            spark, dates.parse_date(F.col("x")), [*valid_cases, *invalid_inputs]
        )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_date_uses_first_format_yielding_valid_date(spark):
    parse_expr = dates.parse_date(
        F.col("x"), ["MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy"]
    )
    assert evaluate(
        spark, parse_expr, ["02/03/2019", "13/03/2019", "01.03.2019", "01x03x2019"]
    ) == [
        dt.date(2019, 2, 3),
        dt.date(2019, 3, 13),
        dt.date(2019, 3, 1),
        None,
    ]


@pytest.mark.parametrize(
    "layout", ["yy-MM-dd", "yyyy-MMM-dd", "yyyy-MM", "yyyy-MM-dd HH"]
)
def test_rejects_unsupported_date_formats(spark, layout):
    with pytest.raises(ValueError, match="date format"):
        dates.parse_date(F.col("x"), [layout])


def test_calendar_attributes(spark):
    days = [dt.date(2019, 12, 20) + dt.timedelta(offset) for offset in range(400)]
    attributes = F.struct(*dates.calendar_attributes(F.col("x")).values())
    results = evaluate(spark, attributes, days, DATE)
    assert [tuple(row) for row in results] == [
        (str(d), d.year, d.month, d.day, f"{d:%A}".upper(), d.day, int(f"{d:%j}"))
        for d in days
    ]


def test_timestamps_ignore_daylight_saving_time(spark):
    timestamps = [
        dt.datetime(2020, 3, 8, 2, 30, 15, 7),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    functions = (dates.start_of_hour, dates.start_of_minute, dates.epoch_micros)
    struct_expr = F.struct(*[function(F.col("x")) for function in functions])
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        results = evaluate(spark, struct_expr, timestamps, TIMESTAMP)
    assert [tuple(row) for row in results] == [
        (
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.replace(second=0, microsecond=0),
            (timestamp - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1),
        )
        for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("matching", "expected"),
    [
        ("exact", [True, False, False, False, None]),
        ("ignore_case", [True, True, False, False, None]),
        ("ignore_case_and_accents", [True, True, True, False, None]),
    ],
)
def test_name_matching(spark, matching, expected):
    names = ["Tech Haven", "TECH haven", "Téch Haven", "Tech Haven ", None]
    assert (
        evaluate(spark, text.name_matches(F.col("x"), "Tech Haven", matching), names)
        == expected
    )


def read_record(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character, returning None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else [field or None for field in fields]


def test_split_record_matches_strict_csv_parser(spark):
    lines = [
        "".join(line) for n in range(9) for line in itertools.product('a",', repeat=n)
    ]
    lines.append('"' + 'x""' * 100_000 + '",,')
    raw_fields = delimited.split_record(F.col("x"), [delimited.TEXT_FIELD] * 3)
    fields = F.transform(raw_fields, delimited.unquote)
    expected = [
        record if record and len(record) == 3 else None
        for record in map(read_record, lines)
    ]
    assert evaluate(spark, fields, lines) == expected


def test_integer_fields(spark):
    valid_cases = {"+7": 7, '"-0"': 0, "0" * 30 + "5": 5, "-2147483648": -(2**31)}
    valid_cases |= {"": None, '""': None}
    invalid_inputs = ["2147483648", " 1", "1\n", "1.0", "-", '"1', "١"]
    lines = [(f",,,,,,{quantity}",) for quantity in [*valid_cases, *invalid_inputs]]
    parsed_df = parse_lines(
        create_small_dataframe(spark, lines, build_schema(line_text=TEXT)),
        "sales_transactions",
    )
    assert [tuple(row) for row in parsed_df.select("status", "quantity").collect()] == [
        *[("ok", quantity) for quantity in valid_cases.values()],
        *[("malformed", None)] * len(invalid_inputs),
    ]
