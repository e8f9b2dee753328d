from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DecimalType, LongType

from orderflow.functions.csv_fields import split_fields, try_cast_field
from orderflow.functions.money import parse_money
from orderflow.functions.text import normalize_text
from orderflow.functions.timestamps import (
    parse_timestamp_any,
    seconds_between,
    timestamp_literal,
)
from tests.support import by_key


def assert_parses(spark, parse_fn, expected: dict) -> None:
    input_df = spark.createDataFrame(pa.table({"text": list(expected)}))
    assert (
        by_key(input_df.withColumn("value", parse_fn(col("text"))), "text", "value")
        == expected
    )


def test_normalize_text_lowercases_and_trims_spaces_but_not_tabs(spark):
    expected = {
        "  COMPLETED ": "completed",
        "\u00a0Été\u3000": "été",
        "void\t": "void\t",
        "  ": "",
        None: None,
    }
    assert_parses(spark, normalize_text, expected)


def test_parses_both_timestamp_formats(spark):
    expected = {
        "2024-05-09 17:03:41": datetime(2024, 5, 9, 17, 3, 41),
        "\t2024-5-9 7:3:1 ": datetime(2024, 5, 9, 7, 3, 1),
        "05/09/2024 17:03": datetime(2024, 5, 9, 17, 3),
        " 5/9/0001 0:0\n": datetime(1, 5, 9),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_parses(spark, parse_timestamp_any, expected)


def test_unsupported_formats_and_invalid_timestamps_parse_to_null(spark):
    texts = [
        "2024-05-09",
        "2024-05-09T17:03:41",
        "2024-05-09 17:03:41.0",
        "05/09/24 17:03",
        "2023-02-29 10:00:00",
    ]
    texts += [
        "2024-05-09 24:00:00",
        "0000-01-01 00:00:00",
        "13/01/2024 10:00",
        "\u00a02024-05-09 17:03:41",
        "",
        None,
    ]
    assert_parses(spark, parse_timestamp_any, dict.fromkeys(texts))


def test_prices_are_rounded_half_away_from_zero(spark):
    expected = {
        "$17.5": "17.50",
        " 1.50$ ": "1.50",
        "$ 2": "2",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-.004": "0",
    }
    expected |= {
        "1.75e1": "17.50",
        "1e-999999999": "0",
        "1.00499999999999999999999999999999999999999999": "1",
    }
    assert_parses(
        spark, parse_money, {text: Decimal(value) for text, value in expected.items()}
    )


def test_invalid_and_out_of_range_prices_parse_to_null(spark):
    texts = [
        "1,017.50",
        "n/a",
        "NaN",
        "Infinity",
        "$",
        "",
        "5d",
        "1 2",
        "9999999999.995",
        "1e999999999",
        None,
    ]
    assert_parses(spark, parse_money, dict.fromkeys(texts))


def test_seconds_between_rounds_down(spark):
    start = timestamp_literal(datetime(2024, 3, 10, 1))
    expected = {
        "2024-03-10 04:00:00.9": 10_800,
        "2024-03-10 00:59:59.9": -1,
        "2024-03-10 00:59:59": -1,
    }
    assert_parses(
        spark, lambda text: seconds_between(start, text.cast("timestamp_ntz")), expected
    )


def test_split_fields_enforces_strict_quoting(spark):
    expected = {
        'a,"b,""c""",,"", d': ("a", 'b,"c"', None, None, " d"),
        "a,": ("a", None),
    }
    assert_parses(
        spark, split_fields, expected | dict.fromkeys(['a"b', '"a', '"a"b', ' "a"'])
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    assert_parses(
        spark, split_fields, {'"' + 'x""' * 200_000 + '",y': ('x"' * 200_000, "y")}
    )


def test_try_cast_field_enforces_format_and_range(spark):
    cases = {
        LongType(): {"-7": -7, " 7": None, "7.0": None, "9223372036854775808": None},
        DecimalType(12, 2): {
            "1.5": Decimal("1.50"),
            "1.505": None,
            "1e2": None,
            "10000000000": None,
        },
        BooleanType(): {"TRUE": True, "false": False, "yes": None, "1": None},
    }
    for data_type, expected in cases.items():
        assert_parses(
            spark,
            lambda text, data_type=data_type: try_cast_field(text, data_type),
            expected,
        )
