"""Tests for value parsing, risk bands and display formatting. Malformed inputs are synthetic."""

import datetime
import math

from claimcast.functions import formatting
from claimcast.functions.cells import parse_date, parse_number
from claimcast.functions.scores import risk_band
from claimcast.sources.tables import create_local_dataframe


def assert_maps(spark, column_fn, data_type, expected):
    df = create_local_dataframe(
        spark, [(value,) for value in expected], f"cell {data_type}"
    )
    assert [row[0] for row in df.select(column_fn("cell")).collect()] == list(
        expected.values()
    )


def test_parse_number(spark):
    valid = {
        " 12 ": 12.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e3": 1000.0,
        "-2.5E-1": -0.25,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "1,250.00",
        "1.0d",
        "0x10",
        "inf",
        "NaN",
        "1e999",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    assert_maps(spark, parse_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_date(spark):
    valid = {
        " 2024-02-29 ": datetime.datetime(2024, 2, 29),
        "2021-03-14T02:30:00": datetime.datetime(2021, 3, 14, 2, 30),
        "2021-12-31 23:59:59": datetime.datetime(2021, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-30",
        "44927",
        "2021",
        "2021-3-4",
        "2021-03-04 24:00:00",
        "2021-03-04Z",
        "",
    ]
    assert_maps(spark, parse_date, "string", {**valid, **dict.fromkeys(invalid)})


def test_medium_risk_band_includes_both_boundaries(spark):
    bands = {0.2999: "low", 0.3: "medium", 0.7: "medium", 0.7001: "high", -1.0: "low"}
    assert_maps(
        spark,
        risk_band,
        "double",
        {**bands, math.nan: None, math.inf: None, None: None},
    )


def test_display_formatting(spark):
    assert_maps(
        spark, formatting.percent_text, "double", {0.125: "12.50%", None: "N/A"}
    )
    amounts = {1234567.6: "₹1,234,568", math.nan: "N/A"}
    assert_maps(spark, formatting.rupee_text, "double", amounts)
    changes = {80.2: "+₹80", -1500.0: "-₹1,500", 0.0: "₹0", None: "N/A"}
    assert_maps(spark, formatting.rupee_change_text, "double", changes)
    months = {datetime.date(2025, 3, 1): "Mar 2025", None: "N/A"}
    assert_maps(spark, formatting.month_text, "date", months)
    assert_maps(
        spark, formatting.percent_bar, "double", {7.9: "███", -5.0: "", None: ""}
    )
