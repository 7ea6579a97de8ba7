"""Scalar cleaning rules on hand-made values, including awkward ones."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import (
    borough_code,
    canonical_borough,
    category_of,
    normalize_address,
    null_if_token,
    parse_decimal_degrees,
    parse_timestamp,
    title_case,
    upper_or_unknown,
    zip5,
)
from starforge.operators.clean import normalize_column_name


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens(spark):
    vals = ["", "  ", None, "N/A", "NULL", " NULL\t", " N/A\n", "n/a", "null", " x "]
    assert _apply(spark, null_if_token, vals) == [None, None, None, None, None, None, None, "n/a", "null", " x "]


def test_title_case(spark):
    vals = ["HEAT/HOT WATER", "driver's side", "3RD AVE", "a_b", "\t open\n", " NOISE - RESIDENTIAL\t",
            " école ÉLÈVE ", "中a b", None, ""]
    assert _apply(spark, title_case, vals) == [
        "Heat/Hot Water", "Driver'S Side", "3Rd Ave", "A_B", "Open", "Noise - Residential",
        "École Élève", "中A B", None, ""]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ éÉ'/-_3\t", max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    got = _apply(spark, title_case, values)
    assert got == [v.strip(" \t").title() for v in values]


def test_title_case_ignores_input_case(spark):
    vals = ["Heat/Hot Water", "driver's SIDE", "3rd floor"]
    assert _apply(spark, title_case, vals) == _apply(spark, title_case, [v.upper() for v in vals]) \
        == _apply(spark, title_case, [v.lower() for v in vals])


def test_parse_timestamp(spark):
    vals = ["2024-01-06T10:15:00.000", "01/06/2024 10:15:00 PM", "01/06/2024 12:00:00 AM",
            "01/06/2024 12:30:00 PM", "2024-03-10 02:30:00", " 2021-03-04 17:05:09.123456 ",
            "2024-02-30 00:00:00", "2024-01-01 24:00:00", "01/06/2024 13:00:00 PM", "junk", "", None,
            "2024", "2024-01-06T10:15:00+02:00", "2024-01-06 10:15:00.1234567"]
    assert _apply(spark, parse_timestamp, vals) == [
        dt.datetime(2024, 1, 6, 10, 15), dt.datetime(2024, 1, 6, 22, 15), dt.datetime(2024, 1, 6, 0, 0),
        dt.datetime(2024, 1, 6, 12, 30), dt.datetime(2024, 3, 10, 2, 30),
        dt.datetime(2021, 3, 4, 17, 5, 9, 123456), None, None, None, None, None, None, None, None, None]


def test_parse_decimal_degrees(spark):
    vals = ["40.7", "4e1", " -73.5 ", ".5", "1.", "40,7", "1d", "NaN", "inf", "", "north", None, "140.5"]
    assert _apply(spark, parse_decimal_degrees, vals) == [
        40.7, 40.0, -73.5, 0.5, 1.0, None, None, None, None, None, None, None, 140.5]


def test_zip5(spark):
    vals = ["10001-1234", "NY 11201", "1234567", "07030", "1234", None, "  "]
    assert _apply(spark, zip5, vals) == ["10001", "11201", "12345", "07030", "Unknown", "Unknown", "Unknown"]


def test_borough(spark):
    vals = [" queens ", "staten_island", None, "Yonkers", "Unknown", "\tBROOKLYN ", "N/A", "Staten Island"]
    names = _apply(spark, canonical_borough, vals)
    assert names == ["Queens", "Staten Island", "Unknown", "YONKERS", "UNKNOWN", "Brooklyn", "Unknown",
                     "Staten Island"]
    assert _apply(spark, borough_code, names) == ["QN", "SI", "UN", "UN", "UN", "BK", "UN", "SI"]


def test_categories(spark):
    vals = ["Noise - Street/Sidewalk", "Dirty Water", "Heat/Hot Water", "Taxi Complaint", "Heat",
            "Unsanitary Condition", "Noise - Vehicle", "Blocked Driveway", "Traffic Signal Condition"]
    assert _apply(spark, category_of, vals) == [
        "Noise", "Sanitation", "Infrastructure", "Vehicle", "Other", "Other", "Noise", "Parking", "Transportation"]


def test_address_and_upper(spark):
    assert _apply(spark, normalize_address, [" 12  Main\tst ", "N/A", None]) == ["12 MAIN ST", None, None]
    assert _apply(spark, upper_or_unknown, [" phone ", "", None, "Online"]) == ["PHONE", "UNKNOWN", "UNKNOWN",
                                                                               "ONLINE"]


@pytest.mark.parametrize("raw,expected", [(" Complaint Type ", "complaint_type"), ("Unique Key", "unique_key"),
                                          ("borough", "borough")])
def test_column_names(raw, expected):
    assert normalize_column_name(raw) == expected
    assert normalize_column_name(normalize_column_name(raw)) == expected


def test_generic_cleaning_operators(spark):
    from starforge.operators import clean

    df = spark.createDataFrame(
        [("1", None, " queens ", "40.123456789", "2024-01-06 10:00:00"), (None, "x", "Yonkers", "bad", None)],
        "unique_key string, descriptor string, borough string, latitude string, created string")
    assert clean.drop_missing_required(df, ["unique_key"]).count() == 1
    assert [r.descriptor for r in clean.fill_defaults(df, {"descriptor": "Unknown", "nope": "x"}).collect()] == \
        ["Unknown", "x"]
    assert clean.project_existing(df, ["borough", "missing", "unique_key"]).columns == ["borough", "unique_key"]
    typed = clean.conform_types(df, "unique_key STRING, latitude DECIMAL(10,8), location_type STRING")
    assert [r.latitude for r in typed.collect()][1] is None and typed.columns[-1] == "location_type"
    canon = clean.canonicalize_values(df, "borough", {"QUEENS": "Queens"})
    assert [r.borough for r in canon.collect()] == ["Queens", "YONKERS"]
    coded = clean.lookup_code(canon, "borough", {"Queens": "QN"}, "UN", "code")
    assert [r.code for r in coded.collect()] == ["QN", "UN"]
    cal = clean.calendar_attributes(df.withColumn("created", F.col("created").cast("timestamp_ntz")), "created")
    first = cal.collect()[0]
    assert first.day_of_week == "Saturday" and first.is_weekend and first.month == 1
