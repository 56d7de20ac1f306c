"""Score text parsing and CSV line parsing."""

from pyspark.sql import functions as F

from packwise.functions.csv import csv_fields
from packwise.functions.scores import coerce_score, parse_score, score_issue
from packwise.functions.text import country_from_filename, alias_country, division_gender


def test_parse_score_table(spark):
    cases = {
        "": (True, None),
        "0": (True, 0.0),
        "10": (True, 10.0),
        "1e1": (True, 10.0),
        " 7 ": (True, 7.0),
        "+7": (True, 7.0),
        "7.": (True, 7.0),
        ".5": (True, 0.5),
        "\t9.5\t": (True, 9.5),
        "-1": (False, None),
        "10.01": (False, None),
        "nan": (False, None),
        "NaN": (False, None),
        "inf": (False, None),
        " ": (False, None),
        "abc": (False, None),
        "7,5": (False, None),
        "5d": (False, None),
        "0x1p2": (False, None),
        "1_0": (False, None),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: (r.p.valid, r.p.score) for r in df.select("t", parse_score("t").alias("p")).collect()}
    assert got[None] == (True, None)
    for k, v in cases.items():
        assert got[k] == v, k


def test_coerce_keeps_values_above_ten_and_issues(spark):
    df = spark.createDataFrame([("11",), ("  3.5",), ("n/a",), ("",), (" ",), ("12.5",)], "t string")
    rows = df.select("t", coerce_score("t").alias("s"), score_issue("t").alias("i")).collect()
    got = {r.t: (r.s, r.i) for r in rows}
    assert got["11"] == (11.0, "out_of_range")
    assert got["  3.5"] == (3.5, None)
    assert got["n/a"] == (None, "not_a_number")
    assert got[""] == (None, None)
    assert got[" "] == (None, "not_a_number")


def test_csv_fields_quotes_and_empties(spark):
    df = spark.createDataFrame(
        [('2023,12,29,"SCHOOL, LTD",F,9',), ("a,,b,",), ('"x ""q"" y",2',), ("",)], "line string"
    )
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got[0] == ["2023", "12", "29", "SCHOOL, LTD", "F", "9"]
    assert got[1] == ["a", "", "b", ""]
    assert got[2] == ['x "q" y', "2"]
    assert got[3] == [""]


def test_country_and_labels(spark):
    df = spark.createDataFrame(
        [("ventas_GT-2024-1.csv",), ("ventas_GT.7.csv",), ("ventas.csv",), ("ventas_SV-2025.csv",)], "n string"
    )
    got = [r.c for r in df.select(alias_country(country_from_filename("n")).alias("c")).collect()]
    assert got == ["GT", "GT.7.csv", None, "ES"]
    lab = spark.createDataFrame([("SPORT", "M"), ("KIDS", ""), ("KIDS", None)], "d string, g string")
    assert [r.x for r in lab.select(division_gender("d", "g").alias("x")).collect()] == ["SPORT M", "KIDS nan", "KIDS nan"]
