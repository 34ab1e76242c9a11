"""Market analysis on small made-up rows, with results worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from procurelake.operators.analytics import dedup_lines, distinct_lines

LINES = ("ID string, TotalNetoOC double, totalLineaNeto double, FechaCreacion timestamp_ntz, "
         "RutSucursal_cuerpo long, codigoProductoONU string")
LISTINGS = "rut_cuerpo long, anio_comercial string, fecha_termino_de_giro timestamp_ntz, tramo_ventas long"


def day(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def lines(spark):
    when = day("2024-03-01 10:00")
    return spark.createDataFrame([
        ("a", 10.0, 4.0, when, 1, "10000001"), ("a", 10.0, 3.0, when, 2, "10000002"),
        ("a", 12.0, None, when, 2, "1000000x"), ("b", None, 3.0, when, 3, "10999999"),
        ("b", None, -5.0, when, 4, "10999999"), ("c", 5.0, 5.0, None, 1, None),
        (None, 1.0, 7.0, when, 1, None)], LINES)


@pytest.fixture(scope="module")
def listings(spark):
    end = day("2023-05-01")
    return spark.createDataFrame([
        (1, "2022", end, 9), (1, "2023", None, 4), (1, "2023", None, 5), (2, "2023", end, None),
        (2, "x", None, 8), (3, None, None, 2), (3, "n/a", end, 1), (None, "2024", None, 3)], LISTINGS)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_copies_are_dropped_by_a_digest(spark):
    rows = [("a", 0.0, None, "f1"), ("a", -0.0, None, "f2"), ("a", None, "0.0", "f1"), ("a", 1.0, None, "f1")]
    lines = spark.createDataFrame(rows, "ID string, x double, y string, source_file string")
    found = distinct_lines(lines, ["ID", "x"])
    assert sorted(found.collect(), key=str) == sorted([("a", 0.0), ("a", None), ("a", 1.0)], key=str)
    assert dedup_lines(lines).count() == 3


def test_lines_that_differ_in_where_a_value_is_missing_are_no_copies(spark):
    lines = spark.createDataFrame([("a", None, 0.0, "f1"), (None, "a", 0.0, "f1"), ("a", None, -0.0, "f2")],
                                  "ID string, IDItem string, cantidad double, source_file string")
    found = distinct_lines(lines, ["ID", "IDItem"]).collect()
    assert sorted(map(str, map(tuple, found))) == ["('a', None)", "(None, 'a')"]
