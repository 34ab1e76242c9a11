"""Edge-case vectors for the cleaning and parsing expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelake.functions import dates, numbers, regions, rut, text


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(expr(F.col("raw"))).collect()]


RUT_CASES = [
    # raw, body, dv, formatted, valid, join key
    ("76063553-7", 76063553, "7", "76063553-7", True, "76063553"),
    ("76.063.553-7", 76063553, "7", "76063553-7", True, "76063553"),
    ("760635537", 76063553, "7", "76063553-7", True, "760635537"),
    ("76063553K", 76063553, "K", "76063553-K", False, "76063553K"),
    ("76670811-0", 76670811, "0", "76670811-0", True, "76670811"),
    ("invalid", None, None, None, False, "invalid"),
    ("", None, None, None, False, ""),
    (None, None, None, None, False, None),
    ("k", None, "K", None, False, "k"),
    ("6-k", 6, "K", "00006-K", True, "6"),
    ("11111111-1", 11111111, "1", "11111111-1", True, "11111111"),
    ("12K45-6", None, None, None, False, "12K45"),
    (" 50.001.147 - 5\t", 50001147, "5", "50001147-5", True, " 50001147 "),
    ("99999999999999999999-1", None, None, None, False, "99999999999999999999"),
]


def test_rut_parts(spark):
    df = spark.createDataFrame([(c[0],) for c in RUT_CASES], "raw string")
    body, dv = rut.rut_body("raw"), rut.rut_dv("raw")
    got = df.select(body, dv, rut.format_rut(body, dv), rut.is_valid_rut(body, dv),
                    rut.rut_join_key("raw")).collect()
    for case, row in zip(RUT_CASES, got):
        assert tuple(row) == case[1:], case


def brute_force_check_digit(body: int) -> str:
    total, weight = 0, 2
    for ch in reversed(str(body)):
        total += int(ch) * weight
        weight = 2 if weight == 7 else weight + 1
    r = 11 - total % 11
    return {11: "0", 10: "K"}.get(r, str(r))


def test_check_digit_matches_modulo_11(spark):
    bodies = [0, 1, 6, 9, 76063553, 76670811, 11111111, 123456789012345678, 9223372036854775807]
    df = spark.createDataFrame([(b,) for b in bodies], "b long")
    got = [r[0] for r in df.select(rut.expected_dv("b")).collect()]
    assert got == [brute_force_check_digit(b) for b in bodies]


DATE_CASES = [
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("2024-1-5", dt.datetime(2024, 1, 5)),
    ("05-01-2024", dt.datetime(2024, 1, 5)),
    ("05/01/2024", dt.datetime(2024, 1, 5)),
    ("2024/01/05", dt.datetime(2024, 1, 5)),
    ("  2024-01-05\t", dt.datetime(2024, 1, 5)),
    ("2024-01-05T01:02:03", dt.datetime(2024, 1, 5, 1, 2, 3)),
    ("2024-01-05T01:02:03.5", dt.datetime(2024, 1, 5, 1, 2, 3, 500000)),
    ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10)),
    ("2024-01-05 10:00:00.123456", dt.datetime(2024, 1, 5, 10, 0, 0, 123456)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("31/02/2024", None),
    ("2023-02-29", None),
    ("05-01-24", None),
    ("2024-01-05T01:02:03.1234567", None),
    ("2024-01-05T01:02:03Z", None),
    ("2024-01-05T24:00:00", None),
    ("2024-01-05T23:59:60", None),
    ("05-01/2024", None),
    ("NA", None),
    ("", None),
    (None, None),
]


def test_dates(spark):
    got = one_column(spark, [c[0] for c in DATE_CASES], dates.parse_date)
    assert got == [c[1] for c in DATE_CASES]


AMOUNT_CASES = [
    ("596061,6", 596061.6), ("17,5", 17.5), ("0,529", 0.529), ("6e+05", 600000.0),
    ("NA", None), ("-", None), ("1-2", None), ("", None), ("$ 1.234.567", 1234567.0),
    ("1.234,56", 1234.56), ("1.234", 1.234), ("-12.5", -12.5), ("NaN", None), ("s/i", None),
    ("1,2,3", None), ("1E3", 1000.0), ("28.714.853,00", 28714853.0), (" 12 ", 12.0),
]


def test_amounts(spark):
    got = one_column(spark, [c[0] for c in AMOUNT_CASES],
                     lambda c: numbers.parse_amount(text.clean(c)))
    for (raw, want), have in zip(AMOUNT_CASES, got):
        assert (have is None) == (want is None), raw
        if want is not None:
            assert have == pytest.approx(want), raw


INTEGER_CASES = [("1.234", 1234), ("-5", 5), ("abc", None), ("12.0", 12), (" 12", 12),
                 ("12.34", 12), ("na", None), ("NULL", None), (None, None), ("007", 7)]


def test_integers(spark):
    got = one_column(spark, [c[0] for c in INTEGER_CASES], numbers.parse_integer)
    assert got == [c[1] for c in INTEGER_CASES]


CLEAN_CASES = [("none", None), ("n/a", None), ("-", None), ("   ", None), ("\tX\t", "X"),
               ("--", "--"), ("NaN", "NaN"), ("s/i", "s/i"), (" Valor ", "Valor"),
               ("Null", None), ("", None), (None, None)]


def test_clean(spark):
    got = one_column(spark, [c[0] for c in CLEAN_CASES], text.clean)
    assert got == [c[1] for c in CLEAN_CASES]


def test_clean_is_idempotent(spark):
    values = [c[0] for c in CLEAN_CASES] + ["  a b  ", "N/A ", "x "]
    once = one_column(spark, values, text.clean)
    twice = one_column(spark, values, lambda c: text.clean(text.clean(c)))
    assert once == twice


REGION_CASES = [("rm", "METROPOLITANA"), ("Región de Ñuble", "NUBLE"),
                ("Valparaíso", "VALPARAÍSO"), (None, None), ("METROPOLITANA", "METROPOLITANA"),
                (" los lagos\t", "LOS LAGOS"), ("NA", None),
                ("REGIÓN DEL LIBERTADOR GENERAL BERNARDO OHIGGINS", "OHIGGINS"),
                # decomposed accent (made up for this test): no alias matches it
                ("Regio\u0301n de Atacama", "REGIO\u0301N DE ATACAMA")]


def test_regions(spark):
    got = one_column(spark, [c[0] for c in REGION_CASES], regions.standardize_region)
    assert got == [c[1] for c in REGION_CASES]


def test_alias_table_has_35_unique_aliases(spark):
    aliases = regions.region_aliases()
    assert len(aliases) == 35
    assert len({a for a, _ in aliases}) == 35
    assert regions.alias_table(spark).count() == 35


def test_staged_typing_equals_single_expressions(spark):
    from procurelake.functions.typing import type_table

    values = ([c[0] for c in DATE_CASES] + [c[0] for c in AMOUNT_CASES]
              + [c[0] for c in INTEGER_CASES] + [c[0] for c in RUT_CASES] + ["  7  ", "0012"])
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    staged = type_table(df, [("d", "raw", "date"), ("a", "raw", "amount"), ("i", "raw", "integer"),
                             ("p", "raw", "plain_long"), ("b", "raw", "rut_body"),
                             ("v", "raw", "rut_dv"), ("t", "raw", "text")]).collect()
    raw = F.col("raw")
    single = df.select(
        dates.parse_date(text.clean(raw)), numbers.parse_amount(text.clean(raw)),
        numbers.parse_integer(raw), numbers.parse_plain_long(raw), rut.rut_body(raw),
        rut.rut_dv(raw), text.clean(raw)).collect()
    assert [tuple(r) for r in staged] == [tuple(r) for r in single]


def test_legacy_rules_reproduce_the_original_outputs(spark):
    from procurelake.functions import legacy

    bodies = spark.createDataFrame([(76063553, "7"), (76670811, "0"), (6, "K"), (11111111, "1")],
                                   "b long, dv string")
    got = bodies.select(legacy.expected_dv_left_to_right("b"),
                        legacy.is_valid_rut_left_to_right("b", "dv")).collect()
    assert [tuple(r) for r in got] == [("9", False), ("2", False), ("K", True), ("1", True)]

    amounts = [("596061,6", 5960616.0), ("17,5", 175.0), ("0,529", 529.0), ("6e+05", 605.0),
               ("NA", None), ("-", None), ("1-2", None), ("", None), ("$ 1.234.567", None),
               ("1.234,56", 1.23456), ("1.234", 1.234), ("-12.5", -12.5)]
    got = one_column(spark, [a for a, _ in amounts], legacy.parse_amount_digits)
    for (raw, want), have in zip(amounts, got):
        assert (have is None) == (want is None), raw
        if want is not None:
            assert have == pytest.approx(want), raw

    ints = [("1.234", 1234), ("-5", 5), ("abc", None), ("12.0", 120)]
    assert one_column(spark, [i for i, _ in ints], legacy.parse_integer_digits) == [w for _, w in ints]

    dates_ = [("2024-01-05 10:00:00", None), ("2024-01-05T10:00:00", dt.datetime(2024, 1, 5, 10)),
              ("05/01/2024", dt.datetime(2024, 1, 5))]
    assert one_column(spark, [d for d, _ in dates_], legacy.parse_date_without_space_times) == [
        w for _, w in dates_]


def test_legacy_region_rows_duplicate_canonical_names(spark):
    from procurelake.functions import legacy

    df = spark.createDataFrame([(1, "METROPOLITANA"), (2, "Tarapaca"), (3, "rm"),
                                (4, "ARICA Y PARINACOTA"), (5, "Valparaíso"), (6, None)],
                               "id int, raw string")
    rows = legacy.standardize_region_rows(df, "raw").collect()
    counts = {}
    for r in rows:
        counts[r["id"]] = counts.get(r["id"], 0) + 1
    assert counts == {1: 6, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1}
    assert {r["region"] for r in rows if r["id"] == 1} == {"METROPOLITANA"}
    assert [r["region"] for r in rows if r["id"] == 5] == ["VALPARAÍSO"]
    assert [r["region"] for r in rows if r["id"] == 6] == [None]


def test_tax_ids_before_a_line_break_are_typed(spark):
    from procurelake.functions.typing import type_table
    raw = spark.createDataFrame([("76.123.456-7\n",), ("76123456-K",)], "rut string")
    typed = type_table(raw, [("body", "rut", "rut_body"), ("dv", "rut", "rut_dv")])
    assert sorted(map(tuple, typed.collect())) == [(76123456, "7"), (76123456, "K")]
