"""Ids padded with any white space come out clean, only whole digits count as an id, and dates are read strictly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from renewlens.functions.dates import parse_dmy, parse_mdy, parse_mdyy
from renewlens.functions.text import clean_text, is_digit_id


def test_surrounding_white_space_goes(spark):
    rows = spark.createDataFrame([("\t000123456\n",), (" a b\r\n",), ("\t \n",), (None,)], "id string")
    assert [r[0] for r in rows.select(clean_text("id")).collect()] == ["000123456", "a b", None, None]


def test_a_line_feed_is_no_digit(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("",), (None,)], "id string")
    assert [r[0] for r in rows.select(is_digit_id(F.col("id"))).collect()] == [True, False, False, False]


def test_dates_are_read_from_the_start_of_a_text(spark):
    texts = ["7/5/2019 0:00", "\t07/05/2019\nx", "2/29/2020", "2/30/2019", "13/1/2019", "0/1/2019", "2019-07-05", "7/5/19", "N/A", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d string")
    july, leap = dt.date(2019, 7, 5), dt.date(2020, 2, 29)
    assert [r[0] for r in rows.select(parse_mdy("d")).collect()] == [july, july, leap, *[None] * 8]
    day_first = [dt.date(2019, 5, 7)] * 2 + [None] * 2 + [dt.date(2019, 1, 13)] + [None] * 6
    assert [r[0] for r in rows.select(parse_dmy("d")).collect()] == day_first


def test_years_of_two_digits_lie_around_2000(spark):
    texts = ["1/2/68", " 1/2/69 9:00", "2/29/72", "2/29/00", "2/29/99", "1/2/2019", "1/2/9", "x1/2/19", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d string")
    known = [dt.date(2068, 1, 2), dt.date(1969, 1, 2), dt.date(1972, 2, 29), dt.date(2000, 2, 29)]
    assert [r[0] for r in rows.select(parse_mdyy("d")).collect()] == [*known, *[None] * 5]
