"""Input text that differs from the usual export."""

import datetime

import pytest
from pyspark.sql import functions as F

from tablekit.functions.scalar import parse_invoice_day, parse_thresholds
from tablekit.sources.files import read_csv


def test_invoice_times_need_no_zero_padding(spark):
    row = spark.createDataFrame([("12/1/2010 7:5",)], "t string").select(parse_invoice_day("t")).first()
    assert row[0] == datetime.date(2010, 12, 1)


@pytest.mark.parametrize(("text", "expected"), [
    ("[50, 100.5]", [50.0, 100.5]), ("[]", []), ("[50, 100] x", None), ('["NaN"]', None),
    ("[1, null]", None), ("5", None), ("", None), (None, None), (" [ -1e3 ] ", [-1000.0])])
def test_only_whole_lists_of_numbers_are_thresholds(spark, text, expected):
    assert spark.range(1).select(parse_thresholds(F.lit(text).cast("string"))).first()[0] == expected


def test_files_with_another_header_order_fail(spark, scratch):
    for name, lines in (("a.csv", "first,last\n1,2\n"), ("b.csv", "last,first\n2,1\n")):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(lines)
    assert read_csv(spark, f"{scratch}/a.csv", "last int, first int").first() == (2, 1)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, scratch, "first int, last int").collect()
