"""Deliveries loaded into the stored monthly sales. All invoice lines are made up
for the test."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

from tablekit.plans.restatement import load_delivery, sales_restatement
from tablekit.sources import INVOICE_LINES_SCHEMA

JANUARY, FEBRUARY, MARCH = (dt.date(2011, m, 1) for m in (1, 2, 3))


@pytest.fixture()
def load(spark, scratch):
    def run(delivery, *rows):
        lines = [(invoice, "A", "x", quantity, when, 2.5, customer, country)
                 for invoice, quantity, when, customer, country in rows]
        return load_delivery(spark, scratch, delivery, spark.createDataFrame(lines, INVOICE_LINES_SCHEMA))

    run.result = lambda: {(r.country, r.month): tuple(r)[2:] for r in sales_restatement(spark, scratch).collect()}
    return run


def test_late_lines_revise_the_month_of_their_sale(load):
    first = ("1", 2, "1/5/2011 9:00", 7, "K"), ("1", 2, "1/5/2011 9:00", 7, "K"), ("2", 4, "1/31/2011 23:59", 7, "L")
    assert load(JANUARY, *first) == [JANUARY]
    assert load.result() == {("K", JANUARY): (10.0, 10.0, 0, 0.0), ("L", JANUARY): (10.0, 10.0, 0, 0.0)}
    second = [("3", 2, "1/20/2011 9:00", 8, "K"), ("3", 4, "1/20/2011 9:00", 8, "K"),
              ("4", 4, "2/1/2011 0:00", 8, "K"), ("5", 4, "1/2/2011 9:00", 8, "M"),
              ("6", -4, "1/2/2011 9:00", 8, "K"), ("7", 4, "1/2/2011 9:00", None, "K")]
    expected = {("K", JANUARY): (10.0, 25.0, 1, 1.5), ("L", JANUARY): (10.0, 10.0, 0, 0.0),
                ("M", JANUARY): (0.0, 10.0, 1, None), ("K", FEBRUARY): (10.0, 10.0, 0, 0.0)}
    assert load(dt.date(2011, 2, 28), *second) == [JANUARY, FEBRUARY]
    assert load.result() == expected
    # a delivery that is loaded again, also out of order, changes nothing
    load(dt.date(2011, 2, 28), *second)
    load(JANUARY, *first)
    assert load.result() == expected


def test_a_corrected_delivery_replaces_the_first(load):
    load(JANUARY, ("1", 2, "1/5/2011 9:00", 7, "K"))
    load(MARCH, ("2", 2, "2/5/2011 9:00", 7, "K"))
    assert load(MARCH, ("2", 2, "3/5/2011 9:00", 7, "K")) == [FEBRUARY, MARCH]
    assert load.result() == {("K", JANUARY): (5.0, 5.0, 0, 0.0), ("K", MARCH): (5.0, 5.0, 0, 0.0)}


def test_only_months_of_the_delivery_are_written(load, spark, scratch):
    load(JANUARY, ("1", 2, "1/5/2011 9:00", 7, "K"))
    load(FEBRUARY, ("2", 2, "2/5/2011 9:00", 7, "K"))
    assert load(MARCH) == []
    written = spark.read.parquet(f"{scratch}/rows").select("load", "month").distinct().collect()
    assert sorted(r.month for r in written) == [JANUARY, FEBRUARY]


def test_stored_months_are_packed_tightly(load, scratch):
    load(JANUARY, ("1", 2, "1/5/2011 9:00", 7, "K"))
    files = glob.glob(f"{scratch}/rows/load=*/month=*/*.parquet")
    assert [pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files] == ["ZSTD"]


def test_nothing_loaded(spark, scratch):
    assert sales_restatement(spark, scratch).count() == 0
