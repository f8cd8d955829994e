"""Reports over a few invoice lines and heroes with answers worked out by hand."""

import pytest

from tablekit.plans import heroes, retail
from tablekit.sources.tables import INVOICE_LINES_SCHEMA

# Invoice lines made up for the test.
LINES = [
    ("1", "mug", "RED MUG", 2, "1/2/2011 9:00", 1.5, 5, "A"),
    ("1", "mug", "RED MUG", 2, "1/2/2011 9:00", 1.5, 5, "A"),
    ("2", "mug", "RED MUG ", 1, "1/3/2011 9:00", 10.0, 5, "B"),
    ("3", "pen", "PEN", 4, "1/4/2011 9:00", 1.5, 6, "A"),
    ("4", "pen", None, 1, "1/5/2011 9:00", 0.25, 7, "A"),
    ("c5", "pen", "PEN", -4, "1/5/2011 9:00", 1.5, 6, "A"),
    ("C5", "pen", "PEN", -1, "1/5/2011 9:00", 1.5, 6, "A"),
    ("6", "pen", None, 9, "1/6/2011 9:00", 1.0, None, None),
    ("6", "pen", None, 9, "1/6/2011 9:00", 1.0, None, None),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(LINES, INVOICE_LINES_SCHEMA).write.parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repeated_and_distinct_lines(spark, root):
    repeated = retail.repeated_invoice_lines(spark, root)
    assert rows(repeated, "invoice", "customer_id", "copies") == [("1", 5, 2), ("6", None, 2)]
    assert retail.distinct_invoice_lines(spark, root).count() == 7


def test_lines_are_shuffled_once_and_grouped_after_it(spark, root, capsys):
    for report in (retail.repeated_invoice_lines, retail.distinct_invoice_lines):
        report(spark, root).explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1
        assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_description_variants(spark, root):
    assert rows(retail.stock_description_variants(spark, root), "stock_code", "description", "lines") == [
        ("mug", "RED MUG ", 1), ("mug", "RED MUG", 2)]


def test_cancellation_rate(spark, root):
    report = retail.cancellation_rate_by_country(spark, root)
    assert rows(report, "country", "invoices", "cancelled_invoices", "cancel_rate") == [
        ("A", 5, 2, 0.4), ("B", 1, 0, 0.0), (None, 1, 0, 0.0)]


def test_customers_in_several_countries(spark, root):
    assert rows(retail.customers_in_several_countries(spark, root), "customer_id", "countries", "lines") == [
        (5, 2, 3)]


def test_top_customers_and_products(spark, root):
    customers = retail.top_customers_by_sales(spark, root)
    assert rows(customers, "rank", "customer_id", "sales") == [(1, 5, 16.0), (2, 6, 6.0), (3, 7, 0.25)]
    products = retail.top_products_by_sales(spark, root)
    assert rows(products, "rank", "stock_code", "sales") == [(1, "mug", 16.0), (2, "pen", 6.25)]


def test_distinct_profile_counts_values_not_nulls(spark, root):
    assert tuple(retail.invoice_distinct_profile(spark, root).first()) == (7, 2, 3, 6, 5, 4, 3, 2)


def test_measure_outliers(spark, tmp_path):
    # fences of weights 1..8 are those of quartiles; 100 lies beyond, -99 is unknown
    sheets = [(i, float(i), 10.0) for i in range(1, 9)] + [(9, 100.0, -99.0), (10, None, 10.0)]
    table = spark.createDataFrame(sheets, "hero_id long, weight double, height double")
    table.write.parquet(f"{tmp_path}/heroes.parquet")
    found = rows(heroes.hero_measure_outliers(spark, str(tmp_path)), "hero_id", "weight_out", "height_out")
    assert found == sorted([(i, False, False) for i in range(1, 9)] + [(9, True, None), (10, None, False)], key=repr)
