"""Jobs about the products of the invoice lines: what sells together, which
purchase a return belongs to, and how much will sell next.

They follow the conventions of ``tablekit.plans.retail``.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalar import parse_invoice_day, parse_invoice_time, ratio
from tablekit.operators import itemsets, ordered
from tablekit.plans.retail import _AMOUNT_SQL, CLEAN_LINES_SQL, _CLEAN_WHERE_SQL, clean_sales
from tablekit.sources.tables import INVOICE_COLUMNS, load_table


def products_bought_together(spark: SparkSession, root: str,
                             min_support: str | Fraction = "0.01") -> DataFrame:
    """Pairs of products that share an invoice often, with support, confidence and lift.

    ``min_support`` is the smallest share of all invoices with clean lines that
    must hold both."""
    pairs = itemsets.frequent_pairs(clean_sales(load_table(spark, root, "invoice_lines")),
                                    "invoice", "stock_code", min_support)
    both = F.col("both")
    return pairs.select(
        F.col("item_a").alias("stock_code_a"), F.col("item_b").alias("stock_code_b"),
        both.alias("invoices_both"), F.col("with_a").alias("invoices_a"), F.col("with_b").alias("invoices_b"),
        ratio(both, "baskets").alias("support"), ratio(both, "with_a").alias("confidence_ab"),
        ratio(both, "with_b").alias("confidence_ba"),
        ratio(both * F.col("baskets"), F.col("with_a") * F.col("with_b")).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT invoice, stock_code FROM invoice_lines WHERE {_CLEAN_WHERE_SQL}),
n AS (SELECT count(DISTINCT invoice) AS n FROM i),
s AS (SELECT stock_code, count(*) AS c FROM i GROUP BY stock_code),
p AS (SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS invoices_both
      FROM i a JOIN i b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT stock_code_a, stock_code_b, invoices_both, a.c AS invoices_a, b.c AS invoices_b,
       invoices_both / n AS support, invoices_both / a.c AS confidence_ab,
       invoices_both / b.c AS confidence_ba, invoices_both * n / (a.c * b.c) AS lift
FROM p JOIN s a ON a.stock_code = stock_code_a JOIN s b ON b.stock_code = stock_code_b, n
WHERE 100 * invoices_both >= n
"""


def returns_with_purchases(lines: DataFrame) -> DataFrame:
    """Each returned line of a customer with the invoice of the customer's latest
    purchase of the same product up to that time, and the days in between. One
    purchase may serve several returns; quantity and price need not agree."""
    keys = ["customer_id", "stock_code"]
    returned = lines.where((F.col("quantity") < 0) & F.col("customer_id").isNotNull())
    # few products come back, so most purchases go before their time is read
    wanted = clean_sales(lines).join(returned.select(*keys).distinct(), keys, "left_semi").groupBy(
        *keys, "invoice_date").agg(F.min("invoice").alias("purchase_invoice"))
    bought = wanted.withColumn("_at", parse_invoice_time("invoice_date")).withColumn(
        "_bought", F.to_date("_at"))
    matched = ordered.as_of_join(returned.withColumn("_at", parse_invoice_time("invoice_date")), bought,
                                 keys, "_at", ["purchase_invoice", "_bought"])
    return matched.select(*lines.columns, "purchase_invoice",
                          F.datediff(F.to_date("_at"), "_bought").alias("days_to_return"))


def returns_matched_to_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the product."""
    return returns_with_purchases(load_table(spark, root, "invoice_lines"))


_TIME_SQL = "strptime(invoice_date, '%m/%d/%Y %H:%M')"
RETURNS_MATCHED_TO_PURCHASES_SQL = f"""
WITH r AS (SELECT *, {_TIME_SQL} AS t FROM invoice_lines WHERE quantity < 0 AND customer_id IS NOT NULL),
p AS (SELECT customer_id, stock_code, {_TIME_SQL} AS t, min(invoice) AS purchase_invoice
      FROM invoice_lines WHERE {_CLEAN_WHERE_SQL} GROUP BY ALL)
SELECT {", ".join("r." + c for c in INVOICE_COLUMNS)}, purchase_invoice,
       CAST(CAST(r.t AS DATE) - CAST(p.t AS DATE) AS INTEGER) AS days_to_return
FROM r ASOF LEFT JOIN p ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code AND r.t >= p.t
"""


def demand_forecast(lines: DataFrame, as_of: dt.date, weeks: int = 4, learn_weeks: int = 12) -> DataFrame:
    """Units of each product expected in each of the ``weeks`` after ``as_of``,
    and those sold.

    A product is expected to go on as in the last ``learn_weeks`` weeks, where each
    week counts for a fifth more than the week before it. Only products sold up
    to ``as_of`` appear."""
    sold = clean_sales(lines).groupBy("stock_code", "invoice_date").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"))
    daily = sold.withColumn("ahead", F.datediff(parse_invoice_day("invoice_date"), F.lit(as_of)))
    # week 0 starts on the day after ``as_of``; week -1 ends on it
    week = F.floor((F.col("ahead") - 1) / 7)
    weights = [1.2 ** -k for k in range(learn_weeks)]
    usual = F.when(week.between(-learn_weeks, -1), F.pow(F.lit(1.2), week + 1) * F.col("units"))
    per_product = daily.groupBy("stock_code").agg(
        F.bool_or(F.col("ahead") <= 0).alias("known"),
        (F.coalesce(F.sum(usual), F.lit(0.0)) / sum(weights)).alias("forecast_units"),
        F.array(*[F.coalesce(F.sum(F.when(week == k, F.col("units"))), F.lit(0)) for k in range(weeks)])
        .alias("actual"))
    return per_product.where("known").select(
        "stock_code", "forecast_units", F.posexplode("actual").alias("week", "actual_units"),
    ).select("stock_code", F.date_add(F.lit(as_of), 1 + 7 * F.col("week")).alias("week_start"),
             "forecast_units", "actual_units")


def product_demand_forecast(spark: SparkSession, root: str,
                            as_of: dt.date = dt.date(2011, 11, 12)) -> DataFrame:
    """Units each product will sell in each of the next four weeks, and did sell."""
    return demand_forecast(load_table(spark, root, "invoice_lines"), as_of)
