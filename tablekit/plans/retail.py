"""Jobs over the invoice lines of an online retailer (``invoice_lines``):
cleaning, profiles and country, customer and product reports.

A line is *clean* when it names a customer and has a positive quantity and a
positive price; returns and free lines are dropped, never netted. A line's
day is the calendar date of its month-first time text. Money is multiplied
and summed exactly in whole ten-thousandths and handed out as doubles, so
totals do not depend on partitioning.

Distinct counts are planned as two-level aggregations where that helps: lines
are first reduced to one row per (group, invoice[, customer]) with map-side
combining, so a country holding most of the lines, or a wholesaler holding a
tenth of them, is merged next to the data before anything crosses the
network, and the distinct counts then run over far fewer rows.

Each job has a ``*_SQL`` constant beside it that states the same result in
plain SQL; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablekit.functions.scalar import (
    days_between,
    growth_rate,
    line_amount,
    money,
    parse_invoice_day,
    ratio,
)
from tablekit.operators import distribution, features, profile, relational
from tablekit.operators.relational import date_range_condition
from tablekit.sources.files import read_csv
from tablekit.sources.tables import INVOICE_COLUMNS, INVOICE_LINES_SCHEMA, load_table

# The reporting calendar: the day reports are read on, the basket-size year,
# and the previous and current six-month periods compared for growth.
AS_OF = dt.date(2011, 12, 10)
BASKET_YEAR = 2010
PREVIOUS_PERIOD = (dt.date(2010, 12, 10), dt.date(2011, 6, 9))
CURRENT_PERIOD = (dt.date(2011, 6, 10), dt.date(2011, 12, 10))
# Trailing windows of the weekly monitor, in weeks, all ending on the as-of day.
MONITOR_WEEKS = (1, 2, 4)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "invoice_lines")


# ---------------------------------------------------------------- cleaning


def clean_condition() -> Column:
    """A usable sale: a customer, quantity > 0 and price > 0."""
    return F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0)


def clean_sales(lines: DataFrame) -> DataFrame:
    """Keep lines with a customer, a positive quantity and a positive price.
    Repeated lines stay; returns are dropped, not netted."""
    return lines.filter(clean_condition())


def with_day_and_amount(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Add ``invoice_day`` (calendar day of ``invoice_date``; unparsable text
    raises with ``strict``) and ``amount`` (exact quantity * price in
    ten-thousandths)."""
    return lines.withColumns({
        "invoice_day": parse_invoice_day("invoice_date", strict=strict),
        "amount": line_amount("quantity", "price"),
    })


def prepared_sales(lines: DataFrame) -> DataFrame:
    """Clean lines with their day, exact amount and ``lines`` = 1.

    The reports below accept these rows or the reduced rows of
    ``invoice_sales``: both carry country, invoice, customer_id,
    invoice_day, amount and a ``lines`` count.
    """
    return with_day_and_amount(clean_sales(lines)).withColumn("lines", F.lit(1).cast("long"))


def invoice_sales(lines: DataFrame) -> DataFrame:
    """Clean lines reduced to one row per (country, invoice, customer, time
    text) with the exact amount and number of lines, and the day parsed once
    per reduced row.

    An invoice has many lines but one time, so the reduction (combined on the
    map side before the shuffle) cuts the rows to about one per invoice and
    the date text is parsed that many times instead of once per line. Every
    distinct time text is still parsed, so unparsable text still fails.
    """
    reduced = clean_sales(lines).groupBy("country", "invoice", "customer_id", "invoice_date").agg(
        F.sum(line_amount("quantity", "price")).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )
    return reduced.withColumn("invoice_day", parse_invoice_day("invoice_date"))


def invalid_sales(lines: DataFrame) -> DataFrame:
    """Lines with quantity <= 0 or price <= 0, with a flag for each reason;
    the invoice prefix plays no part."""
    q_bad = F.col("quantity") <= 0
    p_bad = F.col("price") <= 0
    return lines.filter(q_bad | p_bad).withColumns({
        "non_positive_quantity": F.coalesce(q_bad, F.lit(False)),
        "non_positive_price": F.coalesce(p_bad, F.lit(False)),
    })


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """One row: rows before cleaning, rows kept and rows removed, in one scan."""
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(clean_condition()).alias("rows_after")
    )
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


_DAY_SQL = "CAST(strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE)"
_AMOUNT_SQL = "quantity * CAST(price AS DECIMAL(18,4))"
_CLEAN_WHERE_SQL = "customer_id IS NOT NULL AND quantity > 0 AND price > 0"
CLEAN_LINES_SQL = (
    f"SELECT *, {_DAY_SQL} AS invoice_day, {_AMOUNT_SQL} AS amount "
    f"FROM invoice_lines WHERE {_CLEAN_WHERE_SQL}"
)
_COLS_SQL = ", ".join(INVOICE_COLUMNS)


def invalid_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with quantity <= 0 or price <= 0, flagged by reason."""
    return invalid_sales(_lines(spark, root))


INVALID_INVOICE_LINES_SQL = (
    "SELECT *, quantity <= 0 AS non_positive_quantity, price <= 0 AS non_positive_price "
    "FROM invoice_lines WHERE quantity <= 0 OR price <= 0"
)


def cleaning_audit_of_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rows before cleaning, after cleaning and removed by it."""
    return cleaning_audit(_lines(spark, root))


CLEANING_AUDIT_SQL = (
    f"SELECT count(*) AS rows_before, count(*) FILTER (WHERE {_CLEAN_WHERE_SQL}) AS rows_after, "
    f"count(*) - count(*) FILTER (WHERE {_CLEAN_WHERE_SQL}) AS rows_removed FROM invoice_lines"
)


def read_invoice_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines from CSV files with a header row, typed by the
    declared schema and matched to the header by name."""
    return read_csv(spark, path, INVOICE_LINES_SCHEMA)


# ---------------------------------------------------------------- profiles


def invoice_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: NULL count of every raw column."""
    return profile.null_profile(_lines(spark, root), list(INVOICE_COLUMNS))


INVOICE_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in INVOICE_COLUMNS
) + " FROM invoice_lines"


def invoice_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: exact distinct non-NULL count of every raw column."""
    return profile.distinct_profile(_lines(spark, root), list(INVOICE_COLUMNS))


INVOICE_DISTINCT_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(DISTINCT {c}) AS {c}" for c in INVOICE_COLUMNS
) + " FROM invoice_lines"


def _equal_together(lines: DataFrame) -> DataFrame:
    """``lines`` with equal ones in one partition. Few lines repeat, so grouping
    them before the shuffle would only fill memory and spill. The price is left
    out because grouping changes it (-0.0 to 0.0), which would shuffle again."""
    return lines.repartition(*[c for c in INVOICE_COLUMNS if c != "price"])


def repeated_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rows occurring at least twice with all eight columns equal (NULL equal
    to NULL), with their number of copies."""
    counted = _equal_together(_lines(spark, root)).groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


REPEATED_INVOICE_LINES_SQL = (
    f"SELECT {_COLS_SQL}, count(*) AS copies FROM invoice_lines "
    f"GROUP BY ALL HAVING count(*) >= 2"
)


def distinct_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """One copy of every distinct raw row."""
    return _equal_together(_lines(spark, root)).distinct()


DISTINCT_INVOICE_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"


def stock_description_variants(spark: SparkSession, root: str) -> DataFrame:
    """(stock code, description) pairs with their line counts, for codes sold
    under at least two distinct non-NULL description texts."""
    pairs = (
        _lines(spark, root)
        .where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    several = pairs.groupBy("stock_code").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= 2)
    return pairs.join(several, "stock_code", "left_semi")


STOCK_DESCRIPTION_VARIANTS_SQL = """
WITH p AS (SELECT stock_code, description, count(*) AS lines FROM invoice_lines
           WHERE description IS NOT NULL GROUP BY stock_code, description)
SELECT stock_code, description, lines FROM p
WHERE stock_code IN (SELECT stock_code FROM p GROUP BY stock_code HAVING count(*) >= 2)
"""


def cancellation_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: distinct invoices, distinct cancelled invoices (number
    starting with C or c) and their ratio, over all raw lines."""
    invoices = _lines(spark, root).select("country", "invoice").distinct()
    cancelled = F.upper(F.substring("invoice", 1, 1)) == F.lit("C")
    per_country = invoices.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if(cancelled).alias("cancelled_invoices")
    )
    return per_country.withColumn("cancel_rate", ratio("cancelled_invoices", "invoices"))


CANCELLATION_RATE_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT invoice) AS invoices,
       count(DISTINCT invoice) FILTER (WHERE upper(substr(invoice, 1, 1)) = 'C') AS cancelled_invoices,
       count(DISTINCT invoice) FILTER (WHERE upper(substr(invoice, 1, 1)) = 'C')
         / count(DISTINCT invoice) AS cancel_rate
FROM invoice_lines GROUP BY country
"""


def country_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per country over all raw lines, whatever the customer: units and exact
    value sold (positive quantity, positive price) and returned (negative
    quantity; value counted where the price is positive), and the returned
    share of each. Zero sales give a NULL share."""
    lines = _lines(spark, root)
    q, p = F.col("quantity"), F.col("price")
    sold, returned = q > 0, q < 0
    per_country = lines.groupBy("country").agg(
        F.coalesce(F.sum(F.when(sold, q.cast("long"))), F.lit(0)).alias("sold_units"),
        F.coalesce(F.sum(F.when(returned, -q.cast("long"))), F.lit(0)).alias("returned_units"),
        F.coalesce(F.sum(F.when(sold & (p > 0), line_amount(q, p))), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(returned & (p > 0), -line_amount(q, p))), F.lit(0)).alias("back"),
    )
    return per_country.select(
        "country", "sold_units", "returned_units",
        ratio("returned_units", "sold_units").alias("unit_return_rate"),
        money(F.col("sold")).alias("sold_value"),
        money(F.col("back")).alias("returned_value"),
        F.try_divide(money(F.col("back")), money(F.col("sold"))).alias("value_return_rate"),
    )


COUNTRY_RETURN_RATE_SQL = f"""
WITH s AS (
  SELECT country,
         CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
         CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
         CAST(coalesce(sum({_AMOUNT_SQL}) FILTER (WHERE quantity > 0 AND price > 0), 0) AS DOUBLE)
           AS sold_value,
         CAST(coalesce(-sum({_AMOUNT_SQL}) FILTER (WHERE quantity < 0 AND price > 0), 0) AS DOUBLE)
           AS returned_value
  FROM invoice_lines GROUP BY country)
SELECT country, sold_units, returned_units,
       CASE WHEN sold_units = 0 THEN NULL ELSE returned_units / sold_units END AS unit_return_rate,
       sold_value, returned_value,
       CASE WHEN sold_value = 0 THEN NULL ELSE returned_value / sold_value END AS value_return_rate
FROM s
"""


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice over all raw lines: earliest day, smallest country,
    lines, units, exact amount, distinct customers and the cancellation mark."""
    reduced = _lines(spark, root).groupBy("invoice", "invoice_date", "country", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(line_amount("quantity", "price")).alias("amount"),
    )
    dated = reduced.withColumn("invoice_day", parse_invoice_day("invoice_date"))
    per_invoice = dated.groupBy("invoice").agg(
        F.min("invoice_day").alias("invoice_day"),
        F.min("country").alias("country"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        money(F.sum("amount")).alias("amount"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return per_invoice.withColumn(
        "cancelled", F.upper(F.substring("invoice", 1, 1)) == F.lit("C")
    )


INVOICE_TOTALS_SQL = f"""
SELECT invoice, min({_DAY_SQL}) AS invoice_day, min(country) AS country, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS amount,
       count(DISTINCT customer_id) AS customers, upper(substr(invoice, 1, 1)) = 'C' AS cancelled
FROM invoice_lines GROUP BY invoice
"""


# ---------------------------------------------------------------- country reports


def _sales_measures(keys: Sequence[str], sales: DataFrame) -> DataFrame:
    """Per group: exact sales, distinct invoices and basket = sales / invoices."""
    per_group = sales.groupBy(*keys).agg(
        money(F.sum("amount")).alias("sales"), F.count_distinct("invoice").alias("invoices")
    )
    return per_group.withColumn("basket_size", ratio("sales", "invoices"))


def basket_size(sales: DataFrame, year: int = BASKET_YEAR, by: str = "country") -> DataFrame:
    """For one calendar year: sales, distinct invoices and basket size per
    group, largest basket first. ``sales`` are prepared clean lines."""
    in_year = relational.filter_year(sales, "invoice_day", year)
    return _sales_measures([by], in_year).orderBy(F.desc("basket_size"))


def basket_size_by_country_2010(spark: SparkSession, root: str) -> DataFrame:
    """Average basket size per country in 2010, largest first."""
    return basket_size(prepared_sales(_lines(spark, root)), BASKET_YEAR)


BASKET_SIZE_BY_COUNTRY_2010_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT country, CAST(sum(amount) AS DOUBLE) AS sales, count(DISTINCT invoice) AS invoices,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT invoice) AS basket_size
FROM c WHERE invoice_day BETWEEN DATE '2010-01-01' AND DATE '2010-12-31'
GROUP BY country ORDER BY basket_size DESC
"""


def period_metrics(sales: DataFrame, start, end, by: str = "country") -> DataFrame:
    """Sales, distinct invoices and basket size per group over the days from
    ``start`` to ``end`` inclusive."""
    in_range = relational.filter_date_range(sales, "invoice_day", start, end)
    return _sales_measures([by], in_range)


def country_period_metrics(spark: SparkSession, root: str, start=CURRENT_PERIOD[0],
                           end=CURRENT_PERIOD[1]) -> DataFrame:
    """Per-country sales, invoices and basket size over one inclusive range,
    by default the last six months."""
    return period_metrics(prepared_sales(_lines(spark, root)), start, end)


COUNTRY_PERIOD_METRICS_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT country, CAST(sum(amount) AS DOUBLE) AS sales, count(DISTINCT invoice) AS invoices,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT invoice) AS basket_size
FROM c WHERE invoice_day BETWEEN DATE '2011-06-10' AND DATE '2011-12-10'
GROUP BY country
"""


def period_growth(sales: DataFrame, previous=PREVIOUS_PERIOD, current=CURRENT_PERIOD,
                  by: str = "country", rank_by: str = "sales_growth") -> DataFrame:
    """Growth of sales and basket size between two inclusive date ranges, per
    group, in one scan. Groups need clean lines in both ranges and previous
    sales above 0; ranked descending by ``rank_by``."""
    in_prev = date_range_condition("invoice_day", *previous)
    in_cur = date_range_condition("invoice_day", *current)
    per_invoice = (
        sales.where(in_prev | in_cur)
        .groupBy(by, "invoice")
        .agg(
            F.sum(F.when(in_prev, F.col("amount"))).alias("p_amount"),
            F.bool_or(in_prev).alias("p_seen"),
            F.sum(F.when(in_cur, F.col("amount"))).alias("c_amount"),
            F.bool_or(in_cur).alias("c_seen"),
        )
    )
    per_group = per_invoice.groupBy(by).agg(
        money(F.sum("p_amount")).alias("previous_sales"),
        F.count_if("p_seen").alias("previous_invoices"),
        money(F.sum("c_amount")).alias("current_sales"),
        F.count_if("c_seen").alias("current_invoices"),
    )
    both = per_group.where(
        F.col(by).isNotNull()
        & (F.col("previous_invoices") > 0)
        & (F.col("current_invoices") > 0)
        & (F.col("previous_sales") > 0)
    )
    measured = both.withColumns({
        "previous_basket": ratio("previous_sales", "previous_invoices"),
        "current_basket": ratio("current_sales", "current_invoices"),
    })
    grown = measured.withColumns({
        "sales_growth": growth_rate("current_sales", "previous_sales"),
        "basket_growth": growth_rate("current_basket", "previous_basket"),
    })
    return grown.select(
        by, "previous_sales", "previous_invoices", "previous_basket",
        "current_sales", "current_invoices", "current_basket", "sales_growth", "basket_growth",
    ).orderBy(F.desc(rank_by))


def country_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per country, growth of sales and basket size from the previous six
    months to the last six months, ranked by sales growth."""
    return period_growth(prepared_sales(_lines(spark, root)))


COUNTRY_SALES_GROWTH_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
p AS (SELECT country, CAST(sum(amount) AS DOUBLE) AS s, count(DISTINCT invoice) AS i FROM c
      WHERE invoice_day BETWEEN DATE '2010-12-10' AND DATE '2011-06-09' GROUP BY country),
q AS (SELECT country, CAST(sum(amount) AS DOUBLE) AS s, count(DISTINCT invoice) AS i FROM c
      WHERE invoice_day BETWEEN DATE '2011-06-10' AND DATE '2011-12-10' GROUP BY country)
SELECT p.country, p.s AS previous_sales, p.i AS previous_invoices, p.s / p.i AS previous_basket,
       q.s AS current_sales, q.i AS current_invoices, q.s / q.i AS current_basket,
       (q.s - p.s) / p.s AS sales_growth,
       (q.s / q.i - p.s / p.i) / (p.s / p.i) AS basket_growth
FROM p JOIN q ON p.country = q.country WHERE p.s > 0
ORDER BY sales_growth DESC
"""


def country_basket_growth(spark: SparkSession, root: str) -> DataFrame:
    """The same six-month comparison as ``country_sales_growth``, ranked by
    basket-size growth instead of sales growth."""
    return period_growth(prepared_sales(_lines(spark, root)), rank_by="basket_growth")


COUNTRY_BASKET_GROWTH_SQL = COUNTRY_SALES_GROWTH_SQL.replace(
    "ORDER BY sales_growth DESC", "ORDER BY basket_growth DESC"
)


def trailing_windows(as_of: dt.date, weeks: Sequence[int] = MONITOR_WEEKS) -> dict[str, Column]:
    """Day conditions of the trailing windows: ``<n>w`` covers the n*7 days
    ending on ``as_of``; ``ytd`` runs from 1 January of its year."""
    conds = {
        f"{n}w": date_range_condition("invoice_day", as_of - dt.timedelta(days=7 * n - 1), as_of)
        for n in weeks
    }
    conds["ytd"] = date_range_condition("invoice_day", dt.date(as_of.year, 1, 1), as_of)
    return conds


def trailing_activity(sales: DataFrame, as_of: dt.date = AS_OF, by: str = "country",
                      weeks: Sequence[int] = MONITOR_WEEKS) -> DataFrame:
    """Distinct customers, exact sales and distinct invoices per group over
    trailing windows ending on ``as_of``. Every group with any clean line
    appears; idle windows give 0. Sorted by year-to-date sales, descending.

    Lines are reduced once to (group, invoice, customer) rows with per-window
    sums and flags. Each reduced row then stands once for its invoice and once
    for its customer, so one more aggregation on (group, kind, key) yields the
    distinct invoices and customers of every window together: one scan of the
    lines, and the wide shuffle carries reduced rows only.
    """
    conds = trailing_windows(as_of, weeks)
    names = list(conds)
    reduced = sales.groupBy(by, "invoice", "customer_id").agg(
        *[F.sum(F.when(c, F.col("amount"))).alias(f"s_{w}") for w, c in conds.items()],
        *[F.bool_or(c).alias(f"f_{w}") for w, c in conds.items()],
    )
    sums = [F.col(f"s_{w}").alias(f"s_{w}") for w in names]
    no_sums = [F.lit(None).cast("long").alias(f"s_{w}") for w in names]
    flags = [F.col(f"f_{w}").alias(f"f_{w}") for w in names]
    as_keys = reduced.select(by, F.inline(F.array(
        F.struct(F.lit("invoice").alias("kind"), F.col("invoice").alias("key"), *sums, *flags),
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("key"),
                 *no_sums, *flags),
    )))
    per_key = as_keys.groupBy(by, "kind", "key").agg(
        *[F.sum(f"s_{w}").alias(f"s_{w}") for w in names],
        *[F.bool_or(f"f_{w}").alias(f"f_{w}") for w in names],
    )
    is_invoice = (F.col("kind") == "invoice") & F.col("key").isNotNull()
    is_customer = (F.col("kind") == "customer") & F.col("key").isNotNull()
    report = per_key.groupBy(by).agg(
        *[F.count_if(is_customer & F.col(f"f_{w}")).alias(f"customers_{w}") for w in names],
        *[money(F.coalesce(F.sum(F.when(is_invoice, F.col(f"s_{w}"))), F.lit(0))).alias(f"sales_{w}")
          for w in names],
        *[F.count_if(is_invoice & F.col(f"f_{w}")).alias(f"invoices_{w}") for w in names],
    )
    return report.orderBy(F.desc(f"sales_{names[-1]}"))


def weekly_country_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per country: customers, sales and invoices over the last one, two and
    four weeks and the year to date, as of 2011-12-10."""
    return trailing_activity(invoice_sales(_lines(spark, root)))


def _monitor_sql() -> str:
    windows = {"1w": "DATE '2011-12-04'", "2w": "DATE '2011-11-27'", "4w": "DATE '2011-11-13'",
               "ytd": "DATE '2011-01-01'"}
    cond = {w: f"invoice_day BETWEEN {start} AND DATE '2011-12-10'" for w, start in windows.items()}
    cols = (
        [f"count(DISTINCT customer_id) FILTER (WHERE {c}) AS customers_{w}" for w, c in cond.items()]
        + [f"coalesce(CAST(sum(amount) FILTER (WHERE {c}) AS DOUBLE), 0.0) AS sales_{w}"
           for w, c in cond.items()]
        + [f"count(DISTINCT invoice) FILTER (WHERE {c}) AS invoices_{w}" for w, c in cond.items()]
    )
    return (
        f"WITH c AS ({CLEAN_LINES_SQL}) SELECT country, " + ", ".join(cols)
        + " FROM c GROUP BY country ORDER BY sales_ytd DESC"
    )


WEEKLY_COUNTRY_MONITOR_SQL = _monitor_sql()


def approx_trailing_activity(sales: DataFrame, as_of: dt.date = AS_OF, by: str = "country",
                             weeks: Sequence[int] = MONITOR_WEEKS,
                             lg_config_k: int = 12) -> DataFrame:
    """``trailing_activity`` with distinct customers and invoices estimated by
    HyperLogLog sketches: one aggregation pass with fixed-size state per
    group (2^``lg_config_k`` buckets, relative standard error about
    1.04 / sqrt(2^lg_config_k), 1.6% by default), for inputs too large to
    count exactly. The sketches keep exact lists while a group is small, so
    small counts, and an empty window's 0, come out exact. Sales stay exact.
    """
    conds = trailing_windows(as_of, weeks)
    names = list(conds)

    def estimate(c: Column, value: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(c, F.col(value)), lg_config_k)
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")

    report = sales.groupBy(by).agg(
        *[estimate(c, "customer_id").alias(f"customers_{w}") for w, c in conds.items()],
        *[money(F.coalesce(F.sum(F.when(c, F.col("amount"))), F.lit(0))).alias(f"sales_{w}")
          for w, c in conds.items()],
        *[estimate(c, "invoice").alias(f"invoices_{w}") for w, c in conds.items()],
    )
    return report.orderBy(F.desc(f"sales_{names[-1]}"))


def approx_weekly_country_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The weekly country monitor with sketched distinct counts."""
    return approx_trailing_activity(prepared_sales(_lines(spark, root)))


def customer_recency(sales: DataFrame, as_of: dt.date = AS_OF, by: str = "country") -> DataFrame:
    """Per (customer, group): last purchase day and whole days from it to
    ``as_of`` (negative for later purchases)."""
    last = sales.groupBy("customer_id", by).agg(F.max("invoice_day").alias("last_purchase_day"))
    return last.withColumn("days_since", days_between(F.lit(as_of), F.col("last_purchase_day")))


def customer_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """For each customer and country: last purchase day and days since, as of
    2011-12-10."""
    return customer_recency(invoice_sales(_lines(spark, root)))


CUSTOMER_LAST_PURCHASE_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT customer_id, country, max(invoice_day) AS last_purchase_day,
       CAST(DATE '2011-12-10' - max(invoice_day) AS INTEGER) AS days_since
FROM c GROUP BY customer_id, country
"""


def average_recency(sales: DataFrame, as_of: dt.date = AS_OF, by: str = "country") -> DataFrame:
    """Unweighted mean over a group's customers of the days since their last
    purchase, most recently active groups first."""
    per_customer = customer_recency(sales, as_of, by)
    return (
        per_customer.groupBy(by)
        .agg(F.avg("days_since").alias("avg_days_since_last_purchase"))
        .orderBy(F.asc("avg_days_since_last_purchase"))
    )


def country_average_recency(spark: SparkSession, root: str) -> DataFrame:
    """Average days since each customer's last purchase per country, as of
    2011-12-10, most recently active countries first."""
    return average_recency(invoice_sales(_lines(spark, root)))


COUNTRY_AVERAGE_RECENCY_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
r AS (SELECT customer_id, country, DATE '2011-12-10' - max(invoice_day) AS d FROM c
      GROUP BY customer_id, country)
SELECT country, avg(d) AS avg_days_since_last_purchase FROM r GROUP BY country
ORDER BY avg_days_since_last_purchase
"""


def daily_sales(sales: DataFrame, by: str = "country") -> DataFrame:
    """Per group and day: exact sales, lines, distinct invoices and distinct
    customers. Lines are first reduced to one row per (group, day, invoice,
    customer)."""
    reduced = sales.groupBy(by, "invoice_day", "invoice", "customer_id").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines")
    )
    return reduced.groupBy(by, F.col("invoice_day").alias("day")).agg(
        money(F.sum("amount")).alias("sales"),
        F.sum("lines").alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )


def daily_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per country and calendar day: clean sales, lines, invoices, customers."""
    return daily_sales(invoice_sales(_lines(spark, root)))


DAILY_COUNTRY_SALES_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT country, invoice_day AS day, CAST(sum(amount) AS DOUBLE) AS sales, count(*) AS lines,
       count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers
FROM c GROUP BY country, invoice_day
"""


def monthly_basket_size(sales: DataFrame, by: str = "country") -> DataFrame:
    """Per group and calendar month: exact sales, distinct invoices and
    basket size."""
    with_month = sales.withColumn("month", F.trunc("invoice_day", "month"))
    return _sales_measures([by, "month"], with_month)


def basket_size_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, invoices and basket size per country."""
    return monthly_basket_size(invoice_sales(_lines(spark, root)))


BASKET_SIZE_TREND_MONTHLY_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT country, CAST(date_trunc('month', invoice_day) AS DATE) AS month,
       CAST(sum(amount) AS DOUBLE) AS sales, count(DISTINCT invoice) AS invoices,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT invoice) AS basket_size
FROM c GROUP BY ALL
"""


# ---------------------------------------------------------------- customers and products


def customer_summary(sales: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer over all countries: last purchase day, days since it,
    distinct invoices, exact sales and distinct countries."""
    reduced = sales.groupBy("customer_id", "country", "invoice").agg(
        F.sum("amount").alias("amount"), F.max("invoice_day").alias("last_day")
    )
    per_customer = reduced.groupBy("customer_id").agg(
        F.max("last_day").alias("last_purchase_day"),
        F.count_distinct("invoice").alias("invoices"),
        money(F.sum("amount")).alias("sales"),
        F.count_distinct("country").alias("countries"),
    )
    return per_customer.select(
        "customer_id", "last_purchase_day",
        days_between(F.lit(as_of), F.col("last_purchase_day")).alias("recency_days"),
        "invoices", "sales", "countries",
    )


def customer_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: last purchase, recency, invoices, sales and countries."""
    return customer_summary(invoice_sales(_lines(spark, root)))


CUSTOMER_VALUE_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT customer_id, max(invoice_day) AS last_purchase_day,
       CAST(DATE '2011-12-10' - max(invoice_day) AS INTEGER) AS recency_days,
       count(DISTINCT invoice) AS invoices, CAST(sum(amount) AS DOUBLE) AS sales,
       count(DISTINCT country) AS countries
FROM c GROUP BY customer_id
"""


def customers_in_several_countries(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose clean lines carry two or more country texts."""
    per_customer = clean_sales(_lines(spark, root)).groupBy("customer_id").agg(
        F.count_distinct("country").alias("countries"), F.count(F.lit(1)).alias("lines")
    )
    return per_customer.where(F.col("countries") >= 2)


CUSTOMERS_IN_SEVERAL_COUNTRIES_SQL = f"""
SELECT customer_id, count(DISTINCT country) AS countries, count(*) AS lines
FROM invoice_lines WHERE {_CLEAN_WHERE_SQL} GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""


def _ranked_top(per_key: DataFrame, key: str, k: int) -> DataFrame:
    top = relational.top_k(per_key, "sales", k, descending=True, tie_break=[key])
    order = Window.orderBy(F.desc("sales"), F.asc(key))
    return top.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


def top_customers(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest sales (ties by smaller id), with
    their distinct invoices, ranked 1..k."""
    per_customer = sales.groupBy("customer_id").agg(
        money(F.sum("amount")).alias("sales"), F.count_distinct("invoice").alias("invoices")
    )
    return _ranked_top(per_customer, "customer_id", k).select(
        "rank", "customer_id", "sales", "invoices")


def top_customers_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers with the highest clean sales."""
    return top_customers(invoice_sales(_lines(spark, root)))


TOP_CUSTOMERS_BY_SALES_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
s AS (SELECT customer_id, CAST(sum(amount) AS DOUBLE) AS sales, count(DISTINCT invoice) AS invoices
      FROM c GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, customer_id) AS INTEGER) AS rank,
       customer_id, sales, invoices
FROM s ORDER BY sales DESC, customer_id LIMIT 20
"""


def top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the largest sales (ties by code), with units
    and distinct invoices, ranked 1..k."""
    per_code = sales.groupBy("stock_code").agg(
        money(F.sum("amount")).alias("sales"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.count_distinct("invoice").alias("invoices"),
    )
    return _ranked_top(per_code, "stock_code", k).select(
        "rank", "stock_code", "sales", "units", "invoices")


def top_products_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """The twenty stock codes with the highest clean sales."""
    return top_products(prepared_sales(_lines(spark, root)))


TOP_PRODUCTS_BY_SALES_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
s AS (SELECT stock_code, CAST(sum(amount) AS DOUBLE) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
             count(DISTINCT invoice) AS invoices FROM c GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, stock_code) AS INTEGER) AS rank,
       stock_code, sales, units, invoices
FROM s ORDER BY sales DESC, stock_code LIMIT 20
"""


# ---------------------------------------------------------------- amount distributions


def clean_line_amounts(lines: DataFrame) -> DataFrame:
    """Clean lines with ``amount`` as a double (exact to the cent)."""
    return clean_sales(lines).withColumn("amount", money(line_amount("quantity", "price")))


def line_amount_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Clean lines with ``amount_out`` = 0 inside the interquartile fences of
    all clean line amounts (ends included), else 1."""
    return features.flag_outliers(clean_line_amounts(_lines(spark, root)), ["amount"], k)


def _sql_amount_quantiles(probs: dict[str, Fraction]) -> str:
    ranked = (
        f"(SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM "
        f"(SELECT CAST({_AMOUNT_SQL} AS DOUBLE) AS v FROM invoice_lines WHERE {_CLEAN_WHERE_SQL}) x)"
    )
    cols = ", ".join(
        f"(SELECT v FROM {ranked} r WHERE rn = (({q.numerator} * n + {q.denominator - 1}) "
        f"// {q.denominator})) AS {name}"
        for name, q in probs.items()
    )
    return f"SELECT {cols}"


LINE_AMOUNT_OUTLIERS_SQL = f"""
WITH f AS ({_sql_amount_quantiles({"q1": Fraction(1, 4), "q3": Fraction(3, 4)})}),
c AS (SELECT *, CAST({_AMOUNT_SQL} AS DOUBLE) AS amount FROM invoice_lines WHERE {_CLEAN_WHERE_SQL})
SELECT {_COLS_SQL}, amount,
       CASE WHEN amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN 0 ELSE 1 END
         AS amount_out
FROM c CROSS JOIN f
"""


def line_amount_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Exact deciles of clean line amounts; decile 10 is the maximum."""
    amounts = clean_line_amounts(_lines(spark, root))
    res = distribution.exact_quantiles(amounts, "amount", [Fraction(k, 10) for k in range(1, 11)])
    return res.select((F.col("q_index") + 1).cast("int").alias("decile"), F.col("value").alias("amount"))


LINE_AMOUNT_DECILES_SQL = f"""
WITH r AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM
           (SELECT CAST({_AMOUNT_SQL} AS DOUBLE) AS v FROM invoice_lines WHERE {_CLEAN_WHERE_SQL}) x)
SELECT CAST(t.range AS INTEGER) AS decile, r.v AS amount
FROM range(1, 11) t JOIN r ON r.rn = (t.range * r.n + 9) // 10
"""


def approx_line_amount_quantiles(spark: SparkSession, root: str,
                                 probs=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99),
                                 relative_error: float = 0.001) -> DataFrame:
    """Deciles and the 99th percentile of clean line amounts from a mergeable
    sketch with rank error at most ``relative_error`` of the lines."""
    amounts = clean_line_amounts(_lines(spark, root))
    res = distribution.approx_quantiles(amounts, "amount", probs, relative_error)
    return res.select("q", F.col("value").alias("amount"))


def invoice_value_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Histogram of invoice values (exact sum of an invoice's clean amounts)
    in ``bins`` equal-width right-closed bins, empty bins included."""
    sales = clean_sales(_lines(spark, root)).withColumn("amount", line_amount("quantity", "price"))
    values = sales.groupBy("invoice").agg(money(F.sum("amount")).alias("value"))
    return distribution.histogram(values, "value", bins, count_name="invoices")


def _invoice_value_histogram_sql() -> str:
    from tablekit.plans.heroes import sql_histogram

    values = (
        f"SELECT CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS v FROM invoice_lines "
        f"WHERE {_CLEAN_WHERE_SQL} GROUP BY invoice"
    )
    return sql_histogram(values, 20, "invoices")


INVOICE_VALUE_HISTOGRAM_SQL = _invoice_value_histogram_sql()
