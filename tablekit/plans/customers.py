"""Jobs about the customers of the invoice lines: scores, segments, cohorts,
what drives a country's growth, and who is likely to buy again.

All of them start from clean lines (a customer, a positive quantity and a
positive price) and follow the conventions of ``tablekit.plans.retail``.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalar import MONEY_SCALE, count_below, money, ratio
from tablekit.operators import clusters, distribution, features
from tablekit.operators.relational import date_range_condition
from tablekit.plans.retail import (
    AS_OF,
    CLEAN_LINES_SQL,
    CURRENT_PERIOD,
    PREVIOUS_PERIOD,
    customer_summary,
    invoice_sales,
)
from tablekit.sources.files import stored
from tablekit.sources.tables import load_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return invoice_sales(load_table(spark, root, "invoice_lines"))


# ---------------------------------------------------------------- cohorts


def cohort_retention(sales: DataFrame) -> DataFrame:
    """For the customers won in each month, how many buy in that and each later
    month up to the latest of all, months without purchases included."""
    month = F.trunc("invoice_day", "month")
    # a customer's months are as many as the calendar has, however often it buys
    months = sales.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    per_month = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    )
    cohorts = per_month.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("customers"),
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active_in"))
    latest = per_month.agg(F.max("month").alias("latest")).scalar()
    grid = cohorts.withColumn("latest", latest).select(
        "cohort_month", "customers", "active_in",
        F.posexplode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH")))
        .alias("months_since", "month"))
    active = F.coalesce(F.try_element_at("active_in", F.col("month")), F.lit(0))
    return grid.select("cohort_month", "months_since", "customers", active.alias("active_customers"),
                       ratio(active, "customers").alias("retention"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers won in each month who buy again in each later month."""
    return cohort_retention(_sales(spark, root))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_day) AS DATE) AS month FROM c),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS customers FROM f GROUP BY cohort_month),
a AS (SELECT cohort_month, month, count(*) AS active FROM f JOIN m USING (customer_id) GROUP BY ALL),
g AS (SELECT cohort_month, customers, CAST(t.range AS INTEGER) AS months_since,
             CAST(cohort_month + to_months(CAST(t.range AS INTEGER)) AS DATE) AS month
      FROM s, range(0, 1000) t)
SELECT g.cohort_month, months_since, customers, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / customers AS retention
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.month = g.month
WHERE g.month <= (SELECT max(month) FROM m)
"""


# ---------------------------------------------------------------- segments and scores


def segments(customers: DataFrame, k: int = 4) -> DataFrame:
    """Customers in ``k`` groups of similar recency, number of invoices and
    sales. The last two count by their logarithm, and each measure by its sample
    standard deviation; a measure that is the same for all counts nothing."""
    # sales that round to nothing count as the smallest amount of money
    sales = F.greatest(F.col("sales"), F.lit(1.0 / MONEY_SCALE))
    measured = stored(customers, "customers").withColumns({
        "_recency": F.col("recency_days").cast("double"),
        "_invoices": F.ln("invoices"), "_sales": F.ln(sales)})
    axes = ["_recency", "_invoices", "_sales"]
    for axis in axes:
        measured = features.standardize(measured, axis, axis)
    placed = clusters.k_means(measured, axes, k, "segment")
    return placed.select("customer_id", "recency_days", "invoices", "sales", "segment")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers in four segments of similar recency, invoices and sales."""
    return segments(customer_summary(_sales(spark, root)))


def customer_rfm_scores(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, number of invoices and sales.

    The cuts are exact quintiles over all customers, so equal values share a
    score and the best fifth scores 5 on each measure."""
    customers = stored(customer_summary(_sales(spark, root), as_of), "customers")
    measures = ["recency_days", "invoices", "sales"]
    quintiles = distribution.exact_quantiles_of_columns(
        customers, {m: F.col(m) for m in measures}, [Fraction(k, 5) for k in range(1, 6)])
    cuts = quintiles.agg(*[
        F.sort_array(F.collect_list(F.when(F.col("measure") == m, F.col("value")))).alias(m)
        for m in measures]).select(F.struct(*measures).alias("cuts")).scalar()
    scored = customers.withColumn("_cuts", cuts)
    recency, frequency, sales = (count_below(m, F.col(f"_cuts.{m}"), size=5) for m in measures)
    return scored.select(
        "customer_id", *measures, (5 - recency).alias("recency_score"),
        (frequency + 1).alias("frequency_score"), (sales + 1).alias("sales_score"))


def _score_sql(measure: str) -> str:
    return (f"(SELECT count(*) FROM range(1, 6) k WHERE (SELECT v.{measure} FROM r_{measure} v "
            f"WHERE v.rn = (k.range * v.n + 4) // 5) < s.{measure})")


CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
s AS (SELECT customer_id, CAST(DATE '2011-12-10' - max(invoice_day) AS INTEGER) AS recency_days,
             count(DISTINCT invoice) AS invoices, CAST(sum(amount) AS DOUBLE) AS sales
      FROM c GROUP BY customer_id),
""" + ",\n".join(
    f"r_{m} AS (SELECT {m}, row_number() OVER (ORDER BY {m}) AS rn, count(*) OVER () AS n FROM s)"
    for m in ("recency_days", "invoices", "sales")
) + f"""
SELECT customer_id, recency_days, invoices, sales,
       CAST(5 - {_score_sql("recency_days")} AS INTEGER) AS recency_score,
       CAST(1 + {_score_sql("invoices")} AS INTEGER) AS frequency_score,
       CAST(1 + {_score_sql("sales")} AS INTEGER) AS sales_score
FROM s
"""


# ---------------------------------------------------------------- growth


def growth_drivers(sales: DataFrame, previous=PREVIOUS_PERIOD, current=CURRENT_PERIOD,
                   by: str = "country") -> DataFrame:
    """Per group, the change of sales between two inclusive date ranges split
    into customers gained, lost and kept. A customer counts by what it bought in
    this group in the two ranges alone; sums are exact."""
    in_prev = date_range_condition("invoice_day", *previous)
    in_cur = date_range_condition("invoice_day", *current)
    per_customer = sales.where(in_prev | in_cur).groupBy(by, "customer_id").agg(
        F.sum(F.when(in_prev, F.col("amount"))).alias("p"), F.sum(F.when(in_cur, F.col("amount"))).alias("c"))
    gained, lost = F.col("p").isNull(), F.col("c").isNull()
    kept = ~gained & ~lost

    def total(amount) -> F.Column:
        return money(F.coalesce(F.sum(amount), F.lit(0)))

    return per_customer.groupBy(by).agg(
        total(F.col("p")).alias("previous_sales"), total(F.col("c")).alias("current_sales"),
        F.count_if(gained).alias("gained_customers"), total(F.when(gained, F.col("c"))).alias("gained_sales"),
        F.count_if(lost).alias("lost_customers"), total(F.when(lost, F.col("p"))).alias("lost_sales"),
        F.count_if(kept).alias("kept_customers"),
        total(F.when(kept, F.col("c") - F.col("p"))).alias("kept_change"))


def country_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each country's six-month sales change by customers gained, lost and kept."""
    return growth_drivers(_sales(spark, root))


COUNTRY_GROWTH_DRIVERS_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
p AS (SELECT country, customer_id,
             sum(amount) FILTER (WHERE invoice_day BETWEEN DATE '2010-12-10' AND DATE '2011-06-09') AS p,
             sum(amount) FILTER (WHERE invoice_day BETWEEN DATE '2011-06-10' AND DATE '2011-12-10') AS c
      FROM c GROUP BY country, customer_id HAVING p IS NOT NULL OR c IS NOT NULL)
SELECT country, CAST(coalesce(sum(p), 0) AS DOUBLE) AS previous_sales,
       CAST(coalesce(sum(c), 0) AS DOUBLE) AS current_sales,
       count(*) FILTER (WHERE p IS NULL) AS gained_customers,
       CAST(coalesce(sum(c) FILTER (WHERE p IS NULL), 0) AS DOUBLE) AS gained_sales,
       count(*) FILTER (WHERE c IS NULL) AS lost_customers,
       CAST(coalesce(sum(p) FILTER (WHERE c IS NULL), 0) AS DOUBLE) AS lost_sales,
       count(*) FILTER (WHERE p IS NOT NULL AND c IS NOT NULL) AS kept_customers,
       CAST(coalesce(sum(c - p) FILTER (WHERE p IS NOT NULL AND c IS NOT NULL), 0) AS DOUBLE) AS kept_change
FROM p GROUP BY country
"""


# ---------------------------------------------------------------- who returns


def return_probability(sales: DataFrame, as_of: dt.date, days: int = 28, steps: int = 6) -> DataFrame:
    """How likely each customer buys in the ``days`` after ``as_of``, judged by
    sales up to that day.

    Customers are compared with those who stood alike ``days``, twice ``days``
    and so on earlier, over ``steps`` such dates: last purchase about as long ago,
    and about as many invoices. The share of these who then bought within
    ``days`` is the estimate, drawn towards the share of all where few are alike.
    """
    dates = [as_of - dt.timedelta(days=days * k) for k in range(steps + 1)]
    per_invoice = sales.where(F.col("invoice_day") <= F.lit(as_of)).groupBy(
        "customer_id", "invoice").agg(F.min("invoice_day").alias("day"))
    seen = per_invoice.select(
        "customer_id", "day", F.explode(F.array(*[F.lit(d) for d in dates])).alias("date"))
    past, gap = F.col("day") <= F.col("date"), F.datediff("day", "date")
    stood = seen.groupBy("customer_id", "date").agg(
        F.count_if(past).alias("invoices"), F.max(F.when(past, F.col("day"))).alias("last"),
        F.bool_or(gap.between(1, days)).alias("bought"),
    ).where("invoices > 0").select(
        "customer_id", "date", "bought",
        # powers of 1.5: finer steps where recency and frequency tell more
        F.floor(F.ln(F.datediff("date", "last") + 7.0) / F.ln(F.lit(1.5))).alias("recency"),
        F.floor(F.ln(F.col("invoices").cast("double")) / F.ln(F.lit(1.5))).alias("frequency"))
    stood = stored(stood, "customer-states")
    earlier = stood.where(F.col("date") < F.lit(as_of))
    overall = earlier.agg(F.avg(F.col("bought").cast("double")).alias("m")).scalar()
    alike = earlier.groupBy("recency", "frequency").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("returned"))
    weight = 5.0
    prior = F.coalesce(F.col("overall"), F.lit(0.5))
    estimate = (F.coalesce("returned", F.lit(0)) + weight * prior) / (F.coalesce("n", F.lit(0)) + weight)
    return (
        stood.where(F.col("date") == F.lit(as_of)).join(alike, ["recency", "frequency"], "left")
        .withColumn("overall", overall).select("customer_id", estimate.alias("return_probability"))
    )


def customer_return_prediction(spark: SparkSession, root: str,
                               as_of: dt.date = dt.date(2011, 11, 12)) -> DataFrame:
    """How likely each customer buys within four weeks of a day, and whether it did."""
    sales = _sales(spark, root)
    bought = date_range_condition("invoice_day", as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=28))
    later = sales.groupBy("customer_id").agg(F.bool_or(bought).alias("returned"))
    return return_probability(sales, as_of).join(later, "customer_id")
