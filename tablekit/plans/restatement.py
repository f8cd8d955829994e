"""Monthly sales from deliveries of invoice lines, and how late lines revise them.

Clean lines are kept in a stored table by month of sale. Each delivery writes
anew the months that it touches and leaves the others alone, so a load costs as
much as those months, however long the history. A small log names the newest
copy of each month; files of a load that failed before its log entry are never
read. No files are deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tablekit.functions.scalar import growth_rate, money
from tablekit.plans.retail import clean_condition, with_day_and_amount
from tablekit.sources.files import append_parts
from tablekit.sources.tables import INVOICE_COLUMNS, INVOICE_LINES_SCHEMA

LOG_SCHEMA = "version long, month date, delivery date, folder string, lines long"
STORED_SCHEMA = f"{INVOICE_LINES_SCHEMA}, amount long, delivery date, month date"


def month_of(day: Column | str) -> Column:
    """The first day of a date's calendar month."""
    return F.trunc(day, "month")


def _log(spark: SparkSession, table: str) -> list[Row]:
    """One entry for each month that a delivery touched; none before the first load."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _stored(spark: SparkSession, table: str, log: list[Row], months: set[dt.date] | None = None) -> DataFrame:
    """The current lines of ``months``, or of all. Files of other months are not read."""
    newest = {e.month: e for e in sorted(log, key=lambda e: e.version)}
    rows = f"{table}/rows"
    paths = [f"{rows}/{e.folder}/month={e.month}" for e in newest.values()
             if e.lines and (months is None or e.month in months)]
    if not paths:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).option("basePath", rows).parquet(*paths).drop("load")


def load_delivery(spark: SparkSession, table: str, delivery: dt.date, lines: DataFrame) -> list[dt.date]:
    """Put the clean ones of ``lines`` into the stored table as the content of the
    delivery of that day, and return the months written.

    A delivery that was loaded before is replaced, so loading it again changes
    nothing and loading a corrected one leaves no line of the first. Lines are
    not shuffled: a month of any size is written by many tasks. Loads into one
    table must not overlap.
    """
    log = _log(spark, table)
    fresh = with_day_and_amount(lines.where(clean_condition())).select(
        *INVOICE_COLUMNS, "amount", F.lit(delivery).alias("delivery"), month_of("invoice_day").alias("month"))
    touched = {r.month for r in fresh.select("month").distinct().collect()}
    touched |= {e.month for e in log if e.delivery == delivery}
    if not touched:
        return []
    others = _stored(spark, table, log, touched).where(F.col("delivery") != delivery)
    folder = f"load={uuid.uuid4().hex}"
    path = f"{table}/rows/{folder}"
    # a month is written anew for every delivery that touches it, so its files are packed tightly
    append_parts(others.unionByName(fresh), path, "month")
    written = spark.read.schema(STORED_SCHEMA).parquet(path).groupBy("month").count().collect()
    held = {month: n for month, n in written}
    version = 1 + max((e.version for e in log), default=0)
    entries = [(version, month, delivery, folder, held.get(month, 0)) for month in sorted(touched)]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/log")
    return sorted(touched)


def sales_restatement(spark: SparkSession, table: str) -> DataFrame:
    """Per country and month, sales as first reported and as they stand now.

    ``first_sales`` counts the lines delivered by the end of their own month,
    ``final_sales`` all of them. ``late_invoices`` are those with lines delivered
    later, and ``revision`` is the relative change, NULL where nothing was
    reported at first.
    """
    late = month_of("delivery") > F.col("month")
    sums = _stored(spark, table, _log(spark, table)).groupBy("country", "month").agg(
        F.coalesce(F.sum(F.when(~late, F.col("amount"))), F.lit(0)).alias("first"),
        F.sum("amount").alias("final"),
        F.count_distinct(F.when(late, F.col("invoice"))).alias("late_invoices"))
    return sums.select("country", "month", money(F.col("first")).alias("first_sales"),
                       money(F.col("final")).alias("final_sales"), "late_invoices",
                       growth_rate("final", "first").alias("revision"))
