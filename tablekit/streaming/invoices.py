"""Streaming jobs over invoice lines, and batch merges into a stored table.

All jobs read the lines with Structured Streaming's file source, so new files
dropped into the source folder are picked up by the next run, and keep their
progress in a checkpoint folder: a job stopped at any point and started again
with the same checkpoint resumes where it left off, without losing or
doubling rows. ``run_*`` functions drain what is available (trigger
``availableNow``) and return the written table as a batch DataFrame.

Sinks are idempotent per micro-batch and never delete anything: the
clean-lines job uses the file sink (its commit log makes each batch visible
exactly once), and the ``foreachBatch`` jobs append to a folder named by the
batch id. A batch replayed after a failure writes the same rows again, and
readers keep one copy per key: the newest batch's row, or the largest value.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tablekit.functions.scalar import days_between, money, money_units
from tablekit.plans.retail import AS_OF, clean_condition, with_day_and_amount
from tablekit.sources.files import fresh_folder
from tablekit.sources.tables import INVOICE_COLUMNS, INVOICE_LINES_SCHEMA, table_path


def read_lines_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None,
                      schema: str = INVOICE_LINES_SCHEMA) -> DataFrame:
    """Invoice lines under ``path`` as a stream of Parquet files.

    ``path`` is a folder of Parquet files, or one local Parquet file (then its
    folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.startswith("file:") or "://" not in path
    plain = path[len("file:"):] if path.startswith("file:") else path
    if local and os.path.isfile(plain):
        folder, name = os.path.split(plain)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Clean lines (customer, quantity > 0, price > 0) with their calendar day
    and exact amount as a double, source columns unchanged.

    The day is computed, and unparsable text fails the job, on every line
    before the filter: the observed row counts sit between them, which keeps
    the filter from moving below the parse.
    """
    dated = with_day_and_amount(lines)
    observed = dated.observe(
        "invoice_lines_seen",
        F.count(F.lit(1)).alias("rows_seen"),
        F.count("invoice_day").alias("rows_dated"),
        F.count_if(clean_condition()).alias("rows_kept"),
    )
    return observed.where(clean_condition()).select(
        *INVOICE_COLUMNS, "invoice_day", money(F.col("amount")).alias("amount")
    )


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_clean_lines(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the clean lines arriving under ``source`` to the Parquet table
    at ``target`` until the source is drained, then return the table."""
    stream = clean_lines(read_lines_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return spark.read.parquet(target)


def streaming_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the invoice lines of ``root`` through cleaning into a fresh table
    in the session's work folder and return it once drained."""
    work = fresh_folder(spark, "clean-lines")
    return run_clean_lines(spark, table_path(root, "invoice_lines"), f"{work}/table",
                           f"{work}/checkpoint")


def append_batches_to(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each micro-batch under
    ``<folder>/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{folder}/batch_id={batch_id}")

    return write


def latest_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key in a table of per-batch updates; copies
    written by a replayed batch are identical, so one of them is kept."""
    rest = [c for c in updates.columns if c not in (*keys, "batch_id")]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


RUNNING_KEYS = ["country", "invoice_day", "invoice", "customer_id"]
# After so many batches the current totals are written anew.
COMPACT_EVERY = 20


def _compacted_through(spark: SparkSession, target: str) -> int:
    """The last batch whose rows are part of written totals, -1 if none is."""
    try:
        log = spark.read.schema("through long").parquet(f"{target}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return log.agg(F.coalesce(F.max("through"), F.lit(-1))).first()[0]


def running_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current totals of every key: the newest written totals and the batches
    since. Clean lines only add to a total, so a key's largest totals are its
    newest, also where a repeated batch left copies."""
    through = _compacted_through(spark, target)
    columns = [*RUNNING_KEYS, "amount", "lines"]
    rows = spark.read.parquet(f"{target}/updates").where(F.col("batch_id") > through).select(*columns)
    if through >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{target}/totals/through={through}").select(*columns))
    return rows.groupBy(*RUNNING_KEYS).agg(F.max("amount").alias("amount"), F.max("lines").alias("lines"))


def keep_running_totals(target: str, compact_every: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that appends changed totals under their batch id and
    after every ``compact_every`` batches writes all current ones, so that reading
    them does not slow down with the number of batches. Readers use written totals
    once the log names them; a batch that is repeated after that leaves them."""
    append = append_batches_to(f"{target}/updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append(batch, batch_id)
        if (batch_id + 1) % compact_every == 0 and _compacted_through(spark, target) < batch_id:
            running_totals(spark, target).write.mode("append").parquet(f"{target}/totals/through={batch_id}")
            spark.createDataFrame([(batch_id,)], "through long").write.mode("append").parquet(f"{target}/log")

    return write


def run_daily_sales(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                    max_files_per_trigger: int | None = None,
                    compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep running per-(country, day) sales from streamed lines, late lines
    included, and return the table once the source is drained.

    The stream keeps running totals per (country, day, invoice, customer) in
    its state store; every micro-batch writes the rows it changed to
    ``target`` under its batch id. The returned table takes the final totals of
    every key and rolls them up to (country, day) with exact distinct counts of
    invoices and customers.
    """
    lines = clean_lines(read_lines_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    running = lines.groupBy(*RUNNING_KEYS).agg(
        F.sum(money_units(F.col("amount"))).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )
    query = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keep_running_totals(target, compact_every))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return daily_sales_table(spark, target)


def daily_sales_table(spark: SparkSession, target: str) -> DataFrame:
    """Roll the stored running totals per invoice up to (country, day)."""
    current = running_totals(spark, target)
    return current.groupBy("country", F.col("invoice_day").alias("day")).agg(
        money(F.sum("amount")).alias("sales"),
        F.sum("lines").alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )


def streaming_daily_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Running per-country daily sales from the streamed invoice lines of
    ``root``, counting late lines."""
    work = fresh_folder(spark, "daily-sales")
    return run_daily_sales(spark, table_path(root, "invoice_lines"), f"{work}/updates",
                           f"{work}/checkpoint")


def event_time(day_col: str = "invoice_day", text_col: str = "invoice_date"):
    """The local invoice time as an instant whose UTC calendar day is the
    local calendar day, so one-day event-time windows are calendar days
    whatever the session time zone."""
    local = F.to_timestamp_ntz(F.col(text_col), F.lit("M/d/yyyy H:m"))
    seconds = (
        F.unix_date(F.col(day_col)).cast("long") * 86400
        + F.hour(local).cast("long") * 3600
        + F.minute(local).cast("long") * 60
    )
    return F.timestamp_seconds(seconds)


def run_watermarked_daily_sales(spark: SparkSession, source: str, target: str, checkpoint: str,
                                lateness: str = "3 days", *,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-country daily sales over one-day event-time windows, dropping lines
    of days that ended ``lateness`` or more before the latest time seen.

    Whole days are dropped: a line counts as long as its day has not ended that
    long ago, even if the line's own time has passed the limit. Times seen in one
    micro-batch make lines late from the second one after it on, so lines that
    arrive together are never late to each other. The watermark lets the state of closed days be dropped, so state stays
    bounded by the days still open; updated rows are written per batch and
    the newest row per (country, day) is returned.
    """
    lines = clean_lines(read_lines_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    timed = lines.withColumn("event_time", event_time())
    per_day = (
        timed.withWatermark("event_time", lateness)
        .groupBy("country", F.window("event_time", "1 day").alias("w"))
        .agg(F.sum(money_units(F.col("amount"))).alias("sales"),
             F.count(F.lit(1)).alias("lines"))
        .select(
            "country",
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
            money(F.col("sales")).alias("sales"),
            "lines",
        )
    )
    query = (
        per_day.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batches_to(target))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return latest_rows(spark.read.parquet(target), ["country", "day"])


# ---------------------------------------------------------------- stored table merges


BUCKETS = 64


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's log of written buckets, or None before the first merge."""
    try:
        return spark.read.schema("version long, bucket int, buckets int").parquet(f"{table}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _stored_rows(spark: SparkSession, table: str, commits: DataFrame | None,
                 buckets: list[int] | None = None) -> DataFrame:
    """The newest rows of the given buckets, or of all. Other files are not read."""
    schema = "customer_id long, country string, last_purchase_day date"
    paths = []
    if commits is not None:
        wanted = commits if buckets is None else commits.where(F.col("bucket").isin(buckets))
        paths = [f"{table}/rows/version={r.version}/bucket={r.bucket}"
                 for r in wanted.groupBy("bucket").agg(F.max("version").alias("version")).collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _last_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "country").agg(F.max("last_purchase_day").alias("last_purchase_day"))


def merge_last_purchase(spark: SparkSession, table: str, batch: DataFrame,
                        buckets: int = BUCKETS) -> None:
    """Merge one batch of invoice lines into the stored last-purchase table.

    New (customer, country) pairs are inserted and a pair's last day only ever
    rises, so merging a batch twice changes nothing. Customers are spread over
    ``buckets`` by hash (a table keeps the number it began with) and a merge
    writes a new version of the buckets that its batch touches. Readers see it
    once the small ``commits`` log names it; files of a merge that failed
    before are never read. Merges into one table must not overlap.
    """
    commits = _commits(spark, table)
    version = 1
    if commits is not None:
        last = commits.agg(F.max("version").alias("version"), F.max("buckets").alias("buckets")).first()
        version, buckets = last.version + 1, last.buckets
    lines = with_day_and_amount(batch.where(clean_condition()))
    fresh = _last_days(lines.withColumnRenamed("invoice_day", "last_purchase_day")).persist()
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int").alias("bucket")
    touched = [r.bucket for r in fresh.select(bucket).distinct().collect()]
    if touched:
        merged = _last_days(_stored_rows(spark, table, commits, touched).unionByName(fresh))
        (merged.select("*", bucket).repartition("bucket")
         .write.mode("append").partitionBy("bucket").parquet(f"{table}/rows/version={version}"))
        log = spark.createDataFrame([(version, b, buckets) for b in touched],
                                    "version long, bucket int, buckets int")
        log.coalesce(1).write.mode("append").parquet(f"{table}/commits")
    fresh.unpersist()


def stored_last_purchase(spark: SparkSession, table: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The stored table, one row per (customer, country), with days since as of
    ``as_of``; no rows before the first merge."""
    return _last_days(_stored_rows(spark, table, _commits(spark, table))).select(
        "customer_id", "country", "last_purchase_day",
        days_between(F.lit(as_of), F.col("last_purchase_day")).alias("days_since"),
    )


def run_last_purchase_upsert(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                             max_files_per_trigger: int | None = None,
                             as_of: dt.date = AS_OF) -> DataFrame:
    """Merge every micro-batch of streamed invoice lines into the stored
    last-purchase table, then return it. The table may hold rows already, also
    from a stream with another checkpoint."""
    lines = read_lines_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_last_purchase(batch.sparkSession, table, batch)

    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return stored_last_purchase(spark, table, as_of)


def customer_last_purchase_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Last purchase day per customer and country, maintained by merging the
    streamed batches of ``root``'s invoice lines into a stored table."""
    work = fresh_folder(spark, "last-purchase")
    return run_last_purchase_upsert(spark, table_path(root, "invoice_lines"), f"{work}/table",
                                    f"{work}/checkpoint")


# The streamed results equal their batch counterparts once drained.
STREAMING_CLEAN_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS invoice_day,
       CAST(quantity * CAST(price AS DECIMAL(18,4)) AS DOUBLE) AS amount
FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0
"""

STREAMING_DAILY_COUNTRY_SALES_SQL = """
WITH c AS (SELECT *, CAST(strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS invoice_day,
                  quantity * CAST(price AS DECIMAL(18,4)) AS amount
           FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0)
SELECT country, invoice_day AS day, CAST(sum(amount) AS DOUBLE) AS sales, count(*) AS lines,
       count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers
FROM c GROUP BY country, invoice_day
"""

CUSTOMER_LAST_PURCHASE_UPSERT_SQL = """
WITH c AS (SELECT customer_id, country, CAST(strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS d
           FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0)
SELECT customer_id, country, max(d) AS last_purchase_day,
       CAST(DATE '2011-12-10' - max(d) AS INTEGER) AS days_since
FROM c GROUP BY customer_id, country
"""
