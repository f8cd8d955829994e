"""Batch ingest of exported invoice lines: validate, profile, clean and write.

One pass over the source writes the cleaned lines while Spark's observed
metrics count rows before and after cleaning, NULLs per column and dates per
row on the side, so the audit costs no extra scan. A second, filtered pass
writes the rejected lines (non-positive quantity or price) for review. Text
dates that do not parse fail the job instead of becoming silent NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalar import money
from tablekit.plans.retail import clean_condition, invalid_sales, with_day_and_amount
from tablekit.sources.files import fresh_folder, read_csv
from tablekit.sources.tables import INVOICE_COLUMNS, INVOICE_LINES_SCHEMA, table_path


@dataclass
class IngestResult:
    """Where an ingest run wrote its tables, and its audit figures."""

    cleaned: str
    rejected: str
    audit: str
    null_profile: str
    rows_before: int
    rows_after: int

    @property
    def rows_removed(self) -> int:
        return self.rows_before - self.rows_after


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Invoice lines read with their declared column types, from Parquet or
    from CSV files with a header row."""
    if fmt == "csv":
        return read_csv(spark, path, INVOICE_LINES_SCHEMA)
    return spark.read.schema(INVOICE_LINES_SCHEMA).parquet(path)


def ingest_invoice_lines(spark: SparkSession, lines: DataFrame, target: str) -> IngestResult:
    """Validate, profile and clean ``lines`` into tables under ``target``:
    ``lines`` (clean lines with ``invoice_day`` and double ``amount``),
    ``rejected``, ``audit`` and ``null_profile``. Existing tables there are
    never replaced: the write fails instead."""
    audit = Observation("invoice_lines_audit")
    dated = with_day_and_amount(lines)
    observed = dated.observe(
        audit,
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(clean_condition()).alias("rows_after"),
        F.count("invoice_day").alias("rows_dated"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in INVOICE_COLUMNS],
    )
    cleaned = observed.where(clean_condition()).select(
        *INVOICE_COLUMNS, "invoice_day", money(F.col("amount")).alias("amount")
    )
    paths = {name: f"{target}/{name}" for name in ("lines", "rejected", "audit", "null_profile")}
    cleaned.write.parquet(paths["lines"])
    metrics = audit.get

    invalid_sales(lines).write.parquet(paths["rejected"])
    before, after = int(metrics["rows_before"]), int(metrics["rows_after"])
    spark.createDataFrame(
        [(before, after, before - after)], "rows_before long, rows_after long, rows_removed long"
    ).write.parquet(paths["audit"])
    spark.createDataFrame(
        [tuple(int(metrics[f"null_{c}"]) for c in INVOICE_COLUMNS)],
        ", ".join(f"{c} long" for c in INVOICE_COLUMNS),
    ).write.parquet(paths["null_profile"])
    return IngestResult(paths["lines"], paths["rejected"], paths["audit"], paths["null_profile"],
                        before, after)


def retail_ingest_clean(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest ``root``'s invoice lines into ``target`` (a fresh folder in the
    session's work folder by default) and return the cleaned table."""
    target = target or fresh_folder(spark, "retail-ingest")
    result = ingest_invoice_lines(spark, read_invoice_lines(spark, table_path(root, "invoice_lines")),
                                  target)
    return spark.read.parquet(result.cleaned)


RETAIL_INGEST_CLEAN_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS invoice_day,
       CAST(quantity * CAST(price AS DECIMAL(18,4)) AS DOUBLE) AS amount
FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0
"""
