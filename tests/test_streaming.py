"""Streaming jobs survive stops and restarts without losing or doubling rows,
and their drained results equal the batch reports."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablekit.plans import retail
from tablekit.streaming import invoices

PARTS = 4


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return request.param


@pytest.fixture()
def parts(data_dir, folder, scratch):
    """The invoice lines cut, in table order, into files of equal size."""
    table = pq.read_table(f"{data_dir}/{folder}/invoice_lines.parquet")
    size = -(-table.num_rows // PARTS)
    out_dir = f"{scratch}/parts"
    os.makedirs(out_dir)
    paths = []
    for i in range(PARTS):
        path = f"{out_dir}/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _feed(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        os.link(p, f"{source}/{os.path.basename(p)}")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_lines_resume_without_loss_or_doubles(spark, data_dir, folder, parts, scratch):
    source, target, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    _feed(parts[:2], source)
    first = invoices.run_clean_lines(spark, source, target, ckpt, max_files_per_trigger=1).count()
    _feed(parts[2:], source)
    out = invoices.run_clean_lines(spark, source, target, ckpt, max_files_per_trigger=1)
    again = invoices.run_clean_lines(spark, source, target, ckpt)
    lines = spark.read.parquet(f"{data_dir}/{folder}/invoice_lines.parquet")
    expected = invoices.clean_lines(lines)
    assert 0 < first < out.count() == again.count()
    assert _same(out, expected)


def test_daily_sales_count_late_lines_across_restarts(spark, data_dir, folder, parts, scratch):
    source, target, ckpt = f"{scratch}/src", f"{scratch}/updates", f"{scratch}/ckpt"
    _feed(parts[:1], source)
    invoices.run_daily_sales(spark, source, target, ckpt, max_files_per_trigger=1)
    _feed(parts[1:], source)
    out = invoices.run_daily_sales(spark, source, target, ckpt, max_files_per_trigger=2)
    lines = spark.read.parquet(f"{data_dir}/{folder}/invoice_lines.parquet")
    expected = retail.daily_sales(retail.prepared_sales(lines))
    assert _same(out, expected)


def test_written_totals_replace_the_batches_before_them(spark, data_dir, folder, parts, scratch):
    source, target = f"{scratch}/src", f"{scratch}/sales"
    _feed(parts, source)
    out = invoices.run_daily_sales(spark, source, target, f"{scratch}/ckpt", max_files_per_trigger=1,
                                   compact_every=2)
    expected = retail.daily_sales(retail.prepared_sales(
        spark.read.parquet(f"{data_dir}/{folder}/invoice_lines.parquet")))
    assert _same(out, expected)
    batches = sorted(r.batch_id for r in spark.read.parquet(f"{target}/updates").select("batch_id").distinct().collect())
    through = max(b for b in batches if b % 2)
    assert spark.read.parquet(f"{target}/log").agg({"through": "max"}).first()[0] == through
    # the last batch before the written totals is repeated, as after a failure
    again = spark.read.parquet(f"{target}/updates/batch_id={through}")
    invoices.keep_running_totals(target, 2)(again, through)
    assert _same(invoices.daily_sales_table(spark, target), expected)


def test_watermark_with_long_lateness_keeps_everything(spark, data_dir, folder, parts, scratch):
    source = f"{scratch}/src"
    _feed(parts, source)
    out = invoices.run_watermarked_daily_sales(
        spark, source, f"{scratch}/updates", f"{scratch}/ckpt", lateness="3650 days",
        max_files_per_trigger=1)
    lines = spark.read.parquet(f"{data_dir}/{folder}/invoice_lines.parquet")
    exact = retail.daily_sales(retail.prepared_sales(lines)).select("country", "day", "sales", "lines")
    assert _same(out, exact)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_watermark_drops_lines_of_days_long_ended(spark, scratch, folder):
    from tablekit.sources import INVOICE_LINES_SCHEMA

    source = f"{scratch}/src"
    # lines made up for the test: the limit is 3 days before 12/10/2010 12:00
    batches = [[("12/10/2010 12:00", 1.0), ("12/1/2010 9:00", 2.0)],  # together: neither is late
               [("12/10/2010 12:00", 64.0)],
               [("12/6/2010 23:59", 4.0),  # its day ended before the limit
                ("12/7/2010 9:00", 8.0),  # past the limit, but its day is not
                ("12/9/2010 9:00", 16.0), ("12/10/2010 13:00", 32.0)]]
    for batch in batches:
        rows = [("1", "A", "x", 1, when, price, 5, "K") for when, price in batch]
        spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    out = invoices.run_watermarked_daily_sales(
        spark, source, f"{scratch}/updates", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert {(r.day.day, r.sales, r.lines) for r in out.collect()} == {
        (1, 2.0, 1), (7, 8.0, 1), (9, 16.0, 1), (10, 97.0, 3)}


def test_last_purchase_upsert_is_idempotent(spark, data_dir, folder, parts, scratch):
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    _feed(parts[:2], source)
    invoices.run_last_purchase_upsert(spark, source, table, ckpt, max_files_per_trigger=1)
    _feed(parts[2:], source)
    out = invoices.run_last_purchase_upsert(spark, source, table, ckpt, max_files_per_trigger=1)
    lines = spark.read.parquet(f"{data_dir}/{folder}/invoice_lines.parquet")
    expected = retail.customer_recency(retail.prepared_sales(lines)).select(
        "customer_id", "country", "last_purchase_day", "days_since")
    assert _same(out, expected)
    # merging an already applied batch again changes nothing
    invoices.merge_last_purchase(spark, table, spark.read.parquet(parts[0]))
    assert _same(invoices.stored_last_purchase(spark, table), expected)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_last_purchase_table_outlives_its_checkpoint(spark, scratch, folder):
    from tablekit.sources import INVOICE_LINES_SCHEMA

    table = f"{scratch}/table"
    assert invoices.stored_last_purchase(spark, table).count() == 0
    # lines made up for the test, each streamed from a folder and checkpoint of its own
    steps = [(5, "1/2/2011 9:00"), (6, "1/3/2011 9:00"), (5, "3/4/2011 9:00"), (6, "1/1/2011 9:00")]
    for i, (customer, when) in enumerate(steps):
        source = f"{scratch}/src{i}"
        spark.createDataFrame([("1", "A", "x", 1, when, 1.0, customer, "K")],
                              INVOICE_LINES_SCHEMA).write.parquet(source)
        out = invoices.run_last_purchase_upsert(spark, source, table, f"{scratch}/ckpt{i}")
    assert {(r.customer_id, str(r.last_purchase_day)) for r in out.collect()} == {
        (5, "2011-03-04"), (6, "2011-01-03")}
    # each merge wrote only the bucket of its customer
    assert spark.read.parquet(f"{table}/commits").count() == len(steps)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_replayed_batch_output_is_read_once(spark, scratch, folder):
    updates = f"{scratch}/updates"
    write = invoices.append_batches_to(updates)
    first = spark.createDataFrame([("K", 1, 5.0), ("L", 1, 2.0)], "country string, day int, sales double")
    later = spark.createDataFrame([("K", 1, 7.0)], "country string, day int, sales double")
    write(first, 0)
    write(later, 1)
    write(later, 1)
    got = {(r.country, r.sales) for r in invoices.latest_rows(spark.read.parquet(updates), ["country", "day"]).collect()}
    assert got == {("K", 7.0), ("L", 2.0)}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_stream_fails_on_unparsable_dates(spark, scratch, folder):
    from tablekit.sources import INVOICE_LINES_SCHEMA

    # invoice lines made up for the test; the second one has a broken time
    rows = [("1", "A", "x", 2, "12/1/2010 8:26", 1.5, 5, "K"),
            ("2", "A", "x", -1, "12/41/2010 8:26", 1.5, None, "K")]
    source = f"{scratch}/src"
    spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).write.parquet(source)
    with pytest.raises(Exception, match="unparsable date"):
        invoices.run_clean_lines(spark, source, f"{scratch}/t", f"{scratch}/c")
