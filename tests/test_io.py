"""CSV round trips, the batch ingest job and plan shapes."""

import math

import pytest

from tablekit.plans import heroes, ingest, retail
from tablekit.sources import (
    INVOICE_LINES_SCHEMA,
    literal_table,
    read_csv,
    work_dir,
    write_csv,
)
from tablekit.sources import files

# Odd invoice lines made up for the test: separators, quotes, line breaks,
# padding, empty text next to NULL, NaN, and a large id.
ODD_LINES = [
    ("536365", "85123A", 'WHITE "HANGING" HEART, T-LIGHT', 6, "12/1/2010 8:26", 2.55, 17850, "Aldoria"),
    ("536366", "22633", "  padded both sides  ", 6, "12/1/2010 8:28", 1.85, None, "Brevonia "),
    ("C536379", "D", "", -1, "12/1/2010 9:41", 27.5, 14527, "Aldoria"),
    ("536380", "MAN", "first line\nsecond line", 1, "12/1/2010 9:45", float("nan"), 9007199254740993, "X,Y"),
    ("536381", "SHIP", None, 0, "1/12/2011 17:05", -0.0, 1, "Aldoria"),
]


def _same_rows(a, b):
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    return sorted(map(norm, a), key=str) == sorted(map(norm, b), key=str)


def test_csv_round_trip_is_lossless(spark, scratch):
    src = spark.createDataFrame(ODD_LINES, INVOICE_LINES_SCHEMA)
    path = write_csv(src, f"{scratch}/lines")
    back = read_csv(spark, path, INVOICE_LINES_SCHEMA, multi_line=True)
    assert back.schema == src.schema
    assert _same_rows(back.collect(), src.collect())


def test_csv_round_trip_of_tables(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/odd/invoice_lines.parquet")
    back = retail.read_invoice_lines_csv(spark, write_csv(lines, f"{scratch}/lines"))
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    root = f"{data_dir}/odd"
    h = write_csv(spark.read.parquet(f"{root}/heroes.parquet"), f"{scratch}/heroes")
    p = write_csv(spark.read.parquet(f"{root}/hero_powers.parquet"), f"{scratch}/powers")
    joined = heroes.read_hero_sheets_csv(spark, h, p)
    direct = heroes.hero_powers_join(spark, root)
    assert joined.columns == direct.columns
    assert joined.exceptAll(direct).count() == 0 and direct.exceptAll(joined).count() == 0


def test_read_csv_infers_types_without_schema(spark, scratch):
    src = spark.createDataFrame([(1, 2.5, "a")], "i int, d double, s string")
    back = read_csv(spark, write_csv(src, f"{scratch}/t"))
    assert [f.dataType.simpleString() for f in back.schema] == ["int", "double", "string"]


def test_read_csv_uses_header_names_not_positions(spark, scratch):
    src = spark.createDataFrame([(1, "Zed")], "hero_id long, name string")
    path = write_csv(src.select("name", "hero_id"), f"{scratch}/t")
    back = read_csv(spark, path, "hero_id long, name string")
    assert back.first().asDict() == {"hero_id": 1, "name": "Zed"}


def test_parts_are_written_while_rows_still_come(spark, tmp_path):
    path = f"{tmp_path}/parts"

    def run(batches):
        import glob
        import time

        import pyarrow as pa

        rows = 30_000
        for _ in batches:
            for _ in range(10):  # more than the buffers between a worker and its task hold
                yield pa.RecordBatch.from_pydict({"part": [i % 3 for i in range(rows)], "begun": [True] * rows})
            until = time.monotonic() + 20
            while not (files := glob.glob(f"{path}/**/part=*/*.parquet", recursive=True)) and time.monotonic() < until:
                time.sleep(0.1)
            yield pa.RecordBatch.from_pydict({"part": [3], "begun": [bool(files)]})

    limit = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    files.append_parts(spark.range(1, numPartitions=1).mapInArrow(run, "part bigint, begun boolean"), path, "part")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == limit
    back = spark.read.parquet(path)
    assert {r["part"]: r["count"] for r in back.groupBy("part").count().collect()} == {
        0: 100_000, 1: 100_000, 2: 100_000, 3: 1}
    assert back.where("part = 3").first().begun


def test_literal_table(spark):
    bands = literal_table(spark, [(0.0, 1.0, "a")], "lo double, hi double, label string")
    assert bands.first().label == "a"


def test_ingest_writes_clean_rejected_and_audit(spark, scratch):
    # invoice lines made up for the test
    rows = [("1", "A", "x", 2, "12/1/2010 8:26", 1.5, 5, "K"),
            ("1", "A", "x", 2, "12/1/2010 8:26", 1.5, 5, "K"),
            ("2", "B", None, -1, "12/2/2010 8:26", 1.5, 5, "K"),
            ("3", "B", None, 1, "12/2/2010 8:26", 0.0, None, "K"),
            ("4", "B", "y", 1, "12/3/2010 10:00", 3.0, None, "K")]
    lines = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
    result = ingest.ingest_invoice_lines(spark, lines, f"{scratch}/out")
    cleaned = spark.read.parquet(result.cleaned).collect()
    assert len(cleaned) == 2 and {r.amount for r in cleaned} == {3.0}
    assert (result.rows_before, result.rows_after, result.rows_removed) == (5, 2, 3)
    assert spark.read.parquet(result.rejected).count() == 2
    nulls = spark.read.parquet(result.null_profile).first()
    assert (nulls.customer_id, nulls.description, nulls.invoice) == (2, 2, 0)
    audit = spark.read.parquet(result.audit).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (5, 2, 3)


def test_ingest_fails_on_unparsable_dates_even_on_dropped_lines(spark, scratch):
    rows = [("1", "A", "x", 2, "12/1/2010 8:26", 1.5, 5, "K"),
            ("2", "A", "x", -2, "2010-12-01 08:26", 1.5, None, "K")]
    lines = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
    with pytest.raises(Exception, match="unparsable date"):
        ingest.ingest_invoice_lines(spark, lines, f"{scratch}/out")


def test_work_dir_comes_from_the_session(spark):
    folder = work_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert folder == (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(heroes.heroes_of_race(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(race,Cyborg)" in plan
    pruned = _plan(heroes.hero_valid_weights(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<hero_id:bigint,weight:double>" in pruned


def test_no_python_in_native_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (retail.weekly_country_monitor, retail.country_sales_growth,
                heroes.hero_weight_percentile_score, heroes.hero_weight_features,
                retail.line_amount_deciles):
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_monitor_scans_once_without_expand(spark, data_dir):
    df = retail.weekly_country_monitor(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Expand" not in plan


def test_clusters_need_a_shared_work_folder():
    assert files.is_shared("local[8]", "file:/data/warehouse")
    assert files.is_shared("yarn", "hdfs://store/warehouse")
    assert not files.is_shared("spark://host:7077", "file:/data/warehouse")
    assert not files.is_shared("local-cluster[2,1,1024]", "file:/data/warehouse")
