"""Unit cases for the small relational, profiling and expression operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablekit.functions import scalar
from tablekit.operators import profile, relational


@pytest.fixture()
def people(spark):
    rows = [(1, "a", 10.0, dt.date(2011, 1, 1)), (2, "a", None, dt.date(2011, 12, 31)),
            (3, None, 5.0, dt.date(2012, 1, 1)), (4, "b", float("nan"), dt.date(2010, 12, 31))]
    return spark.createDataFrame(rows, "id long, g string, v double, d date")


def test_projection_and_renaming(people):
    out = relational.derive_columns(people, {"v2": F.col("v") * 2, "g": F.upper("g")})
    assert out.columns == ["id", "g", "v", "d", "v2"]
    assert relational.rename_columns(out, {"v2": "double_v"}).columns[-1] == "double_v"
    assert relational.drop_columns(out, ["v2", "d"]).columns == ["id", "g", "v"]
    assert relational.select_columns(out, ["v2", "id"]).columns == ["v2", "id"]


def test_filters(people):
    assert relational.filter_compare(people, "v", "<=", 5.0).count() == 1
    chained = relational.filter_compare(relational.filter_compare(people, "id", ">", 1), "id", "<=", 3)
    assert sorted(r.id for r in chained.collect()) == [2, 3]
    assert relational.filter_null(people, "g").first().id == 3
    assert relational.filter_equals(people, "g", "a").count() == 2


def test_date_ranges_are_whole_days_inclusive(spark, people):
    assert sorted(r.id for r in relational.filter_year(people, "d", 2011).collect()) == [1, 2]
    ts = spark.createDataFrame(
        [(dt.datetime(2011, 6, 9, 23, 59),), (dt.datetime(2011, 6, 10, 0, 0),)], "t timestamp")
    assert relational.filter_date_range(ts, "t", "2011-01-01", "2011-06-09").count() == 1


def test_missing_values(people):
    assert relational.drop_nulls(people, ["v"]).count() == 2
    filled = {r.id: r.v for r in relational.fill_nulls(people, 0).collect()}
    assert filled[2] == 0.0 and filled[4] == 0.0
    imputed = {r.id: r.w for r in relational.impute_constant(people, "v", "w", -99).collect()}
    assert imputed[2] == -99.0 and imputed[1] == 10.0


def test_joins(spark):
    left = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "k string, a long")
    right = spark.createDataFrame([("x", 10), ("x", 11), (None, 12)], "k string, b long")
    joined = relational.left_join(left, right, "k")
    assert joined.columns == ["k", "a", "b"] and joined.count() == 6
    assert relational.inner_join(left, right, "k").count() == 4


def test_sort_rows_puts_null_first_ascending(people):
    assert [r.g for r in relational.sort_rows(people, "g").collect()][0] is None
    assert [r.g for r in relational.sort_rows(people, "g", descending=True).collect()][-1] is None


def test_profiles_and_groups(people):
    assert profile.row_count(people).first().rows == 4
    assert profile.distinct_profile(people, ["g"]).first().g == 2
    counts = {r.g: r["count"] for r in profile.group_count(people, ["g"]).collect()}
    assert counts == {"a": 2, "b": 1, None: 1}
    stats = {r.g: r for r in profile.grouped_stats(people, ["g"], "v").collect()}
    assert stats["a"].min_v == 10.0 and stats["a"].stddev_v is None
    assert stats[None].sum_v == 5.0
    agg = profile.group_aggregate(people, ["g"], {"n": F.count("v"), "latest": F.max("d")})
    assert {r.g: r.n for r in agg.collect()} == {"a": 1, "b": 1, None: 1}


def test_conditional_aggregate_one_scan(people):
    out = profile.conditional_aggregate(
        people, ["g"],
        {"early": F.col("d") < F.lit(dt.date(2011, 6, 1)), "late": F.col("d") >= F.lit(dt.date(2011, 6, 1))},
        sums={"v": F.col("v")}, distinct_counts={"ids": F.col("id")},
    )
    rows = {r.g: r for r in out.collect()}
    assert rows["a"].v_early == 10.0 and rows["a"].v_late is None
    assert rows["a"].ids_early == 1 and rows["a"].ids_late == 1
    assert rows["b"].ids_late == 0


def test_column_names_with_spaces(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "`Customer ID` long, `a.b` long")
    assert profile.null_profile(df).first()["a.b"] == 1
    assert profile.distinct_profile(df).first()["Customer ID"] == 2


def test_scalar_expressions(spark):
    df = spark.createDataFrame([(dt.date(2011, 12, 10), dt.date(2011, 12, 3), 3, 19.65)],
                               "a date, b date, q int, p double")
    row = df.select(
        scalar.year_of("a").alias("y"),
        scalar.days_between("a", "b").alias("d"),
        scalar.days_before("a", 6).alias("w"),
        scalar.money(scalar.line_amount("q", "p")).alias("amt"),
        scalar.case_when(F.col("q") > 5, F.lit("big"), F.lit("small")).alias("c"),
        scalar.literal_array([1, 2.5]).alias("arr"),
    ).first()
    assert (row.y, row.d, row.w) == (2011, 7, dt.date(2011, 12, 4))
    assert row.amt == 58.95
    assert row.c == "small" and row.arr == [1.0, 2.5]


def test_case_when_null_condition_takes_default(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(scalar.case_when(F.col("x") > 1, F.lit(1), F.lit(0)).alias("c")).first().c == 0


def test_parse_date_accepts_dates_timestamps_and_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 1, 2, 13, 0), "2011-01-02", "1/2/2011 13:00")],
        "t timestamp, iso string, us string")
    row = df.select(scalar.parse_date("t").alias("a"), scalar.parse_date("iso").alias("b"),
                    scalar.parse_invoice_day("us").alias("c")).first()
    assert row.a == row.b == row.c == dt.date(2011, 1, 2)
