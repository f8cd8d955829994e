"""Small hand-checked cases that pin boundaries of the operators."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tablekit.operators import distribution, features, profile, relational
from tablekit.plans import heroes as hero_jobs
from tablekit.plans import retail

WEIGHTS = [None, -99.0, 0.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0, 112.25, 600.0, 1000.0]
VALID = [w for w in WEIGHTS if w is not None and w != -99.0]

BANDS = [
    (-100.0, 0.0, "NA"), (0.001, 50.0, "0-50 Lbs"), (50.0, 100.0, "51-100 Lbs"),
    (100.0, 200.0, "101-200 Lbs"), (200.0, 300.0, "201-300 Lbs"), (300.0, 400.0, "301-400 Lbs"),
    (400.0, 500.0, "401-500 Lbs"), (500.0, 600.0, "501-600 Lbs"), (600.0, 1000.0, "600+ Lbs"),
]


@pytest.fixture()
def weights(spark):
    rows = [(i + 1, w) for i, w in enumerate(WEIGHTS)]
    return spark.createDataFrame(rows, "hero_id long, weight double")


@pytest.fixture()
def bands(spark):
    return spark.createDataFrame(BANDS, "lo double, hi double, label string")


def valid(df):
    return relational.exclude_sentinel(df, "weight", -99)


def test_distinct_and_null_counts(weights):
    assert relational.select_columns(weights, ["weight"]).distinct().count() == 12
    assert profile.count_distinct(weights, "weight").first()[0] == 11
    assert profile.null_profile(weights, ["weight"]).first()["weight"] == 1
    assert profile.distinct_values(weights, ["weight"]).count() == 12


def test_summary_with_and_without_sentinel(weights):
    all_rows = profile.summary_stats(weights, "weight").first()
    assert (all_rows.min_weight, all_rows.max_weight, all_rows.sum_weight) == (-99.0, 1000.0, 2063.25)
    kept = profile.summary_stats(valid(weights), "weight").first()
    assert (kept.min_weight, kept.max_weight, kept.sum_weight) == (0.0, 1000.0, 2162.25)
    assert kept.mean_weight == pytest.approx(216.225)


def test_exact_quartiles_are_data_values(weights):
    row = distribution.quantile_row(valid(weights), "weight", [0.25, 0.5, 0.75],
                                    ["q1", "median", "q3"]).first()
    assert (row.q1, row.median, row.q3) == (60.0, 80.0, 112.25)


def test_quantiles_exact_or_sketched(weights):
    exact = {r.q: r.value for r in distribution.quantiles(valid(weights), "weight", [0.5]).collect()}
    assert exact == {0.5: 80.0}
    approx = distribution.quantiles(valid(weights), "weight", [0.5], relative_error=0.01).first()
    assert approx.value == 80.0


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([(None,), (float("nan"),)], "weight double")
    row = distribution.quantile_row(empty, "weight", [0.5], ["m"]).first()
    assert row.m is None
    assert distribution.exact_quantiles(empty, "weight", [0.1, 0.9]).count() == 0


@pytest.mark.parametrize("bins,expected", [
    (11, [6, 2, 0, 0, 0, 0, 1, 0, 0, 0, 1]),
    (10, [7, 1, 0, 0, 0, 1, 0, 0, 0, 1]),
])
def test_histogram_is_right_closed(weights, bins, expected):
    rows = distribution.histogram(valid(weights), "weight", bins).orderBy("bin").collect()
    assert [r["count"] for r in rows] == expected
    assert rows[0].lower == 0.0 and rows[-1].upper == pytest.approx(1000.0)


def test_histogram_of_one_value_is_widened(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "weight double")
    rows = distribution.histogram(df, "weight", 11).orderBy("bin").collect()
    assert rows[0].lower == pytest.approx(4.995) and rows[-1].upper == pytest.approx(5.005)
    assert sum(r["count"] for r in rows) == 2


def test_histogram_of_nothing_has_no_rows(spark):
    df = spark.createDataFrame([(None,)], "weight double")
    assert distribution.histogram(df, "weight", 11).count() == 0


def test_binarize_is_strict_and_null_safe(spark, weights):
    nan = spark.createDataFrame([(99, float("nan"))], "hero_id long, weight double")
    out = features.binarize(weights.unionByName(nan), "weight", "heavy", 112.25)
    heavy = {r.hero_id: r.heavy for r in out.collect()}
    assert heavy[11] == 1.0 and heavy[12] == 1.0
    assert heavy[10] == 0.0 and heavy[1] == 0.0 and heavy[99] == 0.0
    assert sum(heavy.values()) == 2.0


def test_fences_and_outlier_flags(weights):
    fences = features.iqr_bounds(weights, ["weight"], 1.5, sentinel=-99).first()
    assert (fences.lower, fences.upper) == (-18.375, 190.625)
    flagged = features.flag_outliers(valid(weights), ["weight"]).collect()
    assert sorted(r.weight for r in flagged if r.weight_out == 1) == [600.0, 1000.0]


def test_outlier_flags_for_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("nan"),), (None,)], "x double")
    flags = {(r.x if r.x is None or not math.isnan(r.x) else "nan"): r.x_out
             for r in features.flag_outliers(df, ["x"]).collect()}
    assert flags["nan"] == 1 and flags[None] == 1 and flags[2.0] == 0


def test_quantile_rank_with_four_buckets(weights):
    out = features.quantile_rank(valid(weights), "weight", 4, "score")
    rows = sorted(out.collect(), key=lambda r: r.weight)
    assert [r.ranking for r in rows] == [0, 0, 0, 1, 1, 2, 2, 2, 3, 3]
    assert [r.score for r in rows] == [4 - r.ranking for r in rows]


def test_quantile_rank_with_many_buckets(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 2001)], "w double")
    out = features.quantile_rank(df, "w", 1000, "score").collect()
    assert all(r.ranking == (int(r.w) - 1) // 2 for r in out)


def test_quantile_rank_without_invert_keeps_rank(weights):
    out = features.quantile_rank(valid(weights), "weight", 4, "score", invert=False)
    assert all(r.score == r.ranking for r in out.collect())


def test_threshold_index_boundaries(spark):
    df = spark.createDataFrame([(50.0,), (50.5,), (900.0,), (-99.0,), (None,), (float("nan"),)],
                               "w double")
    out = features.threshold_index(df, "w", [50, 100, 200, 400, 800], "i").collect()
    got = [r.i for r in out]
    assert got == [0, 1, 5, 0, None, None]


def test_band_counts_plain_and_imputed(weights, bands):
    plain = {r.label: r["count"] for r in features.band_counts(weights, "weight", bands).collect()}
    assert plain == {None: 3, "101-200 Lbs": 2, "51-100 Lbs": 5, "600+ Lbs": 1, "NA": 1}
    imputed = features.band_counts(weights, "weight", bands, impute=-99.0).collect()
    assert [(r.label, r["count"]) for r in imputed] == [
        (None, 2), ("101-200 Lbs", 2), ("51-100 Lbs", 5), ("600+ Lbs", 1), ("NA", 2)]


def test_overlapping_bands_multiply_rows(spark):
    df = spark.createDataFrame([(5.0,)], "w double")
    bands = spark.createDataFrame([(0.0, 10.0, "a"), (4.0, 6.0, "b")], "lo double, hi double, label string")
    assert relational.range_join(df, "w", bands).count() == 2


@pytest.mark.parametrize("n", [9, 257, 10_000])
def test_bands_of_any_number_match_brute_force(spark, n):
    rng = random.Random(n)
    lows = [float(rng.randrange(-50, 2 * n)) for _ in range(n - 3)]
    bands = [(lo, lo + rng.choice([0.0, 0.5, 1.0, 3.0, 40.0]), f"b{i}") for i, lo in enumerate(lows)]
    bands += [(float("-inf"), -45.0, "low"), (2.0 * n, float("inf"), "high"), (5.0, 2.0, "reversed")]
    values = [None, float("nan"), -1e9, 1e9, 0.0, -45.0] + [rng.uniform(-60, 2 * n + 50) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, w double")
    table = spark.createDataFrame(bands, "lo double, hi double, label string")
    held = {i: sorted(b for b in bands if v is not None and b[0] <= v < b[1])
            for i, v in enumerate(values)}
    found = relational.range_join(rows, "w", table).select("id", "label").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((i, b) for i, bs in held.items() for b in ([b[2] for b in bs] or [None])), key=str)
    first = relational.with_band_label(rows, table, F.col("w"), "band").select("id", "band").collect()
    assert dict(map(tuple, first)) == {i: bs[0][2] if bs else None for i, bs in held.items()}
    assert len(first) == len(values)


def test_quantile_buckets_stay_even_with_an_outlier(spark):
    values = spark.range(20_000).select((F.lit(1.6e9) + F.col("id") * 5000).alias("v")).union(
        spark.createDataFrame([(0.0,)], "v double"))
    edges = values.agg(F.percentile_approx("v", [k / 64 for k in range(1, 64)], 512).alias("e")).first().e
    sizes = values.groupBy(distribution._edges_below(
        F.col("v"), F.array(*map(F.lit, edges)), 64).alias("b")).count().collect()
    assert max(r["count"] for r in sizes) < 0.03 * 20_001
    assert [r.value for r in distribution.exact_quantiles(values, "v", [0, 0.5, 1]).orderBy("q").collect()] == [
        0.0, 1.6e9 + 9_999 * 5000, 1.6e9 + 19_999 * 5000]


def test_standardize_without_centering(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (9.0,), (None,)], "w double")
    got = [r.z for r in features.standardize(df, "w", "z").orderBy("w").collect()]
    assert got[0] is None and got[1:] == pytest.approx([0.25, 1.25, 2.25])
    flat = spark.createDataFrame([(3.0,), (3.0,), (3.0,)], "w double")
    assert [r.z for r in features.standardize(flat, "w", "z").collect()] == [0.0, 0.0, 0.0]
    single = spark.createDataFrame([(3.0,)], "w double")
    assert features.standardize(single, "w", "z").first().z == 0.0


def test_convert_units_keeps_null_and_narrows(spark, weights):
    out = {r.hero_id: r.kg for r in features.convert_units(weights, "weight", "kg").collect()}
    assert out[1] is None
    assert out[4] == pytest.approx(50 * 0.4536, rel=1e-6)
    assert out[2] == pytest.approx(-99 * 0.4536, rel=1e-6)


def test_replace_sentinel_real_null_or_text(spark):
    df = spark.createDataFrame([("-",), ("Human",), (None,), (" - ",)], "race string")
    real = [r.c for r in relational.replace_sentinel(df, "race", "c", "-").collect()]
    assert real == [None, "Human", None, " - "]
    text = [r.c for r in relational.replace_sentinel(df, "race", "c", "-", "null").collect()]
    assert text[0] == "null"


def test_exclude_sentinel_drops_nulls_too(weights):
    assert valid(weights).count() == 10


def test_fill_nulls_leaves_text(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "a long, s string, d double")
    row = relational.fill_nulls(df, 0).first()
    assert row.a == 0 and row.s is None and row.d == 0.0


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 7.0), (4, 1.0)], "id long, v double")
    assert [r.id for r in relational.top_k(df, "v", 3, tie_break=["id"]).collect()] == [2, 3, 1]


# ---------------------------------------------------------------- sales

# Invoice lines made up for the test; rows sit on the reporting boundaries.
SALES = [
    ("100001", 2, "3/1/2010 9:00", 10.00, 1, "A"),
    ("100001", 1, "3/1/2010 9:00", 5.00, 1, "A"),
    ("100002", 3, "12/10/2010 0:00", 5.00, 2, "A"),
    ("100003", 1, "6/9/2011 23:59", 25.00, 1, "A"),
    ("100004", 4, "6/10/2011 0:00", 10.00, 1, "A"),
    ("100005", 2, "11/13/2011 12:00", 10.00, 2, "A"),
    ("100006", 1, "11/27/2011 12:00", 30.00, 2, "A"),
    ("100007", 1, "12/4/2011 12:00", 10.00, 3, "A"),
    ("100008", 5, "7/1/2010 12:00", 10.00, 4, "B"),
    ("100009", 1, "12/3/2011 12:00", 8.00, 1, "C"),
    ("C100010", -1, "12/5/2011 12:00", 10.00, 3, "A"),
    ("100011", 1, "12/5/2011 12:00", 0.00, 3, "A"),
    ("100012", 1, "12/5/2011 12:00", 10.00, None, "A"),
]


@pytest.fixture()
def lines(spark):
    rows = [(inv, "s1", "ITEM", q, d, p, c, country) for inv, q, d, p, c, country in SALES]
    schema = ("invoice string, stock_code string, description string, quantity int, "
              "invoice_date string, price double, customer_id long, country string")
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def sales(lines):
    return retail.prepared_sales(lines)


def test_invalid_lines_and_audit(lines):
    bad = {r.invoice: (r.non_positive_quantity, r.non_positive_price)
           for r in retail.invalid_sales(lines).collect()}
    assert bad == {"C100010": (True, False), "100011": (False, True)}
    audit = retail.cleaning_audit(lines).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (13, 10, 3)


def test_basket_size_2010(sales):
    got = [(r.country, r.sales, r.invoices, r.basket_size) for r in retail.basket_size(sales, 2010).collect()]
    assert got == [("B", 50.0, 1, 50.0), ("A", 40.0, 2, 20.0)]


def test_period_metrics(sales):
    prev = {r.country: (r.sales, r.invoices, r.basket_size)
            for r in retail.period_metrics(sales, "2010-12-10", "2011-06-09").collect()}
    assert prev == {"A": (40.0, 2, 20.0)}
    cur = {r.country: (r.sales, r.invoices, r.basket_size)
           for r in retail.period_metrics(sales, "2011-06-10", "2011-12-10").collect()}
    assert cur == {"A": (100.0, 4, 25.0), "C": (8.0, 1, 8.0)}


def test_period_growth_needs_both_periods(sales):
    rows = retail.period_growth(sales).collect()
    assert [r.country for r in rows] == ["A"]
    assert rows[0].sales_growth == pytest.approx(1.5)
    assert rows[0].basket_growth == pytest.approx(0.25)


def test_trailing_activity(sales):
    rows = {r.country: r for r in retail.trailing_activity(sales).collect()}
    a, b, c = rows["A"], rows["B"], rows["C"]
    assert (a.customers_1w, a.customers_2w, a.customers_4w, a.customers_ytd) == (1, 2, 2, 3)
    assert (a.sales_1w, a.sales_2w, a.sales_4w, a.sales_ytd) == (10.0, 40.0, 60.0, 125.0)
    assert (a.invoices_1w, a.invoices_2w, a.invoices_4w, a.invoices_ytd) == (1, 2, 3, 5)
    assert (c.customers_1w, c.customers_2w, c.sales_2w, c.invoices_ytd) == (0, 1, 8.0, 1)
    assert (b.customers_ytd, b.sales_ytd, b.invoices_ytd, b.sales_1w) == (0, 0.0, 0, 0.0)


def test_recency(sales):
    rec = {(r.customer_id, r.country): r.days_since for r in retail.customer_recency(sales).collect()}
    assert rec == {(1, "A"): 183, (2, "A"): 13, (3, "A"): 6, (4, "B"): 527, (1, "C"): 7}
    avg = [(r.country, r.avg_days_since_last_purchase) for r in retail.average_recency(sales).collect()]
    assert [c for c, _ in avg] == ["C", "A", "B"]
    assert avg[1][1] == pytest.approx(202 / 3)


def test_recency_can_be_negative(sales):
    rec = retail.customer_recency(sales, dt.date(2011, 1, 1)).collect()
    assert min(r.days_since for r in rec) < 0


def test_unparsable_date_fails(spark, lines):
    bad = lines.limit(1).withColumn("invoice_date", F.lit("2011-13-45"))
    with pytest.raises(Exception, match="unparsable date"):
        retail.prepared_sales(bad).collect()


def test_growth_with_zero_previous_is_null(spark):
    df = spark.createDataFrame([(0.0, 5.0)], "p double, c double")
    from tablekit.functions.scalar import growth_rate, ratio
    row = df.select(growth_rate("c", "p").alias("g"), ratio("c", "p").alias("r")).first()
    assert row.g is None and row.r is None


def test_parse_thresholds(spark):
    from tablekit.functions.scalar import count_below, parse_thresholds
    df = spark.createDataFrame(
        [("[50, 100, 200]", 150.0), ("[]", 5.0), ("[112.25]", 112.25), ("not json", 5.0),
         ('[1, "a"]', 5.0), ("[50]", None)],
        "t string, w double")
    got = [r.i for r in df.select(count_below("w", parse_thresholds("t")).alias("i")).collect()]
    assert got == [2, 0, 0, None, None, None]


def test_enriched_heroes_keep_one_row_each(spark, weights, bands):
    sheet = weights.withColumn("race", F.lit("-"))
    overlapping = bands.unionByName(spark.createDataFrame([(0.0, 2000.0, "all")], bands.schema))
    out = hero_jobs.enrich_heroes(sheet, overlapping)
    assert out.count() == weights.count()
    row = {r.hero_id: r for r in out.collect()}
    assert row[1].weight_band is None and row[1].weight_imputed == -99.0
    # the first band by lower bound wins where bands overlap
    assert row[4].weight_band == "all" and row[4].clean_race is None
    plain = {r.hero_id: r.weight_band for r in hero_jobs.enrich_heroes(sheet, bands).collect()}
    assert plain[4] == "51-100 Lbs" and plain[12] is None and plain[2] == "NA"


def test_empty_and_all_null_inputs(spark, bands):
    nulls = spark.createDataFrame([(1, None, None), (2, None, None)], "hero_id long, g string, weight double")
    stats = profile.summary_stats(nulls, "weight").first()
    assert all(v is None for v in stats)
    grouped = profile.grouped_stats(nulls, ["g"], "weight").collect()
    assert len(grouped) == 1 and grouped[0].g is None and grouped[0].sum_weight is None
    assert profile.null_profile(nulls).first().asDict() == {"hero_id": 0, "g": 2, "weight": 2}
    empty = nulls.where(F.lit(False))
    assert profile.null_profile(empty).first().weight == 0
    assert profile.row_count(empty).first().rows == 0
    assert features.band_counts(empty, "weight", bands).count() == 0
    assert [r["count"] for r in features.band_counts(nulls, "weight", bands).collect()] == [2]
    scaled = features.standardize(nulls, "weight", "z").collect()
    assert all(r.z is None for r in scaled)
    fences = features.iqr_bounds(nulls, ["weight"]).first()
    assert fences.measure == "weight" and fences.q1 is None and fences.upper is None


def test_reports_on_no_clean_lines(spark, lines):
    none_clean = retail.prepared_sales(lines.where(F.col("quantity") < 0))
    assert retail.trailing_activity(none_clean).count() == 0
    assert retail.period_growth(none_clean).count() == 0
    assert retail.basket_size(none_clean).count() == 0
    audit = retail.cleaning_audit(lines.where(F.lit(False))).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (0, 0, 0)
