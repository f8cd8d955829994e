"""Properties: exact quantiles against brute force on skewed data, results
that do not depend on partitioning, and laws between reports."""

import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablekit.operators import distribution, features
from tablekit.plans import heroes, retail


def brute_quantile(values, q: Fraction):
    data = sorted(v for v in values if v is not None and not math.isnan(v))
    if not data:
        return None
    rank = max(1, -(-(q.numerator * len(data)) // q.denominator))
    return data[rank - 1]


def skewed_values(seed: int, n: int):
    rng = random.Random(seed)
    hot = rng.choice([-3.5, 0.0, 42.0])
    out = []
    for i in range(n):
        r = rng.random()
        if r < 0.34:
            out.append(hot)  # a third of the rows share one value
        elif r < 0.40:
            out.append(None)
        elif r < 0.42:
            out.append(float("nan"))
        elif r < 0.50:
            out.append(rng.choice([1e-9, -1e9, 1e12, -0.0, float("inf"), float("-inf")]))
        else:
            out.append(round(rng.lognormvariate(3, 2) * rng.choice([-1, 1]), 2))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("buckets", [1, 7, 1024])
def test_exact_quantiles_match_brute_force(spark, seed, buckets):
    values = skewed_values(seed, 3000)
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    probs = [Fraction(k, 100) for k in range(1, 101)] + [Fraction(0), Fraction(1, 3)]
    got = {r.q_index: r.value for r in
           distribution.exact_quantiles(df, "v", probs, buckets=buckets).collect()}
    for i, q in enumerate(probs):
        assert got[i] == brute_quantile(values, q), (i, q)


def test_quantiles_do_not_depend_on_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/invoice_lines.parquet")
    amounts = retail.clean_line_amounts(lines)
    probs = [0.1, 0.25, 0.5, 0.9, 0.99]
    one = distribution.exact_quantiles(amounts.coalesce(1), "amount", probs).orderBy("q_index").collect()
    many = distribution.exact_quantiles(amounts.repartition(13), "amount", probs).orderBy("q_index").collect()
    assert one == many


def test_histogram_counts_sum_and_agree_with_pandas_cut(spark, data_dir):
    hero = spark.read.parquet(f"{data_dir}/sf0.01/heroes.parquet")
    kept = heroes.known_weights(hero).repartition(7)
    rows = distribution.histogram(kept, "weight", 11).orderBy("bin").collect()
    values = pd.Series([r.weight for r in kept.collect() if not math.isnan(r.weight)])
    assert sum(r["count"] for r in rows) == len(values)
    expected = pd.cut(values, bins=11).value_counts(sort=False).tolist()
    assert [r["count"] for r in rows] == expected


def test_per_batch_histogram_matches_pandas_in_each_batch(spark):
    rng = np.random.default_rng(5)
    data = [(float(x),) for x in rng.normal(100, 30, 2500)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        df = spark.createDataFrame(data, "weight double").coalesce(1)
        out = distribution.per_batch_histogram(df, "weight", 11).orderBy("batch", "bin").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    batches = sorted({r.batch for r in out})
    assert len(batches) == 3
    values = [x for (x,) in data]
    for b in batches:
        chunk = pd.Series(values[b * 1000:(b + 1) * 1000])
        expected = pd.cut(chunk, bins=11).value_counts(sort=False).tolist()
        assert [r["count"] for r in out if r.batch == b] == expected


def test_percentile_score_is_monotone(spark, data_dir):
    rows = heroes.hero_weight_percentile_score(spark, f"{data_dir}/sf0.01").collect()
    ordered = sorted((r for r in rows if not math.isnan(r.weight)), key=lambda r: r.weight)
    scores = [r.percentile_weight for r in ordered]
    assert all(a >= b for a, b in zip(scores, scores[1:]))
    assert max(scores) == 100 and min(scores) >= 1
    by_weight = {}
    for r in ordered:
        by_weight.setdefault(r.weight, set()).add(r.percentile_weight)
    assert all(len(s) == 1 for s in by_weight.values())


def test_monitor_windows_nest(spark, data_dir):
    for r in retail.weekly_country_monitor(spark, f"{data_dir}/sf0.01").collect():
        for m in ("customers", "sales", "invoices"):
            vals = [r[f"{m}_{w}"] for w in ("1w", "2w", "4w", "ytd")]
            assert vals == sorted(vals)


def test_reports_agree_with_each_other(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    basket = {r.country: r.sales for r in retail.basket_size_by_country_2010(spark, root).collect()}
    daily = retail.daily_country_sales(spark, root).where(F.year("day") == 2010)
    summed = {r.country: r.s for r in daily.groupBy("country").agg(F.sum("sales").alias("s")).collect()}
    monthly = retail.basket_size_trend_monthly(spark, root).where(F.year("month") == 2010)
    by_month = {r.country: r.s for r in monthly.groupBy("country").agg(F.sum("sales").alias("s")).collect()}
    assert basket.keys() == summed.keys() == by_month.keys()
    for c in basket:
        assert basket[c] == pytest.approx(summed[c]) == pytest.approx(by_month[c])
    recency = {r.customer_id: r.recency_days for r in retail.customer_value_summary(spark, root).collect()}
    last = retail.customer_last_purchase(spark, root).groupBy("customer_id").agg(
        F.min("days_since").alias("d")).collect()
    assert recency == {r.customer_id: r.d for r in last}
    audit = retail.cleaning_audit_of_lines(spark, root).first()
    invalid = retail.invalid_invoice_lines(spark, root).count()
    lines = spark.read.parquet(f"{root}/invoice_lines.parquet")
    clean_or_invalid = lines.where((F.col("quantity") > 0) & (F.col("price") > 0)).count() + invalid
    assert clean_or_invalid == audit.rows_before


def test_line_amount_fences_flag_by_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = retail.line_amount_outliers(spark, root)
    fences = features.fence_row(retail.clean_line_amounts(
        spark.read.parquet(f"{root}/invoice_lines.parquet")), "amount").first()
    wrong = out.where(
        (F.col("amount_out") == 0) != F.col("amount").between(fences.lower, fences.upper)).count()
    assert wrong == 0


@pytest.mark.parametrize("seed", [11, 12])
def test_histogram_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [round(rng.uniform(-50, 50) ** 3, 2) for _ in range(2000)] + [7.0] * 700
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
    rows = distribution.histogram(df.repartition(6), "v", 20).orderBy("bin").collect()
    lo, hi = min(values), max(values)
    w = (hi - lo) / 20.0
    edges = [lo + k * w for k in range(1, 20)]
    expected = [0] * 20
    for v in values:
        expected[sum(1 for e in edges if v > e)] += 1
    assert [r["count"] for r in rows] == expected
    assert [r.lower for r in rows] == [lo + b * w for b in range(20)]


@pytest.mark.parametrize("buckets", [1, 7, 1024])
def test_quantiles_of_several_columns_match_brute_force(spark, buckets):
    a, b = skewed_values(21, 1500), skewed_values(22, 1500)
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(4)
    probs = [Fraction(k, 20) for k in range(1, 21)]
    columns = {"a": F.col("a"), "b": F.col("b"), "nothing": F.lit(None).cast("double")}
    got = {(r.measure, r.q_index): r.value for r in
           distribution.exact_quantiles_of_columns(df, columns, probs, buckets=buckets).collect()}
    assert not [k for k in got if k[0] == "nothing"]
    for name, values in (("a", a), ("b", b)):
        for i, q in enumerate(probs):
            assert got[(name, i)] == brute_quantile(values, q), (name, q)


def test_trailing_activity_matches_brute_force(spark):
    import datetime as dt

    from tablekit.sources import INVOICE_LINES_SCHEMA

    rng = random.Random(7)
    as_of = dt.date(2011, 12, 10)
    rows = []
    # invoice lines made up for the test: repeated rows, NULL customers,
    # returns, a customer in two countries and days after the as-of day
    for i in range(600):
        day = as_of - dt.timedelta(days=rng.randint(-3, 400))
        country = rng.choice(["A", "B", "C"])
        customer = rng.choice([None, 1, 2, 3, 4, 5, 6])
        qty = rng.choice([-2, 1, 2, 5])
        price = rng.choice([0.0, 1.25, 3.5])
        row = (f"{500000 + i // 3}", "S", "X", qty, f"{day.month}/{day.day}/{day.year} 9:30",
               price, customer, country)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    lines = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
    got = {r.country: r for r in retail.trailing_activity(retail.invoice_sales(lines), as_of).collect()}

    clean = [r for r in rows if r[6] is not None and r[3] > 0 and r[5] > 0]
    windows = {"1w": as_of - dt.timedelta(days=6), "2w": as_of - dt.timedelta(days=13),
               "4w": as_of - dt.timedelta(days=27), "ytd": dt.date(as_of.year, 1, 1)}

    def day_of(r):
        m, d, y = r[4].split(" ")[0].split("/")
        return dt.date(int(y), int(m), int(d))

    assert set(got) == {r[7] for r in clean}
    for country, g in got.items():
        mine = [r for r in clean if r[7] == country]
        for w, start in windows.items():
            inside = [r for r in mine if start <= day_of(r) <= as_of]
            assert g[f"customers_{w}"] == len({r[6] for r in inside})
            assert g[f"invoices_{w}"] == len({r[0] for r in inside})
            assert g[f"sales_{w}"] == pytest.approx(sum(r[3] * r[5] for r in inside))


def _generated_lines(spark, seed):
    import datetime as dt

    from tablekit.sources import INVOICE_LINES_SCHEMA

    rng = random.Random(seed)
    rows = []
    # invoice lines made up for the test, with returns, free lines, NULL
    # customers, repeated rows and one customer buying in two countries
    for i in range(500):
        day = dt.date(2010, 11, 1) + dt.timedelta(days=rng.randint(0, 420))
        customer = rng.choice([None, 1, 2, 3, 4])
        country = "B" if customer == 4 and rng.random() < 0.5 else rng.choice(["A", "C"])
        row = (f"{700000 + i // 4}", rng.choice(["S1", "S2"]), "X", rng.choice([-1, 1, 3]),
               f"{day.month}/{day.day}/{day.year} {rng.randint(0, 23)}:05",
               rng.choice([0.0, 0.85, 2.1]), customer, country)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows, spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def _day(text):
    import datetime as dt

    m, d, y = text.split(" ")[0].split("/")
    return dt.date(int(y), int(m), int(d))


@pytest.mark.parametrize("seed", [3, 4])
def test_growth_and_summaries_match_brute_force(spark, seed):
    import datetime as dt

    rows, lines = _generated_lines(spark, seed)
    clean = [r for r in rows if r[6] is not None and r[3] > 0 and r[5] > 0]
    prev, cur = (dt.date(2010, 12, 10), dt.date(2011, 6, 9)), (dt.date(2011, 6, 10), dt.date(2011, 12, 10))

    def measures(country, period):
        inside = [r for r in clean if r[7] == country and period[0] <= _day(r[4]) <= period[1]]
        return sum(r[3] * r[5] for r in inside), len({r[0] for r in inside})

    growth = {r.country: r for r in retail.period_growth(retail.prepared_sales(lines)).collect()}
    for country in {r[7] for r in clean}:
        (ps, pi), (cs, ci) = measures(country, prev), measures(country, cur)
        if pi and ci and ps > 0:
            g = growth[country]
            assert (g.previous_invoices, g.current_invoices) == (pi, ci)
            assert g.sales_growth == pytest.approx((cs - ps) / ps)
            assert g.basket_growth == pytest.approx((cs / ci - ps / pi) / (ps / pi))
        else:
            assert country not in growth

    summary = {r.customer_id: r for r in retail.customer_summary(retail.invoice_sales(lines)).collect()}
    for customer in {r[6] for r in clean}:
        mine = [r for r in clean if r[6] == customer]
        s = summary[customer]
        assert s.last_purchase_day == max(_day(r[4]) for r in mine)
        assert s.invoices == len({r[0] for r in mine}) and s.countries == len({r[7] for r in mine})
        assert s.sales == pytest.approx(sum(r[3] * r[5] for r in mine))

    daily = {(r.country, r.day): r for r in retail.daily_sales(retail.invoice_sales(lines)).collect()}
    keys = {(r[7], _day(r[4])) for r in clean}
    assert set(daily) == keys
    for key in keys:
        mine = [r for r in clean if (r[7], _day(r[4])) == key]
        d = daily[key]
        assert (d.lines, d.invoices, d.customers) == (len(mine), len({r[0] for r in mine}),
                                                      len({r[6] for r in mine}))


def test_invoice_level_reports_match_brute_force(spark, data_dir, scratch):
    rows, lines = _generated_lines(spark, 9)
    root = f"{scratch}/tables"
    lines.write.parquet(f"{root}/invoice_lines.parquet")
    totals = {r.invoice: r for r in retail.invoice_totals(spark, root).collect()}
    assert set(totals) == {r[0] for r in rows}
    for invoice, t in totals.items():
        mine = [r for r in rows if r[0] == invoice]
        assert t.lines == len(mine) and t.units == sum(r[3] for r in mine)
        assert t.amount == pytest.approx(sum(r[3] * r[5] for r in mine))
        assert t.invoice_day == min(_day(r[4]) for r in mine)
        assert t.country == min(r[7] for r in mine)
        assert t.customers == len({r[6] for r in mine if r[6] is not None})
    returns = {r.country: r for r in retail.country_return_rate(spark, root).collect()}
    for country, rr in returns.items():
        mine = [r for r in rows if r[7] == country]
        assert rr.sold_units == sum(r[3] for r in mine if r[3] > 0)
        assert rr.returned_units == -sum(r[3] for r in mine if r[3] < 0)
        assert rr.returned_value == pytest.approx(-sum(r[3] * r[5] for r in mine if r[3] < 0 and r[5] > 0))
