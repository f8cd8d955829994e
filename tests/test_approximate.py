"""Sketch-based jobs stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tablekit.plans import heroes, retail


def _within_rank(values, q, v, e):
    data = sorted(values)
    n = len(data)
    lo, hi = math.floor((q - e) * n), math.ceil((q + e) * n)
    ranks = [i + 1 for i, x in enumerate(data) if x == v]
    return bool(ranks) and any(lo <= r <= hi for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_hero_quartiles_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = heroes.approx_hero_weight_quantiles(spark, root).orderBy("q").collect()
    hero = spark.read.parquet(f"{root}/heroes.parquet")
    values = [r.weight for r in heroes.known_weights(hero).collect() if not math.isnan(r.weight)]
    assert [r.q for r in rows] == [0.25, 0.5, 0.75]
    assert all(_within_rank(values, r.q, r.weight, 0.01) for r in rows)
    assert [r.weight for r in rows] == sorted(r.weight for r in rows)


def test_approx_line_amount_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = retail.approx_line_amount_quantiles(spark, root).orderBy("q").collect()
    lines = spark.read.parquet(f"{root}/invoice_lines.parquet")
    values = [r.amount for r in retail.clean_line_amounts(lines).select("amount").collect()]
    assert len(rows) == 10
    assert all(_within_rank(values, r.q, r.amount, 0.001) for r in rows)


def test_approx_monitor_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r.country: r for r in retail.approx_weekly_country_monitor(spark, root).collect()}
    exact = {r.country: r for r in retail.weekly_country_monitor(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for country, e in exact.items():
        a = approx[country]
        for w in ("1w", "2w", "4w", "ytd"):
            assert a[f"sales_{w}"] == e[f"sales_{w}"]
            for m in ("customers", "invoices"):
                want, got = e[f"{m}_{w}"], a[f"{m}_{w}"]
                if want == 0:
                    assert got == 0
                else:
                    assert abs(got - want) <= 0.15 * want


def test_no_values_no_rows(spark):
    empty = spark.createDataFrame([(None,)], "weight double")
    from tablekit.operators import distribution

    assert distribution.approx_quantiles(empty, "weight", [0.5], 0.01).count() == 0
    assert distribution.approx_quantiles(empty.where(F.lit(False)), "weight", [0.5], 0.01).count() == 0
