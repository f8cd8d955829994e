"""Similar names, running maxima, as-of joins, frequent pairs and k-means
against brute force on small random rows."""

import random
from itertools import combinations

import numpy as np
import pytest

from tablekit.operators.clusters import k_means
from tablekit.operators.itemsets import frequent_pairs
from tablekit.operators.ordered import as_of_join, running_max
from tablekit.operators.similarity import SHORT_TEXT, nearest_texts
from tablekit.plans import customers, products


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng: random.Random, text: str, edits_made: int) -> str:
    for _ in range(edits_made):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "é", "b", "a "]) + text[at + rng.randrange(2):]
    return text


@pytest.mark.parametrize("distance", [1, 2])
def test_nearest_texts_are_those_of_a_full_comparison(spark, distance):
    rng = random.Random(distance)
    sizes = [0, 1, 2, 3, 6, 9, SHORT_TEXT - 2, SHORT_TEXT - 1, SHORT_TEXT, SHORT_TEXT + 1, SHORT_TEXT + 2, 120]
    left = ["".join(rng.choice("abéC ") for _ in range(n)) for n in sizes for _ in range(6)]
    right = [changed(rng, t, rng.randrange(4)) for t in left]
    expected = set()
    for a in set(left):
        near = {b: edits(a.strip(" ").lower(), b.strip(" ").lower()) for b in set(right)}
        best = min(near.values())
        expected |= ({(a, b, d) for b, d in near.items() if d == best} if best <= distance
                     else {(a, None, None)})
    found = nearest_texts(spark.createDataFrame([(t,) for t in [*left, None]], "name string"),
                          spark.createDataFrame([(t,) for t in [*right, None]], "other string"),
                          "name", "other", distance)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_keys_of_texts_are_made_in_many_tasks_and_never_broadcast(spark, capsys):
    names = spark.createDataFrame([("anna",), ("hanna",)], "name string")
    nearest_texts(names, names.withColumnRenamed("name", "other"), "name", "other").explain()
    plan = capsys.readouterr().out.splitlines()
    assert sum("REPARTITION_BY_NUM" in line for line in plan) >= 2
    assert [line for line in plan if "Join" in line and "_key" in line]
    assert all("SortMergeJoin" in line for line in plan if "Join" in line and "_key" in line)


@pytest.mark.parametrize("before", [True, False])
def test_running_max_equals_one_ordered_pass(spark, before):
    rng = random.Random(3)
    special = [None, float("nan"), float("inf"), -float("inf")]
    rows = [(rng.choice(["x", "x", "x", "y", None]), rng.choice([*special, *map(float, range(40))]), i,
             rng.choice([None, *range(100)])) for i in range(600)]

    def place(row):
        at = row[1]
        return (at is not None, (at != at, 0 if at != at else at) if at is not None else (), row[2])

    expected = {}
    for key in ("x", "y", None):
        top = None
        for row in sorted((r for r in rows if r[0] == key), key=place):
            with_row = max((v for v in (top, row[3]) if v is not None), default=None)
            expected[row[2]] = top if before else with_row
            top = with_row
    df = spark.createDataFrame(rows, "k string, at double, id int, v int")
    found = running_max(df, "v", ["at", "id"], "top", keys=["k"], before=before, ranges=7)
    assert {r.id: r.top for r in found.collect()} == expected


def test_as_of_join_takes_the_latest_event_up_to_each_row(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, *range(50)])) for i in range(200)]
    events = [(rng.choice(["a", "a", None]), rng.choice([None, *range(50)]), str(rng.randrange(9)))
              for _ in range(60)]
    expected = {}
    for i, key, at in rows:
        past = [e for e in events if None not in (key, at, e[1]) and e[0] == key and e[1] <= at]
        last = max((e[1] for e in past), default=None)
        expected[i] = min((e[2] for e in past if e[1] == last), default=None)
    found = as_of_join(spark.createDataFrame(rows, "id int, k string, at int"),
                       spark.createDataFrame(events, "k string, at int, name string"), ["k"], "at", ["name"])
    assert found.columns == ["id", "k", "at", "name"]
    assert {r.id: r.name for r in found.collect()} == expected and found.count() == len(rows)


def test_frequent_pairs_count_every_basket(spark):
    rng = random.Random(7)
    baskets = {str(b): {f"i{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(1, 12))}
               for b in range(80)} | {"huge": {f"i{n}" for n in range(60)}}
    rows = [(b, i) for b, items in baskets.items() for i in items for _ in range(rng.randrange(1, 3))]
    expected = {}
    for a, b in combinations(sorted({i for items in baskets.values() for i in items}), 2):
        both = sum({a, b} <= items for items in baskets.values())
        if both * 20 >= len(baskets):
            expected[a, b] = (both, sum(a in s for s in baskets.values()),
                              sum(b in s for s in baskets.values()), len(baskets))
    df = spark.createDataFrame([*rows, (None, "i1"), ("9", None)], "basket string, item string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in frequent_pairs(df, "basket", "item", "0.05").collect()}
    assert expected and found == expected


def test_k_means_groups_are_settled(spark):
    rng = np.random.default_rng(1)
    at = np.concatenate([rng.normal(c, 1, (300, 2)) for c in [(0, 0), (3, 0), (0, 5)]]).round(1)
    df = spark.createDataFrame([tuple(map(float, p)) for p in at], "x double, y double")
    found = k_means(df, ["x", "y"], 3, "g", start_points=50).toPandas()
    points, group = found[["x", "y"]].to_numpy(), found["g"].to_numpy()
    centers = np.array([points[group == g].mean(axis=0) for g in range(3)])
    nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert len(found) == 900 and (nearest != group).mean() <= 0.01
    assert found.groupby(["x", "y"])["g"].nunique().max() == 1


def test_k_means_with_few_or_no_points(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "x double")
    found = {r.x: r.g for r in k_means(df, ["x"], 4, "g").collect()}
    assert sorted(found) == [1.0, 2.0] and found[1.0] != found[2.0]
    assert k_means(df.limit(0), ["x"], 4, "g").count() == 0


def test_customers_lie_in_the_nearest_segment(spark, data_dir):
    found = customers.customer_segments(spark, f"{data_dir}/sf0.01").toPandas()
    measures = np.column_stack([found["recency_days"], np.log(found["invoices"]), np.log(found["sales"])])
    points, group = measures / measures.std(axis=0, ddof=1), found["segment"].to_numpy()
    centers = np.array([points[group == g].mean(axis=0) for g in range(4)])
    nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest != group).mean() <= 0.01


def test_predictions_rank_customers_and_products(spark, data_dir):
    """Judged on weeks that the estimates have not seen."""
    found = customers.customer_return_prediction(spark, f"{data_dir}/sf0.1").toPandas()
    chance = found["return_probability"].to_numpy()
    back, gone = chance[found["returned"]], chance[~found["returned"]]
    assert 0 <= chance.min() and chance.max() <= 1
    assert (np.sign(back[:, None] - gone).mean() + 1) / 2 >= 0.55
    assert abs(chance.mean() - found["returned"].mean()) <= 0.15
    weeks = products.product_demand_forecast(spark, f"{data_dir}/sf0.1").toPandas()
    sums = weeks.groupby("stock_code")[["forecast_units", "actual_units"]].sum().to_numpy()
    ahead, sold = np.sign(sums[:, None, :] - sums[None, :, :]).transpose(2, 0, 1)
    assert ((ahead * sold)[sold != 0].mean() + 1) / 2 >= 0.6
    assert 1 / 3 <= sums[:, 0].sum() / sums[:, 1].sum() <= 3
