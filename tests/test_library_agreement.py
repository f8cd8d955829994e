"""The native operators give the same answers as Spark's ML transformers and
as users' own Python functions run through the UDF entry points."""

import math

import pytest
from pyspark.ml.feature import Binarizer, StandardScaler, VectorAssembler

from tablekit.operators import features, udfs


@pytest.fixture()
def weights(spark):
    rows = [(i, w) for i, w in enumerate(
        [None, -99.0, 0.0, 50.0, 112.25, 112.26, 600.0, 1000.0, float("nan"), 3.5])]
    return spark.createDataFrame(rows, "id long, weight double")


def test_binarize_equals_binarizer(weights):
    ours = {r.id: r.b for r in features.binarize(weights, "weight", "b", 112.25).collect()}
    ml = Binarizer(threshold=112.25, inputCol="weight", outputCol="b")
    theirs = {r.id: r.b for r in ml.transform(weights.na.drop()).collect()}
    for k, v in theirs.items():
        assert ours[k] == v
    assert ours[0] == 0.0


def test_standardize_equals_standard_scaler(spark, weights):
    known = weights.where("weight IS NOT NULL AND NOT isnan(weight)")
    vec = VectorAssembler(inputCols=["weight"], outputCol="v").transform(known)
    model = StandardScaler(inputCol="v", outputCol="s", withStd=True, withMean=False).fit(vec)
    theirs = {r.id: float(r.s[0]) for r in model.transform(vec).collect()}
    ours = {r.id: r.z for r in features.standardize(known, "weight", "z").collect()}
    assert ours == pytest.approx(theirs)


def test_user_function_through_arrow_udf(spark, weights):
    def pounds_to_kg(lbs):
        return lbs * 0.4536

    out = udfs.apply_scalar(weights, pounds_to_kg, "weight", "kg", "float")
    native = features.convert_units(weights, "weight", "kg_native")
    rows = out.join(native.select("id", "kg_native"), "id").collect()
    for r in rows:
        if r.kg is None or r.kg_native is None:
            assert r.kg is None and r.kg_native is None
        elif math.isnan(r.kg):
            assert math.isnan(r.kg_native)
        else:
            assert r.kg == r.kg_native


def test_user_function_over_several_columns_and_arrays(spark):
    df = spark.createDataFrame([(1, 5.0, [1.0, 4.0, 9.0]), (2, None, [1.0])], "id long, v double, cuts array<double>")

    def below(v, cuts):
        return sum(1 for c in cuts if c < v)

    out = {r.id: r.n for r in udfs.apply_multi(df, below, ["v", "cuts"], "n", "int").collect()}
    assert out == {1: 2, 2: None}


def test_map_batches_runs_a_batch_function(spark):
    import pandas as pd

    df = spark.range(100).selectExpr("CAST(id AS DOUBLE) AS x")

    def total(batches):
        for pdf in batches:
            yield pd.DataFrame({"rows": [len(pdf)], "total": [pdf["x"].sum()]})

    out = udfs.map_batches(df, total, "rows long, total double").collect()
    assert sum(r.rows for r in out) == 100 and sum(r.total for r in out) == 4950.0
