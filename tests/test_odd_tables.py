"""The hero jobs on a small folder of odd tables built by the test: names and
races that differ only by case or trailing space, markers, NaN, NULL and
repeated power rows."""

import math

import pytest

from tablekit.plans import heroes
from tablekit.sources import HERO_POWERS_SCHEMA, HEROES_SCHEMA, POWER_NAMES, WEIGHT_BANDS_SCHEMA

NAN = float("nan")

# Hero sheets and power rows made up for the test.
SHEETS = [
    (1, "Zed", "Male", "-", "Cyborg", "-", 180.0, "P", "-", "good", 110.0),
    (2, "Zed", "Female", "-", "cyborg", "-", -99.0, "P", "-", "bad", 600.0),
    (3, "Zed ", None, "-", "Cyborg ", "-", 170.0, None, "-", "good", NAN),
    (4, "Ann", "Male", "-", "-", "-", 160.0, "P", "-", "-", -99.0),
    (5, "Bo", "Male", "-", " - ", "-", None, "P", "-", "good", None),
    (6, "Cy", "-", "-", None, "-", 150.0, "P", "-", "neutral", 112.25),
]
FLAGS = tuple([True, False] + [False] * (len(POWER_NAMES) - 2))
POWERS = [("Zed",) + FLAGS, ("Zed",) + FLAGS, ("Nobody",) + FLAGS,
          ("Cy",) + tuple([None] * len(POWER_NAMES))]
BANDS = [(-100.0, 0.0, "NA"), (0.001, 50.0, "0-50 Lbs"), (50.0, 100.0, "51-100 Lbs"),
         (100.0, 200.0, "101-200 Lbs"), (600.0, 1000.0, "600+ Lbs")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-tables"))
    spark.createDataFrame(SHEETS, HEROES_SCHEMA).write.parquet(f"{folder}/heroes.parquet")
    spark.createDataFrame(POWERS, HERO_POWERS_SCHEMA).write.parquet(f"{folder}/hero_powers.parquet")
    spark.createDataFrame(BANDS, WEIGHT_BANDS_SCHEMA).write.parquet(f"{folder}/weight_bands.parquet")
    return folder


def by_id(df, col):
    return {r.hero_id: r[col] for r in df.collect()}


def test_race_matches_exactly(spark, root):
    assert [r.hero_id for r in heroes.heroes_of_race(spark, root).collect()] == [1]
    cleaned = by_id(heroes.hero_race_cleaned(spark, root), "clean_race")
    assert cleaned[4] is None and cleaned[5] == " - " and cleaned[6] is None and cleaned[3] == "Cyborg "
    assert heroes.race_distinct_count(spark, root).first().races == 5
    assert heroes.distinct_races(spark, root).count() == 6


def test_names_join_exactly_and_multiply(spark, root):
    joined = heroes.hero_powers_join(spark, root)
    per_id = {}
    for r in joined.collect():
        per_id[r.hero_id] = per_id.get(r.hero_id, 0) + 1
    assert per_id == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1}
    assert joined.columns[0] == "name" and joined.columns[-1] == POWER_NAMES[-1]
    unmatched = {(r.name, r.side, r.rows) for r in heroes.unmatched_hero_names(spark, root).collect()}
    assert unmatched == {("Zed ", "heroes", 1), ("Ann", "heroes", 1), ("Bo", "heroes", 1),
                         ("Nobody", "powers", 1)}
    dupes = {(r.name, r.heroes) for r in heroes.duplicate_hero_names(spark, root).collect()}
    assert dupes == {("Zed", 2)}


def test_power_counts(spark, root):
    powers = by_id(heroes.powers_per_hero(spark, root), "powers")
    assert powers == {1: 1, 2: 1, 3: None, 4: None, 5: None, 6: 0}
    prevalence = {r.power: (r.true_rows, r.known_rows, r.share)
                  for r in heroes.power_prevalence(spark, root).collect()}
    assert prevalence["agility"] == (3, 3, 1.0) and prevalence["flight"] == (0, 3, 0.0)


def test_weight_markers_and_nan(spark, root):
    heavy = by_id(heroes.hero_heavy_flag(spark, root), "heavy")
    assert heavy == {1: 0.0, 2: 1.0, 3: 0.0, 4: 0.0, 5: 0.0, 6: 0.0}
    cut = by_id(heroes.hero_weight_cut_index(spark, root), "cut_index")
    assert cut == {1: 2, 2: 4, 3: None, 4: 0, 5: None, 6: 2}
    valid = by_id(heroes.hero_valid_weights(spark, root), "weight")
    assert sorted(valid) == [1, 2, 3, 6] and math.isnan(valid[3])
    score = {r.hero_id: (r.ranking, r.percentile_weight)
             for r in heroes.hero_weight_percentile_score(spark, root).collect()}
    assert score[3] == (None, None) and score[1][1] > score[2][1]
    out = by_id(heroes.hero_weight_outliers(spark, root), "weight_out")
    assert out[3] == 1 and set(out) == {1, 2, 3, 6}


def test_bands_with_gaps(spark, root):
    counts = [(r.label, r.heroes) for r in heroes.hero_weight_band_counts(spark, root).collect()]
    assert counts == [(None, 2), ("101-200 Lbs", 2), ("600+ Lbs", 1), ("NA", 1)]
    imputed = [(r.label, r.heroes) for r in heroes.hero_weight_band_counts_imputed(spark, root).collect()]
    assert imputed == [(None, 1), ("101-200 Lbs", 2), ("600+ Lbs", 1), ("NA", 2)]
