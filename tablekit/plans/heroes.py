"""Jobs over hero sheets (``heroes``), their power flags (``hero_powers``) and
the weight band table (``weight_bands``).

Every job takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame. Weights are pounds; ``-99`` is the sheet's marker
for an unknown weight and ``-`` its marker for unknown text. A job removes
markers only where its description says so.

Each job has a ``*_SQL`` constant beside it that states the same result in
plain SQL over tables of the same names; the test suite runs it in DuckDB and
compares.
"""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalar import count_below, parse_thresholds
from tablekit.operators import distribution, features, profile, relational, similarity, udfs
from tablekit.sources.files import fresh_folder, read_csv, write_table
from tablekit.sources.tables import (
    HERO_COLUMNS,
    HERO_POWERS_SCHEMA,
    HEROES_SCHEMA,
    POWER_NAMES,
    load_table,
)

UNKNOWN_WEIGHT = -99
UNKNOWN_TEXT = "-"
POUNDS_TO_KG = 0.4536
HEAVY_POUNDS = 112.25
# Fixed cut points, in pounds, for placing weights on a coarse scale.
WEIGHT_CUTS = (50.0, 100.0, 200.0, 400.0, 800.0)


def _heroes(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "heroes")


def _powers(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "hero_powers")


def _bands(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "weight_bands")


def known_weights(heroes: DataFrame) -> DataFrame:
    """Hero rows whose weight is known: not NULL and not the -99 marker."""
    return relational.exclude_sentinel(heroes, "weight", UNKNOWN_WEIGHT)


def _sql_rank(q: Fraction, n: str = "n") -> str:
    """SQL for the 1-based rank ceil(q * n) in integer arithmetic."""
    return f"(({q.numerator} * {n} + {q.denominator - 1}) // {q.denominator})"


def _sql_quantiles(values: str, probs: dict[str, Fraction]) -> str:
    """SQL selecting one row of exact discrete quantiles of the ``v`` column of
    the query ``values``; NULLs when it is empty."""
    ranked = f"(SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM ({values}) x)"
    cols = ", ".join(
        f"(SELECT v FROM {ranked} r WHERE rn = {_sql_rank(q)}) AS {name}" for name, q in probs.items()
    )
    return f"SELECT {cols}"


_HERO_COLS_SQL = ", ".join(HERO_COLUMNS)


# ---------------------------------------------------------------- filters


def heroes_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Hero sheets per exact race value; NULL race is its own group."""
    return profile.group_count(_heroes(spark, root), ["race"], "heroes")


HEROES_PER_RACE_SQL = "SELECT race, count(*) AS heroes FROM heroes GROUP BY race"


def heroes_of_race(spark: SparkSession, root: str, race: str = "Cyborg") -> DataFrame:
    """Hero sheets whose race equals ``race`` exactly (case and spaces count)."""
    return relational.filter_equals(_heroes(spark, root), "race", race)


HEROES_OF_RACE_SQL = "SELECT * FROM heroes WHERE race = 'Cyborg'"


def heroes_missing_weight(spark: SparkSession, root: str) -> DataFrame:
    """Hero sheets with a NULL weight (the -99 marker, 0 and NaN are values)."""
    return relational.filter_null(_heroes(spark, root), "weight")


HEROES_MISSING_WEIGHT_SQL = "SELECT * FROM heroes WHERE weight IS NULL"


def hero_valid_weights(spark: SparkSession, root: str) -> DataFrame:
    """``hero_id, weight`` of heroes whose weight is neither NULL nor -99."""
    return known_weights(_heroes(spark, root)).select("hero_id", "weight")


HERO_VALID_WEIGHTS_SQL = "SELECT hero_id, weight FROM heroes WHERE weight <> -99"


def hero_race_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """All hero columns plus ``clean_race``: NULL where race is exactly '-'."""
    return relational.replace_sentinel(_heroes(spark, root), "race", "clean_race", UNKNOWN_TEXT)


HERO_RACE_CLEANED_SQL = (
    "SELECT *, CASE WHEN race = '-' THEN NULL ELSE race END AS clean_race FROM heroes"
)


def hero_weight_imputed(spark: SparkSession, root: str) -> DataFrame:
    """All hero columns plus ``clean_weight``: weight with NULL replaced by -99."""
    return relational.impute_constant(
        _heroes(spark, root), "weight", "clean_weight", float(UNKNOWN_WEIGHT)
    )


HERO_WEIGHT_IMPUTED_SQL = "SELECT *, coalesce(weight, -99.0) AS clean_weight FROM heroes"


# ---------------------------------------------------------------- quantiles


def hero_weight_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of every non-NULL, non-NaN weight, the -99 marker counted
    as a number."""
    return distribution.quantile_row(_heroes(spark, root), "weight", [0.5], ["median_weight"])


_ALL_WEIGHTS_SQL = "SELECT weight AS v FROM heroes WHERE weight IS NOT NULL AND NOT isnan(weight)"
_KNOWN_WEIGHTS_SQL = _ALL_WEIGHTS_SQL + " AND weight <> -99"

HERO_WEIGHT_MEDIAN_SQL = _sql_quantiles(_ALL_WEIGHTS_SQL, {"median_weight": Fraction(1, 2)})


def hero_weight_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact q1, median and q3 of known weights (not NULL, NaN or -99)."""
    return distribution.quantile_row(
        known_weights(_heroes(spark, root)), "weight", [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    )


HERO_WEIGHT_QUARTILES_SQL = _sql_quantiles(
    _KNOWN_WEIGHTS_SQL,
    {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)},
)


def approx_hero_weight_quantiles(
    spark: SparkSession, root: str, probs=(0.25, 0.5, 0.75), relative_error: float = 0.01
) -> DataFrame:
    """Quartiles of known weights from a mergeable sketch, rank error at most
    ``relative_error`` of the values; one row ``(q, weight)`` per probability."""
    res = distribution.approx_quantiles(
        known_weights(_heroes(spark, root)), "weight", probs, relative_error
    )
    return res.select("q", F.col("value").alias("weight"))


def sql_histogram(values: str, bins: int, count_name: str) -> str:
    """SQL for the equal-width right-closed histogram of column ``v`` of the
    query ``values``: a value's bin is the number of inner edges below it."""
    inner = " + ".join(f"CAST(v > lo + {k} * w AS INTEGER)" for k in range(1, bins))
    return f"""
WITH v AS ({values}),
s AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM v),
p AS (SELECT *, CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END AS pad FROM s),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - pad ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + pad ELSE hi0 END AS hi, n FROM p),
g AS (SELECT lo, hi, (hi - lo) / {float(bins)} AS w, n FROM e),
b AS (SELECT {inner} AS bin FROM v, g),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(r.range AS INTEGER) AS bin, g.lo + CAST(r.range AS DOUBLE) * g.w AS lower,
       CASE WHEN r.range = {bins - 1} THEN g.hi
            ELSE g.lo + (CAST(r.range AS DOUBLE) + 1) * g.w END AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS {count_name}
FROM range({bins}) r CROSS JOIN g LEFT JOIN c ON c.bin = r.range
WHERE g.n > 0
"""


def hero_weight_histogram(spark: SparkSession, root: str, bins: int = 11) -> DataFrame:
    """Histogram of known weights in ``bins`` equal-width right-closed bins
    from the minimum to the maximum, empty bins included."""
    return distribution.histogram(known_weights(_heroes(spark, root)), "weight", bins)


HERO_WEIGHT_HISTOGRAM_SQL = sql_histogram(_KNOWN_WEIGHTS_SQL, 11, "count")


def per_batch_weight_histogram(spark: SparkSession, root: str, bins: int = 11) -> DataFrame:
    """Histogram of known weights computed separately inside every Arrow
    batch, each batch binned on its own edges; rows are per batch and bin."""
    return distribution.per_batch_histogram(known_weights(_heroes(spark, root)), "weight", bins)


# ---------------------------------------------------------------- features


def hero_weight_in_kg(spark: SparkSession, root: str) -> DataFrame:
    """``weight_kg`` = weight * 0.4536 as a 32-bit float; NULL stays NULL."""
    return features.convert_units(
        _heroes(spark, root).select("hero_id", "weight"), "weight", "weight_kg", POUNDS_TO_KG
    )


HERO_WEIGHT_IN_KG_SQL = (
    "SELECT hero_id, weight, CAST(weight * 0.4536 AS FLOAT) AS weight_kg FROM heroes"
)


def hero_heavy_flag(spark: SparkSession, root: str) -> DataFrame:
    """``heavy`` = 1.0 when weight is strictly above 112.25, else 0.0."""
    return features.binarize(
        _heroes(spark, root).select("hero_id", "weight"), "weight", "heavy", HEAVY_POUNDS
    )


HERO_HEAVY_FLAG_SQL = """
SELECT hero_id, weight,
       CASE WHEN NOT isnan(weight) AND weight > 112.25 THEN 1.0 ELSE 0.0 END::DOUBLE AS heavy
FROM heroes
"""


def hero_measure_fences(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Interquartile fences of weight and height, each over its own values
    that are not NULL, NaN or -99: one row per measure."""
    return features.iqr_bounds(_heroes(spark, root), ["weight", "height"], k, UNKNOWN_WEIGHT)


def _sql_fences(measure: str) -> str:
    values = (
        f"SELECT {measure} AS v FROM heroes WHERE {measure} IS NOT NULL "
        f"AND NOT isnan({measure}) AND {measure} <> -99"
    )
    q = _sql_quantiles(values, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)})
    return (
        f"SELECT '{measure}' AS measure, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, "
        f"q3 + 1.5 * (q3 - q1) AS upper FROM ({q}) f"
    )


HERO_MEASURE_FENCES_SQL = _sql_fences("weight") + " UNION ALL " + _sql_fences("height")


def hero_weight_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Known weights with ``weight_out`` = 0 inside the interquartile fences
    (ends included), else 1; NaN is outside."""
    kept = known_weights(_heroes(spark, root)).select("hero_id", "weight")
    return features.flag_outliers(kept, ["weight"], k)


HERO_WEIGHT_OUTLIERS_SQL = f"""
WITH kept AS (SELECT hero_id, weight FROM heroes WHERE weight <> -99),
f AS ({_sql_quantiles("SELECT weight AS v FROM kept WHERE NOT isnan(weight)",
                      {"q1": Fraction(1, 4), "q3": Fraction(3, 4)})})
SELECT hero_id, weight,
       CASE WHEN weight BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN 0 ELSE 1 END
         AS weight_out
FROM kept CROSS JOIN f
"""


def hero_measure_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Every hero with interquartile outlier flags for weight and for height,
    each measure fenced over its own known values (not NULL, NaN or -99):
    ``<measure>_out`` is 0 inside the fences (ends included), 1 outside or
    NaN, and NULL where the measure is unknown."""
    sheet = _heroes(spark, root).select("hero_id", "weight", "height")
    flagged = features.flag_outliers(sheet, ["weight", "height"], k, UNKNOWN_WEIGHT)
    unknown = {m: F.col(m).isNull() | (F.col(m) == F.lit(UNKNOWN_WEIGHT)) for m in ("weight", "height")}
    return flagged.withColumns({
        f"{m}_out": F.when(unknown[m], F.lit(None)).otherwise(F.col(f"{m}_out")).cast("int")
        for m in ("weight", "height")
    })


def _sql_measure_flag(measure: str) -> str:
    return (
        f"CASE WHEN {measure} IS NULL OR {measure} = -99 THEN NULL "
        f"WHEN {measure} BETWEEN (SELECT lower FROM fences WHERE measure = '{measure}') "
        f"AND (SELECT upper FROM fences WHERE measure = '{measure}') THEN 0 ELSE 1 END::INTEGER "
        f"AS {measure}_out"
    )


HERO_MEASURE_OUTLIERS_SQL = (
    f"WITH fences AS ({HERO_MEASURE_FENCES_SQL}) SELECT hero_id, weight, height, "
    + _sql_measure_flag("weight") + ", " + _sql_measure_flag("height") + " FROM heroes"
)


def hero_weight_cut_index(spark: SparkSession, root: str, cuts=WEIGHT_CUTS) -> DataFrame:
    """``cut_index`` = number of fixed cuts strictly below the weight; NULL for
    NULL or NaN."""
    return features.threshold_index(
        _heroes(spark, root).select("hero_id", "weight"), "weight", list(cuts), "cut_index"
    )


HERO_WEIGHT_CUT_INDEX_SQL = (
    "SELECT hero_id, weight, CASE WHEN weight IS NULL OR isnan(weight) THEN NULL ELSE "
    + " + ".join(f"CAST(weight > {c} AS INTEGER)" for c in WEIGHT_CUTS)
    + " END::INTEGER AS cut_index FROM heroes"
)


def threshold_text_index(df: DataFrame, value: str = "weight", cuts_text: str = "cuts_text",
                         out: str = "cut_index") -> DataFrame:
    """Add ``out`` = number of cut points strictly below ``value``, the cuts
    given per row as JSON list text; text that is not a list of numbers, and
    NULL or NaN values, give NULL."""
    return df.withColumn(out, count_below(F.col(value), parse_thresholds(F.col(cuts_text))))


def hero_weight_user_functions(spark: SparkSession, root: str, cuts=WEIGHT_CUTS) -> DataFrame:
    """Kilograms and cut index of each weight, computed by plain Python
    functions: the pattern for logic that Spark's expressions cannot state."""
    factor = POUNDS_TO_KG
    heroes = _heroes(spark, root).select("hero_id", "weight")
    in_kg = udfs.apply_scalar(heroes, lambda pounds: pounds * factor, "weight", "weight_kg", "float")
    placed = udfs.apply_multi(
        in_kg.withColumn("cuts", F.array(*[F.lit(float(c)) for c in sorted(cuts)])),
        lambda weight, limits: None if weight != weight else bisect_left(limits, weight),
        ["weight", "cuts"], "cut_index", "int")
    return placed.drop("cuts")


HERO_WEIGHT_USER_FUNCTIONS_SQL = (
    "SELECT hero_id, weight, CAST(weight * 0.4536::DOUBLE AS FLOAT) AS weight_kg, cut_index FROM ("
    + HERO_WEIGHT_CUT_INDEX_SQL + ")"
)


def hero_weight_percentile_score(spark: SparkSession, root: str, x: int = 100) -> DataFrame:
    """Known weights scored from x (lightest percentile) down to 1 against the
    exact k/x-quantile cuts; equal weights share a score, NaN gives NULL."""
    kept = known_weights(_heroes(spark, root)).select("hero_id", "weight")
    scored = features.quantile_rank(kept, "weight", x, "percentile_weight", invert=True)
    return scored.select("hero_id", "weight", "ranking", "percentile_weight")


HERO_WEIGHT_PERCENTILE_SCORE_SQL = """
WITH kept AS (SELECT hero_id, weight FROM heroes WHERE weight <> -99),
r AS (SELECT weight AS v, row_number() OVER (ORDER BY weight) AS rn, count(*) OVER () AS n
      FROM kept WHERE NOT isnan(weight)),
cuts AS (SELECT t.range AS k, r.v FROM range(1, 101) t JOIN r ON r.rn = (t.range * r.n + 99) // 100),
ranked AS (
  SELECT hero_id, weight,
         CASE WHEN isnan(weight) THEN NULL
              ELSE (SELECT count(*) FROM cuts WHERE cuts.v < kept.weight) END::INTEGER AS ranking
  FROM kept)
SELECT hero_id, weight, ranking, (100 - ranking)::INTEGER AS percentile_weight FROM ranked
"""


def hero_weight_band_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each hero with every band holding its weight (``lo <= weight < hi``);
    heroes in no band appear once with NULL band columns."""
    heroes = _heroes(spark, root).select("hero_id", "weight")
    return relational.range_join(heroes, "weight", _bands(spark, root)).select(
        "hero_id", "weight", "lo", "hi", "label"
    )


HERO_WEIGHT_BAND_ASSIGN_SQL = """
SELECT h.hero_id, h.weight, b.lo, b.hi, b.label
FROM heroes h LEFT JOIN weight_bands b ON h.weight >= b.lo AND h.weight < b.hi
"""


def hero_weight_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Heroes per band label, unlabelled heroes under NULL, sorted by label."""
    return features.band_counts(_heroes(spark, root), "weight", _bands(spark, root),
                                count_name="heroes")


HERO_WEIGHT_BAND_COUNTS_SQL = """
SELECT b.label, count(*) AS heroes
FROM heroes h LEFT JOIN weight_bands b ON h.weight >= b.lo AND h.weight < b.hi
GROUP BY b.label ORDER BY b.label NULLS FIRST
"""


def hero_weight_band_counts_imputed(spark: SparkSession, root: str) -> DataFrame:
    """Heroes per band label after NULL weights become -99 (band 'NA')."""
    return features.band_counts(_heroes(spark, root), "weight", _bands(spark, root),
                                impute=float(UNKNOWN_WEIGHT), count_name="heroes")


HERO_WEIGHT_BAND_COUNTS_IMPUTED_SQL = """
SELECT b.label, count(*) AS heroes
FROM heroes h LEFT JOIN weight_bands b
  ON coalesce(h.weight, -99) >= b.lo AND coalesce(h.weight, -99) < b.hi
GROUP BY b.label ORDER BY b.label NULLS FIRST
"""


def hero_weight_scaled(spark: SparkSession, root: str) -> DataFrame:
    """``scaled_weight`` = weight / sample standard deviation of all non-NULL
    weights (-99 included), not centred; 0.0 when the deviation is 0 or
    undefined."""
    heroes = _heroes(spark, root).select("hero_id", "weight")
    return features.standardize(heroes, "weight", "scaled_weight")


HERO_WEIGHT_SCALED_SQL = """
WITH s AS (SELECT stddev_samp(weight) AS s FROM heroes)
SELECT hero_id, weight,
       CASE WHEN weight IS NULL THEN NULL WHEN s IS NULL OR s = 0 THEN 0.0
            ELSE weight / s END::DOUBLE AS scaled_weight
FROM heroes CROSS JOIN s
"""


def enrich_heroes(heroes: DataFrame, bands: DataFrame) -> DataFrame:
    """Hero sheets with clean race, imputed weight, kilograms, heavy flag,
    weight band and scaled weight; one row per input row."""
    w = F.col("weight")
    enriched = heroes.withColumns({
        "clean_race": F.when(F.col("race") == F.lit(UNKNOWN_TEXT), F.lit(None)).otherwise(F.col("race")),
        "weight_imputed": F.coalesce(w, F.lit(float(UNKNOWN_WEIGHT))),
        "weight_kg": (w * F.lit(POUNDS_TO_KG)).cast("float"),
        "heavy": features.binarize_column(w, HEAVY_POUNDS),
    })
    enriched = relational.with_band_label(enriched, bands, w, "weight_band")
    return features.standardize(enriched, "weight", "scaled_weight")


def hero_weight_features(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the enriched hero table to ``target`` (a fresh folder in the
    session's work folder by default) and return it as read back."""
    enriched = enrich_heroes(_heroes(spark, root), _bands(spark, root))
    target = target or fresh_folder(spark, "hero-features")
    write_table(enriched, target)
    return spark.read.parquet(target)


HERO_WEIGHT_FEATURES_SQL = f"""
WITH s AS (SELECT stddev_samp(weight) AS s FROM heroes)
SELECT {_HERO_COLS_SQL},
       CASE WHEN race = '-' THEN NULL ELSE race END AS clean_race,
       coalesce(weight, -99.0) AS weight_imputed,
       CAST(weight * 0.4536 AS FLOAT) AS weight_kg,
       CASE WHEN NOT isnan(weight) AND weight > 112.25 THEN 1.0 ELSE 0.0 END::DOUBLE AS heavy,
       (SELECT min(label) FROM weight_bands b WHERE h.weight >= b.lo AND h.weight < b.hi)
         AS weight_band,
       CASE WHEN weight IS NULL THEN NULL WHEN s IS NULL OR s = 0 THEN 0.0
            ELSE weight / s END::DOUBLE AS scaled_weight
FROM heroes h CROSS JOIN s
"""


# ---------------------------------------------------------------- joins


def join_powers(heroes: DataFrame, powers: DataFrame) -> DataFrame:
    """Left join hero sheets to power rows by exact name; the key is renamed
    to ``name`` first and comes first in the result."""
    renamed = relational.rename_columns(powers, {"hero_names": "name"})
    return relational.left_join(heroes, renamed, "name")


def hero_powers_join(spark: SparkSession, root: str) -> DataFrame:
    """Every hero with each power row of the same exact name; heroes without
    one appear once with NULL flags."""
    return join_powers(_heroes(spark, root), _powers(spark, root))


_POWER_COLS_SQL = ", ".join(f"p.{c}" for c in POWER_NAMES)
HERO_POWERS_JOIN_SQL = (
    "SELECT h.name, " + ", ".join(f"h.{c}" for c in HERO_COLUMNS if c != "name")
    + f", {_POWER_COLS_SQL} FROM heroes h LEFT JOIN hero_powers p ON h.name = p.hero_names"
)


def read_hero_sheets_csv(spark: SparkSession, heroes_path: str, powers_path: str) -> DataFrame:
    """Read hero sheets and power flags from CSV files with header rows, typed
    by the declared schemas, and left join them by name."""
    heroes = read_csv(spark, heroes_path, HEROES_SCHEMA)
    powers = read_csv(spark, powers_path, HERO_POWERS_SCHEMA)
    return join_powers(heroes, powers)


def unmatched_hero_names(spark: SparkSession, root: str) -> DataFrame:
    """Names found on only one side of the hero-to-powers join, with the side
    and its number of rows."""
    sides = _heroes(spark, root).select("name", F.lit("heroes").alias("side")).unionByName(
        _powers(spark, root).select(F.col("hero_names").alias("name"), F.lit("powers").alias("side"))
    )
    per_name = sides.groupBy("name").agg(
        F.count_if(F.col("side") == "heroes").alias("on_heroes"),
        F.count_if(F.col("side") == "powers").alias("on_powers"),
    )
    return per_name.where((F.col("on_heroes") == 0) | (F.col("on_powers") == 0)).select(
        "name",
        F.when(F.col("on_powers") == 0, F.lit("heroes")).otherwise(F.lit("powers")).alias("side"),
        (F.col("on_heroes") + F.col("on_powers")).alias("rows"),
    )


UNMATCHED_HERO_NAMES_SQL = """
WITH h AS (SELECT name, count(*) AS c FROM heroes GROUP BY name),
p AS (SELECT hero_names AS name, count(*) AS c FROM hero_powers GROUP BY hero_names)
SELECT name, 'heroes' AS side, c AS rows FROM h WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.name = h.name)
UNION ALL
SELECT name, 'powers' AS side, c AS rows FROM p WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.name = p.name)
"""


def hero_name_repairs(spark: SparkSession, root: str, distance: int = 2) -> DataFrame:
    """For each power row name without a hero, the most similar hero names without powers.

    Names are compared without case and outer spaces; ``distance`` is the largest
    number of characters to insert, delete or replace."""
    heroes = _heroes(spark, root).select("name")
    powers = _powers(spark, root).select("hero_names")
    same = F.col("name") == F.col("hero_names")
    return similarity.nearest_texts(
        powers.join(heroes, same, "left_anti").withColumnRenamed("hero_names", "power_name"),
        heroes.join(powers, same, "left_anti").withColumnRenamed("name", "hero_name"),
        "power_name", "hero_name", distance)


HERO_NAME_REPAIRS_SQL = """
WITH p AS (SELECT DISTINCT hero_names AS power_name, lower(trim(hero_names, ' ')) AS p FROM hero_powers
           WHERE hero_names NOT IN (SELECT name FROM heroes)),
h AS (SELECT DISTINCT name AS hero_name, lower(trim(name, ' ')) AS h FROM heroes
      WHERE name NOT IN (SELECT hero_names FROM hero_powers)),
d AS (SELECT power_name, hero_name, levenshtein(p, h) AS distance FROM p, h WHERE levenshtein(p, h) <= 2),
n AS (SELECT power_name, min(distance) AS distance FROM d GROUP BY power_name)
SELECT power_name, hero_name, CAST(distance AS INTEGER) AS distance
FROM p LEFT JOIN (d JOIN n USING (power_name, distance)) USING (power_name)
"""


def duplicate_hero_names(spark: SparkSession, root: str) -> DataFrame:
    """Names carried by at least two hero sheets, with their number of sheets."""
    counts = profile.group_count(_heroes(spark, root), ["name"], "heroes")
    return counts.where(F.col("heroes") >= 2)


DUPLICATE_HERO_NAMES_SQL = (
    "SELECT name, count(*) AS heroes FROM heroes GROUP BY name HAVING count(*) >= 2"
)


def powers_per_hero(spark: SparkSession, root: str) -> DataFrame:
    """Per hero: the number of powers true in at least one power row of the
    same exact name; NULL for heroes without a power row."""
    powers = _powers(spark, root)
    per_name = powers.groupBy("hero_names").agg(
        *[F.coalesce(F.bool_or(p), F.lit(False)).alias(p) for p in POWER_NAMES]
    )
    total = F.lit(0)
    for p in POWER_NAMES:
        total = total + F.col(p).cast("int")
    counted = per_name.select(F.col("hero_names").alias("name"), total.alias("powers"))
    heroes = _heroes(spark, root).select("hero_id", "name")
    return heroes.join(counted, "name", "left").select("hero_id", "name", F.col("powers").cast("int"))


POWERS_PER_HERO_SQL = (
    "SELECT h.hero_id, h.name, p.powers FROM heroes h LEFT JOIN (SELECT hero_names, CAST("
    + " + ".join(f"CAST(coalesce(bool_or({p}), false) AS INTEGER)" for p in POWER_NAMES)
    + " AS INTEGER) AS powers FROM hero_powers GROUP BY hero_names) p ON h.name = p.hero_names"
)


def power_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """For each of the forty powers: rows where it is true, rows where it is
    known and the true share of known flags. One scan; the one-row result is
    then unpivoted to a row per power."""
    powers = _powers(spark, root)
    wide = powers.agg(*[
        F.struct(
            F.count_if(F.col(p)).alias("true_rows"), F.count(F.col(p)).alias("known_rows")
        ).alias(p)
        for p in POWER_NAMES
    ])
    long = wide.unpivot([], list(POWER_NAMES), "power", "s")
    return long.select(
        "power",
        F.col("s.true_rows").alias("true_rows"),
        F.col("s.known_rows").alias("known_rows"),
        F.try_divide(F.col("s.true_rows").cast("double"), F.col("s.known_rows")).alias("share"),
    )


POWER_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS power, count(*) FILTER (WHERE {p}) AS true_rows, count({p}) AS known_rows, "
    f"CASE WHEN count({p}) = 0 THEN NULL ELSE count(*) FILTER (WHERE {p}) / count({p}) END "
    f"AS share FROM hero_powers"
    for p in POWER_NAMES
)


# ---------------------------------------------------------------- profiles


def distinct_races(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct race value, NULL included as one value."""
    return profile.distinct_values(_heroes(spark, root), ["race"])


DISTINCT_RACES_SQL = "SELECT DISTINCT race FROM heroes"


def race_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct non-NULL race values."""
    return profile.count_distinct(_heroes(spark, root), "race", "races")


RACE_DISTINCT_COUNT_SQL = "SELECT count(DISTINCT race) AS races FROM heroes"


def hero_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: distinct non-NULL values of every hero column."""
    return profile.distinct_profile(_heroes(spark, root), list(HERO_COLUMNS))


HERO_DISTINCT_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(DISTINCT {c}) AS {c}" for c in HERO_COLUMNS) + " FROM heroes"


def hero_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: NULL count of every hero column."""
    return profile.null_profile(_heroes(spark, root), list(HERO_COLUMNS))


HERO_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in HERO_COLUMNS) + " FROM heroes"


def hero_weight_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean, sum and sample deviation of every non-NULL weight,
    the -99 marker included."""
    return profile.summary_stats(_heroes(spark, root), "weight")


_STATS_SQL = (
    "min(weight) AS min_weight, max(weight) AS max_weight, avg(weight) AS mean_weight, "
    "sum(weight) AS sum_weight, stddev_samp(weight) AS stddev_weight"
)
HERO_WEIGHT_SUMMARY_SQL = f"SELECT {_STATS_SQL} FROM heroes"


def hero_valid_weight_summary(spark: SparkSession, root: str) -> DataFrame:
    """The same five statistics over weights that are neither NULL nor -99."""
    return profile.summary_stats(known_weights(_heroes(spark, root)), "weight")


HERO_VALID_WEIGHT_SUMMARY_SQL = f"SELECT {_STATS_SQL} FROM heroes WHERE weight <> -99"


def weight_stats_by_race(spark: SparkSession, root: str) -> DataFrame:
    """The five weight statistics per exact race value, -99 included."""
    return profile.grouped_stats(_heroes(spark, root), ["race"], "weight")


WEIGHT_STATS_BY_RACE_SQL = f"SELECT race, {_STATS_SQL} FROM heroes GROUP BY race"


def weight_stats_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """The five weight statistics per exact gender value, -99 included."""
    return profile.grouped_stats(_heroes(spark, root), ["gender"], "weight")


WEIGHT_STATS_BY_GENDER_SQL = f"SELECT gender, {_STATS_SQL} FROM heroes GROUP BY gender"
