"""Declared schemas of the hero and invoice tables, and a loader for a folder of
Parquet tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The forty power flags of the hero power sheet, in table order.
POWER_NAMES = (
    "agility", "flight", "great_strength", "stamina", "durability",
    "force_bolts", "telepathy", "invisibility", "regeneration", "teleportation",
    "form_swap", "blade_craft", "marksmanship", "keen_mind", "swiftness",
    "quick_mending", "snap_reflex", "barrier_weave", "storm_call", "magic",
    "frost_ward", "flame_ward", "gill_breath", "dark_sight", "sound_lance",
    "scale_shift", "illusions", "clock_bend", "weight_bend", "electrokinesis",
    "pyrokinesis", "cryokinesis", "precognition", "empathy", "threat_sight",
    "cling_walk", "stealth", "hypnosis", "mass_shift", "phasing",
)

HERO_COLUMNS = (
    "hero_id", "name", "gender", "eye_color", "race", "hair_color", "height",
    "publisher", "skin_color", "alignment", "weight",
)

HEROES_SCHEMA = (
    "hero_id bigint, name string, gender string, eye_color string, race string, "
    "hair_color string, height double, publisher string, skin_color string, "
    "alignment string, weight double"
)

HERO_POWERS_SCHEMA = "hero_names string, " + ", ".join(
    f"{p} boolean" for p in POWER_NAMES
)

INVOICE_COLUMNS = (
    "invoice", "stock_code", "description", "quantity", "invoice_date", "price",
    "customer_id", "country",
)

INVOICE_LINES_SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, "
    "invoice_date string, price double, customer_id bigint, country string"
)

WEIGHT_BANDS_SCHEMA = "lo double, hi double, label string"

SCHEMAS = {
    "heroes": HEROES_SCHEMA,
    "hero_powers": HERO_POWERS_SCHEMA,
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "weight_bands": WEIGHT_BANDS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``. Known tables are read with their
    declared schema, so a file with a drifted type fails loudly instead of
    changing a query's result type."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
