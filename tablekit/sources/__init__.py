"""Reading and writing tables."""

from tablekit.sources.files import (
    CSV_OPTIONS,
    fresh_folder,
    literal_table,
    read_csv,
    stored,
    work_dir,
    write_csv,
    write_table,
)
from tablekit.sources.tables import (
    HERO_COLUMNS,
    HERO_POWERS_SCHEMA,
    HEROES_SCHEMA,
    INVOICE_COLUMNS,
    INVOICE_LINES_SCHEMA,
    POWER_NAMES,
    WEIGHT_BANDS_SCHEMA,
    load_table,
    table_path,
)

__all__ = [
    "CSV_OPTIONS", "HERO_COLUMNS", "HERO_POWERS_SCHEMA", "HEROES_SCHEMA",
    "INVOICE_COLUMNS", "INVOICE_LINES_SCHEMA", "POWER_NAMES", "WEIGHT_BANDS_SCHEMA",
    "fresh_folder", "literal_table", "load_table", "read_csv", "stored",
    "table_path", "work_dir", "write_csv", "write_table",
]
