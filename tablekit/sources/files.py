"""File sources and sinks: CSV with a header row, literal rows, Parquet tables,
and the shared working folder that jobs write their tables into."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV dialect used on both sides of a round trip: RFC 4180 quoting (a quote
# inside a field is doubled) and white space kept exactly as stored. NULL is
# written as an empty unquoted field and empty text as a quoted empty field.
# Reading maps only an unquoted empty field to NULL: the reader's own NULL
# marker is set to a control character that exported text does not hold,
# because Spark would otherwise read the quoted empty field as NULL too.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": ""}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row.

    With ``schema`` every declared column is taken from the header column of
    the same name, wherever it stands, and typed as declared; text that does
    not convert (say ``abc`` in an integer column) fails the read instead of
    becoming NULL. Without it Spark infers the types from the data, at the
    cost of an extra pass. Files with another header order than the first fail
    the read. ``multi_line`` admits quoted fields holding line
    breaks, at the price of reading each file in one task.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("mode", "FAILFAST")
    if multi_line:
        reader = reader.option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    fields = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    # columns are read by position, so files whose header differs must fail
    header = StructType([StructField(name, StringType()) for name in reader.csv(path).columns])
    raw = reader.schema(header).option("enforceSchema", "false").csv(path)
    missing = [f.name for f in fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return raw.select(*[_typed(f) for f in fields])


def _typed(field: StructField) -> Column:
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    failure = F.raise_error(
        F.concat(F.lit(f"CSV column {field.name} holds text that is not "
                       f"{field.dataType.simpleString()}: "), text)
    )
    return F.coalesce(value, F.when(text.isNotNull(), failure)).alias(field.name)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV files with a header row in the dialect ``read_csv``
    reads back losslessly."""
    df.write.options(**CSV_WRITE_OPTIONS).mode(mode).csv(path)
    return path


def literal_table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A small table from literal rows, such as a list of bands."""
    return spark.createDataFrame(list(rows), schema)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)
    return path


def append_parts(df: DataFrame, path: str, *by: str, open_files: int = 32) -> None:
    """Append ``df`` to the Parquet table at ``path``, cut by the columns ``by`` and
    packed more tightly than by default.

    Spark sorts the rows of each task by ``by`` unless a task may keep several files
    open, and large tasks spill while they sort. Here a task writes rows as they come,
    to up to ``open_files`` files at once; only rows beyond those are sorted.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(limit)
    conf.set(limit, open_files)
    try:
        df.write.option("compression", "zstd").mode("append").partitionBy(*by).parquet(path)
    finally:
        conf.set(limit, before)


def is_shared(master: str, folder: str) -> bool:
    """Whether all machines of a session with this master can reach ``folder``,
    judged by its scheme: plain ``local`` sessions have one machine."""
    one_machine = master == "local" or master.startswith("local[")
    return one_machine or not folder.startswith("file:")


def work_dir(spark: SparkSession) -> str:
    """The shared folder this session keeps checkpoints and written tables in.

    It is the cluster's ``spark.checkpoint.dir`` when that is set. Otherwise
    the session's warehouse folder gets a ``tablekit-work`` subfolder, which is
    also registered as the checkpoint folder so
    ``DataFrame.checkpoint`` and streaming state land in the same shared place.
    On a cluster whose warehouse is a local folder this raises an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not is_shared(spark.conf.get("spark.master", "local"), warehouse):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; "
                             f"the warehouse {warehouse} is on a local disk")
        folder = f"{warehouse.rstrip('/')}/tablekit-work"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused subfolder of the work folder for one run of a job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the work folder and read back: what follows starts from
    the files, whatever becomes of the executors that made them."""
    return df.sparkSession.read.parquet(write_table(df, fresh_folder(df.sparkSession, purpose)))
