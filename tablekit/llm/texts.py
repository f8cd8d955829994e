"""Shared helpers: mapping whole texts in Arrow batches, and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.sources.files import work_dir


def map_texts(
    df: DataFrame,
    setup: Callable[[], Callable[[list[str]], Sequence]],
    schema: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Add the columns of ``schema`` (a DDL string) computed from whole texts.

    ``setup()`` runs once per task and returns a function from a list of texts
    to one sequence of values per new column. The result holds the ``keep``
    columns and the new ones; a null text reaches the function as ``""``.
    """
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    added = StructType.fromDDL(schema)
    source = df.select(
        *[F.col(f"`{c}`") for c in keep],
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"),
    )
    n = len(keep)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added]
        fn = setup()
        for batch in batches:
            if batch.num_rows:
                columns = fn(batch.column(n).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in range(n)]
                    + [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=[*keep, *added.names],
                )

    return source.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def shared_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so a
    lost executor costs a re-read and not a recomputation."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the session's shared work folder for checkpoints if none is."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))


def remainder(doc_id: str, modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``modulus``: a fixed split of
    documents for held-out checks (null ids fall into 0)."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string")) % modulus, F.lit(0))
