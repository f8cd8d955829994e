"""Entry points for users' own Python functions.

Column-at-a-time functions run as Arrow-batched UDFs; batch functions run in
``mapInPandas``. The library's own operators never use these paths: they are
for logic that Spark's built-in expressions cannot state.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablekit.operators.profile import quoted

# The wrappers below run inside Python workers; ship them by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _null_safe(fn: Callable) -> Callable:
    def call(*args):
        if any(a is None for a in args):
            return None
        return fn(*args)

    return call


def apply_scalar(df: DataFrame, fn: Callable, col: str, out: str,
                 return_type: DataType | str) -> DataFrame:
    """Add ``out`` = ``fn(col)`` for each row, Arrow-batched. NULL in gives
    NULL out without calling ``fn``."""
    udf = F.udf(_null_safe(fn), return_type, useArrow=True)
    return df.withColumn(out, udf(quoted(col)))


def apply_multi(df: DataFrame, fn: Callable, cols: Sequence[str], out: str,
                return_type: DataType | str) -> DataFrame:
    """Add ``out`` = ``fn(*cols)``; arguments may be arrays. Any NULL argument
    gives NULL."""
    udf = F.udf(_null_safe(fn), return_type, useArrow=True)
    return df.withColumn(out, udf(*[quoted(c) for c in cols]))


def map_batches(df: DataFrame,
                fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """Map the iterator of pandas batches of every partition to any number of
    rows of ``schema``."""
    return df.mapInPandas(fn, schema)
