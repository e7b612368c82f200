"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.session import scratch_path

# ASCII white space: a word is a run of anything else.
SPACES = " \t\n\x0b\x0c\r"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later jobs then reuse the rows instead of computing them again, and a lost
    executor costs a reread of one file split, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text (split at ASCII white space) as an array."""
    return F.array_remove(F.split(F.translate(text, SPACES[1:], " " * 5), " "), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, though ``body`` uses it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
