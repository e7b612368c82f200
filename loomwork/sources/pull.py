"""Incremental pulls from a source that only knows when each row last changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.sources import generations

#: How far behind the newest row a pull starts again, for rows that became visible late.
OVERLAP = dt.timedelta(minutes=10)


def pull_changes(source: DataFrame, root: str, name: str, modified: str, overlap: dt.timedelta = OVERLAP) -> DataFrame:
    """Add what changed since the last pull to the folder ``<root>/<name>_pulled``.

    The first pull takes everything. Later ones take the rows that changed after
    the newest pulled time less ``overlap``, a filter that Spark pushes down to
    the source, so they repeat some rows. The new mark is written last: a pull
    that failed is simply done again. A pull without rows keeps the old mark.
    """
    spark = source.sparkSession
    marks = generations.read_current(spark, root, f"{name}_mark")
    mark = marks.first()["mark"] if marks else None
    fresh = source if mark is None else source.where(F.col(modified) > F.lit(mark - overlap))
    pulled = spark.read.schema(source.schema).parquet(generations.write_generation(fresh, root, f"{name}_pulled"))
    newest = pulled.agg(F.max(modified)).first()[0]
    if newest is not None and (mark is None or newest > mark):
        generations.publish(spark, root, {f"{name}_mark": spark.createDataFrame([(newest,)], "mark timestamp")})
    return pulled
