"""Replaying events in order where each one sees what earlier ones changed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

BATCH_ROWS = 10_000


def replay(events: DataFrame, keys: list[str], order: list, step: Callable[[Iterator[dict]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``step`` once for each key, over its events in order.

    ``step`` gets an iterator of rows and yields result rows of ``schema``.
    Spark deals the events out by key and sorts them; they then stream past
    one at a time, so that only what ``step`` keeps stays in memory, however
    many events a key has. Null keys form a group too.
    """
    result = to_arrow_schema(DataType.fromDDL(schema))
    key = itemgetter(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (out for _, group in groupby(rows, key) for out in step(group))
        while part := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), result)], schema=result)

    return events.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
