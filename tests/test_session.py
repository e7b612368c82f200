"""Results written to the shared folder."""

import time

import pytest

from loomwork.session import SHUFFLE_CLEANUP, scratch_path, staged
from loomwork.sources import generations


def write_generation(df, name):
    return df.sparkSession.read.parquet(generations.write_generation(df, scratch_path(df.sparkSession, "tables"), name))


@pytest.mark.parametrize("write", [staged, write_generation])
def test_written_results_leave_no_shuffle_files(spark, write):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP, None)
    numbers = spark.range(1000).repartition(5, "id")
    kept = write(numbers, "numbers")
    for _ in range(50):  # files are removed in the background
        if not (left := shuffles() - before):
            break
        time.sleep(0.1)
    assert not left and kept.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
