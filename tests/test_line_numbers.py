"""Lines keep their place in the file, however many splits read it."""

from loomwork.operators.overlay_batch import read_ndjson


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name, n in (("a.txt", 3000), ("b.txt", 700), ("none.txt", 0)):
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_ndjson(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3700
    assert all(r.line == f"{r.file.rsplit('/', 1)[1]} {r.line_number}" for r in rows)
