import hashlib
import os
from types import SimpleNamespace

import zstandard

from loomwork.llm import warc_bundles as w

# Pages made up for the test: equal ones, a null one, and a line end in an address.
SAME = "<p>" + "é" * 60
PAGES = [(5, "u5", SAME), (2, "u2", SAME), (9, None, SAME), (3, "u3", None), (4, "u%0A\r\n4", "short"), (6, "u6", "short"),
         (7, "u7", "<b>" * 100_000), (None, "none", SAME), (2, "u2", SAME)]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(w, "FRAME_BYTES", 300)
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    folder = f"file://{tmp_path}/made/here"
    index = w.write_bundles(w.with_revisits(pages), folder)
    got = sorted((r.key is None, r.key, r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload))
                 for r in w.read_records(index, folder).collect())
    want = []
    for key, url, html in PAGES:
        data = (html or "").encode()
        refers = 2 if html == SAME and key != 2 else None
        want.append((key is None, key, url, "revisit" if refers else "response", refers, len(data), hashlib.sha256(data).hexdigest(), b"" if refers else data))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
    names = [n for n in os.listdir(tmp_path / "made/here") if n.endswith(".zst")]
    text = b"".join(zstandard.ZstdDecompressor().stream_reader(open(tmp_path / "made/here" / n, "rb"), read_across_frames=True).read() for n in names)
    assert text.count(b"WARC/1.1\r\n") == len(PAGES)  # any Zstandard reader gets the whole archive


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert w.read_records(w.write_bundles(w.with_revisits(pages), str(tmp_path)), str(tmp_path)).count() == 0


def test_folders_as_spark_names_them(monkeypatch):
    monkeypatch.setattr(w, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=lambda uri: uri)))
    assert [w.file_system(f) for f in ("s3a://bucket/x", "s3n://b", "hdfs://host/x", "/x")] == ["s3://bucket/x", "s3://b", "hdfs://host/x", "/x"]
