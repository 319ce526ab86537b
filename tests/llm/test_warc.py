"""Archives give back every page, however the files are cut into ranges."""

import base64
import gzip
import hashlib
import random

import pytest

from cartwheel.llm.warc import archive_folder, read_archives, write_archives

PAGE = "page_id long, url string, html string"


def test_round_trip_in_small_ranges(spark):
    rng = random.Random(2)
    rows = [(i, f"http://a.example/{i}?q=%41 \n", "<p>é" + str(rng.choice(range(40))) * rng.randrange(1, 900)) for i in range(200)]
    rows += [(500, None, None), (501, "u", ""), (502, "u", "\x1f\x08magic"), (None, "u", ""), (7, *rows[7][1:]), (503, "big", "x" * (17 << 20))]
    path = archive_folder(spark)
    write_archives(spark.createDataFrame(rows, PAGE).repartition(3), path)
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, url, html in rows:
        own = first[html or ""]
        revisit = i is not None and i != own
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, url, "revisit" if revisit else "response", own if revisit else None, len(data), digest, None if revisit else data))
    for size in (32 << 20, 5000):
        got = [(*r[:6], None if r.payload is None else bytes(r.payload)) for r in read_archives(spark, path, size).collect()]
        key = lambda r: (r[0] is None, r[0] or 0)
        assert sorted(got, key=key) == sorted(want, key=key)


def test_archives_are_plain_gzip(spark):
    path = archive_folder(spark)
    write_archives(spark.createDataFrame([(1, "u", "x"), (2, "u", "x")], PAGE).coalesce(1), path)
    part = next(r.path for r in spark.read.format("binaryFile").load(path).collect() if r.length)
    assert gzip.open(part.removeprefix("file:")).read().count(b"WARC/1.1\r\n") == 2


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_small_tables(spark, rows):
    path = archive_folder(spark)
    write_archives(spark.createDataFrame(rows, PAGE), path)
    assert read_archives(spark, path).count() == len(rows)
