"""Erased records against a cut by hand; all the people and files are made up."""

from __future__ import annotations

import pyarrow as pa

from lakeshore.plans.erasure import _without, erased_uploads

LOG = "seq long, bucket string, name string, size long, content binary"

# Parts of files; those marked True belong to a person to erase (ids 200 and 7).
FILES = {
    "plain.csv": [("enrollee_id,city\n", False), ("200,a\n", True), ("201,b\n", False), ("\n", False),
                  (" 0200 ,c\n", True), ("\r\n", False), ("+7,\"x\n7,y\"\r\n", True), ("2000,d", False)],
    "odd.CSV": [("﻿\"city\",\"enrollee_id\",\"more\"\r\n", False), ("é€,200,\r\n", True),
                ("\"q \"\"200\"\"\n,200,\",201,\r\n", False), ("short\r\n", False), ("é,7", True)],
    "all.csv": [("enrollee_id\n", False), ("7\n", True), ("7\n", True)],
    "none.csv": [("enrollee_id,city\n", False), ("1,200\n", False), (",7\n", False), ("7.0,a\n", False)],
    "other.csv": [("id,city\n", False), ("200,a\n", False)],
    "text.txt": [("enrollee_id\n", False), ("200\n", False)],
    "empty.csv": [],
}


def uploads(spark):
    rows = []
    for i, (name, parts) in enumerate(FILES.items()):
        content = "".join(p for p, _ in parts).encode()
        rows.append((i, "b", name, len(content), content))
    rows.append((90, "b", "bytes.csv", 0, b"enrollee_id,city\n7,\xff\xfe\n8,\xff\n"))  # not UTF-8
    rows.append((91, "b", "all.csv", 0, b"enrollee_id\n8\n7"))  # a newer version
    return spark.createDataFrame(rows, LOG)


def wanted():
    kept = {i: (sum(e for _, e in parts), "".join(p for p, e in parts if not e).encode())
            for i, parts in enumerate(FILES.values()) if any(e for _, e in parts)}
    return kept | {90: (1, b"enrollee_id,city\n8,\xff\n"), 91: (1, b"enrollee_id\n8\n")}


def test_only_records_of_the_people_are_cut(spark):
    people = spark.createDataFrame([(200,), (7,), (7,), (None,)], "enrollee_id int")
    got = {r.seq: (r.n_erased, bytes(r.content)) for r in erased_uploads(uploads(spark), people).collect()}
    assert got == wanted()


def test_cut_files_come_in_small_batches():
    uploads = [{"seq": i, "bucket": "b", "name": "n", "n_erased": 1, "content": b"ab" * 5_000_000,
                "cuts": [{"first": 0, "last": 1}]} for i in range(5)]
    found = list(_without(iter([pa.RecordBatch.from_pylist(uploads)])))
    assert [len(b) for b in found] == [2, 2, 1]
    assert {len(c.as_py()) for b in found for c in b["content"]} == {9_999_999}
