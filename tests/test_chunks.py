"""New bytes of uploads against a byte-by-byte version."""

from __future__ import annotations

import random

import pytest

from lakeshore.operators import chunks
from lakeshore.operators.chunks import cut_points, new_bytes
from lakeshore.plans.objects import upload_new_bytes
from tests import brute


def byte_by_byte(content):
    ends = []
    for i in range(31, len(content)):
        if sum(content[i - j] * 257 ** j for j in range(32)) % 65521 < 128:
            ends.append(i + 1)
    return ends if content and ends and ends[-1] == len(content) else ends + [len(content)] * bool(content)


def expected(uploads):
    seen, names, found = set(), set(), {}
    for seq, bucket, name, content in sorted(uploads, key=lambda u: u[0]):
        ends = cut_points(content)
        own = {content[a:b] for a, b in zip([0, *ends], ends)}
        found[seq] = ((bucket, name) in names, sum(len(p) for p in own - seen))
        seen |= own
        names.add((bucket, name))
    return found


@pytest.mark.parametrize("block", [1 << 20, 100])
def test_cuts(monkeypatch, block):
    monkeypatch.setattr(chunks, "_BLOCK", block)
    rng = random.Random(3)
    for n in (0, 1, 31, 32, 33, 99, 131, 132, 5000):
        content = rng.randbytes(n)
        assert cut_points(content) == byte_by_byte(content)
    assert cut_points(b"a" * 500) == byte_by_byte(b"a" * 500)


def test_an_insertion_costs_little(spark):
    rng = random.Random(4)
    old = rng.randbytes(100_000)
    uploads = [(1, "a", "x", old), (2, "b", "x", old), (3, "a", "x", old[:5000] + b"new" + old[5000:]),
               (4, "a", "y", b""), (5, "a", "y", old[:700] * 3), (6, "a", "x", old)]
    log = spark.createDataFrame([(*u, len(u[3])) for u in uploads],
                                "seq long, bucket string, name string, content binary, size long")
    found = {r.seq: (r.is_reupload, r.new_bytes) for r in new_bytes(log).collect()}
    assert found == expected(uploads)
    assert found[1] == (False, 100_000) and found[2] == (False, 0) and found[6] == (True, 0)
    assert 3 <= found[3][1] < 6000
    assert new_bytes(log.limit(0)).count() == 0


def test_every_upload_of_the_log(spark, odd_dir):
    found = {r.seq: (r.is_reupload, r.new_bytes) for r in upload_new_bytes(spark, odd_dir).collect()}
    rows = brute.rows(odd_dir, "landed_objects")
    assert found == expected([(r["seq"], r["bucket"], r["name"], bytes(r["content"])) for r in rows])
