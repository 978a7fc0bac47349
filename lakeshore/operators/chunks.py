"""How many bytes of each upload the store does not have yet.

Contents are cut where their own bytes say so: after each byte for which a rolling
hash of the last 32 bytes is small. An insertion then moves the cuts that follow it
along with the text, so the pieces of a re-uploaded file are those of the last version
apart from the changed ones. A piece counts as new for the first upload that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 32
BASE, MODULUS = 257, 65521
CUT_BELOW = 128  # pieces of about 500 bytes
_BLOCK = 1 << 20
_POWERS = [pow(BASE, j, MODULUS) for j in range(WINDOW)]


def cut_points(content: bytes) -> list[int]:
    """Ends of the pieces of ``content``, the last being its length."""
    data, ends = np.frombuffer(content, dtype=np.uint8), []
    for start in range(0, max(len(data) - WINDOW + 1, 0), _BLOCK):
        part = data[start:start + _BLOCK + WINDOW - 1].astype(np.int64)
        n = len(part) - WINDOW + 1
        hashes = sum(part[WINDOW - 1 - j:WINDOW - 1 - j + n] * power for j, power in enumerate(_POWERS))
        ends += (np.flatnonzero(hashes % MODULUS < CUT_BELOW) + start + WINDOW).tolist()
    return ends if not content or ends and ends[-1] == len(content) else [*ends, len(content)]


def pieces(uploads: DataFrame) -> DataFrame:
    """``seq, piece, length`` of every piece of every upload; ``piece`` is a digest of
    its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seq, content in zip(batch.column("seq").to_pylist(), batch.column("content")):
                content = content.as_py() or b""
                ends = cut_points(content)
                starts = [0, *ends[:-1]]
                digests = [hashlib.blake2b(content[a:b], digest_size=16).digest() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([seq] * len(ends), pa.int64()), pa.array(digests, pa.binary()),
                     pa.array([b - a for a, b in zip(starts, ends)], pa.int64())], ["seq", "piece", "length"])

    return uploads.select("seq", "content").mapInArrow(run, "seq long, piece binary, length long")


def new_bytes(log: DataFrame) -> DataFrame:
    """Per upload of the landing log: whether its name was used before (``is_reupload``),
    and the bytes of the pieces that no earlier upload has (``new_bytes``).

    Contents never leave their task; digests are reduced in each task before they are
    sent, so a piece or a name that most uploads share is no bottleneck.
    """
    first_with = pieces(log).groupBy("piece").agg(F.min("seq").alias("seq"), F.max("length").alias("length"))
    added = first_with.groupBy("seq").agg(F.sum("length").alias("new_bytes"))
    first_named = log.groupBy("bucket", "name").agg(F.min("seq").alias("seq")).select(
        "seq", F.lit(False).alias("is_reupload"))
    return (log.select("seq", "bucket", "name", "size")
            .join(first_named, "seq", "left").join(added, "seq", "left")
            .select("seq", "bucket", "name", "size", F.coalesce("is_reupload", F.lit(True)).alias("is_reupload"),
                    F.coalesce("new_bytes", F.lit(0).cast("long")).alias("new_bytes")))
