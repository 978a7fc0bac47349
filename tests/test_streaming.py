"""Streaming jobs: restart from saved progress, replayed batches, bounded batches."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from lakeshore import fs
from lakeshore.operators.clean import HR_COLUMNS
from lakeshore.operators.ingest import stage_replace, track_listing
from lakeshore.plans.objects import land_uploads
from lakeshore.streaming.listing import emitted_versions, stream_listing
from lakeshore.streaming.volume import current_volume, hourly_volume, stream_hourly_volume
from tests.conftest import bag

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
HEADER = ",".join(HR_COLUMNS)


def made_up_uploads(spark, start: int, n: int):
    # Made-up uploads: HR files (some re-uploaded under the same name),
    # a zero-byte file, a hidden name and a non-CSV memo.
    rows = []
    for i in range(start, start + n):
        name = f"drop/hr_{i % 7}.csv" if i % 5 else "hr_upload.csv"
        body = f"{HEADER}\n{i},city_{i % 3},0.{i % 9},Female,,Phd,,{i % 20},,,1,{i}\n"
        rows.append(("intake", name, T0 + dt.timedelta(hours=i), body.encode(), i))
    rows.append(("intake", f"_hidden_{start}.csv", T0, b"", start + n))
    rows.append(("scratch", f"memo_{start}.txt", T0 - dt.timedelta(days=3), b"note", start + n + 1))
    return spark.createDataFrame(
        rows, "bucket string, name string, modified timestamp, content binary, arrival long")


def drop_last_commit(checkpoint: str) -> None:
    """Remove the newest commit marker of every query under ``checkpoint``,
    as a crash between writing a batch and committing it leaves them."""
    for folder, _, files in os.walk(checkpoint):
        if os.path.basename(folder) != "commits":
            continue
        done = [f for f in files if f.isdigit()]
        if not done:
            continue
        last = max(done, key=int)
        os.remove(f"{folder}/{last}")
        if os.path.exists(f"{folder}/.{last}.crc"):
            os.remove(f"{folder}/.{last}.crc")


def test_landing_assigns_dense_ordered_seq(spark, tmp_dir):
    log = f"{tmp_dir}/log"
    land_uploads(made_up_uploads(spark, 0, 30), log, store=f"{tmp_dir}/store", files_rows=8)
    land_uploads(made_up_uploads(spark, 100, 20), log, store=f"{tmp_dir}/store", files_rows=8)
    seqs = sorted(r.seq for r in spark.read.parquet(log).collect())
    assert seqs == list(range(1, 32 + 22 + 1))
    assert os.path.getsize(f"{tmp_dir}/store/intake/_hidden_0.csv") == 0
    counts = [spark.read.parquet(f"{log}/{f}").count() for f in os.listdir(log)
              if f.endswith(".parquet")]
    assert max(counts) <= 8


def batches(checkpoint: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


def test_volume_stream_counts_late_uploads(spark, tmp_dir):
    log, out, ckpt = f"{tmp_dir}/log", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    land_uploads(made_up_uploads(spark, 0, 20), log, files_rows=6)
    stream_hourly_volume(spark, log, out, ckpt)
    land_uploads(made_up_uploads(spark, 50, 20), log, files_rows=6)
    stream_hourly_volume(spark, log, out, ckpt)
    drop_last_commit(ckpt)
    stream_hourly_volume(spark, log, out, ckpt)
    want = hourly_volume(spark.read.parquet(log))
    assert bag(current_volume(spark, out).collect()) == bag(want.collect())


def write_polls(spark, rows, folder, mtime):
    df = spark.createDataFrame(rows, "poll_id long, polled_at timestamp, bucket string, "
                                     "name string, size long, last_modified timestamp, "
                                     "etag string, storage_class string, owner string")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df.repartitionByRange(2, "polled_at", "poll_id").write.mode("append").parquet(folder)
    for name in sorted(f for f in os.listdir(folder) if f not in before and f.endswith(".parquet")):
        os.utime(f"{folder}/{name}", (mtime, mtime))
        mtime += 1
    return df, mtime


def made_up_polls(first_poll: int, n: int):
    # Made-up polls over two buckets, with late rows, ties and repeats.
    out = []
    for p in range(first_poll, first_poll + n):
        at = T0 + dt.timedelta(hours=p)
        for j in range(4):
            lm = at - dt.timedelta(minutes=30 * j) if j < 3 else T0
            bucket = "intake" if j % 2 else "scratch"
            out.append((p, at, bucket, f"obj_{(p + j) % 6}", 10 * j, lm, "e" * 32, None, None))
        out.append(out[-1])
    return out


def test_listing_stream_matches_batch_tracking(spark, tmp_dir):
    folder, out, ckpt = f"{tmp_dir}/listings", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    first, t = write_polls(spark, made_up_polls(0, 6), folder, 1_000_000)
    stream_listing(spark, folder, out, ckpt)
    second, _ = write_polls(spark, made_up_polls(6, 6), folder, t)
    stream_listing(spark, folder, out, ckpt)
    drop_last_commit(ckpt)
    stream_listing(spark, folder, out, ckpt)
    marked, _ = track_listing(first.unionByName(second))
    want = marked.where("emitted").select("poll_id", "bucket", "name", "last_modified")
    assert bag(emitted_versions(spark, out).collect()) == bag(want.collect())


def test_landing_continues_seq_whatever_the_file_times(spark, tmp_dir):
    from lakeshore.plans.objects import log_high_water

    log = f"{tmp_dir}/log"
    assert log_high_water(spark, log) == 0
    land_uploads(made_up_uploads(spark, 0, 10), log, files_rows=4)
    assert log_high_water(spark, log) == 12
    land_uploads(made_up_uploads(spark, 50, 5), log, files_rows=4)
    for name in os.listdir(log):  # as left by writers whose clocks are years behind
        os.utime(f"{log}/{name}", (1_000_000_000, 1_000_000_000))
    assert log_high_water(spark, log) == 19
    land_uploads(made_up_uploads(spark, 80, 3), log, files_rows=4)
    seqs = [r.seq for r in spark.read.parquet(log).collect()]
    assert sorted(seqs) == list(range(1, 25))


def test_volume_batch_adds_only_its_own_hours(spark, tmp_dir):
    log, out, ckpt = (f"{tmp_dir}/{d}" for d in ("log", "out", "ckpt"))
    for first, n in ((0, 30), (50, 1)):
        before = spark.read.parquet(out).count() if first else 0
        land_uploads(made_up_uploads(spark, first, n), log)
        stream_hourly_volume(spark, log, out, ckpt)
        assert 1 <= spark.read.parquet(out).count() - before <= n + 2
