"""The timestamp-tracking object listing as a restartable stream.

Each micro-batch hands the new polls of the listing log to the batch job's
``track_listing``, together with the tracking state that the batch before it
left. Emitted versions and the new state go to a folder of the batch, which is
marked when both are complete. A batch that is replayed finds its mark and
writes nothing; one that broke off has no mark and is done anew. So restarts
neither repeat nor lose emissions, and no task gathers a bucket's listing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeshore import fs
from lakeshore.operators.ingest import next_state, track_listing
from lakeshore.streaming.common import LISTING_SCHEMA, read_log_stream, run_batches

EMITTED_SCHEMA = "poll_id bigint, bucket string, name string, last_modified timestamp"
STATE_SCHEMA = "bucket string, t timestamp, name string"
_DONE = "_BATCH_DONE"


def _finished(spark: SparkSession, out: str) -> dict[int, str]:
    """Folder of every finished batch by its number."""
    return {int(name.split("-")[1]): f"{out}/{name}" for name, is_dir in fs.list_dir(spark, out)
            if is_dir and name.startswith("batch-") and fs.exists(spark, f"{out}/{name}/{_DONE}")}


def stream_listing(spark: SparkSession, listing_log: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Run the listing stream until it has caught up with the listing log.

    By default a batch takes all new files, in any order. With
    ``files_per_batch`` their file times must follow the order of the polls.
    """
    def track(batch: DataFrame, batch_id: int) -> None:
        done = _finished(spark, out)
        if batch_id in done:
            return
        before = max((i for i in done if i < batch_id), default=None)
        state = None if before is None else spark.read.schema(STATE_SCHEMA).parquet(f"{done[before]}/state")
        folder = f"{out}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        track_listing(batch, state)[0].where("emitted").drop("emitted").write.parquet(f"{folder}/emitted")
        next_state(spark.read.parquet(f"{folder}/emitted"), state).write.parquet(f"{folder}/state")
        fs.touch(spark, f"{folder}/{_DONE}")

    run_batches(read_log_stream(spark, listing_log, LISTING_SCHEMA, files_per_batch), track, checkpoint,
                "listing_stream")


def emitted_versions(spark: SparkSession, out: str) -> DataFrame:
    folders = [f"{f}/emitted" for f in _finished(spark, out).values()]
    return (spark.read.schema(EMITTED_SCHEMA).parquet(*folders) if folders
            else spark.createDataFrame([], EMITTED_SCHEMA))
