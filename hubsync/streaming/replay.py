"""Backfill a streaming job's table by replaying exported tables through the job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hubsync.session import run_concurrently
from hubsync.sinks.files import resolve_hadoop_path
from hubsync.sources.exports import TableSource
from hubsync.streaming.base import StreamJob, read_file_stream


class _BatchFeeder:
    """Partition a table into batches and move them into the job's input directory one at a time."""

    def __init__(self, job: StreamJob, table: str, rows: DataFrame, count: int):
        self.spark = job.spark
        self.inbox = f"{job.folder}/inbox/{table}"
        self.waiting = f"{job.folder}/history/{table}"
        batched = rows.selectExpr(
            *job.columns, f"monotonically_increasing_id() % {count} AS part"
        )
        batched.write.partitionBy("part").parquet(self.waiting)
        self.stream = read_file_stream(self.spark, self.inbox, table)

    def land(self, batch_index: int) -> None:
        filesystem, source = resolve_hadoop_path(
            self.spark, f"{self.waiting}/part={batch_index}"
        )
        _, target = resolve_hadoop_path(
            self.spark, f"{self.inbox}/history-{batch_index}"
        )
        if filesystem.exists(source) and not filesystem.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")


def replay(
    job: StreamJob,
    source: TableSource,
    num_batches: int = 3,
    batches_per_start: int = 2,
) -> DataFrame:
    """Run all rows of the input tables through a new job in batches, and return its result.

    The query is stopped and resumed from its checkpoint every ``batches_per_start`` batches,
    as a scheduled job would be. After the replay, the job can continue with new files in its
    input directories, ``<job folder>/inbox/<table>``.
    """
    feeders = run_concurrently(
        job.spark,
        (
            partial(_BatchFeeder, job, name, source(name), num_batches)
            for name in job.inputs
        ),
    )

    def feed_batch(batch_index: int) -> None:
        for feeder in feeders:
            feeder.land(batch_index)

    for start in range(0, num_batches, batches_per_start):
        feed_batch(start)
        query = job.start(*(feeder.stream for feeder in feeders))
        try:
            query.processAllAvailable()
            for batch_index in range(
                start + 1, min(start + batches_per_start, num_batches)
            ):
                feed_batch(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
    return job.read()
