"""Backfill a streaming job from stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from casepipe.operators.periods import split_into_balanced_periods
from casepipe.sources import files
from casepipe.sources.workspace import write_table
from casepipe.streaming.base import StreamJob, read_inbox


@dataclass(frozen=True)
class Backlog:
    """Historical rows to replay through a job. `arrival` names the arrival timestamp column."""

    rows: DataFrame
    arrival: str


def replay(job: StreamJob, *backlogs: Backlog, num_deliveries: int = 3) -> DataFrame:
    """Replay one backlog per input stream through `job` and return its result.

    Rows are split by arrival time into `num_deliveries` chunks of roughly equal size and delivered in order. The job
    starts and stops for each delivery, like a scheduled run. An interrupted or repeated replay resumes where it left off.
    """
    spark = job.spark
    replay_dirs = [f"{job.folder}/replay-{i}" for i in range(len(backlogs))]
    streams = [
        _stage_deliveries(backlog, replay_dir, num_deliveries)
        for backlog, replay_dir in zip(backlogs, replay_dirs, strict=True)
    ]
    for delivery_id in range(num_deliveries):
        for replay_dir in replay_dirs:
            staging_dir = f"{replay_dir}/waiting/delivery={delivery_id}"
            if files.exists(spark, staging_dir):
                files.move(
                    spark, staging_dir, f"{replay_dir}/inbox/delivery-{delivery_id}"
                )
        job.catch_up(*streams)
    return job.read()


def _stage_deliveries(
    backlog: Backlog, replay_dir: str, num_deliveries: int
) -> DataFrame:
    """Stage the backlog partitioned by delivery, unless already staged, and return a stream over the target inbox."""
    spark = backlog.rows.sparkSession
    inbox_dir = f"{replay_dir}/inbox"
    if not files.exists(spark, inbox_dir):
        periods = split_into_balanced_periods(
            backlog.rows, backlog.arrival, num_deliveries
        )
        delivery_id = coalesce(
            *(
                when(period.holds(backlog.arrival), i)
                for i, period in enumerate(periods)
            )
        )
        write_table(
            backlog.rows.withColumn("delivery", delivery_id),
            f"{replay_dir}/waiting",
            partition_by="delivery",
        )
        files.make_folder(spark, inbox_dir)
    return read_inbox(spark, inbox_dir, backlog.rows.schema)
