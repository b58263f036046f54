"""Define and run streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import temporary_settings
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.journal import StreamBatch

# Aggregation state is small, so use few partitions. Defaulting to the session's shuffle partition
# count would write thousands of state files per micro-batch on a large cluster.
TOTALS_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes each micro-batch to the warehouse.

    The checkpoint is stored in the warehouse under the job's ``name`` to keep it in sync with
    the data.
    """

    name: str
    rows: DataFrame
    warehouse: Warehouse
    store_batch: Callable[[DataFrame, StreamBatch], None]
    output_mode: Literal["append", "update", "complete"] = "append"


def drain(job: StreamJob) -> None:
    """Process all available data, then stop."""
    _start_query(job, availableNow=True).awaitTermination()


def start_continuous(job: StreamJob, interval: str) -> StreamingQuery:
    """Start a query that processes new files every ``interval`` (e.g. '5 minutes') until stopped."""
    return _start_query(job, processingTime=interval)


def _start_query(job: StreamJob, **trigger: bool | str) -> StreamingQuery:
    writer = (
        job.rows.writeStream.queryName(f"{job.warehouse.data_schema}.{job.name}")
        .option("checkpointLocation", f"{job.warehouse.root}/checkpoints/{job.name}")
        .outputMode(job.output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: job.store_batch(
                batch_df, StreamBatch(job.name, batch_id)
            )
        )
        .trigger(**trigger)
    )
    # A streaming query captures the session settings at startup, so they can be restored afterwards.
    settings = {} if job.output_mode == "append" else TOTALS_SETTINGS
    with temporary_settings(job.rows.sparkSession, settings):
        return writer.start()
