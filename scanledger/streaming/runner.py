"""Run streaming queries that write to tables through `foreachBatch`.

Spark checkpoints each batch's input offsets and replays interrupted batches. Every handler is
idempotent, so a restart neither loses nor double-counts data.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from scanledger.operators.shaping import create_empty_df

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Seconds to wait before each retry of a failed batch write.
RETRY_PAUSES = (1, 5)


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: timedelta | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows in `stream` to `handler`.

    If `every` is set, trigger at that interval until stopped. Otherwise, process the data that has
    arrived since the last call and return.
    """
    # Spark passes batches in a separate session with adaptive execution disabled, which would leave
    # skewed keys unsplit. A union with an empty DataFrame rebinds them to the caller's session.
    empty_df = create_empty_df(stream.sparkSession, stream.schema)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        _retry(lambda: handler(empty_df.unionByName(batch), batch_id))

    if every is None:
        trigger = {"availableNow": True}
    else:
        trigger = {
            "processingTime": f"{every // timedelta(milliseconds=1)} milliseconds"
        }
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """Return a unique batch name that is stable across retries. Call only from a batch handler.

    Includes the query id because batch ids restart from 0 with a new checkpoint directory.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}/{batch_id}"


def _retry(action: Callable[[], None]) -> None:
    for delay in RETRY_PAUSES:
        try:
            return action()
        except Exception:
            log.warning("a batch failed; trying again in %s s", delay, exc_info=True)
            time.sleep(delay)
    return action()
