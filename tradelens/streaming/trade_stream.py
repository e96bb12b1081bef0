"""The trade table kept current by stage events read as a stream.

Each micro-batch is merged into a ``TradeStore``, which holds the episodes seen
so far and rewrites only the partitions that the batch touches: a batch costs
what it changes, however long the stream has run. There is no watermark, so a
row that arrives months late still updates its episode.

A merge is committed together with its batch id. A batch that is replayed after
a stop is recognised and left out, and the checkpoint makes a restart pick up
where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.columns import STAGE_SIGNALS_SCHEMA
from tradelens.functions.nulls import nan_to_null
from tradelens.plans.incremental_trades import TradeStore
from tradelens.sources.tables import BATCH_BYTES


def read_event_stream(spark: SparkSession, folder: str, file_pattern: str = "*", bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stage events as a stream of the Parquet files in ``folder`` whose names match ``file_pattern``.

    NaN turns into NULL on entry, as in the batch readers.
    """
    return nan_to_null(
        spark.readStream.schema(STAGE_SIGNALS_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("pathGlobFilter", file_pattern)
        .parquet(folder)
    )


def run_trade_stream(events: DataFrame, store: TradeStore, checkpoint_path: str) -> None:
    """Merge everything available now into the store, then stop.

    A store belongs to one checkpoint: its batch ids count from there.
    """
    query = (
        events.writeStream.foreachBatch(store.merge_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_trade_build(spark: SparkSession, folder: str, file_pattern: str, output_dir: str) -> DataFrame:
    """Run the stream over the matching files of ``folder`` and return the trade table it has built.

    ``output_dir`` holds the checkpoint and the store; running again with the
    same folder resumes from the last committed batch.
    """
    store = TradeStore(spark, f"{output_dir}/store")
    run_trade_stream(read_event_stream(spark, folder, file_pattern), store, f"{output_dir}/checkpoint")
    return store.trades()
