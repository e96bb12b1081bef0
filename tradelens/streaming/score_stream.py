"""Per-model test metrics kept current while scores arrive on a stream.

The latest score per model and trade (latest ``scored_ts``, then largest
``score_id``) is a streaming ``max_by`` aggregate, so re-scores replace
earlier scores and re-delivered copies collapse to one. Changed keys are
logged per micro-batch; the metrics are then the batch evaluation over the
latest logged scores joined to the static trade labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.columns import SIGNAL_SCORES_SCHEMA
from tradelens.functions.nulls import nan_to_null
from tradelens.operators.evaluation import MODEL, label_scores, latest_scores, score_log_metrics
from tradelens.sources.tables import BATCH_BYTES
from tradelens.streaming.batch_log import latest_per_key, store_batch


def read_score_stream(spark: SparkSession, folder: str, file_pattern: str = "*", bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The score log as a stream of the Parquet files in ``folder`` matching ``file_pattern``."""
    return nan_to_null(
        spark.readStream.schema(SIGNAL_SCORES_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("pathGlobFilter", file_pattern)
        .parquet(folder)
    )


def run_score_stream(scores: DataFrame, log_path: str, checkpoint_path: str) -> None:
    """Consume everything available now into the latest-score log, then stop."""
    query = (
        latest_scores(scores)
        .writeStream.outputMode("update")
        .foreachBatch(store_batch(log_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_score_evaluation(
    spark: SparkSession, folder: str, file_pattern: str, trades: DataFrame, output_dir: str
) -> DataFrame:
    """Run the score stream and return each model's test metrics over the latest scores.

    ``output_dir`` holds the checkpoint and the score log; running again with
    the same folder resumes from the last committed batch.
    """
    run_score_stream(read_score_stream(spark, folder, file_pattern), f"{output_dir}/scores", f"{output_dir}/checkpoint")
    latest = latest_per_key(spark.read.parquet(f"{output_dir}/scores"), [MODEL, "trade_id"])
    return score_log_metrics(label_scores(latest, trades))
