"""Daily sales summary maintained from a stream of raw orders.

Each micro-batch is staged and stored, and the summary rows of the order
dates it touches are recomputed from every staged row of those dates, so
late rows update old days without a watermark and nothing is dropped for
lateness.  Distinct counts stay exact because they are recomputed from the
stored rows rather than merged from per-batch partials.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.incremental import read_staged, read_summary, recompute_dates, store_staged
from tillroll.plans.staging import stage_orders


def start_daily_sales_stream(orders: DataFrame, staged_root: str, summary_root: str,
                             checkpoint: str, run_clock=None, trigger=None) -> StreamingQuery:
    """Start the streaming refresh of the summary from streaming ``orders``.

    ``run_clock`` gives the ``last_updated`` stamp of a batch (default: the
    batch's start time).  ``trigger`` is passed to ``DataStreamWriter.trigger``
    (for example ``{"availableNow": True}``).
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_ts = run_clock() if run_clock else datetime.now().replace(microsecond=0)
        staged = stage_orders(batch)
        load_id = f"batch-{batch_id:09d}"
        store_staged(staged, staged_root, load_id)
        touched = read_staged(spark, staged_root).where(F.col("load_id") == load_id)
        recompute_dates(spark, touched, staged_root, summary_root, run_ts)

    writer = orders.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stream_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """The summary the stream maintains, without the run stamp."""
    return read_summary(spark, summary_root).drop("last_updated")
