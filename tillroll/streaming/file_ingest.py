"""Land order CSV files continuously as they arrive in a drop.

A ``binaryFile`` file-stream source discovers new files; its checkpoint
records which files each micro-batch took, so a restarted query never takes
a file twice.  Each batch lands its files with :func:`land_listing` into that
batch's own partitions (replaced on replay) and writes its receipts to the
manifest under the same batch id.  Only file paths and sizes reach the
driver; contents are read by the executors.

Zero-byte files never reach a micro-batch (file scans skip them), so they get
no receipt here; the batch landing job reports them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.incremental import overwrite_partitions
from tillroll.sources.csv_records import CSV_GLOB
from tillroll.sources.files import base_name, parent_folder, qualified, relative_path
from tillroll.sources.landing import (DATE_FOLDER_PATTERN, MANIFEST_SCHEMA, SUPPORTED_FORMATS,
                                      file_suffix, land_listing)

# The fixed schema of the binaryFile source (its time column is zoned).
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def start_file_ingest_stream(spark: SparkSession, drop_root: str, lake_root: str,
                             checkpoint: str, folder_pattern: str = DATE_FOLDER_PATTERN,
                             max_files_per_trigger: int | None = None,
                             trigger=None, run_clock=None) -> StreamingQuery:
    root_uri = qualified(spark, drop_root)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                   .option("pathGlobFilter", CSV_GLOB)
                   .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(drop_root).select("path", F.col("length").alias("size"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        run_ts = run_clock() if run_clock else datetime.now().replace(microsecond=0)
        rel = relative_path(F.col("path"), root_uri)
        listing = batch.select(
            "path", "size", rel.alias("file_path"), parent_folder(rel).alias("folder"),
            base_name(rel).alias("file_name")).withColumn(
            "format", F.coalesce(*[F.when(F.lower(file_suffix(F.col("file_name"))) == s,
                                          F.lit(f)) for s, f in SUPPORTED_FORMATS.items()]))
        listing = listing.where(F.col("folder").rlike(folder_pattern))
        new = listing.collect()  # one row per file of this batch
        if not new:
            return
        manifest = land_listing(
            batch.sparkSession, batch.sparkSession.createDataFrame(new, listing.schema), [r.path for r in new],
            lake_root, run_ts, batch_id=batch_id, by_suffix=False)
        overwrite_partitions(manifest.withColumn("batch_id", F.lit(batch_id)),
                             f"{lake_root.rstrip('/')}/manifest_stream", ["batch_id"])

    writer = files.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stream_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    """Receipts of every file the stream has landed, with their batch id."""
    schema = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{lake_root.rstrip('/')}/manifest_stream")
