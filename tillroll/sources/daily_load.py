"""Load the order files of daily drops into one raw orders table.

Each drop folder is one run, and the table keeps every run's rows in a partition
of their own.  Loading a run again replaces its partition, so retries never double
rows, and no run touches another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import typed
from tillroll.schemas import ORDER_RECORD
from tillroll.session import release_scratch, scratch_mark
from tillroll.sources.csv_records import field, read_records
from tillroll.sources.files import base_name, parent_folder, qualified, relative_path
from tillroll.sources.landing import json_documents

RUN_FOLDER = r"^inbox/\d{4}-\d{2}-\d{2}$"
LOADED_ORDER = T.StructType([*ORDER_RECORD.fields, T.StructField("_ingested_at", T.TimestampNTZType()),
                             T.StructField("_source_file", T.StringType())])


def order_records(spark: SparkSession, drop_root: str, folders: str) -> DataFrame:
    """``path`` and the typed fields of all orders in CSV and JSON files.

    Takes the files directly inside folders that match the pattern ``folders``.  A
    CSV file counts if its header has exactly the order columns, in any order; a
    JSON file if it is one object or array.
    """
    wanted = parent_folder(relative_path(F.col("path"), qualified(spark, drop_root))).rlike(folders)
    names = F.array(*map(F.lit, sorted(ORDER_RECORD.fieldNames())))
    records, _ = read_records(spark, [drop_root], wanted)
    from_csv = records.where(F.array_sort("columns") == names).select(
        "path", *[typed(field(f.name), f.dataType).alias(f.name) for f in ORDER_RECORD.fields])
    documents = json_documents(spark, [drop_root]).where(wanted & F.col("json_ok"))
    doc = F.try_parse_json("text")
    items = F.when(F.substring("text", 1, 1) == "[", F.variant_get(doc, "$", "array<variant>")).otherwise(F.array(doc))
    from_json = documents.select("path", F.explode(items).alias("record")).select(
        "path", *[F.try_variant_get("record", f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
                  for f in ORDER_RECORD.fields])
    return from_csv.unionByName(from_json)


def load_drops(spark: SparkSession, drop_root: str, table: str, folders: str = RUN_FOLDER) -> DataFrame:
    """Load every run folder that matches ``folders`` and return the whole table.

    A folder ``inbox/YYYY-MM-DD`` is the run of that day; its orders get the day's
    start as ``_ingested_at``.  Pass a pattern for one folder to load one day.
    """
    mark = scratch_mark()
    orders = order_records(spark, drop_root, folders)
    run = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    (orders.select(*ORDER_RECORD.fieldNames(), run.cast("timestamp_ntz").alias("_ingested_at"),
                   base_name(F.col("path")).alias("_source_file"), run.alias("run"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(table))
    release_scratch(spark, mark)
    return spark.read.schema(LOADED_ORDER).option("recursiveFileLookup", "true").parquet(table)
