"""File-format entry points: read CSV and JSON files, add lineage, ingest a
single file or a directory, and register external CSV tables.

They compose the landing building blocks in :mod:`tillroll.sources.landing`;
all parsing runs in Spark scans on the executors.
"""

from __future__ import annotations

import fnmatch
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.csv_records import field, read_records
from tillroll.sources.files import base_name, decoded_path, escaped, qualified
from tillroll.sources.landing import (MANIFEST_SCHEMA, drop_listing, file_suffix, iso_text,
                                      land_listing)
from tillroll.functions.expressions import run_timestamp
from tillroll.functions.parsing import typed


def with_lineage(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``_ingested_at`` (the run clock) and ``_source_file`` (the base
    name of the file each row was read from) on a file-scan DataFrame,
    replacing columns of those names."""
    source = base_name(decoded_path(F.col("_metadata.file_path")))
    return df.withColumns({"_ingested_at": run_timestamp(run_ts),
                           "_source_file": source})


def read_csv(spark: SparkSession, paths: list[str], schema: T.StructType | None = None
             ) -> DataFrame:
    """Records of CSV files, columns matched by header name.

    Without a schema every field is text as written, and a column that a file lacks
    is NULL; with one, NULL spellings become NULL and text is cast to the declared
    types.  ``_source_file`` names the file of each record.
    """
    records, headers = read_records(spark, [escaped(p) for p in paths], glob=None)
    if schema is not None:
        columns = [typed(field(f.name), f.dataType).alias(f.name) for f in schema.fields]
    else:  # one row per distinct name
        names = headers.select(F.posexplode("columns").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at"))
        columns = [field(r.name).alias(r.name) for r in names.orderBy("at", "name").collect()
                   if r.name != "_source_file"]
    return records.select(*columns, base_name(F.col("path")).alias("_source_file"))


def json_documents(spark: SparkSession, paths: list[str],
                   unwrap_records: bool = False) -> DataFrame:
    """``(_source_file, records)`` per JSON file that is a single object or
    array; ``records`` is the file's records as ``array<variant>``.

    With ``unwrap_records``, an object holding a ``records`` array (a landed
    envelope) gives that array's elements instead of itself.
    """
    docs = spark.read.format("binaryFile").load(paths).select(
        "path", F.decode("content", "UTF-8").alias("text"))
    doc = F.try_parse_json(F.col("text"))
    one = F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit("]"))) == 1
    # A member placed after the text is only found if nothing trails the value.
    whole = F.get_json_object(F.concat(F.lit('{"d":'), F.col("text"), F.lit(',"z":1}')), "$.z") == "1"
    single = one & whole
    kind = F.schema_of_variant(doc)
    as_array = F.when(kind.startswith("ARRAY"), F.variant_get(doc, "$", "array<variant>"))
    if unwrap_records:
        inner = F.try_variant_get(doc, "$.records", "array<variant>")
        as_array = as_array.when(kind.startswith("OBJECT") & inner.isNotNull(), inner)
    as_array = as_array.when(kind.startswith("OBJECT"), F.array(doc))
    return (docs.where(F.coalesce(single, F.lit(False)))
                .select(base_name(F.col("path")).alias("_source_file"), as_array.alias("records"))
                .where(F.col("records").isNotNull()))


def read_json(spark: SparkSession, paths: list[str], schema: T.StructType | None = None,
              unwrap_records: bool = False) -> DataFrame:
    """Records of JSON documents: an object is one record, an array one per
    element.  Files that are not a single object or array give no rows.

    With ``schema`` the records become typed columns (missing keys NULL,
    other keys dropped, numbers written as text read by value); without, each
    record is a VARIANT in column ``record`` with its position in the file.
    """
    recs = json_documents(spark, paths, unwrap_records).select(
        "_source_file", F.posexplode("records").alias("record_index", "record"))
    if schema is None:
        return recs
    return recs.select(*[F.try_variant_get("record", f"$.{f.name}", f.dataType.simpleString())
                         .alias(f.name) for f in schema.fields], "_source_file")


def json_envelope(documents: DataFrame, run_ts: datetime) -> DataFrame:
    """One envelope per file of :func:`json_documents`: lineage, record count
    and the records in file order.  A projection (no shuffle); ``[]`` gives
    an envelope with 0 records."""
    return documents.select(
        F.lit(iso_text(run_ts)).alias("_ingested_at"), "_source_file",
        F.size("records").cast("bigint").alias("_record_count"), "records")


def _listing_for(spark: SparkSession, paths_df: DataFrame) -> DataFrame:
    return paths_df.withColumn(
        "format", F.when(F.lower(file_suffix(F.col("file_name"))) == ".csv", "csv")
                   .when(F.lower(file_suffix(F.col("file_name"))) == ".json", "json"))


def ingest_directory(spark: SparkSession, path: str, lake_root: str, run_ts: datetime,
                     pattern: str | None = None, add_metadata: bool = True) -> DataFrame:
    """Ingest the files directly inside ``path`` (not recursive) and return
    their manifest.

    ``pattern`` is a glob on file names; by default every ``.csv`` and
    ``.json`` file is tried.  A file the pattern selects but whose type is
    not supported gets a failure receipt; a bad file never stops the others.
    A missing directory raises; no matching file gives an empty manifest.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(conf).exists(jpath):
        raise FileNotFoundError(path)
    listing = _listing_for(spark, drop_listing(spark, path)).where(F.col("folder") == "")
    rows = listing.collect()
    if pattern is not None:
        rows = [r for r in rows if fnmatch.fnmatchcase(r.file_name, pattern)]
    else:
        rows = [r for r in rows if r.format is not None]
    if not rows:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return land_listing(spark, spark.createDataFrame(rows, listing.schema), [r.path for r in rows if r.size],
                        lake_root, run_ts, add_metadata=add_metadata, by_suffix=False)


def ingest(spark: SparkSession, path: str, lake_root: str, run_ts: datetime,
           add_metadata: bool = True) -> DataFrame:
    """Ingest one file, routed by its lower-cased suffix; return its receipt.

    A missing file raises; an unsupported suffix gives a failure receipt.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(conf)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isFile():
        raise FileNotFoundError(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    full = qualified(spark, path)
    size = int(fs.getFileStatus(jpath).getLen())
    listing = _listing_for(spark, spark.createDataFrame(
        [(full, size, name, "", name)],
        "path string, size bigint, file_path string, folder string, file_name string"))
    return land_listing(spark, listing, [full] if size else [], lake_root, run_ts,
                        add_metadata=add_metadata, by_suffix=False)


def batch_summary(manifest: DataFrame) -> DataFrame:
    """One row: files that succeeded out of files tried."""
    return manifest.agg(F.count_if("success").alias("files_succeeded"),
                        F.count(F.lit(1)).alias("files_tried"))


def register_csv(spark: SparkSession, name: str, location: str, schema: T.StructType,
                 partition_by=()) -> str:
    """Register CSV files at ``location`` as external table ``name``
    (``namespace.table``; the namespace is created if absent)."""
    namespace = name.split(".")[0] if "." in name else None
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = location.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"""CREATE TABLE {name} ({cols}) USING csv
        OPTIONS (header 'true', multiLine 'true', quote '"', escape '"')
        {parts} LOCATION '{loc}'""")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name

