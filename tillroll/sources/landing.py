"""Land a drop of CSV and JSON files in a date-partitioned lake.

For one run clock the job lists the drop, tries every ``.csv`` and ``.json``
file (suffix compared lower-cased) in the selected folders, and:

* reads CSV records by position (:mod:`tillroll.sources.csv_records`), names the
  fields by the file's own header, adds the lineage columns ``_ingested_at`` and
  ``_source_file`` (replacing any of that name) and appends the records as CSV
  under ``year=/month=/day=`` folders of the run date, one dataset folder per
  distinct column set; fields beyond a file's header go to the table ``surplus``;
* checks that a JSON file's whole text is one object or one array, and lands
  it as one envelope line ``{_ingested_at, _source_file, _record_count,
  records}`` in JSON Lines, or record by record when lineage is off;
* returns a manifest with one receipt per file tried: a failing file (empty,
  header-less, truncated or multi-value JSON) gets a failure receipt and never
  stops the others.

Field text is kept as it was; typing happens when landed data is read back
(:mod:`tillroll.sources.readback`).  Parsing is done by Spark's CSV reader and
JSON functions on the executors, and the manifest is a join of their findings;
the driver sees the listing and one row per distinct column set.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import run_timestamp
from tillroll.session import cut_lineage, fresh_path, many_small_files, release_scratch, scratch_mark
from tillroll.sources.csv_records import CSV_GLOB, read_records
from tillroll.sources.files import (base_name, escaped, list_files, matching_folders, parent_folder,
                                    qualified, relative_path)

SUPPORTED_FORMATS = {".csv": "csv", ".json": "json"}
DATE_FOLDER_PATTERN = r"^inbox/[^/]+$"
LINEAGE_COLUMNS = ["_ingested_at", "_source_file"]
JSON_GLOB = "*.[jJ][sS][oO][nN]"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("destination", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("ingestion_time", T.TimestampNTZType()),
    T.StructField("error", T.StringType()),
])

# CSV options shared by reading drops and writing the lake: standard quoting
# with doubled quotes, records may span lines, no trimming of field text.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                    "mode": "PERMISSIVE", "enforceSchema": "false"}
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def iso_text(run_ts: datetime) -> str:
    """The run clock as ISO-8601 text without fraction, e.g. 2026-04-26T00:00:00."""
    return run_ts.replace(microsecond=0).isoformat()


def file_suffix(name: Column) -> Column:
    """The last ``.`` of a file name and what follows, case kept ('' if none)."""
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


def file_stem(name: Column) -> Column:
    return F.regexp_replace(name, r"\.[^.]*$", "")


def landing_key(name: Column, prefix: str, run_ts: datetime, add_timestamp: bool = True) -> Column:
    """``{prefix}year=YYYY/month=MM/day=DD/{stem}[_HHMMSS]{suffix}`` from the run clock.

    Year, month and day come from the run time, never from the file, and are
    zero-padded.  The prefix always ends with one ``/``.
    """
    prefix = prefix.rstrip("/") + "/" if prefix else ""
    folder = f"{prefix}year={run_ts:%Y}/month={run_ts:%m}/day={run_ts:%d}/"
    stamp = f"_{run_ts:%H%M%S}" if add_timestamp else ""
    return F.concat(F.lit(folder), file_stem(name), F.lit(stamp), file_suffix(name))


def with_landing_key(df: DataFrame, prefix: str, run_ts: datetime, add_timestamp: bool = True,
                     name_col: str = "file_name") -> DataFrame:
    return df.withColumn("landing_key", landing_key(F.col(name_col), prefix, run_ts, add_timestamp))


def dataset_name(columns) -> str:
    """Folder name of the landed dataset holding one CSV column set."""
    digest = hashlib.md5(",".join(sorted(columns)).encode("utf-8")).hexdigest()[:12]
    return f"csv_{digest}"


def landed_columns(columns) -> tuple:
    """Column order of a landed dataset: its names sorted, whatever the files' order."""
    return tuple(sorted(columns))


def drop_listing(spark: SparkSession, drop_root: str) -> DataFrame:
    """Every file of the drop with its relative path, folder, name and format."""
    root_uri = qualified(spark, drop_root)
    files = list_files(spark, drop_root, recursive=True)
    rel = relative_path(F.col("path"), root_uri)
    return files.select(
        "path", "size", rel.alias("file_path"), parent_folder(rel).alias("folder"),
        base_name(rel).alias("file_name")).withColumn(
        "format", F.coalesce(*[F.when(F.lower(file_suffix(F.col("file_name"))) == s, F.lit(f))
                               for s, f in SUPPORTED_FORMATS.items()]))


def json_documents(spark: SparkSession, source: list[str], glob: str | None = JSON_GLOB) -> DataFrame:
    """``path``, ``text``, ``json_ok`` and ``records`` of JSON files read as whole documents.

    JSON passes when its text, wrapped in brackets, is an array of exactly
    one value that is an object or array: newline-delimited and truncated
    JSON fail.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    content = (reader.option("pathGlobFilter", glob) if glob else reader).load(source).select(
        "path", F.trim(F.decode(F.col("content"), "UTF-8")).alias("text"))
    is_array = F.substring("text", 1, 1) == "["
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit("]"))) == 1
    # A member placed after the text is only found if nothing trails the value.
    whole = F.get_json_object(F.concat(F.lit('{"d":'), F.col("text"), F.lit(',"z":1}')), "$.z") == "1"
    ok = F.coalesce(one_value & whole & (is_array | (F.substring("text", 1, 1) == "{")), F.lit(False))
    count = F.when(is_array, F.json_array_length("text")).otherwise(F.lit(1))
    return content.select("path", "text", ok.alias("json_ok"), F.when(ok, count).cast("long").alias("records"))


def _day_folder(run_ts: datetime, batch_id: int | None) -> str:
    folder = f"year={run_ts:%Y}/month={run_ts:%m}/day={run_ts:%d}"
    return folder if batch_id is None else f"{folder}/batch_id={int(batch_id)}"


def _mode(batch_id: int | None) -> str:
    """A landing adds to its day; a batch replaces what it landed before."""
    return "append" if batch_id is None else "overwrite"


def _layouts(headers: DataFrame, add_metadata: bool) -> DataFrame:
    """``path``, the landed ``names``, their ``places`` in the file's records, and the ``dataset`` of each file."""
    own = F.array_except("columns", F.array(*map(F.lit, LINEAGE_COLUMNS if add_metadata else [])).cast("array<string>"))
    files = headers.select("path", "columns", F.array_sort(own).alias("names"))
    places = F.transform("names", lambda name: F.array_position("columns", name).cast("int") - 1)
    return files.select("path", "names", places.alias("places"), F.md5(F.to_json("names")).alias("dataset"))


def land_csv(records: DataFrame, headers: DataFrame, lake: str, run_ts: datetime, add_metadata: bool = True,
             batch_id: int | None = None) -> None:
    """Write records under ``csv/<dataset>/`` and the run's date, one dataset per column set."""
    spark = records.sparkSession
    # Worked out once per file: records only pick their fields by place.
    layouts = cut_lineage(_layouts(headers, add_metadata), "csv-layouts")
    path = fresh_path(spark, "csv-datasets")
    picked = F.transform("places", lambda place: F.get("fields", place))
    (records.join(layouts.drop("names"), "path").select("path", picked.alias("values"), "dataset")
            .write.partitionBy("dataset").parquet(path))
    staged = spark.read.schema("path string, values array<string>, dataset string").parquet(path)
    # One row per distinct column set comes back to the driver.
    sets = (layouts.join(staged.select("dataset").distinct(), "dataset", "left_semi")
                   .groupBy("dataset").agg(F.first("names").alias("names")).collect())
    lineage = {"_ingested_at": F.lit(iso_text(run_ts)), "_source_file": base_name(F.col("path"))}
    folders = set()
    for row in sets:
        columns = [F.get("values", F.lit(i)).alias(name) for i, name in enumerate(row.names)]
        columns += [value.alias(name) for name, value in lineage.items()] if add_metadata else []
        folders.add(dataset_name(row.names))
        (staged.where(F.col("dataset") == row.dataset).select(*columns).write.mode(_mode(batch_id))
               .options(**CSV_WRITE_OPTIONS).csv(f"{lake}/csv/{dataset_name(row.names)}/{_day_folder(run_ts, batch_id)}"))
    if batch_id is not None:  # what an earlier attempt landed and this one did not find again
        for old in matching_folders(spark, f"{lake}/csv/*/{_day_folder(run_ts, batch_id)}"):
            if not any(f"/{name}/" in old for name in folders):
                spark.createDataFrame([], "value string").write.mode("overwrite").text(old)


def land_surplus(records: DataFrame, lake: str, run_ts: datetime, batch_id: int | None = None) -> None:
    """Write fields beyond their file's header to the Parquet table ``surplus``."""
    beyond = records.where(F.size("fields") > F.size("columns")).select(
        F.col("path").alias("_source_path"), F.lit(iso_text(run_ts)).alias("_ingested_at"),
        F.col("at").alias("record"), F.size("columns").alias("width"), F.posexplode("fields").alias("at", "value"))
    (beyond.where(F.col("at") >= F.col("width"))
           .select("_source_path", "_ingested_at", "record", (F.col("at") + 1).alias("position"), "value")
           .write.mode(_mode(batch_id)).parquet(f"{lake}/surplus/{_day_folder(run_ts, batch_id)}"))


def _array_text(text: Column) -> Column:
    """A document as the text of an array, on one line."""
    # JSON allows raw line breaks only between tokens, so they can become spaces.
    line = F.regexp_replace(text, r"[\r\n]+", " ")
    return F.when(F.substring(text, 1, 1) == "[", line).otherwise(F.concat(F.lit("["), line, F.lit("]")))


def bare_records(documents: DataFrame) -> DataFrame:
    """``path`` and ``value``, the JSON text of each record, NULL fields and nesting kept."""
    items = F.variant_get(F.parse_json(_array_text(F.col("text"))), "$", "array<variant>")
    return documents.where("json_ok").select("path", F.explode(items).alias("record")).select(
        "path", F.coalesce(F.to_json("record"), F.lit("null")).alias("value"))


def record_keys(records: DataFrame) -> DataFrame:
    """``path`` and ``keys``: the distinct top-level keys of each file's bare records, sorted."""
    keys = records.select("path", F.explode(F.json_object_keys("value")).alias("key")).distinct()
    return keys.groupBy("path").agg(F.array_sort(F.collect_list("key")).alias("keys"))


def json_envelopes(documents: DataFrame, run_ts: datetime) -> DataFrame:
    """One JSON Lines envelope per valid JSON file, records in file order."""
    head = F.to_json(F.struct(F.lit(iso_text(run_ts)).alias("_ingested_at"),
                              base_name(F.col("path")).alias("_source_file"),
                              F.col("records").alias("_record_count")))
    return documents.where("json_ok").select(F.concat(
        F.regexp_replace(head, r"\}$", ""), F.lit(',"records":'), _array_text(F.col("text")), F.lit("}")).alias("value"))


def land_json(lines: DataFrame, lake: str, run_ts: datetime, batch_id: int | None = None) -> None:
    """Write lines of JSON under ``json/year=/month=/day=``."""
    lines.select("value").write.mode(_mode(batch_id)).text(f"{lake}/json/{_day_folder(run_ts, batch_id)}")


def _receipts(listing: DataFrame, headers: DataFrame, counts: DataFrame, documents: DataFrame) -> DataFrame:
    """The listing with ``success``, ``row_count``, ``columns`` and ``error`` of each file."""
    found = (listing.join(headers.select("path", "columns"), "path", "left").join(counts, "path", "left")
                    .join(documents.select("path", "json_ok", "records"), "path", "left"))
    is_csv = F.coalesce(F.col("format") == "csv", F.lit(False))
    success = F.when(is_csv, F.col("columns").isNotNull()).otherwise(F.coalesce("json_ok", F.lit(False)))
    error = (F.when(F.col("format").isNull(), F.concat(F.lit("unsupported file type: "), file_suffix(F.col("file_name"))))
              .when(F.col("size") == 0, "empty file").when(is_csv, "no CSV header line")
              .otherwise("not a single JSON object or array"))
    rows = F.when(is_csv, F.coalesce("rows", F.lit(0))).otherwise(F.col("records"))
    return found.select(*listing.columns, success.alias("success"), F.when(success, rows).alias("row_count"),
                        F.when(success, F.col("columns")).alias("columns"), F.when(~success, error).alias("error"))


def _inspect(spark: SparkSession, source: list[str], wanted: Column | None, by_suffix: bool = True):
    """(records, headers, row counts, JSON documents) of the files under ``source``."""
    if by_suffix:
        csv, json = source, source
    else:  # single files, each read by its own suffix
        csv, json = ([escaped(p) for p in source if p.lower().endswith(suffix)] for suffix in (".csv", ".json"))
    if csv:
        records, headers = read_records(spark, csv, wanted, CSV_GLOB if by_suffix else None)
    else:
        headers = spark.createDataFrame([], "path string, columns array<string>")
        records = headers.withColumns({"at": F.lit(0), "fields": F.col("columns")})
    counts = records.groupBy("path").agg(F.count("*").alias("rows"))
    documents = (json_documents(spark, json, JSON_GLOB if by_suffix else None) if json else
                 spark.createDataFrame([], "path string, text string, json_ok boolean, records long"))
    return records, headers, counts, documents if wanted is None else documents.where(wanted)


def land_listing(spark: SparkSession, listing: DataFrame, source: list[str], lake_root: str, run_ts: datetime,
                 prefix: str = "raw/", add_metadata: bool = True, batch_id: int | None = None,
                 wanted: Column | None = None, by_suffix: bool = True) -> DataFrame:
    """Land the CSV and JSON files of ``listing`` (see :func:`drop_listing`)
    and return their manifest.

    The files lie under the folders ``source`` and meet ``wanted``, a condition on
    ``path``; or, without ``by_suffix``, ``source`` names each file.  With
    ``batch_id`` the output goes to that batch's own partitions, replacing them, so
    a replayed batch lands once.  Without ``add_metadata`` CSV records have their own
    columns only, and JSON records are landed one by one, without an envelope; the
    manifest then lists their keys as ``columns``.
    """
    with many_small_files(spark):
        return _land_listing(spark, listing, source, lake_root, run_ts, prefix, add_metadata, batch_id, wanted, by_suffix)


def _land_listing(spark, listing, source, lake_root, run_ts, prefix, add_metadata, batch_id, wanted, by_suffix):
    lake = lake_root.rstrip("/") + "/" + prefix.strip("/")
    path = fresh_path(spark, "manifest")
    mark = scratch_mark()
    try:
        records, headers, counts, documents = _inspect(spark, source, wanted, by_suffix)
        land_csv(records, headers, lake, run_ts, add_metadata, batch_id)
        land_surplus(records, lake, run_ts, batch_id)
        receipts = _receipts(listing, headers, counts, documents)
        if add_metadata:
            land_json(json_envelopes(documents, run_ts), lake, run_ts, batch_id)
            own = F.array_except("columns", F.array(*map(F.lit, LINEAGE_COLUMNS)))
            columns = F.concat(own, F.array(*map(F.lit, LINEAGE_COLUMNS)))
        else:
            bare = cut_lineage(bare_records(documents), "bare-records")
            land_json(bare, lake, run_ts, batch_id)
            receipts = receipts.join(record_keys(bare), "path", "left")
            none = F.array().cast("array<string>")
            columns = F.when(F.col("success"), F.coalesce("columns", "keys", none))
        key = landing_key(F.col("file_name"), prefix, run_ts)
        receipts.select(
            "file_path", "success", F.when(F.col("success"), key).alias("destination"), "row_count",
            columns.alias("columns"), run_timestamp(run_ts).alias("ingestion_time"), "error").write.parquet(path)
    finally:
        release_scratch(spark, mark)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def land_drop(spark: SparkSession, drop_root: str, lake_root: str, run_ts: datetime,
              prefix: str = "raw/", folder_pattern: str = DATE_FOLDER_PATTERN,
              add_metadata: bool = True, batch_id: int | None = None) -> DataFrame:
    """Land every CSV and JSON file directly inside folders matching
    ``folder_pattern`` (relative to ``drop_root``) and return the manifest.
    With ``batch_id``, landing the same batch again replaces it.

    The manifest is also written to ``{lake_root}/manifest``.
    """
    folder = parent_folder(relative_path(F.col("path"), qualified(spark, drop_root)))
    listing = drop_listing(spark, drop_root).where(F.col("folder").rlike(folder_pattern) & F.col("format").isNotNull())
    manifest = land_listing(spark, listing, [drop_root], lake_root, run_ts, prefix, add_metadata, batch_id,
                            wanted=folder.rlike(folder_pattern))
    path = f"{lake_root.rstrip('/')}/manifest/run={run_ts:%Y%m%dT%H%M%S}"
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def route_files(spark: SparkSession, drop_root: str) -> DataFrame:
    """Try every file of the drop on its own, sub-folders and notes included.

    ``format`` comes from the lower-cased suffix ('csv', 'json', else NULL);
    files of other types get a failure receipt.  Nothing is landed.
    """
    with many_small_files(spark):
        _, headers, counts, documents = _inspect(spark, [drop_root], None)
        documents = cut_lineage(documents.drop("text"), "json-checks")
    return _receipts(drop_listing(spark, drop_root), headers, counts, documents).select(
        "file_path", "format", "success", "row_count")


def manifest_summary(manifest: DataFrame, folders: DataFrame) -> DataFrame:
    """Files tried and succeeded per drop folder; ``folders`` lists every
    folder of the drop, so a folder with nothing tried shows 0."""
    per = manifest.groupBy(parent_folder(F.col("file_path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("files_tried"),
        F.count_if(F.col("success")).alias("files_succeeded"))
    return folders.join(per, "folder", "left").select(
        "folder", F.coalesce("files_tried", F.lit(0)).cast("bigint").alias("files_tried"),
        F.coalesce("files_succeeded", F.lit(0)).cast("bigint").alias("files_succeeded"))


def date_folders(listing: DataFrame, pattern: str = r"^(inbox/[^/]+)") -> DataFrame:
    """The distinct top-level drop folders (``inbox/YYYY-MM-DD``) of a listing."""
    return (listing.select(F.regexp_extract("file_path", pattern, 1).alias("folder"))
                   .where(F.col("folder") != "").distinct())
