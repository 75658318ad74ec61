"""Prepare a text corpus for training: filter, deduplicate, clean, mix, tokenize.

``STAGES`` are functions of (spark, documents, source folder).  Every stage reads
what its predecessor kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.mixing import mix_sources, take_copies
from tillroll.llm.similar_sets import similar_documents
from tillroll.llm.string_tiling import leaked_items
from tillroll.llm.toxicity import score_toxicity
from tillroll.session import cut_lineage

# Bits of a row's key for its place in a file; the others number the files.
ROW_BITS = 38


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of their own, as ids may repeat or be missing.

    The key is the row's place in its Parquet file.  Only documents that are not
    read straight from files are written first.
    """
    place = ["*", "_metadata.file_path", "_metadata.row_index"]
    try:
        rows = docs.select(*place)
    except AnalysisException:
        rows = cut_lineage(docs, "documents").select(*place)
    number = F.row_number().over(Window.orderBy("file_path"))  # one row per file
    files = cut_lineage(rows.select("file_path").distinct().select("file_path", number.alias("file")), "files")
    key = F.shiftleft(F.col("file").cast("long"), ROW_BITS) + F.col("row_index")
    return rows.join(F.broadcast(files), "file_path").select(*docs.columns, key.alias("row_key"))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key is not in ``rejected``, a table with keys as ``doc_id``."""
    keys = rejected.select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(keys, "row_key", "left_anti").drop("row_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic.

    Each row is judged by its own text; null and empty texts stay.
    """
    rows = _keyed(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~jobs.held_out()).select("doc_id", "toxic")
    labels = labels.join(rows.select("doc_id", "row_key"), "doc_id").select(F.col("row_key").alias("doc_id"), "toxic")
    return _without(rows, score_toxicity(rows, labels, doc_id="row_key").where(F.col("score") >= jobs.TOXIC))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: that with the least id.

    Only texts link documents, so rows that share an id or have none stay unless
    they are copies.  Null and empty texts are copies of nothing.
    """
    rows = _keyed(docs)
    classes = similar_documents(rows, doc_id="row_key").withColumnRenamed("doc_id", "row_key")
    shared = classes.join(classes.groupBy("component_id").count().where("count > 1"), "component_id")
    members = shared.join(rows.select("row_key", "doc_id"), "row_key")
    first = members.groupBy("component_id").agg(F.min_by("row_key", F.struct(
        F.col("doc_id").isNull(), "doc_id", "row_key")).alias("kept"))
    others = members.join(first, "component_id").where("row_key <> kept")
    return _without(rows, others.select(F.col("row_key").alias("doc_id")))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items, each row judged by its own text."""
    rows = _keyed(docs)
    return _without(rows, leaked_items(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="row_key"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each row on its own."""
    rows = _keyed(docs)
    return take_copies(rows, mix_sources(rows, doc_id="row_key"), doc_id="row_key").drop("row_key")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files, as the place, length and checksum of each document in them."""
    return jobs.tokens_of(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), "stage")
    return docs
