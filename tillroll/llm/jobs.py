"""The corpus operators as jobs on a folder of tables.

Each job takes (spark, source folder) and returns one row per document, page or
pair, with figures small enough to check by hand.  Tokenizer files are found in
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.collocations import mine_collocations
from tillroll.llm.cross_entropy import score_cross_entropy
from tillroll.llm.merge_pieces import decode_pieces, encode_pieces
from tillroll.llm.mixing import mix_sources
from tillroll.llm.quality_ratio import judge_quality
from tillroll.llm.repeated_spans import remove_repeated_spans
from tillroll.llm.similar_sets import similar_documents
from tillroll.llm.string_tiling import leaked_items
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.token_files import read_token_files, token_checksums, write_token_files
from tillroll.llm.toxicity import score_toxicity
from tillroll.llm.warc import read_archives, write_archives
from tillroll.session import fresh_path

# Scores from here on count as toxic.
TOXIC = 0.3
# Tokens that fit a training window.
TOKEN_LIMIT = 512
# Id that ends a document in the token files.
END_ID = 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents, whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good."""
    return labels.where("quality = 1").select("doc_id")


def mix_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of the sources at target weights takes of each document."""
    mixed = mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def judge_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of each document."""
    trusted = trusted_documents(_table(spark, source_dir, "labels"))
    return judge_quality(_table(spark, source_dir, "documents"), trusted)


def score_cross_entropy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much better a model of good documents predicts each document."""
    trusted = trusted_documents(_table(spark, source_dir, "labels"))
    return score_cross_entropy(_table(spark, source_dir, "documents"), trusted)


def leaked_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item."""
    return leaked_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written to web archives and read back."""
    path = fresh_path(spark, "archives")
    write_archives(_table(spark, source_dir, "pages"), path)
    return read_archives(spark, path)


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, learned without the held-out labels."""
    labels = _table(spark, source_dir, "labels").where(~held_out())
    scored = score_toxicity(_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def count_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a training window."""
    counted = count_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def remove_repeated_spans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings that occurred before."""
    cleaned = remove_repeated_spans(_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of each document under near-equality of three-word shingles."""
    return similar_documents(_table(spark, source_dir, "documents"), shingle=3, percent=90)


def write_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents written as token ids to ORC files and read back."""
    return tokens_of(spark, _table(spark, source_dir, "documents"))


def tokens_of(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Place, length and checksum of each document in newly written token files."""
    path = fresh_path(spark, "tokens")
    write_token_files(documents, path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_checksums(read_token_files(spark, path))


def encode_pieces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(_table(spark, source_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def mine_collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases that hold together most in each language."""
    return mine_collocations(_table(spark, source_dir, "documents"))
