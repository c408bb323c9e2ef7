"""The operators of this package over the tables of a folder (``<name>.parquet``).

Each job takes the session and the folder and returns its whole result. ``tokenizers`` is the
folder of tokenizer definitions; by default the environment variable TOKENIZER_DIR names it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apnlens.llm.importance import draw_like
from apnlens.llm.licences import licence
from apnlens.llm.minhash import similar_text_groups
from apnlens.llm.piece_bpe import round_trip_pieces
from apnlens.llm.quality import Votes, fit_quality, quality_score
from apnlens.llm.sharding import balanced_shards
from apnlens.llm.simhash import near_copy_groups
from apnlens.llm.storage import written
from apnlens.llm.tiling import benchmark_leaks
from apnlens.llm.token_counts import piece_scores, token_count
from apnlens.llm.token_files import read_token_files, write_token_files
from apnlens.llm.url_filter import judge_pages
from apnlens.llm.vantage import nearest_neighbours
from apnlens.llm.vector_codes import compress_vectors
from apnlens.session import run_dir
from apnlens.sources.tables import read_table

#: Which sites and languages a crawl keeps: verdict and rule (host, then path).
SITE_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)

#: How much further the neighbour search cuts than the exact one.
SEARCH_FACTOR = 1.15


def tokenizer_file(name: str, tokenizers: str | None) -> bytes:
    """A tokenizer definition, read once on the Spark driver and sent to the tasks."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning, to measure what was learnt: a third of them are."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def quality_votes(docs: DataFrame, labels: DataFrame) -> Votes | None:
    """The quality classifier learnt from the labelled documents that aren't held out."""
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def benchmark_leaks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the matching passages."""
    return benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest rows to every twentieth vector."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, factor=SEARCH_FACTOR)


def page_verdicts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each crawled page may be used."""
    return judge_pages(read_table(spark, tables, "pages"), SITE_RULES)


def document_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, tables, "documents")
    votes = quality_votes(docs, read_table(spark, tables, "labels"))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       quality_score(F.col("text"), votes).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts_job(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The number of unigram tokens of every document, by probabilities learnt from all documents."""
    model, docs = tokenizer_file("piece_bpe_32k.model", tokenizers), read_table(spark, tables, "documents")
    return docs.select("doc_id", token_count(F.col("text"), model, piece_scores(docs, model)).alias("n_tokens"))


def near_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read_table(spark, tables, "documents"))


def licences_job(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that each document states, if any."""
    return read_table(spark, tables, "documents").select("doc_id", licence(F.col("text")).alias("found")) \
        .select("doc_id", "found.licence", "found.likeness")


def document_shards_job(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Each document's shard and its place there, with a checksum of the text the shard holds."""
    return balanced_shards(read_table(spark, tables, "documents"), shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_files_job(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and check what the files hold."""
    files = run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables, "documents"), files, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return read_token_files(spark, files).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip_job(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document, with checksums of the ids and of the decoded text."""
    return piece_round_trip(read_table(spark, tables, "documents"),
                            tokenizer_file("piece_bpe_32k.model", tokenizers)).drop("ids")


def piece_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` of each row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit integers, as ``decode_pieces`` takes them.
    """
    return docs.select("doc_id", round_trip_pieces(F.col("text"), model).alias("pieces")).select(
        "doc_id", (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"), "pieces.ids_sha256",
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"), "pieces.ids")


def vector_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    """A short code for every vector, its error, the error of all vectors with its label, and a
    checksum of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables, "embeddings"))
    codes = written(codes.select("vec_id", "code", "error", "label"), "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    listed = b"" if books is None else ",".join(map(str, books.ravel().tolist())).encode()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed).hexdigest()).alias("codebooks_sha256"))


def benchmark_like_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    return draw_like(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), percent=25)


def similar_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their word pairs; the first of each group is kept."""
    groups = similar_text_groups(read_table(spark, tables, "documents"), shingle=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
