"""The whole pipeline, from documents to token ids."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from apnlens.llm.jobs import tokenizer_file
from apnlens.llm.piece_bpe import decode_pieces


def test_corpus_can_be_decoded(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(tables + "/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    # Null, empty and repeated rows besides the given ones.
    extra = docs.limit(3).withColumns({"doc_id": F.lit(10 ** 9) + F.monotonically_increasing_id(), "text": F.lit(None).cast("string")})
    docs.unionByName(extra).unionByName(docs.limit(5)).write.parquet(f"{tmp_path}/documents.parquet")
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    decoded = corpus.select("doc_id", decode_pieces(F.col("ids"), tokenizer_file("piece_bpe_32k.model", None)).alias("decoded"))
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), r"\\s+", " ").alias("text")).distinct()
    found = decoded.where("doc_id < 1000000000").join(texts, "doc_id").groupBy("doc_id").agg(
        F.max((F.regexp_replace(F.trim("decoded"), r"\\s+", " ") == F.trim("text")).cast("int")).alias("same")).agg(
        F.count("*").alias("documents"), F.sum("same").alias("same")).first()
    assert 0 < found["documents"] < docs.count() and found["same"] >= 0.95 * found["documents"]


def test_empty_tables_give_an_empty_corpus(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    assert corpus.isEmpty() and "ids" in corpus.columns
