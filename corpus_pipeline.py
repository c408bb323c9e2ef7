"""A training corpus from raw documents: good ones, without near copies and benchmark leaks, encoded.

``STAGES`` lists the steps. Each takes the session, the documents that the step before kept and the
folder of tables, and returns a DataFrame; all but the last return documents with their columns.

Null and empty texts are documents like others: the classifier scores them, and they count as copies
of each other. Of repeated rows one stays. Empty tables give an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apnlens.llm.jobs import piece_round_trip, quality_votes, tokenizer_file
from apnlens.llm.quality import quality_score
from apnlens.llm.simhash import first_of_each_group
from apnlens.llm.storage import written
from apnlens.llm.tiling import without_leaks
from apnlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts (score of 0.5 or more)."""
    votes = quality_votes(docs, read_table(spark, tables, "labels"))
    return docs.where(quality_score(F.col("text"), votes) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of the kept documents, with their count and checksums of ids and decoded texts."""
    return piece_round_trip(docs, tokenizer_file("piece_bpe_32k.model", None))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``; each is written before the next one reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
