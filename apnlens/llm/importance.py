"""Draws the documents that look most like a target corpus, by hashed word runs."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.ordering import ROW_BITS
from apnlens.llm.storage import written

BUCKETS = 10_000
#: Letters a-z, digits, and whatever lies beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Each of the sorted parts sends as many samples as there are parts, so 1,000 make a million at most.
MOST_PARTS = 1000


def feature_buckets(text: bytes) -> np.ndarray:
    """The bucket of every word and of every two neighbouring words, repeats included."""
    words = WORD.findall(text.lower())
    single = [crc32(word) for word in words]
    double = [crc32(b" " + word, before) for before, word in zip(single, words[1:])]
    return np.array(single + double, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all ``texts``; tasks add up their own texts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(feature_buckets(value.as_py() or b""), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "times": pa.array(total[used], pa.int64())})

    rows = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, times long") \
        .groupBy("bucket").agg(F.sum("times").alias("times")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"]] = rows["times"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance(text: Column, gains: np.ndarray) -> Column:
    """``n_features, weight`` of each text: the mean gain of its features, rounded down; 0 without any."""
    @F.arrow_udf("struct<n_features: long, weight: long>")
    def weights(texts: pa.Array) -> pa.Array:
        own = [feature_buckets(value.as_py() or b"") for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, own), pa.int64()),
             pa.array([int(gains[buckets].sum()) // max(len(buckets), 1) for buckets in own], pa.int64())],
            ["n_features", "weight"])
    return weights(text.cast("binary"))


def luck(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that seed and key decide, rounded down.

    Adding it to logarithmic weights makes the highest sums a draw without replacement.
    """
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, score: str, key: str) -> DataFrame:
    """``rows`` with their ``rank`` from 1: highest ``score`` first, ties to the smaller ``key``.

    Sorting by regular sampling: every part is sorted by itself and gives rows at equal steps as
    samples. Sorted, these give splitters that cut the whole table into segments of at most twice
    the mean size, whatever its values are. Each segment is sorted in one task, and the sizes of
    the segments before it make places into ranks. Scores and keys must not be null.
    """
    spark = rows.sparkSession
    parts = min(MOST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = F.desc(score), F.asc(key)
    runs = written(rows.coalesce(parts).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "sorted_runs")
    step = runs.count() // parts ** 2 + 1
    samples = runs.where(F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) % step == 0) \
        .orderBy(*order).select(score, key).toPandas()
    cuts = samples.iloc[np.arange(1, parts) * len(samples) // parts] if len(samples) else samples
    splitters = [(-own, name) for own, name in zip(cuts[score].tolist(), cuts[key].tolist())]

    @F.arrow_udf("int")
    def segment(scores: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, (-own, name)) for own, name in
                         zip(scores.to_pylist(), keys.to_pylist())], pa.int32())

    merged = written(runs.withColumn("segment", segment(score, key)).repartitionById(parts, "segment")
                     .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "segments")
    sizes = {row["segment"]: row["count"] for row in merged.groupBy("segment").count().collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(parts))]).tolist()
    row = F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return merged.withColumn("rank", F.lit(before)[F.col("segment")] + row + 1).select(*rows.columns, "rank")


def draw_like(docs: DataFrame, target: DataFrame, percent: int, key: str = "doc_id", text: str = "text",
              seed: int = 7, least_words: int = 20) -> DataFrame:
    """``key, n_features, weight, score, rank``: a draw of documents that resemble ``target``.

    Features are all words and pairs of neighbouring words, hashed to ``BUCKETS`` buckets, and a
    document's weight is their mean gain. Of the documents with at least ``least_words`` words,
    ``percent`` of a hundred are drawn: those whose weight and luck add up highest. ``rank`` counts
    them from 1 and is null for all others. ``target`` has its texts in the column ``text`` too.

    Null texts count as empty. Rows with a null key have no score and are never drawn, but their
    texts count. Repeated rows share their score and may take several ranks.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = written(docs.select(F.col(key).alias("key"), importance(F.col(text), gains).alias("own"))
                     .select("key", "own.*").withColumn("score", F.col("weight") + luck(F.col("key"), seed)), "scores")
    eligible = F.col("key").isNotNull() & (F.col("n_features") >= 2 * least_words - 1)
    places = ranked(scored.where(eligible), "score", "key")
    drawn = scored.where(eligible).count() * percent // 100
    return places.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))) \
        .unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))) \
        .withColumnRenamed("key", key)
