"""Groups of similar texts by b-bit MinHash, with every link confirmed on whole shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.components import connected_components
from apnlens.llm.storage import written

#: Two texts meet if all minima of one band agree. At a similarity of 0.8 that fails once in 500,000.
BANDS, ROWS = 40, 5
MINIMA = BANDS * ROWS
FACTORS, SHIFTS = np.random.default_rng(1).integers(1 << 63, size=(2, MINIMA, 1), dtype=np.uint64) * 2 + 1
#: Two bits of each minimum are kept, so different minima agree by chance once in four.
CHANCE, MINIMUM_WORDS = 0.25, -(-MINIMA * 2 // 64)
#: Bits of the table of shingles that each text keeps besides, and the words that hold them.
TABLE_BITS = 1024
WORDS = MINIMUM_WORDS + TABLE_BITS // 64
#: Estimates deviate by 0.034 at a similarity of 0.8; pairs are left out five deviations below.
MARGIN = 0.17


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """The different runs of ``shingle`` words as sorted 64-bit hashes.

    A-Z is lower-cased and words are what ASCII white space separates. Fewer words make one run,
    no words none.
    """
    words = text.lower().split()
    runs = set(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) if len(words) >= shingle \
        else {b" ".join(words)} if words else set()
    return np.sort(np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs)))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value that each of the hash functions gives."""
    return np.min([(hashes[i:i + 1024] * FACTORS + SHIFTS).min(axis=1) for i in range(0, len(hashes), 1024)], axis=0)


def packed_marks(hashes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, then a table with a bit for each shingle, in 64-bit words."""
    low = (least >> np.uint64(32)).astype(np.uint8)
    bits = np.zeros(WORDS * 64, np.uint8)
    bits[0:2 * MINIMA:2], bits[1:2 * MINIMA:2] = low & 1, low >> 1 & 1
    bits[MINIMUM_WORDS * 64 + (hashes % np.uint64(TABLE_BITS)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def signature(text: Column, shingle: int) -> Column:
    """``size, class, marks, bands`` of each text: the number of its shingles, a 128-bit digest of
    them, ``packed_marks``, and a hash of each band's minima. Nulls count as empty."""
    @F.arrow_udf("struct<size: long, class: binary, marks: array<long>, bands: array<long>>")
    def signatures(texts: pa.Array) -> pa.Array:
        sizes, classes, marks, bands = [], [], [], []
        for value in texts:
            hashes = shingle_hashes(value.as_py() or b"", shingle)
            sizes.append(len(hashes))
            classes.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            least = minima(hashes) if len(hashes) else np.zeros(MINIMA, np.uint64)
            marks.append(packed_marks(hashes, least))
            data = least.tobytes()
            bands.append(np.array([xxhash.xxh64_intdigest(data[i * ROWS * 8:(i + 1) * ROWS * 8], i)
                                   for i in range(BANDS)], np.uint64).view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(marks, pa.list_(pa.int64())),
             pa.array(bands, pa.list_(pa.int64()))], ["size", "class", "marks", "bands"])
    return signatures(text.cast("binary"))


def shingle_set(text: Column, shingle: int) -> Column:
    """``class, shingles``: the digest of ``signature`` and the shingles' hashes."""
    @F.arrow_udf("struct<class: binary, shingles: array<long>>")
    def sets(texts: pa.Array) -> pa.Array:
        hashes = [shingle_hashes(value.as_py() or b"", shingle) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in hashes], pa.binary()),
             pa.array([own.view(np.int64) for own in hashes], pa.list_(pa.int64()))], ["class", "shingles"])
    return sets(text.cast("binary"))


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two texts with ``size`` and ``marks`` can be similar enough.

    Sizes and the tables of shingles give bounds that hold for certain: bits that differ stand for
    at least as many shingles that only one text has. The similarity that the minima suggest is
    corrected for bits that agree by chance, and has to come within ``MARGIN`` of the wanted one.
    """
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = [F.col(f"{a}.marks")[i].bitwiseXOR(F.col(f"{b}.marks")[i]) for i in range(WORDS)]
    other = sum(F.bit_count(word.bitwiseOR(F.shiftrightunsigned(word, 1)).bitwiseAND(F.lit(0x5555555555555555)))
                for word in differ[:MINIMUM_WORDS])
    estimate = (1 - other / MINIMA - CHANCE) / (1 - CHANCE)
    only_one = sum(F.bit_count(word) for word in differ[MINIMUM_WORDS:])
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) \
        & (only_one * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)) & (estimate >= percent / 100 - MARGIN)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) that share at least ``percent`` of all their shingles."""
    both = F.size(F.array_intersect("own", "other"))
    return pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("own")), "a") \
        .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("other")), "b") \
        .where(both * 100 >= (F.size("own") + F.size("other") - both) * percent).select("a", "b")


def star_links(shared: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> list[DataFrame]:
    """Tables of links that join most of the similar texts, found without comparing all pairs.

    Every bucket compares its members with one of them: the one that shares most buckets with
    others, which usually is the text that the others were made from. Members that found no
    partner do so again among themselves, for as long as it joins a tenth of them.
    """
    found = []
    while True:
        centres = shared.groupBy("bucket").agg(F.count("*").alias("members"),
                                               F.max_by("class", F.struct("popularity", "class")).alias("b")) \
            .where("members > 1").select("bucket", "b")
        pairs = shared.join(centres, "bucket").where("class != b").select(F.col("class").alias("a"), "b").distinct()
        near = pairs.join(classes.select(F.col("class").alias("a"), F.struct("size", "marks").alias("one")), "a") \
            .join(classes.select(F.col("class").alias("b"), F.struct("size", "marks").alias("two")), "b") \
            .where(may_link("one", "two", percent)).select("a", "b")
        links = written(confirmed(near, sets, percent), "links")
        found.append(links)
        linked = links.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        rest = written(shared.join(linked, "class", "left_anti"), "unlinked")
        if linked.count() * 10 <= shared.select("class").distinct().count():
            return found
        shared = rest


def stray_links(shared: DataFrame, classes: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All links between texts of one bucket that ``components`` doesn't join yet.

    Only texts outside a bucket's largest component are compared with the others, and two texts
    that share several buckets meet in the first one alone.
    """
    placed = shared.select("bucket", "class").join(components.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    largest = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts")) \
        .where("parts > 1").select("bucket", "largest")
    open_ = placed.join(largest, "bucket").join(classes.select("class", "size", "marks", "bands"), "class") \
        .withColumn("stray", F.col("component") != F.col("largest")).drop("largest")
    open_ = written(open_, "open_buckets")
    first_shared = F.filter("one.bands", lambda band, i: band == F.col("two.bands")[i])[0]
    pairs = open_.where("stray").alias("one").join(
        open_.alias("two"), (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.component") != F.col("two.component"))
        & (~F.col("two.stray") | (F.col("one.class") < F.col("two.class"))) & may_link("one", "two", percent)
        & (first_shared == F.col("one.bucket"))) \
        .select(F.col("one.class").alias("a"), F.col("two.class").alias("b"))
    return written(confirmed(pairs, sets, percent), "links")


def similar_text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                        percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id``: the group of similar texts that each document belongs to.

    Documents are linked if their sets of ``shingle``-word runs share at least ``percent`` of all
    runs in either; ``component_id`` is the smallest key that can be reached over links, the
    document's own included. Null texts and texts without words have no runs and are linked with
    nothing. Rows with a null key take part and get their group's smallest key (null if it has
    none). Repeated rows stay; other columns are not looked at.

    Texts with equal sets are merged first. Different sets meet in buckets of equal band minima;
    their signatures' bit counts leave out most pairs, and whole sets decide about the others. Only
    sets that share a bucket are needed whole: one document of each is looked up again by a hash of its
    key and text. Should two documents have the same hash, a set more than needed is read.
    """
    row = F.xxhash64(key, text).alias("row")
    marked = written(docs.select(F.col(key).alias("key"), row, signature(F.col(text), shingle).alias("own"))
                     .select("key", "row", "own.*"), "signatures")
    classes = written(marked.where("size > 0").groupBy("class").agg(
        F.min("key").alias("least"), F.min("row").alias("row"), F.first("size").alias("size"),
        F.first("marks").alias("marks"), F.first("bands").alias("bands")), "shingle_sets")
    members = classes.select("class", F.explode("bands").alias("bucket")).repartition("bucket")
    # Counting classes, not rows, reads the same columns as the join below, so both use one shuffle.
    crowded = members.groupBy("bucket").agg(F.count("class").alias("members")).where("members > 1")
    shared = written(members.join(crowded, "bucket"), "shared_buckets")
    popular = shared.groupBy("class").agg(F.sum("members").alias("popularity"))
    candidates = written(classes.drop("least").join(popular, "class"), "candidates")
    texts = docs.select(row, F.col(text).alias("text")).join(candidates.select("row"), "row", "left_semi").distinct()
    sets = written(texts.select(shingle_set(F.col("text"), shingle).alias("own")).select("own.*"), "candidate_sets")
    shared = shared.select("bucket", "class").join(candidates.select("class", "popularity"), "class")

    links = star_links(shared, candidates, sets, percent)
    joined = links[0]
    for more in links[1:]:
        joined = joined.unionByName(more)
    strays = stray_links(shared, candidates, sets, connected_components(joined, "a", "b"), percent)
    groups = connected_components(joined.unionByName(strays), "a", "b").withColumnRenamed("node", "class")
    named = classes.select("class", "least").join(groups, "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.select("key", "size", "class").join(
        named.join(smallest, "component").select("class", "component_id"), "class", "left") \
        .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
