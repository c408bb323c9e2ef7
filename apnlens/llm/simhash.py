"""Near copies by SimHash: fingerprints, their index of one-bit deletions, and groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.components import connected_components
from apnlens.llm.storage import free_name, written

SEED = 42
#: Buckets up to this size are compared pair by pair; larger ones are searched outwards.
SMALL = 8


def text_fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if over half of the text's shingles have it set in their hash.

    A-Z is lower-cased, words are what ASCII white space separates, and every run of ``shingle``
    words counts, repeats included (a shorter text is one run). A text without words gives zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, SEED)
    runs = zip([0, *ends], ends[shingle - 1:])
    hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in runs), np.uint64, len(words) - shingle + 1)
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """``text_fingerprint`` of each text as a signed 64-bit integer; zero for null."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((text_fingerprint(t or "", shingle) for t in texts.to_pylist()),
                                    np.uint64, len(texts)).view(np.int64))
    return fingerprints(text)


def deletion_keys(fingerprints: DataFrame, distance: int) -> DataFrame:
    """``key, fingerprint``: 64 keys for each fingerprint, one without each of its bits.

    The 64 bits are cut into as few segments as leave one with at most one differing bit between
    any two fingerprints at most ``distance`` bits apart. Two such fingerprints agree in that
    segment but for one bit, so they share the key that leaves this bit out.
    """
    segments = distance // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(bounds, bounds[1:]):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << min(high - low, 63)) - 1))
        keys += [F.struct(F.lit(bit).alias("bit"), value.bitwiseAND(F.lit(~(1 << (bit - low)))).alias("rest"))
                 for bit in range(low, high)]
    return fingerprints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint") \
        .select("key.bit", "key.rest", "fingerprint")


def bucket_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever values of one bucket ``distance`` bits connect.

    Starting anywhere, every value not reached yet is compared with the next one reached, so the
    number of links stays below the number of values however alike they are.
    """
    left, right = [values[:0]], [values[:0]]
    while len(values):
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            own = reached.pop()
            near = np.bitwise_count(values ^ own) <= distance
            if near.any():
                found = values[near]
                left.append(np.full(len(found), own))
                right.append(found)
                reached.extend(found)
                values = values[~near]
    return np.concatenate(left), np.concatenate(right)


def sorted_links(bits: np.ndarray, rests: np.ndarray, values: np.ndarray, distance: int) -> pa.RecordBatch:
    """The links within the buckets of rows sorted by (bit, rest)."""
    starts = np.flatnonzero(np.concatenate(([True], (bits[1:] != bits[:-1]) | (rests[1:] != rests[:-1]))))
    sizes = np.diff(np.append(starts, len(values)))
    left, right = [values[:0]], [values[:0]]
    small = sizes <= SMALL
    for step in range(1, SMALL):
        for first in range(SMALL - step):
            at = starts[small & (sizes > first + step)] + first
            near = np.bitwise_count(values[at] ^ values[at + step]) <= distance
            left.append(values[at[near]])
            right.append(values[at[near] + step])
    for start, size in zip(starts[~small].tolist(), sizes[~small].tolist()):
        a, b = bucket_links(values[start:start + size], distance)
        left.append(a)
        right.append(b)
    return pa.record_batch({"a": np.concatenate(left).view(np.int64), "b": np.concatenate(right).view(np.int64)})


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: pairs of different fingerprints at most ``distance`` bits apart, enough of them to
    connect all that are connected. ``fingerprints`` holds distinct values.

    A bucket is held in memory while its task compares it, at eight bytes for each different
    fingerprint; copies have been merged before.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            bits, rests, _ = columns
            open_from = len(bits) - _last_run(bits, rests)  # this bucket may go on in the next batch
            held = [column[open_from:] for column in columns]
            if open_from:
                yield sorted_links(bits[:open_from], rests[:open_from], columns[2][:open_from].view(np.uint64), distance)
        if held is not None and len(held[0]):
            yield sorted_links(held[0], held[1], held[2].view(np.uint64), distance)

    keyed = deletion_keys(fingerprints, distance)
    return keyed.repartition("bit", "rest").sortWithinPartitions("bit", "rest") \
        .mapInArrow(link, "a long, b long")


def _last_run(bits: np.ndarray, rests: np.ndarray) -> int:
    """How many rows at the end share the last row's bucket."""
    other = np.flatnonzero((bits != bits[-1]) | (rests != rests[-1]))
    return len(bits) - 1 - (other[-1] if len(other) else -1)


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                     distance: int = 4) -> DataFrame:
    """``key, fingerprint, component_id``: the group of near copies that each document belongs to.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key that can be reached over links, the document's own
    included. Null and empty texts have fingerprint zero. Rows with a null key take part and get
    their group's smallest key (null if it has none). Repeated rows stay. Equal fingerprints are
    merged before any are compared, so copies cost no comparisons.
    """
    marked = written(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")),
                     "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("least"))
    links = fingerprint_links(distinct.select("fingerprint"), distance)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint") \
        .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                "component_id")


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                        distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest key stays.

    Of several such rows one stays. A row with a null key stays only if its group has no other.
    """
    row = free_name(docs, "row")
    numbered = written(docs.withColumn(row, F.struct(
        F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("number"))), "numbered")
    groups = near_copy_groups(numbered, row, text, shingle, distance)
    return numbered.join(groups.where(F.col(row) == F.col("component_id")).select(row), row, "left_semi") \
        .select(*docs.columns)
