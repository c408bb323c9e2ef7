"""Short codes for vectors: each part is named by the nearest entry of a codebook, in whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.storage import free_name

#: Scaled components stay below 2 ** 28, so that every sum of squares fits 64 bits.
LARGEST = 1 << 20
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components below ``LARGEST``."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))


def sequency_order(size: int) -> np.ndarray:
    """The rows of the Walsh-Hadamard matrix of ``size`` by their number of sign changes."""
    return np.argsort(np.count_nonzero(np.diff(walsh_hadamard(np.eye(size, dtype=np.int64)), axis=0), axis=0))


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """The transform of the last axis, whose length is a power of two, by additions alone."""
    size, width = values.shape[-1], 1
    while width < size:
        pairs = values.reshape(*values.shape[:-1], size // (2 * width), 2, width)
        values = np.stack((pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]), axis=-2) \
            .reshape(*values.shape[:-1], size)
        width *= 2
    return values


def spectrum(parts: np.ndarray) -> np.ndarray:
    """Parts padded with zeros to a power of two and transformed, lowest sequency first.

    Squared differences of two spectra add up to their length times the squared distance.
    """
    width = parts.shape[-1]
    size = 1 << max(width - 1, 0).bit_length()
    padded = np.concatenate((parts, np.zeros((*parts.shape[:-1], size - width), np.int64)), axis=-1)
    return walsh_hadamard(padded)[..., sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the number of its nearest entry, the first of equally near ones, and the
    squared distance.

    Both are spectra. Squared differences are added up one coefficient after the other, and an
    entry is out as soon as its sum exceeds the whole distance of the entry that began best.
    """
    sums = (parts[:, None, 0] - entries[None, :, 0]) ** 2
    bound = ((parts - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for i in range(1, parts.shape[1]):
        sums = sums + (parts[row, i] - entries[entry, i]) ** 2
        kept = sums <= bound[row]
        row, entry, sums = row[kept], entry[kept], sums[kept]
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(parts))))
    best = np.flatnonzero(sums == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[best], least // parts.shape[1]


def whole_parts(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """``(vectors, parts, width)``: components times ``scale``, rounded down; short vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.zeros((len(vectors), parts * width), np.int64)
    values[np.arange(parts * width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    return values.reshape(len(vectors), parts, width)


def coded(own: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each part, and each vector's squared distances added up."""
    found = [nearest_entries(spectrum(own[:, i]), spectrum(codebooks[i])) for i in range(own.shape[1])]
    return np.stack([entry for entry, _ in found], axis=1), sum(distance for _, distance in found)


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int, entries: int, rounds: int,
                  scale: int) -> np.ndarray | None:
    """``(parts, entries, width)``: codebooks learnt from all ``vectors``; None if there are none.

    They begin as the vectors with the smallest keys. In each round every part goes to its nearest
    entry, and each entry becomes the mean of its parts, rounded down; entries without parts stay.
    Tasks add up their own parts, so what meets are sums for each entry.
    """
    longest = vectors.agg(F.max(F.size(vector))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts))
    first = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")) \
        .orderBy("key", "vector").limit(entries).collect()
    books = whole_parts(pa.array([row["vector"] for row in first], pa.list_(pa.float64())), parts, width, scale) \
        .transpose(1, 0, 2)
    for _ in range(rounds):
        books = moved_entries(vectors.select(F.col(vector).cast("array<double>").alias("vector")), books, scale)
    return books


def moved_entries(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                own = whole_parts(batch.column(0).slice(start, BLOCK), parts, width, scale)
                entry, _ = coded(own, books)
                np.add.at(sums, (np.arange(parts), entry), np.concatenate((own, np.ones((*own.shape[:2], 1), np.int64)), axis=2))
        used = np.flatnonzero(sums)
        yield pa.record_batch({"cell": pa.array(used, pa.int64()), "total": pa.array(sums.ravel()[used], pa.int64())})

    totals = vectors.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[totals["cell"]] = totals["total"]
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def vector_code(vector: Column, codebooks: np.ndarray, scale: int) -> Column:
    """``code, error`` of each vector: two hex digits for each part, and the squared distance to
    what the code stands for."""
    parts, _, width = codebooks.shape

    @F.arrow_udf("struct<code: string, error: long>")
    def codes(vectors: pa.Array) -> pa.Array:
        found = [coded(whole_parts(vectors.slice(start, BLOCK), parts, width, scale), codebooks)
                 for start in range(0, len(vectors), BLOCK)]
        return pa.StructArray.from_arrays(
            [pa.array([own.tobytes().hex() for entry, _ in found for own in entry.astype(np.uint8)], pa.string()),
             pa.array(np.concatenate([error for _, error in found] or [np.zeros(0, np.int64)]), pa.int64())], ["code", "error"])
    return codes(vector.cast("array<double>"))


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray | None]:
    """``vectors`` with ``code`` and ``error`` after their own columns, and the codebooks.

    Components are multiplied by ``scale`` and rounded down; from there on all is exact. Vectors
    are cut into ``parts`` equal parts (shorter ones than the longest end in zeros), each named by
    one of up to 256 ``entries``. Vectors that are null or hold null or non-finite components are
    left out, as are those with components of 2 ** 20 or more, whose squares 64 bits can't hold.
    Repeated rows stay. Columns of ``vectors`` named ``code`` or ``error`` are replaced.
    """
    kept = vectors.where(usable(F.col(vector)))
    books = fit_codebooks(kept, key, vector, parts, entries, rounds, scale)
    if books is None:
        return kept.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}), None
    own = free_name(kept, "own")
    others = [column for column in kept.columns if column.lower() not in ("code", "error")]
    return kept.withColumn(own, vector_code(F.col(vector), books, scale)) \
        .select(*others, f"{own}.code", f"{own}.error"), books
