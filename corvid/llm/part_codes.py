"""Short codes for vectors: each vector is cut into parts, and each part is replaced by its nearest codebook entry.

Components become integers, so codes and errors don't depend on how Spark deals out the rows. Codebooks are
refined by rounds of assigning and averaging. To find a part's nearest entry, the grid cell that it lies in is
looked up: for every cell met, a task remembers which entries can be nearest to anything inside it (those whose
least distance to the cell's box isn't above another entry's greatest), and only these are compared with the part.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import per_value
from corvid.session import checkpoint_dir
from corvid.sources.tables import scan_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
CELL = 256
CELLS_KEPT = 200_000
FARTHEST = np.iinfo(np.int64).max
#: Squared distances of parts with components below this fit in 64 bits, up to 128 components a part.
LARGEST = 1 << 27


class NearestEntry:
    """The nearest of a codebook's ``entries`` to each part, the lower index on a tie."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell, self.known = entries, cell, {}

    def _undominated(self, low: np.ndarray) -> np.ndarray:
        """For each box with lowest corner ``low``, which entries may be nearest to a point of it."""
        below, above = low[:, None] - self.entries, self.entries - (low[:, None] + self.cell - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the nearest entries and the squared distances to them."""
        cells = parts // self.cell
        width = cells.itemsize * cells.shape[1]
        raw = cells.tobytes()
        keys = [raw[i:i + width] for i in range(0, len(raw), width)]
        if len(self.known) > CELLS_KEPT:
            self.known.clear()
        new = {key: i for i, key in enumerate(keys) if key not in self.known}
        if new:
            marks = np.packbits(self._undominated(cells[list(new.values())] * self.cell), axis=1)
            self.known.update(zip(new, map(np.ndarray.tobytes, marks)))
        marks = np.frombuffer(b"".join([self.known[key] for key in keys]), np.uint8).reshape(len(parts), -1)
        candidates = np.unpackbits(marks, axis=1, count=len(self.entries)).astype(bool)
        index, distance = np.zeros(len(parts), np.int64), np.full(len(parts), FARTHEST)
        for i, entry in enumerate(self.entries):
            at = np.flatnonzero(candidates[:, i])
            squared = ((parts[at] - entry) ** 2).sum(axis=1)
            closer = squared < distance[at]
            index[at[closer]], distance[at[closer]] = i, squared[closer]
        return index, distance


def _whole(size: int, scale: int):
    """Vectors as binary 32-bit integers floor(scale * x); null for those that can't be coded."""
    def one(vector: list | None) -> bytes | None:
        if not vector or None in vector:
            return None
        values = np.floor(scale * np.array(vector, np.float64))
        if not np.isfinite(values).all():
            return None
        if np.abs(values).max() >= LARGEST:
            raise ValueError(f"vector components must lie within {LARGEST // scale} of 0")
        return np.pad(values, (0, size - len(values))).astype("<i4").tobytes()
    return lambda: lambda vectors: [{"whole": one(v)} for v in vectors]


def whole_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vectors`` with the integer components in a binary column ``whole`` instead of ``vector``.

    Rows go whose vector is null or empty or holds null or non-finite components. Vectors shorter than the
    longest, or than the next multiple of ``parts``, are filled up with zeros. Components beyond 2^27 / scale are an error.
    """
    checkpoint_dir(vectors.sparkSession)
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    size = -(-max(longest, 1) // parts) * parts
    whole = per_value(vector, {"whole": ("binary", pa.binary())}, _whole(size, scale))["whole"]
    return vectors.drop("whole").withColumn(vector, whole).withColumnRenamed(vector, "whole").where("whole IS NOT NULL").checkpoint()


def _cut(rows: list[bytes], parts: int) -> np.ndarray:
    """(row, part, component) of binary vectors."""
    return np.frombuffer(b"".join(rows), "<i4").astype(np.int64).reshape(len(rows), parts, -1)


def _sums(books: np.ndarray):
    """Component sums and counts of the parts nearest to each entry, one set of rows per task."""
    def run(batches):
        nearest = [NearestEntry(book) for book in books]
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _cut(batch.column(0).to_pylist(), len(books))
            for part, find in enumerate(nearest):
                index, _ = find(rows[:, part])
                np.add.at(total[part], index, rows[:, part])
                count[part] += np.bincount(index, minlength=books.shape[1])
        part, entry, place = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "place": place, "total": total.ravel(), "n": np.repeat(count.ravel(), books.shape[2])})
    return run


def fit_codebooks(whole: DataFrame, key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an integer array (part, entry, component), learned from all rows of ``whole_vectors``.

    They start as the parts of the rows with the smallest keys (fewer rows give fewer entries; rows with
    equal keys are taken in order of their components). Each round moves every entry to the floored mean of
    the parts nearest to it; an entry without parts stays. Only sums for each entry leave the tasks.
    """
    first = whole.orderBy(F.col(key), F.col("whole")).limit(entries).select("whole").collect()
    books = _cut([bytes(r.whole) for r in first], parts).transpose(1, 0, 2) if first else np.zeros((parts, 0, 1), np.int64)
    for _ in range(rounds if first else 0):
        means = (whole.select("whole").mapInArrow(_sums(books), "part bigint, entry bigint, place bigint, total bigint, n bigint")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
        books = books.copy()
        for r in means.collect():
            books[r.part, r.entry, r.place] = r.total // r.n
    return books


def part_codes(whole: str | Column, books: np.ndarray) -> Column:
    """A struct of ``code`` (binary, one entry index per part) and ``error`` (squared distance to those entries)."""
    def start():
        nearest = [NearestEntry(book) for book in books]

        def code(rows: list[bytes]) -> list[dict]:
            cut = _cut(rows, len(books))
            found = [find(cut[:, part]) for part, find in enumerate(nearest)]
            codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
            return [{"code": c.tobytes(), "error": e} for c, e in zip(codes, sum(d for _, d in found).tolist())]
        return code
    return per_value(whole, {"code": ("binary", pa.binary()), "error": ("bigint", pa.int64())}, start)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector that can be coded: ``key``, ``code`` in hexadecimal, ``error``, ``label_error``, ``codebooks_sha256``.

    ``label_error`` is the error of all vectors with the row's label (null labels count as equal). Vectors that
    are null or empty or hold null or non-finite components have no row; repeated rows are coded one by one;
    an empty table gives none. Other columns of ``vectors`` are ignored.
    """
    whole = whole_vectors(vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")), "vector")
    books = fit_codebooks(whole, "key")
    coded = whole.select("key", "label", part_codes("whole", books).alias("found")).select("key", "label", "found.*").checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings: 8 parts, 16 entries each."""
    return compress_vectors(scan_table(spark, data_dir, "embeddings"))
