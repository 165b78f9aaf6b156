"""Counting the pairs of numbers that occur together in many lists."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters that a task holds, and pairs that it forms, at a time.
CELLS = 8_000_000
PAIRS = 4_000_000
LISTS_PER_TASK = 500_000


def pairs_of(values: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each value at a place in ``firsts`` with every later one before its end in ``ends``, about ``PAIRS`` at a time."""
    more = ends[firsts] - firsts - 1
    part = np.cumsum(more) // PAIRS
    for at in np.split(np.arange(len(firsts)), np.flatnonzero(np.diff(part)) + 1):
        first, n = firsts[at], more[at]
        second = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first + 1, n)
        yield np.repeat(values[first], n), values[second]


def count_pairs(lists: DataFrame, size: int, rows: int, least: int) -> DataFrame:
    """``(a, b, together)`` for numbers a before b that share at least ``least`` of the ``rows`` ascending lists in ``numbers``.

    Numbers lie below ``size``. Each task counts all pairs of one range of ``a``, so lists move, once for each range that
    they reach, and the far more numerous pairs never do.
    """
    blocks = max(1, min(size, max(math.ceil(size * size / CELLS), math.ceil(rows / LISTS_PER_TASK))))
    width = max(1, math.ceil(size / blocks))
    block = F.explode(F.array_distinct(F.transform("numbers", lambda x: F.floor(x / width).cast("int"))))
    dealt = (lists.select(block.alias("block"), "numbers")
             .select("block", F.filter("numbers", lambda x: x >= F.col("block") * width).alias("numbers")).where(F.size("numbers") > 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, start = np.zeros(width * size, np.int64), [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            start = batch["block"][0].as_py() * width
            values, length = batch["numbers"].flatten().to_numpy(), batch["numbers"].value_lengths().to_numpy()
            for a, b in pairs_of(values, np.repeat(np.cumsum(length), length), np.flatnonzero(values < start + width)):
                waiting.append((a - start).astype(np.int64) * size + b)
                if sum(map(len, waiting)) >= PAIRS:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                    waiting = []
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
        found = np.flatnonzero(counts >= max(least, 1))
        for at in np.split(found, range(100_000, len(found), 100_000)):
            yield pa.RecordBatch.from_pydict({"a": pa.array(at // size + start, pa.int32()), "b": pa.array(at % size, pa.int32()), "together": pa.array(counts[at])})
    return dealt.repartitionById(math.ceil(size / width) or 1, F.col("block")).mapInArrow(run, "a int, b int, together long")
