"""Arrow-batched Python columns over texts, for the operators that built-in functions can't express."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256
LONGEST_KEY = 200


def per_value(column: str | Column, fields: dict[str, tuple[str, pa.DataType]],
              start: Callable[[], Callable[[list], list[dict]]], read: Callable[[pa.Array], list] = pa.Array.to_pylist) -> Column:
    """A struct column computed in Python from ``column``.

    ``fields`` maps each result field to its Spark and Arrow type. ``start`` runs once per task
    and returns the function that turns a list of values, as ``read`` gives them, into a list of field dictionaries.
    Values are taken ``ROWS_AT_ONCE`` at a time, so that long texts don't pile up as Python objects.
    The column is marked non-deterministic to keep the optimizer from running it twice.
    """
    arrow = pa.struct([(name, kind) for name, (_, kind) in fields.items()])

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for array in arrays:
            parts = [pa.array(work(read(array.slice(i, ROWS_AT_ONCE))), type=arrow)
                     for i in range(0, len(array), ROWS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=arrow)

    spark_type = "struct<" + ",".join(f"{name}:{kind}" for name, (kind, _) in fields.items()) + ">"
    udf = F.arrow_udf(run, spark_type).asNondeterministic()
    return udf(F.col(column) if isinstance(column, str) else column)


def number_lists(array: pa.Array) -> list[list[int]]:
    """The lists of an Arrow array of lists of numbers, null as an empty one; much faster than ``to_pylist``."""
    flat, ends = array.flatten().to_numpy().tolist(), np.cumsum(pc.fill_null(pc.list_value_length(array), 0).to_numpy()).tolist()
    return [flat[start:end] for start, end in zip([0, *ends], ends)]


class Memo(dict):
    """A bounded cache: ``memo[key]`` computes a missing value; a full cache starts over, values of long keys aren't kept."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_KEY:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
