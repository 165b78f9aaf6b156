import random

import pytest

from corvid.plans import ticks as T
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, duck, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(T.run_tick_latest_values(spark, path), duck(path), T.TICK_LATEST_VALUES_SQL, ["seq", "value_a", "value_b", "value_c"])


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_values_are_carried_over_gaps_wider_than_a_task(spark, partitions):
    rng = random.Random(partitions)
    ticks = [("a", 3, 1), ("c", 10, None), ("x", 1, 9)] + [("b", q, rng.choice([None, q])) for q in range(5, 400) if rng.random() < 0.7]
    want, a, b = {}, None, None
    for source, seq, value in sorted(ticks, key=lambda t: t[1]):
        a, b = (value if source == "a" and value is not None else a), (value if source == "b" and value is not None else b)
        if source != "x":
            want[seq] = (a, b, None)
    table = spark.createDataFrame(ticks * 2, "source string, seq long, value int").repartition(5)
    assert {r.seq: tuple(r)[1:] for r in T.latest_values(table, partitions=partitions).collect()} == want
