import os
import random

import pytest

from corvid.streaming import gaps as G
from tests.compare import spark_rows


def missing(ticks):
    found = []
    for source in {s for s, _ in ticks}:
        seqs = sorted({q for s, q in ticks if s == source})
        found += [(source, a + 1, b - 1, b - a - 1) for a, b in zip(seqs, seqs[1:]) if b > a + 1]
    return sorted(found)


@pytest.mark.parametrize("partitions", [1, 9])
def test_edges_take_in_late_and_repeated_ticks(spark, partitions):
    rng = random.Random(partitions)
    ticks = [(rng.choice("aaab"), rng.randrange(150)) for _ in range(180)] + [("far", -3), ("far", 4_000_000_000), ("one", 7)]
    rng.shuffle(ticks)
    edges = spark.createDataFrame([], G.EDGE_SCHEMA)
    for start in range(0, len(ticks), 61):
        batch = spark.createDataFrame(ticks[start:start + 61] + ticks[:5], "source string, seq long")
        edges = G.run_edges(batch, edges, partitions).checkpoint()
        assert spark_rows(G.missing_runs(edges, partitions)) == missing(ticks[:start + 61])


def test_gaps_survive_a_restart(spark, tmp_dir):
    source, sink, checkpoint = (os.path.join(tmp_dir, name) for name in ("in", "out", "progress"))
    arrived = []
    for batch in ([("a", 1), ("a", 9), ("b", 5)], [("a", 4), ("a", 1), ("b", 6)], [("a", 2), ("a", 3), ("a", 11), ("b", 1)]):
        spark.createDataFrame([(s, q, None, None) for s, q in batch], G.TICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        G.tick_gap_stream(spark, source, sink, checkpoint)
        arrived += batch
        assert spark_rows(G.read_gaps(spark, sink)) == missing(arrived)
