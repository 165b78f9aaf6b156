import pytest


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, line, "f", None) for i, line in enumerate(rows)],
        "line_id long, line string, file_name string, loaded_at timestamp")


def test_quoting_keeps_line_separators(spark):
    from corvid.functions.text import json_quote
    values = ["a\u0085b", "x\u2028y", 'say "hi"\n', ""]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").select("i", json_quote("v").alias("q"))
    assert {r.i: __import__("json").loads(r.q) for r in rows.collect()} == dict(enumerate(values))


def test_head_and_tail_of_a_short_table(spark):
    from corvid.operators.ranking import head_and_tail
    found = head_and_tail(spark.range(3).repartition(3), ["id"], 2).collect()
    assert sorted(tuple(r) for r in found) == [("head", 1, 0), ("head", 2, 1), ("tail", 1, 1), ("tail", 2, 2)]
    assert head_and_tail(spark.range(1), ["id"], 2).count() == 2 and head_and_tail(spark.range(0), ["id"], 2).count() == 0
