import datetime as dt
import os

import pytest

from corvid.streaming import ticks as TK
from corvid.streaming.core import VersionedTable
from tests.compare import spark_rows

T0 = dt.datetime(2020, 1, 1, 0, 0, 0)


def _ticks(spark, rows):
    return spark.createDataFrame(
        [(s, q, v, T0 + dt.timedelta(minutes=m)) for s, q, v, m in rows],
        "source string, seq long, value int, emitted_at timestamp_ntz")


def _arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


BATCHES = [
    [("a", 1, 2, 0), ("a", 2, None, 1), ("b", 1, -4, 1), ("b", 2, 7, 2)],
    [("a", 3, 0, 3), ("a", 2, None, 1), ("b", 4, 8, 4), ("c", 9, 5, 4)],      # a/2 re-sent
    [("a", 5, 11, 6), ("b", 3, 6, 5), ("a", 3, 0, 3), ("b", 5, 1, 200)],      # b/3 fills a gap late
]


def _all(spark):
    return _ticks(spark, [r for b in BATCHES for r in b])


def test_even_stream_survives_restart(spark, tmp_dir):
    src, sink, ckpt = (os.path.join(tmp_dir, n) for n in ("in", "out", "ckpt"))
    _arrive(_ticks(spark, BATCHES[0]), src)
    TK.tick_even_stream(spark, src, sink, ckpt)
    for batch in BATCHES[1:]:
        _arrive(_ticks(spark, batch), src)
    TK.tick_even_stream(spark, src, sink, ckpt)          # restart from the checkpoint
    got = spark_rows(spark.read.parquet(sink))
    assert got == spark_rows(TK.even_values(TK.distinct_ticks(_all(spark))).select("source", "seq", "value"))
    assert ("a", 1, 2) in got and ("b", 1, -4) in got and ("a", 3, 0) in got


def test_counter_keeps_first_ticks_by_seq(spark, tmp_dir):
    src, sink, ckpt = (os.path.join(tmp_dir, n) for n in ("in", "out", "ckpt"))
    for batch in BATCHES:
        _arrive(_ticks(spark, batch), src)
        TK.tick_counter_stream(spark, src, sink, ckpt, limit=3)
    got = spark_rows(VersionedTable(spark, sink).current())
    assert got == spark_rows(TK.first_ticks(_all(spark), 3))
    assert ("b", 3, 6, 3) in got                          # the late seq 3 took its place


def test_zip_and_summary(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    for batch in BATCHES:
        _arrive(_ticks(spark, batch), src)
    zsink, zckpt = os.path.join(tmp_dir, "zip"), os.path.join(tmp_dir, "zck")
    TK.tick_zip_stream(spark, src, zsink, zckpt, files_per_batch=1)
    got = spark_rows(TK.read_zipped(spark, zsink))
    assert got == spark_rows(TK.zip_ticks(_all(spark)))
    assert {r[0] for r in got} == {1, 2, 3}               # seq 5 is 194 minutes apart, seq 4 has no partner
    ssink, sckpt = os.path.join(tmp_dir, "sum"), os.path.join(tmp_dir, "sck")
    TK.tick_source_summary_drain(spark, src, ssink, sckpt)
    summary = {r.source: (r.ticks, r.null_values, r.value_sum, r.max_seq)
               for r in VersionedTable(spark, ssink).current().collect()}
    assert summary == {"a": (4, 1, 13, 5), "b": (5, 0, 18, 5), "c": (1, 0, 5, 9)}


def test_versioned_table_replay_overwrites(spark, tmp_dir):
    table = VersionedTable(spark, os.path.join(tmp_dir, "v"))
    assert table.current() is None
    table.publish(spark.createDataFrame([(1,)], "x int"), 0)
    table.publish(spark.createDataFrame([(2,)], "x int"), 1)
    table.publish(spark.createDataFrame([(3,)], "x int"), 1)   # batch 1 replayed
    assert [r.x for r in table.current().collect()] == [3]
    assert [r.x for r in table.current(before=1).collect()] == [1]


def test_custom_stage_zero_or_more_rows(spark):
    df = _ticks(spark, [("a", 1, 305, 0), ("a", 2, None, 0), ("b", 3, -7, 0)])
    out = TK.custom_stage(df, TK.value_digits, TK.VALUE_DIGITS_SCHEMA)
    assert sorted((r.seq, r.position, r.digit) for r in out.collect()) == [(1, 0, 3), (1, 1, 0), (1, 2, 5), (3, 0, 7)]


def test_zip_joins_ticks_however_late_and_once(spark, tmp_dir):
    src, sink, ckpt = (os.path.join(tmp_dir, n) for n in ("in", "out", "ckpt"))
    arrivals = [[("a", 1, 10, 60), ("a", 2, 20, 100)], [("b", 1, 11, 0)], [("a", 3, 30, 9_000), ("b", 4, 0, 9_000), ("a", 1, 10, 60)],
                [("b", 2, 21, 101), ("b", 1, 11, 0), ("c", 3, 1, 9_000)], [("b", 3, 31, 8_879), ("a", 4, None, 9_120)]]
    for rows in arrivals:
        _arrive(_ticks(spark, rows), src)
        TK.tick_zip_stream(spark, src, sink, ckpt)
    found = sorted(tuple(r)[:3] for r in TK.read_zipped(spark, sink).collect())
    assert found == [(1, 10, 11), (2, 20, 21), (4, None, 0)]       # the ticks 3 are 121 minutes apart


def test_damaged_commit_log_is_an_error(spark, tmp_dir):
    path = os.path.join(tmp_dir, "v")
    table = VersionedTable(spark, path)
    table.publish(spark.createDataFrame([(1,)], "x int"), 0)
    for folder, _, names in os.walk(os.path.join(path, "_commits")):
        for name in names:
            with open(os.path.join(folder, name), "wb") as f:      # deliberately corrupted for the test
                f.write(b"not parquet")
    with pytest.raises(Exception):
        table.current()


def test_daily_merge_counts_late_lines_of_a_merged_day(spark, tmp_dir):
    from corvid.streaming.jobs import DailyCheckinMerge, load_date
    day = lambda i, line: (i, line, "f", dt.datetime(2020, 1, 1, 8 + i))
    frame = lambda rows: spark.createDataFrame(rows, "line_id long, line string, file_name string, loaded_at timestamp_ntz")
    merger = DailyCheckinMerge(spark, os.path.join(tmp_dir, "late"))
    assert merger.merge(frame([day(1, "u1,l1,t")]), load_date()) == 1
    assert merger.merge(frame([day(1, "u1,l1,t"), day(2, "u1,l2,t")]), load_date()) == 1
    assert {(r.location, r.visits, r.probability) for r in merger.table().collect()} == {("l1", 1, 0.5), ("l2", 1, 0.5)}


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_top_terms_of_all_years_follow_each_batch(spark, tmp_dir, files_per_batch):
    from corvid.plans import headlines as H
    from corvid.streaming.jobs import top_terms_stream
    # made-up headlines; the last batch brings a new year and takes "lamps" out of the terms of one year alone
    batches = [[(1, "20110301,harbour lamps"), (2, "20110302,harbour of"), (3, "20120101,orchard opens")],
               [(3, "20120101,orchard opens"), (4, "20120102,late orchard"), (5, "20110303,lamps lamps")],
               [(6, "20130101,lamps out"), (1, "20110301,harbour lamps"), (7, "no comma")]]
    src, sink, ckpt = (os.path.join(tmp_dir, n) for n in ("in", "out", "ckpt"))
    frame = lambda rows: spark.createDataFrame(rows, "headline_id long, line string")
    stops = spark.createDataFrame([("of",)], "word string")
    seen = []
    for batch in batches:
        seen += batch
        _arrive(frame(batch), src)
        if len(seen) > 3:                                          # the first two files come in one run
            top_terms_stream(spark, src, stops, sink, ckpt, k=2, files_per_batch=files_per_batch)
            want = H.top_terms(H.term_weights(H.term_frequency(H.parse_headlines(frame(seen)), stops)), 2)
            assert spark_rows(VersionedTable(spark, sink).current()) == spark_rows(want)
