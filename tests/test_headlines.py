from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corvid.operators import pairs
from corvid.plans import headlines as H
from tests.compare import assert_same

CASES = [
    ("headline_parse", H.run_headline_parse, H.HEADLINE_PARSE_SQL, ["headline_id", "year", "text"]),
    ("headline_rejects", H.run_headline_rejects, H.HEADLINE_REJECTS_SQL, ["headline_id", "line", "reason"]),
    ("stop_word_set", H.run_stop_word_set, H.STOP_WORD_SET_SQL, ["word"]),
    ("term_frequency", H.run_term_frequency, H.TERM_FREQUENCY_SQL, ["year", "term", "tf"]),
    ("term_weights", H.run_term_weights, H.TERM_WEIGHTS_SQL, ["year", "term", "tf", "df", "weight"]),
    ("top_terms", H.run_top_terms, H.TOP_TERMS_SQL, ["year", "rank", "term", "weight"]),
    ("top_terms_report", H.run_top_terms_report_job, H.TOP_TERMS_REPORT_SQL, ["year", "line"]),
    ("year_similarity", H.run_year_similarity, H.YEAR_SIMILARITY_SQL, ["year_a", "year_b", "shared_terms", "similarity"]),
    ("term_trend", H.run_term_trend, H.TERM_TREND_SQL, ["rank", "term", "year", "weight_before", "weight", "rise"]),
    ("term_associations", H.run_term_associations, H.TERM_ASSOCIATIONS_SQL,
     ["term_a", "term_b", "together", "headlines_a", "headlines_b", "lift"]),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, duck, request, folder, name, job, sql, columns):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql, columns)


def _headlines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "headline_id long, line string")


def test_hand_worked_top_three(spark):
    # made-up headlines of two years: a term of one year weighs tf * log10(2), one of both years weighs 0
    rows = ["20110301,harbour lamps flicker", "20110302,harbour lamps", "20110303,of harbour", "20120101,orchard opens",
            "20120102,late orchard gate opens", "20120103,lamps of"]
    stops = spark.createDataFrame([("of",)], "word string")
    tf = H.term_frequency(H.parse_headlines(_headlines(spark, rows)), stops)
    report = {r.year: r.line for r in H.top_terms_report(H.top_terms(H.term_weights(tf), 3)).collect()}
    assert report == {2011: "2011\tharbour,0.90309;flicker,0.30103;lamps,0.0",
                      2012: "2012\topens,0.60206;orchard,0.60206;gate,0.30103"}


def test_edge_cases(spark):
    rows = ["2001,x  y x,dropped", "2002,x\tz", "2003,x", "2003-01-01,", "20040101 no comma", "abcd,x"]
    heads = H.parse_headlines(_headlines(spark, rows))
    assert {r.headline_id: r.text for r in heads.collect()} == {0: "x  y x", 1: "x\tz", 2: "x", 3: ""}
    rejects = {r.headline_id: r.reason for r in H.reject_headlines(_headlines(spark, rows)).collect()}
    assert rejects == {4: "no_comma", 5: "bad_year"}
    stops = spark.createDataFrame([("z",)], "word string")
    weights = {(r.year, r.term): (r.tf, r.df, r.weight) for r in H.term_weights(H.term_frequency(heads, stops)).collect()}
    # x appears in all 3 years with terms -> weight 0 is kept; y only in 2001
    assert weights[(2001, "x")] == (1, 3, 0.0)
    assert weights[(2001, "y")][2] == round(1 * __import__("math").log10(3), 6)
    top = H.top_terms(H.term_weights(H.term_frequency(heads, stops)), 5)
    assert top.where("year = 2002").count() == 1  # k above the vocabulary size keeps all


def test_top_k_is_prefix(spark, sf01):
    w = H.run_term_weights(spark, sf01).cache()
    k3 = {(r.year, r.rank): r.term for r in H.top_terms(w, 3).collect()}
    k4 = {(r.year, r.rank): r.term for r in H.top_terms(w, 4).collect()}
    assert all(k4[key] == term for key, term in k3.items())


def test_top_k_plan_limits_groups_before_shuffle(spark, sf01):
    plan = H.run_top_terms(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_approx_vocabulary(spark, sf01):
    exact = {r.year: r.n for r in H.run_term_frequency(spark, sf01).groupBy("year").agg(F.count("*").alias("n")).collect()}
    approx = {r.year: r.terms_estimate for r in H.run_approx_year_vocabulary(spark, sf01).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[y] - n) <= 0.05 * n for y, n in exact.items())


def test_report_job_lines_in_year_order(spark, sf001, tmp_dir):
    from corvid.sources.tables import table_path
    out = tmp_dir + "/terms"
    H.run_top_terms_report(spark, table_path(sf001, "headline_lines"), out, table_path(sf001, "stop_words"), 3)
    files = sorted(__import__("glob").glob(out + "/lines/part-*"))
    years = [int(line.split("\t")[0]) for f in files for line in open(f, encoding="utf-8").read().splitlines()]
    assert years == sorted(years) and len(years) == len(set(years))


def test_report_from_text_files(spark, tmp_path):
    (tmp_path / "headlines.txt").write_text("20110304,harbour wall rises\n20120506,the harbour freezes\nno date\n")
    (tmp_path / "stop.txt").write_text("the\n")
    table = H.run_top_terms_report(spark, str(tmp_path / "headlines.txt"), str(tmp_path / "out"), str(tmp_path / "stop.txt"), 1, text=True)
    lines = {r.year: r.line for r in table.collect()}
    assert set(lines) == {2011, 2012} and "rises" in lines[2011] and "freezes" in lines[2012]


def _weights(spark, rows):
    return spark.createDataFrame(rows, "year int, term string, weight double").repartition(3)


def test_similarity_of_years_without_shared_terms_or_weight(spark):
    weights = _weights(spark, [(2001, "x", 3.0), (2001, "y", 4.0), (2003, "x", 1.0), (2004, "z", 2.0), (2005, "x", 0.0)])
    found = {(r.year_a, r.year_b): (r.shared_terms, r.similarity) for r in H.year_similarity(weights).collect()}
    assert found == {(2001, 2003): (1, pytest.approx(0.6)), (2001, 2004): (0, 0.0), (2001, 2005): (1, None),
                     (2003, 2004): (0, 0.0), (2003, 2005): (1, None), (2004, 2005): (0, None)}


def test_trends_compare_neighbouring_years_only(spark):
    weights = _weights(spark, [(2001, "old", 2.0), (2002, "old", 2.0), (2002, "new", 5.0), (2003, "new", 1.0), (2003, "back", 5.0), (2005, "lone", 9.0),
                               (2002, "twice", 1.0), (2003, "twice", 2.0)])
    found = [tuple(r) for r in H.term_trend(weights, partitions=9).orderBy("rank").collect()]
    assert found == [(1, "back", 2003, 0.0, 5.0, 5.0), (2, "new", 2002, 0.0, 5.0, 5.0), (3, "twice", 2002, 0.0, 1.0, 1.0)]


def test_associations_of_a_hand_worked_sample(spark):
    # made-up headlines: the last one has stop words only, the first is delivered twice
    rows = [(1, "2001,red fox runs red"), (1, "2001,red fox runs red"), (2, "2002,the fox Red red"), (3, "2002,fox runs"), (4, "2003,the the")]
    heads = H.parse_headlines(spark.createDataFrame(rows, "headline_id long, line string"))
    stops = spark.createDataFrame([("the",)], "word string")
    found = {(r.term_a, r.term_b): tuple(r)[2:] for r in H.term_associations(heads, stops, 2).collect()}
    assert found == {("fox", "red"): (2, 3, 2, 1.0), ("fox", "runs"): (2, 3, 2, 1.0)}
    assert H.term_associations(heads, stops, 1).count() == 5


def test_associations_of_a_very_long_headline(spark):
    line = "2001," + " ".join(f"w{i}" for i in range(1500))
    heads = H.parse_headlines(spark.createDataFrame([(i, line) for i in range(2)], "headline_id long, line string"))
    assert H.term_associations(heads, spark.createDataFrame([], "word string"), 2).count() == 1500 * 1499 // 2


def test_pairs_of_long_lists_are_counted_in_ranges(spark, monkeypatch):
    # made-up lists, one of them long, over few counters, so that several tasks count
    monkeypatch.setattr(pairs, "CELLS", 400)
    lists = [list(range(60)), [1, 5, 59], [5, 59], [7], []]
    found = pairs.count_pairs(spark.createDataFrame([(x,) for x in lists], "numbers array<int>"), 60, len(lists), 1)
    assert found.rdd.getNumPartitions() > 1
    expected = Counter(pair for x in lists for pair in combinations(x, 2))
    assert {(r.a, r.b): r.together for r in found.collect()} == expected
