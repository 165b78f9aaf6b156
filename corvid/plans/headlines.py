"""Dated headlines: per-year term frequencies, TF-IDF weights with years as documents, top terms.

A raw line is ``yyyymmdd,text``; the text ends at a second comma. Terms are the distinct
white-space-separated pieces of a headline, case and punctuation kept, minus exact
stop-word matches. ``tf`` counts headlines of the year containing the term; ``df`` counts
years containing it; weight = round(tf * log10(N / df), 6) with N the number of years
that have any term (no smoothing, so a term of every year weighs 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.text import distinct_tokens, format_decimal
from corvid.operators.pairs import count_pairs
from corvid.operators.ranking import rank_within_groups, top_k_per_group
from corvid.operators.relational import checked_broadcast
from corvid.session import checkpoint_dir, scratch_path, stored
from corvid.sources.tables import scan_table, table_path
from corvid.sources.text import read_lines, write_lines

def _has_year() -> Column:
    return F.col("line").rlike("^[0-9]{4}")


def _has_comma() -> Column:
    return F.instr(F.col("line"), ",") > 0


def parse_headlines(lines: DataFrame) -> DataFrame:
    """``(headline_id, year, text)`` for each distinct headline whose line has a comma and a 4-digit year."""
    text = F.get(F.split(F.col("line"), ",", 3), 1)
    return (lines.where(_has_comma() & _has_year())
            .select("headline_id", F.substring("line", 1, 4).cast("int").alias("year"), text.alias("text"))
            .distinct())


def reject_headlines(lines: DataFrame) -> DataFrame:
    """Lines without a comma (``no_comma``) or without a leading 4-digit year (``bad_year``)."""
    reason = F.when(~_has_comma(), "no_comma").otherwise("bad_year")
    return (lines.where(~(_has_comma() & _has_year()))
            .select("headline_id", "line", reason.alias("reason"))
            .distinct())


def stop_word_set(words: DataFrame) -> DataFrame:
    """Distinct words compared exactly (case and spaces matter); the empty string is dropped."""
    return words.where(F.col("word") != "").select("word").distinct()


def term_frequency(headlines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(year, term, tf)``: headlines of the year containing the term, stop words removed."""
    terms = headlines.select("year", F.explode(distinct_tokens("text")).alias("term"))
    words = checked_broadcast(stop_word_set(stop_words).withColumnRenamed("word", "term"))
    kept = terms.join(words, "term", "left_anti")
    return kept.groupBy("year", "term").agg(F.count(F.lit(1)).alias("tf"))


def term_weights(tf: DataFrame) -> DataFrame:
    """``(year, term, tf, df, weight)`` with years as the documents."""
    n_years = tf.select(F.count_distinct("year")).scalar()
    # a term has at most one row per year, so this window holds a bounded number of rows
    df_col = F.count(F.lit(1)).over(Window.partitionBy("term"))
    return (tf.withColumn("df", df_col)
            .withColumn("weight", F.round(F.col("tf") * F.log10(n_years / F.col("df")), 6))
            .select("year", "term", "tf", "df", "weight"))


def top_terms(weights: DataFrame, k: int = 3) -> DataFrame:
    """The k best terms per year by weight descending, then term (code-point order)."""
    order: list[Column] = [F.col("weight").desc(), F.col("term").asc()]
    return top_k_per_group(weights, ["year"], order, k).select("year", "rank", "term", "weight")


def year_similarity(weights: DataFrame) -> DataFrame:
    """``(year_a, year_b, shared_terms, similarity)`` of each two years: the cosine of their vectors of term weights.

    Only terms that both years have are multiplied. A term has at most one row per year, so its pairs are few, and they
    are summed up before they move. Years with nothing in common are kept; a year whose weights are all 0 has no cosine.
    """
    checkpoint_dir(weights.sparkSession)
    weights = weights.select("year", "term", "weight").checkpoint()
    lengths = weights.groupBy("year").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    years = F.array_sort(F.collect_list(F.struct("year", "length")))
    pairs = (lengths.agg(years.alias("years")).select("years", F.posexplode("years").alias("at", "a"))
             .select("a", F.explode(F.slice("years", F.col("at") + 2, F.size("years"))).alias("b"))
             .select(F.col("a.year").alias("year_a"), F.col("b.year").alias("year_b"), (F.col("a.length") * F.col("b.length")).alias("lengths")))
    later = weights.select("term", F.col("year").alias("year_b"), F.col("weight").alias("weight_b"))
    shared = (weights.withColumnRenamed("year", "year_a").join(later, "term").where("year_a < year_b").groupBy("year_a", "year_b")
              .agg(F.count(F.lit(1)).alias("shared_terms"), F.sum(F.col("weight") * F.col("weight_b")).alias("product")))
    cosine = F.least(F.coalesce("product", F.lit(0.0)) / F.col("lengths"), F.lit(1.0))
    return pairs.join(shared, ["year_a", "year_b"], "left").select(
        "year_a", "year_b", F.coalesce("shared_terms", F.lit(0)).alias("shared_terms"), F.when(F.col("lengths") > 0, cosine).alias("similarity"))


def term_trend(weights: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(rank, term, year, weight_before, weight, rise)``: terms by their steepest rise in weight from one year to the next.

    Only neighbouring years that both have terms are compared; a term missing in the earlier one weighed 0 there. Of
    equal rises the earliest counts. Rows are ranked over range slices, not in one task.
    """
    checkpoint_dir(weights.sparkSession)
    weights = weights.select("year", "term", "weight").checkpoint()
    followed = weights.select((F.col("year") + 1).alias("year")).distinct()
    last = F.lag(F.struct("year", "weight")).over(Window.partitionBy("term").orderBy("year"))
    before = F.when(F.col("last.year") == F.col("year") - 1, F.col("last.weight")).otherwise(0.0)
    rises = (weights.withColumn("last", last).withColumn("weight_before", before).join(F.broadcast(followed), "year", "left_semi")
             .withColumn("rise", F.round(F.col("weight") - F.col("weight_before"), 6)).where("rise > 0"))
    best = rises.groupBy("term").agg(F.min(F.struct((-F.col("rise")).alias("fall"), "year", "weight_before", "weight", "rise")).alias("best"))
    ranked = rank_within_groups(best.select("term", "best.*"), [], [F.desc("rise"), F.asc("term")], partitions=partitions)
    return ranked.select(F.col("rank").cast("long").alias("rank"), "term", "year", "weight_before", "weight", "rise")


def term_associations(headlines: DataFrame, stop_words: DataFrame, min_headlines: int = 10) -> DataFrame:
    """``(term_a, term_b, together, headlines_a, headlines_b, lift)`` of terms that share at least ``min_headlines`` headlines.

    ``lift`` compares the shared headlines with what chance would give. A pair can't be more frequent than either of its
    terms, so rare terms, most of any vocabulary, are dropped before pairs are formed. The others are numbered, and headlines
    are dealt to tasks by ranges of terms: a few very long headlines hold most pairs, which are too many to move.
    """
    words = checked_broadcast(stop_word_set(stop_words).withColumnRenamed("word", "term"))
    terms = stored(headlines.select("headline_id", F.explode(distinct_tokens("text")).alias("term")).join(words, "term", "left_anti"), "headline_terms")
    n_headlines = terms.select(F.count_distinct("headline_id")).first()[0]
    frequent = terms.groupBy("term").agg(F.count(F.lit(1)).alias("headlines")).where(F.col("headlines") >= min_headlines)
    in_order = frequent.sort("term").rdd.zipWithIndex().map(lambda row: (*row[0], row[1]))
    numbered = stored(headlines.sparkSession.createDataFrame(in_order, "term string, headlines long, number int"), "frequent_terms")
    kept = terms.join(numbered, "term").groupBy("headline_id").agg(F.array_sort(F.collect_list("number")).alias("numbers"))
    counted = count_pairs(kept, numbered.count(), n_headlines, min_headlines)
    for side in ("a", "b"):
        counted = counted.join(numbered.select(F.col("number").alias(side), F.col("term").alias(f"term_{side}"), F.col("headlines").alias(f"headlines_{side}")), side)
    by_chance = F.col("headlines_a").cast("double") * F.col("headlines_b")
    return counted.select("term_a", "term_b", "together", "headlines_a", "headlines_b",
                          (F.col("together").cast("double") * n_headlines / by_chance).alias("lift"))


def top_terms_report(top: DataFrame) -> DataFrame:
    """One ``year<TAB>term,weight;term,weight;...`` line per year, items in rank order."""
    items = F.array_sort(F.collect_list(F.struct("rank", "term", "weight")))
    rendered = F.transform(items, lambda x: F.concat(x["term"], F.lit(","), format_decimal(x["weight"], 6)))
    return (top.groupBy("year")
            .agg(F.array_join(rendered, ";").alias("_items"))
            .select("year", F.concat(F.col("year").cast("string"), F.lit("\t"), F.col("_items")).alias("line")))


def approx_year_vocabulary(tf: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct terms per year from mergeable HLL sketches."""
    sketch = F.hll_sketch_agg("term", lg_config_k)
    return tf.groupBy("year").agg(F.hll_sketch_estimate(sketch).cast("double").alias("terms_estimate"))


def approx_year_vocabulary_from_headlines(headlines: DataFrame, stop_words: DataFrame,
                                          lg_config_k: int = 16) -> DataFrame:
    """Same estimate straight from the exploded terms, without building the exact (year, term) table."""
    terms = headlines.select("year", F.explode(distinct_tokens("text")).alias("term"))
    words = checked_broadcast(stop_word_set(stop_words).withColumnRenamed("word", "term"))
    kept = terms.join(words, "term", "left_anti")
    return approx_year_vocabulary(kept, lg_config_k)


def run_top_terms_report(spark: SparkSession, input_path: str, output_path: str, stopword_path: str,
                         k: int = 3, text: bool = False) -> DataFrame:
    """Whole job: headline lines and stop words in, one text line per year out, years ascending.

    Both inputs are Parquet tables, or text files with one headline or word a line if ``text``.
    """
    if text:
        lines, stops = read_lines(spark, input_path, "headline_id"), spark.read.text(stopword_path).withColumnRenamed("value", "word")
    else:
        lines, stops = spark.read.parquet(input_path), spark.read.parquet(stopword_path)
    headlines = parse_headlines(lines)
    report = top_terms_report(top_terms(term_weights(term_frequency(headlines, stops)), k))
    table = f"{output_path.rstrip('/')}/table"
    report.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    write_lines(stored, "line", f"{output_path.rstrip('/')}/lines", order=[F.col("year")])
    return stored


# --- bindings to a folder of tables -------------------------------------------------------

def _headlines(spark, data_dir):
    return parse_headlines(scan_table(spark, data_dir, "headline_lines"))


def _tf(spark, data_dir):
    return term_frequency(_headlines(spark, data_dir), scan_table(spark, data_dir, "stop_words"))


def run_headline_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _headlines(spark, data_dir)


def run_headline_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table and returns it."""
    out = scratch_path(spark, "headline_rejects")
    reject_headlines(scan_table(spark, data_dir, "headline_lines")).write.parquet(out)
    return spark.read.parquet(out)


def run_stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_word_set(scan_table(spark, data_dir, "stop_words"))


def run_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tf(spark, data_dir)


def run_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_weights(_tf(spark, data_dir))


def run_top_terms(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_terms(term_weights(_tf(spark, data_dir)), k)


def run_top_terms_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_top_terms_report(spark, table_path(data_dir, "headline_lines"), scratch_path(spark, "top_terms"),
                                table_path(data_dir, "stop_words"), 3)


def run_approx_year_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_year_vocabulary_from_headlines(_headlines(spark, data_dir), scan_table(spark, data_dir, "stop_words"))


def run_year_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_similarity(run_term_weights(spark, data_dir))


def run_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_trend(run_term_weights(spark, data_dir))


def run_term_associations(spark: SparkSession, data_dir: str, min_headlines: int = 10) -> DataFrame:
    return term_associations(_headlines(spark, data_dir), scan_table(spark, data_dir, "stop_words"), min_headlines)


# --- DuckDB statements of the expected results ---------------------------------------------

HEADLINE_PARSE_SQL = r"""
SELECT DISTINCT headline_id, CAST(substr(line, 1, 4) AS INTEGER) AS year, split_part(line, ',', 2) AS text
FROM headline_lines WHERE strpos(line, ',') > 0 AND regexp_matches(line, '^[0-9]{4}')
"""

HEADLINE_REJECTS_SQL = r"""
SELECT DISTINCT headline_id, line, CASE WHEN strpos(line, ',') = 0 THEN 'no_comma' ELSE 'bad_year' END AS reason
FROM headline_lines WHERE NOT (strpos(line, ',') > 0 AND regexp_matches(line, '^[0-9]{4}'))
"""

STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words WHERE word <> ''"

HEADLINE_TERMS_SQL = f"""
WITH parsed AS ({HEADLINE_PARSE_SQL}),
toks AS (SELECT DISTINCT headline_id, year,
                unnest(regexp_split_to_array(text, '[\\t-\\r\\x{{85}}\\p{{Z}}]+')) AS term FROM parsed),
sw AS ({STOP_WORD_SET_SQL})
SELECT headline_id, year, term FROM toks
WHERE term <> '' AND NOT EXISTS (SELECT 1 FROM sw WHERE sw.word = toks.term)
"""

TERM_FREQUENCY_SQL = f"SELECT year, term, count(*) AS tf FROM ({HEADLINE_TERMS_SQL}) GROUP BY ALL"

TERM_ASSOCIATIONS_SQL = f"""
WITH t AS MATERIALIZED (SELECT headline_id, term FROM ({HEADLINE_TERMS_SQL})), n AS (SELECT term, count(*) AS headlines FROM t GROUP BY term),
f AS (SELECT t.*, headlines FROM t JOIN n USING (term) WHERE headlines >= 10),
p AS (SELECT a.term AS term_a, b.term AS term_b, count(*) AS together, any_value(a.headlines) AS headlines_a, any_value(b.headlines) AS headlines_b
      FROM f a JOIN f b ON a.headline_id = b.headline_id AND a.term < b.term GROUP BY a.term, b.term)
SELECT *, together::DOUBLE * (SELECT count(DISTINCT headline_id) FROM t) / (headlines_a::DOUBLE * headlines_b) AS lift FROM p WHERE together >= 10
"""

TERM_WEIGHTS_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
n AS (SELECT count(DISTINCT year) AS n FROM tf),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT year, term, tf, df, round(tf * log10(n.n::DOUBLE / df), 6) AS weight FROM tf JOIN d USING (term), n
"""

TOP_TERMS_SQL = f"""
WITH w AS ({TERM_WEIGHTS_SQL}),
r AS (SELECT year, row_number() OVER (PARTITION BY year ORDER BY weight DESC, term) AS rank, term, weight FROM w)
SELECT year, rank::INTEGER AS rank, term, weight FROM r WHERE rank <= 3
"""

TOP_TERMS_REPORT_SQL = f"""
WITH t AS ({TOP_TERMS_SQL}),
p AS (SELECT *, rtrim(weight::DECIMAL(38,6)::VARCHAR, '0') AS trimmed FROM t)
SELECT year, year::VARCHAR || chr(9) ||
       string_agg(term || ',' || CASE WHEN trimmed LIKE '%.' THEN trimmed || '0' ELSE trimmed END, ';' ORDER BY rank)
       AS line
FROM p GROUP BY year
"""

YEAR_SIMILARITY_SQL = f"""
WITH w AS (SELECT year, term, weight FROM ({TERM_WEIGHTS_SQL})), n AS (SELECT year, sqrt(sum(weight * weight)) AS length FROM w GROUP BY year),
s AS (SELECT a.year AS year_a, b.year AS year_b, count(*) AS shared, sum(a.weight * b.weight) AS product
      FROM w a JOIN w b ON a.term = b.term AND a.year < b.year GROUP BY ALL)
SELECT a.year AS year_a, b.year AS year_b, coalesce(shared, 0) AS shared_terms,
       coalesce(product, 0) / nullif(a.length * b.length, 0) AS similarity
FROM n a JOIN n b ON a.year < b.year LEFT JOIN s ON s.year_a = a.year AND s.year_b = b.year
"""

TERM_TREND_SQL = f"""
WITH w AS (SELECT year, term, weight FROM ({TERM_WEIGHTS_SQL})),
r AS (SELECT b.term, b.year, coalesce(a.weight, 0) AS weight_before, b.weight, round(b.weight - coalesce(a.weight, 0), 6) AS rise
      FROM w b LEFT JOIN w a ON a.term = b.term AND a.year = b.year - 1 WHERE b.year - 1 IN (SELECT year FROM w)),
t AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY rise DESC, year) AS n FROM r WHERE rise > 0)
SELECT row_number() OVER (ORDER BY rise DESC, term) AS rank, term, year, weight_before, weight, rise FROM t WHERE n = 1
"""
