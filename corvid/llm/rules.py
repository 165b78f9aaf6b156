"""Document quality rules as one Spark projection.

Text statistics come from built-in array and string functions, and a table of thresholds is
compiled into a single boolean expression over them. No rows are shuffled and no Python runs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.tables import scan_table

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"

#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = """
the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which
le la les de des du et en un une est que qui dans pour pas sur au par plus avec ce il sont ne se
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat
el la los las de del y en un una que es por con para su al lo como más no se fue o ha
""".split()


class Rule(NamedTuple):
    """A document passes if ``value`` (an expression over the statistics) lies between ``low`` and ``high``."""
    name: str
    value: str
    low: float
    high: float


RULES = [
    Rule("mean_word_length", "word_chars / n_words", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols / n_words", 0.0, 0.15),
    Rule("stop_word_share", "n_stop_words / n_words", 0.03, 1.0),
    Rule("repeated_line_share", "n_dup_lines / n_lines", 0.0, 0.5),
    Rule("repeated_word_share", "n_repeat_words / n_words", 0.0, 0.5),
]


def _computed_once(rows: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """The columns ``keep`` of ``rows`` and new ``columns``, as the one row of an inlined array.

    The optimizer copies plain expressions into the filters and lambda functions that use them, where they would
    run again for every element; it doesn't copy what a generator returns.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def _repeated_words(order: str) -> Column:
    """Words covered by windows that occur more than once.

    ``order`` holds (hash, place) of all windows, sorted, so repeats are neighbours; each repeated place
    adds the words that the repeated place before it didn't cover.
    """
    same = lambda x, i: (F.get(F.col(order), i - 1)["hash"] == x["hash"]) | (F.get(F.col(order), i + 1)["hash"] == x["hash"])
    places = F.sort_array(F.transform(F.filter(F.col(order), lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["place"]))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last"))
    step = lambda acc, place: F.struct((acc["words"] + F.least(F.lit(3), place - acc["last"])).alias("words"), place.alias("last"))
    return F.when(F.col(order).isNull(), F.lit(0).cast("long")).otherwise(F.aggregate(places, start, step, lambda acc: acc["words"]))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``, ``n_stop_words``.

    Words are separated by ASCII white space. ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal
    to an earlier line, ``n_repeat_words`` the words in three-word windows that occur twice or more (compared by
    64-bit hash). A null text counts as empty, and all its counts are 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(SPACE_CHARS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE + "+"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    split = _computed_once(docs.select(F.col(key), F.col(text)), [key], _words=words, _lines=lines,
                           n_symbols=F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"))
    window = F.transform(F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
                         lambda x, i: F.struct(F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("place")))
    seen = [key, "_words", "_lines", "n_symbols"]
    windows = _computed_once(split, seen, _windows=window)
    repeats = F.size(F.array_distinct(F.col("_windows")["hash"])) < F.size("_windows")
    ordered = _computed_once(windows, seen, _order=F.when(repeats, F.sort_array("_windows")))
    return _computed_once(
        ordered, [key], n_words=F.size("_words").cast("long"),
        word_chars=F.char_length(F.array_join("_words", "")).cast("long"), n_symbols=F.col("n_symbols"),
        n_lines=F.size("_lines").cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=_repeated_words("_order"),
        n_stop_words=F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"))


def passes(rules: list[Rule]) -> Column:
    """The table of rules as one expression; a ratio to zero words or lines fails its rule."""
    tests = [F.coalesce(F.expr(r.value.replace(" / ", " / nullif(") + ", 0)").between(r.low, r.high), F.lit(False)) for r in rules]
    return reduce(and_, tests, F.lit(True))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document; texts under 50 words or mostly repetition fail outright."""
    stats = text_statistics(scan_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & passes(RULES)).alias("kept"),
                        "n_lines", "n_stop_words")
