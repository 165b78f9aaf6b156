"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingle hashes have it.
Candidates come from a covering family of bit masks: each of the 64 positions gets a random
non-zero vector of ``radius + 1`` bits, and table v keeps the positions whose vector has an odd
product with v. Up to ``radius`` differing positions can't span the whole space, so some table
keeps none of them and the two fingerprints meet there: no pair within the radius is missed.

Candidates are then linked exactly and in linear time: two fingerprints differ in at most
``radius`` bits if and only if both lie within half the radius of some common value, so every
candidate is listed under the values around it and linked to the smallest one listed there.
Equal fingerprints are one node throughout, so neither copies nor dense buckets make pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import per_value
from corvid.llm.components import connected_components
from corvid.session import checkpoint_dir
from corvid.sources.tables import scan_table

BITS = 64
HASH_SEED = 42
MASK_SEED = 7
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_digest
    if len(words) < shingle:
        hashes = digest(joined, HASH_SEED)
    else:
        hashes = b"".join([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[shingle - 1:])])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(rows), 4096):
        ones += np.unpackbits(rows[i:i + 4096], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big", signed=True)


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of a text as a long; a text without words (or null) gives 0.

    A-Z are lower-cased, words are separated by ASCII white space, shingles are ``shingle`` words
    joined by a space (all words if there are fewer), hashed with XXH64.
    """
    def start():
        return lambda texts: [{"bits": _fingerprint(text, shingle)} for text in texts]
    return per_value(text, {"bits": ("bigint", pa.int64())}, start)["bits"]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` or fewer positions are all absent from one of them."""
    vectors = np.random.default_rng(MASK_SEED).integers(1, 2 ** (radius + 1), BITS)
    return [_signed(sum(1 << i for i, x in enumerate(vectors) if (int(x) & v).bit_count() % 2))
            for v in range(1, 2 ** (radius + 1))]


def _around(distance: int) -> list[int]:
    return [_signed(sum(1 << i for i in places)) for n in range(distance + 1) for places in combinations(range(BITS), n)]


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all rows of ``prints`` (``rep``, ``bits``, both unique) within ``radius`` bits.

    Every link is a true one, and rows within the radius are always connected, if not always directly.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    keys = prints.select("rep", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m))
                                                                 for m in covering_masks(radius)])).alias("table", "key"))
    shared = keys.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("table", "key")
    candidates = keys.join(shared, ["table", "key"], "left_semi").select("rep", "bits").distinct()
    near = candidates.select("rep", F.explode(F.array(*[F.col("bits").bitwiseXOR(F.lit(m))
                                                         for m in _around(radius // 2)])).alias("value"))
    near = near.checkpoint()
    first = near.groupBy("value").agg(F.min("rep").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return near.join(first, "value").where("rep != a").select("a", F.col("rep").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """One row per document: ``key``, ``bits`` (its fingerprint) and ``component_id``.

    ``component_id`` is the smallest key among all documents reachable over links of at most
    ``radius`` differing bits; a document without links is its own component. ``key`` is a unique
    long. Null and empty texts have fingerprint 0 and link like any other; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(key).alias("doc"), simhash(F.col(text), shingle).alias("bits")).checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc").alias("rep")).checkpoint()
    groups = connected_components(link_fingerprints(prints, radius), "a", "b")
    placed = (prints.join(groups, F.col("rep") == F.col("node"), "left")
              .select("bits", F.coalesce("component", "rep").alias("component_id")).checkpoint())
    return marked.join(placed, "bits").select(F.col("doc").alias(key), "bits", "component_id")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints (16 hex digits) and near-duplicate groups of all documents."""
    found = near_duplicates(scan_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
