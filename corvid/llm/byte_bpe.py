"""Byte-level BPE encoding and decoding by two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary resolves those that
are tokens as they stand; the others are merged pair by pair, lowest rank first, with a heap over
a linked list of their bytes (the ranks of these short-lived parts come from a plain table). Results are cached per word in each task.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import Memo, per_value
from corvid.sources.tables import scan_table

#: Contractions, then letters, digits or other signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOW_HALF = (1 << 32) - 1


class PerfectHash:
    """A minimal perfect hash from n byte strings to their values: n slots, one displacement per bucket.

    Buckets of several keys search for a displacement that puts all of them on free slots, the largest
    first; single keys then take the remaining slots, stored as negative displacements.
    """

    def __init__(self, values: dict[bytes, int]):
        keys = list(values)
        self.size, self.buckets = len(keys), max(1, len(keys) // 3)
        hashes = np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)
        high, low = (hashes >> np.uint64(32)).astype(np.int64), (hashes & np.uint64(LOW_HALF)).astype(np.int64) | 1
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, bucket in enumerate((hashes % np.uint64(self.buckets)).tolist()):
            members[bucket].append(i)
        taken = np.zeros(self.size, bool)
        self.keys: list[bytes] = [b""] * self.size
        self.values = [0] * self.size
        self.shift = [0] * self.buckets
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        for bucket in (b for b in order if len(members[b]) > 1):
            own, first = np.array(members[bucket]), 0
            while True:
                tries = np.arange(first, first + 256)
                slots = ((high[own, None] + low[own, None] * tries) & LOW_HALF) * self.size >> 32
                fits = ~taken[slots].any(axis=0)
                for a in range(len(own)):
                    fits &= (slots[a] != slots[a + 1:]).all(axis=0)
                if fits.any():
                    break
                first += 256
            chosen = int(fits.argmax())
            self.shift[bucket] = first + chosen
            for i, slot in zip(own.tolist(), slots[:, chosen].tolist()):
                taken[slot], self.keys[slot], self.values[slot] = True, keys[i], values[keys[i]]
        free = iter(np.flatnonzero(~taken).tolist())
        for bucket in (b for b in order if len(members[b]) == 1):
            slot, key = next(free), keys[members[bucket][0]]
            self.shift[bucket], self.keys[slot], self.values[slot] = -slot - 1, key, values[key]

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        slot = -shift - 1 if shift < 0 else ((h >> 32) + shift * (h & LOW_HALF | 1) & LOW_HALF) * self.size >> 32
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(token: bytes, rank) -> list[int]:
    """Merge neighbouring parts of ``token`` while their union has a rank, the lowest (then leftmost) first.

    A heap entry names the union by its start and end; it is stale once either part has changed.
    """
    n = len(token)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(token[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if middle == 0 or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := rank(token[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := rank(token[before[i]:stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(rank(token[i:end[i]]))
        i = end[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def text_encoder(lookup: PerfectHash, pattern: str = SPLIT_PATTERN):
    """A function from a text to its ids, as little-endian unsigned 32-bit integers.

    No pre-token spans a single space before a word, so texts are cut there and each word is
    looked up with its space. A text with a space before white space or at its end is split whole.
    """
    split = regex.compile(pattern).findall
    odd_space = re.compile(r" (?:\s|\Z)").search

    part_rank = dict(zip(lookup.keys, lookup.values)).get

    def token_ids(token: str) -> bytes:
        raw = token.encode("utf-8", "replace")
        found = lookup.get(raw)
        return array("I", merge_bytes(raw, part_rank) if found is None else [found]).tobytes()

    tokens = Memo(token_ids)
    words = Memo(lambda word: b"".join([tokens[token] for token in split(" " + word)]), 400_000)

    def encode(text: str) -> bytes:
        if odd_space(text):
            return b"".join([tokens[token] for token in split(text)])
        first, *rest = text.split(" ")
        return b"".join([tokens[token] for token in split(first)]) + b"".join(map(words.__getitem__, rest))
    return encode


def encoded(text: str | Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a text as binary, four little-endian bytes each; a null or empty text has none."""
    lookup = PerfectHash(ranks)

    def start():
        encode = text_encoder(lookup)
        return lambda texts: [{"ids": encode(text or "")} for text in texts]
    return per_value(text, {"ids": ("binary", pa.binary())}, start)["ids"]


def decoded(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that binary ``ids`` stand for; null gives none, an unknown id fails the job."""
    by_id = {rank: token for token, rank in ranks.items()}

    def start():
        return lambda rows: [{"raw": b"".join(map(by_id.__getitem__, array("I", row or b"")))} for row in rows]
    return per_value(ids, {"raw": ("binary", pa.binary())}, start)["raw"]


def run_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = scan_table(spark, data_dir, "documents").select("doc_id", encoded("text", ranks).alias("ids"))
    both = docs.withColumn("raw", decoded("ids", ranks))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("raw", 256).alias("decoded_sha256"))
