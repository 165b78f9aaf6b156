"""Packing tokenised documents into fixed-length training sequences.

Documents become token ids and are cut into pieces no longer than a sequence. Pieces are dealt
evenly over partitions of bounded size, and each partition packs its own by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences that a partition needs. Where the
bound is met, sequences that are full but for a 64th stay; elsewhere, only those without any gap
do. The pieces of the others are dealt anew over fewer partitions, so documents change places between
partitions, and are packed again, until one partition holds all that is left. If that takes more than
``MAX_ROUNDS`` rounds, partitions then give up only their least filled sequences, as many as one partition
can hold, and these are packed together last.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import Memo, per_value
from corvid.session import checkpoint_dir
from corvid.sources.tables import scan_table

PIECES_PER_TASK = 100_000
MAX_ROUNDS = 6
#: Contractions, words, single digits and runs of other signs of a lower-cased text without ``beyond_latin`` characters.
plain_parts = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+").findall
beyond_latin = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]").search
PROBE = "We'll see 12 Words, don't we?! (It's 'so'.)"


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """text -> ids as little-endian 32-bit integers, kept with its caches for all tasks of a Python worker.

    Texts in ASCII and Latin-1 letters are lower-cased and taken apart by ``plain_parts``, if a probe tells
    that the tokenizer does the same; others are cut at white space. Either way, parts seen before are looked
    up. Texts with a special token written out go through the tokenizer as a whole.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    normal, split, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def parts(text: str) -> list[str]:
        text = normal.normalize_str(text) if normal else text
        return [part for part, _ in split.pre_tokenize_str(text)] if split else [text]

    def ids(part: str) -> bytes:
        return array("I", [t.id for t in model.tokenize(part)]).tobytes()

    words = Memo(lambda word: b"".join(map(ids, parts(word))), 400_000)
    as_probed = parts(PROBE) == plain_parts(PROBE.lower())
    known = Memo(lambda part: ids(part) if part.isascii() else words.compute(part), 400_000)

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if as_probed and not beyond_latin(text):
            return b"".join(map(known.__getitem__, plain_parts(text.lower())))
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))
    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every text and cut it into pieces of at most ``capacity`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (binary,
    little-endian unsigned 32-bit). Each document ends with ``end_id``; a null or empty text is that id
    alone. The tokenizer must drop white space, so that words can be tokenised apart; special tokens
    written out in a text get their own ids. The file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    step = 4 * capacity
    end = int(end_id).to_bytes(4, "little")

    def start():
        encode = _tokenizer(definition)

        def cut(texts):
            whole = (encode(t or "") + end for t in texts)
            return [{"pieces": [ids[i:i + step] for i in range(0, len(ids), step)]} for ids in whole]
        return cut

    pieces = per_value(text, {"pieces": ("array<binary>", pa.list_(pa.binary()))}, start)["pieces"]
    return docs.select(F.col(key), F.posexplode(pieces).alias("piece", "ids")).select(
        key, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need, the best of two families of dual feasible functions.

    One counts pieces above ``capacity - k`` as full and those below k as nothing; the other rounds
    sizes down to multiples of ``capacity / k``, keeping exact multiples of ``capacity / (k + 1)``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, volume = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    best = -(-int(volume[-1]) // capacity)
    k = np.arange(1, capacity // 2 + 1)
    kept = capacity * (number[-1] - number[capacity - k]) + volume[capacity - k] - volume[k - 1]
    best = max(best, int(-(-kept.max() // capacity)) if len(k) else 0)
    sizes = np.arange(capacity + 1)
    for k in range(1, 50):
        exact = (k + 1) * sizes % capacity == 0
        worth = np.where(exact, k * sizes, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int((worth * counts).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and offset there; for each sequence the room left.

    ``open_rooms`` has a bit for every size of room that some open sequence has, so the tightest
    fit is the lowest bit at or above the piece's length.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    room: list[int] = []
    open_rooms = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = open_rooms >> length
        if fits:
            size = length + (fits & -fits).bit_length() - 1
            chosen = with_room[size].pop()
            if not with_room[size]:
                open_rooms ^= 1 << size
        else:
            size, chosen = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = chosen, capacity - size
        room[chosen] = left = size - length
        if left:
            with_room[left].append(chosen)
            open_rooms |= 1 << left
    return sequence, offset, np.array(room, np.int64)


def _packer(length: str, capacity: int, base: int, most: int | None):
    """The packing of one partition's pieces; ``settled`` marks those in sequences that are not given up.

    With ``most``, the least filled sequences are given up, with that many pieces at most.
    """
    def pack(group: pa.Table) -> pa.Table:
        lengths = group[length].to_numpy()
        deal = base + group["_deal"][0].as_py()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        if most is not None:
            emptiest = np.argsort(-room, kind="stable")
            pieces = np.cumsum(np.bincount(sequence, minlength=len(room))[emptiest])
            settled = np.ones(len(room), bool)
            settled[emptiest[pieces <= most]] = False
            settled |= room == 0
        elif len(room) <= sequences_needed(lengths, capacity):
            settled = room <= capacity // 64
        else:
            settled = room == 0
        return (group.drop_columns(["_deal"]).append_column("sequence_id", pa.array((deal << 32) + sequence))
                .append_column("offset", pa.array(offset)).append_column("settled", pa.array(settled[sequence])))
    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 4096, length: str = "length",
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, using few sequences of ``capacity``.

    Lengths are 0 to ``capacity``; a longer or null one fails the job. Offsets run from 0 without gaps.
    Repeated rows are packed as often as they occur; an empty table gives no rows. Columns of those
    two names are replaced, all others are kept.
    """
    checkpoint_dir(pieces.sparkSession)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    left = pieces.select(*kept).checkpoint()
    fields = left.schema.simpleString().removeprefix("struct<").removesuffix(">")
    schema = f"{fields},sequence_id:bigint,offset:bigint,settled:boolean"
    done, base = [], 0
    for turn in count(1):
        tasks = max(1, -(-left.count() // pieces_per_task))
        last = tasks == 1
        most = 0 if last else pieces_per_task // tasks if turn >= MAX_ROUNDS else None

        dealt = left.withColumn("_deal", F.pmod(F.monotonically_increasing_id(), F.lit(tasks)))
        packed = dealt.groupBy("_deal").applyInArrow(_packer(length, capacity, base, most), schema).checkpoint()
        done.append(packed.where("settled").drop("settled"))
        if last:
            break
        left = packed.where("NOT settled").select(*kept).checkpoint()
        base += tasks
    return reduce(DataFrame.unionByName, done)


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Pieces of all documents with their places in sequences and a checksum of their ids.

    The ids themselves are not moved through the packing: ``token_pieces`` gives them again for
    any document, in the same pieces.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(scan_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
