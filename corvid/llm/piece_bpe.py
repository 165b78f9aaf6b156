"""SentencePiece encoding and decoding for merge-type vocabularies, by an agenda of neighbouring symbols.

A text is normalised as its model prescribes and taken apart into characters. All neighbouring pairs that form a
piece of the vocabulary stand on an agenda, the best score (then the leftmost) first; each merge adds the pairs that
it makes possible. Characters left without a piece become byte pieces. Where no piece of the vocabulary reaches from
a word into the signs or the space after it, the parts of a text are merged on their own and remembered. The
sentencepiece library encodes and decodes every batch again, and each row says whether it agrees.

Most parts are short. Those that a batch of texts brings for the first time are merged together, as arrays: each step
takes the best pair of every part off its agenda. A heap serves long parts, whose agenda would be searched too often.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.batches import number_lists, per_value
from corvid.sources.tables import scan_table

SPACE = "▁"
WORD = r"[^\W_¹²³]"
#: Ways to take a text apart, finest first: words and signs, words, the whole text.
SPLITS = [f"{SPACE}*{WORD}+|{SPACE}*(?:[^\\w{SPACE}]+|[_¹²³]+)+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)"]
#: Pairs on the agenda are numbers: the rank of the joined piece's score, where it starts, and where it ends.
PLACE = 32
LAST_PLACE = (1 << PLACE) - 1
#: Parts of up to so many characters are merged together.
SHORT = 20
NO_PAIR = 1 << 62
PARTS_KEPT = 300_000
lone_bytes = re.compile("[\udc80-\udcff]")


class PieceVocabulary:
    """Pieces with their scores and ids, read from a loaded model."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        self.unknown = model.unk_id()
        self.pieces = {model.id_to_piece(i): i for i in ids if not special(i)}
        ranks = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in self.pieces.values()}, reverse=True))}
        self.order = {piece: ranks[model.get_score(i)] << 2 * PLACE for piece, i in self.pieces.items()}
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("only vocabularies with byte pieces are supported")
        self.split = next(split for split in (re.compile(s).findall for s in SPLITS) if all(len(split(p)) == 1 for p in self.pieces))
        self.raw = {i: piece.replace(SPACE, " ").encode() for piece, i in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.raw[self.unknown] = " ⁇ ".encode()
        self.leading = {i: self.pieces.get(model.id_to_piece(i)) == i and model.id_to_piece(i).startswith(SPACE) for i in self.raw}

        self.symbols = {"": 0} | {symbol: i for i, symbol in enumerate(self.pieces.keys() | set("".join(self.pieces)), 1)}
        self.piece_ids = np.full(len(self.symbols), -1)
        self.piece_ids[[self.symbols[piece] for piece in self.pieces]] = list(self.pieces.values())
        pairs = sorted((self.symbols[p[:i]] * len(self.symbols) + self.symbols[p[i:]], self.order[p] >> 2 * PLACE, self.symbols[p])
                       for p in self.pieces for i in range(1, len(p)) if p[:i] in self.symbols and p[i:] in self.symbols)
        self.pairs, self.pair_ranks, self.joined = np.array([*pairs, (NO_PAIR, 0, 0)]).T.copy()

    def merge_all(self, parts: list[str]) -> list[list[int]]:
        """Ids of many parts of 1 to ``SHORT`` characters.

        ``agenda`` holds for each symbol the rank of its pair with the next one, then its place, so that the least number
        of a part is its best pair, the leftmost on a tie.
        """
        text = "".join(parts)
        n, sizes = len(text), np.fromiter(map(len, parts), np.int64, len(parts))
        symbol = np.append(np.fromiter([self.symbols.get(c, 0) for c in text], np.int64, n), 0)
        starts = np.cumsum(sizes) - sizes
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[starts + sizes - 1], before[starts] = n, n
        agenda, joined = np.full(n + 1, NO_PAIR), np.zeros(n + 1, np.int64)

        def look_up(at: np.ndarray) -> None:
            key = symbol[at] * len(self.symbols) + symbol[after[at]]
            found = np.searchsorted(self.pairs, key)
            agenda[at] = np.where(self.pairs[found] == key, self.pair_ranks[found] << PLACE | at, NO_PAIR)
            joined[at] = self.joined[found]
        look_up(np.arange(n))
        while len(at := (best := np.minimum.reduceat(agenda, starts))[best < NO_PAIR] & LAST_PLACE):
            gone = after[at]
            symbol[at], symbol[gone], agenda[gone] = joined[at], -1, NO_PAIR
            after[at] = after[gone]
            before[after[at]] = at
            look_up(at)
            left = before[at]
            look_up(left[left < n])
        left = np.flatnonzero(symbol[:n] >= 0)
        ids, ends = self.piece_ids[symbol[left]].tolist(), np.searchsorted(left, starts + sizes).tolist()
        merged = [ids[start:end] for start, end in zip([0, *ends], ends)]
        for i in {int(np.searchsorted(starts, place, "right")) - 1 for place in left[self.piece_ids[symbol[left]] < 0]}:
            merged[i] = self.merge(parts[i])
        return merged

    def merge(self, word: str) -> list[int]:
        """Ids of one part of a text."""
        order, n = self.order.get, len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [rank | i << PLACE | i + 2 for i in range(n - 1) if (rank := order(word[i:i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            pair = heapq.heappop(agenda)
            left, stop = pair >> PLACE & LAST_PLACE, pair & LAST_PLACE
            right = end[left]
            if right in (0, n) or end[right] != stop:
                continue
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (rank := order(word[left:end[stop]])) is not None:
                    heapq.heappush(agenda, rank | left << PLACE | end[stop])
            if left and (rank := order(word[before[left]:stop])) is not None:
                heapq.heappush(agenda, rank | before[left] << PLACE | stop)
        ids, i = [], 0
        while i < n:
            piece = word[i:end[i]]
            known = self.pieces.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if known is None else [known]
            i = end[i]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts before a text goes, control pieces and null stand for nothing."""
        text = b"".join([self.raw.get(i, b"") for i in ids]).decode("utf-8", "surrogateescape")
        if self.leading[next((i for i in ids if i in self.raw), self.unknown)]:
            text = text[1:]
        return lone_bytes.sub("�", text)


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, PieceVocabulary, dict[str, list[int]]]:
    """Library, vocabulary and the ids of known parts, kept for all tasks of a Python worker."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return library, PieceVocabulary(library), {}


def _encode(texts: list[str], library: sentencepiece.SentencePieceProcessor, vocabulary: PieceVocabulary, known: dict[str, list[int]]) -> list[list[int]]:
    parts = [vocabulary.split(library.normalize(text)) for text in texts]
    if len(known) > PARTS_KEPT:
        known.clear()
    new = set(filterfalse(known.__contains__, chain.from_iterable(parts)))
    short = [part for part in new if len(part) <= SHORT]
    known.update(zip(short, vocabulary.merge_all(short) if short else []))
    long = {part: vocabulary.merge(part) for part in new if len(part) > SHORT}
    if long:
        return [list(chain.from_iterable([known.get(part) or long[part] for part in text])) for text in parts]
    return [list(chain.from_iterable(map(known.__getitem__, text))) for text in parts]


def _encoder(model: bytes):
    library, vocabulary, known = _loaded(model)

    def encode(texts: list[str | None]) -> list[dict]:
        texts = [text or "" for text in texts]
        own = [[*ids, library.eos_id()] for ids in _encode(texts, library, vocabulary, known)]
        return [{"ids": ids, "as_library": ids == theirs}
                for ids, theirs in zip(own, library.encode(texts, num_threads=1, add_eos=True))]
    return encode


def _decoder(model: bytes):
    library, vocabulary, _ = _loaded(model)

    def decode(rows: list[list[int]]) -> list[dict]:
        return [{"text": text, "as_library": text == theirs}
                for text, theirs in zip(map(vocabulary.decode, rows), library.decode(rows, num_threads=1))]
    return decode


IDS, TEXT, AGREES = ("array<int>", pa.list_(pa.int32())), ("string", pa.string()), ("boolean", pa.bool_())


def encoded(text: str | Column, model: bytes) -> Column:
    """A struct of ``ids``, the array of piece ids with the end id last, and ``as_library``, whether the library gives the same.

    ``model`` is the content of a SentencePiece model file. A null or empty text has the end id alone.
    """
    return per_value(text, {"ids": IDS, "as_library": AGREES}, lambda: _encoder(model))


def decoded(ids: str | Column, model: bytes) -> Column:
    """A struct of ``text``, what the array ``ids`` stands for, and ``as_library``; null gives an empty text, an unknown id fails the job."""
    return per_value(ids, {"text": TEXT, "as_library": AGREES}, lambda: _decoder(model), number_lists)


def round_trip(text: str | Column, model: bytes) -> Column:
    """A struct of ``ids`` as ``encoded`` gives them, ``text`` as ``decoded`` makes of them, and ``as_library`` for both.

    One Python worker does both, so a core holds one copy of the vocabulary and of the batch.
    """
    def start():
        encode, decode = _encoder(model), _decoder(model)

        def both(texts: list[str | None]) -> list[dict]:
            pieces = encode(texts)
            return [{"ids": there["ids"], "text": back["text"], "as_library": there["as_library"] and back["as_library"]}
                    for there, back in zip(pieces, decode([piece["ids"] for piece in pieces]))]
        return both
    return per_value(text, {"ids": IDS, "text": TEXT, "as_library": AGREES}, start)


def run_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with an end id and decoded again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = scan_table(spark, data_dir, "documents").select("doc_id", round_trip("text", model).alias("pieces"))
    return docs.select("doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("pieces.text", 256).alias("decoded_sha256"), "pieces.as_library")
