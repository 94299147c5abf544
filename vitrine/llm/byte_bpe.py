"""Byte-level BPE encoding and decoding of a corpus by replaying merges over its distinct words.

Texts are cut into words by the vocabulary's split pattern, and the distinct words of the whole corpus are
counted.  Merges are replayed once for each of them, not for each text: an inverted index leads from the rank
of a merge to the positions where its pair stands, merges are applied lowest rank first, and
only the neighbours of a merged pair are looked up again.  The partitions of the vocabulary do this side by side.

Every worker then needs the ids of all words that its texts may have.  A vocabulary grows with its corpus, so
only the ``SHARED_WORDS`` most frequent words go to the workers.  The others occur a few times each
and are merged, with the same index, where they stand.  That way no text is ever shuffled.

(Characters of the newest Unicode versions may be cut differently than by libraries that know an older version;
decoding gives back the text all the same.)
"""

from __future__ import annotations

import base64
import os
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import BYTE_VALUES, StretchHash, from_texts, pieces, stored, text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The pattern whose matches are the words; ``word_starts`` finds them for many texts at once."""
NEVER = 1 << 62
MERGED_WORDS = 2_000
"""Words merged together; more would leave the processor's cache."""
SHARED_WORDS = 1 << 20
"""Words of which every worker knows the ids: some 40 bytes each."""

OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for first, end in ((0, 0xD800), (0xE000, 0x110000)):
        text = "".join(map(chr, range(first, end)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for run in regex.finditer(pattern, text):
                classes[first + run.start() : first + run.end()] = kind
    return classes


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters whose UTF-8 bytes begin at the given places."""
    points = data[at].astype(np.int32)
    for least, mask, size in ((0xC0, 0x1F, 2), (0xE0, 0x0F, 3), (0xF0, 0x07, 4)):
        some = np.flatnonzero((data[at] >= least) & (data[at] < (0xE0, 0xF0, 0x100)[size - 2]))
        value = data[at[some]].astype(np.int32) & mask
        for k in range(1, size):
            value = value << 6 | data[at[some] + k] & 0x3F
        points[some] = value
    return points


def word_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where the words begin in the UTF-8 bytes of several texts; each reaches to the next, so nothing is left out.

    A word is a run of letters, of digits or of other characters, with the one blank before it.  Of white space before
    a word, all but the last character is a word of its own, and so is the last one unless it is a blank.  An
    apostrophe that begins a word takes the letters of a short form along.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.r_[_code_points(data, at), 0, 0, 0]
    kind = _character_classes()[points]
    begins = np.zeros(len(at) + 3, bool)
    begins[np.searchsorted(at, offsets)] = True
    begins[len(at) :] = True
    starts = begins.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~begins[1:])
    starts[before] = True
    starts[before[points[before] == 0x20] + 1] = False

    short = np.flatnonzero((points[:-3] == 0x27) & starts[:-3] & ~begins[1:-2])
    one, two = points[short + 1], points[short + 2]
    letters = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    letters[pair & ~begins[short + 2]] = 2
    short, letters = short[letters > 0], letters[letters > 0]
    starts[short + 1] = False
    after = short + 1 + letters
    starts[after[kind[after] == LETTER]] = True
    return at[starts[: len(at)]]


def merge_words(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each word.

    Within a word the pair of lowest rank merges first, the leftmost of equal ones.  If a merge
    makes a pair of lower rank than its own, the rest of that word waits until this is merged.
    """
    # A symbol is the stretch of data from its place to after[place]; a gap parts two words.
    data = b"\0".join([b"", *words, b""])
    n, rank_of = len(data), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    gaps = [0]
    for word in words:
        gaps.append(gaps[-1] + len(word) + 1)
    for gap in gaps:
        after[gap] = before[gap] = -1
    rank_at: list[int | None] = [None] * n
    index: dict[int, list[int]] = {}
    queue: list[int] = []

    def look_up(place: int, end: int) -> int:
        """File the pair that stands there; its rank, or NEVER."""
        rank_at[place] = rank = rank_of(data[place:end])
        if rank is None:
            return NEVER
        if rank in index:
            index[rank].append(place)
        else:
            index[rank] = [place]
            heappush(queue, rank)
        return rank

    for gap, word in zip(gaps, words):
        for place in range(gap + 1, gap + len(word)):
            look_up(place, place + 2)
    while queue:
        rank = heappop(queue)
        places = index.pop(rank)
        places.sort()
        waits_until, waiting = -1, []
        for place in places:
            if rank_at[place] != rank:
                continue
            if place < waits_until:
                waiting.append(place)
                continue
            middle = after[place]
            end = after[middle]
            rank_at[middle] = None
            after[place] = end
            made = NEVER
            if after[end] < 0:
                rank_at[place] = None
            else:
                before[end] = place
                made = look_up(place, after[end])
            left = before[place]
            if before[left] >= 0 or after[left] >= 0:
                made = min(made, look_up(left, end))
            if made < rank:
                waits_until = gaps[bisect(gaps, place)]
        if waiting:
            index[rank] = waiting
            heappush(queue, rank)
    out = []
    for gap, word in zip(gaps, words):
        ids, place, end = [], gap + 1, gap + 1 + len(word)
        while place < end:
            ids.append(ranks[data[place : after[place]]])
            place = after[place]
        out.append(ids)
    return out


class MergedWords:
    """The token ids of many words by the hash of their bytes."""

    def __init__(self, hashes: np.ndarray, ids: list[bytes]):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        self.first, self.size = (np.cumsum(sizes) - sizes)[order], sizes[order]
        self.ids = np.frombuffer(b"".join(ids), "<u4")


def _stretches(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, ``size`` of them, one stretch after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class BytePairCodec:
    """Encodes and decodes by a rank file in tiktoken's format, without special tokens.

    A word that is a token as a whole is not merged at all.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ranks.items()}
        known = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self._size = np.array([len(t) for t in known], np.int64)
        self._first = np.cumsum(self._size) - self._size
        self._bytes = np.frombuffer(b"".join(known), np.uint8)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        found = [None if (rank := self.ranks.get(w)) is None else rank.to_bytes(4, "little") for w in words]
        new = [k for k, ids in enumerate(found) if ids is None]
        for k in range(0, len(new), MERGED_WORDS):
            some = new[k : k + MERGED_WORDS]
            for word, ids in zip(some, merge_words([words[i] for i in some], self.ranks)):
                found[word] = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, texts: pa.Array, known: MergedWords | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids begin and end.

        Words are looked up by their hash.  Should two share one, decoding shows it, and all words are merged anew.
        """
        offsets, data = text_bytes(texts)
        starts = word_starts(offsets, data)
        ends = np.r_[starts[1:], len(data)][: len(starts)]
        _, one, which = np.unique(StretchHash(BYTE_VALUES[data]).of(starts, ends), return_index=True, return_inverse=True)
        first, size, ids = np.zeros(len(one), np.int64), np.zeros(len(one), np.int64), np.zeros(0, "<u4")
        new = np.ones(len(one), bool)
        if known is not None and len(known.hashes):
            hashes = StretchHash(BYTE_VALUES[data]).of(starts[one], ends[one])
            at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
            new = known.hashes[at] != hashes
            first[~new], size[~new], ids = known.first[at[~new]], known.size[at[~new]], known.ids
        made = self.merged([data[starts[k] : ends[k]].tobytes() for k in one[new]])
        size[new] = [len(m) // 4 for m in made]
        first[new] = len(ids) + np.cumsum(size[new]) - size[new]
        at = _stretches(first[which], size[which])
        more = np.frombuffer(b"".join(made), "<u4")
        found = np.where(at < len(ids), ids[np.minimum(at, max(0, len(ids) - 1))] if len(ids) else 0, more[np.maximum(at - len(ids), 0)] if len(more) else 0).astype("<u4")
        if known is not None and not np.array_equal(self.decode(found), data):
            return self.encode(texts)
        counts = np.r_[0, np.cumsum(size[which])]
        return found, counts[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self._bytes[_stretches(self._first[ids], self._size[ids])]


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def _vocabulary(path: str | None) -> str:
    """The given rank file, or the multilingual one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def count_words(docs: DataFrame) -> DataFrame:
    """The distinct words of all texts as bytes, and how often each occurs: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                offsets, data = text_bytes(piece.column("text"))
                starts = word_starts(offsets, data)
                ends = np.r_[starts[1:], len(data)][: len(starts)]
                _, one, n = np.unique(StretchHash(BYTE_VALUES[data]).of(starts, ends), return_index=True, return_counts=True)
                sizes = ends[one] - starts[one]
                words = data[_stretches(starts[one], sizes)]
                bounds = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(bounds), pa.py_buffer(words)]), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def merged_words(docs: DataFrame, vocabulary: str | None = None, most: int = SHARED_WORDS) -> MergedWords:
    """The ids of the corpus's frequent words, at most ``most``, each merged once."""
    path = _vocabulary(vocabulary)
    words = stored(count_words(docs))
    # Counts are cut at a power of two, the smallest that few enough words reach.
    magnitudes = words.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 64, 0
    for power, n in magnitudes:
        total += n
        if total > most:
            break
        least = power

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            ends = np.cumsum([len(w) for w in found])
            hashes = StretchHash(BYTE_VALUES[np.frombuffer(b"".join(found), np.uint8)]).of(np.r_[0, ends[:-1]], ends)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(codec(path).merged(found), pa.binary())], ["hash", "ids"])

    frequent = words.where(F.floor(F.log2("n")) >= least).select("word").mapInArrow(merge, "hash long, ids binary").toArrow()
    return MergedWords(frequent.column("hash").to_numpy().view(np.uint64), frequent.column("ids").to_pylist())


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents with ``token_ids``, ``n_tokens`` and ``decoded_sha256``.

    Ids are little-endian unsigned 32-bit integers in a binary column.  The digest is that of the
    bytes which they decode to, so that a reader can verify every text.  ``vocabulary`` is a
    rank file that every executor can open.  A null text is encoded like an empty one, as no ids.
    """
    path = _vocabulary(vocabulary)
    known = docs.sparkSession.sparkContext.broadcast(merged_words(docs, path))

    def compute(piece: pa.RecordBatch) -> list:
        ids, bounds = codec(path).encode(piece.column("text"), known.value)
        back = codec(path).decode(ids)
        ends = text_bytes(piece.column("text"))[0]
        column = pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])
        return [column, np.diff(bounds), [sha256(back[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]]

    return from_texts(docs, docs.columns, "token_ids binary, n_tokens long, decoded_sha256 string", compute)


def decoded(ids: Column, vocabulary: str | None = None) -> Column:
    """The bytes that ids written by ``encode_documents`` stand for."""
    path = _vocabulary(vocabulary)

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: codec(path).decode(np.frombuffer(ids, "<u4")).tobytes())

    return decode(ids)
