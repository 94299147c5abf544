"""BPE with word ends: token ids by dynamic programming over the prefixes of a word.

Replaying merges is not needed to know their outcome.  Every prefix of a word has one last token, since
what comes after a token border cannot change what was merged before it.  An automaton lists the
tokens that end at each letter; the one that is compatible with the last token of the prefix before it
is the last token there.  Two tokens are compatible if no merge would ever have joined symbols across
their border, which follows from undoing their merges in reverse order.  From the end of the word the last
tokens lead back to its start.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vitrine.llm.texts import from_texts

CACHED_WORDS = 200_000
"""Encoded words that a worker remembers, and as many from before."""
NEVER = 1 << 62
WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The letter that vocabulary files write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordCodec:
    """Encodes and decodes by a vocabulary file in the format of the tokenizers library.

    The file has byte-level BPE with a word-end suffix, lower-cases texts and drops white space.  Its added
    tokens are recognised in the text as it is.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        vocabulary, merges = stated["model"]["vocab"], stated["model"]["merges"]
        added = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | added).items()}
        self._added = added
        self._parts = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._words = regex.compile(stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

        # Inside, a letter is a byte, and 256 more if it ends the word.
        self._byte_of = {letter: chr(b) for b, letter in enumerate(byte_letters())}
        self._rank: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._pairs: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._pairs[pair], self._rank[made], self._halves[made] = rank, rank, pair
        self._compatible: dict[tuple[int, int], bool] = {}
        self._endings = ahocorasick.Automaton()
        whole: set[int] = set()
        for token, number in sorted(vocabulary.items(), key=lambda t: self._rank.get(t[1], -1)):
            if number in self._halves:
                left, right = self._halves[number]
                # A token that merging never arrives at, even from its own letters, is no candidate.
                if not (left in whole and right in whole and self._parted(left, right, self._rank[number])):
                    continue
            whole.add(number)
            letters = self._letters(token)
            self._endings.add_word(letters, (number, len(letters)))
        self._endings.make_automaton()
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def _letters(self, token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return "".join([self._byte_of[c] for c in token])
        *inner, last = [self._byte_of[c] for c in token.removesuffix(WORD_END)]
        return "".join(inner) + chr(ord(last) + 256)

    def _parted(self, left: int, right: int, limit: int = NEVER) -> bool:
        """Whether no merge of a rank below ``limit`` ever joins symbols across the border of two tokens.

        The later of the merges that made the two tokens is undone first.  The symbols then at the border
        were there until that merge; a pair of lower rank would have been joined before it.  Of equal
        ranks the leftmost merges first, so a merge to the right of the border must wait for an equal one.
        """
        rank, pairs = self._rank, self._pairs
        while pairs.get((left, right), NEVER) >= limit:
            made_left, made_right = rank.get(left, -1), rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                limit, left = made_left, self._halves[left][1]
            else:
                limit, right = made_right + 1, self._halves[right][0]
        return False

    def encode_word(self, letters: str) -> list[int]:
        """The tokens of one word, given as inner letters."""
        last: list[tuple[int, int] | None] = [None] * (len(letters) + 1)
        compatible = self._compatible
        for end, candidate in self._endings.iter(letters):
            if last[end + 1] is not None:
                continue
            token, size = candidate
            start = end + 1 - size
            if start:
                if last[start] is None:
                    continue
                pair = last[start][0], token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._parted(*pair)
                if not fits:
                    continue
            last[end + 1] = candidate
        ids, end = [], len(letters)
        while end:
            token, size = last[end]
            ids.append(token)
            end -= size
        return ids[::-1]

    def _ids(self, word: str) -> bytes:
        data = word.encode().decode("latin-1")
        return np.array(self.encode_word(data[:-1] + chr(ord(data[-1]) + 256)), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self._known) > CACHED_WORDS:
            self._known, self._earlier, self._compatible = {}, self._known, {}
        known, earlier, out = self._known, self._earlier, []
        for k, part in enumerate(self._parts.split(text) if self._parts else [text]):
            if k % 2:
                out.append(self._added[part].to_bytes(4, "little"))
                continue
            # Letters are lower-cased one by one, so a sigma at the end of a word is like any other.
            words = self._words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            for word in {w for w in words if w not in known}:
                known[word] = earlier.get(word) or self._ids(word)
            out += [known[w] for w in words]
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's spelling of the tokens, word ends included, between single spaces."""
        return " ".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def codec(path: str) -> WordCodec:
    return WordCodec(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents with ``token_ids``, ``n_tokens`` and ``decoded``, what the ids stand for.

    ``vocabulary`` is a file that every executor can open, by default the one with word ends in the
    folder that TOKENIZER_DIR names.  A null or empty text has no tokens.  Columns that already have one of these names
    are replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def compute(piece: pa.RecordBatch) -> list:
        known = codec(path)
        encoded = [known.encode(t or "") for t in piece.column("text").to_pylist()]
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        sizes = np.array([len(e) // 4 for e in encoded], np.int64)
        offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
        flat = ids.tolist()
        decoded = [known.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        return [pa.ListArray.from_arrays(offsets, ids), sizes, decoded]

    return from_texts(docs, docs.columns, "token_ids array<int>, n_tokens long, decoded string", compute)
