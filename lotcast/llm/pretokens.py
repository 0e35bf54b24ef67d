"""Encode whole texts by encoding each distinct pre-token once.

A BPE tokenizer cuts a text into pre-tokens (words, digits, punctuation runs) and merges
inside each one alone, so a text's ids are the ids of its pre-tokens in order. Words
repeat far more often than they are new, so texts are cut with array operations, distinct
pre-tokens are encoded by the ``tokenizers`` library and the rest is a lookup.

The array path covers texts of Latin letters, digits and common punctuation without the
tokenizer's special strings. Every other text is encoded by the library as a whole, so ids
equal the library's for any input.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

SPACE, LETTER, NUMBER, OTHER, BREAK, UNSURE = range(6)
BREAK_CHAR = "￿"
# Texts with a longer pre-token take the library path.
LONGEST_WORD = 256
# Characters cut at a time; memory per worker is some 100 bytes for each.
CHUNK_CHARS = 1_000_000
# Distinct pre-tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
TABLE_BITS = 21  # twice as many places as remembered pre-tokens

# The two split rules that the array path knows: with white space kept (a word takes the
# blank before it) and with white space dropped (every digit alone).
KEEP_SPACE_RULE = "ByteLevel"
DROP_SPACE_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.cache
def _classes() -> np.ndarray:
    """Class of each 16-bit code unit; anything outside Latin text is UNSURE."""
    table = np.full(1 << 16, UNSURE, np.uint8)
    for code in [*range(0x20, 0x7F), *range(0xA1, 0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC]:
        kind = unicodedata.category(chr(code))[0]
        table[code] = {"L": LETTER, "N": NUMBER, "C": UNSURE, "M": UNSURE}.get(kind, OTHER)
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    table[0xFFFF] = BREAK
    return table


@functools.cache
def _lower() -> np.ndarray:
    table = np.arange(1 << 16, dtype=np.uint16)
    for code in range(0x250):
        low = chr(code).lower()
        if len(low) == 1 and ord(low) < 1 << 16:
            table[code] = ord(low)
    return table


@functools.cache
def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints,
    else the next free one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in prints]
    return {b: chr(0x100 + i) for i, b in enumerate(rest)}


@functools.cache
def _char_keys() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 1 << 16, dtype=np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    both = []
    for base in (_BASE, _INVERSE):
        power = np.full(size, base, np.uint64)
        power[0] = 1
        both.append(np.cumprod(power, out=power))
    return both[0], both[1]


@dataclass
class Words:
    """Pre-tokens of a run of texts: 64-bit key, place in ``codes`` and owning text."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    codes: np.ndarray

    def text(self, i: int) -> str:
        return self.codes[self.starts[i] : self.ends[i]].tobytes().decode("utf-16-le")


class Splitter:
    """Cuts texts into pre-tokens as the tokenizer of one file does."""

    def __init__(self, path: str):
        spec = json.loads(open(path, encoding="utf-8").read())
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)")
        pre, norm = spec["pre_tokenizer"] or {}, spec["normalizer"]
        self.keeps_space = pre.get("type") == KEEP_SPACE_RULE and pre["use_regex"] and not pre["add_prefix_space"] and norm is None
        split = (pre.get("pretokenizers") or [{}])[0]
        self.drops_space = (
            split.get("pattern") == {"Regex": DROP_SPACE_RULE}
            and split["invert"]
            and [n["type"] for n in (norm or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        )

    def cut(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """Pre-tokens of ``texts`` and, per text, whether the array path covers it; a text
        that it doesn't cover has no pre-tokens here."""
        covered = np.array([not self.special.search(t) for t in texts], bool)
        if not (self.keeps_space or self.drops_space):
            covered[:] = False
        joined = BREAK_CHAR + "".join((t if ok and BREAK_CHAR not in t else "") + BREAK_CHAR for t, ok in zip(texts, covered))
        covered &= np.array([BREAK_CHAR not in t for t in texts], bool)
        codes = np.frombuffer(joined.encode("utf-16-le", "surrogatepass"), np.uint16)
        if self.drops_space:
            codes = _lower()[codes]
        kind = _classes()[codes]
        if self.drops_space:  # its lower-case form has two characters
            kind[codes == 0x130] = UNSURE
        breaks = np.flatnonzero(kind == BREAK)
        before, here = kind[:-1], kind[1:]
        start = np.zeros(len(kind), bool)
        word = here != SPACE
        start[1:] = word & (before != here)
        quote = np.flatnonzero(start & (codes == 39))
        if self.keeps_space:
            blank = codes == 32
            start[1:] &= ~(blank[:-1] & (here != BREAK))
            quote = quote[~blank[quote - 1]]
            after = np.append(kind[1:], BREAK)
            start[1:] |= ~word & ((before != SPACE) | ((after[1:] != SPACE) & (after[1:] != BREAK)))
        else:
            start |= kind == NUMBER
            start[1:] |= ~word & (before != SPACE)
        self._contractions(codes, kind, start, quote)
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(codes))
        first = kind[starts]
        keep = first != BREAK
        if self.drops_space:
            keep &= first != SPACE
        starts, ends = starts[keep], ends[keep]
        owner = np.searchsorted(breaks, starts) - 1
        unsure = np.searchsorted(breaks, np.flatnonzero(kind == UNSURE)) - 1
        covered[unsure] = False
        covered[owner[ends - starts > LONGEST_WORD]] = False
        keep = covered[owner]
        starts, ends, owner = starts[keep], ends[keep], owner[keep]
        power, back = _powers(1 << len(codes).bit_length())
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_char_keys()[codes] * power[: len(codes)], out=total[1:])
        keys = (total[ends] - total[starts]) * back[starts] | np.uint64(1)
        return Words(keys, starts, ends, owner, codes), covered

    @staticmethod
    def _contractions(codes: np.ndarray, kind: np.ndarray, start: np.ndarray, quote: np.ndarray) -> None:
        """Make ``'s 't 'm 'd 're 've 'll`` pre-tokens of their own."""
        padded = np.append(codes, [0xFFFF, 0xFFFF, 0xFFFF]).astype(np.uint16)
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        for at, size in ((quote[short], 2), (quote[long], 3)):
            start[at + 1] = False
            rest = at + size
            start[rest[kind[rest] == LETTER]] = True


class KeyTable:
    """Row numbers of 64-bit keys, looked up for whole arrays; the key 0 isn't stored."""

    def __init__(self, bits: int):
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._rows = np.full(1 << bits, -1, np.int32)
        self.size = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 if it has none."""
        slot, left = self._slots(keys), np.arange(len(keys))
        rows = np.full(len(keys), -1, np.int64)
        while len(left):
            there = self._keys[slot]
            same = there == keys[left]
            rows[left[same]] = self._rows[slot[same]]
            on = ~same & (there != 0)
            left, slot = left[on], (slot[on] + 1) & self._mask
        return rows

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Give distinct new keys the next rows."""
        added = np.arange(self.size, self.size + len(keys))
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self._keys[slot] == 0
            self._keys[slot[free]] = keys[left[free]]  # of keys that want one slot, one stays
            won = free & (self._keys[slot] == keys[left])
            self._rows[slot[won]] = added[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & self._mask
        self.size += len(keys)
        return added


class Encoder:
    """Token ids of whole texts, equal to the library's for the same file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.splitter = Splitter(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._known = KeyTable(TABLE_BITS)
        self._ids = np.zeros(0, np.uint32)
        self._begin = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)

    def sizes(self, words: list[str]) -> np.ndarray:
        """Number of ids of each pre-token; a special string is one id."""
        size = self._encode_words(words)[1]
        size[[i for i, w in enumerate(words) if w in self.splitter.specials]] = 1
        return size

    def words(self, text: str) -> list[str]:
        """Pre-tokens of one text by the library's own splitting, special strings whole."""
        found: list[str] = []
        at = 0
        for special in [*self.splitter.special.finditer(text), None]:
            piece = text[at : special.start() if special else len(text)]
            if self.tokenizer.normalizer:
                piece = self.tokenizer.normalizer.normalize_str(piece)
            found += [piece[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
            if special:
                found.append(special[0])
                at = special.end()
        return found

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the words, one after another, and how many each has."""
        merge, letters = self.tokenizer.model.tokenize, _byte_letters()
        ids: list[int] = []
        size = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            found = merge(word.encode().decode("latin-1").translate(letters))
            size[i] = len(found)
            ids += [t.id for t in found]
        return np.array(ids, dtype=np.uint32), size

    def _learn(self, words: Words, first: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Row of each distinct key in the table of known pre-tokens."""
        if self._known.size + len(keys) > REMEMBERED_WORDS:
            self._forget()
        if len(keys) > REMEMBERED_WORDS:  # one huge text
            self._known = KeyTable(len(keys).bit_length() + 1)
        rows = self._known.find(keys)
        new = np.flatnonzero(rows < 0)
        if len(new):
            ids, size = self._encode_words([words.text(i) for i in first[new].tolist()])
            rows[new] = self._known.add(keys[new])
            self._begin = np.concatenate([self._begin, len(self._ids) + np.cumsum(size) - size])
            self._size = np.concatenate([self._size, size])
            self._ids = np.concatenate([self._ids, ids])
        return rows

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text in order; a null text has none."""
        for run in runs([t or "" for t in texts]):
            words, covered = self.splitter.cut(run)
            code, keys = pd.factorize(words.keys)
            first = np.zeros(len(keys), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            rows = self._learn(words, first, keys)[code]
            size = self._size[rows]
            upto = np.concatenate([[0], np.cumsum(size)])
            flat = self._ids[np.repeat(self._begin[rows] - upto[:-1], size) + np.arange(upto[-1])]
            edge = upto[np.searchsorted(words.owner, np.arange(len(run) + 1))]
            for i, text in enumerate(run):
                if covered[i]:
                    yield flat[edge[i] : edge[i + 1]]
                else:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def runs(texts: list[str]) -> Iterator[list[str]]:
    """Cut a list of texts into runs of about CHUNK_CHARS characters, one text at least."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > CHUNK_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it is kept between tasks."""
    return Encoder(path)
