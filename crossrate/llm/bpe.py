"""Exact byte-pair encoding of many texts at once, on numpy arrays.

A block of texts is cut into pieces by the vocabulary's split rule, equal
pieces are encoded once, and merges run over all distinct pieces together:
each round merges, in every piece, the pair whose merge rule comes first.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from dataclasses import dataclass, field
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
NO_MERGE = np.int32(2**31 - 1)
PLANES = 0x40000  # no letter or number has a code point beyond these
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class IntTable:
    """A read-only hash table from 64-bit keys to 32-bit values, looked up by whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(len(keys) + 1))) + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int32)
        self.longest, slot, left = 0, self._slot(keys), np.arange(len(keys))
        while len(left):
            at = slot[left]
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[left[free]]
            placed = self.keys[at] == keys[left]
            self.values[at[placed]] = values[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            self.longest += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray, missing: int = -1) -> np.ndarray:
        """The value of each key, or ``missing``."""
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], np.int32(missing))
        left = np.flatnonzero((found != keys) & (found != -1))
        for _ in range(self.longest - 1):
            if not len(left):
                break
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[left]]
            hit = found == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (found != -1)]
        return out


@dataclass
class Vocabulary:
    """What encoding needs of a tokenizer file: small arrays, sent to every task.

    ``words`` tells the two supported kinds apart: word vocabularies lower the
    case, drop white space and mark the end of a word; the others keep every byte.
    """

    words: bool
    joint: bytes
    tokens: list[bytes]
    first_ids: np.ndarray
    last_ids: np.ndarray
    merge_keys: np.ndarray
    merge_ids: np.ndarray
    specials: dict[bytes, int]
    merges: IntTable = field(init=False, repr=False)

    def __post_init__(self):
        self.merges = IntTable(self.merge_keys, self.merge_ids)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a byte-pair tokenizer in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, marks = spec["model"], spec["added_tokens"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        merged = np.array([ids[a + b] for a, b in model["merges"]], np.int32)
        if (np.diff(merged) <= 0).any():
            raise ValueError("merged tokens must be numbered in the order of their merges")
        plain = spec.get("decoder") is None  # tokens are then shown as they are written, with spaces between
        real = {c: bytes([b]) for b, c in enumerate(byte_characters())}
        tokens = {i: t.encode() if plain else b"".join(real[c] for c in t) for t, i in ids.items()}
        tokens |= {m["id"]: m["content"].encode() for m in marks}
        pairs = np.array([(ids[a], ids[b]) for a, b in model["merges"]], np.int64)
        return cls(
            words=bool(end), joint=b" " * plain, tokens=[tokens.get(i, b"") for i in range(max(tokens) + 1)],
            first_ids=np.array([ids[c] for c in byte_characters()], np.int32),
            last_ids=np.array([ids[c + end] for c in byte_characters()], np.int32),
            merge_keys=pairs[:, 0] << 32 | pairs[:, 1], merge_ids=merged,
            specials={m["content"].encode(): m["id"] for m in marks})

    def words_with_ids(self) -> set[bytes]:
        """The words, in lower case, that one merged token of a word vocabulary spells out whole."""
        real = {c: b for b, c in enumerate(byte_characters())}
        ends = [t.decode().removesuffix("</w>") for t in self.tokens if t.endswith(b"</w>")]
        return {bytes(real[c] for c in t) for t in ends if t}

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included."""
        return self.joint.join(map(self.tokens.__getitem__, ids.tolist())).decode(errors="replace")


@cache
def new_characters() -> str:
    """Characters that Python's own Unicode tables don't know; the tokenizers library may have newer ones."""
    return "".join(chr(c) for c in range(PLANES) if unicodedata.category(chr(c)) == "Cn")


@cache
def character_kinds() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point, as the tokenizers library tells them apart."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(PLANES):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        for character, _ in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(new_characters()):
            kinds[ord(character)] = kind
    kinds[WHITE_SPACE] = SPACE
    return kinds


@cache
def new_capitals() -> dict[int, str]:
    """Small letters of capitals that Python's own tables don't know."""
    return {ord(a): b for a, b in zip(new_characters(), Lowercase().normalize_str(new_characters())) if a != b}


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of character that each byte of UTF-8 ``data`` belongs to."""
    table = character_kinds()
    kinds = table[:256][data]
    wide = np.flatnonzero(data >= 0xC0)
    if len(wide):
        lead = data[wide].astype(np.int32)
        length = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        code = lead & (0x7F >> length)
        for step in (1, 2, 3):
            more = length > step
            code[more] = code[more] << 6 | data[wide[more] + step] & 0x3F
        kind = table[code]
        kinds[wide] = kind
        for step in (1, 2, 3):
            more = length > step
            kinds[wide[more] + step] = kind[more]
    return kinds


def cut(data: np.ndarray, text_starts: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every piece in ``data``, which holds texts one after another.

    Letters, numbers and other signs form pieces of their own, and so do the
    English endings 's 't 're 've 'm 'll 'd.  For word vocabularies each
    number character is a piece and white space is dropped; otherwise a space
    goes with the piece that follows it.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = byte_kinds(data)
    first = np.zeros(size + 4, bool)
    first[text_starts[text_starts < size]] = True
    start = first.copy()
    start[1:size] |= kinds[1:] != kinds[:-1]
    if words:
        start[:size] |= (kinds == NUMBER) & (data & 0xC0 != 0x80)
    else:
        after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~first[1:size]) + 1
        last = after - 1
        for _ in range(3):
            last -= data[last] & 0xC0 == 0x80
        start[last] = True
        start[after[data[last] == 0x20]] = False
    quote = np.flatnonzero((data == 0x27) & start[:size])
    quote = quote[quote + 1 < size]
    quote = quote[~first[quote + 1]]
    if len(quote):
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, list(b"stmd"))
        long = ((two == 0x65) & ((one == 0x72) | (one == 0x76)) | (one == 0x6C) & (two == 0x6C)) & ~first[quote + 2]
        start[quote[short | long] + 1] = False
        start[quote[short] + 2] = True
        start[quote[long] + 3] = True
    begins = np.flatnonzero(start[:size])
    ends = np.append(begins[1:], size)
    if words:
        solid = kinds[begins] != SPACE
        begins, ends = begins[solid], ends[solid]
    return begins, ends


def piece_keys(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Three numbers that tell each piece from all others: its length and 16 bytes.

    Those are the piece's own first and last eight bytes, which is all of a
    piece of up to 16, or a cryptographic digest of a longer one.
    """
    sizes = ends - begins
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    whole = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    keys = np.zeros((3, len(begins)), np.uint64)
    keys[0], keys[1] = sizes, eight[begins] & whole[np.minimum(sizes, 8)]
    more = np.flatnonzero(sizes > 8)
    keys[2, more] = eight[ends[more] - 8]
    for k in np.flatnonzero(sizes > 16):
        keys[1:, k] = np.frombuffer(hashlib.blake2b(data[begins[k] : ends[k]], digest_size=16).digest(), "<u8")
    return keys


def mixed(keys: np.ndarray) -> np.ndarray:
    """One well-spread number for each piece's keys."""
    one = (keys[1] + keys[0]) * np.uint64(0x9E3779B97F4A7C15) ^ keys[2] * np.uint64(0xD6E8FEB86659FD93)
    return (one ^ one >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def same_pieces(keys: np.ndarray) -> np.ndarray:
    """For each piece the number of an equal one, which stands for it."""
    same = np.arange(keys.shape[1])
    left, spots = same.copy(), mixed(keys)
    bits = max(8, len(same).bit_length() + 1)
    table = np.zeros(1 << bits, np.int64)
    for turn in range(3):
        slot = (spots[left] >> np.uint64(64 - bits - 7 * turn)) & np.uint64((1 << bits) - 1)
        table[slot] = left
        found = table[slot]
        equal = (keys[:, found] == keys[:, left]).all(0)
        same[left[equal]] = found[equal]
        left = left[~equal]
    return same


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each (start, count), one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def merge(vocabulary: Vocabulary, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each piece; ids piece after piece, and how many each has."""
    def pair(left, right):
        return vocabulary.merges.get(left.astype(np.int64) << 32 | right, NO_MERGE)

    owner = np.repeat(np.arange(len(counts)), counts)
    best = np.full(len(symbols), NO_MERGE, np.int32)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    best[inner] = pair(symbols[inner], symbols[inner + 1])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(best, starts), sizes)
        over = lowest == NO_MERGE
        if over.any():
            done.append((owner[over], symbols[over]))
            rest = ~over
            owner, symbols, best, lowest = owner[rest], symbols[rest], best[rest], lowest[rest]
            if not len(symbols):
                break
        hit = best == lowest
        at = np.flatnonzero(hit)
        chained = hit[at - 1] & (at > 0) & (owner[at - 1] == owner[at])
        if chained.any():  # of overlapping equal pairs, every other one from the left
            run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = lowest[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = (np.cumsum(keep) - 1)[at]
        owner, symbols, best = owner[keep], symbols[keep], best[keep]
        at = np.concatenate([at, at[at > 0] - 1])
        best[at] = NO_MERGE
        at = at[at + 1 < len(owner)]
        at = at[owner[at] == owner[at + 1]]
        best[at] = pair(symbols[at], symbols[at + 1])
    if not done:
        return np.zeros(0, np.int32), np.zeros(len(counts), np.int64)
    owner = np.concatenate([x for x, _ in done])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([x for _, x in done])[order], np.bincount(owner, minlength=len(counts))


def encode_pieces(vocabulary: Vocabulary, data: np.ndarray, begins: np.ndarray, ends: np.ndarray):
    """Ids of each piece by merging its bytes: all ids, and how many each piece has."""
    counts = ends - begins
    symbols = vocabulary.first_ids[data[spread(begins, counts)]]
    symbols[np.cumsum(counts) - 1] = vocabulary.last_ids[data[ends - 1]]
    return merge(vocabulary, symbols, counts)


def normalise(text: bytes) -> bytes:
    """NFC and lower case, character by character, as word vocabularies expect."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text.decode()).replace("Σ", "σ").lower().translate(new_capitals()).encode()


class Encoder:
    """Encodes blocks of texts and remembers the pieces it has met.

    ``pieces`` is the step that turns distinct pieces into ids.  The memory is
    a table of fixed size in which a new piece takes the place of an older one.
    """

    SLOTS, STORE = 18, 2 << 20

    def __init__(self, vocabulary: Vocabulary, pieces=encode_pieces):
        self.vocabulary, self.pieces = vocabulary, pieces
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, vocabulary.specials)) + b")") if vocabulary.specials else None
        self.store = np.zeros(self.STORE, np.int32)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros((3, 1 << self.SLOTS), np.uint64)
        self.at = np.zeros((2, 1 << self.SLOTS), np.int64)
        self.used = 0

    def _known(self, data, begins, ends, keys) -> tuple[np.ndarray, np.ndarray]:
        """Where in the store each distinct piece's ids start, and how many there are."""
        if self.used > self.STORE // 2:
            self._forget()
        slot = (mixed(keys) >> np.uint64(64 - self.SLOTS)).astype(np.int64)
        start, count = self.at[:, slot]
        new = np.flatnonzero((self.keys[:, slot] != keys).any(0))
        if len(new):
            ids, each = self.pieces(self.vocabulary, data, begins[new], ends[new])
            if self.used + len(ids) > len(self.store):
                self.store = np.concatenate([self.store[: self.used], ids])
            self.store[self.used : self.used + len(ids)] = ids
            start[new] = self.used + np.cumsum(each) - each
            count[new] = each
            self.used += len(ids)
            last = np.zeros(1 << self.SLOTS, np.int64)
            last[slot[new]] = new
            new = new[last[slot[new]] == new]
            self.keys[:, slot[new]] = keys[:, new]
            self.at[:, slot[new]] = start[new], count[new]
        return start, count

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of whole texts one after another, and how many each text has.

        A special token's own spelling in a text becomes its id.
        """
        if not (self.marks and any(b"<" in t and self.marks.search(t) for t in texts)):
            return self.encode_plain(texts)
        parts = [self.marks.split(t) for t in texts]
        ids, counts = self.encode_plain([p for x in parts for p in x[::2]])
        chunks = iter(np.split(ids, np.cumsum(counts)[:-1]))
        specials = self.vocabulary.specials
        out = [np.concatenate([np.array([specials[p]], np.int32) if j % 2 else next(chunks) for j, p in enumerate(x)])
               for x in parts]
        return np.concatenate(out), np.array([len(x) for x in out])

    def encode_plain(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with special tokens' spellings taken as ordinary text."""
        if self.vocabulary.words:
            texts = [normalise(t) for t in texts]
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins, ends = cut(data, starts, self.vocabulary.words)
        if not len(begins):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        keys = piece_keys(data, begins, ends)
        same = same_pieces(keys)
        distinct = np.flatnonzero(same == np.arange(len(same)))
        start, count = self._known(data, begins[distinct], ends[distinct], keys[:, distinct])
        number = np.zeros(len(same), np.int64)
        number[distinct] = np.arange(len(distinct))
        number = number[same]
        each = count[number]
        before = np.append(0, np.cumsum(each))
        edges = before[np.searchsorted(begins, np.append(starts, len(data)))]
        return self.store[spread(start[number], each)], np.diff(edges)
