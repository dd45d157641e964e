"""Language of texts by the pieces that their words may be made of.

Each language has a probability for every piece of a fixed vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, so no
single cut has to be right; a forward pass over the word's bytes sums them.
The probabilities are learned by expectation maximisation on word counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.functions.numeric import steady_sum
from crossrate.llm.bpe import LETTER, IntTable, Vocabulary, byte_kinds
from crossrate.llm.shared import stage, text_blocks

UNKNOWN = "und"
SMOOTHING = 0.01  # occurrences that every piece is given in every language
TASKS = 64  # that share the words to learn from


def word_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file that words can hold: letters, perhaps after a space, and all single bytes."""
    tokens = {t.lower() for t in Vocabulary.from_file(path).tokens if t}

    def fits(token: bytes) -> bool:
        try:
            return token.decode().removeprefix(" ").isalpha()
        except UnicodeDecodeError:
            return False

    return sorted({bytes([b]) for b in range(256)} | {t for t in tokens if fits(t)})


def words_of(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The text that each word stands in, and the words: runs of letters in lower case after one space."""
    joined = [t.decode().lower().encode() for t in texts]
    sizes = np.array([len(t) for t in joined], np.int64)
    data = np.frombuffer(b"".join(joined), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), pa.array([], pa.large_binary())
    first = np.zeros(len(data) + 1, bool)
    first[np.cumsum(sizes) - sizes] = True
    letter = byte_kinds(data) == LETTER
    before = np.append(False, letter[:-1]) & ~first[:-1]
    starts = np.flatnonzero(letter & ~before)
    after = np.append(letter[1:], False) & ~first[1:]
    ends = np.flatnonzero(letter & ~after) + 1
    owner = np.searchsorted(np.cumsum(sizes), starts, side="right")
    lengths = ends - starts + 1
    offsets = np.append(0, np.cumsum(lengths))
    spaced = np.full(offsets[-1], 0x20, np.uint8)  # one space before each word's letters
    solid = np.ones(len(spaced), bool)
    solid[offsets[:-1]] = False
    spaced[solid] = data[letter]
    return owner, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spaced)])


@dataclass
class LanguageModel:
    """``scores[piece, language]`` are log probabilities; the size is bounded by the vocabulary and the languages."""

    languages: list[str]
    pieces: list[bytes]
    scores: np.ndarray


class Lattice:
    """Sums over all segmentations of many words at once."""

    def __init__(self, pieces: Sequence[bytes], scores: np.ndarray):
        self.scores = np.vstack([scores, np.full(scores.shape[1], -np.inf)])  # the last row: no such piece
        self.longest = max(map(len, pieces))
        nodes: dict[bytes, int] = {b"": 0}  # beginnings of pieces
        keys = []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    keys.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
                    nodes[piece[:end]] = len(nodes)
        self.next = IntTable(np.array(keys, np.int64), np.arange(1, len(nodes), dtype=np.int32))
        self.piece = np.full(len(nodes), len(pieces), np.int32)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def cuts(self, words: list[bytes]) -> np.ndarray:
        """The piece that ends at each byte of words of equal length, for each length of piece."""
        size = len(words[0])
        data = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), size)
        found = np.full((len(words), size, min(self.longest, size)), len(self.scores) - 1, np.int32)
        word, end = (x.ravel() for x in np.indices(data.shape))
        node = np.zeros(len(word), np.int32)
        for length in range(found.shape[2]):  # all places at once, each as far as a piece goes on
            node = self.next.get(node.astype(np.int64) << 8 | data[word, end])
            alive = node >= 0
            word, end, node = word[alive], end[alive], node[alive]
            found[word, end, length] = self.piece[node]
            alive = end + 1 < size
            word, end, node = word[alive], end[alive] + 1, node[alive]
        return found

    def forward(self, cuts: np.ndarray) -> np.ndarray:
        """Log probability of every beginning of the words, for each language."""
        count, size, wide = cuts.shape
        sums = np.full((size + 1, count, self.scores.shape[1]), -np.inf)
        sums[0] = 0
        for end in range(1, size + 1):
            lengths = np.arange(min(wide, end))
            sums[end] = log_sum(sums[end - 1 - lengths] + self.scores[cuts[:, end - 1, lengths].T])
        return sums

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), self.scores.shape[1]))
        for place in by_length(words):
            out[place] = self.forward(self.cuts([words[i] for i in place]))[-1]
        return out

    def expect(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given how often each language has them."""
        total = np.zeros_like(self.scores)
        for place in by_length(words):
            cuts = self.cuts([words[i] for i in place])
            count, size, wide = cuts.shape
            ahead = self.forward(cuts)
            back = np.full_like(ahead, -np.inf)
            back[size] = 0
            for end in range(size, 0, -1):
                for n in range(1, min(wide, end) + 1):
                    piece = cuts[:, end - 1, n - 1]
                    back[end - n] = np.logaddexp(back[end - n], self.scores[piece] + back[end])
            for end in range(1, size + 1):  # every byte is a piece, so each word has a segmentation
                for n in range(1, min(wide, end) + 1):
                    piece = cuts[:, end - 1, n - 1]
                    np.add.at(total, piece, counts[place] * np.exp(ahead[end - n] + self.scores[piece] + back[end] - ahead[size]))
        return total[:-1]


def log_sum(x: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials along the first axis, where at least one is above zero."""
    top = x.max(0)
    return top + np.log(np.exp(x - top).sum(0))


def by_length(words: list[bytes], most: int = 1 << 18) -> Iterator[np.ndarray]:
    """Places of words of equal length, in groups of bounded size."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        place = np.flatnonzero(sizes == size)
        yield from np.array_split(place, len(place) * size // most + 1)


def count_words(docs: DataFrame, language: Column, docs_per_language: int) -> DataFrame:
    """``language, word, n`` over about ``docs_per_language`` documents of each language, chosen by their ids."""
    known = docs.select(language.alias("language"), "doc_id", "text").where("language is not null")
    sizes = known.groupBy("language").agg(F.count("*").alias("docs"))  # one row per language
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("docs") < docs_per_language * float(1 << 20)
    chosen = known.join(F.broadcast(sizes), "language").where(drawn).select("language", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            owner, words = words_of(texts)
            yield pa.RecordBatch.from_arrays([part.column("language").take(pa.array(owner)), words.cast(pa.binary())], ["language", "word"])

    return chosen.mapInArrow(read, "language string, word binary").groupBy("language", "word").agg(F.count("*").alias("n"))


def learn(docs: DataFrame, language: Column, vocabulary: str, docs_per_language: int = 5000, rounds: int = 3) -> LanguageModel:
    """Learn from documents whose ``language`` is known; others are ignored.

    Word counts come from about ``docs_per_language`` whole documents of each
    language.  Languages are few; each adds one probability per piece.
    """
    words = stage(count_words(docs, language, docs_per_language).repartition(TASKS, "word"), "language-words")
    sizes = sorted(words.groupBy("language").agg(F.sum("n").alias("n")).collect())
    languages, pieces = [r.language for r in sizes], word_pieces(vocabulary)
    scores = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    place = {name: i for i, name in enumerate(languages)}

    for _ in range(rounds if languages else 0):
        def expect(batches: Iterator[pa.RecordBatch], scores=scores) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces, scores), np.zeros_like(scores)
            for batch in batches:
                counts = np.zeros((batch.num_rows, len(languages)))
                counts[np.arange(batch.num_rows), [place[x] for x in batch.column("language").to_pylist()]] = batch.column("n").to_numpy()
                total += lattice.expect(batch.column("word").to_pylist(), counts)
            piece, of = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(of), pa.array(total[piece, of])], ["piece", "of", "n"])

        counted = np.full(scores.shape, SMOOTHING)
        for r in words.mapInArrow(expect, "piece long, of long, n double").groupBy("piece", "of").agg(steady_sum("n").alias("n")).collect():
            counted[r.piece, r.of] += r.n
        scores = np.log(counted / counted.sum(0))
    return LanguageModel(languages, pieces, scores)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole text.

    ``score`` is the probability of the language among those learned, each
    taken as equally likely beforehand.  Texts that are null or have no
    letter are ``und`` with score 0, and so are all if nothing was learned.
    """
    languages = [*model.languages, UNKNOWN]
    scores = model.scores if model.languages else np.zeros((len(model.pieces), 1))
    shared, wide = docs.sparkSession.sparkContext.broadcast(Lattice(model.pieces, scores)), scores.shape[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            owner, words = words_of(texts)
            totals = np.zeros((len(texts), wide))
            if len(owner):
                coded = words.dictionary_encode()
                each = shared.value.score(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
                starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                totals[owner[starts]] = np.add.reduceat(each, starts)
            known = (np.bincount(owner, minlength=len(texts)) > 0) & (len(languages) > 1)
            share = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
            names = np.where(known, totals.argmax(1), len(languages) - 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages, pa.string()).take(pa.array(names)),
                                              pa.array(np.where(known, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, lang_pred string, score double")
