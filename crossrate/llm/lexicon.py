"""A minimal acyclic transducer from words to their token ids.

Words that share a beginning share states, and so do words that share an end.
Each edge carries how many words come before those behind it, so the sum along
a path is the word's number, under which its ids are listed.  The automaton is
one flat array in one file; tasks on a machine map that file into memory and
share its pages.
"""

from __future__ import annotations

import io
import uuid
from functools import cache

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from crossrate.llm.bpe import IntTable, Vocabulary, encode_pieces, spread
from crossrate.session import shared_folder


def minimal_automaton(words: list[bytes]) -> tuple[dict[int, int], dict[int, int], list[bool]]:
    """Edges ``state << 8 | byte -> state``, the words each edge skips, and which states end a word.

    ``words`` must be sorted and distinct.  State 0 is the start.
    """
    edges: list[dict[int, int]] = [{}]
    final = [False]
    register: dict[tuple, int] = {}
    path: list[tuple[int, int]] = []  # (state, byte) of the latest word, not yet shared

    def settle(depth: int) -> None:
        while len(path) > depth:
            state, byte = path.pop()
            child = edges[state][byte]
            key = (final[child], *edges[child].items())
            edges[state][byte] = register.setdefault(key, child)

    before = b""
    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        settle(shared)
        state = edges[path[-1][0]][path[-1][1]] if path else 0
        for byte in word[shared:]:
            edges.append({})
            final.append(False)
            edges[state][byte] = len(edges) - 1
            path.append((state, byte))
            state = len(edges) - 1
        final[state] = True
        before = word
    settle(0)

    size: dict[int, int] = {}
    target, skipped, order, stack = {}, {}, [], [0]
    seen = {0}
    while stack:
        order.append(state := stack.pop())
        for child in edges[state].values():
            if child not in seen:
                seen.add(child)
                stack.append(child)
    pending = [(s, False) for s in order]
    while pending:
        state, ready = pending.pop()
        if state in size:
            continue
        if not ready:
            pending.append((state, True))
            pending.extend((c, False) for c in edges[state].values() if c not in size)
            continue
        total = int(final[state])
        for byte, child in edges[state].items():
            target[state << 8 | byte], skipped[state << 8 | byte] = child, total
            total += size[child]
        size[state] = total
    return target, skipped, final


class Lexicon:
    """Whole words and their ids; every other piece is merged exactly."""

    def __init__(self, flat: np.ndarray):
        sizes = flat[:6]
        parts = np.split(flat[6 : 6 + int(sizes.sum())], np.cumsum(sizes)[:-1])
        keys, self.target, self.skipped, self.final, self.ends, self.ids = parts
        self.edge = IntTable(np.asarray(keys), np.arange(len(keys), dtype=np.int32))

    @staticmethod
    def compile(vocabulary: Vocabulary) -> np.ndarray:
        """The lexicon of the words frequent enough to be tokens of their own, as one array."""
        real = vocabulary.words_with_ids()
        words = sorted(real)
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        ids, counts = encode_pieces(vocabulary, data, ends - sizes, ends)
        target, skipped, final = minimal_automaton(words)
        keys = sorted(target)
        parts = [keys, [target[k] for k in keys], [skipped[k] for k in keys], final, np.append(0, np.cumsum(counts)), ids]
        return np.concatenate([np.array([len(p) for p in parts]), *map(np.asarray, parts)]).astype(np.int64)

    def numbers(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each piece's number among the lexicon's words, or -1: all pieces walk the automaton together."""
        state = np.zeros(len(begins), np.int64)
        number = np.zeros(len(begins), np.int64)
        live, step = np.arange(len(begins)), 0
        while len(live):
            edge = self.edge.get(state[live] << 8 | data[begins[live] + step])
            number[live[edge < 0]] = -1
            live, edge = live[edge >= 0], edge[edge >= 0]
            state[live] = self.target[edge]
            number[live] += self.skipped[edge]
            step += 1
            live = live[begins[live] + step < ends[live]]
        number[(number >= 0) & (self.final[state] == 0)] = -1
        return number

    def pieces(self, vocabulary: Vocabulary, data: np.ndarray, begins: np.ndarray, ends: np.ndarray):
        """Ids of distinct pieces: listed ones from the automaton, the rest by merging."""
        number = self.numbers(data, begins, ends)
        known, other = np.flatnonzero(number >= 0), np.flatnonzero(number < 0)
        merged, each = encode_pieces(vocabulary, data, begins[other], ends[other])
        counts = np.zeros(len(begins), np.int64)
        counts[other] = each
        counts[known] = self.ends[number[known] + 1] - self.ends[number[known]]
        starts = np.cumsum(counts) - counts
        ids = np.zeros(int(counts.sum()), np.int32)
        ids[spread(starts[other], each)] = merged
        ids[spread(starts[known], counts[known])] = self.ids[spread(self.ends[number[known]], counts[known])]
        return ids, counts


def publish(spark: SparkSession, flat: np.ndarray) -> str:
    """Put a compiled lexicon into the shared folder and have Spark hand it to every executor."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    store, path = fs.FileSystem.from_uri(shared_folder(spark))
    store.create_dir(path, recursive=True)
    content = io.BytesIO()
    np.save(content, flat)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(content.getvalue())
    spark.sparkContext.addFile(f"{shared_folder(spark)}/{name}")
    return name


@cache
def mapped(name: str) -> Lexicon:
    """The published lexicon, mapped into this process."""
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
