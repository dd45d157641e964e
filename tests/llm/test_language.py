"""Language identification: exact sums over segmentations, and held-out accuracy on built texts."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossrate.llm import language

# letters and endings of three invented languages
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sche", "ich", "ung", "ßa"], "cc": ["мир", "да", "ov", "ka"]}


def test_a_word_scores_the_sum_over_all_its_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    scores = np.log(np.array([[0.4, 0.1], [0.2, 0.3], [0.2, 0.1], [0.1, 0.2], [0.1, 0.3]]))
    words = [b"abab", b"aaba", b"b"]
    for word, got in zip(words, language.Lattice(pieces, scores).score(words)):
        for k in range(2):
            total = 0.0
            for cut in itertools.product([0, 1], repeat=len(word) - 1):
                edges = [0, *(i + 1 for i, c in enumerate(cut) if c), len(word)]
                parts = [word[a:b] for a, b in zip(edges, edges[1:])]
                if all(p in pieces for p in parts):
                    total += math.exp(sum(scores[pieces.index(p), k] for p in parts))
            assert math.isclose(got[k], math.log(total), rel_tol=1e-12)


def test_expected_pieces_cover_the_words():
    pieces = [b"a", b"b", b"ab", b"ba"]
    scores = np.log(np.full((4, 1), 0.25))
    found = language.Lattice(pieces, scores).expect([b"abab", b"a"], np.array([[3.0], [2.0]]))
    assert math.isclose(found[:, 0] @ [len(p) for p in pieces], 3 * 4 + 2)


@pytest.fixture(scope="module")
def predicted(spark):
    rng = random.Random(1)

    def text(name, words):
        return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randrange(1, 4))) for _ in range(words)).capitalize()

    known = [(i, text(n, 30), n) for i, n in enumerate(sorted(SYLLABLES) * 20)]
    asked = [(1000 + i, text(n, 8), n) for i, n in enumerate(sorted(SYLLABLES) * 20)]
    odd = [(2000, None, None), (2001, "", None), (2002, "123 !?", None), (2003, text("bb", 40000), "bb"), (2004, "日本", None), (None, "ich", None)]
    schema = "doc_id long, text string, lang string"
    model = language.learn(spark.createDataFrame(known, schema), F.col("lang"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = language.predict_language(spark.createDataFrame(asked + odd, schema), model).collect()
    return {i: n for i, _, n in asked + odd}, {r.doc_id: r for r in rows}


def test_held_out_texts_get_their_language(predicted):
    wanted, found = predicted
    right = [found[i].lang_pred == name for i, name in wanted.items() if name]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == len(wanted)


def test_texts_without_letters_are_undetermined(predicted):
    _, found = predicted
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {2000, 2001, 2002}


def test_nothing_learned_leaves_all_undetermined(spark):
    docs = spark.createDataFrame([(1, "ich", None)], "doc_id long, text string, lang string")
    model = language.learn(docs, F.col("lang"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [tuple(r) for r in language.predict_language(docs, model).collect()] == [(1, "und", 0.0)]
