"""Copies are dropped row by row, and ids are exact for pieces that simple hashes confuse."""

import os

import pytest
from tokenizers import Tokenizer

from crossrate.llm import bpe, exact_dedup, simhash, token_files

# repeated and null ids: two texts with three rows or more each, and two texts of their own
ROWS = [(1, "one two three four five", "a"), (1, "one two three  four five", "b"), (2, "one two three four five", "c"), (None, "one two three four five", "d"),
        (2, "a text of its own under a taken id", "e"), (None, "another text that nobody else has written", "f"),
        (3, None, "g"), (3, None, "g"), (None, "", "h")]


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_one_row_of_each_group_stays(spark, drop):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, key string")  # `key` clashes with a name used inside
    kept = sorted((" ".join((r.text or "").split()), r.doc_id) for r in drop(docs).collect())
    assert kept == [("", 3), ("a text of its own under a taken id", 2), ("another text that nobody else has written", None), ("one two three four five", 1)]
    assert drop(docs).columns == docs.columns


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_rows_alike_in_everything_leave_one(spark, drop):
    docs = spark.createDataFrame([(7, "the same row again")] * 50, "doc_id long, text string")
    assert drop(docs).count() == 1 and drop(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_confusable_words_and_new_letters_get_their_own_ids(name):
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    mirror = word.translate(str.maketrans("ab", "ba"))
    texts = [f"{word} {mirror}", f"{mirror} {word}", "Ɤ Ƛ Ᲊ xꟌ", "a\0 a \0\0\0 a\0\0\0\0\0\0\0\0\0", "ΑΣ İI"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, real = bpe.Encoder(bpe.Vocabulary.from_file(path)), Tokenizer.from_file(path)
    ids, counts = encoder.encode([t.encode() for t in texts])
    assert counts.tolist() == [len(real.encode(t, add_special_tokens=False)) for t in texts]
    assert ids.tolist() == [i for t in texts for i in real.encode(t, add_special_tokens=False).ids]


def test_any_sequence_is_read_by_its_number(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, f"text number {i} " * (i % 7)) for i in range(200)], "doc_id long, text string").coalesce(1)
    real = Tokenizer.from_file(path)
    run = [t for r in docs.orderBy("doc_id").collect() for t in [*real.encode(r.text, add_special_tokens=False).ids, 0]]
    files = sorted(token_files.write_token_files(docs, path, length=8).collect(), key=lambda r: r.part)
    for file in files:
        own, run = run[: file.n_tokens], run[file.n_tokens :]
        last = (len(own) - 1) // 8
        for number in {0, last // 2, min(70, last), last}:
            ids, mask = token_files.read_sequence(file.file, number)
            want = own[8 * number : 8 * number + 8]
            assert ids[mask].tolist() == want and mask.tolist() == [k < len(want) for k in range(8)]
        with pytest.raises((IndexError, ValueError)):
            token_files.read_sequence(file.file, last + 1)
    assert not run
