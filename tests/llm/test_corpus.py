"""Corpus operators against plain versions of their rules, on small rows that the tests build.

All texts, secrets and insults here are made up for the tests.
"""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossrate.llm import (components, embedding_dedup, encoding, exact_dedup, lexicon, line_dedup, mixing, quality, secrets, simhash,
                           token_files, toxicity)

LONG = " ".join(f"word{k % 977} Ünïcode{k}" for k in range(9000))
TEXTS = [(1, "One two three four five six"), (2, "one  two three four five six"), (3, None), (4, ""), (5, " \n\t"), (6, LONG),
         (7, LONG + " more"), (8, "One two\nshared line \nend"), (9, "SHARED LINE\nother"), (9, "SHARED LINE\nother"), (None, "shared line"),
         (10, "it's <|endoftext|> 12\n\n日本語 x"), (11, "OneTwo three four five six")]
SCHEMA = "doc_id long, text string, row long, fingerprint string, kept string, label string"


def documents(spark, rows=TEXTS):
    """The rows with further columns, some named like those the operators make."""
    return spark.createDataFrame([(i, t, k, "x", None, "y") for k, (i, t) in enumerate(rows)], SCHEMA)


def solid(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_line_dedup_follows_its_rule_by_both_routes(spark):
    docs, least = documents(spark), 3
    index = line_dedup.build_index(docs, min_docs=least)
    keys = lambda t: [line.strip(" \t\n\v\f\r").lower() for line in (t or "").split("\n")]
    held = collections.Counter(k for _, t in TEXTS for k in set(keys(t)) if k)
    want = sorted(((i or 0), "\n".join(x for x, k in zip((t or "").split("\n"), keys(t)) if not k or held[k] < least)) for i, t in TEXTS)
    for limit in (1 << 20, -1):
        got = line_dedup.drop_frequent_lines(docs, index, limit).collect()
        assert sorted((r.doc_id or 0, r.kept_text) for r in got) == want


def test_line_index_forgets_removed_documents(spark):
    docs, more = documents(spark), spark.createDataFrame([(k, "fresh line\nOne two") for k in range(50, 54)], "doc_id long, text string")
    before = line_dedup.build_index(docs, min_docs=3)
    grown = line_dedup.change_index(before, added=more)
    assert {r.kept_text for r in line_dedup.drop_frequent_lines(more, grown).collect()} == {""}
    after = line_dedup.change_index(grown, removed=more)
    assert sorted(after.counts.collect()) == sorted(before.counts.collect())
    assert {r.kept_text for r in line_dedup.drop_frequent_lines(more, after).collect()} == {"fresh line\nOne two"}


def test_cuckoo_filter_holds_what_was_inserted_and_not_removed():
    values = np.random.default_rng(1).integers(-2**63, 2**63, 3000)
    made = line_dedup.CuckooFilter.of(values)
    assert made.may_hold(values).all()
    assert all(made.remove(int(v)) for v in values[:1000]) and made.may_hold(values[1000:]).all()
    assert made.may_hold(values[:1000]).sum() < 5 and not made.table[made.table > 0].size > 2000


def test_exact_groups_keep_the_longest_then_the_first(spark):
    got = exact_dedup.group_copies(documents(spark)).collect()
    groups = collections.defaultdict(list)
    for i, t in TEXTS:
        groups[solid(t)].append((-len(t or ""), i is None, i or 0, i))
    want = sorted((i or 0, min(g)[3] or 0, len(g), hashlib.sha256(s.encode()).hexdigest()) for s, g in groups.items() for *_, i in g)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.text_sha256) for r in got) == want
    left = exact_dedup.drop_copies(documents(spark))
    assert left.columns == documents(spark).columns and {solid(r.text) for r in left.collect()} == set(groups)


def test_colliding_chunk_fingerprints_are_told_apart(spark):
    chunked = spark.createDataFrame([(1, 1, "a", [7], [b"x"]), (2, 1, "b", [7], [b"y"]), (3, 1, "a", [7], [b"x"])],
                                    "doc_id long, n_chars int, text_sha256 string, prints array<long>, proofs array<binary>")
    made = {r.doc_id: r.recipe for r in exact_dedup.recipes(chunked).collect()}
    assert made[1] == made[3] != made[2]


def test_near_copies_equal_an_exhaustive_comparison(spark):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    rows = list(TEXTS)
    for k in range(60):
        base = [words[j] for j in np.random.default_rng(k % 6).integers(0, 400, 300)]
        base[int(rng.integers(300))] = "changed"
        rows.append((100 + k, " ".join(base)))
    got = simhash.group_near_copies(documents(spark, rows)).collect()
    prints = np.array([simhash.fingerprint((t or "").encode(), 3) for _, t in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    names = np.array([i if i is not None else 10**6 for i, _ in rows])
    for _ in rows:
        names = np.array([names[n].min() for n in near])
    want = sorted(((i or 0), int(n) % 10**6) for (i, _), n in zip(rows, names))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == want


def test_long_runs_of_fingerprints_are_split_without_losing_links(spark, monkeypatch):
    base = np.random.default_rng(2).integers(0, 2**63, dtype=np.uint64)
    prints = [int(base) ^ (1 << k) for k in range(40)] + [int(base) ^ 3 << 50]
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    monkeypatch.setattr(simhash, "LARGEST_RUN", 8)
    reached = components.components(simhash.link_fingerprints(rows)).collect()
    assert {r.root for r in reached} == {min(prints)} and len(reached) == len(prints) - 1


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    got = components.components(links).collect()
    assert sorted(r.node for r in got) == list(range(1, 301)) and {r.root for r in got} == {0}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizers_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    real, docs = Tokenizer.from_file(path), documents(spark)
    want = sorted((i or 0, real.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS)
    if name.startswith("word"):
        got = encoding.decode_documents(encoding.encode_documents(docs, path), path).collect()
        assert sorted((r.doc_id or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == want
        assert all(r.decoded == real.decode(np.frombuffer(r["ids"], "<u4").tolist(), skip_special_tokens=False) for r in got)
    else:
        got = token_files.read_token_files(token_files.write_token_files(docs, path, length=16)).orderBy("start").collect()
        assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
        assert [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _ in TEXTS)
        assert sorted((r.doc_id or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == [(i, [*x, 0]) for i, x in want]


def test_automaton_numbers_words_in_order_and_shares_ends():
    words = sorted({b"tops", b"taps", b"top", b"tap", b"stops"})
    target, skipped, final = lexicon.minimal_automaton(words)
    for number, word in enumerate(words):
        state = total = 0
        for byte in word:
            total += skipped[state << 8 | byte]
            state = target[state << 8 | byte]
        assert final[state] and total == number
    assert len(set(target.values())) < len(set(b"".join(words))) + 5


def test_secrets_and_their_places(spark):
    key = "AKIA" + "Q7" * 8
    rows = [(1, f"é Password = 'hunter22x' {key}"), (2, "token: abc " + "0f" * 12), (3, None), (4, f"é Password = 'hunter22x' {key}"), (5, "AKIA12 abcdef")]
    docs = documents(spark, rows)
    ledger = secrets.scan_unseen(docs)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.secrets_by_document(docs, ledger).collect()}
    assert found == {1: [("assign", 2, 23), ("access", 25, 45)], 4: [("assign", 2, 23), ("access", 25, 45)], 2: [("hex", 11, 35)], 3: [], 5: []}
    more = documents(spark, [*rows, (6, "new")])
    assert secrets.scan_unseen(more, ledger).count() == 1


def test_mixture_meets_its_targets_and_keeps_every_document(spark):
    rows = [(k, ("the house of the dog " if k % 4 else "das haus und der hund ") * 5) for k in range(80)] + [(100, None), (101, "")]
    docs = documents(spark, rows)
    labelled = spark.createDataFrame([(k, "en" if k % 4 else "de") for k in range(40)], "doc_id long, domain string")
    rates = mixing.mixing_rates(docs, labelled, {"en": 0.5, "de": 0.5}, least=1.0)
    found = rates.collect()
    totals = sum(r.rate * r.n_tokens * np.array(r.membership) for r in found)
    assert abs(totals[0] / totals.sum() - 0.5) < 0.01 and min(r.rate for r in found) >= 1
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == {i for i, _ in rows}


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    plain = [f"plain{k}" for k in range(60)]
    rows = []
    for k in range(400):
        words = list(rng.choice(plain, 40))
        if k % 5 == 0:
            words[int(rng.integers(40))] = str(rng.choice(["blorgface", "snark"]))
        rows.append((k, " ".join(words)))
    docs = documents(spark, [*rows, (900, None), (901, "")])
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert len(got) == 402 and all(got[k].predicted == (k % 5 == 0) for k in range(300, 400)) and got[900].predicted == 0


def test_negation_and_reported_speech_weaken_an_insult():
    model = toxicity.ToxicityModel({b"snark": 4.0}, {}, np.array([-3.0, 1.0, 0.0]))
    plain, negated, reported, aimed = (model.total(t) for t in (b"a snark", b"not a snark", b"they said snark", b"you snark"))
    assert negated < plain and reported < plain < aimed and model.total(b"we will kill you") > 0 == model.total(b"kill the lights")


def test_quality_separates_held_out_documents_and_shrinks_small_sites(spark):
    good, bad = "A calm sentence about rivers and towns. ", "BUY!! NOW!! $$$ ### "
    rows = [(k, (bad if k % 4 == 0 else good) * (k % 7 + 2)) for k in range(200)] + [(900, None)]
    docs = documents(spark, rows).withColumn("source", F.when(F.col("doc_id") == 8, "tiny").otherwise("big"))
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(100)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels, F.col("source"), F.col("label")).collect()}
    assert all(got[k].kept == (k % 4 != 0) for k in range(100, 200)) and len(got) == 201
    assert got[8].site_quality > 0.3
    assert quality.drop_poor(docs, quality.score_quality(docs, labels, F.col("source"), F.lit(None))).columns == docs.columns


def test_near_vectors_equal_an_exhaustive_comparison(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:40] + 0.05 * rng.normal(size=(40, 16)), base[:10], 3 * base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(1000 + k, v, "x") for k, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_dedup.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    links = near.sum(1) - 1
    assert sum(got[k].n_links for k in range(len(vectors))) >= 0.9 * links.sum()
    assert all(got[k].n_links <= links[k] for k in range(len(vectors))) and all(got[1000 + k].kept and not got[1000 + k].n_links for k in range(len(odd)))


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, domain string")
    results = [line_dedup.drop_frequent_lines(docs, line_dedup.build_index(docs)), exact_dedup.group_copies(docs), simhash.group_near_copies(docs),
               encoding.encode_documents(docs, path), secrets.secrets_by_document(docs, secrets.scan_unseen(docs)),
               token_files.read_token_files(token_files.write_token_files(docs, path)), toxicity.score_toxicity(docs, toxicity.learn(docs, labels)),
               quality.score_quality(docs, labels, F.col("label"), F.col("label")), mixing.mixing_rates(docs, labels, {"en": 1.0}),
               embedding_dedup.group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_near_vectors_are_found_where_vectors_fill_few_dimensions():
    """Vectors of 768 dimensions that lie along eight directions, each with a copy just near enough."""
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.normal(size=(768, 8)))[0].T
    units = (lambda v: v / np.linalg.norm(v, axis=1, keepdims=True))(rng.normal(size=(4000, 8)))
    aside = rng.normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    copies = 0.951 * units + np.sqrt(1 - 0.951**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    made = embedding_dedup.Quantiser(embedding_dedup.k_means(units @ axes, 200), np.zeros((1, 1, 768)), embedding_dedup.filled_dimensions(units @ axes))
    asked, lists = made.probes(units @ axes, np.sqrt(2 - 2 * 0.95))
    probed = np.zeros((len(units), 200), bool)
    probed[asked, lists] = True
    assert made.spread < 9 and probed[np.arange(len(units)), made.nearest(copies @ axes)].mean() >= 0.99


def test_rates_meet_their_targets_and_stay_in_range(spark):
    words = {"a": "alpha beta gamma", "b": "delta epsilon zeta"}
    rows = [(k, " ".join([words["a" if k % 4 else "b"]] * (k % 5 + 1))) for k in range(200)] + [(900, None)]
    labelled = spark.createDataFrame([(k, "a" if k % 4 else "b") for k in range(100)], "doc_id long, domain string")
    for least, growth in ((1.0, None), (0.0, 1.0)):
        rates = mixing.mixing_rates(documents(spark, rows), labelled, {"a": 1.0, "b": 1.0}, growth=growth, least=least).collect()
        tokens = np.array([np.array(r.membership) * r.n_tokens * r.rate for r in rates]).sum(0)
        assert len(rates) == 201 and abs(tokens[0] / tokens.sum() - 0.5) < 1e-3 and all(r.rate >= least for r in rates)
