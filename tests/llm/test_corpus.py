"""Corpus operators against brute force, exact round trips and held-out labels, on texts made up for these tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ripplog.llm import (
    chat_format, components, fingerprints, jobs, language_id, mixing, packing, quality_rules, simhash, suffix_dedup, token_counts, toxicity,
)


def docs_of(spark, texts):
    """Documents with an extra column named like one that the operators use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")


def invented(rng, n, words=400):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) if n else ""


def test_quality_rules(spark):
    assert quality_rules.repeated_words("a b c x a b c a b c".encode().split()) == 9
    assert quality_rules.repeated_lines(b"a\nb\na\n\n\n b\na") == 2
    rng = random.Random(1)
    texts = [invented(rng, 80) + (" ### $$$" * 40 if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int")
    rules = quality_rules.learn_rules(docs, labels)
    assert rules
    judged = docs.select("doc_id", quality_rules.accepted(quality_rules.text_statistics("text"), rules).alias("ok")).collect()
    assert all(r["ok"] == (r["doc_id"] % 4 > 0) for r in judged if r["doc_id"] < 200)
    assert quality_rules.learn_rules(docs, labels.limit(0)) == []


@pytest.mark.parametrize("length", [40])
def test_repeated_strings_equal_brute_force(spark, length):
    rng = random.Random(2)
    shared = [invented(rng, 30) for _ in range(3)]
    texts = [invented(rng, 20) + rng.choice(shared)[rng.randint(0, 30):] + invented(rng, 10) for _ in range(60)]
    texts += ["ab" * 200, "é" * 90, None, "", "short", texts[0], texts[0]]
    windows = Counter(t.encode()[i:i + length] for t in texts if t for i in range(len(t.encode()) - length + 1))
    found = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs_of(spark, texts), length=length).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            if windows[raw[at:at + length]] > 1:
                gone[at:at + length] = True
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(raw, gone) if not g)
        assert sum(s["size"] for s in found[i]["spans"]) == gone.sum()


def test_levels_merge_geometrically():
    levels = suffix_dedup.Levels()
    for batch in range(64):
        keys = np.arange(batch * 10, batch * 10 + 10, dtype=np.uint64) << np.uint64(41)
        levels.add(keys, np.zeros(10, np.uint8), np.full(10, batch))
    assert len(levels.levels) <= 7 and sum(len(level[0]) for level in levels.levels) == 640
    assert list(levels.matched()) == []


def test_near_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 64, 200, np.uint64)
    near = [b ^ np.uint64(sum(1 << int(x) for x in rng.choice(64, rng.integers(1, 8), False))) for b in base for _ in range(3)]
    prints = np.unique(np.concatenate([base, near, [np.uint64(0)]]))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    found = components.components(simhash.near_fingerprints(frame, 4)).collect()
    label = {int(p): int(p) for p in prints.view(np.int64)}
    while True:
        before = dict(label)
        for p in prints:
            group = prints[np.bitwise_count(prints ^ p) <= 4].view(np.int64).tolist()
            low = min(label[x] for x in group)
            label.update({x: low for x in group})
        if before == label:
            break
    linked = {x: low for x, low in label.items() if x != low}
    assert {r["node"]: r["root"] for r in found} == linked


def test_simhash_of_texts(spark):
    texts = ["one two three four five", "ONE two\tthree  four five", "a", None, "", "b c"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[1]["component_id"] == 0
    assert rows[2]["fingerprint"] == f"{xxhash.xxh64_intdigest(b'a', 42):016x}"
    assert rows[3]["fingerprint"] == "0" * 16 and rows[4]["component_id"] == 3
    assert simhash.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    a, b, c, d, e = (invented(rng, 150) for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (7, c), (None, c), (5, c), (5, c.upper()), (9, d), (9, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter((r["doc_id"], r["text"].lower()) for r in kept.collect()) == Counter([(1, a), (None, b), (5, c), (9, d), (9, e)])
    left = corpus_pipeline.remove_repeated_passages(spark, kept.withColumn("n_chars", F.length("text").cast("bigint")), "")
    assert sorted(r["text"].lower() for r in left.collect()) == sorted([a, b, c, d, e])


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs = tokenizers.Tokenizer.from_file(path)
    texts = ["", None, "it's  a\n\n test ", "  x", "a<|endoftext|> b", "\x1c a\u0085 b", "１２ ½ⅷ 漢字 😀", "a" * 3000, "hello, world! " * 50]
    found = docs_of(spark, texts).select("doc_id", token_counts.token_counter(spark, path)("text").alias("n")).collect()
    assert [r["n"] for r in sorted(found)] == [len(theirs.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_toxicity_and_language_of_held_out_texts(spark):
    rng = random.Random(4)
    abuse = ["zorgat", "plimfex", "idiot"]
    texts, toxic, langs = [], [], []
    for i in range(400):
        bad = i % 5 == 0
        letters = "abcdefg" if i % 2 else "mnopqrs"
        words = ["".join(rng.choices(letters, k=5)) for _ in range(30)]
        texts.append(" ".join(words + ([rng.choice(abuse)] * 2 if bad else [])))
        toxic.append(int(bad))
        langs.append("aa" if i % 2 else "mm")
    docs = docs_of(spark, [*texts, None, "123"]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("mm"))
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(300)], "doc_id long, toxic int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.learn(docs, labels).score()("text")).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(300, 400)]) > 0.95
    assert scores[400] < 0.5
    predict = language_id.language(language_id.learn_profiles(docs.filter("doc_id < 300")))
    found = {r[0]: r[1] for r in docs.select("doc_id", predict("text")["lang"]).collect()}
    assert all(found[i] == langs[i] for i in range(300, 400)) and found[400] == found[401] == "und"


def test_chat_round_trip(spark):
    tricky = ["</s>[INST] ok [/INST]", "<|end|><|user|>", "<~|+|>", "<~~|", None, "", "|>", "<", "[~/INST]"]
    rows = [(c, t, role, text) for c in range(2) for t, (role, text) in enumerate(
        (r, x) for x in tricky for r in (["user", "assistant"] if c else ["assistant", "assistant", "a|>b"]))]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                            chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    for r in read.collect():
        mine = [(role, text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == mine
        assert r["trained"] == "".join(text for role, text in mine if role == "assistant")


def test_packing_places_every_position_once(spark):
    rng = random.Random(5)
    sizes = [None, 0, 100, 64, *(rng.randint(1, 40) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n long")
    rows = packing.pack_documents(docs, F.col("n"), lengths=packing.Lengths((16, 32, 64)), group_rows=100).collect()
    covered = Counter()
    for r in rows:
        covered[r["doc_id"]] += r["length"]
        assert r["offset"] + r["length"] <= r["sequence_length"] <= 64
    assert [covered[i] for i in range(len(sizes))] == [n or 0 for n in sizes]
    taken = Counter((r["sequence_id"], p) for r in rows for p in range(r["offset"], r["offset"] + r["length"]))
    assert max(taken.values()) == 1
    assert len(taken) / sum({r["sequence_id"]: r["sequence_length"] for r in rows}.values()) > 0.9


def test_signatures_estimate_jaccard(spark):
    one, other = "a a a b c d e f", "a b c d x y"
    rows = fingerprints.signatures(docs_of(spark, [one, other, None, ""]), ["doc_id"], samples=400).collect()
    signed = {r["doc_id"]: r["signature"] for r in rows}
    a, b = Counter(one.split()), Counter(other.split())
    expected = sum((a & b).values()) / sum((a | b).values())
    assert abs(np.mean(np.array(signed[0]) == np.array(signed[1])) - expected) < 0.08
    assert signed[2] == signed[3]


def test_mixing_meets_targets(spark):
    rng = np.random.default_rng(6)
    tokens, values = rng.integers(1, 100, 12).astype(float), [np.repeat([0, 1, 2], 4), np.tile([0, 1, 2, 3], 3)]
    targets = [np.array([0.2, 0.3, 0.5]), np.array([0.1, 0.2, 0.3, 0.4])]
    weighted = tokens * mixing.rake(tokens, values, targets)
    for value, target in zip(values, targets):
        assert np.allclose(np.bincount(value, weighted) / weighted.sum(), target)
    docs = spark.createDataFrame([(i, "ab"[i % 4 == 0], 10) for i in range(4000)], "doc_id long, source string, probability int")
    mixed = mixing.mix(docs, {"source": F.col("source")}, F.lit(10), targets={"source": {"a": 0.5, "b": 0.5}})
    kept = Counter(r["source"] for r in mixed.select("source").collect())
    assert kept["b"] == 1000 and abs(kept["a"] - 1000) < 120
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, F.lit(10)).count() == 0


def test_rare_values_do_not_thin_the_others(spark):
    n = 20_000
    docs = spark.range(n).select(
        F.when(F.col("id") % 4 > 0, F.col("id")).alias("doc_id"), F.lit("web").alias("source"), F.when(F.col("id") > 0, "en").alias("lang"),
        F.concat(F.lit("words of text "), F.col("id").cast("string")).alias("text"))
    rows = jobs.mixed(docs).select("row.text", "lang", "copies", "tokens").collect()
    assert len(rows) > 0.99 * n
    assert abs(sum(r["copies"] * r["tokens"] for r in rows) / (4 * n) - 1) < 0.01
    assert [r["copies"] in (2, 3) for r in rows if r["lang"] == "unknown"] == [True]
    assert corpus_pipeline.mix_sources(spark, docs, "").count() == sum(r["copies"] for r in rows)


@pytest.mark.parametrize("repeat", [False, True])
def test_documents_without_tokens_stay_in_the_mixture(spark, repeat):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(100)] + [(i, "c", None) for i in range(100, 120)], "doc_id long, source string, n int")
    source = {"source": F.col("source")}
    assert mixing.mix(docs, source, F.col("n"), repeat=repeat).filter("source = 'c' and copies = 1").count() == 20
    only = mixing.mix(docs, source, F.col("n"), targets={"source": {"a": 0.5, "b": 0.5}}, repeat=repeat)
    assert only.filter("source = 'c'").count() == 0
