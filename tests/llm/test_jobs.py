"""The Jaccard join against brute force, the named jobs' columns, and the whole pipeline. All texts are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ripplog.llm import jaccard_join, jobs, packing

from .test_corpus import docs_of, invented


def near_copies(rng, words, n):
    """Copies of a text, each with a few other words."""
    for _ in range(n):
        copy = list(words)
        for at in rng.sample(range(len(copy)), rng.randint(0, 4)):
            copy[at] = f"x{rng.randint(0, 10 ** 6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("block", [3, 2_000])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join.pairs_between_groups, "__defaults__", (block,))
    rng = random.Random(block)
    texts = [invented(rng, n) for n in (0, 1, 3, 6, 7, 40, 200)]
    for n in (9, 60, 120):
        texts += near_copies(rng, invented(rng, n).split(), 40)
    texts += [texts[-1].upper(), texts[-1] + " end", None, "", " \n", "one two", "ONE\ttwo", "one two three"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs_of(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(texts) - 20


def test_similar_documents_with_odd_ids(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, "f g"), (5, "f g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect()), key=repr) == [(3, 2, 3), (3, 2, 3), (5, 1, 5), (None, 1, None), (None, 2, 3)]
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(8)
    shared = invented(rng, 60)
    texts = [invented(rng, 150) + (" " + shared if i % 5 == 0 else "") for i in range(60)] + [None, "", invented(rng, 9_000)]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 9 > 0), int(i % 7 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), texts, shared


COLUMNS = {
    jobs.document_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    jobs.document_repeats: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.document_near_duplicates: ["doc_id", "fingerprint", "component_id"],
    jobs.document_tokens: ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    jobs.document_toxicity: ["doc_id", "held_out", "score", "predicted"],
    jobs.document_language: ["doc_id", "held_out", "lang_pred", "score"],
    jobs.document_similarity: ["doc_id", "n_shingles", "component_id"],
}


def test_named_jobs_return_one_row_per_document(spark, corpus):
    folder, texts, _ = corpus
    for job, columns in COLUMNS.items():
        found = job(spark, folder)
        assert found.columns == columns, job.__name__
        assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(texts))), job.__name__


def test_toxicity_without_labels(spark, corpus, tmp_path):
    empty = str(tmp_path / "unlabelled")
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{corpus[0]}/{name}.parquet")
        (table.limit(0) if name == "labels" else table).write.parquet(f"{empty}/{name}.parquet")
    scores = {round(r["score"], 6) for r in jobs.document_toxicity(spark, empty).collect()}
    assert scores == {0.1}


def test_sequences_hold_every_text(spark, corpus):
    folder, texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    parts = {}
    for row in packing.packed_sequences(docs.union(docs)).collect():
        at = 0
        assert len(row["content"]) <= row["sequence_length"]
        for piece in row["pieces"]:
            parts.setdefault((piece["id"], piece["row"]), {})[piece["start"]] = bytes(row["content"][at:at + piece["length"]])
            at += piece["length"]
        assert at == len(row["content"])
    rebuilt = sorted((doc, b"".join(p[s] for s in sorted(p)).decode()) for (doc, _), p in parts.items())
    assert rebuilt == sorted((i, t or "") for i, t in enumerate(texts) for _ in range(2))


def test_pipeline_packs_cleaned_texts(spark, corpus):
    folder, texts, shared = corpus
    packed = corpus_pipeline.run(spark, folder)
    content = b"".join(bytes(r["content"]) for r in packed.collect()).decode(errors="replace")
    assert texts[1][:200] in content and shared[50:300] not in content
    ids = {r[0] for r in packed.select(F.explode("doc_ids")).collect()}
    assert ids <= set(range(len(texts))) and len(ids) > 50
