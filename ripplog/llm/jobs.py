"""Named jobs over the corpus tables: each binds one operator to its table.

Every job takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``conversations.parquet``, and reads whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplog.llm import (
    chat_format, digests, jaccard_join, language_id, mixing, packing, prefix_trie, quality_rules, simhash, suffix_dedup, token_counts, toxicity, turn_repair,
)
from ripplog.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the learned quality rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.learn_rules(docs, _table(spark, folder, "labels"))
    stats = F.col("stats")
    failed = quality_rules.fails_base_limits(stats)
    return docs.select("doc_id", quality_rules.text_statistics("text").alias("stats")).select(
        "doc_id", *(stats[name].alias(name) for name in quality_rules.STATISTICS[:5]),
        failed.alias("base_failed"), (~failed & quality_rules.accepted(stats, rules)).alias("kept"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is the path of the encoder; by default the 50k byte-level one in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.token_counter(spark, path)
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        counted("text").alias("n_tokens"),
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct 4-word n-grams with another of the group."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), size=4, threshold=85)


def _held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by the checksum of their id, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of held-out documents are not used."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(docs, _table(spark, folder, "labels").filter(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), model.score()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; languages of held-out documents are not used."""
    docs = _table(spark, folder, "documents")
    predict = language_id.language(language_id.learn_profiles(docs.filter(~_held_out())))
    found = docs.select("doc_id", _held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every document for byte-level training, in sequences of 1,024 to 16,384 bytes."""
    return packing.pack_documents(_table(spark, folder, "documents"), F.octet_length("text"))


def mixed(docs: DataFrame) -> DataFrame:
    """Documents sampled by source, language and topic, as a struct column beside these. Scarce ones count several times."""
    attributes = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic(F.col("text"))}
    return mixing.mix(docs, attributes, mixing.blank_separated_words(F.col("text")), repeat=True)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled towards more even sources, languages and topics, with the probability and copies of each."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mixed(docs).select(
        "row.doc_id", "source", "lang", "topic", F.col("tokens").cast("bigint").alias("tokens"), "probability", "copies")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest their turns and the text under the loss mask."""
    formatted = chat_format.format_conversations(conversations)
    read = formatted.select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations, and report each one's faults, edits and a digest of its repaired ``role:text`` lines."""
    repaired, report = turn_repair.repair(turns)
    lines = repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    hashed = digests.joined_digests(lines, ["conv_id"], "position", "line", "\n").withColumnRenamed("conv_id", "c")
    return report.join(hashed, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        *report.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All beginnings of conversations, with a digest of the ids of the conversations that end there.

    ``turns`` has ``conv_id``, ``depth`` from 1, ``role`` and ``text``; ``conversations`` has every ``conv_id`` once, also those without turns.
    """
    begun = materialize(prefix_trie.beginnings(turns))
    nodes = materialize(prefix_trie.measure(prefix_trie.trie_nodes(begun, conversations)))
    ended = prefix_trie.endings(begun, conversations, nodes).withColumn("name", F.col("conv_id").cast("string"))
    ends = digests.joined_digests(ended, ["node"], "conv_id", "name", ",")
    return nodes.join(ends, "node", "left").select(
        *(c for c in nodes.columns if c not in ("node", "key")), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans of every document that repeat any 400-byte string of the corpus, and a digest of the rest."""
    cleaned = suffix_dedup.remove_repeats(_table(spark, folder, "documents"), length=400)
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
