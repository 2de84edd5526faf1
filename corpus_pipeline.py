"""Prepare a corpus for training: filter, de-duplicate, mix and pack its documents.

Each stage takes the session, the documents its predecessor kept, and the folder of input
tables. ``run`` writes the result of each stage to the shared folder and reads it again, so
that a lost executor never costs more than the stage at hand. The result holds the packed texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplog.llm import jobs, packing, quality_rules, simhash, suffix_dedup
from ripplog.session import fresh_dir, materialize

#: The shortest passage that counts as repeated: about 40 words.
PASSAGE_BYTES = 250


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base limits or the learned quality rules reject."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = docs.select(F.struct("*").alias("row"), quality_rules.text_statistics("text").alias("stats"))
    stats = F.col("stats")
    return judged.filter(~quality_rules.fails_base_limits(stats) & quality_rules.accepted(stats, rules)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates: one with the smallest id, null ids last.

    Rows are told apart by their contents, as ids may repeat or be null. Of rows that agree in all columns, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("contents"))
    keyed = docs.withColumn("key", key)
    groups = simhash.near_duplicates(keyed.select("key", "text"), "key", shingle=4, distance=4)
    fates = groups.groupBy("key").agg(F.min(F.col("key") == F.col("component_id")).alias("chosen"), F.count("*").alias("copies"))
    surplus = materialize(fates.filter("not chosen or copies > 1"))
    single = keyed.join(surplus, "key", "left_anti")
    repeated = keyed.join(surplus.filter("chosen"), "key", "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that occur more than once. Documents of which nothing remains go."""
    others = [c for c in docs.columns if c != "text"]
    cleaned = suffix_dedup.remove_repeats(docs.select(F.struct(*others).alias("row"), "text"), id_col="row", length=PASSAGE_BYTES, as_text=True)
    left = cleaned.filter((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
    texts = left.select("row.*", F.col("kept").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards more even sources, languages and topics. Scarce ones are repeated."""
    drawn = jobs.mixed(docs).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return drawn.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their bytes, and the ids of the documents in each."""
    return packing.packed_sequences(docs).withColumn("doc_ids", F.col("pieces.id"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
