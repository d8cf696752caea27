"""Prepare a training corpus from ``documents`` in five stages.

Toxic documents go first, then exact copies, then near copies. What is left is mixed by source
and packed into training sequences. Each stage reads what the one before it wrote.

Ids may be null or repeat, so a stage tells rows apart by numbers of its own. The whole row travels
beside them as one column, ``row``: columns of any name come out as they went in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import exact_dedup, jaccard_join, labelled, packing, queries, source_mix, tokens, toxicity
from cartwright.llm.staging import staged
from cartwright.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as number and row, stored so that the numbers stay the same."""
    return staged(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered-documents")


def first_of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Of the numbered ``rows``, one for each group (``number``, ``group``): the smallest doc_id, null ids last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number")).alias("first")
    kept = rows.select("number", "row.doc_id").join(groups, "number").groupBy("group").agg(first)
    kept = staged(kept.select("first.number"), "kept-documents")
    # Rows are dealt out by number at every size, so the plan does not turn when the numbers outgrow a broadcast.
    return rows.join(kept.hint("merge"), "number", "left_semi").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the score from which a text counts as toxic."""
    model = toxicity.learn(labelled.labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic"))
    score = "score"
    while score in docs.columns:
        score += "_"
    return labelled.scored(docs, model, score).where(F.col(score) < queries.CERTAIN).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id."""
    rows = numbered(docs)
    groups = exact_dedup.exact_groups(rows.select(F.col("number").alias("doc_id"), "row.text"))
    return first_of_groups(rows, groups.select(F.col("doc_id").alias("number"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (80 % of shared runs of five words): the smallest id."""
    rows = numbered(docs)
    groups = jaccard_join.jaccard_components(rows.select(F.col("number").alias("doc_id"), "row.text"))
    return first_of_groups(rows, groups.select(F.col("doc_id").alias("number"), F.col("component_id").alias("group")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = numbered(docs)
    sizes = rows.select("number", "row.doc_id", "row.source", source_mix.word_count(F.col("row.text")).alias("size"))
    sizes = sizes.join(queries.sampling_quality(spark, sf_dir), "doc_id", "left").fillna(2.0, ["quality"])
    taken = source_mix.mix_sources(sizes.drop("doc_id").withColumnRenamed("number", "doc_id")).where("times > 0")
    found = rows.join(taken.select(F.col("doc_id").alias("number"), "times"), "number")
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in training sequences of 2048 tokens."""
    pieces = tokens.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(staged(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
