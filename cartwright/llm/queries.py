"""The text operators applied to the tables of a folder, as functions of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import exact_dedup, fingerprint, jaccard_join, labelled, line_dedup, main_text, packing, passage_dedup, quality, simhash, source_mix, tokens, toxicity
from cartwright.llm.staging import staged
from cartwright.sources.tables import read_table

#: Score from which a label is predicted.
CERTAIN = 0.7


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def sampling_quality(spark: SparkSession, root: str) -> DataFrame:
    """Sampling weight per labelled document: 1 where its quality label is 0, 3 where it is 1."""
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    return labels.select("doc_id", (1 + 2 * F.coalesce("label", F.lit(0.5))).alias("quality"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into the mix of sources; unlabelled documents weigh 2."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    docs = docs.join(sampling_quality(spark, root), "doc_id", "left").fillna(2.0, ["quality"])
    return source_mix.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, beside those of an edited copy and of the next document."""
    return fingerprint.fingerprints(read_table(spark, root, "documents"))


def repeated_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the digest of what is left without repeated lines."""
    found = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts and the digest of what is left without repeated passages."""
    found = passage_dedup.drop_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def jaccard_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group that links of at least 85 % shared runs of four words form."""
    return jaccard_join.jaccard_components(read_table(spark, root, "documents"), words=4, percent=85)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the group that links of at most four differing bits form."""
    return simhash.simhash_components(read_table(spark, root, "documents"), words=4, distance=4)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens.

    ``tokenizers`` is the folder of ``word_bpe_49k.json``, by default that of TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(read_table(spark, root, "documents"), file)
    pieces = staged(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), "token-pieces")
    return packing.pack(pieces)


def _verdicts(docs: DataFrame, model, held_out) -> DataFrame:
    found = labelled.scored(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= CERTAIN).cast("int").alias("predicted")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; one fold in three is kept out of training."""
    docs, held_out = read_table(spark, root, "documents"), labelled.fold(3) == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    return _verdicts(docs, toxicity.learn(labelled.labelled_texts(docs, labels, "toxic")), held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; one fold in four is kept out of training."""
    docs, held_out = read_table(spark, root, "documents"), labelled.fold(4) == 2
    labels = read_table(spark, root, "labels").where(~held_out)
    return _verdicts(docs, quality.QualityModel().fit(*labelled.labelled_sample(docs, labels, "quality")), held_out)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    found = main_text.extract_main_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
