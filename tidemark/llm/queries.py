"""Text-preparation jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_pairs, credentials, decontaminate, language, manifest, packing, personal_data,
                          quality_model, quality_rules, repeated_passages, simhash, spelling, warc)
from tidemark.llm.sampling import fold
from tidemark.llm.tables import read


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rank_file() -> str:
    """The byte-level vocabulary's rank file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of 1024 tokens packed from all documents."""
    return packing.pack(read(spark, tables_dir, "documents"), packing.read_ranks(rank_file()))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.assess(read(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    return decontaminate.report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return credentials.scan(read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's record after writing all pages to archives and reading them back."""
    return warc.round_trip(read(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language."""
    return language.identify(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learnt from the labelled ones."""
    return quality_model.rate(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.scan(read(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document an earlier one has too, and the digest of the rest."""
    return repeated_passages.remove(read(spark, tables_dir, "documents")).drop("kept_text")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to."""
    return byte_pairs.round_trip(read(spark, tables_dir, "documents"), packing.read_ranks(rank_file()))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the corpus with the more common word that each is a variant of.

    One in 97 words of a document is misspelt on purpose first, chosen by a hash of both:
    it loses one letter.
    """
    return spelling.variants(spelling.word_counts(read(spark, tables_dir, "documents"), misspelt_one_in=97))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest of the corpus, checked against a copy.

    In the copy every fifth document, by a hash of its id, has its text in lower case.  Such a
    document's proof must not lead to the manifest's root, unless its text has no capitals.
    """
    docs = read(spark, tables_dir, "documents")
    changed = F.when(fold(F.col("doc_id"), 5) == 0, F.translate("text", UPPER, UPPER.lower())).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", manifest.digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        manifest.digest("doc_id", "source", "lang", "n_chars", changed).alias("copy"))
    siblings = F.flatten(F.transform("proof", lambda level: level["siblings"]))
    return (manifest.prove(leaves, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    manifest.fold("copy", "proof").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
