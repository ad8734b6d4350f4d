"""The corpus jobs applied to a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .decontaminate import benchmark_hits
from .languages import fit_profiles, identify_languages
from .embeddings import embedding_links
from .language_model import score_texts
from .main_text import extract_main_text
from .mixing import plan_mix, ranked_weights
from .personal_data import KINDS, sanitise
from .simhash import simhash_groups
from .token_files import token_table
from .whitening import whiten


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of all documents: four-word shingles, four differing bits."""
    return simhash_groups(load_table(spark, tables_dir, "documents"), words=4, max_distance=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them teach nothing, for honest scores.

    The held-out third is chosen by a checksum of ``doc_id``.
    """
    docs = load_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    profiles = fit_profiles(docs.where(~F.col("held_out")))
    return identify_languages(docs, profiles, keep=["doc_id", "held_out"])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in every document, by windows of ten words."""
    found = benchmark_hits(load_table(spark, tables_dir, "documents"),
                           load_table(spark, tables_dir, "benchmark"), window=10, keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "hit_spans")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all sources as large as the corpus, none above three times its size."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    plan = plan_mix(docs, ranked_weights(docs), max_repeat=3.0)
    return (plan.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer of a folder, which ``TOKENIZER_DIR`` names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files."""
    return token_table(load_table(spark, tables_dir, "documents"), tokenizer_definition())


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = sanitise(docs, keep=["doc_id"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, keep=["page_id", "url"]).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.93 or more, and their groups."""
    return embedding_links(load_table(spark, tables_dir, "embeddings"), least_cosine=0.93)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's coordinates on the four widest axes of the corpus, whitened."""
    return whiten(load_table(spark, tables_dir, "embeddings"), components=4, steps=256)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model that learnt from six sevenths of them.

    The held-out seventh is chosen by a checksum of ``doc_id``.
    """
    docs = load_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    return score_texts(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])
