"""Training data from raw documents: filter, de-duplicate, clean, mix, tokenise.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the
same columns; the last returns the table of the token files it wrote.  ``run``
applies all stages to the ``documents`` of a folder, each written as Parquet
before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontaminate import remove_benchmark_passages
from starloom.llm.languages import keep_identified
from starloom.llm.mixing import mix, ranked_weights
from starloom.llm.queries import tokenizer_definition
from starloom.llm.simhash import drop_near_copies
from starloom.llm.token_files import token_table
from starloom.session import scratch_path
from starloom.sources.tables import load_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in some language; those without letters go."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return drop_near_copies(docs, words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_benchmark_passages(docs, load_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that the sources meet their target weights."""
    return mix(docs, ranked_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Position, length and checksum of each document in the token files."""
    return token_table(docs, tokenizer_definition())


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
