"""From landed documents to token ids for training a language model.

Each stage takes the documents that the one before kept and decides on its own
input; all but the last return them with their columns.  ``run`` writes each
stage as a Parquet table in the shared folder and reads it again for the next,
so a failed run has whole results up to its last stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import bpe, decontamination, language_id, similarity_join
from tributary.sources.tables import table_path
from tributary.workspace import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those like no labelled language."""
    model = language_id.fit(docs)
    return docs.filter(~model.identify("text")["rejected"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return similarity_join.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they stand for."""
    tokenizer = bpe.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).learn(docs)
    return docs.select("doc_id", "lang", "source", tokenizer.encode("text", decoded=True).alias("encoded")).select("doc_id", "lang", "source", "encoded.*")


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
