"""Prepares a corpus of documents for training, stage by stage.

Documents in no known language go, lines that many documents share go, one
document of each group of near duplicates stays, documents with passages of
the benchmark go, and what is left is encoded into tokens.  Each stage reads
what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm import bpe, common_lines, language_id, near_duplicates, passages
from regsnap.llm.storage import stored
from regsnap.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    found = language_id.identify(docs, language_id.fit(docs), into="__found")
    return found.where(~F.col("__found.rejected")).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share.  The first of
    them keeps the line: a text with many copies has to stay in one."""
    found = common_lines.drop_common_lines(docs, into="__found", keep_first=True)
    changed = {"text": F.col("__found.text"), "n_chars": F.char_length("__found.text").cast(docs.schema["n_chars"].dataType)}
    return found.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs, into="__found")
    return found.where("__found.kept").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = passages.find_passages(docs, read_table(spark, sf_dir, "benchmark"), into="__found")
    return found.where(F.size("__found.spans") == 0).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    found = bpe.encode(docs, bpe.read_vocabulary(bpe.default_vocabulary()), keep=["doc_id", "lang", "source"])
    return found.select("doc_id", "lang", "source", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids", "tokens.decoded")


STAGES = [
    ("known language", known_language),
    ("own lines", own_lines),
    ("one of each group", one_of_each_group),
    ("without benchmark", without_benchmark),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
