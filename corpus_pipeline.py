"""From raw documents to tokens: the stages of the corpus pipeline, in order.

A stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps,
with the columns of ``docs``; the last one returns their tokens.  Each result is
stored before the next stage reads it, so a lost executor costs one stage at most.
Rows that repeat an id and its text count as one document.  An empty table passes
through all stages.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.llm import exact_dedup, jobs, language_id, mixing, near_dedup, pieces
from plateia.session import work_path


def beside(docs: DataFrame, added: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on the documents, with their own columns named like those it adds set aside meanwhile."""
    aside = {name: f"_own_{name}" for name in added}
    found = work(docs.withColumnsRenamed(aside))
    return found.select(*(F.col(aside.get(name, name)).alias(name) for name in docs.columns))


def keep_recognised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach; those without a label get the predicted one."""
    fitted = language_id.fit(docs)
    return beside(docs, ("lang_pred", "score"), lambda docs: language_id.identify(docs, *fitted)
                  .where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.coalesce("lang", "lang_pred")))


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents that ``kept`` names by ``doc_id`` and ``body``, the hash of their text, each once."""
    keys = kept.select(F.col("doc_id").alias("_kept_id"), F.col("body").alias("_kept_body"))
    body = F.xxhash64("text")
    found = docs.withColumn("_body", body).join(
        keys, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_body") == F.col("_kept_body")), "left_semi")
    return found.dropDuplicates(["doc_id", "_body"]).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return only(docs, exact_dedup.exact_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return only(docs, near_dedup.near_copies(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with three quarters of all tokens, by the target weights, each at most once."""
    return beside(docs, ("domain", "epoch"), lambda docs: mixing.mix(docs, jobs.domain(), jobs.TARGET, budget_share=0.75))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_FILE))
    return pieces.encode_and_decode(docs, model)


STAGES = [
    ("language", keep_recognised),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the stored tokens."""
    docs = jobs.read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
