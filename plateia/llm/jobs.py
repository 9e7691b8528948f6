"""The corpus operators over the stored tables of a folder.

Each job takes ``(spark, data_dir)``, applies one operator with its production
parameters to a whole table, and returns the full result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.llm import (byte_pairs, exact_dedup, language_id, licenses, line_dedup, mixing, near_dedup, pieces, quality,
                         secret_scan, vector_codes, warc, whitening)
from plateia.llm.text import deal
from plateia.llm.vectors import whole_vectors
from plateia.session import table_path, work_path

MODEL_FILE = "piece_bpe_32k.model"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archive holds."""
    path = work_path(spark, "web-archive")
    warc.write_archive(spark.read.parquet(table_path(data_dir, "pages")), path)
    return warc.read_index(spark, path)


def drop_shared_lines(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Remove lines of 40 code points or more that at least 5 documents share."""
    docs = read_documents(spark, data_dir)
    runs = line_dedup.LineRuns(spark, work_path(spark, "line-runs"))
    for batch in deal(docs, "doc_id", batches):
        runs.add(batch, min_chars=40)
    cleaned = line_dedup.drop_shared_lines(docs, runs, min_docs=5, min_chars=40)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are equal but for white space, and name the one that stays."""
    return exact_dedup.exact_copies(read_documents(spark, data_dir)).drop("body")


def encode_texts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every text with a SentencePiece model, and decode it again from the ids.

    ``model`` is a model file; by default, that of the folder TOKENIZER_DIR names.
    """
    vocabulary = pieces.read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    decoded = pieces.encode_and_decode(read_documents(spark, data_dir), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of the documents is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    languages, weights = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), languages, weights)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repetitions, and reject junk and outliers."""
    judged = quality.judge(read_documents(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles, and name the one that stays."""
    return near_dedup.near_copies(read_documents(spark, data_dir)).drop("body")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every text: counts per pattern, and all spans as ``kind:start:end``."""
    docs = read_documents(spark, data_dir)
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("found", lambda x: x.kind == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
                        F.sha2(listed(F.filter("found", lambda x: x.kind != secret_scan.LEARNED)), 256).alias("base_sha256"),
                        listed("found").alias("spans"))


def domain() -> Column:
    """Sources with one digit in their name are crawled, the others are collections."""
    return F.when(F.col("source").rlike("^src[0-9]$"), "crawl").otherwise("collection")


#: Target weights; sources share their language's budget evenly, and all other languages, and texts without one, have 0.05 together.
TARGET = {"domain": {"crawl": 0.5, "collection": 0.5}, "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15, mixing.OTHERS: 0.05}}


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents by the target weights, for half as many tokens as there are, in up to two epochs."""
    mixed = mixing.mix(read_documents(spark, data_dir), domain(), TARGET, budget_share=0.5, epochs=2)
    return mixed.select("doc_id", domain().alias("domain"), "lang", "source", "epoch")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in every text."""
    found = licenses.find_licenses(read_documents(spark, data_dir))
    return found.select("doc_id", F.size("notices").alias("n_notices"), "notices")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all complete embeddings; one row per vector and component."""
    vectors = whole_vectors(read_embeddings(spark, data_dir).select("vec_id", "embedding"), "embedding", 64, 1_000_000)
    fitted = whitening.fit(vectors, "embedding", most=32)
    found = whitening.whiten(vectors, "embedding", fitted)
    explained = F.lit([float(share) for share in fitted.explained]).cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
                 .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"),
                         F.col("deviation").cast("bigint").alias("deviation"), "whitened",
                         F.get(explained, F.col("place")).alias("explained"),
                         F.lit(fitted.identity_error).alias("identity_error")))


def encode_bytes(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every text by byte pairs and decode it again; returns token counts and digests.

    ``ranks`` is a file of ranked pieces; by default, that of the folder TOKENIZER_DIR names.
    """
    vocabulary = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = byte_pairs.decode(byte_pairs.encode(read_documents(spark, data_dir), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all complete embeddings to eight codes of four bits, with the errors that this makes."""
    vectors = whole_vectors(read_embeddings(spark, data_dir).select("vec_id", "label", "embedding"), "embedding", 4096)
    coded, books = vector_codes.compress(vectors, "embedding")
    coded = coded.select("vec_id", "label", "codes", F.col("error").cast("bigint").alias("error"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
                 .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
