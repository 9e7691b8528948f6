"""Language identification with multinomial naive Bayes over character n-grams.

Runs of characters that are no letters count as one space, letters count in lower
case, and each n-gram of one to three characters falls into one of a fixed number
of hash buckets.  The model is a matrix of log probabilities, one row per bucket
and one column per language, which goes to the tasks that score whole texts.

The model is fitted on a sample: about ``docs_per_language`` whole texts of each
of the ``max_languages`` most frequent languages.  This bounds its size and the
work of fitting it; scoring covers every document.

Defined cases: texts that are missing or have no letter are ``und`` with score 0;
so is every text if there is nothing to learn from.  Of languages that fit equally
well, the first by name wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from plateia.session import ship_with_tasks

BUCKET_BITS = 15
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Characters hashed at once, which bounds the memory that a long text takes.
CHUNK = 1_000_000
#: n-grams overlap and repeat; a text counts as evidence of at most this many.
INDEPENDENT_GRAMS = 60

ship_with_tasks(__name__)


def gram_chunks(text: str | None):
    """Bucket numbers of the n-grams of a text, in chunks; nothing for a text without letters."""
    letters = NOT_LETTERS.sub(" ", f" {text or ''} ".lower())
    if not any(map(str.isalpha, letters)):
        return
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), CHUNK):
        part = codes[start:start + CHUNK + 2]
        grams, hashed = [], np.zeros(len(part), np.uint32)
        for order in range(3):
            hashed = (hashed[:len(part) - order] + part[order:]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            grams.append(hashed >> np.uint32(32 - BUCKET_BITS))
        yield np.concatenate(grams)


def sample_of_languages(labelled: DataFrame, docs_per_language: int, max_languages: int) -> tuple[list[str], DataFrame]:
    """The languages to learn, and about as many documents of each."""
    counted = labelled.where(F.col("lang").isNotNull()).groupBy("lang").count()
    found = sorted((r["lang"], r["count"]) for r in counted.orderBy(F.desc("count"), "lang").limit(max_languages).collect())
    share: Column = F.lit(0.0)
    for lang, count in found:
        share = F.when(F.col("lang") == lang, min(1.0, docs_per_language / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return [lang for lang, _ in found], labelled.where(draw < share)


def fit(labelled: DataFrame, docs_per_language: int = 2000, max_languages: int = 100) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities, from the columns ``doc_id, text, lang``."""
    def count(batches):
        for batch in batches:
            seen: dict[str, np.ndarray] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                for grams in gram_chunks(text):
                    seen[lang] = seen.get(lang, 0) + np.bincount(grams, minlength=1 << BUCKET_BITS)
            for lang, counts in seen.items():
                bucket = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(bucket), "bucket": bucket, "n": counts[bucket]})

    languages, sample = sample_of_languages(labelled.select("doc_id", "text", "lang"), docs_per_language, max_languages)
    counts = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    if languages:
        grams = sample.select("text", "lang").mapInArrow(count, "lang string, bucket bigint, n bigint")
        table = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()  # languages times buckets at most
        column = {lang: n for n, lang in enumerate(languages)}
        counts[table["bucket"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def best(text: str | None) -> tuple[str, float]:
        total, n = np.zeros(len(languages)), 0
        for grams in gram_chunks(text):
            total += shared.value[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        if not n or not languages:
            return UNDETERMINED, 0.0
        total *= min(1.0, INDEPENDENT_GRAMS / n)
        likely = np.exp(total - total.max())
        return languages[int(total.argmax())], float(likely.max() / likely.sum())

    def run(batches):
        for batch in batches:
            found = [best(text) for text in batch["text"].to_pylist()]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                                            StructField("score", DoubleType())]))
