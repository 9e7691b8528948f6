"""Exact deduplication against immutable snapshots.

Texts are equal when they are identical after all ASCII white space is deleted.
Documents arrive in batches.  The copies inside a batch are grouped first.  The
distinct digests of all earlier batches form a snapshot that never changes, with
one static binary fuse filter per bucket of digests.  The filters screen the
incoming digests: what they reject is new for certain, and only what they accept
is joined with the exact buckets, where digest and length are compared in full.

Of equal texts, the row with the most code points in its original text stays,
then the one with the smallest id.

Defined cases: a missing text counts as empty; rows with equal ids are separate
members of their group, and all rows that carry the id of the kept one are kept;
a missing id loses against any other.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateia.llm import binary_fuse
from plateia.llm.text import deal, without_spaces
from plateia.session import ensure_checkpoint_dir, ship_with_tasks

#: Digests that share one filter; about 1.2 bytes each.
BUCKET_KEYS = 100_000

ship_with_tasks(__name__)
ship_with_tasks(binary_fuse.__name__)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, body, digest, size, chars``: hash of the text, digest and length once normalised, and its code points."""
    bare = without_spaces(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", F.xxhash64("text").alias("body"), F.unhex(F.sha2(bare, 256)).alias("digest"), F.octet_length(bare).alias("size"),
                       F.char_length(F.coalesce("text", F.lit(""))).alias("chars"))


def best(rank: Column) -> Column:
    """The member that stays: the one with the largest rank."""
    return F.max(rank).alias("best")


def groups_of(rows: DataFrame) -> DataFrame:
    """Distinct texts of a batch: ``digest, size, best, members``."""
    rank = F.struct("chars", (-F.col("doc_id")).alias("minus_id"))
    return rows.groupBy("digest", "size").agg(best(rank), F.count("*").alias("members"))


def in_buckets(groups: DataFrame, buckets: int) -> DataFrame:
    """``bucket, key`` beside the columns of ``groups``; the key is the digest's first 64 bits."""
    key = F.conv(F.hex(F.substring("digest", 2, 7)), 16, 10).cast("bigint")
    return groups.withColumns({"key": key, "bucket": F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")})


def filters_of(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot: ``bucket, stored``."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        stored = binary_fuse.build(rows["key"].to_numpy(np.int64).astype(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"][:1], "stored": [stored]})

    return (in_buckets(snapshot, buckets).select("bucket", "key").groupBy("bucket")
            .applyInPandas(build, "bucket int, stored binary"))


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming groups with ``maybe``: false where the snapshot lacks the digest for certain."""
    def ask(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        keys = rows.pop("key").to_numpy(np.int64).astype(np.uint64)
        maybe = binary_fuse.contains(found["stored"][0], keys) if len(found) else np.zeros(len(keys), bool)
        return rows.drop(columns="bucket").assign(maybe=maybe)

    flat = in_buckets(incoming.select("digest", "size", "best.*", "members"), buckets)
    asked = (flat.groupBy("bucket").cogroup(filters.groupBy("bucket"))
                 .applyInPandas(ask, "digest binary, size int, chars int, minus_id bigint, members bigint, maybe boolean"))
    return asked.select("digest", "size", F.struct("chars", "minus_id").alias("best"), "members", "maybe")


def add_batch(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """The next snapshot: the groups of both, those with equal texts joined into one."""
    buckets = 1 + max(snapshot.count(), incoming.count()) // BUCKET_KEYS
    screened = screen(incoming, filters_of(snapshot, buckets), buckets).checkpoint()
    new = screened.where(~F.col("maybe")).drop("maybe")
    positive = screened.where("maybe").select("digest", "size", F.col("best").alias("_best"), F.col("members").alias("_members"))
    met = (snapshot.join(positive, ["digest", "size"], "full_outer")
                   .select("digest", "size", F.greatest("best", "_best").alias("best"),
                           (F.coalesce("members", F.lit(0)) + F.coalesce("_members", F.lit(0))).alias("members")))
    return new.unionByName(met)


def exact_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """The group of every document: ``doc_id, keep_id, group_size, kept, text_sha256, body``."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = digests(docs).checkpoint()
    first, *later = deal(rows, "doc_id", batches)
    snapshot = groups_of(first).checkpoint()
    for batch in later:
        snapshot = add_batch(snapshot, groups_of(batch).checkpoint()).checkpoint()
    keep_id = -F.col("best.minus_id")
    return (rows.join(snapshot, ["digest", "size"])
                .select("doc_id", keep_id.alias("keep_id"), F.col("members").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "body"))
