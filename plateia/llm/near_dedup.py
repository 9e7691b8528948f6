"""Near-duplicate documents: word shingles, dart min-hash, banded joining.

Documents are near-duplicates when their sets of five-word shingles have a
Jaccard similarity of 0.8 or more; groups are the connected components of these
links.  Signatures of 280 values are cut into 40 bands of 7, and documents that
share a band are candidates, to be compared on their full shingle sets.  A pair at
exactly 0.8 shares no band once in ten thousand times, a closer one far less often.

Groups may be huge, so the pairs inside a band are never written out:

1. Documents with equal signatures are one node (at a similarity of 0.8, that
   happens by chance once in 10^17 pairs).
2. Each node is compared with a few centres, and the links give first components.
3. In the bands that still hold several components, every node outside the
   band's largest component meets the nodes of the other components.  Short
   digests of the signatures rule out most pairs that are no links, wrongly so once
   in ten thousand times at exactly 0.8; the join compares the others in full and
   writes out the links alone.  After that, each two nodes of a band are compared or
   already linked, so the result is that of comparing them all.

Defined cases: a text of fewer than five words has one shingle, of all its words;
texts without words, or missing, are alone.  Rows that repeat an id and its text
are members of one group.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateia.llm import dart_minhash
from plateia.llm.components import component_of
from plateia.session import ensure_checkpoint_dir, ship_with_tasks

WORDS = 5
BANDS, BAND_SIZE = 40, 7
VALUES = BANDS * BAND_SIZE
#: Signatures are also kept as two bits of each value, a bit per plane, in 64-bit words padded with equal bits.
PLANES, PLANE_WORDS = 2, -(-VALUES // 64)
#: Two sets with a similarity of 0.8 agree in about 238 of the 280 two-bit values, with a deviation of 6.
LEAST_AGREEMENT = 214
CENTRES = 8
#: Bytes of text hashed at once, which bounds a task's memory; one longer text is hashed alone.
CHUNK = 2_000_000

ship_with_tasks(__name__)
ship_with_tasks(dart_minhash.__name__)


def text_chunks(batches, keep: list[str]):
    """The ``keep`` columns and the encoded texts of a few rows at a time."""
    for batch in batches:
        texts = [(text or "").encode("utf-8", "replace") for text in batch["text"].to_pylist()]
        part = np.cumsum([len(text) for text in texts]) // CHUNK
        for n in np.unique(part):
            start, end = np.searchsorted(part, [n, n + 1])
            yield [batch[name].slice(start, end - start) for name in keep], texts[start:end]


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, body, node, size, bands, planes``; equal signatures give equal nodes, no words a null node.

    ``size`` is the number of distinct shingles.
    """
    def run(batches):
        for kept, texts in text_chunks(batches, ["doc_id", "body"]):
            hashes, text = dart_minhash.shingles(texts, WORDS)
            found = dart_minhash.signatures(hashes, text, len(texts), VALUES)
            bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for place in range(BAND_SIZE):
                bands = dart_minhash.mixed(bands ^ found[:, place::BAND_SIZE])
            node = np.zeros(len(texts), np.uint64)
            for band in bands.T:
                node = dart_minhash.mixed(node ^ band)
            size = np.bincount((distinct(hashes, text) >> np.uint64(32)).astype(np.int64), minlength=len(texts))
            values = dart_minhash.mixed(found)
            planes = [np.packbits(np.pad(((values >> np.uint64(n)) & np.uint64(1)).astype(np.uint8),
                                         ((0, 0), (0, 64 * PLANE_WORDS - VALUES))), axis=1).view(np.uint64) for n in range(PLANES)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(node.astype(np.int64), mask=size == 0), pa.array(size), lists(bands), lists(np.concatenate(planes, axis=1))],
                ["doc_id", "body", "node", "size", "bands", "planes"])

    return keyed(docs).mapInArrow(run, "doc_id bigint, body bigint, node bigint, size bigint, bands array<bigint>, planes array<bigint>")


def distinct(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The distinct shingles of each text in order: its number in the upper half, 32 bits of the hash in the lower."""
    return np.unique((text.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))


def lists(rows: np.ndarray) -> pa.Array:
    """A list of numbers for each row."""
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.astype(np.int64).ravel())


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("body"), "text")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``node, shingles``: the distinct shingles of ``node, text``, as 32-bit hashes."""
    def run(batches):
        for kept, texts in text_chunks(batches, ["node"]):
            hashes, text = dart_minhash.shingles(texts, WORDS)
            both = distinct(hashes, text)
            ends = np.searchsorted(both >> np.uint64(32), np.arange(len(texts) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(ends, both.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([*kept, sets], ["node", "shingles"])

    return texts.mapInArrow(run, "node bigint, shingles array<int>")


def is_link(first: str, second: str) -> Column:
    """Whether two shingle sets have a similarity of 0.8 or more."""
    # shared / (a + b - shared) >= 4 / 5, in whole numbers
    return 9 * F.size(F.array_intersect(first, second)) >= 4 * (F.size(first) + F.size(second))


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that are links."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(first, "a").join(second, "b").where(is_link("of_a", "of_b")).select("a", "b")


def centre_pairs(members: DataFrame) -> DataFrame:
    """Each node with the centre it shares most bands with, for several choices of the centre of a band."""
    chosen = [F.min_by("node", F.xxhash64(F.lit(turn), "node")) for turn in range(CENTRES)]
    centres = members.groupBy("band").agg(F.array(*chosen).alias("centres"))
    met = members.join(centres, "band").select("node", F.posexplode("centres").alias("turn", "centre")).where("node != centre")
    shared = met.repartition("node").groupBy("node", "turn", "centre").agg(F.count("*").alias("n"))
    pairs = shared.groupBy("node", "turn").agg(F.max(F.struct("n", "centre")).getField("centre").alias("centre"))
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def agreement(first: str, second: str) -> Column:
    """In how many values two signatures agree, going by their planes."""
    differing = F.lit(0)
    for word in range(PLANE_WORDS):
        bits = [F.get(first, F.lit(n)).bitwiseXOR(F.get(second, F.lit(n))) for n in range(word, PLANES * PLANE_WORDS, PLANE_WORDS)]
        differing = differing + F.bit_count(reduce(Column.bitwiseOR, bits))
    return VALUES - differing


def remaining_links(members: DataFrame, nodes: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """The links ``a, b`` between nodes that share a band and lie in different components."""
    placed = (members.join(components, "node", "left")
                     .select("band", "node", F.coalesce("root", "node").alias("root")))
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("roots"))
                  .where("roots > 1").select("band", F.col("most.root").alias("largest")))
    details = nodes.select("node", "size", "bands", "planes").join(sets, "node")
    placed = placed.join(mixed, "band").checkpoint().join(details, "node")
    outside = placed.where("root != largest").select(
        "band", *(F.col(name).alias(f"{name}_a") for name in ("node", "root", *details.columns[1:])))
    apart = (F.col("root") != F.col("root_a")) & ((F.col("root") == F.col("largest")) | (F.col("node_a") < F.col("node")))
    # Sets of a similarity of 0.8 differ by a fifth in size at most.
    sized = 5 * F.least("size", "size_a") >= 4 * F.greatest("size", "size_a")
    # Nodes that share several bands meet in each of them; they are compared in the first.
    first = F.get(F.array_intersect("bands", "bands_a"), F.lit(0)) == F.col("band")
    # The costly tests come last, so that few pairs reach them.
    link = apart & sized & (agreement("planes", "planes_a") >= LEAST_AGREEMENT) & first & is_link("shingles", "shingles_a")
    return (outside.withColumnRenamed("band", "band_a").join(placed, (F.col("band") == F.col("band_a")) & link)
                   .select(F.col("node_a").alias("a"), F.col("node").alias("b")))


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id, body, group_id, group_size, kept``.

    ``group_id`` is the smallest id of the group; its document is the one that stays.
    ``body`` is a hash of the text, which tells apart texts that share an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = sketch(docs).checkpoint()
    nodes = sketched.where(F.col("node").isNotNull())
    distinct = nodes.groupBy("node").agg(F.min(F.struct("doc_id", "body")).alias("first"), F.first("bands").alias("bands"),
                                         F.first("planes").alias("planes"), F.first("size").alias("size"))
    banded = distinct.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = banded.join(shared, "band").checkpoint()
    compared = members.select("node").distinct().join(distinct, "node").select("node", "first.*", "size", "bands", "planes").checkpoint()
    wanted = compared.select("node", F.col("doc_id").alias("first_id"), F.col("body").alias("first_body"))
    texts = keyed(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("body") == F.col("first_body")))
    sets = shingle_sets(texts.select("node", "text")).dropDuplicates(["node"]).checkpoint()
    components = component_of(similar(centre_pairs(members), sets).checkpoint())
    rest = remaining_links(members, compared, components, sets).checkpoint()
    roots = component_of(components.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))

    placed = sketched.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).drop("size", "bands", "planes", "node")
    alone = placed.where("root IS NULL").select("doc_id", "body", F.col("doc_id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size"),
                                                F.lit(True).alias("kept"))
    placed = placed.where("root IS NOT NULL")
    groups = placed.groupBy("root").agg(F.min(F.struct("doc_id", "body")).alias("least"), F.count("*").alias("group_size"))
    return (placed.join(groups, "root")
                  .select("doc_id", "body", F.col("least.doc_id").alias("group_id"), "group_size",
                          F.struct("doc_id", "body").eqNullSafe(F.col("least")).alias("kept")).union(alone))
