"""Removal of lines that many documents share.

The lines seen so far are kept as sorted runs on levels, as in a log-structured
merge tree: every batch of documents adds one run to level 0, and as soon as a
level holds ``fanout`` runs they are merged into one run of the next level.  A
run has one row per distinct line: its hash, in how many documents it was found
and the largest id among them.  After the last batch, all documents are cleaned by
one anti-join of their lines with the runs.

Lines are compared by key: ASCII white space stripped at both ends, A-Z in lower
case.  Only keys of at least ``min_chars`` code points count.  A key found in at
least ``min_docs`` documents loses all its lines, except in the document with
the largest id.  128-bit hashes stand for keys.

Defined cases: a missing or empty text is one empty line; each row counts as a
document, so repeated rows count repeatedly, and rows with the largest id all
keep the line; rows without an id keep no shared line unless all its documents
lack an id.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.llm.text import ASCII_SPACE, lower_ascii

NO_ID = -(2 ** 63)


def split_lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def row_key() -> list[Column]:
    """Id and text hash: rows that agree in both are the same document, others with one id are not."""
    return [F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("body")]


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Lines that can be dropped: ``id, body, place, line``, with hashes of the text and of the line."""
    key = F.btrim("raw", F.lit(ASCII_SPACE))
    return (docs.select(*row_key(), F.posexplode(split_lines("text")).alias("place", "raw"))
                .where(F.char_length(key) >= min_chars)
                .select("id", "body", "place", F.unhex(F.md5(lower_ascii(key))).alias("line")))


def merge(runs: list[DataFrame]) -> DataFrame:
    """One sorted run out of several."""
    return (reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
            .sortWithinPartitions("line"))


class LineRuns:
    """The levelled runs below a folder; ``levels[n]`` lists the run folders of level n."""

    def __init__(self, spark: SparkSession, path: str, fanout: int = 4):
        self.spark, self.path, self.fanout = spark, path, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        out = f"{self.path}/level={level}/run={self.written}"
        self.written += 1
        run.write.parquet(out)
        self.levels[level].append(out)

    def add(self, docs: DataFrame, min_chars: int) -> None:
        """Add the lines of a batch as a run of its own, and merge the levels that are full."""
        # A line that stands in a document twice counts once; both rows stand in one task, so this needs no shuffle.
        once = (F.array_distinct(F.transform(F.filter(
            F.transform(split_lines("text"), lambda raw: F.btrim(raw, F.lit(ASCII_SPACE))),
            lambda key: F.char_length(key) >= min_chars), lambda key: F.unhex(F.md5(lower_ascii(key))))))
        lines = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.explode(once).alias("line"))
        self._write(lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("last"))
                         .sortWithinPartitions("line"), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._write(merge([self.spark.read.parquet(run) for run in full]), level + 1)
            level += 1

    def shared(self, min_docs: int) -> DataFrame:
        """Lines of at least ``min_docs`` documents, over all runs."""
        runs = [self.spark.read.parquet(run) for level in self.levels for run in level]
        return (runs[0] if len(runs) == 1 else merge(runs)).where(F.col("docs") >= min_docs)


def drop_shared_lines(docs: DataFrame, runs: LineRuns, min_docs: int, min_chars: int) -> DataFrame:
    """Documents without the lines that the runs hold as shared: ``doc_id, text, n_lines, n_dropped``."""
    shared = runs.shared(min_docs).select("line", "last")
    lines = long_lines(docs, min_chars)
    kept = lines.join(shared, (lines.line == shared.line) & (lines.id < shared["last"]), "left_anti")
    # Repeated rows of a document give equal places, so a set of them serves each row.
    places = kept.groupBy("id", "body").agg(F.collect_set("place").alias("long_places"))
    short = F.filter(F.transform(split_lines("text"), lambda raw, n: F.when(
        F.char_length(F.btrim(raw, F.lit(ASCII_SPACE))) < min_chars, n)), lambda n: n.isNotNull())
    joined = (docs.select("doc_id", "text", *row_key()).join(places, ["id", "body"], "left")
                  .select("doc_id", "text", F.array_sort(F.concat(
                      short, F.coalesce("long_places", F.array().cast("array<int>")))).alias("stay")))
    # The one-element array binds the split lines, so that they are not split again for every line.
    text = F.transform(F.array(split_lines("text")), lambda lines: F.array_join(
        F.transform("stay", lambda n: F.get(lines, n)), "\n"))[0]
    n_lines = F.size(split_lines("text")).cast("bigint")
    return joined.select("doc_id", text.alias("text"), n_lines.alias("n_lines"),
                         (n_lines - F.size("stay")).alias("n_dropped"))
