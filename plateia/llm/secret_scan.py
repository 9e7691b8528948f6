"""Secrets in texts: fixed patterns, and a character network for what they miss.

Three patterns find assignments to names like ``password``, cloud access keys and
long hexadecimal strings.  Every other token that could be a secret is scored with
its surrounding text by a convolutional network, in overlapping windows of which the
most suspicious counts.  Plain words under 16 characters are not scored.  The network learns from all documents: what
the patterns find, with key names masked in half of the cases so that it must judge
the value itself, against tokens that they leave.  On a quarter of these examples,
kept apart, its scores are calibrated to probabilities, and its threshold is the
highest that still finds 99 in 100.

Defined cases: a missing or empty text has no secrets; without findings of either
label to learn from, only the patterns apply.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.llm import char_network
from plateia.session import ship_with_tasks, work_path

#: Patterns by kind, in the order in which spans with one start are listed, each with the group and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
LEARNED = "learned"
KINDS = (*PATTERNS, LEARNED)
#: A token that may be a secret: 16 characters or more, or 8 or more that mix letters with digits or change to capitals within.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?:[A-Za-z0-9+/_.=-]{16,}|(?=[A-Za-z0-9+/_.=-]{8})"
                       r"(?=[A-Za-z0-9+/_.=-]*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]))[A-Za-z0-9+/_.=-]+)")
#: Characters that a window shows before its place, and the step between the windows of a token.
BEFORE, STEP = 20, 22
#: Examples of either label below which nothing is learned, and that a cell should have.
LEAST_EXAMPLES, LEAST_IN_CELL = 20, 1000

ship_with_tasks(__name__)
ship_with_tasks(char_network.__name__)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of what the patterns find, by start and kind."""
    return sorted((m.start(), number, m.end()) for number, (pattern, group, least) in enumerate(PATTERNS.values())
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Tokens that may be secrets and overlap no span."""
    found, n = [], 0
    for m in CANDIDATE.finditer(text):
        while n < len(spans) and spans[n][2] <= m.start():
            n += 1
        if n == len(spans) or spans[n][0] >= m.end():
            found.append(m.span())
    return found


def window(text: str, start: int) -> str:
    """The characters around a place in a token."""
    return text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:start + char_network.WIDTH - BEFORE]


def windows_of(text: str, start: int, end: int) -> list[str]:
    """Overlapping windows from before a token to the text after it."""
    return [window(text, place) for place in range(start, max(start + 1, end - 2), STEP)]


def examples(docs: DataFrame) -> DataFrame:
    """Different windows ``seen`` of all texts, each with its ``label`` (1 for a secret)."""
    def run(batches):
        for batch in batches:
            windows, labels = [], []
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text or "")
                for start, number, end in spans:
                    value = end - len(PATTERNS["assign"][0].match(text, start)[2]) if number == 0 else start
                    seen, *others = windows_of(text, value, end)
                    windows += ["\0" * BEFORE + seen[BEFORE:] if value % 2 else seen, *others]
                    labels += [1] * (1 + len(others))
                for start, end in {*candidates(text or "", spans), *(m.span() for m in re.finditer(r"\S{12,}", text or ""))}:
                    if not any(a < end and start < b for a, _, b in spans):
                        seen = windows_of(text, start, end)
                        windows += seen
                        labels += [0] * len(seen)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(labels, pa.int32())], ["seen", "label"])

    return docs.select("text").mapInArrow(run, "seen string, label int").distinct()


class Detector:
    """A trained network with its calibration and threshold."""

    def __init__(self, windows: list[str], labels: np.ndarray, recall: float):
        codes = char_network.encode(windows)
        apart = np.arange(len(labels)) % 4 == 0
        self.network = char_network.Network()
        self.network.fit(codes[~apart], labels[~apart])
        self.calibrate(self.network.logits(codes[apart]), labels[apart], np.ones(apart.sum()), recall)

    @classmethod
    def of(cls, network: char_network.Network, logits: np.ndarray, truth: np.ndarray, counts: np.ndarray, recall: float) -> Detector:
        """A detector from a trained network and how often it gave which score to either label."""
        made = cls.__new__(cls)
        made.network = network
        made.calibrate(logits, truth, counts, recall)
        return made

    def calibrate(self, logits: np.ndarray, truth: np.ndarray, counts: np.ndarray, recall: float) -> None:
        self.scale, self.shift = 1.0, 0.0
        for _ in range(500):  # logistic calibration by gradient steps
            off = (self.probability(logits) - truth) * counts / counts.sum()
            self.scale -= 0.05 * float((off * logits).sum())
            self.shift -= 0.05 * float(off.sum())
        secrets = np.flatnonzero(truth == 1)
        order = secrets[np.argsort(self.probability(logits[secrets]), kind="stable")]
        missed = np.cumsum(counts[order])
        place = np.searchsorted(missed, (1 - recall) * (missed[-1] - 1), side="right")
        self.threshold = float(self.probability(logits[order[place:place + 1]])[0])

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -50, 50)))

    def secret(self, windows: list[str]) -> np.ndarray:
        return self.probability(self.network.logits(char_network.encode(windows))) >= self.threshold


def fit(cells: DataFrame, passes: int) -> char_network.Network:
    """A network trained on all cells of examples, some in each pass.

    In a pass, each cell trains the network on its own, and the mean of the weights goes on.
    """
    network = char_network.Network()
    for turn in range(passes):
        start = network.weights

        def run(table):
            table = table.sort_by([("seen", "ascending"), ("label", "ascending")])
            labels, own = table["label"].to_numpy(), char_network.Network()
            own.weights = {k: w.copy() for k, w in start.items()}
            if 0 < labels.sum() < len(labels):
                own.fit(char_network.encode(table["seen"].to_pylist()), labels, rounds=400 // passes)
            flat = np.concatenate([w.ravel() for w in own.weights.values()])
            return pa.table({"place": np.arange(len(flat)), "weight": flat})

        trained = cells.where(F.col("cell") % passes == turn).groupBy("cell").applyInArrow(run, "place long, weight double")
        mean = F.avg(F.col("weight").cast("decimal(24,12)")).cast("double")  # decimals add up alike in any order
        flat = np.array([row["mean"] for row in trained.groupBy("place").agg(mean.alias("mean")).orderBy("place").collect()])
        ends = np.cumsum([w.size for w in network.weights.values()])[:-1]
        network.weights = {k: part.reshape(w.shape) for (k, w), part in zip(network.weights.items(), np.split(flat, ends))}
    return network


def train(docs: DataFrame, recall: float = 0.99, cell_size: int = 12_500, passes: int = 4) -> Detector | None:
    """A detector that learned from all of these documents, or None if they have too few examples.

    Examples are dealt into cells of about ``cell_size``; those of a label with few are in several cells.
    """
    path = work_path(docs.sparkSession, "secret-examples")
    examples(docs).withColumn("draw", F.pmod(F.xxhash64("seen"), F.lit(1 << 40))).write.parquet(path)
    stored = docs.sparkSession.read.schema("seen string, label int, draw long").parquet(path)
    counts = {row["label"]: row["count"] for row in stored.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < LEAST_EXAMPLES:
        return None
    n_cells = passes * -(-sum(counts.values()) // (passes * cell_size))
    copies = [min(n_cells, -(-LEAST_IN_CELL * n_cells // counts[label])) for label in (0, 1)]
    apart = F.col("draw") % 4 == 0
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1))
    dealt = stored.where(~apart).select("seen", "label", "draw", copy.alias("copy"))
    cell = (F.floor(F.col("draw") / 4) + F.col("copy")) % n_cells
    network = fit(dealt.select("seen", "label", cell.alias("cell")).repartition(n_cells, "cell"), passes)

    def score(batches):
        for batch in batches:
            logits = np.floor(network.logits(char_network.encode(batch["seen"].to_pylist())) * 100) / 100
            yield pa.RecordBatch.from_arrays([pa.array(logits, pa.float64()), batch["label"]], ["logit", "label"])

    scored = (stored.where(apart).select("seen", "label").mapInArrow(score, "logit double, label int")
                    .groupBy("logit", "label").count().orderBy("logit", "label").collect())
    logits, truth, found = (np.array([row[n] for row in scored], float) for n in range(3))
    return Detector.of(network, logits, truth, found, recall) if (truth == 1).any() else None


def find_secrets(docs: DataFrame, detector: Detector | None) -> DataFrame:
    """``doc_id`` and ``found`` of every document: kind, start and end (code points), by start and kind."""
    def run(batches):
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            spans = [pattern_spans(text) for text in texts]
            open_tokens = [(n, start, end) for n, text in enumerate(texts) for start, end in candidates(text, spans[n])]
            if detector and open_tokens:
                seen = [windows_of(texts[n], start, end) for n, start, end in open_tokens]
                judged = detector.secret([one for windows in seen for one in windows])
                firsts = np.cumsum([0, *map(len, seen[:-1])])
                for (n, start, end), secret in zip(open_tokens, np.logical_or.reduceat(judged, firsts)):
                    if secret:
                        spans[n].append((start, len(PATTERNS), end))
            found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(own)] for own in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind_of)], ["doc_id", "found"])

    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "found array<struct<kind:string,start:bigint,end:bigint>>")
