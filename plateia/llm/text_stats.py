"""Word, symbol and repetition counts of whole texts.

Words are runs of characters other than ASCII white space.  A missing text has
no words.  Each text is counted on its own, in memory in proportion to its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plateia.llm.text import ASCII_SPACE
from plateia.session import ship_with_tasks

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

ship_with_tasks(__name__)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words which the text has twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # beyond that, three numbers don't fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    repeated = np.concatenate([order[1:][equal], order[:-1][equal]])
    covered = np.zeros(len(words), bool)
    for place in range(3):
        covered[repeated + place] = True
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, ASCII_SPACE.encode()))
    return (len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def with_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``COUNTS`` of every document."""
    def run(batches):
        for batch in batches:
            counts = np.array([count_text(text) for text in batch["text"].to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), *map(pa.array, counts.T)], [*keep, *COUNTS])

    kept = docs.select(*keep)
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields] + [f"{name} bigint" for name in COUNTS]
    return docs.select(*keep, "text").mapInArrow(run, ", ".join(columns))
