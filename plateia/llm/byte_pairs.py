"""Byte-level BPE encoding and decoding.

Spark splits each text by the vocabulary's pattern.  Tasks then work on batches of
words: each distinct word of a batch is merged once, and its tokens take the place of
all its occurrences.  In long words, pairs of neighbours wait in a heap by rank, so that
these take little more time a byte than short ones.

Tasks remember the tokens of the words they used last (``common`` of them) for later
batches; this only saves time.  Texts are not shuffled.

Defined cases: a missing or empty text has no tokens and decodes to no bytes; repeated
rows are encoded each; other columns are ignored.  Characters younger than the Unicode
tables of the Java machine count as symbols when a text is split.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.llm.pieces import chunks
from plateia.session import ship_with_tasks

#: How texts are split before merging; ``(?U)`` makes ``\s`` cover all white space of Unicode.
SPLIT = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a task remembers; longer words, in bytes, are merged with a heap and not remembered.
COMMON, LONG = 200_000, 64

ship_with_tasks(__name__)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of all pieces, from a file of lines ``<piece in base64> <rank>``."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def merge_short(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """What ``merge`` gives; in a short word, a search through all neighbours is faster than a heap."""
    rank, none = ranks.get, inf
    borders = [*range(len(word) + 1)]
    pairs = [rank(word[start:start + 2], none) for start in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) != none:
        at = pairs.index(lowest)
        del pairs[at], borders[at + 1]
        if at < len(pairs):
            pairs[at] = rank(word[borders[at]:borders[at + 2]], none)
        if at:
            pairs[at - 1] = rank(word[borders[at - 1]:borders[at + 1]], none)
    return [ranks[word[start:end]] for start, end in pairwise(borders)]


def merge(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Ids of a word's tokens: the neighbours whose joined bytes rank lowest become one token, until none can."""
    if word in ranks:
        return [ranks[word]]
    if len(word) <= LONG:
        return merge_short(word, ranks)
    size = len(word)
    # By the start of each token: its end (0 where no token starts) and the start of the token before it.
    ends, before = [*range(1, size + 1), 0], [*range(-1, size)]
    pairs = [(ranks[word[start:start + 2]], start, start + 2) for start in range(size - 1) if word[start:start + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue  # one of the two is part of another token by now
        ends[start], ends[middle], before[end] = end, 0, start
        for first, last in ((before[start], end), (start, ends[end])):
            if first >= 0 and last and (rank := ranks.get(word[first:last])) is not None:
                heappush(pairs, (rank, first, last))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encoded(batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int], common: int) -> Iterator[pa.RecordBatch]:
    """``doc_id, token_ids`` of each batch of ``doc_id, words``."""
    kept = lru_cache(common)(lambda word: merge(word, ranks))
    for batch in chunks(batches, lambda batch: pc.multiply(pc.list_value_length(batch["words"]), 2)):
        words = batch["words"]
        distinct = words.flatten().cast(pa.binary()).dictionary_encode()
        ids = pa.array([kept(word) if len(word) <= LONG else merge(word, ranks) for word in distinct.dictionary.to_pylist()],
                       pa.list_(pa.int32())).take(distinct.indices)
        # A text's tokens end where those of its last word do.
        ends = np.append(0, np.cumsum(pc.list_value_length(ids)))[np.append(0, np.cumsum(pc.list_value_length(words)))]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.flatten())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "token_ids"])


def encode(docs: DataFrame, ranks: Mapping[bytes, int], common: int = COMMON) -> DataFrame:
    """``doc_id, token_ids`` of every whole text."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPLIT), F.lit(0))
    return docs.select("doc_id", words.alias("words")).mapInArrow(
        lambda batches: encoded(batches, ranks, common),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """The columns of ``encode`` and ``bytes``, the pieces of all ids joined."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    joined = F.unhex(F.array_join(F.transform("token_ids", lambda rank: F.get(table, rank)), ""))
    return encoded.select("doc_id", "token_ids", joined.alias("bytes"))
