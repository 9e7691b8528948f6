"""SentencePiece encoding and decoding with shared-prefix Viterbi.

A batch of texts is normalised and cut into marked words: a run of word marks and
the characters up to the next mark, and at signs if no piece has both signs and
letters, so that fewer words are distinct.  The distinct words are sorted, which lays
them out as the depth-first traversal of their trie: each word continues from
the forward states of the prefix it shares with the word before.

Unigram models keep the best score of every prefix.  In merge (BPE) models the
encoding of a prefix is unique, and so is its last piece: the piece that, after
the last piece of the remaining prefix, stays apart when both are merged by the
model's rules.  The forward state is then that piece, and ids equal those of
step-by-step merging.  Characters outside the vocabulary become their bytes, or
the unknown piece if the model has no byte pieces.

Defined cases: a missing text has no tokens and decodes to an empty text.
Decoding gives back the normalised text: a model that only marks spaces restores
every text, except that the mark character itself (U+2581) comes back as a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from plateia.session import ship_with_tasks

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: A finer cut, also between letters or digits and other signs, raised digits among them.
RUN = re.compile(rf"{MARK}*[^\W_¹²³]+|{MARK}*(?:[^\w{MARK}]|[_¹²³])+|{MARK}+")
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Text or ids in bytes that a task works on at once; a longer text is a chunk of its own.
CHUNK = 1 << 20
#: Encoded words, their characters, and pairs of pieces kept between the chunks of a task.
KEPT_WORDS, KEPT_CHARACTERS, KEPT_PAIRS = 250_000, 4_000_000, 400_000

ship_with_tasks(__name__)


class Pieces:
    """A SentencePiece model, read from the bytes of its file."""

    def __init__(self, model: bytes):
        self.model = model

    def __reduce__(self):
        return Pieces, (self.model,)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def proto(self):
        return sentencepiece_model_pb2.ModelProto.FromString(self.model)

    @cached_property
    def ids(self) -> dict[str, int]:
        """Ids of the pieces that text can match, without control and byte pieces."""
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        found = {p.piece: n for n, p in enumerate(self.proto.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in found):
            raise ValueError("the model has pieces that reach over the start of a word")
        return found

    @cached_property
    def scores(self) -> dict[str, float]:
        return {piece: self.proto.pieces[n].score for piece, n in self.ids.items()}

    @cached_property
    def reach(self) -> dict[str, int]:
        """Length of the longest piece that ends with given three characters, if that is over 2."""
        found: dict[str, int] = {}
        for piece in self.ids:
            if len(piece) > 2:
                found[piece[-3:]] = max(len(piece), found.get(piece[-3:], 3))
        return found

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    @cached_property
    def merges(self) -> bool:
        return self.proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE

    @cached_property
    def word(self) -> re.Pattern:
        """The finest cut that no piece of a merge model reaches over."""
        return RUN if self.merges and all(len(RUN.findall(p)) == 1 for p in self.ids) else WORD

    @cached_property
    def _apart(self) -> dict[tuple[str, str], bool]:
        return {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends with exactly these two."""
        if (left, right) not in self._apart:
            parts, scores = list(left + right), self.scores
            while not (left and left + right in scores):
                pairs = [(scores[p], -n) for n, p in enumerate(map(str.__add__, parts, parts[1:])) if p in scores]
                if not pairs:
                    break
                at = -max(pairs)[1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._apart[left, right] = parts == [left, right] or parts == [right]
        return self._apart[left, right]

    def extend_merged(self, word: str, known: list[str]) -> None:
        """Add the last piece of every longer prefix of the word."""
        scores, reach, apart = self.scores, self.reach, self._apart
        for end in range(len(known), len(word) + 1):
            for start in range(max(0, end - reach.get(word[max(0, end - 3):end], 2)), end):
                piece = word[start:end]
                if piece in scores:
                    fits = apart.get((known[start], piece))
                    if fits or fits is None and self.stay_apart(known[start], piece):
                        break
            known.append(piece)

    def extend_scored(self, word: str, known: list[str], totals: list[float]) -> None:
        """Add the last piece on the best path to every longer prefix of the word."""
        scores, reach, unknown = self.scores, self.reach, self.unknown_score
        del totals[len(known):]
        for end in range(len(known), len(word) + 1):
            best = (totals[end - 1] + scores.get(word[end - 1], unknown), 1 - end)
            for start in range(max(0, end - reach.get(word[max(0, end - 3):end], 2)), end - 1):
                if word[start:end] in scores:
                    best = max(best, (totals[start] + scores[word[start:end]], -start))  # of equal scores, the longest piece
            totals.append(best[0])
            known.append(word[-best[1]:end])

    def encode_sorted(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word as 32-bit numbers; the words are sorted and distinct."""
        before, known, totals, ids = "", [""], [0.0], self.ids
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del known[shared + 1:]
            if self.merges:
                self.extend_merged(word, known)
            else:
                self.extend_scored(word, known, totals)
            found, end = [], len(word)
            while end:
                found.append(known[end])
                end -= len(known[end])
            found.reverse()
            try:
                yield array("i", [ids[piece] for piece in found]).tobytes()
            except KeyError:
                yield array("i", chain.from_iterable(map(self.piece_ids, found))).tobytes()
            before = word

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        if piece in self.ids:
            return (self.ids[piece],)
        if self.proto.trainer_spec.byte_fallback:
            return tuple(self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode())
        return (self.processor.unk_id(),)

    def encode(self, texts: list[str], cache: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of each text; ``cache`` holds words that are encoded already."""
        cut = [self.word.findall(self.processor.normalize(text)) for text in texts]
        new = sorted(set(chain.from_iterable(cut)).difference(cache))
        cache.update(zip(new, self.encode_sorted(new)))
        found = [np.frombuffer(b"".join(map(cache.__getitem__, words)), np.int32) for words in cut]
        if self.proto.trainer_spec.byte_fallback:
            return found
        unknown = self.processor.unk_id()  # unknown characters in a row make one token
        return [ids[(ids != unknown) | (np.append(-1, ids[:-1]) != unknown)] if len(ids) else ids for ids in found]

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The bytes each id stands for; control pieces stand for none."""
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        none = (kind.CONTROL,)
        return [bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else b"" if p.type in none
                else self.proto.trainer_spec.unk_surface.encode() if p.type == kind.UNKNOWN
                else p.piece.replace(MARK, " ").encode() for p in self.proto.pieces]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.proto.normalizer_spec.add_dummy_prefix and text[:1] == " " else text


def read_model(path: str) -> Pieces:
    """Load a model file from a folder of the machine that starts the job."""
    with open(path, "rb") as file:
        return Pieces(file.read())


def chunks(batches: Iterator[pa.RecordBatch], size: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``CHUNK`` bytes, by the ``size`` of each row."""
    for batch in batches:
        part = np.cumsum(size(batch).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // CHUNK
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(part)]):
            yield batch.slice(start, end - start)


def encoded(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """``doc_id, token_ids`` of each batch of ``doc_id, text``."""
    cache: dict[str, bytes] = {}
    for batch in chunks(batches, lambda batch: pc.binary_length(batch["text"])):
        if len(cache) > KEPT_WORDS or sum(map(len, cache)) > KEPT_CHARACTERS:
            cache.clear()
        if len(pieces._apart) > KEPT_PAIRS:
            pieces._apart.clear()
        found = pieces.encode([text or "" for text in batch["text"].to_pylist()], cache)
        ends = np.fromiter(accumulate(map(len, found), initial=0), np.int32, len(found) + 1)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "token_ids"])


def decoded(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """The columns of each encoded batch and ``text``."""
    for batch in chunks(batches, lambda batch: pc.multiply(pc.list_value_length(batch["token_ids"]), 4)):
        ids = batch["token_ids"]
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        texts = [pieces.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])


def _columns(docs: DataFrame, *others: str) -> str:
    return ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *others])


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, token_ids`` of every whole text."""
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encoded(batches, pieces), _columns(docs, "token_ids array<int>"))


def decode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """The columns of ``encode`` and ``text``, restored from the ids."""
    return docs.select("doc_id", "token_ids").mapInArrow(
        lambda batches: decoded(batches, pieces), _columns(docs, "token_ids array<int>", "text string"))


def encode_and_decode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``decode`` of ``encode``, in one Python process for each task instead of two."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decoded(encoded(batches, pieces), pieces), _columns(docs, "token_ids array<int>", "text string"))
