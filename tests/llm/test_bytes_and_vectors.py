"""Byte pairs against tiktoken, and whitening and vector codes against plain numpy, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from plateia.llm import byte_pairs, jobs, vector_codes, whitening
from plateia.llm.vectors import whole_vectors

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))


def odd_texts() -> list[str | None]:
    draw = random.Random(3)
    return [None, "", "it's we'll <|endoftext|>  \n\n c\u0085d e", "日本語のテキストです。" * 9, "🎉👍🏽", "x" * 1500, " " * 300 + "a",
            "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABC", k=1200)), "".join(draw.choices("aeinst", k=900)),
            "".join(chr(draw.randrange(32, 0x3000)) for _ in range(900)), "same words, same words", "same words, same words"]


@pytest.mark.parametrize("common", [1, 1000])
def test_byte_pairs_equal_those_of_tiktoken(spark, ranks, common):
    texts = odd_texts()
    docs = spark.createDataFrame([(n, text, [n], n) for n, text in enumerate(texts)] + [(2, texts[2], None, None)],
                                 "doc_id bigint, text string, token_ids array<int>, word int")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode(byte_pairs.encode(docs, ranks, common), ranks).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_each_distinct_word_is_merged_once(ranks, monkeypatch):
    merged, merge = [], byte_pairs.merge
    monkeypatch.setattr(byte_pairs, "merge", lambda word, ranks: merged.append(word) or merge(word, ranks))
    long = "qxz" * 40
    batch = pa.record_batch({"doc_id": [1, 2, 3], "words": [["zqxj", " zqxj", "zqxj", long], [], [long, "zqxj"]]})
    rows = pa.Table.from_batches(byte_pairs.encoded(iter([batch]), ranks, 10)).to_pylist()
    assert sorted(merged) == sorted([b"zqxj", b" zqxj", long.encode()])
    ids = {word: merge(word.encode(), ranks) for word in ("zqxj", " zqxj", long)}
    assert [row["token_ids"] for row in rows] == [ids["zqxj"] + ids[" zqxj"] + ids["zqxj"] + ids[long], [], ids[long] + ids["zqxj"]]


def test_byte_pair_query_returns_digests_of_each_text(spark, ranks, tmp_path):
    texts = odd_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in jobs.encode_bytes(spark, str(tmp_path)).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row[1:] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((texts[row.doc_id] or "").encode()))


def write_vectors(spark, path, rows) -> str:
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, codes int").coalesce(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def odd_vectors() -> list[tuple]:
    draw = np.random.default_rng(4)
    mixed = draw.normal(size=(300, 16)) @ draw.normal(size=(16, 16)) * 0.2
    rows = [(n + 5, [float(np.float32(x)) for x in vector], [None, 0, 0, 1][n % 4], 1) for n, vector in enumerate(mixed)]
    broken = [(1, None, 0, 1), (2, [None] + [0.5] * 15, 0, 1), (3, [float("nan")] * 16, 0, 1), (4, [float("-inf")] * 16, None, None)]
    return broken + rows + [(900 + n, rows[7][1], 1, None) for n in range(40)]


def complete(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])]


def test_whitening_gives_unit_covariance_and_exact_deviations(spark, tmp_path):
    rows = odd_vectors()
    found = {(row.vec_id, row.component): row for row in jobs.whiten_embeddings(spark, write_vectors(spark, tmp_path, rows)).collect()}
    kept = complete(rows)
    whole = np.floor(np.array([row[1] for row in kept]) * 64).astype(np.int64) + 1_000_000
    n, values = len(whole), np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert set(found) == {(row[0], k) for row in kept for k in range(1, 17)}
    whitened = np.array([[found[row[0], k].whitened for k in range(1, 17)] for row in kept])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(16), atol=1e-8)
    for row, vector in zip(kept, whole):
        assert found[row[0], 1].deviation == sum(int(x) ** 2 for x in n * vector - whole.sum(0))
    assert np.allclose([found[kept[0][0], k].explained for k in range(1, 17)], values / values.sum())


def test_covariance_is_exact_for_numbers_beyond_32_bits(spark):
    rows = [(n, [float(n * 10**7), float(n % 2), 3.0]) for n in range(50)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), "embedding", 64, 5)
    n, base, rest, cov = whitening.covariance(vectors, "embedding")
    assert n == 50 and cov[2, 2] == 0 and cov[1, 1] == 1024
    assert cov[0, 0] == (64 * 10**7) ** 2 * (50**2 - 1) / 12
    assert len(whitening.fit(vectors, "embedding").explained) < 3


def plain_codes(whole: np.ndarray, keys: list[int], parts: int = 8, entries: int = 16, rounds: int = 6):
    split = whole.reshape(len(whole), parts, -1)
    book = split[np.argsort(keys, kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for n in range(rounds + 1):
        far = ((split[:, :, None] - book[None]) ** 2).sum(-1)
        codes = far.argmin(2)
        for part, entry in np.ndindex(*book.shape[:2]):
            mine = split[codes[:, part] == entry, part]
            if n < rounds and len(mine):
                book[part, entry] = mine.sum(0) // len(mine)
    return codes, far.min(2).sum(1), book


@pytest.mark.parametrize("count", [None, 9])
def test_vector_codes_equal_plain_rounds(spark, tmp_path, count):
    rows = odd_vectors()[:count]
    found = {row.vec_id: row for row in jobs.compress_embeddings(spark, write_vectors(spark, tmp_path, rows)).collect()}
    kept = complete(rows)
    codes, errors, book = plain_codes(np.floor(np.array([row[1] for row in kept]) * 4096).astype(np.int64), [row[0] for row in kept])
    by_label: dict = {}
    for row, error in zip(kept, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + int(error)
    digest = hashlib.sha256(",".join(map(str, book.ravel())).encode()).hexdigest()
    assert {key: row[1:] for key, row in found.items()} == {
        row[0]: ("".join(f"{code:02x}" for code in mine), int(error), by_label[row[2]], digest)
        for row, mine, error in zip(kept, codes, errors)}


def test_bounds_spare_most_distances():
    """Shifted bounds settle a part only if its entry cannot have changed, and net ways are shorter than summed ones."""
    there, back = np.zeros((1, 2, 2), np.int64), np.array([[[9, 0], [0, 0]]])
    own, others = vector_codes.ways([there, back, there])
    assert own[0].tolist() == [[0, 0]] and own[1].tolist() == [[9, 0]] and others[1].tolist() == [[0, 9]]


def test_empty_tables_give_empty_results(spark, ranks, tmp_path):
    path = write_vectors(spark, tmp_path, [(1, None, 1, 1)])
    assert jobs.whiten_embeddings(spark, path).count() == jobs.compress_embeddings(spark, path).count() == 0
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_pairs.decode(byte_pairs.encode(none, ranks), ranks).count() == 0
