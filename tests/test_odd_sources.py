"""Damaged and unusual sources, made up for these tests: each one is reported, none stops the others."""

from __future__ import annotations

import io
import zipfile

import pytest

from plateia.functions.columns import is_json_object, is_readable_start
from plateia.operators import facets, rankings
from plateia.plans import ingest, typed_sources
from plateia.sources import json_items
from plateia.sources.exhibitions import read_canonical_table
from plateia.sources.records import decode, readable
from tests import drop_fixtures


def test_damaged_members_are_reported(spark):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in ("good.csv", "damaged.csv"):
            archive.writestr(name, "A;B\n1;2\n" * 200)
        start = archive.getinfo("damaged.csv").header_offset + 30 + len("damaged.csv")
    data = bytearray(file.getvalue())
    data[start:start + 8] = b"\xff" * 8
    files = spark.createDataFrame([("a.zip", bytes(data))], "path string, content binary")
    status = {r["source_id"]: r["error"] for r in decode(files).where("kind = 'status'").collect()}
    assert status["a.zip!good.csv"] is None and status["a.zip!damaged.csv"]


def test_long_fields_are_read(spark):
    source = spark.createDataFrame([("a.csv", b"A;B\n1;" + b"x" * 200_000)], "path string, content binary")
    assert len(decode(source).where("kind = 'record'").first()["fields"]["B"]) == 200_000


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), ('\n\t {"a":1} ', True), ('{"a":1} xyz', False), ('{"a":1},{"b":2}', False), ('{"a":1}{"b":2}', False),
    ('{"a":1}] xyz', False), ('{"a":1,"a":2}', True), ('{"a":{"b":1,"b":2}}', True), ("{'a':1}", False), ('{"a":1', False),
    ('{}],"parts":[{}', False), ('"{"', False), ("[1]", False), ("{}", True), ("", False), (None, False), ("1", False)])
def test_only_whole_json_objects_are_valid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object("t")).first()[0] is valid


def test_a_date_ends_with_its_text(spark):
    rows = spark.createDataFrame([("2023-01-05",), ("2023-01-05\n",)], "t string").select(is_readable_start("t")).collect()
    assert [r[0] for r in rows] == [True, False]


def packed(**members: bytes) -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name.replace("_", ".", 1), data)
    return file.getvalue()


def clashing_files() -> list[tuple[str, bytes]]:
    nested = b'{"SALA": {"NOME": "S1"}, "SALA.NOME": "S2", "a": 1, "a": 2}'
    deep = b'{"A":' * 8 + b'"deep"' + b"}" * 8
    return [("repeated.csv", b"A;A;A.1\n1;2;3\n"), ("upper.csv", b"TITULO_BRASIL;PUBLICO\nUP;1\n"),
            ("mixed.csv", b"Titulo_Brasil;PUBLICO\nlow;2\n"), ("bad.csv", b'A\n1\n"open\n'),
            ("json.zip", packed(good_json=b'{"data": [' + nested + b"," + deep + b'], "other": [1, {"b": []}]}',
                                late_json=b'{"data": [{"A": 1}, {"A": 2}]} x', none_json=b'{"rows": [1]}',
                                book_xlsx=drop_fixtures.xlsx_bytes()))]


def written_drops(spark, path, files) -> str:
    (spark.createDataFrame([(name, len(data), data) for name, data in files], "path string, length bigint, content binary")
          .selectExpr("path", "timestamp_ntz'2024-01-01' as modificationTime", "length", "content").write.parquet(f"{path}/drop_files.parquet"))
    return str(path)


def test_clashing_names_stop_no_source(spark, tmp_path):
    data = written_drops(spark, tmp_path, clashing_files())
    none = spark.createDataFrame([], ingest.MANIFEST_SCHEMA)
    report = {r["source_id"]: (r["status"], r["row_count"]) for r in ingest.ingest_drops_job(spark, data, str(tmp_path / "out"), none).collect()}
    assert report == {"repeated.csv": ("written", 1), "upper.csv": ("written", 1), "mixed.csv": ("written", 1), "bad.csv": ("failed", None),
                      "json.zip!good.json": ("written", 2), "json.zip!late.json": ("failed", None), "json.zip!none.json": ("empty", 0),
                      "json.zip!book.xlsx": ("written", 3)}
    rows = {r["source_id"]: r.asDict() for r in ingest.read_master(spark, str(tmp_path / "out" / "master")).orderBy("A").collect()}
    assert [rows["repeated.csv"][name] for name in ("A", "A.2", "A.1")] == ["1", "2", "3"]
    assert rows["upper.csv"]["TITULO_BRASIL"] == "UP" and rows["upper.csv"]["Titulo_Brasil (2)"] is None
    assert rows["mixed.csv"]["TITULO_BRASIL"] is None and rows["mixed.csv"]["Titulo_Brasil (2)"] == "low"


def test_nested_members_keep_their_names_at_any_depth(spark):
    records = readable(decode(spark.createDataFrame(clashing_files(), "path string, content binary")))
    first, second = (r["fields"] for r in records.where("source_id = 'json.zip!good.json'").orderBy("row_number").collect())
    assert first == {"SALA.NOME": "S1", "SALA.NOME.1": "S2", "a": "2"} and second == {".".join("A" * 8): "deep"}


@pytest.mark.parametrize("text, found", [
    ('{"data": []}', []), ("{}", []), ('{"data": {"a": 1}}', []), (' {"x": "]", "data": [1.50, "é\\u00e9", null, [2]] } \n', ["1.50", "éé", None, ["2"]]),
    ('{"data": [1,]}', None), ('{"data": [1]', None), ('{"data": [NaN]}', None), ('{"data": [1] "x": 2}', None), ('{"data": [1]}{}', None),
    ("[1]", None), ("", None), ('{"data": [01]}', None), ('{"data": [1], "data": [2]}', None), ('{"data": [1],}', None)])
@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_documents_are_read_item_by_item(monkeypatch, text, found, chunk):
    monkeypatch.setattr(json_items, "CHUNK", chunk)
    read = lambda: list(json_items.items(io.BytesIO(text.encode()), "data"))
    if found is None:
        with pytest.raises(ValueError):
            read()
    else:
        assert read() == found


def test_a_document_over_128_mib_is_read(spark, tmp_path):
    item = b'{"TITULO_BRASIL": "' + b"x" * 1_000_000 + b'", "PUBLICO": 2, "SALA": {"REGISTRO": 7}}'
    data = written_drops(spark, tmp_path, [("big.zip", packed(big_json=b'{"data": [' + b",".join([item] * 140) + b"]}"))])
    rows = ingest.decode_json_drops_job(spark, data).selectExpr("count(*)", "sum(length(TITULO_BRASIL))", "sum(PUBLICO)", "max(item)", "max(SALA_REGISTRO)")
    assert rows.first()[:] == (140, 140_000_000, 280.0, 140, 7)


def test_files_reach_the_dashboard(spark, tmp_path):
    text = ("DT_INICIO_EXIBICAO;TITULO_BRASIL;PUBLICO\n2024-03-05 18:00:00;A;10\n05/03/2024 18:00;A;2.5\n06/03/2024;B;7\n31/02/2024;B;1\n"
            "2024-03-05T18:00;B;1\n2024-03-07 25:00:00;B;1\n2024-03-07;B;-1\n;B;NA\n2024-03-09 10:30;C;Infinity\n")
    data = written_drops(spark, tmp_path, [("a.csv", text.encode())])
    rows = ingest.publish_master_job(spark, data, str(tmp_path / "out")).collect()
    assert sorted((str(r["day"]), r["audience"]) for r in rows if r["day"]) == [("2024-03-05", 2), ("2024-03-05", 10), ("2024-03-06", 7)]
    reasons = {r["DT_INICIO_EXIBICAO"]: r["reason"] for r in rows}
    assert reasons == {"2024-03-05 18:00:00": None, "05/03/2024 18:00": None, "06/03/2024": None, "31/02/2024": "day", "2024-03-05T18:00": "day",
                       "2024-03-07 25:00:00": "day", "2024-03-07": "audience", None: None, "2024-03-09 10:30": "audience"}
    sessions = read_canonical_table(spark, str(tmp_path / "out" / "canonical"))
    assert [str(day) for day in facets.date_bounds(sessions).first()] == ["2024-03-05", "2024-03-06"]
    top = rankings.top_titles_by_audience(sessions.where("day is not null")).collect()
    assert [(r["title"], r["audience"]) for r in top] == [("A", 12), ("B", 7)]
    assert sessions.count() + spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == len(rows)


def test_sources_become_typed_tables(spark, tmp_path):
    text = b"N;n;BIG;F;B;T;E\n1;x;12345678901234567890; 1.5 ;TRUE;2024-01-01;\n2;;1;2e1;false;3;NA\n"
    data = written_drops(spark, tmp_path, [("a.csv", text), *clashing_files()])
    found = {(r["source_id"], r["column_name"]): r[2:] for r in typed_sources.typed_source_tables_job(spark, data, str(tmp_path / "out")).collect()}
    assert {name: row for (source, name), row in found.items() if source == "a.csv"} == {
        "N": (2, 2, "number", 3.0), "n": (2, 1, "text", None), "BIG": (2, 2, "number", 12345678901234567891.0), "F": (2, 2, "number", 21.5),
        "B": (2, 2, "boolean", None), "T": (2, 2, "text", None), "E": (2, 0, None, None)}
    assert found["json.zip!good.json", "a"] == (2, 1, "number", 2.0) and ("bad.csv", "A") not in found
    assert found["json.zip!book.xlsx", "DT_INICIO_EXIBICAO"] == (3, 2, "timestamp", None)
    table = typed_sources.read_source(spark, str(tmp_path / "out"), "a.csv")
    assert dict(table.dtypes) == {"N": "bigint", "n (2)": "string", "BIG": "decimal(38,0)", "F": "double", "B": "boolean", "T": "string", "E": "string"}
    assert sorted(int(r["BIG"]) for r in table.collect()) == [1, 12345678901234567890]
