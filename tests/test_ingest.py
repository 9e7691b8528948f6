"""Ingestion of delivered files: discovery, decoding by format, reruns and the master."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateia.plans import ingest
from plateia.session import work_path
from plateia.sources import drops
from plateia.sources.records import decode, readable, status_of
from tests import drop_fixtures as fx

ZIP = "/landing/b1/pacote.zip"


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(fx.drop_rows(), fx.DROP_SCHEMA)


@pytest.fixture(scope="module")
def sources(files):
    return drops.ingestible(drops.all_sources(files, drops.expand_archives(files)))


def test_expansion_lists_file_members_and_flags_broken_archives(files):
    rows = drops.expand_archives(files, with_content=False).collect()
    members = sorted(r["member"] for r in rows if r["archive"] == ZIP)
    assert "pasta/" not in members and len(members) == 9
    broken = [r for r in rows if r["archive"].endswith("parcial.zip")]
    assert len(broken) == 1 and broken[0]["member"] is None and broken[0]["error"]


def test_ingestible_sources_follow_extension_rules(sources):
    got = {r["source_id"]: r["format"] for r in sources.collect()}
    assert got["/landing/b1/sessoes_a_copia.CSV"] == "csv"
    assert f"{ZIP}!json/mov_02.JSON" in got and got[f"{ZIP}!json/mov_02.JSON"] == "json"
    assert "/landing/b1/solta.json" not in got and "/landing/b1/planilha.xlsx" not in got
    assert not any(s.endswith(".txt") for s in got)


def test_csv_decoding(files):
    decoded = decode(files).where(F.col("format") == "csv")
    records, status = readable(decoded), status_of(decoded)
    st = {r["source_id"]: (r["rows"], r["error"]) for r in status.collect()}
    assert st["/landing/b1/sessoes_a.csv"] == (4, None)
    assert st["/landing/b1/ruim.csv"][0] is None and "unexpected end of data" in st["/landing/b1/ruim.csv"][1]
    assert st["/landing/b1/so_cabecalho.csv"] == (0, None)
    rows = {r["row_number"]: r["fields"] for r in
            records.where(F.col("source_id") == "/landing/b1/sessoes_a.csv").collect()}
    assert rows[2]["TITULO_ORIGINAL"] == "FILM; B" and rows[2]["TITULO_BRASIL"] == 'O "GRANDE" B'
    assert rows[3]["TITULO_BRASIL"] == "LINHA\r\nDUPLA" and rows[1]["MUNICIPIO_SALA_COMPLEXO"] == "SÃO PAULO"
    moved = {r["row_number"]: r["fields"] for r in
             records.where(F.col("source_id") == f"{ZIP}!dados/extra/mov_01.csv").collect()}
    assert moved[1]["TITULO_BRASIL"] == "FILME E" and moved[1]["PUBLICO"] == "7"
    assert "CPB_ROE" not in moved[1]


def test_csv_null_tokens(spark):
    job_rows = ingest.null_tokens(F.create_map(*[x for t in ingest.NULL_TOKENS for x in (F.lit("k" + t), F.lit(t))]))
    values = spark.range(1).select(F.map_values(job_rows)).first()[0]
    assert values == [None] * len(ingest.NULL_TOKENS)


def test_json_decoding(files):
    decoded = decode(files).where(F.col("format") == "json")
    records, status = readable(decoded), status_of(decoded)
    st = {r["source_id"]: (r["rows"], r["error"]) for r in status.collect()}
    assert st[f"{ZIP}!json/mov_02.JSON"] == (2, None)
    assert st[f"{ZIP}!json/vazio.json"] == (0, None)
    assert st[f"{ZIP}!quebrado/mov_03.json"][1] is not None
    rows = {r["row_number"]: r["fields"] for r in records.collect()}
    assert rows[1]["TITULO_BRASIL"] == "FILME É" and rows[1]["SALA.NOME"] == "SALA 9"
    assert rows[1]["SALA.REGISTRO"] == "21" and rows[1]["GENEROS"] == '["DRAMA","AÇÃO"]'
    assert rows[2]["PUBLICO"] is None and rows[2]["OBSERVACAO"] == "tarde" and "OBSERVACAO" not in rows[1]


def test_parquet_decoding_reconciles_types(files):
    decoded = decode(files).where(F.col("format") == "parquet")
    records, status = readable(decoded), status_of(decoded)
    assert sorted(r["rows"] for r in status.collect()) == [2, 2]
    values = sorted(float(r["fields"]["PUBLICO"]) for r in records.collect())
    assert values == [3.0, 3.0, 4.0, 4.0]
    assert {r["fields"]["DT_INICIO_EXIBICAO"] for r in records.collect()} == {
        "2024-03-09 12:00:00", "2024-03-10 13:30:00"}


def test_xlsx_decoding_reads_first_sheet(files):
    decoded = decode(files).where(F.col("format") == "xlsx")
    records, status = readable(decoded), status_of(decoded)
    assert [(r["rows"], r["error"]) for r in status.collect()] == [(3, None)]
    rows = {r["row_number"]: r for r in records.collect()}
    assert sorted(rows) == [2, 3, 5]
    assert rows[2]["fields"] == {"DT_INICIO_EXIBICAO": "2024-03-01 12:00:00", "TITULO_BRASIL": " FILME X ",
                                 "PUBLICO": "12"}
    assert rows[2]["types"]["DT_INICIO_EXIBICAO"] == "timestamp"
    assert rows[3]["fields"] == {"DT_INICIO_EXIBICAO": "2024-03-02 06:00:00", "TITULO_BRASIL": "FILME Z"}
    assert rows[5]["fields"] == {"TITULO_BRASIL": "FILME Y", "PUBLICO": "7.5"}


def test_ingest_reports_every_source_and_reruns_add_nothing(spark, files):
    out = work_path(spark, "test_ingest")
    empty_manifest = spark.createDataFrame([], fx.MANIFEST_SCHEMA)
    first = {r["source_id"]: r for r in ingest.ingest(spark, files, empty_manifest, out,
                                                      loaded_at=dt.datetime(2024, 8, 22)).collect()}
    assert first["/landing/b1/sessoes_a.csv"]["status"] == "written"
    assert first["/landing/b1/sessoes_a.csv"]["row_count"] == 4
    assert first["/landing/b1/ruim.csv"]["status"] == "failed"
    assert first["/landing/b1/so_cabecalho.csv"]["status"] == "empty"
    assert first["/landing/b1/pacote_parcial.zip"]["status"] == "failed"
    assert first["/landing/b1/pacote_parcial.zip"]["format"] == "zip"
    assert first[f"{ZIP}!planilhas/mov_04.xlsx"]["row_count"] == 3
    written = sum(r["row_count"] for r in first.values() if r["status"] == "written")
    master = ingest.read_master(spark, f"{out}/master")
    assert master.count() == written
    manifest = spark.read.parquet(f"{out}/manifest")
    again = ingest.ingest(spark, files, manifest, out).collect()
    assert {r["status"] for r in again if r["source_id"] in
            {k for k, v in first.items() if v["status"] == "written"}} == {"skipped"}
    assert not [r for r in again if r["status"] == "written"]
    assert ingest.read_master(spark, f"{out}/master").count() == written


def test_master_aligns_columns_by_name(spark, files):
    out = work_path(spark, "test_master")
    empty_manifest = spark.createDataFrame([], fx.MANIFEST_SCHEMA)
    ingest.ingest(spark, files, empty_manifest, out)
    master = ingest.read_master(spark, f"{out}/master")
    assert dict(master.dtypes)["PUBLICO"] == "double"
    moved = master.where(F.col("source_id") == f"{ZIP}!dados/extra/mov_01.csv")
    got = sorted((r["TITULO_BRASIL"], r["PUBLICO"], r["CPB_ROE"]) for r in moved.collect())
    assert got == [("FILME E", 7.0, None), ("FILME F", None, None)]
    assert "SALA.NOME" in master.columns and "EXTRA_LOTE" in master.columns


def test_landing_folder_ingestion_and_rerun(spark, files):
    import os

    from plateia.session import work_path
    root = work_path(spark, "test_landing")
    local = root[len("file:"):] if root.startswith("file:") else root
    for row in fx.drop_rows():
        target = os.path.join(local, "landing", row[0].lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(row[3])
    out = f"{root}/out"
    first = {r["source_id"].split("/landing/", 1)[-1]: r["status"]
             for r in ingest.ingest_landing(spark, f"{root}/landing", out).collect()}
    assert first["landing/b1/sessoes_a.csv"] == "written"
    assert first["landing/b1/pacote_parcial.zip"] == "failed"
    again = ingest.ingest_landing(spark, f"{root}/landing", out).collect()
    assert not [r for r in again if r["status"] == "written"]
