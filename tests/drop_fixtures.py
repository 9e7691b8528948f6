"""Delivered files built in memory for the ingestion tests.

All file contents are made up for the tests: sessions, titles and places are
invented, and some files are deliberately broken (an unclosed CSV quote, a
truncated JSON document, a truncated archive).
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "DT_INICIO_EXIBICAO;TITULO_ORIGINAL;TITULO_BRASIL;CPB_ROE;REGISTRO_SALA;NOME_SALA;MUNICIPIO_SALA_COMPLEXO;UF_SALA_COMPLEXO;PUBLICO"

CSV_MAIN = (HEADER + "\r\n"
            "2024-03-01 14:00:00;FILM A;FILME A;B001;11;SALA 1;SÃO PAULO;SP;100\r\n"
            '2024-03-02 15:00:00;"FILM; B";"O ""GRANDE"" B";B002;12;SALA 2;NITERÓI;RJ;NA\r\n'
            '2024-03-03 16:00:00;FILM C;"LINHA\r\nDUPLA";;13;SALA 3;;SP;n/a\r\n'
            "2024-03-04 17:00:00;FILM D;FILME D;B004;14;SALA 4;BOM JESUS;PI;#N/A\r\n").encode("iso-8859-1")
# Same columns, reordered and one missing.
CSV_REORDERED = ("UF_SALA_COMPLEXO;PUBLICO;TITULO_BRASIL;DT_INICIO_EXIBICAO\n"
                 "RS;7;FILME E;2024-03-05 18:00:00\n"
                 "MG;;FILME F;2024-03-06 19:00:00\n").encode("iso-8859-1")
CSV_UNCLOSED = (HEADER + "\r\n2024-06-01 20:30:00;\"SEM FIM;X;B9;1;SALA 1;;SP;12\r\n").encode("iso-8859-1")
CSV_HEADER_ONLY = (HEADER + "\r\n").encode("iso-8859-1")

JSON_DOC = ('{"data": ['
            '{"DT_INICIO_EXIBICAO": "2024-03-07 10:00:00", "TITULO_BRASIL": "FILME \\u00c9", "PUBLICO": 5,'
            ' "SALA": {"REGISTRO": 21, "NOME": "SALA 9"}, "GENEROS": ["DRAMA", "A\\u00c7\\u00c3O"]},'
            '{"DT_INICIO_EXIBICAO": "2024-03-08 11:00:00", "TITULO_BRASIL": "FILME G", "PUBLICO": null,'
            ' "OBSERVACAO": "tarde"}'
            ']}').encode("utf-8")
JSON_TRUNCATED = b'{"data": [{"DT_INICIO_EXIBICAO": "2024-03-07'
JSON_EMPTY = b'{"data": []}'


def parquet_bytes(audience_type: pa.DataType) -> bytes:
    table = pa.table({
        "UF_SALA_COMPLEXO": pa.array(["SP", None]),
        "TITULO_BRASIL": pa.array(["FILME P", "FILME Q"]),
        "DT_INICIO_EXIBICAO": pa.array([dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 10, 13, 30)],
                                       pa.timestamp("us")),
        "PUBLICO": pa.array([3, 4], audience_type),
        "EXTRA_LOTE": pa.array(["L1", "L1"]),
    })
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def xlsx_bytes() -> bytes:
    """A two-sheet workbook: shared and inline strings, a blank cell and a date cell."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    workbook = (f'<?xml version="1.0"?><workbook {ns} '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                '<sheet name="dados" sheetId="1" r:id="rId1"/><sheet name="resumo" sheetId="2" r:id="rId2"/>'
                '</sheets></workbook>')
    rels = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/></Relationships>')
    shared = (f'<?xml version="1.0"?><sst {ns}><si><t>DT_INICIO_EXIBICAO</t></si><si><t>TITULO_BRASIL</t></si>'
              '<si><t>PUBLICO</t></si><si><t xml:space="preserve"> FILME X </t></si>'
              '<si><r><t>FIL</t></r><r><t>ME Y</t></r></si></sst>')
    styles = f'<?xml version="1.0"?><styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>'
    sheet1 = (f'<?xml version="1.0"?><worksheet {ns}><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
              '<row r="2"><c r="A2" s="1"><v>45352.5</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>12</v></c></row>'
              '<row r="3"><c r="A3" s="1"><v>45353.25</v></c><c r="B3" t="inlineStr"><is><t>FILME Z</t></is></c></row>'
              '<row r="4"/>'
              '<row r="5"><c r="B5" t="s"><v>4</v></c><c r="C5"><v>7.5</v></c></row>'
              '</sheetData></worksheet>')
    sheet2 = (f'<?xml version="1.0"?><worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
              '<is><t>RESUMO</t></is></c></row></sheetData></worksheet>')
    sink = io.BytesIO()
    with zipfile.ZipFile(sink, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
    return sink.getvalue()


def archive_bytes() -> bytes:
    sink = io.BytesIO()
    with zipfile.ZipFile(sink, "w") as z:
        z.writestr("dados/2024/mov_01.csv", CSV_MAIN)
        z.writestr("dados/extra/mov_01.csv", CSV_REORDERED)
        z.writestr("json/mov_02.JSON", JSON_DOC)
        z.writestr("quebrado/mov_03.json", JSON_TRUNCATED)
        z.writestr("json/vazio.json", JSON_EMPTY)
        z.writestr("planilhas/mov_04.xlsx", xlsx_bytes())
        z.writestr("parquet/a.parquet", parquet_bytes(pa.int64()))
        z.writestr("parquet/b.parquet", parquet_bytes(pa.float64()))
        z.writestr("LEIAME.txt", b"leia-me")
        z.writestr("pasta/", b"")
    return sink.getvalue()


def drop_rows() -> list[tuple]:
    when = dt.datetime(2024, 8, 22, 0, 0)
    good_zip = archive_bytes()
    files = [
        ("/landing/b1/sessoes_a.csv", CSV_MAIN),
        ("/landing/b1/sessoes_a_copia.CSV", CSV_MAIN),
        ("/landing/b1/ruim.csv", CSV_UNCLOSED),
        ("/landing/b1/so_cabecalho.csv", CSV_HEADER_ONLY),
        ("/landing/b1/pacote.zip", good_zip),
        ("/landing/b1/pacote_parcial.zip", good_zip[: len(good_zip) // 3]),
        ("/landing/b1/solta.json", JSON_DOC),
        ("/landing/b1/planilha.xlsx", xlsx_bytes()),
        ("/landing/b1/notas.txt", b"conferir"),
    ]
    return [(p, when + dt.timedelta(minutes=i), len(c), c) for i, (p, c) in enumerate(files)]


DROP_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint, content binary"
MANIFEST_SCHEMA = ("source_id string, format string, status string, row_count bigint, error string, "
                   "loaded_at timestamp_ntz")
