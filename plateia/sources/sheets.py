"""Reading the first sheet of an XLSX workbook row by row.

A workbook is a zip archive of XML parts.  Its list of sheets names the first one; shared
strings and cell styles are read before it, and the sheet itself as a stream.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

#: Built-in number formats that show dates or times.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}
#: Day zero of spreadsheet dates.
DAY_ZERO = dt.datetime(1899, 12, 30)
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

#: Value and type of a cell.
Cell = tuple[str, str]


def _part(book: zipfile.ZipFile, name: str) -> ElementTree.Element:
    """The root of an XML part; an empty element if the workbook has no such part."""
    return ElementTree.fromstring(book.read(name)) if name in book.namelist() else ElementTree.Element("none")


def _text(element: ElementTree.Element | None) -> str | None:
    """Text of a string, whole or in formatted runs, without phonetic hints."""
    if element is None:
        return None
    return "".join(part.text or "" for path in ("{*}t", "{*}r/{*}t") for part in element.findall(path))


def _date_styles(styles: ElementTree.Element) -> list[bool]:
    shows = lambda code: re.search("[dmyhs]", re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code), re.IGNORECASE)
    custom = {int(part.get("numFmtId", -1)) for part in styles.findall("{*}numFmts/{*}numFmt") if shows(part.get("formatCode", ""))}
    return [int(part.get("numFmtId", 0)) in DATE_FORMATS | custom for part in styles.findall("{*}cellXfs/{*}xf")]


def _place(reference: str) -> int:
    """Column number of a cell reference such as ``AB12``."""
    place = 0
    for letter in re.match("[A-Z]*", reference)[0]:
        place = place * 26 + ord(letter) - 64
    return place


def _cell(cell: ElementTree.Element, shared: list[str], dates: list[bool]) -> Cell | None:
    kind, value = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        value = _text(cell.find("{*}is"))
    if not value or kind == "e":
        return None
    if kind == "s":
        value = shared[int(value)]
        return (value, "string") if value else None
    if kind == "b":
        return ("true" if value == "1" else "false"), "boolean"
    if kind == "n":
        style = int(cell.get("s", 0))
        if style < len(dates) and dates[style]:
            seconds = math.floor(float(value) * 86400 + 0.5)
            return f"{DAY_ZERO + dt.timedelta(seconds=seconds)}", "timestamp"
        return value, "double"
    return value, "timestamp" if kind == "d" else "string"


def first_sheet(data: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Number and cells, by column number, of every row of the first sheet; blank cells are left out."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        sheet = _part(book, "xl/workbook.xml").find("{*}sheets/{*}sheet")
        if sheet is None:
            raise ValueError("the workbook has no sheet")
        targets = {part.get("Id"): part.get("Target") for part in _part(book, "xl/_rels/workbook.xml.rels")}
        target = targets[sheet.get(RELATION)]
        shared = [_text(part) or "" for part in _part(book, "xl/sharedStrings.xml").findall("{*}si")]
        dates = _date_styles(_part(book, "xl/styles.xml"))
        number = 0
        with book.open(target[1:] if target.startswith("/") else f"xl/{target}") as stream:
            rows = None
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                name = element.tag.rpartition("}")[2]
                if name == "sheetData":
                    rows = element
                if event == "end" and name == "row":
                    number, cells, place = int(element.get("r", number + 1)), {}, 0
                    for cell in element.findall("{*}c"):
                        place = _place(cell.get("r", "")) or place + 1
                        if found := _cell(cell, shared, dates):
                            cells[place] = found
                    yield number, cells
                    rows.clear()
