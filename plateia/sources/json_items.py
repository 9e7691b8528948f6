"""Reading the items of a large JSON document one at a time."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

#: Characters read at once.
CHUNK = 1 << 20


class Number(str):
    """A number as the document writes it, so that no digit is lost."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class _Text:
    """The unread part of a document."""

    def __init__(self, stream: io.BufferedIOBase):
        self.file = io.TextIOWrapper(stream, "utf-8-sig", newline="")
        self.decoder = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_no_constant)
        self.text, self.at, self.ended = "", 0, False

    def more(self) -> None:
        """Read on, by as much again as is held, so that long values take few attempts."""
        found = self.file.read(max(CHUNK, len(self.text) - self.at))
        self.text, self.at, self.ended = self.text[self.at:] + found, 0, not found

    def sign(self) -> str:
        """The next character that is no white space, which stays unread; empty at the end."""
        while True:
            while self.at < len(self.text) and self.text[self.at] in " \t\r\n":
                self.at += 1
            if self.at < len(self.text) or self.ended:
                return self.text[self.at:self.at + 1]
            self.more()

    def take(self, *signs: str) -> str:
        found = self.sign()
        if found not in signs or not found:
            raise ValueError(f"expected {' or '.join(signs)}, found {found or 'the end'}")
        self.at += 1
        return found

    def value(self):
        """The next value; one that touches the end of what is read may go on."""
        self.sign()
        while True:
            try:
                value, end = self.decoder.raw_decode(self.text, self.at)
                if end + 2 < len(self.text) or self.ended:  # "1", "1." and "1e+" may all go on
                    self.at = end
                    return value
            except json.JSONDecodeError as error:
                cut = error.msg.startswith("Unterminated") or error.pos > len(self.text) - 16
                if self.ended or not cut:
                    raise
            self.more()


def _parts(text: _Text, end: str) -> Iterator[None]:
    """Stops before each part of an array or object, and takes the commas and the ``end``."""
    if text.sign() == end:
        text.take(end)
        return
    while True:
        yield
        if text.take(",", end) == end:
            return


def items(stream: io.BufferedIOBase, field: str) -> Iterator[object]:
    """The items of the array in the document's member ``field``; none if it has no such array.

    The rest of the document is checked too, so a fault after the array raises
    ``ValueError``, as does a second array under the same name.
    """
    text, found = _Text(stream), False
    text.take("{")
    for _ in _parts(text, "}"):
        if text.sign() != '"':
            raise ValueError("expected the name of a member")
        name = text.value()
        text.take(":")
        if text.sign() != "[":
            text.value()
            continue
        if name == field and found:
            raise ValueError(f"two arrays named {field}")
        found = found or name == field
        text.take("[")
        for _ in _parts(text, "]"):
            item = text.value()
            if name == field:
                yield item
    if text.sign():
        raise ValueError("text after the end of the document")


def flat(item: object) -> list[tuple[str, object]]:
    """Names and values of an object's members; those of nested objects, however deep, under dotted names.

    Nested members come first, so that they keep their dotted name if a member is spelled the same way.
    """
    found, spelled = [], []
    path = [("", item)] if isinstance(item, dict) else []
    while path:
        prefix, members = path.pop()
        for name, value in members.items():
            if isinstance(value, dict):
                path.append((f"{prefix}{name}.", value))
            else:
                (spelled if "." in name else found).append((prefix + name, value))
    return found + spelled


def text(value: object) -> str | None:
    """Text of a value; arrays as JSON."""
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=str) if isinstance(value, list) else value


def kind(value: object) -> str:
    """Type of a value, by Spark's names."""
    if isinstance(value, Number):
        return "bigint" if value.lstrip("-").isdigit() else "double"
    return {type(None): "void", bool: "boolean", list: "array"}.get(type(value), "string")
