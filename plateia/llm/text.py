"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """The text with every ASCII white-space character deleted."""
    for character in ASCII_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is.

    ``lower`` also changes other alphabets, so it serves only text that is all ASCII.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
             .otherwise(F.translate(text, upper, upper.lower())))


def deal(df: DataFrame, key: str, parts: int) -> list[DataFrame]:
    """Deal all rows into ``parts`` batches; rows with equal keys share a batch."""
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    return [df.where(part == n) for n in range(parts)]
