"""Typed readings of the raw session columns, as Spark Column expressions.

Everything here stays inside whole-stage code generation: no Python runs per
row.  The raw feed stores the session start as text and the audience as a
double; the canonical table needs a calendar date and a whole number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session start text: a date, optionally followed by a space and a real clock time.
DAY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(text: Column | str) -> Column:
    """Date of ``yyyy-MM-dd[ HH:mm:ss]`` text, or NULL when it is no real date."""
    t = _col(text)
    # The pattern fixes the shape, so the plain string-to-date cast (much
    # cheaper than a formatter) only has to reject impossible dates.
    return F.when(t.rlike(DAY_TIME_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def is_readable_start(text: Column | str) -> Column:
    """True when the text names a real date and, if present, a real clock time."""
    t = _col(text)
    return calendar_date(t).isNotNull()


def session_day(text: Column | str) -> Column:
    """Calendar day of a session start; NULL stays NULL, anything unreadable fails the job.

    Failing loudly (``raise_error``) is deliberate: silently dropping or guessing
    a malformed date would shift audience between days.
    """
    t = _col(text)
    failure = F.when(t.isNotNull(), F.raise_error(F.concat(F.lit("unreadable session start: "), t)))
    return F.coalesce(calendar_date(t), failure.cast("date"))


def parse_day(text: Column | str, fmt: str | None = None) -> Column:
    """Calendar day of text in another layout (``dd/MM/yyyy HH:mm`` and the like).

    Without ``fmt`` this is :func:`session_day`.  With a Spark datetime
    pattern the text must match it; text that does not is NULL.
    """
    if fmt is None:
        return session_day(text)
    return F.to_date(F.try_to_timestamp(_col(text), F.lit(fmt)))


def whole_audience(value: Column | str) -> Column:
    """Audience rounded to a whole number, halves to the even neighbour (2.5 -> 2, 3.5 -> 4).

    NaN and infinite admissions have no whole value and read as unknown (NULL).
    """
    v = _col(value).cast("double")
    return F.rint(v).try_cast("bigint")


def round2_half_even(value: Column | str) -> Column:
    """Value times 100, rounded half to even, divided by 100 (1.015 -> 1.01, 0.545 -> 0.55)."""
    return F.rint(_col(value) * F.lit(100.0)) / F.lit(100.0)


def day_label(day: Column | str) -> Column:
    """``dd/MM/yyyy`` text of a date."""
    return F.date_format(_col(day), "dd/MM/yyyy")


def period_label(first: Column | str, last: Column | str) -> Column:
    """``dd/MM/yyyy - dd/MM/yyyy`` text of a period, NULL when either end is NULL."""
    return F.concat(day_label(first), F.lit(" - "), day_label(last))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def iso_weekday(day: Column | str) -> Column:
    """ISO weekday number, 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


#: Strict JSON: Spark's reader would also take single quotes and NaN.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object; a repeated key is no fault."""
    t = _col(text)
    # The reader stops after the first value, so the text is read between two
    # marks that it can't contain: its own hash.  Text after the object moves the second.
    mark = F.xxhash64(t).cast("string")
    framed = F.concat(F.lit('{"parts":["'), mark, F.lit('",'), t, F.lit(',"'), mark, F.lit('"]}'))
    read = F.from_json(framed, "parts array<string>, broken string", {**_STRICT_JSON, "columnNameOfCorruptRecord": "broken"})
    alone = ((F.size(read["parts"]) == 3) & (F.get(read["parts"], F.lit(0)) == mark)
             & (F.get(read["parts"], F.lit(2)) == mark))
    return F.coalesce(t.rlike(r"^[ \t\r\n]*\{") & read["broken"].isNull() & alone, F.lit(False))


def json_members(text: Column | str, *names: str) -> Column:
    """The named members of a JSON object as a struct of variants; of a repeated key, the last value."""
    return F.from_json(_col(text), ", ".join(f"`{name}` variant" for name in names), _STRICT_JSON)


def utf8_text(data: Column | str) -> Column:
    """Bytes as UTF-8 text, NULL when they are not valid UTF-8 (never an error)."""
    return F.try_validate_utf8(_col(data).cast("string"))
