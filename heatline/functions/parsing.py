"""Parsing delimited sensor lines into typed readings.

A line is ``id, seconds, temperature``: it is split at every comma, needs at
least three fields and ignores the rest. Each field is trimmed of every
character up to U+0020 (spaces, tabs, carriage returns; a byte-order mark
stays). The seconds are a signed 64-bit integer and the temperature a decimal
or scientific number, ``NaN`` or ``Infinity``. Anything else is a bad line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a field is trimmed of: every code point up to U+0020.
_TRIM = "[\\x00-\\x20]"
# Whole-field patterns for the seconds and the temperature.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
NUMBER_PATTERN = "^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\\z"

READING_FIELDS = ("id", "ts_sec", "temperature")


def java_trim(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020."""
    return F.regexp_replace(c, f"^{_TRIM}+|{_TRIM}+\\z", "")


def decode_utf8(raw: Column) -> Column:
    """Binary to text; null when the bytes are not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def whole_seconds(field: Column) -> Column:
    """A 64-bit integer; null for anything else."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def any_seconds(field: Column) -> Column:
    """Whole seconds, seconds whose fraction is cut off, or a UTC time such as ``2024-05-01T12:48:45Z``."""
    cut = F.regexp_extract(field, "^([+-]?[0-9]+)[.][0-9]+\\z", 1).try_cast("bigint")
    time = F.when(field.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\\z"), F.unix_seconds(field.try_cast("timestamp")))
    return F.coalesce(whole_seconds(field), cut, time)


def repair_reading(line: Column) -> Column:
    """``parse_reading`` for lines whose faults have a known meaning: semicolons
    between the fields, if there is no comma, and the times of ``any_seconds``."""
    return parse_reading(F.when(F.contains(line, F.lit(",")), line).otherwise(F.translate(line, ";", ",")), any_seconds)


def parse_reading(line: Column, seconds: Callable[[Column], Column] = whole_seconds) -> Column:
    """``struct<id, ts_sec, temperature>`` for a good line, null for a bad one."""
    fields = F.split(line, ",", -1)
    f_id = java_trim(F.try_element_at(fields, F.lit(1)))
    f_ts = java_trim(F.try_element_at(fields, F.lit(2)))
    f_temp = java_trim(F.try_element_at(fields, F.lit(3)))
    ts = seconds(f_ts)
    temp = f_temp.try_cast("double")
    good = (
        (F.size(fields) >= 3)
        & ts.isNotNull()
        & f_temp.rlike(NUMBER_PATTERN) & temp.isNotNull()
    )
    return F.when(good, F.struct(f_id.alias("id"), ts.alias("ts_sec"),
                                 temp.alias("temperature")))
