"""Rendering values as text for sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """A double as text that parses back to the same value (31.0, -0.0, NaN, 1.0E7)."""
    return c.cast("string")


def sensor_reading_text(id_: Column, ts_sec: Column, temperature: Column) -> Column:
    """``SensorReading(<id>,<seconds>,<temperature>)``, the relay's record text."""
    return F.concat(F.lit("SensorReading("), id_, F.lit(","), ts_sec.cast("string"),
                    F.lit(","), double_text(temperature), F.lit(")"))
