"""Column expressions shared by the operators; all run inside the JVM."""

from heatline.functions.parsing import (
    decode_utf8, java_trim, parse_reading, READING_FIELDS,
)
from heatline.functions.render import double_text, sensor_reading_text
from heatline.functions.tokens import line_tokens

__all__ = [
    "decode_utf8", "java_trim", "parse_reading", "READING_FIELDS",
    "double_text", "sensor_reading_text", "line_tokens",
]
