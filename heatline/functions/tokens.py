"""Word tokens of a text line.

Tokens are what splitting at single spaces gives after trailing spaces
(U+0020 only) are removed: empty tokens between double spaces and at the start
are kept, case, tabs and punctuation stay. An empty line is one empty token; a
non-empty line of only spaces has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line: Column) -> Column:
    stripped = F.rtrim(line)
    return (F.when((line != "") & (stripped == ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
