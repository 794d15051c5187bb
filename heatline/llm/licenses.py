"""Licences of files, by their headers or by the licence file of a directory above.

Statements in files are compared with licence templates by the cosine of sparse
TF-IDF vectors, in which each word of a text counts once. A statement is a line, a paragraph, or the whole text if the
file's name says that it is a licence file. SPDX tags are taken as they stand.
Files without a statement of their own take the licence of the nearest directory
above them that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.common import materialize
from heatline.llm.license_texts import PARTS, RESERVED, TEMPLATES

#: The smallest cosine at which a statement counts as a template's.
LEAST_COSINE = 0.7
#: Words that a statement and a template share at least: a single one, like the German "mit", names no licence.
LEAST_SHARED = 2
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"
WORD = "[a-z0-9]+"
#: Far more than sums of weights are off by.
ROUNDING = 1e-9
#: Parts of words by which statements of licences differ from other text.
TELLING = ["licen", "redistribut", "hereby", "unencumbered", "advertising", "endorse", "warrant", "cc", "reserved"]
#: Words that most English text has.
COMMON = "a all an and any are as at be but by can do even for from if in into is it its may no not of on one or other out see so such that the this to use was way will with you".split()
#: Lines without letters and digits, which end a paragraph.
GAP = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_SPDX_ID = r"\(*[A-Za-z0-9](?:[\w.:-]*[A-Za-z0-9])?\+?\)*"
SPDX_TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
#: At the end of a line, behind any holder's name.
RESERVED_RIGHTS = r"(?i)\ball rights reserved\P{L}*$"


class Vectors:
    """TF-IDF weights of the templates' words; a word counts once in a text, however often it stands there.

    Words outside the templates weigh as the rarest ones, so that other text
    around a notice lowers the cosine.
    """

    def __init__(self, templates: dict[str, list[str]]):
        self.licenses = [name for name, texts in templates.items() for _ in texts]
        words = [sorted(set(re.findall(WORD, t.lower()))) for texts in templates.values() for t in texts]
        holders = Counter(word for these in words for word in these)
        self.other = math.log(1 + len(words)) + 1
        self.idf = {word: math.log((1 + len(words)) / (1 + n)) + 1 for word, n in sorted(holders.items())}
        self.templates = []
        for these in words:
            norm = math.sqrt(sum(self.idf[word] ** 2 for word in these))
            self.templates.append({word: self.idf[word] / norm for word in these})

    def signals(self, least_cosine: float) -> list[str]:
        """Words of which every statement that reaches ``least_cosine`` holds at least one.

        A cosine is no larger than the length of the template's vector over the words
        that both hold, and there must be ``LEAST_SHARED`` of these. So those of a
        template's words that aren't among the signals must be fewer, or together
        shorter than ``least_cosine``. Telling words come first, and then the heaviest
        others, common ones last, for as long as that isn't so.
        """
        found = {word for weights in self.templates for word in weights if any(part in word for part in TELLING)}
        for weights in sorted(self.templates, key=len):
            for word in sorted(weights, key=lambda w: (w in COMMON, -weights[w], w)):
                others = [weight ** 2 for other, weight in weights.items() if other not in found]
                if len(others) < LEAST_SHARED or sum(others) < (least_cosine - ROUNDING) ** 2:
                    break
                found.add(word)
        return sorted(found)

    def table(self, least_cosine: float) -> Column:
        """The templates as one constant array of ``license, weights, words, versions, least``.

        A statement needs ``least`` words of a template to reach the cosine.
        """
        rows = []
        for name, weights in zip(self.licenses, self.templates):
            reached = accumulate(sorted((w * w for w in weights.values()), reverse=True))
            least = max(LEAST_SHARED, 1 + sum(total < (least_cosine - ROUNDING) ** 2 for total in reached))
            versions = [word for word in weights if word.isdigit() and int(word)]
            quoted = name.replace("\\", "\\\\").replace("'", "\\'")
            rows.append(f"named_struct('license', '{quoted}', 'weights', {_constant_map({word: w * self.idf[word] for word, w in weights.items()})}, "
                        f"'words', {_constant_array(weights)}, 'versions', {_constant_array(versions)}, 'least', {least})")
        return F.expr(f"array({', '.join(rows)})")


def _constant_map(values: dict[str, float]) -> str:
    """SQL of few parts for any number of words, which Spark evaluates once."""
    return f"cast(str_to_map('{','.join(f'{word}:{value!r}' for word, value in values.items())}', ',', ':') as map<string, double>)"


def _constant_array(words: Collection[str]) -> str:
    return f"split('{' '.join(words)}', ' ')" if words else "cast(array() as array<string>)"


def _any_of(words: list[str]) -> str:
    """A pattern for any of these words, with common beginnings written once, so that few are tried at each place."""
    rest = {word[0]: [w[1:] for w in words if w[:1] == word[0]] for word in words if word}
    longer = "|".join(f"{letter}{_any_of(ends)}" for letter, ends in sorted(rest.items()))
    return f"(?:{longer}){'?' * ('' in words)}" if longer else ""


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _statements(files: DataFrame, vectors: Vectors, least_cosine: float) -> DataFrame:
    """``(path, text, named, by)`` of the statements that may name a licence; ``named`` is the one given by a fixed phrase.
    ``by`` says which phrase it was."""
    signal = rf"(?<![a-z0-9]){_any_of(vectors.signals(least_cosine))}(?![a-z0-9])"
    text = F.col("text")
    files = files.where(F.lower(text).rlike(signal) | text.rlike("(?i)all rights reserved"))
    is_license = F.substring_index("path", "/", -1).rlike(LICENSE_FILE)
    parts = F.concat(F.split(text, "\n"), F.split(text, GAP), F.when(is_license, F.array(text)).otherwise(F.array()))
    units = files.select("path", F.explode(F.array_distinct(parts)).alias("text"))
    tag = F.regexp_extract(text, SPDX_TAG, 1)
    named = F.when(tag != "", tag).when(text.rlike(RESERVED_RIGHTS), RESERVED)
    return units.where(F.lower(text).rlike(signal) | text.rlike(RESERVED_RIGHTS)).select("path", "text", named.alias("named"), F.when(tag != "", "tag").otherwise("phrase").alias("by"))


def _lookup(values: Column, word: Column, other: float) -> Column:
    return F.coalesce(F.try_element_at(values, word), F.lit(other))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _squared_norm(known: Column, vectors: Vectors) -> Column:
    """Of the TF-IDF vector of distinct words that templates have too."""
    squares = F.expr(_constant_map({word: idf ** 2 for word, idf in vectors.idf.items()}))
    return F.aggregate(known, F.lit(0.0), lambda total, word: total + _lookup(squares, word, 0.0))


def _own_licenses(files: DataFrame, templates: dict[str, list[str]], least_cosine: float) -> DataFrame:
    """``(path, rank, similarity, license, found_by)`` of the files with a statement, by their best one.

    Numbers in a template other than 0 are those of a version, and must be in the statement too.
    """
    vectors = Vectors(templates)
    table = vectors.table(least_cosine)

    def match(words: Column) -> Column:
        def nearest(known: Column) -> Column:
            near = F.filter(table, lambda t: (F.size(F.array_intersect(t["words"], known)) >= t["least"]) & (F.size(F.array_except(t["versions"], known)) == 0))
            return F.array_max(F.transform(near, lambda t: F.struct(F.aggregate(
                known, F.lit(0.0), lambda total, word: total + _lookup(t["weights"], word, 0.0)).alias("product"), t["license"].alias("license"))))

        def cosine(known: Column) -> Column:
            other = (F.size(words) - F.size(known)) * vectors.other ** 2
            # No cosine is larger than the length that words of templates have in the statement's unit vector.
            return _let(_squared_norm(known, vectors), lambda norm: F.when(norm >= (least_cosine - ROUNDING) ** 2 * (norm + other), _let(nearest(known), lambda near: F.when(
                near.isNotNull(), F.struct((near["product"] / F.sqrt(norm + other)).alias("similarity"), near["license"].alias("license"), F.lit("cosine").alias("found_by"))))))

        return _let(F.array_intersect(F.expr(_constant_array(vectors.idf)), words), cosine)

    named = F.struct(F.lit(1.0).alias("similarity"), F.col("named").alias("license"), F.col("by").alias("found_by"))
    found = F.when(F.col("named").isNotNull(), F.array(named)).otherwise(F.transform(F.array(F.array_distinct(_words(F.col("text")))), match))
    best = _statements(files, vectors, least_cosine).select("path", F.explode(found).alias("best")).select("path", "best.*").where(F.col("similarity") >= least_cosine)
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, PARTS)), F.col("license")), F.lit(0))
    rank = F.when(rank == 0, len(PARTS) + 1).otherwise(rank)
    return best.groupBy("path").agg(F.max(F.struct(rank.alias("rank"), "similarity", "license", "found_by")).alias("best")).select("path", "best.*")


def _parent(path: Column) -> Column:
    """The directory that holds ``path``; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, least_cosine: float = LEAST_COSINE,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path, license, similarity, found_by, found_in`` of every row of ``files``.

    ``found_in`` is the file itself or the directory whose licence file counts,
    and ``similarity`` the cosine there. ``found_by`` is ``cosine``, or ``tag`` or ``phrase``
    where an SPDX tag or "All rights reserved" says it outright, with a similarity of
    1. All four are null for files without a licence. Of equal matches the later name
    counts. Paths are separated by ``/``; a null path is empty and a null text has no statement. Rows that repeat a path are one file and each get its
    licence. If a directory has several licence files, the best match counts. If
    none of them matches a template, ``found_in`` is still that directory, and the
    licence is null: those of directories further up don't hold there.
    """
    rows = files.select(F.coalesce(path_col, F.lit("")).alias("path"), F.col(text_col).alias("text"))
    own = materialize(_own_licenses(rows, templates or TEMPLATES, least_cosine), "own-licenses")
    paths = rows.select("path").distinct()
    license_files = paths.where(F.substring_index("path", "/", -1).rlike(LICENSE_FILE)).join(own, "path", "left")
    given = F.when(F.col("license").isNotNull(), F.struct("rank", "similarity", "license", "found_by"))
    in_directory = license_files.groupBy(_parent(F.col("path")).alias("directory")).agg(F.max(given).alias("given"))

    levels = F.split(_parent(F.col("path")), "/")
    above = paths.join(own, "path", "left_anti").select("path", F.explode(F.concat(F.array(F.lit("")), F.transform(levels, lambda _, n: F.array_join(F.slice(levels, 1, n + 1), "/")))).alias("directory"))
    nearest = above.join(in_directory, "directory").groupBy("path").agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "given")).alias("near"))
    inherited = nearest.select("path", "near.given.license", "near.given.similarity", "near.given.found_by", F.col("near.directory").alias("found_in"))
    found = own.select("path", "license", "similarity", "found_by", F.col("path").alias("found_in")).unionByName(inherited)
    return rows.select("path").join(found, "path", "left")
