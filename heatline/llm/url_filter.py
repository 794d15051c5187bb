"""Allow or block verdicts for web addresses.

Rules for hosts and paths decide what they cover. Gradient-boosted trees decide
the rest: they learn from the addresses that rules have decided, by lexical
features and by how often addresses of the same host suffix are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm.common import ascii_lower, free_name, materialize
from heatline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Decided addresses that the trees learn from at most; suffix statistics cover all of them.
SAMPLE = 20_000


@dataclass(frozen=True)
class Rule:
    """Decides the addresses of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def covers(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return total - share * F.log2(share)

    return F.aggregate(F.filter(F.array_distinct(F.split(text, "")), lambda c: c != ""), F.lit(0.0), add)


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size, query = F.length(url), F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return {
        "f_length": size.cast("double"), "f_host_length": F.length(host).cast("double"), "f_labels": count(host, r"\."),
        "f_depth": count(path, "/[^/]"), "f_digits": count(url, "[0-9]") / F.greatest(size, F.lit(1)),
        "f_entropy": _entropy(url), "f_parameters": count(query, "[^&]+"), "f_signs": count(url, "[-_%=.]"),
    }


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``; columns of these names are replaced.

    The longest rule that covers an address decides, and ``rule`` is its host
    and path. Where no rule does, ``rule`` is null and the trees decide. Null
    addresses are judged like empty ones. If rules decide no address of
    ``pages``, the rest is allowed; if they decide all alike, so is the rest.
    """
    pages = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))

    def first(value) -> Column:
        return F.coalesce(*(F.when(r.covers(F.col("host"), F.col("path")), value(r)) for r in ordered), F.lit(None).cast("string"))

    judged = pages.withColumns({"rule": first(lambda r: r.host + r.path), "verdict": first(lambda r: r.verdict)})

    names = _features(F.lit(""), F.lit(""), F.lit(""))
    suffix, url = free_name(judged, "suffix"), F.coalesce(F.col(url_col), F.lit(""))
    judged = judged.withColumn(suffix, F.substring_index("host", ".", -1))
    blocked = (F.col("verdict") == BLOCK).cast("double")
    decided = judged.where("verdict is not null").select(
        suffix, blocked.alias("label"), url.alias("url"), *(c.alias(n) for n, c in _features(url, F.col("host"), F.col("path")).items()))
    counts = decided.groupBy(suffix).agg(F.sum("label").alias("blocked"), F.count("label").alias("decided"))
    statistics = materialize(counts, "suffix-statistics")
    total = statistics.agg(F.sum("blocked").alias("blocked"), F.sum("decided").alias("decided")).first()
    if not total["decided"] or total["blocked"] in (0, total["decided"]):
        return judged.withColumn("verdict", F.coalesce("verdict", F.lit(BLOCK if total["blocked"] else ALLOW))).drop(suffix)

    share = total["blocked"] / total["decided"]
    rates = statistics.select(suffix, ((F.col("blocked") + share) / (F.col("decided") + 1)).alias("f_suffix"), F.log1p("decided").alias("f_suffix_decided"))
    columns = [*names, "f_suffix", "f_suffix_decided"]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    sample = materialize(decided.orderBy(F.xxhash64("url"), "url").limit(SAMPLE).join(rates, suffix).select("label", *columns), "decided-urls")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(assembler.transform(sample).select("label", "features"))

    known = judged.join(rates, suffix, "left")
    known = known.withColumns(_features(url, F.col("host"), F.col("path")) | {
        "f_suffix": F.coalesce("f_suffix", F.lit(share)), "f_suffix_decided": F.coalesce("f_suffix_decided", F.lit(0.0))})
    told = trees.transform(assembler.transform(known))
    return told.withColumn("verdict", F.coalesce("verdict", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))).select(
        *(c for c in judged.columns if c != suffix))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and whether it may be used."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
