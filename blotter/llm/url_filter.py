"""Allow or block URLs: by a list of host and path rules, else by gradient-boosted trees on how the URL looks.

Method of the trees: lexical features (lengths, depth, digit ratio, entropy,
parameter counts, statistics of the host's suffix and of the path's first part),
trained on labelled URLs.
Everything is DataFrame functions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import bounded_sample, place_of
from blotter.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`block` or `allow` for a host, its subdomains, and paths that begin with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL and for text without "://"."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of `verdict` and `text`, or NULL. For lists of up to some hundred rules."""
    if not rules:
        return F.lit(None).cast("struct<verdict string, text string>")
    fields = ("verdict", "text", "host", "path")
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    known = F.array(*[F.struct(*[F.lit(getattr(r, f)).alias(f) for f in fields]) for r in longest_first])

    def fits(rule: Column) -> Column:
        below = F.endswith(F.concat(F.lit("."), host), F.concat(F.lit("."), rule.host))
        return below & F.startswith(path, rule.path)

    return F.get(F.filter(known, fits), F.lit(0))


def entropy(text: Column) -> Column:
    """Bits per character of the text's own character distribution; 0 for an empty text."""
    size = F.length(text)

    def part(c: Column) -> Column:
        share = (size - F.length(F.replace(text, c, F.lit("")))) / size
        return -share * F.log2(share)

    characters = F.array_distinct(F.split(text, ""))
    parts = F.transform(F.filter(characters, lambda c: c != ""), part)
    return F.coalesce(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))


def section_of(path: Column) -> Column:
    """The path's first part, without slashes."""
    return F.split_part(path, F.lit("/"), F.lit(2))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the numeric features of `url`, `host` and `path` that the trees use, `suffix` and `section`."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    digits = length - F.length(F.translate(url, "0123456789", ""))
    count = lambda text, c: F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))
    return urls.withColumns({
        "url_length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "path_depth": count(F.col("path"), "/").cast("double"),
        "host_depth": count(F.col("host"), ".").cast("double"),
        "hyphens": count(F.col("host"), "-").cast("double"),
        "digit_ratio": F.coalesce(digits / F.nullif(length, F.lit(0)), F.lit(0.0)),
        "parameters": count(url, "=").cast("double"),
        "url_entropy": entropy(url),
        "suffix": F.substring_index("host", ".", -1),
        "section": section_of(F.col("path")),
    })


FEATURES = ("url_length", "host_length", "path_length", "path_depth", "host_depth", "hyphens", "digit_ratio",
            "parameters", "url_entropy", "suffix_rarity", "section_blocked")
BROADCAST_KEYS = 100_000  # larger tables of statistics are joined by a shuffle
UNSEEN_RARITY = 64.0


@dataclass(frozen=True)
class UrlModel:
    """Trained trees with the statistics they were trained on."""

    trees: PipelineModel
    suffixes: DataFrame  # suffix, suffix_rarity
    sections: DataFrame  # section, section_blocked


def _small_if_counted(table: DataFrame) -> DataFrame:
    table = materialize(table)
    return F.broadcast(table) if table.count() <= BROADCAST_KEYS else table


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """How rare each suffix is among all `urls`: 0 for over half of them, 1 for over a quarter, and so on.

    Whole steps keep trees from telling single suffixes apart. Rules often name a
    suffix only to block, or only to allow, which says nothing on its other URLs.
    """
    counts = materialize(urls.groupBy(F.substring_index("host", ".", -1).alias("suffix")).count())
    total = counts.agg(F.sum("count")).first()[0]
    return _small_if_counted(counts.select("suffix", F.floor(F.log2(F.lit(total) / F.col("count"))).cast("double").alias("suffix_rarity")))


def section_statistics(labelled: DataFrame) -> DataFrame:
    """The blocked share of URLs with each first part of the path, drawn towards one half where there are few."""
    share = (F.sum("blocked") + 10) / (F.count("*") + 20)
    return _small_if_counted(labelled.groupBy(section_of(F.col("path")).alias("section")).agg(share.alias("section_blocked")))


def _with_statistics(features: DataFrame, suffixes: DataFrame, sections: DataFrame) -> DataFrame:
    joined = features.join(suffixes, "suffix", "left").join(sections, "section", "left")
    return joined.fillna({"suffix_rarity": UNSEEN_RARITY, "section_blocked": 0.5})


def train(labelled: DataFrame, max_rows: int = 5000, trees: int = 10, depth: int = 4) -> UrlModel | None:
    """Fit trees on at most `max_rows` URLs; None unless both labels occur among them.

    `labelled` has `url`, `host`, `path` and `blocked` (0.0 or 1.0; other rows
    count for the rarity of suffixes only). Half of the labelled URLs give the
    statistics of sections and the other half trains the trees, so that no URL's
    own label is among its features.
    """
    usable = labelled.where(F.col("blocked").isin(0.0, 1.0)).select("url", "host", "path", "blocked")
    counted = place_of("url", seed=5) < 0.5
    sample = materialize(lexical_features(bounded_sample(usable.where(~counted), "url", max_rows)).repartition(1))
    if sample.select("blocked").distinct().count() < 2:
        return None
    statistics = suffix_statistics(labelled), section_statistics(usable.where(counted))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    data = assembler.transform(_with_statistics(sample, *statistics)).select("features", "blocked")
    model = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=trees, maxDepth=depth, seed=11).fit(data)
    return UrlModel(PipelineModel([assembler, model]), *statistics)


def score(urls: DataFrame, model: UrlModel) -> DataFrame:
    """`urls` (with `url`, `host` and `path`) and the trees' `prediction`: 1.0 to block, 0.0 to allow."""
    return model.trees.transform(_with_statistics(lexical_features(urls), model.suffixes, model.sections))


def judge(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", max_rows: int = 5000) -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` (allow or block).

    The longest fitting rule decides. URLs without one get the trees' verdict,
    which learn from the URLs that rules decide; if those are all allowed or all
    blocked, or there are none, URLs without a rule are allowed. Columns of
    `pages` with the result's names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    kept = [F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(pages.columns)]
    urls = pages.select(*kept, F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumn("match", rule).withColumns({"rule": F.col("match.text"), "by_rule": F.col("match.verdict")}).drop("match")
    blocked = F.when(F.col("by_rule") == "block", 1.0).when(F.col("by_rule") == "allow", 0.0)
    model = train(urls.withColumn("blocked", blocked), max_rows)
    if model:
        scored = score(urls, model)
        by_looks = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    else:
        scored, by_looks = urls, F.lit("allow")
    result = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": F.coalesce("by_rule", by_looks)}
    own = [F.col(f"in_{i}").alias(c) for i, c in enumerate(pages.columns) if c not in result]
    return scored.select(*own, *[v.alias(k) for k, v in result.items()])
