"""URL filtering by host and path rules, extended by association rules mined from labelled URLs.

Given rules decide the URLs they fit. Their verdicts, or any other labels,
then teach the rest: FP-growth finds combinations of URL parts that are
frequent together with a label, and the combinations that predict it with
enough confidence become rules themselves. To match them, each rule waits in
an inverted index under its rarest part, so a URL meets only rules of which
it has that part. Parts that always occur together count as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.storage import written

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.002  # part of the labelled URLs that have the combination and the label
MIN_CONFIDENCE = 0.8  # part of the URLs with the combination that have the label

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty for null and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null and for text without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """A struct of the name and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(str(r)), r)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_parts(url: Column) -> Column:
    """The distinct parts of a URL: host labels, path segments with numbers made alike, and query keys."""
    named = lambda prefix, items: F.transform(F.filter(items, lambda x: x != ""), lambda x: F.concat(F.lit(prefix), x))
    segments = F.split(F.regexp_replace(F.lower(path_of(url)), "[0-9]+", "0"), "/")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    return F.sort_array(
        F.array_distinct(F.concat(named("host:", F.split(host_of(url), r"\.")), named("path:", segments), named("key:", keys)))
    )


def frequent_parts(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """The parts that enough labelled URLs have: ``part``, ``item``, ``n``, ``labels`` and ``total``.

    Parts that occur in exactly the same URLs are one ``item``, named after
    the first of them. ``labels`` holds each label of the part's URLs with its
    number of URLs. ``total`` is the number of all labelled URLs.
    """
    total = labelled.count()
    seen = labelled.select(F.explode("parts").alias("part"), "label", F.xxhash64("parts").cast("decimal(20,0)").alias("url"))
    by_label = seen.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("url").alias("urls"))
    parts = by_label.groupBy("part").agg(
        F.sum("n").alias("n"),
        F.sum("urls").alias("urls"),
        F.collect_list(F.struct("label", F.col("n").alias("n_both"))).alias("labels"),
    )
    parts = parts.where(F.col("n") >= min_support * total)
    same = Window.partitionBy("n", "urls")
    return parts.select("part", F.min("part").over(same).alias("item"), "n", "labels", F.lit(total).alias("total"))


def open_items(urls: DataFrame, parts: DataFrame) -> DataFrame:
    """The items (``item``) whose combinations could decide one of the URLs as well as any single item does.

    An item whose URLs all have one label is as sure as a rule can be. A
    combination with an item that is rarer with each label has less support
    than that, so it decides nothing. An item that all labelled URLs have
    changes no combination. Leaving these out changes no verdict.
    """
    sure = F.size("labels") == 1
    most = F.array_max("labels.n_both").alias("most")
    having = urls.select("parts").distinct().withColumn("part", F.explode("parts")).join(parts.where("n < total"), "part")
    by_url = having.groupBy("parts").agg(F.max(F.when(sure, F.col("n"))).alias("settled"), F.collect_set(F.struct("item", most)).alias("items"))
    return by_url.select("settled", F.inline("items")).where("settled is null or most >= settled").select("item").distinct()


def mine_rules(
    urls: DataFrame, labelled: DataFrame, parts: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Mine the rules that can decide ``urls``: ``items``, ``label``, ``confidence``, ``support`` and ``rarest``.

    ``urls`` has ``parts``, ``labelled`` has ``parts`` and ``label``, and
    ``parts`` is the table of ``frequent_parts``. Items are judged alone by
    their counts, and in combinations of any size by FP-growth. Combinations
    double with each item that many URLs share, so only ``open_items`` are
    combined. ``rarest`` is the item of the rule that the fewest URLs have. No
    labelled URL, or none frequent enough, gives no rules.
    """
    items = parts.where("part = item")
    alone = items.select("item", "n", "total", F.inline("labels")).select(
        F.array("item").alias("items"), "label", (F.col("n_both") / F.col("n")).alias("confidence"), (F.col("n_both") / F.col("total")).alias("support")
    )
    alone = alone.where((F.col("confidence") >= min_confidence) & (F.col("support") >= min_support))

    numbered = written(labelled.select("parts", "label", F.monotonically_increasing_id().alias("row")), "labelled")
    placed = numbered.select("row", F.explode("parts").alias("item")).join(open_items(urls, parts), "item")
    chosen = placed.groupBy("row").agg(F.collect_list("item").alias("items"))
    label = F.concat(F.lit("label:"), "label")
    baskets = numbered.join(chosen, "row", "left").select(F.array_append(F.coalesce("items", F.array().cast("array<string>")), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(written(baskets, "baskets"))
    combined = model.associationRules.where("consequent[0] like 'label:%' and size(antecedent) > 1").select(
        F.col("antecedent").alias("items"), F.substring(F.col("consequent")[0], 7, 1000).alias("label"), "confidence", "support"
    )
    rules = alone.unionByName(combined)
    rarest = F.min_by("item", F.struct("n", "item")).alias("rarest")
    return (
        rules.withColumn("item", F.explode("items")).join(items.select("item", "n"), "item")
        .groupBy("items", "label", "confidence", "support").agg(rarest)
    )


def apply_rules(urls: DataFrame, parts: DataFrame, rules: DataFrame) -> DataFrame:
    """For every distinct ``parts`` of the URLs that some rule fits: ``label`` and ``confidence`` of the best one.

    A URL has an item if it has any of the item's parts. The surest rule
    wins, then the one with more support, then the one with more items.
    """
    index = rules.select(F.col("rarest").alias("item"), F.col("items").alias("needed"), "label", "confidence", "support")
    exploded = urls.select("parts").distinct().withColumn("part", F.explode("parts"))
    having = exploded.join(parts.select("part", "item"), "part").groupBy("parts").agg(F.collect_set("item").alias("items"))
    fitting = having.withColumn("item", F.explode("items")).join(index, "item").where(F.size(F.array_except("needed", "items")) == 0)
    order = F.struct("confidence", "support", F.size("needed"), "label")
    return fitting.groupBy("parts").agg(F.max_by(F.struct("label", "confidence"), order).alias("best")).select("parts", "best.*")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every URL.

    Returns the id column, ``host``, ``path``, ``rule`` (the given rule that
    decided, or null), ``verdict`` and ``confidence`` (of the mined rule that
    decided, else null). A URL that no rule fits is allowed. One row comes
    out for each row that goes in.
    """
    url = F.col(url_column)
    parsed = written(
        pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), url_parts(url).alias("parts"))
        .withColumn("given", longest_rule(rules, F.col("host"), F.col("path"))),
        "urls",
    )
    labelled = parsed.where("given is not null").select("parts", F.col("given.verdict").alias("label"))
    parts = written(frequent_parts(labelled), "parts")
    others = parsed.where("given is null")
    mined = written(mine_rules(others, labelled, parts), "rules")
    predicted = written(apply_rules(others, parts, mined), "predicted")
    return parsed.join(predicted, "parts", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "label", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("given").isNull(), F.col("confidence")).alias("confidence"),
    )
