"""Text statistics of documents and robust outlier rejection on them.

The statistics are plain counts over a text's words and lines. A fixed rule
fails texts that are very short or repeat themselves. All others are judged
against documents of their own language and source, and the fewer there are,
the more also against those of the language and of the whole corpus: a minimum covariance
determinant fit finds the centre and spread of the statistics over the most
concentrated part of the group, which a minority of junk cannot shift, and a
document too far from that centre, in Mahalanobis distance, is rejected.

Everything here is DataFrame expressions. A fit works on one short row per
document, and its parameters are a table with a row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.storage import written

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Statistics that are judged, each with its resolution: the least spread that counts as normal.
MEASURES = {"word_length": 0.15, "symbol_rate": 0.08, "capital_rate": 0.04, "repeated_line_rate": 0.05}
PRIOR_WORDS = 30  # short texts are pulled towards an average text by as many average words
PRIOR_LENGTH = 6.0

KEPT_SHARE = 0.75  # part of a group that a fit trusts
STEPS = 3
PRIOR_DOCUMENTS = 150  # what a wider group's fit weighs when it is mixed with a narrower one's
CHI2_MEDIAN = 3.3567  # of four degrees of freedom
MAX_DISTANCE = 43.0  # squared; normal measures exceed it once in 10^8 documents


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words in windows of five words that the
    text holds at least twice. A null text has no words. Existing columns of
    these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    inner = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    removed = lambda chars: F.length(F.translate(text, chars, ""))
    words, grams, order, places = (F.col(f"_{c}") for c in ("words", "grams", "order", "places"))
    counted = (
        docs.withColumn("_words", F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SPACE}]+")))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": removed(SPACE).cast("long"),
                "n_symbols": (F.length(text) - removed(SYMBOLS)).cast("long"),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            }
        )
        .withColumn(
            "_grams",
            F.slice(
                F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW)))),
                1,
                F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)),
            ),
        )
    )
    # Only texts with a repeated window pay for sorting their windows.
    repeats = F.size(F.array_distinct(grams)) < F.size(grams)
    same = lambda a, b: a["gram"] == b["gram"]
    return (
        counted.withColumn(
            "_order",
            F.when(repeats, F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))),
        )
        .withColumn(
            "_places",
            F.sort_array(
                F.transform(
                    F.filter(order, lambda x, i: same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1))),
                    lambda x: x["place"],
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
                F.lit(0),
            ).cast("long"),
        )
        .drop("_words", "_lines", "_grams", "_order", "_places")
    )


def fails_rule() -> Column:
    """Too few words, or too large a part of them repeated, by the counts."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def measures() -> dict[str, Column]:
    """The judged statistics from the counts: rates, with square roots to even out their spread."""
    words = F.col("n_words") + PRIOR_WORDS
    return {
        "word_length": (F.col("word_chars") + PRIOR_WORDS * PRIOR_LENGTH) / words,
        "symbol_rate": F.sqrt(F.col("n_symbols") / words),
        "capital_rate": F.sqrt(F.col("n_capitals") / (words * PRIOR_LENGTH)),
        "repeated_line_rate": F.sqrt(F.col("n_dup_lines") / words),
    }


def _factor(fit: DataFrame, resolutions: Sequence[float]) -> DataFrame:
    """Add the Cholesky factor of each row's covariance, after adding the resolutions to its diagonal."""
    for i in range(len(resolutions)):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            own = F.sqrt(rest + resolutions[i] ** 2) if i == j else rest / F.col(f"root_{j}_{j}")
            fit = fit.withColumn(f"root_{i}_{j}", own)
    return fit


def squared_distance(names: Sequence[str]) -> Column:
    """Squared Mahalanobis distance, from the measures and the fit's mean and Cholesky factor in one row."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for k in range(i):
            rest = rest - F.col(f"root_{i}_{k}") * solved[k]
        solved.append(rest / F.col(f"root_{i}_{i}"))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def group_key(columns: Sequence[str]) -> Column:
    """A key for the values of the columns; keys of different numbers of columns differ."""
    return F.concat(F.lit(f"{len(columns)}:"), F.to_json(F.struct(*columns)) if columns else F.lit(""))


def _mixed(own: DataFrame, level: int) -> DataFrame:
    """Mix the fit in the columns of a level with the one in ``mean_*`` and ``cov_*``, by the level's size.

    The difference of the centres adds to the spread, most where neither fit
    outweighs the other: a few documents move the limits, many set them.
    """
    size = len(MEASURES)
    share = F.coalesce(F.col(f"fit_{level}.n") / (F.col(f"fit_{level}.n") + PRIOR_DOCUMENTS), F.lit(0.0))
    apart = [F.coalesce(F.col(f"fit_{level}.mean_{i}") - F.col(f"mean_{i}"), F.lit(0.0)) for i in range(size)]
    mixed = {f"mean_{i}": F.col(f"mean_{i}") + share * apart[i] for i in range(size)}
    for i in range(size):
        for j in range(i + 1):
            cov = F.col(f"cov_{i}_{j}")
            change = F.coalesce(F.col(f"fit_{level}.cov_{i}_{j}") - cov, F.lit(0.0))
            mixed[f"cov_{i}_{j}"] = cov + share * change + share * (1 - share) * apart[i] * apart[j]
    return own.withColumns(mixed)


def fit_groups(counts: DataFrame, group_columns: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Fit the centre and spread of the measures for every group: one row per ``group_key``.

    ``counts`` holds one row per document with the columns of ``with_counts``.
    The corpus, each language and each source of a language get a fit of their
    own. It starts from all documents that pass the fixed rule. Each step
    keeps the three quarters of a group that lie closest to the current
    centre and fits them anew, which can only lower the covariance
    determinant. Each fit is then mixed with that of the wider group, which
    weighs as much as ``PRIOR_DOCUMENTS`` documents. Null counts as a group of
    its own.
    """
    names, resolutions = list(MEASURES), list(MEASURES.values())
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    levels = [group_key(group_columns[:k]) for k in range(len(group_columns) + 1)]
    rows = counts.where(~fails_rule()).select(F.explode(F.array(*levels)).alias("group"), *(m.alias(n) for n, m in measures().items()))
    rows = written(rows, "measures")
    moments = [F.count(F.lit(1)).alias("n")]
    moments += [F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)]
    moments += [F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i, j in pairs]

    # Start from medians, which junk shifts little, with the resolutions as the only spread.
    middle = [F.percentile_approx(n, 0.5).alias(f"mean_{i}") for i, n in enumerate(names)]
    flat = [F.lit(0.0).alias(f"cov_{i}_{j}") for i, j in pairs]
    fit = written(_factor(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *middle, *flat), resolutions), "fit")
    distance = squared_distance(names).alias("distance")
    for _ in range(STEPS):
        near = rows.join(fit, "group").select("group", distance).groupBy("group").agg(F.percentile_approx("distance", KEPT_SHARE).alias("radius"))
        inside = rows.join(written(fit.join(near, "group"), "fit"), "group").where(distance <= F.col("radius"))
        fit = written(_factor(inside.groupBy("group").agg(*moments), resolutions), "fit")

    # The inner part of a group is narrower than the group: scale its spread to the median distance expected.
    scale = rows.join(fit, "group").select("group", distance).groupBy("group").agg(
        F.greatest(F.percentile_approx("distance", 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale")
    )
    spread = [((F.col(f"cov_{i}_{j}") + (resolutions[i] ** 2 if i == j else 0.0)) * F.col("scale")).alias(f"cov_{i}_{j}") for i, j in pairs]
    fits = written(fit.join(scale, "group").select("group", F.struct("n", *(f"mean_{i}" for i in range(len(names))), *spread).alias("fit")), "fit")

    mixed = counts.groupBy(*(key.alias(f"key_{k}") for k, key in enumerate(levels))).agg(F.count(F.lit(1)).alias("n"))
    for k in range(len(levels)):
        mixed = mixed.join(fits.select(F.col("group").alias(f"key_{k}"), F.col("fit").alias(f"fit_{k}")), f"key_{k}", "left")
    mixed = mixed.select("*", *(F.col(f"fit_0.{c}") for c in [f"mean_{i}" for i in range(len(names))] + [f"cov_{i}_{j}" for i, j in pairs]))
    for k in range(1, len(levels)):
        mixed = _mixed(mixed, k)
    mixed = mixed.withColumnRenamed(f"key_{len(group_columns)}", "group_key").drop(*(f"key_{k}" for k in range(len(group_columns))), *(f"fit_{k}" for k in range(len(levels))))
    return written(_factor(written(mixed, "fit"), [0.0] * len(names)), "fit")


def with_verdict(counts: DataFrame, fits: DataFrame, group_columns: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared) and ``kept`` to rows with counts.

    A document is kept if it passes the fixed rule and is no outlier of its
    group. Where no document of the corpus passes the rule there is no fit,
    and the rule alone decides.
    """
    judged = counts.withColumn("group_key", group_key(group_columns)).withColumns(measures()).join(fits, "group_key", "left")
    return (
        judged.withColumn("distance", squared_distance(list(MEASURES)))
        .withColumn("base_failed", fails_rule())
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
        .select(*counts.columns, "base_failed", "distance", "kept")
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, with the columns doc_id, lang and source of the input."""
    counts = written(
        with_counts(docs.select("doc_id", "lang", "source", "text")).drop("text"), "counts"
    )
    return with_verdict(counts, fit_groups(counts))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns unchanged.

    Rows are told apart by a hash of their columns, so repeated rows share a verdict. Maps can't
    be hashed and don't matter to it.
    """
    hashable = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]
    key = [F.xxhash64(*hashable).alias("row_hash"), F.xxhash64("text").alias("text_hash")]
    counts = written(with_counts(docs.select("lang", "source", "text", *key)).drop("text"), "counts")
    kept = with_verdict(counts, fit_groups(counts)).where("kept").select("row_hash", "text_hash").distinct()
    return docs.select(F.struct("*").alias("doc"), *key).join(kept, ["row_hash", "text_hash"], "left_semi").select("doc.*")
