"""Analyses over the curated movies that count each film once per group.

The curated rows fan a film out by genre item and by linked credits record. A
film here is one catalog film, identified by ``(title, runtime)`` (the catalog
dedupe makes that unique), and its money is the same on all of its rows. Each
analysis therefore first reduces the rows to distinct ``(group, film)`` pairs
with a partial-then-final aggregate, and only then sums. Both steps are
distributed; no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions import trimmed_items

FILM_KEY = ("title", "runtime")


def _once_per_film(rows: DataFrame, group: list, measures: tuple[str, ...]) -> DataFrame:
    """One row per (group, film) with the film's measures."""
    return rows.groupBy(*group, *FILM_KEY).agg(*[F.first(m, ignorenulls=True).alias(m) for m in measures])


def revenue_by_genre_period(curated: DataFrame) -> DataFrame:
    """Base-month revenue per genre item and release year, each film once."""
    rows = curated.withColumn("release_year", F.year("release_date"))
    films = _once_per_film(rows, ["genre_new", "release_year"], ("revenue_adjusted_cpi",))
    return (
        films.groupBy("genre_new", "release_year")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.sum("revenue_adjusted_cpi").alias("revenue_adjusted"),
        )
        .withColumn("avg_revenue_adjusted", F.col("revenue_adjusted") / F.col("films"))
    )


def _roi(curated: DataFrame, group: str) -> DataFrame:
    films = _once_per_film(
        curated.where((F.col("budget") > 0) & F.col(group).isNotNull()),
        [group],
        ("revenue_adjusted_cpi", "budget_adjusted_cpi"),
    )
    return (
        films.groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.sum("revenue_adjusted_cpi").alias("revenue_adjusted"),
            F.sum("budget_adjusted_cpi").alias("budget_adjusted"),
        )
        .withColumn(
            "roi",
            F.try_divide(F.col("revenue_adjusted") - F.col("budget_adjusted"), F.col("budget_adjusted")),
        )
    )


def adjusted_roi_by_director(curated: DataFrame) -> DataFrame:
    """Base-month return on investment per director, films with a positive budget."""
    return _roi(curated, "director")


def lead_star(stars: str = "stars"):
    """First non-empty name of a cleaned stars list."""
    return F.get(trimmed_items(stars), 0)


def adjusted_roi_by_lead_star(curated_with_stars: DataFrame) -> DataFrame:
    """Base-month return on investment per lead actor.

    ``curated_with_stars`` are curated rows that also carry the linked
    credits record's cleaned ``stars``.
    """
    rows = curated_with_stars.withColumn("lead_star", lead_star())
    return _roi(rows, "lead_star")


def budget_efficiency_by_year(curated: DataFrame) -> DataFrame:
    """Nominal revenue per dollar of budget by release year, each film once."""
    rows = curated.where(F.col("budget") > 0).withColumn("release_year", F.year("release_date"))
    films = _once_per_film(rows, ["release_year"], ("revenue", "budget"))
    return (
        films.groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.sum("revenue").alias("revenue"),
            F.sum("budget").alias("budget"),
        )
        .withColumn("efficiency", F.try_divide(F.col("revenue").cast("double"), F.col("budget").cast("double")))
    )


def company_genre_allocation(curated_with_companies: DataFrame) -> DataFrame:
    """Each production company's base-month budget share across genre items.

    ``curated_with_companies`` are curated rows that also carry the film's raw
    ``production_companies``. A film counts once per (company, genre) and once
    in its company's total, so a company's shares can sum above 1.
    """
    rows = curated_with_companies.where(F.col("budget") > 0).withColumn(
        "company", F.explode(trimmed_items("production_companies"))
    )
    pairs = _once_per_film(rows, ["company", "genre_new"], ("budget_adjusted_cpi",))
    per_pair = pairs.groupBy("company", "genre_new").agg(
        F.count(F.lit(1)).alias("films"), F.sum("budget_adjusted_cpi").alias("budget_adjusted")
    )
    # The company total is an aggregate joined back on the company, not a
    # window over it: a company holding a large share of films is reduced
    # map-side instead of being sorted whole in one task.
    # It starts from the (company, genre, film) rows already reduced above,
    # whose shuffle Spark reuses, instead of exploding the curated rows again.
    per_company = (
        _once_per_film(pairs, ["company"], ("budget_adjusted_cpi",))
        .groupBy("company")
        .agg(F.sum("budget_adjusted_cpi").alias("_company_total"))
    )
    return (
        per_pair.join(per_company, "company")
        .withColumn("budget_share", F.try_divide(F.col("budget_adjusted"), F.col("_company_total")))
        .drop("_company_total")
    )


def approx_revenue_quantiles_by_genre(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate revenue quartiles per genre item.

    Each quartile is an actual revenue of the group whose rank is within
    ``1/accuracy`` of the group's row count of the exact rank; the sketch is
    merged map-side, so a large genre never gathers in one task.
    """
    quartiles = F.percentile_approx("revenue", [0.25, 0.5, 0.75], accuracy)
    return (
        curated.groupBy("genre_new")
        .agg(F.count(F.lit(1)).alias("rows"), quartiles.alias("_q"))
        .select(
            "genre_new",
            "rows",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def approx_distinct_directors_by_year(curated: DataFrame) -> DataFrame:
    """Distinct directors per release year.

    Counted exactly with a two-level aggregate (distinct pairs, then a count),
    which is as distributed as a sketch and keeps small years exact, where a
    HyperLogLog estimate can be off by one.
    """
    pairs = (
        curated.where(F.col("director").isNotNull())
        .select(F.year("release_date").alias("release_year"), "director")
        .distinct()
    )
    return pairs.groupBy("release_year").agg(F.count(F.lit(1)).alias("directors"))


def fit_budget_revenue_trend(points: DataFrame) -> DataFrame:
    """Least-squares fit of log10(revenue) on log10(budget), with n and r2.

    ``points`` has positive ``budget`` and ``revenue``. Slope, intercept and r2
    are NULL with fewer than two points or when every budget is equal. The
    moments are Spark's merge-stable central moments, not raw power sums, so
    the fit does not lose precision on many points.
    """
    logs = points.select(F.log10("budget").alias("x"), F.log10("revenue").alias("y"))
    stats = logs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        (F.min("x") < F.max("x")).alias("spread"),
        F.avg("y").alias("my"),
    )
    fits = (F.col("n") >= 2) & F.col("spread")
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, F.pow(F.col("cxy"), 2) / (F.col("vx") * F.col("vy"))).otherwise(F.lit(None))
    return stats.select(
        "n",
        F.when(fits, slope).alias("slope"),
        F.when(fits, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fits, r2).cast("double").alias("r2"),
    )


def top_films_adjusted(curated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` films with the highest base-month revenue, each film once.

    Unlike the top-rows report, a film with several genre items or credits
    records takes one place. Ties are broken by title, then runtime.
    """
    films = curated.groupBy(*FILM_KEY).agg(
        F.first("release_date", ignorenulls=True).alias("release_date"),
        F.first("revenue_adjusted_cpi", ignorenulls=True).alias("revenue_adjusted"),
        F.first("budget_adjusted_cpi", ignorenulls=True).alias("budget_adjusted"),
    )
    return films.orderBy(
        F.desc_nulls_last("revenue_adjusted"), F.asc_nulls_last("title"), F.asc_nulls_last("runtime")
    ).limit(k)


def certificate_mix_by_year(curated: DataFrame) -> DataFrame:
    """Films per release year and certificate class, and their share of the year.

    A film counts once per class it is linked with; ``share`` divides by the
    year's distinct films, so a year's shares can sum above 1 when a film's
    credits records disagree on the class.
    """
    rows = curated.withColumn("release_year", F.year("release_date"))
    film_classes = rows.select("release_year", "certificate", *FILM_KEY).distinct()
    per_class = film_classes.groupBy("release_year", "certificate").agg(F.count(F.lit(1)).alias("films"))
    # Year totals come from the same distinct rows, so the curated rows are
    # scanned once and the distinct step's shuffle is reused.
    per_year = (
        film_classes.select("release_year", *FILM_KEY)
        .distinct()
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("_year_films"))
    )
    return (
        per_class.join(per_year, "release_year")
        .withColumn("share", F.col("films") / F.col("_year_films"))
        .drop("_year_films")
    )


def curated_movies_by_decade(curated: DataFrame) -> DataFrame:
    """Films and their base-month revenue per release decade and certificate class."""
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    films = _once_per_film(curated.withColumn("decade", decade), ["decade", "certificate"], ("revenue_adjusted_cpi",))
    return films.groupBy("decade", "certificate").agg(
        F.count(F.lit(1)).alias("films"), F.sum("revenue_adjusted_cpi").alias("revenue_adjusted")
    )


def director_trailing_revenue(curated: DataFrame, months: int = 12) -> DataFrame:
    """Each director's films and base-month revenue over the last ``months`` months, for every month that has any.

    A director's films are added up by month first; each month then counts in
    its own window and in those of the months after it.
    """
    rows = curated.where(F.col("director").isNotNull())
    films = _once_per_film(rows, ["director", "release_month"], ("revenue_adjusted_cpi",))
    monthly = films.groupBy("director", "release_month").agg(
        F.count(F.lit(1)).alias("films"), F.sum("revenue_adjusted_cpi").alias("revenue_adjusted")
    )
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    windows = monthly.select("*", later.alias("later")).withColumn("month", F.add_months("release_month", F.col("later")))
    return windows.groupBy("director", "month").agg(
        F.sum("films").alias("films"), F.sum("revenue_adjusted").alias("revenue_adjusted")
    )


def release_competition(curated: DataFrame, days: int = 14) -> DataFrame:
    """Per film: how many others of a shared genre opened within ``days`` days, and their base-month revenue.

    Films with the same genres and release date have the same rivals, so they
    are first added up to one cell. Cells meet by genre and by a block of
    dates a window wide; two cells that share several genres count in the
    first of them only. The work depends on the number of dates and genre
    combinations, not on the number of films squared. Revenues are added as
    decimals, so that a film's own can be taken off again exactly.
    """
    revenue = F.coalesce(F.col("revenue_adjusted_cpi").cast("decimal(38,9)"), F.lit(0).cast("decimal(38,9)"))
    films = curated.groupBy(*FILM_KEY).agg(
        F.first("release_date").alias("release_date"),
        F.first("revenue_adjusted_cpi").alias("revenue_adjusted_cpi"),
        F.sort_array(F.collect_set("genre_new")).alias("genres"),
    )
    cells = films.groupBy("release_date", "genres").agg(F.count(F.lit(1)).alias("n"), F.sum(revenue).alias("total"))
    day = F.unix_date("release_date")
    width = 2 * days + 1
    block = lambda d: F.floor(d / width)
    asking = cells.select("release_date", "genres", F.explode("genres").alias("genre"))
    asking = asking.select("*", F.explode(F.sequence(block(day - days), block(day + days))).alias("block"))
    others = cells.select(
        F.col("release_date").alias("other_date"), F.col("genres").alias("other_genres"), "n", "total", F.explode("genres").alias("genre"), block(day).alias("block")
    )
    near = F.abs(F.datediff("other_date", "release_date")) <= days
    first_shared = F.col("genre") == F.array_min(F.array_intersect("genres", "other_genres"))
    rivals = asking.join(others, ["genre", "block"]).where(near & first_shared).groupBy("release_date", "genres").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return films.join(rivals, ["release_date", "genres"]).select(
        *FILM_KEY,
        "release_date",
        F.col("revenue_adjusted_cpi").alias("revenue_adjusted"),
        (F.col("n") - 1).alias("rivals"),
        (F.col("total") - revenue).cast("double").alias("rivals_revenue_adjusted"),
    )
