"""Find personal data, and the words around it that give it away.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Removing those alone can leave words that still identify the person,
such as a name that always stands with one address. The corpus tells which:
for a word and a protected entity that share documents, the pointwise mutual
information over documents, divided by the entity's own information, is the
part of the entity that the word discloses (1: the word occurs only with this
entity). Words above one threshold are replaced by a general label wherever
they stand in these documents, those above a higher one are removed.

Everything here is DataFrame expressions. Positions count code points from 0,
with the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.storage import written

KINDS = ("email", "ip", "card", "phone", "term")

# Possessive loops and the checks before a match save retries at every character of a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # a text without this has no match
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

TERM = r"\p{L}{3,}+"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"  # whole phrases look like words
DISCOUNT = 2 / 3  # of one shared text, which may be chance: the fewer there are, the less they show
# Bits of doubt about the entity that are left to a reader of the word.
GENERALISE_UP_TO = 2.0
REMOVE_UP_TO = 1.0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the sum of digits, every second from the right doubled, is a multiple of ten."""
    at = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, at(i)).when(at(i) > 4, at(i) * 2 - 9).otherwise(at(i) * 2)
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def located(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """The valid matches of a pattern, leftmost first without overlap, as an array of spans.

    Splitting at the matches gives the text between them; the running length
    of both is each match's place.
    """
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    number = KINDS.index(kind)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), part["value"].alias("value"))
        found = F.when(part["value"].isNotNull() & valid(part["value"]), F.array_append(state["found"], span))
        return F.struct(end.alias("at"), found.otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    return F.aggregate(parts, start, step, lambda state: state["found"])


def base_spans(text: Column) -> Column:
    """Spans of the four patterns in a text, by start and kind; none for null."""
    none = F.array().cast(SPAN)
    found = [
        F.when(F.contains(text, F.lit(NEEDED[kind])) & text.rlike(pattern), located(text, kind, pattern, partial(_valid, kind))).otherwise(none)
        for kind, pattern in PATTERNS.items()
    ]
    return F.sort_array(F.concat(*found))


def _terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _term_counts(docs: DataFrame) -> DataFrame:
    """For the hash of each word of the corpus, the number of documents that hold it."""
    hashes = docs.select(F.explode(F.transform(_terms(F.col("text")), lambda w: F.xxhash64(w))).alias("term_hash"))
    return hashes.groupBy("term_hash").agg(F.count(F.lit(1)).alias("n_term"))


def disclosing_terms(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Spans of words that disclose an entity of their document: ``row`` and ``terms``.

    ``marked`` holds the documents with entities: ``row``, ``spans``, and
    ``rest``, the text with blanks in place of the entities. Words count
    wherever they stand in these texts, and are marked at every place.

    A word discloses an entity if most documents with the word hold it, in a
    corpus of any size. The shared documents are discounted by the number of
    different texts, so that copies of a text count as one, and a single text
    discloses only through words that stand nowhere else. In scripts without
    spaces nearly every phrase is unique, so there a phrase must share two.
    """
    # Entities of the same documents share all counts, so one of them stands for all: a long list of addresses
    # in one document does not multiply its words.
    names = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    places = marked.select("row", F.explode(names).alias("name"))
    same = places.groupBy("name").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor(F.xxhash64("row")).alias("entity"))
    entities = places.join(same, "name").groupBy("row").agg(F.collect_set(F.struct("entity", "n_entity")).alias("entities"))
    beside = (
        marked.join(written(entities, "entities"), "row")
        .select("row", "entities", F.xxhash64("rest").alias("text_hash"), F.explode(_terms(F.col("rest"))).alias("term"))
        .select("row", "text_hash", "term", F.inline("entities"))
    )
    pairs = (
        beside.groupBy("entity", "n_entity", "term")
        .agg(F.count(F.lit(1)).alias("n_both"), F.countDistinct("text_hash").alias("n_texts"))
        .where((F.col("n_texts") > 1) | ~F.col("term").rlike(UNSPACED))
        .withColumn("n_both", F.col("n_both") * (1 - DISCOUNT / F.col("n_texts")))
        .withColumn("term_hash", F.xxhash64("term"))
    )
    flagged = (
        pairs.join(_term_counts(docs), "term_hash")
        .withColumn("doubt", F.log2(F.col("n_term") / F.col("n_both")))
        .where(F.col("doubt") <= GENERALISE_UP_TO)
        .select("entity", "term", "term_hash", "doubt")
    )
    removed = F.when(F.col("doubt") <= REMOVE_UP_TO, F.col("term_hash"))
    found = (
        beside.join(flagged, ["entity", "term"])
        .groupBy("row")
        .agg(F.collect_set("term_hash").alias("flagged"), F.collect_set(removed).alias("removed"))
    )
    within = lambda hashes, word: F.array_contains(hashes, F.xxhash64(F.lower(word)))
    at = located(F.col("rest"), "term", TERM, lambda word: within(F.col("flagged"), word))
    labelled = F.transform(at, lambda s: s.withField("value", F.when(within(F.col("removed"), s["value"]), "").otherwise("[TERM]")))
    return marked.join(found, "row").select("row", labelled.alias("terms"))


def mark_private(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Every document's private spans: a struct ``doc`` of the columns to keep, and ``spans``.

    ``spans`` is ordered by start and kind. For the four patterns ``value`` is
    the matched text, for a term its replacement. One row comes out for each
    row that goes in; a null text has no spans.
    """
    text = F.col("text")
    blank = lambda rest, s: F.overlay(rest, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1)
    marked = written(
        docs.select(F.struct(*keep).alias("doc"), "text", F.monotonically_increasing_id().alias("row"))
        .withColumn("spans", base_spans(text))
        .withColumn("rest", F.when(F.size("spans") > 0, F.aggregate("spans", text, blank)))
        .drop("text"),
        "private",
    )
    terms = disclosing_terms(docs.select("text"), marked.where(F.size("spans") > 0))
    spans = F.sort_array(F.concat("spans", F.coalesce("terms", F.array().cast(SPAN))))
    return marked.join(terms, "row", "left").select("doc", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def without_private_data(docs: DataFrame) -> DataFrame:
    """The documents with every private span of ``text`` replaced by a label such as ``[EMAIL]``.

    Terms are generalised or removed. Where spans overlap, the part already
    replaced is not replaced again. All other columns stay as they are.
    """
    marked = mark_private(docs, docs.columns).select("doc.*", F.col("spans").alias("_spans"))
    labels = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS[:-1]))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        label = F.when(span["kind"] == KINDS.index("term"), span["value"]).otherwise(F.get(labels, span["kind"]))
        added = F.when(span["start"] >= state["at"], F.concat(gap, label)).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], added).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    cleaned = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step, rest)).otherwise(F.col("text"))
    return marked.withColumn("text", cleaned).select(docs.columns)
