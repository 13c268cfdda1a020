"""Personal data in texts, by weakly supervised labelling with DataFrame functions.

Patterns propose candidate spans: strict ones, which are always reported when
they pass their check, and loose ones such as ``name (at) host (dot) org``.
Labelling functions vote on each candidate: the pattern's form, number checks,
lists of known endings and prefixes, words before it, and what it touches.  Expectation
maximisation estimates how reliable each labeller is from how they agree, and the
resulting probabilities train a classifier over the spans' features, which decides
on the loose candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and the look-behinds keep the search linear on long runs of
# one kind of character; they don't change what matches.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
#: What a text must hold at least for a pattern to be tried.
GUARDS = {
    ("email", "strict"): "@", ("ip", "strict"): r"[0-9]\.[0-9]", ("card", "strict"): "[0-9]",
    ("phone", "strict"): r"\+[0-9]", ("email", "loose"): r"[\[(]at[\])]",
    ("ip", "loose"): "[0-9A-Fa-f]:[0-9A-Fa-f]", ("phone", "loose"): r"[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
}

#: Common top-level domains, and the leading digits of card issuers.
DOMAIN_ENDINGS = ["com", "org", "net", "edu", "gov", "info", "io", "co", "de", "fr", "es", "uk", "eu", "ch", "at", "it", "nl"]
CARD_PREFIX = "^(?:4|5[1-5]|2[2-7]|3[4-9]|6)"
#: Words before a span that speak for or against personal data.
CUES = r"(?i)\b(?:e-?mail|mail|contact|write to|phone|tel|call|mobile|fax|card|visa|ip|address|from|user)\b[^\n]{0,15}$"
ANTI_CUES = r"(?i)(?:\b(?:version|release|isbn|order|invoice|token|key|hash|id|serial|page|build)\b[^\n]{0,15}|[=#\"'])$"

LABELLERS = ["by_form", "by_check", "by_list", "by_context", "by_edge"]
ROUNDS = 12
#: Code points in a piece of a text that is masked.
PIECE = 4096
ACCEPT = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.split(F.reverse(digits), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise((d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, form: Column, value: Column) -> Column:
    digits = _digits(value)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when((kind == "ip") & (form == "strict"), value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", (F.length(digits) <= 19) & luhn_valid(F.substring(digits, 1, 20)))
            .when(kind == "phone", F.length(digits).between(10, 15))
            .otherwise(F.lit(True)))


def _hits(text: Column) -> Column:
    """Per pattern with a match: what matched, and the length and edges of the texts between matches."""
    hits = []
    for form, patterns in (("strict", STRICT), ("loose", LOOSE)):
        for kind, pattern in patterns.items():
            between = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
                F.length(gap).alias("length"), F.right(gap, F.lit(40)).alias("tail"), F.left(gap, F.lit(1)).alias("head")))
            hits.append(F.when(text.rlike(GUARDS[kind, form]) & text.rlike(pattern), F.struct(
                F.lit(kind).alias("kind"), F.lit(form).alias("form"),
                F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), between.alias("between"))))
    return F.filter(F.array(*hits), lambda hit: hit.isNotNull())


def _text_key(text: Column) -> Column:
    return F.md5(text)


def candidate_spans(hits: DataFrame) -> DataFrame:
    """One row per candidate: ``key``, ``kind``, ``form``, ``start``, ``end`` (code points), value, votes and features."""
    one = (hits.where(F.size("hits") > 0).select("key", "hits").dropDuplicates(["key"])
           .select("key", F.explode("hits").alias("hit")))
    # Each match takes along only the texts next to it, not all of them.
    matches = F.transform("hit.found", lambda value, i: F.struct(
        value.alias("value"), F.get("hit.between", i).alias("before"), F.get("hit.between", i + 1)["head"].alias("after")))
    each = one.select("key", "hit.kind", "hit.form", F.posexplode(matches).alias("place", "match")).select(
        "key", "kind", "form", "place", "match.*")
    so_far = W.partitionBy("key", "kind", "form").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("before.length") + F.length("value")).over(so_far)
    spans = each.select("key", "kind", "form", "value", (end - F.length("value")).alias("start"), end.alias("end"),
                        F.col("before.tail").alias("tail"), "after", _valid(F.col("kind"), F.col("form"), F.col("value")).alias("valid"))
    # A loose span that overlaps a strict one that passes only says the same again.
    # Both windows grow from their start, which takes one step per span.
    from_left, from_right = (W.partitionBy("key").orderBy(by).rangeBetween(W.unboundedPreceding, 0)
                             for by in (F.asc("start"), F.desc("start")))
    sure = (F.col("form") == "strict") & F.col("valid")
    covered = F.max(F.when(sure, F.col("end"))).over(from_left) > F.col("start")
    reached = F.min(F.when(sure, F.col("start"))).over(from_right) < F.col("end")
    overlaps = F.coalesce(covered, F.lit(False)) | F.coalesce(reached, F.lit(False))
    spans = spans.withColumn("overlaps", overlaps).where((F.col("form") == "strict") | ~F.col("overlaps")).drop("overlaps")
    value, tail, digits = F.col("value"), F.col("tail"), _digits(F.col("value"))
    ending = F.lower(F.regexp_extract("value", r"([A-Za-z]+)$", 1))
    by_list = (F.when(F.col("kind") == "email", F.when(ending.isin(DOMAIN_ENDINGS), 1).otherwise(-1))
               .when(F.col("kind") == "card", F.when(digits.rlike(CARD_PREFIX), 1).otherwise(-1))
               .when((F.col("kind") == "ip") & value.rlike(r"^(?:0|127|255)\."), -1)
               .when((F.col("kind") == "phone") & digits.rlike("^1?+[01]"), -1).otherwise(0))
    touches = F.substring(tail, -1, 1).rlike(r"[\p{L}\p{N}=/\"'_]") | F.col("after").rlike(r"[\p{L}\p{N}=/\"'_]")
    return spans.select(
        "*", F.when(F.col("form") == "strict", 1).otherwise(0).alias("by_form"),
        F.when(F.col("valid"), 1).otherwise(-1).alias("by_check"), by_list.alias("by_list"),
        F.when(tail.rlike(ANTI_CUES), -1).when(tail.rlike(CUES), 1).otherwise(0).alias("by_context"),
        F.when(touches, -1).otherwise(1).alias("by_edge"),
        # Features of the final classifier: bounded sets of values.
        F.array(F.concat(F.lit("kind "), "kind"), F.concat(F.lit("valid "), F.col("kind"), F.lit(" "), F.col("valid").cast("string")),
                F.concat(F.lit("digits "), F.least(F.length(digits), F.lit(20)).cast("string")),
                F.concat(F.lit("touches "), touches.cast("string")),
                F.concat(F.lit("cue "), tail.rlike(CUES).cast("string")),
                F.concat(F.lit("anti-cue "), tail.rlike(ANTI_CUES).cast("string"))).alias("features"))


def _posterior(prior: float, reliability: dict) -> Column:
    """Probability of personal data given the votes, as an expression over the vote columns."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for name in LABELLERS:
        weight = F.lit(0.0)
        for vote in (-1, 0, 1):
            yes, no = reliability[name, vote]
            weight = F.when(F.col(name) == vote, math.log(yes / no)).otherwise(weight)
        odds = odds + weight
    return 1 / (1 + F.exp(-odds))


def estimate_reliabilities(votes: DataFrame, rounds: int = ROUNDS) -> tuple[float, dict]:
    """Expectation maximisation over counted vote patterns (``n`` and the labellers' columns).

    There are at most 3^5 patterns, however many spans were counted, so they are fetched
    once.  It begins with the majority of the votes.  Returns the share of personal data, and
    for each labeller and vote its probability among personal data and among the rest.
    """
    patterns = sorted((tuple(r[name] for name in LABELLERS), r["n"]) for r in votes.select("n", *LABELLERS).collect())
    prior, reliability = 0.5, {(name, vote): (1 / 3, 1 / 3) for name in LABELLERS for vote in (-1, 0, 1)}
    if not patterns:
        return prior, reliability
    chances = [0.9 if sum(cast) > 0 else 0.1 for cast, _ in patterns]
    for _ in range(rounds):
        sums = dict.fromkeys(reliability, (0.0, 0.0))
        yes = no = 0.0
        for (cast, n), chance in zip(patterns, chances):
            yes, no = yes + n * chance, no + n * (1 - chance)
            for key in zip(LABELLERS, cast):
                sums[key] = (sums[key][0] + n * chance, sums[key][1] + n * (1 - chance))
        prior = min(max((yes + 1) / (yes + no + 2), 0.01), 0.99)
        reliability = {key: ((a + 1) / (yes + 3), (b + 1) / (no + 3)) for key, (a, b) in sums.items()}
        odds = (math.log(prior / (1 - prior)) + sum(math.log(reliability[key][0] / reliability[key][1]) for key in zip(LABELLERS, cast))
                for cast, _ in patterns)
        chances = [1 / (1 + math.exp(-x)) for x in odds]
    return prior, reliability


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds of personal data: a base value plus a weight per feature."""

    base: float
    weights: dict[str, float]

    def probability(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(0.0)
        table = F.create_map(*(F.lit(x) for pair in sorted(self.weights.items()) for x in pair))
        odds = F.aggregate(features, F.lit(self.base), lambda total, f: total + F.coalesce(F.element_at(table, f), F.lit(0.0)))
        return 1 / (1 + F.exp(-odds))


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the classifier to the labellers' combined probabilities.

    Each feature's weight is the log ratio of its frequency among personal data
    and among the rest, halved because features overlap.
    """
    votes = candidates.groupBy(*LABELLERS).agg(F.count("*").alias("n"))
    chance = _posterior(*estimate_reliabilities(votes))
    rows = (candidates.select(chance.alias("p"), F.explode(F.concat("features", F.array(F.lit("all")))).alias("feature"))
            .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    sums = {r["feature"]: (r["yes"] + 1, r["no"] + 1) for r in rows}
    if not sums:
        return SpanClassifier(0.0, {})
    yes, no = sums.pop("all")
    return SpanClassifier(math.log(yes / no), {f: math.log(a / yes * no / b) / 2 for f, (a, b) in sums.items()})


def accepted_spans(candidates: DataFrame) -> DataFrame:
    """Strict spans that pass their check, and loose ones that the classifier accepts."""
    classifier = train_span_classifier(candidates)
    strict = F.col("form") == "strict"
    chosen = candidates.where(F.col("valid") & (strict | (classifier.probability(F.col("features")) >= ACCEPT)))
    return chosen.select("key", "kind", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank"),
                         strict.alias("strict"), "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, in order of start and kind.

    A span has ``start``, ``rank`` (place of its kind in ``KINDS``), ``end``, ``kind``
    and ``strict``; positions count code points and the end is exclusive.  Null and
    empty texts have none.  Equal texts are looked at once.
    """
    text = F.coalesce("text", F.lit(""))
    hits = written(docs.select("doc_id", _hits(text).alias("hits"), _text_key(text).alias("text_key"))
                   .select("doc_id", "hits", F.when(F.size("hits") > 0, F.col("text_key")).alias("key")), "pattern-hits")
    spans = accepted_spans(written(candidate_spans(hits), "candidate-spans"))
    by_text = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "strict"))).alias("spans"))
    found = hits.where("key IS NOT NULL").select("doc_id", "key").join(by_text, "key", "left").select("doc_id", "spans")
    none = hits.where("key IS NULL").select("doc_id", F.lit(None).cast(by_text.schema["spans"].dataType).alias("spans"))
    return found.unionByName(none).select("doc_id", F.coalesce("spans", F.array().cast(by_text.schema["spans"].dataType)).alias("spans"))


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text cut into ``pieces``; empty if ``end`` isn't past ``start``.

    Only the pieces concerned are read, so masking many spans of a long text
    doesn't count through the whole text for each.
    """
    first = F.floor(start / PIECE).cast("int")
    concerned = F.slice(pieces, first + 1, F.greatest(F.ceil(end / PIECE).cast("int") - first, F.lit(0)))
    return F.substring(F.array_join(concerned, ""), (start - first * PIECE + 1).cast("int"),
                       F.greatest(end - start, F.lit(0)).cast("int"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are masked together.  Only texts that hold a candidate are
    joined with their spans; all others, and null texts, pass unchanged.
    """
    hits = written(docs.where("text IS NOT NULL").select(_hits(F.col("text")).alias("hits"), _text_key(F.col("text")).alias("key"))
                   .where(F.size("hits") > 0), "pattern-hits")
    spans = accepted_spans(written(candidate_spans(hits), "candidate-spans"))
    order = W.partitionBy("key").orderBy("start", "rank").rowsBetween(W.unboundedPreceding, -1)
    masked_to = F.coalesce(F.max("end").over(order), F.lit(0))
    by_text = (spans.withColumn("past", masked_to).where("end > past").groupBy(F.col("key").alias("its_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "past"))).alias("its_spans")))
    suspect = F.lit(False)
    for form, patterns in (("strict", STRICT), ("loose", LOOSE)):
        for kind, pattern in patterns.items():
            suspect = suspect | (F.col("text").rlike(GUARDS[kind, form]) & F.col("text").rlike(pattern))
    suspect = F.coalesce(suspect, F.lit(False))
    # As one column, the document can hold any names without meeting those of the spans.
    whole = docs.where(suspect).select(F.struct(*docs.columns).alias("doc"))
    joined = whole.join(by_text, _text_key(F.col("doc.text")) == F.col("its_key"), "left")
    cut = joined.select("doc", "its_spans", F.when(F.col("its_spans").isNotNull(), F.regexp_extract_all(
        "doc.text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("pieces"))
    found = F.col("its_spans")
    masked = F.concat(
        F.array_join(F.transform(found, lambda s: F.concat(
            _between(F.col("pieces"), s["past"], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))), ""),
        _between(F.col("pieces"), F.element_at(found, -1)["end"], F.size("pieces") * PIECE))
    cleaned = cut.select(*(F.when(found.isNotNull(), masked).otherwise(F.col("doc.text")).alias("text") if c == "text"
                           else F.col("doc")[c].alias(c) for c in docs.columns))
    return docs.where(~suspect).unionByName(cleaned)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per kind, a digest of the strict spans and the list of all spans, for every stored document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
