"""Personal data in documents: patterns, gazetteers and context vote, and their reliabilities are estimated.

Everything here is a DataFrame expression. Candidate spans come from patterns;
three labelers vote on each. Expectation-maximisation over the counts of vote
combinations estimates how reliable each labeler is, and a naive Bayes classifier
fitted to the resulting probabilities decides on the spans that no exact pattern settles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickscore.llm.storage import written

CONTEXT_CHARS = 32
ROUNDS = 40
SPANS = "array<struct<kind:int,start:int,end:int,base:boolean,votes:array<int>>>"
#: Of a candidate's features, the first are the labelers' votes; the others describe its form.
LABELERS, FEATURES = 3, 5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``exact`` finds its spans where ``valid`` holds; ``loose`` finds further
    candidates. ``hint`` and ``loose_hint`` are cheap tests that texts without
    matches of the two fail.
    ``known`` and ``context`` are what the gazetteer and context labelers look
    for in the span and in the text before it.
    """

    name: str
    hint: str
    exact: str
    loose_hint: str
    loose: str
    known: str
    context: str


# The possessive forms match what their greedy originals match, without recursion on long runs.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        r"[\[(]\s?[aA][tT]\s?[\])]",
        r"(?i)\b[a-z0-9._%+-]{1,64}\s?[\[(]\s?at\s?[\])]\s?[a-z0-9-]{1,63}(?:\s?(?:\.|[\[(]\s?dot\s?[\])])\s?[a-z0-9-]{2,63})++",
        # Endings of domain names: two letters name a country, the others are the common general ones.
        r"(?i)(?<![a-z0-9-])(?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|mobi|jobs|app|dev|blog|cloud|online|shop|site|store|tech|xyz)$",
        r"(?i)mail|contact|write|reach|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r":[0-9a-fA-F]{1,4}:[0-9a-fA-F]{1,4}:",
        r"(?i)(?<![0-9a-f:])[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}(?![0-9a-f:])",
        r"^(?:10|127|172|192|2[0-2][0-9]|[1-9][0-9]?)\.|:",
        r"(?i)\bip\b|address|host|server|login|client|adresse",
    ),
    Kind(
        "card",
        "[0-9][ -]?[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        "",
        "",
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
        r"(?i)card|visa|credit|payment|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]{3}[ -][0-9]{3}",
        r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{2,4}[ /-])[0-9]{3,4}[ -][0-9]{3,5}(?![0-9.-])",
        r"^\+?(?:1|7|[2-6][0-9]|8[1246]|9[0-58])|^0|^\(",
        r"(?i)phone|tel|call|fax|mobile|telefon|llam|appel",
    ),
)


def digits(value: Column) -> Column:
    """The digits of a span."""
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """True if a string of digits passes the Luhn check."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a span that an exact pattern found is of its kind."""
    size = F.length(digits(value))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(size.between(16, 19), luhn(digits(value))).otherwise(F.lit(False))
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) for a pattern's matches; positions are code points, ``before`` is the text that precedes, earlier matches included."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def last(*parts: Column) -> Column:
        return F.substring(F.concat(*parts), -CONTEXT_CHARS, CONTEXT_CHARS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = last(state["tail"], pair["gap"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        tail = last(state["tail"], pair["gap"], pair["value"])
        return F.struct(end.alias("at"), tail.alias("tail"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("spans")), add, lambda state: state["spans"])


def candidates(text: Column, number: int, kind: Kind) -> Column:
    """Candidate spans of a kind with their features; ``base`` marks those that the exact pattern settles.

    The pattern labeler votes for what either pattern finds, unless an exact find is not valid.
    """

    def judge(exact: bool):
        def span(x: Column) -> Column:
            settled = valid(kind.name, x["value"]) if exact else F.lit(False)
            form = [F.length(digits(x["value"])).between(8, 19), x["value"].rlike("[ ().-]")]
            features = [settled if exact else F.lit(True), x["value"].rlike(kind.known), x["before"].rlike(kind.context), *form]
            votes = F.array(*(f.cast("int") for f in features))
            return F.struct(F.lit(number).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), settled.alias("base"), votes.alias("votes"))

        return span

    def found(hint: str, pattern: str, exact: bool) -> Column:
        has = F.contains(text, F.lit(hint)) if hint == "@" else text.rlike(hint)
        return F.when(has, F.transform(matches(text, pattern), judge(exact))).otherwise(F.array().cast(SPANS))

    exact = found(kind.hint, kind.exact, True)
    return F.concat(exact, found(kind.loose_hint, kind.loose, False)) if kind.loose else exact


def found_in(text: Column) -> Column:
    """All candidate spans of a text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*(candidates(text, i, kind) for i, kind in enumerate(KINDS)))


def chance(pattern: Column, model: Column, features: int) -> Column:
    """Probability that a candidate with these votes is real, by naive Bayes."""

    def joint(prior: Column, rates: Column) -> Column:
        terms = [F.when(pattern["votes"][j] == 1, rates[j]).otherwise(1 - rates[j]) for j in range(features)]
        return reduce(lambda a, b: a * b, terms, prior)

    yes, no = joint(model["prior"], model["yes"]), joint(1 - model["prior"], model["no"])
    return yes / (yes + no)


def reliabilities(found: DataFrame) -> DataFrame:
    """Per kind, the fitted classifier (prior, yes, no): how often each feature holds for real and for false spans.

    The candidates are first counted by their votes, of which there are at most
    48 combinations a kind, settled or not. Where the answer is known the fit holds
    to it: settled spans are examples of real ones, and candidates that most
    labelers reject are examples of false ones. The rounds use the labelers' votes
    only; the last step fits all features to the probabilities found.
    """
    spans = found.select(F.explode("found").alias("span")).select("span.kind", "span.base", "span.votes")
    counts = spans.groupBy("kind", "base", "votes").agg(F.count("*").cast("double").alias("n"))
    patterns = counts.groupBy("kind").agg(F.array_sort(F.collect_list(F.struct("base", "votes", "n"))).alias("patterns"))

    def fit(model: Column, features: int) -> Column:
        def weigh(p: Column) -> Column:
            votes = sum((p["votes"][j] for j in range(1, LABELERS)), p["votes"][0])
            real = F.when(p["base"], 1.0).when(votes < 2, 0.0).otherwise(chance(p, model, LABELERS))
            return F.struct(p["votes"].alias("votes"), (p["n"] * real).alias("yes"), p["n"].alias("n"))

        weighed = F.transform("patterns", weigh)

        def total(value) -> Column:
            return F.aggregate(weighed, F.lit(0.0), lambda s, p: s + value(p))

        real, every = total(lambda p: p["yes"]), total(lambda p: p["n"])
        # Two imagined candidates of each sort keep rates off 0 and 1 and labelers better than chance.
        yes = [(total(lambda p, j=j: p["yes"] * p["votes"][j]) + 1.4) / (real + 2) for j in range(features)]
        no = [(total(lambda p, j=j: (p["n"] - p["yes"]) * p["votes"][j]) + 0.6) / (every - real + 2) for j in range(features)]
        return F.struct(((real + 1) / (every + 2)).alias("prior"), F.array(*yes).alias("yes"), F.array(*no).alias("no"))

    def first(rate: float) -> Column:
        return F.array(*[F.lit(rate)] * LABELERS)

    start = F.struct(F.lit(0.5).alias("prior"), first(0.8).alias("yes"), first(0.2).alias("no"))
    steps = F.sequence(F.lit(1), F.lit(ROUNDS))
    votes = patterns.withColumn("model", F.aggregate(steps, start, lambda model, _: fit(model, LABELERS)))
    return votes.select("kind", fit(F.col("model"), FEATURES).alias("model")).select("kind", "model.*")


def accept(found: Column, model: list[Row]) -> Column:
    """The settled spans and accepted additions, by kind and start.

    An addition needs the classifier's approval and never overlaps a settled span.
    """
    weights = {i: [-1.0] + [0.0] * 2 * FEATURES for i in range(len(KINDS))}
    for row in model:
        own = [log(row["prior"] / (1 - row["prior"]))]
        for yes, no in zip(row["yes"], row["no"], strict=True):
            own += [log((1 - yes) / (1 - no)), log(yes / no)]
        weights[row["kind"]] = own
    table = F.array(*(F.array(*map(F.lit, weights[i])) for i in sorted(weights)))

    def keep(span: Column) -> Column:
        own = table[span["kind"]]
        score = reduce(lambda total, j: total + own[span["votes"][j] + (1 + 2 * j)], range(FEATURES), own[0])
        clash = F.exists(found, lambda other: other["base"] & (other["start"] < span["end"]) & (span["start"] < other["end"]))
        return span["base"] | ((score > 0) & ~clash)

    plain = F.transform(F.filter(found, keep), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return F.array_sort(plain)


def label(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every document: emails, IP addresses, payment cards and phone numbers.

    Exact finds are always kept; the classifier adds spans that the labelers
    together make likely. A null or empty text has none, and repeated rows give
    repeated results. Positions count code points, ends are exclusive.

    Returns doc_id, n_email, n_ip, n_card, n_phone and base_sha256 for the exact
    finds, and ``spans`` with all of them as kind:start:end.
    """
    found = written(docs.select(F.col("doc_id").cast("long"), found_in(F.col("text")).alias("found")), "personal-data")
    model = reliabilities(found).collect()  # a row per kind
    base = F.filter("spans", lambda s: s["base"])

    def count(number: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)]
    spans = found.select("doc_id", accept(F.col("found"), model).alias("spans"))
    return spans.select("doc_id", *counts, F.sha2(label(base).cast("binary"), 256).alias("base_sha256"), label(F.col("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets; null texts stay null."""
    model = reliabilities(written(docs.select(found_in(F.col("text")).alias("found")), "personal-data")).collect()
    names = F.array(*(F.lit(f"[{kind.name.upper()}]") for kind in KINDS))
    text = F.col("text")
    by_start = F.array_sort(F.transform(accept(found_in(text), model), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        longer = F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(gap, names[span["kind"]])).alias("parts"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(span["start"] >= state["at"], longer).otherwise(inside)

    def end(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return docs.withColumn("text", F.when(F.size(by_start) > 0, F.aggregate(by_start, start, add, end)).otherwise(text))
