"""Personal data in texts: fixed patterns, and further spans that weak labellers agree on.

E-mail addresses, IP addresses, payment cards and phone numbers of strict form are always reported. Looser
forms (spelled-out addresses, phone numbers without a country code, card numbers with a wrong check
digit) are candidates. Three labellers vote on every candidate and strict span: a pattern for its form,
a gazetteer of known endings and prefixes, and the words before it. Expectation-maximisation weighs the
labellers by how they agree, without any labelled data, and the resulting labels train a naive Bayes
classifier of span features, which has the last word on the candidates.

All work on texts is done by DataFrame functions in one scan. The driver sees only counts of vote and
feature combinations, whose number is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.llm.storage import stored

KINDS = "email", "ip", "card", "phone"

# Strict forms. A match may only begin where a run of its characters begins (or the last match ended),
# which changes no result and keeps long runs from being searched again from each character. Repeated groups
# are possessive (`++`): they give nothing back, so that a domain of any number of parts needs no stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]+(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]+)++",
    "card": STRICT["card"],
    "phone": r"(?<![0-9+])(?<![0-9+][\x20().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])",
}
# What a text must contain for a pattern to be tried.
HINTS = {STRICT["email"]: "@", STRICT["ip"]: "[0-9]\\.[0-9]", STRICT["card"]: "[0-9]{4}|[0-9][\\x20-][0-9]", STRICT["phone"]: "\\+[0-9]",
         LOOSE["email"]: "(?:at|AT)[\\])]", LOOSE["phone"]: "[0-9]{3}\\)?[\\x20.-][0-9]{3}"}
FORMS = {"email": r"^\S+$", "ip": r"^[1-9]", "card": r"^(?:[0-9]{4}[\x20-]?){3}[0-9]{1,7}$", "phone": r"^\+?[0-9(][0-9]*[\x20(][\x20().0-9-]+$"}
# Common endings of mail domains, first digits of card networks, of private networks and of dialling codes.
KNOWN = {"email": r"(?i)(?:com|org|net|edu|gov|de|fr|es|uk|io)$", "ip": r"^(?:10|172|192)\.", "card": r"^(?:4|5[1-5]|3[47]|6011|2[2-7])",
         "phone": r"^(?:\+(?:1|33|34|44|49)\b|\(?[2-9][0-9]{2}\)?[\x20.-][2-9])"}
WORDS_BEFORE = {"email": r"(?i)mail|contact|write|reach", "ip": r"(?i)\bip\b|address|host|server", "card": r"(?i)card|visa|credit|payment|master",
                "phone": r"(?i)phone|call|tel\b|mobile|fax|contact"}
BEFORE = 30


def pattern_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: start and end in code points, value, and the characters before it."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.substring(x["gap"], -BEFORE, BEFORE).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.when(text.rlike(HINTS[pattern]), F.aggregate(parts, empty, add, lambda done: done["spans"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit rule of payment cards: every second digit from the right counts double, less 9 if above 9."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.length(F.regexp_replace(x, "^0+", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda x: F.coalesce(F.substring(F.regexp_replace(x, "^0+", ""), 1, 4).try_cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _votes(kind: str, x: Column) -> Column:
    """Three votes as bits: form, gazetteer, words before."""
    return sum((F.when(c, F.lit(1 << k)).otherwise(0) for k, c in enumerate(
        (x["value"].rlike(FORMS[kind]), x["value"].rlike(KNOWN[kind]), x["before"].rlike(WORDS_BEFORE[kind])))), F.lit(0))


def _features(x: Column) -> Column:
    """Span features with few values each: length, kinds of separators, share of digits, what stands before."""
    digits, size = F.length(_digits(x["value"])), x["end"] - x["start"]
    return F.array(F.least(F.floor(size / 4), F.lit(9)).cast("int"), F.least(F.length(F.regexp_replace(x["value"], r"[A-Za-z0-9]", "")), F.lit(7)),
                   F.floor(4 * digits / size).cast("int"), F.when(x["before"].rlike(r"[:=]\x20?$"), 1).when(x["before"].rlike(r"[A-Za-z]\x20$"), 2).otherwise(0))


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans (kind, start, end, strict, votes, features)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    raw = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(pattern_spans(text, p).alias(f"strict_{k}") for k, p in STRICT.items()),
                      *(pattern_spans(text, LOOSE[k]).alias(f"loose_{k}") for k in ("email", "phone")))

    def spans(kind: str, column: str, strict: bool, keep: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(column, keep), lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.lit(strict).alias("strict"), _votes(kind, x).alias("votes"), _features(x).alias("features")))

    is_valid = lambda kind: lambda x: _valid(kind, x["value"])
    strict = F.concat(*(spans(k, f"strict_{k}", True, is_valid(k)) for k in KINDS))
    loose = F.concat(spans("card", "strict_card", False, lambda x: ~is_valid("card")(x)), *(spans(k, f"loose_{k}", False, lambda x: F.lit(True)) for k in ("email", "phone")))
    both = raw.select("doc_id", strict.alias("strict"), loose.alias("loose"))
    free = F.filter("loose", lambda x: ~F.exists("strict", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return both.select("doc_id", F.concat("strict", free).alias("spans"))


def weigh_labellers(counts: dict[tuple[bool, int], int], rounds: int = 30) -> dict[tuple[bool, int], float]:
    """The chance that spans with given votes are personal data, by expectation-maximisation.

    counts: how many spans have each (strict, votes). Strict spans are known to be; the labellers' rates
    of voting on personal data and on anything else are estimated together with the others' labels.
    """
    chance = {key: 1.0 if key[0] else bin(key[1]).count("1") / 4 + 0.05 for key in counts}
    for _ in range(rounds):
        yes, no = sum(n * chance[k] for k, n in counts.items()), sum(n * (1 - chance[k]) for k, n in counts.items())
        rate = [[(sum(n * p(k) for k, n in counts.items() if k[1] >> v & 1) + 1) / (total + 2) for v in range(3)]
                for p, total in ((lambda k: chance[k], yes), (lambda k: 1 - chance[k], no))]
        loose = sum(n for k, n in counts.items() if not k[0])
        prior = (sum(n * chance[k] for k, n in counts.items() if not k[0]) + 1) / (loose + 2)
        for strict, votes in counts:
            if not strict:
                a, b = (math.prod(r[v] if votes >> v & 1 else 1 - r[v] for v in range(3)) for r in rate)
                chance[strict, votes] = prior * a / (prior * a + (1 - prior) * b)
    return chance


def personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per document: doc_id and spans (kind, start, end, strict), sorted by kind as in KINDS, then start.

    Places count code points, the end exclusive. Strict spans are all matches of the fixed patterns; the
    others have a probability of at least `least`. Null and empty texts have none; repeated rows get a
    result each.
    """
    found = stored(find_candidates(docs))
    spans = found.select(F.explode("spans").alias("x")).select("x.*")
    votes = spans.groupBy("kind", "strict", "votes").count().collect()
    chance = {(r["kind"], *k): p for r in votes for k, p in [((r["strict"], r["votes"]), 0.0)]}
    for kind in KINDS:
        own = {(r["strict"], r["votes"]): r["count"] for r in votes if r["kind"] == kind}
        chance |= {(kind, *k): p for k, p in weigh_labellers(own).items()}
    features = (spans.select("kind", "strict", "votes", F.posexplode("features").alias("feature", "value"))
                .groupBy("kind", "strict", "votes", "feature", "value").count().collect())
    weight: dict[str, float] = {}
    for kind, feature in product(KINDS, range(4)):
        rows = [r for r in features if r["kind"] == kind and r["feature"] == feature]
        yes, no = (sum(r["count"] * p(chance[kind, r["strict"], r["votes"]]) for r in rows) for p in (lambda p: p, lambda p: 1 - p))
        for value in {r["value"] for r in rows}:
            of = [r for r in rows if r["value"] == value]
            a, b = (sum(r["count"] * p(chance[kind, r["strict"], r["votes"]]) for r in of) for p in (lambda p: p, lambda p: 1 - p))
            weight[f"{kind}:{feature}:{value}"] = math.log((a + 1) / (yes + 10)) - math.log((b + 1) / (no + 10))
        weight[kind] = math.log((yes + 1) / (no + 1))
    table = F.create_map(*(F.lit(x) for item in (weight or {"": 0.0}).items() for x in item))
    score = lambda x: F.aggregate(F.transform(x["features"], lambda v, i: F.coalesce(F.try_element_at(table, F.concat_ws(":", x["kind"], i, v)), F.lit(0.0))),
                                  F.coalesce(F.try_element_at(table, x["kind"]), F.lit(0.0)), lambda s, v: s + v)
    kept = F.filter("spans", lambda x: x["strict"] | (score(x) >= math.log(least / (1 - least))))
    order = F.transform(kept, lambda x: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("n"), x["start"], x["end"], x["strict"], x["kind"]))
    return found.select("doc_id", F.transform(F.array_sort(order), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["strict"].alias("strict"))).alias("spans"))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
