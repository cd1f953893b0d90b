"""Web addresses judged by rules for sites and, where none applies, by the words they are made of.

The words come from a vocabulary in two weights. An Aho-Corasick automaton finds all terms of both in one
pass over the address; a term counts only where no letter or digit adjoins it, so that `sex` is not found in
`sussex`. One strict term rejects an address, and so do several different soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that no page worth keeping carries in its address.
STRICT_TERMS = ("camgirls", "escorts", "hentai", "malware", "milf", "phishing", "porn", "porno", "sexcam", "spam", "viagra", "warez", "xxx")
#: Terms that are common on pages of advertising, gambling and adult content, and now and then elsewhere.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "betting", "bonus", "casino", "cheap", "clicks", "coupon", "crack", "dating", "diet", "free", "gambling",
              "jackpot", "keygen", "loan", "loans", "lottery", "nude", "pill", "pills", "poker", "promo", "replica", "sex", "slots", "torrent", "track", "win")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of an address; both empty if it is null or has no `://`."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def site_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and the beginning of a path, such as `example.org/shop/`.

    It fits its host and all subdomains. Of equally long ones the one with the longer host wins.
    """
    split = lambda rule: (rule[:rule.index("/")], rule[rule.index("/"):])
    found = [F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(start), F.lit(rule))
             for rule in sorted(rules, key=lambda rule: (-len(rule), -len(split(rule)[0]), rule)) for site, start in [split(rule)]]
    return F.coalesce(*found, F.lit(None).cast("string"))


def term_counter(strict: Sequence[str], soft: Sequence[str]):
    """A column function: numbers of different strict and soft terms in each address, case and percent signs undone."""
    weights = {term.lower(): "soft" for term in soft} | {term.lower(): "strict" for term in strict}

    @F.pandas_udf("strict int, soft int")
    def count(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for term in weights:
            terms.add_word(term, term)
        if weights:
            terms.make_automaton()

        def found(url: str | None) -> list[str]:
            text = f" {unquote(url or '').lower()} "
            hits = {term for end, term in terms.iter(text) if not (text[end + 1].isalnum() or text[end - len(term)].isalnum())} if weights else set()
            return [weights[term] for term in hits]

        for part in urls:
            kinds = part.map(found)
            yield pd.DataFrame({kind: kinds.map(lambda x: x.count(kind)).astype("int32") for kind in ("strict", "soft")})

    return count


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url", strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, least_soft: int = 2) -> DataFrame:
    """Adds a column `judged` to all rows of `pages`: host, path, rule, verdict (`allow` or `block`), strict and soft.

    `rules` maps hand-kept rules of :func:`site_rule` to verdicts. Where none fits, an address with a strict term or
    with `least_soft` different soft ones is blocked. A null or empty address has no terms and is allowed. All other
    columns stay as they are; a column named `judged` is replaced.
    """
    host, path = host_and_path(F.col(url).cast("string"))
    rule = site_rule(F.col("judged.host"), F.col("judged.path"), list(rules))
    rows = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path"), term_counter(strict, soft)(F.col(url).cast("string")).alias("terms")))
    terms = F.col("judged.terms")
    worded = F.when((terms["strict"] > 0) | (terms["soft"] >= least_soft), "block").otherwise("allow")
    ruled = F.coalesce(*(F.when(rule == name, F.lit(verdict)) for name, verdict in rules.items()), worded)
    return rows.withColumn("judged", F.struct("judged.host", "judged.path", rule.alias("rule"), ruled.alias("verdict"),
                                              terms["strict"].alias("strict"), terms["soft"].alias("soft")))
