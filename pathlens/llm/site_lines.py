"""Removes boilerplate lines of web pages: lines that a large share of their site's pages carry.

Written in DataFrame functions only. Markup is dropped and every block element starts a new line. A
line counts once per page; the pages that hold it are divided by the pages of its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.llm.storage import broadcast_if_small, stored

# What is never closed runs to the page's end, a head to the body. No tag holds another's `<`. Each part of a
# page is thus read once, however broken it is.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*+>|\z)|<head\b.*?(?:</head\s*+>|(?=<body\b)|\z)"
LINE_ENDS = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|section|header|footer|aside|main|blockquote|pre|form)\b[^<>]*+>"


def visible_lines(html: Column) -> Column:
    """The text lines of a page in order, without markup and outer blanks; blank lines are left out."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), LINE_ENDS, "\n"), r"<[^<>]*+>", "")
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda x: F.regexp_replace(x, r"^\s++|\s(?<!\s\s)\s*+$", ""))
    return F.filter(lines, lambda x: x != "")


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without port and user; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def drop_site_lines(pages: DataFrame, ratio: float = 0.1, least_pages: int = 5) -> DataFrame:
    """One row per page: page_id, host, text (what is left), n_lines and n_dropped.

    pages has page_id, url and html. A line goes when more than `ratio` of its host's pages, and at least
    `least_pages`, carry it; on a smaller site all pages must, and at least three, since two may just be
    the same page twice. Pages without a host count as one site. A host has no more such lines than
    its average page has lines, divided by the ratio, so they fit beside each page. Null html is empty;
    repeated rows are pages of their own.
    """
    lines = stored(pages.select("page_id", host_of(F.col("url").cast("string")).alias("host"), visible_lines(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("lines")))
    totals = lines.groupBy("host").agg(F.count("*").alias("pages"))
    held = (lines.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("held")).where(F.col("held") >= min(least_pages, 3)))
    common = (held.join(totals, "host").where((F.col("held") > ratio * F.col("pages")) & (F.col("held") >= F.least(F.lit(least_pages), "pages")))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x))))
    return (lines.join(broadcast_if_small(common, 10_000), "host", "left").withColumn("kept", kept)
            .select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped")))
