"""URL blocklist and allowlist filtering that propagates blocks to a page's aliases.

Redirects, canonical links and URL variants form the edges of a graph, and each connected component is a
set of aliases. A block rule propagates to the whole component, except to URLs that a rule explicitly
allows. Allow rules don't propagate, or any page could bypass a block by pointing to an allowed URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import clean_text, map_slices
from cardsift.llm.components import connected_components
from cardsift.llm.html_tree import iter_start_tags
from cardsift.llm.joins import join_lookup, broadcast_if_small
from cardsift.llm.urls import canonical_url, url_host, url_path
from cardsift.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_REFRESH_TARGET_PATTERN = re.compile(
    r"""^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def _iter_alias_targets(html: str) -> Iterator[str]:
    for tag, attrs in iter_start_tags(html, {"link", "meta"}):
        if tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
            yield attrs.get("href", "")
        elif attrs.get("http-equiv", "").lower() == "refresh":
            yield from _REFRESH_TARGET_PATTERN.findall(attrs.get("content", ""))


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Extract the ``url`` and ``target`` of each canonical link and meta refresh redirect in the pages' ``html``.

    Relative targets are resolved against the page's URL. Targets that can't be resolved are dropped.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        urls, targets = [], []
        for url, html in zip(batch["url"].to_pylist(), batch["html"].to_pylist()):
            for target in _iter_alias_targets(html):
                with suppress(ValueError):
                    targets.append(urljoin(url, target.strip().replace("&amp;", "&")))
                    urls.append(url)
        return {"url": urls, "target": targets}

    candidate_pages = pages.filter(
        F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|refresh")
    )
    return map_slices(
        candidate_pages.select(clean_text("url"), clean_text("html")),
        extract_batch,
        "url string, target string",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``rule_verdict`` for each distinct URL that matches a rule.

    ``rules`` has ``action`` (allow or block), a lower-case ``host`` and ``path``. A rule matches its host and all
    subdomains by path prefix; a null path is treated as empty. The longest rule takes precedence. Ties go to
    allow rules, then to the rule that sorts first. Rules without a host or action are ignored.
    """
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    valid_rules = valid_rules.selectExpr(
        "host AS suffix", "coalesce(path, '') AS prefix", "action"
    )
    max_depth = (
        valid_rules.select(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    url_parts = urls.select(
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    with_suffix = url_parts.withColumn("suffix", F.explode(suffixes))
    matches = join_lookup(with_suffix, valid_rules, ["suffix"]).filter(
        "startswith(path, prefix)"
    )
    best_match = F.expr(
        "min(struct(-length(suffix || prefix) AS shortness, action, suffix || prefix AS rule)) AS best"
    )
    return (
        matches.groupBy("url")
        .agg(best_match)
        .selectExpr("url", "best.rule", "best.action AS rule_verdict")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, own ``rule``, ``verdict``, ``alias_of`` and ``blocked_via``.

    ``redirects`` optionally adds the crawler's HTTP redirects, as ``url`` and ``target``. Aliases apply whether
    or not they were crawled. ``alias_of`` is the smallest URL in the page's component. A page with no matching
    rule is allowed unless a rule blocks one of its aliases; ``blocked_via`` is the smallest such alias. A null
    URL is allowed and has an empty host and path. Duplicate rows get the same verdict.
    """
    links = extract_url_aliases(pages)
    links = materialize(
        links if redirects is None else links.union(redirects.select("url", "target"))
    )
    seen_urls = (
        pages.select("url")
        .union(links.selectExpr("explode(array(url, target))"))
        .filter("url IS NOT NULL")
    )
    url_to_canonical = materialize(
        seen_urls.distinct().select("url", canonical_url(F.col("url")).alias("target"))
    )
    components = connected_components(links.union(url_to_canonical)).toDF(
        "url", "alias_of"
    )

    urls = url_to_canonical.selectExpr("explode(array(url, target)) AS url").distinct()
    with_rules = materialize(
        urls.join(match_rules(urls, rules), "url", "left")
        .join(broadcast_if_small(components), "url", "left")
        .withColumn("alias_of", F.coalesce("alias_of", "url"))
    )
    blocked_components = (
        with_rules.filter(F.col("rule_verdict") == BLOCK)
        .groupBy("alias_of")
        .agg(F.min("url").alias("blocked_via"))
    )
    url_verdicts = materialize(
        join_lookup(with_rules, materialize(blocked_components), ["alias_of"], "left")
    )
    blocked_via = F.when(F.col("rule").isNull(), F.col("blocked_via"))
    return join_lookup(
        pages.select("page_id", "url"), url_verdicts, ["url"], "left"
    ).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce(
            "rule_verdict", F.when(blocked_via.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "alias_of",
        blocked_via.alias("blocked_via"),
    )
