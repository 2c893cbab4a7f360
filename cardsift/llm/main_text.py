"""Extract the main text of web pages by removing per-host templates and other boilerplate.

The first pass hashes every block subtree and counts the pages of each host that contain it. The second
removes the frequent subtrees. Frequency cannot detect boilerplate that varies between pages, such as ads
and reader comments, and does not work for hosts with very few pages. Elements whose markup identifies them
as boilerplate are therefore removed too, along with anything outside an explicitly marked article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import clean_text, map_slices
from cardsift.llm.html_tree import BLOCK_TAGS, Element, parse_attributes, parse_html
from cardsift.llm.joins import join_lookup
from cardsift.llm.urls import url_host
from cardsift.runtime import materialize

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies foot "
    "footer header masthead menu nav navbar navigation newsletter notice pagination popup promo related replies "
    "share side sidebar social sponsor sponsored subscribe widget".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Sentinel digest for counting pages per host. Subtree digests are non-negative, so it cannot collide.
_ANY_PAGE = -1


@dataclass(frozen=True)
class TemplateRules:
    """Minimum number and fraction of a host's pages that must contain a subtree for it to be removed.

    Thresholds are higher inside an article, since it may quote a common sentence.
    """

    min_pages: int = 3
    min_share: float = 0.05
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.6


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        url_host(F.col("url")).alias("host"),
        clean_text("html"),
    )


def find_site_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the template subtrees of each ``host``, with their ``digest``, ``n_pages`` and ``everywhere`` flag.

    ``everywhere`` marks subtrees to remove even inside an article. Counts are pre-aggregated in each task and
    shuffled by host and digest, so a dominant host does not cause skew. Pages without a host are skipped.
    """

    def count_subtrees(batch: pa.RecordBatch) -> dict:
        counts = Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            digests = {
                element.digest
                for element in parse_html(html)[1]
                if element.tag in BLOCK_TAGS
            }
            counts.update((host, digest) for digest in (_ANY_PAGE, *digests))
        hosts, digests = zip(*counts)
        return {"host": hosts, "digest": digests, "n_pages": list(counts.values())}

    pages_with_host = (
        _select_pages_with_host(pages).filter("host <> ''").select("host", "html")
    )
    counts = map_slices(
        pages_with_host, count_subtrees, "host string, digest long, n_pages long"
    )
    counts = counts.groupBy("host", "digest").agg(F.sum("n_pages").alias("n_pages"))
    recurring = materialize(counts.filter(F.col("n_pages") >= rules.min_pages))
    host_totals = recurring.filter(F.col("digest") == _ANY_PAGE).selectExpr(
        "host", "n_pages AS n_host_pages"
    )
    page_share = F.col("n_pages") / F.col("n_host_pages")
    remove_everywhere = (F.col("n_pages") >= rules.min_pages_in_article) & (
        page_share >= rules.min_share_in_article
    )
    subtrees = join_lookup(
        recurring.filter(F.col("digest") != _ANY_PAGE), host_totals, ["host"]
    )
    return subtrees.filter(page_share >= rules.min_share).select(
        "host", "digest", "n_pages", remove_everywhere.alias("everywhere")
    )


def _classify_element(element: Element) -> str | None:
    """Classify an element by its markup as ``furniture`` (boilerplate), ``article``, ``main`` or None."""
    if element.attribute_text:
        attributes = parse_attributes(element.attribute_text)
        words = _NAME_WORD_PATTERN.findall(
            f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        has_boilerplate_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(
            map(str.lower, words)
        )
        if (
            is_hidden
            or has_boilerplate_keyword
            or attributes.get("role") in BOILERPLATE_ROLES
        ):
            return "furniture"
        if attributes.get("role") in ("article", "main"):
            return attributes["role"]
    if element.tag in BOILERPLATE_TAGS:
        return "furniture"
    return element.tag if element.tag in ("article", "main") else None


def _contains(outer: Element, inner: Element | None) -> bool:
    return inner is not None and outer.start <= inner.start and inner.stop <= outer.stop


def _blank_element_runs(runs: list[str], elements: Iterable[Element]) -> list[str]:
    """Replace the text runs inside any of the given elements with empty strings."""
    depth_changes = [0] * (len(runs) + 1)
    for element in elements:
        depth_changes[element.start] += 1
        depth_changes[element.stop] -= 1
    return ["" if depth else run for run, depth in zip(runs, accumulate(depth_changes))]


class _TextWeights:
    """Prefix sums for looking up the text length of an element."""

    def __init__(self, runs: list[str]) -> None:
        self._before = [0, *accumulate(len(run.strip()) for run in runs)]
        self.total = self._before[-1]

    def of(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.start]


def _find_boilerplate(
    runs: list[str], elements: list[Element], roles: list[str | None]
) -> list[Element]:
    """Return boilerplate elements, excluding the article's title block and wrappers like ``class="has-sidebar"``."""
    weights = _TextWeights(runs)
    article = max(
        (e for e, role in zip(elements, roles) if role in ("article", "main")),
        key=weights.of,
        default=None,
    )
    titles = [element for element in elements if element.tag == "h1"]
    article_title = next(
        (title for title in titles if article and _contains(article, title)), None
    )
    title = article_title or (titles[-1] if titles else None)

    def is_content(element: Element) -> bool:
        if _contains(element, article_title) or (
            element.tag in ("article", "main") and _contains(element, title)
        ):
            return True
        return (
            _contains(element, title or article)
            and 2 * weights.of(element) > weights.total
        )

    return [
        element
        for element, role in zip(elements, roles)
        if role == "furniture" and not is_content(element)
    ]


def _find_article(
    elements: list[Element],
    roles: list[str | None],
    visible: _TextWeights,
    content: _TextWeights,
) -> Element | None:
    """Return the marked article, or else the smallest element with the title and much of the non-template text."""
    titles = [
        element for element in elements if element.tag == "h1" and visible.of(element)
    ]
    title = max(titles, key=lambda element: content.of(element) > 0, default=None)
    candidates = [
        (e, role)
        for e, role in zip(elements, roles)
        if role in ("article", "main") and visible.of(e)
    ]
    if candidates:
        return max(
            candidates,
            key=lambda c: (_contains(c[0], title), c[1] == "article", visible.of(c[0])),
        )[0]
    if title is None or not content.of(title):
        return None
    ancestors = (
        element
        for element in elements
        if _contains(element, title) and element is not title
    )
    return next(
        (
            e
            for e in ancestors
            if 3 * (content.of(e) - content.of(title))
            > content.total - content.of(title)
        ),
        None,
    )


def _find_link_lists(runs: list[str], elements: list[Element]) -> list[Element]:
    """Return containers with no text outside links, treated as menus on pages without article or main markup."""
    non_link_weights = _TextWeights(
        _blank_element_runs(
            runs, (element for element in elements if element.tag == "a")
        )
    )
    return [
        element
        for element in elements
        if element.tag in ("ul", "ol", "div", "td") and not non_link_weights.of(element)
    ]


def extract_page_text(html: str, template: Mapping[int, bool]) -> tuple[str, int]:
    """Return a page's main text and the number of template subtrees removed.

    ``template`` maps each subtree digest to whether it is also removed inside the article. If template removal
    would leave no text, the page is treated as one of many duplicates and its text is kept.
    """
    runs, elements = parse_html(html)
    roles = [_classify_element(element) for element in elements]
    visible_runs = _blank_element_runs(runs, _find_boilerplate(runs, elements, roles))
    recurring = [element for element in elements if element.digest in template]
    article = _find_article(
        elements,
        roles,
        _TextWeights(visible_runs),
        _TextWeights(_blank_element_runs(visible_runs, recurring)),
    )
    if article:
        recurring = [
            element
            for element in recurring
            if template[element.digest] or not _contains(article, element)
        ]
    if "article" not in roles and "main" not in roles:
        visible_runs = _blank_element_runs(
            visible_runs, _find_link_lists(visible_runs, elements)
        )
    content_slice = slice(article.start, article.stop) if article else slice(None)
    words = "".join(_blank_element_runs(visible_runs, recurring)[content_slice]).split()
    if words:
        return " ".join(words), len(recurring)
    return " ".join("".join(visible_runs[content_slice]).split()), 0


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_template_subtrees`` per row.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces. Null or
    empty HTML yields empty text. Pages without a usable URL are cleaned by markup only. Duplicate rows count
    as separate pages. A host's template has at most 1 / ``min_share`` times the subtrees of its average page.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        template_cache, results = {}, []
        for html, packed_template in zip(
            batch["html"].to_pylist(), batch["template"].to_pylist()
        ):
            if packed_template not in template_cache:
                codes = np.frombuffer(packed_template or b"", ">i8").tolist()
                template_cache[packed_template] = {
                    ~code if code < 0 else code: code < 0 for code in codes
                }
            results.append(extract_page_text(html, template_cache[packed_template]))
        texts, n_removed = zip(*results)
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_template_subtrees": n_removed,
        }

    # Pack each subtree digest into eight bytes, inverting all bits when its `everywhere` flag is set.
    packed_template = F.expr(
        "unhex(array_join(collect_list(lpad(hex(if(everywhere, ~digest, digest)), 16, '0')), ''))"
    )
    templates = materialize(
        find_site_templates(pages, rules)
        .groupBy("host")
        .agg(packed_template.alias("template"))
    )
    pages_with_templates = join_lookup(
        _select_pages_with_host(pages), templates, ["host"], "left"
    )
    return map_slices(
        pages_with_templates,
        extract_batch,
        "page_id long, url string, text string, n_template_subtrees int",
    )
