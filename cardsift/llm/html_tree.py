"""A lenient HTML parser that extracts text runs and their enclosing block elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Elements that start a new block of text, or whose content is not running text.
BLOCK_TAGS = frozenset(
    "address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav noscript object ol p pre "
    "section select summary svg table tbody td template tfoot th thead tr ul video".split()
)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_TAGS_ALLOWED_IN_PARAGRAPH = frozenset(
    "audio button canvas noscript object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unterminated markup matches to the end of the input, so a match never fails once it has started.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element whose text is ``runs[start:stop]``. ``digest`` hashes the tags and words of its subtree."""

    tag: str
    attribute_text: str
    start: int
    stop: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


def unescape_html(text: str) -> str:
    """Decode character references. Oversized numeric references become U+FFFD, like other invalid ones."""
    return (
        unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Return a start tag's attributes keyed by lowercase name, keeping the first occurrence of duplicates."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
    }


def iter_start_tags(
    html: str, tag_names: set[str]
) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield the name and attributes of each start tag in ``tag_names``, skipping comments and scripts."""
    for _, slash, tag, attribute_text in _MARKUP_PATTERN.findall(html):
        if not slash and tag.lower() in tag_names:
            yield tag.lower(), parse_attributes(attribute_text)


def parse_html(html: str) -> tuple[list[str], list[Element]]:
    """Return the decoded text runs, with a space at each block boundary, and the elements in post-order.

    Inline elements are included only if they have attributes. Scripts, styles, titles and comments are
    dropped. Unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """
    runs = []
    elements = []
    stack = [Element("", "", 0)]
    open_counts = Counter()

    def close_element() -> str:
        element = stack.pop()
        open_counts[element.tag] -= 1
        element.stop = len(runs)
        # Exclude attributes from the digest so a menu hashes the same regardless of which item is active.
        element.digest = (
            xxh3_64_intdigest(
                " ".join([element.tag, *"".join(element.content).split()]).encode()
            )
            >> 1
        )
        stack[-1].content.append(f" \0{element.digest} ")
        if element.tag in BLOCK_TAGS:
            runs.append(" ")
        if element.tag in BLOCK_TAGS or element.attribute_text:
            elements.append(element)
        return element.tag

    parts = [None, None, None, None, *_MARKUP_PATTERN.split(html)]
    for slash, name, attribute_text, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = name.lower() if name else None
        if tag in ("br", "hr"):
            text = " " + text
        elif slash:
            matching_tags = _HEADINGS if tag in _HEADINGS else (tag,)
            if any(map(open_counts.get, matching_tags)):
                # An inline end tag never closes a block, as in "<b>one<p>two</b>three".
                while (
                    tag in BLOCK_TAGS or stack[-1].tag not in BLOCK_TAGS
                ) and close_element() not in matching_tags:
                    pass
        elif (
            tag
            and tag not in _NO_CONTENT_TAGS
            and not (tag == "svg" and attribute_text.endswith("/"))
        ):
            if tag in BLOCK_TAGS:
                while (
                    open_counts["p"]
                    and tag not in _TAGS_ALLOWED_IN_PARAGRAPH
                    and stack[-1].tag not in _TAGS_ALLOWED_IN_PARAGRAPH
                ):
                    close_element()
                while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    close_element()
                runs.append(" ")
            stack.append(Element(tag, attribute_text, len(runs)))
            open_counts[tag] += 1
        if text:
            runs.append(unescape_html(text))
            stack[-1].content.append(runs[-1])
    while len(stack) > 1:
        close_element()
    return runs, elements
