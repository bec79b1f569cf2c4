"""Parse an HTML page into text lines annotated with markup features. Tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from lossrank.llm.batches import register_pickle_by_value

# Page regions, ordered from the weakest to the strongest signal of main content.
UNMARKED, MAIN, ARTICLE = range(3)

# HTML tags grouped by how they affect text extraction.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCKS = _PROSE | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
           | (script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    text: str
    region: int
    is_furniture: bool
    is_prose: bool
    is_links: bool


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    region: int = UNMARKED
    furniture: str = ""
    is_hidden: bool = False
    is_link: bool = False


def extract_text_lines(html: str | None) -> list[Line]:
    """Return visible text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parts = _MARKUP.split(html or "")
    parser.add(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add(text)
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._stack = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._has_plain_words = False

    def add(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            self._texts.append(text)
            self._has_plain_words = self._has_plain_words or (
                not element.is_link and any(map(str.isalnum, text))
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.close("p")
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self._stack[-1].block in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(self._stack[-1].block)
        if tag == "br":
            self.add(" ")
        elif tag not in _VOID and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._stack.append(_create_child_element(self._stack[-1], tag, attributes))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        while self._n_open[tag]:
            if self._stack[-1].tag in _BLOCKS:
                self.end_line()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_line(self) -> None:
        if self._texts:
            _, block, region, boilerplate_type, _, _ = self._stack[-1]
            is_headline = boilerplate_type == "article header" and block in _HEADINGS
            if text := " ".join("".join(self._texts).split()):
                is_boilerplate = bool(boilerplate_type) and not is_headline
                self.lines.append(
                    Line(
                        text,
                        region,
                        is_boilerplate,
                        block in _PROSE,
                        not self._has_plain_words,
                    )
                )
            self._texts, self._has_plain_words = [], False


def _create_child_element(parent: _Element, tag: str, attribute_text: str) -> _Element:
    attributes = {
        name.lower(): a or b or c
        for name, a, b, c in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", tag).lower()
    region = parent.region
    boilerplate_type = parent.furniture
    hint = _find_boilerplate_hint(tag, role, attributes)
    if role == "main":
        region, boilerplate_type = max(region, MAIN), ""
    elif not hint and (
        role == "article" or attributes.get("itemprop") == "articleBody"
    ):
        # Some frameworks wrap the whole page in one form.
        region = ARTICLE
        boilerplate_type = "" if boilerplate_type == "form" else boilerplate_type
    elif hint:
        boilerplate_type = (
            "article header"
            if hint == "header" and region != UNMARKED and not boilerplate_type
            else hint
        )

    # Treat inline boilerplate, such as an ad in a span, as hidden so it is stripped from the line.
    is_hidden = (
        parent.is_hidden
        or tag in _NON_TEXT_TAGS
        or (bool(hint) and tag not in _BLOCKS)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))
        )
    )
    is_link = parent.is_link or (tag == "a" and "href" in attributes)
    return _Element(
        tag,
        tag if tag in _BLOCKS else parent.block,
        region,
        boilerplate_type,
        is_hidden,
        is_link,
    )


def _find_boilerplate_hint(tag: str, role: str, attributes: dict[str, str]) -> str:
    """Return the tag, role or keyword that marks an element as boilerplate, or an empty string.

    Names like ``has-sidebar`` are ignored because they describe the page rather than the element.
    """
    if tag in _BOILERPLATE_TAGS:
        return tag
    if role in _BOILERPLATE_ROLES:
        return role
    if not attributes or tag in ("html", "body") or tag in _HEADINGS:
        return ""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    element_names = " ".join(
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    return min(
        _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_WORD.findall(element_names))
        ),
        default="",
    )


register_pickle_by_value(__name__)
