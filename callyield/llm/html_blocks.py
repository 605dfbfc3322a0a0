"""Parse possibly malformed HTML into blocks of visible text and classify each block's page zone from the markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Element categories based on the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
FURNITURE = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Keywords in class names, ids and roles that commonly identify boilerplate and article content, respectively.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog foot footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing side sidebar social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content story-body".split()
)
STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | ({"|".join(RAW_TEXT_TAGS)}) (?=[\s/>]) {_ATTRIBUTES} (?: (?<=/)> | .*? (?: </\1[^>]*+>? | \Z ) )
    | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >?
    | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")


class Zone(IntEnum):
    """A block's page region as inferred from the markup, ordered from least to most likely to be main text."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """Text with character references decoded and whitespace collapsed. ``linked`` indicates high link density."""

    text: str
    tag: str
    zone: Zone
    linked: bool


def extract_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, excluding scripts, styles, comments and the title."""
    parser = _BlockParser()
    parts = MARKUP.split(html.removeprefix("\ufeff"))
    parser.text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            parser.close(tag[1:].lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Builds text blocks using a stack of open elements, each with its zone and the zone for a nested ``h1``."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [("", Zone.UNMARKED, Zone.UNMARKED)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._where = self._stack[0]

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag not in INLINE_TAGS and tag not in FURNITURE and self._open["p"]:
            self.close("p")
        if tag in SIBLING_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        if attributes.endswith("/") and tag in FURNITURE and tag != "form":
            return
        self._stack.append((tag, *self._zones(tag, attributes)))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            self._open[self._stack.pop()[0]] -= 1

    def text(self, raw: str) -> None:
        if raw.isspace() or not raw:
            self._pieces += [raw] * bool(self._pieces)
            return
        if self._stack[-1][1] != self._where[1]:
            self.end_block()
        if not self._pieces:
            self._where = self._stack[-1]
        self._pieces.append(_unescape_html(raw))
        if self._open["a"]:
            self._link_length += len(self._pieces[-1].strip()) + 1

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, *self._where[:2], self._link_length >= 0.7 * len(text))
            )
        self._pieces, self._link_length = [], 0

    def _zones(self, tag: str, attributes: str) -> tuple[Zone, Zone]:
        _, zone, headline_zone = self._stack[-1]
        hint = (
            _infer_zone(attributes)
            if attributes and tag not in ("html", "body")
            else None
        )
        if tag == "main" or hint == Zone.MAIN:
            return max(zone, Zone.MAIN), max(zone, Zone.MAIN)
        if tag == "header":
            return Zone.FURNITURE, zone if zone == Zone.ARTICLE else Zone.FURNITURE
        if tag in FURNITURE or hint == Zone.FURNITURE:
            return Zone.FURNITURE, Zone.FURNITURE
        if zone != Zone.FURNITURE and (tag == "article" or hint == Zone.ARTICLE):
            return Zone.ARTICLE, Zone.ARTICLE
        return headline_zone if tag == "h1" else zone, headline_zone


def _infer_zone(attributes: str) -> Zone | None:
    values = {
        name: "".join(value) for name, *value in ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return Zone.FURNITURE
    if values.get("role") == "main":
        return Zone.MAIN
    names = (
        " ".join(values.get(key, "") for key in ("class", "id", "role", "itemprop"))
        .replace("_", "-")
        .split()
    )
    if not ARTICLE_NAMES.isdisjoint(names):
        return Zone.ARTICLE
    non_state_names = (name for name in names if not name.startswith(STATE_PREFIXES))
    words = (
        word.rstrip("0123456789")
        for name in non_state_names
        for word in name.split("-")
    )
    return None if BOILERPLATE_KEYWORDS.isdisjoint(words) else Zone.FURNITURE


def _unescape_html(raw: str) -> str:
    """Decode character references, first replacing very long numeric ones that could exceed Python's digit limit."""
    return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", raw)) if "&" in raw else raw
