"""Parse a possibly malformed HTML page into a tree of regions and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Region roles. PROSE and HEADLINE are part of the parent region's body text.
PLAIN, PROSE, HEADLINE, ARTICLE, MAIN = range(5)

# Markup-based multipliers on the odds that a region holds main text. Only hidden content gets 0.
_NEUTRAL = 1.0
_HINTED = 1 / 2
_FORM = 1 / 4
_FURNITURE = 1 / 32
_NOT_SHOWN = 0.0
_TAG_ODDS = {
    "form": _FORM,
    **dict.fromkeys("nav aside header footer menu dialog search".split(), _FURNITURE),
    **dict.fromkeys(
        "button select noscript template iframe object svg".split(), _NOT_SHOWN
    ),
}
# Elements that always create a region.
_TAG_ROLES = {
    **dict.fromkeys([*"div section center td details".split(), *_TAG_ODDS], PLAIN),
    **dict.fromkeys("ul ol dl table".split(), PROSE),
    "h1": HEADLINE,
    "article": ARTICLE,
    "main": MAIN,
}
# Block-level text elements, which create a region only if their names mark them as boilerplate.
_TEXT_BLOCKS = frozenset(
    "p h2 h3 h4 h5 h6 hgroup li dt dd tr th caption blockquote pre address figure figcaption "
    "summary fieldset legend".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Words in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary "
    "cookie cookies consent notice alert popup modal dialog newsletter subscribe share social "
    "related comment comments".split()
)
# Words in names that only describe layout or position.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container form inline item left link links "
    "list posts right section signup slot text thread top unit widget wrap wrapper".split()
)
# Prefixes of class names that describe an element's context or topic, such as "has-sidebar".
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass
class Region:
    """A structural page element. ``node`` is a hash of the site and the element's path."""

    node: int
    parent: int
    label: str
    role: int
    odds: float = _NEUTRAL
    has_paragraphs: bool = False
    style: list[str] = field(default_factory=list)
    link_chars: int = 0


def _get_name_odds(name: str, in_content: bool) -> float:
    """Return a name's odds: "site-footer" or "ad-box" is boilerplate, "related-work" a weak hint."""
    words = [word for word in re.findall("[a-z]+", name) if word not in _LAYOUT_WORDS]
    matches = [
        word in _BOILERPLATE_WORDS and not (in_content and word == "header")
        for word in words
    ]
    return _NEUTRAL if not any(matches) else _FURNITURE if matches[-1] else _HINTED


def _classify_element(
    tag: str, attributes: str, in_content: bool
) -> tuple[str, int | None, float]:
    """Return an element's label (name stripped of digits), role (None if not a region) and odds."""
    role = _TAG_ROLES.get(tag)
    odds = _TAG_ODDS.get(tag, _NEUTRAL)
    if tag == "header" and in_content:
        role, odds = PROSE, _NEUTRAL
    if not attributes or not re.search(
        "class|id|role|style", attributes := attributes.lower()
    ):
        return tag, role, odds
    attr_map = {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attr_map.get(name, "") for name in ("class", "id", "role")).split()
    names = [name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)]
    odds = min([odds, *(_get_name_odds(name, in_content) for name in names)])
    if "hidden" in attr_map or "display:none" in attr_map.get("style", "").replace(
        " ", ""
    ):
        odds = _NOT_SHOWN
    if attr_map.get("role") == "main":
        role = MAIN
    elif role is None and odds < _HINTED:
        role = PLAIN
    return (
        ".".join([tag, *(re.sub("[0-9]+", "", name) for name in names[:1])]),
        role,
        odds,
    )


class Page:
    """A parsed page: its ``regions``, parents first, and ``blocks`` of (region index, text)."""

    def __init__(self, site: str, html: str):
        self.regions = [Region(xxh64_intdigest(site.encode()) >> 1, -1, "body", PLAIN)]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [("", 0)]
        self._open: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pending: list[str] = []
        parts = [None, None, None, None, *_MARKUP_PATTERN.split(html)]
        in_link = False
        for slash, tag, attributes, text in zip(
            *(parts[i::5] for i in range(1, 5)), strict=True
        ):
            if tag:
                tag = tag.lower()
                in_link = (
                    not slash and "href" in attributes.lower()
                    if tag == "a"
                    else in_link
                )
                if slash:
                    self._close(tag)
                elif tag not in ("html", "body"):
                    self._start(tag, attributes)
            if text:
                self._pending.append(unescape(text))
                if in_link:
                    self.regions[self._stack[-1][1]].link_chars += len(text.strip())
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _TEXT_BLOCKS or tag in _TAG_ROLES
        if tag in _VOID_ELEMENTS or attributes.endswith("/"):
            if is_block or tag in ("br", "hr"):
                self._end_block()
            return
        if is_block:
            self._close("p")
            while self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1][0])
        in_content = bool(self._open["article"] or self._open["main"])
        label, role, odds = _classify_element(tag, attributes, in_content)
        if role is None and not is_block and not self._open[tag]:
            return
        self._end_block()
        region_index = self._stack[-1][1]
        self.regions[region_index].style.append(label)
        self.regions[region_index].has_paragraphs |= tag == "p"
        if role is not None:
            region_index = self._add_region(region_index, label, role, odds)
        self._stack.append((tag, region_index))
        self._open[tag] += 1

    def _add_region(self, parent: int, label: str, role: int, odds: float) -> int:
        self._siblings[parent, label] += 1
        path_segment = f"{label} {self._siblings[parent, label]}".encode()
        node_id = xxh64_intdigest(path_segment, self.regions[parent].node) >> 1
        self.regions.append(Region(node_id, parent, label, role, odds))
        return len(self.regions) - 1

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            self._end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self._stack.pop()
                self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._stack[-1][1], text))
            self._pending.clear()
