"""Parse possibly malformed HTML into blocks of visible text and their enclosing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?  # a tag: slash, name, attributes
      | !-- (?: -?> | .*? (?: --!?> | \Z ) )                                         # a comment
      | [!?/] [^>]* >?                                                               # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
ROLE_HINT_PATTERN = re.compile(r"class|id|role|style|itemprop|hidden", re.IGNORECASE)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Tag names grouped by HTML parsing behavior.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*)?>|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
    "body": {"head"},
}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Tag names, ARIA roles and class/id keywords used to classify elements.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
SEMANTIC_TAGS = (
    BOILERPLATE_TAGS | SKIPPED_TAGS | frozenset("article form header main".split())
)
BOILERPLATE_ARIA_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    """breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr login masthead menu
    modal nav navbar navigation newsletter pager pagination popup related sidebar signup subscribe toolbar topbar widget
    widgets""".split()
)
# These can indicate boilerplate or simply describe the topic of the content.
AMBIGUOUS_KEYWORDS = frozenset(
    "alert aside banner discussion foot notice recommended replies reply respond share sharing side social".split()
)
LAYOUT_KEYWORDS = frozenset(
    "area bar block bottom box buttons container icons left links list panel right section site top wrapper".split()
)
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


class Role(IntEnum):
    """Classification of an element's text, based only on its own tag and attributes."""

    NONE = 0
    CONTENT = 1
    MAIN = 2
    ARTICLE = 3
    HEADER = 4
    HINTED = 5
    NAMED_SIDE = 6
    FORM = 7
    SIDE = 8
    HIDDEN = 9


@dataclass(slots=True)
class Element:
    """A block-level element. Elements are listed in document order, and ``parent`` is an index into that list."""

    name: str
    role: Role
    parent: int
    depth: int
    attributes: str = ""


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``distance`` counts the tree edges from the previous block's element."""

    text: str
    link_share: float
    element: int
    distance: int


class Page:
    """The ``elements`` and ``blocks`` of an HTML document, parsed in a single pass without recursion."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("", Role.NONE, 0, 0)]
        self.blocks = []
        # Stack of open elements: (tag name, index of the nearest block-level element, is hidden, is inside a link).
        self._open = [("", 0, False, False)]
        self._open_names = Counter()
        self._parts = []
        self._link_length = 0
        self._shallowest = 0

        pos = 0
        while tag := MARKUP_PATTERN.search(source, pos):
            if tag.start() > pos:
                self._add_text(source[pos : tag.start()])
            pos = tag.end()
            closing, name, attributes = tag.groups()
            if name is None:
                continue
            name = name.lower()
            if name == "br":
                self._add_text(" ")
            elif closing:
                self._close(name)
            elif name not in RAW_TEXT_END_PATTERNS:
                self._start(name, attributes)
            elif not (attributes.endswith("/") and self._open_names["svg"]):
                # Raw text elements can only be self-closing inside SVG.
                pos = RAW_TEXT_END_PATTERNS[name].search(source, pos).end()
        self._add_text(source[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        _, _, hidden, in_link = self._open[-1]
        if not hidden:
            text = (
                html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if in_link:
                self._link_length += len("".join(text.split()))

    def _start(self, name: str, attributes: str) -> None:
        role = (
            _classify_element(name, attributes)
            if name in SEMANTIC_TAGS or ROLE_HINT_PATTERN.search(attributes)
            else Role.NONE
        )
        is_block = name not in SKIPPED_TAGS and (
            name not in INLINE_TAGS or role == Role.NAMED_SIDE
        )
        if is_block:
            self._end_block()
        if is_block and name not in INLINE_TAGS:
            while (
                current_tag := self.elements[self._open[-1][1]].name
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(name, ()):
                self._close(current_tag)
        if (
            name in VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        _, element_idx, hidden, in_link = self._open[-1]
        if is_block:
            self.elements.append(
                Element(
                    name,
                    role,
                    element_idx,
                    self.elements[element_idx].depth + 1,
                    attributes,
                )
            )
            element_idx = len(self.elements) - 1
        is_link = name == "a" and "href" in attributes.lower()
        self._open.append(
            (name, element_idx, hidden or role == Role.HIDDEN, in_link or is_link)
        )
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, along with its open descendants."""
        if name == "p":
            self._end_block()
        closed_tag = None
        while closed_tag != name and self._open_names[name]:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
                self._shallowest = min(
                    self._shallowest, self.elements[self._open[-2][1]].depth
                )
            closed_tag = self._open.pop()[0]
            self._open_names[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            text = " ".join(words)
            element_idx = self._open[-1][1]
            depth = self.elements[element_idx].depth
            previous_depth = (
                self.elements[self.blocks[-1].element].depth if self.blocks else 0
            )
            link_density = self._link_length / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element_idx,
                    previous_depth + depth - 2 * self._shallowest,
                )
            )
            self._shallowest = depth
        self._parts, self._link_length = [], 0


def _classify_element(name: str, attributes: str) -> Role:
    attrs = {
        key.lower(): "".join(values)
        for key, *values in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body"):
        return Role.NONE
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if hidden or name in SKIPPED_TAGS:
        return Role.HIDDEN

    classes, ids = (_tokenize_names(attrs.get(key, "")) for key in ("class", "id"))
    all_tokens = set().union(*classes, *ids)
    aria_role = attrs.get("role", "").lower()
    if name in INLINE_TAGS:
        return Role.NAMED_SIDE if all_tokens & AD_KEYWORDS else Role.NONE
    if name in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ARIA_ROLES:
        return Role.SIDE
    if "main" in (name, aria_role):
        return Role.MAIN
    if name == "form":
        return Role.FORM
    if "article" in (name, aria_role) or attrs.get("itemprop") == "articleBody":
        return (
            Role.NAMED_SIDE
            if any(
                tokens and tokens <= BOILERPLATE_KEYWORDS for tokens in classes + ids
            )
            else Role.ARTICLE
        )

    # Heading and section ids are link anchors, which usually describe the topic rather than the element's role.
    if name in HEADING_TAGS or name == "section":
        ids = [
            tokens
            for tokens in ids
            if name == "section"
            and tokens <= BOILERPLATE_KEYWORDS | LAYOUT_KEYWORDS | CONTENT_KEYWORDS
        ]
    for tokens in (
        tokens - LAYOUT_KEYWORDS - CONTENT_KEYWORDS for tokens in classes + ids
    ):
        if tokens & BOILERPLATE_KEYWORDS or (tokens and tokens <= AMBIGUOUS_KEYWORDS):
            return Role.NAMED_SIDE
    if name == "header" or (
        "header" in all_tokens
        and not all_tokens & CONTENT_KEYWORDS
        and name not in HEADING_TAGS
    ):
        return Role.HEADER
    if all_tokens & BOILERPLATE_KEYWORDS or all_tokens & AMBIGUOUS_KEYWORDS:
        return Role.HINTED
    return Role.CONTENT if all_tokens & CONTENT_KEYWORDS else Role.NONE


def _tokenize_names(names: str) -> list[set[str]]:
    """Split each class or id into a set of lowercase tokens, skipping modifiers such as ``has-sidebar``."""
    token_sets = (
        {token.lower() for token in NAME_TOKEN_PATTERN.findall(name)}
        for name in names.split()
    )
    return [tokens for tokens in token_sets if MODIFIER_KEYWORDS.isdisjoint(tokens)]
