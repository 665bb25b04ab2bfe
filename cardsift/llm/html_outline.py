"""Parse an HTML page, even a malformed one, into a tree of block elements and their text blocks."""

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Node roles derived from markup. ``FURNITURE`` is boilerplate; ``OUTSIDE`` is an unnamed node outside the page's
# declared article and main content.
UNNAMED, ARTICLE, FURNITURE, MAIN, OUTSIDE = range(5)
# Boilerplate level indicated by a node's own markup: none, partial name match, full name match, or certain.
UNCALLED, HINTED, CALLED, CERTAIN = range(4)

# Layout elements; siblings with the same signature become separate nodes.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td".split()
)
# Text flow elements; siblings with the same signature are merged into one node.
FLOW_TAGS = frozenset(
    "address blockquote button caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 "
    "li ol p pre summary th tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
NON_CONTENT_TAGS = "iframe|noscript|script|select|style|svg|template|textarea|title"
# Maps an element to the start tags that implicitly close it when it is the innermost open element.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": (LAYOUT_TAGS | FLOW_TAGS) - {"button"}}

# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Words that only describe the position or shape of boilerplate. Combined with any other word, as in ``social-impact``,
# a boilerplate word may be a topic instead.
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box buttons container content global icons inner item left links list main "
    "media page post posts primary right secondary section site top wrap wrapper".split()
)

# Siblings beyond this limit share one node, so a long run of ``div`` paragraphs does not widen the tree. Each is still
# classified by how often its text repeats across the site.
_MAX_DISTINCT_SIBLINGS = 8

_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({NON_CONTENT_TAGS})(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"\shidden(?=[\s=/]|$)(?![^=]*\")|display\s*:\s*none", re.IGNORECASE
)
# Python raises an error when parsing an integer with thousands of digits; browsers show the replacement character.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
# A class such as ``has-sidebar`` or ``tag-cookies`` describes an element's context or topic, not the element itself.
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)


class Outline(NamedTuple):
    """A page's nodes, with parents before children, and its text blocks in document order.

    ``paths`` holds a hash of the site and each node's path from the root, so it is stable across pages with that node.
    ``callings`` holds each node's boilerplate level, ``styles`` a hash of its children, and ``headings`` its heading
    level, or 0. Each block is a tuple of node index, text, link text length, whether the text already occurred in that
    node, and the content hash of the nearest enclosing layout element. That hash covers all text directly in the
    element, and is 0 for an article or main element.
    """

    paths: list[int]
    parents: list[int]
    roles: list[int]
    callings: list[int]
    headings: list[int]
    styles: list[int]
    blocks: list[tuple[int, str, int, bool, int]]


class OutlineParser:
    """Parses pages into outlines, caching tag classifications across pages."""

    def __init__(self):
        self._describe = lru_cache(maxsize=10_000)(_describe)

    def parse(self, page: str, site: str) -> Outline:
        """Parse a page, decoding character references, collapsing whitespace and dropping comments, scripts and styles."""
        builder = _OutlineBuilder(site)
        text, *parts = _MARKUP_PATTERN.split(page)
        builder.add_text(text)
        for closing, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            tag = tag and tag.lower()
            if tag in FLOW_TAGS or tag in LAYOUT_TAGS:
                builder.end_block()
                if closing:
                    builder.close(tag)
                else:
                    builder.open(tag, *self._describe(tag, attributes))
            elif tag == "a":
                builder.in_link = not closing and "href" in attributes.lower()
            elif tag in BREAK_TAGS:
                builder.end_block()
            if text:
                builder.add_text(text)
        return builder.finish()


def _describe(tag: str, attributes: str) -> tuple[str, int, int]:
    """Return an element's signature, role and boilerplate level. The signature omits digits, which vary between pages."""
    names = [
        name
        for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        for name in value.split()
    ]
    names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name) if word]
        for name in names
    ]
    is_hidden = bool(_HIDDEN_PATTERN.search(attributes))
    signature = " ".join([tag, *chain(*names), *["hidden"] * is_hidden])
    if tag == "main" or re.search(r"""role\s*=\s*["']?main""", attributes):
        return signature, MAIN, UNCALLED
    name_level = (
        UNCALLED
        if _heading_level(tag)
        else max(map(_boilerplate_level, names), default=UNCALLED)
    )
    if boilerplate_level := (
        CERTAIN if is_hidden else CALLED if tag in BOILERPLATE_TAGS else name_level
    ):
        return signature, FURNITURE, boilerplate_level
    return signature, ARTICLE if tag == "article" else UNNAMED, UNCALLED


def _boilerplate_level(words: list[str]) -> int:
    if BOILERPLATE_WORDS.isdisjoint(words):
        return UNCALLED
    # Like articles, user comments are long, unique and low in links, so only the element's name distinguishes them.
    return (
        CALLED
        if set(words) <= BOILERPLATE_WORDS | LAYOUT_WORDS
        or {"comment", "comments"} & set(words)
        else HINTED
    )


def _heading_level(tag: str) -> int:
    return int(tag[1:]) if tag[1:].isdigit() else 0


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class _OutlineBuilder:
    """Builds a page's outline incrementally during parsing."""

    def __init__(self, site: str):
        self.paths = [_hash(site)]
        self.parents = [0]
        self.roles = [UNNAMED]
        self.tags = [""]
        self.callings = [UNCALLED]
        self.blocks: list[tuple[int, str, int, bool, int]] = []
        # The running content hash of each layout element, and the stack of open layout element indices.
        self._wordings, self._elements = [0], [0]
        self.in_link = False
        self._children: dict[tuple[int, str, int], int] = {}
        self._seen: set[tuple[int, str]] = set()
        self._siblings = Counter()
        self._open_tags = Counter()
        self._current = 0
        self._pending = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._pending.append(
            html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )
        if self.in_link:
            self._link_chars += len(text)

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                is_duplicate = (self._current, text) in self._seen
                self._seen.add((self._current, text))
                element = self._elements[-1]
                self._wordings[element] = self._wordings[element] and _hash(
                    text, self._wordings[element]
                )
                self.blocks.append(
                    (
                        self._current,
                        text,
                        min(self._link_chars, len(text)),
                        is_duplicate,
                        element,
                    )
                )
            self._pending, self._link_chars = [], 0

    def open(self, tag: str, signature: str, role: int, boilerplate_level: int) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self.tags[self._current], ()):
            self._leave()
        ordinal = 0
        if tag in LAYOUT_TAGS:
            self._siblings[self._current, signature] += 1
            ordinal = min(
                self._siblings[self._current, signature], _MAX_DISTINCT_SIBLINGS
            )
            self._elements.append(len(self._wordings))
            self._wordings.append(0 if role in (ARTICLE, MAIN) else _hash(signature))
        node = self._children.setdefault(
            (self._current, signature, ordinal), len(self.paths)
        )
        if node == len(self.paths):
            self.paths.append(
                _hash(f"{signature} {ordinal}", self.paths[self._current])
            )
            self.parents.append(self._current)
            self.roles.append(role)
            self.callings.append(boilerplate_level)
            self.tags.append(tag)
        self._current = node
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            self._leave()

    def finish(self) -> Outline:
        self.end_block()
        styles = [0] * len(self.paths)
        for parent, signature, _ in self._children:
            styles[parent] = _hash(signature, styles[parent])
        roles = self._inherited_roles()
        headings = list(map(_heading_level, self.tags))
        blocks = [(*block, self._wordings[element]) for *block, element in self.blocks]
        return Outline(
            self.paths, self.parents, roles, self.callings, headings, styles, blocks
        )

    def _leave(self) -> None:
        if self.tags[self._current] in LAYOUT_TAGS:
            self._elements.pop()
        self._open_tags[self.tags[self._current]] -= 1
        self._current, self.in_link = self.parents[self._current], False

    def _inherited_roles(self) -> list[int]:
        """Propagate roles down the tree. If the page declares no article, its main element is treated as the article."""
        # An ancestor of the main element or of an article with an h1, such as a page-wide form, is not boilerplate.
        has_h1 = [tag == "h1" for tag in self.tags]
        contains_content = [False] * len(self.tags)
        for node in reversed(range(1, len(self.tags))):
            has_h1[self.parents[node]] |= has_h1[node]
            contains_content[node] |= (
                self.roles[node] == MAIN
                or self.tags[node] == "article"
                and has_h1[node]
            )
            contains_content[self.parents[node]] |= contains_content[node]

        roles = [UNNAMED]
        for node in range(1, len(self.tags)):
            parent_role = roles[self.parents[node]]
            node_role = self.roles[node]
            if node_role == FURNITURE and (
                contains_content[node]
                or parent_role in (ARTICLE, MAIN)
                and has_h1[node]
            ):
                node_role, self.callings[node] = (
                    ARTICLE if self.tags[node] == "article" else UNNAMED
                ), UNCALLED
            # Per the HTML standard, a nested article is a comment on the outer one.
            is_comment = parent_role == node_role == ARTICLE and not has_h1[node]
            roles.append(
                FURNITURE
                if parent_role == FURNITURE or is_comment
                else node_role or parent_role
            )
            self.callings[node] = CERTAIN if is_comment else self.callings[node]
        # If a page declares an article or main element, even an empty one, its main text is not in a boilerplate node.
        if ARTICLE in roles or MAIN in roles:
            self.callings = [
                CERTAIN if level == CALLED else level for level in self.callings
            ]

        roles_with_text = {roles[node] for node, *_ in self.blocks}
        content_role = next(
            (role for role in (ARTICLE, MAIN) if role in roles_with_text), None
        )
        if content_role is None:
            return [FURNITURE if role == FURNITURE else UNNAMED for role in roles]
        role_mapping = {FURNITURE: FURNITURE, MAIN: UNNAMED} | {content_role: ARTICLE}
        return [role_mapping.get(role, OUTSIDE) for role in roles]
