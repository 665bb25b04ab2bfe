"""Select the nodes of a page layout that hold its main content, using their statistics in the site style tree."""

import math
from dataclasses import dataclass, field

from cardsift.llm.html_outline import (
    ARTICLE,
    CALLED,
    CERTAIN,
    FURNITURE,
    HINTED,
    OUTSIDE,
    UNCALLED,
    UNNAMED,
)

# With l styles, descendants contribute ATTENUATION_FACTOR ** l of a subtree's importance, and its presentation the rest.
ATTENUATION_FACTOR = 0.9
# Smooth repetition with this many pseudo-pages that show none; a declared article requires more evidence.
PRIOR_PSEUDO_PAGES = {UNNAMED: 0.25, OUTSIDE: 0.25, ARTICLE: 3.0}
# Prior odds that the main content is inside a page's declared content regions rather than outside them.
DECLARED_CONTENT_ODDS = 9
# Characters of unique, non-link text needed to override a boilerplate hint. A full name match must also beat the odds above.
ROLE_OVERRIDE_THRESHOLD = 100


@dataclass(eq=False)
class StyleNode:
    """A node with its site-level statistics. ``chars`` is its own text length per page and ``linked`` its link density."""

    node: int
    parent: int
    role: int
    calling: int
    heading: int
    pages: int
    n_styles: int
    style_entropy: float
    text_entropy: float
    chars: float
    linked: float

    children: list["StyleNode"] = field(default_factory=list)
    # Importance of the node's own text, followed by its subtree's text length and importance-weighted text length.
    importance: float = 0.0
    branch_chars: float = 0.0
    branch_worth: float = 0.0

    @property
    def is_title(self) -> bool:
        """Whether the node is a level 1 heading."""
        return self.heading == 1

    def measured(self, role: int) -> float:
        """Return the importance of the node's own text, assuming the given role."""
        confidence = (self.pages - 1) / (self.pages - 1 + PRIOR_PSEUDO_PAGES[role])
        return (1 - confidence * self.text_entropy) * (
            1 if role == ARTICLE else 1 - self.linked
        )


def prune(nodes: list[StyleNode], min_importance: float) -> list[bool]:
    """Return whether to keep each node's own text. ``nodes`` must list parents before children, starting at the root.

    A subtree is pruned if its importance is below ``min_importance``, unless it contains the main content (the
    highest-scoring text) or a title. Except for declared articles, a subtree that branches off the path to the main
    content is also pruned if it scores less than that fraction of the main content, or if the title lies further down
    the path too. A subheading is kept with its surrounding text, however often the site repeats it.
    """
    _override_boilerplate_roles(nodes)
    _score_text_importance(nodes, min_importance)
    _score_branch_importance(nodes)
    main = max(nodes, key=lambda node: node.importance * node.chars)
    title = max(
        nodes, key=lambda node: node.is_title and node.importance >= min_importance
    )
    main_path = _get_ancestor_path(nodes, main)
    title_path = _get_ancestor_path(nodes, title)
    main_ancestors = {nodes[node.parent] for node in main_path if node.children}
    common_ancestors = {
        nodes[node.parent] for node in main_path & title_path if node.children
    }
    contains_article = {node for node in nodes if node.role == ARTICLE}
    for node in reversed(nodes):
        if node in contains_article:
            contains_article.add(nodes[node.parent])

    retained = [True]
    for node in nodes[1:]:
        parent = nodes[node.parent]
        is_minor = node.branch_worth < min_importance * main.importance * main.chars
        is_peripheral = node not in contains_article and (
            parent in common_ancestors or parent in main_ancestors and is_minor
        )
        is_important = (
            node.branch_worth >= min_importance * node.branch_chars
            and not is_peripheral
        )
        retained.append(
            retained[node.parent]
            and (node in main_path or node in title_path or is_important)
        )

    def is_subheading(node: StyleNode) -> bool:
        is_in_content = (
            node.role == ARTICLE
            or nodes[node.parent] not in common_ancestors
            and node.role == main.role
        )
        return (
            node.heading > 1
            and node.role != FURNITURE
            and retained[node.parent]
            and is_in_content
            and node.linked < 1
        )

    return [
        retained[node.node] and node.importance >= min_importance or is_subheading(node)
        for node in nodes
    ]


def _override_boilerplate_roles(nodes: list[StyleNode]) -> None:
    """Give a boilerplate subtree its parent's role if its text, excluding nested boilerplate, scores high enough."""
    scores = [node.measured(UNNAMED) * node.chars for node in nodes]
    for node in reversed(nodes[1:]):
        scores[node.parent] += 0 if node.calling else scores[node.node]
    content_score = scores[0]
    for node in nodes[1:]:
        thresholds = {
            UNCALLED: 0,
            HINTED: ROLE_OVERRIDE_THRESHOLD,
            CALLED: ROLE_OVERRIDE_THRESHOLD + DECLARED_CONTENT_ODDS * content_score,
            CERTAIN: math.inf,
        }
        if (
            node.role == FURNITURE != nodes[node.parent].role
            and scores[node.node] >= thresholds[node.calling]
        ):
            node.role = nodes[node.parent].role
            content_score += scores[node.node] if node.calling else 0


def _score_text_importance(nodes: list[StyleNode], min_importance: float) -> None:
    for node in nodes:
        if node.role != FURNITURE and node.chars:
            node.importance = node.measured(node.role)
    _apply_prior(nodes, min_importance)
    # Normalize a declared article by its most important node, so it is kept even on a site of near-duplicate pages.
    article_nodes = [node for node in nodes if node.role == ARTICLE and node.chars]
    max_importance = max((node.importance for node in article_nodes), default=1)
    for node in article_nodes:
        node.importance /= max_importance


def _apply_prior(nodes: list[StyleNode], min_importance: float) -> None:
    """Scale text outside the declared regions by its probability of being main content, unless only it has a title."""
    if {
        node.role
        for node in nodes
        if node.is_title and node.importance >= min_importance
    } == {OUTSIDE}:
        return
    outside_nodes = [node for node in nodes if node.role == OUTSIDE and node.importance]
    outside_score = sum(node.importance * node.chars for node in outside_nodes)
    declared_score = sum(
        node.importance * node.chars for node in nodes if node.role != OUTSIDE
    )
    for node in outside_nodes:
        node.importance *= outside_score / (
            outside_score + DECLARED_CONTENT_ODDS * declared_score
        )


def _score_branch_importance(nodes: list[StyleNode]) -> None:
    for node in reversed(nodes):
        node.branch_chars = node.chars + sum(
            child.branch_chars for child in node.children
        )
        content_score = node.importance * node.chars + sum(
            child.branch_worth for child in node.children
        )
        content_weight = ATTENUATION_FACTOR**node.n_styles if node.children else 1
        # On a large site even varied styles have low entropy, so presentation may only raise a subtree's score.
        node.branch_worth = max(
            content_weight * content_score
            + (1 - content_weight) * node.style_entropy * node.branch_chars,
            content_score,
        )
        if node.node:
            nodes[node.parent].children.append(node)


def _get_ancestor_path(nodes: list[StyleNode], node: StyleNode) -> set[StyleNode]:
    """Return the node and its ancestors, excluding the root."""
    path = set()
    while node.node:
        path.add(node)
        node = nodes[node.parent]
    return path
