"""Score the nodes of a page layout by their importance in the site style tree and select the main content."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from starloom.llm.dom import ARTICLE, FURNITURE, HEADLINE, PARAGRAPHS, PROSE, TABLE

# Weight of content in a branch's importance. The remainder comes from its own presentation.
_ATTENUATION = 0.9
# Minimum weight of repeated text, so that a site of duplicate pages still yields an article.
_MIN_NOVELTY = 0.05
# Shares of informative text among siblings: the minimum an article needs, and the share that is sufficient on its own.
_FAIR_SHARE, _DOMINANT_SHARE = 0.2, 0.6


@dataclass
class Branch:
    """A node of the site style tree, with statistics aggregated over all pages of the site.

    ``pages`` counts the pages that contain the node. ``blocks``, ``chars`` and ``linked`` count its own
    text blocks, characters and link characters on those pages. ``style_repeats`` sums, over the node's
    pages, the log of the number of pages with the same child styles. ``text_repeats`` sums, over its
    characters, the log of the number of pages with the same text block.
    """

    parent: int
    style: str
    role: str
    pages: int
    style_repeats: float
    blocks: int
    chars: int
    linked: int
    text_repeats: float

    children: list["Branch"] = field(default_factory=list)
    # Characters per page in the whole subtree: total, in links, informative, and informative in multi-paragraph nodes.
    size: float = 0.0
    link_size: float = 0.0
    mass: float = 0.0
    body: float = 0.0
    importance: float = 0.0
    # Maximum importance of this node and its descendants.
    peak: float = 0.0
    has_headline: bool = False
    has_article: bool = False
    in_table: bool = False
    keep: bool = False


def select_content_nodes(branches: Sequence[Branch], threshold: float) -> list[bool]:
    """Return a flag for each layout node, parents first, indicating whether its own text belongs to the article.

    The traversal follows the informative text down to the article's branch, then prunes each subtree
    whose maximum importance is below ``threshold`` times the article's importance.
    """
    for branch in branches[1:]:
        branches[branch.parent].children.append(branch)
    for branch in reversed(branches):
        branch.children = _drop_boilerplate(branch.children)
        _compute_importance(branch, most_entropy=math.log(branches[0].pages + 1))

    main, siblings = branches[0], []
    while main.role != ARTICLE and (selected := _find_article_child(main)):
        siblings += [
            child
            for child in main.children
            if child is not selected and _is_article_sibling(child, selected)
        ]
        main = selected

    main.keep, min_importance = main.mass > 0, threshold * main.importance
    stack = [
        *main.children,
        *[branch for branch in siblings if branch.peak >= min_importance],
    ] * main.keep
    while stack:
        branch = stack.pop()
        if branch.peak >= min_importance or _is_article_text(branch):
            branch.keep = True
            stack += branch.children
    # Keep retained tables intact: the header row repeats on every page and would otherwise be pruned.
    for branch in branches[1:]:
        parent = branches[branch.parent]
        branch.in_table = parent.in_table or (
            parent.keep and parent.role == TABLE and parent is not main
        )
        branch.keep |= branch.in_table and parent.keep and branch.role != FURNITURE
    return [branch.keep for branch in branches]


def _is_article_text(branch: Branch) -> bool:
    """Return whether a branch is the headline, or prose that has no class of its own and is not a link list."""
    is_link_list = branch.children and 2 * branch.link_size > branch.size
    return branch.role == HEADLINE or (
        branch.role == PROSE and "." not in branch.style and not is_link_list
    )


def _drop_boilerplate(siblings: list[Branch]) -> list[Branch]:
    """Drop branches marked as boilerplate, unless one wraps the page content, as a form or a layout class may."""
    content_chars = sum(branch.mass for branch in siblings if branch.role != FURNITURE)
    return [
        b
        for b in siblings
        if b.role != FURNITURE
        or (b.has_headline and content_chars < _FAIR_SHARE * b.body)
    ]


def _compute_importance(branch: Branch, most_entropy: float) -> None:
    """Compute a branch's importance from that of its children, following Yi, Liu and Li (2003).

    A text block repeated across many pages has high entropy and carries little information. A node whose
    presentation varies between pages has high style entropy and is not part of a template.
    """
    novelty = max(
        1 - branch.text_repeats / max(branch.chars, 1) / most_entropy, _MIN_NOVELTY
    )
    style_score = (
        math.log(branch.pages) - branch.style_repeats / branch.pages
    ) / most_entropy
    informative_chars = novelty * (branch.chars - branch.linked) / branch.pages
    children = branch.children

    branch.size = branch.chars / branch.pages + sum(child.size for child in children)
    branch.link_size = branch.linked / branch.pages + sum(
        child.link_size for child in children
    )
    branch.mass = informative_chars + sum(child.mass for child in children)
    branch.body = informative_chars * (branch.blocks > branch.pages) + sum(
        child.body for child in children
    )
    content_score = (
        informative_chars + sum(child.size * child.importance for child in children)
    ) / (branch.size or 1)
    branch.importance = (
        _ATTENUATION * content_score + (1 - _ATTENUATION) * style_score
        if children
        else content_score
    )
    branch.peak = max([branch.importance, *[child.peak for child in children]])
    branch.has_headline = branch.role == HEADLINE or any(
        child.has_headline for child in children
    )
    branch.has_article = branch.role == ARTICLE or any(
        child.has_article for child in children
    )


def _find_article_child(branch: Branch) -> Branch | None:
    """Return the child that contains the article, or None if ``branch`` is itself the article's root."""
    containers = [
        child for child in branch.children if child.role not in (PROSE, HEADLINE)
    ]
    cutoff = _FAIR_SHARE * branch.mass
    tagged = [
        c
        for c in containers
        if (c.has_article and c.mass >= cutoff) or (c.has_headline and c.body >= cutoff)
    ]
    best_child = max(tagged or containers, key=lambda child: child.mass, default=None)
    if tagged or best_child is None:
        return best_child
    prose_chars = branch.mass - sum(
        child.mass for child in branch.children if child.role != PROSE
    )
    is_dominant = prose_chars < cutoff and best_child.mass >= _DOMINANT_SHARE * sum(
        c.mass for c in containers
    )
    # A run of paragraphs belongs to its parent's text, as do the lists and figures between them.
    return (
        best_child
        if is_dominant and not (best_child.role == PARAGRAPHS and best_child.body)
        else None
    )


def _is_article_sibling(sibling: Branch, selected: Branch) -> bool:
    """Return whether a sibling of ``selected`` is also article content: a headline, prose, or a same-style branch."""
    if selected.has_headline or (selected.has_article and not sibling.has_headline):
        return False
    signatures = [
        (branch.style, {child.style for child in branch.children})
        for branch in (sibling, selected)
    ]
    return (
        sibling.has_headline or sibling.role == PROSE or signatures[0] == signatures[1]
    )
