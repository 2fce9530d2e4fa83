"""Select a page's main content regions by their importance in the style tree.

The core is the region whose own text has the highest weight. Its ancestors are kept regardless of
their names. Any other branch of the article is kept if its peak importance, multiplied by its
markup odds, meets the threshold. Branches are never dropped just for being small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from tallyhouse.llm.html_regions import ARTICLE, HEADLINE, MAIN, PROSE

# Multipliers on a region's odds of being the core when it is inside an article or main element,
# or has a headline.
_DECLARED_ODDS = 4
_HEADLINE_ODDS = 8


@dataclass(eq=False)
class Branch:
    """A region with its node statistics and values propagated from ancestors and descendants."""

    parent: Branch | None
    label: str
    role: int
    odds: float
    has_paragraphs: bool
    importance: float
    size: float
    unlinked: float
    path_odds: float = 1.0
    is_declared: bool = False
    has_headline: bool = False
    holds_paragraphs: bool = False
    weight: float = 0.0
    peak: float = 0.0

    def upwards(self) -> Iterator[Branch]:
        """Yield this branch, then its ancestors up to the root."""
        branch: Branch | None = self
        while branch:
            yield branch
            branch = branch.parent


def _compute_branch_weights(branches: list[Branch]) -> None:
    for branch in branches[1:]:
        branch.path_odds = branch.parent.path_odds * branch.odds
        branch.is_declared = branch.parent.is_declared or branch.role in (ARTICLE, MAIN)
    for branch in reversed(branches):
        branch.weight += branch.importance**2 * (
            branch.unlinked + (branch.role == ARTICLE)
        )
        branch.holds_paragraphs |= branch.has_paragraphs
        if branch.size:
            non_link_ratio = (
                1 if branch.role == HEADLINE else branch.unlinked / branch.size
            )
            branch.peak = max(branch.peak, branch.importance * non_link_ratio)
        if parent := branch.parent:
            parent.peak = max(parent.peak, branch.odds * branch.peak)
            parent.holds_paragraphs |= branch.odds == 1 and branch.holds_paragraphs
            if branch.role in (PROSE, HEADLINE):
                parent.weight += branch.odds * branch.weight
                parent.has_headline |= branch.has_headline or branch.role == HEADLINE


def _compute_core_odds(branch: Branch) -> float:
    boost = _DECLARED_ODDS**branch.is_declared * _HEADLINE_ODDS**branch.has_headline
    return branch.path_odds * boost


def _find_article(core_path: list[Branch], headlines: list[Branch]) -> Branch:
    """Return the nearest article or main region enclosing the core.

    Falls back to the lowest common ancestor of the core and a headline below the body, then to the
    outermost region below the body.
    """
    headline_ancestors = {
        branch for headline in headlines for branch in headline.upwards()
    }
    candidates = core_path[:-1] or core_path
    articles = (branch for branch in candidates if branch.role in (ARTICLE, MAIN))
    return next(articles, None) or next(
        (b for b in candidates if b in headline_ancestors), candidates[-1]
    )


def compute_region_keep_mask(regions: list[dict], threshold: float) -> list[bool]:
    """Return a keep flag per region. Expects parents first, with ``parent`` as a list index."""
    branches: list[Branch] = []
    for region in regions:
        parent = branches[region["parent"]] if branches else None
        branches.append(Branch(**region | {"parent": parent}))
    _compute_branch_weights(branches)
    core = max(branches, key=lambda branch: branch.weight * _compute_core_odds(branch))
    if _compute_core_odds(core) * max(core.weight, core.size, 1) < 1:
        return [False] * len(branches)
    core_path = list(core.upwards())
    min_peak = threshold * core.peak
    headlines = [
        branch
        for branch in branches
        if branch.role == HEADLINE
        and branch.peak * branch.path_odds >= min_peak * core.path_odds
    ]
    article, selected = _find_article(core_path, headlines), set(core_path)
    ancestors = set(core_path[core_path.index(article) + 1 :])

    def continues_article(branch: Branch) -> bool:
        is_matching_sibling = (
            branch.parent is article.parent and branch.label == article.label
        )
        if article.is_declared:
            return is_matching_sibling
        return (
            branch.holds_paragraphs or is_matching_sibling and not article.has_headline
        )

    for branch in branches:
        if branch.parent in selected and (
            branch.parent not in ancestors or continues_article(branch)
        ):
            # Lists and table cells count as body text, whose blocks are filtered individually.
            is_body_text = branch.peak > 0 and (
                branch.role == PROSE or branch.label == "td"
            )
            if (
                branch.odds * (core.peak if is_body_text else branch.peak)
                >= min_peak
                > 0
            ):
                selected.add(branch)
    selected -= {
        branch
        for branch in ancestors
        if article.is_declared or not branch.has_paragraphs
    }
    if selected.isdisjoint(headlines):
        before_core = set(branches[: branches.index(core)])
        selected.update(
            [headline for headline in headlines if headline in before_core][-1:]
        )
    return [branch in selected for branch in branches]
