"""Locate the article on a page from the amount of non-template text in each element."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from itertools import accumulate

from closebook.llm.dom import HEADINGS, MAX_PARTS, Tree
from closebook.llm.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Ads, comments and menus vary across pages like articles, so alignment alone cannot exclude them.
# Detect them by tag, by keywords in the class, id and role attributes, and by heading text.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """#hidden ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond search share sharing sidebar signup skip social
    sponsor sponsored subscribe toolbar widget""".split()
)
BOILERPLATE_TITLE = re.compile(
    r"\W*(\d+ |reader |user )?(comments?|replies|responses|leave a (comment|reply)|advertisement"
    r"|sponsored( content| links)?|related (articles|posts|stories)|most (read|popular))[\W\d]*",
    re.IGNORECASE,
)

# An unnamed sibling is included if it has at least this fraction of the main element's text.
_SIBLING_SHARE = 0.4


def find_boilerplate(tree: Tree) -> set[int]:
    """Return the entry indices of subtrees whose markup or heading marks them as boilerplate."""
    char_offsets = [0, *accumulate(len(entry.text) for entry in tree.entries)]
    boilerplate, idx = set(), 1
    while idx < len(tree.entries):
        subtree = tree.span(idx)
        is_most_of_page = (
            2 * (char_offsets[subtree.stop] - char_offsets[idx]) > char_offsets[-1]
        )
        if _is_marked_boilerplate(tree, idx) and not _wraps_article(
            tree, idx, is_most_of_page
        ):
            boilerplate.update(subtree)
            idx = subtree.stop
        else:
            idx += 1
    return boilerplate


def find_semantic_content(tree: Tree, excluded: set[int]) -> range:
    """Return the span of a unique article with an h1, else a unique main element, else the page."""
    included = [idx for idx in tree.span(0) if idx not in excluded]
    articles = (idx for idx in included if tree.tag(idx) == "article")
    titled_articles = [idx for idx in articles if "h1" in map(tree.tag, tree.span(idx))]
    mains = [idx for idx in included if tree.tag(idx) == "main"]
    return tree.span(
        next((nodes[0] for nodes in (titled_articles, mains) if len(nodes) == 1), 0)
    )


def find_article_body(tree: Tree, best_idx: int, scores: Mapping[int, float]) -> range:
    """Return the top-scoring element's enclosing article, else its span with matching siblings."""
    for idx in (best_idx, *tree.ancestors(best_idx)):
        if tree.tag(idx) == "article":
            return tree.span(idx)
    while (
        tree.tag(best_idx) in ("section", "tr", "table")
        and not tree.entries[best_idx].names
    ):
        best_idx = tree.entries[best_idx].parent
        if best_idx in scores:
            break
    entry = tree.entries[best_idx]
    siblings = [
        idx for idx in tree.children[entry.parent] if tree.entries[idx] == entry
    ]
    threshold = (
        0
        if entry.names or len(siblings) > MAX_PARTS
        else _SIBLING_SHARE * scores.get(best_idx, 0)
    )
    parts = [
        idx for idx in siblings if idx == best_idx or scores.get(idx, 0) > threshold
    ]
    return range(parts[0], tree.span(parts[-1]).stop)


def find_headline(
    tree: Tree, body: range, is_variable: Callable[[int], bool]
) -> int | None:
    """If the body has no h1, find the nearest non-template h1 or adjacent heading before it."""
    if any(tree.tag(idx) == "h1" for idx in body):
        return None
    preceding = [idx for idx in reversed(tree.blocks) if idx < body.start]
    for idx in preceding:
        tag = tree.tag(tree.entries[idx].parent)
        if (tag == "h1" or (tag in HEADINGS and idx == preceding[0])) and is_variable(
            idx
        ):
            return idx
    return None


def _is_marked_boilerplate(tree: Tree, idx: int) -> bool:
    tag = tree.tag(idx)
    names = tree.entries[idx].names
    if tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(names):
        return True
    if tag == "header" or names in (("header",), ("header", "site")):
        return {"article", "main"}.isdisjoint(map(tree.tag, tree.ancestors(idx)))
    if tag not in ("div", "section"):
        return False
    texts = (tree.entries[i].text for i in tree.span(idx)[:4])
    return bool(BOILERPLATE_TITLE.fullmatch(next(filter(None, texts), "")[:80]))


def _wraps_article(tree: Tree, idx: int, is_most_of_page: bool) -> bool:
    """Check whether an element marked as boilerplate actually contains the article.

    A form or "with-sidebar" layout may wrap the whole page, and an article may have any class.
    """
    may_wrap = tree.tag(idx) in ("article", "main") or (
        is_most_of_page and tree.tag(idx) != "header"
    )
    return may_wrap and not {"h1", "main"}.isdisjoint(map(tree.tag, tree.span(idx)))
