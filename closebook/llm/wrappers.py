"""Wrapper induction for extracting the main content from the pages of one site.

Each page layout is merged into a wrapper using simple tree matching (Yang, 1991), which assigns
every text block to a slot. Slots whose text is constant across pages form the template. Slots whose
text varies are treated as content if they lie in the region that holds most of the varying prose.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from closebook.llm.dom import HEADINGS, MAX_PARTS, Node, Tree
from closebook.llm.regions import (
    find_semantic_content,
    find_article_body,
    find_boilerplate,
    find_headline,
)
from closebook.llm.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Above this many distinct sibling labels, names are assumed to be auto-generated and are ignored.
_MAX_KINDS = 48
# A text is constant if it fills its slot on this fraction of similar pages, and on at least three.
_CONSTANT_SHARE = 0.9
# A slot holds rotating boilerplate, such as slogans, if this fraction of its text recurs.
_ROTATING_SHARE = 0.6
# Minimum weight for recurring text, so that a site with only duplicate pages still gets a region.
_RECURRING_WEIGHT = 0.02


class Block(NamedTuple):
    """A text block's hash and size, and whether its text and container are new to its branch."""

    branch: int
    text: int
    chars: int
    link_chars: int
    is_new_text: bool
    is_new_place: bool


class Outline(NamedTuple):
    """The structure of a page, with its text replaced by hashes.

    ``layout`` is the collapsed tree and ``skeleton`` is the full tree with its boilerplate indices,
    both as JSON. Each item in ``sentences`` is a (layout branch, hash, length) tuple.
    """

    layout: str
    skeleton: str
    blocks: list[Block]
    sentences: list[tuple[int, int, int]]


@dataclass
class SlotStats:
    """Text statistics for one slot, aggregated over the pages of a site.

    ``n_places`` counts the layout elements that contain the slot, so a slot in a list of records,
    such as comments, is weighted as one record. ``size`` sums the lengths of its texts once per
    page, and ``recurring`` does the same for texts found on multiple pages. ``texts`` holds the
    page count of each text, and only needs the texts that fill more than half of the containers.
    """

    n_places: int = 0
    chars: int = 0
    link_chars: int = 0
    size: int = 0
    recurring: int = 0
    texts: Counter = field(default_factory=Counter)

    def weight(self) -> float:
        """Return the non-link characters per container, discounted for recurring text."""
        varying_ratio = max(1 - self.recurring / self.size, _RECURRING_WEIGHT)
        return varying_ratio * (self.chars - self.link_chars) / self.n_places


class Region(NamedTuple):
    """A page's main content branch, and (block index, is prose) for each article block."""

    story: int | None
    blocks: list[tuple[int, bool]]


@dataclass(eq=False)
class _Slot:
    """A wrapper node. ``path`` is a hash of its path from the root."""

    tag: str
    names: frozenset[str]
    path: int = 0
    children: list[_Slot] = field(default_factory=list)


class _Branch(NamedTuple):
    """Similar siblings collapsed into one node, so that their count does not affect matching."""

    tag: str
    names: frozenset[str]
    children: list[_Branch]


def main_texts(trees: list[list[Node]]) -> list[str]:
    """Extract each page's main text from an in-memory site, with blank lines between blocks."""
    pages = [outline(entries) for entries in trees]
    layouts = [json.loads(page.layout) for page in pages]
    usage = Counter(
        name
        for nodes in layouts
        for name in {n for node in nodes for n in node["names"]}
    )
    for node in (node for nodes in layouts for node in nodes):
        node["names"] = [name for name in node["names"] if usage[name] > 1]
    paths = align_layouts(layouts)
    slot_stats = _totals(zip(pages, paths))
    regions = [
        find_region(
            page.skeleton,
            [(block.branch, block.text) for block in page.blocks],
            {block.branch: slot_stats[slots[block.branch]] for block in page.blocks},
        )
        for page, slots in zip(pages, paths)
    ]

    # Duplicates of an article would make its text look constant, so count only distinct articles.
    unique_indices = list(_deduplicate_articles(pages, regions))
    deduped_stats = _totals((pages[idx], paths[idx]) for idx in unique_indices)
    article_slots = [
        region.story and slots[region.story] for region, slots in zip(regions, paths)
    ]
    peer_counts = Counter(article_slots[idx] for idx in unique_indices)

    def extract_content(page_idx: int) -> Iterator[str]:
        texts = block_texts(trees[page_idx])
        n_peers = peer_counts[article_slots[page_idx]]
        for block_idx, is_prose in regions[page_idx].blocks:
            block = pages[page_idx].blocks[block_idx]
            slot = deduped_stats[paths[page_idx][block.branch]]
            is_boilerplate = not is_prose and is_rotating(slot.recurring, slot.size)
            if not is_boilerplate and not is_constant(slot.texts[block.text], n_peers):
                yield texts[block_idx]

    return ["\n\n".join(extract_content(idx)) for idx in range(len(pages))]


def is_constant(n_pages, n_peers):
    """Check if a text is on enough similar pages to be template. Accepts numbers or columns."""
    return (n_pages >= 3) & (n_pages >= _CONSTANT_SHARE * n_peers)


def is_rotating(recurring, size):
    """Check if a slot rotates through a set of recurring texts. Accepts numbers or columns."""
    return (recurring > 0) & (recurring >= _ROTATING_SHARE * size)


def block_texts(entries: list[Node]) -> list[str]:
    return [entry.text for entry in entries if entry.text]


def outline(entries: list[Node]) -> Outline:
    tree, layout, branches = Tree(entries), [], {}
    for members in _group_into_branches(tree, [0]):
        parent, tag, names = entries[members[0]][:3]
        branches.update(dict.fromkeys(members, len(layout)))
        layout.append({"parent": branches.get(parent), "tag": tag, "names": names})
    blocks = []
    seen_texts = {}
    seen_containers = {}
    sentences = {}
    for idx in tree.blocks:
        branch, text = branches[idx], entries[idx].text
        is_new_text = seen_texts.setdefault((branch, text), idx) == idx
        is_new_container = (
            seen_containers.setdefault((branch, tree.holder(idx)), idx) == idx
        )
        sizes = len(text), entries[idx].link_chars
        blocks.append(Block(branch, _hash(text), *sizes, is_new_text, is_new_container))
        sentences.update(
            {(branch, _hash(sent), len(sent)): None for sent in text.split(". ")}
        )
    skeleton = [[entry[:3] for entry in entries], sorted(find_boilerplate(tree))]
    return Outline(json.dumps(layout), json.dumps(skeleton), blocks, list(sentences))


def align_layouts(layouts: Iterable[list[dict]]) -> list[list[int]]:
    """Merge the layouts into one wrapper and return the slot path of each of their branches."""
    wrapper, paths = _Slot("body", frozenset()), []
    for layout in layouts:
        branches = [
            _Branch(node["tag"], frozenset(node["names"]), []) for node in layout
        ]
        for node, branch in zip(layout[1:], branches[1:]):
            branches[node["parent"]].children.append(branch)
        paths.append(
            list(
                _merge_into_wrapper(
                    wrapper, branches[0], _match_trees(wrapper, branches[0])[1]
                )
            )
        )
    return paths


def find_region(
    skeleton: str,
    blocks: Sequence[tuple[int, int]],
    slot_stats: Mapping[int, SlotStats],
) -> Region:
    """Select the element whose own paragraphs score highest and expand it to the full article.

    ``blocks`` holds the branch and hash of each text, and ``slot_stats`` is keyed by those
    branches. Slots that are mostly links are treated as menus and excluded.
    """
    nodes, boilerplate = json.loads(skeleton)
    tree = Tree(
        [
            Node(parent, tag, tuple(names), "" if tag else "text")
            for parent, tag, names in nodes
        ]
    )
    branches = {idx: branch for idx, (branch, _) in zip(tree.blocks, blocks)}
    text_hashes = {idx: text_hash for idx, (_, text_hash) in zip(tree.blocks, blocks)}
    containers = {idx: tree.holder(idx) for idx in tree.blocks}
    weights = {branch: slot.weight() for branch, slot in slot_stats.items()}
    excluded = set(boilerplate)
    candidates = defaultdict(set)
    scope = find_semantic_content(tree, excluded)
    for idx in tree.blocks:
        if idx in scope and idx not in excluded:
            candidates[containers[idx]].add(branches[idx])
    if not candidates:
        return Region(None, [])
    scores = {
        idx: math.fsum(map(weights.get, slots)) for idx, slots in candidates.items()
    }
    best = max(scores, key=scores.get)
    body = find_article_body(tree, best, scores)

    def is_varying(node_idx: int) -> bool:
        """Text on a single-page site is assumed to vary, unless it is boilerplate like a header."""
        slot = slot_stats[branches[node_idx]]
        n_containers = slot.n_places if node_idx in excluded else slot.n_places + 1
        return 2 * slot.texts.get(text_hashes[node_idx], 1) <= n_containers

    selected = set(body) - excluded
    if (title := find_headline(tree, body, is_varying)) is not None:
        # Also include the lead below the headline and the later paragraphs in its container.
        title_container = containers[title]
        following = [
            i
            for i in tree.blocks
            if i > title and containers[i] == title_container != 0
        ]
        selected |= {title} | ({*range(title, body.start), *following} - excluded)
    ordered = (
        branches[i]
        for i in tree.blocks
        if i in selected and branches[i] in candidates[best]
    )
    region = Region(max(ordered, key=weights.get), [])
    for block_idx, idx in enumerate(tree.blocks):
        slot, element = (
            slot_stats[branches[idx]],
            tree.entries[tree.entries[idx].parent],
        )
        is_main_content = branches[idx] == region.story or element.tag == "h1"
        is_prose = is_main_content or (element.tag in _PROSE_TAGS and not element.names)
        is_menu = 2 * slot.link_chars > slot.chars and element.tag not in HEADINGS
        if idx in selected and not is_menu:
            region.blocks.append((block_idx, is_prose))
    return region


def _match_trees(slot: _Slot, branch: _Branch) -> tuple[int, tuple]:
    """Return the best alignment's score and ordered child pairs, using simple tree matching.

    Nodes match if their tags are equal and they share a name or both have none. The score doubles
    if all their names agree. Each pair holds the index of the branch's child, the slot's child, and
    the pairs of their subtrees.
    """
    if slot.tag != branch.tag or not (
        slot.names == branch.names or slot.names & branch.names
    ):
        return 0, ()
    prev_row = [(0, ())] * (len(branch.children) + 1)
    for child_slot in slot.children:
        row = [(0, ())]
        for idx, child_branch in enumerate(branch.children):
            score, child_pairs = _match_trees(child_slot, child_branch)
            best = max(prev_row[idx + 1], row[idx], key=lambda cell: cell[0])
            if prev_row[idx][0] + score > best[0]:
                best = prev_row[idx][0] + score, (
                    *prev_row[idx][1],
                    (idx, child_slot, child_pairs),
                )
            row.append(best)
        prev_row = row
    score, pairs = prev_row[-1]
    return (1 + score) * (2 if slot.names and slot.names == branch.names else 1), pairs


def _merge_into_wrapper(slot: _Slot, branch: _Branch, pairs: tuple) -> Iterator[int]:
    """Yield the aligned slot paths in pre-order, inserting unmatched branches into the wrapper."""
    yield slot.path
    matches = {idx: (child_slot, child_pairs) for idx, child_slot, child_pairs in pairs}
    position = 0
    for idx, child in enumerate(branch.children):
        target, child_pairs = matches.get(idx) or (_Slot(child.tag, child.names), ())
        if idx not in matches:
            occurrence = sum(
                (s.tag, s.names) == (target.tag, target.names) for s in slot.children
            )
            target.path = _hash(
                json.dumps([slot.path, target.tag, sorted(target.names), occurrence])
            )
            slot.children.insert(position, target)
        position = slot.children.index(target) + 1
        yield from _merge_into_wrapper(target, child, child_pairs)


def _group_into_branches(tree: Tree, members: list[int]) -> Iterator[list[int]]:
    """Yield the entry indices of each branch in pre-order."""
    yield members
    children = [child for member in members for child in tree.children[member]]
    if not children:
        return
    labels = {idx: (tree.tag(idx), tree.entries[idx].names) for idx in children}
    label_counts = Counter(labels.values())
    groups = defaultdict(list)
    for idx, (tag, names) in labels.items():
        is_section = len(members) == 1 and not names and tree.is_container(idx)
        if len(label_counts) > _MAX_KINDS:
            groups[tag].append(idx)
        elif is_section and label_counts[tag, names] <= MAX_PARTS:
            groups[idx].append(idx)
        else:
            groups[tag, names].append(idx)
    for group in groups.values():
        yield from _group_into_branches(tree, group)


def _totals(pages: Iterable[tuple[Outline, list[int]]]) -> dict[int, SlotStats]:
    slot_stats = defaultdict(SlotStats)
    slot_blocks = [
        (slot_stats[slots[b.branch]], b) for page, slots in pages for b in page.blocks
    ]
    for slot, block in slot_blocks:
        slot.n_places += block.is_new_place
        slot.chars += block.chars
        slot.link_chars += block.link_chars
        slot.texts[block.text] += block.is_new_text
    for slot, block in slot_blocks:
        if block.is_new_text:
            slot.size += block.chars
            slot.recurring += block.chars if slot.texts[block.text] > 1 else 0
    return slot_stats


def _deduplicate_articles(pages: list[Outline], regions: list[Region]) -> Iterator[int]:
    seen_hashes = set()
    for idx, (page, region) in enumerate(zip(pages, regions)):
        lengths = {
            h: chars for branch, h, chars in page.sentences if branch == region.story
        }
        if 2 * sum(lengths[h] for h in lengths if h in seen_hashes) <= sum(
            lengths.values()
        ):
            yield idx
        seen_hashes.update(lengths)


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63
