"""Extract separate tag, name, text and ancestry features of each node for the tree model.

A *mark* is a signal that an element is boilerplate, such as a `nav` tag or the class `sidebar`.
Marks can be false positives: a form may wrap a whole page, and `has-sidebar` names the container
next to a sidebar. Each marked element therefore starts a *zone*, zones are scored by how much they
resemble an article, and the top-scoring zone is the page's *lead*. A node's features include its
own marks, whether it contains the lead, and the marks of any ancestors that do not contain it. The
model weighs all of these.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import takewhile
from operator import attrgetter

import numpy as np

from tellscope.llm.dom import ROLES, Node
from tellscope.llm.element_names import BoilerplateSignal, read_names, split_name

# Bit flags for the marks: boilerplate tags; a form; a header outside the content; a title such as
# "3 comments"; comment section names; the three `BoilerplateSignal` levels; a section anchor id.
_MARKS = _TAG, _FORM, _HEADER, _TITLE, _COMMENTS, _WHOLE, _HEAD, _HINT, _ANCHOR = [
    1 << bit for bit in range(9)
]
_MARK_BY_SIGNAL = {
    BoilerplateSignal.NONE: 0,
    BoilerplateSignal.HINT: _HINT,
    BoilerplateSignal.HEAD: _HEAD,
    BoilerplateSignal.WHOLE: _WHOLE,
}

# Multipliers applied to a zone's score for its enclosing marks, and the score the lead must exceed.
_MARK_WEIGHTS = dict(zip(_MARKS, (0.05, 0.7, 0.3, 0.05, 0.2, 0.25, 0.7, 0.9, 0.9)))
_MIN_LEAD_SCORE = 0.2

_CORE_SHARE = 0.75

# Phrases typical of notices. A block gets the maximum notice score once they cover 10% of it.
_NOTICE = re.compile(
    r"©[^.]*|cookie|rights reserved|subscribe|advertis|sponsored|log ?in|sign (?:in|up)"
)
_NOTICE_SHARE = 0.1

# Headings that introduce a boilerplate section.
_BOILERPLATE_TITLE = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies)(?: \(\d+\))?|\d+ responses"
    r"|leave a (?:comment|reply)|(?:related|popular|more) (?:articles|posts|stories)",
    re.IGNORECASE,
)
_SENTENCE_ENDS = tuple('.!?…。！？؟۔।։።"”»')

# How strongly each heading level indicates that an article follows.
_HEADING_WEIGHTS = {"headline": 4, "heading": 1.5, "subheading": 0.3}


@dataclass(slots=True)
class _NodeStats:
    """A node's own marks, subtree aggregates (counts, `holds_*`) and ancestry (`under*`, `in_*`).

    `under_plain` holds the marks of ancestors that resemble article text; `under` holds the rest.
    """

    role: int
    parent: int
    marks: int = 0
    named_content: bool = False
    title: str = ""
    titled: bool = False
    characters: int = 0
    linked: int = 0
    sentences: int = 0
    blocks: int = 0
    notices: float = 0
    controls: int = 0
    wrapped: int = 0
    prose: int = 0
    holds_lead: bool = False
    holds_headline: bool = False
    holds_landmark: bool = False
    holds_content: bool = False
    under: int = 0
    under_plain: int = 0
    aside: bool = False
    in_article: bool = False
    in_rival: bool = False
    in_landmark: bool = False
    in_content: bool = False
    beside_landmark: bool = False
    beside_content: bool = False
    before_headline: bool = False
    is_core: bool = False
    in_core: bool = False
    around_core: bool = False


_FLAG_FIELDS = (
    "named_content titled holds_lead holds_headline holds_landmark holds_content aside in_article "
    "in_rival in_landmark in_content beside_landmark beside_content"
).split()
_NUMERIC_FIELDS = "role parent marks under under_plain characters linked sentences blocks notices prose"
_POSITION_FIELDS = "before_headline is_core in_core around_core".split()
_FIELDS = [*_FLAG_FIELDS, *_POSITION_FIELDS, *_NUMERIC_FIELDS.split()]


def extract_node_features(trees: list[list[Node]]) -> np.ndarray:
    """Return a feature matrix with one row per node of the given pages, in input order."""
    to_row = attrgetter(*_FIELDS)
    rows = np.array(
        [to_row(stats) for nodes in trees for stats in _compute_node_stats(nodes)],
        np.float32,
    )
    fields = dict(zip(_FIELDS, rows.T))
    roots = np.flatnonzero(fields["parent"] < 0)
    page_root = np.repeat(roots, [len(nodes) for nodes in trees])
    parent = page_root + fields["parent"].clip(min=0).astype(int)
    blocks = fields["blocks"].clip(min=1)
    prose = fields["prose"].clip(min=1)
    overridden_marks = fields["marks"] * fields["holds_lead"]
    marks = [fields["marks"] - overridden_marks, fields["under"], fields["under_plain"]]
    in_declared = fields["in_landmark"] + fields["in_content"] > 0
    undeclared = (
        fields["holds_landmark"][page_root]
        + fields["holds_content"][page_root]
        + fields["aside"]
        == 0
    )
    text_features = [
        np.ones(len(rows), bool),
        fields["role"] == ROLES.index("text"),
        *(fields[name] for name in _POSITION_FIELDS),
        fields["characters"] == 0,
        np.minimum(np.log1p(fields["characters"] / blocks) / 5, 1.2),
        np.minimum(np.log1p(fields["blocks"]) / 3, 1),
        fields["linked"] / fields["characters"].clip(min=1),
        fields["sentences"] / blocks,
        fields["notices"] / blocks,
        fields["prose"] / prose[page_root],
        fields["prose"] / prose[parent],
    ]
    columns = [
        *(fields["role"] == role for role in range(1, len(ROLES))),
        *(fields[name] for name in _FLAG_FIELDS),
        *(bits.astype(int) & mark > 0 for bits in marks for mark in _MARKS),
        overridden_marks > 0,
        (fields["under_plain"] > 0) * in_declared,
        fields["holds_landmark"][page_root]
        > fields["in_landmark"] + fields["holds_landmark"],
        fields["holds_content"][page_root] > in_declared + fields["holds_content"],
        # Text features matter little inside a declared article, but dominate on pages without one.
        *(
            feature * mask
            for mask in (True, in_declared, undeclared)
            for feature in text_features
        ),
    ]
    return np.array(columns, np.float32).T


def _compute_node_stats(nodes: list[Node]) -> list[_NodeStats]:
    stats = _count(nodes)
    _mark_nodes(nodes, stats)
    idx = _find_lead_element(nodes, stats)
    while idx >= 0:
        stats[idx].holds_lead, idx = True, nodes[idx].parent
    _propagate_marks(stats)
    _assign_regions(nodes, stats, _find_main_articles(nodes, stats))
    _find_core(nodes, stats)
    return stats


def _count(nodes: list[Node]) -> list[_NodeStats]:
    """Compute statistics for each text block and aggregate them up the tree."""
    stats = [
        _NodeStats(ROLES.index(node.role), node.parent, controls=node.controls)
        for node in nodes
    ]
    for idx in range(len(nodes) - 1, 0, -1):
        node, current, parent = nodes[idx], stats[idx], stats[nodes[idx].parent]
        if node.text:
            current.characters, current.linked, current.blocks = (
                len(node.text),
                node.linked,
                1,
            )
            current.sentences = node.text.endswith(_SENTENCE_ENDS)
            notice_chars = sum(map(len, _NOTICE.findall(node.text.lower())))
            current.notices = min(
                notice_chars / (_NOTICE_SHARE * current.characters), 1
            )
            current.title = (
                node.text if nodes[node.parent].role in _HEADING_WEIGHTS else ""
            )
        if current.blocks:
            parent.title = current.title
        current.titled = bool(current.title)
        parent.characters += current.characters
        parent.linked += current.linked
        parent.sentences += current.sentences
        parent.blocks += current.blocks
        parent.notices += current.notices
        parent.controls += current.controls
        # Comment threads and card lists wrap each entry; sections contain paragraphs directly.
        is_entry = node.role in ("box", "item", "article") and current.blocks > 1
        parent.wrapped += (
            current.characters
            if is_entry or node.role == "article"
            else current.wrapped
        )
    return stats


def _mark_nodes(nodes: list[Node], stats: list[_NodeStats]) -> None:
    in_declared = [False] * len(nodes)
    for idx, (node, current) in enumerate(zip(nodes, stats)):
        if node.text or not idx:
            continue
        is_header = node.role == "header"
        if node.classes or node.id:
            class_info = read_names(node.classes)
            id_info = read_names(node.id)
            in_text = in_declared[node.parent] or stats[node.parent].titled
            if (
                id_info.claim
                and not id_info.comments
                and _is_anchor(node, current.title, in_text)
            ):
                current.marks, id_info = _ANCHOR, read_names("")
            signal = max(class_info.claim, id_info.claim)
            current.named_content = (
                class_info.content or id_info.content
            ) and signal < BoilerplateSignal.WHOLE
            # A compound name next to a content name describes that content: `post category-social`.
            current.marks |= _MARK_BY_SIGNAL[
                min(signal, BoilerplateSignal.HINT) if current.named_content else signal
            ]
            if (class_info.comments or id_info.comments) and not current.named_content:
                current.marks |= _COMMENTS
            is_header |= node.role == "box" and (class_info.header or id_info.header)
        if node.role in ("furniture", "form"):
            current.marks |= _TAG if node.role == "furniture" else _FORM
        if is_header and not in_declared[node.parent]:
            current.marks |= _HEADER
        if (
            current.titled
            and node.role in ("box", "section")
            and nodes[idx + 1].role in _HEADING_WEIGHTS
        ):
            current.marks |= (
                _TITLE if _BOILERPLATE_TITLE.fullmatch(current.title) else 0
            )
        declares_content = current.named_content or node.role in ("main", "article")
        in_declared[idx] = in_declared[node.parent] or declares_content


def _is_anchor(node: Node, title: str, in_text: bool) -> bool:
    """Return whether the node's id names a section's topic rather than a layout region."""
    if node.role in _HEADING_WEIGHTS or set(split_name(node.id)) <= set(
        split_name(title)
    ):
        return True
    is_compound = read_names(node.id).claim < BoilerplateSignal.WHOLE
    return is_compound and in_text and bool(title) and node.role == "section"


def _find_lead_element(nodes: list[Node], stats: list[_NodeStats]) -> int:
    """Return the index of the element whose zone, excluding nested zones, is most article-like."""
    zones, zone_weights = [0] * len(nodes), {0: 1.0}
    for idx in range(1, len(nodes)):
        zones[idx] = parent_zone = zones[nodes[idx].parent]
        if marks := stats[idx].marks:
            mark_weights = (
                weight for mark, weight in _MARK_WEIGHTS.items() if marks & mark
            )
            zones[idx], zone_weights[idx] = idx, zone_weights[parent_zone] * min(
                mark_weights
            )
    scores = {
        zone: score * zone_weights[zone]
        for zone, score in _score_groups(nodes, stats, zones).items()
    }
    best_zone = max(scores, key=scores.get, default=0)
    return best_zone if scores.get(best_zone, 0) > _MIN_LEAD_SCORE else 0


def _score_groups(
    nodes: list[Node], stats: list[_NodeStats], groups: list[int]
) -> dict[int, float]:
    """Score each node group by its saturating prose length, scaled by its other article signals."""
    prose = {}
    signals = defaultdict(lambda: {"title": 0, "articles": 0, "named": 0, "main": 0})
    for node, current, group in zip(nodes, stats, groups):
        role = nodes[node.parent].role if node.text else node.role
        group_signals = signals[group]
        if not node.text:
            group_signals["articles"] += role == "article"
            group_signals["named"] |= current.named_content
            group_signals["main"] |= role == "main"
        elif role in _HEADING_WEIGHTS:
            score = _HEADING_WEIGHTS[role] * (
                1 - 0.7 * current.linked / current.characters
            )
            group_signals["title"] = max(group_signals["title"], score)
        if node.text:
            score = (current.characters - current.linked) * (1 - current.notices)
            prose[group] = prose.get(group, 0) + score * (
                1 if current.sentences else 0.5
            )

    def compute_score(group):
        title_score, article_count, has_content_name, has_main = signals[group].values()
        markup_score = 1.5 * (article_count == 1) + has_content_name + 3 * has_main
        return prose[group] / (prose[group] + 200) * (1 + title_score + markup_score)

    return {group: compute_score(group) for group in prose}


def _propagate_marks(stats: list[_NodeStats]) -> None:
    """Propagate marks down the tree.

    Any enclosing mark sets a node's `aside` flag, except a hint or an anchor on a plain section.
    """
    for current in stats[1:]:
        parent = stats[current.parent]
        current.under, current.under_plain = parent.under, parent.under_plain
        if current.marks and not current.holds_lead:
            non_prose_chars = (
                current.linked
                + current.wrapped
                + current.characters * current.notices / (current.blocks or 1)
            )
            if not current.controls and 2 * non_prose_chars < current.characters:
                current.under_plain |= current.marks
            else:
                current.under |= current.marks
        current.aside = bool(current.under or current.under_plain & ~(_HINT | _ANCHOR))


def _find_main_articles(nodes: list[Node], stats: list[_NodeStats]) -> set[int]:
    """Return the indices of the top-scoring `article` element and the articles enclosing it.

    Articles alongside these are treated as teasers.
    """
    articles = [0] * len(nodes)
    for idx in range(1, len(nodes)):
        if not stats[idx].aside:
            articles[idx] = (
                idx if nodes[idx].role == "article" else articles[nodes[idx].parent]
            )
    candidates = sorted(set(articles) - {0})
    if len(candidates) < 2:
        return set(candidates)
    scores = _score_groups(nodes, stats, articles)
    main_articles = set()
    idx = max(candidates, key=lambda candidate: scores.get(candidate, 0))
    while idx:
        main_articles.add(idx)
        idx = articles[nodes[idx].parent]
    return main_articles


def _assign_regions(
    nodes: list[Node], stats: list[_NodeStats], main_articles: set[int]
) -> None:
    """Flag teasers as `aside`, and locate other nodes relative to the page's declared regions."""
    retained, headline_idx = [], 0
    for idx in range(1, len(nodes)):
        role, current, parent = nodes[idx].role, stats[idx], stats[nodes[idx].parent]
        if not current.aside:
            current.in_article = parent.in_article or idx in main_articles
            current.in_rival = parent.in_rival or (
                role == "article" and not current.in_article
            )
            current.aside = current.in_rival
        if not current.aside:
            current.holds_landmark, current.holds_content = (
                role in ("main", "article"),
                current.named_content,
            )
            current.holds_headline = role == "headline"
            current.in_landmark = parent.in_landmark or current.holds_landmark
            current.in_content = parent.in_content or current.holds_content
            current.prose = len(nodes[idx].text) - nodes[idx].linked
            headline_idx = headline_idx or idx * current.holds_headline
            retained.append(current)
    for current in reversed(retained):
        parent = stats[current.parent]
        parent.prose += current.prose
        parent.holds_headline |= current.holds_headline
        parent.holds_landmark |= current.holds_landmark
        parent.holds_content |= current.holds_content
    landmark_ancestors = {
        current.parent for current in retained if current.holds_landmark
    }
    content_ancestors = {
        current.parent for current in retained if current.holds_content
    }
    for idx in range(1, len(nodes)):
        current, parent = stats[idx], stats[nodes[idx].parent]
        if not current.holds_landmark and not current.in_article:
            current.beside_landmark = (
                parent.beside_landmark or current.parent in landmark_ancestors
            )
        if not current.holds_content and not current.in_landmark:
            is_sibling = (
                current.parent in content_ancestors
                and nodes[idx].role not in _HEADING_WEIGHTS
            )
            current.beside_content = parent.beside_content or is_sibling
        current.before_headline = idx < headline_idx and not current.holds_headline


def _find_core(nodes: list[Node], stats: list[_NodeStats]) -> None:
    """Flag the *core*: the deepest container of the page's most specifically declared prose.

    If no prose is declared, the core contains most of the page's sentences and their title, if any.
    """

    def get_rank(current):
        in_named_content = current.in_content and not current.beside_content
        return (
            current.in_article,
            current.in_landmark,
            current.in_landmark or in_named_content,
        )

    ranks = {
        idx: get_rank(current)
        for idx, current in enumerate(stats)
        if nodes[idx].text and current.prose
    }
    best_rank = max(ranks.values(), default=())
    subtree_prose = [0] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        current = stats[idx]
        if ranks.get(idx) == best_rank and (
            any(best_rank) or current.sentences > current.notices
        ):
            subtree_prose[idx] = current.prose
        subtree_prose[current.parent] += subtree_prose[idx]
    min_prose = subtree_prose[0] * (1 if any(best_rank) else _CORE_SHARE)
    containers = [
        current
        for node, current, prose in zip(nodes, stats, subtree_prose)
        if prose >= min_prose > 0 and node.role not in ("text", "prose")
    ]
    if containers:
        titled = (
            []
            if any(best_rank)
            else [current for current in containers if current.titled]
        )
        core = (titled or containers)[-1]
        core.is_core = core.in_core = True
        for current in takewhile(lambda container: container is not core, containers):
            current.around_core = True
        for current in stats[1:]:
            current.in_core |= stats[current.parent].in_core and not current.aside
