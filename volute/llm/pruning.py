"""Select the subtrees of a page layout that contain the article, using node scores from the site style tree."""

import math
from collections import Counter
from dataclasses import dataclass

from volute.llm.dom import PROSE_TAGS

# Attenuation factor: the more styles a node has, the more weight shifts from its children to its own presentation.
_ATTENUATION = 0.9
# A subtree is pruned as noise if none of its nodes reaches this fraction of the main text's importance. Paragraphs,
# lists and tables usually belong to the article, so they are pruned only when nearly constant across pages.
_CONTAINER_CUT, _PROSE_CUT = 0.75, 0.25


@dataclass(frozen=True)
class RatedNode:
    """A scored layout node. ``chars`` is the mean length of its own text and ``content`` is that text's importance.

    ``styles`` is the number of distinct child arrangements and ``presentation`` is their importance.
    """

    parent: int
    tag: str
    label: str
    chars: float
    content: float
    styles: int
    presentation: float

    @classmethod
    def of(cls, row: dict, n_site_pages: int) -> "RatedNode":
        content = importance(row["text_repeats"], n_site_pages) * row["plain_share"]
        presentation = importance(row["style_repeats"], n_site_pages)
        return cls(
            row["parent"],
            row["tag"],
            row["label"],
            row["chars"],
            content,
            row["styles"],
            presentation,
        )

    @property
    def mass(self) -> float:
        return self.chars * self.content


def importance(mean_log_count: float, n_pages: int) -> float:
    """Compute entropy in base ``n_pages`` from the mean log count of pages that share a value.

    The result is 1 if all pages differ and tends to 0 if they are identical. It is smoothed by assuming one unseen
    page that differs, so small sites give weaker evidence. Rounding prevents summation order from breaking ties.
    """
    return (
        round(1 - mean_log_count / math.log(n_pages) * (1 - 1 / n_pages), 12)
        if n_pages > 1
        else 1.0
    )


def select_article_nodes(nodes: list[RatedNode]) -> list[bool]:
    """Return a mask of the nodes whose text is kept. Parents must precede their children in ``nodes``."""
    main_idx = max(range(len(nodes)), key=lambda idx: nodes[idx].mass)
    baseline = nodes[main_idx].content
    if not nodes[main_idx].mass:
        return [False] * len(nodes)
    headlines = [
        i
        for i, node in enumerate(nodes)
        if node.tag == "h1" and node.content >= _PROSE_CUT * baseline
    ]
    main_path = _get_ancestor_path(nodes, main_idx)
    headline_path = max(
        (_get_ancestor_path(nodes, i) for i in headlines),
        key=lambda path: len({*path} & {*main_path}),
        default=[],
    )
    root = _find_article_root(nodes, main_path, headline_path)
    protected = {*main_path, *headline_path}
    peaks = _compute_peak_importance(nodes)
    record_lists = _find_record_lists(nodes, {nodes[idx].label for idx in main_path})

    keep_mask = [False] * len(nodes)
    for idx, node in enumerate(nodes):
        is_prose = node.tag in PROSE_TAGS or (node.parent, node.label) == (
            nodes[main_idx].parent,
            nodes[main_idx].label,
        )
        is_content = (
            peaks[idx] >= baseline * (_PROSE_CUT if is_prose else _CONTAINER_CUT)
            and idx not in record_lists
        )
        keep_mask[idx] = idx == root or (
            keep_mask[node.parent] and (idx in protected or is_content)
        )
    return [is_kept and node.content > 0 for is_kept, node in zip(keep_mask, nodes)]


def _compute_peak_importance(nodes: list[RatedNode]) -> list[float]:
    """Return each subtree's maximum composite importance, a weighted mean of presentation and content importance."""
    chars = [node.chars for node in nodes]
    mass = [node.mass for node in nodes]
    peaks = [node.content for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        if mass[idx]:
            content_weight = _ATTENUATION**node.styles if node.styles > 1 else 1
            composite = (
                1 - content_weight
            ) * node.presentation + content_weight * mass[idx] / chars[idx]
            peaks[idx] = max(peaks[idx], composite)
            mass[node.parent] += composite * chars[idx]
        chars[node.parent] += chars[idx]
        peaks[node.parent] = max(peaks[node.parent], peaks[idx])
    return peaks


def _find_record_lists(nodes: list[RatedNode], article_labels: set[str]) -> set[int]:
    """Find variable-length lists of similar elements styled unlike the article, such as comments and teasers."""
    record_mask = [
        node.tag in ("div", "article") and node.label not in article_labels
        for node in nodes
    ]
    record_counts = Counter(
        (node.parent, node.label)
        for node, is_record in zip(nodes, record_mask)
        if is_record
    )
    return {
        parent
        for (parent, _), count in record_counts.items()
        if nodes[parent].tag not in PROSE_TAGS
        and nodes[parent].label not in article_labels
        and (count > 1 or nodes[parent].styles > 2)
    }


def _find_article_root(
    nodes: list[RatedNode], main_path: list[int], headline_path: list[int]
) -> int:
    """Find the smallest subtree that contains the headline, the main text and most of the important text.

    If a sibling with the same named style also has important text, both are treated as sections and the search
    moves up to their parent.
    """
    mass = [node.mass for node in nodes]
    section_counts = Counter()
    for idx in range(len(nodes) - 1, 0, -1):
        mass[nodes[idx].parent] += mass[idx]
        section_counts[nodes[idx].parent, nodes[idx].label] += mass[idx] > 0
    headline_ancestors = set(headline_path or main_path)
    for idx in main_path[:-1]:
        node = nodes[idx]
        is_section = section_counts[node.parent, node.label] > 1 and (
            idx == main_path[0] or node.label not in ("div", "td")
        )
        is_full_article = node.tag == "article" or (
            2 * mass[idx] >= mass[0] and not is_section
        )
        if (
            idx in headline_ancestors
            and is_full_article
            and (node.tag == "td" or node.tag not in PROSE_TAGS)
        ):
            return idx
    return 0


def _get_ancestor_path(nodes: list[RatedNode], node_idx: int) -> list[int]:
    path = [node_idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path
