"""Main text extraction from web pages using site style trees (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree, whose nodes are the paths of block elements. Anything repeated across
a site has low entropy and is treated as noise: a node's presentation importance is the entropy of its child
arrangements, and its content importance is the entropy of its texts. Low-importance subtrees are then pruned from
each page.

The tree is a table of nodes built by aggregations, so it scales to hosts of any size. Pages with the same nodes
share a *layout*, and pruning is computed once per layout.

Entropy cannot detect reader comments, which differ on every page, or any boilerplate on a single-page host. Link
text and elements marked up as menus, adverts, comments and the like are therefore also given zero importance.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from volute.llm.batches import split_batches_by_bytes
from volute.llm.dom import HEADING_TAGS, Page
from volute.llm.pruning import RatedNode, select_article_nodes
from volute.llm.tables import MAX_BROADCAST_KEYS, get_field_ddl, stored, sanitize_text
from volute.operators.joins import skew_aware_join

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OUTLINE_SCHEMA = (
    "layout long, wording long, nodes array<struct<path long, parent int, tag string, label string, style long, "
    "texts array<long>, chars long, plain_chars long>>"
)


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Extract ``(page_id, url, text)`` from ``(page_id, url, html)`` rows, with one article block per line.

    Character references are decoded and whitespace is collapsed. If ``trust_markup`` is false, hints such as ``nav``
    or ``class="ad"`` are ignored and boilerplate is inferred from the site's statistics alone.

    Null or empty pages, and pages with no article, give empty text. Long pages are not truncated. Pages without a
    host are grouped into one site. Pages with the same layout and text are deduplicated when building the tree, but
    there is one output row per input row, including rows with a null id. Ties for the main node go to the first
    one. Empty input gives empty output.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    clean_pages = pages.select(
        "page_id",
        "url",
        sanitize_text(host).alias("host"),
        sanitize_text("html").alias("html"),
    )
    outlines = stored(_extract_outlines(clean_pages, trust_markup), "outlines")
    nodes = outlines.select(
        "layout", F.posexplode("nodes").alias("number", "node")
    ).select("*", "node.*")
    keep_masks = stored(_flag_content_nodes(nodes, _build_style_tree(nodes)), "cuts")
    if (keep_masks.agg(F.sum(F.size("kept"))).first()[0] or 0) <= MAX_BROADCAST_KEYS:
        keep_masks = F.broadcast(keep_masks)
    article_blocks = F.filter("blocks", lambda block: F.col("kept")[block["node"]])[
        "text"
    ]
    pages_with_masks = _extract_blocks(clean_pages, trust_markup).join(
        keep_masks, "layout", "left"
    )
    return pages_with_masks.select(
        "page_id", "url", F.array_join(article_blocks, "\n").alias("text")
    )


def _build_style_tree(nodes: DataFrame) -> DataFrame:
    """Aggregate each site's nodes by path, measuring how often their styles and texts repeat across pages."""
    style_counts = nodes.groupBy("path", "style").agg(
        F.count("*").alias("n"),
        F.sum("chars").alias("chars"),
        F.sum("plain_chars").alias("plain_chars"),
    )
    path_stats = style_counts.groupBy("path").agg(
        F.sum("n").alias("pages"),
        F.count("*").alias("styles"),
        _mean_log_count().alias("style_repeats"),
        (F.sum("chars") / F.sum("n")).alias("chars"),
        F.try_divide(F.sum("plain_chars"), F.sum("chars")).alias("plain_share"),
    )
    text_counts = (
        nodes.select("path", F.explode("texts").alias("text"))
        .groupBy("path", "text")
        .agg(F.count("*").alias("n"))
    )
    tree = path_stats.join(
        text_counts.groupBy("path").agg(_mean_log_count().alias("text_repeats")),
        "path",
        "left",
    )
    return tree.fillna(0, ["text_repeats", "plain_share"])


def _mean_log_count() -> Column:
    return F.sum(F.col("n") * F.log("n")) / F.sum("n")


def _flag_content_nodes(nodes: DataFrame, tree: DataFrame) -> DataFrame:
    """Return ``(layout, kept)``, where ``kept`` is a boolean mask over the layout's nodes."""
    node_stats = skew_aware_join(
        nodes.select("layout", "number", "path", "parent", "tag", "label").distinct(),
        tree,
        "path",
    )
    node_struct = F.struct("number", "parent", "tag", "label", *tree.columns[1:])

    def compute_keep_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = (layout.as_py() for layout in batch["nodes"])
            masks = [
                select_article_nodes(
                    [RatedNode.of(row, rows[0]["pages"]) for row in rows]
                )
                for rows in layouts
            ]
            yield pa.record_batch(
                {
                    "layout": batch["layout"],
                    "kept": pa.array(masks, pa.list_(pa.bool_())),
                }
            )

    nodes_by_layout = node_stats.groupBy("layout").agg(
        F.sort_array(F.collect_list(node_struct)).alias("nodes")
    )
    return nodes_by_layout.mapInArrow(
        compute_keep_masks, "layout long, kept array<boolean>"
    )


def _extract_outlines(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Extract each page's structure without its raw text, deduplicated by layout and text hash."""
    schema = to_arrow_schema(StructType.fromDDL(_OUTLINE_SCHEMA))

    def parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            yield pa.RecordBatch.from_pylist(
                [page.outline() for page in _parse_pages(batch, trust_markup)], schema
            )

    outlines = pages.select("host", "html").mapInArrow(parse_outlines, _OUTLINE_SCHEMA)
    return outlines.groupBy("layout", "wording").agg(F.min("nodes").alias("nodes"))


def _extract_blocks(pages: DataFrame, trust_markup: bool) -> DataFrame:
    blocks_type = pa.list_(pa.struct({"node": pa.int32(), "text": pa.string()}))

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            layouts, blocks = zip(
                *(
                    (page.layout, page.blocks)
                    for page in _parse_pages(batch, trust_markup)
                )
            )
            with_layout = batch.select(["page_id", "url"]).append_column(
                "layout", pa.array(layouts, pa.int64())
            )
            yield with_layout.append_column("blocks", pa.array(blocks, blocks_type))

    fields_ddl = "url string, layout long, blocks array<struct<node int, text string>>"
    return pages.mapInArrow(
        parse_blocks, f"{get_field_ddl(pages, 'page_id')}, {fields_ddl}"
    )


class _SitePage:
    """A parsed page whose nodes are identified by their paths in the host's style tree."""

    def __init__(self, host: str, html: str, trust_markup: bool):
        page = Page(html)
        self.nodes, self.blocks = page.nodes, page.blocks
        self.furniture = (
            self._furniture() if trust_markup else [False] * len(self.nodes)
        )
        self.paths = [_hash(host)]
        for node, is_boilerplate in zip(self.nodes[1:], self.furniture[1:]):
            self.paths.append(
                _hash(
                    f"{self.paths[node.parent]} {node.label} {node.ordinal} {is_boilerplate}"
                )
            )
        self.layout = _hash(str(self.paths))

    def outline(self) -> dict:
        texts_by_node: list[list[str]] = [[] for _ in self.nodes]
        for idx, text in self.blocks:
            if not self.furniture[idx]:
                texts_by_node[idx].append(text)
        nodes = []
        for node, path, node_texts in zip(self.nodes, self.paths, texts_by_node):
            chars = sum(map(len, node_texts))
            plain_chars = (
                chars if node.tag in HEADING_TAGS else max(chars - node.link_chars, 0)
            )
            style_hash = _hash("\n".join(node.children))
            text_hashes = sorted({*map(_hash, node_texts)})
            nodes.append(
                (
                    path,
                    node.parent,
                    node.tag,
                    node.label,
                    style_hash,
                    text_hashes,
                    chars,
                    plain_chars,
                )
            )
        return {
            "layout": self.layout,
            "wording": _hash("\n".join(map("\n".join, texts_by_node))),
            "nodes": nodes,
        }

    def _furniture(self) -> list[bool]:
        """Flag nodes marked up as boilerplate and their descendants, exempting wrappers of the main content."""
        chars = [0] * len(self.nodes)
        for idx, text in self.blocks:
            chars[idx] += len(text)
        subtree_tags = [{node.tag} & {"main", "h1"} for node in self.nodes]
        for idx in range(len(self.nodes) - 1, 0, -1):
            chars[self.nodes[idx].parent] += chars[idx]
            subtree_tags[self.nodes[idx].parent] |= subtree_tags[idx]
        flags = [False]
        for idx, node in enumerate(self.nodes[1:], 1):
            wraps_content = "main" in subtree_tags[idx] or (
                "h1" in subtree_tags[idx] and 2 * chars[idx] > chars[0]
            )
            flags.append(
                flags[node.parent] or (node.is_furniture and not wraps_content)
            )
        return flags


def _parse_pages(batch: pa.RecordBatch, trust_markup: bool) -> Iterator[_SitePage]:
    return (
        _SitePage(*row, trust_markup)
        for row in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
