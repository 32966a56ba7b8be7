"""Parse an HTML page into a block element tree and a list of text blocks. Malformed markup is parsed best-effort."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Standard HTML tags, grouped by how the parser handles them.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_SKIPPED_TAGS = set(
    "svg select button template object video audio canvas datalist".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_REPEATING_TAGS = HEADING_TAGS | set(
    "p li dt dd tr pre blockquote figure figcaption caption summary address".split()
)
PROSE_TAGS = _REPEATING_TAGS | set(
    "ul ol dl table thead tbody tfoot td th details hgroup".split()
)
_BOILERPLATE_TAGS = set("nav aside header footer form menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("div section article main center fieldset".split())
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in a class, id or role attribute that mark an element as boilerplate or as article content.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo recommended related replies share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Modifiers indicating that a keyword describes the layout rather than the element itself, as in "has-sidebar".
_STATE_WORDS = {"has", "with", "without"}

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAGS})(?=[\s>]).*?(?:</\1\s*>|\Z)|[!?][^>]*>?"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """An element, or a group of sibling paragraphs, items or rows with the same label. Parents precede children."""

    parent: int
    tag: str
    label: str
    ordinal: int = 0
    is_furniture: bool = False
    children: list[str] = field(default_factory=list)
    link_chars: int = 0


class Page:
    """A parsed page. ``nodes`` is the tree; ``blocks`` holds the visible text in document order as ``(node, text)``."""

    def __init__(self, html: str):
        self.nodes = [Node(-1, "body", "body")]
        self.blocks: list[tuple[int, str]] = []
        self._numbers: dict[tuple[int, str, int], int] = {}
        self._siblings: Counter[tuple[int, str]] = Counter()
        # Stack of open elements, each with the index of the node that receives its text, or None if hidden.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_link = False

        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _SKIPPED_TAGS):
            if tag in ("br", "hr"):
                self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag not in ("html", "head", "body") and (
            attributes or tag in _SKIPPED_TAGS or self._open_tags[tag]
        ):
            self._push(
                tag,
                (
                    None
                    if tag in _SKIPPED_TAGS or _parse_attributes(attributes)[1]
                    else self._open[-1][1]
                ),
            )

    def _start_block(self, tag: str, keywords: set[str], is_hidden: bool) -> None:
        self._end_block()
        self._end("p")
        while self._open[-1][0] in HEADING_TAGS or self._open[-1][
            0
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1][0])
        parent = self._open[-1][1]
        if parent is None or is_hidden:
            return self._push(tag, None)
        label = " ".join([tag, *sorted(keywords)])
        self.nodes[parent].children.append(label)
        if tag not in _REPEATING_TAGS:
            self._siblings[parent, label] += 1
        key = parent, label, self._siblings[parent, label]
        if key not in self._numbers:
            self._numbers[key] = len(self.nodes)
            self.nodes.append(
                Node(parent, tag, label, key[2], self._is_furniture(tag, keywords))
            )
        self._push(tag, self._numbers[key])

    def _is_furniture(self, tag: str, keywords: set[str]) -> bool:
        boilerplate_signals = {tag} & _BOILERPLATE_TAGS
        if tag not in HEADING_TAGS and not keywords & _STATE_WORDS:
            boilerplate_signals |= keywords & _BOILERPLATE_WORDS
        if (
            self._open_tags["article"]
            or self._open_tags["main"]
            or keywords & _ARTICLE_WORDS
        ):
            boilerplate_signals.discard("header")
        return bool(boilerplate_signals)

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                if self._open[-1][0] in _BLOCK_TAGS:
                    self._end_block()
                    self._in_link = False
                closed_tag, _ = self._open.pop()
                self._open_tags[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        if (node := self._open[-1][1]) is not None:
            self._text.append(unescape(text))
            if self._in_link:
                self.nodes[node].link_chars += len(self._text[-1].strip())

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    (
                        next(
                            node for _, node in reversed(self._open) if node is not None
                        ),
                        text,
                    )
                )
            self._text.clear()


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role (ignoring digits), and whether it is hidden."""
    if not attributes:
        return set(), False
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return {word.lower() for word in _WORD_PATTERN.findall(identifiers)}, is_hidden
