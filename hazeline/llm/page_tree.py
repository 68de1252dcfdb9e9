"""Parse a web page into a tree of block elements with text blocks as leaves, and extract per-node features."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block elements contain either running text or other blocks. All other elements are treated as inline.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    """p pre blockquote ul ol li dl dt dd tr td th thead tbody tfoot table caption figure figcaption hgroup
    summary""".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog search".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("div section article main center details fieldset address".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas audio video button select textarea".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate ads, boilerplate (including ads) and main content.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    dialog discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses share sharing side sidebar
    signup social subscribe teaser toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post prose story".split())

# Modifier names such as `has-sidebar` or `tag-legal` describe an element's context, not its role.
_MODIFIER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Node features and their weights before training. The first three apply to elements, the rest to text blocks.
PRIOR_WEIGHTS = {
    "element_is_core": 2.0,
    "element_is_furniture": -2.0,
    "element_link_share": -1.0,
    "is_text": -3.5,
    "log_length": 0.3,
    "link_share": -3.0,
    "ends_sentence": 0.5,
    "is_headline": 6.0,
    "in_core": 5.0,
    "in_twin_of_core": 3.0,
    "in_article": 3.0,
    "beside_article": -5.0,
    "in_named_content": 1.0,
    "in_furniture": -18.0,
}

# Number of edge types between a node and its parent: text, paragraph and container.
EDGE_KINDS = 3


@dataclass(slots=True)
class Node:
    """An element, or a text block if `tag` is empty. Counts are aggregated over the node's subtree."""

    parent: int
    depth: int
    tag: str = ""
    names: frozenset[str] = frozenset()
    text: str = ""
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    landmarks: int = 0

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings generated from the same template."""
        return self.parent, self.tag, self.names


class _TreeBuilder(HTMLParser):
    """Build nodes in document order. Like a browser, auto-close open elements and ignore unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.title = [Node(-1, 0, "body")], ""
        # One stack entry per open element: (tag, enclosing block index, text is hidden, text is in a link).
        self._stack = [("", 0, False, False)]
        self._open = Counter()
        self._parts, self._linked = [], 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                parent = self._stack[-1][1]
                counts = {
                    "blocks": 1,
                    "characters": len(text),
                    "linked": min(self._linked, len(text)),
                }
                self.nodes.append(
                    Node(parent, self.nodes[parent].depth + 1, text=text, **counts)
                )
            self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self._parts.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag in _BLOCK_TAGS and self._stack[-1][0] not in _IGNORED_TAGS:
            while (
                open_tag := self.nodes[self._stack[-1][1]].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, block_idx, skip_text, in_link = self._stack[-1]
        attr_map, names = dict(attrs), frozenset()
        if labels := " ".join(
            filter(None, map(attr_map.get, ("class", "id", "role", "itemprop")))
        ):
            # Skip headings, whose ids are derived from their text.
            words = (
                []
                if tag in _HEADING_TAGS
                else _NAME_WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", labels))
            )
            names = frozenset(map(str.lower, words))
        hidden = "hidden" in attr_map or _HIDDEN_STYLE_PATTERN.search(
            attr_map.get("style") or ""
        )
        skip_text = bool(
            skip_text
            or hidden
            or tag in _IGNORED_TAGS
            or tag not in _BLOCK_TAGS
            and names & _ADVERT_WORDS
        )
        if tag in _BLOCK_TAGS and not self._stack[-1][2]:
            self.end_block()
            self.nodes.append(
                Node(
                    block_idx,
                    self.nodes[block_idx].depth + 1,
                    tag,
                    names,
                    landmarks=tag in ("h1", "main", "article"),
                )
            )
            block_idx = len(self.nodes) - 1
        self._stack.append(
            (tag, block_idx, skip_text, in_link or tag == "a" and "href" in attr_map)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            if self._stack[-1][1] != self._stack[-2][1]:
                self.end_block()
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        tag, _, skip_text, in_link = self._stack[-1]
        if not skip_text:
            self._parts.append(data)
            self._linked += in_link * len(data)
        elif tag == "title" and not self.title:
            self.title = " ".join(data.split())


class PageTree:
    """A parsed page. `nodes` is in document order, so every parent precedes its children."""

    def __init__(self, html: str) -> None:
        builder = _TreeBuilder()
        # Browsers treat marked sections as comments, but some HTMLParser versions reject unknown ones.
        builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
        builder.close()
        builder.end_block()
        self.nodes = builder.nodes
        self._title = builder.title
        for node in reversed(self.nodes[1:]):
            parent = self.nodes[node.parent]
            parent.blocks += node.blocks
            parent.characters += node.characters
            parent.linked += node.linked
            parent.landmarks += node.landmarks

    def _below(self, flags: list[bool]) -> list[bool]:
        """Propagate each node's flag to its descendants in place and return `flags`."""
        for idx, node in enumerate(self.nodes[1:], 1):
            flags[idx] = flags[idx] or flags[node.parent]
        return flags

    def declared(self) -> tuple[list[bool], list[bool]]:
        """Return two disjoint masks derived from the markup: nodes in boilerplate and nodes in an article."""
        root = self.nodes[0]
        in_boilerplate = [False]
        in_article = [False]
        for node in self.nodes[1:]:
            parent_in_article = in_article[node.parent]
            is_boilerplate = False
            if node.tag:
                hints = node.names & _BOILERPLATE_WORDS | {node.tag} & _BOILERPLATE_TAGS
                wraps_page = (
                    node.landmarks == root.landmarks > 0
                    and 2 * node.characters > root.characters
                )
                is_article_header = (
                    hints == {"header"}
                    and node.landmarks
                    and (parent_in_article or node.names & _CONTENT_WORDS)
                )
                is_exempt = (
                    is_article_header
                    or wraps_page
                    and node.tag not in _BOILERPLATE_TAGS - {"form"}
                )
                # Treat a nested article as a comment on the outer one.
                is_boilerplate = (
                    bool(hints and not is_exempt)
                    or node.tag == "article"
                    and parent_in_article
                    and node.landmarks == 1
                )
            in_boilerplate.append(is_boilerplate or in_boilerplate[node.parent])
            in_article.append(
                not in_boilerplate[-1] and (parent_in_article or node.tag == "article")
            )
        return in_boilerplate, in_article

    def _is_headline(self, node: Node) -> bool:
        tag = self.nodes[node.parent].tag
        matches_title = self._title.startswith(node.text) and 2 * len(node.text) >= len(
            self._title
        )
        return (
            matches_title
            and (tag in _HEADING_TAGS or not node.linked)
            or tag == "h1"
            and not node.linked
        )

    def _holders(self) -> list[int]:
        """Return the index of each node's nearest container. Sibling single-block divs count as paragraphs."""
        single_block_divs = Counter(
            node.kind for node in self.nodes if node.blocks == 1 and node.tag == "div"
        )
        containers = [0]
        for idx, node in enumerate(self.nodes[1:], 1):
            is_layout_cell = node.tag == "td" and node.blocks > 1
            is_container = (
                node.tag
                and (is_layout_cell or node.tag not in _PARAGRAPH_TAGS)
                and (node.blocks > 1 or single_block_divs[node.kind] < 2)
            )
            containers.append(idx if is_container else containers[node.parent])
        return containers

    def _core(
        self, in_boilerplate: list[bool], in_article: list[bool], in_content: list[bool]
    ) -> int | None:
        """Return the index of the container whose own paragraphs have the most non-link text, or of its article.

        Text is weighted higher under an element with a content keyword, inside an article, and in the container that
        follows a headline, so that a short article outranks long comments.
        """
        containers = self._holders()
        text_sizes = Counter()
        headlined = set()
        after_headline = False
        for idx, node in enumerate(self.nodes):
            if node.text and not in_boilerplate[idx] and node.linked < node.characters:
                if after_headline:
                    headlined.add(containers[idx])
                after_headline = not after_headline and self._is_headline(node)
                text_sizes[containers[idx]] += (
                    1
                    if after_headline and not in_article[idx]
                    else node.characters - node.linked
                )
        scores = {
            idx: size
            * 2 ** in_content[idx]
            * 4 ** in_article[idx]
            * 16 ** (idx in headlined)
            for idx, size in text_sizes.items()
        }
        core_idx = max(scores, key=scores.get, default=None)
        while core_idx and in_article[self.nodes[core_idx].parent]:
            core_idx = self.nodes[core_idx].parent
        return core_idx

    def features(self, ignore_markup: bool = False) -> list[tuple[float, ...]]:
        """Return one row per node: parent index, depth and edge type, followed by the `PRIOR_WEIGHTS` features.

        With `ignore_markup`, the boilerplate, article and content hints in tags and attributes are ignored, as if the
        page were built from plain divs.
        """
        nodes = self.nodes
        all_false = [False] * len(self.nodes)
        in_boilerplate, in_article = (
            (all_false, all_false) if ignore_markup else self.declared()
        )
        has_content_hint = [
            not ignore_markup
            and (node.tag == "main" or bool(node.names & _CONTENT_WORDS))
            for node in nodes
        ]
        in_content = self._below(has_content_hint)
        core_idx = self._core(in_boilerplate, in_article, in_content)
        has_article, core_kind = (
            (in_article[core_idx], nodes[core_idx].kind) if core_idx else (False, None)
        )
        is_core_sibling = [
            idx != core_idx
            and node.kind == core_kind
            and bool(node.names or node.tag == "section")
            for idx, node in enumerate(nodes)
        ]
        in_core = self._below([idx == core_idx for idx in range(len(nodes))])
        in_core_sibling = self._below(is_core_sibling)
        rows = []
        text_padding = (0,) * (len(PRIOR_WEIGHTS) - 3)
        for idx, node in enumerate(nodes):
            link_density = node.linked / max(node.characters, 1)
            if node.tag:
                edge_type = 1 if node.tag in _PARAGRAPH_TAGS else 2
                rows.append(
                    (
                        node.parent,
                        node.depth,
                        edge_type,
                        idx == core_idx,
                        in_boilerplate[idx],
                        link_density,
                        *text_padding,
                    )
                )
            else:
                text_features = (
                    1,
                    math.log(node.characters),
                    link_density,
                    node.text[-1] in ".!?…。",
                    self._is_headline(node),
                )
                markup_features = (
                    has_article and in_core[idx],
                    has_article and not in_core[idx],
                    in_content[idx],
                    in_boilerplate[idx],
                )
                rows.append(
                    (
                        node.parent,
                        node.depth,
                        0,
                        0,
                        0,
                        0,
                        *text_features,
                        in_core[idx],
                        in_core_sibling[idx],
                        *markup_features,
                    )
                )
        return rows
