"""Parse HTML into a tree of block elements and text blocks, with content extraction features."""

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

from tillbook.llm.tree_model import Forest

# HTML tags grouped by their role in a page.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    """html body main article section div center address details summary fieldset hgroup
    table caption thead tbody tfoot tr th td""".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas button select textarea".split()
)
# Optional end tags: start tag -> (open tags it implicitly closes, tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Keywords in class names, ids and roles that commonly indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar skip search
    header masthead footer foot contentinfo copyright legal
    sidebar side aside complementary widget related recommended popular trending tags byline
    cookie cookies consent gdpr notice notification alert popup modal dialog overlay
    newsletter subscribe signup login share sharing social
    comment comments reply replies respond responses discussion disqus""".split()
)
_ARTICLE_WORDS = frozenset("article content main post entry story body text".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TAG_START, _OVERSIZED_NUMBER = re.compile("<[a-zA-Z/!?]"), re.compile("&#[0-9]{64,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Block count and link density thresholds for classifying an element as a link list.
_LIST_BLOCKS, _LIST_SHARE = 3, 0.8

ELEMENT_EDGE, TEXT_EDGE = 0, 1
FEATURES = (
    "element",
    "text",
    "in_furniture",
    "in_article",
    "beside_article",
    "in_link_list",
    "in_named_content",
    "in_densest",
    "title",
    "prose",
    "link_share",
    "length",
    "sentence",
)


@dataclass(slots=True)
class Node:
    """A block element or a ``text`` block. Text blocks take the tag of their parent element."""

    parent: int
    depth: int
    tag: str
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    is_furniture: bool = False
    is_link_list: bool = False
    is_main: bool = False
    is_article: bool = False
    is_named_content: bool = False
    holds_title: bool = False


class Page:
    """A parsed page with its nodes in document order. Accepts any text, including malformed HTML.

    After parsing, each node's counts cover its whole subtree, and it inherits its ancestors' roles.
    """

    def __init__(self, html: str):
        self.nodes = _TreeBuilder().build(html)
        self._sum_upward()
        self._inherit_roles()
        self._choose_article()
        self.marks_article = any(map(self.is_marked_content, self.nodes))

    @staticmethod
    def is_marked_content(node: Node) -> bool:
        """Return whether the node is a text block that the markup identifies as article content."""
        return (
            bool(node.text)
            and node.is_article
            and not (node.is_furniture or node.is_link_list)
        )

    def tree(self, *, trust_markup: bool = True) -> Forest:
        """Build the tree of node ``FEATURES``. Article features are set only if ``trust_markup``."""
        use_article_markup = trust_markup and self.marks_article
        features = [
            (
                not node.text,
                bool(node.text),
                node.is_furniture,
                use_article_markup and node.is_article,
                use_article_markup and bool(node.text) and not node.is_article,
                node.is_link_list,
                node.is_named_content,
                in_densest,
                node.tag == "h1",
                node.tag in _PROSE_TAGS,
                node.link_chars / max(node.chars, 1),
                min(math.log1p(len(node.text) / 40), 2),
                node.text.endswith((".", "!", "?")),
            )
            for node, in_densest in zip(self.nodes, self._in_densest())
        ]
        topology = [
            (node.parent, node.depth, TEXT_EDGE if node.text else ELEMENT_EDGE)
            for node in self.nodes
        ]
        return Forest(*np.array(topology).T, np.array(features, np.float32))

    def summed(self, value_fn: Callable[[Node], int]) -> list[int]:
        """Return the sum of ``value_fn`` over the text blocks in each node's subtree."""
        totals = [value_fn(node) if node.text else 0 for node in self.nodes]
        for index in range(len(self.nodes) - 1, 0, -1):
            totals[self.nodes[index].parent] += totals[index]
        return totals

    def _sum_upward(self) -> None:
        for node in reversed(self.nodes[1:]):
            parent = self.nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.blocks += node.blocks
            parent.holds_title |= node.holds_title

    def _inherit_roles(self) -> None:
        page_chars = self.nodes[0].chars - self.nodes[0].link_chars
        for node in self.nodes[1:]:
            parent = self.nodes[node.parent]
            chars = node.chars - node.link_chars
            # An article wrapper is not boilerplate, even with a class such as "with-sidebar".
            is_wrapper = chars == page_chars or (
                node.holds_title and 2 * chars > page_chars
            )
            if (
                is_wrapper
                and chars
                and (node.tag in _CONTAINER_TAGS or node.tag == "form")
            ):
                node.is_furniture = False
            # Neither is the article's own heading, or an article with a class such as "social".
            is_content = parent.is_article or parent.is_main or parent.is_named_content
            if node.holds_title and (is_content or node.is_article or node.is_main):
                node.is_furniture = False
            node.is_furniture |= parent.is_furniture
            is_link_heavy = (
                node.blocks >= _LIST_BLOCKS
                and node.link_chars > _LIST_SHARE * node.chars
            )
            node.is_link_list = parent.is_link_list or (
                is_link_heavy and not node.holds_title
            )
            node.is_main |= parent.is_main
            node.is_article |= parent.is_article
            node.is_named_content |= parent.is_named_content

    def _choose_article(self) -> None:
        """Restrict ``is_article`` to one subtree, since teasers and comments use article tags too.

        Prefer the largest article with a title, then one with a third of the text, then ``main``.
        """
        chars = self.summed(
            lambda node: 0 if node.is_furniture else node.chars - node.link_chars
        )
        candidates = [
            (node.holds_title, chars[index], -index)
            for index, node in enumerate(self.nodes)
            if node.is_article
            and not (node.is_furniture or self.nodes[node.parent].is_article)
            and (node.holds_title or 3 * chars[index] >= chars[0])
        ]
        mask = (
            self._subtree(-max(candidates)[2])
            if candidates
            else [node.is_main for node in self.nodes]
        )
        for node, in_article in zip(self.nodes, mask):
            node.is_article = in_article

    def _subtree(self, root: int) -> list[bool]:
        mask = []
        for index, node in enumerate(self.nodes):
            mask.append(index == root or (index > root and mask[node.parent]))
        return mask

    def _in_densest(self) -> list[bool]:
        """Return a mask of the nodes in the container with the highest non-link text density.

        Each text block has weight 1 in its nearest container and 0.6 in the next one up.
        """
        container = [0] * len(self.nodes)
        density = [0.0] * len(self.nodes)
        for index, node in enumerate(self.nodes[1:], 1):
            parent = self.nodes[node.parent]
            container[index] = (
                container[node.parent] if parent.tag in _PROSE_TAGS else node.parent
            )
            if node.text and not node.is_furniture:
                density[container[index]] += node.chars - node.link_chars
                density[container[container[index]]] += 0.6 * (
                    node.chars - node.link_chars
                )
        return self._subtree(density.index(max(density)))


class _TreeBuilder(HTMLParser):
    """Builds nodes from ``HTMLParser`` events. Inline elements do not get their own nodes."""

    def __init__(self):
        super().__init__()
        self._nodes = [Node(-1, 0, "")]
        self._open = [0]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._unread_tag = None
        self._unread_open = Counter()

    def build(self, html: str) -> list[Node]:
        self.feed(_repair_html(html))
        self.close()
        self._end_block()
        return self._nodes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unread_tag:
                self._end_block()
        elif self._unread_tag:
            self._unread_open[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._open_element(tag, dict(attrs))
        elif tag in _IGNORED_TAGS or (attrs and _is_hidden(dict(attrs))):
            self._unread_tag, self._unread_open = tag, Counter([tag])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread_tag and self._unread_open[tag]:
            self._unread_open[tag] -= 1
            if not self._unread_open[self._unread_tag]:
                self._unread_tag = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._unread_tag, self._in_link = None, False
            self._end_block()
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._unread_tag:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_block()
        if self._open_tags["p"]:
            self._close_through("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        node = Node(
            self._open[-1], len(self._open), tag, is_furniture=tag in _BOILERPLATE_TAGS
        )
        roles = tag, attributes.get("role")
        node.is_article, node.is_main = "article" in roles, "main" in roles
        node.holds_title = tag == "h1" or node.is_main
        if attributes and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            words = set(map(str.lower, _NAME_WORD.findall(names)))
            node.is_furniture |= bool(words & _BOILERPLATE_WORDS) or _is_hidden(
                attributes
            )
            node.is_named_content = bool(words & _ARTICLE_WORDS)
        self._open.append(len(self._nodes))
        self._open_tags[tag] += 1
        self._nodes.append(node)

    def _close_implied(self, closable_tags: set[str], scope_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in closable_tags):
            tags = (self._nodes[index].tag for index in reversed(self._open))
            nearest = next(
                tag for tag in tags if tag in closable_tags or tag in scope_tags
            )
            if nearest in closable_tags:
                self._close_through(nearest)

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._nodes[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            tag = self._nodes[parent].tag
            self._nodes.append(
                Node(parent, len(self._open), tag, text, len(text), link_chars, 1)
            )
        self._pieces, self._link_chars = [], 0


def _repair_html(html: str) -> str:
    """Mimic browser error recovery where ``HTMLParser`` would fail, leak markup or go quadratic.

    Drop an unterminated trailing tag or comment, treat marked sections as comments, and replace
    oversized character references with U+FFFD.
    """
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _OVERSIZED_NUMBER.sub("&#xFFFD", html.replace("<![", "<!-[")) + "<!-- -->"


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
