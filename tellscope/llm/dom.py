"""Parse an HTML page into a tree of block-level elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level tags grouped by role ("furniture" means boilerplate). All other tags are inline.
_ROLES = {
    "page": "html body",
    "main": "main",
    "article": "article",
    "section": "section",
    "furniture": "nav aside footer menu dialog button label search",
    "form": "form fieldset",
    "header": "header",
    "headline": "h1",
    "heading": "h2",
    "subheading": "h3 h4 h5 h6",
    "prose": "p blockquote pre figure figcaption address caption",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "box": "div center details summary hgroup hr",
}
# ARIA roles that override the role derived from an element's tag.
_ARIA_ROLES = {
    "main": "main",
    "article": "article",
    "furniture": "alert alertdialog complementary contentinfo dialog menu navigation search",
    "header": "banner",
}
_ROLE_BY_TAG = {tag: role for role, tags in _ROLES.items() for tag in tags.split()}
_ROLE_BY_ARIA = {
    name: role for role, names in _ARIA_ROLES.items() for name in names.split()
}
ROLES = ("text", *_ROLES)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title template noscript iframe svg select textarea".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# HTMLParser raises on these two; browsers treat them as a comment and an invalid character.
_MARKED_SECTION = "<!["
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}")


@dataclass(slots=True)
class Node:
    """An element with its class and id, or a `text` block with `linked` characters of link text."""

    parent: int
    depth: int
    role: str
    classes: str = ""
    id: str = ""
    text: str = ""
    linked: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first, recovering from malformed markup."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("&#0", html.replace(_MARKED_SECTION, "<!-[")))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, "page")]
        # One entry per open element: (tag, block stack index, block node index, ignored, in_link).
        self.stack = [("", 0, 0, False, False)]
        self.open = Counter()
        self.run, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if role := _ROLE_BY_TAG.get(tag):
            self._end_block()
            while self.stack[self.stack[-1][1]][0] in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._pop_to(self.stack[-1][1])
        _, block_index, node_index, ignored, in_link = self.stack[-1]
        self.nodes[node_index].controls += tag in _FORM_CONTROL_TAGS
        if tag == "br":
            self.run.append(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        )
        ignored = ignored or tag in _IGNORED_TAGS or (bool(hidden) and role != "page")
        if role:
            self.nodes.append(
                _make_element_node(
                    node_index, self.nodes[node_index].depth + 1, role, attributes
                )
            )
            block_index = len(self.stack)
            node_index = len(self.nodes) - 1
        self.stack.append(
            (tag, block_index, node_index, ignored, in_link or "href" in attributes)
        )
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _ROLE_BY_TAG:
            self._end_block()
        elif tag == "br":
            self.run.append(" ")
        if self.open[tag]:
            scope_boundary = (
                0 if tag in _ROLE_BY_TAG or tag in _IGNORED_TAGS else self.stack[-1][1]
            )
            for stack_index in range(len(self.stack) - 1, scope_boundary, -1):
                if self.stack[stack_index][0] == tag:
                    self._pop_to(stack_index)
                    break

    def handle_data(self, data):
        *_, ignored, in_link = self.stack[-1]
        if not ignored:
            self.run.append(data)
            self.linked += len(data) if in_link else 0

    def close(self):
        # If the page is truncated inside a tag or comment, flushing would emit that part as text.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _pop_to(self, stack_index):
        while len(self.stack) > stack_index:
            self.open[self.stack.pop()[0]] -= 1

    def _end_block(self):
        if self.run and (text := " ".join("".join(self.run).split())):
            parent = self.stack[-1][2]
            depth = self.nodes[parent].depth + 1
            link_chars = min(self.linked, len(text))
            self.nodes.append(Node(parent, depth, "text", text=text, linked=link_chars))
        self.run, self.linked = [], 0


def _make_element_node(
    parent: int, depth: int, role: str, attributes: dict[str, str]
) -> Node:
    if role == "page" or not attributes:
        return Node(parent, depth, role)
    role = _ROLE_BY_ARIA.get(attributes.get("role"), role)
    return Node(
        parent, depth, role, attributes.get("class", ""), attributes.get("id", "")
    )
