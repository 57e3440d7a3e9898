"""HTML tree parsing based on the standard library's parser, and URL resolution per RFC 3986."""

import re
from html.parser import HTMLParser

from tests.by_hand.values import trim

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
_CONTAINERS_BY_TAG = {
    "p": {"div", "article"},
    "li": {"ul", "ol"},
    "td": {"tr", "table"},
    "tr": {"table"},
}


class Node:
    """An HTML element. A node without a tag represents a missing element: it is falsy and has no text or children."""

    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def __bool__(self):
        return self.tag is not None

    def children(self, *tags):
        return [
            node
            for node in self.content
            if isinstance(node, Node) and (not tags or node.tag in tags)
        ]

    def all(self, tag, css_class=None, **attributes):
        matches = []
        for node in self.children():
            has_class = (
                css_class is None
                or css_class in node.attributes.get("class", "").split()
            )
            if (
                node.tag == tag
                and has_class
                and attributes.items() <= node.attributes.items()
            ):
                matches.append(node)
            matches += node.all(tag, css_class, **attributes)
        return matches

    def first(self, tag, css_class=None, **attributes):
        return nth(self.all(tag, css_class, **attributes), 0)

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def own_text(self):
        return next((node for node in self.content if isinstance(node, str)), None)

    def lines(self):
        child_lines = (
            [trim(node)] if isinstance(node, str) else node.lines()
            for node in self.content
        )
        return [line for lines in child_lines for line in lines if line]

    def joined_text(self):
        return "\n".join(self.lines()) if self else None


def nth(nodes, index):
    return nodes[index] if index < len(nodes) else Node()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node("root")

    def handle_starttag(self, tag, attributes):
        if tag in _CONTAINERS_BY_TAG:
            enclosing = [
                node
                for node in (self.open, *self.open.ancestors())
                if node.tag in {tag, *_CONTAINERS_BY_TAG[tag]}
            ]
            if nth(enclosing, 0).tag == tag:
                self.handle_endtag(tag)
        node = Node(tag, attributes, self.open)
        self.open.content.append(node)
        if tag not in _VOID_TAGS:
            self.open = node

    def handle_endtag(self, tag):
        if closed_node := nth(
            [node for node in (self.open, *self.open.ancestors()) if node.tag == tag], 0
        ):
            self.open = closed_node.parent

    def handle_comment(self, data):
        self.open.content.append(Node("comment", (), self.open))

    def handle_data(self, data):
        if self.open.tag in ("script", "style"):
            return
        if self.open.content and isinstance(self.open.content[-1], str):
            self.open.content[-1] += data
        else:
            self.open.content.append(data)


def parse_html(body):
    builder = _TreeBuilder()
    builder.feed(body or "")
    builder.close()
    return builder.root


def resolve_url(base_url, href):
    """Resolve `href` against `base_url` and return the absolute URL, without its fragment, and the host."""
    if href is None:
        return None, None
    url_pattern = re.compile(
        r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
    )
    scheme, authority, path, query = url_pattern.match(href).groups()
    base_scheme, base_authority, base_path, base_query = url_pattern.match(
        base_url
    ).groups()
    if scheme is None and authority is None:
        authority = base_authority
        if not path:
            path = base_path
            query = base_query if query is None else query
        elif not path.startswith("/"):
            path = (base_path[: base_path.rfind("/") + 1] or "/") + path
    url = f"{(scheme or base_scheme).lower()}:{'' if authority is None else '//' + authority}{_remove_dot_segments(path)}"
    host = (authority or "").rpartition("@")[2].partition(":")[0].lower()
    return url + ("" if query is None else f"?{query}"), host or None


def _remove_dot_segments(path):
    segments = []
    while path:
        if path.startswith(("../", "./")) or path in (".", ".."):
            path = path.partition("/")[2]
            continue
        segment = re.match("/?[^/]*", path)[0]
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            path = path or "/"
            segments = segments[:-1] if segment == "/.." else segments
        else:
            segments.append(segment)
    return "".join(segments)
