"""Parse an Arrow batch of possibly malformed HTML pages into arrays. Runs inside the UDF in `operators.html`.

Pages from one site share a small set of tags and tag sequences. Each distinct tag and sequence is parsed once in
Python, and the remaining work is vectorised.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentspark.functions.text import WHITE_SPACE

# Splits a page on markup. Complete tags are captured; scripts, styles, truncated tags and comments yield None.
_MARKUP = re.compile(
    r"<(?:script[\s/>].*?(?:</script\s*>|\Z)|style[\s/>].*?(?:</style\s*>|\Z)"
    r"""|(/?[a-z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+)>|/?[a-z].*"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Matches a '<' that does not start a simple tag ending at the next '>'.
_IRREGULAR_MARKUP = r"""<(?:[^A-Za-z/!]|[/!][^A-Za-z]|(?i:script|style)|[^>]*(?:<|$|=[\s\v]*(?:"[^">]*|'[^'>]*)>))"""
_TAG_NAME = re.compile(r"/?[^\s/]*", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/\Z)""", re.ASCII
)
# Named entities in attributes require a semicolon, so query strings such as '?a=1&copy=2' are left intact.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, containers that stop the search for them).
_IMPLIED_END_TAGS = {
    "p": (
        {"p"},
        {"div", "section", "article", "blockquote", "li", "table", "td", "th"},
    ),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Pages:
    """A batch of parsed pages, stored as one flat tag sequence with a root per page.

    An element is identified by the position of its start tag. Methods are vectorised over arrays of elements.
    """

    def __init__(self, sources: pa.Array):
        tags, texts, offsets = _tokenise_pages(sources)
        self.roots, self.size = offsets[:-1], offsets[-1]

        encoded_tags = tags.dictionary_encode()
        self._tag_ids = encoded_tags.indices.to_numpy()
        tag_forms, self._attributes = zip(
            *map(_parse_tag, encoded_tags.dictionary.to_pylist())
        )
        self._tags_by_trait = _build_selector_index(tag_forms, self._attributes)

        forms = pa.array(tag_forms).dictionary_encode().take(self._tag_ids)
        self._form_ids = forms.indices.to_numpy()
        self.parents, self._ends, text_parents, node_starts = _build_page_trees(
            forms, offsets
        )

        nodes, node_positions = _text_nodes(texts, node_starts)
        self._own_texts = as_firsts(nodes, text_parents[node_positions], self.size)
        trimmed = pc.utf8_trim(nodes, WHITE_SPACE)
        not_blank = np.flatnonzero(pc.binary_length(trimmed))
        self._lines = trimmed.take(not_blank)
        self._line_positions = node_positions[not_blank]

    def below(
        self, elements: np.ndarray, choices: list[list[str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find descendants matching all selectors of any choice. Return (indices into `elements`, descendants)."""
        tag_mask = np.zeros(len(self._attributes), bool)
        for selectors in choices:
            tag_mask[
                list(
                    set.intersection(
                        *(self._tags_by_trait[selector] for selector in selectors)
                    )
                )
            ] = True
        candidates = np.flatnonzero(tag_mask[self._tag_ids])
        element_indices, match_indices = _positions_in_ranges(
            candidates, elements + 1, self._ends[elements]
        )
        return element_indices, candidates[match_indices]

    def closest(self, elements: np.ndarray, like: np.ndarray) -> np.ndarray:
        """Return each element's nearest ancestor with the same tag name as its entry in `like`, or else its root."""
        ancestors = elements.copy()
        pending = np.arange(len(elements))
        while len(pending):
            current = ancestors[pending] = self.parents[ancestors[pending]]
            tag_differs = self._form_ids[current] != self._form_ids[like[pending]]
            pending = pending[tag_differs & (self.parents[current] != current)]
        return ancestors

    def attribute(self, elements: np.ndarray, name: str) -> pa.Array:
        """Return each element's value for an attribute, with entities decoded."""
        values = pa.array(
            [attributes.get(name) for attributes in self._attributes], pa.string()
        )
        return values.take(self._tag_ids[elements])

    def own_text(self, elements: np.ndarray) -> pa.Array:
        """Return each element's first direct text node, untrimmed."""
        return self._own_texts.take(elements)

    def joined_text(self, elements: np.ndarray) -> pa.Array:
        """Return each element's non-blank descendant text nodes, trimmed and joined with newlines."""
        element_indices, line_indices = _positions_in_ranges(
            self._line_positions, elements, self._ends[elements]
        )
        return pc.binary_join(
            as_lists(self._lines.take(line_indices), element_indices, len(elements)),
            "\n",
        )


def split_batch(sources: pa.Array, size: int) -> list[pa.Array]:
    """Split a batch at page boundaries into chunks of at most `size` bytes, not counting each chunk's last page."""
    lengths = pc.binary_length(sources).fill_null(0).to_numpy()
    _, chunk_starts = np.unique((lengths.cumsum() - lengths) // size, return_index=True)
    return [
        sources[start:end]
        for start, end in pairwise([*chunk_starts.tolist(), len(sources)])
    ]


def as_lists(values: pa.Array, holders: np.ndarray, count: int) -> pa.Array:
    """Group values into `count` lists. `holders` gives each value's group index and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.append(0, np.bincount(holders, minlength=count).cumsum()), values
    )


def as_firsts(values: pa.Array, holders: np.ndarray, count: int) -> pa.Array:
    """Return the first value in each of `count` groups, or null if empty. `holders` gives each value's group index."""
    first_indices = np.full(count, len(values))
    np.minimum.at(first_indices, holders, np.arange(len(values)))
    return values.take(pa.array(first_indices, mask=first_indices == len(values)))


def _positions_in_ranges(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (range indices, position indices) for the sorted positions that fall in each [start, end) range."""
    first_indices = np.searchsorted(positions, starts)
    counts = np.maximum(np.searchsorted(positions, ends) - first_indices, 0)
    range_indices = np.repeat(np.arange(len(starts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (first_indices + counts - counts.cumsum())[range_indices],
    )


def _tokenise_pages(sources: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return all tags without angle brackets, the text following each tag, and the page offsets."""
    normalised = _replace_where(
        sources, pc.match_substring_regex(sources, _IRREGULAR_MARKUP), _normalise_markup
    )
    # Prepending '>' gives each page an empty first tag that serves as its root.
    page_tokens = pc.split_pattern(pc.binary_replace_slice(normalised, 0, 0, ">"), "<")
    tokens = pc.split_pattern(page_tokens.flatten(), ">", max_splits=1).flatten()
    tag_indices = np.arange(0, len(tokens), 2)
    return (
        tokens.take(tag_indices),
        tokens.take(tag_indices + 1),
        page_tokens.offsets.to_numpy().astype(np.int64),
    )


def _text_nodes(
    texts: pa.Array, node_starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty text nodes with entities decoded, and the position of the tag preceding each."""
    non_empty = np.flatnonzero(pc.binary_length(texts))
    positions, node_indices = np.unique(node_starts[non_empty], return_inverse=True)
    nodes = pc.binary_join(
        as_lists(texts.take(non_empty), node_indices, len(positions)), ""
    )
    return _replace_where(nodes, pc.match_substring(nodes, "&"), unescape), positions


def _replace_where(
    texts: pa.Array, mask: pa.Array, transform: Callable[[str], str]
) -> pa.Array:
    replacements = pa.array(
        [transform(text) for text in texts.filter(mask).to_pylist()], texts.type
    )
    return pc.replace_with_mask(texts, mask, replacements)


def _normalise_markup(source: str) -> str:
    """Escape angle brackets that do not delimit a complete tag, and replace non-content markup with '<!>'."""
    tokens = _MARKUP.split(source)
    tokens[::2] = [text.replace("<", "&lt;") for text in tokens[::2]]
    tokens[1::2] = [
        "<" + (tag or "!").replace("<", "&lt;").replace(">", "&gt;") + ">"
        for tag in tokens[1::2]
    ]
    return "".join(tokens)


def _parse_tag(source: str) -> tuple[str, dict[str, str]]:
    """Return a tag's form and attributes. The form is 'p' for a start tag, '/p' for an end tag, 'p/' if self-closing."""
    name_match = _TAG_NAME.match(source)
    name = name_match[0].lower()
    attributes = {}
    self_closing = ""
    for key, double_quoted, single_quoted, unquoted, self_closing in _ATTRIBUTE.findall(
        source, name_match.end()
    ):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ATTRIBUTE_ENTITY.sub(lambda entity: unescape(entity[0]), value)
        attributes.setdefault(key.lower(), value)
    if name.startswith("/"):
        return name, {}
    if name.startswith("!"):
        return "!/", {}
    return f"{name}/" if self_closing or name in _VOID_ELEMENTS else name, attributes


def _build_selector_index(
    forms: tuple[str, ...], attributes: tuple[dict[str, str], ...]
) -> dict[str, set[int]]:
    """Map each simple selector, such as 'div', '.price', '#main', '[href]' or '[lang=de]', to matching tag ids."""
    index = defaultdict(set)
    for tag_id, (form, attrs) in enumerate(zip(forms, attributes)):
        selectors = [form.removesuffix("/"), f"#{attrs.get('id', '')}"]
        selectors += [f".{class_name}" for class_name in attrs.get("class", "").split()]
        selectors += [
            selector
            for key, value in attrs.items()
            for selector in (f"[{key}]", f"[{key}={value}]")
        ]
        for selector in selectors:
            index[selector].add(tag_id)
    return index


def _build_page_trees(forms: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the `_build_tree` results for all pages, converting page positions to batch positions."""
    form_ids = forms.indices.to_numpy()
    form_names = forms.dictionary.to_numpy(zero_copy_only=False)
    sequences = [
        form_ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())
    ]
    trees = {
        seq: _build_tree(form_names[np.frombuffer(seq, form_ids.dtype)].tolist())
        for seq in set(sequences)
    }
    return np.concatenate([trees[seq] for seq in sequences], axis=1) + np.repeat(
        offsets[:-1], np.diff(offsets)
    )


def _build_tree(forms: list[str]) -> np.ndarray:
    """Return each tag's parent and end position, plus the parent and start position of the text node after it.

    An unclosed element ends with its parent. An unmatched end tag is ignored, so it does not split a text node.
    """
    parents = [0] * len(forms)
    ends = [len(forms)] * len(forms)
    text_parents = [0]
    node_starts = list(range(len(forms)))
    current = 0
    for position, form in enumerate(forms[1:], 1):
        name, is_end_tag = form.strip("/"), form[0] == "/"
        if is_end_tag or name in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = (
                ((name,), ()) if is_end_tag else _IMPLIED_END_TAGS[name]
            )
            ancestor = current
            while ancestor and forms[ancestor] not in tags_to_close:
                ancestor = 0 if forms[ancestor] in boundary_tags else parents[ancestor]
            while ancestor and current >= ancestor:
                ends[current], current = position, parents[current]
            if is_end_tag and not ancestor:
                node_starts[position] = node_starts[position - 1]
        parents[position] = current
        if form == name:
            current = position
        else:
            ends[position] = position
        text_parents.append(current)
    return np.array([parents, ends, text_parents, node_starts], np.int32)
