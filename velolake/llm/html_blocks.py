"""Parse an HTML page into a sequence of visible text blocks with their DOM context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they render: inline, void, or with no visible text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6"
        " header hr li main nav ol p pre section table td th tr ul".split()
    ),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
    "title": {"body"},
}

_SEMANTIC_ATTRIBUTES = ("class", "id", "role")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `has-sidebar` or `tag-ads` describe a state or topic, not the element's purpose.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]\S*|\S*-(?:open|closed)\b)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A run of text between block-level tags.

    `path` holds the ancestor tags and the dot-prefixed words of their classes, ids and roles.
    `climb` and `descent` count the block-level elements closed and opened since the previous block.
    """

    text: str
    path: frozenset[str]
    link_share: float
    climb: int
    descent: int


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    is_hidden: bool
    depth: int
    block_tag: str


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self._open = [_Element("", frozenset(), False, 0, "")]
        self._open_tags = Counter()
        self._runs = []
        self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.handle_endtag(self._open[-1].block_tag)
        if tag in VOID_TAGS:
            return
        _, path, is_hidden, depth, block_tag = self._open[-1]
        path_tokens = [tag]
        for name, value in attrs:
            if name in _SEMANTIC_ATTRIBUTES:
                parts = _NAME_PART.findall(_STATE_CLASS.sub("", value or ""))
                path_tokens += (f".{part.lower()}" for part in parts)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = True
        if tag not in INLINE_TAGS:
            depth, block_tag = depth + 1, tag
        # Skip page-level classes, which describe the whole page rather than any one block.
        if tag not in ("html", "head", "body") and not path.issuperset(path_tokens):
            path = path.union(path_tokens)
        self._open.append(
            _Element(tag, path, is_hidden or tag in NON_CONTENT_TAGS, depth, block_tag)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS and tag != "br":
            self.end_block()
        if not self._open_tags[tag]:
            return
        while True:
            closed_tag = self._open[-1].tag
            if closed_tag not in INLINE_TAGS and closed_tag not in NON_CONTENT_TAGS:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._least_depth = min(self._least_depth, self._open[-1].depth)

    def handle_data(self, data):
        if not self._open[-1].is_hidden:
            self._runs.append((data, self._open[-1].path))

    def parse_marked_section(self, i, report=1):
        """Parse `<![` as the start of a comment, as browsers do. The base class can raise here."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        runs, self._runs = self._runs, []
        visible = [
            (len(data), path) for data, path in runs if data and not data.isspace()
        ]
        if not visible:
            return
        text = " ".join("".join(data for data, _ in runs).split())
        sizes, paths = zip(*visible)
        link_density = sum(size for size, path in visible if "a" in path) / sum(sizes)
        depth = self._open[-1].depth
        depth_changes = self._last_depth - self._least_depth, depth - self._least_depth
        self.blocks.append(
            Block(text, frozenset.intersection(*paths), link_density, *depth_changes)
        )
        self._last_depth = self._least_depth = depth


def split_into_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with character references decoded and whitespace collapsed.

    Accepts any string, including malformed HTML. Unclosed elements extend to the end of their
    parent, and a truncated tag or comment at the end of the page is dropped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    if not _UNFINISHED_TAG.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def find_container_ranges(blocks: list[Block]) -> list[tuple[int, int]]:
    """For each block, return the block range of its nearest ancestor containing multiple blocks."""
    starts, ends, parents, element, containers = [0], [len(blocks)], [0], 0, []
    for index, block in enumerate(blocks):
        for _ in range(block.climb):
            ends[element], element = index, parents[element]
        for _ in range(block.descent):
            starts.append(index)
            ends.append(len(blocks))
            parents.append(element)
            element = len(parents) - 1
        containers.append(element)
    for element, parent in enumerate(parents):
        if ends[element] - starts[element] == 1:
            starts[element], ends[element] = starts[parent], ends[parent]
    return [(starts[element], ends[element]) for element in containers]
