"""Parse a web page into text blocks, each with its root-to-leaf path of block-level elements.

The single-pass parser tolerates malformed HTML: tags may be unclosed, misnested or truncated.
Inline markup does not end a block and is not part of a path.

A class or id such as ``sidebar`` is ambiguous: it may mark a sidebar or a layout wrapper around
the whole page. Such an element is skipped unless it contains the title and more text than the
rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Region types inferred from markup; DOUBTFUL is ambiguous and FURNITURE is boilerplate.
# Content may appear inside a form, and a <main> element may appear in any region.
PLAIN, CONTENT, ARTICLE, FORM, DOUBTFUL, FURNITURE = range(6)
# A page is reparsed once for each misclassified wrapper around its article, up to this limit.
_MAX_WRAPPERS = 8

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
          | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
          | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d* ?(?:readers?'? )?(?:comments|commentaires|comentarios|kommentare|replies)[ :(\d)]*"
    r"|\d+ (?:comment|reply|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# HTML elements grouped by layout behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr login masthead modal newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search signup sponsor sponsored subscribe "
    "toolbar topbar".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "comments menu nav navbar navigation share sharing side sidebar social widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}


@dataclass(eq=False)
class TagPath:
    """A path of block-level elements from the root; ``elements`` counts those that share it."""

    parent: TagPath | None
    tag: str
    region: int
    elements: int = 0


@dataclass
class Block:
    """The text between two block boundaries, with its number of link characters."""

    path: TagPath
    text: str
    link_chars: int


@dataclass
class Page:
    """A page's blocks in document order, and its paths with parents before children."""

    blocks: list[Block] = field(default_factory=list)
    paths: list[TagPath] = field(
        default_factory=lambda: [TagPath(None, "", PLAIN, elements=1)]
    )


@dataclass
class _AmbiguousElement:
    """A skipped form or ambiguously named element, identified by its position in the page."""

    element_no: int
    has_title: bool = False
    chars: int = 0


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, excluding scripts, styles, hidden text and marked boilerplate."""
    tokens = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    wrappers = set()
    while True:
        parser = _PageParser(wrappers)
        parser.read(*tokens)
        wrapper = parser.likely_wrapper()
        if wrapper is None or len(wrappers) == _MAX_WRAPPERS:
            return parser.page
        wrappers.add(wrapper)


class _PageParser:
    """Parser that tracks each open element's path and region and buffers the current block's text."""

    def __init__(self, wrappers: set[int]) -> None:
        self.page = Page()
        self._wrappers = wrappers
        self._doubts: list[_AmbiguousElement] = []
        self._n_elements = 0
        self._has_title = self._in_article_text = False
        self._stack = [("", self.page.paths[0], PLAIN)]
        self._open: Counter[str] = Counter()
        self._cells: Counter[tuple[TagPath, int]] = Counter()
        self._known: dict[tuple, TagPath] = {}
        self._texts: list[str] = []
        self._link_chars = 0

    def read(self, leading_text: str, *tokens: str | None) -> None:
        self.add_text(leading_text)
        for _, slash, tag, attributes, text in zip(*[iter(tokens)] * 5):
            if tag and slash:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
            if text:
                self.add_text(text)
        self.end_block()

    def likely_wrapper(self) -> int | None:
        """Return the number of the skipped element containing the title and most text, if any."""
        candidates = [element for element in self._doubts if element.has_title]
        blocks = self.page.blocks
        if not candidates or any(block.path.region == ARTICLE for block in blocks):
            return None
        largest = max(candidates, key=lambda element: element.chars)
        retained_chars = sum(len(block.text) - block.link_chars for block in blocks)
        return largest.element_no if largest.chars > retained_chars else None

    def add_text(self, text: str) -> None:
        region = self._stack[-1][2]
        if region < FORM:
            if "&" in text:
                text = unescape(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text))
            self._texts.append(text)
            if self._open["a"]:
                self._link_chars += len(text.strip())
        elif region != FURNITURE and self._open["h1"]:
            self._doubts[-1].has_title = not self._has_title
        elif region != FURNITURE and not self._open["a"]:
            self._doubts[-1].chars += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            path = self._stack[-1][1]
            if (
                path.tag not in _SUBHEADING_TAGS
                or not _COMMENTS_HEADING_PATTERN.fullmatch(text)
            ):
                self.page.blocks.append(
                    Block(path, text, min(self._link_chars, len(text)))
                )
                self._has_title |= path.tag == "h1"
                self._in_article_text |= path.tag == "p" and path.region == ARTICLE
            elif not self._link_chars and self._follows_sentence():
                self._skip_rest_of(path.parent)
        self._texts, self._link_chars = [], 0

    def _follows_sentence(self) -> bool:
        """Check for a preceding sentence, to tell a comment section from a count under the title."""
        previous = self.page.blocks[-1:]
        return any(
            block.path.tag != "h1" and block.text[-1] in '.!?"”。' for block in previous
        )

    def _skip_rest_of(self, parent: TagPath) -> None:
        for depth in reversed(range(len(self._stack))):
            tag, path, _ = self._stack[depth]
            self._stack[depth] = tag, path, FURNITURE
            if path is parent and tag == parent.tag:
                return

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1][1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(open_tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS or (tag == "a" and "href" not in attributes.lower()):
            return
        if tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/"):
            return

        _, path, region = self._stack[-1]
        name = ""
        self._n_elements += 1
        if region <= FORM or tag == "main":
            name, region = self._judge(tag, attributes, path, region)
        if tag in _BLOCK_TAGS:
            path_key = (path, tag, name, region)
            if path_key not in self._known:
                self._known[path_key] = TagPath(path, tag, region)
                self.page.paths.append(self._known[path_key])
            path = self._known[path_key]
            path.elements += 1
        self._stack.append((tag, path, region))
        self._open[tag] += 1

    def _judge(
        self, tag: str, attributes: str, parent: TagPath, parent_region: int
    ) -> tuple[str, int]:
        """Return an element's name and region, given the current parser state."""
        name, region = _classify_element(
            tag, attributes, parent_region, self._n_elements in self._wrappers
        )
        if region in (FORM, DOUBTFUL) and parent_region < FORM:
            self._doubts.append(_AmbiguousElement(self._n_elements))
        if tag == "article":
            # Treat a nested article that follows the outer article's text as a comment.
            self._in_article_text &= parent_region == ARTICLE
            region = FURNITURE if self._in_article_text else region
        elif tag == "td" and region == PLAIN:
            # Give each column of a layout table its own path.
            self._cells[parent, parent.elements] += 1
            name += str(self._cells[parent, parent.elements])
        return name, region

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1][0] in _BLOCK_TAGS and self._texts:
                self.end_block()
            closed_tag, _, _ = self._stack.pop()
            self._open[closed_tag] -= 1


def _classify_element(
    tag: str, attributes: str, parent_region: int, is_wrapper: bool
) -> tuple[str, int]:
    """Return the name that distinguishes an element from others with its tag, and its region."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attrs[key] for key in ("class", "id", "role", "itemprop") if key in attrs
    )
    words = [word.lower() for word in _NAME_PART_PATTERN.findall(names) if word]
    name = words[0] if words else ""
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"

    if tag in ("html", "body"):
        return "", parent_region
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return name, FURNITURE
    if tag != "main" and not _BOILERPLATE_WORDS.isdisjoint(words):
        return name, FURNITURE
    is_content = parent_region in (CONTENT, ARTICLE) or not _ARTICLE_WORDS.isdisjoint(
        words
    )
    if "header" in (tag, *words) and not is_content:
        return name, FURNITURE
    if tag != "main" and not is_wrapper and not _AMBIGUOUS_WORDS.isdisjoint(words):
        return name, DOUBTFUL
    if tag == "form" and not is_wrapper:
        return name, FORM
    if tag == "article" or parent_region == ARTICLE:
        return name, ARTICLE
    return name, (
        CONTENT
        if tag == "main" or not _CONTENT_WORDS.isdisjoint(words)
        else parent_region
    )
