"""Event-driven HTML parser that splits a web page into lines, one per block of text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center div main section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    """address blockquote br caption dd details dl dt fieldset figcaption figure hr li ol p pre
    summary table th tr ul""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class such as "has-sidebar" describes the layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# HTMLParser raises on unknown marked sections and overly long numeric character references.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_MAX_LINK_DENSITY = 0.8


@dataclass(eq=False)
class Block:
    """A block-level element spanning the lines from `first` (inclusive) to `end` (exclusive).

    `parent` and the nearest `container` and `article` are indices into `Page.blocks`.
    """

    tag: str
    classes: str = ""
    is_furniture: bool = False
    first: int = 0
    end: int = 0
    is_main: bool = False
    parent: int = 0
    container: int = 0
    article: int = 0

    @property
    def span(self) -> range:
        """The range of line indices covered by this block."""
        return range(self.first, self.end)

    @property
    def is_root(self) -> bool:
        """Whether this block is the `html` or `body` element."""
        return self.tag in ("html", "body")

    @property
    def is_header(self) -> bool:
        """Whether this block is a page or section header."""
        return self.is_furniture and "header" in f"{self.tag} {self.classes}"

    def holds(self, other: "Block") -> bool:
        """Return whether this block contains every line of `other`."""
        return self.first <= other.first and other.end <= self.end


@dataclass
class Line:
    """The text of one `block`. `holder` is the enclosing article, or else the nearest container.

    `plain_chars` counts characters outside links, and `tags` counts tags since the previous line.
    """

    text: str
    plain_chars: int
    tags: int
    block: Block
    holder: Block

    @property
    def is_links(self) -> bool:
        """Whether the line's link density exceeds `_MAX_LINK_DENSITY`."""
        return self.plain_chars < (1 - _MAX_LINK_DENSITY) * len(self.text)

    @property
    def level(self) -> int:
        """The heading level (1 to 6), or 0 if the line is not a heading."""
        return int(self.block.tag[1]) if self.block.tag in _HEADING_TAGS else 0


class Page(HTMLParser):
    """A parsed HTML page with its `lines`, the `blocks` that span them, and its `title`."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines, self.blocks = [], [Block("html")]
        self._block = 0
        self._open = []
        self._depth = Counter()
        self._title = []
        self._text = []
        self._link_chars = 0
        self._tags = 0
        self._hiding = 0
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", _MARKED_SECTION.sub("<! [", html)))
        # Avoid flushing a truncated tag or comment at the end of the page as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self._open:
            self._close_innermost()
        self._end_line()
        self.blocks[0].end = len(self.lines)
        self.title = " ".join("".join(self._title).split())

    def around(self, block: Block) -> Block:
        """Return the nearest ancestor container of `block`."""
        return self.blocks[self.blocks[block.parent].container]

    def handle_starttag(self, tag, attrs):
        while tag in _IMPLICITLY_CLOSED_BY.get(self.blocks[self._block].tag, ()):
            self._close(self.blocks[self._block].tag)
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        attributes = {name: value or "" for name, value in attrs}
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head")
            or (tag == "a" and "href" not in attributes)
        ):
            return
        has_boilerplate_name = tag not in ("body", "main") and _has_boilerplate_name(
            tag, attributes
        )
        hides_text = (
            tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (has_boilerplate_name and tag not in _BLOCK_TAGS)
        )
        self._open.append((tag, hides_text))
        self._depth[tag] += 1
        self._hiding += hides_text
        if tag in _BLOCK_TAGS:
            self._open_block(
                tag, attributes, has_boilerplate_name or tag in _BOILERPLATE_TAGS
            )

    def handle_endtag(self, tag):
        self._tags += 1
        if self._depth[tag]:
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data):
        if not self._hiding:
            self._text.append(data)
            if self._depth["a"]:
                self._link_chars += len(" ".join(data.split()))
        elif self._depth["title"] and not self._depth["svg"]:
            self._title.append(data)

    def _open_block(self, tag: str, attributes: dict, is_boilerplate: bool) -> None:
        index = len(self.blocks)
        parent = self.blocks[self._block]
        block = Block(tag, attributes.get("class", ""), is_boilerplate, len(self.lines))
        block.is_main = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        # Headers and attribute-less sections are treated as part of their enclosing container.
        is_container = (
            tag in _CONTAINER_TAGS
            and not block.is_header
            and (tag != "section" or bool(attributes))
        )
        block.parent = self._block
        block.container = index if is_container else parent.container
        block.article = index if tag == "article" else parent.article
        self.blocks.append(block)
        self._block = index

    def _close(self, tag: str) -> None:
        while self._close_innermost() != tag:
            pass

    def _close_innermost(self) -> str:
        tag, hides_text = self._open.pop()
        self._depth[tag] -= 1
        self._hiding -= hides_text
        if tag in _BLOCK_TAGS:
            self._end_line()
            block = self.blocks[self._block]
            block.end, self._block = len(self.lines), block.parent
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            block = self.blocks[self._block]
            container = self.blocks[block.article or block.container]
            plain_chars = max(0, len(text) - self._link_chars)
            self.lines.append(
                Line(text, plain_chars, max(1, self._tags), block, container)
            )
            self._tags = 0
        self._text, self._link_chars = [], 0


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _has_boilerplate_name(tag: str, attributes: dict) -> bool:
    # Skip headings, since their ids usually just repeat the heading text.
    if tag in _HEADING_TAGS or not attributes.keys() & {"class", "id", "role"}:
        return False
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = _NAME_WORD.findall(_LAYOUT_CLASS.sub("", names))
    return not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
