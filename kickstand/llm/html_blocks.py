"""Parse HTML pages into flat lists of visible text blocks with per-block features."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column

from kickstand.llm.batches import map_texts

_BLOCK_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        "in_prose": pa.bool_(),
        "in_article": pa.bool_(),
        "in_furniture": pa.bool_(),
    }
)
_BLOCKS_TYPE = (
    "array<struct<text string, words int, link_density double,"
    " in_prose boolean, in_article boolean, in_furniture boolean>>"
)

# HTML tags grouped by how they affect text flow.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_CONTAINER_TAGS = set(
    "address article body caption center dd details div dl dt fieldset figcaption figure form"
    " header hr html li main ol section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_LEVEL_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_SIBLING_CLOSED_TAGS = set("a dd dt li td th tr".split())

# Keywords in class names, ids and roles that indicate an element's purpose.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies reply search"
    " share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = set("article content entry main post story".split())
_QUALIFIER_KEYWORDS = set("category has layout no tag with without".split())

# An unterminated token extends to the end of the page, as in a browser. This avoids rescanning
# input, whereas the standard library's parser takes quadratic time on unclosed tags.
_TOKEN = re.compile(
    r"""
      (?P<text> [^<]++ )
    | <!--.*?(?: --> | \Z )
    | <(?P<raw> script|style|textarea|title )[\s>].*?(?: </(?P=raw)\b[^>]*+>? | \Z )
    | <(?P<end> /? )(?P<tag> [a-z][^\s/>]*+ )
      (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ )>?
    | <[!?/][^>]*+>?
    | (?P<stray> < )
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references, since Python rejects integer strings with
# thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Context bit flags, inherited by an element's descendants.
_HIDDEN, _LINK, _CODE, _IN_PROSE, _IN_ARTICLE, _ASIDE, _IN_FORM = (
    1 << bit for bit in range(7)
)
_IN_BOILERPLATE = _ASIDE | _IN_FORM


def extract_text_blocks(html: Column) -> Column:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Each block has its ``text``, word count (``words``), fraction of characters inside links, and
    flags for whether it is marked up as prose, article content, or boilerplate (``in_furniture``)
    such as menus and adverts.
    """
    return map_texts(
        lambda pages: pa.array(map(split_page, pages), pa.list_(_BLOCK_ARROW_TYPE)),
        html,
        _BLOCKS_TYPE,
    )


def split_page(html: str) -> list[tuple]:
    """Split one page into text blocks, tolerating unclosed and unmatched tags."""
    parser = _TextBlockParser()
    for token in _TOKEN.finditer(html):
        if text := token["text"] or token["stray"]:
            parser.add_text(unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)))
        elif token["tag"]:
            tag = token["tag"].lower()
            attributes = token["attributes"]
            if not token["end"]:
                pairs = _ATTRIBUTE.findall(attributes)
                parser.start_tag(
                    tag, {name.lower(): value.strip("\"'") for name, value in pairs}
                )
            if token["end"] or _SELF_CLOSING.search(attributes):
                parser.end_tag(tag)
    parser.end_block()
    return parser.blocks


class _TextBlockParser:
    """Tracks the stack of open elements and buffers text until the next block boundary."""

    def __init__(self) -> None:
        self.blocks: list[tuple] = []
        self._parts: list[str] = []
        self._linked_characters = 0
        self._open = [("", 0)]
        self._open_count: Counter[str] = Counter()

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
            self._close(tag)
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            parent_context = self._open[-1][1]
            context = _element_context(tag, attributes, parent_context)
            if (context ^ parent_context) & _IN_BOILERPLATE:
                self.end_block()
            self._open.append((tag, context))
            self._open_count[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
        self._close(tag)

    def add_text(self, text: str) -> None:
        context = self._open[-1][1]
        if not context & _HIDDEN:
            self._parts.append(text)
            if context & _LINK:
                self._linked_characters += len("".join(text.split()))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        closed_tag = None
        while self._open_count[tag] and closed_tag != tag:
            if (self._open[-1][1] ^ self._open[-2][1]) & _IN_BOILERPLATE:
                self.end_block()
            closed_tag, _ = self._open.pop()
            self._open_count[closed_tag] -= 1

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text, context = " ".join(words), self._open[-1][1]
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            flags = [
                bool(context & mask)
                for mask in (_IN_PROSE, _IN_ARTICLE, _IN_BOILERPLATE)
            ]
            self.blocks.append((text, len(words), link_density, *flags))
        self._parts, self._linked_characters = [], 0


def _element_context(tag: str, attributes: dict[str, str], context: int) -> int:
    """Compute an element's context flags from its tag, attributes and parent ``context``."""
    style = attributes.get("style", "")
    if (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or _INVISIBLE_STYLE.search(style)
    ):
        context |= _HIDDEN
    if tag == "a" and "href" in attributes:
        context |= _LINK
    if tag in _PROSE_TAGS:
        context |= _IN_PROSE
    if tag in ("code", "pre"):
        context |= _CODE
    # Classes and ids here describe the page, a topic or syntax highlighting, not a layout region.
    if tag in ("body", "html") or tag in _HEADING_TAGS or context & _CODE:
        return context

    keywords = _attribute_keywords(attributes) if attributes else set()
    if tag == "main" or attributes.get("role") == "main":
        return context & ~_IN_BOILERPLATE | _IN_ARTICLE
    if tag == "header" or "header" in keywords:
        return context if context & _IN_ARTICLE else context | _ASIDE
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS:
        return context | _ASIDE
    if tag == "form" or "form" in keywords:
        return context | _IN_FORM
    # Clear the form flag, because some sites wrap the whole page in one form.
    if tag == "article" or keywords & _ARTICLE_KEYWORDS:
        return context & ~_IN_FORM | _IN_ARTICLE
    return context


def _attribute_keywords(attributes: dict[str, str]) -> set[str]:
    """Extract keywords from an element's attributes, skipping qualified names (``has-sidebar``)."""
    keywords = set()
    for key in ("class", "id", "itemprop", "role"):
        for name in attributes.get(key, "").split():
            parts = {part.lower() for part in _NAME_PARTS.findall(name)}
            if not parts & _QUALIFIER_KEYWORDS:
                keywords |= parts
    return keywords
