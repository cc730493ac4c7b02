"""Parse a web page into leaf text blocks with the metadata needed for feature extraction."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements whose start and end tags delimit text blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not body text.
SKIPPED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Maps each page region to the tags, roles and class name keywords that identify it.
REGION_KEYWORDS = {
    "comments": "comment comments discussion replies reply",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog modal newsletter notice popup subscribe",
    "sidebar": "aside complementary recommended related share sidebar social widget",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar",
    "footer": "contentinfo copyright footer",
    "header": "banner header masthead topbar",
    "form": "form login search",
    "article": "article content entry main post story",
}
ARTICLE = "article"

_REGION_TAGS = BLOCK_TAGS - {"html", "body"} | {"a"}
# Only the end tags of these elements can close a block that was opened inside them.
_ENCLOSING_TAGS = BLOCK_TAGS | SKIPPED_TAGS
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
# These references are not valid code points, and Python refuses to parse very long integers.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open element and the context inherited by its text.

    `lineage` holds the ids of the nearest enclosing block elements, innermost first.
    """

    tag: str = ""
    ancestors: frozenset[str] = frozenset()
    region: str | None = None
    block_tag: str = "body"
    lineage: tuple[int, ...] = (0,) * 5
    unread: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with its containing element and link density."""

    text: str
    element: Element
    link_share: float


def parse_text_blocks(html: str) -> list[Block]:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    # A page may be truncated inside a tag or comment. Drop that fragment, as a browser would.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks


def strip_landmarks(blocks: list[Block]) -> list[Block]:
    """Return the blocks with landmark tags replaced by `div` and regions cleared."""

    def strip_element(element: Element) -> Element:
        tags = {
            "div" if tag in _REGION_BY_KEYWORD else tag for tag in element.ancestors
        }
        block_tag = (
            "div" if element.block_tag in _REGION_BY_KEYWORD else element.block_tag
        )
        return element._replace(
            ancestors=frozenset(tags), block_tag=block_tag, region=None
        )

    return [block._replace(element=strip_element(block.element)) for block in blocks]


class _BlockParser(HTMLParser):
    """Tracks open elements and collects text by block, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, Element]] = []
        self._blocks_opened = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1].block_tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        block_context = parent.block_tag, parent.lineage
        if tag in BLOCK_TAGS:
            self._blocks_opened += 1
            block_context = tag, (self._blocks_opened, *parent.lineage[:-1])
        ancestors = (
            parent.ancestors | {tag} if tag in _REGION_TAGS else parent.ancestors
        )
        region = _resolve_region(tag, attributes, parent)
        is_skipped = parent.unread or tag in SKIPPED_TAGS or _is_hidden(attributes)
        self._stack.append(Element(tag, ancestors, region, *block_context, is_skipped))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            if self._stack[-1].tag in BLOCK_TAGS and tag not in _ENCLOSING_TAGS:
                return
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._parts.append((data, self._stack[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the current block if it has text, using the element of its longest fragment."""
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join(data for data, _ in parts).split())):
            sizes = [(len(data.strip()), element) for data, element in parts]
            link_chars = sum(
                size for size, element in sizes if "a" in element.ancestors
            )
            _, element = max(sizes, key=lambda part: part[0])
            self.blocks.append(
                Block(text, element, link_chars / sum(size for size, _ in sizes))
            )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return "hidden" in attributes or "display:none" in style.replace(" ", "")


def _resolve_region(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> str | None:
    """Return the region indicated by an element's markup, falling back to its parent's region."""
    words = [tag]
    if attributes and tag not in ("html", "body", "main"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("role", "class", "id")
        )
        words += map(
            str.lower, _NAME_PART.findall(_STATE_CLASS.sub("", attribute_text))
        )
    matched_regions = {
        _REGION_BY_KEYWORD[word] for word in words if word in _REGION_BY_KEYWORD
    }
    if not matched_regions:
        return parent.region
    region = next(region for region in REGION_KEYWORDS if region in matched_regions)
    # An article can have its own header, and a teaser or comment may be marked up as an article.
    is_title = region == "header" and parent.region == ARTICLE
    is_teaser = (
        region == ARTICLE and tag != "main" and parent.region not in (None, "form")
    )
    return parent.region if is_title or is_teaser else region
