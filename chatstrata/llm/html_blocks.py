"""Parse HTML into text blocks, each annotated with its tree position and page region.

The parser accepts any string and runs in one linear pass. Missing end tags are inferred and unmatched ones ignored.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Page regions inferred from the markup. FURNITURE (boilerplate) may wrap the article; APART (e.g. navigation) may not.
UNMARKED, LIKELY_CONTENT, ARTICLE, HEADER, FURNITURE, APART, HIDDEN = range(7)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TAG_REGIONS = {
    "article": ARTICLE,
    "main": LIKELY_CONTENT,
    "header": HEADER,
    "form": FURNITURE,
    **dict.fromkeys(["aside", "dialog", "footer", "menu", "nav"], APART),
    **dict.fromkeys(
        [
            "audio",
            "button",
            "canvas",
            "datalist",
            "object",
            "select",
            "svg",
            "template",
            "video",
        ],
        HIDDEN,
    ),
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords matched in class, id, role and itemprop attributes, in order of region precedence.
_WORD_REGIONS = {
    APART: frozenset(
        "alertdialog comment comments complementary contentinfo dialog discussion disqus navigation recommended "
        "related replies reply respond".split()
    ),
    FURNITURE: frozenset(
        "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
        "copyright disclaimer foot footer gdpr legal login masthead menu modal nav navbar newsletter notice "
        "pager pagination popup promo share sharing side sidebar signup social sponsor sponsored subscribe teaser "
        "toolbar topbar widget".split()
    ),
    HEADER: frozenset(["header"]),
    LIKELY_CONTENT: frozenset("article content entry main post story".split()),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as "has-sidebar", "category-legal" or "comments-open" describes the page, not the element.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|with|without|no|category|tag)-\S*|\b(?:ads?|comments)-(?:open|closed|enabled|disabled|free)\b"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. ``distance`` is the number of tree edges to the previous block."""

    text: str
    link_chars: int
    heading: bool
    region: int
    container: int
    distance: int


def parse_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
        elif tag:
            parser.open(tag, attributes, position)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


@dataclass(slots=True)
class _Element:
    """An open element. ``owner`` is the stack index of the nearest block-level element, which may be this one."""

    tag: str
    region: int
    owner: int
    depth: int = 0
    name: int = 0
    container: int = 0


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", UNMARKED, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._region = UNMARKED
        self._link_chars = self._last_depth = self._lowest_depth = 0
        self._in_link = self._after_break = False

    def add_text(self, raw: str) -> None:
        region = self._stack[-1].region
        if region == HIDDEN:
            return
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw))
            if "&" in raw
            else raw
        )
        if text and not text.isspace():
            if region != self._region:
                self.end_block()
            self._region, self._after_break = region, False
            self._link_chars += len(text.strip()) if self._in_link else 0
        self._pieces.append(text)

    def open(self, tag: str, attributes: str, position: int) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                current_tag := self._owner().tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop_through(current_tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in _VOID_TAGS or (attributes.endswith("/") and not is_block):
            return

        parent = self._owner()
        region = _resolve_region(tag, attributes, self._stack[-1].region)
        if is_block:
            self._stack.append(
                _Element(
                    tag,
                    region,
                    len(self._stack),
                    parent.depth + 1,
                    position,
                    parent.name,
                )
            )
        else:
            self._stack.append(_Element(tag, region, self._stack[-1].owner))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            self._pop_through(tag)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            owner = self._owner()
            distance = self._last_depth + owner.depth - 2 * self._lowest_depth
            is_heading = owner.tag in _HEADINGS
            self.blocks.append(
                Block(
                    text,
                    self._link_chars,
                    is_heading,
                    self._region,
                    owner.container,
                    distance,
                )
            )
            self._last_depth = self._lowest_depth = owner.depth
        self._pieces, self._link_chars = [], 0

    def _owner(self) -> _Element:
        return self._stack[self._stack[-1].owner]

    def _pop_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
        self._lowest_depth = min(self._lowest_depth, self._owner().depth)


def _resolve_region(tag: str, attributes: str, parent_region: int) -> int:
    region = _TAG_REGIONS.get(tag, UNMARKED)
    if attributes and tag not in ("html", "body"):
        attribute_region = _infer_region_from_attributes(attributes)
        region = (
            max(region, attribute_region)
            if tag in _BLOCK_TAGS or attribute_region >= HEADER
            else region
        )
    # An article's header contains its headline along with bylines and dates. Any other header is boilerplate.
    if region == HEADER and parent_region not in (ARTICLE, HEADER):
        region = FURNITURE
    if tag in _HEADINGS and max(region, parent_region) == HEADER:
        return ARTICLE
    overrides_parent = (
        parent_region in (HEADER, FURNITURE) and tag in ("article", "main")
    ) or (parent_region, tag) == (APART, "main")
    return region if overrides_parent else max(region, parent_region)


def _infer_region_from_attributes(attributes: str) -> int:
    attribute_values = ""
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _HIDING_STYLE.search(value)):
            return HIDDEN
        if name in ("class", "id", "role", "itemprop"):
            attribute_values += " " + value
    if not attribute_values:
        return UNMARKED
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", attribute_values))
    }
    return next(
        (region for region, keywords in _WORD_REGIONS.items() if words & keywords),
        UNMARKED,
    )
