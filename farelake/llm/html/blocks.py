"""Parse HTML into blocks of visible text, annotated with cues from the surrounding markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, following the HTML standard.
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _parse_name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
# Open elements that each start tag implicitly closes, unless one of `_SCOPE_TAGS` lies in between.
_IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("tr"),
    "a": _parse_name_set("a"),
}
_SCOPE_TAGS = _parse_name_set("dl menu ol table ul")

# Cues that text inherits from an enclosing element's tag, or from words in its class, id or role.
_CUE_TAGS = {
    "article": _parse_name_set("article"),
    "main": _parse_name_set("main"),
    "furniture": _parse_name_set("aside dialog footer menu nav search"),
    "header": _parse_name_set("header"),
    "form": _parse_name_set("fieldset form label"),
    "headline": _parse_name_set("h1"),
    "heading": _HEADING_TAGS,
    "paragraph": _parse_name_set("blockquote p pre"),
}
_CUE_WORDS = {
    "main": _parse_name_set("article content entry main post story"),
    "header": _parse_name_set("header masthead"),
    "furniture": _parse_name_set(
        "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
        "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
        "discussion foot footer login menu modal nav navbar navigation newsletter notice pager "
        "pagination popup promo recommended related replies reply respond search share sharing "
        "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
    ),
}
_CUES_BY_TAG = {
    tag: frozenset(cue for cue, tags in _CUE_TAGS.items() if tag in tags)
    for tag in frozenset().union(*_CUE_TAGS.values())
}
_NO_CUES: frozenset[str] = frozenset()
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_NAME_PATTERN = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Oversized character references can exceed Python's int conversion limit and are invalid anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Region:
    """A block-level element spanning block indices `first` (inclusive) to `last` (exclusive)."""

    tag: str
    classes: str | None
    parent: "Region | None" = field(repr=False)
    first: int
    last: int = 0

    @property
    def is_furniture_by_tag(self) -> bool:
        return self.tag in _CUE_TAGS["furniture"]

    def holds(self, index: int) -> bool:
        return self.first <= index < self.last

    def continues(self, other: "Region") -> bool:
        """Check for siblings with the same tag and class. Only sections may match without a class."""
        is_match = (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )
        return is_match and (self.tag == "section" or bool(self.classes))


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, inside a `tag` element that is a child of `container`.

    `article` and `furniture` (boilerplate) are the innermost enclosing elements with those cues.
    """

    text: str
    link_share: float
    cues: frozenset[str]
    tag: str
    container: Region
    article: Region | None
    furniture: Region | None

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


def parse_page(html: str) -> tuple[list[Block], list[Region]]:
    """Return blocks and regions in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks, parser.regions


class _Element(NamedTuple):
    tag: str
    cues: frozenset[str]
    unseen: bool
    is_block: bool
    region: Region
    article: Region | None
    furniture: Region | None


class _BlockParser(HTMLParser):
    """HTML parser that tracks a stack of open elements and tolerates unmatched tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.regions = [Region("", None, None, 0)]
        self._open = [_Element("", _NO_CUES, False, True, self.regions[0], None, None)]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._lengths: Counter[bool] = Counter()

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self._end_block()
        self.regions[0].last = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_from(self._depth_of("p"))
        if tag in _IMPLIED_END_TAGS and (
            depth := self._depth_of(*_IMPLIED_END_TAGS[tag])
        ) > self._depth_of(*_SCOPE_TAGS):
            self._close_from(depth)
        if tag in _VOID_TAGS:
            self._parts.append(" " if tag in ("br", "hr") else "")
            return
        cues = _CUES_BY_TAG.get(tag, _NO_CUES)
        hidden = tag in _IGNORED_TAGS
        if attrs and tag not in ("html", "body"):
            cues = cues | _extract_cues(tag, attrs)
            hidden = hidden or _is_hidden(attrs)
        parent = self._open[-1]
        region = parent.region
        article = parent.article
        boilerplate = parent.furniture
        # Inline boilerplate, such as an ad in a paragraph, gets its own block so it can be removed.
        if (
            is_block := (tag in _BLOCK_TAGS or "furniture" in cues)
            and not parent.unseen
        ):
            self._end_block()
            region = Region(tag, dict(attrs).get("class"), region, len(self.blocks))
            self.regions.append(region)
            article = region if "article" in cues else article
            boilerplate = region if "furniture" in cues else boilerplate
        # Wrapper names can mislead, so <main> inherits no cues unless it is inside an article.
        if tag != "main" or "article" in parent.cues:
            cues |= parent.cues
        else:
            boilerplate = None
        self._depths.setdefault(tag, []).append(len(self._open))
        hidden = hidden or parent.unseen
        self._open.append(
            _Element(tag, cues, hidden, is_block, region, article, boilerplate)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._parts.append(" ")
        self._close_from(
            self._depth_of(*_HEADING_TAGS)
            if tag in _HEADING_TAGS
            else self._depth_of(tag)
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._lengths[bool(self._depths.get("a"))] += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if length := self._lengths.total():
            element = self._open[-1]
            text = " ".join("".join(self._parts).split())
            link_density = self._lengths[True] / length
            region = element.region
            enclosing_regions = (
                region.parent or region,
                element.article,
                element.furniture,
            )
            self.blocks.append(
                Block(text, link_density, element.cues, region.tag, *enclosing_regions)
            )
        self._parts.clear()
        self._lengths.clear()

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if none."""
        return max(
            [depths[-1] if (depths := self._depths.get(tag)) else 0 for tag in tags]
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].is_block:
                self._end_block()
                self._open[-1].region.last = len(self.blocks)
            self._depths[self._open.pop().tag].pop()


def _extract_cues(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    names = " ".join(
        [value for name, value in attrs if value and name in ("class", "id", "role")]
    )
    if not names or tag == "main":
        return _NO_CUES
    words = {
        word.lower()
        for word in _NAME_PART_PATTERN.findall(_LAYOUT_NAME_PATTERN.sub("", names))
    }
    cues = frozenset(cue for cue, keywords in _CUE_WORDS.items() if words & keywords)
    # Boilerplate keywords override content keywords, as in "comment-content" or "related-post".
    return cues - {"main"} if "furniture" in cues else cues


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or name == "style"
        and _HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attrs
    )
