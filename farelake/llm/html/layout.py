"""Derive block cues from the overall page layout rather than from individual elements.

Class names are often uninformative or misleading, but the positions of the headline and body text
still distinguish the article from its surroundings.
"""

import re
from collections import Counter
from collections.abc import Iterable

from farelake.llm.html.blocks import Block, Region, parse_page

# Headings of comment and promotional sections that are not part of an article, in four languages.
_COMMENT_HEADING_PATTERN = (
    "(?:readers?'? |user )?comments?|responses|replies|leave a (?:reply|comment)"
    "|kommentare|commentaires|comentarios"
)
_PROMO_HEADING_PATTERN = (
    "related(?: (?:articles|posts|stories|links))?|you m(?:ay|ight) also like|advertisement"
    "|ähnliche artikel|à lire aussi|artículos relacionados"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    rf"[\W\d]*(?:{_COMMENT_HEADING_PATTERN}|(?P<insert>{_PROMO_HEADING_PATTERN}))[\W\d]*",
    re.IGNORECASE,
)
_MAX_PROMO_LINE_LENGTH = 100
_MAX_BOILERPLATE_HEADING_LENGTH = 40
_NON_PROSE_CUES = ("furniture", "header", "heading")


def extract_blocks(html: str) -> list[Block]:
    """Return blocks in document order, adding the `beside` cue to those outside the main article."""
    blocks, regions = parse_page(html)
    for block in _find_mislabelled_blocks(blocks):
        block.cues -= {"furniture"}
    for block in _find_boilerplate_sections(blocks):
        block.cues |= {"furniture"}
    for block in _find_blocks_outside_article(blocks, regions):
        block.cues |= {"beside"}
    return blocks


def find_largest_container(blocks: Iterable[Block]) -> Region | None:
    """Return the container whose children have the most non-link text. Ties go to the first."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.container] += block.prose
    return max(text_lengths, key=text_lengths.get, default=None)


def _find_mislabelled_blocks(blocks: list[Block]) -> list[Block]:
    """Find blocks whose wrapper is named like boilerplate but has the headline and the most text."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.furniture] += block.prose
    wrapper = max(text_lengths, key=text_lengths.get, default=None)
    headline_wrappers = {
        block.furniture for block in blocks if "headline" in block.cues
    }
    if wrapper is None or wrapper.is_furniture_by_tag or headline_wrappers != {wrapper}:
        return []
    if any(block.article and not block.furniture for block in blocks):
        return []
    return [block for block in blocks if block.furniture is wrapper]


def _find_boilerplate_sections(blocks: list[Block]) -> list[Block]:
    """Find headings such as "3 Comments" and the blocks under them within the same container."""
    section_blocks = []
    heading = None
    is_inline_promo = False
    for index, block in enumerate(blocks):
        if heading and block.container is heading.container:
            # An inline promo has no wrapper to mark its end, so long text means the article resumes.
            article_resumes = is_inline_promo and block.prose > _MAX_PROMO_LINE_LENGTH
            heading = (
                None if article_resumes or "h1" <= block.tag <= heading.tag else heading
            )
        elif heading and not heading.container.holds(index):
            heading = None
        if not heading and (heading_match := _match_boilerplate_heading(block)):
            heading = block
            is_inline_promo = (
                bool(heading_match["insert"]) and index > block.container.first
            )
        if heading:
            section_blocks.append(block)
    return section_blocks


def _match_boilerplate_heading(block: Block) -> re.Match | None:
    is_short_heading = (
        "h2" <= block.tag <= "h6" and len(block.text) <= _MAX_BOILERPLATE_HEADING_LENGTH
    )
    return (
        _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text) if is_short_heading else None
    )


def _find_blocks_outside_article(
    blocks: list[Block], regions: list[Region]
) -> list[Block]:
    """Return blocks outside the regions spanning a headline and its body, or none if ambiguous."""
    prose_blocks = [block for block in blocks if block.cues.isdisjoint(_NON_PROSE_CUES)]
    headlines = {
        index: block
        for index, block in enumerate(blocks)
        if "headline" in block.cues and "furniture" not in block.cues
    }
    # If one article has a headline, any without one (even nested) is a teaser or reader comment.
    titled_articles = {block.article for block in headlines.values()} - {None}
    if titled_articles := titled_articles & {block.article for block in prose_blocks}:
        return [block for block in blocks if block.article not in titled_articles]

    prose_blocks = [
        block for block in prose_blocks if "main" in block.cues
    ] or prose_blocks
    main_region = find_largest_container(prose_blocks)
    if any(block.article for block in prose_blocks if block.container is main_region):
        return []
    candidate_indices = (
        index for index in headlines if main_region and index < main_region.last
    )
    if (headline_index := max(candidate_indices, default=None)) is None:
        return []
    while not main_region.holds(headline_index):
        main_region = main_region.parent
    article_regions = [
        main_region,
        *(region for region in regions if region.continues(main_region)),
    ]
    article_indices = {
        index
        for region in article_regions
        for index in range(region.first, region.last)
    }
    return [block for index, block in enumerate(blocks) if index not in article_indices]
