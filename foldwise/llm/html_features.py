"""Compute shallow text features for each block of a page from the block, its neighbours and its position.

Extends the features of Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features"
(2010), with each block's markup context. Boilerplate is everything that surrounds an article.
"""

import re
from collections import Counter
from collections.abc import Iterator

from foldwise.llm.html_blocks import ARTICLE, MAIN, NO_SUSPECT_CONTAINER, Block

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "in_furniture",
    "placement",
    "next_placement",
)
# A shorter heading that appears in the title is just as likely to be the site name.
MIN_HEADLINE_WORDS = 4
# Word count multiplier for the container of the first prose block after the headline.
HEADLINE_WEIGHT = 4

_DISCUSSION_HEADING = re.compile(
    r"(?:(?:\d+|reader|readers|user) (?:comments?|replies|responses?)|comments(?: \(\d+\))?"
    r"|(?:leave|post|add) a (?:comment|reply)|related (?:articles|posts|stories)):?",
    re.IGNORECASE,
)


def block_features(blocks: list[Block], title: str = "") -> list[tuple[float, ...]]:
    """Compute `FEATURES` for each block of a page. A headline repeated in `title` is not counted as link text."""
    boilerplate_flags = list(_flag_boilerplate(blocks))
    headline_index = _find_headline_index(blocks, boilerplate_flags, title)
    blocks = [
        block._replace(link_density=0.0) if i == headline_index else block
        for i, block in enumerate(blocks)
    ]
    word_counts = [
        0 if is_boilerplate else block.unlinked_words
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
    ]
    placements = [
        *(
            _markup_placement_scores(blocks, word_counts)
            or _density_placement_scores(blocks, word_counts, headline_index)
        ),
        0.0,
    ]
    shallow_features = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *shallow_features[i + 1],
            *shallow_features[i],
            *shallow_features[i + 2],
            block.is_heading,
            block.is_prose,
            boilerplate_flags[i],
            *placements[i : i + 2],
        )
        for i, block in enumerate(blocks)
    ]


def _flag_boilerplate(blocks: list[Block]) -> Iterator[bool]:
    """Yield whether each block is boilerplate, either by its markup or as part of a comment section after body text."""
    trusted_containers = (NO_SUSPECT_CONTAINER, _find_page_wrapper(blocks))
    discussion_tag = None
    follows_text = False
    for block in blocks:
        tag = block.context.block_tag
        has_boilerplate_markup = (
            block.context.furniture or block.context.doubt not in trusted_containers
        )
        if block.is_heading and not has_boilerplate_markup:
            if discussion_tag is None or tag <= discussion_tag:
                discussion_tag = (
                    tag
                    if follows_text and _DISCUSSION_HEADING.fullmatch(block.text)
                    else None
                )
            follows_text &= tag != "h1"
        elif not has_boilerplate_markup:
            follows_text |= block.unlinked_words > 0
        yield has_boilerplate_markup or discussion_tag is not None


def _find_page_wrapper(blocks: list[Block]) -> tuple[int, str]:
    """Find the suspect container that wraps the article itself, such as a page-wide form or `sidebar-layout`.

    The wrapper must contain article markup or a headline, and most of the words. Returns `NO_SUSPECT_CONTAINER`
    if none qualifies or if there is an article outside all suspect containers.
    """
    words_by_container, candidates = Counter(), set()
    for block in blocks:
        context = block.context
        if context.furniture:
            continue
        words_by_container[context.doubt] += block.unlinked_words
        if context.region == ARTICLE or context.block_tag == "h1":
            candidates.add(context.doubt)
        if (
            context.doubt == NO_SUSPECT_CONTAINER
            and block.is_prose
            and (context.region == MAIN or NO_SUSPECT_CONTAINER in candidates)
        ):
            return NO_SUSPECT_CONTAINER
    largest = max(
        sorted(candidates), key=words_by_container.get, default=NO_SUSPECT_CONTAINER
    )
    return (
        largest
        if words_by_container[largest] > 2 * words_by_container[NO_SUSPECT_CONTAINER]
        else NO_SUSPECT_CONTAINER
    )


def _find_headline_index(
    blocks: list[Block], boilerplate_flags: list[bool], title: str
) -> int | None:
    """Return the index of the longest non-boilerplate heading that is a prefix or suffix of the title."""
    matching_indices = (
        i
        for i, block in enumerate(blocks)
        if block.is_heading
        and not boilerplate_flags[i]
        and block.n_words >= MIN_HEADLINE_WORDS
        if title.startswith(block.text) or title.endswith(block.text)
    )
    return max(matching_indices, key=lambda i: len(blocks[i].text), default=None)


def _markup_placement_scores(
    blocks: list[Block], word_counts: list[float]
) -> list[float] | None:
    """Score blocks 1 inside the page's article or main region and -1 outside it. Return None if neither region
    has at least a quarter of the page's words, excluding links and boilerplate."""
    words_by_region = Counter()
    for block, n_words in zip(blocks, word_counts):
        words_by_region[block.context.region] += n_words
    for region, n_words in {
        ARTICLE: words_by_region[ARTICLE],
        MAIN: words_by_region[ARTICLE] + words_by_region[MAIN],
    }.items():
        if 4 * n_words >= words_by_region.total() > 0:
            return [1.0 if block.context.region >= region else -1.0 for block in blocks]
    return None


def _density_placement_scores(
    blocks: list[Block], word_counts: list[float], headline_index: int | None
) -> list[float]:
    """Score 0.5 for the headline and blocks in the element with the highest content density, and -0.5 otherwise."""
    containers = [
        block.context.element.parent or block.context.element for block in blocks
    ]
    container_scores = Counter()
    for container, n_words in zip(containers, word_counts):
        container_scores[container] += n_words
        container_scores[container.parent or container] += n_words / 2
    if headline_index is not None:
        prose_indices = (
            i
            for i in range(headline_index, len(blocks))
            if blocks[i].is_prose and word_counts[i]
        )
        container_scores[
            containers[next(prose_indices, headline_index)]
        ] *= HEADLINE_WEIGHT

    placement_by_element = {None: -0.5} | {
        element: 0.5 for element, _ in container_scores.most_common(1)
    }
    for block in blocks:
        ancestors = [block.context.element]
        while ancestors[-1] not in placement_by_element:
            ancestors.append(ancestors[-1].parent)
        placement_by_element |= dict.fromkeys(
            ancestors, placement_by_element[ancestors[-1]]
        )
    return [
        0.5 if i == headline_index else placement_by_element[block.context.element]
        for i, block in enumerate(blocks)
    ]
