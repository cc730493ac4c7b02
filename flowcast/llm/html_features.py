"""Ancestor, text and layout features for the leaf blocks of a web page.

On pages with no article markup, the model relies on layout. Blocks are collected into *groups* of
siblings, ignoring elements that wrap a single block. The *core* is the most likely main content
group, and each block gets features for its own group and that group's position relative to the core.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

from flowcast.llm.html_blocks import ARTICLE, Block

# Phrases that indicate boilerplate, by page region.
BOILERPLATE_PHRASES = {
    "advert": [
        "advertisement",
        "sponsored",
        "buy now",
        "anzeige",
        "publicité",
        "publicidad",
    ],
    "comments": [
        "comments",
        "leave a reply",
        "kommentare",
        "commentaires",
        "comentarios",
    ],
    "footer": [
        "all rights reserved",
        "privacy policy",
        "terms of use",
        "impressum",
        "powered by",
    ],
    "form": ["sign in", "log in", "sign up", "your email", "password"],
    "notice": ["cookies", "subscribe", "newsletter", "enable javascript"],
    "sidebar": [
        "related",
        "read more",
        "most popular",
        "share this",
        "you may also like",
    ],
}
# Longer blocks containing one of these phrases are assumed to be content about that topic.
MAX_BOILERPLATE_CHARACTERS = 240
# Score multiplier for a group that starts with a title.
TITLE_BONUS = 8

_BOILERPLATE_PATTERN = re.compile(
    rf"\b(?:{'|'.join(p for phrases in BOILERPLATE_PHRASES.values() for p in phrases)})\b"
)
_EDITORIAL_TAGS = frozenset("blockquote figure h2 pre".split())


@dataclass
class _SiblingGroup:
    """Statistics for a group of sibling blocks spanning indices `first` to `last`."""

    first: int
    opening: str
    last: int = 0
    prose: float = 0
    link_blocks: int = 0
    tags: set[str] = field(default_factory=set)
    has_copyright: bool = False


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the names of the active ancestor, text and layout features for each block."""
    if not blocks:
        return []
    block_counts = Counter(
        ancestor for block in blocks for ancestor in set(block.element.lineage)
    )
    group_ids = [
        next((n for n in b.element.lineage if block_counts[n] > 1), 0) for b in blocks
    ]
    groups = _group_siblings(blocks, group_ids)
    core_id = _find_main_content_group(groups, group_ids)
    has_article = any(block.element.region == ARTICLE for block in blocks)

    features = []
    for index, (block, group_id) in enumerate(zip(blocks, group_ids)):
        text, element, link_density = block
        group = groups[group_id]
        side = "before" if index < groups[core_id].first else "after"
        position = (
            "core"
            if group_id == core_id
            else "inside" if core_id in element.lineage else side
        )
        n_wrappers = sum(
            block_counts[ancestor] == 1 for ancestor in element.lineage[:3]
        )
        prose_ratio_bucket = round(
            4 * min(1, group.prose / (groups[core_id].prose or 1))
        )
        spans_page = group.last - group.first + 1 == len(blocks) or block_counts[
            group_id
        ] == len(blocks)
        block_features = [
            *(f"in={tag}" for tag in sorted(element.ancestors)),
            f"block={element.block_tag}",
            f"block={element.block_tag},wrappers={n_wrappers},core={group_id == core_id}",
            f"words={min(text.count(' ').bit_length(), 6)}",
            f"links={round(2 * link_density)},among={min(group.link_blocks, 2)}",
            f"sentence={text[-1] in '.!?'}",
            f"stock={_is_boilerplate(text)}",
            f"copyright={'©' in text},in_group={group.has_copyright}",
            f"place={position},core_opens={groups[core_id].opening}",
            f"place={position},share={prose_ratio_bucket}",
            f"opens={group.opening},spans_page={spans_page}",
            f"editorial={not _EDITORIAL_TAGS.isdisjoint(group.tags)}",
            f"first={index == 0},last={index == len(blocks) - 1}",
        ]
        region = element.region or ("outside" if has_article else "unmarked")
        # Prefix the features so that blocks without region markup get separate weights.
        if region == "unmarked":
            block_features = [f"unmarked,{feature}" for feature in block_features]
        features.append([f"region={region}", *block_features])
    return features


def _is_boilerplate(text: str) -> bool:
    return (
        len(text) <= MAX_BOILERPLATE_CHARACTERS
        and _BOILERPLATE_PATTERN.search(text.lower()) is not None
    )


def _group_siblings(
    blocks: list[Block], group_ids: list[int]
) -> dict[int, _SiblingGroup]:
    groups: dict[int, _SiblingGroup] = {}
    for index, ((text, element, link_density), group_id) in enumerate(
        zip(blocks, group_ids)
    ):
        if group_id not in groups:
            is_title = element.block_tag == "h1"
            opening = (
                "title" if is_title else "stock" if _is_boilerplate(text) else "plain"
            )
            groups[group_id] = _SiblingGroup(index, opening)
        group = groups[group_id]
        group.last = index
        group.link_blocks += link_density > 0.5
        group.tags |= element.ancestors
        group.has_copyright |= "©" in text
        if element.region in (None, ARTICLE):
            group.prose += len(text) * (1 - link_density)
    return groups


def _find_main_content_group(
    groups: dict[int, _SiblingGroup], group_ids: list[int]
) -> int:
    """Return the id of the group with the highest weighted prose length.

    A leading title raises the score and leading boilerplate lowers it. A group interleaved with
    others is down-weighted because it is likely the page template, whose title is the site name.
    """
    group_sizes = Counter(group_ids)

    def score_group(group_id: int) -> float:
        group = groups[group_id]
        density = group_sizes[group_id] / (group.last - group.first + 1)
        multipliers = {
            "title": TITLE_BONUS * density**2,
            "plain": 1,
            "stock": 1 / TITLE_BONUS,
        }
        return group.prose * density * multipliers[group.opening]

    return max(groups, key=score_group)
