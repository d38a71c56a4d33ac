"""Feature extraction for HTML leaf blocks, based on their ancestors, text and position relative to the main content."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

from tillguard.llm.html_blocks import HEADINGS, Block, Element, Page

# The landmark (page region) usually indicated by each tag and by each word in a class, id or role.
LANDMARK_TAGS = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "dialog": "notice",
    "article": "article",
    "main": "main",
}
LANDMARK_WORDS = {
    "comments": "comment comments commentlist discussion disqus feedback replies reply respond responses reviews",
    "advert": "ad ads adsense adslot advert advertisement advertising adverts promo promoted sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe subscription",
    "extras": "byline meta popular recommended related share sharing social tags teaser trending",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar topnav",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner head header logo masthead top topbar",
    "article": "article entry post story",
    "main": "content main primary",
}
CONTENT_LANDMARKS = ("article", "main")
# Tags that structure text within an article and are not treated as containers.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
# Relations between consecutive blocks; the model has transition weights for each.
SAME_CONTAINER, NEARBY, APART = range(3)

_KINDS_BY_WORD = {
    word: kind for kind, words in LANDMARK_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_BOILERPLATE_PHRASE = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of|sign up|log in|subscribe|advertisement|sponsored|share this"
    r"|read more|leave a (?:reply|comment)|comments?:?$|(?:says|wrote):|\bago$"
)


class Ancestry(NamedTuple):
    """An element's ancestor features (``marks``), its ``nearest`` landmark, and the resulting page ``zone``."""

    marks: frozenset[str] = frozenset()
    nearest: str = "none"
    zone: str = "plain"


def compute_ancestries(page: Page) -> dict[Element, Ancestry]:
    """Map each element to its ancestry, which includes the element itself."""
    wrappers = _find_wrappers(page)
    ancestries: dict[Element | None, Ancestry] = {None: Ancestry()}
    for element in page.elements:
        marks, nearest, zone = ancestries[element.parent]
        kind = _classify_landmark(element)
        if element in wrappers and kind not in CONTENT_LANDMARKS:
            ancestries[element] = ancestries[element.parent]
            continue
        if kind == "header" and zone in CONTENT_LANDMARKS:
            kind = "heading"
        elif element.tag == "article" and "in:article" in marks:
            kind = "comments"
        if kind:
            marks, nearest = marks | {f"under:{kind}"}, kind
            if kind not in (*CONTENT_LANDMARKS, "heading"):
                zone = "aside"
            elif zone in ("plain", "main") and kind != "heading":
                zone = kind
        ancestries[element] = Ancestry(marks | {f"in:{element.tag}"}, nearest, zone)
    return ancestries


def extract_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and its relation to the previous block."""
    if not page.blocks:
        return [], []
    ancestries = compute_ancestries(page)
    container_by_element: dict[Element, Element] = {}
    for element in page.elements:
        container_by_element[element] = (
            container_by_element[element.parent]
            if element.tag in TEXT_TAGS
            else element
        )
    containers = [_find_container(block, container_by_element) for block in page.blocks]
    zones = [ancestries[block.element].zone for block in page.blocks]
    content_zone = _select_content_zone(page.blocks, zones)

    prose_chars, link_chars = Counter(), Counter()
    for block, container in zip(page.blocks, containers):
        prose_chars[container] += len(block.text) * (1 - block.link_share)
        link_chars[container] += len(block.text) * block.link_share
    largest_container = max(
        (c for c, zone in zip(containers, zones) if zone == content_zone),
        key=prose_chars.get,
        default=None,
    )
    h1_indices = [
        i
        for i, block in enumerate(page.blocks)
        if block.element.tag == "h1" and zones[i] != "aside"
    ]
    headline_idx = max(
        h1_indices,
        key=lambda i: (zones[i] == content_zone, prose_chars[containers[i]]),
        default=None,
    )
    content_depths = _depths_below(page, largest_container)
    headline_depths = _depths_below(
        page, None if headline_idx is None else containers[headline_idx]
    )

    features = []
    for i, (block, container) in enumerate(zip(page.blocks, containers)):
        marks, nearest, zone = ancestries[block.element]
        zone_label = zone if zone in ("aside", content_zone) else "outside"
        position = (
            "none"
            if headline_idx is None
            else "before" if i < headline_idx else "after"
        )
        block_features = [
            *_extract_text_features(block),
            f"headline:{position}:{headline_depths.get(container)}",
            f"fullest:{content_depths.get(container)}:{headline_idx is None}",
            f"home_prose:{int(prose_chars[container]).bit_length() // 2}",
            f"home_links:{int(4 * link_chars[container] / (link_chars[container] + prose_chars[container]))}",
        ]
        region_features = [
            f"standing:{zone_label}",
            f"nearest:{nearest}",
            f"nearest:{nearest}:{block.element.tag in HEADINGS}",
        ]
        features.append(
            [
                *marks,
                *region_features,
                *(f"{zone_label}:{feature}" for feature in block_features),
            ]
        )
    return features, [
        APART,
        *(_classify_relation(first, second) for first, second in pairwise(containers)),
    ]


def _select_content_zone(blocks: list[Block], zones: list[str]) -> str:
    """Return the most specific zone with a headline or enough non-link text. Teasers have neither."""
    prose_chars, headline_zones = Counter(), set()
    for block, zone in zip(blocks, zones):
        prose_chars[zone] += len(block.text) * (1 - block.link_share)
        if block.element.tag == "h1":
            headline_zones.add(zone)
    threshold = (prose_chars.total() - prose_chars["aside"]) / 4
    return next(
        (
            zone
            for zone in CONTENT_LANDMARKS
            if zone in headline_zones or prose_chars[zone] > threshold
        ),
        "plain",
    )


def _classify_landmark(element: Element) -> str | None:
    tag_kind = LANDMARK_TAGS.get(element.tag)
    if not element.names or (element.tag in HEADINGS and element.parent.tag != "html"):
        return tag_kind
    kinds = {
        _KINDS_BY_WORD.get(word.lower())
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", element.names))
    }
    return next(
        (kind for kind in LANDMARK_WORDS if kind == tag_kind or kind in kinds), None
    )


def _find_wrappers(page: Page) -> set[Element]:
    """Find elements that wrap most of the page's text and contain an ``h1`` or ``main``, such as a page-wide form."""
    text_lengths = Counter()
    for block in page.blocks:
        text_lengths[block.element] += len(block.text)
    content_ancestors = set()
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
        if element in content_ancestors or element.tag in ("h1", "main"):
            content_ancestors.add(element.parent)
    candidates = (
        element
        for element in content_ancestors
        if element and element.tag in ("div", "form", "section")
    )
    return {
        element
        for element in candidates
        if text_lengths[element] > 0.7 * text_lengths[None]
    }


def _find_container(
    block: Block, container_by_element: dict[Element, Element]
) -> Element:
    """Return the element that contains the block and its sibling paragraphs."""
    return container_by_element[block.element.parent or block.element]


def _depths_below(page: Page, root: Element | None) -> dict[Element, int]:
    depths = {root: 0} if root else {}
    for element in page.elements:
        if element.parent in depths:
            depths[element] = min(2, depths[element.parent] + 1)
    return depths


def _extract_text_features(block: Block) -> list[str]:
    text = block.text
    return [
        f"tag:{block.element.tag}",
        f"words:{min(7, (text.count(' ') + 1).bit_length())}",
        f"links:{int(3.99 * block.link_share)}",
        f"stop:{text[-1] in '.!?…。'}",
        f"stock:{len(text) < 240 and _BOILERPLATE_PHRASE.search(text.lower()) is not None}",
    ]


def _classify_relation(first: Element, second: Element) -> int:
    if first is second:
        return SAME_CONTAINER
    return NEARBY if {first, first.parent} & {second, second.parent} else APART
