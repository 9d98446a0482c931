"""Segment an HTML page into flat text blocks and compute the shallow features used to classify them.

Malformed markup is tolerated: unclosed elements are closed with their parents, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Matches comments and raw-text elements first, then tags, then declarations. Written to avoid backtracking.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
ARTICLE_TAGS = frozenset(["article", "main"])
CONTAINER_TAGS = BOILERPLATE_TAGS | ARTICLE_TAGS | set("div section center td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = frozenset(
    "p li dt dd pre blockquote address figcaption caption summary legend th".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | TEXT_BLOCK_TAGS
    | set("ul ol dl table tr figure details fieldset hgroup hr".split())
)
IGNORED_TAGS = frozenset("button select svg template object canvas audio video".split())
TRACKED_TAGS = BLOCK_TAGS | IGNORED_TAGS | {"a", "span"}
# Maps a start tag to the elements it implicitly closes when they are at the top of the open-element stack.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
# Words in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adbox adsense advert adverts advertisement advertising aside banner breadcrumb breadcrumbs byline
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer
    gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Any of these words cancels a boilerplate name, because a value like ``article-body no-ads`` is ambiguous.
ARTICLE_NAMES = frozenset("article body content entry main story".split())
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Boilerplate hints from an element's class/id/role or its tag. These are decision tree inputs, not hard rules.
NAMED_FURNITURE, TAGGED_FURNITURE = 1, 2
# Thresholds for prose: the minimum number of non-link words and the maximum link density.
MIN_PROSE_WORDS = 10
MAX_PROSE_LINK_DENSITY = 0.5
# Number of blocks after a candidate title to search for prose.
TITLE_LOOKAHEAD = 4

BLOCK_FEATURES = [
    *["words", "link_density", "ends_sentence", "kind"],
    *["sibling_link_density", "words_since_title"],
    *["remoteness", "nested", "mark"],
]
# Ordinal encoding: 0 (default) for text directly in a container, 1 for items and cells, 2 for paragraphs, 3 for headings.
TAG_KIND_CODES = (
    dict.fromkeys(TEXT_BLOCK_TAGS | {"td"}, 1)
    | {"p": 2}
    | dict.fromkeys(HEADING_TAGS, 3)
)


@dataclass(eq=False)
class _Element:
    """An HTML element with its subtree totals. ``marks`` counts the boilerplate hints on it and its ancestors."""

    tag: str
    parent: _Element | None = None
    hidden: bool = False
    link: bool = False
    in_article: bool = False
    mark: int = 0
    marks: int = 0
    blocks: int = 0
    words: int = 0
    plain_words: float = 0.0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


class _TitlePath(NamedTuple):
    """The tree path from the title to an element: up to their lowest common ancestor, then down its child ``branch``.

    A *group* is an element that contains multiple blocks. ``remoteness`` is 0 if the common ancestor is the title's
    smallest group and starts with the title, 1 if it starts before the title, and 2 if it is a larger group. ``nested``
    is true if the downward path enters another group. ``mark`` is the strongest boilerplate hint on the downward path.
    """

    remoteness: int
    nested: bool = False
    branch: _Element | None = None
    mark: int = 0


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    element = _Element(tag, parent, in_article=parent.in_article or tag == "article")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    element.hidden = parent.hidden or is_hidden or tag in IGNORED_TAGS
    element.link = parent.link or (tag == "a" and "href" in attrs)
    if tag in BOILERPLATE_TAGS:
        element.mark = 0 if tag == "header" and parent.in_article else TAGGED_FURNITURE
    elif (
        attrs
        and tag in BLOCK_TAGS
        and tag not in HEADING_TAGS
        and tag not in ARTICLE_TAGS
    ):
        names = {
            word.lower()
            for key in ("class", "id", "role")
            for word in NAME_WORD_PATTERN.findall(attrs.get(key, ""))
        }
        element.mark = (
            NAMED_FURNITURE
            if names & BOILERPLATE_NAMES and not names & ARTICLE_NAMES
            else 0
        )
    element.marks = parent.marks + bool(element.mark)
    return element


def _segment_page(page: str) -> tuple[list[_Block], list[_Element]]:
    """Parse a page into its text blocks and its elements (parents first). Line breaks are treated as whitespace."""
    elements, blocks, text_runs, open_tags = (
        [current := _Element("page")],
        [],
        [],
        Counter(),
    )

    def flush_block() -> None:
        if words := "".join(text for text, _ in text_runs).split():
            link_chars = sum(
                len("".join(text.split()))
                for text, element in text_runs
                if element.link
            )
            block_element = text_runs[0][1]
            while block_element.parent and block_element.tag not in BLOCK_TAGS:
                block_element = block_element.parent
            text = " ".join(words)
            blocks.append(
                _Block(
                    text,
                    len(words),
                    link_chars / (len(text) - len(words) + 1),
                    block_element,
                )
            )
        text_runs.clear()

    def close_current_element() -> str:
        nonlocal current
        closed_tag, current = current.tag, current.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    position = 0
    for token in [*MARKUP_PATTERN.finditer(page), None]:
        start, stop = token.span() if token else (len(page), len(page))
        if start > position and not current.hidden:
            # Very long numeric character references exceed the ``int`` digit limit, so use a shorter out-of-range value.
            text_runs.append(
                (
                    html.unescape(
                        re.sub(r"&#\d{99,}", "&#9999999", page[position:start])
                    ),
                    current,
                )
            )
        position, tag = stop, (token and token["tag"] or "").lower()
        if text_runs and (token is None or (tag in BLOCK_TAGS and not current.hidden)):
            flush_block()
        if tag == "br" and text_runs:
            text_runs.append((" ", current))
        elif tag not in TRACKED_TAGS or tag == "hr":
            continue
        elif token["closing"]:
            while open_tags[tag] and close_current_element() != tag:
                pass
        elif not (tag in IGNORED_TAGS and token["attributes"].endswith("/")):
            tags_to_close = (
                {"p", *IMPLIED_END_TAGS.get(tag, ())}
                if tag in BLOCK_TAGS
                else {"a"} & {tag}
            )
            while current.tag in tags_to_close:
                close_current_element()
            elements.append(current := _open_element(tag, token["attributes"], current))
            open_tags[tag] += 1
    return blocks, elements


def _aggregate_subtree_sizes(blocks: list[_Block], elements: list[_Element]) -> None:
    for block in blocks:
        block.element.blocks += 1
        block.element.words += block.words
        block.element.plain_words += block.plain_words
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.words += element.words
        element.parent.plain_words += element.plain_words


def _find_title_index(blocks: list[_Block]) -> int:
    """Return the title's block index: the first highest-level heading followed by prose, or else the first prose block."""

    def sort_key(index: int) -> tuple:
        block = blocks[index]
        next_blocks = blocks[index + 1 : index + 1 + TITLE_LOOKAHEAD]
        element, is_title = block.element, False
        if element.tag in HEADING_TAGS:
            prose_counts = [
                other.plain_words
                for other in next_blocks
                if other.link_density <= MAX_PROSE_LINK_DENSITY
            ]
            precedes_links = (
                len(next_blocks) - len(prose_counts) > 1 and not element.in_article
            )
            is_title = sum(prose_counts) >= MIN_PROSE_WORDS * (1 + precedes_links) or (
                element.tag == "h1" and not precedes_links
            )
        is_candidate = is_title or block.plain_words >= MIN_PROSE_WORDS
        return (
            not is_candidate,
            element.marks,
            element.tag if is_title else "text",
            not element.in_article,
        )

    return min(range(len(blocks)), key=sort_key)


def _compute_title_paths(
    blocks: list[_Block], title_index: int, elements: list[_Element]
) -> dict[_Element, _TitlePath]:
    """Compute the path from the title to every element. Wrappers that add no blocks do not count as a step.

    Boilerplate hints on the title's ancestors are ignored. So is a name-based hint on an element that directly follows
    the title and contains most of the page's non-link words.
    """

    def iter_ancestors(element: _Element | None) -> Iterator[_Element]:
        while element:
            yield element
            element = element.parent

    title_ancestors = list(iter_ancestors(blocks[title_index].element))
    prev_ancestors = set(
        iter_ancestors(blocks[title_index - 1].element if title_index else None)
    )
    next_ancestors = {
        element
        for block in blocks[title_index + 1 : title_index + 2]
        for element in iter_ancestors(block.element)
    }
    half_page_words = elements[0].plain_words / 2
    min_group_size = next(
        (element.blocks for element in title_ancestors if element.blocks > 1), 1
    )
    paths = {
        element: _TitlePath(
            0
            if element.in_article
            else (
                2 if element.blocks > min_group_size else int(element in prev_ancestors)
            )
        )
        for element in title_ancestors
    }
    for element in elements:
        if element not in paths:
            remoteness, nested, branch, mark = paths[element.parent]
            nested |= element.tag in CONTAINER_TAGS and element.blocks > 1
            ignore_hint = (
                element.mark == NAMED_FURNITURE
                and element in next_ancestors
                and element.plain_words > half_page_words
            )
            paths[element] = _TitlePath(
                remoteness,
                nested,
                branch or element,
                max(mark, 0 if ignore_hint else element.mark),
            )
    return paths


def extract_blocks(page: str) -> list[tuple]:
    """Return one tuple per block: its text followed by its ``BLOCK_FEATURES`` values.

    ``link_density`` is the fraction of characters inside links, and *siblings* are the other blocks in the block's
    smallest group. ``words_since_title`` counts the non-link words without a boilerplate hint between the title and the
    start of the block's branch, and is -1 before the title. The last three features come from :class:`_TitlePath`.
    """
    blocks, elements = _segment_page(page.removeprefix("\ufeff"))
    if not blocks:
        return []
    _aggregate_subtree_sizes(blocks, elements)
    title_index = _find_title_index(blocks)
    root = elements[0]
    groups = {}
    paths = _compute_title_paths(blocks, title_index, elements)
    for element in elements:
        groups[element] = (
            element if element.blocks > 1 or element is root else groups[element.parent]
        )

    rows = []
    cumulative_words = 0.0
    words_at_branch = {}
    for index, block in enumerate(blocks):
        text, word_count, link_density, element = block
        (remoteness, nested, branch, mark), group = paths[element], groups[element]
        sibling_link_density = (
            group.words - group.plain_words - word_count * link_density
        ) / max(group.words - word_count, 1)
        local_features = (
            word_count,
            link_density,
            text.endswith((".", "?", "!", "。")),
            TAG_KIND_CODES.get(element.tag, 0),
        )
        words_since_title = (
            words_at_branch.setdefault(branch, cumulative_words)
            if index >= title_index
            else -1
        )
        path_features = remoteness, nested, mark
        rows.append(
            (
                text,
                *map(
                    float,
                    (
                        *local_features,
                        round(sibling_link_density, 6),
                        words_since_title,
                        *path_features,
                    ),
                ),
            )
        )
        if index > title_index and not mark:
            cumulative_words += block.plain_words
    return rows
