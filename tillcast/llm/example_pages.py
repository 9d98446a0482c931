"""Synthetic labelled pages used as the default training set for the main-text decision tree.

Hand-labelled HTML fragments are filled with placeholder words and assembled into pages in several layouts. Semantic
markup is often stripped, and articles are often given class names or ids that suggest boilerplate, so the tree has to
rely on the word and link features of each block and its neighbours.
"""

from __future__ import annotations

import re
from collections import defaultdict
from importlib.resources import files
from itertools import count as numbers
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.literals import create_small_df

DEFAULT_PAGE_COUNT = 1_500
# Layouts in which the article has its own container. ``name`` is the placeholder for a misleading class or id.
NESTED_LAYOUTS = [
    "{top}<article{name}>{title}{body}</article>{bottom}",
    "{top}<article{name}>{title}{body}</article>{bottom}",
    "{top}<main><article><header>{title}</header><div{name}>{body}</div></article>{bottom}</main>",
    "{top}<main>{title}{body}</main>{bottom}",
    "{top}<div{name}>{title}{body}</div>{bottom}",
    "<table><tr><td>{top}</td><td>{title}{body}</td><td>{bottom}</td></tr></table>",
    "{top}<div>{title}<div{name}>{body}</div></div>{bottom}",
    "{top}<div>{title}{sections}</div>{bottom}",
    "{top}<div>{title}</div><div>{body}</div>{bottom}",
]
FLAT_LAYOUTS = [
    "{top}{title}{body}{bottom}",
    "{title}{body}",
    "<article>{title}{body}</article>",
]
PAGE_WRAPPERS = [
    "{}",
    "<div>{}</div>",
    "<form>{}</form>",
    '<div class="with-sidebar">{}</div>',
]
MISLEADING_NAMES = [
    ' class="ad-free"',
    ' class="post category-social"',
    ' id="left-of-sidebar"',
]
NON_SEMANTIC_RATES = [0, 0.5, 1, 1]


def _strip_semantic_markup(fragment: str) -> str:
    """Remove ``class``, ``id`` and ``role`` attributes and replace semantic tags with ``div``."""
    without_attrs = re.sub(r' (class|id|role)="[^"]*"', "", fragment)
    return re.sub(r"(</?)(nav|aside|header|footer|article)\b", r"\1div", without_attrs)


def _extract_block_texts(content: str) -> list[str]:
    """Extract the text of each block from content fragments, whose markup is simple enough not to need a parser."""
    parts = re.split(
        "<[^>]*>", re.sub(r"</?[ab]\b[^>]*>", "", content).replace("<br>", " ")
    )
    return [text for part in parts if (text := " ".join(part.split()))]


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        fragments_text = (
            files(__package__)
            .joinpath("data/labelled_fragments.txt")
            .read_text(encoding="utf-8")
        )
        self._random = Random(seed)
        self._serials = numbers()
        self._fragments = defaultdict(list)
        for kind, fragment in re.findall(
            r"^(\w+) +(.+)$", fragments_text, re.MULTILINE
        ):
            self._fragments[kind].append(fragment)

    def _filled(self, fragment: str) -> str:
        """Expand the fragment's repeat and word placeholders. Each run of words starts with a unique serial number."""

        def sample_count(match: re.Match) -> int:
            return self._random.randint(int(match["least"]), int(match["most"]))

        range_pattern = r"(?P<least>\d+)-(?P<most>\d+)"
        expanded = re.sub(
            rf"\[(.*?)\]{range_pattern}",
            lambda match: match[1] * sample_count(match),
            fragment,
        )
        return re.sub(
            rf"{{{range_pattern}}}",
            lambda match: f"{next(self._serials):x}"
            + " word" * (sample_count(match) - 1),
            expanded,
        )

    def _draw(
        self, kind: str, min_count: int, max_count: int, strip_rate: float = 0
    ) -> list[str]:
        sampled = map(
            self._filled,
            self._random.choices(
                self._fragments[kind], k=self._random.randint(min_count, max_count)
            ),
        )
        return [
            (
                _strip_semantic_markup(fragment)
                if self._random.random() < strip_rate
                else fragment
            )
            for fragment in sampled
        ]

    def page(self) -> dict:
        """Generate one page as a dict with ``html`` and ``content`` keys."""
        rng, sample = self._random, self._draw
        strip_rate = rng.choice(NON_SEMANTIC_RATES)
        layout = rng.choice(NESTED_LAYOUTS + FLAT_LAYOUTS)
        top = sample("menu", 1, 1, strip_rate) + sample("top", 0, 2, strip_rate)
        rng.shuffle(top)
        if rng.random() < 0.03:
            return {
                "html": "".join(sample("menu", 1, 1) + sample("links", 0, 1)),
                "content": [],
            }

        heading_tag = rng.choice(["h1"] * 20 + ["h2"] * 9 + [None])
        title = (
            self._filled(
                f"<{heading_tag}>{{1-14}}{rng.choice(['', '.'])}</{heading_tag}>"
            )
            if heading_tag
            else ""
        )
        is_stub = (
            heading_tag == "h1" and "<article{name}>" in layout and rng.random() < 0.5
        )
        parts = (
            sample("brief", 1, 1)
            if is_stub
            else sample("prose", 1, 4) + sample("brief", 0, 2)
        )
        rng.shuffle(parts)
        for lead_in in sample("lead_in", 0, 2 if heading_tag and not is_stub else 0):
            parts.insert(rng.randint(1, len(parts)), lead_in + sample("prose", 1, 1)[0])
        content = _extract_block_texts(title + "".join(parts))

        for inset in (
            sample("inset", 0, 1) + sample("links", 0, 1, strip_rate)
            if rng.random() < 0.6
            else []
        ):
            parts.insert(rng.choice([len(parts), rng.randint(0, len(parts))]), inset)
        parts += sample("comments", 1, 1) if rng.random() < 0.1 and heading_tag else []
        sections = "".join(
            f"<div>{''.join(parts[start : start + 2])}</div>"
            for start in range(0, len(parts), 2)
        )
        # In flat layouts nothing marks the end of the article, so stripped comments would be indistinguishable from it.
        comments = sample(
            "comments", 0, 1, strip_rate if layout in NESTED_LAYOUTS else 0
        )
        bottom = "".join(
            comments
            + sample("after", 0, 2, strip_rate)
            + sample("footer", 0, 1, strip_rate)
        )
        misleading_attr = rng.choice(MISLEADING_NAMES) if rng.random() < 0.3 else ""
        slots = dict(
            top="".join(top),
            title=title,
            body="".join(parts),
            sections=sections,
            bottom=bottom,
            name=misleading_attr,
        )
        markup = rng.choice(PAGE_WRAPPERS).format(layout.format(**slots))
        return {
            "html": (
                re.sub(r"(</?)p\b", r"\1div", markup) if rng.random() < 0.08 else markup
            ),
            "content": content,
        }


def generate_example_pages(
    spark: SparkSession, num_pages: int = DEFAULT_PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate pages from ``data/labelled_fragments.txt``, each with its ``html`` and main ``content`` block texts."""
    generator = _PageGenerator(seed)
    return create_small_df(
        spark,
        [generator.page() for _ in range(num_pages)],
        "html string, content array<string>",
    ).coalesce(1)
