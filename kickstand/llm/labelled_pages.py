"""Synthetic labelled pages used as the default training set for the block classifier.

The classifier uses counts and structure rather than wording, so the pages are common layouts
filled with two dummy words: ``main`` for the article and ``other`` for everything else. In a
layout, ``[paragraph 1-8]`` expands to between one and eight randomly chosen fragments of that type.
This varies each fragment's neighbours and keeps the tree from overfitting to one block order.
"""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from kickstand.operators.frames import create_small_dataframe

PAGES_PER_LAYOUT = 40

FRAGMENT_TEMPLATES = {
    "main": ["main"],
    "other": ["other"],
    "menu_item": ["<li><a href=/>[other 1-6]</a></li>"],
    "comment": ["<div>[other 1-6]</div><p>[other 1-200]</p>"],
    "paragraph": [
        "<p>[main 20-200]</p>",
        "<p>[main 12-60] <a href=/>[main 1-5]</a> [main 8-60]</p>",
        "<p>[main 1-20]</p><p>[main 20-200]</p>",
        "<h2>[main 1-8]</h2><p>[main 20-200]</p>",
    ],
    "bare_paragraph": [
        "<div>[main 24-200]</div>",
        "<div>[main 12-60] <a href=/>[main 1-5]</a> [main 12-60]</div>",
        "<div>[main 24-200]</div><div>[main 1-20]</div><div>[main 24-200]</div>",
    ],
    "article_part": [
        "<h1>[main 1-14]</h1>",
        "<p>[main 1-200]</p>",
        "<p>[main 1-40] <a href=/>[main 1-6]</a> [main 1-30]</p>",
        "<div>[main 1-200]</div>",
        "<ul><li>[main 1-12]</li><li>[main 1-30]</li></ul>",
        "<blockquote>[main 2-40]</blockquote>",
        "[links 1-1]<p>[main 1-200]</p>",
    ],
    "links": [
        "<ul>[menu_item 2-5]</ul>",
        "<div><a href=/>[other 1-3]</a> | <a href=/>[other 2-30]</a></div>",
    ],
    "clutter": [
        "[links 1-1]",
        "<div>[other 1-18]</div>[links 1-1]",
        "<h3>[other 1-3]</h3>[links 1-1]",
        "<p><a href=/>[other 4-12]</a> [other 1-3]</p>",
    ],
    "small_print": ["<div>[other 2-18]</div>", "<p>[other 2-16]</p>"],
    "stray_text": ["<div>[other 1-200]</div>", "[comment 1-2]", "[clutter 1-1]"],
    "furniture": [
        "<nav>[links 1-1]</nav>",
        "<aside><h3>[other 1-4]</h3><p>[other 3-200]</p></aside>",
        "<footer>[other 2-200]</footer>",
        "<form><p>[other 1-60]</p></form>",
        "<div class=masthead><h1>[other 1-5]</h1></div>",
        "<div class=advert>[other 1-200]</div>",
        "<div class=cookie-notice><p>[other 5-120]</p></div>",
        "<section id=comments>[comment 1-3]</section>",
    ],
}

LAYOUTS = {
    "everything is marked": "[furniture 0-3]<article>[article_part 1-12]</article>[furniture 0-3]",
    "furniture inside the article": (
        "<main>[furniture 0-1][article_part 1-6][furniture 1-2][article_part 0-6][links 0-2]</main>"
    ),
    "only the article is marked": (
        "[stray_text 0-3]<div class=post>[article_part 1-12]</div>[stray_text 0-3]"
    ),
    "only the furniture is marked": "[furniture 0-3]<div>[paragraph 1-8]</div>[furniture 0-3]",
    "plain paragraphs": "[clutter 0-3][paragraph 1-8][clutter 1-3][small_print 0-2]",
    "a title below the menu": (
        "[clutter 1-2]<h1>[main 1-14]</h1>[paragraph 1-6][clutter 1-2][small_print 0-1]"
    ),
    "layout table": (
        "<table><td>[clutter 1-3]<td>[bare_paragraph 1-5]<td>[links 1-2]</table>[small_print 0-2]"
    ),
}

_PLACEHOLDER = re.compile(r"\[(\w+) (\d+)-(\d+)\]")


def generate_labelled_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate ``html`` and ``main_text`` rows for each layout, deterministically from ``seed``."""
    rng = Random(seed)

    def expand(placeholder: re.Match) -> str:
        # Sample counts log-uniformly, so that short blocks are as common as long ones.
        low = int(placeholder[2]) + 1
        high = int(placeholder[3]) + 2
        count = int(low * (high / low) ** rng.random()) - 1
        return _PLACEHOLDER.sub(
            expand, " ".join(rng.choices(FRAGMENT_TEMPLATES[placeholder[1]], k=count))
        )

    pages = [
        _PLACEHOLDER.sub(expand, layout)
        for layout in [*LAYOUTS.values()] * PAGES_PER_LAYOUT
    ]
    rows = [(html, " ".join(re.findall(r"(?<![</])\bmain\b", html))) for html in pages]
    return create_small_dataframe(spark, rows, "html string, main_text string")
