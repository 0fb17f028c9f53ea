"""A small training dataset for the block classifier, built from hand-written and hand-labelled common page layouts.

The classifier uses counts and markup rather than the words themselves, so a layout specifies only text lengths:
`{+40}` is forty words of article text, and `{-3}` is three words of boilerplate.
"""

import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from foldwise.runtime import create_small_df

_NAV_LINKS = "<ul><li><a>{-1}</a><li><a>{-2}</a><li><a>{-1}</a><li><a>{-3}</a></ul>"
_TEASERS = "<h3>{-2}</h3><ul><li><a>{-7}</a><li><a>{-9}</a> {-2}<li><a>{-6}</a></ul>"
_COMMENTS = "<h3>{-2}</h3><div><b>{-2}</b><p>{-35}</p></div><div><h4>{-2}</h4><p>{-70}</p><p>{-6}</p></div>"
_HEADLINES = "<h3><a>{-6}</a></h3><p>{-22}</p><h3><a>{-8}</a></h3>"

ARTICLES = (
    "<h1>{+7}</h1><p>{+45}</p><p>{+25} <a>{+3}</a> {+12}</p><p>{+4}</p><h2>{+3}</h2><p>{+80}</p><p>{+14}</p>",
    "<h1>{+1}</h1><p>{+1}</p><p>{+2}</p><div>{+30}</div><ul><li>{+2}<li>{+9}<li><a>{+2}</a> {+2}</ul><pre>{+5}</pre>"
    "<blockquote>{+18}</blockquote><table><tr><th>{+1}<td>{+2}</table><p>{+120}</p><h3>{+1}</h3><p>{+1}</p>",
    "<p>{+90}</p><div>{+65}</div><p>{+6} <a>{+5}</a></p><p>{+3}</p>",
    "<h1>{+22}</h1><p>{+160}</p>",
)
# Page templates, with @ as the placeholder for the article.
LAYOUTS = (
    f"<header><h1>{{-2}}</h1><p>{{-8}}</p></header><nav>{_NAV_LINKS}</nav><article>@</article>"
    f"<aside><p>{{-40}}</p>{_TEASERS}</aside><footer><p>{{-30}}</p></footer>",
    "<div class=cookie-notice><p>{-32}</p></div><main><div>{-5}</div><article>@<div class=advert>{-20}</div>"
    f"<p>{{+33}}</p><section id=comments>{_COMMENTS}</section></article></main>",
    f"<div>{_NAV_LINKS}</div><div>{{-24}}</div><div class=post>@<div class=share><a>{{-1}}</a></div></div>"
    "<div><h2>{-3}</h2><p>{-45}</p><p>{-12}</p></div><form><label>{-3}</label><p>{-15}</p></form><p>{-9}</p>",
    f"<div id=menu>{_NAV_LINKS}</div><div id=content>@<div class=related>{_HEADLINES}</div></div>"
    f"<div id=sidebar>{_TEASERS}<p>{{-50}}</p></div><div id=footer>{{-12}}</div>",
    f"<header><h1><a>{{-2}}</a></h1></header><article><header><h1><a>{{+6}}</a></h1></header>@{_NAV_LINKS}</article>"
    f"<div>{_HEADLINES}</div><div>{{-60}}</div>",
    "<div class=ad>{-14}</div><article>@</article><footer>{-25}</footer>",
    f"<main>@</main><nav>{_NAV_LINKS}</nav>",
    "<header><h1>{-2}</h1></header><main>@</main>",
    "<h2>{-1}</h2><article>@</article><p>{-7}</p>",
    "<article>@</article>",
    f"<div><p>{{-28}}</p></div><div>{_NAV_LINKS}</div><div>@</div><div>{_COMMENTS}</div><div><p>{{-16}}</p></div>",
    f"<div>{{-4}}</div><div><div>@</div><div><p>{{-36}}</p>{_TEASERS}</div></div><div>{{-20}}</div>",
    f"<div>{_NAV_LINKS}</div><div><h1>{{+8}}</h1><div>@</div></div><div><h2>{{-1}}</h2><div><p>{{-25}}</p></div></div>",
    f"<table><tr><td>{_NAV_LINKS}<td>@<tr><td><a>{{-2}}</a> {{-1}} <a>{{-2}}</a><tr><td>{{-5}}</table>",
    f"<div>{{-3}}</div>{_NAV_LINKS}@{_NAV_LINKS}<div>{{-2}}</div>",
    "@",
)
# Every combination of layout and article is rendered with its text lengths scaled by each of these factors.
LENGTH_SCALES = (0.4, 1, 2.5)

_PLACEHOLDER = re.compile(r"\{([+-])(\d+)\}")


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Render the layouts as rows of `html` and the expected `main_text`."""
    combinations = product(LAYOUTS, ARTICLES, LENGTH_SCALES)
    pages = (
        _render_layout(layout.replace("@", article), scale)
        for layout, article, scale in combinations
    )
    # Every article block repeats the same filler word, so the longest possible run contains each as a substring.
    rows = [(html, " ".join(["story"] * html.count("story"))) for html in pages]
    return create_small_df(spark, rows, "html string, main_text string")


def _render_layout(layout: str, scale: float) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return " ".join(
            ["story" if match[1] == "+" else "other"]
            * max(round(int(match[2]) * scale), 1)
        )

    return _PLACEHOLDER.sub(fill_placeholder, layout)
