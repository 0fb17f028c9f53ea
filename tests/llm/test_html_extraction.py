import re
from html import unescape

import pytest
from pyspark.sql.functions import lit

from foldwise.llm.html_blocks import split_blocks
from foldwise.llm.html_extraction import MainTextExtractor
from foldwise.llm.html_features import FEATURES, block_features
from foldwise.llm.labelled_pages import generate_labelled_pages
from foldwise.runtime import create_small_df

# Synthetic pages with layouts that are not in the decision tree's training data.
ARTICLE_TEXT = (
    "The river rose for three days before the town moved its market up the hill. " * 3
    + "Nobody minded."
)
COMMENT_TEXT = "What a story, I remember when my own street was flooded and we all had to leave for a week or two."
MENU = "".join(
    f'<li><a href="/{name}/">{name}</a></li>'
    for name in ("Home", "News", "Sport", "About us")
)
PAGES = {
    f"""<!DOCTYPE html><html><head><title>Flood</title><script>let end = "</p>";</script><style>p {{}}</style></head>
    <body class="has-sidebar"><nav><ul>{MENU}</ul></nav><!-- <p>old</p> --><div class="ad">{COMMENT_TEXT}</div>
    <article><h1>Fish &amp; chips</h1><p><b>{ARTICLE_TEXT}<br><p>Yes.<p title="a > b">It&#39;s  <i>o</i>ver\n now, 1 < 2
    <span hidden>secret</span><button>Like</button></article><section class="readerComments"><p>{COMMENT_TEXT}</p></section>
    <footer>&copy; {COMMENT_TEXT}""": f"Fish & chips\n{ARTICLE_TEXT}\nYes.\nIt's over now, 1 < 2",
    f"""<form><HEADER><h1>The Daily</h1></HEADER><MAIN><h2>Flood</h2><p>{ARTICLE_TEXT}</p><aside>{COMMENT_TEXT}</aside>
    <ol><li>Sandbags</li><li>Boats</li></ol></MAIN></form><div>{COMMENT_TEXT}</div>""": f"Flood\n{ARTICLE_TEXT}\nSandbags\nBoats",
    f"""<ul>{MENU}</ul><h1>A wet week</h1><p>{ARTICLE_TEXT}</p><p>See <a href=x>the map</a> for all the streets hit.</p>
    <div>{ARTICLE_TEXT}</div><ul>{MENU}</ul><div>Imprint</div>""": (
        f"A wet week\n{ARTICLE_TEXT}\nSee the map for all the streets hit.\n{ARTICLE_TEXT}"
    ),
    f"""<div class=x1><p>{COMMENT_TEXT}</p></div><div class=x2><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>Yes.</p><p>{ARTICLE_TEXT}</p></div>
    <div class=x3><div><p>{COMMENT_TEXT}</p></div><div><p>{COMMENT_TEXT}</p></div></div>""": f"Flood\n{ARTICLE_TEXT}\nYes.\n{ARTICLE_TEXT}",
    "<article>" + f"<div><p>{ARTICLE_TEXT}" * 5000: "\n".join([ARTICLE_TEXT] * 5000),
    f"<ul>{MENU}</ul>": "",
    "</p></div><script>never closed <p>text": "",
    "": "",
    None: "",
}
HEADLINE = "Town moves its market up the hill"
BODY = f"<h1>{HEADLINE}</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p>"
TEXT = f"{HEADLINE}\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}"
TITLE = f"<title>{HEADLINE} | The Daily</title>"
REMARKS = f"<p>{COMMENT_TEXT}</p>" * 9
UNSPACED_TEXT = "河水连续上涨了三天，小镇把集市搬到了山上。" * 4
MISLEADING_PAGES = {
    "form around the page": (
        f"<form><nav>{MENU}</nav><article>{BODY}</article><p>{COMMENT_TEXT}</p></form>",
        TEXT,
    ),
    "layout named after its sidebar": (
        f"<div class=sidebar-layout><div>{BODY}</div><div class=sidebar>{REMARKS}</div></div>",
        TEXT,
    ),
    "article made of widgets": (
        f"<article><h1>{HEADLINE}</h1>{f'<div class=widget><p>{ARTICLE_TEXT}</p></div>' * 2}</article>",
        TEXT,
    ),
    "article named after its comments": (
        f"<article class='post comments-open'>{BODY}</article>",
        TEXT,
    ),
    "sidebar that outweighs the article": (
        f"<main><p>Closed today.</p></main><div class=sidebar><h1>About</h1>{REMARKS}</div>",
        "Closed today.",
    ),
    "nothing but a form": (f"<form><h2>Subscribe</h2><p>{COMMENT_TEXT}</p></form>", ""),
    "comments as inner articles": (
        f"<article>{BODY}<article>{REMARKS}</article></article>",
        TEXT,
    ),
    "comments under a bare heading": (
        f"<div>{BODY}<h3>9 comments</h3><h4>Ann</h4>{REMARKS}</div>",
        TEXT,
    ),
    "count of comments under the headline": (
        f"<article><h1>{HEADLINE}</h1><h4>9 comments</h4><p>{ARTICLE_TEXT}</p></article>",
        f"{HEADLINE}\n9 comments\n{ARTICLE_TEXT}",
    ),
    "unmarked comments that outweigh the article": (
        f"{TITLE}<div>{BODY}</div><div>{REMARKS}</div>",
        TEXT,
    ),
    "linked headline apart from its text": (
        f"{TITLE}<ul>{MENU}</ul><div><h2><a href=/>{HEADLINE}</a></h2></div><div><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p></div>",
        TEXT,
    ),
    "advert within a line": (
        f"<article><p>{ARTICLE_TEXT} <span class=ad>Buy boots!</span></p></article>",
        ARTICLE_TEXT,
    ),
    "script without spaces": (
        f"<ul>{MENU}</ul><div><p>{UNSPACED_TEXT}<a href=x>地图</a>{UNSPACED_TEXT}</p></div><div>版权所有</div>",
        f"{UNSPACED_TEXT}地图{UNSPACED_TEXT}",
    ),
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.train(generate_labelled_pages(spark))


def test_block_features_include_neighbouring_blocks():
    blocks = split_blocks(
        "<nav><a>one two</a></nav><article><p>a b <a>c</a> d</p><h2>end</h2></article>"
    )
    assert dict(zip(FEATURES, block_features(blocks)[1], strict=True)) == {
        "words": 4,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
        "is_heading": False,
        "is_prose": True,
        "in_furniture": False,
        "placement": 1,
        "next_placement": 1,
    }


def test_handles_unseen_malformed_and_duplicate_pages(spark, extractor):
    pages = create_small_df(
        spark, [(None, html) for html in [*PAGES] * 2], "url string, html string"
    )
    extracted = extractor.extract(pages.withColumn("text", lit("replaced"))).collect()
    assert [row.text for row in extracted] == [*PAGES.values()] * 2
    assert extractor.extract(pages.limit(0)).collect() == []


def test_extracts_main_text_despite_misleading_markup(spark, extractor):
    rows = [(name, html) for name, (html, _) in MISLEADING_PAGES.items()]
    extracted = extractor.extract(
        create_small_df(spark, rows, "name string, html string")
    )
    assert dict(extracted.drop("html").collect()) == {
        name: text for name, (_, text) in MISLEADING_PAGES.items()
    }


def test_extracts_article_element_from_sample_pages(spark, extractor, test_data):
    pages = extractor.extract(
        spark.read.parquet(str(test_data / "sf0.1" / "pages.parquet"))
    ).collect()
    assert pages
    for page in pages:
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", part.replace("<br>", " "))).split())
            for part in parts
        )
        assert page.text == "\n".join(filter(None, lines))


def test_extractor_learns_from_custom_labels(spark):
    html = f"<ul>{MENU}</ul><p>{ARTICLE_TEXT}</p><p>{COMMENT_TEXT}</p>"
    menu_labelled_df = create_small_df(
        spark, [(html, "Home\nNews\nSport\nAbout us")], "html string, main_text string"
    )
    assert (
        MainTextExtractor.train(menu_labelled_df).extract(menu_labelled_df).first().text
        == "Home\nNews\nSport\nAbout us"
    )
