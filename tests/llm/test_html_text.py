"""Tests for HTML main text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re

import pyarrow.parquet as pq
import pytest

from meterlake.llm import jobs
from meterlake.llm.html_text import main_text
from tests.feeds import collect_sorted
from tests.llm.corpus import make_input_df, random_text

ONE, TWO, OTHER = (random_text(60, seed) for seed in range(3))
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f'<li><a href="/{n}">{random_text(30, n)}</a>' for n in range(10, 20))
BOILERPLATE = (
    f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><aside><p>{OTHER}</p></aside>"
    f'<div class="cookie-notice">{OTHER}</div><div id="topAd">{OTHER}</div>'
    f"<form><p>{OTHER}</p><button>Go</button></form><footer>{OTHER}</footer>"
    f'<section id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section>'
)

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only furniture": (BOILERPLATE, []),
    "only links": (f"<ul>{LINKS}</ul>", []),
    "plain text": ("just  words", ["just words"]),
    "furniture around": (f"{BOILERPLATE}<div>{BODY}</div>{BOILERPLATE}", [ONE, TWO]),
    "furniture inside": (
        f'<article><p>{ONE}<div class="ad">x</div><aside>y</aside><p>{TWO}</article>',
        [ONE, TWO],
    ),
    "unmarked menu and notice": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights kept</div>",
        [ONE, TWO],
    ),
    "siblings": (
        f"<h1>Title</h1><div><p>{ONE}</p></div><div><a href=/>Up</a></div><div>{BODY}</div>",
        ["Title", ONE, ONE, TWO],
    ),
    "short blocks": (
        "<article><header><h1>T</h1></header><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e"
        "</table><p><a href=/>link</a></p>f<br>g<br> <br>h</article>",
        ["T", "a", "b", "c", "d", "e", "link", "f g", "h"],
    ),
    "references and space": (
        "<p> caf&eacute;\n\t&amp;amp; &#x1F600; <b>bo</b>ld &lt;p&gt; 1 < 2 </p>",
        ["café &amp; 😀 bold <p> 1 < 2"],
    ),
    "unseen": (
        '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c</p> -->'
        '<p>seen<span hidden>h</span><i style="display: none">n</i></p><![if x]><![odd]>',
        ["seen"],
    ),
    "wrappers that look like furniture": (
        f'<form><div class="has-sidebar"><h1>Title</h1>{BODY}</div></form>',
        ["Title", ONE, TWO],
    ),
    "tie": (
        f"<div><article><p>{ONE}</article><a href=/>x</a></div>"
        f"<div><article><p>{ONE.upper()}</article><a href=/>x</a></div>",
        [ONE],
    ),
    "unclosed and stray tags": (
        f"</div><p><b>{ONE}<br><p>{TWO}</i></b><a hre",
        [ONE, TWO],
    ),
    "very deep": ("<div>" * 30_000 + ONE, [ONE]),
    "very long": (f"<article>{BODY * 3000}</article>", [ONE, TWO] * 3000),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages_df = make_input_df(
        spark, "pages", [(None, name, page) for name, (page, _) in CASES.items()]
    )
    return dict(collect_sorted(pages_df.select("url", main_text("html"))))


@pytest.mark.parametrize("name", CASES)
def test_extracts_full_article_without_boilerplate(extracted, name):
    assert extracted[name] == "\n".join(CASES[name][1])


def test_sample_page_text_matches_article_element(spark, data_dir):
    expected = []
    for page in pq.read_table(data_dir / "sf0.01" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(
        jobs.page_main_texts(spark, str(data_dir / "sf0.01"))
    ) == sorted(expected)
