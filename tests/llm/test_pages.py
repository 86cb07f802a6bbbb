"""Main text and address rules of web pages."""

import itertools
import re
import time

import numpy as np
import pytest

from panelworks.llm import page_text, url_rules

# Invented pages: markup of several kinds around the same article.
ARTICLE = "<h1>Rain &amp; wind</h1><p>It rained on <b>Monday</b>,<br>then\n it  cleared.<p>No one was surprised by the change at all."
TEXT = "Rain & wind It rained on Monday, then it cleared. No one was surprised by the change at all."
PAGES = [
    f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href=/a>Home</a><li><a>News</a></ul></nav>"
    f"<article>{ARTICLE}</article><footer>All rights reserved</footer></body></html>",
    f'<body><header><a href="/">Site name</a></header><div class="sidebar"><p>More stories for you</div><main>{ARTICLE}</main>'
    '<div id="comments"><p>I do not agree with this at all.</p></div><script>var a = "</p>";</script></body>',
    f'<div class="cookie-notice">We use cookies</div><article><div class="ad">Buy now</div>{ARTICLE}'
    "<form><p>Leave your address</p></form></article><aside>Related</aside>",
]


def test_text_of_labelled_kinds_of_pages(spark):
    rows = [(i, None, PAGES[i % 3]) for i in range(30)] + [(30, None, None), (31, None, ""), (32, None, "<p <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, page_text.learn_pages(pages)).collect()}
    assert [found[i] for i in range(30)] == [TEXT] * 30
    assert [found[i] for i in (30, 31)] == ["", ""] and len(found) == 33
    assert page_text.extract_text(pages.limit(0), page_text.learn_pages(pages.limit(0))).collect() == []


@pytest.mark.parametrize(("markup", "shown"), [
    ('<svg class="i"/>', ""), ("<svg/><svg><title/><text>x</text></svg>", ""), ("<svg><svg><g/></svg>x</svg>", ""),
    ("<button>Menu", "Menu "), ("<select><option>One", "One "), ("<button>Menu</button>", ""), ("<svg>", ""),
])
def test_text_after_controls_without_an_end_tag_stays(markup, shown):
    for rest in ("", "<button>Go</button><select><option>1</select><svg><path></svg>"):
        _, texts = page_text.read_page(f"<div>{markup}<p>It rained.</p>{rest}<p>It cleared.</p></div>")
        assert " ".join(text for _, text in texts) == f"{shown}It rained. It cleared."


@pytest.mark.parametrize("part", [
    "<p ", '<p "', '<p "> " ', "<!", "</script ", "<script></script ", "<div></p>", "<x>", "<svg ", "<p class='", "<a <b '", "<li><x>",
])
def test_broken_pages_of_a_megabyte_take_seconds(part):
    start = time.monotonic()
    for source in (part * (1_000_000 // len(part)), "<p>Text.</p>" + part * (1_000_000 // len(part)) + '">'):
        page_text.named_content(page_text.read_page(source)[0])
    assert time.monotonic() - start < 40


def test_text_after_a_tag_without_end_and_quotes_without_end():
    for source in ("<p>One</p><p title=\"x>Two</p><p>Three</p>", "<p>One</p><p title='>Two</p><p class=a>Three</p>"):
        assert [text for _, text in page_text.read_page(source)[1]] == ["One", "Two", "Three"]


def test_all_names_of_a_block_speak():
    blocks, _ = page_text.read_page('<div class="a b c d e f g h i j sidebar">More</div>')
    assert "is sidebar" in page_text.features(blocks[1])


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    blocks = [page_text.Block(-1, ("page",))] + [page_text.Block(int(rng.integers(0, i)), (f"t{i}",)) for i in range(1, 9)]
    weights = {f"is {b.names[0]}": float(rng.normal()) for b in blocks}
    model = page_text.PageModel(weights, ((0.7, -0.4), (-0.9, 0.6)))
    total, content = 0.0, np.zeros(len(blocks))
    for y in itertools.product((0, 1), repeat=len(blocks)):
        value = sum(weights[f"is {b.names[0]}"] * y[i] for i, b in enumerate(blocks))
        value = np.exp(value + sum(model.pair[y[b.parent]][y[i]] for i, b in enumerate(blocks) if i))
        total, content = total + value, content + value * np.array(y)
    assert model.marginals(blocks) == pytest.approx(content / total)


def test_rules_equal_a_plain_search(spark):
    rules = [("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/y", "allow"), ("org/x/y/z", "block"), ("b.a.org/", "block"),
             ("com/", "block"), ("com/", "allow"), ("é.com/ü", "allow")]
    urls = [None, "", "no address", "http://", "http://ORG", "http://org/", "http://é.com/üx", "x?u=http://a.org/x/"] + [
        f"https://{host}{path}" for host in ("a.org", "c.a.org", "B.A.org", "aa.org", "com", "a.com.", "org.com:80")
        for path in ("", "/", "/x", "/x/", "/x/y?q=/", "/x/y/z#t", "/X/y", "?/x/")
    ]
    pages = spark.createDataFrame(list(enumerate(urls * 3)), "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), "none").collect()
    assert len(found) == len(urls) * 3
    for r in found:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id % len(urls)] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fitting = [
            (len(rule), verdict, rule) for rule, verdict in rules
            if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        ]
        _, verdict, rule = max(fitting, default=(0, "none", None))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("org/", "block")], "rule string, verdict string")
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []
    assert [r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()] == ["allow"]
