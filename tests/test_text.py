"""Page text, links and tokens."""

from __future__ import annotations

from quarry.functions.html import parse_page
from quarry.functions.text import tokens
from quarry.operators import index as ix


def test_tokens(spark):
    df = spark.createDataFrame([("Ёлка ещё Café für C++ 3.14 a_b MapReduce",)], "t string")
    assert df.select(tokens("t").alias("x")).first().x == [
        "лка", "ещ", "caf", "f", "r", "c", "3", "14", "a", "b", "mapreduce",
    ]


def test_visible_text_and_hidden_links():
    html = (
        '<title>T</title><script>x</script><p>a</p><p>b &amp; c</p><!-- d -->'
        '<noscript><a href="/n">n</a></noscript>'
    )
    text, links = parse_page("https://h.example/a/b?q=1", html)
    assert text == "Tab & c"
    assert links == []


def test_link_resolution():
    html = "".join(f'<a href="{h}">x</a>' for h in ["c", "../y", "#top", "//o.example/z", "", "mailto:m@x.example"])
    html += "<a>no href</a><style>a{}</style><script>'<a href=\"s\">'</script>"
    _, links = parse_page("https://h.example/a/b?q=1", html)
    assert links == [
        "https://h.example/a/c",
        "https://h.example/y",
        "https://h.example/a/b?q=1#top",
        "https://o.example/z",
        "https://h.example/a/b?q=1",
        "mailto:m@x.example",
    ]


def test_whitespace_collapses():
    text, _ = parse_page("u", "<p> a&nbsp;&nbsp;b\t\n</p>  <p>c </p>")
    assert text == "a b c"


def test_tokens_match_python_regex_on_crawl(spark, sf_small):
    import re

    from quarry.plans import crawl

    texts = {r.doc_id: r.text for r in crawl.page_text(spark, sf_small).collect()}
    got = {}
    for r in crawl.tokenize(spark, sf_small).collect():
        got.setdefault(r.doc_id, []).append((r.position, r.token))
    for doc, text in texts.items():
        expected = re.findall("[а-яa-z0-9]+", text.lower())
        assert [t for _, t in sorted(got.get(doc, []))] == expected


def _regex_visible_text(page: str) -> str:
    import html as entities
    import re

    page = re.sub(r"<!--.*?-->", "", page, flags=re.S)
    page = re.sub(r"<(script|style)\b[^>]*>.*?</\1\s*>", "", page, flags=re.S | re.I)
    page = re.sub(r"<noscript\b[^>]*>.*?</noscript\s*>", "", page, flags=re.S | re.I)
    page = re.sub(r"<!DOCTYPE[^>]*>", "", page, flags=re.I)
    page = re.sub(r"</?[a-zA-Z][^>]*>", "", page)
    return re.sub(r"\s+", " ", entities.unescape(page)).strip()


def test_page_text_matches_regex_extraction(spark, sf_small):
    from quarry.operators import index as ix
    from quarry.plans import crawl

    registry, fetches = crawl.load_registry(spark, sf_small), crawl.load_fetches(spark, sf_small)
    pages = ix.with_html(ix.fetched_pages(registry, fetches), fetches).select("doc_id", "html").collect()
    texts = {r.doc_id: r.text for r in crawl.page_text(spark, sf_small).collect()}
    assert {r.doc_id: _regex_visible_text(r.html) for r in pages} == texts


def _regex_links(base: str, page: str) -> list[str]:
    import html as entities
    import re
    from urllib.parse import urljoin

    page = re.sub(r"<!--.*?-->", "", page, flags=re.S)
    page = re.sub(r"<(script|style)\b[^>]*>.*?</\1\s*>", "", page, flags=re.S | re.I)
    page = re.sub(r"<noscript\b[^>]*>.*?</noscript\s*>", "", page, flags=re.S | re.I)
    links = []
    # Only a tag named exactly "a": "<a&nbsp;..." is a different (unknown) element.
    for tag in re.finditer(r"<a(?=[\s/>])([^>]*)>", page, flags=re.I):
        href = re.search(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", tag.group(1), flags=re.I)
        if href is None:
            if re.search(r"\bhref\b", tag.group(1), flags=re.I):
                links.append(base)
            continue
        value = next(g for g in href.groups() if g is not None)
        links.append(urljoin(base, entities.unescape(value)))
    return links


def test_page_links_match_regex_extraction(spark, sf_small):
    from quarry.operators import index as ix
    from quarry.plans import crawl

    registry, fetches = crawl.load_registry(spark, sf_small), crawl.load_fetches(spark, sf_small)
    pages = ix.with_html(ix.fetched_pages(registry, fetches), fetches).select("doc_id", "url", "html").collect()
    got = {}
    for r in crawl.page_links(spark, sf_small).collect():
        got.setdefault(r.doc_id, []).append((r.position, r.url))
    for r in pages:
        assert [u for _, u in sorted(got.get(r.doc_id, []))] == _regex_links(r.url, r.html)


def test_unresolvable_links_stay_as_written():
    _, links = parse_page("https://h.example/a", '<a href="/x">1</a><a href="http://[bad">2</a><a href="y">3</a>')
    assert links == ["https://h.example/x", "http://[bad", "https://h.example/y"]


def test_hidden_elements_end_at_their_own_tag_or_with_their_parent():
    assert parse_page("", "<noscript>p</style>hidden</noscript>y")[0] == "y"
    assert parse_page("", "<div><noscript>x</div>y")[0] == "y"
    assert parse_page("", "<p>a<br>b<noscript><b>c</b></noscript></i>d")[0] == "abd"


def test_addresses_with_a_scheme_stay_as_written():
    written = ["https://o.example/z?", "https://o.example/z#", "HTTPS://O.example", "mailto:a@o.example", "javascript:void(0)", "https://o.example/a/../b"]
    page = "".join(f'<a href="{href}">x</a>' for href in written)
    assert parse_page("https://h.example/a", page)[1] == written


def test_pages_reach_python_a_few_at_a_time(spark, capsys):
    """Arrow batches count rows, not bytes: ten thousand large pages at once can exceed a worker's memory."""
    pages = spark.createDataFrame([(1, "https://h.example/a", "<a href='b'>x</a> y")], "doc_id long, url string, html string")
    parsed = ix.parse_pages(pages)
    assert [tuple(r) for r in parsed.select("text", "links").collect()] == [("x y", ["https://h.example/b"])]
    parsed.explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
