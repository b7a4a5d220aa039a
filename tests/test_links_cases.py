"""Link discovery rules on made-up portal pages."""

import pytest

from regsnap.operators import links as L

BASE = "https://www.portal.example/contenidos/masiva/denue"
URL = "https://www.portal.example/app/descargas/denue/"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, captured_at timestamp, http_status int, html string")


def test_filters_strict_and_lenient(spark):
    tails = ["2010/denue_09_2010_csv.zip", "2020/denue_09_2020_07_csv.zip", "2015/denue_09_25022015_csv.zip",
             "2010/readme.pdf", "2010/denue_2010_csv.zip", "2015/denue_09_25022015_shp.zip",
             "2015/DENUE_31-32_25022015_CSV.ZIP"]
    html = "".join(f'<a href="{BASE}/{t}">x</a>' for t in tails)
    df = L.resolve_urls(L.extract_links(pages(spark, [(1, URL, None, 200, html)])), pages(spark, [(1, URL, None, 200, html)]))
    strict = {r["abs_href"].rsplit("/", 1)[-1] for r in L.filter_archive_links(df).collect()}
    lenient = {r["abs_href"].rsplit("/", 1)[-1] for r in L.filter_archive_links(df, mode="lenient").collect()}
    assert strict == {"denue_09_25022015_csv.zip", "DENUE_31-32_25022015_CSV.ZIP"}
    assert lenient == strict | {"denue_09_2010_csv.zip", "denue_09_2020_07_csv.zip"}


def test_anchor_forms_entities_and_resolution(spark):
    html = ("<!-- <a href='/hidden.zip'>no</a> --><script>var a = '<a href=\"/js.zip\">';</script>"
            "<A HREF='../2019/denue_09_01012019_csv.zip'>Ca&ntilde;&oacute;n <b>Escondido</b>  </A>"
            "<a class=x href=/a/b/../c.zip?x=1&amp;y=2#f>plain</a><a href=''>empty</a><a>none</a>"
            "<a href=\"//other.example/p\">  </a><a href='?q'>q</a><a href='../../../../../z'>z</a>")
    df = pages(spark, [(7, URL, None, 200, html)])
    rows = [tuple(r) for r in L.resolve_urls(L.extract_links(df), df).orderBy("pos").collect()]
    assert rows == [
        (7, 0, "../2019/denue_09_01012019_csv.zip", "Cañón Escondido",
         "https://www.portal.example/app/descargas/2019/denue_09_01012019_csv.zip"),
        (7, 1, "/a/b/../c.zip?x=1&y=2#f", "plain", "https://www.portal.example/a/c.zip?x=1&y=2#f"),
        (7, 2, "//other.example/p", "", "https://other.example/p"),
        (7, 3, "?q", "q", "https://www.portal.example/app/descargas/denue/?q"),
        (7, 4, "../../../../../z", "z", "https://www.portal.example/z"),
    ]


@pytest.mark.parametrize("href,text,fed", [
    ("https://h/x/denue_9_x_csv.zip", "t", "09"), ("https://h/x/DENUE_1-3_x", "t", "1-3"),
    ("https://h/x/some_other_file.zip", "Other", "Other"), ("https://h/x/none.zip", "  ", "unknown"),
    ("https://h/x/denue_31-32_2023_csv.zip", "Yucatán", "31-32"),
])
def test_federation_tags(spark, href, text, fed):
    df = spark.createDataFrame([(href, text)], "abs_href string, text string")
    assert L.tag_federation(df).first()["federation"] == fed


def test_dedupe_keeps_first_position_and_last_text_then_filters_and_limits(spark):
    a, b, c = (f"{BASE}/2015/denue_{f}_25022015_csv.zip" for f in ("09", "15", "32"))
    html1 = f'<a href="{a}">first</a><a href="{b}">b</a><a href="{a}">second</a><a href="{c}">c</a>'
    html2 = f'<a href="{a}">third</a>'
    df = pages(spark, [(1, URL, None, 200, html1), (2, URL, None, 200, html2)])
    deduped = {r["abs_href"]: r for r in L.deduped_archive_links(df).collect()}
    assert (deduped[a]["page_id"], deduped[a]["pos"], deduped[a]["text"]) == (1, 0, "third")
    assert len(deduped) == 3
    kept = {r["federation"] for r in L.filter_federations(L.deduped_archive_links(df), " 15,09 , ,31-33").collect()}
    assert kept == {"15", "09"}
    assert L.filter_federations(L.deduped_archive_links(df), " , ").count() == 3
    top = [tuple(r) for r in L.limit_links(L.deduped_archive_links(df), 2).orderBy("link_order").collect()]
    assert [(t[0], t[1]) for t in top] == [(a, 0), (b, 1)]
    assert L.limit_links(L.deduped_archive_links(df), 0).count() == 0
    with pytest.raises(ValueError):
        L.limit_links(L.deduped_archive_links(df), -1)
    manifest = {r["abs_href"]: r for r in L.discover_links(df).collect()}
    assert [manifest[x]["link_order"] for x in (a, b, c)] == [0, 1, 2]
    assert manifest[a]["fetch_key"] == a


@pytest.mark.parametrize("badge,links,expected,matches", [
    ('<span id="badge_denue">5</span>', 3, 3, True),
    ('<span id="badge_denue">5</span>', 4, 3, False),
    ("", 2, None, True),
    ('<span id="badge_denue"> 1,234 </span>', 2, None, True),
    ('<span id="badge_denue">--</span>', 2, None, True),
    ('<span id="badge_denue">1</span>', 0, 0, True),
    ("<span id='badge_denue'> 4 </span>", 2, 2, True),
])
def test_badge_reconciliation(spark, badge, links, expected, matches):
    anchors = "".join(f'<a href="{BASE}/2015/denue_{i:02d}_25022015_csv.zip">x</a>' for i in range(1, links + 1))
    df = pages(spark, [(1, URL, None, 200, badge + anchors), (2, URL, None, 404, None)])
    rows = {r["page_id"]: r for r in L.reconcile_link_count(df).collect()}
    r = rows[1]
    assert (r["link_count"], r["expected"], r["matches"]) == (links, expected, matches)
    assert rows[2]["link_count"] == 0 and rows[2]["badge"] is None and rows[2]["matches"]


def test_new_release_links_skip_failed_captures(spark):
    a, b = (f"{BASE}/2015/denue_{f}_25022015_csv.zip" for f in ("09", "15"))
    import datetime as dt
    t = lambda d: dt.datetime(2026, 1, d)
    df = pages(spark, [(1, URL, t(1), 200, f'<a href="{a}">a</a>'), (2, URL, t(2), 500, f'<a href="{b}">b</a>'),
                       (3, URL, t(3), 200, f'<a href="{a}">a</a><a href="{b}">b</a>'), (4, URL, t(4), 200, None)])
    got = {(r["page_id"], r["abs_href"]) for r in L.new_release_links(df).collect()}
    assert got == {(1, a), (3, b)}


def test_badge_text_inside_nested_markup(spark):
    html = '<div><span class="b" id=badge_denue><b>&nbsp;7</b></span></div><span id="badge_denue">9</span>'
    df = pages(spark, [(1, URL, None, 200, html)])
    assert L.reconcile_link_count(df).first()["badge"] == 7


def test_anchors_that_are_easily_misread(spark):
    """Made-up pages; the expected links are those that a browser shows."""
    from regsnap.operators.links import extract_links
    cases = [
        ('<a title="see href=wrong" href="right.zip">x</a>', ["right.zip"]),
        ("<script>var a = '<!--';</script><a href=1.zip>x</a>", ["1.zip"]),
        ('<!-- <script> --><a href="2.zip">x</a>', ["2.zip"]),
        ('<b title="<!--">y</b><a href="3.zip">x</a>', ["3.zip"]),
        (f'<a data-x={"y" * 20_000} class=\'{"z " * 9_000}\' href=4.zip>x</a>', ["4.zip"]),
        ('<a href="?a=1&copy=2&amp;b&apos;&#0000065;">x</a><A HREF=\'b\' href=c>y</A>', ["?a=1&copy=2&b'A", "b"]),
    ]
    pages = spark.createDataFrame([(i, page) for i, (page, _) in enumerate(cases)], "page_id long, html string")
    got = {}
    for row in extract_links(pages).orderBy("page_id", "pos").collect():
        got.setdefault(row.page_id, []).append(row.href)
    assert got == {i: links for i, (_, links) in enumerate(cases)}
    text = spark.createDataFrame([(1, "<a href=x>&copy &#150; &apos;</a>")], "page_id long, html string")
    assert extract_links(text).first().text == "© – '"
