"""Index-page link extraction on hand-written pages (made up for the test)."""

from __future__ import annotations

from deedflow.operators import links as L
from deedflow.sources.html_links import table_links

PAGE = (
    "<html><body>"
    '<table><tr><td><a href="/nav.page">n</a></td><td><a href="/r/roll_a.xlsx">r</a><a href="/r/roll.xls">x</a></td></tr></table>'
    '<table><tr><td><a href="/d/a.xls">a</a></td><td><a href="/d/a.pdf">p</a></td></tr>'
    '<tr><td><table><tr><td><a href="/d/nested.xls">n</a></td></tr></table></td></tr>'
    '<tr><td><a href="/d/b.xlsx?v=2&amp;k=1">b</a></td><td><a href="/d/c.XLS">c</a></td><td><a href="/d/a.xls">again</a></td></tr>'
    "</table>"
    '<p><a href="/d/outside.xls">o</a></p>'
    '<table><tr><td><a href="/d/open.xls">u</a></td></tr><h3>x</h3>'
    '<table><tr><td><a href="/d/sibling.xls">s</a></td></tr><p><a href="/d/after.xls">not in a cell</a></p>'
    "</body></html>"
)


def test_parser_tables_and_cells():
    links = table_links(PAGE)
    by_table = {}
    for t, _, h in links:
        by_table.setdefault(t, []).append(h)
    assert by_table[0] == ["/nav.page", "/r/roll_a.xlsx", "/r/roll.xls"]
    assert by_table[1] == ["/d/a.xls", "/d/a.pdf", "/d/nested.xls", "/d/b.xlsx?v=2&k=1", "/d/c.XLS", "/d/a.xls"]
    assert by_table[2] == ["/d/nested.xls"]
    assert by_table[3] == ["/d/open.xls"]
    assert by_table[4] == ["/d/sibling.xls"]
    assert all(h not in ("/d/outside.xls", "/d/after.xls") for _, _, h in links)


def test_extract_and_prefix(spark):
    pages = spark.createDataFrame([(7, PAGE), (8, "<p>no tables</p>"), (9, None)], "page_id bigint, html string")
    got = [tuple(r) for r in L.extract_table_links(pages, 1).orderBy("page_id", "table_idx", "link_idx").collect()]
    assert got == [
        (7, 1, 0, "/d/a.xls"), (7, 1, 1, "/d/nested.xls"), (7, 1, 2, "/d/b.xlsx?v=2&k=1"), (7, 1, 3, "/d/a.xls"),
        (7, 2, 0, "/d/nested.xls"), (7, 3, 0, "/d/open.xls"), (7, 4, 0, "/d/sibling.xls"),
    ]
    assert L.extract_table_links(pages, 0).where("table_idx = 0").count() == 2
    first = [tuple(r) for r in L.extract_first_table_links(pages).collect()]
    assert first == [(7, 0, "/r/roll_a.xlsx")]
    urls = [r["url"] for r in L.prefix_urls(L.extract_table_links(pages, 1), "https://h.example").collect()]
    assert "https://h.example/d/nested.xls" in urls


def test_landing_choice(spark):
    resp = spark.createDataFrame(
        [(1, "https://h/x/a.xls", 200, b"one"), (2, "https://h/y/a.xls", 503, None), (3, "https://h/x/b.xls?v=2", 200, b"b"),
         (4, "https://h/x/a.xls", 404, b"nf")],
        "seq bigint, url string, status int, content binary",
    )
    any_status = {r["file_name"]: (r["seq"], r["status"]) for r in L.land_responses(resp).collect()}
    ok_only = {r["file_name"]: r["seq"] for r in L.land_responses(resp, require_ok=True).collect()}
    assert any_status == {"a.xls": (4, 404), "b.xls?v=2": (3, 200)}
    assert ok_only == {"a.xls": 1, "b.xls?v=2": 3}


def test_unfetched_and_landing_jobs(spark, tmp_path):
    from deedflow.plans import jobs as J

    pages = spark.createDataFrame([(7, PAGE)], "page_id bigint, html string")
    host = "https://h.example"
    resp = spark.createDataFrame(
        [
            (1, f"{host}/d/a.xls", 503, None),
            (2, f"{host}/d/a.xls", 200, b"A"),
            (3, f"{host}/d/nested.xls", 404, b"no"),
            (4, f"{host}/r/roll_a.xlsx", 200, b"R1"),
            (5, f"{host}/r/roll_a.xlsx", 500, b"err"),
            (6, "https://other/d/open.xls", 200, b"O"),
        ],
        "seq bigint, url string, status int, content binary",
    )
    missing = {(r["table_idx"], r["link_idx"]): (r["url"], r["attempts"]) for r in L.unfetched_links(pages, resp, host).collect()}
    assert missing == {
        (1, 1): (f"{host}/d/nested.xls", 1),
        (1, 2): (f"{host}/d/b.xlsx?v=2&k=1", 0),
        (2, 0): (f"{host}/d/nested.xls", 1),
        (3, 0): (f"{host}/d/open.xls", 0),
        (4, 0): (f"{host}/d/sibling.xls", 0),
    }
    annual = {r["file_name"]: (r["seq"], r["status"]) for r in J.land_annual(pages, resp, str(tmp_path / "raw"), host).collect()}
    assert annual == {"a.xls": (2, 200), "nested.xls": (3, 404)}
    assert (tmp_path / "raw" / "a.xls").read_bytes() == b"A"
    rolling = {r["file_name"]: (r["seq"], r["content_bytes"]) for r in J.land_rolling(pages, resp, str(tmp_path / "roll"), host).collect()}
    assert rolling == {"roll_a.xlsx": (4, 2)}
    assert (tmp_path / "roll" / "roll_a.xlsx").read_bytes() == b"R1"
