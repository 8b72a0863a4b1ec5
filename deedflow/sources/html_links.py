"""Links inside the tables of an HTML page, for the index-page scan.

The parser is a small per-page helper run inside Arrow-batched Python tasks; Spark
distributes the pages and does all filtering, numbering and joining.

Table rules: tables are numbered 0, 1, ... by the position of their start tag,
nested ones included. A ``<table>`` that starts while the current table has no
open cell closes that table and starts a sibling; one that starts inside a cell is
nested in it. An unclosed table ends at the page end. A link belongs to every open
table in whose open cell it lies, so a link in a nested table is reported once for
the inner table and once for each enclosing one.
"""

from __future__ import annotations

from html.parser import HTMLParser

CELL_TAGS = ("td", "th")


class _TableLinks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.count = 0
        self.stack: list[list] = []  # [table_idx, cell_open]
        self.links: list[tuple[int, int, str]] = []  # (table_idx, order, href)
        self.order = 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.stack and not self.stack[-1][1]:
                self.stack.pop()
            self.stack.append([self.count, False])
            self.count += 1
        elif tag in CELL_TAGS:
            if self.stack:
                self.stack[-1][1] = True
        elif tag == "tr":
            if self.stack:
                self.stack[-1][1] = False
        elif tag == "a":
            href = next((v for k, v in attrs if k == "href"), None)
            if href is None:
                return
            for idx, cell_open in self.stack:
                if cell_open:
                    self.links.append((idx, self.order, href))
            self.order += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "table":
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "table":
            if self.stack:
                self.stack.pop()
        elif tag in CELL_TAGS or tag == "tr":
            if self.stack:
                self.stack[-1][1] = False


def table_links(html: str | None) -> list[tuple[int, int, str]]:
    """``(table_idx, document_order, href)`` for every ``<a href>`` inside a table cell."""
    if not html:
        return []
    p = _TableLinks()
    p.feed(html)
    p.close()
    return p.links
