"""Plain-Python link extraction with the standard-library HTML parser."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str | None, list[str]]] = []
        self.open: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = next((v for k, v in attrs if k == "href"), None)
            self.open = []
            self.found.append((href if href is not None else None, self.open))

    def handle_endtag(self, tag):
        if tag == "a":
            self.open = None

    def handle_data(self, data):
        if self.open is not None:
            self.open.append(data)


def anchors(html: str) -> list[tuple[str, str]]:
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    out = []
    for href, parts in parser.found:
        if href:
            out.append((href, " ".join("".join(parts).split())))
    return out


STRICT = re.compile(r"/contenidos/masiva/denue/[0-9]{4}/denue_[0-9]{2}(-[0-9]{2})?_[0-9]{8}_csv\.zip$", re.I)


def join(base: str, href: str) -> str:
    """urljoin, but the scheme keeps its letters as written."""
    href = href.strip(" \t\n\r\f")
    out = urljoin(base, href)
    written = re.match(r"^([a-zA-Z][a-zA-Z0-9+.-]*):", href)
    if written and out.lower().startswith(written.group(1).lower() + ":"):
        out = written.group(1) + out[len(written.group(1)):]
    return out


def resolved(pages: list[dict]) -> list[dict]:
    rows = []
    for p in pages:
        if p["html"] is None:
            continue
        for pos, (href, text) in enumerate(anchors(p["html"])):
            rows.append(dict(page_id=p["page_id"], pos=pos, href=href, text=text,
                             abs_href=join(p["url"], href)))
    return rows


def is_archive(abs_href: str) -> bool:
    return bool(STRICT.search(urlsplit(abs_href).path))
