"""Resolved links against the standard library's, on made-up pages."""

import random
from urllib.parse import urljoin

from rowforge.functions.urls import resolve_urls


def test_links_resolve_like_the_standard_library(spark):
    rng = random.Random(1)
    parts = ["a", "b.html", "..", ".", "", "c d", "...", "é", "x:y"]
    bases = ["http://h.example/", "http://h.example", "https://h.example/a/b/c.html?q=1#f", "http://h.example:80/a/b/", "http://h.example/a//b/../c"]
    odd = ["", "#top", "?q=2", "//other.example/x/../y", "mailto:me@h.example", "HTTP://H.example/A", "http:rel/x", "https://h.example", "/", ".", "..", "../../../../x", " a\tb", "a?b#c?d"]
    rows = [(b, link) for b in bases for link in odd]
    for _ in range(1000):
        link = rng.choice(["", "", "/"]) + "/".join(rng.choices(parts[:-1], k=rng.randint(1, 6))) + rng.choice(["", "", "?k=v", "#f", "?a/../b"])
        if not link.startswith("//"):
            rows.append((rng.choice(bases), link))
    found = resolve_urls(spark.createDataFrame(rows + [(bases[0], None)], "page_url string, href string")).collect()
    assert [(r.page_url, r.href, r.resolved_url) for r in found if r.href is not None and r.resolved_url != urljoin(r.page_url, r.href)] == []
    assert [r.resolved_url for r in found if r.href is None] == [None]
