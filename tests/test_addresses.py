"""Pages against blocked addresses, by trying every entry."""

import itertools
import re

from callscope.operators.addresses import listed_pages


def plain_split(url):
    rest = re.split(r"[?#]", url)[0]
    rest = rest.split("://", 1)[-1]
    server, slash, path = rest.partition("/")
    return re.sub(r":[0-9]+$", "", server.rpartition("@")[2]).lower(), (slash + path).rstrip("/")


def plain_entry(url, entries):
    host, path = plain_split(url) if url else ("", "")
    found = [(len(h), len(p), h + p) for h, p in entries
             if h and host and (host == h or host.endswith("." + h)) and (path == p or path.startswith(p + "/"))]
    return max(found)[2] if found else None


def test_pages_equal_trying_every_entry(spark):
    hosts = ["a.com", "A.com", "x.a.com", "xa.com", "user:pw@a.com:80", "a.com:x", "b.x.a.com.", "", "com"]
    paths = ["", "/", "/en", "/en/", "/en//1", "/en/1/2", "/EN/1", "/en-us/1", "//", "?x=/en", "/en#/1", "/en/1?u=http://b.org/"]
    urls = [s + h + p for s, h, p in itertools.product(["", "http://", "HTTPS://"], hosts, paths)] + [None, "a://b://c.org/1"]
    listed = ["a.com/en/1", "X.A.com", "a.com/en", "a.com/en", "com/EN", "http://a.com/en/1/2/", "", None, "/en", "b.org", "b:"]
    pages = spark.createDataFrame([(n // 2, u) for n, u in enumerate(urls)], "page_id long, url string")
    blocked = spark.createDataFrame(list(enumerate(listed)), "id long, url string")
    entries = {plain_split(u) for u in listed if u}
    got = sorted(map(str, ((r["page_id"], r["verdict"], r["entry"]) for r in listed_pages(pages, blocked).collect())))
    want = [(n // 2, plain_entry(u, entries)) for n, u in enumerate(urls)]
    assert got == sorted(str((n, "blocked" if e else "allowed", e)) for n, e in want)
    assert len({e for _, e in want}) > 5
    assert listed_pages(pages, blocked.limit(0)).where("verdict = 'blocked'").count() == 0
