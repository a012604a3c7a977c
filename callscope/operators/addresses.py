"""Web pages judged by a long list of blocked addresses.

An entry is a host with or without a path and stands for everything below it: its
subdomains and the paths that go on after a slash.  Pages ask for the domains above
their host first.  Those that are listed tell how deep their paths go, so only these
beginnings of the page's path are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_address(url: Column) -> tuple[Column, Column]:
    """Host and path of an address with or without a scheme.

    The host has no user, no port and small letters; the path has no query, no
    fragment and no slash at its end.
    """
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)[?#].*", ""), r"(?s)^.*?://(.*)$", "$1")
    server = F.regexp_extract(rest, r"^[^/]*", 0)
    host = F.regexp_replace(F.regexp_replace(server, r"(?s)^.*@", ""), r":[0-9]+$", "")
    path = F.regexp_replace(F.regexp_replace(rest, r"^[^/]*", ""), r"/+$", "")
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def listed_pages(pages: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """``page_id, verdict, entry``: ``blocked`` if an entry covers the page, else ``allowed``.

    ``entry`` is the covering one with the longest host, then the longest path.
    Addresses that are NULL or have no host match nothing.
    """
    host, path = split_address(F.col("url"))
    listed = (blocked_urls.select(host.alias("above"), path.alias("start")).where("above <> ''").distinct()
              .withColumn("depth", F.regexp_count("start", F.lit("/"))))
    depths = listed.groupBy("above").agg(F.collect_set("depth").alias("depths"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))

    # Every host is looked up once, and so is every different address below a listed one.
    labels = F.size(F.split("host", r"\."))
    hosts = (pages.select("host").where("host <> ''").distinct()
             .withColumn("n", F.explode(F.sequence(F.lit(1), labels)))
             .withColumn("above", F.expr("substring_index(host, '.', -n)")).join(depths, "above")
             .select("host", "above", F.explode("depths").alias("depth")))
    tried = (pages.select("host", "path").distinct().join(hosts, "host")
             .where(F.regexp_count("path", F.lit("/")) >= F.col("depth"))
             .withColumn("start", F.expr("substring_index(path, '/', depth + 1)")))
    best = F.max(F.struct(F.length("above"), F.length("start"), F.concat("above", "start").alias("entry")))
    found = tried.join(listed, ["above", "start", "depth"]).groupBy("host", "path").agg(best.alias("best"))
    entry = F.col("best.entry")
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", F.when(entry.isNull(), "allowed").otherwise("blocked").alias("verdict"), entry.alias("entry"))
