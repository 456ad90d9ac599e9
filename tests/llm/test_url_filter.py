"""Verdicts against a plain look at every list entry."""

import datetime as dt
import random
from urllib.parse import urlsplit

from skillscope.llm import url_filter

CAPTURES, CHANGES = "page_id long, url string, fetched_at timestamp, blocked string", "list string, entry string, action string, changed_at timestamp"
DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def plain(url, at, changes):
    if url is None or at is None:
        return [], False
    parts = urlsplit(url)  # its hostname is in lower case, its path as written
    path = [s for s in parts.path.split("/") if s]
    active = []
    for name, entry in {c[:2] for c in changes}:
        past = sorted((c[3], c[2]) for c in changes if c[:2] == (name, entry) and c[3] <= at)
        host, *rest = entry.split("/")
        covers = parts.hostname == host and path[:len(rest)] == rest if rest else f".{parts.hostname}".endswith(f".{host}")
        if past and past[-1][1] == "add" and covers:
            active.append((-len(entry), name != "allow", name, entry))
    active.sort()
    return [(a[2], a[3]) for a in active], bool(active) and active[0][1]


def test_verdicts_as_of_the_fetch(spark):
    rng = random.Random(1)
    hosts = ["example.com", "a.example.com", "b.a.example.com", "example.org", "notexample.com"]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/x/y', '/X/y/z?q=1#top', '/xy'])}" for _ in range(80)]
    entries = [*hosts, "example.com/x", "a.example.com/x/y", "com"]
    changes = [(rng.choice(["spam", "adult", "allow"]), rng.choice(entries), rng.choice(["add", "remove"]), DAY(rng.randrange(30))) for _ in range(150)]
    captures = [(i, rng.choice(urls), DAY(rng.randrange(-2, 32)), "x") for i in range(500)] + [(None, None, DAY(3), "x"), (1, urls[0], None, None)]
    captures += captures[:20]
    got = url_filter.judged(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes + [(None, "com", "add", DAY(0))], CHANGES))
    rows = got.collect()
    assert len(rows) == len(captures)
    for r in rows:
        assert ([tuple(m) for m in r.matches], r.blocked) == plain(r.url, r.fetched_at, changes), r


def test_empty_tables(spark):
    captures, changes = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], CHANGES)
    assert url_filter.judged(captures, changes).collect() == []
    one = spark.createDataFrame([(1, "http://example.com", DAY(0), "x")], CAPTURES)
    assert [(r.matches, r.blocked) for r in url_filter.judged(one, changes).collect()] == [([], False)]


def test_case_counts_in_paths_alone(spark):
    day = dt.datetime(2024, 1, 1)
    changes = spark.createDataFrame([("block", "A.example/Admin", "add", day)], "list string, entry string, action string, changed_at timestamp")
    urls = ["http://a.EXAMPLE/Admin/x", "http://a.example/admin", "http://a.example/"]
    captures = spark.createDataFrame([(u, day) for u in urls], "url string, fetched_at timestamp")
    assert {r.url: r.blocked for r in url_filter.judged(captures, changes).collect()} == dict(zip(urls, (True, False, False)))
