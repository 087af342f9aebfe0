"""Captures judged by dated list entries, against a loop over all entries. Pages and lists are made up for the test."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from candlelake.llm.url_filters import judge_captures

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_captures_equal_a_loop_over_all_entries(spark):
    draw = random.Random(4)
    hosts = ["a.com", "www.a.com", "b.com", "c.org"]
    times = [60 * draw.randrange(5 * 1440) for _ in range(60)] + [0, 86400, 86399]
    captures = [(i, f"https://{draw.choice(hosts)}/{draw.choice(['x', 'Y', ''])}", draw.choice(times)) for i in range(400)]
    captures += captures[:3] + [(900, None, 60), (901, "https://a.com/x", None), (902, "no address", 60)]
    targets = ["com", "a.com", "A.com/Y", "a.com/y", "b.com", "org", None]
    entries = [(draw.choice(["one", "two", None]), draw.choice(targets), draw.choice(times), draw.random() < 0.6) for _ in range(150)]

    def covers(url):
        host, _, path = url.removeprefix("https://").partition("/")
        labels = host.split(".")
        return {f"{host}/{path}".rstrip("/")} | {".".join(labels[i:]) for i in range(len(labels))}

    def matches(url, at):
        found = set()
        for name in ("one", "two", None):
            for target in covers(url):
                state, since = False, None
                for time in sorted({e[2] for e in entries if e[2] <= at}):
                    now = [e[3] for e in entries if e[0] == name and e[1] and e[1].replace("A.com", "a.com") == target and e[2] == time]
                    if now and any(now) != state:
                        state, since = any(now), time
                if state:
                    found.add((name, target, since))
        return found

    moment = lambda s: None if s is None else START + timedelta(seconds=s)
    pages = spark.createDataFrame([(i, u, moment(t)) for i, u, t in captures], "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame([(n, t, moment(s), b) for n, t, s, b in entries], "list_name string, target string, listed_at timestamp, blocked boolean")
    seconds = F.transform("matches", lambda m: F.struct(m["list_name"], m["target"], F.unix_seconds(m["valid_from"])))
    rows = judge_captures(pages, lists).select("page_id", "blocked", seconds.alias("matches")).collect()
    found = sorted((r.page_id, r.blocked, sorted(((m[0] or "", m[1], m[2] - int(START.timestamp())) for m in r.matches))) for r in rows)
    want = sorted((i, bool(m), sorted((n or "", t, s) for n, t, s in m)) for i, m in
                  ((i, matches(u, t) if u and u.startswith("https") and t is not None else set()) for i, u, t in captures))
    assert found == want
    assert any(r.blocked for r in rows) and not all(r.blocked for r in rows[:400])
