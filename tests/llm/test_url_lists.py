import datetime as dt
import random

from lakeshore.llm.url_lists import judge_captures

DAY = [dt.datetime(2025, 1, d) for d in range(1, 29)]
STRENGTH = {"clear": 1, "allow": 2, "block": 3}


def judged(rules, host, path, at):
    best = None
    for pattern in {p for p, _, t in rules if t is not None}:
        own_host, _, folder = pattern.partition("/")
        covers = (host == own_host and f"{path}/".startswith(f"/{folder}/") if folder
                  else f".{host}".endswith(f".{own_host}"))
        times = [t for p, a, t in rules if p == pattern and t is not None and t <= at]
        if covers and times:
            action = max((a for p, a, t in rules if p == pattern and t == max(times)), key=STRENGTH.get)
            if action != "clear":
                best = max(best or (False,), (bool(folder), len(pattern), pattern, action, max(times)))
    return best[3:1:-1] + best[4:] if best else (None, None, None)


def test_entries_active_at_fetch_time(spark):
    rng = random.Random(3)
    hosts = ["example.org", "a.example.org", "b.a.example.org", "other.net", "org"]
    paths = ["", "/x", "/x/y", "/x/y/z", "/xy"]
    rules = [(rng.choice(hosts) + rng.choice(paths), rng.choice(list(STRENGTH)), rng.choice(DAY))
             for _ in range(60)]
    asked = [(i, rng.choice(hosts), rng.choice(paths), rng.choice(DAY)) for i in range(400)]
    captures = spark.createDataFrame(
        [(i, f"HTTPS://u:p@{h.upper()}:8080{p}{'/' if i % 2 else ''}?q=/x", t, "old") for i, h, p, t in asked],
        "id int, url string, fetched_at timestamp, action string")
    entries = spark.createDataFrame(rules, "pattern string, action string, listed_at timestamp")
    found = {r.id: (r.action, r.pattern, r.listed_at) for r in judge_captures(captures, entries).collect()}
    assert len(found) == 400
    assert found == {i: judged(rules, h, p, t) for i, h, p, t in asked}


def test_odd_rows(spark):
    rows = [(1, None, DAY[3]), (2, "http://example.org/", None), (3, "not a url", DAY[3]), (4, "", DAY[3]),
            (5, "http://example.org./a//", DAY[3]), (5, "http://example.org./a//", DAY[3]),
            (None, "http://example.org/" + "a/" * 20_000, DAY[3]), (6, "http://example.org", DAY[0])]
    captures = spark.createDataFrame(rows, "id int, url string, fetched_at timestamp")
    entries = spark.createDataFrame(
        [("*.Example.org/", "block", DAY[1]), (None, "block", DAY[1]), ("x.org", None, DAY[1]),
         ("example.org", "nonsense", DAY[2]), ("example.org", "clear", None), ("", "block", DAY[0])],
        "pattern string, action string, listed_at timestamp")
    found = sorted((str(r.id), r.action) for r in judge_captures(captures, entries).collect())
    assert found == [("1", None), ("2", None), ("3", None), ("4", None), ("5", "block"), ("5", "block"),
                     ("6", None), ("None", "block")]
    assert judge_captures(captures, entries.limit(0)).where("action is null").count() == len(rows)
    assert judge_captures(captures.limit(0), entries).count() == 0


def test_plan_has_no_python(spark):
    captures = spark.createDataFrame([("http://a.org", DAY[0])], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([("a.org", "block", DAY[0])],
                                    "pattern string, action string, listed_at timestamp")
    plan = judge_captures(captures, entries)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
