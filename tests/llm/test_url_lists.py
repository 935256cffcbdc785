import datetime as dt
import random

from tillflow.llm import url_lists


def _names(url):
    host, *steps = [s for s in url.split("://")[1].split("?")[0].split("/") if s]
    labels = host.split(".")
    return [".".join(labels[k:]) for k in range(len(labels))] + ["/".join([host, *steps[:k]]) for k in range(1, len(steps) + 1)]


def test_captures_meet_the_list_of_their_time(spark):
    random.seed(9)
    urls = [f"https://{h}/{p}" for h in ("a.b.com", "b.com", "c.org") for p in ("", "x", "x/y?q=1", "z/")]
    start = dt.datetime(2024, 1, 1)
    captures = [(k, random.choice(urls), start + dt.timedelta(days=random.randint(0, 300))) for k in range(400)]
    names = ["com", "b.com", "a.b.com", "b.com/x", "a.b.com/x/y", "c.org", "c.org/z"]
    changes = {(random.choice(names), start + dt.timedelta(days=random.randint(0, 300))): random.choice(["block", "allow", "remove"])
               for _ in range(60)}
    entries = [(name, verdict, since) for (name, since), verdict in changes.items()]
    found = url_lists.judge(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame(entries, "name string, verdict string, since timestamp")).collect()
    for row in found:
        active = []
        for name in _names(row["url"]):
            past = [(since, verdict) for n, verdict, since in entries if n == name and since <= row["fetched_at"]]
            if past and max(past)[1] != "remove":
                active.append((len(name), name, max(past)[1], max(past)[0]))
        best = max(active, default=None)
        assert (row["entry"], row["valid_from"]) == ((best[1], best[3]) if best else (None, None))
        assert row["kept"] == (best is None or best[2] != "block")


def test_listed_folders_keep_their_case(spark):
    day = dt.datetime(2024, 1, 1)
    captures = [(k, f"https://Example.com/{p}", day) for k, p in enumerate(["Casino/a", "casino/a", "Casino/Help/b"])]
    entries = [("EXAMPLE.com/Casino/", "block", day), ("example.com/Casino/Help", "allow", day)]
    found = url_lists.judge(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame(entries, "name string, verdict string, since timestamp")).collect()
    assert {r["page_id"]: (r["kept"], r["entry"]) for r in found} == {
        0: (False, "example.com/Casino"), 1: (True, None), 2: (True, "example.com/Casino/Help")}
