"""Source mixing, URL rules, revisits and the stages of the corpus pipeline; all rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
from random import Random

import corpus_pipeline
from tillwave.llm import mixing, url_rules
from tillwave.llm.revisits import resolve_revisits


def _shared(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by sharing again and again what the caps cut off."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, rest, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while free and rest > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < most * sizes[s]}
    return target


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 10, "B": 4000, "b": 300, "é": 77, "zz": 0, None: 900, "c": 2500}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    want = _shared(sizes)
    assert all(abs(found[s] - want[s]) < 1e-6 for s in want) and found.keys() == want.keys()


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "word " * (1 + i % 7), "ab"[i % 3 == 0]) for i in range(6000)]
    rows += [(None, None, None), (1, "", "a"), (1, "\t one\x0btwo ", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).persist()
    taken = plan.groupBy("row.source", "target").agg({"size": "sum"}).count()
    assert taken == 3 and plan.count() == len(rows)
    for r in plan.selectExpr("row.source", "target", "size * copies as n").groupBy("source", "target").sum("n").collect():
        assert abs(r["sum(n)"] - r["target"]) <= 0.05 * r["target"]
    assert plan.where("copies > 2").isEmpty()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(mixing.mixed_documents(docs)).isEmpty()
    assert mixing.mixed_documents(docs.limit(0)).isEmpty()


def test_listed_rules_and_parts_of_urls(spark):
    cases = [
        ("https://News.Example.ORG/es/1?q#f", "news.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notorg/x", "notorg", "/x", None, None),
        ("x://a.com/fr/://b", "a.com", "/fr/://b", "com/fr/", "allow"),
        ("http://example.org", "example.org", "", None, None),
        ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, c[0], "own") for i, c in enumerate(cases)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_rules.judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict").collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == (verdict or found[i]["verdict"]) in ("allow", "block")


def test_mined_rules_judge_the_other_urls(spark):
    urls = [f"http://s{i % 9}.com/{lang}/{i}" for i in range(90) for lang in ("de", "fr")]
    urls += ["http://other.net/de/5", "http://other.net/fr/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r[0]: r[1] for r in url_rules.judge_urls(pages).where("rule is null").select("row.url", "verdict").collect()}
    assert found == {"http://other.net/de/5": "block", "http://other.net/fr/5": "allow"}


def test_a_segment_deep_in_the_path_can_decide(spark):
    urls = [f"http://s{i % 9}.com/{lang}/a/b/c/d/e/{word}/{i}" for i in range(90) for lang, word in (("de", "promo"), ("fr", "news"))]
    urls += ["http://other.net/x/1/2/3/4/5/promo", "http://other.net/x/1/2/3/4/5/news"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r[0][-5:]: r[1] for r in url_rules.judge_urls(pages).where("rule is null").select("row.url", "verdict").collect()}
    assert found == {"promo": "block", "/news": "allow"}


def test_mined_rules_equal_those_of_counted_token_sets(spark):
    rng = Random(4)
    tokens = ["host:a", "host:b", "path0:x", "path1:y", "deep4:v", "deep5:w", "deep6:z"]
    rows = [([t for t in tokens if rng.random() < 0.6], rng.choice(["allow", "block", "block"])) for _ in range(200)]
    want = {}
    for size in range(1, len(tokens) + 1):
        for chosen in itertools.combinations(sorted(tokens), size):
            verdicts = [v for have, v in rows if set(chosen) <= set(have)]
            for verdict in set(verdicts):
                n = verdicts.count(verdict)
                if sum(t.startswith("deep") for t in chosen) <= 1 and n >= 0.05 * len(rows) and n >= 0.6 * len(verdicts):
                    want[chosen, verdict] = (round(n / len(verdicts), 9), round(n / len(rows), 9))
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    found = url_rules.mine_rules(labelled, 0.05, 0.6).collect()
    assert len(found) == len(want) > 20
    assert {(tuple(r["antecedent"]), r["verdict"]): (round(r["confidence"], 9), round(r["support"], 9)) for r in found} == want
    assert url_rules.mine_rules(labelled.limit(0)).isEmpty()


def test_revisits_stand_for_the_latest_earlier_response(spark):
    def at(hours):
        return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)

    rows = [
        (1, "http://a.org/x", at(0), 200, {"ETag": "1", "Content-Length": "9", "Age": "1"}),
        (2, "https://www.A.org/x/#top", at(1), 304, {"etag": "1", "Content-Length": "0", "age": "7"}),
        (3, "http://a.org/x", at(1), 200, {"ETag": "2"}),
        (4, "http://a.org/x", at(100), 304, {"ETag": "2"}),
        (5, "http://a.org/x", at(101), 304, {"ETag": "1"}),
        (6, "http://b.org/", at(5), 304, None), (7, None, at(5), 304, {}), (8, "http://a.org/x", None, 304, {}),
        (9, "http://a.org/x", at(0), 304, {}), (10, "http://a.org/x", at(3), 500, {}),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: (r["refers_to"], r["outcome"], r["headers"]) for r in resolve_revisits(frame).collect()}
    assert found.keys() == {2, 4, 5, 6, 7, 8, 9}
    assert found[2] == (1, "resolved", {"etag": "1", "content-length": "9", "age": "7"})
    assert found[4][:2] == (3, "resolved") and found[5][:2] == (None, "changed")
    assert {found[i][:2] for i in (6, 7, 8, 9)} == {(None, "missing")}
    assert resolve_revisits(frame.limit(0)).isEmpty()


def test_spellings_of_addresses_headers_and_validators(spark):
    at = [dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2)]
    rows = [(1, "http://a.org/%7Ex/%2fy%zz?q=%41", at[0], 200, {"ETag": '"1"', "etag": '"1"', "X": None}),
            (2, "http://a.org/~x/%2Fy%zz?q=A", at[1], 304, {"Etag": 'W/"1"', "ETAG": 'W/"0"'}),
            (3, "http://a.org/~x//y%zz?q=A", at[1], 304, {})]
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: (r["refers_to"], r["outcome"], r["headers"]) for r in resolve_revisits(frame).collect()}
    assert found == {2: (1, "resolved", {"etag": 'W/"1"'}), 3: (None, "missing", {})}


def test_revisits_equal_a_search_through_all_responses(spark):
    random = Random(7)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, random.choice(["http://a.org/x", "http://A.org/x/", "http://b.org/"]),
             start + dt.timedelta(hours=random.randrange(200)), random.choice([200, 304, 304]),
             random.choice([{}, {"ETag": "1"}, {"etag": "W/1"}, {"ETag": "2"}])) for i in range(400)]
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: (r["refers_to"], r["outcome"]) for r in resolve_revisits(frame).collect()}

    def tag(headers):
        return next((v.removeprefix("W/") for v in headers.values()), None)

    for i, url, at, status, headers in rows:
        if status == 304:
            earlier = [(a, j, h) for j, u, a, s, h in rows if s == 200 and a < at and ("b.org" in u) == ("b.org" in url)]
            _, source, stored = max(earlier, key=lambda e: e[:2], default=(None, None, {}))
            changed = None not in (tag(headers), tag(stored)) and tag(headers) != tag(stored)
            want = (None, "missing") if source is None else (None, "changed") if changed else (source, "resolved")
            assert found.pop(i) == want
    assert not found


def test_every_stage_keeps_the_columns_and_takes_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            frame = stage(spark, frame, odd)
            assert frame.columns == docs.columns
        frame.count()
    assert corpus_pipeline.run(spark, odd).count() > 0
