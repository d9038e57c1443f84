"""The audit of filter orders and the document-term matrix under it; all rows are made up."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import duckdb

from tests.compare import assert_same_rows
from tillwave.llm import filter_audit, term_matrix

DOCS = "doc_id long, text string, lang string, digest string"
LONG = " ".join(f"w{i}" for i in range(150))
ROWS = [
    (1, LONG, "en", "own column"), (2, LONG, "en", None), (3, LONG, None, None), (4, LONG.upper(), "en", None),
    (5, "same " * 200, "de", None), (6, "same " * 200, "en", None), (7, None, None, None), (8, "", "", None),
    (9, "\t\x0b   é x", "fr", None), (10, "50% & more", "fr", None), (10, "50% & more", "fr", None),
    (None, "same " * 200, "de", None), (11, LONG + " #", "en", None), (0, "only copy", "xx", None),
    (12, "Only copy", "xx", None), (13, "only copy", "en", None),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, None, None), (6, 1, None), (13, 1, 1), (99, 1, 1), (13, 0, 0)]


def _audit_by_hand(rows, labels):
    """Run every order of the filters over the documents, one document at a time."""
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    texts = [(d, t or "", lang or "") for d, t, lang, _ in rows]
    fails = []
    for doc_id, text, _ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copies = [d for d, t, _ in texts if t == text and d is not None]
        fails.append({f for f, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": copies and (doc_id is None or min(copies) < doc_id)}.items() if failed})
    result, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, f in enumerate(order):
            for part in {t[2] for t in texts}:
                mine = [(d, x) for (d, _, p), x in zip(texts, fails) if p == part]
                removed = [d for d, x in mine if f in x and not x & set(order[:step])]
                shapley[part, f] += len(removed)
                result[part, order, step + 1] = [
                    sum(not x & set(order[:step + 1]) for _, x in mine), len(removed),
                    sum(f in x for _, x in mine) - len(removed), sum(x == {f} for _, x in mine),
                    sum(d in good for d in removed), sum(d in toxic for d in removed)]
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in result.items()}


def test_every_order_equals_running_the_filters(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _audit_by_hand(ROWS, LABELS)
    assert len(found) == 600 * len({r[2] or "" for r in ROWS})
    empty = filter_audit.failure_counts(docs.limit(0), labels.limit(0))
    assert filter_audit.audit_orders(empty).isEmpty()


def test_audit_equals_its_sql(spark, odd):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{odd}/{table}.parquet')")
    assert_same_rows(filter_audit.filter_interactions(spark, odd), con, filter_audit.FILTER_INTERACTIONS_SQL)


def test_shards_hold_the_words_of_every_text(spark):
    docs = spark.createDataFrame(ROWS, DOCS).repartition(3)
    # Eight bits make most of the words share a hash, as two of many billions do otherwise.
    for bits in (63, 8):
        codes = term_matrix.shared_codes(docs, bits)
        assert bool(codes) == (bits == 8) and len(set(codes.values())) == len(codes)
        words, rows = {}, []
        for shard in term_matrix.term_shards(docs, codes, bits).collect():
            for i, document in enumerate(shard["documents"]):
                entries = slice(*shard["offsets"][i:i + 2])
                rows.append((document["doc_id"], sorted(shard["counts"][entries])))
                if document["doc_id"] == 1:
                    words[1] = set(shard["codes"][entries])
                if document["doc_id"] == 11:
                    words[11] = set(shard["codes"][entries])
        want = [(d, sorted(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")).values())) for d, t, *_ in ROWS]
        assert sorted(rows, key=str) == sorted(want, key=str)
        assert len(words[1]) == 150 and words[1] < words[11] and len(words[11]) == 151


def test_a_text_beyond_the_shard_size_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 100)
    import pyarrow as pa

    texts = pa.array(["a b", None, "", "x " * 500, "", "c", None])
    parts = list(term_matrix._byte_slices(texts))
    assert pa.concat_arrays(parts) == texts and len(parts) == 3
    row, words = term_matrix._words(texts[1:])
    assert row.tolist() == [2] * 500 + [4] and set(words.dictionary.to_pylist()) == {b"x", b"c"}
