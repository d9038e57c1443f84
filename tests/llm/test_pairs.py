"""Near duplicates and benchmark leaks against brute force; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillwave.llm.decontamination import drop_contaminated, find_leaks
from tillwave.llm.near_duplicates import (
    components,
    crossing_pairs,
    drop_near_duplicates,
    least_matches,
    link_counts,
    near_duplicate_classes,
)
from tillwave.llm.shingles import shingle_codes, words

DOCS = "doc_id long, text string"


def _shingles(text, size=5):
    found = words(text or "")
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def _text(rng, length):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(length))


def _corpus():
    """Texts, near copies with some words changed, exact copies, and odd rows."""
    rng = random.Random(3)
    rows = []
    for base in range(12):
        text = _text(rng, rng.choice([8, 60, 200])).split()
        rows.append(" ".join(text))
        for changes in (0, 1, 2, 4, 8):
            copy = list(text)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += [None, None, "", "?!", "one", "one", "two words", "A b c d e f", "a, B c D e f!", _text(rng, 30_000)]
    return [(i, t) for i, t in enumerate(rows)] + [(None, "a row without an id of its own"), (3, rows[3])]


def test_classes_equal_those_of_all_compared_pairs(spark):
    rows = _corpus()
    sets = [_shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    want = sorted(((r[0], rows[find(i)][0]) for i, r in enumerate(rows)), key=str)
    found = near_duplicate_classes(spark.createDataFrame(rows, DOCS))
    assert sorted(((r["doc_id"], r["class_id"]) for r in found.collect()), key=str) == want


def test_copies_unlike_each_other_join_their_original(spark):
    rng = random.Random(5)
    original = _text(rng, 100).split()
    rows = [" ".join(original)]
    for i in range(40):
        copy = list(original)
        copy[5 + i], copy[50 + i] = "changed", "edited"
        rows.append(" ".join(copy))
    passage = _text(rng, 60)
    rows += [f"{passage} {_text(rng, 40)}" for _ in range(40)]
    assert len(_shingles(rows[1]) & _shingles(rows[20])) < 0.8 * len(_shingles(rows[1]) | _shingles(rows[20]))
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(rows)), DOCS))
    classes = {r["doc_id"]: r["class_id"] for r in found.collect()}
    assert classes == {i: 0 if i <= 40 else i for i in range(len(rows))}


def _link_numbers(rows):
    sets = [_shingles(text) for text in rows]
    return [sum(bool(a) and a != b and len(a & b) >= 0.8 * len(a | b) for b in {frozenset(s) for s in sets})
            for a in sets]


def test_every_link_inside_a_group_counts(spark):
    rng = random.Random(8)
    original = _text(rng, 300).split()
    rows = [text for _, text in _corpus() if text]
    for i in range(60):
        copy = list(original)
        for _ in range(i // 8 + 1):
            copy[rng.randrange(300)] = f"changed{i}"
        rows.append(" ".join(copy))
    want = _link_numbers(rows)
    assert max(want) > 25
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(rows)), DOCS))
    assert {r["doc_id"]: r["links"] for r in found.collect()} == dict(enumerate(want))


def test_links_between_blocks_of_a_large_group_count_once(spark):
    rng = random.Random(9)
    original = _text(rng, 60).split()
    rows = []
    for i in range(700):
        copy = list(original)
        copy[rng.randrange(60)] = f"changed{i}"
        rows.append(" ".join(copy))
    texts = spark.createDataFrame([(i, 0, text) for i, text in enumerate(rows)], "set_id long, root long, text string")
    assert {r["set_id"]: r["links"] for r in link_counts(texts).collect()} == dict(enumerate(_link_numbers(rows)))


def test_rare_shingles_miss_no_pair_at_the_threshold(spark):
    rng = random.Random(11)
    rows = []
    for length in (1, 6, 14, 45, 300):
        original = _text(rng, length).split()
        for i in range(30):
            copy = original[:length - rng.randrange(length // 4 + 1)]
            for _ in range(rng.randrange(length // 40 + 2)):
                copy[rng.randrange(len(copy))] = f"changed{rng.randrange(3)}"
            rows.append((len(rows), 0 if i < 15 else i, " ".join(copy)))
    sets = [_shingles(text) for _, _, text in rows]
    want = {(i, j) for j in range(len(rows)) for i in range(j)
            if rows[i][1] != rows[j][1] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    left = spark.createDataFrame(rows, "set_id long, root long, text string")
    found = [tuple(r) for r in crossing_pairs(left).collect()]
    assert want and want <= set(found) and len(found) == len(set(found))
    assert all(a < b and rows[a][1] != rows[b][1] for a, b in found)


def test_copies_below_the_threshold_seldom_become_candidates(spark):
    rng = random.Random(12)
    original = _text(rng, 200).split()
    rows = []
    for i in range(120):
        copy = list(original)
        for place in range(6 + i % 5, 200, 33 if i < 60 else 66):
            copy[place] = f"changed{i}"
        rows.append((i, i if i < 60 else 60, " ".join(copy)))
    left = spark.createDataFrame(rows, "set_id long, root long, text string")
    assert crossing_pairs(left).count() < len(rows)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(_corpus(), DOCS).withColumns(
        {"row_key": F.lit("kept"), "set_id": F.lit(1), "root": F.lit(None).cast("string")})
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    classes = {r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert {r["doc_id"] for r in kept.collect()} == classes
    assert kept.where("doc_id = 3").count() <= 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_a_long_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == (
        {(i, 0) for i in range(41)} | {(100, 100), (101, 100)})


def test_pruning_never_needs_more_matches_than_the_threshold():
    for compared, needed in least_matches().items():
        assert 0 < needed < 0.8 * compared


def test_shingles_of_texts_do_not_depend_on_their_neighbours():
    texts = ["", "a b c", "a b c d e f", "x", "a b c d e f"]
    codes, starts = shingle_codes(texts)
    assert list(starts) == [0, 0, 1, 3, 4, 6]
    assert list(codes[1:3]) == list(codes[4:6]) == list(shingle_codes(["A, b; c d e f."])[0])


def _contained(item, text):
    size = min(len(words(item)), 5)
    found = _shingles(item, size) & _shingles(text, size)
    return len(found) >= 0.8 * len(_shingles(item, size))


def test_short_items_are_found_in_long_documents(spark):
    rng = random.Random(6)
    items = [(i, " ".join(f"item{i}x{k}" for k in range(i % 7 + 1))) for i in range(700)]
    docs = [(i, f"{_text(rng, rng.randrange(300))} {item} {_text(rng, 200)}") for i, item in items]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert all(d == i for d, i in pairs) and len(pairs) >= 0.99 * len(items)


def test_leaks_equal_those_of_all_compared_pairs(spark):
    rng = random.Random(5)
    items = [(i, _text(rng, n)) for i, n in enumerate([5, 9, 15, 40, 57, 130, 700, 1, 2, 3, 4])]
    docs = []
    for i, (_, item) in enumerate(items):
        for place in (0, 37, 900):
            docs.append((len(docs), f"{_text(rng, place)} {item.upper()} {_text(rng, 1200)}"))
        half = item.split()[:len(item.split()) // 2]
        docs.append((len(docs), f"{_text(rng, 50)} {' '.join(half)} {_text(rng, 50)}"))
    docs += [(900, None), (901, ""), (902, items[3][1]), (902, items[3][1]), (None, items[4][1])]
    docs += [(903, "Stop"), (904, "go on, stop!"), (905, "on we go")]
    items += [(90, None), (91, ""), (92, "?!"), (93, "stop"), (94, "go on")]
    want = {(d, i) for d, text in docs for i, item in items
            if words(item or "") and _contained(item, text or "")}
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in find_leaks(*frames).collect()]
    assert set(found) == want and len(found) == len(want)
    kept = drop_contaminated(frames[0].withColumn("row_key", F.lit("x")), frames[1])
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert sorted((r["doc_id"] for r in kept.collect())) == sorted(d for d, _ in docs if d not in {w[0] for w in want})
    assert find_leaks(frames[0], frames[1].limit(0)).count() == 0
