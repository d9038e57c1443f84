"""Language identification by a linear-chain conditional random field over words.

Every word is scored by its character n-grams (those at its edges are its affixes) and by
itself, if the fit has seen it; learned transitions tie neighbouring words together. The
forward-backward algorithm gives each word's probability per language, so that a text
which switches languages is labelled word by word. A document gets the language that most
of its words have.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwave.llm.frames import held_out, map_texts
from tillwave.sources.tables import read_table

# A fit reads at most this many documents of each language, picked by a hash of their id.
FIT_DOCUMENTS = 250
UNKNOWN = "und"
# Words are labelled side by side in stretches of this many, which hand on what they know
# of their neighbours; a text's last stretch may be shorter.
CHAIN = 64
NGRAMS = (2, 3, 4)
NGRAM_SLOTS = 1 << 16
WORD_SLOTS = 1 << 18
# For the fit, texts are cut into runs of this many words and shuffled, so that chains
# hold changes of language to learn from.
RUN = 16
EPOCHS = 30
# Word scores a Python worker keeps at most before it starts afresh.
CACHED_WORDS = 400_000

_LETTERS = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    """Languages, feature weights (a row per slot) and transition scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words, and where each word's slots start."""
    # Every word stands between marks, so n-grams at its edges differ from inner ones.
    text = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    slots = [WORD_SLOTS - 1 & pd.util.hash_array(np.array(words, dtype=object), categorize=False)
             .astype(np.int64)]
    slots[0] += NGRAM_SLOTS
    owners = [np.arange(len(words))]
    code = text.copy()
    for n in range(2, max(NGRAMS) + 1):
        code = code[:-1] * np.uint64(0x9E3779B1) + text[n - 1:]
        if n in NGRAMS:
            inside = np.flatnonzero(np.arange(len(code)) + n <= (starts + sizes)[owner[:len(code)]])
            mixed = code[inside] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(n)
            slots.append((mixed >> np.uint64(48)).astype(np.int64) % NGRAM_SLOTS)
            owners.append(owner[inside])
    owners, slots = np.concatenate(owners), np.concatenate(slots)
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(words))
    return slots[order], np.cumsum(counts) - counts


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """One row per word, one column per language."""
    slots, starts = _features(words)
    return np.add.reduceat(weights[slots], starts, axis=0)


def _scaled(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


def _neighbours(likely: np.ndarray, step: np.ndarray, present: np.ndarray,
                follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each chain say about its first and last word.

    A chain passes on a product of matrices, one per word, so the chains of a text are joined
    without going through their words again.
    """
    chains, length, count = likely.shape
    passed = np.eye(count) * likely[:, 0, None]
    for t in range(1, length):
        ahead = (passed @ step) * likely[:, t, None]
        passed = np.where(present[:, t, None, None], ahead / ahead.sum(axis=(1, 2), keepdims=True), passed)
    before, after = np.ones((chains, count)), np.ones((chains, count))
    number = np.arange(chains)
    number -= np.maximum.accumulate(np.where(follows, 0, number))
    # All texts' second chains, then their third ones, and so on; backwards for what comes after.
    places = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])[1:]
    for at in places:
        before[at] = _scaled(np.einsum("ci,cij->cj", before[at - 1], passed[at - 1]) @ step)
    for at in reversed(places):
        after[at - 1] = _scaled(np.einsum("cij,cj->ci", passed[at], after[at]) @ step.T)
    return before, after


def marginals(scores: np.ndarray, transitions: np.ndarray, present: np.ndarray,
              follows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is (chains, places, languages); ``present`` tells which places hold a word, and
    ``follows`` which chains go on with the text of the one before (none, if not given).
    Returns each word's probability per language, and the expected number of transitions
    within chains.
    """
    likely = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward = np.empty_like(likely)
    backward = np.ones_like(likely)
    if follows is not None and follows.any():
        before, backward[:, -1] = _neighbours(likely, step, present, follows)
        forward[:, 0] = _scaled(before * likely[:, 0])
    else:
        forward[:, 0] = _scaled(likely[:, 0])
    for t in range(1, likely.shape[1]):
        ahead = (forward[:, t - 1] @ step) * likely[:, t]
        forward[:, t] = ahead / ahead.sum(axis=1, keepdims=True)
    moves = np.zeros_like(step)
    for t in range(likely.shape[1] - 2, -1, -1):
        after = likely[:, t + 1] * backward[:, t + 1]
        back = after @ step.T
        pair = (forward[:, t] * back).sum(axis=1, keepdims=True)
        here = present[:, t + 1, None]
        moves += step * ((forward[:, t] * here / pair).T @ after)
        backward[:, t] = np.where(here, back / back.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), moves


def _train(words: list[str], tags: np.ndarray, languages: list[str]) -> Model:
    """Weights that maximise the likelihood of the tags (gradient ascent with AdaGrad)."""
    count = len(languages)
    length = -(-len(words) // CHAIN) * CHAIN
    kinds, types = pd.factorize(np.array(words, dtype=object))
    kinds = np.append(kinds, np.zeros(length - len(words), dtype=np.int64))
    present = (np.arange(length) < len(words)).reshape(-1, CHAIN)
    truth = np.zeros((length, count))
    truth[np.arange(len(words)), tags] = 1
    slots, starts = _features(list(types))
    repeats = np.diff(np.append(starts, len(slots)))
    tagged = truth.reshape(-1, CHAIN, count)
    seen_moves = np.einsum("cti,ctj->ij", tagged[:, :-1], tagged[:, 1:])
    weights = np.zeros((NGRAM_SLOTS + WORD_SLOTS, count))
    steps, transitions, move_steps = np.full_like(weights, 1e-6), np.zeros((count, count)), 1e-6
    for _ in range(EPOCHS):
        scores = np.add.reduceat(weights[slots], starts, axis=0)[kinds].reshape(-1, CHAIN, count)
        expected, moves = marginals(scores, transitions, present)
        error = (truth - expected.reshape(-1, count)) * present.reshape(-1, 1)
        for k in range(count):
            by_type = np.bincount(kinds, weights=error[:, k], minlength=len(types))
            slope = np.bincount(slots, weights=np.repeat(by_type, repeats), minlength=len(weights))
            slope -= 0.01 * weights[:, k]
            steps[:, k] += slope ** 2
            weights[:, k] += 0.2 * slope / np.sqrt(steps[:, k])
        slope = seen_moves - moves - 0.01 * transitions
        move_steps = move_steps + slope ** 2
        transitions = transitions + 0.2 * slope / np.sqrt(move_steps)
    return Model(languages, weights.astype(np.float32), transitions)


def fit(docs: DataFrame, per_language: int = FIT_DOCUMENTS) -> Model | None:
    """Learn from documents with a language outside the held-out fold, at most
    ``per_language`` of each; None if there are none."""
    tagged = docs.where("lang is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (tagged.select("doc_id", "lang").withColumn("place", place)
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    rows = tagged.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    runs = []
    for row in sorted(rows.collect(), key=lambda r: r["doc_id"]):
        words = _LETTERS.findall((row["text"] or "").lower())
        runs += [(words[i:i + RUN], row["lang"]) for i in range(0, len(words), RUN)]
    if not runs:
        return None
    languages = sorted({lang for _, lang in runs})
    order = np.random.default_rng(7).permutation(len(runs))
    words = list(chain.from_iterable(runs[i][0] for i in order))
    tags = np.concatenate([np.full(len(runs[i][0]), languages.index(runs[i][1])) for i in order])
    return _train(words, tags, languages)


class Labeller:
    """Labels the words of many texts; scores of words already met are kept for a while."""

    def __init__(self, model: Model):
        self.model, self.places, self.scores = model, {}, [np.zeros((1, len(model.languages)))]

    def _look_up(self, words: list[str]) -> np.ndarray:
        if len(self.places) > CACHED_WORDS:
            self.places, self.scores = {}, self.scores[:1]
        new = list(dict.fromkeys(w for w in words if w not in self.places))
        if new:
            self.places.update(zip(new, range(len(self.places) + 1, len(self.places) + len(new) + 1)))
            self.scores = [np.concatenate([*self.scores, word_scores(new, self.model.weights)])]
        return np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))

    def word_labels(self, texts: list[str]) -> tuple[list[list[str]], np.ndarray]:
        """The words of each text, and the probabilities per language of all words in order."""
        lists = [_LETTERS.findall(t.lower()) for t in texts]
        counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        if not counts.sum():
            return lists, np.zeros((0, len(self.model.languages)))
        padded = -(-counts // CHAIN) * CHAIN
        place = np.arange(counts.sum()) + np.repeat(np.cumsum(padded) - padded - np.cumsum(counts) + counts, counts)
        kinds = np.zeros(padded.sum(), dtype=np.int64)
        kinds[place] = self._look_up(list(chain.from_iterable(lists)))
        shape = (-1, CHAIN)
        follows = np.ones(len(kinds) // CHAIN, dtype=bool)
        follows[((np.cumsum(padded) - padded) // CHAIN)[counts > 0]] = False
        found, _ = marginals(self.scores[0][kinds].reshape(*shape, len(self.model.languages)),
                             self.model.transitions, (kinds > 0).reshape(shape), follows)
        return lists, found.reshape(-1, len(self.model.languages))[place]


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred`` and ``score``, its share of the words.

    Texts without a letter, null and empty ones included, are ``und`` with score 0, as is
    every text if there is no model. Ties go to the language first by name.
    """
    if model is None:
        return docs.drop("text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    labellers: list[Labeller] = []

    def run(texts: list[str]) -> dict[str, object]:
        if not labellers:
            labellers.append(Labeller(shared.value))
        lists, found = labellers[0].word_labels(texts)
        totals = np.zeros((len(texts), found.shape[1]))
        filled = np.array([i for i, words in enumerate(lists) if words], dtype=np.int64)
        if len(filled):
            counts = np.array([len(lists[i]) for i in filled])
            totals[filled] = np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        best = totals.argmax(axis=1)
        known = [any(c.isalpha() for w in words for c in w) for words in lists]
        return {"lang_pred": [shared.value.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                "score": [min(float(t[b]), 1.0) if k else 0.0 for t, b, k in zip(totals, best, known)]}

    return map_texts(docs, "text", "lang_pred string, score double", run)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out`` (never learned from),
    ``lang_pred`` and ``score``."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict(docs.select("doc_id", "text"), fit(docs.select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
