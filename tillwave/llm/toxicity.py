"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are first read as roles: insult, threat, target ("you"), negation, reported speech.
Small transducers rewrite the role sequence of a clause - a target shortly behind a threat is
threatened, an insult behind a target aimed, and either behind a negation denied or behind a
verb of speech reported - and are composed into one machine that reads each clause once. A
threat without a target ("beat the eggs") weighs nothing. A document's weight is the sum over
its different matches, by length beyond a few pages, so that neither repeating nor joining
harmless texts makes them toxic; its score is the share of labelled documents of like weight
that are toxic. Insults are learned from labelled documents in whatever languages they have,
as words and as word stems, so that inflected forms and compounds count too; the other roles
are closed lists in English, German, French and Spanish.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.frames import held_out, map_texts, packed, stored
from tillwave.sources.tables import read_table

# Labelled documents a fit reads at most, picked by a hash of their id.
FIT_DOCUMENTS = 10_000
TOXIC_SCORE = 0.3

ROLES = {
    "insult": "idiot moron stupid scum loser trash worthless pathetic",
    "threat": "kill hurt destroy beat shoot stab burn crush töte töten umbringen schlage tuer frapper brûler matar mato golpear",
    "target": "you your yours yourself he she him her u ur dich dir dein toi ton ti",
    "negation": "not no never neither nor hardly isn aren wasn weren don doesn didn nicht kein keine nie pas jamais nunca",
    "report": "said says say told wrote writes called calls claimed quoted reported alleged sagte nannte dit dijo",
}
# What a matched word adds by its final reading; a word with several marks takes the product.
# A learned stem also begins harmless words, so one match tells less than a whole word.
WEIGHTS = {"insult": 1.0, "stem": 0.5, "target+threatened": 1.0}
MARKS = {"aimed": 1.5, "denied": 0.3, "reported": 0.5}
# Words behind a threat in which a target is threatened.
THREAT_REACH = 2
# Texts of more characters than this are weighed by their matches per so many.
FULL_LENGTH = 6000
NEGATION_REACH = 3

# Learned insults: at least this log-likelihood ratio between toxic and clean documents
# (chance alone rarely passes 25 in a vocabulary of a million words), mostly in toxic ones.
MIN_EVIDENCE = 30.0
MIN_TOXIC_SHARE = 0.8
MAX_LEARNED = 10_000
# Lengths of the word beginnings tried as stems; a stem is written with a star.
STEM_LENGTHS = range(4, 9)

_CLAUSE = re.compile(r"[.!?;:,\n]+")
_WORD = re.compile(r"\w+")
_OTHER = "word"


class Transducer(NamedTuple):
    """Arcs (state, symbol) -> (next state, written symbol); every clause starts in state 0."""

    arcs: dict[tuple[int, str], tuple[int, str]]


def _marking(mark: str, opener: str, reach: int, symbols: list[str], marked: tuple[str, ...]) -> Transducer:
    """Marks the ``marked`` symbols up to ``reach`` words behind an ``opener`` (0: clause end)."""
    arcs = {}
    last = reach or 1
    for state in range(last + 1):
        for symbol in symbols:
            after = last if symbol.split("+")[0] == opener else state if not reach else max(state - 1, 0)
            arcs[state, symbol] = (after, f"{symbol}+{mark}" if state and symbol.startswith(marked) else symbol)
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that does what ``second`` does to the output of ``first``."""
    numbers, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        here = todo.pop()
        for (state, symbol), (after, middle) in first.arcs.items():
            if state != here[0]:
                continue
            beyond, written = second.arcs[here[1], middle]
            if (after, beyond) not in numbers:
                numbers[after, beyond] = len(numbers)
                todo.append((after, beyond))
            arcs[numbers[here], symbol] = (numbers[after, beyond], written)
    return Transducer(arcs)


def clause_grammar() -> Transducer:
    """The composed machine for a clause."""
    symbols = [*ROLES, "stem", _OTHER]
    machine = None
    insults, weighed = ("insult", "stem"), tuple(WEIGHTS)
    for mark, opener, reach, marked in (("threatened", "threat", THREAT_REACH, ("target",)),
                                        ("aimed", "target", 0, insults),
                                        ("denied", "negation", NEGATION_REACH, weighed),
                                        ("reported", "report", 0, weighed)):
        step = _marking(mark, opener, reach, symbols, marked)
        machine = compose(machine, step) if machine else step
        symbols = sorted({*symbols, *(out for _, out in step.arcs.values())})
    return machine


def symbol_weight(symbol: str) -> float:
    weight = next((w for start, w in WEIGHTS.items() if symbol.startswith(start)), 0.0)
    for mark in symbol.split("+"):
        weight *= MARKS.get(mark, 1.0)
    return weight


def role_lexicon(insults: list[str] = ()) -> dict[str, str]:
    """Role of each listed word; learned ``insults`` never replace a listed role."""
    listed = {word: role for role, entries in ROLES.items() for word in entries.split()}
    return {word: "stem" if word[-1] == "*" else "insult" for word in insults} | listed


def role_of(word: str, roles: dict[str, str]) -> str:
    """The role of a word as listed, else of its shortest listed stem."""
    if word in roles:
        return roles[word]
    return next((roles[s] for n in STEM_LENGTHS if (s := f"{word[:n]}*") in roles and len(word) >= n), _OTHER)


def text_weight(text: str, roles: dict[str, str], grammar: Transducer, trigger: re.Pattern[str]) -> float:
    """The summed weight of the different matches in ``text``, a word between its neighbours each.

    Repeats of a match count once, at the heaviest reading; a long text is weighed by length.
    """
    text = text.lower()
    if not trigger.search(text):
        return 0.0
    matches: dict[tuple[str, ...], float] = {}
    for clause in _CLAUSE.split(text):
        if trigger.search(clause):
            state, words = 0, _WORD.findall(clause)
            for i, word in enumerate(words):
                state, symbol = grammar.arcs[state, role_of(word, roles)]
                if weight := symbol_weight(symbol):
                    near = tuple(words[max(i - 1, 0):i + 2])
                    matches[near] = max(weight, matches.get(near, 0.0))
    return sum(matches.values()) / max(1.0, len(text) / FULL_LENGTH)


def learned_insults(labelled: DataFrame) -> list[str]:
    """Words and stems (``begin*``) that mark toxic documents, from ``text`` and ``toxic``.

    A word counts once per pair of neighbours, so that a passage copied into a thousand
    documents lends its words no more weight than one document would. Of nested stems the
    longest that keeps most toxic uses is taken: it begins the fewest harmless words.
    """
    word = F.filter(F.split(F.lower("text"), r"(?U)\W+"), lambda w: w != "")
    spots = F.transform(F.col("words"), lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("near")))
    seen = (labelled.select("toxic", word.alias("words")).select("toxic", F.explode(spots).alias("at"))
            .select("toxic", "at.word", "at.near").distinct())
    stems = [F.when(F.char_length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
             for n in STEM_LENGTHS]
    forms = seen.select("toxic", F.explode(F.array_compact(F.array("word", *stems))).alias("form"))
    counts = stored(forms.groupBy("form").agg(F.sum(F.col("toxic").cast("double")).alias("bad"),
                                              F.count(F.lit(1)).alias("n")).where("n >= 3"), "form-counts")
    rate = counts.where(~F.endswith("form", F.lit("*"))).agg(F.sum("bad") / F.sum("n")).first()[0]
    if not rate or rate >= 1:
        return []
    bad, n = F.col("bad"), F.col("n")
    good = n - bad
    evidence = 2 * (bad * F.log(bad / (n * rate))
                    + F.when(good > 0, good * F.log(good / (n * (1 - rate)))).otherwise(0.0))
    found = (counts.where((bad > 0) & (bad / n >= MIN_TOXIC_SHARE)).where(evidence >= MIN_EVIDENCE)
             .orderBy(evidence.desc(), "form").limit(MAX_LEARNED))
    uses = {r["form"]: r["bad"] for r in found.select("form", "bad").collect()}
    longer = {f"{f[:n]}*" for f, seen_in in uses.items() if f[-1] == "*"
              for n in range(STEM_LENGTHS[0], len(f) - 1) if seen_in >= 0.8 * uses.get(f"{f[:n]}*", 2 * seen_in)}
    return sorted(uses.keys() - longer)


class Model(NamedTuple):
    """Word roles, and the toxic share of labelled documents by whole weight (rising)."""

    roles: dict[str, str]
    shares: list[float]


# Documents are told apart by weight in halves, up to this many.
_STEPS = 12


def _step(weight: float) -> int:
    return min(int(weight * 2 + 0.5), _STEPS)


def weigh(docs: DataFrame, roles: dict[str, str]) -> DataFrame:
    """``docs`` with ``text`` replaced by ``step``, its weight in halves."""
    marked = sorted((w for w, role in roles.items() if role in ("insult", "stem", "threat")), key=lambda w: (-len(w), w))
    trigger = re.compile(r"\b(?:" + "|".join(
        re.escape(w[:-1]) if w[-1] == "*" else rf"{re.escape(w)}\b" for w in marked) + ")")
    grammar = clause_grammar()

    def run(texts: list[str]) -> dict[str, object]:
        return {"step": [_step(text_weight(t, roles, grammar, trigger)) for t in texts]}

    return map_texts(docs, "text", "step int", run)


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = FIT_DOCUMENTS) -> Model:
    """Learn from at most ``max_documents`` labelled documents outside the held-out fold.

    Labels that are null, and labels without a document, are ignored. Without any label
    the listed words alone decide.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                      .select("text", "toxic"), "labelled-texts")
    roles = role_lexicon(learned_insults(labelled))
    found = defaultdict(lambda: (0, 0))
    for row in (weigh(labelled, roles).groupBy("step")
                .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).collect()):
        found[row["step"]] = (row["bad"], row["n"])
    # Where few documents have a weight, the share among those of up to that weight fills in.
    shares = [found[0][0] / max(found[0][1], 1)]
    lighter_bad = lighter = 0
    for step in range(1, _STEPS + 1):
        bad, n = found[step]
        lighter_bad, lighter = lighter_bad + bad, lighter + n
        usual = (lighter_bad + 1) / (lighter + 1)
        shares.append(max(shares[-1], (bad + 2 * usual) / (n + 2)))
    return Model(roles, shares)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``, 0 to 1; null and empty texts are scored
    as texts without any match."""
    shares = F.array(*[F.lit(float(s)) for s in model.shares])
    weighed = weigh(docs, model.roles)
    return weighed.select(*[c for c in weighed.columns if c != "step"],
                          F.element_at(shares, F.col("step") + 1).alias("score"))


def drop_toxic(docs: DataFrame, model: Model, limit: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without those that score ``limit`` or more; columns unchanged."""
    return (score(docs.select(packed(docs), "text"), model)
            .where(F.col("score") < limit).select("row.*"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document: ``doc_id``, ``held_out`` (never learned from),
    ``score`` and ``predicted`` (1 from a score of 0.3)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    scored = score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
