"""Toxicity scores from a weighted finite-state grammar over clauses.

Four small transducers read a clause word by word and mark it: insults and
threats (the matches), a target (someone addressed), a negation and reported
speech.  Their product, built state by state as words arrive, gives each match
a kind: plain, aimed at someone, negated or reported.  A document's score
weighs the kinds of its matched clauses, so "you are an idiot" counts for more
than "he said he was no idiot".

The insult lexicon starts from the words below and grows from labelled
documents: words and word stems that toxic documents hold and others do not.
The weights of the kinds are fitted on the same bounded sample.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import corpus_table, documents
from kinfold.llm.training import fit_logistic, held_out, probability, training_sample

SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.7

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons scum scumbag loser losers trash clown pathetic worthless stupid disgusting dumbass bastard
    bitch asshole imbecile retard dummkopf arschloch trottel abschaum wichser depp connard salaud abruti ordure
    imbécile gilipollas idiota imbécil cabrón basura estúpido estúpida""".split())
THREATS = frozenset("""
    kill hurt destroy beat burn stab shoot umbringen töten verprügeln tuer frapper détruire matar golpear destruir""".split())
INTENT = frozenset("will gonna shall going werde werden vais allons voy vamos".split())
TARGETS = frozenset("""
    you your yours yourself u they them he him she her du dich dir ihr ihn euch sie tu toi te vous ils elles tú ti vosotros
    ellos ustedes""".split())
NEGATIONS = frozenset("not no never neither without nicht kein keine nie ne pas jamais sans nunca jamás sin".split())
REPORTS = frozenset("""
    said says quoted quote reported reportedly wrote claimed sagte schrieb zitierte laut disait écrit selon dijo escribió
    según""".split())

STEM_LENGTHS = range(4, 9)
REACH = 4  # words over which a negation holds
_TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_KINDS = ("plain", "aimed", "negated", "reported", "threat")
_CACHED_WORDS = 200_000


class Lexicon:
    """Maps a word to its grammar symbol; stems match every word that begins with them."""

    def __init__(self, words: Iterable[str], stems: Iterable[str]) -> None:
        self.words, self.stems = frozenset(words), frozenset(stems)
        self._lengths = sorted({len(s) for s in self.stems})
        self._seen: dict[str, str] = {}

    def __call__(self, word: str) -> str:
        symbol = self._seen.get(word)
        if symbol is None:
            if len(self._seen) >= _CACHED_WORDS:
                self._seen.clear()
            symbol = self._seen[word] = self._symbol(word.lower())
        return symbol

    def _symbol(self, word: str) -> str:
        if word in self.words or any(word[:n] in self.stems for n in self._lengths):
            return "insult"
        for symbol, known in (("threat", THREATS), ("intent", INTENT), ("target", TARGETS), ("negation", NEGATIONS),
                              ("report", REPORTS)):
            if word in known:
                return symbol
        return "end" if word in ".!?;:\n" else "word"


# Each transducer maps (its state, symbol) to its next state; what is not listed keeps the state.
NEGATION = {(n, s): max(0, n - 1) for n in range(REACH + 1) for s in ("word", "target", "intent", "report", "insult", "threat")}
NEGATION |= {(n, "negation"): REACH for n in range(REACH + 1)}
REPORTED = {(0, "report"): 1}
TARGET = {(0, "target"): 1}
INTENDED = {(0, "intent"): 1, (1, "threat"): 2}  # 2: a threat was uttered and completes once it has a target
TRANSDUCERS = (NEGATION, REPORTED, TARGET, INTENDED)
START = (0, 0, 0, 0)


class Grammar:
    """The product of the transducers; its transitions are made when first taken."""

    def __init__(self) -> None:
        self._steps: dict[tuple, tuple] = {}

    def step(self, state: tuple, symbol: str) -> tuple[tuple, str | None]:
        """Next state and the kind of match this symbol completes, if any."""
        known = self._steps.get((state, symbol))
        if known is None:
            after = START if symbol == "end" else tuple(
                t.get((own, symbol), own) for t, own in zip(TRANSDUCERS, state, strict=True))
            negated, reported, aimed, intended = state
            kind = None
            threatened = (symbol == "threat" and intended and aimed) or (symbol == "target" and intended == 2 and not aimed)
            if symbol == "insult" or threatened:
                kind = ("reported" if reported else "negated" if negated else
                        "threat" if threatened else "aimed" if aimed else "plain")
            known = self._steps[state, symbol] = after, kind
        return known

    def matches(self, symbols: Iterable[str]) -> Counter:
        """Matched kinds over a document, and under ``clauses`` the clauses that hold any."""
        found, state, open_clause = Counter(), START, False
        for symbol in symbols:
            state, kind = self.step(state, symbol)
            if kind:
                found[kind] += 1
                found["clauses"] += not open_clause
                open_clause = True
            elif symbol == "end":
                open_clause = False
        return found


def clause_features(text: str | None, lexicon: Lexicon, grammar: Grammar) -> tuple[float, ...]:
    tokens = _TOKENS.findall(text or "")
    symbols = [lexicon(t) for t in tokens]
    found = grammar.matches(symbols) if "insult" in symbols or "threat" in symbols else {}
    total = sum(found.get(k, 0) for k in _KINDS)
    return (*(np.log1p(found.get(k, 0)) for k in _KINDS), np.log1p(found.get("clauses", 0)),
            np.log1p(1000 * total / max(50, len(tokens))))


# Weights before any label is seen: a match counts, less so when negated or reported.
PRIOR = np.array([1.5, 2.0, 0.5, 0.5, 2.0, 1.0, 0.5, -3.0])


def learn_lexicon(words: list[set[str]], toxic: np.ndarray, least: int = 4, ratio: float = 2.0) -> tuple[set, set]:
    """Words and stems that toxic documents hold at over ``e ** ratio`` times the rate of others.

    Chosen one by one, each time the one found in most toxic documents not
    yet explained twice, until none explains ``least`` of them.
    """
    def terms(found: set[str]) -> set[str]:
        return found | {w[:n] + "*" for w in found for n in STEM_LENGTHS if len(w) >= n}

    bad, seen = int(toxic.sum()), Counter()
    for found, y in zip(words, toxic, strict=True):
        if y:
            seen.update(terms(found))
    candidates = {t for t, n in seen.items() if n >= least}
    clean = Counter()
    for found, y in zip(words, toxic, strict=True):
        if not y:
            clean.update(candidates & terms(found))
    rate = {t: np.log((seen[t] + 0.5) / (bad + 1)) - np.log((clean[t] + 0.5) / (len(words) - bad + 1)) for t in candidates}
    good = {t for t in candidates if rate[t] >= ratio}
    holders = defaultdict(set)
    for i, (found, y) in enumerate(zip(words, toxic, strict=True)):
        if y:
            for t in good & terms(found):
                holders[t].add(i)
    open_twice, chosen = {i: 2 for i in np.flatnonzero(toxic)}, []
    while holders:
        gain = {t: (sum(i in open_twice for i in at) * min(1.0, rate[t] / 5), t) for t, at in holders.items()}
        best = max(gain, key=lambda t: (gain[t][0], -len(t), t))
        if gain[best][0] < least:
            break
        for i in holders.pop(best):
            if i in open_twice:
                open_twice[i] -= 1
                if not open_twice[i]:
                    del open_twice[i]
        chosen.append(best)
        holders = {t: at for t, at in holders.items() if gain[t][0] >= least}
    return {t for t in chosen if t[-1] != "*"}, {t[:-1] for t in chosen if t[-1] == "*"}


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    sample = pd.concat(frames).sort_values("doc_id", ignore_index=True)
    label = sample["label"].to_numpy()
    words = [set(re.findall(r"[^\W\d_]{3,}", (t or "").lower())) for t in sample["text"]]
    learning = np.arange(len(sample)) % 3 != 0  # weights are fitted where the lexicon was not learned
    found, stems = learn_lexicon([w for w, use in zip(words, learning, strict=True) if use], label[learning])
    lexicon, grammar = Lexicon(INSULTS | found, stems), Grammar()
    x = np.array([clause_features(t, lexicon, grammar) for t in sample["text"][~learning]]).reshape(-1, len(PRIOR) - 1)
    beta = fit_logistic(x, label[~learning], sample["weight"].to_numpy(float)[~learning], PRIOR, 0.3)
    yield pd.DataFrame({"words": [sorted(found)], "stems": [sorted(stems)], "beta": [beta.tolist()]})


def train_toxicity_grammar(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> dict:
    """Learn lexicon and weights from at most ``per_class`` labelled documents of each class."""
    fitted = training_sample(docs, labels, "toxic", per_class).repartition(1).mapInPandas(
        _fit, "words array<string>, stems array<string>, beta array<double>").collect()
    return fitted[0].asDict() if fitted else {"words": [], "stems": [], "beta": PRIOR.tolist()}


def toxicity_score(text: Column | str, model: dict) -> Column:
    """Probability that a text is toxic; null counts as empty, and a text without matches gets the lowest score."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, grammar = Lexicon(INSULTS | set(model["words"]), model["stems"]), Grammar()
        beta = np.array(model["beta"])
        for texts in batches:
            x = np.array([clause_features(t, lexicon, grammar) for t in texts]).reshape(-1, len(beta) - 1)
            yield pd.Series(probability(x @ beta[:-1] + beta[-1]))

    return F.pandas_udf(scores, "double")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` scored below ``threshold``, with all their columns."""
    return docs.where(toxicity_score("text", train_toxicity_grammar(docs, labels)) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents outside the held-out third."""
    docs = documents(spark, folder)
    model = train_toxicity_grammar(docs, corpus_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score("text", model).alias("score")).select(
        "*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
