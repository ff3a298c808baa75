"""Toxic documents by a learned lexicon, matched with up to one misspelling.

The terms that set toxic documents apart form a trie. Intersected with the
Levenshtein automaton of distance one, it becomes a table of states that all
words of a text walk at once. A logistic model weighs the terms found, those
between quotation marks apart from the others.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.words import slices, text_bytes

# Training reads at most so many toxic and so many other documents.
SAMPLE = (2500, 5000)
# Terms in the lexicon at most, without the words beside their stems; those in most toxic documents come first.
TERMS = 300
# Shorter terms must be spelled right, and so must stems.
LEAST_MISSPELLED = 5
# Characters on both sides of a term in which quotation marks count.
WINDOW = 40
_QUOTES = [ord(c) for c in "\"“”„«»"]
_ONE_EDIT = 1


@dataclass
class Automaton:
    """``step[state, letter]`` is the next state, 0 if no term is left; ``term`` is 1 + the match of a state or 0."""

    letters: np.ndarray
    step: np.ndarray
    at_end: np.ndarray
    at_once: np.ndarray
    terms: list[str]


def build(terms: list[str]) -> Automaton:
    """Intersect the trie of ``terms`` with the automaton of one edit; a term ending in ``*`` is a stem."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    stems: dict[int, int] = {}
    loose = [False]
    for k, term in enumerate(terms):
        node, word = 0, term.rstrip("*")
        for c in word:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                loose.append(False)
            node = children[node][c]
            # Nodes on the way to a term that may be misspelled.
            loose[node] |= term == word and len(word) >= LEAST_MISSPELLED
        (ends if term == word else stems)[node] = k
    loose[0] = True
    alphabet = sorted({c for term in terms for c in term.rstrip("*")})

    def closed(nodes: dict[int, int]) -> frozenset:
        """With the nodes that leaving out a letter of the term reaches."""
        for node in [n for n, edits in nodes.items() if edits < _ONE_EDIT]:
            for child in children[node].values():
                if loose[child]:
                    nodes.setdefault(child, nodes[node] + 1)
        return frozenset(nodes.items())

    start = closed({0: 0})
    number, waiting, rows = {frozenset(): 0, start: 1}, [start], {0: [0] * (len(alphabet) + 2)}
    at_end, at_once = {}, {}
    while waiting:
        state = waiting.pop()
        here = number[state]
        found = [(edits, ends[node]) for node, edits in state if node in ends and (not edits or len(terms[ends[node]]) >= LEAST_MISSPELLED)]
        if found:
            edits, term = min(found)
            at_end[here] = 1 + 2 * term + edits
        stem = [stems[node] for node, edits in state if node in stems and not edits]
        if stem:
            at_once[here] = 1 + 2 * stem[0]
        row = [0]
        for c in [None, *alphabet]:
            to: dict[int, int] = {}
            for node, edits in state:
                for letter, child in children[node].items():
                    if letter == c:
                        to[child] = min(edits, to.get(child, 9))
                    elif edits < _ONE_EDIT and loose[child]:
                        to[child] = min(edits + 1, to.get(child, 9))
                if edits < _ONE_EDIT and loose[node]:
                    to[node] = min(edits + 1, to.get(node, 9))
            after = closed(to)
            if after not in number:
                number[after] = len(number)
                waiting.append(after)
            row.append(number[after])
        rows[here] = row
    # Every character: 0 parts words, 1 is in no term.
    known = {c: k + 2 for k, c in enumerate(alphabet)}
    every = map(chr, range(sys.maxunicode + 1))
    letters = np.array([known.get(c.lower()) or int(unicodedata.category(c)[0] in "LMN" or c in "@$") for c in every], np.int16)
    codes = [np.array([x.get(i, 0) for i in range(len(number))], np.int64) for x in (at_end, at_once)]
    return Automaton(letters, np.array([rows[i] for i in range(len(number))], np.int64), *codes, terms)


def matches(texts: list[str | None], automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms in each text: row, twice the term's number plus its edits, and whether it is quoted."""
    texts = [text or "" for text in texts]
    found = [np.zeros((3, 0), np.int64)]
    for a, b in slices(np.cumsum([0, *map(len, texts)])):
        row, code, quoted = _matches(texts[a:b], automaton)
        found.append(np.stack([row + a, code, quoted]))
    row, code, quoted = np.concatenate(found, axis=1)
    return row, code, quoted > 0


def _matches(texts: list[str], automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    firsts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    letter = automaton.letters[points]
    inside = letter > 0
    at = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    began, state = at, np.ones(len(at), np.int64)
    places, codes = [], []
    while len(at):
        state = automaton.step[state, letter[at]]
        at = at + 1
        over = letter[at] == 0
        code = np.where(automaton.at_once[state] > 0, automaton.at_once[state], np.where(over, automaton.at_end[state], 0))
        hit = code > 0
        places.append(began[hit])
        codes.append(code[hit] - 1)
        go_on = ~hit & ~over & (state > 0)
        at, began, state = at[go_on], began[go_on], state[go_on]
    place = np.concatenate([np.empty(0, np.int64), *places])
    row = np.searchsorted(firsts, place, "right") - 1
    marks = np.concatenate([[0], np.isin(points, _QUOTES).cumsum()])
    before = marks[place] - marks[np.maximum(place - WINDOW, firsts[row])]
    after = marks[np.minimum(place + WINDOW, firsts[row + 1])] - marks[place]
    return row, np.concatenate([np.empty(0, np.int64), *codes]), (before > 0) & (after > 0)


@dataclass
class Model:
    """The automaton, the log-odds of each match, and the weights of the summary."""

    automaton: Automaton
    odds: np.ndarray
    weights: np.ndarray

    def summary(self, texts: list[str | None]) -> np.ndarray:
        """For each text, how much its open and its quoted terms say, and a constant."""
        row, code, quoted = matches(texts, self.automaton)
        sums = [np.log1p(np.bincount(row[own], self.odds[code[own]], len(texts))) for own in (~quoted, quoted)]
        return np.stack([*sums, np.ones(len(texts))], axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.summary(texts) @ self.weights)))


def chosen_terms(rows: list[tuple[str, int]]) -> list[str]:
    """The lexicon from candidate terms and how many toxic documents have each.

    A stem stands for its words unless one of them explains nearly all of it.
    Words long enough to be misspelled stay beside their stem, which must be
    spelled right.
    """
    count = dict(rows)
    words = [t for t in count if not t.endswith("*")]
    best: dict[str, int] = {}
    for word in words:
        for size in range(4, 7):
            best[word[:size]] = max(best.get(word[:size], 0), count[word])
    stems: list[str] = []
    for term in sorted((t for t in count if t.endswith("*")), key=lambda t: (len(t), t)):
        stem = term[:-1]
        if best.get(stem, 0) < 0.8 * count[term] and not any(stem.startswith(s) for s in stems):
            stems.append(stem)
    kept = [w for w in words if not any(w.startswith(s) for s in stems)] + [s + "*" for s in stems]
    kept = sorted(kept, key=lambda t: (-count[t], t))[:TERMS]
    chosen = tuple(t[:-1] for t in kept if t.endswith("*"))
    return kept + sorted(w for w in words if len(w) >= LEAST_MISSPELLED and w.startswith(chosen))


def fit(texts: list[str], toxic: np.ndarray, terms: list[str]) -> Model:
    """Weigh the terms by the documents they occur in, then fit the logistic model by Newton's method."""
    automaton = build(terms)
    row, code, _ = matches(texts, automaton)
    pairs = np.unique(np.stack([row, code]), axis=1)
    seen = [np.bincount(pairs[1][toxic[pairs[0]] == label], minlength=2 * len(terms) + 1) for label in (0, 1)]
    rates = [(n + 0.5) / (max(int((toxic == label).sum()), 1) + 1) for label, n in enumerate(seen)]
    model = Model(automaton, np.maximum(np.log(rates[1] / rates[0]), 0) * (seen[1] > 0), np.zeros(3))
    x = model.summary(texts)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ model.weights)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        model.weights += np.linalg.solve(curve, x.T @ (toxic - p) - 0.05 * model.weights)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on a sample of the labelled documents that are not held out; None unless it has both kinds."""
    marks = labels.where("toxic is not null and doc_id is not null").where(~held_out())
    marks = marks.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    drawn = [marks.where(F.col("toxic") == k).orderBy(F.xxhash64("_id")).limit(SAMPLE[1 - k]) for k in (0, 1)]
    # SAMPLE bounds these ids to a few thousand.
    texts = docs.select("doc_id", "text").where("text is not null")
    sample = texts.join(F.broadcast(drawn[0].union(drawn[1])), F.col("doc_id") == F.col("_id"))
    words = F.array_remove(F.split(F.lower("text"), "[^\\p{L}\\p{M}\\p{N}@$]+"), "")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 3, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, 4)))
    # Copies of one text, also with small changes, mostly share their least hashed run and count once.
    sample = sample.select("toxic", "text", words.alias("words")).withColumn("least", F.array_min(runs)).dropDuplicates(["least"])
    sample = sample.select("toxic", "text", F.array_distinct("words").alias("words")).persist()
    rows = sample.select("toxic", "text").collect()
    toxic = np.array([r["toxic"] for r in rows], np.int64)
    if len(set(toxic.tolist())) < 2:
        sample.unpersist()
        return None
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in (4, 5, 6)]
    whole = F.filter("words", lambda w: (F.length(w) >= 4) & (F.length(w) <= 20))
    counted = sample.select("toxic", F.explode(F.array_distinct(F.concat(whole, *stems))).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("other")
    )
    least = max(3, int(toxic.sum()) // 250)
    share = int(toxic.sum()) / len(toxic)
    telling = counted.where((F.col("n") >= least) & (F.col("other") * share * 30 <= F.col("n") * (1 - share)))
    terms = chosen_terms([(r["term"], r["n"]) for r in telling.collect()])
    sample.unpersist()
    return fit([r["text"] for r in rows], toxic, terms)


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                part = batch.slice(a, b - a)
                score = shared.value.scores(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), *part.columns[3:]],
                    names=["doc_id", "held_out", "score", "predicted", *part.schema.names[3:]],
                )

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, with_key: bool = False) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text; other columns are ignored).

    Learns from a bounded sample of the documents that ``labels`` (doc_id,
    toxic) marks, never from those held out. Returns ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). A
    null or empty text has no terms and gets the lowest score. Without
    labels of both kinds every score is 0. Repeated rows are scored each; an
    empty table gives an empty result. ``with_key`` adds ``text_key``, the xxhash64 of the text, which
    tells rows with the same doc_id apart.
    """
    key = [F.xxhash64("text").alias("text_key")] if with_key else []
    model = train(docs, labels)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text", *key)
    if model is None:
        return texts.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), *texts.columns[3:])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_scored(shared), "doc_id long, held_out boolean, score double, predicted int" + ", text_key long" * with_key)
