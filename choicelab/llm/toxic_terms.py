"""Toxicity scores from a learned lexicon that tolerates misspelling.

The lexicon holds words that labelled toxic texts use and clean ones do not. Its trie
is intersected with Levenshtein automata (distance one) into a single table of
transitions, and every word of every text runs through that table, so ``stuppid`` and
``st*pid`` are found as ``stupid``. A term whose neighbours occur in clean labelled
texts is matched exactly only.

Each match is weighed by the window of text around it: a term inside quotation marks
or beside a word of reporting is a mention, not abuse, and counts half. A text's score
is the chance that at least one match is abuse.

Edge cases: NULL, empty and wordless texts score 0, as does everything when the
labelled texts hold no toxic one. Rows with a NULL label are not learned from.
Repeated texts add nothing to the lexicon: a word counts once per word before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .stored import stored
from .text_arrays import Block, text_blocks

SAMPLE_TOXIC = 4000
SAMPLE_CLEAN = 12000
LEXICON_SIZE = 800
LEAST_CONTEXTS = 5
LEAST_RATIO = 25.0
LEAST_TOLERANT = 5
EXACT, MISSPELT, MENTIONED = 0.9, 0.75, 0.5
WINDOW = 60
#: Marks that open or close a quotation, and words that report someone else's.
QUOTES = "\"“”„«»"
REPORTING = re.compile(r"\b(said|says|called|quoted|wrote|word|term|insult|dijo|palabra|dit|mot|sagte|wort)\b")
MASKS = "*@$"


@dataclass
class Automaton:
    """Transitions by state and letter class; the term (index + 1) and the errors a state accepts with."""

    classes: np.ndarray
    table: np.ndarray
    term: np.ndarray
    errors: np.ndarray


def build_automaton(terms: list[str], tolerant: set[str]) -> Automaton:
    """Intersects the trie of ``terms`` with Levenshtein automata: distance one for ``tolerant`` terms, else none.

    A state is a set of (trie node, errors so far); state 0 is dead, state 1 the start.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    bends = {0}
    letters = sorted({c for t in terms for c in t})
    number = {c: i + 1 for i, c in enumerate(letters)}
    for i, t in enumerate(terms):
        node = 0
        for c in t:
            if number[c] not in children[node]:
                children[node][number[c]] = len(children)
                children.append({})
            node = children[node][number[c]]
            if t in tolerant:
                bends.add(node)
        ends[node] = i

    def closed(nodes: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        more = {(kid, 1) for node, e in nodes if e == 0 for kid in children[node].values() if kid in bends}
        nodes = nodes | more
        return frozenset((n, e) for n, e in nodes if e == 0 or (n, 0) not in nodes)

    def step(nodes: frozenset[tuple[int, int]], letter: int) -> frozenset[tuple[int, int]]:
        out = set()
        for node, e in nodes:
            kid = children[node].get(letter)
            if kid is not None and (e == 0 or kid in bends):
                out.add((kid, e))
            if e == 0 and node in bends:
                out.add((node, 1))
                out.update((k, 1) for k in children[node].values() if k in bends)
        return closed(out)

    width = len(letters) + 1
    start = closed({(0, 0)})
    states, order, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
    while len(rows) < len(order):
        nodes = order[len(rows)]
        useful = {c for node, e in nodes for c in children[node]}
        other = step(nodes, 0)
        row = []
        for letter in range(width):
            to = step(nodes, letter) if letter in useful else other
            if to not in states:
                states[to] = len(order)
                order.append(to)
            row.append(states[to])
        rows.append(row)
    term, errors = np.zeros(len(order), np.int32), np.zeros(len(order), np.int8)
    for i, nodes in enumerate(order):
        found = min(((e, ends[n]) for n, e in nodes if n in ends and (e == 0 or terms[ends[n]] in tolerant)), default=None)
        if found:
            errors[i], term[i] = found[0], found[1] + 1
    classes = np.zeros(0x110000, np.uint8 if width < 256 else np.uint16)
    for c, i in number.items():
        classes[ord(c)] = i
    return Automaton(classes, np.array(rows, np.int32), term, errors)


def _word_ranges(points: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, digits and non-ASCII characters; a mask (``*@$``) between two of them belongs to the word."""
    table = np.zeros(128, dtype=bool)
    table[[*range(48, 58), *range(97, 123), *range(65, 91)]] = True
    inside = np.ones(len(points) + 2, dtype=bool)
    inside[[0, -1]] = False
    ascii_at = np.flatnonzero(points < 128)
    inside[ascii_at + 1] = table[points[ascii_at]]
    masks = np.flatnonzero(np.isin(points, [ord(c) for c in MASKS])) + 1
    inside[masks] = inside[masks - 1] & inside[masks + 1]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(points))]
    split = cuts[inside[cuts] & inside[cuts + 1]]
    opens[split] = closes[split] = True
    return np.flatnonzero(opens), np.flatnonzero(closes)


def find_terms(block: Block, automaton: Automaton) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block as one string, the texts' offsets in it, and start, end, term and errors of each match."""
    text = block.data.tobytes().decode("utf-8", "replace")
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    offsets = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))[block.offsets]
    start, end = _word_ranges(points, offsets[1:-1])
    classes = automaton.classes[points]
    live, state, at = np.arange(len(start)), np.ones(len(start), np.int32), start.copy()
    hits: list[tuple[np.ndarray, np.ndarray]] = []
    while len(live):
        state = automaton.table[state, classes[at]]
        at = at + 1
        done = at == end[live]
        good = done & (automaton.term[state] > 0)
        hits.append((live[good], state[good]))
        stay = ~done & (state > 0)
        live, state, at = live[stay], state[stay], at[stay]
    word = np.concatenate([w for w, _ in hits]) if hits else np.zeros(0, np.int64)
    last = np.concatenate([s for _, s in hits]) if hits else np.zeros(0, np.int32)
    order = np.argsort(word)
    word, last = word[order], last[order]
    return text, offsets, start[word], end[word], automaton.term[last] - 1, automaton.errors[last]


def is_mention(text: str, start: int, end: int, low: int, high: int) -> bool:
    """Whether the term at ``start`` to ``end`` is quoted or reported, judged by the window around it."""
    before, after = text[max(low, start - WINDOW) : start], text[end : min(high, end + WINDOW)]
    quoted = sum(c in QUOTES for c in before) % 2 == 1 and any(c in QUOTES for c in after)
    return quoted or bool(REPORTING.search(before[-WINDOW // 2 :]))


def score_texts(texts: pa.Array, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the chance that a match is abuse, and the number of matches."""
    scores, counts = [], []
    for block in text_blocks(pc.utf8_lower(texts)):
        text, offsets, start, end, _, errors = find_terms(block, automaton)
        owner = np.searchsorted(offsets, start, side="right") - 1
        clean = np.ones(len(offsets) - 1)
        for a, b, own, wrong in zip(start.tolist(), end.tolist(), owner.tolist(), errors.tolist()):
            chance = MISSPELT if wrong else EXACT
            clean[own] *= 1 - chance * (MENTIONED if is_mention(text, a, b, offsets[own], offsets[own + 1]) else 1)
        scores.append(1 - clean)
        counts.append(np.bincount(owner, minlength=len(clean)))
    return (np.concatenate(scores), np.concatenate(counts)) if scores else (np.zeros(0), np.zeros(0, np.int64))


def fit_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id") -> Automaton:
    """Learns the lexicon from the texts of ``docs`` that ``labels`` (``key``, ``label``) marks and builds its automaton.

    Reads about ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` texts of either label. A term must
    follow ``LEAST_CONTEXTS`` different words in toxic texts, ``LEAST_RATIO`` times more
    often than it occurs in clean ones; the ``LEXICON_SIZE`` most used terms are kept.
    """
    known, sampled = labelled_sample(docs, labels, label, {1: SAMPLE_TOXIC, 0: SAMPLE_CLEAN}, key)
    if not sampled[1]:
        return build_automaton([], set())
    words = known.select(label, F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)).alias("w"))
    pairs = F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))
    contexts = words.where(F.col(label) == 1).select(F.inline(pairs)).where("word IS NOT NULL").distinct()
    toxic = contexts.groupBy("word").agg(F.count("*").alias("toxic"))
    clean = stored(words.where(F.col(label) == 0).select(F.explode("w").alias("word")).groupBy("word").agg(F.count("*").alias("clean")), "clean-words")
    ratio = (F.col("toxic") / sampled[1]) / ((F.coalesce("clean", F.lit(0)) + 0.2) / max(sampled[0], 1))
    best = toxic.where(F.col("toxic") >= LEAST_CONTEXTS).join(clean, "word", "left").where(ratio >= LEAST_RATIO).orderBy(F.desc("toxic"), "word").limit(LEXICON_SIZE)
    terms = [r["word"] for r in best.collect()]
    tolerant = {t for t in terms if len(t) >= LEAST_TOLERANT}
    trial = build_automaton(terms, tolerant)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["word"]):
                *_, term, errors = find_terms(block, trial)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(term[errors > 0]).astype(np.int32))], names=["term"])

    usual = clean.where(~F.col("word").isin(terms)).select("word")
    risky = {terms[r["term"]] for r in usual.mapInArrow(near, "term int").distinct().collect()}
    return build_automaton(terms, tolerant - risky)


def score_toxicity(docs: DataFrame, automaton: Automaton, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``n_terms`` (matches in the text) for every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts = score_texts(batch["text"], automaton)
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(scores, pa.float64()), pa.array(counts, pa.int64())], names=[key, "score", "n_terms"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(score, f"`{key}` {kind}, score double, n_terms long")
