"""Counts the subword tokens of texts with a finite-state transducer.

Byte-pair encoding merges neighbouring symbols by priority, so a character may still change
tokens before it. How far back is bounded by the vocabulary: the encoding of a text ends in a
token that is fixed by the text's last characters and the tokens that end at them. These are
the states of the transducer. Reading a character leads to the next state and gives the change
in the number of tokens. States and transitions are compiled when a text first needs them.

No token spans the end of a word, so the transducer leaves every word in a state that the next
one resets: the state map of a word is constant, whatever came before. Words are therefore
counted independently, each distinct one once, and a prefix sum over all words of a batch
composes their maps into counts per text.

Edge cases: a NULL or empty text has no tokens. A character that the vocabulary lacks counts
one token per UTF-8 byte. Texts are read whole, repeated rows are counted like others, and
other columns are kept as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: The character that stands for a space in pieces of the vocabulary.
SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words up to this length are remembered, and so many of them at most; others are read again.
LONGEST_KEPT = 32
MOST_KEPT = 1 << 19
#: With more states than this a task starts compiling anew, which bounds its memory.
MOST_STATES = 1 << 18


class State(dict):
    """A state: from a character to the next state and the change in the number of tokens.

    ``tail`` holds the characters read last that a later token may still cover. At each place
    in and after it, ``last`` has the token that ends there and ``count`` the number of tokens
    up to there, less that of all characters read.
    """

    __slots__ = ("vocabulary", "tail", "last", "count")

    def __init__(self, vocabulary: Vocabulary, tail: str, last: tuple[str, ...], count: tuple[int, ...]) -> None:
        self.vocabulary, self.tail, self.last, self.count = vocabulary, tail, last, count

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = self.vocabulary.step(self, char)
        return self[char]


class Vocabulary(dict):
    """The transducer of a vocabulary, and the number of tokens of each word met so far."""

    def __init__(self, scores: dict[str, float]) -> None:
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces that span the end of a word are not supported")
        self.scores = scores
        self.opens = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self.forget()

    def forget(self) -> None:
        """Drops all that was compiled."""
        self.clear()
        self.states: dict[tuple[str, tuple[str, ...], tuple[int, ...]], State] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.start = self.state("", ("",), (0,))

    def state(self, *parts: object) -> State:
        if parts not in self.states:
            self.states[parts] = State(self, *parts)
        return self.states[parts]

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text, by merging the best pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether ``token`` stays whole and apart after the token ``before`` ('': after nothing)."""
        pair = before, token
        if pair not in self.pairs:
            self.pairs[pair] = self.merged(before + token) == [t for t in pair if t]
        return self.pairs[pair]

    def step(self, state: State, char: str) -> tuple[State, int]:
        if char not in self.scores:
            return self.start, len(char.encode())
        tail = state.tail + char
        begin = next(i for i in range(len(tail)) if tail[i:] in self.scores and self.follows(state.last[i], tail[i:]))
        gain = state.count[begin] + 1
        keep = [i for i in range(len(tail)) if tail[i:] in self.opens]
        first = keep[0] if keep else len(tail)
        last = [state.last[i] if i in keep else "" for i in range(first, len(tail))]
        count = [state.count[i] - gain if i in keep else 0 for i in range(first, len(tail))]
        return self.state(tail[first:], (*last, tail[begin:]), (*count, 0)), gain

    def __missing__(self, word: str) -> int:
        if len(self.states) > MOST_STATES:
            self.forget()
        state, total = self.start, 0
        for char in word:
            state, gain = state[char]
            total += gain
        if len(word) <= LONGEST_KEPT and len(self) < MOST_KEPT:
            self[word] = total
        return total


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> tuple[SentencePieceProcessor, Vocabulary]:
    """The model in ``path`` and its transducer, once a Python process."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    if not any(model.is_byte(i) for i in ids):
        raise ValueError(f"{path} has no tokens for single bytes")
    plain = (i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
    return model, Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain})


def token_counts(texts: list[str | None], path: str) -> np.ndarray:
    """The number of tokens of each text."""
    model, vocabulary = load_vocabulary(path)
    words = [WORDS.findall(model.normalize(text)) if text else [] for text in texts]
    tokens = np.fromiter((vocabulary[word] for own in words for word in own), dtype=np.int64)
    upto = np.concatenate(([0], np.cumsum(tokens)))
    return np.diff(upto[np.cumsum([0, *map(len, words)])])


def count_tokens(docs: DataFrame, path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in column ``name``.

    ``path`` is a byte-pair model of the sentencepiece library with tokens for single bytes,
    readable by every executor. No token marks the beginning or end of a text.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array(token_counts(batch[text].to_pylist(), path), pa.int64())
            yield pa.RecordBatch.from_arrays([*(c for n, c in zip(batch.schema.names, batch.columns) if n != name), own], names=[*(n for n in batch.schema.names if n != name), name])

    kept = docs.drop(name)
    return kept.mapInArrow(counted, kept.withColumn(name, F.lit(0).cast("long")).schema)
