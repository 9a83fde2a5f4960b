"""BPE encoding and decoding with a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that BPE produces. It starts as one
state with an arc for every byte, and each merge (a, b) -> ab, in order of priority,
puts in one gadget:

* the state reached by token a loses its arc b, since a followed by b is merged;
* every state that still has an arc a gets an arc ab beside it;
* arc ab leads to a new state, a copy of the one that b led to before the merge.

A copied state is kept as a reference to its original and the time of the copy, so the
automaton takes one entry per merge although its states have up to a whole vocabulary
of arcs. Every string is spelled by exactly one path, which is its BPE encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from remessa.llm.pretokens import read_definition, splitter

START = -1
NOTHING, BEGINNING = -2, -1
# Places in the table of resolved arcs, a power of two, and pre-tokens that each half of a
# worker's cache keeps encoded.
ARCS = 1 << 19
CACHED = 80_000
# Characters beyond which a pre-token is encoded on its own.
LONG = 64
# Texts whose unknown pre-tokens are encoded together.
TEXTS = 128


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """The automaton of a byte-level BPE tokenizer file, and the labels of its arcs."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        vocabulary = spec["model"]["vocab"]
        self.labels: dict[int, bytes] = {i: spelled[t] for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        # Per token: the time of its gadget (0 for bytes) and the two tokens it was merged from.
        self.made = dict.fromkeys(vocabulary.values(), 0)
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        # Arcs lost to a merge, as (state, arc) -> time.
        self.lost: dict[tuple[int, int], int] = {}
        for time, merge in enumerate(spec["model"]["merges"], 1):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(vocabulary[a], vocabulary[b], vocabulary[a + b], time)
        # Spelled tokens, and BEGINNING for what only begins one.
        self.spelled: dict[bytes, int] = {}
        for token, i in vocabulary.items():
            label = spelled[token]
            if len(label) == 1 or self.made[i]:
                self.spelled[label] = i
                for end in range(1, len(label)):
                    self.spelled.setdefault(label[:end], BEGINNING)
        # Per token, the longest other token with which it begins.
        self.shorter: dict[int, int] = {}
        for label, i in self.spelled.items():
            if i != BEGINNING:
                begins = (self.spelled[label[:end]] for end in range(len(label) - 1, 0, -1))
                self.shorter[i] = next((b for b in begins if b != BEGINNING), NOTHING)
        self.sizes = {i: len(label) for i, label in self.labels.items()}
        self.arcs: dict[int, bool] = {}
        self._build_tables()

    def _add_gadget(self, a: int, b: int, ab: int, time: int) -> None:
        if self.made[ab]:
            raise ValueError("two merges make the same token")
        self.made[ab], self.left[ab], self.right[ab] = time, a, b
        self.lost[a, b] = time

    def _build_tables(self) -> None:
        """The automaton as arrays, for many words at once."""
        ids = np.arange(max(self.labels) + 1)

        def column(values: dict[int, int]) -> np.ndarray:
            return np.array([values.get(i, NOTHING) for i in ids.tolist()])

        self._made, self._size, self._next = column(self.made), column(self.sizes), column(self.shorter)
        self._left, self._right = column(self.left), column(self.right)
        lost = sorted((state << 32 | token, time) for (state, token), time in self.lost.items())
        self._lost, self._lost_at = np.array(lost, np.int64).reshape(-1, 2).T.copy()
        # A trie of the spelled tokens, as sorted (node, byte) keys with the nodes they lead to.
        node = {b"": 0} | {part: i for i, part in enumerate(self.spelled, 1)}
        steps = sorted((node[part[:-1]] << 8 | part[-1], i) for part, i in node.items() if part)
        self._step, self._node = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        self._token = np.array([BEGINNING, *self.spelled.values()])
        # Arcs resolved before: each has one place, and a newer arc takes it over.
        self._arc, self._allowed = np.full(ARCS, -1, np.int64), np.zeros(ARCS, bool)

    def _has_arcs(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the states reached by some tokens have arcs for others."""
        key = state << 32 | token
        place = (state * 40503 + token) & (ARCS - 1)
        new = np.flatnonzero(self._arc[place] != key)
        allowed = self._allowed[place]
        if len(new):
            allowed[new] = self._trace(state[new], token[new])
            self._arc[place[new]], self._allowed[place[new]] = key[new], allowed[new]
        return allowed

    def _trace(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Follow arcs back through the gadgets until each is found lost or original."""
        found, at = np.ones(len(state), bool), np.arange(len(state))
        time = np.full(len(state), len(self.left))
        while len(at):
            key = state << 32 | token
            i = np.minimum(np.searchsorted(self._lost, key), len(self._lost) - 1)
            gone = (self._lost[i] == key) & (self._lost_at[i] <= time)
            found[at[gone]] = False
            state_made, token_made = self._made[state], self._made[token]
            # An arc older than its state was copied with it: look at the original just before the
            # copy. A younger one was put in beside the arc of its left part, if that was there.
            copied = state_made > token_made
            state, token, time = (np.where(copied, self._right[state], state), np.where(copied, token, self._left[token]),
                                  np.where(copied, state_made - 1, token_made))
            go_on = ~gone & (copied | (token_made > 0))
            at, state, token, time = at[go_on], state[go_on], token[go_on], time[go_on]
        return found

    def _longest(self, text: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """From each position of joined words, the longest token that its word goes on with."""
        longest = np.full(len(text), NOTHING)
        at, node, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(at):
            key = node << 8 | text[at + depth]
            i = np.minimum(np.searchsorted(self._step, key), len(self._step) - 1)
            hit = self._step[i] == key
            at, node, depth = at[hit], self._node[i[hit]], depth + 1
            token = self._token[node]
            longest[at[token >= 0]] = token[token >= 0]
            inside = at + depth < limit[at]
            at, node = at[inside], node[inside]
        return longest

    def encode_all(self, words: list[bytes]) -> list[bytes]:
        """The tokens of many pre-tokens, each as the bytes of 32-bit ids.

        Every beginning of a word has one accepted path. Position by position, all words
        at once, each arc that goes on from there sets the last token of the path to its
        end; the paths are then read from the ends backwards.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        starts = ends - sizes
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        longest = self._longest(text, np.repeat(ends, sizes))
        last = np.full(len(text) + 1, START)  # by end position; a word's own start is read as START
        live = np.flatnonzero(sizes)
        for offset in range(int(sizes.max(initial=0))):
            live = live[sizes[live] > offset]
            at = starts[live] + offset
            state, token = last[at] if offset else np.full(len(at), START), longest[at]
            while len(at):
                allowed = self._has_arcs(state, token) if offset else np.ones(len(at), bool)
                last[at[allowed] + self._size[token[allowed]]] = token[allowed]
                token = self._next[token]
                more = token != NOTHING
                at, state, token = at[more], state[more], token[more]
        steps = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        live, at = np.flatnonzero(sizes), ends.copy()
        while len(live):
            token = last[at[live]]
            steps.append((live, token))
            at[live] -= self._size[token]
            live = live[at[live] > starts[live]]
        owner, tokens = (np.concatenate(x) for x in zip(*reversed(steps)))
        cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))]).tolist()
        found = tokens[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        return [found[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]

    def has_arc(self, state: int, token: int, time: int) -> bool:
        """Whether the state reached by one token has an arc for another after ``time`` merges."""
        while True:
            if self.lost.get((state, token), time + 1) <= time:
                return False
            if self.made[state] > self.made[token]:
                # The arc was copied with the state; look at the original just before the copy.
                state, time = self.right[state], self.made[state] - 1
            elif self.made[token]:
                # The arc was put in beside the arc of its left part, if that was there.
                token, time = self.left[token], self.made[token]
            else:
                return True

    def _resolve(self, state: int, token: int) -> bool:
        if len(self.arcs) >= CACHED:
            self.arcs.clear()
        self.arcs[state << 32 | token] = found = self.has_arc(state, token, len(self.left))
        return found

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one pre-token: the path from the start that spells it.

        The longest arc is taken first. A position that leads nowhere is left for good,
        as every path from the start to one position is the same.
        """
        arcs, sizes, shorter, spelled = self.arcs, self.sizes, self.shorter, self.spelled
        path: list[int] = []
        dead: set[int] = set()
        at, n, state = 0, len(word), START
        while at < n:
            token, end = NOTHING, at + 1
            while end <= n and (found := spelled.get(word[at:end], NOTHING)) != NOTHING:
                if found != BEGINNING:
                    token = found
                end += 1
            while token != NOTHING:
                if state == START or (allowed := arcs.get(state << 32 | token)) or (
                        allowed is None and self._resolve(state, token)):
                    if at + sizes[token] not in dead:
                        break
                token = shorter[token]
            if token == NOTHING:
                dead.add(at)
                at -= sizes[path.pop()]
                state = path[-1] if path else START
            else:
                path.append(token)
                at += sizes[token]
                state = token
        return path

    def decode(self, tokens: Iterable[int]) -> bytes:
        """The bytes that the arcs of a path spell."""
        return b"".join(map(self.labels.__getitem__, tokens))


class Encoded(dict):
    """Encoded pre-tokens of one worker, as the bytes of 32-bit token ids.

    A full table becomes the older half of the cache, from which pre-tokens come back
    when they are met again; those not met until the table is full once more are lost.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.automaton = automaton(definition)
        self.older: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Make sure that all these pre-tokens are in the table."""
        if len(self) >= CACHED:
            self.older = dict(self)
            self.clear()
        new = []
        for piece in pieces.difference(self):
            if piece in self.automaton.special:
                self[piece] = np.array([self.automaton.special[piece]], np.int32).tobytes()
            elif (ids := self.older.get(piece)) is not None:
                self[piece] = ids
            else:
                new.append(piece)
        short = [piece for piece in new if len(piece) <= LONG]
        self.update(zip(short, self.automaton.encode_all([piece.encode() for piece in short])))
        for piece in new:
            if len(piece) > LONG:
                self[piece] = np.array(self.automaton.encode(piece.encode()), np.int32).tobytes()


@lru_cache(maxsize=2)
def automaton(definition: str) -> MergeAutomaton:
    """One automaton per tokenizer and worker process."""
    return MergeAutomaton(definition)


@lru_cache(maxsize=2)
def encoded(definition: str) -> Encoded:
    """One table of encoded pre-tokens per tokenizer and worker process."""
    return Encoded(definition)


def _token_ids(texts: pa.Array, definition: str) -> pa.Array:
    table, pieces = encoded(definition), splitter(definition).pieces
    found, ends = bytearray(), [0]
    for start in range(0, len(texts), TEXTS):
        split = [pieces(t) if t else [] for t in texts.slice(start, TEXTS).to_pylist()]
        table.learn(set().union(*split))
        for text in split:
            found += b"".join(map(table.__getitem__, text))
            ends.append(len(found) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _spelled(ids: pa.Array, definition: str) -> pa.Array:
    spell = automaton(definition).decode
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
    return pa.array([spell(values[a:b].tolist()).decode("utf-8", "replace") if present else None
                     for a, b, present in zip(ends, ends[1:], ids.is_valid().to_pylist())], pa.string())


def encode(spark: SparkSession, tokenizer: str, text: str) -> Column:
    """Column: the token ids of a text column, as an array of integers.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. Special tokens written
    in a text become their ids; none are added. A missing or empty text has no tokens.
    """
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _token_ids(texts, definition.value)

    return ids(F.col(text))


def decode(spark: SparkSession, tokenizer: str, tokens: str) -> Column:
    """Column: the text that a column of token ids spells, special tokens included.

    Bytes that form no character become replacement characters. A missing array gives NULL.
    """
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return _spelled(ids, definition.value)

    return texts(F.col(tokens))


def encode_and_decode(spark: SparkSession, tokenizer: str, text: str) -> Column:
    """Column: a structure of the token ids of a text and the text decoded from them.

    The same as ``encode`` followed by ``decode``, in one worker with one automaton.
    """
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Results leave in small parts, so that a worker never holds those of a whole batch.
        for texts in (batch.slice(start, TEXTS) for batch in batches for start in range(0, len(batch), TEXTS)):
            # Copies that follow one another, as a mix of repeated documents has them, are encoded once.
            runs = pc.run_end_encode(texts)
            ids = _token_ids(runs.values, definition.value)
            once = pa.StructArray.from_arrays([ids, _spelled(ids, definition.value)], ["ids", "decoded"])
            yield once.take(np.repeat(np.arange(len(once)), np.diff(runs.run_ends.to_numpy(), prepend=0)))

    return both(F.col(text))
