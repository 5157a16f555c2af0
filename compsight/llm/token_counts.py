"""Exact token counts of every prefix of a text.

A byte-pair encoding has a useful property: two tokens that may stand side by
side do so whatever surrounds them.  The encoding of a prefix therefore ends in the
one token that may follow the last token of the shorter prefix before it, and its
length is that prefix's length plus one.  One pass over a text finds the number of
tokens of all its prefixes.  From this table follow the length of the text, of any
truncation, and the longest part that fits a budget, without encoding anything again.

Only words are ever searched: a text falls into stretches of white space and what
follows it, whose encodings don't depend on each other, and those that occur again
are looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .columns import only

MODEL_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
REMEMBERED = 300_000  # words and stretches in each half of a worker's memory
REMEMBERED_PAIRS = 400_000
_LONGEST_REMEMBERED = 64

# How byte-level tokenizers cut a text into words before they encode each of them.
_WORDS = regex.compile(
    r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# White space by Unicode's definition; Python also counts four separator characters, U+001C to U+001F.
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LEADING_SPACE = re.compile(f"[{_SPACE}]{{2,}}(?=[^{_SPACE}])")


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """A bounded memory that forgets what was not asked for lately.

    It has two halves.  When the newer is full, it becomes the older one, whose
    former entries are forgotten; entries found in the older half move to the newer.
    """

    def __init__(self, compute: Callable[[str], bytes], size: int = REMEMBERED):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > _LONGEST_REMEMBERED:
                return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PrefixCounter:
    """Counts the tokens of all prefixes of texts under a byte-level byte-pair encoding.

    Tables are kept as steps: by how much each further character changes the count.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: list[str] = ()):
        self.merged_at = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)}
        # Every token, and -1 for the endings of tokens that aren't tokens themselves.
        self.endings = dict.fromkeys((t[i:] for t in vocabulary for i in range(len(t))), -1) | vocabulary
        never = len(merges)
        parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], i) for i, (a, b) in enumerate(merges)}
        # For each token, the tokens that stand at its right and left edge while it is put together, and the merge
        # that ends each of them.
        self.right, self.left = {}, {}
        for edges, side in ((self.right, 1), (self.left, 0)):
            for token in vocabulary.values():
                edge, until, at = [], never, token
                while True:
                    edge.append((at, until))
                    if at not in parts:
                        break
                    until, at = parts[at][2], parts[at][side]
                edges[token] = edge
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.forget()

    def forget(self) -> None:
        self.neighbours: dict[int, bool] = {}
        self.known = Remembered(self._stretch_steps)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("neighbours", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.forget()

    @classmethod
    def load(cls, path: str) -> PrefixCounter:
        """Read a tokenizer file. Any but plain byte-level byte-pair encodings are refused."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, split = config["model"], config["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not config["normalizer"]
                 and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                    "ignore_merges")))
        added = config["added_tokens"]
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is no plain byte-level byte-pair encoding")
        byte_of = _printable_bytes()

        def raw(token: str) -> bytes:
            return bytes(map(byte_of.__getitem__, token))

        special = [t["content"] for t in added]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls({raw(t): i for t, i in model["vocab"].items() if t not in special},
                   [(raw(a), raw(b)) for a, b in merges], special)

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart when their text is encoded.

        They don't if tokens at their touching edges merge while both still stand
        there.  Of equal merges the one further left comes first.
        """
        merged_at = self.merged_at
        for u, u_until in self.right[a]:
            for v, v_until in self.left[b]:
                at = merged_at.get((u, v))
                if at is not None and at < u_until and at <= v_until:
                    return False
        return True

    def _word_steps(self, word: str) -> bytes:
        """Steps of a word, which is encoded on its own."""
        raw = word.encode("utf-8", "replace")
        token_of, neighbours = self.endings.get, self.neighbours
        if len(neighbours) > REMEMBERED_PAIRS:
            neighbours.clear()
        last, counts = [-1] * (len(raw) + 1), [0] * (len(raw) + 1)
        for end in range(1, len(raw) + 1):
            for start in range(end - 1, -1, -1):
                token = token_of(raw[start:end])
                if token is None:
                    break
                if token < 0:
                    continue
                if start:
                    pair = last[start] << 32 | token
                    fits = neighbours.get(pair)
                    if fits is None:
                        fits = neighbours[pair] = self._may_follow(last[start], token)
                    if not fits:
                        continue
                last[end], counts[end] = token, counts[start] + 1
                break
        if len(raw) > len(word):
            counts = [0] + [counts[i] for i in range(1, len(raw) + 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]
        return array("h", map(int.__sub__, counts[1:], counts)).tobytes()

    def _stretch_steps(self, stretch: str) -> bytes:
        """Steps of white space and what follows it, up to the next white space."""
        words = _WORDS.findall(stretch)
        if stretch in ("'re", "'ve", "'ll"):  # cut short, they are an apostrophe and a letter
            return array("h", (1, 1, sum(array("h", self._word_steps(stretch))) - 2)).tobytes()
        if len(words) == 1:
            return self._word_steps(stretch)
        steps = array("h", b"".join(map(self.known.__getitem__, words)))
        space = _LEADING_SPACE.match(stretch)
        if space:  # white space is one word until something follows it
            n = space.end()
            alone = array("h", self.known[space.group()])
            steps[n] += sum(steps[:n]) - sum(alone)
            steps[:n] = alone
        return steps.tobytes()

    def steps(self, text: str) -> np.ndarray:
        """By how much each character of ``text`` changes the number of tokens of the text up to it."""
        parts, at = [], 0
        for found in self.special.finditer(text) if self.special else ():
            # Until it is complete, a special token is ordinary text.
            ordinary = self._ordinary(text[at:found.end() - 1])
            before = int(ordinary[:found.start() - at].sum(dtype=np.int64))
            parts += [ordinary, np.array([before + 1 - int(ordinary.sum(dtype=np.int64))], np.int16)]
            at = found.end()
        rest = self._ordinary(text[at:])
        return np.concatenate([*parts, rest]) if parts else rest

    def _ordinary(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, _STRETCH.findall(text))), np.int16)

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i]`` for every ``i`` from 0 to the text's length."""
        return np.concatenate(([0], np.cumsum(self.steps(text), dtype=np.int64)))


def prefix_steps(text: Column, counter: PrefixCounter) -> Column:
    """The table of each text's prefixes, two bytes a character; NULL counts as an empty text.

    Store it to answer questions later. ``token_answers`` reads it.
    """
    shared = SparkSession.active().sparkContext.broadcast(counter)

    @F.pandas_udf("binary")
    def table(texts: pd.Series) -> pd.Series:
        counter = shared.value
        return pd.Series([counter.steps(t or "").tobytes() for t in texts], dtype=object)

    return table(text)


def token_answers(table: Column, budget: int) -> Column:
    """From a table of prefixes: ``n_tokens`` of the text, and ``fitting_chars``.

    The latter is the length of the longest prefix of at most ``budget`` tokens.
    """
    @F.pandas_udf("n_tokens bigint, fitting_chars bigint")
    def answer(tables: pd.Series) -> pd.DataFrame:
        rows = []
        for steps in tables:
            counts = np.cumsum(np.frombuffer(steps, np.int16), dtype=np.int32)
            total = int(counts[-1]) if len(counts) else 0
            rows.append((total, len(counts) if total <= budget else _last_within(counts, budget)))
        return pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"], dtype="int64")

    return answer(table)


def _last_within(counts: np.ndarray, budget: int) -> int:
    within = np.flatnonzero(counts <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def tokens_of_prefix(table: Column, chars: Column) -> Column:
    """From a table of prefixes: the number of tokens of the text's first ``chars`` characters."""
    @F.pandas_udf("bigint")
    def answer(tables: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(t, np.int16)[:max(int(n), 0)].sum(dtype=np.int64))
                          for t, n in zip(tables, chars, strict=True)], dtype="int64")

    return answer(table, F.coalesce(chars, F.lit(0)))


def count_tokens(docs: DataFrame, budget: int = TOKEN_LIMIT, model_file: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, whether they exceed ``budget``, and how many characters fit it.

    One row per row of ``docs``, repeated ones included; other columns are ignored.
    NULL texts count as empty, with no tokens.  Very long texts are counted whole; memory
    follows the longest one.  ``model_file`` defaults to ``MODEL_FILE`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    counter = PrefixCounter.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    found = only(docs, "doc_id", "text").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_answers(prefix_steps(F.col("text"), counter), budget).alias("a"))
    return found.select("doc_id", "n_bytes", "a.n_tokens", (F.col("a.n_tokens") > budget).alias("over_limit"),
                        "a.fitting_chars")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(read_table(spark, folder, "documents"))
