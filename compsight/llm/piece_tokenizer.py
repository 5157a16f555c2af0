"""Encoding of texts into SentencePiece ids, and back, without loss.

The best segmentation of a text is found by a Viterbi search that streams over
it.  Pieces have a greatest length, so only that many of the latest boundaries
can still be extended.  Whenever the best paths to all of them run through one
common boundary, everything before it is settled: its ids go out and its
backpointers are forgotten.  Memory thus follows the longest piece, not the text.

In most vocabularies no piece reaches from one word into the next.  Paths are
then sure to meet between words, and words that occur again are looked up.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import read_table
from .columns import only

MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_WORDS = 250_000  # in each worker
TEXTS_AT_ONCE = 256

_SPACE = "▁"
_OWN_SPACE = "\ud800"  # stands for the space sign where a text itself has it; no valid text holds a surrogate


@dataclass
class PieceModel:
    """Pieces with ids and log probabilities. ``byte_ids`` spell out characters that no piece covers."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    _words: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        # Every piece, and None for the beginnings of pieces that aren't pieces themselves.
        self.known = {p[:i]: None for p in self.pieces for i in range(1, len(p))} | self.pieces
        self.unknown = min((s for _, s in self.pieces.values()), default=0.0) - 10.0
        joined = {c for p in self.pieces if len(p) > 1 for c in p} - {_SPACE}
        crossing = any(_SPACE in p.lstrip(_SPACE) for p in self.pieces)
        letters = "[" + "".join(map(re.escape, sorted(joined))) + "]" if joined else "(?!)"
        self.word = None if crossing else re.compile(f"{_SPACE}+{letters}*|{letters}+|.", re.DOTALL)
        self.text_of = {i: p.replace(_SPACE, " ") for p, (i, _) in self.pieces.items()}
        self.text_of |= {i: chr(b) if b < 128 else chr(0xDC00 + b) for b, i in enumerate(self.byte_ids)}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.

        A byte-pair model stores the order of its merges instead of log
        probabilities.  By Zipf's law the piece of rank ``r`` then counts as
        about ``1 / r`` as likely as the first.
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if all(s <= 0 and s == int(s) for s in scores):
            total = math.log(sum(1 / (1 - s) for s in scores))
            scores = [-math.log(1 - s) - total for s in scores]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls({model.id_to_piece(i): (i, s) for i, s in zip(plain, scores, strict=True)}, byte_ids)

    def stream(self, text: str) -> Iterator[int]:
        """Ids of the most likely segmentation of ``text``, in which spaces are already space signs."""
        best = {0: 0.0}                            # score of each boundary that can still be extended
        back: dict[int, tuple[int, int | None]] = {}   # boundary: where its last piece begins, and its id
        settled = 0
        for at in range(len(text)):
            score = best.pop(at, None)
            if score is not None:
                for end, number, gain in self._steps(text, at):
                    if score + gain > best.get(end, -math.inf):
                        best[end], back[end] = score + gain, (at, number)
            if len(best) == 1 or at - settled >= 2 * self.longest:
                meeting = self._meeting(back, set(best), settled)
                if meeting > settled:
                    yield from self._path(back, text, settled, meeting)
                    for i in range(settled + 1, meeting + 1):
                        back.pop(i, None)
                    settled = meeting

    def _steps(self, text: str, at: int) -> Iterator[tuple[int, int | None, float]]:
        """The pieces that begin at a boundary: where each ends, its id and its log probability."""
        if text[at] not in self.pieces:
            yield at + 1, None, self.unknown
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            found = self.known.get(text[at:end], ())
            if found == ():
                return
            if found:
                yield end, *found

    def _short(self, word: str) -> list[int]:
        """The same segmentation for a word that fits into the window, where nothing needs settling early."""
        size, known, pieces = len(word), self.known, self.pieces
        best, back = [0.0] + [-math.inf] * size, [(0, None)] * (size + 1)
        for at in range(size):
            score = best[at]
            if word[at] not in pieces and score + self.unknown > best[at + 1]:
                best[at + 1], back[at + 1] = score + self.unknown, (at, None)
            for end in range(at + 1, size + 1):
                part = word[at:end]
                if part not in known:
                    break
                found = known[part]
                if found and score + found[1] > best[end]:
                    best[end], back[end] = score + found[1], (at, found[0])
        return self._path(back, word, 0, size)

    @staticmethod
    def _meeting(back: dict, live: set[int], settled: int) -> int:
        """The last boundary that the best paths to all live boundaries share."""
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(max(back[last][0], settled))
        return live.pop()

    def _path(self, back: dict, text: str, start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            begin, number = back[end]
            if number is None:
                char = _SPACE if text[begin] == _OWN_SPACE else text[begin]
                ids += [self.byte_ids[b] for b in reversed(char.encode("utf-8", "replace"))]
            else:
                ids.append(number)
            end = begin
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text. As in the vocabulary's own texts, a space is put before the first word."""
        if not text:
            return []
        marked = _SPACE + text.replace(_SPACE, _OWN_SPACE).replace(" ", _SPACE)
        if self.word is None:
            return list(self.stream(marked))
        ids: list[int] = []
        known = self._words
        for word in self.word.findall(marked):
            found = known.get(word)
            if found is None:
                found = tuple(self._short(word) if len(word) <= self.longest else self.stream(word))
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                if len(word) <= 64:
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given. Unknown ids raise KeyError."""
        text = "".join(map(self.text_of.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:]


def encoded_batch(model: PieceModel, texts: pd.Series) -> pd.DataFrame:
    """Ids of each text, and whether they give it back. Only one text's ids are held as a list at a time."""
    ids, intact = np.empty(len(texts), object), np.empty(len(texts), object)
    for i, text in enumerate(texts):
        if text is not None:
            found = model.encode(text)
            ids[i], intact[i] = np.array(found, np.int32), model.decode(found) == text
    return pd.DataFrame({"ids": ids, "intact": intact})


def encoded(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Each ``doc_id`` with its text's ids, and whether decoding gives the same text again; NULL for NULL.

    The model is broadcast, so that a worker keeps the words it knows from task to
    task.  Of each batch it turns a few texts at a time into strings and sends their
    ids off before it goes on, so that neither side holds a batch's worth of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = encoded_batch(shared.value, part["text"].to_pandas())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found["ids"], pa.list_(pa.int32())),
                                                  pa.array(found["intact"], pa.bool_())], ["doc_id", "ids", "intact"])

    rows = only(docs, "doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("intact", T.BooleanType())])
    return rows.mapInArrow(encode, schema)


def decoded(ids: Column, model: PieceModel) -> Column:
    """Text of each array of ids; NULL for NULL."""
    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else model.decode(a) for a in arrays], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add to each ``doc_id`` its text's ids, their number, and whether they give the text back.

    ``model_file`` defaults to ``MODEL_FILE`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    model = PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded(docs, model).select(
        "doc_id", "ids", F.when(F.col("ids").isNull(), 0).otherwise(F.size("ids")).alias("n_ids"), "intact")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all ``documents``."""
    return encode_documents(read_table(spark, folder, "documents"))
