"""Encode texts with a SentencePiece vocabulary, and decode them again.

An Aho-Corasick automaton holds all pieces. It reads a text once and reports, at
every position, all pieces that end there; each improves the best score of that
position, and the path of best scores gives the pieces.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Segmentations of words are kept while a task runs, up to this many.
KEPT_WORDS = 200_000
_WORD = re.compile(r" *[^ ]+| +")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with blanks for the word-start mark, their ids and log
    probabilities, and the ids that stand for single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    by_word: bool  # no piece has a blank after another character


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    A unigram model brings log probabilities. The scores of a merge (BPE) model
    are the negative ranks of its merges; by Zipf's law a rank stands for a
    probability in proportion to its inverse.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids, raw, byte_ids = {}, {}, [-1] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace("▁", " ")
            ids[text], raw[text] = i, model.get_score(i)
    if -1 in byte_ids:
        raise ValueError(f"{model_file} has no piece for some bytes, so not every text can be encoded")
    if all(s <= 0 and s == int(s) for s in raw.values()):
        scale = math.log(sum(1 / (1 - s) for s in raw.values()))
        raw = {p: -math.log(1 - s) - scale for p, s in raw.items()}
    return Vocabulary(ids, raw, tuple(byte_ids), all(" " not in p.lstrip(" ") for p in ids))


class Encoder:
    """Turns texts into piece ids and back, exactly."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # A piece with a character that is no piece itself could not be reached.
        known = vocabulary.ids
        self.characters = frozenset(piece for piece in known if len(piece) == 1)
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            if self.characters.issuperset(piece):
                self.automaton.add_word(piece, (len(piece), i, vocabulary.scores[piece]))
        self.automaton.make_automaton()
        # Worse than any piece, so bytes stand only for characters without one.
        self.byte_score = min(vocabulary.scores.values()) - 10
        self.words: dict[str, bytes] = {}
        self.pieces = {i: piece.encode() for piece, i in vocabulary.ids.items()}
        self.pieces |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.by_id = pa.array([self.pieces.get(i, b"") for i in range(max(self.pieces) + 1)], pa.large_binary())

    def segment(self, text: str) -> array:
        """Ids of the pieces with the highest total score; the first found wins a tie."""
        size, ids = len(text), self.vocabulary.byte_ids
        # The last place stands for the start of the text, which is index -1.
        best = [-math.inf] * size + [0.0]
        back: list = [None] * size
        strange = [] if self.characters.issuperset(text) else [i for i, c in enumerate(text) if c not in self.characters]
        # Characters without a piece of their own part the text: no piece ends
        # on them, and bytes lead across.
        start = 0
        for stop in [*strange, size]:
            # All earlier positions have seen every piece that ends there.
            for end, piece in self.automaton.iter(text, start, stop):
                total = best[end - piece[0]] + piece[2]
                if total > best[end]:
                    best[end], back[end] = total, piece
            if stop < size:
                best[stop], back[stop] = best[stop - 1] + self.byte_score, (1, -1)
            start = stop + 1
        found, at = [], size - 1
        while at >= 0:
            piece = back[at]
            if piece[1] >= 0:
                found.append(piece[1])
            else:
                found += [ids[b] for b in reversed(text[at].encode())]
            at -= piece[0]
        found.reverse()
        return array("i", found)

    def _new_word(self, word: str) -> bytes:
        found = self.segment(word).tobytes()
        if len(self.words) >= KEPT_WORDS:
            self.words.clear()
        if len(word) <= 64:
            self.words[word] = found
        return found

    def encode(self, text: str) -> array:
        """Piece ids of a text. Like SentencePiece, it puts one blank in front,
        so that a first word looks like any other. An empty text has no pieces."""
        if not text:
            return array("i")
        text = " " + text
        if not self.vocabulary.by_word:
            return self.segment(text)
        known = self.words.get
        return array("i", b"".join([known(word) or self._new_word(word) for word in _WORD.findall(text)]))

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> list[bytes]:
        """The UTF-8 texts whose piece ids lie between neighbouring ``offsets``."""
        _, at, data = self.by_id.take(ids).buffers()
        at, data = np.frombuffer(at, np.int64)[offsets].tolist(), memoryview(data or b"")
        return [bytes(data[a + 1:b]) for a, b in zip(at, at[1:])]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode it again and compare.

    Returns the id, ``token_ids``, ``n_tokens`` and ``exact``: whether decoding
    gives back the text, character by character. A NULL text counts as empty;
    repeated rows each come back. The vocabulary file is read once, by the
    Spark driver, and sent to the tasks.
    """
    vocabulary = load_vocabulary(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            # Small slices keep the ids of long texts from piling up.
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [text or "" for text in part.column(1).to_pylist()]
                offsets, ids = np.zeros(len(texts) + 1, np.int32), array("i")
                for i, text in enumerate(texts):
                    ids.extend(encoder.encode(text))
                    offsets[i + 1] = len(ids)
                ids = pa.array(np.frombuffer(ids, np.int32))
                exact = [found == text.encode() for found, text in zip(encoder.decode(ids, offsets), texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), ids), pa.array(np.diff(offsets)), pa.array(exact, pa.bool_())],
                    names=["id", "token_ids", "n_tokens", "exact"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (own.mapInArrow(encode, f"id {dict(own.dtypes)['id']}, token_ids array<int>, n_tokens int, exact boolean")
            .withColumnRenamed("id", id_col))
