"""Token counts of texts of any length, exactly as the SentencePiece library gives them.

A merge (BPE) encoder needs many times the size of a text in memory, so a huge
text is encoded in overlapping chunks. Near its ends a chunk's tokens can differ
from those of the whole text, so neighbouring chunks are joined where it is safe:
behind a token that both have at the same place.

Why that is safe: merges are chosen by rank alone, so a row of tokens is the
encoding of its text if and only if every two neighbours in it are the encoding
of theirs. All neighbours in the joined row stand side by side in one chunk or
the other. Where two chunks share no token, the overlap is widened, if need be to
the start of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 10
# In front of a chunk; no vocabulary merges it with what follows, so the chunk's
# first token does not depend on where the chunk was cut.
_GUARD = "\U0010FFFF".encode()


def _spans(model: SentencePieceProcessor, data: bytes, start: int, stop: int) -> np.ndarray:
    """Begin and end (in bytes of the whole text) of the tokens of one chunk."""
    guard = _GUARD if start else b""
    pieces = model.encode(guard + data[start:stop], return_type="proto").pieces
    spans = np.array([(p.begin, p.end) for p in pieces], np.int64).reshape(-1, 2)
    # The guard gives a word-start mark and its four bytes.
    return spans[np.searchsorted(spans[:, 1], len(guard), "right"):] + (start - len(guard)) if guard else spans


def _joint(left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
    """Places of the first token that both rows have, or None. Of a character in
    several byte tokens only the last covers any text, so that one counts."""
    a, b = np.flatnonzero(left[:, 1] > left[:, 0]), np.flatnonzero(right[:, 1] > right[:, 0])
    _, i, j = np.intersect1d(left[a, 1], right[b, 1], assume_unique=True, return_indices=True)
    same = np.flatnonzero(left[a[i], 0] == right[b[j], 0])
    return (int(a[i[same[0]]]), int(b[j[same[0]]])) if len(same) else None


def count_in_chunks(model: SentencePieceProcessor, data: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """Number of tokens of the UTF-8 text ``data``, encoding about ``chunk`` bytes at a time."""
    def cut(at: int) -> int:
        """The last character boundary up to ``at``."""
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return at

    reached = cut(chunk)
    found = _spans(model, data, 0, reached)
    while reached < len(data):
        stop, back = max(cut(reached + chunk), cut(reached + 4)), overlap
        while True:
            # A chunk begins where a token does, which keeps repeated characters in step.
            first = int(np.searchsorted(found[:, 1], reached - back)) if back < reached else 0
            start = int(found[first, 1]) if first else 0
            new = _spans(model, data, start, stop)
            if not start:
                found = new
                break
            joint = _joint(found[first:], new)
            if joint:
                found = np.concatenate([found[:first + joint[0] + 1], new[joint[1] + 1:]])
                break
            back *= 4
        reached = stop
    return len(found)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without begin and end tokens.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens). A NULL text counts as empty, with 0 tokens; repeated
    rows each come back. The model file is read once, by the Spark driver, and
    sent to the tasks.
    """
    vocabulary = Path(model_file).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=vocabulary)
        for batch in batches:
            # Small slices keep the ids of many texts from piling up.
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = part.column(1).to_pylist()
                short = [i for i, text in enumerate(texts) if len(text) <= CHUNK_BYTES]
                counts = np.zeros(len(texts), np.int64)
                counts[short] = [len(ids) for ids in model.encode([texts[i] for i in short], return_type="numpy", num_threads=1)]
                for i, text in enumerate(texts):
                    if len(text) > CHUNK_BYTES:
                        counts[i] = count_in_chunks(model, text)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts)],
                                                 names=["id", "n_bytes", "n_tokens"])

    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return (own.mapInArrow(count, f"id {dict(own.dtypes)['id']}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
