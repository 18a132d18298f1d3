"""Stretches of words that repeat over and over, and texts without the repeats.

A run is a stretch of words with some period that neither neighbouring word
continues. All runs of a text are found, whatever their period:

* *Short periods* come from comparing the words with themselves, shifted.
* *Longer periods* come from string synchronising sets, one for each power of two
  ``t``: positions chosen by the hashes of the ``t`` words that follow them. The
  choice depends on the next ``2t`` words alone, so a text that repeats is marked
  in the same places each time. Two marks with the same ``2t`` words after them
  propose their distance as a period.
* *Highly periodic regions* have no marks (all their places look alike). They are
  known by then as runs of shorter periods. Where two of them with the same
  period meet out of step, the distances that bring them in step are periods too.

Every proposal is followed to both sides by comparing hashes of whole stretches,
so the work grows with the text, not with the number of its repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.word_hashes import mix, runs, utf8_bytes

FIRST_SCALE = 8
_MODULUS = np.uint64((1 << 61) - 1)
_BASE = np.array([0x1B873593CC9E2D51 % ((1 << 61) - 1)], np.uint64)


def _u(x: int) -> np.uint64:
    return np.uint64(x)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a * b`` modulo 2^61 - 1, in halves that fit 64 bits."""
    a1, a0, b1, b0 = a >> _u(31), a & _u(0x7FFFFFFF), b >> _u(31), b & _u(0x7FFFFFFF)
    middle = a1 * b0 + a0 * b1
    total = a1 * b1 * _u(2) + (middle >> _u(30)) + ((middle & _u(0x3FFFFFFF)) << _u(31)) + a0 * b0
    total = (total >> _u(61)) + (total & _MODULUS)
    return np.where(total >= _MODULUS, total - _MODULUS, total)


class _Stretches:
    """Compares stretches of a sequence in constant time, by prefix sums of its
    hashed items times powers of a base."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        powers = np.ones(self.size + 1, np.uint64)
        done, step = 1, _BASE
        while done <= self.size:
            powers[done:2 * done] = _times(powers[:min(done, self.size + 1 - done)], step)
            done, step = 2 * done, _times(step, step)
        terms = _times(hashes >> _u(3), powers[:-1])
        # Two sums of 32 bits each cannot overflow.
        low, high = np.cumsum(terms & _u(0xFFFFFFFF)), np.cumsum(terms >> _u(32))
        self.sums = np.zeros(self.size + 1, np.uint64)
        self.sums[1:] = (_times(high % _MODULUS, _u(1 << 32)) + low % _MODULUS) % _MODULUS
        self.powers = powers

    def equal(self, a: np.ndarray, b: np.ndarray, length) -> np.ndarray:
        """Whether the stretches at ``a`` and at ``b`` (not before ``a``) are the same."""
        left = (self.sums[a + length] + _MODULUS - self.sums[a]) % _MODULUS
        right = (self.sums[b + length] + _MODULUS - self.sums[b]) % _MODULUS
        return _times(left, self.powers[b - a]) == right

    def around(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest stretch around ``at`` in which every item equals that one
        ``period`` later: its first position and the one after the last."""
        first, last = at.copy(), at.copy()
        for step in 1 << np.arange(max(self.size, 1).bit_length())[::-1]:
            ok = np.flatnonzero(last + period + step <= self.size)
            ok = ok[self.equal(last[ok], last[ok] + period[ok], step)]
            last[ok] += step
            ok = np.flatnonzero(first >= step)
            ok = ok[self.equal(first[ok] - step, first[ok] - step + period[ok], step)]
            first[ok] -= step
        return first, last


def _short_periods(items: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Runs of each period below ``limit``, as rows of start, stop and period."""
    for period in range(1, min(limit, len(items) // 2 + 1)):
        at = np.flatnonzero(items[period:] == items[:-period])
        if len(at):
            cut = np.flatnonzero(np.diff(at) > 1)
            first, last = at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)] + 1
            own = last - first >= period
            yield np.stack([first[own], last[own] + period, np.full(int(own.sum()), period)], 1)


def _proposals(names: np.ndarray, contexts: np.ndarray, scale: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from ``3 * scale`` to twice that, from marks with
    equal contexts. ``names`` and ``contexts`` hash the next ``scale`` and
    ``2 * scale`` items of each position."""
    highest = _u(0xFFFFFFFFFFFFFFFF)
    names = np.minimum(names, highest - _u(1))
    for start, stop, _ in found[(3 * found[:, 2] <= scale) & (found[:, 1] - found[:, 0] >= scale)]:
        names[start:stop - scale + 1] = highest
    least, width = names, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    marks = np.flatnonzero(((least == names[:-scale]) | (least == names[scale:])) & (least != highest))
    context = contexts[marks]
    order = np.argsort(context, kind="stable")
    marks, context = marks[order], context[order]
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # Marks with the same context are over a third of the scale apart, so each
    # has few partners in reach.
    for ahead in range(1, len(marks)):
        distance = marks[ahead:] - marks[:-ahead]
        near = (context[ahead:] == context[:-ahead]) & (distance < 6 * scale)
        if not near.any():
            break
        near &= distance >= 3 * scale
        places.append(marks[:-ahead][near])
        periods.append(distance[near])
    return np.concatenate(places), np.concatenate(periods)


def _out_of_step(stretches: _Stretches, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods where two long runs of one period meet out of step."""
    # What has no marks repeats nine times or more within one period of the run.
    long = found[found[:, 1] - found[:, 0] >= np.maximum(9 * found[:, 2], 3 * FIRST_SCALE)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    meet = (long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 1])
    for (a, b, period), (c, d, _) in zip(long[:-1][meet], long[1:][meet]):
        # Runs of one period share less than a period, so the second begins after this.
        last = b - period
        for turn in np.flatnonzero(stretches.equal(np.full(period, last), c + np.arange(period), period)):
            shift = np.arange(c + turn - last, min(b - a, d - c) + period + 1, period)
            place = np.maximum(a, c - shift)
            inside = place + shift < d
            places.append(place[inside])
            periods.append(shift[inside])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(items: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of whole numbers at least twice as long as their
    period: rows of start, stop and smallest period, by start, then period.

    ``longest`` bounds the length of a run, where the caller knows one.
    """
    longest = len(items) if longest is None else longest
    found = np.concatenate([np.zeros((0, 3), np.int64), *_short_periods(items, min(3 * FIRST_SCALE, longest // 2 + 1))])
    if longest >= 6 * FIRST_SCALE:
        hashes = mix(items.astype(np.uint64) + _u(0x9E3779B97F4A7C15))
        stretches, names, scale = _Stretches(hashes), hashes, 1

        def follow(places: np.ndarray, periods: np.ndarray) -> np.ndarray:
            first, last = stretches.around(places, periods)
            own = last - first >= periods
            return np.unique(np.stack([first, last + periods, periods], 1)[own], axis=0)

        while 6 * scale <= longest:
            contexts = mix(names[:-scale] * _u(0xD6E8FEB86659FD93) + names[scale:])
            if scale >= FIRST_SCALE:
                places, periods = _proposals(names, contexts, scale, found)
                if len(places):
                    found = np.concatenate([found, follow(places, periods)])
            names, scale = contexts, 2 * scale
        places, periods = _out_of_step(stretches, found)
        if len(places):
            found = np.concatenate([found, follow(places, periods)])
    # Multiples of a run's smallest period give the same stretch again.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = (found[1:, :2] == found[:-1, :2]).all(1)
    found = found[np.insert(~again, 0, True)] if len(found) else found
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of at least ``min_length`` words in every whole text.

    Returns the id, ``runs`` (``start``, ``length`` and smallest ``period``, in
    words numbered from 0, by start, then period) and ``collapsed``: the text
    without the words that repeat an earlier part of a run, one blank between
    words. Words are runs of characters other than blank, tab, line feed,
    vertical tab, form feed and carriage return, compared exactly. A NULL text
    or one without words has no runs and collapses to the empty text. Repeated
    rows each come back.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            for i, j in runs(offsets):
                texts = [data[a:b].tobytes().split() for a, b in zip(offsets[i:j], offsets[i + 1:j + 1])]
                sizes = np.fromiter(map(len, texts), np.int64, j - i)
                # Equal words get equal numbers. A number of its own behind each
                # text keeps runs from crossing over.
                first = np.concatenate([[0], np.cumsum(sizes + 1)])
                items = np.empty(first[-1], np.int64)
                known: dict[bytes, int] = {}
                for words, at in zip(texts, first):
                    items[at:at + len(words)] = np.fromiter(map(known.setdefault, words, count(at)), np.int64, len(words))
                    items[at + len(words)] = at + len(words)
                found = find_runs(items, int(sizes.max(initial=0)))
                found = found[found[:, 1] - found[:, 0] >= min_length]
                kept = np.zeros(len(items) + 1, np.int64)
                np.add.at(kept, found[:, 0] + found[:, 2], 1)
                np.add.at(kept, found[:, 1], -1)
                kept = np.cumsum(kept) == 0
                bounds = np.searchsorted(found[:, 0], first)
                collapsed = [b" ".join(compress(words, kept[at:]) if a < b else words)
                             for words, at, a, b in zip(texts, first, bounds, bounds[1:])]
                start = found[:, 0] - np.repeat(first[:-1], np.diff(bounds))
                values = pa.StructArray.from_arrays([pa.array(start), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
                                                    names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), pa.array(collapsed, pa.string())],
                    names=["id", "runs", "collapsed"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = "array<struct<start: long, length: long, period: long>>"
    return own.mapInArrow(search, f"id {dict(own.dtypes)['id']}, runs {kind}, collapsed string").withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sum up the runs of every text: their number, the longest (ties: smallest
    start, then period; NULL without a run) with its exponent in thousandths, and
    digests of all runs and of the collapsed text, to compare two corpora by."""
    found = periodic_runs(docs, min_length, id_col, text_col)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("l"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (found.withColumn("_longest", longest)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
                    (-F.col("_longest.l")).alias("length"), F.col("_longest.period").alias("period"),
                    F.expr("-1000 * _longest.l div _longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
