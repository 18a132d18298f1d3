"""Find passages of benchmark items in documents, also where they were edited.

If an item occurs in a text with at most ``k`` edits and is cut into ``k + 1``
pieces, one piece occurs unchanged. An Aho-Corasick automaton finds all pieces
in one pass over a text; only around their hits does Myers' bit-parallel
algorithm measure the edit distance. Short items must occur unchanged, as whole
words: with edits they would match by chance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items go to the tasks in blocks of at most this many characters.
BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """Lower case, with single blanks for white space."""
    return " ".join((text or "").lower().split())


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any substring of ``text``, and the
    end of the first such substring (Myers 1999, bits in a Python integer)."""
    size = len(pattern)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    up, down, edits = every, 0, size
    best = size, 0
    for end, c in enumerate(text, 1):
        match = places.get(c, 0)
        level = ((((match & up) + up) ^ up) | match | down) & every
        rise, fall = (down | ~(level | up)) & every, up & level
        if rise & top:
            edits += 1
        elif fall & top:
            edits -= 1
        rise, fall = (rise << 1) & every, (fall << 1) & every
        match |= down
        up, down = (fall | ~(match | rise)) & every, rise & match
        if edits < best[0]:
            best = edits, end
    return best


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` cut into ``budget + 1`` pieces of near equal length, with offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def allowed_edits(item: str, rate: float, least_chars: int) -> int:
    """How many edits still count as ``item``; none for short items."""
    return int(len(item) * rate) if len(item) >= least_chars else 0


def passages(items: list[str], rate: float, least_chars: int) -> "ahocorasick.Automaton":
    """Automaton over the pieces of all ``items``; a hit tells item and offset."""
    found: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for i, text in enumerate(items):
        for offset, piece in pieces(text, allowed_edits(text, rate, least_chars)):
            found[piece].append((i, offset))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton


def matches(text: str, items: list[str], automaton, rate: float, least_chars: int) -> Iterator[tuple[int, int, str]]:
    """Items found in the normal form of a text: item number, edits, passage."""
    starts: dict[int, list[int]] = defaultdict(list)
    for end, (length, places) in automaton.iter(text):
        for i, offset in places:
            if len(items[i]) < least_chars and (text[end - length:end - length + 1] if end >= length else "").isalnum() | text[end + 1:end + 2].isalnum():
                continue
            starts[i].append(end + 1 - length - offset)
    for i, at in starts.items():
        item = items[i]
        if len(item) < least_chars:
            yield i, 0, item
            continue
        budget, best = int(len(item) * rate), None
        at.sort()
        # Hits whose surroundings overlap are looked at together.
        low = high = at[0]
        for start in [*at[1:], None]:
            if start is not None and start <= high + len(item) + 2 * budget:
                high = start
                continue
            begin = max(0, low - budget)
            window = text[begin:high + len(item) + budget]
            edits, end = nearest(item, window)
            if edits <= budget and (best is None or edits < best[0]):
                _, back = nearest(item[::-1], window[:end][::-1])
                best = edits, window[end - back:end]
            low = high = start
        if best:
            yield i, *best


def blocks(benchmark: DataFrame, least_chars: int, item_id_col: str, item_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items in their normal form, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(item_id_col, item_col).toLocalIterator():
        text = normal(row[1])
        if len(text) < least_chars:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row[0], text))
        size += len(text)
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.08, least_chars: int = 50,
                    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that the document contains.

    An item counts as contained when some passage differs from it by at most
    ``rate`` of its length in edits, apart from case and white space. Returns
    the document's id, the item's id, ``edits``, the ``passage`` and
    ``item_chars``, the length of the item.

    Items shorter than ``least_chars`` must occur unchanged and as whole words.
    The shorter, the less they prove; ``item_chars`` lets the reader decide.
    NULL and blank items are left out; items of equal text each report. NULL and empty texts contain
    nothing. A row that repeats reports again. The whole benchmark is searched
    for, in blocks of bounded size.
    """
    own = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text <> ''")
    schema = f"doc {dict(own.dtypes)['doc']}, item int, edits int, passage string"

    def search(items: list[tuple[object, str]]) -> DataFrame:
        texts = [text for _, text in items]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = passages(texts, rate, least_chars)
            for batch in batches:
                rows = [(k, *m) for k, text in enumerate(batch.column(1)) for m in matches(normal(text.as_py()), texts, automaton, rate, least_chars)]
                doc, item, edits, passage = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(item, pa.int32()), pa.array(edits, pa.int32()), pa.array(passage, pa.string())],
                    names=["doc", "item", "edits", "passage"])

        ids = docs.sparkSession.createDataFrame([(i, x, len(text)) for i, (x, text) in enumerate(items)],
                                                f"item int, item_id {dict(benchmark.dtypes)[item_id_col]}, item_chars int")
        return own.mapInArrow(scan, schema).join(F.broadcast(ids), "item").select("doc", "item_id", "edits", "passage", "item_chars")

    found = docs.sparkSession.createDataFrame([], f"doc {dict(own.dtypes)['doc']}, item_id {dict(benchmark.dtypes)[item_id_col]}, edits int, passage string, item_chars int")
    for items in blocks(benchmark, 1, item_id_col, item_col):
        found = found.unionByName(search(items))
    return found.select(F.col("doc").alias(id_col), F.col("item_id").alias(item_id_col), "edits", "passage", "item_chars")


def without_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.08, least_chars: int = 50, telling_chars: int = 20, text_col: str = "text",
                  item_id_col: str = "item_id", item_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, by the same rules, with all
    their columns. Rows are judged where they lie, without a shuffle.

    Items under ``telling_chars`` characters, such as a single common word, are
    no reason to drop a document."""
    at = docs.columns.index(text_col)

    def keep(items: list[str]):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = passages(items, rate, least_chars)
            for batch in batches:
                clean = [next(matches(normal(text.as_py()), items, automaton, rate, least_chars), None) is None for text in batch.column(at)]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return scan

    for items in blocks(benchmark, telling_chars, item_id_col, item_col):
        docs = docs.mapInArrow(keep([text for _, text in items]), docs.schema)
    return docs
