"""Long repeated strings, found with an enhanced suffix array over anchored suffixes.

Indexing every suffix of a corpus would multiply its size by the length looked at. Instead
each window of ``length`` bytes picks an anchor: of its ``GRAM``-byte strings, that with the
smallest fingerprint. Equal windows pick equal anchors, so only suffixes that start at an
anchor are sorted, each with the bytes to its left. The anchor itself, which its fingerprint
stands for, is not sent along.

Spark sorts the suffixes of each anchor string, which gives the suffix array. A stack scan
over the common prefixes of neighbours gives its interval tree. In each interval the left
contexts are scanned the same way: where they part, the repeat can't be extended further to
the left for all, and the occurrences up to there form a maximal group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm import text as tx

#: Bytes of an anchor string. Longer ones repeat less by chance but are picked more densely.
GRAM = 32
#: Most suffixes of one anchor, on average, in a block that is compared at once.
BLOCK_ROWS = 4096
#: Maximal groups whose members are marked together.
GROUPS_AT_ONCE = 64

_PLACE = np.uint64((1 << 28) - 1)


class _Anchors:
    """Anchors of a slice: places, fingerprints of anchor and of surroundings, rows."""

    def __init__(self, texts: tx.Texts, length: int):
        data, offsets = texts.data, texts.offsets
        width = length - GRAM + 1
        self.at = np.zeros(0, dtype=np.int64)
        hashes = tx.ByteHashes(data)
        if len(data) >= length:
            grams = hashes.all(GRAM)
            least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
            reach = 1
            while reach * 2 <= width:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if reach < width:
                least = np.minimum(least[: len(least) - width + reach], least[width - reach :])
            least = (least & _PLACE).astype(np.int64)[tx.whole_windows(offsets, length)]
            new = np.ones(len(least), dtype=bool)
            new[1:] = least[1:] != least[:-1]
            self.at = least[new]
            self.keys = grams[self.at]
        else:
            self.keys = np.zeros(0, dtype=np.uint64)
        self.rows = np.searchsorted(offsets, self.at, side="right") - 1
        self.low = np.maximum(self.at - (length - GRAM), offsets[self.rows])
        self.high = np.minimum(self.at + length, offsets[self.rows + 1])
        around = hashes(self.low, self.high) ^ tx.mix((self.at - self.low).astype(np.uint64))
        order = np.lexsort((self.at, around, self.rows))
        again = np.zeros(len(order), dtype=bool)
        again[1:] = (around[order][1:] == around[order][:-1]) & (
            self.rows[order][1:] == self.rows[order][:-1]
        )
        self.again = np.zeros(len(order), dtype=bool)  # surroundings seen earlier in the row
        self.again[order] = again


def _intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Stack scan over the common lengths of sorted neighbours.

    Yields (length, first, last) for every group of neighbours, first to last included,
    that share exactly that length. Inner groups come before those around them.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > length:
            deeper, first = stack.pop()
            yield deeper, first, i
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the rows of two byte matrices."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def maximal_groups(
    right: list[int], left: np.ndarray, length: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Maximal repeats among the suffixes of one anchor.

    ``right`` has the common prefixes of neighbours in suffix order, ``left`` each suffix's
    left context, read backwards. Yields (bytes to the left, bytes to the right, members) for
    every group whose string has ``length`` bytes at least.
    """
    contexts = [row.tobytes() for row in left]
    order = np.array(sorted(range(len(contexts)), key=contexts.__getitem__))  # equal beginnings meet
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    for after, first, last in _intervals(right):
        members = np.arange(first, last + 1)
        members = members[np.argsort(rank[members])]
        common = _common(left[members[:-1]], left[members[1:]])
        for before, low, high in _intervals(common.tolist()):
            if before + after >= length:
                yield before, after, members[low : high + 1]


def _matrix(column: pa.Array, width: int, fill: np.ndarray) -> np.ndarray:
    """Binary values as rows of ``width`` codes; places past the end get the row's ``fill``."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    sizes = np.diff(offsets)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(1, np.uint8)
    place = np.arange(width)[None, :]
    held = place < sizes[:, None]
    values = data[np.minimum(offsets[:-1, None] + place, len(data) - 1)].astype(np.int32)
    return np.where(held, values, fill[:, None])


def _complete(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that hold each group of equal ``keys`` whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        same = np.ones(table.num_rows, dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            same &= values == values[-1]
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut).combine_chunks().to_batches()
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _changes(table: pa.Table, columns: list[str]) -> np.ndarray:
    """True for each row that differs in one of the columns from the row before it."""
    new = np.ones(table.num_rows, dtype=bool)
    new[1:] = False
    for name in columns:
        column = table[name].chunk(0)
        differs = pc.not_equal(column.slice(1), column.slice(0, len(column) - 1))
        new[1:] |= differs.to_numpy(zero_copy_only=False)
    return new


def _earliest(table: pa.Table, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of the suffixes with equal surroundings, and those that start later.

    A later one shares its whole surroundings with the earliest, so no other suffix can tell
    more about it. Nor is it needed for others: they share as much with the earliest.
    """
    new = _changes(table, [*keys, "right", "left"])
    ids, places, same = table["id"].to_numpy(), table["at"].to_numpy(), np.cumsum(new) - 1
    first = np.lexsort((places, ids, same))[new]
    of = first[same]
    return first, np.flatnonzero((ids != ids[of]) | (places != places[of]))


def _coverer(length: int):
    """From sorted suffixes: the range around each anchor that also occurs earlier.

    Marks of texts that repeat themselves pass through as empty ranges.
    """
    keys = ["key", "low", "high"]

    def ranges(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, starts, ends)], ["id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete(batches, keys, 4096):
            marked = np.flatnonzero(table["repeats"].to_numpy())
            if len(marked):
                nothing = np.zeros(len(marked), dtype=np.int64)
                yield ranges(table["id"].to_numpy()[marked], nothing, nothing)
            first, later = _earliest(table, keys)
            before = pc.binary_length(table["left"].chunk(0)).to_numpy()
            after = GRAM + pc.binary_length(table["right"].chunk(0)).to_numpy()
            later = later[(before + after)[later] >= length]
            if len(later):
                at = table["at"].to_numpy()[later]
                yield ranges(table["id"].to_numpy()[later], at - before[later], at + after[later])

            group = np.cumsum(_changes(table, keys))[first]
            first = first[np.bincount(group)[group] > 1]
            if not len(first):
                continue
            table = table.take(pa.array(first)).combine_chunks()
            n = table.num_rows
            column = {c: table[c].to_numpy() for c in ["id", "at"]}
            ends = -1 - np.arange(n, dtype=np.int32)  # the end of a text equals nothing
            right = _matrix(table["right"].chunk(0), length - GRAM, ends)
            left = _matrix(table["left"].chunk(0), length - GRAM, ends)
            opens = np.flatnonzero(_changes(table, keys))
            sizes = np.diff(np.append(opens, n))
            common = GRAM + np.append(0, _common(right[:-1], right[1:]))
            before, after = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)

            pairs = opens[sizes == 2]  # one interval with one group
            beside = _common(left[pairs], left[pairs + 1])
            long = beside + common[pairs + 1] >= length
            # a row that was delivered twice repeats nothing that starts earlier
            long &= (column["id"][pairs] != column["id"][pairs + 1]) | (column["at"][pairs] != column["at"][pairs + 1])
            pairs, beside = pairs[long], beside[long]
            order = (column["id"][pairs], column["at"][pairs], column["id"][pairs + 1], column["at"][pairs + 1])
            later = pairs + ((order[0] < order[2]) | ((order[0] == order[2]) & (order[1] < order[3])))
            before[later], after[later] = beside, common[pairs + 1]

            for first, size in zip(opens[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                part = slice(first, first + size)
                ids, places = column["id"][part], column["at"][part]
                order = np.lexsort((places, ids))
                other = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(places[order]) != 0))
                place = np.empty(size, dtype=np.int64)  # equal for rows delivered twice
                place[order] = np.cumsum(other)
                groups = maximal_groups(common[first + 1 : first + size].tolist(), left[part], length)
                while some := list(islice(groups, GROUPS_AT_ONCE)):
                    a, b, members = zip(*some, strict=True)
                    counts, members = [len(m) for m in members], np.concatenate(members)
                    places = place[members]
                    least = np.minimum.reduceat(places, np.cumsum([0, *counts[:-1]]))
                    again = places > np.repeat(least, counts)
                    np.maximum.at(before[part], members[again], np.repeat(a, counts)[again])
                    np.maximum.at(after[part], members[again], np.repeat(b, counts)[again])
            found = np.flatnonzero(after)
            if len(found):
                at = column["at"][found]
                yield ranges(column["id"][found], at - before[found], at + after[found])

    return run


def repeated_bytes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 100,
) -> DataFrame:
    """Removes strings that occur earlier in the corpus, byte by byte.

    A byte of a text's UTF-8 form goes if a string of ``length`` bytes that covers it also
    starts earlier: in a document with a smaller id, or further ahead in the same one
    (the two may overlap). Strings never cross documents and are judged on the input, not on
    what is left.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``spans`` (the removed
    byte ranges, none touching another) and ``kept`` (the remaining bytes; a cut may fall
    inside a character). A null text is empty; a shorter text loses nothing. A row without an
    id loses only what it repeats itself. Rows delivered twice, with one id and text, count as
    one document and come back twice. Other columns are ignored. An empty table gives an
    empty result.
    """
    reach = length - GRAM
    if reach < 0:
        raise ValueError(f"length must be {GRAM} at least")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.slices(batches, "text"):
            a = _Anchors(texts, length)
            order = np.argsort(a.keys)
            keys, ids = a.keys[order], texts.rows.column("id").to_numpy()[a.rows[order]]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
            holders = tx.lists(ids, np.diff(np.append(starts, len(keys))), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(keys[starts].view(np.int64)), holders], ["key", "ids"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (b.filter(b.column("shared").is_valid()) for b in batches)
        for texts in tx.slices(listed, "text"):
            a = _Anchors(texts, length)
            shared = texts.rows.column("shared")
            theirs = np.repeat(np.arange(len(texts)), shared.value_lengths().to_numpy())
            step = np.uint64(0x9E6C63D0876A9A35)
            listed = shared.flatten()
            blocks = listed.field("blocks").to_numpy()
            listed = listed.field("key").to_numpy().view(np.uint64) + theirs.astype(np.uint64) * step
            order = np.argsort(listed)
            listed, blocks = listed[order], blocks[order]
            wanted = a.keys + a.rows.astype(np.uint64) * step
            place = np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)
            use = np.flatnonzero((listed[place] == wanted) & ~a.again)
            at, low, high = a.at[use], a.low[use], a.high[use]
            # a text that repeats itself is marked at its first suffix
            marks = np.append(True, np.diff(a.rows[use]) > 0)[: len(use)] & np.isin(a.rows[use], a.rows[a.again])
            data = texts.data.tobytes()
            back = data[::-1]
            n = len(data)
            left = [back[n - x : n - y] for x, y in zip(at.tolist(), low.tolist(), strict=True)]
            right = [data[x + GRAM : y] for x, y in zip(at.tolist(), high.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("id").take(pa.array(a.rows[use])),
                    pa.array(at - texts.offsets[a.rows[use]]),
                    pa.array(a.keys[use].view(np.int64)),
                    pa.array(blocks[place[use]]),
                    pa.array(left, pa.binary()),
                    pa.array(right, pa.binary()),
                    pa.array(marks),
                ],
                ["id", "at", "key", "blocks", "left", "right", "repeats"],
            )

    def own_repeats(texts: tx.Texts, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ranges in ``rows`` that occur earlier in the same row."""
        at = 0
        for some in tx.slices(iter([texts.rows.take(pa.array(rows))]), "text"):
            a = _Anchors(some, length)
            own = a.again & (a.high - a.low >= length)
            shift = (texts.offsets[rows[at : at + len(some)]] - some.offsets[:-1])[a.rows[own]]
            yield a.low[own] + shift, a.high[own] + shift
            at += len(some)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.slices(batches, "text"):
            spans = texts.rows.column("spans")
            spans = spans.fill_null([]) if spans.null_count else spans
            theirs = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
            spans = spans.flatten()
            starts, ends = spans.field("start").to_numpy(), spans.field("end").to_numpy()
            repeats = texts.rows.column("id").is_null().to_numpy(zero_copy_only=False)
            repeats[theirs[starts == ends]] = True
            starts, ends = [starts + texts.offsets[theirs]], [ends + texts.offsets[theirs]]
            for low, high in own_repeats(texts, np.flatnonzero(repeats)):
                starts.append(low)
                ends.append(high)
            gone = tx.covered(np.concatenate(starts), np.concatenate(ends), len(texts.data))
            opens, closes = gone.copy(), gone.copy()
            opens[1:] &= ~gone[:-1]
            closes[:-1] &= ~gone[1:]
            filled = texts.offsets[:-1] < texts.offsets[1:]
            first, last = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
            opens[first], closes[last] = gone[first], gone[last]
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            rows_of = np.searchsorted(texts.offsets, opens, side="right") - 1
            counts = np.bincount(rows_of, minlength=len(texts))
            own_start = texts.offsets[rows_of]
            total = np.append(0, np.cumsum(gone))
            kept_offsets = texts.offsets - total[texts.offsets]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                len(texts),
                [None, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(texts.data[~gone].tobytes())],
            )
            ranges = pa.StructArray.from_arrays(
                [pa.array(opens - own_start), pa.array(closes - own_start)], ["start", "end"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("id"),
                    pa.array(np.diff(texts.offsets)),
                    pa.array(np.diff(total[texts.offsets])),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ranges),
                    kept.cast(pa.binary()),
                ],
                ["id", "n_bytes", "n_removed", "spans", "kept"],
            )

    # one row for each anchor and slice of documents, however many of them hold it
    size = F.sum(F.size("ids")).over(Window.partitionBy("key"))
    shared = (
        rows.where("id is not null")
        .mapInArrow(represent, "key long, ids array<long>")
        .withColumn("size", size)
        .where("size > 1")
        .select(F.struct("key", F.ceil(F.col("size") / BLOCK_ROWS).alias("blocks")).alias("own"), "ids")
        .select("own", F.explode("ids").alias("id"))
        .groupBy("id")
        .agg(F.collect_set("own").alias("shared"))
    )
    # both joins keep all rows on the left, so that Spark shuffles the texts once for the two
    dealt = (
        rows.join(shared, "id", "left")
        .mapInArrow(
            suffixes,
            "id long, at long, key long, blocks long, left binary, right binary, repeats boolean",
        )
        .withColumn("own", F.pmod(F.xxhash64("id", "at"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "other")
    )
    order = ["key", "low", "high"]
    spans = (
        dealt.repartition(*order)
        .sortWithinPartitions(*order, "right", "left")
        .mapInArrow(_coverer(length), "id long, start long, end long")
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return (
        rows.join(spans, "id", "left")
        .mapInArrow(
            remove,
            "id long, n_bytes long, n_removed long, "
            "spans array<struct<start: long, end: long>>, kept binary",
        )
        .withColumnRenamed("id", id_column)
    )
