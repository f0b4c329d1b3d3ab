"""Long word sequences that repeat across documents, found by recompression.

Every window of ``window`` words is represented by one high-level symbol whose context lies
inside it, so equal windows have equal representatives. Windows whose representative occurs
in one document only are dismissed; the others are named as a whole and matched by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm import recompression
from tickvane.llm import text as tx

_PLACE = np.uint64((1 << 28) - 1)


def _representatives(w: tx.Words, at: np.ndarray, window: int, rounds: int) -> np.ndarray:
    """For the windows at the words ``at``: the fingerprint of their symbol's context.

    A window without a symbol of its own, as in a long run of one word, is represented by
    its whole word sequence.
    """
    out = tx.sequence_hashes(w.hashes, window)[at]
    symbols = recompression.tokens(w.hashes, w.offsets)
    for level in range(1, rounds + 1):
        symbols = recompression.compress(symbols, level)
    if not len(at):
        return out
    n = len(w.hashes)
    begun = np.append(0, np.cumsum(np.bincount(np.maximum(symbols.low, 0), minlength=n)))
    begun[0] += (symbols.low < 0).sum()
    ended = np.cumsum(np.bincount(np.minimum(symbols.high, n + 1), minlength=n + 2))
    first, last = begun[at], ended[at + window]
    inside = np.flatnonzero(last > first)
    if not len(inside):
        return out
    place = np.arange(len(symbols.names), dtype=np.uint64)
    order = np.append((symbols.names * np.uint64(0xD6E8FEB86659FD93) & ~_PLACE) | place, ~np.uint64(0))
    bounds = np.stack([first[inside], last[inside]], 1).ravel()
    least = (np.minimum.reduceat(order, bounds)[::2] & _PLACE).astype(np.int64)
    used = np.zeros(len(symbols.names), dtype=bool)
    used[least] = True
    low, high = symbols.low[used], symbols.high[used]
    context = (high - low).astype(np.uint64)
    for k in range(int((high - low).max())):
        more = np.flatnonzero(low + k < high)
        context[more] = (context[more] ^ w.hashes[low[more] + k]) * np.uint64(0x9FB21C651E98DF25)
        context[more] ^= context[more] >> np.uint64(29)
    names = np.zeros(len(symbols.names), dtype=np.uint64)
    names[used] = context
    out[inside] = names[least]
    return out


def _rows_of(at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row of each of the sorted places ``at``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(at, offsets)))


def _entries(names: np.ndarray, rows: np.ndarray, ids: np.ndarray, first_too: bool) -> pa.RecordBatch:
    """Names by id for one slice of documents, to be matched with those of other slices.

    A name that several documents of the slice hold goes on once, from the smallest id. The
    others are already ``known`` to be repeated, and so is the first if ``first_too``.
    """
    if len(names):
        new = np.ones(len(names), dtype=bool)
        new[1:] = (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])
        names, own = names[new], ids[rows[new]]
        order = np.argsort(names)
        names, own = names[order], own[order]
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        sizes = np.diff(np.append(starts, len(names)))
        least = np.minimum.reduceat(own, starts)
        known = own > np.repeat(least, sizes)
        if first_too:
            known = np.repeat(np.logical_or.reduceat(known, starts), sizes)
        ids = np.concatenate([own[known], least])
        names = np.concatenate([names[known], names[starts]])
        known = np.arange(len(names)) < known.sum()
    else:
        ids, known = ids[:0], np.zeros(0, dtype=bool)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(names.view(np.int64)), pa.array(known)], ["id", "name", "known"]
    )


def _among(values: np.ndarray, rows: np.ndarray, allowed: pa.Array) -> np.ndarray:
    """Whether each value is in its row's list of allowed ones."""
    lists = allowed.fill_null([]) if allowed.null_count else allowed
    theirs = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    listed = lists.flatten().to_numpy().view(np.uint64)
    step = np.uint64(0x9E6C63D0876A9A35)
    listed = np.sort(listed + theirs.astype(np.uint64) * step)
    if not len(listed):
        return np.zeros(len(values), dtype=bool)
    values = values + rows.astype(np.uint64) * step
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def repeated_words(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    rounds: int = 2,
) -> DataFrame:
    """Removes word sequences that an earlier document has too.

    A word goes if one of the windows of ``window`` words that cover it also starts in a
    document with a smaller id. Windows are judged on the input, not on what is left.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text``
    (the words left, joined by one space). A null text has no words; a text shorter than a
    window, and a row without an id, lose nothing. Other columns are ignored. An empty
    table gives an empty result.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.slices(batches, "text"):
            w = tx.words(texts)
            at = np.flatnonzero(tx.whole_windows(w.offsets, window))
            found = _representatives(w, at, window, rounds)
            yield _entries(found, _rows_of(at, w.offsets), texts.rows.column("id").to_numpy(), True)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (b.filter(b.column("names").is_valid()) for b in batches)
        for texts in tx.slices(listed, "text"):
            w = tx.words(texts)
            at = np.flatnonzero(tx.whole_windows(w.offsets, window))
            own = _rows_of(at, w.offsets)
            shared = _among(_representatives(w, at, window, rounds), own, texts.rows.column("names"))
            found = tx.sequence_hashes(w.hashes, window)[at[shared]]
            yield _entries(found, own[shared], texts.rows.column("id").to_numpy(), False)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.slices(batches, "text"):
            w = tx.words(texts)
            at = np.flatnonzero(tx.whole_windows(w.offsets, window))
            names = tx.sequence_hashes(w.hashes, window)[at]
            at = at[_among(names, _rows_of(at, w.offsets), texts.rows.column("names"))]
            kept = ~tx.covered(at, at + window, len(w.hashes))
            data, left, removed = texts.data.tobytes(), [], []
            bounds = zip(texts.offsets[:-1], texts.offsets[1:], w.offsets[:-1], w.offsets[1:], strict=True)
            for a, b, first, last in bounds:
                own = kept[first:last]
                left.append(b" ".join(compress(data[a:b].split(), own)))
                removed.append(len(own) - int(own.sum()))
            counts = [pa.array(np.diff(w.offsets)), pa.array(removed, pa.int64())]
            text = pa.array(left, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("id"), *counts, text], ["id", "n_words", "n_removed", "kept_text"]
            )

    def shared_names(entries: DataFrame, first_too: bool) -> DataFrame:
        """Names held by another document, or by an earlier one, listed by document.

        What is known already is spread by its id, so a frequent name fills no partition.
        """
        entries = entries.withColumn("apart", F.when(F.col("known"), F.col("id")))
        alike = Window.partitionBy("name", "apart")
        found = entries.withColumn("low", F.min("id").over(alike))
        repeated = F.col("known") | (F.col("low") < F.col("id"))
        if first_too:
            found = found.withColumn("high", F.max("id").over(alike))
            repeated |= F.col("id") < F.col("high")
        return found.where(repeated).groupBy("id").agg(F.collect_set("name").alias("names"))

    entry = "id long, name long, known boolean"
    named = rows.where("id is not null")
    candidates = shared_names(named.mapInArrow(represent, entry), True)
    # both joins keep all rows on the left, so that Spark shuffles the texts once for the two
    repeated = shared_names(rows.join(candidates, "id", "left").mapInArrow(name, entry), False)
    return (
        rows.join(repeated, "id", "left")
        .mapInArrow(remove, "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_column)
    )
