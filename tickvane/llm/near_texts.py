"""Near-duplicate texts: MinHash with tensored banding, exact verification, components.

Two small collections of band hashes are computed per text. A table's key combines one
hash of each collection, so m + m band hashes serve m * m tables. Texts that meet in a
table are linked only if their full shingle sets are similar enough.

Meetings are settled in two steps. First every text is compared with the smallest id of
each of its tables' buckets, which joins large groups of copies without a row for every
pair. Then texts that still share a bucket but no component are compared with each other,
in blocks, so that no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm import text as tx
from tickvane.llm.blocks import compare_in_buckets
from tickvane.llm.components import components
from tickvane.llm.storage import stored

#: Band hashes in each of the two collections; their product, the number of tables, is 128 at most.
COLLECTION = 11
#: MinHash values in a band hash. A key holds twice as many.
BAND = 2
#: A pair is ruled out unverified if its estimated similarity is below the threshold by more.
SLACK = 0.09


def _shingles(texts: tx.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row, end to end and sorted, and their counts.

    A text with fewer words than ``size`` has its whole word sequence as one shingle.
    """
    w = tx.words(texts, lower=True)
    grams = tx.sequence_hashes(w.hashes, size)
    sets = []
    for a, b in zip(w.offsets[:-1], w.offsets[1:], strict=True):
        if b - a >= size:
            values = np.sort(grams[a : b - size + 1])
            values = values[np.concatenate([[True], values[1:] != values[:-1]])]
        elif b > a:
            values = tx.sequence_hashes(w.hashes[a:b], int(b - a))
        else:
            values = w.hashes[:0]
        sets.append(values)
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else w.hashes[:0], counts


def _sketches(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """256 bytes for each set: one for the smallest fingerprint with each leading byte, or 0."""
    out = np.zeros((len(counts), 256), dtype=np.uint8)
    place = np.repeat(np.arange(len(counts)), counts) * 256 + (values >> np.uint64(56)).astype(np.int64)
    new = np.ones(len(place), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    out.ravel()[place[new]] = 1 + tx.mix(values[new]) % np.uint64(255)
    return out


def _similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one set to others, from their sketches."""
    same = np.count_nonzero((others == sketch) & (sketch > 0), axis=1)
    return same / np.maximum(np.count_nonzero(others | sketch, axis=1), 1)


def _signer(size: int):
    """Signature rows: set size, two fingerprints of the set, its sketch and band hashes."""
    n = 2 * COLLECTION * BAND
    seeds = tx.mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.slices(batches, "text"):
            values, counts = _shingles(texts, size)
            filled = counts > 0
            starts = (np.cumsum(counts) - counts)[filled]
            least = np.zeros((n, len(texts)), dtype=np.uint64)
            marks = np.zeros((2, len(texts)), dtype=np.uint64)
            if len(starts):
                for k in range(n):
                    least[k, filled] = np.minimum.reduceat((values ^ seeds[k]) * seeds[k - 1], starts)
                marks[0, filled] = np.add.reduceat(tx.mix(values ^ seeds[0]), starts)
                marks[1, filled] = np.add.reduceat(tx.mix(values ^ seeds[1]), starts)
            bands = least[::BAND].copy()
            for k in range(1, BAND):
                bands = tx.mix(bands) ^ least[k::BAND]
            bands = tx.mix(bands + np.arange(1, len(bands) + 1, dtype=np.uint64)[:, None])
            half = np.full(len(texts), COLLECTION)
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("id"),
                    pa.array(counts),
                    pa.array(marks[0].view(np.int64)),
                    pa.array(marks[1].view(np.int64)),
                    pa.array([r.tobytes() for r in _sketches(values, counts)], pa.binary()),
                    tx.lists(np.ascontiguousarray(bands[:COLLECTION].T).ravel().view(np.int64), half, pa.int64()),
                    tx.lists(np.ascontiguousarray(bands[COLLECTION:].T).ravel().view(np.int64), half, pa.int64()),
                ],
                ["id", "n_shingles", "mark_a", "mark_b", "sketch", "first", "second"],
            )

    return run


def _set_maker(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in tx.slices(batches, "text"):
            values, counts = _shingles(texts, size)
            shingles = tx.lists(values.view(np.int64), counts, pa.int64())
            yield pa.RecordBatch.from_arrays([texts.rows.column("id"), shingles], ["id", "shingles"])

    return run


def _table_keys(first: Column, second: Column) -> Column:
    """A key for each pair of band hashes; its last seven bits hold the number of the table."""

    def key(x: Column, i: Column, y: Column, j: Column) -> Column:
        table = (i * COLLECTION + j).cast("long")
        return F.xxhash64(x, y).bitwiseAND(F.lit(-128)).bitwiseOR(table)

    return F.flatten(F.transform(first, lambda x, i: F.transform(second, lambda y, j: key(x, i, y, j))))


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of the first table in which the texts of each pair of rows meet."""
    same = a == b
    return same[:, :COLLECTION].argmax(axis=1) * COLLECTION + same[:, COLLECTION:].argmax(axis=1)


def _likely_pairs(least: float):
    """Pairs of different components whose sketches are alike enough to be verified.

    A pair is told only by the first table in which its texts meet.
    """

    def compare(left: pa.Table, right: pa.Table | None) -> pa.Table | None:
        sides = [left, left if right is None else right]
        sketches = [np.frombuffer(b"".join(s["sketch"].to_pylist()), np.uint8).reshape(-1, 256) for s in sides]
        bands = [np.array(s["bands"].to_pylist(), dtype=np.int64) for s in sides]
        table = left["bucket"][0].as_py() & 127
        ids = [s["member"].to_numpy() for s in sides]
        groups = [s["component"].to_numpy() for s in sides]
        a, b = [], []
        for i in range(len(ids[0])):
            at = i + 1 if right is None else 0
            apart = at + np.flatnonzero(groups[1][at:] != groups[0][i])
            near = apart[_similarity(sketches[0][i], sketches[1][apart]) >= least]
            near = near[_first_common(bands[0][i : i + 1], bands[1][near]) == table]
            a.append(np.full(len(near), ids[0][i]))
            b.append(ids[1][near])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": a, "b": b}) if len(a) else None

    return compare


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose shingle sets have 100 * common >= percent * united."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    united = F.size("set_a") + F.size("set_b") - common
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * united).select("a", "b")


def near_texts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    Words are compared with A-Z as a-z. Two documents are linked if 100 * intersection
    >= ``percent`` * union of their sets of distinct ``shingle_words``-word shingles; a
    shorter text counts as one shingle, and one without words links with nothing.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (true for that smallest id). A null
    text counts as empty, and a row without an id links with nothing. Other columns are
    ignored. An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(
        rows.mapInArrow(
            _signer(shingle_words),
            "id long, n_shingles long, mark_a long, mark_b long, sketch binary, "
            "first array<long>, second array<long>",
        ),
        "text-signatures",
    )
    marks = ["mark_a", "mark_b", "n_shingles"]
    filled = signed.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy(*marks).agg(
        F.min(F.struct("id", "sketch", "first", "second")).alias("own")
    )
    classes = stored(classes.select(*marks, "own.*").withColumnRenamed("id", "member"), "text-classes")

    keys = classes.select("member", F.explode(_table_keys(F.col("first"), F.col("second"))).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("member").alias("b"), F.max("member").alias("last"))
    met = stored(keys.join(shared.where("b < last").drop("last"), "bucket"), "text-buckets")
    wanted = met.select(F.col("member").alias("id")).distinct()
    sets = stored(
        rows.join(wanted, "id", "left_semi").mapInArrow(
            _set_maker(shingle_words), "id long, shingles array<long>"
        ),
        "text-shingles",
    ).dropDuplicates(["id"])

    to_smallest = met.where("member <> b").select(F.col("member").alias("a"), "b").distinct()
    links = stored(_verified(to_smallest, sets, percent), "text-links")
    reached = components(links)

    placed = met.join(reached, met["member"] == reached["node"], "left").select(
        "bucket", "member", F.coalesce("component_id", "member").alias("component")
    )
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = apart.where("low < high").select("bucket")
    rest = compare_in_buckets(
        placed.join(apart, "bucket", "left_semi").select("bucket", "member", "component"),
        classes.select("member", "sketch", F.concat("first", "second").alias("bands")),
        _likely_pairs(percent / 100 - SLACK),
        "a long, b long",
    )
    more = stored(_verified(rest.distinct(), sets, percent), "text-links")
    reached = components(links.unionAll(more))

    labels = classes.join(reached, classes["member"] == reached["node"], "left").select(
        *(F.col(m).alias(f"_{m}") for m in marks), F.coalesce("component_id", "member").alias("component")
    )
    same = (
        (F.col("mark_a") == F.col("_mark_a"))
        & (F.col("mark_b") == F.col("_mark_b"))
        & (F.col("n_shingles") == F.col("_n_shingles"))
        & F.col("id").isNotNull()
    )
    component = F.coalesce("component", "id")
    return signed.join(labels, same, "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
