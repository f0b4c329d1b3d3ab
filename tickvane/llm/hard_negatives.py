"""Hard negatives for training embeddings: the closest rows of another label, but not too close.

Every vector is turned by a fixed random rotation and stored as one-bit codes: the signs of its
components, then those of what is left of it, with weights that halve from code to code and are
scaled by how well the codes align with the vector. Counting the bits in which two codes differ
estimates an inner product, and the lengths of what the codes leave out bound the error by the
Cauchy-Schwarz inequality. Only rows whose interval can still
matter to an anchor are scored exactly, in whole numbers, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm.storage import stored

#: One-bit codes of each vector; each further one halves what they leave out.
CODES = 6
#: Pairs that are scored exactly at once.
SCORED = 1 << 16
#: Most rows, and most anchors, that meet in one comparison, and fewest rows worth a task.
BLOCK_ROWS, BLOCK_ANCHORS, LEAST_ROWS = 1 << 15, 1 << 12, 1 << 10
#: Pairs of an anchor and a row that are estimated at once.
PAIRS = 1 << 20
#: Longest vector in whole units, so that every inner product is a 64-bit integer.
LONGEST = float(1 << 31)

CODED = "id long, label string, units array<int>, is_anchor boolean, codes binary, fits array<double>"


@lru_cache(maxsize=2)
def _rotation(dims: int, seed: int) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng([seed, dims]).standard_normal((dims, dims)))
    return turn


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Lists of at most ``dims`` numbers as rows, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), dtype=values.dtype)
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def _coder(dims: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``codes``, and as ``fits`` their weights and three lengths.

    These are the lengths of what the codes leave out, of the vector, and of what they hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column("units"), dims) @ _rotation(dims, seed)
            step, codes, held = np.abs(turned).max(axis=1) / 2, [], np.zeros_like(turned)
            weights = step[:, None] / 2.0 ** np.arange(CODES)
            for weight in weights.T:
                positive = turned > held
                held += np.where(positive, 1.0, -1.0) * weight[:, None]
                bits = np.packbits(positive, axis=1)
                codes.append(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))))
            size = (held * held).sum(axis=1)
            alignment = np.divide((held * turned).sum(axis=1), size, out=np.ones_like(size), where=size > 0)
            held *= alignment[:, None]
            fits = [*(weights * alignment[:, None]).T]
            fits += [np.linalg.norm(part, axis=1) for part in (turned - held, turned, held)]
            kept = pa.array([row.tobytes() for row in np.concatenate(codes, axis=1)], pa.binary())
            starts = np.arange(batch.num_rows + 1, dtype=np.int32) * len(fits)
            lists = pa.ListArray.from_arrays(starts, np.stack(fits, axis=1).ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, kept, lists], [*batch.schema.names, "codes", "fits"]
            )

    return run


class _Block:
    """The columns of some coded rows as arrays."""

    def __init__(self, table: pa.Table, dims: int):
        self.ids = table["id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.units = _matrix(table["units"], dims).astype(np.int64)
        codes = b"".join(table["codes"].to_pylist())
        self.codes = np.frombuffer(codes, np.uint64).reshape(len(self.ids), CODES, -1)
        fits = _matrix(table["fits"], CODES + 3)
        self.fits, self.left_out, self.length, self.held = fits[:, :CODES], *fits[:, CODES:].T


def _intervals(anchors: _Block, at: slice, rows: _Block, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the inner product of each anchor in ``at`` with each row."""
    middle = np.zeros((len(anchors.ids[at]), len(rows.ids)))
    whole = dims * anchors.fits[at].sum(axis=1)[:, None]
    for i in range(CODES):
        part = np.repeat(whole, len(rows.ids), axis=1)
        for k in range(CODES):
            for word in range(rows.codes.shape[2]):
                differ = np.bitwise_count(anchors.codes[at, k, word, None] ^ rows.codes[:, i, word])
                part -= 2 * anchors.fits[at, k, None] * differ
        middle += part * rows.fits[:, i]
    length = anchors.length[at, None] * rows.length
    error = anchors.held[at, None] * rows.left_out + anchors.left_out[at, None] * rows.length
    error += 1e-9 * length + 1e-6  # for rounding
    return middle - error, middle + error


def _scores(anchors: np.ndarray, a: np.ndarray, rows: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the pairs a-b in whole numbers."""
    out = np.zeros(len(a), dtype=np.int64)
    for at in range(0, len(a), SCORED):
        some = slice(at, at + SCORED)
        out[some] = np.einsum("ij,ij->i", anchors[a[some]], rows[b[some]])
    return out


def _best(wanted: np.ndarray, low: np.ndarray, high: np.ndarray, sure: np.ndarray, most: int) -> np.ndarray:
    """Of the ``wanted`` pairs, those that may be among the ``most`` best of their line.

    ``sure`` marks pairs that certainly count; a pair below that many of them is out.
    """
    if low.shape[1] > most:
        least = np.partition(np.where(sure, low, -np.inf), -most, axis=1)[:, -most]
        wanted = wanted & (high >= least[:, None])
    return wanted


def _first(line: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` of each line: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, line))
    ordered = line[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]


def _find_positives(dims: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            rows, anchors = _Block(left, dims), _Block(right, dims)
            step = max(1, PAIRS // left.num_rows)
            for start in range(0, right.num_rows, step):
                at = slice(start, start + step)
                low, high = _intervals(anchors, at, rows, dims)
                same = (anchors.labels[at, None] == rows.labels) & (anchors.ids[at, None] != rows.ids)
                a, b = np.nonzero(_best(same, low, high, same, most))
                score = _scores(anchors.units[at], a, rows.units, b)
                kept = _first(a, score, rows.ids[b], most)
                found.append((anchors.ids[at][a[kept]], rows.ids[b[kept]], score[kept]))
        columns = [np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found, strict=True)]
        return pa.table(dict(zip(["anchor", "positive", "score"], columns or [[]] * 3, strict=True)), POSITIVES)

    return run


def _find_negatives(dims: int, most: int, percent: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            rows, anchors = _Block(left, dims), _Block(right, dims)
            positives = right["positives"].combine_chunks()
            owner = np.repeat(np.arange(right.num_rows), positives.value_lengths().to_numpy())
            ids, scores = (positives.flatten().field(name).to_numpy() for name in ("positive", "score"))
            least, top = -(-scores * percent[0] // 100), scores * percent[1] // 100
            step = max(1, PAIRS // left.num_rows // max(1, len(ids) // right.num_rows))
            for start in range(0, right.num_rows, step):
                at = slice(start, start + step)
                low, high = _intervals(anchors, at, rows, dims)
                other = anchors.labels[at, None] != rows.labels
                mine = np.flatnonzero((owner >= start) & (owner < start + step))
                line = owner[mine] - start
                low, high, other = low[line], high[line], other[line]
                floor, roof = least[mine, None], top[mine, None]
                wanted = other & (high >= floor) & (low <= roof)
                sure = other & (low >= floor) & (high <= roof)
                a, b = np.nonzero(_best(wanted, low, high, sure, most))
                score = _scores(anchors.units[at], line[a], rows.units, b)
                within = (score >= floor[a, 0]) & (score <= roof[a, 0])
                a, b, score = a[within], b[within], score[within]
                kept = _first(a, score, rows.ids[b], most)
                pair = mine[a[kept]]
                found.append(
                    (anchors.ids[owner[pair]], ids[pair], scores[pair], rows.ids[b[kept]], score[kept])
                )
        names = NEGATIVES.names
        columns = [np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found, strict=True)]
        return pa.table(dict(zip(names, columns or [[]] * len(names), strict=True)), NEGATIVES)

    return run


POSITIVES = pa.schema([(name, pa.int64()) for name in ("anchor", "positive", "score")])
NEGATIVES = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "positive", "positive_score", "negative", "negative_score")]
)


def _spark_schema(schema: pa.Schema) -> str:
    return ", ".join(f"{name} long" for name in schema.names)


def _ranked(found: DataFrame, line: list[str], score: str, other: str, most: int) -> DataFrame:
    """The first ``most`` rows of each line over all tasks, with their ``rank``."""
    order = Window.partitionBy(*line).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    seed: int = 29,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label.

    A row's score is its inner product with the anchor, of components multiplied by ``scale``
    and rounded down; higher ones come first, ties by the smaller id. The positives are the
    first rows of the anchor's own label, itself left out. Negatives score between the two
    ``percent`` of the positive's score, so a positive with a negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows take no part if their id, label, vector or
    a component is null or not finite, or if the vector is longer than 2**31 / ``scale``. Of
    rows with one id, the smallest by label and vector counts. Shorter vectors are filled up
    with zeros. Anchors that find nothing give no rows; other columns are ignored.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    length = F.aggregate(vector, F.lit(0.0), lambda n, x: n + F.pow(F.floor(x.cast("double") * scale), 2))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.when(finite, vector).alias("vector"),
        F.sqrt(F.when(finite, length)).alias("length"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.col("length") < LONGEST))
    units = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    once = (
        rows.select("id", F.struct("label", units.alias("units"), "is_anchor").alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )
    once = stored(once, "negatives-vectors")
    dims, number, n_anchors = once.agg(F.max(F.size("units")), F.count("*"), F.count_if("is_anchor")).first()
    dims = max(dims or 0, 1)
    coded = stored(once.mapInArrow(_coder(dims, seed), CODED), "codes")
    anchors = coded.where("is_anchor")

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, -(-number // BLOCK_ROWS), min(tasks, number // LEAST_ROWS))
    blocks = max(1, -(-n_anchors // BLOCK_ANCHORS))

    def compared(own: DataFrame, compare: Callable, schema: pa.Schema) -> DataFrame:
        """Each part of the rows meets each block of anchors in one task."""
        place = F.xxhash64("id")

        def every(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

        dealt = coded.withColumn("part", F.pmod(place, F.lit(parts))).withColumn("block", every(blocks))
        asked = own.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("part", every(parts))
        keys = ["part", "block"]
        return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, _spark_schema(schema))

    near = _ranked(
        compared(anchors, _find_positives(dims, positives), POSITIVES), ["anchor"], "score", "positive", positives
    )
    near = near.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("positive", "score")).alias("positives")
    )
    asked = stored(anchors.join(near, "id"), "negatives-anchors")
    found = compared(asked, _find_negatives(dims, negatives, percent), NEGATIVES)
    return _ranked(found, ["anchor", "positive"], "negative_score", "negative", negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("negative").alias("negative_id"),
        "positive_score",
        "negative_score",
    )
