"""Benchmark items in documents: latent semantic retrieval with exact checks.

Passages of all documents form a TF-IDF matrix over hashed words. A randomised SVD finds its
leading directions in one pass: each task adds up its share of the product with a random
matrix, Spark sums the shares, and only the sum, of a fixed size, reaches the session. In the
latent space, with directions scaled alike, passages close to a benchmark item by cosine are
candidates. So are stretches that hold enough words of an item in any order: a short or
paraphrased item may be far from its passage by cosine. A candidate counts if it holds most of
the item's words in the item's order, or fewer of them but also the item's answer, as a
paraphrase does.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm import text as tx

#: Hashed words (columns of the matrix) and latent directions.
FEATURES, DIRECTIONS = 2048, 48
#: Words of a block. Passages that are searched have two blocks, those of the matrix eight.
BLOCK = 16
#: Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 10_000
#: Shorter items can't be told from chance and match nothing.
LEAST_WORDS = 5

FOUND = "array<struct<item_id: long, cosine: double, share: double, answered: boolean>>"


_PUNCTUATION = np.array([chr(c) in string.punctuation for c in range(256)])


def _plain_slices(columns: Iterable[pa.Array]) -> Iterator[tx.Texts]:
    """Slices of texts in lower case with punctuation as spaces, since copies often differ there."""
    batches = (pa.RecordBatch.from_arrays([pc.utf8_lower(c.cast(pa.string()))], ["text"]) for c in columns)
    for texts in tx.slices(batches, "text"):
        texts.data = np.where(_PUNCTUATION[texts.data], np.uint8(32), texts.data)
        yield texts


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % FEATURES


def _blocks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each block of BLOCK words, and which row it is in. Rows without words have none."""
    counts = -(-np.diff(offsets) // BLOCK)
    rows = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[rows] + place * BLOCK, rows


@dataclass
class LatentSpace:
    """Rarity of each hashed word, and its weights on the latent directions."""

    rarity: np.ndarray
    weights: np.ndarray


def _test_matrix(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((FEATURES, DIRECTIONS)).astype(np.float32)


def latent_space(documents: DataFrame, text_column: str = "text", seed: int = 3) -> LatentSpace:
    """The latent space of all passages of all texts."""
    test = _test_matrix(seed)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((FEATURES, DIRECTIONS))
        seen, passages = np.zeros(FEATURES), 0
        for texts in _plain_slices(b.column("text") for b in batches):
            w = tx.words(texts)
            starts = _blocks(w.offsets)[0][::8]
            if not len(starts):
                continue
            own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(w.hashes))))
            matrix = np.bincount(own * FEATURES + _features(w.hashes), minlength=len(starts) * FEATURES)
            matrix = matrix.reshape(-1, FEATURES).astype(np.float32)
            product += matrix.T @ (matrix @ test)
            seen += np.count_nonzero(matrix, axis=0)
            passages += len(starts)
        if passages:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(FEATURES)),
                    pa.array(seen),
                    pa.array(np.full(FEATURES, float(passages))),
                    tx.lists(product.ravel(), np.full(FEATURES, DIRECTIONS), pa.float64()),
                ],
                ["feature", "seen", "passages", "product"],
            )

    summed = (
        documents.select(F.col(text_column).alias("text"))
        .mapInArrow(share, "feature long, seen double, passages double, product array<double>")
        .groupBy("feature")
        .agg(
            F.sum("seen").alias("seen"),
            F.sum("passages").alias("passages"),
            F.array(*(F.sum(F.col("product")[i]) for i in range(DIRECTIONS))).alias("product"),
        )
        .toPandas()
        .sort_values("feature")
    )
    if summed.empty:
        return LatentSpace(np.ones(FEATURES), np.zeros((FEATURES, DIRECTIONS), np.float32))
    rarity = np.log((1 + summed["passages"].to_numpy()) / (1 + summed["seen"].to_numpy())) + 0.1
    # Scaling words by rarity on both sides of the product turns counts into TF-IDF, for a
    # test matrix that is scaled the other way.
    product = np.stack(summed["product"].to_numpy()) * rarity[:, None]
    test = test / rarity[:, None]
    shift = 1e-6 * np.linalg.norm(product)
    product = product + shift * test
    core = test.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    values = np.maximum(values, 1e-9 * values.max())
    left, sizes, _ = np.linalg.svd(product @ (vectors / np.sqrt(values)), full_matrices=False)
    sizes = np.maximum(sizes, 1e-3 * sizes.max())
    return LatentSpace(rarity, (rarity[:, None] * left / sizes).astype(np.float32))


def _common_order(hits: list[int], size: int) -> int:
    """Length of the longest common subsequence of a text and an item of ``size`` words.

    ``hits`` has, for each word of the text that the item holds, a bit for each of its places there.
    """
    free = full = (1 << size) - 1
    for hit in hits:
        hit &= free
        free = ((free + hit) | (free - hit)) & full
    return size - free.bit_count()


class _Items:
    """Benchmark items made ready to be looked for."""

    def __init__(self, rows: list[tuple[int, str, str | None]], space: LatentSpace):
        self.space = space
        self.ids, self.sizes, self.places, self.answers = [], [], [], []
        vectors, owners = [], []
        for item_id, text, answer in rows:
            own = _word_hashes(text)
            if len(own) < LEAST_WORDS:
                continue
            places: dict[int, int] = defaultdict(int)
            for i, word in enumerate(own.tolist()):
                places[word] |= 1 << i
            said = _word_hashes(answer) if answer else own[-LEAST_WORDS:]
            for start in range(0, max(len(own) - 2 * BLOCK, 0) + BLOCK // 2, BLOCK // 2):
                vectors.append(space.weights[_features(own[start : start + 2 * BLOCK])].sum(axis=0))
                owners.append(len(self.ids))
            self.ids.append(item_id)
            self.sizes.append(len(own))
            self.places.append(dict(places))
            self.answers.append(said.tolist())
        self.owners = np.array(owners, dtype=np.int64)
        self.wordless = np.array([not a for a in self.answers], dtype=bool)
        replies = defaultdict(list)
        for item, said in enumerate(self.answers):
            if said:
                start = np.array(said[:LEAST_WORDS], dtype=np.uint64)
                replies[len(start)].append((int(tx.sequence_hashes(start, len(start))[0]), item))
        self.replies = {
            n: (np.array([h for h, _ in sorted(r)], np.uint64), np.array([i for _, i in sorted(r)]))
            for n, r in replies.items()
        }
        self.known = np.unique(np.array([w for p in self.places for w in p], dtype=np.uint64))
        rarity = space.rarity[_features(self.known)]
        pairs, times = [], []
        self.holds = np.zeros((len(self.ids), len(self.known) + 1), dtype=np.float32)
        for item, places in enumerate(self.places):
            held = np.searchsorted(self.known, np.array(list(places), dtype=np.uint64))
            self.holds[item, held] = rarity[held]
            pairs += (item * (len(self.known) + 1) + held).tolist()
            times += [place.bit_count() for place in places.values()]
        order = np.argsort(np.array(pairs, np.int64))
        self.pairs, self.times = np.array(pairs, np.int64)[order], np.array(times, np.int64)[order]
        self.weights = self.holds.sum(axis=1)
        self.held = np.ascontiguousarray(self.holds.T > 0).view(np.uint8)
        self.vectors = _unit(np.array(vectors, np.float32).reshape(-1, DIRECTIONS))


def _word_hashes(text: str) -> np.ndarray:
    return tx.words(next(_plain_slices([pa.array([text])]))).hashes


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


def _in_blocks(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, empty: int) -> np.ndarray:
    """One row of BLOCK values for each block, filled up with ``empty`` where its text ends."""
    place = starts[:, None] + np.arange(BLOCK)
    return np.where(place < ends[:, None], np.take(values, place, mode="clip"), empty)


def _with_next(blocks: np.ndarray, joined: np.ndarray, empty: int) -> np.ndarray:
    """Each block followed by the next one of its text."""
    following = np.full_like(blocks, empty)
    following[joined] = blocks[joined + 1]
    return np.concatenate([blocks, following], axis=1)


def _candidates(
    w: tx.Words, starts: np.ndarray, rows: np.ndarray, items: _Items, cosine: float, most: float, many: float
) -> Iterator[tuple[int, int, float]]:
    """Passages, by first block, with the items that may lie there and the cosine.

    First those near an item, if half of the rarer of passage and item, by weight of words,
    lies in both; then all others from which on enough of an item's words follow.
    """
    ends = w.offsets[rows + 1]
    joined = np.flatnonzero(rows[1:] == rows[:-1])
    features = _in_blocks(_features(w.hashes), starts, ends, FEATURES)
    weights = np.concatenate([items.space.weights, np.zeros((1, DIRECTIONS), np.float32)])
    passages = weights[features[:, 0]]
    for k in range(1, BLOCK):
        passages += weights[features[:, k]]
    passages[joined] += passages[joined + 1]
    near = _unit(passages) @ items.vectors.T
    at, vector = np.divmod(np.flatnonzero(near >= cosine), near.shape[1])
    pairs = np.unique(at * len(items.ids) + items.owners[vector])
    at, owner = np.divmod(pairs, len(items.ids))

    known = np.minimum(np.searchsorted(items.known, w.hashes), len(items.known) - 1)
    known[items.known[known] != w.hashes] = len(items.known)
    blocks = _in_blocks(known, starts, ends, len(items.known))
    known = _with_next(blocks, joined, len(items.known))
    rarity = np.append(items.space.rarity, 0).astype(np.float32)
    whole = rarity[features].sum(axis=1)
    whole[joined] += whole[joined + 1]
    both = np.take(items.holds, known[at] + owner[:, None] * items.holds.shape[1]).sum(axis=1)
    likely = both >= 0.5 * np.minimum(whole[at], items.weights[owner])
    pairs = pairs[likely]
    pairs = np.concatenate([pairs, np.setdiff1d(_holding(w, blocks, rows, items, most, many), pairs)])
    bounds = np.searchsorted(items.owners, np.arange(len(items.ids) + 1)).tolist()
    for pair in pairs.tolist():
        p, item = divmod(pair, len(items.ids))
        yield p, item, float(near[p, bounds[item] : bounds[item + 1]].max())


def _answered(w: tx.Words, items: _Items) -> np.ndarray:
    """Row and item, as one number, where the row has the first words of the item's answer."""
    found = []
    for length, (starts, owners) in items.replies.items():
        hashes = tx.sequence_hashes(w.hashes, length)
        at = np.flatnonzero(np.isin(hashes, starts) & tx.whole_windows(w.offsets, length)[: len(hashes)])
        row = np.searchsorted(w.offsets, at, side="right") - 1
        first, last = (np.searchsorted(starts, hashes[at], side=side) for side in ("left", "right"))
        own = np.repeat(last - np.cumsum(last - first), last - first) + np.arange((last - first).sum())
        found.append(np.repeat(row, last - first) * len(items.ids) + owners[own])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _holding(
    w: tx.Words, blocks: np.ndarray, rows: np.ndarray, items: _Items, most: float, many: float
) -> np.ndarray:
    """Block and item, as one number, where enough words of the item follow in any order.

    Enough is a share of ``most``, or of ``many`` in texts with the item's answer. The stretch
    is long enough for the whole item, wherever in the block it starts.
    """
    answered = _answered(w, items)
    held = items.held[blocks[:, 0]]
    for k in range(1, BLOCK):
        held += items.held[blocks[:, k]]
    sums = np.zeros((len(blocks) + 1, len(items.ids)), np.int32)
    np.cumsum(held, axis=0, out=sums[1:])
    sizes = np.array(items.sizes)
    lengths = -(-(sizes + BLOCK - 1) // BLOCK)
    last = np.searchsorted(rows, rows, side="right")
    found = []
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        ends = np.minimum(np.arange(len(blocks)) + length, last)
        held = sums[ends][:, own] - sums[:-1, own]
        at, item = np.nonzero(held >= many * sizes[own])
        enough = held[at, item] >= most * sizes[own[item]]
        item = own[item]
        replied = items.wordless[item] | np.isin(rows[at] * len(items.ids) + item, answered)
        enough |= replied
        at, item = at[enough], item[enough]
        least = np.where(replied[enough], many, most) * sizes[item]
        step = max(1, (1 << 20) // (int(length) * BLOCK))
        for i in range(0, len(at), step):
            part = slice(i, i + step)
            shared = _shared_words(blocks, at[part], np.minimum(at[part] + length, last[at[part]]), item[part], items)
            found.append((at[part] * len(items.ids) + item[part])[shared >= least[part]])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _shared_words(
    blocks: np.ndarray, at: np.ndarray, ends: np.ndarray, item: np.ndarray, items: _Items
) -> np.ndarray:
    """Words that a stretch of blocks and an item share, repeated ones as often as both have them."""
    place = at[:, None] + np.arange((ends - at).max())
    words = np.where((place < ends[:, None])[:, :, None], blocks[np.minimum(place, len(blocks) - 1)], len(items.known))
    words = np.sort(words.reshape(len(at), -1), axis=1)
    order = np.broadcast_to(np.arange(words.shape[1]), words.shape)
    first = np.where(np.diff(words, axis=1, prepend=-1) != 0, order, 0)
    earlier = order - np.maximum.accumulate(first, axis=1)
    pair = item[:, None] * (len(items.known) + 1) + words
    found = np.minimum(np.searchsorted(items.pairs, pair), len(items.pairs) - 1)
    return ((items.pairs[found] == pair) & (earlier < items.times[found])).sum(axis=1)


def _search(texts: tx.Texts, items: _Items, cosine: float, most: float, many: float) -> list[list[dict]]:
    found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
    w = tx.words(texts)
    starts, rows = _blocks(w.offsets)
    if len(starts) and items.ids:
        for p, item, near in _candidates(w, starts, rows, items, cosine, most, many):
            row = int(rows[p])
            best = found[row].get(item)
            if best and best["share"] == 1:
                continue
            size, places = items.sizes[item], items.places[item]
            low = max(int(starts[p]) - size, int(w.offsets[row]))
            high = min(int(starts[p]) + 2 * BLOCK + size, int(w.offsets[row + 1]))
            words = w.hashes[low:high].tolist()
            hits = [places[word] for word in words if word in places]
            if len(hits) < many * size:
                continue
            share = _common_order(hits, size) / size
            if share < many:
                continue
            said = items.answers[item]
            answered = any(words[i : i + len(said)] == said for i in range(len(words) - len(said) + 1))
            if (share >= most or answered) and (not best or share > best["share"]):
                found[row][item] = {
                    "item_id": items.ids[item],
                    "cosine": near,
                    "share": share,
                    "answered": answered,
                }
    return [sorted(f.values(), key=lambda x: x["item_id"]) for f in found]


def find_items(
    text: Column,
    items: DataFrame,
    space: LatentSpace,
    cosine: float = 0.4,
    most: float = 0.8,
    many: float = 0.65,
) -> Column:
    """Benchmark items that each whole text holds: an array of ``FOUND`` structs, by item id.

    ``items`` has the columns ``item_id``, ``text`` and, if there are answers, ``answer``;
    without one, the item's last words take its place. An item is found where a passage
    holds a share of ``most`` of its words in order, or a share of ``many`` and the answer.
    Passages near it by ``cosine`` are searched, and all stretches of its length that hold
    that many of its words. Null items and those of fewer than LEAST_WORDS words match nothing; null
    texts hold nothing. Large item tables are searched for in several passes.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    wanted = items.select(F.col("item_id").cast("long"), "text", answer.cast("string"))
    rows = sorted(map(tuple, wanted.where("item_id is not null and text is not null").distinct().collect()), key=str)
    columns = []
    for at in range(0, max(len(rows), 1), ITEMS_AT_ONCE):
        ready = _Items(rows[at : at + ITEMS_AT_ONCE], space)
        columns.append(_finder(ready, cosine, most, many)(text))
    return F.concat(*columns)


def _finder(items: _Items, cosine: float, most: float, many: float):
    kind = [("item_id", pa.int64()), ("cosine", pa.float64()), ("share", pa.float64()), ("answered", pa.bool_())]

    @F.arrow_udf(FOUND)
    def find(column: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for texts in _plain_slices([column]):
            out += _search(texts, items, cosine, most, many)
        return pa.array(out, pa.list_(pa.struct(kind)))

    return find


def contaminated(
    documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item it holds: ids, cosine, share, answered."""
    space = latent_space(documents, text_column)
    found = find_items(F.col(text_column), items, space)
    return documents.select(F.col(id_column), F.inline(found))


def without_items(documents: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    space = latent_space(documents, text_column)
    return documents.where(F.size(find_items(F.col(text_column), items, space)) == 0)
