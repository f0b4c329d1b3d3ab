"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of the embeddings of its byte 2-, 3- and 4-grams, hashed into a fixed
number of buckets. Embeddings and classifier are trained together by stochastic gradient
descent on a bounded sample of labelled rows. As the average is followed by a linear layer,
both fold into one small table of scores per bucket, and a prediction only sums its rows.

Scores are calibrated by a temperature fitted on texts that training left out, so that a
score is the chance of being right; a text whose score is too low is rejected. These scores
only compare the known languages. So a text also needs n-grams that are common in its language:
where they are too rare, it is in none of the languages, and its score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm import text as tx

#: Prediction for texts that are null or have no letter.
UNDETERMINED = "und"

BUCKET_BITS = 15
GRAMS = (2, 3, 4)
#: Share of n-grams that a bucket without any in a language's training texts counts as.
UNSEEN = 1e-6
#: Usual n-grams added to each text, as a few rare ones say little about a short text.
USUAL_GRAMS = 20

_FOLDED = np.full(256, 32, dtype=np.uint32)  # anything but letters separates words
_FOLDED[128:] = np.arange(128, 256)
for _upper, _lower in zip(range(65, 91), range(97, 123), strict=True):
    _FOLDED[_upper] = _FOLDED[_lower] = _lower


def _buckets(texts: tx.Texts) -> Iterator[np.ndarray]:
    """Bucket of each n-gram by the place of its first byte, for one length after the other."""
    codes = _FOLDED[texts.data]
    grams = codes.copy()
    for n in range(2, max(GRAMS) + 1):
        grams = grams[:-1] * np.uint32(257) + codes[n - 1 :]
        if n in GRAMS:
            yield ((grams ^ (grams >> np.uint32(15))) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _with_letters(texts: tx.Texts) -> np.ndarray:
    """Which texts hold a letter of any script."""
    plain = np.append(0, np.cumsum((texts.data < 128) & (_FOLDED[texts.data] != 32)))
    found = plain[texts.offsets[1:]] > plain[texts.offsets[:-1]]
    for i in np.flatnonzero(~found):
        own = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
        found[i] = any(map(str.isalpha, own.decode("utf-8", "replace")))
    return found


@dataclass
class LanguageModel:
    """Scores per bucket and language, and the temperature of the softmax.

    ``common`` has the logarithm of each bucket's share in each language. Its average over a
    text is about ``usual`` in a known language, and under ``least_common`` in others.
    """

    labels: list[str] = field(default_factory=list)
    table: np.ndarray = field(default_factory=lambda: np.zeros((1 << BUCKET_BITS, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    temperature: float = 1.0
    common: np.ndarray = field(default_factory=lambda: np.zeros((1 << BUCKET_BITS, 0), np.float32))
    usual: float = 0.0
    least_common: float = -np.inf

    def predict(self, texts: tx.Texts) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and the chance that it is right.

        The chance is 0 for texts unlike all languages.
        """
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.labels:
            return names, scores
        known = len(self.labels)
        table = np.concatenate([self.table, self.common], axis=1)
        sums = np.zeros((len(texts), 2 * known))
        counts = np.zeros(len(texts))
        for n, buckets in zip(GRAMS, _buckets(texts), strict=False):
            ends = np.maximum(texts.offsets[1:] - n + 1, texts.offsets[:-1])
            filled = np.flatnonzero(ends > texts.offsets[:-1])
            if len(filled):
                values = np.append(table[buckets], np.zeros((1, 2 * known), np.float32), axis=0)
                bounds = np.stack([texts.offsets[:-1][filled], ends[filled]], 1).ravel()
                sums[filled] += np.add.reduceat(values, bounds, axis=0)[::2]
                counts[filled] += (ends - texts.offsets[:-1])[filled]
        chances = _softmax((sums[:, :known] / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)
        common = (sums[:, known:] + USUAL_GRAMS * self.usual) / (counts + USUAL_GRAMS)[:, None]
        for i in np.flatnonzero(_with_letters(texts)):
            best = int(chances[i].argmax())
            names[i] = self.labels[best]
            scores[i] = chances[i, best] if common[i, best] >= self.least_common else 0
        return names, scores


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets and their shares for each labelled text."""
    for texts in tx.slices(batches, "text"):
        grams = list(_buckets(texts))
        found, shares = [], []
        for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
            own = [g[a : max(a, b - n + 1)] for n, g in zip(GRAMS, grams, strict=False)]
            counts = np.bincount(np.concatenate(own)) if own else np.zeros(0)
            found.append(np.flatnonzero(counts).astype(np.int32))
            shares.append(counts[found[-1]] / max(counts.sum(), 1))
        yield pa.RecordBatch.from_arrays(
            [texts.rows.column("lang"), pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))],
            ["lang", "buckets", "shares"],
        )


def train_language_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    per_language: int = 400,
    dimensions: int = 16,
    epochs: int = 5,
    rate: float = 2.0,
    seed: int = 5,
) -> LanguageModel:
    """Trains on about ``per_language`` labelled rows of each language, chosen by a hash of the id.

    Rows without an id, a text or a language are left out. Every fifth chosen row instead sets
    the temperature and how common n-grams must be. Without usable rows the model knows no language.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).where("id is not null and text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel()
    labels = sorted(sizes)
    parts = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(parts))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen |= (F.col("lang") == lang) & (draw < int(parts * min(1.0, per_language / size)))
    sample = (
        rows.where(chosen)
        .select("text", "lang")
        .mapInArrow(_count_grams, "lang string, buckets array<int>, shares array<double>")
        .toArrow()
    )
    texts = sorted(
        (
            (labels.index(lang), np.asarray(buckets), np.asarray(shares))
            for lang, buckets, shares in zip(*(sample[c].to_pylist() for c in sample.column_names), strict=True)
            if buckets
        ),
        key=lambda t: (t[0], len(t[1]), t[1][:50].tolist(), t[2][:50].tolist()),
    )
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]

    embeddings = rng.normal(0, 1 / dimensions, (1 << BUCKET_BITS, dimensions))
    weights, bias = np.zeros((dimensions, len(labels))), np.zeros(len(labels))
    steps, done = epochs * len(used), 0
    for _ in range(epochs):
        for i in rng.permutation(used):
            label, buckets, shares = texts[i]
            hidden = shares @ embeddings[buckets]
            error = _softmax(hidden @ weights + bias)
            error[label] -= 1
            step = rate * (1 - done / steps)
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            embeddings[buckets] -= step * len(buckets) ** 0.5 * np.outer(shares, back)
            done += 1
    table = embeddings @ weights

    common = np.zeros((1 << BUCKET_BITS, len(labels)))
    for i in used:
        label, buckets, shares = texts[i]
        common[buckets, label] += shares
    common = np.log(common / np.maximum(common.sum(axis=0), 1e-12) + UNSEEN)

    temperature, usual, least_common = 1.0, 0.0, -np.inf
    if len(held):
        logits = np.stack([texts[i][2] @ table[texts[i][1]] + bias for i in held])
        truth = np.array([texts[i][0] for i in held])
        tries = np.geomspace(0.25, 8, 41)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in tries]
        temperature = float(tries[int(np.argmin(loss))])
        averages = np.stack([texts[i][2] @ common[texts[i][1]] for i in held])
        own = averages[np.arange(len(held)), logits.argmax(axis=1)]
        usual = float(np.median(own))
        # To all languages but its own, a text is one in an unknown language.
        averages[np.arange(len(held)), truth] = np.log(UNSEEN)
        foreign = float(np.median(averages.max(axis=1)))
        least_common = min((usual + foreign) / 2, float(np.quantile(own, 0.01)))
    return LanguageModel(
        labels, table.astype(np.float32), bias, temperature, common.astype(np.float32), usual, least_common
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of each whole text.

    A null text and one without a letter give ``und`` and a score of 0. A text unlike all
    languages of the model gives the nearest one and a score of 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for texts in tx.slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text"):
            found, chances = model.predict(texts)
            names += found
            scores.append(chances)
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict(text)


def keep_identified(
    documents: DataFrame, model: LanguageModel, text_column: str = "text", least_score: float = 0.4
) -> DataFrame:
    """Rows whose language can be told, with a chance of ``least_score`` or more of being right.

    All columns stay as they are. Null texts and texts without letters go.
    """
    found = predict_language(F.col(text_column), model)
    return documents.where(found["score"] >= least_score)
