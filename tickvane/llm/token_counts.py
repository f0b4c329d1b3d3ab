"""Token counts of every prefix of a text, stored so that later questions need no encoding.

The tokenizer is byte-pair encoding with word ends: lower-cased text is cut into words, and
the last symbol of each carries an end mark. A word's prefixes are encoded by dynamic
programming: the encoding of a prefix is that of a shorter prefix plus one token, namely the
one that no merge would join with the token before it. One pass thus counts the tokens of
every prefix, as the tokenizer itself would count them for a text that ends there.
"""

from __future__ import annotations

import json
import math
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters encoded at once; slices end at white space.
SLICE_CHARS = 1 << 16
#: Characters whose counts are sent on together, unless one text has more.
BATCH_CHARS = 1 << 21
#: Longest chunk whose counts a process remembers, and how many; about 200 MB at most.
KEPT_CHARS, KEPT = 64, 1 << 20
#: Longest word that may be a contraction, whose own beginnings are several words.
CONTRACTION = 3

_SPACE = regex.compile(r"\s")
#: True for each code that is white space; none lies beyond.
_SPACES = np.array([_SPACE.match(chr(code)) is not None for code in range(0x3002)])
#: Characters where Python's own split cuts, though they are no white space here.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def _lower(text: str) -> str:
    """Each letter in lower case by itself; Python's own rule looks at a sigma's neighbours."""
    return text.replace("Σ", "σ").lower()


class PrefixCounter(dict):
    """Counts the tokens of all prefixes of a text for one tokenizer file.

    As a dictionary it holds the steps of words met before: the tokens that each of their
    characters adds to the text's prefix, as 16-bit numbers.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model = found["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end:
            raise ValueError(f"{path} is no byte-pair encoding with word ends")
        (pattern,) = [
            p["pattern"]["Regex"] for p in found["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        ]
        self.words = regex.compile(pattern)
        special = [t["content"] for t in found["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.letters = _byte_letters()
        self.matches = self._matcher(model["vocab"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.parts = {a + b: (a, b, rank) for (a, b), rank in self.ranks.items()}
        self.stay_apart = lru_cache(KEPT // 2)(self._stay_apart)

    def _matcher(self, vocabulary: dict[str, int]) -> ahocorasick.Automaton:
        """Finds all tokens within a word: letters, token inside a word, token at its end."""
        found = ahocorasick.Automaton()
        for letters in {token.removesuffix(self.end) for token in vocabulary}:
            forms = [t if t in vocabulary else None for t in (letters, letters + self.end)]
            found.add_word(letters, (len(letters), *forms))
        found.make_automaton()
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """True if no merge joins the end of token ``left`` with the start of ``right``.

        Merging builds both tokens step by step. A pair across the border is merged if its
        turn comes while both of its symbols still stand there; of equal pairs, the
        leftmost goes first.
        """
        x, x_until = left, math.inf
        while x:
            y, y_until = right, math.inf
            while y:
                rank = self.ranks.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
                y, _, y_until = self.parts.get(y, ("", "", 0))
            _, x, x_until = self.parts.get(x, ("", "", 0))
        return True

    def _prefix_counts(self, word: str) -> list[int]:
        """Number of tokens of each prefix of a word, from the empty one on.

        Kept for each prefix: the last token and the number of tokens if the word goes on,
        and the number of tokens if it ends there.
        """
        encoded = word.encode()
        letters = "".join([self.letters[b] for b in encoded])
        last, count, whole = ([None] * (len(letters) + 1) for _ in range(3))
        count[0], whole[0] = 0, 0
        apart = self.stay_apart
        for at, (size, inner, final) in self.matches.iter(letters):
            stop = at + 1
            start = stop - size
            before = last[start]
            if inner and last[stop] is None and (not start or apart(before, inner)):
                last[stop] = inner
                count[stop] = count[start] + 1
            if final and whole[stop] is None and (not start or apart(before, final)):
                whole[stop] = count[start] + 1
        if len(encoded) == len(word):
            return whole
        return [whole[at] for at in accumulate((len(c.encode()) for c in word), initial=0)]

    def __missing__(self, chunk: str) -> bytes:
        """Steps of what stands between white space: one word or several."""
        words = self.words.findall(chunk)
        if len(words) > 1:
            steps = b"".join(map(self.__getitem__, words))
        else:
            counts = self._prefix_counts(chunk)
            for size in range(1, len(chunk) if len(chunk) <= CONTRACTION else 0):
                begun = self.words.findall(chunk[:size])
                if len(begun) > 1:
                    counts[size] = sum(self._prefix_counts(part)[-1] for part in begun)
            steps = array("h", [b - a for a, b in pairwise(counts)]).tobytes()
        if len(chunk) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
            self[chunk] = steps
        return steps

    def _steps(self, normal: str) -> np.ndarray:
        """Steps of a text in normal form and lower case; white space adds no token."""
        chunks = filter(None, _SPACE.split(normal)) if _SEPARATORS.search(normal) else normal.split()
        codes = np.frombuffer(normal.encode("utf-32-le"), dtype=np.uint32)
        out = np.zeros(len(codes), dtype=np.int16)
        found = b"".join(map(self.__getitem__, chunks))
        out[~_SPACES[np.minimum(codes, len(_SPACES) - 1)]] = np.frombuffer(found, dtype=np.int16)
        return out

    def _ordinary(self, text: str) -> np.ndarray:
        """Steps of a text whose special strings count as ordinary ones."""
        lower = _lower(text)
        if len(lower) == len(text) and unicodedata.is_normalized("NFC", text):
            return self._steps(lower)
        # Characters that normal form joins or parts: a place within them counts them all.
        written, ends, at = [], [], 0
        for group in regex.findall(r"\X", text):
            normal = unicodedata.normalize("NFC", group)
            own, start, at = _lower(normal), at, at + len(group)
            same = normal == group and len(own) == len(group)
            written.append(own)
            ends.extend(range(start + 1, at + 1) if same else [at] * len(own))
        counts, ends = np.cumsum(self._steps("".join(written))), np.array(ends)
        reached = ends[np.searchsorted(ends, np.arange(1, len(text) + 1))]
        return np.diff(counts[np.searchsorted(ends, reached, side="right") - 1], prepend=0).astype(np.int16)

    def steps(self, text: str) -> np.ndarray:
        """Tokens that each character adds: the first n sum up to the count of the first n."""
        out, at = [np.zeros(0, np.int16)], 0
        while at < len(text):
            space = _SPACE.search(text, at + SLICE_CHARS)
            end = space.start() if space else len(text)
            part, done = text[at:end], 0
            for found in self.special.finditer(part) if self.special else ():
                before = int(self._ordinary(part[done : found.start()]).sum())
                own = self._ordinary(part[done : found.end()])
                own[-1] = before + 1 - int(own[:-1].sum())
                out.append(own)
                done = found.end()
            out.append(self._ordinary(part[done:]))
            at = end
        return np.concatenate(out)


@lru_cache(maxsize=4)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, read once in each Python process."""
    return PrefixCounter(path)


def token_steps(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Exact token counts of every text and of all its prefixes.

    ``tokenizer`` is the path of a JSON file with a byte-pair encoding with word ends, which
    every executor must be able to open. Returns one row per input row: the id,
    ``n_bytes`` (UTF-8), ``n_tokens``, and ``steps``, which holds for each character how many
    tokens the text has more, or fewer, once that character is added. See
    :func:`tokens_before` and :func:`longest_prefix` for what it answers.

    A null text counts as empty and has no steps. Rows with a null or repeated id stay as
    they are; other columns are ignored. Special strings of the tokenizer count as one token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy()
            group = np.cumsum(sizes, dtype=np.int64) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for at, end in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(at, end - at)
                steps = [counter.steps(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, steps)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
                        pa.array([int(s.sum()) for s in steps], pa.int64()),
                        pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int16), *steps])),
                    ],
                    ["id", "n_bytes", "n_tokens", "steps"],
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, steps array<smallint>")
    return counted.withColumnRenamed("id", id_column)


def tokens_before(steps: Column, chars: Column | int) -> Column:
    """Number of tokens of the first ``chars`` characters."""
    chars = F.lit(chars) if isinstance(chars, int) else chars
    return F.aggregate(F.slice(steps, 1, chars), F.lit(0).cast("long"), lambda n, s: n + s)


def longest_prefix(steps: Column, budget: Column | int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens.

    A longer prefix can have fewer tokens, so all of them are looked at.
    """
    budget = F.lit(budget) if isinstance(budget, int) else budget
    start = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("at", "tokens", "best")])

    def add(so_far: Column, step: Column) -> Column:
        at, tokens = so_far["at"] + 1, so_far["tokens"] + step
        best = F.when(tokens <= budget, at).otherwise(so_far["best"])
        return F.struct(at.alias("at"), tokens.alias("tokens"), best.alias("best"))

    return F.aggregate(steps, start, add, lambda so_far: so_far["best"])
