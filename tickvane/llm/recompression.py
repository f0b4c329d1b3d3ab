"""Locally consistent symbols for token sequences by recompression.

A round first names runs of one symbol, then pairs: each symbol is an opener or a closer
by a bit of its name, and an opener followed by a closer becomes one symbol. Names are
fingerprints of what they stand for, so all tasks of a Spark job name equal runs and pairs
alike, with no dictionary to share.

What a symbol looks like depends only on the tokens in its context, the range ``low`` to
``high``. Two equal sequences therefore hold the same symbols in the same places, but for
those near their ends whose context reaches outside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickvane.llm.text import mix


@dataclass
class Symbols:
    """Symbols of a slice of rows; ``first`` marks those that begin a row."""

    names: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray


def tokens(names: np.ndarray, offsets: np.ndarray) -> Symbols:
    """Level 0: the tokens themselves. Row i has the tokens offsets[i] to offsets[i + 1]."""
    place = np.arange(len(names), dtype=np.int32)
    first = np.zeros(len(names) + 1, dtype=bool)
    first[offsets] = True
    return Symbols(names, first[:-1], place, place + 1)


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Where the context of the symbol before begins, and of the one after ends.

    Beyond the first and last symbol lies a place that no sequence holds.
    """
    low, high = np.empty_like(s.low), np.empty_like(s.high)
    low[0], high[-1] = -1, np.iinfo(np.int32).max
    low[1:], high[:-1] = s.low[:-1], s.high[1:]
    return low, high


def _groups(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last symbols of groups whose later members are ``joined``; which have several."""
    opens = ~joined
    closes = np.append(opens[1:], True)
    return opens, closes, np.flatnonzero(~closes[opens])


def _name_runs(s: Symbols) -> Symbols:
    """A run of one symbol gets a name of its own. All depend on their neighbours being others."""
    joined = np.zeros(len(s.names), dtype=bool)
    joined[1:] = (s.names[1:] == s.names[:-1]) & ~s.first[1:]
    opens, closes, runs = _groups(joined)
    low, high = _neighbours(s)
    names = s.names[opens]
    if len(runs):
        length = np.flatnonzero(closes)[runs] - np.flatnonzero(opens)[runs] + 1
        names[runs] = mix(names[runs] + length.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    return Symbols(names, s.first[opens], low[opens], high[closes])


def _name_pairs(s: Symbols, level: int) -> Symbols:
    """A single opener depends on no closer following it, a single closer on no opener before."""
    opener = (s.names >> np.uint64(level) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(s.names), dtype=bool)
    joined[1:] = opener[:-1] & ~opener[1:] & ~s.first[1:]
    opens, closes, pairs = _groups(joined)
    low, high = _neighbours(s)
    low = np.where(opener, s.low, low)[opens]
    high = np.where(opener, high, s.high)[closes]
    names = s.names[opens]
    second = s.names[closes][pairs]
    names[pairs] = mix(names[pairs] * np.uint64(0x9FB21C651E98DF25) + second)
    return Symbols(names, s.first[opens], low, high)


def compress(s: Symbols, level: int) -> Symbols:
    """One round: names runs, then pairs."""
    return _name_pairs(_name_runs(s), level) if len(s.names) else s
