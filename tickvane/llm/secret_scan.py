"""Secrets in texts: known patterns, and strings that nothing around them explains.

Three kinds are found by pattern: ``assign`` (a value given to a password, secret, token or
API key), ``access`` (cloud access key ids) and ``hex`` (long hexadecimal strings). The
fourth, ``novel``, is found by compression. A long string near a sensitive word is written
with a zstandard dictionary made of the text around it and of common identifiers. Names,
words and paths repeat parts of that dictionary and add few bytes; a key or password adds
nearly its whole length. Longer strings are written in pieces, since zstandard packs many
characters of a small alphabet tighter even if they are random.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "novel")

#: Longest piece of a string that is compressed at once.
PIECE = 48

SPANS = "array<struct<kind: string, start: long, end: long>>"


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_either_case, ["password", "passwd", "secret", "token", "api_?key"]))
_ASSIGN = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(
    r"passw|passphrase|secret|token|key|credential|auth|bearer|private|signature|login", re.I
)

#: A name of several letters a word, such as ``monthly_revenue`` or ``MonthlyRevenue``.
_NAME = re.compile(r"(?:[A-Z]?[a-z]{2,}|[A-Z]{3,}|[_/=+-])+")

#: Names that program code and settings often hold beside secrets.
IDENTIFIERS = (
    "access account address algorithm application argument array attribute authorization "
    "auth_token aws_access_key_id aws_secret_access_key backend base64 bearer boolean bucket "
    "buffer certificate channel class client client_id client_secret config configuration "
    "connection connection_string constructor container context controller cookie credentials "
    "database database_url default description development directory document element encoding "
    "endpoint environment exception expires export factory filename function github handler "
    "header hostname identifier implementation import index instance integer interface internal "
    "javascript language length library listener localhost location manager message metadata "
    "method middleware module namespace number object operation options organization package "
    "parameter passphrase password path permission placeholder port private_key production "
    "project property protocol provider public_key python query reference refresh_token region "
    "repository request resource response return schema secret_key security sequence server "
    "service session settings signature source staging static status storage string structure "
    "subscription template test timeout timestamp token transaction transport undefined update "
    "username utility validation value variable version webhook workspace your_api_key_here "
    "http://www. https://api. example.com 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxxxxxxxxxx"
)


class Scanner:
    """Finds the spans of one text: (kind, start, end) in code points, end exclusive.

    ``near``: how far before a string a sensitive word counts. ``around``: how much text on
    either side joins the dictionary. ``novelty``: least share of its own length that a
    string must add to the compressed size.
    """

    def __init__(
        self,
        identifiers: str = IDENTIFIERS,
        near: int = 48,
        around: int = 1000,
        novelty: float = 0.8,
    ):
        self.identifiers = identifiers
        self.near, self.around, self.novelty = near, around, novelty

    def added_bytes(self, text: str, start: int, end: int) -> int:
        """Bytes that text[start:end] adds to what precedes it, given its surroundings.

        Other places of the same string don't count as surroundings, or a secret that is
        written twice would explain itself. Names made of words do explain each other.
        """
        own, reach = text[start:end], self.around + end - start
        before, after = text[max(0, start - reach) : start], text[end : end + reach]
        if not _NAME.fullmatch(own):
            before, after = before.replace(own, ""), after.replace(own, "")
        before, after = before[-self.around :], after[: self.around]
        pieces = -(-len(own) // PIECE)
        cuts = [len(own) * i // pieces for i in range(pieces + 1)]
        return sum(
            self._added_piece((before + own[:a])[-self.around :], own[a:b], after)
            for a, b in zip(cuts, cuts[1:], strict=False)
        )

    def _added_piece(self, before: str, piece: str, after: str) -> int:
        known = "\n".join([self.identifiers, after, before]).encode("utf-8", "replace")
        primed = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
        lead = before[-self.near :]
        whole = packer.compress((lead + piece).encode("utf-8", "replace"))
        return len(whole) - len(packer.compress(lead.encode("utf-8", "replace")))

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        found = [
            ("assign", m.start(), m.end())
            for m in _ASSIGN.finditer(text)
            if m.end(1) - m.start(1) >= 6
        ]
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        known = list(found)
        for m in _LONG.finditer(text):
            start, end = m.span()
            if any(a < end and start < b for _, a, b in known):
                continue
            if not _SENSITIVE.search(text, max(0, start - self.near), start):
                continue
            if self.added_bytes(text, start, end) >= self.novelty * (end - start):
                found.append(("novel", start, end))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _per_text(texts: pa.Array, use: Callable[[str], object]) -> list:
    return [use(t.as_py() or "") for t in texts]


def secret_spans(text: Column, scanner: Scanner | None = None) -> Column:
    """Spans of the secrets in each whole text, by start and then kind.

    A null or empty text gives an empty list.
    """
    scan = scanner or Scanner()

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in found]
            for found in _per_text(texts, scan)
        ]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(spans, pa.list_(kind))

    return find(text)


def redact_secrets(
    documents: DataFrame,
    text_column: str = "text",
    mark: str = "<secret>",
    scanner: Scanner | None = None,
) -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``mark``.

    Overlapping spans are replaced once. Null texts stay null, and texts without a secret
    stay as they are.
    """
    scan = scanner or Scanner()

    def clean(text: str) -> str:
        parts, at = [], 0
        for _, start, end in scan(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t.as_py() is None else clean(t.as_py()) for t in texts], pa.string())

    return documents.withColumn(text_column, redact(F.col(text_column)))
