"""Column expressions for archived REST trade pages.

A page body is JSON ``{"error": [...], "result": {"<pair>": [[price, amount,
time, side, type, misc], ...], "last": "<cursor>"}}``. Bodies are parsed once
into Spark's VARIANT type, which keeps numbers as exact decimals and lets the
pair key come from a column; every field is then read into a fixed type.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: The typed page: what every reader of page bodies produces.
PAGE_FIELDS = {
    "status": "string",  # ok, error or corrupt
    "errors": "array<string>",  # the error strings, null when corrupt
    "trades": "array<variant>",  # the pair's trade elements, null unless ok
    "n_trades": "int",
    "next_since": "bigint",  # the integer value of `last`, null unless ok
}

#: A page file name: ``<venue>-<pair>-trades-<cursor>.json``; the venue may
#: hold hyphens, the pair not.
PAGE_NAME_PATTERN = r"^(.*)-([^-]*)-trades-([0-9]+)\.json$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_page(body, symbol) -> Column:
    """A struct of :data:`PAGE_FIELDS` for one page body and its pair.

    ``ok``: valid JSON, ``error`` an empty list, and ``result`` holding an
    array under the pair plus a ``last`` value. ``error``: valid JSON with a
    non-empty ``error`` list. Anything else (truncated or invalid JSON, an
    empty body, missing parts) is ``corrupt``. White space does not matter.
    """
    v = F.try_parse_json(_col(body))
    errors = F.try_variant_get(v, "$.error", "array<string>")
    result = F.try_variant_get(v, "$.result", "map<string,variant>")
    arr = F.try_variant_get(F.try_element_at(result, _col(symbol)), "$", "array<variant>")
    last = F.try_variant_get(v, "$.result.last", "variant")
    has_last = last.isNotNull() & ~F.coalesce(F.is_variant_null(last), F.lit(True))
    ok = errors.isNotNull() & (F.size(errors) == 0) & arr.isNotNull() & has_last
    status = (
        F.when(v.isNull(), F.lit("corrupt"))
        .when(errors.isNotNull() & (F.size(errors) > 0), F.lit("error"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("corrupt"))
    )
    return F.struct(
        status.alias("status"),
        F.when(status != "corrupt", errors).alias("errors"),
        F.when(ok, arr).alias("trades"),
        F.when(ok, F.size(arr)).cast("int").alias("n_trades"),
        F.when(ok, F.try_variant_get(last, "$", "bigint")).alias("next_since"),
    )


def element_text(e, i: int) -> Column:
    """Element ``i`` of a trade element as text (null when absent or JSON null)."""
    return F.try_variant_get(_col(e), f"$[{i}]", "string")


def _number_text(e, i: int) -> Column:
    """Element ``i`` as text if it reads as a decimal number, so not ``true``, ``NaN`` or ``10d``."""
    text = element_text(e, i)
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text)


def element_double(e, i: int) -> Column:
    """Element ``i`` as a double; null when absent, empty or not a decimal number."""
    return _number_text(e, i).try_cast("double")


def element_epoch_ts(e, i: int = 2) -> Column:
    """Element ``i``, fractional epoch seconds as a number or text, as a timestamp
    rounded to the microsecond."""
    secs = _number_text(e, i).try_cast("decimal(38,6)")
    return F.timestamp_micros((secs * F.lit(1_000_000)).try_cast("bigint"))


def element_size(e) -> Column:
    """How many fields a trade element carries."""
    return F.size(F.try_variant_get(_col(e), "$", "array<variant>")).cast("int")


def page_name(venue, symbol, since) -> Column:
    """``<venue>-<pair>-trades-<cursor>.json``."""
    return F.format_string("%s-%s-trades-%d.json", _col(venue), _col(symbol), _col(since))


def page_name_parts(file_name) -> Column:
    """Struct ``(venue, symbol, since)`` split from a page file name, all null
    when the name does not have the page form."""
    name = _col(file_name)
    fits = name.rlike(PAGE_NAME_PATTERN)
    return F.struct(
        F.when(fits, F.regexp_extract(name, PAGE_NAME_PATTERN, 1)).alias("venue"),
        F.when(fits, F.regexp_extract(name, PAGE_NAME_PATTERN, 2)).alias("symbol"),
        F.when(fits, F.regexp_extract(name, PAGE_NAME_PATTERN, 3).try_cast("bigint")).alias("since"),
    )


def _texts_of(body: str, symbol: str, i: int):
    import json

    def keep(s):
        return s

    try:
        doc = json.loads(body, parse_float=keep, parse_int=keep, parse_constant=keep)
        arr = doc["result"][symbol]
    except (ValueError, TypeError, KeyError):
        return None
    if not isinstance(arr, list):
        return None
    out = []
    for el in arr:
        v = el[i] if isinstance(el, list) and len(el) > i else None
        if isinstance(v, bool):
            v = "true" if v else "false"
        elif v is not None and not isinstance(v, str):
            v = json.dumps(v, separators=(",", ":"))
        out.append(v)
    return out


def written_element_texts(body, symbol, i: int = 2) -> Column:
    """Element ``i`` of every trade of the pair, as the text written in the body.

    Numbers keep their exact spelling (``1391153715.1020`` stays so); quoted
    text loses its quotes. Parsed by Python's JSON reader in Arrow batches,
    because Spark's JSON readers normalise number text. Aligned with the
    positions of :func:`parse_page`'s ``trades``.
    """
    @pandas_udf("array<string>")
    def texts(bodies: pd.Series, symbols: pd.Series) -> pd.Series:
        return pd.Series([_texts_of(b, s, i) if b is not None and s is not None else None for b, s in zip(bodies, symbols)])

    return texts(_col(body), _col(symbol))
