"""Operators over archived trade pages and their cursor chains.

A chain is the pages of one ``(venue, symbol)``: it starts at cursor 0 and
each page's ``last`` is the next page's cursor ``since``. The archive holds
every fetch, including failed ones, truncated bodies, repeats and refetches;
a cursor's page is its newest accepted fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions import pages as P

CHAIN = ["venue", "symbol"]
CURSOR = ["venue", "symbol", "since"]


def parse_pages(raw: DataFrame) -> DataFrame:
    """Adds the typed page fields (status, errors, trades, n_trades, next_since)."""
    parsed = raw.withColumn("_page", P.parse_page("body", "symbol"))
    return parsed.select("*", *[F.col(f"_page.{c}").alias(c) for c in P.PAGE_FIELDS]).drop("_page")


def split_pages(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; a null status counts as rejected."""
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    return parsed.where(ok), parsed.where(~ok)


def chosen_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows that agree with a row of ``chosen`` in all of its columns; nulls agree with nulls."""
    wanted = chosen.select(*[F.col(c).alias(f"_{c}") for c in chosen.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in chosen.columns]
    return rows.join(wanted, same, "left_semi")


def newest_fetches(raw: DataFrame) -> DataFrame:
    """The fetch behind each cursor's page, once: its newest accepted one.

    Bodies are parsed where they are read, and the choice is made on keys and
    a fingerprint of the body, so only chosen bodies are shuffled. Ties on
    fetch time go to the greater file name, so the choice never depends on
    row order.
    """
    rows = raw.select(*CURSOR, "fetched_at", "file_name", "body", F.xxhash64("body").alias("print"))
    accepted, _ = split_pages(parse_pages(rows))
    newest = accepted.groupBy(*CURSOR).agg(F.max(F.struct("fetched_at", "file_name", "print")).alias("own"))
    return chosen_rows(rows, newest.select(*CURSOR, "own.*")).drop("print").dropDuplicates(CURSOR)


def latest_pages(raw: DataFrame, keep_body: bool = False) -> DataFrame:
    """Each cursor's newest accepted fetch, parsed."""
    keep = [*CURSOR, "fetched_at", "file_name", "trades", "n_trades", "next_since"] + (["body"] if keep_body else [])
    return parse_pages(newest_fetches(raw)).select(*keep)


def flatten_pages(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per trade element: ``pos`` is its 0-based position.

    An empty page gives no rows, or with ``keep_empty`` one marker row with a
    null ``pos``, so that stores can tell a newer empty fetch of a cursor
    from no fetch at all.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return pages.select(*CURSOR, "fetched_at", explode("trades").alias("pos", "element")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def pages_to_trades(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Typed trades of pages: price, amount, time, side and order type by position.

    A missing, empty or non-numeric element gives null in its column and
    keeps the row. ``keep_empty`` adds a marker row (null ``pos``) for each
    page without trades.
    """
    flat = flatten_pages(pages, keep_empty)
    e = F.col("element")
    return flat.select(
        *CURSOR,
        "fetched_at",
        "pos",
        P.element_epoch_ts(e, 2).alias("ts"),
        P.element_double(e, 0).alias("price"),
        P.element_double(e, 1).alias("amount"),
        F.nullif(P.element_text(e, 3), F.lit("")).alias("side"),
        F.nullif(P.element_text(e, 4), F.lit("")).alias("order_type"),
    )


def trade_csv_lines(pages: DataFrame) -> DataFrame:
    """``S,P,A`` lines: whole epoch seconds, then price and amount text as written.

    Elements with fewer than three fields, or whose time is not a number,
    give no line.
    """
    flat = flatten_pages(pages)
    e = F.col("element")
    secs = P.element_text(e, 2).try_cast("decimal(38,9)")
    whole = F.floor(secs).cast("decimal(38,0)").cast("string")
    line = F.concat_ws(",", whole, F.coalesce(P.element_text(e, 0), F.lit("")), F.coalesce(P.element_text(e, 1), F.lit("")))
    return flat.where((P.element_size(e) >= 3) & secs.isNotNull()).select(*CURSOR, "pos", line.alias("line"))


def page_links(raw: DataFrame) -> DataFrame:
    """Each cursor's newest accepted fetch without its trades: ``n_trades`` and ``next_since``.

    Bodies are parsed where they are read; only these few numbers are
    shuffled. Ties on fetch time go to the greater file name.
    """
    accepted, _ = split_pages(parse_pages(raw.select(*CURSOR, "fetched_at", "file_name", "body")))
    newest = F.max_by(F.struct("n_trades", "next_since"), F.struct("fetched_at", "file_name")).alias("page")
    return accepted.groupBy(*CURSOR).agg(newest).select(*CURSOR, "page.*")


def resume_cursors(pages: DataFrame) -> DataFrame:
    """Per chain: the cursor to request next, whether the newest page is empty,
    and how many cursors have a page."""
    return pages.groupBy(*CHAIN).agg(
        F.max_by("next_since", "since").alias("next_since"),
        F.max_by(F.col("n_trades") == 0, "since").alias("caught_up"),
        F.count(F.lit(1)).alias("pages"),
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages with trades whose successor cursor has no page, except each
    chain's newest page (the frontier).

    Gaps are found by an anti-join keyed by cursor, which spreads evenly
    however long a chain is; only the few gap rows then meet the per-chain
    newest cursor, computed by a partial aggregate.
    """
    cand = pages.where(F.col("n_trades") > 0).select(*CHAIN, "since", "next_since")
    have = pages.select(*CHAIN, F.col("since").alias("next_since"))
    gaps = cand.join(have, [*CHAIN, "next_since"], "left_anti")
    heads = pages.groupBy(*CHAIN).agg(F.max("since").alias("_head"))
    return gaps.join(heads, CHAIN).where(F.col("since") != F.col("_head")).select(
        *CHAIN, F.col("since").alias("after_since"), F.col("next_since").alias("missing_since")
    )


def chain_walk(pages: DataFrame) -> DataFrame:
    """Pages reached by following each chain from cursor 0, with their step.

    A page leads on to the page whose cursor is its ``last``, unless it is
    empty, its ``last`` equals its own cursor, or no page has that cursor.
    Rather than one join per step, jump pointers double their reach each
    round (1, 2, 4, ... steps), so a chain of L pages takes about 2 log2(L)
    joins. Each round is checkpointed to the session's checkpoint folder so
    lineage stays short and a lost executor costs one round. A chain that
    loops back stops before its first repeated page.
    """
    nodes = pages.select(*CHAIN, "since", "next_since", F.col("n_trades").alias("trades")).checkpoint(eager=True)
    succ = (
        nodes.where((F.col("trades") > 0) & (F.col("next_since") != F.col("since")))
        .select(*CHAIN, F.col("since").alias("src"), F.col("next_since").alias("dst"))
        .join(nodes.select(*CHAIN, F.col("since").alias("dst")), [*CHAIN, "dst"], "left_semi")
    )
    longest = nodes.groupBy(*CHAIN).count().agg(F.max("count")).first()[0] or 1
    # One table holds both the jump pointers (kind 0: src -> dst after 2^k
    # steps) and the pages reached so far (kind 1: node at step), so each
    # round is a single checkpoint.
    jumps0 = succ.select(*CHAIN, F.lit(0).alias("kind"), F.col("src").alias("a"), F.col("dst").alias("b"))
    start = nodes.where(F.col("since") == 0).select(
        *CHAIN, F.lit(1).alias("kind"), F.col("since").alias("a"), F.lit(0).cast("bigint").alias("b")
    )
    state = jumps0.unionByName(start).checkpoint(eager=True)
    for k in range(int(longest).bit_length()):
        jumps = state.where(F.col("kind") == 0)
        reached = state.where(F.col("kind") == 1)
        hop = reached.alias("r").join(
            jumps.alias("j"),
            [F.col("r.venue") == F.col("j.venue"), F.col("r.symbol") == F.col("j.symbol"), F.col("r.a") == F.col("j.a")],
        ).select(
            F.col("r.venue").alias("venue"), F.col("r.symbol").alias("symbol"), F.lit(1).alias("kind"),
            F.col("j.b").alias("a"), (F.col("r.b") + F.lit(1 << k)).alias("b"),
        )
        longer = jumps.alias("x").join(
            jumps.alias("y"),
            [F.col("x.venue") == F.col("y.venue"), F.col("x.symbol") == F.col("y.symbol"), F.col("x.b") == F.col("y.a")],
        ).select(
            F.col("x.venue").alias("venue"), F.col("x.symbol").alias("symbol"), F.lit(0).alias("kind"),
            F.col("x.a").alias("a"), F.col("y.b").alias("b"),
        )
        state = reached.unionByName(hop).unionByName(longer).checkpoint(eager=True)
    reached = state.where(F.col("kind") == 1).select(*CHAIN, F.col("a").alias("node"), F.col("b").alias("step"))
    first_seen = Window.partitionBy(*CHAIN, "node")
    marked = reached.withColumn("_first", F.min("step").over(first_seen))
    repeat_at = marked.where(F.col("step") > F.col("_first")).groupBy(*CHAIN).agg(F.min("step").alias("_stop"))
    kept = (
        marked.join(repeat_at, CHAIN, "left")
        .where(F.col("_stop").isNull() | (F.col("step") < F.col("_stop")))
        .select(*CHAIN, F.col("node").alias("since"), "step")
    )
    out = kept.join(nodes, [*CHAIN, "since"]).select(
        *CHAIN, F.col("step").cast("int").alias("step"), "since", "next_since", F.col("trades").cast("int").alias("trades")
    )
    return out


def page_status(raw: DataFrame) -> DataFrame:
    """Every distinct fetch classified ok, error or corrupt, with its errors,
    trade count and next cursor."""
    rows = parse_pages(raw.select(*CURSOR, "fetched_at", "file_name", "body"))
    return rows.select(
        *CURSOR, "fetched_at", "file_name", "status", "errors", F.col("n_trades").alias("trades"), "next_since"
    ).dropDuplicates([*CURSOR, "file_name", "fetched_at"])


def file_name_parts(raw: DataFrame) -> DataFrame:
    """Splits page file names and flags names that disagree with the row."""
    rows = raw.select("file_name", *CURSOR).distinct()
    parts = P.page_name_parts("file_name")
    out = rows.select(
        "file_name",
        *CURSOR,
        parts["venue"].alias("name_venue"),
        parts["symbol"].alias("name_symbol"),
        parts["since"].alias("name_since"),
    )
    same = (
        (F.col("name_venue") == F.col("venue"))
        & (F.col("name_symbol") == F.col("symbol"))
        & (F.col("name_since") == F.col("since"))
    )
    return out.withColumn("matches", F.coalesce(same, F.lit(False)))
