"""Following `next` links through fetched pages without a serial loop.

A page chain is a linked list: each accepted page names the URL of the next.
Walking it one hop per Spark job would take as many jobs as the longest chain,
and gathering a chain into one task would put a whole feed shard on one
executor. Instead this module uses pointer doubling (list ranking):

* `J_0(v)` is the successor of page `v`; `J_{k+1}(v) = J_k(J_k(v))` is one
  self-join of `J_k`, so after `K` joins every page knows the page `2^k` hops
  ahead for all `k < K`;
* starting from each chain's first page, positions are expanded top-down:
  a row at position `p` spawns position `p + 2^k` through `J_k`, for
  `k = K-1 ... 0`, which enumerates every position below `2^K` exactly once.

Every step is an equi-join or a filter keyed by `(run_day, url)`, so the work
spreads over the cluster however long a chain is. Loops are handled by bounding
the expansion (by the page cap, or by the number of pages of that day) and then
cutting the walk at its first revisit when revisits end a chain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckhand.session import checkpoint

# How a walk ends: the last page had no next link, the next link named a page
# already visited, the next link named a URL nobody fetched, or the last page
# was not a usable response.
END, LOOP, MISSING, FAILED, CAPPED = "end", "loop", "missing", "failed", "capped"

# Jump-table levels between two checkpoints.
CHECKPOINT_EVERY = 4

# Largest link table (pages of all walked days) that is broadcast to the
# joins of the walk; about 200 bytes a page, so at most ~50 MB. Larger tables
# are joined by shuffles.
BROADCAST_PAGES = 250_000


def link_table(accepted: DataFrame) -> DataFrame:
    """Successor of every accepted page, with how a walk ends there.

    `accepted` has one row per `(run_day, url)` with `next_url` and `ok`.
    """
    a = accepted.select("run_day", "url", "next_url", "ok")
    known = accepted.select("run_day", F.col("url").alias("next_url"), F.lit(True).alias("_known"))
    j = a.join(known, ["run_day", "next_url"], "left")
    stop = (
        F.when(~F.col("ok"), F.lit(FAILED))
        .when(F.col("next_url").isNull(), F.lit(END))
        .when(F.col("_known").isNull(), F.lit(MISSING))
    )
    return j.select(
        "run_day",
        "url",
        F.when(stop.isNull(), F.col("next_url")).alias("succ"),
        stop.alias("stop"),
    )


def _levels(bound: int) -> int:
    return max(1, math.ceil(math.log2(max(bound, 2))))


def jump_tables(links: DataFrame, levels: int, small: bool = False) -> list[DataFrame]:
    """`J_0 .. J_{levels-1}`: the page `2^k` hops ahead, null when the walk ends sooner.

    `small` says the table was counted below `BROADCAST_PAGES`, so one side of
    each self-join is broadcast instead of both being shuffled.
    """
    j = links.select("run_day", "url", F.col("succ").alias("jump"))
    tables = [j]
    for level in range(1, levels):
        a = j.alias("a")
        b = (F.broadcast(j) if small else j).alias("b")
        nxt = a.join(
            b,
            (F.col("a.run_day") == F.col("b.run_day")) & (F.col("a.jump") == F.col("b.url")),
            "left",
        ).select(F.col("a.run_day").alias("run_day"), F.col("a.url").alias("url"), F.col("b.jump").alias("jump"))
        # Both join sides are the same plan, so Spark computes each level once;
        # a reliable checkpoint every few levels keeps the plan from doubling.
        j = checkpoint(nxt) if level % CHECKPOINT_EVERY == 0 else nxt
        tables.append(j)
    return tables


def walk_chains(
    accepted: DataFrame,
    entries: DataFrame,
    max_pages: int | None = None,
    revisit_ends: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Walk every chain from its entry page.

    `accepted`: one row per `(run_day, url)` with `next_url` and `ok`.
    `entries`: `(run_day, start_url, url)`, the first page of each chain.
    `max_pages`: stop after this many pages; None for no cap.
    `revisit_ends`: a page already visited ends the walk (else it is walked again,
    which repeats a loop until the cap).

    Returns `(steps, chains)`: steps are `(run_day, start_url, position, url)`
    with 1-based positions; chains are `(run_day, start_url, pages, ended, last_url)`.
    """
    if max_pages is None and not revisit_ends:
        raise ValueError("an uncapped walk must end at a revisit")
    links = link_table(accepted)
    day_pages = checkpoint(links.groupBy("run_day").agg(F.count("*").alias("_n")))
    sizes = day_pages.agg(F.sum("_n").alias("total"), F.max("_n").alias("widest")).first()
    small = (sizes["total"] or 0) <= BROADCAST_PAGES
    if max_pages is not None:
        bound = int(max_pages)
        day_bound = day_pages.select("run_day", F.lit(bound).alias("_bound"))
    else:
        # A walk that revisits nothing cannot be longer than its day's page count.
        bound = sizes["widest"] or 1
        day_bound = day_pages.select("run_day", F.col("_n").alias("_bound"))
    levels = _levels(bound)
    tables = jump_tables(links, levels, small)

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    heads = entries.join(side(links.select("run_day", "url")), ["run_day", "url"], "inner")
    rows = heads.join(F.broadcast(day_bound), "run_day").select(
        "run_day", "start_url", "_bound", F.lit(0).alias("pos"), "url"
    )
    for k in reversed(range(levels)):
        # Each row keeps itself and, when the walk goes on for 2^k more pages,
        # spawns the row 2^k positions later; one join and one generator per level.
        step = 1 << k
        jt = tables[k]
        joined = rows.join(side(jt), ["run_day", "url"], "left")
        spawn = F.col("jump").isNotNull() & (F.col("pos") + step < F.col("_bound"))
        pair = F.array(
            F.struct(F.col("pos").alias("pos"), F.col("url").alias("url")),
            F.when(spawn, F.struct((F.col("pos") + step).alias("pos"), F.col("jump").alias("url"))),
        )
        rows = joined.select("run_day", "start_url", "_bound", F.explode(pair).alias("r")).filter(
            F.col("r").isNotNull()
        ).select("run_day", "start_url", "_bound", "r.pos", "r.url")

    if revisit_ends:
        # Positions before the first revisit are exactly the first occurrences;
        # their count is where the walk stops.
        distinct_pages = rows.groupBy("run_day", "start_url").agg(
            F.countDistinct("url").alias("_len"), F.count("*").alias("_walked")
        )
        rows = rows.join(distinct_pages, ["run_day", "start_url"]).filter(F.col("pos") < F.col("_len"))
        rows = rows.drop("_len", "_walked")
    steps = rows.select("run_day", "start_url", (F.col("pos") + 1).cast("int").alias("position"), "url")
    steps = checkpoint(steps)

    last = (
        steps.groupBy("run_day", "start_url")
        .agg(
            F.max("position").alias("pages_walked"),
            F.countDistinct("url").alias("pages"),
            F.max_by("url", "position").alias("last_url"),
        )
        .join(side(links.select("run_day", F.col("url").alias("last_url"), "succ", "stop")), ["run_day", "last_url"], "left")
    )
    ended = (
        F.when(F.col("stop").isNotNull(), F.col("stop"))
        .when(F.lit(max_pages is not None) & (F.col("pages_walked") >= F.lit(max_pages or 0)), F.lit(CAPPED))
        .otherwise(F.lit(LOOP))
    )
    chains = last.select(
        "run_day", "start_url", F.col("pages").cast("int").alias("pages"), ended.alias("ended"), "last_url"
    )
    missing_heads = (
        entries.join(links.select("run_day", "url"), ["run_day", "url"], "left_anti")
        .select("run_day", "start_url", F.lit(0).alias("pages"), F.lit(MISSING).alias("ended"), F.lit(None).cast("string").alias("last_url"))
    )
    return steps, chains.unionByName(missing_heads)


def cap_pages(pages: DataFrame, max_pages: int | None = 11, position: str = "page_no") -> DataFrame:
    """Keep the first `max_pages` pages of every chain of already walked or landed pages.

    `position` is the 1-based place of a page in its chain; `None` keeps all.
    """
    if max_pages is None:
        return pages
    return pages.filter(F.col(position) <= F.lit(int(max_pages)))
