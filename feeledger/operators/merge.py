"""Keyed merge of release records into the pricing table.

Rule: within one release, each key's winner is the **last row whose payload
differs from the state before the release** (NULL equals NULL).  Rows equal
to that state are ignored, so with A stored and rows B then A the result is B;
for a key not yet stored every row differs and the last row wins.  Keys absent
from a release keep their rows; an update overwrites all payload columns.

Rather than shipping every row of a key to one place, each (release, key)
group is reduced to a fixed-size *summary* that is enough to apply the rule
against any earlier state:

* ``n``   rows in the group,
* ``f``   the first payload and ``rf`` the length of its leading run,
* ``l``   the last payload,
* ``l2``  the last payload that differs from ``l`` (``has_l2`` if any).

Summaries of consecutive pieces combine associatively, so large groups are
summarised in bounded chunks (``CHUNK_ROWS`` rows) on many tasks and the chunk
summaries are folded in order afterwards.  Applying a summary to a state ``s``
(present or not) gives the winner, the change type and the merge counts:

* absent key: winner ``l`` (NEW);
* ``l`` differs from ``s``: winner ``l`` (UPDATED);
* else if ``has_l2``: winner ``l2`` (UPDATED);
* else no change; ``unchanged`` is ``rf`` when ``f`` equals ``s``, else 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.schema import KEY, PAYLOAD, PRICE_SQL

# Rows of one (release, key) group summarised together before the ordered fold.
CHUNK_ROWS = 16384

PAYLOAD_TYPE = (
    f"struct<fee_schd_price:{PRICE_SQL},pos_fee_schd_price:{PRICE_SQL},fee_schd_type_code:string>"
)
SUMMARY_TYPE = (
    f"struct<n:bigint,f:{PAYLOAD_TYPE},rf:bigint,l:{PAYLOAD_TYPE},l2:{PAYLOAD_TYPE},has_l2:boolean>"
)


def payload() -> Column:
    return F.struct(*[F.col(c) for c in PAYLOAD])


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _null_payload() -> Column:
    return F.lit(None).cast(PAYLOAD_TYPE)


def _single(p: Column) -> Column:
    """Summary of one row."""
    return F.struct(
        F.lit(1).cast("bigint").alias("n"),
        p.alias("f"),
        F.lit(1).cast("bigint").alias("rf"),
        p.alias("l"),
        _null_payload().alias("l2"),
        F.lit(False).alias("has_l2"),
    )


def combine(a: Column, b: Column) -> Column:
    """Summary of piece ``a`` followed by piece ``b`` (both non-empty)."""
    rf = F.when(a["rf"] < a["n"], a["rf"]).otherwise(
        a["n"] + F.when(_same(b["f"], a["f"]), b["rf"]).otherwise(F.lit(0).cast("bigint"))
    )
    l2 = (
        F.when(b["has_l2"], b["l2"])
        .when(~_same(a["l"], b["l"]), a["l"])
        .otherwise(a["l2"])
    )
    has_l2 = b["has_l2"] | ~_same(a["l"], b["l"]) | a["has_l2"]
    return F.struct(
        (a["n"] + b["n"]).alias("n"),
        a["f"].alias("f"),
        rf.alias("rf"),
        b["l"].alias("l"),
        l2.alias("l2"),
        has_l2.alias("has_l2"),
    )


def joined(pieces: DataFrame, group: list[str], order: str) -> DataFrame:
    """One summary ``s`` per ``group`` from the summaries ``s`` of its consecutive pieces.

    The pieces of a group are sorted and read once, and only its totals are held.
    """
    own = Window.partitionBy(*group).orderBy(order)
    s, last = F.col("s"), F.col("_last")
    new = last.isNotNull() & ~_same(s["f"], last)
    placed = pieces.withColumns({
        "_last": F.lag("s.l").over(own),
        "_before": F.coalesce(F.sum("s.n").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint")),
    })
    # Where the leading run ends, in the piece or just before it, and the last payload but one up to the piece.
    end = F.when(new, F.col("_before")).when(s["has_l2"], F.col("_before") + s["rf"])
    marked = placed.withColumn("_end", end).withColumn("_l2", F.when(s["has_l2"], s["l2"]).when(new, last))
    turned = F.when(F.col("_end").isNotNull(), F.col(order))
    n = F.sum("s.n")
    return marked.groupBy(*group).agg(
        F.struct(
            n.alias("n"),
            F.min_by("s.f", order).alias("f"),
            F.coalesce(F.min("_end"), n).alias("rf"),
            F.max_by("s.l", order).alias("l"),
            F.max_by("_l2", turned).alias("l2"),
            F.max(turned).isNotNull().alias("has_l2"),
        ).alias("s")
    )


def summarize_chunks(rows: DataFrame, group: list[str], order: str = "row_ord", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One summary ``s`` per ``group`` and ``chunk`` of so many consecutive rows.

    A group holding a large share of all rows is spread over many chunk tasks.
    """
    own = Window.partitionBy(*group, "chunk").orderBy(order)
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunk = F.floor(F.col(order) / F.lit(chunk_rows)).cast("long").alias("chunk")
    placed = rows.select(*group, chunk, order, payload().alias("p")).withColumns({
        "_last": F.lag("p").over(own),
        "_n": F.row_number().over(own).cast("bigint"),
        "_next": F.lead(F.lit(1)).over(own),
    })
    # Rows whose payload differs from that of the row before.
    turned = F.col("_last").isNotNull() & ~_same(F.col("p"), F.col("_last"))
    totals = placed.withColumns({
        "_f": F.first("p").over(so_far),
        "_rf": F.min(F.when(turned, F.col("_n") - 1)).over(so_far),
        "_l2": F.last(F.when(turned, F.col("_last")), ignorenulls=True).over(so_far),
    })
    # Totals run along the sorted rows, so the last row of a chunk has them all.  Grouping the rows again takes longer.
    return totals.where(F.col("_next").isNull()).select(
        *group,
        "chunk",
        F.struct(
            F.col("_n").alias("n"),
            F.col("_f").alias("f"),
            F.coalesce("_rf", "_n").alias("rf"),
            F.col("p").alias("l"),
            F.col("_l2").alias("l2"),
            F.col("_rf").isNotNull().alias("has_l2"),
        ).alias("s"),
    )


def summarize(rows: DataFrame, group: list[str], order: str = "row_ord", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Reduce rows to one ``summary`` per ``group`` (ordered by ``order``), by way of its chunks."""
    return joined(summarize_chunks(rows, group, order, chunk_rows), group, "chunk").withColumnRenamed("s", "summary")


def apply_summary(present: Column, state: Column, s: Column) -> Column:
    """Outcome of one release's summary ``s`` against a state.

    Returns ``struct(change, winner, unchanged, n)`` where ``change`` is
    'NEW', 'UPDATED' or NULL (no change).
    """
    change = (
        F.when(~present, F.lit("NEW"))
        .when(~_same(s["l"], state), F.lit("UPDATED"))
        .when(s["has_l2"], F.lit("UPDATED"))
    )
    winner = F.when(~present | ~_same(s["l"], state), s["l"]).when(s["has_l2"], s["l2"])
    unchanged = F.when(present & _same(s["f"], state), s["rf"]).otherwise(F.lit(0).cast("bigint"))
    return F.struct(
        change.alias("change"),
        winner.alias("winner"),
        unchanged.alias("unchanged"),
        s["n"].alias("n"),
    )


def stored_state(store: DataFrame) -> DataFrame:
    """Stored rows as ``KEY, state`` (the payload struct)."""
    return store.select(*KEY, payload().alias("state"))


def merge_each(records: DataFrame, store: DataFrame, unit: str = "path", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Merge every unit independently against the stored table.

    Returns one row per (unit, KEY): ``unit, KEY, change, winner, unchanged,
    n, old_price`` where ``old_price`` is the stored main price.
    """
    sums = summarize(records, [*KEY, unit], chunk_rows=chunk_rows)
    j = sums.join(stored_state(store), KEY, "left")
    present = F.col("state").isNotNull()
    out = apply_summary(present, F.col("state"), F.col("summary"))
    return j.select(
        unit,
        *KEY,
        out["change"].alias("change"),
        out["winner"].alias("winner"),
        out["unchanged"].alias("unchanged"),
        out["n"].alias("n"),
        F.col("state.fee_schd_price").alias("old_price"),
    )


def classify_changes(records: DataFrame, store: DataFrame) -> DataFrame:
    """Label each incoming row NEW, UPDATED or UNCHANGED against the store."""
    s = stored_state(store)
    j = records.join(s, KEY, "left")
    change = (
        F.when(F.col("state").isNull(), "NEW")
        .when(~_same(payload(), F.col("state")), "UPDATED")
        .otherwise("UNCHANGED")
    )
    return j.select("path", "row_ord", "file_code", *KEY, change.alias("change"))


def collapse_duplicates(merged: DataFrame, files: DataFrame) -> DataFrame:
    """Winning row per (path, KEY) with its change type and stored main price."""
    return (
        merged.where(F.col("change").isNotNull())
        .join(files.select("path", "file_code"), "path")
        .select(
            "path",
            "file_code",
            *KEY,
            *[F.col(f"winner.{c}").alias(c) for c in PAYLOAD],
            F.col("change").alias("change_type"),
            F.when(F.col("change") == "UPDATED", F.col("old_price")).alias("old_price"),
        )
    )


def merge_counts(merged: DataFrame, files: DataFrame) -> DataFrame:
    """Per path: keys inserted, keys updated, rows unchanged, rows in total."""
    per_path = merged.groupBy("path").agg(
        F.count_if(F.col("change") == "NEW").cast("bigint").alias("new"),
        F.count_if(F.col("change") == "UPDATED").cast("bigint").alias("updated"),
        F.sum("unchanged").cast("bigint").alias("unchanged"),
        F.sum("n").cast("bigint").alias("total"),
    )
    return per_path.join(files.select("path", "file_code"), "path").select(
        "path", "file_code", "new", "updated", "unchanged", "total"
    )


def upsert_one(store: DataFrame, merged: DataFrame, path: str) -> DataFrame:
    """The pricing table after applying the winners of one path."""
    winners = merged.where((F.col("path") == path) & F.col("change").isNotNull()).select(
        *KEY, *[F.col(f"winner.{c}").alias(c) for c in PAYLOAD]
    )
    kept = store.select(*KEY, *PAYLOAD).join(winners.select(*KEY), KEY, "left_anti")
    return kept.unionByName(winners)
