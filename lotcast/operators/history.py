"""Positional history features per series (feed, lot): lags, filled history, EMAs.

Lags count snapshots, not minutes, and a feed's snapshots have a place for each of its lots.
So the windows run over one row per snapshot that holds the readings of all lots as an array
(``lots`` and ``values``, as ``snapshot_grid`` gives them), and rows are split by lot only
after the last window. Long series with a ``lot`` and a ``value`` column work too; each row is
then a snapshot with one lot.

A plain window partitioned by feed would put a whole feed in one task, and a single dense feed
can hold a large share of the rows. Instead the hours of a feed are grouped into blocks of about
equally many rows, and the hours that hold the last ``lookback`` rows before a block are copied
into it. Windows then run per (feed, block): bounded groups, exact results, one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ``_lot`` is the lot of a long series and empty where a row holds all lots.
SERIES = ["feed", "_lot"]
ORDER = ["created_at", "snapshot_id"]

# Lag columns of the global models: name -> snapshots back, in fallback order.
LAG_STEPS = {"lag_5": 1, "lag_15": 3, "lag_30": 6, "lag_60": 12, "lag_90": 18, "lag_120": 24}
DELTA_LAGS = ["lag_5", "lag_15", "lag_30", "lag_60", "lag_120"]

HISTORY_ROWS = 25
EMA_ALPHAS = {"ema_30": 2.0 / 7.0, "ema_60": 2.0 / 13.0}


def with_arrays(series: DataFrame) -> DataFrame:
    """``series`` with the readings of a row as an array, and ``_lot``. The names of the lots are
    the same in all rows of a feed and several times as large as the readings, so they stay
    behind; ``with_lots`` brings them back."""
    if "lots" in series.columns:
        return series.withColumn("_lot", F.lit("")).drop("lots")
    return series.withColumn("values", F.array("value")).withColumnRenamed("lot", "_lot").drop("value")


def with_lots(rows: DataFrame, series: DataFrame) -> DataFrame:
    """``rows`` made from ``series`` with ``lots``, the names that belong to ``values``."""
    if "lots" not in series.columns:
        return rows.withColumn("lots", F.array("_lot"))
    return rows.join(F.broadcast(series.select("feed", "lots").distinct()), "feed")  # one row per feed


def positioned(series: DataFrame, lookback: int, block_rows: int = 50_000) -> DataFrame:
    """Rows of ``series``, once per snapshot id, with ``_blk`` (block), ``_pos`` (1-based
    position in the block) and ``_own`` (false for the copies that only serve as look-back).
    A block starts with all earlier rows of the series or at least ``lookback`` of them. Where ``_at``
    marks snapshots, blocks end with the last marked hours and start with what the first ones
    look back on; other rows are left out before the shuffle."""
    if lookback >= block_rows:
        raise ValueError("block_rows must exceed the look-back")
    rows = with_arrays(series).withColumn("_hour", F.floor(F.unix_seconds("created_at") / 3600))
    wanted = F.max(F.col("_at").isNotNull()) if "_at" in rows.columns else F.lit(True)
    hours = rows.groupBy(*SERIES, "_hour").agg(F.count_distinct("snapshot_id").alias("_n"), wanted.alias("_wanted"))
    by_hour = Window.partitionBy(*SERIES).orderBy("_hour")
    hours = hours.withColumn("_before", F.coalesce(F.sum("_n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    far_enough = Window.partitionBy(*SERIES).orderBy("_before").rangeBetween(Window.unboundedPreceding, -lookback)
    since = F.coalesce(F.max("_hour").over(far_enough), F.min("_hour").over(Window.partitionBy(*SERIES)))
    blocks = hours.withColumn("_since", since).where("_wanted").groupBy(*SERIES, F.floor(F.col("_before") / F.lit(block_rows)).alias("_blk")).agg(
        F.min("_since").alias("_since"), F.min("_hour").alias("_first"), F.max("_hour").alias("_last")
    )
    # A series has few blocks: one for each ``block_rows`` rows, and at most one an hour.
    rows = rows.join(F.broadcast(blocks), SERIES).where(F.col("_hour").between(F.col("_since"), F.col("_last")))
    rows = rows.withColumn("_own", F.col("_hour") >= F.col("_first")).drop("_hour", "_since", "_first", "_last")
    # Copies of a snapshot lie side by side.
    rows = rows.withColumn("_copy", F.lag("snapshot_id").over(block_window()).eqNullSafe(F.col("snapshot_id"))).where("NOT _copy").drop("_copy")
    return rows.withColumn("_pos", F.row_number().over(block_window()))


def block_window() -> Window:
    return Window.partitionBy(*SERIES, "_blk").orderBy(*ORDER)


def by_lot(rows: DataFrame, arrays: list[str]) -> DataFrame:
    """One row per lot: ``lot``, ``value`` and, under their own names, its elements of
    ``arrays``. Arrays may be null or short."""
    keep = [c for c in rows.columns if c not in ("lots", "values", "_lot", *arrays)]
    cells = F.arrays_zip("lots", "values", *arrays)
    flat = rows.withColumns({a: F.coalesce(a, F.array()) for a in arrays}).select(*keep, F.inline(cells))
    return flat.withColumnsRenamed({"lots": "lot", "values": "value"})


def with_lags(series: DataFrame, steps: list[int], seen_in: int | None = None, at: DataFrame | None = None) -> DataFrame:
    """One row per snapshot and lot with ``_l<k>``, the value ``k`` snapshots back.
    ``seen_in`` leaves out lots that are ``listed`` in none of so many newest snapshots.
    ``at`` (feed, snapshot_id and other columns) chooses snapshots: they are marked before the
    windows, so that rows with many lags are never shuffled to meet it."""
    rows = positioned(series if at is None else _marked(series, at), max(*steps, (seen_in or 1) - 1))
    lags = [_lag("values", k).alias(f"_l{k}") for k in steps]
    if seen_in is None:
        return by_lot(with_lots(_marked_rows(rows.select("*", *lags).where("_own"), at), series), [f"_l{k}" for k in steps])
    # Snapshots of a feed mostly list the same lots, so the set is small.
    lists = F.collect_set("listed").over(block_window().rowsBetween(1 - seen_in, 0)).alias("_lists")
    rows = rows.select("*", *lags, lists).where("_own")
    seen = F.transform("values", lambda _value, i: F.exists("_lists", lambda listed: F.get(listed, i)))
    rows = rows.withColumn("_seen", seen).drop("listed", "_lists")
    return by_lot(with_lots(_marked_rows(rows, at), series), [*[f"_l{k}" for k in steps], "_seen"]).where("_seen").drop("_seen")


def _marked(series: DataFrame, at: DataFrame) -> DataFrame:
    """``series`` with ``_at``, a list of the rows of ``at`` that belong to a snapshot, or null."""
    rest = [c for c in at.columns if c not in ("feed", "snapshot_id")]
    rows = F.collect_list(F.struct(*rest, F.lit(True).alias("_chosen"))).alias("_at")
    return series.join(at.groupBy("feed", "snapshot_id").agg(rows), ["feed", "snapshot_id"], "left")


def _marked_rows(rows: DataFrame, at: DataFrame | None) -> DataFrame:
    """The marked ones of ``rows``, each beside its rows of ``at``."""
    return rows if at is None else rows.select(*[c for c in rows.columns if c != "_at"], F.inline("_at")).drop("_chosen")


def _chosen(rows: DataFrame, at: DataFrame | None) -> DataFrame:
    return rows if at is None else rows.join(at, ["feed", "snapshot_id"])


def _lag(c: str, k: int) -> Column:
    return F.lag(c, k).over(block_window())


def _lag_columns(value_cols: dict[int, Column]) -> list[Column]:
    """current_capacity, lag_* with fallback to the next shorter lag, and deltas, from
    columns holding the value k snapshots back."""
    cur = F.coalesce(value_cols[0], F.lit(0.0))
    out = [cur.alias("current_capacity")]
    chain = [cur]
    lags = {}
    for name, k in LAG_STEPS.items():
        chain = [value_cols[k]] + chain
        lags[name] = F.coalesce(*chain)
        out.append(lags[name].alias(name))
    for name in DELTA_LAGS:
        out.append((cur - lags[name]).alias("delta_" + name.split("_")[1]))
    return out


def lag_state(series: DataFrame, seen_in: int | None = None, at: DataFrame | None = None) -> DataFrame:
    """current_capacity (0.0 if null), lag_5..lag_120 at 1, 3, 6, 12, 18, 24 snapshots back
    with fallback to the next shorter lag, and deltas (no delta_90)."""
    steps = sorted(set(LAG_STEPS.values()))
    p = with_lags(series, steps, seen_in, at)
    cols = {0: F.col("value"), **{k: F.col(f"_l{k}") for k in steps}}
    return p.select(*[c for c in p.columns if not c.startswith("_l")], *_lag_columns(cols))


def history_state(series: DataFrame, with_ema: bool = True, seen_in: int | None = None, at: DataFrame | None = None) -> DataFrame:
    """Lag state and (optionally) both EMAs from one positioned pass over the series, with
    ``seen_in`` only of lots listed in so many newest snapshots, and with ``at`` only at its
    snapshots, beside its columns."""
    if not with_ema:
        return lag_state(series, seen_in, at)
    p = _filled_history(series, keep_raw=True, seen_in=seen_in, at=at)
    cols = {k: F.col(f"_l{k}") for k in range(HISTORY_ROWS)}
    out = p.select("*", *_lag_columns(cols), *[_ema_chain(a).alias(n) for n, a in EMA_ALPHAS.items()])
    return _drop_filled(out.drop(*[f"_l{k}" for k in range(HISTORY_ROWS)]))


LAG_STATE_COLUMNS = [
    "current_capacity",
    *LAG_STEPS,
    "delta_5",
    "delta_15",
    "delta_30",
    "delta_60",
    "delta_120",
]


def _filled_history(series: DataFrame, keep_raw: bool = False, seen_in: int | None = None, at: DataFrame | None = None) -> DataFrame:
    """Positioned rows with ``_f0`` .. ``_f24``: the reading 0..24 snapshots back, a null
    taking the next newer filled value and a null at the row itself 0.0, and ``_n`` =
    min(25, rows so far). Plain column expressions over offset lags, so the whole chain
    stays inside generated code."""
    p = with_lags(series, list(range(1, HISTORY_ROWS)), seen_in, at).withColumn("_l0", F.col("value"))
    # f_k = first non-null of l_k, l_(k-1), ..., l_0, else 0.0: a flat coalesce per k.
    filled = [F.coalesce(*[F.col(f"_l{j}") for j in range(k, -1, -1)], F.lit(0.0)).alias(f"_f{k}") for k in range(HISTORY_ROWS)]
    n = F.least(F.col("_pos"), F.lit(HISTORY_ROWS)).cast("int").alias("_n")
    keep = p.columns if keep_raw else [c for c in p.columns if not c.startswith("_l")]
    return p.select(*keep, *filled, n)


def _drop_filled(df: DataFrame) -> DataFrame:
    return df.drop(*[f"_f{k}" for k in range(HISTORY_ROWS)], "_n")


def fill_history(series: DataFrame) -> DataFrame:
    """``history``: this row and up to 24 earlier ones, gaps filled from the next newer
    reading, oldest first (length min(25, rows so far))."""
    p = _filled_history(series)
    oldest_first = F.array(*[F.col(f"_f{k}") for k in range(HISTORY_ROWS - 1, -1, -1)])
    p = p.withColumn("history", F.slice(oldest_first, F.lit(HISTORY_ROWS) - F.col("_n") + 1, F.col("_n")))
    return _drop_filled(p)


def _ema_chain(alpha: float) -> Column:
    """e_1 = oldest filled value, e_i = a x_i + (1 - a) e_(i-1), ending at the row.

    Unrolled: e = sum over k < n-1 of a (1-a)^k f_k, plus (1-a)^(n-1) f_(n-1), with f_k
    the filled value k snapshots back and n the history length. A flat weighted sum
    keeps the generated code small."""
    terms = []
    for k in range(HISTORY_ROWS):
        w = F.when(F.col("_n") > k + 1, F.lit(alpha * (1 - alpha) ** k)).when(
            F.col("_n") == k + 1, F.lit((1 - alpha) ** k)
        ).otherwise(F.lit(0.0))
        terms.append(F.col(f"_f{k}") * w)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def bounded_ema(series: DataFrame) -> DataFrame:
    p = _filled_history(series)
    p = p.select("*", *[_ema_chain(a).alias(n) for n, a in EMA_ALPHAS.items()])
    return _drop_filled(p)


def short_lags(series: DataFrame) -> DataFrame:
    """now and lag_5/10/15 at 1-3 snapshots back with fallbacks, delta_5, and a column
    prefix with spaces and slashes of the lot key turned into underscores."""
    p = with_lags(series, [1, 2, 3])
    now = F.coalesce(F.col("value"), F.lit(0.0))
    lag_5 = F.coalesce(F.col("_l1"), now)
    return p.select(
        *[c for c in p.columns if not c.startswith("_l")],
        now.alias("now"),
        lag_5.alias("lag_5"),
        F.coalesce(F.col("_l2"), F.col("_l1"), now).alias("lag_10"),
        F.coalesce(F.col("_l3"), F.col("_l2"), F.col("_l1"), now).alias("lag_15"),
        (now - lag_5).alias("delta_5"),
        F.translate(F.col("lot"), " /", "__").alias("prefix"),
    )


def strided_lags(series: DataFrame, stride: int = 3, count: int = 4, default: float = 0.5, at: DataFrame | None = None) -> DataFrame:
    """``lags``: values 0, 3, 6, 9 snapshots back, nulls removed. When none remain, the
    newest non-null value of the series up to this row, else ``default``. With ``at`` only at
    its snapshots, beside its columns.

    The newest non-null value can lie any distance back. Only the last readings before gaps
    can be it, so a second pass looks at those and at the rows that need one. It carries them
    across blocks through a small per-block table instead of an unbounded window."""
    steps = list(range(stride, stride * count, stride))
    names = [f"_l{k}" for k in steps]
    rows = positioned(series, max(steps))
    rows = rows.select("*", *[_lag("values", k).alias(f"_l{k}") for k in steps], F.lead("values").over(block_window()).alias("_newer")).where("_own")
    near = by_lot(with_lots(_chosen(rows.drop("_newer"), at), series), names).withColumn("lags", F.array_compact(F.array("value", *names))).drop(*names)

    empty = F.coalesce("value", *names).isNull()
    p = by_lot(with_lots(rows, series), [*names, "_newer"]).where(empty | (F.col("value").isNotNull() & F.col("_newer").isNull()))
    lots = ["feed", "lot", "_blk"]
    running = Window.partitionBy(*lots).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    # Newest non-null value of each earlier block, carried forward over blocks.
    per_block = p.groupBy(*lots).agg(F.max_by(F.col("value"), F.when(F.col("value").isNotNull(), F.col("_pos"))).alias("_blk_last"))
    earlier = Window.partitionBy("feed", "lot").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.last("_blk_last", ignorenulls=True).over(earlier)).where("_carry IS NOT NULL").drop("_blk_last")
    p = p.withColumn("_last_here", F.last("value", ignorenulls=True).over(running)).where(empty).drop(*names, "_newer")
    far = _chosen(p.join(F.broadcast(carry), lots, "left"), at)
    far = far.withColumn("lags", F.array(F.coalesce("_last_here", "_carry", F.lit(default)))).drop("_last_here", "_carry")
    return near.where(F.size("lags") > 0).unionByName(far)
