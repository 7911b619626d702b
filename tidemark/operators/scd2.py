"""Type 2 slowly changing dimension merge and its step views.

A history table holds one row per version of a business key with the half-open validity
interval ``[start_date__, end_date__)``; open versions end on ``9999-12-31``. A daily batch
is merged into the *current slice* (the open rows):

=================  ==========  ===============================  ================================
Open row for key   Batch row   Condition                        Output
=================  ==========  ===============================  ================================
yes                no                                           stored row untouched
no                 yes         not a delete                     batch row ``[R, OPEN)``
yes                yes         values match, not a delete       stored row untouched
yes                yes         values differ, not a delete      stored ``[start, R)`` + batch row
yes                yes         delete                           stored ``[start, R)``
no                 yes         delete                           nothing
=================  ==========  ===============================  ================================

Absence is not deletion; only an exact delete marker deletes; NULL equals NULL when values
are compared. A batch is first *validated*: rows with a NULL key are rejected, exact copies
collapse to one row, and a key sent with two different rows on one day is rejected whole.

Plan shape. The batch is deduplicated with a map-side combining aggregate, then checked per
key with a window on the same hash partitioning; both shuffles are over the batch only.
The merge then takes one of two shapes (see :func:`merge`): for a batch under a checked row
count, the batch is broadcast and the open slice is only scanned; otherwise open rows and
batch rows are shuffled once by key and windows classify them. Nothing is collected to the
driver and no Python runs in the plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    END_COL,
    OPEN_END,
    START_COL,
    SUFFIX,
    all_equal_null_safe,
    as_date,
    is_marker,
)

DELETE_MARKER = "d"
_SENT = "_sent__"
_DELETE = "_delete__"
_VARIANTS = "_variants__"

# Change classes reported per key by the audit view.
CHANGES = ("carried", "unchanged", "changed", "deleted", "new", "ignored_delete")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _any_null(keys: Sequence[str]) -> Column:
    out = F.col(keys[0]).isNull()
    for k in keys[1:]:
        out = out | F.col(k).isNull()
    return out


def _no_null(keys: Sequence[str]) -> Column:
    return ~_any_null(keys)


# --------------------------------------------------------------------------- current slice


def current_rows(history: DataFrame) -> DataFrame:
    """The open versions: a filter on the partition column, so only that partition is read."""
    return history.where(F.col(END_COL) == F.lit(OPEN_END))


# --------------------------------------------------------------------------- batch checks


def batch_variants(
    batch: DataFrame,
    key: str | Sequence[str],
    values: Sequence[str],
    flag_col: str | None = "flag",
    by: Sequence[str] = (),
) -> DataFrame:
    """Distinct delivered rows per key (and ``by`` columns), each with its variant count.

    Rows with a NULL key are left out. ``_variants__`` is the number of distinct rows
    (in ``values`` and the flag; NULL equal to NULL) sent for that key.
    """
    keys = list(by) + _keys(key)
    cols = keys + list(values) + ([flag_col] if flag_col else [])
    distinct = batch.where(_no_null(_keys(key))).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies__"))
    w = Window.partitionBy(*keys)
    return distinct.withColumn(_VARIANTS, F.count(F.lit(1)).over(w)).drop("_copies__")


def valid_batch(
    batch: DataFrame,
    key: str | Sequence[str],
    values: Sequence[str],
    flag_col: str | None = "flag",
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per key (and ``by`` columns) that can be merged: exact copies collapsed,
    keys sent with conflicting rows left out. Columns: ``by``, key, values, flag."""
    keys = list(by) + _keys(key)
    cols = keys + list(values) + ([flag_col] if flag_col else [])
    return batch_variants(batch, key, values, flag_col, by).where(F.col(_VARIANTS) == 1).select(*cols)


def rejected_rows(
    batch: DataFrame,
    key: str | Sequence[str],
    values: Sequence[str],
    flag_col: str | None = "flag",
    by: Sequence[str] = (),
) -> DataFrame:
    """Delivered rows that cannot be merged, each with a ``reason``.

    ``null_key`` for a NULL key; ``conflicting_repeat`` when the key was sent with two or
    more distinct rows (NULL equal to NULL, text compared exactly) within the ``by`` group.
    Every offending input row is returned, repeated rows included.
    """
    keys = list(by) + _keys(key)
    conflicts = (
        batch_variants(batch, key, values, flag_col, by).where(F.col(_VARIANTS) > 1).select(*keys).distinct()
    )
    null_keys = batch.where(_any_null(_keys(key))).withColumn("reason", F.lit("null_key"))
    repeats = batch.join(conflicts, on=keys, how="left_semi").withColumn("reason", F.lit("conflicting_repeat"))
    return null_keys.unionByName(repeats)


# --------------------------------------------------------------------------- merge


def _batch_side(batch: DataFrame, keys: Sequence[str], values: Sequence[str], flag_col: str | None, delete_value: str):
    delete = is_marker(F.col(flag_col), delete_value) if flag_col else F.lit(False)
    return batch.select(
        *keys,
        *[F.col(c).alias(c + SUFFIX) for c in values],
        delete.alias(_DELETE),
        F.lit(True).alias(_SENT),
    )


def _same_values(values: Sequence[str]) -> Column:
    return all_equal_null_safe((F.col(c), F.col(c + SUFFIX)) for c in values)


def _aligned(current: DataFrame, batch: DataFrame, keys, values, flag_col, delete_value) -> DataFrame:
    """Every current row with the batch row of its key (if any); NULL keys never match."""
    return current.join(_batch_side(batch, keys, values, flag_col, delete_value), on=list(keys), how="left")


def _matches(values: Sequence[str]) -> Column:
    return F.col(_SENT).isNotNull() & ~F.col(_DELETE) & _same_values(values)


# Batches whose measured size is at most this many bytes are broadcast to the open slice,
# which is then scanned but never shuffled; larger batches take the single-shuffle plan.
BROADCAST_BYTES = 64 * 1024 * 1024
# In the single-shuffle plan, a key with more open rows than this is "hot": its rows skip
# the shuffle and are merged against the broadcast batch rows of the hot keys. There are at
# most (open rows / HOT_KEY_ROWS) hot keys, which bounds what is broadcast.
HOT_KEY_ROWS = 1_000_000


def size_metrics(batch: DataFrame) -> list[Column]:
    """Aggregates that measure a batch: its rows ``n`` and the text length ``b`` of all
    its values. Usable with ``agg`` or with ``observe`` while the batch is written."""
    per_row = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in batch.columns)
    return [F.count(F.lit(1)).alias("n"), F.sum(per_row).alias("b")]


def size_from_metrics(metrics, n_columns: int) -> int:
    """Bytes estimated from :func:`size_metrics`: text plus a fixed cost per row and value."""
    rows, text = int(metrics["n"] or 0), int(metrics["b"] or 0)
    return text + rows * (16 + 8 * n_columns)


def batch_bytes(batch: DataFrame) -> int:
    """Measured size of a batch, from one aggregate over the batch (the small side only)."""
    return size_from_metrics(batch.agg(*size_metrics(batch)).first(), len(batch.columns))


def merge(
    current: DataFrame,
    batch: DataFrame,
    key: str | Sequence[str],
    run_date: str | dt.date,
    values: Sequence[str] | None = None,
    flag_col: str | None = "flag",
    delete_value: str = DELETE_MARKER,
    strategy: str = "auto",
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_key_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Merge a *valid* batch into the current slice; returns the new current-slice rows
    (those still open and those closed on ``run_date``), in ``current``'s column order.

    With ``flag_col=None`` no row is a delete (upsert merge). ``values`` defaults to every
    current column other than the key and validity columns.

    ``strategy`` picks the physical shape:

    * ``"broadcast"``: the batch is broadcast to a left join with the open slice and to a
      join that finds keys sent with unchanged values; the open slice is scanned twice and
      never shuffled. Right for daily deltas.
    * ``"shuffle"``: open rows and batch rows are unioned and shuffled once by key; windows
      over each key decide what every row becomes. Right for batches too big to broadcast.
      Keys with more than ``hot_key_rows`` open rows (found from a seeded sample, see
      :func:`hot_keys`) are split off and merged the broadcast way, so no task receives a
      hot key's rows; ``None`` turns the split off.
    * ``"auto"`` (default): measures the batch (:func:`batch_bytes`, an action on the
      small side only) and broadcasts it when it is at most ``broadcast_bytes``.
    """
    keys = _keys(key)
    values = list(values) if values is not None else [c for c in current.columns if c not in (*keys, START_COL, END_COL)]
    if strategy == "auto":
        strategy = "broadcast" if batch_bytes(batch) <= broadcast_bytes else "shuffle"
    if strategy == "shuffle":
        if hot_key_rows is None:
            return _merge_by_window(current, batch, keys, run_date, values, flag_col, delete_value)
        hot = F.broadcast(hot_keys(current, keys, hot_key_rows))
        cold = _merge_by_window(
            current.join(hot, on=keys, how="left_anti"),
            batch.join(hot, on=keys, how="left_anti"),
            keys, run_date, values, flag_col, delete_value,
        )
        heavy = _merge_by_broadcast(
            current.join(hot, on=keys, how="left_semi"),
            batch.join(hot, on=keys, how="left_semi"),
            keys, run_date, values, flag_col, delete_value,
        )
        return cold.unionByName(heavy)
    if strategy != "broadcast":
        raise ValueError(f"unknown merge strategy {strategy!r}")
    return _merge_by_broadcast(current, batch, keys, run_date, values, flag_col, delete_value)


def hot_keys(current: DataFrame, keys: Sequence[str], hot_key_rows: int, seed: int = 17) -> DataFrame:
    """Keys that hold about ``hot_key_rows`` open rows or more, from a seeded sample.

    The sample keeps about 100 rows per hot key, so the keys found number at most about
    (open rows / hot_key_rows). A key found or missed here only changes how it is merged,
    never the result, because each key goes wholly to one of the two merge shapes.
    """
    fraction = 1.0 if hot_key_rows <= 100 else 100.0 / hot_key_rows
    threshold = hot_key_rows if fraction >= 1.0 else 0.5 * hot_key_rows * fraction
    sampled = current.where(_no_null(keys)).select(*keys)
    if fraction < 1.0:
        sampled = sampled.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows__"))
    return counts.where(F.col("_rows__") > F.lit(threshold)).select(*keys)


def _merge_by_broadcast(current, batch, keys, run_date, values, flag_col, delete_value) -> DataFrame:
    """The merge with the batch broadcast: the open slice is scanned, never shuffled."""
    small = F.broadcast(batch)
    r = F.lit(as_date(run_date))
    aligned = _aligned(current, small, keys, values, flag_col, delete_value)
    keep = F.col(_SENT).isNull() | (~F.col(_DELETE) & _same_values(values))
    stored = aligned.select(
        *[F.when(keep, F.col(END_COL)).otherwise(r).alias(END_COL) if c == END_COL else F.col(c) for c in current.columns]
    )
    return stored.unionByName(new_versions(current, small, keys, run_date, values, flag_col, delete_value, aligned))


_FROM_BATCH = "_from_batch__"
_SENT_ROW = "_sent_row__"
_MATCHED = "_matched__"


def _merge_by_window(current, batch, keys, run_date, values, flag_col, delete_value) -> DataFrame:
    """The merge as one shuffle of open rows and batch rows by key.

    Open rows with a NULL key never match and pass through without the shuffle. Within a
    key, the batch row (there is at most one in a valid batch) is spread to every open row
    by a window; a second window over the same partitioning tells the batch row whether
    any open row holds its values.
    """
    r = F.lit(as_date(run_date))
    delete = is_marker(F.col(flag_col), delete_value) if flag_col else F.lit(False)
    unkeyed = current.where(_any_null(keys))
    stored = current.where(_no_null(keys)).select(
        *current.columns, F.lit(False).alias(_FROM_BATCH), F.lit(False).alias(_DELETE)
    )
    carried = [c for c in current.columns if c not in (START_COL, END_COL)]
    sent = batch.select(
        *[F.col(c) for c in carried],
        F.lit(None).cast("date").alias(START_COL),
        F.lit(None).cast("date").alias(END_COL),
        F.lit(True).alias(_FROM_BATCH),
        delete.alias(_DELETE),
    )
    rows = stored.unionByName(sent.select(*stored.columns))
    w = Window.partitionBy(*keys)
    batch_row = F.struct(*[F.col(c).alias(c) for c in values], F.col(_DELETE).alias(_DELETE))
    spread = rows.withColumn(_SENT_ROW, F.max(F.when(F.col(_FROM_BATCH), batch_row)).over(w))
    same = all_equal_null_safe((F.col(c), F.col(_SENT_ROW)[c]) for c in values)
    matched = (~F.col(_FROM_BATCH)) & F.col(_SENT_ROW).isNotNull() & ~F.col(_SENT_ROW)[_DELETE] & same
    flagged = spread.withColumn(_MATCHED, F.coalesce(matched, F.lit(False)))
    decided = flagged.withColumn("_any_match__", F.max(F.col(_MATCHED)).over(w))
    keep_open = F.col(_SENT_ROW).isNull() | F.col(_MATCHED)
    from_batch = F.col(_FROM_BATCH)
    # One projection emits both kinds of rows, so the shuffle above is planned once.
    wanted = decided.where(~from_batch | (~F.col(_DELETE) & ~F.col("_any_match__")))
    out = wanted.select(
        *[
            F.when(from_batch, r).otherwise(F.col(c)).alias(c)
            if c == START_COL
            else F.when(from_batch, F.lit(OPEN_END)).when(keep_open, F.col(c)).otherwise(r).alias(c)
            if c == END_COL
            else F.col(c)
            for c in current.columns
        ]
    )
    return unkeyed.unionByName(out)


def merge_cdc(
    current, batch, key, run_date, values=None, flag_col="flag", delete_value=DELETE_MARKER, strategy="auto"
) -> DataFrame:
    """Flagged merge: carried, unchanged, new, reopened, changed-closed and deleted-closed rows."""
    return merge(current, batch, key, run_date, values, flag_col, delete_value, strategy)


def merge_upsert(current, batch, key, run_date, values=None, strategy="auto") -> DataFrame:
    """Unflagged merge: every batch row is an insert or update; nothing is deleted."""
    return merge(current, batch, key, run_date, values, flag_col=None, strategy=strategy)


def new_versions(
    current: DataFrame,
    batch: DataFrame,
    key: str | Sequence[str],
    run_date: str | dt.date,
    values: Sequence[str] | None = None,
    flag_col: str | None = "flag",
    delete_value: str = DELETE_MARKER,
    aligned: DataFrame | None = None,
) -> DataFrame:
    """Batch rows that open a version on ``run_date``: not deletes, and no open row of the
    key holds the same values. Covers both new keys and changed keys."""
    keys = _keys(key)
    values = list(values) if values is not None else [c for c in current.columns if c not in (*keys, START_COL, END_COL)]
    if aligned is None:
        aligned = _aligned(current, batch, keys, values, flag_col, delete_value)
    # Keys with a matching open row, combined map-side: a key with many matching rows
    # reaches the anti join as one row per task, not as all of its rows.
    matched = aligned.where(_matches(values)).select(*keys).distinct()
    sent = batch.where(~is_marker(F.col(flag_col), delete_value)) if flag_col else batch
    opened = sent.join(matched, on=keys, how="left_anti")
    r = F.lit(as_date(run_date))
    return opened.select(
        *[r.alias(c) if c == START_COL else F.lit(OPEN_END).alias(c) if c == END_COL else F.col(c) for c in current.columns]
    )


# --------------------------------------------------------------------------- step views


def join_align_full_outer(current: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Current rows and batch rows lined up on the key, unmatched rows of both sides kept.
    Batch columns carry the ``__`` suffix.

    Built from a left join and the batch rows left over, which Spark can split when a key is
    hot (a full outer join it cannot). Rows with a NULL key match nothing and are not shuffled.
    """
    keys = _keys(key)
    right = batch.select(*[F.col(c).alias(c + SUFFIX) for c in batch.columns])
    cond = [F.col(k) == F.col(k + SUFFIX) for k in keys]
    keyed = current.where(_no_null(keys))
    lined_up = keyed.join(right, on=cond, how="left")
    left_over = right.join(keyed.select(*keys).distinct(), on=cond, how="left_anti")
    return lined_up.unionByName(current.where(_any_null(keys)), allowMissingColumns=True).unionByName(
        left_over, allowMissingColumns=True
    )


def matched_pairs(current: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Current rows joined with the batch row of the same non-NULL key, batch side suffixed."""
    keys = _keys(key)
    right = batch.select(*[F.col(c).alias(c + SUFFIX) for c in batch.columns])
    cond = [F.col(k) == F.col(k + SUFFIX) for k in keys]
    return current.join(right, on=cond, how="inner")


def rows_changed(current: DataFrame, batch: DataFrame, key, values: Sequence[str]) -> DataFrame:
    """Matched pairs in which any compared column differs, null-safely; the flag plays no part."""
    return matched_pairs(current, batch, key).where(~_same_values(values))


def rows_unchanged(current: DataFrame, batch: DataFrame, key, values: Sequence[str], flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """Matched pairs whose compared columns are all equal and whose flag is not a delete."""
    pairs = matched_pairs(current, batch, key).where(_same_values(values))
    if flag_col:
        pairs = pairs.where(~is_marker(F.col(flag_col + SUFFIX), delete_value))
    return pairs


def delete_keys(batch: DataFrame, key, flag_col: str = "flag", delete_value: str = DELETE_MARKER) -> DataFrame:
    """Distinct keys of batch rows whose flag is exactly the delete marker."""
    keys = _keys(key)
    return batch.where(is_marker(F.col(flag_col), delete_value)).select(*keys).distinct()


def carry_forward(current: DataFrame, batch: DataFrame, key) -> DataFrame:
    """Current rows whose key the batch does not mention (NULL keys included); they stay open."""
    keys = _keys(key)
    return current.join(batch.select(*keys), on=keys, how="left_anti")


def unchanged_current(current: DataFrame, batch: DataFrame, key, values, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """Current rows sent again with equal values and no delete; they stay open."""
    keys = _keys(key)
    aligned = _aligned(current, batch, keys, values, flag_col, delete_value)
    return aligned.where(_matches(values)).select(*current.columns)


def new_keys(current: DataFrame, batch: DataFrame, key, run_date, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """Non-delete batch rows for keys with no open version, opened on ``run_date``."""
    keys = _keys(key)
    sent = batch.where(~is_marker(F.col(flag_col), delete_value)) if flag_col else batch
    opened = sent.join(current.select(*keys), on=keys, how="left_anti")
    r = F.lit(as_date(run_date))
    return opened.select(
        *[r.alias(c) if c == START_COL else F.lit(OPEN_END).alias(c) if c == END_COL else F.col(c) for c in current.columns]
    )


def open_changed(current: DataFrame, batch: DataFrame, key, run_date, values, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """New side of changed keys: non-delete batch rows of keys that have open versions, none
    with equal values; valid from ``run_date``."""
    keys = _keys(key)
    known = batch.join(current.select(*keys), on=keys, how="left_semi")
    return new_versions(current, known, keys, run_date, values, flag_col, delete_value)


def close_changed(current: DataFrame, batch: DataFrame, key, run_date, values, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """Old side of changed keys: open rows whose key is sent (not deleted) with other values,
    ended on ``run_date``."""
    keys = _keys(key)
    aligned = _aligned(current, batch, keys, values, flag_col, delete_value)
    changed = aligned.where(F.col(_SENT).isNotNull() & ~F.col(_DELETE) & ~_same_values(values))
    r = F.lit(as_date(run_date))
    return changed.select(*[r.alias(c) if c == END_COL else F.col(c) for c in current.columns])


def close_deleted(current: DataFrame, batch: DataFrame, key, run_date, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """Open rows of keys flagged deleted, closed on ``run_date`` with their stored values."""
    keys = _keys(key)
    closed = current.join(delete_keys(batch, keys, flag_col, delete_value), on=keys, how="left_semi")
    r = F.lit(as_date(run_date))
    return closed.select(*[r.alias(c) if c == END_COL else F.col(c) for c in current.columns])


def merge_branches(current: DataFrame, batch: DataFrame, key, run_date, values, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """The rows of the flagged merge, each with the ``branch`` that it comes from.

    Stored rows are ``carried``, ``unchanged``, ``changed`` or ``deleted`` (the last two closed on
    ``run_date``); delivered rows are ``new`` or ``reopened``. One join of the open rows with the batch
    labels the stored rows, and one more tells which delivered keys are known or matched.
    """
    keys = _keys(key)
    r = F.lit(as_date(run_date))
    aligned = _aligned(current, batch, keys, values, flag_col, delete_value)
    branch = (
        F.when(F.col(_SENT).isNull(), "carried")
        .when(F.col(_DELETE), "deleted")
        .when(_same_values(values), "unchanged")
        .otherwise("changed")
    )
    labelled = aligned.withColumn("branch", branch)
    ended = F.when(F.col("branch").isin("changed", "deleted"), r).otherwise(F.col(END_COL))
    stored = labelled.select(*[ended.alias(c) if c == END_COL else F.col(c) for c in current.columns], "branch")

    # Open rows of a key combine before the shuffle, so one with very many reaches the join once.
    known = labelled.where(F.col(_SENT).isNotNull()).groupBy(*keys).agg(F.max(F.col("branch") == "unchanged").alias(_MATCHED))
    sent = batch.where(~is_marker(F.col(flag_col), delete_value)) if flag_col else batch
    opened = sent.join(known, on=keys, how="left").where(~F.coalesce(F.col(_MATCHED), F.lit(False)))
    opened = opened.select(
        *[r.alias(c) if c == START_COL else F.lit(OPEN_END).alias(c) if c == END_COL else F.col(c) for c in current.columns],
        F.when(F.col(_MATCHED).isNull(), "new").otherwise("reopened").alias("branch"),
    )
    return stored.unionByName(opened)


def merge_by_steps(current: DataFrame, batch: DataFrame, key, run_date, values, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """The flagged merge reassembled from its six branches; equal to :func:`merge_cdc`."""
    return merge_branches(current, batch, key, run_date, values, flag_col, delete_value).drop("branch")


# --------------------------------------------------------------------------- monitoring


def change_audit(current: DataFrame, batch: DataFrame, key, values, flag_col="flag", delete_value=DELETE_MARKER) -> DataFrame:
    """One row per key that is current or in the batch, with what the merge does to it."""
    keys = _keys(key)
    aligned = _aligned(current.where(_no_null(keys)), batch, keys, values, flag_col, delete_value)
    per_key = aligned.groupBy(*keys).agg(
        F.max(F.col(_SENT).isNotNull()).alias("sent"),
        F.max(F.coalesce(F.col(_DELETE), F.lit(False))).alias("deleted"),
        F.max(F.coalesce(_matches(values), F.lit(False))).alias("matched"),
    )
    known = per_key.select(
        *keys,
        F.when(~F.col("sent"), F.lit("carried"))
        .when(F.col("deleted"), F.lit("deleted"))
        .when(F.col("matched"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
        .alias("change"),
    )
    delete = is_marker(F.col(flag_col), delete_value) if flag_col else F.lit(False)
    unknown = batch.join(current.select(*keys), on=keys, how="left_anti").select(
        *keys, F.when(delete, F.lit("ignored_delete")).otherwise(F.lit("new")).alias("change")
    )
    return known.unionByName(unknown)


def merge_summary(audit: DataFrame, rejected: DataFrame) -> DataFrame:
    """Seven rows: keys per change class (zero when none) and the number of rejected rows.

    Both inputs are reduced by a single global aggregate over their union, then unpivoted.
    """
    labels = list(CHANGES) + ["rejected_rows"]
    events = audit.select("change").unionByName(rejected.select(F.lit("rejected_rows").alias("change")))
    counts = events.agg(*[F.count_if(F.col("change") == F.lit(c)).alias(c) for c in labels])
    stack = "stack({n}, {pairs}) as (change, n)".format(
        n=len(labels), pairs=", ".join(f"'{c}', `{c}`" for c in labels)
    )
    return counts.selectExpr(stack).select("change", F.col("n").cast("bigint").alias("n"))
