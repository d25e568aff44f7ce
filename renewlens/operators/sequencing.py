"""Skew-safe ordering of rows within groups.

Every renewal measure starts by ordering a member's terms and reading, for each term, its
position, the size of its group and a value of the following term. A plain window
partitioned by member does this in one task per member, so one very large member (a house
account, or all rows without an id) would put a large share of the table into one task.

``sequence_within_groups`` keeps the plain window for ordinary members and splits the
members whose row count exceeds a threshold ("hot" members) into buckets that are
contiguous ranges of the sort order: the day of the order date and a block of the tie-break
id. A bucket holds at most ``2 ** block_bits`` rows. A second, much smaller window over the
bucket summaries of hot members supplies each bucket's offset, its group total and the
carried value of the next bucket's first row. The result equals the plain window exactly.

The hot members are found with a partial aggregate and travel inside the plan as an ``IN``
set. That list is short without being cut: where very many members exceed the threshold, it
rises to an even share of all rows (one in ``max_hot_keys``), which fewer than ``max_hot_keys``
members can exceed. A member below an even share is no larger than an ordinary task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS, SIZE, NEXT = "_seq_pos", "_seq_size", "_seq_next"
_GK, _GN, _BD, _BB = "_seq_gk", "_seq_gnull", "_seq_bday", "_seq_bblk"
_NULL_DAY = "9999-12-31"

DEFAULT_HOT_THRESHOLD = 50_000
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_BLOCK_BITS = 20


@dataclass(frozen=True)
class HotKeys:
    """Group keys whose row count exceeds a threshold; ``null_hot`` marks the null group."""

    keys: tuple[str, ...] = field(default_factory=tuple)
    null_hot: bool = False

    @property
    def empty(self) -> bool:
        return not self.keys and not self.null_hot


def find_hot_keys(
    df: DataFrame,
    key: str,
    threshold: int = DEFAULT_HOT_THRESHOLD,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> HotKeys:
    """Groups of ``df`` by ``key`` with more than ``threshold`` rows.

    If there are more than ``max_keys`` of them, those with more than an even share of all rows.
    """
    counts = df.groupBy(key).count()
    rows = counts.filter(F.col("count") > threshold).limit(max_keys + 1).collect()
    if len(rows) > max_keys:
        rows = counts.filter(F.col("count") > uneven_size(df, threshold, max_keys)).collect()
    keys = tuple(sorted(str(r[key]) for r in rows if r[key] is not None))
    return HotKeys(keys=keys, null_hot=any(r[key] is None for r in rows))


def uneven_size(
    df: DataFrame, threshold: int = DEFAULT_HOT_THRESHOLD, max_keys: int = DEFAULT_MAX_HOT_KEYS
) -> int:
    """The row count, ``threshold`` at least, that fewer than ``max_keys`` groups can exceed."""
    return max(threshold, df.count() // max_keys)


def _is_hot(key: Column, hot: HotKeys) -> Column:
    cond = F.lit(False)
    if hot.keys:
        cond = F.coalesce(key.isin(list(hot.keys)), F.lit(False))
    if hot.null_hot:
        cond = cond | key.isNull()
    return cond


def sequence_within_groups(
    df: DataFrame,
    key: str,
    order_col: str,
    tie_col: str,
    carry_col: str,
    hot: HotKeys | None = None,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add ``_seq_pos``, ``_seq_size`` and ``_seq_next`` to ``df``.

    Groups are the values of ``key`` (nulls form one group). Within a group rows are ordered
    by the date column ``order_col`` ascending with nulls last, then by the unique long
    ``tie_col``. ``_seq_pos`` is the 1-based position, ``_seq_size`` the group's row count
    and ``_seq_next`` the ``carry_col`` value of the following row (null for the last row).
    """
    if hot is None:
        hot = find_hot_keys(df, key, hot_threshold, max_hot_keys)

    k = F.col(key)
    base = df.withColumns({_GK: F.coalesce(k, F.lit("")), _GN: k.isNull()})
    order = [F.asc_nulls_last(order_col), F.asc(tie_col)]

    if hot.empty:
        w = Window.partitionBy(_GK, _GN).orderBy(*order)
        wg = Window.partitionBy(_GK, _GN)
        return base.withColumns(
            {
                POS: F.row_number().over(w).cast("long"),
                NEXT: F.lead(carry_col).over(w),
                SIZE: F.count(F.lit(1)).over(wg),
            }
        ).drop(_GK, _GN)

    is_hot = _is_hot(k, hot)
    day = F.datediff(F.coalesce(F.col(order_col), F.lit(_NULL_DAY).cast("date")), F.lit("1970-01-01"))
    bucketed = base.withColumns(
        {
            _BD: F.when(is_hot, day),
            _BB: F.when(is_hot, F.shiftright(F.col(tie_col).cast("long"), block_bits)),
        }
    )
    parts = [_GK, _GN, _BD, _BB]
    w = Window.partitionBy(*parts).orderBy(*order)
    wg = Window.partitionBy(*parts)
    local = bucketed.withColumns(
        {
            "_seq_lpos": F.row_number().over(w).cast("long"),
            "_seq_lnext": F.lead(carry_col).over(w),
            "_seq_lsize": F.count(F.lit(1)).over(wg),
        }
    )

    # One row per bucket of a hot member; within a bucket the order date is constant, so
    # the first row is the one with the lowest tie-break id.
    w2 = Window.partitionBy(_GK, _GN).orderBy(_BD, _BB)
    buckets = (
        bucketed.filter(F.col(_BD).isNotNull())
        .groupBy(*parts)
        .agg(
            F.count(F.lit(1)).alias("_seq_bsize"),
            F.min_by(F.col(carry_col), F.col(tie_col)).alias("_seq_bfirst"),
        )
        .select(
            *parts,
            F.coalesce(
                F.sum("_seq_bsize").over(w2.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_seq_boff"),
            F.lead("_seq_bfirst").over(w2).alias("_seq_bnext"),
            F.sum("_seq_bsize").over(Window.partitionBy(_GK, _GN)).alias("_seq_btot"),
        )
    )
    joined = local.join(buckets, on=parts, how="left")
    return joined.withColumns(
        {
            POS: (F.col("_seq_lpos") + F.coalesce(F.col("_seq_boff"), F.lit(0))).cast("long"),
            SIZE: F.coalesce(F.col("_seq_btot"), F.col("_seq_lsize")).cast("long"),
            NEXT: F.when(F.col("_seq_lpos") < F.col("_seq_lsize"), F.col("_seq_lnext")).otherwise(
                F.col("_seq_bnext")
            ),
        }
    ).drop(*parts, "_seq_lpos", "_seq_lnext", "_seq_lsize", "_seq_boff", "_seq_bnext", "_seq_btot")
