"""Join and ranking helpers that keep the physical plan scale-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

# Largest lookup, in rows, that is broadcast to every executor. Lookups carry
# at most a few short columns (names are cut to at most 500 characters), so
# this keeps a broadcast well below a few hundred megabytes.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unchanged, so Catalyst plans a shuffle join and adaptive
    execution may still switch to a broadcast once it has measured the side.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_key_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, made_of: DataFrame | None = None) -> DataFrame:
    """``df``, unique on its key, made ready to join a table in which a few keys hold many rows.

    Broadcast if it has at most ``max_rows`` rows, or if ``made_of`` has: the rows that
    were gathered into those of ``df``. Otherwise it is checkpointed:
    windows and aggregates then lie before the join, which gets a bare shuffle
    on either side, and adaptive execution can split the hot keys.
    """
    counted = df if made_of is None else made_of
    if counted.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fail_on_key_violation(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Raise at run time if a key column is NULL or a key value repeats.

    The count runs as a window over the key, which shares the shuffle with a
    following join or write on the same key instead of adding a separate job.
    """
    w = Window.partitionBy(*keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    message = F.lit(f"{table}: key ({', '.join(keys)}) is NULL or repeated")
    # Used as a filter that always holds, so column pruning cannot drop it.
    checked = df.withColumn(
        "_key_check",
        F.when(null_key | (F.count(F.lit(1)).over(w) > 1), F.raise_error(message)),
    )
    return checked.where(F.col("_key_check").isNull()).drop("_key_check")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group, ties already broken by ``order``.

    ``row_number() <= k`` lets Catalyst insert a partial window-group limit
    before the shuffle, so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
