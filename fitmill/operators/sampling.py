"""Reproducible splits, folds and mini-batches.

Randomness comes from a seeded hash of each row's key. Unlike `randomSplit`, the result is
deterministic across task retries, reruns and changes in partitioning.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fitmill.operators.frames import with_columns_once
from fitmill.operators.ranking import values_at_ranks, with_row_index
from fitmill.workspace import cached

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Holdout:
    """The fraction of rows to hold out for testing, and the seed used to select them."""

    test_share: float = 0.2
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 <= self.test_share <= 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )


def _hash_keys(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniform 64-bit hash of the key. Distinct values of one bigint key never collide."""
    return xxhash64(lit(seed), *key_cols)


def random_split(
    df: DataFrame, key_cols: Sequence[str], holdout: Holdout = Holdout()
) -> DataFrame:
    """Add a random `held_out` flag. Rows with the same key are assigned to the same split."""
    uniform = shiftrightunsigned(_hash_keys(key_cols, holdout.seed), 11) / float(2**53)
    return df.withColumn("held_out", uniform < holdout.test_share)


def _assign_stratified_buckets(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int,
    get_cut_ranks: Callable[[dict[int, int]], dict[int, list[int]]],
) -> Column:
    """Return a zero-based bucket index that splits each class, in hash order, at the given ranks.

    Only the hash values at the bucket boundaries are looked up, so the rows are not shuffled.
    """
    cut_ranks: dict[int, list[int]] = {}

    def get_ranks(class_counts: dict[int, int]) -> dict[int, list[int]]:
        cut_ranks.update(get_cut_ranks(class_counts))
        return {
            label: [rank for rank in ranks if rank]
            for label, ranks in cut_ranks.items()
        }

    key_hash = _hash_keys([key_col], seed)
    hashes_df = df.select(
        col(label_col).cast("int").alias("series"), key_hash.alias("value")
    )
    with cached(hashes_df):
        bounds_by_class = values_at_ranks(hashes_df, get_ranks)
    bucket = lit(0)
    for label, bounds in bounds_by_class.items():
        n_empty_buckets = lit(cut_ranks[label].count(0))
        class_bucket = sum(
            ((key_hash > bound).cast("int") for bound in bounds), n_empty_buckets
        )
        bucket = when(col(label_col) == label, class_bucket).otherwise(bucket)
    return bucket


def allocate_class_quotas(
    class_counts: dict[int, int], fraction: float
) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, to classes by the largest remainder method."""
    total = sum(class_counts.values())
    target = math.ceil(Fraction(str(fraction)) * total)
    quotas = {label: target * count // total for label, count in class_counts.items()}
    by_remainder = sorted(
        class_counts, key=lambda label: (-(target * class_counts[label] % total), label)
    )
    for label in by_remainder[: target - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, key_col: str, label_col: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Flag an exact fraction of rows as `held_out`, keeping class proportions to within one row.

    `key_col` must be unique, and `label_col` must be a non-null class index.
    """

    def get_cut_ranks(class_counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            label: [quota]
            for label, quota in allocate_class_quotas(
                class_counts, holdout.test_share
            ).items()
        }

    return df.withColumn(
        "held_out",
        _assign_stratified_buckets(df, key_col, label_col, holdout.seed, get_cut_ranks)
        == 0,
    )


def stratified_folds(
    df: DataFrame,
    key_col: str,
    label_col: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based `fold` such that the fold sizes of each class differ by at most one."""

    def get_cut_ranks(class_counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            label: [count * fold // n_folds for fold in range(1, n_folds)]
            for label, count in class_counts.items()
        }

    return df.withColumn(
        "fold", _assign_stratified_buckets(df, key_col, label_col, seed, get_cut_ranks)
    )


def _permute_positions(df: DataFrame, n_positions: int, seed: int) -> DataFrame:
    """Map `position`, in [0, `n_positions`), through a different random permutation per `epoch`.

    The positions are laid out as a square grid whose last row may be incomplete. Hash-based cyclic
    shifts are applied to the whole sequence, then alternately to each grid row and column, as in a
    Feistel cipher.
    """
    width = math.isqrt(n_positions) + 1
    n_full_rows, remainder = divmod(n_positions, width)
    row_length = f"if(line < {n_full_rows}, {width}, {remainder})"
    column_length = f"({n_full_rows} + int(place < {remainder}))"

    def rotate(value: str, length: str | int, salt: str) -> Column:
        return expr(
            f"({value} + pmod(xxhash64({seed}, epoch, {salt}), {length})) % {length}"
        )

    grid_df = df.withColumn(
        "position", rotate("position", max(n_positions, 1), "0")
    ).selectExpr("*", f"position div {width} AS line", f"position % {width} AS place")
    for round_no in (1, 2):
        grid_df = grid_df.withColumn(
            "place", rotate("place", row_length, f"{round_no}, line")
        )
        grid_df = grid_df.withColumn(
            "line", rotate("line", column_length, f"{-round_no}, place")
        )
    return grid_df.withColumn("position", expr(f"line * {width} + place")).drop(
        "line", "place"
    )


def assign_minibatches(
    df: DataFrame,
    key_col: str,
    epochs: int = 10,
    batch_size: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one (epoch, key, batch_no) row per epoch and unique key.

    Only the last batch of an epoch can be smaller than `batch_size`.

    The keys are sorted into a random order once. Each epoch then permutes their positions
    arithmetically, so additional epochs shuffle no extra data.
    """
    indexed_df = with_row_index(
        df.select(key_col), [_hash_keys([key_col], seed), col(key_col)], "position"
    )
    epochs_df = indexed_df.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    permuted_df = _permute_positions(epochs_df, indexed_df.count(), seed)
    batched_df = with_columns_once(
        permuted_df, {"batch_no": expr(f"position div {batch_size}")}
    )
    return batched_df.select("epoch", key_col, "batch_no")
