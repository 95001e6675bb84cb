"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimise the relative
entropy to a uniform base rate, subject to each source's token target and a cap on every rate. The
convex dual of that problem has one exponential tilt parameter per source, and gives

    rate = min(max_copies, base rate * exp(tilt * size)).

Newton's method solves for the tilts, with one aggregation per step covering all sources. Only
DataFrame functions are used, and only a few values per source are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import cycle
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fitmill.functions.sqltext import constant
from fitmill.llm.documents import Derivation, with_derived_columns, join_and_derive
from fitmill.operators.frames import collect_bounded
from fitmill.workspace import stage_and_release

type Weights = Callable[[list[str | None]], Sequence[float]]

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-6

_SOURCE_TYPE = (
    "struct<number: int, name: string, size: bigint, n_bins: int, target: double, tilt: double, "
    "cut: double>"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a weighted mix of sources.

    `weights` takes all source names, sorted by code point with null last, and returns their
    weights. The token budget, `rate` times the corpus size, is split by these weights. No document
    is sampled more than `max_copies` times; any resulting shortfall in a source is redistributed
    to the others by weight.
    """

    weights: Weights
    rate: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.rate <= self.max_copies:
            raise ValueError(
                f"rate must be above 0 and at most max_copies, not {self.rate}"
            )


def cyclic_weights(*weights: float) -> Weights:
    """Return a function that assigns `weights` to sources in round-robin order."""
    return lambda names: [weight for _, weight in zip(names, cycle(weights))]


@dataclass(frozen=True)
class _SourceState:
    """Per-source solver state: token target, tilt and its search bounds, and rounding cutoff."""

    number: int
    name: str | None
    size: int
    n_bins: int
    target: float
    tilt: float
    lowest: float
    highest: float
    cut: float = 0.0

    def after_newton_step(self, tokens: float, slope: float) -> Self:
        """Take a Newton step on log(tokens) = log(target), or bisect if it is out of bounds."""
        if abs(tokens - self.target) <= max(0.5, _RELATIVE_TOLERANCE * self.target):
            return self
        below_target = tokens < self.target
        lower, upper = (
            (self.tilt, self.highest) if below_target else (self.lowest, self.tilt)
        )
        tilt = math.inf
        if tokens and slope:
            tilt = self.tilt + math.log(self.target / tokens) * tokens / slope
        if not lower < tilt < upper:
            tilt = (lower + upper) / 2
        return replace(self, tilt=tilt, lowest=lower, highest=upper)


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate `total` by weight, limiting each share to its cap and redistributing the excess."""
    if len(weights) != len(caps) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("every source needs a finite weight that is not negative")
    shares = [0.0] * len(caps)
    remaining_weight = math.fsum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(
            float(caps[i]), total * weights[i] / max(remaining_weight, weights[i])
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def _init_sources(histogram: DataFrame, config: MixConfig) -> list[_SourceState]:
    totals = histogram.groupBy("source").agg(expr("sum(n * size)"), F.sum("n"))
    source_rows = sorted(
        collect_bounded(totals, "sources"), key=lambda row: (row[0] is None, row[0])
    )
    sizes = [size for _, size, _ in source_rows]
    weights = config.weights([name for name, _, _ in source_rows])
    targets = allocate_capped_shares(
        config.rate * sum(sizes), weights, [config.max_copies * n for n in sizes]
    )
    # At these bounds, even a one-token document has a rate of 0 or `max_copies`, respectively.
    min_tilt = -750.0
    max_tilt = math.log(config.max_copies / config.rate) + 1
    sources = []
    for index, ((name, size, n_documents), target) in enumerate(
        zip(source_rows, targets)
    ):
        tilt = {0: min_tilt, config.max_copies * size: max_tilt}.get(target, 0.0)
        n_bins = 1 << n_documents.bit_length() // 2
        sources.append(
            _SourceState(index, name, size, n_bins, target, tilt, min_tilt, max_tilt)
        )
    return sources


def _join_source_state(
    df: DataFrame, sources: Sequence[_SourceState], derive: Derivation
) -> DataFrame:
    state_df = df.sparkSession.sql("SELECT 0").select(
        inline(constant([asdict(source) for source in sources], _SOURCE_TYPE))
    )
    return join_and_derive(
        df,
        broadcast(state_df),
        lambda source: source["name"].eqNullSafe(col("source")),
        derive,
    )


def _token_count() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))


def _rate(source: Column, config: MixConfig) -> Column:
    return least(
        lit(float(config.max_copies)),
        config.rate * exp(source["tilt"] * _token_count()),
    )


def _decimal_sum(value: Column) -> Column:
    """Sum as decimals, which is order-independent, so the tilts do not depend on partitioning."""
    return F.sum(value.cast("decimal(38, 6)")).cast("double")


def _solve_tilts(
    histogram: DataFrame, sources: list[_SourceState], config: MixConfig
) -> list[_SourceState]:
    """Solve the dual problem for the tilts. Sources are disjoint, so the Hessian is diagonal."""
    size = col("size")
    rate = col("rate")
    tokens = col("n") * col("size") * col("rate")
    slope = when(rate < config.max_copies, tokens * size).otherwise(0)
    for _ in range(_MAX_NEWTON_STEPS):
        rates_df = _join_source_state(
            histogram,
            sources,
            lambda source: {"number": source["number"], "rate": _rate(source, config)},
        )
        totals = sorted(
            rates_df.groupBy("number")
            .agg(_decimal_sum(tokens), _decimal_sum(slope))
            .collect()
        )
        updated_sources = [
            sources[index].after_newton_step(*sums) for index, *sums in totals
        ]
        if updated_sources == sources:
            break
        sources = updated_sources
    return sources


def _rounding_priority(rate: Column, seed: int) -> Column:
    """Return the Pareto sampling priority (Rosén, 1997) for rounding `rate` up.

    Lower values are rounded up first. An integer rate has priority 1.
    """
    fraction = rate - floor(rate)
    uniform = (pmod(xxhash64(lit(seed), "doc_id", _token_count()), 2**40) + 0.5) / 2**40
    return (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + fraction * (1 - uniform))
    )


def _find_rounding_cutoffs(
    sizes_df: DataFrame, sources: list[_SourceState], config: MixConfig
) -> list[_SourceState]:
    """Find each source's priority cutoff, such that rounding up below it best meets the target.

    A source with n documents is split into about sqrt(n) priority bins. Cumulative sums are
    computed first across the bins, then within the bin where the target is crossed.
    """

    def derive_rounding_columns(source: Column) -> dict[str, Column]:
        rate = _rate(source, config)
        source_cols = {name: source[name] for name in ("number", "n_bins", "target")}
        return source_cols | {
            "sure": floor(rate) * _token_count(),
            "priority": _rounding_priority(rate, config.seed),
        }

    binned_df = _join_source_state(
        sizes_df, sources, derive_rounding_columns
    ).selectExpr("*", "int(priority * n_bins) AS bin")
    source_window = Window.partitionBy("number")
    preceding_tokens = F.sum("size").over(source_window.orderBy("bin")) - col("size")
    cutoff_bins = (
        binned_df.groupBy("number", "target", "n_bins", "bin")
        .agg(F.sum("size").alias("size"), F.sum("sure").alias("sure"))
        .withColumn(
            "missing",
            col("target") - F.sum("sure").over(source_window) - preceding_tokens,
        )
        .where("missing >= 0")
        .groupBy("number", "n_bins")
        .agg(F.max("bin").alias("bin"), F.min("missing").alias("missing"))
    )
    midpoint = F.sum("size").over(source_window.orderBy("priority")) - col("size") / 2
    cutoffs = dict(
        binned_df.where("priority < 1")
        .join(broadcast(cutoff_bins), ["number", "bin"])
        .groupBy("number", "missing", "priority")
        .agg(F.sum("size").alias("size"))
        .withColumn("halfway", midpoint)
        .where("halfway > missing")
        .select("number", "priority")
        .union(cutoff_bins.selectExpr("number", "(bin + 1) / n_bins"))
        .groupBy("number")
        .min("priority")
        .collect()
    )
    return [
        replace(source, cut=min(cutoffs.get(source.number, 0.0), 1.0))
        for source in sources
    ]


def assign_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each row of `documents` (doc_id, source, size in tokens).

    Adds `source_size`, `target` (the source's token target), `rate` and `copies`. `copies` is the
    rate rounded down or up so that each source is within half a document of its target. The result
    depends only on the rows and the seed, and `documents` is not shuffled.

    Null is treated as its own source. A null or negative size counts as 0, so the row contributes
    no tokens and gets no copies. Rows are not deduplicated, and rows with the same id, source and
    size are rounded together. More than 200,000 sources raises an error.
    """
    sizes_df = stage_and_release(
        documents.select("doc_id", "source", _token_count().alias("size"))
    )
    histogram = stage_and_release(
        sizes_df.groupBy("source", "size").agg(count("*").alias("n"))
    )
    sources = _find_rounding_cutoffs(
        sizes_df,
        _solve_tilts(histogram, _init_sources(histogram, config), config),
        config,
    )

    def derive_output_columns(source: Column) -> dict[str, Column]:
        rate = when(_token_count() > 0, _rate(source, config)).otherwise(0.0)
        rounded_up = (_rounding_priority(rate, config.seed) < source["cut"]).cast("int")
        return {
            "source_size": source["size"],
            "target": source["target"],
            "rate": rate,
            "copies": floor(rate).cast("int") + rounded_up,
        }

    return _join_source_state(documents, sources, derive_output_columns)


def explode_copies(documents: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies from 1 in `copy_no`."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return with_derived_columns(
        documents, explode(copy_numbers), lambda copy_no: {"copy_no": copy_no}
    )
