"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a sequence of MinHash values. Sorting by label puts the sets in prefix
tree leaf order, where neighbours have the longest common prefixes. Buckets are split only until
they are small enough, so sparse buckets use short prefixes and dense buckets use longer ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from fitmill.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    concat_ranges,
    mark_run_starts,
)
from fitmill.llm.tasks import rebatch

# A label's first levels are hashed into its `root`. Its `path` has one byte per remaining level.
_PATH_LEVELS = 4
_ENTRIES_PER_BLOCK = 500_000


def _find_prefix_ranges(*prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each sorted entry, the [start, end) range of entries that share its prefix."""
    bounds = np.append(np.flatnonzero(mark_run_starts(*prefix)), len(prefix[0]))
    sizes = np.diff(bounds)
    return np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that generates candidate pairs of similar sets.

    Two sets with similarity s share no bucket with probability (1 - s**min_depth)**n_trees. With
    the defaults, this false negative rate is 5e-6 at s = 0.75 and 5e-8 at s = 0.8.
    """

    n_trees: int = 32
    min_depth: int = 4
    leaf_size: int = 8

    def labels(self, sets: RaggedArray) -> tuple[pa.Array, pa.Array]:
        """Return each set's root and path in every tree. Empty sets get empty lists."""
        is_nonempty = sets.sizes > 0
        starts = sets.bounds[:-1][is_nonempty]
        hashes = sets.values.astype(np.uint32)
        n_levels = self.min_depth + _PATH_LEVELS
        seeds = np.arange(1, n_levels * self.n_trees + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit hashes.
        multipliers = mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        minhashes = np.array(
            [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
        )
        levels = minhashes.reshape(n_levels, self.n_trees, len(starts)).astype(
            np.uint64
        )
        roots, paths = np.zeros((2, *levels.shape[1:]), np.uint64)
        for level in levels[: self.min_depth]:
            roots = mix64(roots + level)
        for level in levels[self.min_depth :]:
            paths = (paths << 8) | (level & 0xFF)
        sizes = is_nonempty * self.n_trees
        return tuple(
            RaggedArray.of_sizes(part.T.ravel(), sizes).to_arrow()
            for part in (roots, paths)
        )

    def _neighbours_in(self, entries: pa.Table) -> pa.RecordBatch:
        roots, paths, nodes = (
            entries[name].to_numpy() for name in ("root", "path", "node")
        )
        root_start, root_end = start, end = _find_prefix_ranges(roots)
        depths = np.full(len(nodes), self.min_depth, np.int32)
        for level in reversed(range(_PATH_LEVELS)):
            is_dense = end - start > self.leaf_size
            start, end = np.where(
                is_dense, _find_prefix_ranges(roots, paths >> 8 * level), (start, end)
            )
            depths += is_dense
        next_index = np.arange(1, len(nodes) + 1)
        n_leaf_candidates = np.where(end - start > self.leaf_size, 0, end - next_index)
        n_candidates = np.maximum(n_leaf_candidates, next_index < root_end)
        # A bucket at a block boundary may continue in another block, so its size is unknown.
        at_boundary = (root_start == 0) | (root_end == len(nodes))
        may_miss_pairs = at_boundary | (root_end - root_start > self.leaf_size)
        candidates = RaggedArray.of_sizes(
            nodes[concat_ranges(next_index, n_candidates)], n_candidates
        )
        columns = {
            "node": nodes,
            "depth": depths,
            "partners": candidates.to_arrow(),
            "crowd": pa.array(roots, mask=~may_miss_pairs),
        }
        return pa.record_batch(columns).filter(may_miss_pairs | (n_candidates > 0))

    def neighbours(self, labels_df: DataFrame) -> DataFrame:
        """Find candidate neighbours in `labels_df` (node, roots, paths), per node and tree.

        `depth` is the depth of the node's leaf. `partners` lists the later nodes in that leaf, or
        at least the next node under the same root. `crowd` holds the root if this may miss pairs
        under it. Rows with neither `partners` nor `crowd` are omitted. The sort uses range
        partitioning, so the largest bucket can be split across tasks.
        """

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._neighbours_in, rebatch(batches, _ENTRIES_PER_BLOCK))

        # Trees never share a root, so a single sort orders all of them.
        label = inline(arrays_zip("roots", "paths")).alias("root", "path")
        sort_cols = ("root", "path", "node")
        entries = labels_df.select(label, "node").repartitionByRange(*sort_cols)
        schema = "node bigint, depth int, partners array<bigint>, crowd bigint"
        return entries.sortWithinPartitions(*sort_cols).mapInArrow(
            scan_partition, schema
        )
