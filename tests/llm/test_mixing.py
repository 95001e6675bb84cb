import math
import random
from itertools import groupby

import pytest

from fitmill.llm.mixing import (
    MixConfig,
    assign_copies,
    allocate_capped_shares,
    cyclic_weights,
    explode_copies,
)
from fitmill.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_df,
    get_executed_plan,
    with_clashing_columns,
)

SIZED_DOC_SCHEMA = "doc_id bigint, source string, size bigint"


def allocate_by_redistribution(total, weights, caps):
    capped = set()
    while True:
        remaining = total - sum(caps[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        shares = [
            cap if i in capped else remaining * weights[i] / uncapped_weight
            for i, cap in enumerate(caps)
        ]
        if not (over_cap := {i for i, cap in enumerate(caps) if shares[i] > cap}):
            return shares
        capped |= over_cap


def group_by_source(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.source is None, row.source or ""))
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row.source)
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "Zines", "books", "été", "😀", None], [20, 1, 5, 9, 3, 6], k=3000
    )
    sizes = (int(rng.lognormvariate(4, 1.2)) for _ in sources)
    return make_df(spark, zip(range(3000), sources, sizes), SIZED_DOC_SCHEMA)


@pytest.fixture(scope="module")
def assigned(corpus):
    return assign_copies(corpus, TRAINING_MIX)


def test_sources_meet_their_capped_targets(assigned):
    groups = group_by_source(assigned.collect())
    sizes = [sum(row.size for row in group) for group in groups]
    targets = allocate_by_redistribution(
        1.5 * sum(sizes), [3, 1, 2, 3, 1, 2], [2 * size for size in sizes]
    )
    for group, size, target in zip(groups, sizes, targets, strict=True):
        assert (group[0].source_size, group[0].target) == (size, pytest.approx(target))
        assert sum(row.rate * row.size for row in group) == pytest.approx(target, abs=1)
        sampled_size = sum(row.copies * row.size for row in group)
        assert abs(sampled_size - target) <= max(row.size for row in group) / 2
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in group
        )


def test_rates_are_exponentially_tilted(assigned):
    tilts = [
        [math.log(row.rate / 1.5) / row.size for row in group if 1e-9 < row.rate < 2]
        for group in group_by_source(assigned.collect())
    ]
    assert min(sum(tilts, [])) < 0 < max(sum(tilts, []))
    assert all(min(group) == pytest.approx(max(group)) for group in tilts if group)


def test_mix_is_independent_of_partitioning_and_uses_no_python_udf(corpus, assigned):
    reassigned_df = assign_copies(corpus.repartition(7), TRAINING_MIX)
    assert sorted(reassigned_df.collect()) == sorted(assigned.collect())
    assert "Python" not in get_executed_plan(
        assigned
    ) and "Exchange hash" not in get_executed_plan(assigned)


def test_explode_copies_emits_one_row_per_assigned_copy(assigned):
    expected = [
        (row.doc_id, i + 1) for row in assigned.collect() for i in range(row.copies)
    ]
    assert sorted(
        explode_copies(assigned).select("doc_id", "copy_no").collect()
    ) == sorted(expected)


def test_assigns_copy_counts_to_edge_case_rows(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10**9),
        (2, "a", None),
        (3, "a", -4),
    ]
    rows += [(4, "blank", 0), (5, "unwanted", 20), (None, None, None)]
    config = MixConfig(cyclic_weights(1, 1, 0), rate=2)
    actual = assign_copies(
        with_clashing_columns(make_df(spark, rows, SIZED_DOC_SCHEMA)), config
    ).collect()
    assert [row.copies for row in actual] == [2, 2, 2, 0, 0, 0, 0, 0]
    assert_clashing_columns_survive(actual)


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="at most max_copies"):
        MixConfig(cyclic_weights(1), rate=3, max_copies=2)
    with pytest.raises(ValueError, match="weight"):
        allocate_capped_shares(10, [1, -1], [5, 5])


def test_training_mix_upsamples_by_50_percent(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    total = sum(row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * total, rel=0.01)
