"""Mini-batch logistic regression with one Spark job per epoch.

Mini-batch steps are sequential, and one job per step would be too slow on a large table. Instead,
rows are partitioned once into shards of bounded size. In every epoch, each shard reshuffles its
rows and runs Adam locally from the shared weights, and the results are averaged (iterative
parameter mixing: McDonald, Hall and Mann, 2010). With a single shard this is plain sequential Adam.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fitmill.functions.sqltext import to_double_array
from fitmill.operators import adam
from fitmill.operators.linear import LinearModel
from fitmill.operators.logistic import TrainingStats
from fitmill.operators.sampling import DEFAULT_SEED
from fitmill.operators.scaling import Scaler
from fitmill.workspace import cached

log = logging.getLogger(__name__)

# Serialize the task code with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(adam)

# Each epoch collects one row of about 1 KB per task to the driver.
_MAX_TASKS = 50_000


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters: learning rate, epochs, batch size, shuffle seed and shard size.

    An epoch runs about `shard_size` / `batch_size` sequential steps, regardless of table size.
    Larger shards make more progress per epoch; smaller ones use more tasks and less memory.
    """

    rate: float = 0.001
    epochs: int = 10
    batch_size: int = 1024
    seed: int = DEFAULT_SEED
    shard_size: int = 65_536

    def __post_init__(self) -> None:
        if self.rate <= 0 or min(self.epochs, self.batch_size, self.shard_size) < 1:
            raise ValueError(
                f"rate, epochs, batch_size and shard_size must be positive: {self}"
            )


@dataclass(frozen=True)
class EpochReport:
    """The model after an epoch, its loss on all rows, and the last shard's final batch loss."""

    epoch: int
    scaled_model: LinearModel
    loss: float
    last_batch_loss: float


@dataclass(frozen=True)
class MinibatchFit:
    """The final `model`, converted to the original feature scale, and its training history."""

    model: LinearModel
    history: tuple[EpochReport, ...]

    def loss_lines(self) -> dict[str, float]:
        """Return each epoch's last batch loss, keyed by its report label."""
        return {
            f"Epoch {report.epoch} Loss": report.last_batch_loss
            for report in self.history
        }


def _build_shards(
    df: DataFrame, key: str, label: str, scaler: Scaler, n_shards: int, seed: int
) -> DataFrame:
    """Return one row per shard, each holding a random subset of the input as a matrix.

    Each shard gets its own partition. Otherwise Spark would send several shards to Python at once,
    and worker memory would scale with the table size instead of the shard size.
    """
    n_partitions = min(n_shards, _MAX_TASKS)
    centres = scaler.centres
    deviations = scaler.deviations
    shard_id = pmod(xxhash64(lit("shard"), lit(seed), key), lit(n_shards)).cast("int")
    values = to_double_array([*scaler.features, label])
    return (
        df.select(
            shard_id.alias("shard"), col(key).alias("key"), values.alias("values")
        )
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: adam.pack_shard(shard, centres, deviations), adam.SHARD_SCHEMA
        )
    )


def _run_epoch(
    shards_df: DataFrame, epoch: adam.Epoch, n_rows: int
) -> dict[str, np.ndarray]:
    """Run one epoch and return the averages across shards, plus the final batch's loss."""
    totals_df = shards_df.mapInArrow(partial(adam.run_epoch, epoch), adam.TOTALS_SCHEMA)
    task_totals = totals_df.toArrow().to_pydict()
    _, last_batch_loss = max(
        zip(task_totals.pop("last_shard"), task_totals.pop("last_batch_loss"))
    )
    averages = {
        name: np.sum(values, axis=0) / n_rows for name, values in task_totals.items()
    }
    return averages | {"last_batch_loss": last_batch_loss}


def fit_minibatch(
    df: DataFrame,
    key: str,
    stats: TrainingStats,
    schedule: Schedule = Schedule(),
    positive_weight: float | None = None,
) -> MinibatchFit:
    """Train on standardized features, starting from zero weights.

    `stats` must describe exactly the rows in `df`, and `key` must be unique. The loss of a fraud
    row is multiplied by `positive_weight`, which defaults to the genuine-to-fraud ratio.
    """
    scaler = Scaler.z_score(stats.moments)
    n_rows = stats.classes.n_rows
    n_shards = math.ceil(n_rows / max(schedule.shard_size, schedule.batch_size))
    epoch = adam.Epoch(
        number=1,
        state=np.zeros((3, len(scaler.features) + 1)),
        steps_taken=0.0,
        rate=schedule.rate,
        batch_size=schedule.batch_size,
        positive_weight=positive_weight or stats.classes.genuine_per_fraud,
        seed=schedule.seed,
    )
    history = []
    with cached(
        _build_shards(df, key, stats.label, scaler, n_shards, schedule.seed)
    ) as shards_df:
        epoch_result = _run_epoch(shards_df, epoch, n_rows)
        for epoch_no in range(1, schedule.epochs + 1):
            # The pass that trains the next epoch also computes this epoch's final loss.
            epoch = epoch._replace(
                number=epoch_no + 1,
                state=epoch_result["state"].reshape(3, -1),
                steps_taken=float(epoch_result["steps"]),
                rate=epoch.rate if epoch_no < schedule.epochs else 0.0,
            )
            last_batch_loss = float(epoch_result["last_batch_loss"])
            log.info("epoch %d, last batch loss %.4f", epoch_no, last_batch_loss)
            epoch_result = _run_epoch(shards_df, epoch, n_rows)
            *weights, intercept = epoch.state[0].tolist()
            model = LinearModel(scaler.features, tuple(weights), intercept)
            loss = float(epoch_result["start_loss"])
            history.append(EpochReport(epoch_no, model, loss, last_batch_loss))
    return MinibatchFit(history[-1].scaled_model.unscaled(scaler), tuple(history))
