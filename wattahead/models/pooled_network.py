"""Train a single network on the pooled (features, label) pairs of all series.

The pairs are hash-partitioned into shards of a fixed target size, and each epoch processes the
shards in several rounds of federated averaging (McMahan et al., 2017). Each shard in a round runs
Adam from the current weights and moments, and Spark averages the weights and both moments, weighted
by shard size. Only this state is ever broadcast or collected, and the design determines its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.models.designs import Design
from wattahead.models.training import Network, Scaling, Team
from wattahead.operators.groups import GroupResult, apply_per_group, to_numpy_matrix
from wattahead.operators.timeline import Timeline
from wattahead.session import materialize
from wattahead.sources.batches import BatchTable, save_if_absent

# Weights are summed as fixed-point integers, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2.0**40
_PARTITION_BYTES = 64 << 20
_STATE_COLUMNS = ("weight", "mean", "spread")
_LOSS_SCHEMA = "split_name string, region string, epoch int, n bigint, squared double"


@dataclass(frozen=True)
class AveragingConfig:
    """Sharding settings for federated averaging. These are hyperparameters and affect the result.

    An epoch has at least ``turns`` rounds, and more if a round would exceed ``turn_shards`` shards
    of ``shard_rows`` pairs, so the number of steps per epoch grows with the data.
    """

    shard_rows: int = 2048
    turns: int = 2
    turn_shards: int = 4096


def train_pooled(
    timeline: Timeline,
    design: Design,
    path: str,
    averaging: AveragingConfig = AveragingConfig(),
) -> DataFrame:
    """Train on the timeline's single horizon and return the losses per region and epoch.

    Scaling statistics and each epoch's state and losses are checkpointed under ``path`` so that
    training can resume after a restart.
    """
    spark = timeline.rows.sparkSession
    pairs = timeline.pairs("train", "validation", validation=True)
    stats_df = save_if_absent(
        _compute_scaling_stats(pairs, timeline), f"{path}/scaling"
    )
    column_stats = stats_df.orderBy("position").collect()
    if not column_stats:
        return _history(spark.createDataFrame([], _LOSS_SCHEMA), stats_df)

    n_train = column_stats[0].n
    n_inputs = len(timeline.feature_names)
    mean, std = np.array([(row.mean, row.std) for row in column_stats]).T
    scaling = Scaling.from_moments(mean, std, design)
    n_shards = max(math.ceil(n_train / averaging.shard_rows), averaging.turns)
    n_rounds = max(math.ceil(n_shards / averaging.turn_shards), averaging.turns)
    shard_id = F.pmod(F.xxhash64(*timeline.keys, "ts"), F.lit(n_shards))
    serialized_df = apply_per_group(
        pairs.withColumn("shard", shard_id),
        ["shard", "split_name"],
        partial(_serialize_shard, scaling=scaling, order=["ts", *timeline.keys]),
        "n bigint, inputs binary, prices binary",
    )
    partitions_by_size = math.ceil(n_train * len(column_stats) * 4 / _PARTITION_BYTES)
    n_partitions = min(
        n_shards, max(spark.sparkContext.defaultParallelism, partitions_by_size)
    )
    shards_df = materialize(serialized_df.repartition(n_partitions)).withColumn(
        "turn", F.col("shard") % n_rounds
    )
    train_df = shards_df.filter(F.col("split_name") == "train")
    round_sizes = sorted(train_df.groupBy("turn").agg(F.sum("n")).collect())
    steps_per_round = math.ceil(n_train / n_shards / design.batch_size)
    team_size = Team.size(design, n_inputs)

    def train_round(
        broadcast_state: Broadcast, epoch: int, round_id: int, n_rows: int
    ) -> DataFrame:
        steps = (epoch * n_rounds + round_id) * steps_per_round
        train_fn = partial(
            _train_shards, design, team_size, broadcast_state, epoch, steps, n_rows
        )
        return (
            train_df.filter(F.col("turn") == round_id)
            .mapInArrow(
                train_fn,
                "position int, "
                + ", ".join(f"{name} bigint" for name in _STATE_COLUMNS),
            )
            .groupBy("position")
            .agg(
                *[
                    (F.sum(name) / _FIXED_POINT_SCALE).cast("float").alias(name)
                    for name in _STATE_COLUMNS
                ]
            )
        )

    state_schema = "position int, " + ", ".join(
        f"{name} float" for name in _STATE_COLUMNS
    )
    state_table = BatchTable(spark, f"{path}/weights", state_schema)
    loss_table = BatchTable(spark, f"{path}/shard_losses", _LOSS_SCHEMA)
    initial_network = Network(design, n_inputs).initialise(scaling)
    completed_epochs = loss_table.names()
    state = np.vstack([initial_network.weights, initial_network.moments])
    if completed_epochs:
        state = _to_state_array(state_table.read_batch(completed_epochs[-1]))
    for epoch in range(len(completed_epochs), design.epochs):
        for round_id, n_rows in round_sizes:
            broadcast_state = spark.sparkContext.broadcast(state)
            averaged_df = train_round(broadcast_state, epoch, round_id, n_rows)
            if round_id == round_sizes[-1].turn:
                averaged_df = state_table.read_batch(
                    state_table.write(averaged_df, f"epoch-{epoch}")
                )
            state = _to_state_array(averaged_df)
            broadcast_state.destroy()
        broadcast_weights = spark.sparkContext.broadcast(state[0])
        evaluate_fn = partial(
            _evaluate_shards, design, broadcast_weights, epoch, scaling
        )
        loss_table.write(
            shards_df.mapInArrow(evaluate_fn, _LOSS_SCHEMA), f"epoch-{epoch}"
        )
        broadcast_weights.destroy()
    return _history(loss_table.read().filter(F.col("epoch") < design.epochs), stats_df)


def _to_state_array(state_df: DataFrame) -> np.ndarray:
    arrow_table = state_df.toArrow().sort_by("position")
    return np.stack([arrow_table[name].to_numpy() for name in _STATE_COLUMNS])


def _compute_scaling_stats(pairs: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the training mean and standard deviation of each input, then each region's price."""
    names = F.lit([*timeline.feature_names, *timeline.regions])
    return (
        pairs.filter(F.col("split_name") == "train")
        .select(F.posexplode(F.concat("features", "label")).alias("position", "value"))
        .groupBy("position")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
        )
        .withColumn("name", names[F.col("position")])
    )


def _history(losses_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    def sum_for_split(split: str, col_name: str):
        return F.sum(F.when(F.col("split_name") == split, F.col(col_name)))

    baselines_df = stats_df.selectExpr("name AS region", "std * std AS baseline_mse")
    return (
        losses_df.join(baselines_df, "region")
        .groupBy("region", "epoch")
        .agg(
            sum_for_split("train", "n").alias("n_train"),
            F.zeroifnull(sum_for_split("validation", "n")).alias("n_validation"),
            F.max("baseline_mse").alias("baseline_mse"),
            *[
                (sum_for_split(split, "squared") / sum_for_split(split, "n")).alias(
                    f"{split}_mse"
                )
                for split in ("train", "validation")
            ],
        )
    )


def _serialize_shard(
    pairs: pa.Table, scaling: Scaling, order: list[str]
) -> GroupResult:
    pairs = pairs.sort_by([(name, "ascending") for name in order])
    inputs = scaling.inputs(to_numpy_matrix(pairs["features"]))
    prices = scaling.prices(to_numpy_matrix(pairs["label"]))
    return [
        {"n": pairs.num_rows, "inputs": inputs.tobytes(), "prices": prices.tobytes()}
    ]


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in batches:
        for shard in batch.to_pylist():
            arrays = [
                np.frombuffer(shard[name], np.float32) for name in ("inputs", "prices")
            ]
            yield shard, *[array.reshape(shard["n"], -1) for array in arrays]


def _train_shards(
    design: Design,
    team_size: int,
    start: Broadcast,
    epoch: int,
    steps: int,
    n_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on each shard in a partition and emit one partial sum of the weighted average.

    The second moment is exchanged as its square root so that it is representable in fixed point.
    """
    weighted_sum, (weights, first_moment, sqrt_second_moment) = 0, start.value
    for shard_group in batched(_deserialize_shards(batches), team_size):
        networks = [
            Network(design, inputs.shape[1]).load(weights)
            for _, inputs, _ in shard_group
        ]
        for network in networks:
            network.moments[:], network.steps = (
                first_moment,
                sqrt_second_moment**2,
            ), steps
        shards, pairs = [item[0] for item in shard_group], [
            item[1:] for item in shard_group
        ]
        Team(networks).train_epoch(pairs, epoch, [shard["shard"] for shard in shards])
        for shard, trained in zip(shards, networks):
            state = np.array(
                [trained.weights, trained.moments[0], np.sqrt(trained.moments[1])],
                float,
            )
            weighted_state = state * (shard["n"] / n_rows * _FIXED_POINT_SCALE)
            weighted_sum = weighted_sum + weighted_state.round().astype(np.int64)
    if np.ndim(weighted_sum):
        position = np.arange(len(weights), dtype=np.int32)
        yield pa.record_batch([position, *weighted_sum], ["position", *_STATE_COLUMNS])


def _evaluate_shards(
    design: Design,
    weights: Broadcast,
    epoch: int,
    scaling: Scaling,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, inputs, prices in _deserialize_shards(batches):
        errors = (
            Network(design, inputs.shape[1]).load(weights.value).predict(inputs)
            - prices
        )
        sse = ((errors * scaling.price_unit) ** 2).sum(axis=0)
        yield pa.record_batch(
            {
                "split_name": [shard["split_name"]] * len(sse),
                "region": design.regions,
                "epoch": np.full(len(sse), epoch, np.int32),
                "n": [shard["n"]] * len(sse),
                "squared": sse,
            }
        )
