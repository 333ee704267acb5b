"""Data-parallel training and scoring of ``Network`` models over a DataFrame.

Training never collects samples. They are spread over shards whose size is set
by the fit alone, so the fitted model does not depend on the cluster.

* Full-batch fits sum the gradients of all samples, one step per epoch. While one
  task passes over the samples quickly, it runs many epochs in a row; otherwise
  each epoch is one pass in which every task adds up the gradients of its blocks.
* Mini-batch fits run ``sync_every`` local epochs on every shard and then average
  the shard models, weighted by their sample counts (federated averaging,
  McMahan et al., 2017). With one shard this equals single-process training. A
  task trains the models of several shards at once, as one more array axis.

Averages are taken by a Spark aggregate over fixed-size chunks of the flattened
state, so each reducer holds one chunk and the driver receives one model per
group, whatever the number of shards.

Several independent models (for example one per cross-validation fold) train
in the same rounds when the samples carry a group column: every shard fits
each group's model on that group's rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.models.network import Network, Optimizer, losses_and_grads
from panelcast.models.store import weights_table
from panelcast.session import materialize, shared_dir

CHUNK = 1 << 15  # values per reduced chunk of the flattened model state
SHARD_STEPS = 64  # mini-batches of each group in a shard: fewer make local epochs too noisy to average
TASK_VALUES = 8_000_000  # input values of mini-batch samples that one task holds, unless one shard has more
TASK_ROWS = 512  # samples in one step of all models that a task trains at once
STEP_VALUES = 1 << 17  # values that one pass through the layers makes, so that they stay in the processor's cache
SHARD_VALUES = 4_000_000  # input values of full-batch samples that one task holds
PASS_WORK = 1 << 27  # work (see ``Network.work``) that one task does in each epoch of a full-batch fit
BLOCK_ROWS = 10_000  # samples in a block of a full-batch fit
BLOCK_WORK = 1 << 24  # work that such a block takes
BLOCKS_DEALT = 16  # such blocks that one task packs
WIRE_VALUES = 1 << 20  # input values in one stored row
SCORED_ROWS = 1024
FLAT_TASKS = 64  # above so many tasks their gradients are added up in two steps

_PART_SCHEMA = T.StructType([
    T.StructField("_g", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("v", T.ArrayType(T.DoubleType())),
])
_PART_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.list_(pa.float64())]


@dataclass
class FitSpec:
    """What to fit and how.

    ``batch_size`` None means full-batch descent; ``sync_every`` is the number of
    local epochs between two averages of the shard models, or of epochs that one
    task runs in a row when it holds all samples. ``dtype`` is the type in which
    samples pass through the layers; sums over tasks are always taken in double precision.
    """

    network: Network
    loss: str
    optimizer: Optimizer = field(default_factory=Optimizer)
    epochs: int = 10
    batch_size: int | None = None
    sync_every: int = 1
    seed: int = 0
    dtype: type = np.float64


@dataclass
class FitResult:
    """Fitted parameters per group and the loss log rows (group, epoch, n_samples, loss)."""

    params: dict[int, dict[str, np.ndarray]]
    log: list[tuple[int, int, int, float]]

    def log_frame(self, spark: SparkSession, with_group: bool = False) -> DataFrame:
        schema = T.StructType([T.StructField("epoch", T.IntegerType()), T.StructField("n_samples", T.LongType()),
                               T.StructField("loss", T.DoubleType())])
        if with_group:
            schema = T.StructType([T.StructField("group", T.LongType())] + schema.fields)
            rows = [(g, e, n, l) for g, e, n, l in self.log]
        else:
            rows = [(e, n, l) for _, e, n, l in self.log]
        return spark.createDataFrame(rows, schema)

    def weights_frame(self, spark: SparkSession) -> DataFrame:
        """All groups' tensors as one weights table; names are prefixed by the group when there are several."""
        if len(self.params) == 1:
            return weights_table(spark, next(iter(self.params.values())))
        merged = {f"g{g}/{k}": v for g, p in self.params.items() for k, v in p.items()}
        return weights_table(spark, merged)


def _array_column(df: DataFrame, c: str) -> Column:
    """A numeric, array or nested-array column as a flat array<double>."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    while isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.ArrayType):
        col = F.flatten(col)
        dtype = dtype.elementType
    if isinstance(dtype, T.ArrayType):
        return col.cast("array<double>")
    return F.array(col.cast("double"))


def _gradients(network: Network, loss: str, params: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray,
               rngs: list[np.random.Generator]) -> tuple[np.ndarray, np.ndarray]:
    """For each model, the mean gradient of its samples, laid out like the flattened model, and the mean loss.

    The places of running statistics hold their new values. Samples pass through the layers
    in slices, unless the network takes statistics over all of them.
    """
    n, kept = x.shape[1], params[network.order[0]].dtype
    params = {k: v.astype(x.dtype, copy=False) for k, v in params.items()}
    step = n if network.buffers else max(1, STEP_VALUES // (network.width * len(x)))
    grad, losses = 0.0, 0.0
    for start in range(0, n, step):
        part = x[:, start:start + step]
        out, caches, updates = network.forward_all(params, part, train=True, rngs=rngs)
        means, dout = losses_and_grads(loss, out, y[:, start:start + step])
        found = {**network.backward_all(params, caches, dout), **updates}
        share = part.shape[1] / n
        flat = np.concatenate([found[k].reshape(len(x), -1) for k in network.order], axis=1, dtype=kept)
        grad, losses = (flat, means) if share == 1 else (grad + flat * share, losses + means * share)
    return grad, losses


def _stepped(spec: FitSpec, models: np.ndarray, state: dict[str, np.ndarray], grad: np.ndarray) -> None:
    """Take one step of all flattened ``models`` along what ``_gradients`` returned."""
    trained = spec.network.trained
    spec.optimizer.step({"": models[:, :trained]}, {"": grad[:, :trained]}, state)
    models[:, trained:] = grad[:, trained:]


def local_epochs(spec: FitSpec, models: np.ndarray, state: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray,
                 epochs: int, rngs: list[np.random.Generator]) -> np.ndarray:
    """Run ``epochs`` epochs of descent of several models, each on its own in-memory samples.

    The first axis of all arrays is the model. Updates ``models`` and ``state`` in place
    and returns the summed loss of every epoch and model.
    """
    count, n = x.shape[:2]
    params, rows = spec.network.tensors(models), np.arange(count)[:, None]
    sums = np.zeros((epochs, count))
    for epoch in range(epochs):
        order = np.stack([rng.permutation(n) for rng in rngs]) if spec.batch_size else None
        for start in range(0, n, spec.batch_size or n):
            chosen = (slice(None),) if order is None else (rows, order[:, start:start + spec.batch_size])
            batch = x[chosen]
            grad, losses = _gradients(spec.network, spec.loss, params, batch, y[chosen], rngs)
            _stepped(spec, models, state, grad)
            sums[epoch] += losses * batch.shape[1]
    return sums


def _start(spec: FitSpec) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The flattened first model and its optimizer state, each with one row."""
    params = spec.network.init(spec.seed)
    model = np.concatenate([params[k].reshape(1, -1) for k in spec.network.order], axis=1)
    state = spec.optimizer.init_state({"": model[:, :spec.network.trained]})
    return model, {k: v.reshape(1, -1) for k, v in state.items()}


def _named(network: Network, model: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[0].astype(np.float64) for k, v in sorted(network.tensors(model).items())}


def fit_local(spec: FitSpec, x: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], list[float]]:
    """Fit one model on samples that one task holds (a bounded group); returns the
    parameters and the mean loss of every epoch."""
    if len(x) == 0:
        return spec.network.init(spec.seed), []
    model, state = _start(spec)
    sums = local_epochs(spec, model, state, x[None], y[None], spec.epochs, [np.random.default_rng(spec.seed)])
    return _named(spec.network, model), (sums[:, 0] / len(x)).tolist()


def shard_count(spec: FitSpec, counts: dict[int, int]) -> int:
    """How many shards a fit of groups with ``counts`` samples uses; the cluster has no say in it."""
    net, n = spec.network, sum(counts.values())
    if spec.batch_size is None:
        # One task keeps statistics over all samples exact for as long as it can hold them.
        alone = n * int(np.prod(net.input_shape)) <= SHARD_VALUES and (net.buffers or n * net.work <= PASS_WORK)
        rows = n if alone else BLOCK_ROWS if net.buffers else max(1, min(BLOCK_ROWS, BLOCK_WORK // net.work))
    else:
        rows = SHARD_STEPS * spec.batch_size * max(1, len(counts))
    return max(1, -(-n // max(1, rows)))


def _shards_per_task(spec: FitSpec, groups: int) -> int:
    if spec.batch_size is None:
        return 1
    values = SHARD_STEPS * spec.batch_size * groups * int(np.prod(spec.network.input_shape))
    return max(1, min(TASK_ROWS // spec.batch_size, TASK_VALUES // values))


_BLOCKS = "_g long, shard long, x binary, y binary"


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def _packer(shards: int, dtype: type):
    """Deal each group's samples in a task evenly to ``shards`` shards, stored as arrays of bounded size."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        base = TaskContext.get().partitionId() * shards
        held: dict[int, list] = {}
        for batch in batches:
            groups = batch.column("_g").to_numpy()
            x, y = _matrix(batch.column("_x")), _matrix(batch.column("_y"))
            for g in np.unique(groups).tolist():
                mine = groups == g
                held.setdefault(g, []).append((x[mine].astype(dtype), y[mine].astype(dtype)))
        for g in sorted(held):
            x, y = (np.concatenate(part) for part in zip(*held.pop(g)))
            bounds = [len(x) * k // shards for k in range(shards + 1)]
            rows = max(1, WIRE_VALUES // x.shape[1])
            for shard, (low, high) in enumerate(zip(bounds, bounds[1:])):
                for at in range(low, high, rows):
                    end = min(high, at + rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([g], pa.int64()), pa.array([base + shard], pa.int64()),
                         pa.array([x[at:end].tobytes()], pa.binary()), pa.array([y[at:end].tobytes()], pa.binary())],
                        ["_g", "shard", "x", "y"])
    return pack


def _arrays(x: bytes, y: bytes, inputs: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    x = np.frombuffer(x, dtype).reshape(-1, inputs)
    return x, np.frombuffer(y, dtype).reshape(len(x), -1)


def _part_rows(g: int, n: int, total: np.ndarray, losses: list[float]) -> list[tuple]:
    """What a task reports for a group: a vector summed over its ``n`` samples, in chunks, and summed losses."""
    chunks = [(g, "state", c, n, total[start:start + CHUNK].tolist())
              for c, start in enumerate(range(0, len(total), CHUNK))]
    return [*chunks, (g, "loss", 0, n, losses)]


def _shard_task(spec: FitSpec, models_bc, epochs: int, round_no: int):
    """Train the models of a task's shards, those of one group and size together."""
    net = spec.network
    inputs = int(np.prod(net.input_shape))
    # Large models gain nothing from sharing a step.
    together = max(1, STEP_VALUES // max(net.size, net.width * (spec.batch_size or 1)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list] = {}
        for batch in batches:
            for g, shard, x, y in zip(*(batch.column(c).to_pylist() for c in ("_g", "shard", "x", "y"))):
                held.setdefault((g, shard), []).append(_arrays(x, y, inputs, spec.dtype))
        alike: dict[tuple[int, int], list[int]] = {}
        for (g, shard), parts in sorted(held.items()):
            alike.setdefault((g, sum(len(x) for x, _ in parts)), []).append(shard)
        for (g, n), shards in alike.items():
            for at in range(0, len(shards), together):
                chosen = shards[at:at + together]
                pairs = [held.pop((g, s)) for s in chosen]
                x, y = (np.stack([np.concatenate([p[k] for p in parts]) for parts in pairs]) for k in (0, 1))
                model, state = models_bc.value[g]
                models = np.repeat(model.astype(spec.dtype), len(chosen), axis=0)
                states = {k: np.repeat(v.astype(spec.dtype), len(chosen), axis=0) for k, v in state.items()}
                rngs = [np.random.default_rng([spec.seed, round_no, shard, g]) for shard in chosen]
                sums = local_epochs(spec, models, states, x, y, epochs, rngs)
                total = np.concatenate([models, *(states[k] for k in sorted(states))], axis=1).sum(axis=0, dtype=np.float64) * n
                rows = _part_rows(g, n * len(chosen), total, sums.sum(axis=1).tolist())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PART_TYPES)],
                                                 ["_g", "kind", "chunk", "n", "v"])

    return run


def _fit_full_batches(blocks: DataFrame, spec: FitSpec, models: dict, tasks: int) -> list[tuple]:
    """Take one step per epoch along the gradient of all samples, updating ``models``; returns the loss log."""
    net = spec.network
    inputs = int(np.prod(net.input_shape))
    data = blocks.repartition(tasks).rdd.map(lambda r: (r["_g"], r["shard"], *_arrays(bytes(r["x"]), bytes(r["y"]), inputs, spec.dtype)))
    data.persist(StorageLevel.MEMORY_AND_DISK)

    def merged(left: dict, right: dict) -> dict:
        for g, found in right.items():
            left[g] = tuple(a + b for a, b in zip(left[g], found)) if g in left else found
        return left

    def summed(epoch: int, current: dict):
        def run(rows):
            sums: dict = {}
            for g, shard, x, y in rows:
                rng = np.random.default_rng([spec.seed, epoch, shard])
                grad, loss = _gradients(net, spec.loss, net.tensors(current[g]), x[None], y[None], [rng])
                merged(sums, {g: (len(x), grad * len(x), float(loss[0]) * len(x))})
            yield sums
        return run

    log = []
    for epoch in range(spec.epochs):
        found = data.mapPartitions(summed(epoch, {g: model for g, (model, _) in models.items()})).treeReduce(
            merged, depth=1 if tasks <= FLAT_TASKS else 2)
        for g, (n, grad, loss) in found.items():
            _stepped(spec, *models[g], grad / n)
            log.append((g, epoch, n, loss / n))
    data.unpersist()
    return log


def _fit_averaged(blocks: DataFrame, spec: FitSpec, models: dict) -> list[tuple]:
    """Alternate local epochs on every shard with averages of their models; returns the loss log."""
    sc, log, done, round_no = blocks.sparkSession.sparkContext, [], 0, 0
    while done < spec.epochs:
        epochs = min(spec.sync_every, spec.epochs - done)
        bc = sc.broadcast(models)
        reduced = (blocks.mapInArrow(_shard_task(spec, bc, epochs, round_no), _PART_SCHEMA)
                         .groupBy("_g", "kind", "chunk")
                         .agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("v")).alias("v"))
                         .collect())
        bc.unpersist()
        sums: dict[int, dict[int, np.ndarray]] = {}
        for r in reduced:
            mean = r["v"].toArray() / r["n"]
            if r["kind"] == "loss":
                log += [(r["_g"], done + e, r["n"], float(loss)) for e, loss in enumerate(mean)]
            else:
                sums.setdefault(r["_g"], {})[r["chunk"]] = mean
        for g, chunks in sums.items():
            flat, (model, state) = np.concatenate([chunks[c] for c in sorted(chunks)]), models[g]
            ends = np.cumsum([model.size, *(state[k].size for k in sorted(state))])
            model, *rest = (part[None] for part in np.split(flat, ends[:-1]))
            models[g] = (model, dict(zip(sorted(state), rest)))
        done += epochs
        round_no += 1
    return log


def fit_distributed(samples: DataFrame, spec: FitSpec, x_col: str = "x", y_col: str = "y",
                    group_col: str | None = None, shards: int | None = None) -> FitResult:
    """Fit ``spec.network`` to (x, y) samples; one model per value of ``group_col``.

    ``x`` may be a number, an array or a nested array (flattened row-major and
    reshaped by the network's input shape); ``y`` a number or an array.
    ``shards`` overrides ``shard_count``.
    """
    spark = samples.sparkSession
    shared_dir(spark)
    group = F.col(group_col).cast("long") if group_col else F.lit(0).cast("long")
    # The samples are computed once, and the written copy keeps every shard the same in all rounds.
    data = materialize(samples.select(group.alias("_g"), _array_column(samples, x_col).alias("_x"),
                                      _array_column(samples, y_col).alias("_y")))
    counts = {int(r["_g"]): r["count"] for r in data.groupBy("_g").count().collect()}
    if not counts:
        return FitResult({}, [])
    shards = shards or shard_count(spec, counts)
    dealt = -(-shards // BLOCKS_DEALT) if spec.batch_size is None else shards
    data = data.coalesce(1) if shards == 1 else data.repartition(dealt)
    blocks = materialize(data.mapInArrow(_packer(-(-shards // dealt), spec.dtype), _BLOCKS))
    models = {g: _start(spec) for g in sorted(counts)}
    if spec.batch_size is None and shards > 1:
        log = _fit_full_batches(blocks, spec, models, min(shards, spark.sparkContext.defaultParallelism))
    else:
        tasks = max(-(-shards // _shards_per_task(spec, len(counts))), min(shards, spark.sparkContext.defaultParallelism))
        log = _fit_averaged(blocks.coalesce(tasks), spec, models)
    return FitResult({g: _named(spec.network, model) for g, (model, _) in models.items()}, sorted(log))


def predict(df: DataFrame, network: Network, params: dict[int, dict[str, np.ndarray]] | dict[str, np.ndarray],
            x_col: str = "x", out_col: str = "pred", group_col: str | None = None) -> DataFrame:
    """Append the network output for every row as ``out_col`` (array<double>).

    The model (a few tensors) is broadcast; rows are scored in Arrow batches.
    With ``group_col`` each row is scored by its group's model.
    """
    if params and not isinstance(next(iter(params.values())), dict):
        params = {0: params}
    bc = df.sparkSession.sparkContext.broadcast(params)
    flat_x = _array_column(df, x_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, size = bc.value, int(np.prod(network.output_shape))
        for batch in batches:
            x, groups = _matrix(batch.column("_xs")), batch.column("_gs").to_numpy()
            out = np.zeros((len(x), size))
            for g in np.unique(groups).tolist():
                rows = np.flatnonzero(groups == g)
                for at in range(0, len(rows), SCORED_ROWS):
                    part = rows[at:at + SCORED_ROWS]
                    out[part] = network.predict(models[g], x[part]).reshape(len(part), -1)
            pred = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, out.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pred], [*batch.schema.names[:-2], out_col])

    group = F.col(group_col).cast("long") if group_col else F.lit(0).cast("long")
    staged = df.withColumns({"_xs": flat_x, "_gs": group})
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])
    return staged.mapInArrow(run, schema)
