"""Data-parallel contrastive training of the pose encoder and the image encoder.

Every step takes one batch per rank (the batches of ``assign_batches`` with
the same local number). An epoch is one Spark job: its tasks run at the same
time as a barrier stage, each with the batches of its ranks in the order of the
steps. After each step they exchange the sums of their gradients, some ten thousand
numbers, and all apply the same Adam update, so every task holds the same weights.
They exchange them as small files in a folder that all executors share, because
Spark's own exchange between the tasks of a barrier stage takes a second each time.

Many runs are trained side by side without any exchange: each task takes some
of the runs and leads them through all batches.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import BarrierTaskContext

from vistagrid.operators.checkpoints import IMAGE_TENSORS, MODEL_TENSORS, OPTIMIZER_PREFIXES
from vistagrid.operators.training import NORM_FLOOR, TEMPERATURE
from vistagrid.sources.file_io import Replacement

SHAPES = {"pose_mlp.0.weight": (32, 16), "pose_mlp.0.bias": (32,),
          "pose_mlp.2.weight": (64, 32), "pose_mlp.2.bias": (64,),
          "image_head.weight": (64, 147), "image_head.bias": (64,)}
TENSORS = MODEL_TENSORS + IMAGE_TENSORS
ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8


def flatten(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w[n].ravel() for n in TENSORS])


def unflatten(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for n in TENSORS:
        size = int(np.prod(SHAPES[n]))
        out[n] = flat[pos:pos + size].reshape(SHAPES[n])
        pos += size
    return out


def init_weights(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {n: rng.uniform(-1, 1, s) / np.sqrt(s[-1] if len(s) > 1 else 16)
            for n, s in SHAPES.items()}


def _unit(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to unit length, and their lengths."""
    n = np.maximum(np.sqrt((y * y).sum(1, keepdims=True)), NORM_FLOOR)
    return y / n, n


def loss_and_grad(x: np.ndarray, squares: np.ndarray, w: dict[str, np.ndarray],
                  temperature: float = TEMPERATURE) -> tuple[float, dict[str, np.ndarray]]:
    """Symmetric contrastive loss of one batch and its gradient w.r.t. both encoders.

    ``x`` holds flattened poses, ``squares`` the image encoder's inputs.
    """
    b = len(x)
    x = x.astype(np.float32).astype(np.float64)
    z1 = x @ w["pose_mlp.0.weight"].T + w["pose_mlp.0.bias"]
    h = np.maximum(0.0, z1)
    y = h @ w["pose_mlp.2.weight"].T + w["pose_mlp.2.bias"]
    p, n = _unit(y)
    v, m = _unit(squares @ w["image_head.weight"].T + w["image_head.bias"])
    logits = v @ p.T / temperature
    rmax = logits.max(1, keepdims=True)
    rexp = np.exp(logits - rmax)
    srow = rexp / rexp.sum(1, keepdims=True)
    cmax = logits.max(0, keepdims=True)
    cexp = np.exp(logits - cmax)
    scol = cexp / cexp.sum(0, keepdims=True)
    diag = np.diag(logits)
    lse_r = (rmax[:, 0] + np.log(rexp.sum(1)))
    lse_c = (cmax[0] + np.log(cexp.sum(0)))
    loss = 0.5 * ((lse_r - diag).mean() + (lse_c - diag).mean())
    eye = np.eye(b)
    d_logits = 0.5 * ((srow - eye) + (scol - eye)) / b
    dp = d_logits.T @ v / temperature
    dy = (dp - p * (p * dp).sum(1, keepdims=True)) / n
    dv = d_logits @ p / temperature
    du = (dv - v * (v * dv).sum(1, keepdims=True)) / m
    grads = {"pose_mlp.2.weight": dy.T @ h, "pose_mlp.2.bias": dy.sum(0),
             "image_head.weight": du.T @ squares, "image_head.bias": du.sum(0)}
    dz1 = (dy @ w["pose_mlp.2.weight"]) * (z1 > 0)
    grads["pose_mlp.0.weight"] = dz1.T @ x
    grads["pose_mlp.0.bias"] = dz1.sum(0)
    return float(loss), grads


class Adam:
    """Adam state over the flattened parameters."""

    def __init__(self, size: int, lr: float = 1e-4, m=None, v=None, t: int = 0):
        self.lr, self.t = lr, t
        self.m = np.zeros(size) if m is None else m
        self.v = np.zeros(size) if v is None else v

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        b1, b2 = ADAM_BETAS
        self.t += 1
        self.m = b1 * self.m + (1 - b1) * grad
        self.v = b2 * self.v + (1 - b2) * grad * grad
        m_hat = self.m / (1 - b1 ** self.t)
        v_hat = self.v / (1 - b2 ** self.t)
        return params - self.lr * m_hat / (np.sqrt(v_hat) + ADAM_EPS)


def restored(tensors: dict[str, np.ndarray], others: dict[str, np.ndarray], lr: float, t: int
             ) -> tuple[np.ndarray, Adam]:
    """Weights and Adam state after ``t`` updates from stored tensors; a model tensor not stored is taken from ``others``."""
    params = np.concatenate([(tensors[n] if n in tensors else others[n]).ravel() for n in TENSORS])
    m, v = (np.concatenate([tensors.get(prefix + n, np.zeros(np.prod(SHAPES[n]))) for n in TENSORS])
            for prefix in OPTIMIZER_PREFIXES)
    return params, Adam(m.size, lr, m, v, t)


#: What an epoch returns: batches and pairs seen, sum of the batches' losses, weights and Adam state.
EPOCH_DDL = "batches double, pairs double, loss double, params array<double>, m array<double>, v array<double>, t long"


def _batches_in_order(rows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Step, poses and image inputs of each training batch, from Arrow batches sorted by step and batch_id."""
    columns = ("step", "batch_id", "x", "squares")
    found = (row for part in rows for row in zip(*(part.column(c).to_pylist() for c in columns)))
    for (step, _), group in groupby(found, key=lambda row: row[:2]):
        group = list(group)
        yield step, np.array([row[2] for row in group]), np.array([row[3] for row in group])


class Exchange:
    """Arrays that the tasks of a barrier stage show each other, one of each task a step.

    Every task removes its own files: that of a step once all tasks have come to
    the next, so have read it, and the last one when all are done.
    """

    def __init__(self, context: BarrierTaskContext, folder: str):
        self.context, self.tasks = context, len(context.getTaskInfos())
        # A repeated attempt of the stage must not read files of the one that failed.
        attempt = min(context.allGather(str(context.taskAttemptId())))
        self.folder, self.step, self.last = f"{folder}/{attempt}", 0, None

    def sum(self, own: np.ndarray) -> np.ndarray:
        """The sum of all tasks' arrays of this step, the same in every task."""
        file = Replacement(f"{self.folder}/{self.step}-{self.context.partitionId()}")
        file.stream.write(own.tobytes())
        file.publish()
        total = np.zeros_like(own)
        for task in range(self.tasks):
            path, pause = f"{file.path.rsplit('/', 1)[0]}/{self.step}-{task}", 0.0005
            while not file.fs.get_file_info(path).is_file:
                time.sleep(pause)
                pause = min(2 * pause, 0.05)
            with file.fs.open_input_file(path) as shown:
                total += np.frombuffer(shown.read())
        self._remove_last()
        self.step, self.last = self.step + 1, file
        return total

    def _remove_last(self) -> None:
        if self.last:
            self.last.discard(published=True)

    def close(self) -> None:
        self.context.barrier()
        self._remove_last()


def train_epoch(params: np.ndarray, opt: Adam, steps: int, folder: str):
    """Arrow function for a barrier stage: apply ``steps`` updates; one task returns the outcome.

    Each task gets (step, batch_id, x, squares), sorted by step and batch_id. They
    exchange gradients below ``folder``.
    """
    def run(rows):
        context = BarrierTaskContext.get()
        exchange = Exchange(context, folder)
        state, flat = Adam(params.size, opt.lr, opt.m, opt.v, opt.t), params
        batches = _batches_in_order(rows)
        held = next(batches, None)
        seen = np.zeros(3)
        for step in range(steps):
            # Number of batches and pairs, loss and gradient, summed over this task's ranks.
            own = np.zeros(3 + flat.size)
            while held and held[0] == step:
                loss, gradient = loss_and_grad(held[1], held[2], unflatten(flat))
                own += np.concatenate(([1, len(held[1]), loss], flatten(gradient)))
                held = next(batches, None)
            sums = exchange.sum(own)
            if sums[0]:
                flat = state.step(flat, sums[3:] / sums[0])
                seen += sums[:3]
        exchange.close()
        if context.partitionId() == 0:
            yield pa.RecordBatch.from_pylist([{
                "batches": seen[0], "pairs": seen[1], "loss": seen[2], "params": flat.tolist(),
                "m": state.m.tolist(), "v": state.v.tolist(), "t": state.t}])

    return run


def checkpoint_rows(run_id: str, epoch: int, w: dict, opt: Adam, loss: float) -> list[tuple]:
    """Model and optimizer tensors as rows of the checkpoint table."""
    rows = [(run_id, epoch, "model", n, list(SHAPES[n]), w[n].ravel().tolist(), loss, opt.t)
            for n in TENSORS]
    for prefix, state in zip(OPTIMIZER_PREFIXES, (opt.m, opt.v)):
        for n, a in unflatten(state).items():
            rows.append((run_id, epoch, "optimizer", prefix + n, list(SHAPES[n]),
                         a.ravel().tolist(), loss, opt.t))
    return rows


CHECKPOINT_SCHEMA = pa.schema([
    ("run_id", pa.string()), ("epoch", pa.int32()), ("kind", pa.string()), ("name", pa.string()),
    ("shape", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("loss", pa.float64()), ("step", pa.int64())])


def train_runs(epoch: int, fresh: dict[str, np.ndarray], lr: float):
    """Arrow function: take the runs of a task through one epoch and return their checkpoints.

    A task first gets its runs (run_id, t, tensors) and then all samples (step,
    batch_id, x, squares), sorted by step and batch_id, without a run_id.
    """
    def run(rows):
        runs = {}

        def samples():
            for part in rows:
                is_run = pc.is_valid(part.column("run_id"))
                for r in part.filter(is_run).select(["run_id", "t", "tensors"]).to_pylist():
                    stored = {x["name"]: np.asarray(x["values"], dtype=np.float64) for x in r["tensors"] or []}
                    runs[r["run_id"]] = [*restored(stored, fresh, lr, r["t"]), 0.0]
                yield part.filter(pc.invert(is_run))

        n = 0
        for _, step in groupby(_batches_in_order(samples()), key=itemgetter(0)):
            step = list(step)
            n += len(step)
            for state in runs.values():
                weights, total = unflatten(state[0]), np.zeros(state[0].size)
                for _, x, squares in step:
                    loss, gradient = loss_and_grad(x, squares, weights)
                    state[2] += loss
                    total += flatten(gradient)
                state[0] = state[1].step(state[0], total / len(step))
        for run_id, (params, opt, loss) in runs.items():
            made = checkpoint_rows(run_id, epoch, unflatten(params), opt, loss / max(n, 1))
            yield pa.RecordBatch.from_pylist([dict(zip(CHECKPOINT_SCHEMA.names, r)) for r in made], CHECKPOINT_SCHEMA)

    return run
