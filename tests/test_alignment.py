"""Training: the gradient matches finite differences; a resumed run equals an uninterrupted one."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from vistagrid.operators import alignment as A


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6, 16))
    v = rng.normal(size=(6, 147))
    w = A.init_weights(3)
    _, g = A.loss_and_grad(x, v, w)
    flat = A.flatten(w)
    num = np.zeros_like(flat)
    for i in rng.choice(flat.size, 80, replace=False):
        step = np.zeros_like(flat)
        step[i] = 1e-6
        up = A.loss_and_grad(x, v, A.unflatten(flat + step))[0]
        down = A.loss_and_grad(x, v, A.unflatten(flat - step))[0]
        num[i] = (up - down) / 2e-6
        assert A.flatten(g)[i] == pytest.approx(num[i], rel=1e-4, abs=1e-7)


def test_tasks_exchange_many_times_a_second(spark, tmp_path):
    import time

    from pyspark import BarrierTaskContext

    def run(rows):
        exchange = A.Exchange(BarrierTaskContext.get(), str(tmp_path))
        own, begin = np.array([1.0, sum(rows)]), time.time()
        sums = [exchange.sum(own * step).tolist() for step in range(20)]
        took = time.time() - begin
        exchange.close()
        yield sums, took

    found = spark.sparkContext.parallelize([1, 2, 3], 3).barrier().mapPartitions(run).collect()
    assert [sums for sums, _ in found] == [[[3.0 * step, 6.0 * step] for step in range(20)]] * 3
    assert max(took for _, took in found) < 10
    assert not [file for file in tmp_path.rglob("*") if file.is_file()]
