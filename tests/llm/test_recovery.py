"""Tests that losing shuffle output during a shuffle read never produces partial results."""

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.support import collect_sorted_tuples
from tillhouse.llm import buckets
from tillhouse.session import settings

TEXTS, BUCKETS, MAP_TASKS = 6_000, 200, 2
BUCKET_MEMBERS = {
    ((handle % BUCKETS - BUCKETS // 2) << 56, handle) for handle in range(1, TEXTS + 1)
}


@pytest.fixture
def members_after_loss(spark, monkeypatch, tmp_path):
    """Return a runner that builds hot buckets and unregisters all map output after the first fetch."""
    read_marker = tmp_path / "reading"
    loss_marker = tmp_path / "lost"
    original_shared_in_slot = buckets._shared_in_slot

    def wait_for_shuffle_loss(packets):
        read_marker.touch()
        while not loss_marker.exists():
            time.sleep(0.05)
        return original_shared_in_slot(packets)

    def run_with_shuffle_loss(key_fn):
        num_partitions = 2 * spark.sparkContext.defaultParallelism
        df = spark.range(1, TEXTS + 1, numPartitions=MAP_TASKS)
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            with ThreadPoolExecutor(1) as pool:
                future = pool.submit(
                    buckets.shared_buckets, df, key_fn, num_partitions * 100_000
                )
                try:
                    while not (read_marker.exists() or future.done()):
                        time.sleep(0.05)
                    spark._jsc.env().mapOutputTracker().removeOutputsOnExecutor(
                        "driver"
                    )
                finally:
                    loss_marker.touch()
        return set(collect_sorted_tuples(future.result(), "bucket", "handle"))

    monkeypatch.setattr(buckets, "_shared_in_slot", wait_for_shuffle_loss)
    return run_with_shuffle_loss


@pytest.mark.parametrize("keeps_order", [True, False])
def test_buckets_are_complete_after_map_task_retries(
    members_after_loss, tmp_path, keeps_order
):
    def compute_bucket_keys(batch):
        (tmp_path / f"{uuid.uuid4().hex}.attempt").touch()
        handles = batch["id"].to_numpy()
        if not keeps_order:
            handles = np.random.default_rng().permutation(handles)
        yield handles, (handles[:, None] % BUCKETS - BUCKETS // 2) << 56

    assert members_after_loss(compute_bucket_keys) == BUCKET_MEMBERS
    assert len(list(tmp_path.glob("*.attempt"))) > MAP_TASKS
