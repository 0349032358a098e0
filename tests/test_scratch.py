"""A scratch scope cleans up only the scratch directories created within it."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from runprism.store.concurrent import run_concurrently
from runprism.store.folders import exists, materialize, scratch_folder, scratch_scope


def test_failed_job_cleans_up_only_its_own_scratch_dirs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    existing_dirs = set(checkpoint_dir.iterdir())
    with pytest.raises(InterruptedError), scratch_scope(spark), ThreadPoolExecutor(
        1
    ) as unscoped_pool:
        assert run_concurrently(
            spark, lambda size: materialize(spark.range(size)).count(), [1, 2]
        ) == [1, 2]
        unscoped_dir = unscoped_pool.submit(scratch_folder, spark, "foreign").result()
        assert len(set(checkpoint_dir.iterdir()) - existing_dirs) == 3
        raise InterruptedError
    assert set(checkpoint_dir.iterdir()) == existing_dirs | {Path(unscoped_dir)}
    assert existing_df.count() == 3


def test_nested_scope_cleans_up_independently(spark):
    with scratch_scope(spark):
        with scratch_scope(spark):
            inner_dir = scratch_folder(spark, "inner")
        outer_dir = scratch_folder(spark, "outer")
        assert (exists(spark, inner_dir), exists(spark, outer_dir)) == (False, True)
    assert not exists(spark, outer_dir)
