"""Folders for intermediate results go when their job ends; no other folder does."""

import os

import pytest

from sentinela.session import discard, fresh_dir, scratch_deleted, scratch_dir


def local(folder):
    return folder.removeprefix("file:")


def store(spark, folder):
    spark.range(3).write.parquet(folder)
    return local(folder)


def test_scratch_goes_with_its_job(spark):
    with scratch_deleted(spark):
        outer, kept = store(spark, scratch_dir(spark, "test")), store(spark, fresh_dir(spark, "test"))
        with pytest.raises(RuntimeError), scratch_deleted(spark):
            inner = store(spark, scratch_dir(spark, "test"))
            raise RuntimeError
        assert os.path.exists(outer) and not os.path.exists(inner)
    assert os.path.exists(kept) and not os.path.exists(outer)


def test_only_own_folders_are_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        discard(spark, str(tmp_path))
    folder = fresh_dir(spark, "test")
    store(spark, folder)
    discard(spark, folder)
    assert not os.path.exists(local(folder)) and tmp_path.exists()
    with pytest.raises(ValueError):
        discard(spark, folder)
