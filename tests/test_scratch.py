"""Test that intermediate results are deleted from shared scratch space once no longer needed."""

from contextlib import nullcontext

import pytest

from cupel.session import (
    run_concurrently,
    materialize,
    materialize_step,
    scratch_scope,
    get_scratch_root,
)
from cupel.sinks.append import AppendTable
from cupel.streaming.update import Flow, run_update


@pytest.mark.parametrize("fails", [False, True])
def test_scratch_scope_cleans_up_only_its_own_files(spark, fails):
    outer_df = materialize(spark.range(3), "earlier")
    with pytest.raises(KeyError) if fails else nullcontext(), scratch_scope():
        run_concurrently(spark, *[lambda: materialize(outer_df, "scoped")] * 2)
        assert len(get_scratch_root(spark).names("scoped")) == 2
        if fails:
            raise KeyError
    assert not get_scratch_root(spark).names("scoped")
    assert outer_df.count() == 3


def test_step_result_is_cleaned_up_by_enclosing_scope(spark):
    with scratch_scope():
        result_df = materialize_step(
            spark, lambda: materialize(spark.range(3), "detour"), "outcome"
        )
        assert not get_scratch_root(spark).names("detour")
        assert result_df.count() == 3
    assert not get_scratch_root(spark).names("outcome")


def test_written_batch_leaves_no_scratch_files(warehouse):
    df = warehouse.spark.range(5)
    source, target = (
        AppendTable(warehouse, name, df.schema) for name in ("source", "target")
    )
    source.append(df, "all")

    def write_batch(batch):
        target.append(materialize(batch.rows, "halfway"), batch.tag)

    run_update(warehouse, Flow("copy", source.stream(), write_batch))
    assert not get_scratch_root(warehouse.spark).names("halfway")
    assert target.read().count() == 5
