"""Tests that writes limit task size and restore the session configuration afterwards."""

import pytest

from tests.helpers import SimulatedJobFailure
from wattloom.session import session_setting
from wattloom.storage.scratch import materialize
from wattloom.storage.sizing import (
    INITIAL_PARTITION_NUM_KEY,
    SPLIT_BYTES,
    bounded_writer,
    estimate_input_bytes,
)


def test_large_file_is_split_across_tasks_even_on_one_core(spark):
    source_df = materialize(
        spark.range(0, 4_000_000, 1, 1).selectExpr("xxhash64(id) AS noise")
    )
    with session_setting(spark, "spark.sql.files.openCostInBytes", "128m"):
        copy_df = materialize(source_df)
    assert (
        len(copy_df.inputFiles()) >= estimate_input_bytes(source_df) // SPLIT_BYTES >= 3
    )
    assert copy_df.count() == 4_000_000


def test_overlapping_and_failed_writes_restore_session_config(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedJobFailure), bounded_writer(spark.range(10**8)):
        n_partitions = int(spark.conf.get(INITIAL_PARTITION_NUM_KEY))
        with bounded_writer(spark.range(1)):
            pass
        assert int(spark.conf.get(INITIAL_PARTITION_NUM_KEY)) == n_partitions > 200
        raise SimulatedJobFailure
    assert spark.conf.getAll == original_conf
