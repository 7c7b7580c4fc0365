"""Publishing to the model store by one and by several publishers."""

from __future__ import annotations

import os
import threading

import pytest
from curbcast.sources import store

WEIGHTS = "station_id long, feature string, weight double"


def _weights(spark, *stations, weight=1.0):
    return spark.createDataFrame([(station, "intercept", weight) for station in stations], WEIGHTS)


def test_a_commit_on_an_old_version_is_refused(spark, scratch_dir):
    location = f"{scratch_dir}/refused"
    assert store.latest_commit(spark, location) == (0, None)
    first = store.publish_version(spark, location, _weights(spark, 1))
    store.publish_version(spark, location, _weights(spark, 1, 2), after=1)
    with pytest.raises(store.StaleVersionError):
        store.publish_version(spark, location, _weights(spark, 1, 3), after=1)
    number, version = store.latest_commit(spark, location)
    assert number == 2 and version != first
    assert store.read_version(spark, location, version).count() == 2


def test_only_results_stored_outside_the_block_stay(spark):
    keep = store.checkpointer(spark)
    with store.temporary_results(spark):
        save = store.checkpointer(spark)
        with store.temporary_results(spark):
            inner = store.checkpointer(spark)(spark.range(3))
            rows = save(inner)
        assert rows.count() == 3 and not _exists(inner)
        kept = keep(rows)
    assert kept.count() == 3 and not _exists(rows)


def _exists(df) -> bool:
    return any(os.path.exists(name.removeprefix("file://")) for name in df.inputFiles())
