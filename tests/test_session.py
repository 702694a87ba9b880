import threading
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tidevault.concurrency import run_in_parallel
from tidevault.operators.frames import materialize
from tidevault.session import SHARED_FOLDER_SETTING, get_shared_folder


def test_materialize_writes_files_to_shared_folder(spark):
    paths = [urlparse(uri).path for uri in materialize(spark.range(3)).inputFiles()]
    assert paths
    assert all(
        path.startswith(urlparse(get_shared_folder(spark)).path) for path in paths
    )


def test_cluster_uses_configured_shared_folder_without_local_fallback():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_in_parallel_runs_concurrently_and_preserves_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def wait_at_barrier(item):
        barrier.wait()
        return item

    assert run_in_parallel(spark, wait_at_barrier, "abc") == ["a", "b", "c"]


@pytest.mark.parametrize(("keep_going", "expected"), [(False, [1]), (True, [1, 2])])
def test_run_in_parallel_fails_fast_unless_keep_going(spark, keep_going, expected):
    processed = []

    def process_item(item):
        if not item:
            raise ValueError("made-up fault")
        processed.append(item)

    with pytest.raises(ValueError, match="made-up fault"):
        run_in_parallel(
            spark, process_item, [1, 0, 2], workers=1, keep_going=keep_going
        )
    assert processed == expected
