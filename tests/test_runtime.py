from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from freshjoin.runtime import (
    CHECKPOINT_SETTING,
    list_stale_artifacts,
    get_shared_folder,
    materialize,
)


def make_session_stub(master, settings):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = make_session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    assert cluster_session.sparkContext.folder is None


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_session_stub(master, {}))


def test_local_session_reuses_temporary_folder():
    local_session = make_session_stub("local[4]", {})
    assert (
        get_shared_folder(local_session)
        == get_shared_folder(local_session)
        == local_session.sparkContext.folder
    )


def test_list_stale_artifacts_filters_by_age(spark):
    artifact_name = Path(materialize(spark.range(1)).inputFiles()[0]).parent.name
    assert artifact_name in [
        Path(path).name for path in list_stale_artifacts(spark, timedelta(0))
    ]
    assert list_stale_artifacts(spark, timedelta(days=1)) == []
