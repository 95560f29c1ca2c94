"""Where durable state goes when the session does or does not name a folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from kopascore.session import checkpoint_root, fresh_dir


def _session(master: str, setting: str | None):
    conf = SimpleNamespace(get=lambda key, default=None: setting if setting is not None else default)
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master, applicationId=f"app-{master}"))


def test_setting_is_used_when_present():
    assert checkpoint_root(_session("yarn", "hdfs:///shared/ck")) == "hdfs:///shared/ck"


def test_local_session_without_setting_gets_one_private_folder():
    first = checkpoint_root(_session("local[2]", None))
    assert first == checkpoint_root(_session("local[2]", None))
    assert fresh_dir(_session("local[2]", None), "x") != fresh_dir(_session("local[2]", None), "x")


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn", None))
