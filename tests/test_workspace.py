"""Tests for the storage location and cleanup of intermediate tables."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from primaledger.session import SMALL_FILES_CONFIG, defaults
from primaledger.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_working_folder,
    tidy_up,
)


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.configure_mock(master="yarn", applicationId="app-1")
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_unique_working_dirs_under_shared_dir():
    session = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first_dir = new_working_folder(session, "step")
    second_dir = new_working_folder(session, "step")
    assert first_dir.startswith("hdfs:///shared/primaledger/app-1/step-")
    assert first_dir != second_dir


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_working_folder(mock_cluster_session({}), "step")


def test_cleanup_removes_only_tables_created_inside_context(spark):
    def materialize_to_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = materialize_to_file()
    with pytest.raises(ZeroDivisionError), tidy_up():
        scoped_file = materialize_to_file()
        assert scoped_file.exists()
        raise ZeroDivisionError
    assert (
        existing_file.exists(),
        scoped_file.parent.exists(),
        materialize_to_file().exists(),
    ) == (True, False, True)


def test_default_config_stays_set_until_last_context_exits(spark):
    [(key, value)] = SMALL_FILES_CONFIG.items()
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(defaults(spark, SMALL_FILES_CONFIG))
        second_stack.enter_context(defaults(spark, SMALL_FILES_CONFIG))
        first_stack.close()
        assert spark.conf.get(key) == value
    assert spark.conf.get(key, None) is None
