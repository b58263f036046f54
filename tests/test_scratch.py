"""Test the location and cleanup of scratch files."""

import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest

from tillbook.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    working_copy,
)


def session_without_checkpoint_folder(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in df.inputFiles()
    )


def test_working_copy_is_cleaned_up_on_exception(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    with pytest.raises(KeyError), working_copy(spark.range(3), "short-lived"):
        assert list(shared_dir.glob("*/short-lived-*"))
        raise KeyError
    assert not list(shared_dir.glob("*/short-lived-*"))


def test_application_cleans_up_only_its_own_scratch_files(tmp_path):
    other_run_dir = tmp_path / "tillbook-of-another-run"
    other_run_dir.mkdir()
    script = f"""
from tillbook.scratch import materialize
from tillbook.session import local_session
spark = local_session(1, {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
print(materialize(spark.range(1), "numbers").inputFiles()[0])
"""
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        text=True,
        timeout=300,
    )
    assert f"{tmp_path}/tillbook-" in output
    assert list(tmp_path.glob("tillbook-*")) == [other_run_dir]


def test_temp_dir_fallback_requires_local_master():
    assert get_shared_folder(session_without_checkpoint_folder("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session_without_checkpoint_folder("yarn"))
