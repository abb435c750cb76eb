"""The command-line task runner."""

import os

from clickpulse import cli
from tests.conftest import data_dir


def test_unknown_task_is_an_error_and_writes_nothing(spark, scratch):
    assert cli.main(["--folder", data_dir("odd"), "--out", scratch, "--task-id", "999"]) == 2
    assert os.listdir(scratch) == []


def test_runs_a_task_by_id(spark, scratch):
    assert cli.main(["--folder", data_dir("odd"), "--out", scratch, "--task-id", "8"]) == 0
    assert os.path.isdir(os.path.join(scratch, "area_top_product", "task_id=8"))
