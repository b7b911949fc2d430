"""The command line runs the whole flow in its own Spark application."""

import os
import subprocess
import sys

from tests.conftest import data_dir


def test_refresh_command_prints_passing_checks(scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "staylens", "refresh", "--input", data_dir("sf0.001"), "--output",
         os.path.join(scratch, "out"), "--shuffle-partitions", "4"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    for check in ("listing_rows", "listing_key_repeats", "host_rows", "host_key_repeats", "host_orphans_strict"):
        assert check in done.stdout
