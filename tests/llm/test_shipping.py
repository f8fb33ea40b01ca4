"""Test that Spark workers can import the package when it is only on the driver's sys.path."""

import os
import subprocess
import sys
from pathlib import Path

import secondsale

DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from secondsale.llm.queries import token_counts
from secondsale.session import build_session
assert token_counts(build_session(settings={"spark.master": "local[1]"}), sys.argv[2]).collect()
"""


def test_workers_import_package_without_installation(odd_corpus, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(secondsale.__file__).parents[1]),
        odd_corpus,
    ]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
