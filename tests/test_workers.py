"""Python workers can run the grouped pandas functions from any working directory."""

from __future__ import annotations

import os
import subprocess
import sys


def test_grouped_fit_runs_outside_the_source_folder(tmp_path, small_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys, tempfile\n"
        f"sys.path.insert(0, {root!r})\n"
        "from helioframe.session import build_session\n"
        "from helioframe.plans.modeling import ridge_regression\n"
        "spark = build_session('local[2]', shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix='run-'))\n"
        f"print('rows', ridge_regression(spark, {small_dir!r}).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows" in done.stdout
