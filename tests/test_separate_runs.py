"""Two applications sharing one warehouse folder each build their own tables."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from aevault import runs
from aevault.session import local_session
spark = local_session(cores=2, warehouse_dir={warehouse!r}, checkpoint_dir={checkpoints!r})
print("rows", runs.cleanse_vaccine_events_job(spark, {root!r}).count())
"""


def test_a_second_application_does_not_collide_with_the_first(small_root, tmp_path):
    code = SCRIPT.format(repo=str(REPO), warehouse=str(tmp_path / "wh"), checkpoints=str(tmp_path / "ck"), root=small_root)
    outputs = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
        assert run.returncode == 0, run.stderr[-2000:]
        outputs.append([line for line in run.stdout.splitlines() if line.startswith("rows")])
    assert outputs[0] == outputs[1] and outputs[0]
    assert len(list((tmp_path / "wh" / "aevault_runs").iterdir())) == 2
