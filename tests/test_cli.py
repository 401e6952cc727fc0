"""The command line lists queries and prints one."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def test_cli_lists_and_runs_a_query(small_root, tmp_path):
    listed = subprocess.run([sys.executable, "-m", "aevault", "--list"], cwd=REPO, capture_output=True, text=True, timeout=120)
    assert listed.returncode == 0 and "compare_by_month" in listed.stdout.split()
    out = tmp_path / "result"
    ran = subprocess.run(
        [sys.executable, "-m", "aevault", "hospitalizations_by_sex", small_root, "--out", str(out), "--warehouse", str(tmp_path / "wh")],
        cwd=REPO, capture_output=True, text=True, timeout=300,
    )
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert any(out.glob("*.parquet"))
