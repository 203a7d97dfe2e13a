"""Text, gzip and key/value sources on small files written by the tests."""

from __future__ import annotations

import gzip
import os
import uuid
from sparkmill.plans import connections


def _folder(scratch: str) -> str:
    path = os.path.join(scratch, f"src-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_gzip_capture_accounting_sees_carriage_returns(spark, scratch):
    base = _folder(scratch)
    folder = os.path.join(base, "file_name=cap-1")
    os.makedirs(folder)
    stored = ["x,1\r", "", "y,2", "\r"]  # invented capture lines, some with stray CRs
    with gzip.open(os.path.join(folder, "part-0.txt.gz"), "wt", newline="") as fh:
        fh.write("".join(s + "\n" for s in stored))
    row = connections.read_gzip_connections(spark, base).collect()[0]
    assert (row["file_name"], row["n_lines"], row["n_empty"], row["n_cr"]) == ("cap-1", 4, 2, 2)
