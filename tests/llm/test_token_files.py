"""Separator scans of flat files find every document, wherever blocks are cut."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import token_files


@pytest.mark.parametrize("block_tokens", [1, 7, 1 << 20])
def test_counts(spark, tmp_path, block_tokens):
    random = np.random.default_rng(1)
    want = []
    for name, closed in (("a.bin", True), ("b.bin", False), ("c.bin", True)):
        lengths = [0, 30, *random.integers(0, 9, 12).tolist(), 5] if name != "c.bin" else []
        ids, at = [], 0
        for i, n in enumerate(lengths):
            want.append((name, i, at, n))
            ids += [*random.integers(1, 50, n).tolist(), 0]
            at += n + 1
        np.array(ids if closed else ids[:-1], "<u2").tofile(tmp_path / name)
    found = token_files.count_tokens(spark, str(tmp_path), 0, "<u2", block_tokens)
    assert sorted(tuple(r) for r in found.collect()) == want
