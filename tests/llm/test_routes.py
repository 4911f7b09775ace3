from __future__ import annotations

import numpy as np
import pytest

from moodwire.llm.arrays import mix64
from moodwire.llm.routes import MAX_FAN_OUT, plan_shuffle_stages


@pytest.mark.parametrize(
    ("n_bytes", "n_hops"), [(0, 1), (10**10, 1), (10**12, 2), (10**14, 2), (10**15, 3)]
)
def test_shuffle_fan_out_stays_bounded_as_corpus_grows(spark, n_bytes, n_hops):
    stages = plan_shuffle_stages(spark, n_bytes, 8 << 20)
    assert len(stages) == n_hops and stages[-1].buckets_per_range == 1
    assert all(
        stage.n_ranges * stage.buckets_per_range * (8 << 20) >= n_bytes
        for stage in stages
    )
    hashes = all_hashes = mix64(np.arange(100_000))
    for stage in stages:
        shuffle_blocks = dict(stage.deal(hashes, sender=-7))
        assert len(shuffle_blocks) <= MAX_FAN_OUT + 1 and sum(
            map(len, shuffle_blocks.values())
        ) == len(hashes)
        hashes = all_hashes // np.uint64(stage.n_ranges)
