from collections import Counter

import numpy as np

from stridelake.llm import batches, census
from stridelake.llm.batches import columns_of, unpack_ragged
from stridelake.llm.census import hash_rows, map_with_counts
from stridelake.sources.scratch import ScratchSpace
from tests.sheets import frame


def test_counts_hashes_across_all_blocks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    monkeypatch.setattr(census, "HASHES_PER_BUCKET", 300)
    rng = np.random.default_rng(0)
    rows = [
        np.array(
            [2**64 - 1, *rng.integers(0, 3000, n % 20).tolist()][n % 2 :], np.uint64
        )
        for n in range(500)
    ]
    df = frame(
        spark,
        [(n, hashes.tobytes()) for n, hashes in enumerate(rows)],
        "id bigint, hashes binary",
    )
    with ScratchSpace(spark) as scratch:
        hash_counts = map_with_counts(
            hash_rows(df.repartition(4), columns_of, "id bigint", scratch),
            lambda block, counts: {
                "hash": unpack_ragged(block["hashes"], np.int64)[0],
                "n": counts,
            },
            "hash bigint, n bigint",
        ).collect()
    expected = Counter(np.concatenate(rows).view(np.int64).tolist())
    assert Counter(map(tuple, hash_counts)) == {
        (value, count): count for value, count in expected.items()
    }
