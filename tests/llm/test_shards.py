from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from watchglass.llm.shards import Shard, answers, build_shard_messages

KEYS = (
    st.integers(0, 300) | st.integers(2**63 - 4, 2**63 - 1) | st.integers(0, 2**63 - 1)
)
BLOCKS = st.lists(st.dictionaries(KEYS, st.integers(0, 2**40)), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(BLOCKS, st.sampled_from([1, 100, 2**63 - 1]))
def test_each_block_receives_global_totals_for_its_keys(blocks, span):
    columns = (
        np.array(sorted(block.items()), np.int64).reshape(-1, 2).T for block in blocks
    )
    messages = pa.Table.from_batches(
        build_shard_messages(block_id, keys, [counts], span)
        for block_id, (keys, counts) in enumerate(columns)
    )
    shards = [
        Shard(messages.filter(pc.field("shard") == shard_id), 1)
        for shard_id in sorted(set(messages["shard"].to_pylist()))
    ]
    replies = [row for shard in shards for row in shard.reply(shard.totals).to_pylist()]

    totals = sum(map(Counter, blocks), Counter())
    for block_id, block in enumerate(blocks):
        block_replies = pa.scalar(
            [row["data"] for row in replies if row["block"] == block_id] or None,
            pa.list_(pa.binary()),
        )
        assert answers(block_replies, 1).ravel().tolist() == [
            totals[key] for key in sorted(block)
        ]
