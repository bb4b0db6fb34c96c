from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reelhouse.llm.arrays import mix64
from reelhouse.llm.exchange import (
    HOP_BITS,
    REQUEST_SCHEMA,
    KEYS_PER_SHARD,
    Exchange,
    decode_responses,
)


@pytest.mark.parametrize(
    "exchange", [Exchange((3,), 64), Exchange((2, 4), 36), Exchange((1, 3, 5), 64)]
)
def test_every_requester_receives_totals_regardless_of_hop_count(spark, exchange):
    rng = np.random.default_rng(1)
    payloads = {}
    totals = [Counter(), Counter()]
    first_flag_counts = Counter()
    for requester in range(25):
        hashes = mix64(rng.choice(900, 20 * requester, replace=False).astype(np.uint64))
        payloads[requester << 32] = hashes, [
            rng.integers(limit, size=len(hashes)) for limit in (2, 10**12)
        ]
    for hashes, counts in payloads.values():
        for total, column in zip(totals, counts):
            total.update(dict(zip(hashes, column)))

    requests = pa.concat_tables(
        exchange.ask(requester, *payload) for requester, payload in payloads.items()
    )
    responses = exchange.answer(
        spark.createDataFrame(requests, REQUEST_SCHEMA)
    ).toArrow()
    for requester, (hashes, counts) in payloads.items():
        actual, is_first = decode_responses(
            hashes, responses.filter(pc.equal(responses["asker"], requester)), 2
        )
        assert (
            actual.tolist() == [[total[key] for key in hashes] for total in totals]
            and counts[0][is_first].all()
        )
        first_flag_counts.update(hashes[is_first])
    assert first_flag_counts == dict.fromkeys(+totals[0], 1)


@pytest.mark.parametrize("keys", [0, 10**8, 10**10, 10**14])
def test_shard_size_and_hop_fanout_are_bounded_at_any_scale(keys):
    depths = Exchange.sized(keys, tasks=50_000).depths
    assert (
        keys >> depths[-1] <= KEYS_PER_SHARD
        and 0 < min(np.diff([0, *depths])) <= max(np.diff([0, *depths])) <= HOP_BITS
    )
