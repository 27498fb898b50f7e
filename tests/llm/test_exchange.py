"""Test record routing, and that packets per sender stay bounded for any number of targets."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.exchange import (
    FAN_OUT,
    PACKET_SCHEMA,
    Exchange,
    pack_integers,
    decode_packets,
    unpack_integers,
)


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_integer_packing_round_trips(values):
    assert unpack_integers(pack_integers(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("n_targets", [1, 72, 72_000, 72_000_000])
def test_packets_per_sender_are_bounded_by_fan_out(n_targets):
    targets = np.random.default_rng(0).integers(n_targets, size=100_000)
    assert Exchange(n_targets).packets(0, targets).num_rows <= FAN_OUT


def test_routes_records_through_two_relay_levels(spark):
    exchange = Exchange(20, fan_out=3)
    values = np.arange(-300, 300).reshape(6, -1)
    batches = [
        exchange.packets(sender, payload % 20, payload)
        for sender, payload in enumerate(values)
    ]
    packets_df = spark.createDataFrame(pa.Table.from_batches(batches), PACKET_SCHEMA)
    delivered = exchange.delivered(packets_df).toArrow()
    for target in range(20):
        _, received = decode_packets(
            delivered.filter(delivered["lane"].to_numpy() == target)
        )
        assert sorted(received) == list(range(-300 + target, 300, 20))
