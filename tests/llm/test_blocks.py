import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.blocks import (
    partition_by_key,
    make_hash_lookup,
    pack,
    sort_keys,
    unpack,
    unpack_all,
)

integers = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))


@settings(deadline=None)
@given(integers, integers)
def test_pack_unpack_round_trip(values, other_values):
    columns = [values, sorted(other_values), [abs(value) >> 20 for value in values]]
    block = pack(np.array(column, np.int64) for column in columns)
    assert [column.tolist() for column in unpack(block)] == columns


@settings(deadline=None)
@given(integers.filter(len), st.integers(1, 50))
def test_partition_by_key_preserves_keys_and_sort_order(values, num_shards):
    keys, sort_indices = sort_keys(np.array(values, np.int64))
    shard_ids, blocks = partition_by_key(keys, [keys], num_shards)
    assert shard_ids == sorted(set(shard_ids) & set(range(num_shards)))
    assert (
        unpack_all(blocks)[0].tolist()
        == [values[i] for i in sort_indices]
        == sorted(values)
    )


@settings(deadline=None)
@given(integers, integers)
def test_hash_lookup_finds_exactly_the_known_keys(known_keys, other_keys):
    probe_keys = [*other_keys, *known_keys[::2]]
    found, indices = make_hash_lookup(np.array(known_keys, np.int64))(
        np.array(probe_keys, np.int64)
    )
    assert found.tolist() == [key in known_keys for key in probe_keys]
    assert [known_keys[i] for i in indices] == [
        key for key in probe_keys if key in known_keys
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(integers, st.integers(0, 63), st.booleans()), min_size=1))
def test_unpack_all_concatenates_blocks_with_mixed_widths_and_sort_orders(column_specs):
    columns = [
        [value >> shift for value in (sorted(values) if ascending else values)]
        for values, shift, ascending in column_specs
    ]
    (concatenated,) = unpack_all(
        pack([np.array(column, np.int64)]) for column in columns
    )
    assert concatenated.dtype == np.int64 and concatenated.tolist() == sum(columns, [])


def test_small_lookup_avoids_sorting_most_known_keys(monkeypatch):
    known_keys = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    sort_sizes = []

    def sort_keys_spy(keys):
        sort_sizes.append(len(keys))
        return sort_keys(keys)

    monkeypatch.setattr("tillhouse.llm.blocks.sort_keys", sort_keys_spy)
    found, indices = make_hash_lookup(known_keys)(known_keys[:600])
    assert found.all() and indices.tolist() == list(range(600))
    assert sum(sort_sizes) < len(known_keys) / 4
