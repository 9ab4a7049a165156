import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from planlens.llm import linking
from planlens.llm.arrays import Int64HashTable
from planlens.llm.words import count_words, hash_words
from tests.builders import rows_of
from tests.llm.builders import make_df, min_id_per_component, words_of

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 5)


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_hash_table_lookup_matches_linear_search(keys, probe_keys):
    table = Int64HashTable(np.array(keys, np.int64), slots_per_key=1)
    expected = [keys.index(key) if key in keys else -1 for key in keys + probe_keys]
    assert table.find(np.array(keys + probe_keys, np.int64)).tolist() == expected
    assert [table.find_one(key) for key in keys + probe_keys] == expected


@settings(deadline=None)
@given(st.lists(st.text("aAbbbbbbbéÉ\x00\x1f \t\r", max_size=60), min_size=1))
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, n_words = hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in words_of(text)]
    assert n_words.tolist() == [len(words_of(text)) for text in texts]
    assert n_words.tolist() == count_words(pa.array(texts)).to_pylist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_connected_components_use_min_id_as_root(edges):
    ids, roots = linking.local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(ids, roots)) == min_id_per_component(
        {node for edge in edges for node in edge}, edges
    )


def test_chain_spanning_multiple_tasks_has_single_root(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 15)
    edges_df = make_df(
        spark, "a long, b long", [(node, node + 1) for node in range(40)]
    )
    assert rows_of(linking.find_component_roots(edges_df)) == [
        (node, 0) for node in range(1, 41)
    ]
