"""Packed pieces put every document together again, and the chosen cuts are the cheapest there are."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.bpe import Coder, definition_of
from quarry.llm.packing import TextEncoder, breaks, choose_cuts, pack_documents


@pytest.fixture(scope="module")
def definition():
    return definition_of()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 16), st.sampled_from([1, 4, 32])), min_size=1, max_size=12))
def test_cuts_are_the_cheapest(gaps):
    at = np.concatenate([[0], np.cumsum([g for g, _ in gaps])])
    cost = np.array([0, *(c for _, c in gaps)])

    def price(cuts: list[int]) -> float:
        total = 0
        for i, j in zip(cuts, cuts[1:], strict=False):
            n = int(at[j] - at[i])
            total += cost[j] + (np.inf if n > 16 else 0 if n & (n - 1) == 0 else 16 - n)
        return total

    last = len(at) - 1
    every = [[0, *(k for k in range(1, last) if chosen >> k & 1), last] for chosen in range(0, 1 << last, 2)]
    found = np.searchsorted(at, choose_cuts(at, cost, 16)).tolist()
    assert price(found) == min(map(price, every))


def test_long_stretches_get_more_breaks():
    at, cost = breaks(np.array([10, 400]), np.array([400, 405]))
    assert (np.diff(at) <= 64).all()
    assert dict(zip(at.tolist(), cost.tolist(), strict=True))[400] == 1


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'.aAstS<|>")), max_size=60))
def test_texts_encode_as_their_merges_say(definition, text):
    held = test_texts_encode_as_their_merges_say.__dict__
    if "both" not in held:
        held["both"] = TextEncoder(definition), Coder(definition)
    encoder, coder = held["both"]
    assert encoder.encode(text).tolist() == coder.encode(text)


def test_pieces_make_up_every_document(spark, definition):
    # Made-up texts: empty, repeated, very long, without sentences, with a control string.
    texts = {1: "One. Two! Three?\nFour " * 40, 2: None, 3: "", 4: "word " * 5000, 5: "x" * 20_000, 6: "a<|endoftext|>b",
             7: "Some sentence here. " * 9000}
    data = [(i, t, "s") for i, t in texts.items()] + [(None, "no id", "s"), (8, "twice", "s"), (8, "twice", "s")]
    docs = spark.createDataFrame(data, "doc_id int, text string, start string").repartition(3)
    pieces = pack_documents(docs, definition).collect()
    coder = Coder(definition)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert sorted((p.start, p.length) for p in by_doc.pop(8)) == [(0, p.length) for p in pieces if p.doc_id == 8]
    for doc_id, found in by_doc.items():
        ids = [*coder.encode((texts.get(doc_id) or "") if doc_id else "no id"), 0]
        found.sort(key=lambda p: p.start)
        assert [p.start for p in found] == np.cumsum([0, *(p.length for p in found)])[:-1].tolist()
        assert np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist() == ids
        assert {p.doc_tokens for p in found} == {len(ids)}
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == np.cumsum([0, *(p.length for p in found)])[:-1].tolist()
        assert sum(p.length for p in found) <= 1024


def test_no_documents_give_no_pieces(spark, definition):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), definition).collect() == []
