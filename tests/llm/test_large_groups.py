"""Near duplicates in groups far beyond a block, against all pairs.  The texts are made up for the test."""

from itertools import combinations

import pytest

from ledgerlens.llm import near_duplicates


@pytest.mark.parametrize("in_common", [0, 2])
def test_groups_of_many_blocks_equal_all_pairs(spark, monkeypatch, in_common):
    for name, value in (("SET_BLOCK", 4), ("SIGNATURE_BLOCK", 5), ("IN_COMMON", in_common)):
        monkeypatch.setattr(near_duplicates, name, value)
    words = [f"w{k}" for k in range(400)]
    chain = [words[3 * k : 3 * k + 100] for k in range(30)]  # each is near the next ones only
    copies = [[*words[200:280], f"own{k}", *words[281:330]] for k in range(40)]
    looser = [[*words[200:280], *(f"x{k}-{i}" for i in range(11)), *words[291:330]] for k in range(12)]  # similar, but not enough
    texts = chain + copies + looser
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    assert len(set(component)) == 2 + len(looser)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(component))
