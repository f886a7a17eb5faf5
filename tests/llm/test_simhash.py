"""Near-duplicate groups against a comparison of every pair."""

import random

import pytest
import xxhash

from districtflow.llm.components import connected_components
from districtflow.llm.simhash import _near, near_duplicates


def plain_fingerprint(text):
    """Bit by bit, straight from the definition."""
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in small.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints, bits):
    root = {i: i for i, _ in fingerprints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in fingerprints:
        for j, b in fingerprints:
            if i < j and (a ^ b).bit_count() <= bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in fingerprints}


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    texts = ["", None, " \n", "one", "One\ttwo", "one two"]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(12):  # each differs from the one before in a word
            base[draw.randrange(400)] = draw.choice(words)
            texts.append("  ".join(base))
    docs = list(enumerate(texts, start=10))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in docs]
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == dict(prints)
    groups = plain_groups(prints, 2)
    assert {r.doc_id: r.component_id for r in found} == groups
    assert 12 < len(set(groups.values())) < 100  # links, chains of links and texts apart all occur


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(4, "a b c d", "x"), (4, "a b c d", "x"), (None, "a b c d", "y"), (None, "alone here now", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = near_duplicates(df)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicates(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(df, max_bits=3)


def test_links_send_no_variants_to_the_driver(spark):
    fingerprints = spark.createDataFrame([(0b0000,), (0b0011,), (0b1111,), (-1,)], "fp long")
    links = _near(fingerprints, 2)
    assert {(r.a, r.b) for r in links.collect()} == {(0b0011, 0b0000), (0b1111, 0b0011)}
    # Every fingerprint has 65 variants, whose number the optimizer doesn't foresee.
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1500)]
    ring = [(2000 + i, 2000 + (i + 7) % 50) for i in range(50)]
    links = [*chain, *star, *ring, (7, 7), (None, 8)]
    random.Random(2).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == len(roots) == 301 + 500 + 50
    assert set(roots.values()) == {100, 1000, 2000}
    assert roots[400] == 100 and roots[1499] == 1000 and roots[2049] == 2000
