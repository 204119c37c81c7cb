"""SimHash near-duplicates against brute force on texts made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from tickertape.llm import simhash


def _plain(text):
    """The fingerprint bit by bit."""
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(ids, prints, distance=2):
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    least = {}
    for r, i in zip(root, ids):
        least[r] = min(i, least.get(r, i))
    return [least[r] for r in root]


def _texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE TWO", "Größe ÄÖ ß x", "a\x0bb\x0cc d"]
    for _ in range(15):
        words = [str(rng.randint(0, 99)) for _ in range(rng.choice([5, 60, 400]))]
        texts += [" ".join(words)] * 2 + [" ".join([*words[:-1], str(k)]) for k in range(6)]
    return texts


def test_fingerprints_and_components_match_brute_force(spark):
    texts = _texts()
    random.Random(5).shuffle(texts)
    rows = [(i * 7 % 1009, text, "kept out") for i, text in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    prints = [_plain(text) for _, text, _ in rows]
    wanted = {(i, f"{p:016x}", c) for (i, _, _), p, c in zip(rows, prints, _components([r[0] for r in rows], prints))}
    assert {tuple(r) for r in got} == wanted and len(got) == len(rows)
    assert len({c for _, _, c in wanted}) < len(set(prints)), "some different fingerprints are linked"


def _crowd(rng, n):
    """Fingerprints around a few centres, with neighbours up to four bits away."""
    centres = [rng.getrandbits(64) for _ in range(6)]
    found = {rng.getrandbits(64) for _ in range(n // 4)}
    while len(found) < n:
        bits = rng.choice(centres)
        for _ in range(rng.randint(0, 4)):
            bits ^= 1 << rng.randrange(64)
        found.add(bits)
    return np.array(sorted(found), np.uint64)


@pytest.mark.parametrize("pairs", [2_000_000, 500])
def test_the_hierarchy_finds_every_near_pair(monkeypatch, pairs):
    monkeypatch.setattr(simhash, "_PAIRS", pairs)
    bits = _crowd(random.Random(1), 900)
    group = np.sort(np.random.default_rng(1).integers(0, 4, len(bits)))
    order = np.lexsort((simhash.gray_rank(bits), group))
    bits, group = bits[order], group[order]
    got = {(int(a), int(b)) for left, right in simhash.near_pairs(bits, group) for a, b in zip(left, right)}
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    wanted = set(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near & (group[:, None] == group[None, :]), 1)))))
    assert got == wanted and len(wanted) > 100


def test_gray_order_has_neighbours_one_bit_apart():
    codes = np.array([i ^ i >> 1 for i in range(1000)], np.uint64)
    assert simhash.gray_rank(codes).tolist() == list(range(1000))


def test_crowded_buckets_are_dealt_again_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 5)
    bits = _crowd(random.Random(2), 300)
    table = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    met = {}
    for row in simhash._bucketed(table).collect():
        met.setdefault(row.group, set()).add(row.bits & (1 << 64) - 1)
    near = [(int(a), int(b)) for i, a in enumerate(bits) for b in bits[:i] if int(a ^ b).bit_count() <= 2]
    assert near and all(any({a, b} <= group for group in met.values()) for a, b in near)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
