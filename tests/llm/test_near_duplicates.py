"""Vector and text near-duplicates against brute force, with odd rows made up for the tests."""

import numpy as np
import pytest
import xxhash

from cardwatch.llm.embedding_dedup import near_duplicate_vectors, table_count
from cardwatch.llm.links import connected_components, link_members
from cardwatch.llm.simhash_dedup import fingerprint, near_duplicate_texts


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + rng.standard_normal(16) * 0.05).tolist(), int(i % 2)) for i in range(90)]
    rows += [(100 + i, rows[0][1], 0) for i in range(5)] + [(110, [2 * x for x in rows[0][1]], 0)]
    odd = [(200, None, 0), (201, [], 0), (202, [0.0] * 16, 0), (203, [None] * 16, 0), (204, [float("nan")] * 16, 0),
           (205, [float("inf")] * 16, 0), (206, rows[0][1], None), (207, rows[0][1][:8], 0)]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>, n_links int")
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table, "id", "v", "n_links").collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    linked = [(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(near)) if i != j and rows[i][2] == rows[j][2]]
    root = components([r[0] for r in rows], linked)
    assert linked
    for i, _, _ in rows:
        assert got[i] == (sum(a == i for a, _ in linked), root[i], root[i] == i)
    assert all(got[i] == (0, i, True) for i, _, _ in odd)


def test_more_tables_for_lower_thresholds():
    assert table_count(0.9, 16, 1e-6) > table_count(0.98, 16, 1e-6) > 1


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 50), (50, 75), (75, 100), (7, 7)]
    table = spark.createDataFrame(edges, "a long, b long")
    found = connected_components(table, "a", "b").collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.component for r in found} == components({x for e in edges for x in e}, edges)


def test_blocks_of_a_large_bucket_lose_no_pair(spark):
    members = spark.range(70).selectExpr("id", "1L as bucket")

    def next_to(left, right):
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        linked = np.abs(a[:, None] - b[None, :]) == 1
        return linked, linked.astype(np.int64), linked.astype(np.int64)

    rows = link_members(members, next_to, block_rows=8).collect()
    counts = {}
    for r in rows:
        counts[r.id] = counts.get(r.id, 0) + r.n
    assert counts == {i: 1 if i in (0, 69) else 2 for i in range(70)}


def plain_fingerprint(text, n):
    words = text.lower().split() if text else []
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_texts_match_brute_force(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(8)]
    texts = [b if k == 0 else b + " end" * (k % 3) for b in base for k in range(6)]
    texts += [None, "", " \n ", "one", "ONE", "two words", "x " * 50_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as bucket")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_texts(table).collect()}
    bits = [plain_fingerprint(t, 3) for t in texts]
    pairs = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    root = components(range(len(bits)), pairs)
    assert got == {i: (f"{b:016x}", root[i]) for i, b in enumerate(bits)}


def test_every_two_bit_change_is_found(spark):
    start = fingerprint(b"a b c d", 3)
    from cardwatch.llm.simhash_dedup import position_index

    flipped = [start ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i)]
    signed = [(n, int(np.uint64(x).astype(np.int64))) for n, x in enumerate([start, *flipped])]
    index = position_index(spark.createDataFrame(signed, "id long, fingerprint long"), 2)
    first = index.where("id = 0").select("bucket")
    assert index.join(first, "bucket").select("id").distinct().count() == len(signed)


def test_distance_beyond_the_index_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicate_texts(spark.createDataFrame([(1, "a")], "doc_id long, text string"), max_distance=4)
