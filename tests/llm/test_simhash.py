import itertools
import random

import pytest
import xxhash

from tests.llm.corpus import DOCS, ODD_TEXTS, documents, words
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text, shingle=4):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    tokens = [w for w in low.split(" ") if w]
    if not tokens:
        return 0
    n = min(shingle, len(tokens))
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + n]).encode(), 42) for i in range(len(tokens) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(links, nodes):
    """Smallest reachable node of each node, by brute force."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_fingerprint_matches_plain_version():
    for text in [*ODD_TEXTS, "One TWO three", " ".join(words(1, 300)), "x y z w " * 50]:
        got = fingerprint(None if text is None else text.encode(), 4) % (1 << 64)
        assert got == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("block", [3, 10_000])
def test_links_lose_no_pair(spark, distance, block):
    r = random.Random(distance)
    prints = {r.getrandbits(64) for _ in range(40)} | {0}
    for p in list(prints) * 6:  # neighbours at 0 to distance + 2 bits, also of each other
        for b in r.sample(range(64), r.randint(0, distance + 2)):
            p ^= 1 << b
        prints.add(p)
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(rows, "id long, fp long"), distance, block)
    got = {i: i for i in range(len(prints))} | {x.node: x.component for x in connected_components(links).collect()}
    near = [(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(prints), 2) if (a ^ b).bit_count() <= distance]
    assert got == groups_of(near, range(len(prints)))


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(300, 300), (200, 201), (201, 200)]
    links += [(r.randint(400, 600), r.randint(400, 600)) for _ in range(90)]
    r.shuffle(links)
    got = {x.node: x.component for x in connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()}
    low = groups_of(links, {n for link in links for n in link})
    assert got == {n: c for n, c in low.items() if any(n in link and link[0] != link[1] for link in links)}


def test_near_duplicates_matches_brute_force(spark):
    base = words(3, 400)
    near = [" ".join(w if j != i * 7 else "changed" for j, w in enumerate(base)) for i in range(12)]
    texts = [*ODD_TEXTS, *near, " ".join(base).upper(), " ".join(words(4, 30)), "long " * 40_000]
    prints = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    low = groups_of(pairs, range(len(texts)))
    docs = documents(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", low[i]) for i in low}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(low.values())


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(3, "same text"), (3, "same text"), (None, "same text"), (None, "alone")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]


def test_one_row_of_each_group_stays(spark):
    one, two = " ".join(words(8, 60)), " ".join(words(9, 60))
    rows = [(5, one), (5, two), (3, one), (3, one), (None, two), (None, "alone"), (None, "alone"), (8, None), (9, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, one), (5, two), (None, "alone"), (8, None)]))
