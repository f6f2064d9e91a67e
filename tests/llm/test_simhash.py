"""SimHash fingerprints, links and components against brute force."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.simhash import distinct_documents, fingerprint, linked_fingerprints, near_duplicates, simhash_components


def fingerprint_by_hand(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_by_hand(nodes, linked) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints(spark):
    texts = [None, "", " \n", "One", "one TWO", "É é x a\vb\fc", "a b c a b c a b c", "wörter " * 70_000]
    assert [fingerprint(t) for t in texts] == [fingerprint_by_hand(t) for t in texts]


def test_links_equal_brute_force(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}) for _ in range(8)}
    for most in (1, 2, 3, 5):
        want = {tuple(sorted((signed(a), signed(b)))) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= most}
        got = linked_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "print long"), most).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = list(range(100))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(500, n) for n in range(501, 540)] + [(700, 700)]
    want = roots_by_hand({n for link in links for n in link}, links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def test_components_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    prints = {r.doc_id: fingerprint_by_hand(r.text) for r in docs}
    ids = sorted(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = roots_by_hand(ids, linked)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(spark, sf_small).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in ids}


def test_odd_rows(spark):
    schema = "doc_id long, text string, print string, root int, segment string"
    rows = [(4, "a b c d", "x", 1, "s"), (2, "A b C d", None, 1, "s"), (2, "A b C d", None, 1, "s"), (None, "x y z", "x", None, None), (None, "p q r", "x", 2, "s"), (9, None, "x", 2, "s"), (8, "", "x", 2, "s")]
    docs = spark.createDataFrame(rows, schema)
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "p q r"), (0, "x y z"), (2, "A b C d"), (8, "")]
    assert near_duplicates(docs.where(F.lit(False))).count() == 0
