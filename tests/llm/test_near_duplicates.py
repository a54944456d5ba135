"""Near duplicates against fingerprints computed bit by bit and links found by comparing all pairs."""

import random

import xxhash

from tallyframe.llm.near_duplicates import fingerprint_links, near_duplicates, one_per_group


def plain_fingerprint(text, size=4):
    words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most=4):
    least = list(range(len(prints)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most:
                x, y = sorted((root(i), root(j)))
                least[y] = x
    return [root(i) for i in range(len(prints))]


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(150)]
    for t in texts[:60]:
        parts = t.split()
        parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append("\n".join(parts).upper())
    return [*texts, *texts[:20], None, "", " \t\x0b ", "É Ö x", "word", "one two three", "word " * 5000]


def test_fingerprints_and_components_equal_the_plain_ones(spark):
    texts = made_up_texts()
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))} == got


def test_links_connect_the_same_fingerprints_as_all_pairs(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(3000):  # chains and one crowded neighbourhood
        base = prints[0] if rng.random() < 0.8 else rng.choice(prints)
        prints.append(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted(set(prints))
    index = {p: i for i, p in enumerate(prints)}
    table = spark.createDataFrame([(p - (1 << 64) * (p >> 63),) for p in prints], "print long")
    links = [(index[r.a % (1 << 64)], index[r.b % (1 << 64)]) for r in fingerprint_links(table).collect()]
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    assert least == plain_components(prints)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "x y z")], schema)
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(7, 7), (7, 7), (None, 7), (None, None)]


def test_different_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(50)) for name in ("a", "b", "c")]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[2])], "doc_id long, text string")
    assert sorted(one_per_group(docs).collect()) == [(1, texts[0]), (1, texts[1]), (2, texts[2])]
