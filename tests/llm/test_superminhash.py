"""SuperMinHash against a literal version, and its groups against all pairs."""

import itertools
import random
import re

import numpy as np

from wharf.llm import superminhash
from wharf.llm.shingles import mix


def literal(shingles, registers):
    """The signature of one set, shingle by shingle with whole permutations."""
    out = [2**64 - 1] * registers
    for shingle in shingles:
        order = list(range(registers))
        for visit in range(registers):
            drawn = mix(np.array([int(shingle) + (visit << 32) & (2**64 - 1)], np.uint64))
            place = visit + (int(drawn[0]) & 0xFFFFFFFF) * (registers - visit) // 2**32
            order[visit], order[place] = order[place], order[visit]
            out[order[visit]] = min(out[order[visit]], visit << 56 | int(mix(drawn)[0]) >> 8)
    return out


def test_signatures_equal_the_literal_version():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (1, 2, 0, 5, 40, 300)]
    found = superminhash.signatures(np.concatenate(sets), np.array([len(s) for s in sets]), 20)
    assert found.tolist() == [literal(s, 20) for s in sets]


def test_equal_registers_estimate_the_similarity():
    rng = np.random.default_rng(2)
    for size in (8, 60, 900):
        shares = []
        for _ in range(60):
            pool = rng.integers(0, 2**63, size * 5 // 4).astype(np.uint64)
            a, b = pool[:size], pool[-size:]
            found = superminhash.signatures(np.concatenate([a, b]), np.array([size, size]))
            shares.append((found[0] == found[1]).mean())
        assert abs(np.mean(shares) - 0.6) < 0.03


def groups(texts):
    """Set size and component of each text by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = dict(enumerate([None, "", " \n\t ", "One two", "one  TWO", "one two three", "ÉTÉ un", "été un", "x" * 50_000]))
    quoted = " ".join(f"quoted{i}" for i in range(60))
    for size in (4, 9, 30, 120, 700):
        words = [f"s{size}x{i}" for i in range(size)]
        for _ in range(12):
            changed = [w if rng.random() > 0.03 * rng.random() else "z" + str(rng.random()) for w in words]
            texts[len(texts)] = " ".join(changed[: size - rng.randrange(max(size // 10, 1))])
            texts[len(texts)] = f"{quoted} " + " ".join(f"u{rng.random()}" for _ in range(size))
    columns = "doc_id long, text string, word string, content int, s long, kept string"
    rows = [(i, t, "x", 1, 2, "y") for i, t in texts.items()]
    found = superminhash.near_duplicates(spark.createDataFrame([*rows, rows[30], (None, texts[9], "", 0, 0, "")], columns)).collect()
    assert len(found) == len(texts) + 2
    assert {tuple(r) for r in found if r.doc_id is not None} == groups(texts)


def test_no_documents(spark):
    assert superminhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
