"""Groups of documents with overlapping n-grams against all pairs."""

import random
import re

import numpy as np
import pytest

from clipyard.llm import ngram_join as nj


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(rows):
    """Smallest id of everything reachable, by comparing all pairs."""
    sets, label = [plain_set(t) for _, t in rows], [i for i, _ in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return sorted((i, len(s), x) for (i, _), s, x in zip(rows, sets, label))


def edited(rng, words, share):
    return [rng.choice(["new", "other", str(rng.randrange(999))]) if rng.random() < share else w for w in words]


@pytest.mark.parametrize("part", [1024, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(nj, "PART_SETS", part)
    monkeypatch.setattr(nj, "FRAGMENT", 64)
    rng = random.Random(part)
    word = lambda: "".join(rng.choice("abcde") for _ in range(4))
    texts = [[word() for _ in range(rng.randrange(1, 300))] for _ in range(12)]
    passage = [word() for _ in range(60)]  # in many texts that have little else in common
    rows = [edited(rng, rng.choice(texts[:3] + texts), rng.choice([0, 0.005, 0.01, 0.02, 0.04])) for _ in range(250)]
    rows += [[word() for _ in range(rng.randrange(40))] + passage + [word() for _ in range(3)] for _ in range(60)]
    rows = [" ".join(r) for r in rows] + [None, "", " \n", "One", "one\x0b", "a b", "A  B", "a b c", "a b c a b c", "é É", "same w " * 9000, "w same " * 9000]
    rng.shuffle(rows)
    rows = [(3 * i - 50, t) for i, t in enumerate(rows)]
    df = spark.createDataFrame([(*r, 5, "clash") for r in rows], "doc_id long, text string, code int, label string")
    assert sorted(map(tuple, nj.alike_documents(df).collect())) == plain_groups(rows)


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text), (1, text), (1, "else where now"), (5, text + " end"), (7, "else where now"), (7, None), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(1, 1, 1), (1, 48, 1), (1, 48, 1), (5, 49, 1), (7, 0, 7), (7, 0, 7), (7, 1, 1)]
    assert sorted(map(tuple, nj.alike_documents(df).collect())) == want
    assert nj.alike_documents(df.limit(0)).count() == 0


def test_lone_sets_are_like_nothing():
    rng = random.Random(9)
    for _ in range(3000):
        n = rng.randrange(1, 120)
        a = set(rng.sample(range(10**6), n))
        b = set(rng.sample(sorted(a), n - rng.randrange(min(n, n // 9 + 2)))) | set(rng.sample(range(10**6), rng.randrange(n // 9 + 2)))
        if 100 * len(a & b) >= 90 * len(a | b):
            _, head, own = nj.first_grams(len(a), 90)
            other = set(sorted(b)[:nj.first_grams(len(b), 90)[1]])
            assert len([x for x in sorted(a)[:head] if x not in other]) < own


def test_fragments_sum_to_the_whole_overlap():
    sets = [np.arange(0, 1000), np.arange(50, 1050), np.arange(54, 1104), np.arange(3000, 3010)]
    assert nj.linked_sets(sets, np.zeros(4), 90).tolist() == [0, 0, 0, 3]
    assert nj.linked_sets(sets, np.array([0, 1, 1, 1]), 90).tolist() == [0, 0, 2, 3]


def test_sets_that_are_alike_have_a_part_in_common():
    rng = np.random.default_rng(4)
    for least in (90, 70):
        for _ in range(3000):
            n = int(rng.integers(1, 400))
            a = rng.integers(-2**63, 2**63, n)
            same = int(rng.integers(n * least // 100, n + 1))
            b = np.concatenate([a[:same], rng.integers(-2**63, 2**63, int(rng.integers(0, n * (100 - least) // least + 2)))])
            if 100 * same >= least * (n + len(b) - same):
                assert np.intersect1d(nj.part_codes(np.sort(a), least), nj.part_codes(np.sort(b), least)).size


def test_shared_passages_do_not_chain_unlike_texts(spark, monkeypatch):
    compared, links = [], nj._links
    monkeypatch.setattr(nj, "_links", lambda members, least: compared.append(members.count()) or links(members, least))
    rows = [(i, " ".join(f"w{x}" for x in range(50 * i, 50 * i + 100))) for i in range(300)]  # each shares its halves with its neighbours
    rows += [(300, rows[7][1] + " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in nj.alike_documents(df).collect() if r.component_id != r.doc_id] == [300]
    assert compared == [2]
