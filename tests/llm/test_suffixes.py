"""Removal of repeated byte strings against a search of every string. All texts are made up for the test."""

import random

import numpy as np
import pytest

from rowguard.llm import suffixes

COLUMNS = "doc_id long, text string, start string, n string"  # the last columns clash with names used inside


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x") for i, t in texts], COLUMNS).repartition(3)


def searched(texts, window=50):
    """(doc_id, kept, n_bytes, n_removed, n_spans) of each text."""
    first, out = {}, []
    for i, text in texts:
        data = (text or "").encode()
        for at in range(len(data) - window + 1):
            run = data[at : at + window]
            first[run] = min(first.get(run, i), i)
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for at in range(len(data) - window + 1):
            if first[data[at : at + window]] < i:
                gone[at : at + window] = 1
        out.append((i, bytes(b for b, g in zip(data, gone, strict=False) if not g), len(data), int(gone.sum()), int((np.diff(gone, prepend=0) > 0).sum())))
    return sorted(out)


def copied(rng, n):
    """Texts that take passages, which often overlap, from each other and from one that a third of them hold."""
    texts, hot = [], "".join(rng.choice("abcdefgh é") for _ in range(90))
    for i in rng.sample(range(1000), n):
        text = "".join(rng.choice("abcdefgh é") for _ in range(rng.choice([0, 30, 200])))
        for _ in range(rng.randint(0, 3)):
            source = hot if rng.random() < 0.3 else rng.choice(texts)[1] if texts else "ab" * 60
            at = rng.randint(0, len(source))
            text += source[at : at + rng.randint(20, 150)] + rng.choice(["", "x", "é"])
        texts.append((i, text))
    return texts


@pytest.mark.parametrize("limits", [{}, {"CROWDED": 3}, {"AT_ONCE": 64, "FILTER_BITS": 20}])
def test_kept_bytes_equal_a_search_of_every_string(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(suffixes, name, value)
    texts = copied(random.Random(7), 150)
    assert sorted(map(tuple, suffixes.without_repeats(table(spark, texts)).collect())) == searched(texts)


def test_odd_rows(spark):
    text = "one string of more than fifty bytes, which returns in other rows"
    rows = [(3, text), (3, text), (None, "x" + text), (4, None), (5, ""), (6, "é" * 49), (7, "é" * 300_000), (8, text * 2)]
    found = {r["doc_id"]: r for r in suffixes.without_repeats(table(spark, rows)).collect() if r["doc_id"] != 3}
    assert (found[None]["n_removed"], found[4]["n_bytes"], found[5]["n_bytes"]) == (0, 0, 0)
    assert (found[6]["n_removed"], found[7]["n_removed"], found[8]["n_removed"], found[8]["n_spans"]) == (0, 600_000, 2 * len(text), 1)
    removed = [r["n_removed"] for r in suffixes.without_repeats(table(spark, rows[:2])).collect()]
    assert removed == [0, 0]  # neither is earlier
    assert suffixes.without_repeats(table(spark, rows).limit(0)).count() == 0


def test_suffixes_are_sorted_and_checked(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(5, 40))).encode() for _ in range(60)]
    for broken in (False, True):  # in the second turn all strings share a hash
        if broken:
            monkeypatch.setattr(suffixes.Prefixes, "at", lambda self, starts, sizes: np.zeros(len(starts), np.uint64))
        found = suffixes.Suffixes(texts, 5)
        group = found.text // 20
        runs = [found.data[at : at + 5].tobytes() for at in found.at]
        if not broken:
            order = found.ordered(group)
            assert order.tolist() == sorted(range(len(runs)), key=lambda i: (group[i], runs[i], i))
        numbers = found.equals(group)
        assert len({*zip(group.tolist(), runs, numbers.tolist(), strict=True)}) == len({*zip(group.tolist(), runs, strict=True)}) == numbers.max() + 1
