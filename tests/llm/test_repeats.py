"""Repeated passages, repeated lines and near-duplicate groups against brute force on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aircast.llm import lines, near, passages
from aircast.llm.components import components
from aircast.llm.edits import within_edits
from tests.llm.rows import ODD, documents, text, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("length", [5, 35, 60])
def test_repeated_passages_equal_brute_force(spark, length):
    shared = words(length + 20, 99)
    texts = [*ODD, *[" ".join(words(40, i) + shared[i : i + length] + words(9, 100 + i)) for i in range(12)]]
    texts += [texts[-1], "\n".join(shared[:length]), "\t".join(shared[1:length]), " ".join(shared * 2)]
    found = [WORD.findall(t or "") for t in texts]
    times = Counter(tuple(w[i : i + length]) for w in found for i in range(len(w) - length + 1))
    got = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts, repeated="int"), length).collect()}
    for i, w in enumerate(found):
        gone = {k + j for k in range(len(w) - length + 1) if times[tuple(w[k : k + length])] > 1 for j in range(length)}
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


@pytest.mark.parametrize("most", [0, 1, 2, 5])
def test_banded_edit_distance(most):
    rng = random.Random(most)
    a = ["".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(400)]
    b = ["".join(x for x in s if rng.random() > 0.05) + rng.choice(["", "a", "bb"]) for s in a]
    codes = lambda all_: [np.array([ord(c) for c in s], np.int64) for s in all_]
    assert within_edits(codes(a), codes(b), most).tolist() == [edits(x, y) <= most for x, y in zip(a, b)]


def test_every_pair_of_close_lines_shares_a_key():
    rng = random.Random(5)
    for _ in range(300):
        a = "".join(rng.choices("ab", k=rng.randrange(20, 50)))
        b = list(a)
        for _ in range(2):
            p = rng.randrange(len(b))
            b[p : p + rng.randrange(2)] = rng.choice(["", "x"])
        both = lines.scan_lines(pa.array([a, "".join(b)]), 1)
        key, line, shorter = lines.line_keys(both, 2)
        short, long_ = sorted((0, 1), key=lambda k: both.end[k] - both.start[k])
        apart = (both.end - both.start)[long_] - (both.end - both.start)[short]
        sought = (line == long_) & ((shorter == apart) | (shorter == -1))
        assert set(key[(line == short) & (shorter == -1)].tolist()) & set(key[sought].tolist())
        first, second = lines.letter_parities(both)
        assert int(first ^ second).bit_count() <= 4


def test_repeated_lines_equal_brute_force(spark):
    base = [text(5, i) + " é" for i in range(30)]
    rng = random.Random(2)
    changed = lambda s: s[: (p := rng.randrange(len(s)))] + rng.choice(["", "x", "😀"]) + s[p + rng.randrange(3) :]
    texts = [*ODD, *["\n".join(rng.choice([x, changed(x), changed(x)]) for x in rng.sample(base, 6)) for _ in range(25)], "short\nshort", base[0] + "\n", "\n" + base[0], "short\n\n \u3000\nshorn\n\n \u3000", "😀\n}", "}\n😀\nlast"]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(documents(spark, texts, gone="int")).collect()}
    seen: list[str] = []
    for i, t in enumerate(texts):
        kept = []
        for line in (t or "").split("\n"):
            if len(line) >= 20:
                again = line in seen or any(len(o) >= 20 and abs(len(o) - len(line)) < 3 and len(line) < 1000 and edits(o, line) <= 2 for o in seen)
                seen.append(line)
                if again:
                    continue
            elif line.strip():
                seen.append(line)
                if line in seen[:-1]:
                    continue
            kept.append(line)
        assert (got[i].kept or "") == "\n".join(kept), i


def groups_by_brute_force(texts: list[str | None]) -> dict[int, int]:
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in enumerate(texts) if (w := WORD.findall(t or ""))}
    group = {i: i for i in range(len(texts))}
    for a in sets:
        for b in sets:
            if b < a and group[a] != group[b] and (texts[a] == texts[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_brute_force_in_a_chain_of_copies(spark):
    rng, chain = random.Random(4), [words(80, 7)]
    for i in range(70):
        copy = list(rng.choice(chain))
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(80)] = f"new{i}"
        chain.append(copy)
    texts = [*ODD, *map(" ".join, chain), *[text(50, i) for i in range(30)], text(50, 3), "word"]
    got = {r.doc_id: r.group for r in near.near_duplicates(documents(spark, texts, group="int")).collect()}
    assert got == groups_by_brute_force(texts)


def test_families_below_the_threshold_lose_no_link(spark):
    rng, texts = random.Random(11), []
    for family in range(3):
        base = words(90, 70 + family)
        for i in range(60):
            copy = list(base)
            # Three changes far apart leave 0.71 of the shingles of two copies in common; some pairs share changes.
            for place in (10, 40, 70):
                copy[place] = f"name{rng.randrange(6) if i % 3 else i}"
            texts.append(" ".join(copy[: 90 - i % 4]))
    got = {r.doc_id: r.group for r in near.near_duplicates(documents(spark, texts)).collect()}
    assert got == groups_by_brute_force(texts) and 3 < len(set(got.values())) < len(texts)


def test_repeated_ids_keep_their_own_text_s_group(spark):
    a, b = text(60, 1), text(60, 2)
    docs = documents(spark, {3: a, 5: b}).union(documents(spark, {3: b, 9: a})).union(documents(spark, {3: a, 4: None}))
    got = sorted((r.doc_id, r.group) for r in near.near_duplicates(docs).collect())
    assert got == [(3, 3), (3, 3), (3, 3), (4, 4), (5, 3), (9, 3)]


def test_signatures_agree_as_often_as_the_weighted_similarity():
    rng = np.random.default_rng(1)
    element = np.arange(300, dtype=np.uint64) * np.uint64(77777)
    a, b = rng.uniform(0, 3, 300), rng.uniform(0, 3, 300)
    both = near.signatures(np.tile(element, 2), np.repeat([0, 1], 300), np.concatenate([a, b]), 2, 4000)
    assert (both[0] == both[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_components_of_long_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (205, 203), (203, 204)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {203: 203, 204: 203, 205: 203}


def test_no_documents(spark):
    none = documents(spark, [])
    for remove in (passages.remove_repeated_passages, lines.remove_repeated_lines, near.near_duplicates):
        assert remove(none).count() == 0
