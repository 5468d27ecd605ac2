import random
from collections import Counter

import pytest

from tarn.llm import spelling as sp


def near(a, b):
    """One inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute_force(found, shortest=7, least=2, ratio=10):
    n = {w: c for w, c in Counter(w for w in found if w and len(w) >= shortest).items() if c >= least}
    others = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= ratio * n[w] else None for w, v in others.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(others[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("most, pairs", [(1 << 15, 1 << 19), (3, 5)])
def test_equals_comparing_all_pairs(spark, monkeypatch, most, pairs):
    """Also when large groups are compared in parts."""
    monkeypatch.setattr(sp.near_words, "__defaults__", (most,))
    monkeypatch.setattr(sp, "_PAIRS", pairs)
    draw, words = random.Random(3), Counter()
    for length in (7, 8, 9, 11, 14):
        for _ in range(12):  # two letters only, so that most words have neighbours
            word = "".join(draw.choice("abbé") for _ in range(length))
            words[word] += draw.choice([1, 2, 5, 40])
            for _ in range(6):
                k = draw.randrange(len(word))
                word = draw.choice([word[:k] + word[k + 1:], word[:k] + draw.choice("aÿ") + word[k:], word[:k] + "b" + word[k + 1:]])
                words[word] += draw.choice([1, 2, 3, 30, 400])
    words.update({"aaaaaaa": 2, "aaaaaaaa": 30, "aaaaaaaaa": 300, "short": 50, "x" * 3000: 2, "x" * 2999 + "y": 20})
    found = [*words.elements(), None, ""]
    table = spark.createDataFrame([(w, "own") for w in found], "word string, n string")
    rows = [tuple(row) for row in sp.spelling_variants(table).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(found)
    assert any(row[1] != row[2] for row in rows if row[1])


def test_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Überfluß the ÉCOLES-d'hiver1Mistake_MISTAKEN"), (2, None), (3, "")], "doc_id long, text string")
    assert [row.word for row in sp.words_of(docs).collect()] == ["Überfluß".lower().replace("ü", "Ü"), "mistake", "mistaken"]
    assert sp.spelling_variants(docs.limit(0).selectExpr("text as word")).count() == 0
