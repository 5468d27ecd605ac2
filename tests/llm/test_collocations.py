import random
import re
from collections import Counter

import pytest

from tarn.llm import collocations as cl


def brute_force(rows, threshold, top):
    """The same ranking from plain counters."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang, lower = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= threshold}
    inside = set()
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            inside |= {s for i in range(len(words) - k + 1) if a >= candidates[s := (lang, *words[i:i + k])]}
    out = {}
    for (lang, *w), a in candidates.items():
        if (lang, *w) not in inside:
            cuts = [(1000 * a * n[lang] // (f[lang, *w[:k]] * f[lang, *w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, *w[:k]], f[lang, *w[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, found in out.items()
            for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("slots", [1 << 16, 7])
def test_equals_plain_counting(spark, monkeypatch, slots):
    """Also with a table of entries so small that all phrases share them."""
    monkeypatch.setattr(cl.phrase_counts, "__defaults__", (3, slots))
    draw = random.Random(5)
    words = ["New", "york", "of", "the", "é", "a\x00b", "x" * 2000, " "]
    ends = [" ", " ", " ", "\t ", "  ", ". ", "\n", "?!"]
    text = lambda n: "".join(draw.choice(words[:5 if k % 3 else 8]) + draw.choice(ends) for k in range(n))
    rows = [(text(draw.randint(0, 60)), draw.choice(["en", "fr", None])) for _ in range(150)]
    rows += [("the new york times of\tthe york. ", "en")] * 12 + [(None, "en"), ("", None), (" .", "de"), ("solo", "de")]
    docs = spark.createDataFrame([(*row, "own", "own") for row in rows], "text string, lang string, phrase string, n string")
    found = cl.collocations(docs, threshold=12, top=40).collect()
    assert {tuple(row) for row in found} == brute_force(rows, 12, 40)
    assert max(len(row.phrase.split(" ")) for row in found) == 5
    assert len(found) == len(set(found))


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(cl, "_CHUNK", 64)
    rows = [("one two three, four five " * 50, "en")] * 3
    found = cl.collocations(spark.createDataFrame(rows, "text string, lang string"), threshold=5).collect()
    assert {tuple(row) for row in found} == brute_force(rows, 5, 2000)


def test_empty_table(spark):
    assert cl.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
