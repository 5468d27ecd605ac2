"""Large families of texts that are alike, many of them just not enough."""

import random

from tarn.llm import near_duplicates as nd


def test_most_links_of_a_large_family_are_found(spark):
    """Made-up variants of one text, compared with all pairs."""
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
    texts, core = [], words(150)
    for k in range(400):
        text = list(core)
        for _ in range(draw.choice([1, 2, 4, 5, 6])):
            at = draw.randrange(150)
            text[at:at + 2] = words(2)
        texts.append(text)
        if k % 4 == 0:  # a partner of its own, closer than the family
            partner = list(text)
            partner[draw.randrange(150)] = "other"
            texts.append(partner)
    draw.shuffle(texts)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()}

    def root(k, parent):
        while parent[k] != k:
            k = parent[k]
        return k
    parent = list(range(len(sets)))
    for a, b in links:
        parent[root(a, parent)] = root(b, parent)
    linked = {k for link in links for k in link}
    joined = sum(found[a] == found[b] for a, b in links)
    assert len(links) > 500 and joined >= 0.95 * len(links)
    # No class holds texts that no chain of links joins.
    assert all(root(k, parent) == root(found[k], parent) for k in found)
    assert sum(found[k] != k or k in found.values() for k in linked) >= 0.95 * len(linked)


def test_every_partner_in_a_large_family_is_found(spark):
    """Made-up variants of one text, each with one partner at a similarity of 0.82;
    all others are less alike than 0.8."""
    draw = random.Random(5)
    core = [f"w{k}" for k in range(800)]
    texts = []
    for pair in range(250):
        places = draw.sample(range(5, 795, 6), 20)
        for side, own in (("a", places[:12]), ("b", places[:4] + places[12:])):
            text = list(core)
            for at in own:
                text[at] = f"p{pair}" if at in places[:4] else f"{side}{pair}"
            texts.append(text)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()}
    assert len(links) == 250 and [(a, b) for a, b in links if found[a] != found[b]] == []
