"""Corpus operators against plain versions, on small texts made up here."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarn.llm import (common_lines, license_scan, line_quality, near_duplicates, order_minhash, packing,
                      repeated_passages, sentence_pieces, shards, warc)

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "lt", "rs", "m")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, row int"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, copied, empty, NULL, long, one-word and multi-byte texts."""
    shared = prose(7, 60)
    return [prose(1, 80), prose(1, 80), prose(1, 79) + " changed", None, "", "  \n\n ", "word", shared + "\n" + prose(2, 50),
            prose(3, 40) + "\n" + shared, "é" * 120, "é" * 120 + "ü", "ab" * 400, prose(4, 30) + "\nab ab ab ab ab ab ab ab ab ab ab",
            "\n".join([prose(5, 12)] * 6), prose(6, 30_000), "日本語 " * 40, shared[:200], "tail " + shared[:50]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With column names that the operators use themselves."""
    return spark.createDataFrame([(i, t, None, f"host{i % 2}" if i % 5 else None, len(t or ""), "x", i)
                                  for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_cut(texts, length=50):
    first = {}
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for p in range(len(text) - length + 1):
            first.setdefault(text[p:p + length], i)
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if first[text[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        yield i, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)


def test_repeated_bytes_match_a_plain_search(docs, texts, none):
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for length in (50, 12):
        got = sorted(tuple(r) for r in repeated_passages.remove_repeats(docs, length).select(*columns).collect())
        assert [(*r[:4], bytes(r[4])) for r in got] == list(plain_cut(texts, length))
    assert repeated_passages.remove_repeats(none).count() == 0


def test_cut_texts_stay_valid(docs):
    out = repeated_passages.without_repeats(docs)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[1].text == "" and rows[1].found == "x"
    assert rows[10].text == "ü" and all(r.n_chars == len(r.text) for r in rows.values())


def test_near_duplicates_match_all_pairs(docs, texts, none):
    def shingled(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    sets = [shingled(t) for t in texts]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    got = dict(near_duplicates.duplicate_classes(docs).collect())
    assert [got[i] for i in range(len(texts))] == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected)
    assert near_duplicates.duplicate_classes(none).count() == 0


def test_near_duplicates_are_found_among_similar_pages(spark):
    """Pages of one template at a similarity of 0.79, in pairs at 0.82."""
    page = lambda k: f"{prose(1000, 1000)} {prose(2000 + k // 2, 21)} {prose(3000 + k, 112)}"
    rows = spark.createDataFrame([(k, page(k)) for k in range(80)], "doc_id long, text string").repartition(3)
    assert dict(near_duplicates.duplicate_classes(rows).collect()) == {k: k - k % 2 for k in range(80)}


def test_near_duplicates_ignore_how_often_a_line_occurs(spark):
    rows = [(10 * k + j, prose(k, 140) + f"\n{prose(500 + k, 25)}" * 20 * j) for k in range(5) for j in range(2)]
    got = dict(near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {k: k - k % 10 for k, _ in rows}


def test_register_matches_estimate_weighted_similarity():
    items = np.arange(1, 301, dtype=np.uint64) * np.uint64(977)
    a, b = np.ones(200), np.r_[np.ones(100), np.full(100, 3.0)]
    sign = near_duplicates.signatures(np.r_[items[:200], items[100:300]], np.r_[a, b], np.repeat([0, 1], 200), 2, 4096)
    wa, wb = np.r_[a, np.zeros(100)], np.r_[np.zeros(100), b]
    both = np.flatnonzero((wa > 0) & (wb > 0))
    exact = sum(1 / np.maximum(wa / wa[k], wb / wb[k]).sum() for k in both)
    assert abs((sign[0] == sign[1]).mean() - exact) < 0.03


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(100, 90), (95, 90), (100, 95)], "a long, b long")
    assert dict(near_duplicates.components(links).collect()) == {**{k: 0 for k in range(1, 41)}, 95: 90, 100: 90}


def test_line_rule_counts(docs, texts, none):
    got = {r.doc_id: r for r in common_lines.judge_documents(docs)[0].collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(got[i])[:6] == (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                     len(lines) - len(set(lines)), len(covered))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert common_lines.judge_documents(none)[0].count() == 0


def test_common_lines_go_and_copies_stay(spark):
    """A footer under many texts is removed; a text that was copied is not."""
    footer, copied = "Read more on our pages", "\n".join(prose(k, 12) for k in range(900, 906))
    rows = [(i, f"{prose(i, 30)}\n{footer}", "h") for i in range(60)] + [(i, copied, "h") for i in range(60, 120)]
    rows += [(200, "\n".join([footer] * 5 + ["one two"]), "h"), (201, "\n".join(f"{footer}\n{prose(300 + k, 6)}" for k in range(2)), "other")]
    out = {r.doc_id: r.text for r in common_lines.cleaned_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[5] == prose(5, 30) and out[70] == copied and 200 not in out and footer in out[201]


def test_common_lines_count_distinct_texts(spark):
    """All lines of a footer go, also where most documents are copies; a line that one text repeats stays."""
    footer, chorus = "Read more on our pages\nAll rights reserved\nContact us", "and so the song goes on"
    rows = [(i, f"{prose(i, 30)}\n{footer}", "h") for i in range(20)] + [(i, prose(50, 30), "h") for i in range(20, 2100)]
    song = "\n".join(f"{prose(400 + k, 30)}\n{chorus}" for k in range(12))
    rows.append((3000, song, "h"))
    out = {r.doc_id: r.text for r in common_lines.cleaned_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(out[i] == prose(i, 30) for i in range(20)) and out[3000] == song


def test_quality_model_learns_and_is_held_out(spark, docs, none):
    shout = lambda k: "\n".join(prose(k * 10 + j, 12).upper() + "!!" for j in range(4))
    calm = lambda k: "\n".join(prose(k * 10 + j, 12) + "." for j in range(4))
    rows = [(k, calm(k) if k % 2 else shout(k)) for k in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = line_quality.train(made, labels)
    scored = line_quality.score_documents(made, model).withColumn("held_out", line_quality.held_out()).collect()
    assert {r.doc_id for r in scored if r.held_out} == {k for k in range(300) if zlib.crc32(str(k).encode()) % 5 == 0}
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.held_out)
    odd = line_quality.score_documents(docs, model)
    assert odd.columns == [*docs.columns, "score", "predicted"]
    assert all(0 <= r.score <= 1 for r in odd.collect()) and line_quality.score_documents(none, model).count() == 0
    assert line_quality.train(none, labels).coupling == 0


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    evidence, coupling = rng.normal(size=7), 1.3
    chain = np.array([0, 0, 0, 0, 1, 2, 2])
    model = line_quality.LineModel(np.ones(1), coupling)
    total, good = 0, np.zeros(7)
    for bits in range(128):
        y = np.array([bits >> k & 1 for k in range(7)])
        weight = np.exp(evidence @ y + coupling * ((y[1:] == y[:-1]) & (chain[1:] == chain[:-1])).sum())
        total, good = total + weight, good + weight * y
    assert np.allclose(model.good(evidence[:, None], chain), good / total)


def test_fingerprints(docs, texts, none):
    got = {r.doc_id: r for r in order_minhash.fingerprint_edits(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[1].fingerprint != got[2].fingerprint and got[3].fingerprint == got[4].fingerprint
    assert got[2].near_next > 0.7 and got[14].near_edited > 0
    assert order_minhash.fingerprint_edits(none).count() == 0


def test_fingerprints_see_order(spark):
    a, b = prose(20, 200), prose(21, 200)
    row = spark.createDataFrame([(f"{a} {b}", f"{b} {a}", f"{a} {b} end")], "x string, moved string, longer string").select(
        *(order_minhash.likeness(order_minhash.fingerprint(F.col("x")), order_minhash.fingerprint(F.col(c))) for c in ("moved", "longer"))).first()
    assert row[0] < 0.75 < row[1]


def test_packing_loses_nothing(docs, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs, path, capacity=256, group_size=5, with_ids=True).collect()
    encode = packing.tokenizer(path).encode_ordinary
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*encode(text or ""), 1] and own[0].doc_tokens == len(ids)
        assert all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 and 4 * r.length == len(r.ids) for r in own)
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 256 and packing.pack_documents(none, path).count() == 0


def test_packed_documents_hold_their_text(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = {}
    for r in sorted(corpus_pipeline.packed_documents(spark, docs, "").collect(), key=lambda r: r.start):
        found[r.doc_id] = found.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert {k: packing.tokenizer(path).decode(ids[:-1]) for k, ids in found.items()} == {k: t or "" for k, t in enumerate(texts)}


def test_special_tokens_in_a_text_are_read(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    row = packing.pack_documents(spark.createDataFrame([(1, "a<|endoftext|> b")], "doc_id long, text string"), path, with_ids=True).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == [64, 50256, 275, 1]


def test_first_fit_matches_a_plain_scan():
    sizes = np.random.default_rng(3).integers(1, 100, 300)
    room, expected = [], np.zeros(300, int)
    for k in np.argsort(-sizes, kind="stable"):
        expected[k] = next((b for b, free in enumerate(room) if free >= sizes[k]), len(room))
        if expected[k] == len(room):
            room.append(100)
        room[expected[k]] -= sizes[k]
    assert (packing.first_fit_decreasing(sizes, 100)[0] == expected).all()


def test_shards_move_only_to_changed_subtrees(spark, docs, none):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    tree = shards.shard_tree(40)
    rows = shards.shard_documents(many, tree, shards.shard_tree(41)).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows) and any(r.grown_shard == 40 for r in rows)
    for shard in range(40):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 50 < len(slots) < 160
    heavier = [shards.Shard(s.number, s.region, s.rack, 3.0 if s.number == 7 else 1.0) for s in tree]
    moved = [r for r in shards.shard_documents(many, tree, heavier).collect() if r.shard != r.grown_shard]
    assert moved and all(r.grown_shard < 20 for r in moved)
    odd = {r.doc_id: r for r in shards.shard_documents(docs, tree).collect()}
    assert odd[3].size == 16 and odd[3].text_crc32 == 0 and odd[9].size == 256
    assert shards.shard_documents(none, tree).count() == 0


PAGES = [(1, "http://a/", "<p>same</p>"), (2, None, None), (3, "http://b/ c", "<p>same</p>"), (4, "http://d/", "x" * 100_000), (5, "u", "é\r\n\r\nWARC/1.1\r\n")]


def test_pages_come_back_from_archives(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_pages(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z", per_file=2)
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(rows) == 5 and all(r.gap_start is None for r in rows.values())
    assert rows["urn:page:1"].type == "revisit" and rows["urn:page:1"].refers_to == "urn:page:3"
    for number, _, html in PAGES:
        row, data = rows[f"urn:page:{number}"], (html or "").encode()
        assert row.payload_bytes == len(data) and row.payload_digest == warc.digest(data)
        assert row.type == "revisit" or bytes(row.payload) == data
    warc.write_pages(pages.limit(0), str(tmp_path / "b"), "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("pack", [warc.member, bytes])
def test_salvage_skips_only_damaged_records(pack):
    """Archives with damage made for the test: flipped, missing and stray bytes."""
    records = [pack(warc.page_record(f"urn:page:{k}", f"http://x/{k}", "2024-01-01T00:00:00Z", f"page {k}".encode() * 40)) for k in range(6)]
    records[1] = records[1][:-30] + bytes([records[1][-30] ^ 1]) + records[1][-29:]
    records[3] = records[3][:len(records[3]) // 2]
    data = b"junk" + b"".join(records)
    found = list(warc.salvage(data))
    assert [r["record_id"][-1] for r in found if "at" in r] == ["0", "2", "4", "5"]
    start = np.cumsum([4, *map(len, records)])
    assert [(r["gap_start"], r["gap_end"]) for r in found if "reason" in r] == [(0, 4), (start[1], start[2]), (start[3], start[4])]


def test_salvage_searches_inside_members():
    """One member of many records, with damage made for the test."""
    rng = np.random.default_rng(8)
    records = [warc.page_record(f"urn:page:{k}", f"http://x/{k}", "2024-01-01T00:00:00Z", rng.bytes(3000)) for k in range(6)]
    numbers = lambda data: [r["record_id"][-1] for r in warc.salvage(data) if "at" in r]
    gaps = lambda data: [r for r in warc.salvage(data) if "reason" in r]
    after = warc.member(warc.page_record("urn:page:9", "u", "2024-01-01T00:00:00Z", b"after"))
    bad = records[2][:-40] + bytes([records[2][-40] ^ 1]) + records[2][-39:]
    inner = zlib.compress(b"".join([*records[:2], bad, *records[3:]]), 6, 31)
    assert numbers(inner + after) == ["0", "1", "3", "4", "5", "9"]
    assert [(r["gap_start"], r["gap_end"]) for r in gaps(inner + after)] == [(0, len(inner))]
    for level in (0, 6):
        whole = zlib.compress(b"".join(records), level, 31)
        cut = whole[:len(whole) * 7 // 12]
        assert numbers(cut) == ["0", "1", "2"] and gaps(cut)[0]["gap_end"] == len(cut)
        assert numbers(cut + after) == ["0", "1", "2", "9"] and gaps(cut + after)[0]["gap_end"] == len(cut)
        flipped = whole[:len(whole) * 7 // 12] + bytes([whole[len(whole) * 7 // 12] ^ 1]) + whole[len(whole) * 7 // 12 + 1:]
        assert set("012") <= set(numbers(flipped + after)) and numbers(flipped + after)[-1] == "9"
        assert len(numbers(flipped + after)) == len(set(numbers(flipped + after)))


def test_pieces_round_trip_with_spans(docs, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentence_pieces.encoder(path).model
    rows = {r.doc_id: r for r in sentence_pieces.encode_documents(docs, path).collect()}
    digests = {r.doc_id: r for r in sentence_pieces.round_trips(docs, path).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        assert rows[i].ids == model.encode(text, add_eos=True)
        assert digests[i].decoded_sha256 == hashlib.sha256(model.decode(rows[i].ids).encode()).hexdigest()
        assert digests[i].n_tokens == len(rows[i].ids) and digests[i].aligned_bytes == len(text.encode())
        assert rows[i].starts[1:] == rows[i].ends[:-1] and rows[i].ends[-1] == len(text.encode())
    assert sentence_pieces.encode_documents(none, path).count() == 0


def test_normalisation_follows_the_character_map():
    sentencepiece = pytest.importorskip("sentencepiece")
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    ours = sentence_pieces.Normaliser(rules.serialized_model_proto())
    for text in ("ﬁ  Ａ　b́", "  two  spaces ", "①②㍿ ｶﾞ é", "plain", "　", ""):
        new, source = ours(text.encode())
        expected, offsets = rules.normalize(text, with_offsets=True)
        assert new.decode() == expected
        starts = np.cumsum([0, *(len(c.encode()) for c in expected)])
        in_bytes = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert source[starts].tolist() == in_bytes[offsets].tolist()


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, gpl = license_scan.TEMPLATES["MIT"][1], license_scan.TEMPLATES["GPL-3.0"][1]
    files = [(1, "p/LICENSE", mit), (2, "p/a/b/x.c", prose(1, 50)), (3, "p/lib/COPYING", f"intro\n\n{gpl}"), (4, "p/lib/deep/y.c", None),
             (5, "p/lib/z.c", f"{prose(2, 30)}\nLicensed under CC BY-NC 4.0.\n{prose(3, 30)}"), (6, "q/none.c", ""), (7, None, "x"), (8, "top.c", "x")]
    got = {r.id: (r.license, r.license_from) for r in license_scan.scan_licences(spark.createDataFrame(files, "id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "p/LICENSE"), 2: ("MIT", "p"), 3: ("GPL-3.0", "p/lib/COPYING"), 4: ("GPL-3.0", "p/lib"),
                   5: ("CC-BY-NC-4.0", "p/lib/z.c"), 6: (None, None), 7: (None, None), 8: (None, None)}
