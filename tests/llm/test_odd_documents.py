"""Very long blanks, repeated rows and close relatives, made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarn.llm import common_lines, license_scan, near_duplicates, packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_are_those_of_the_json_file(spark):
    """Also for a text whose blanks the fast tokenizer cannot split."""
    texts = ["a" + " " * 1_200_000 + "b", "Zürich 日本 \n\n x1 <|endoftext|> it's", ""]
    whole = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_documents(docs, VOCABULARY, with_ids=True).orderBy("doc_id", "start").collect()
    for k, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in packed if r.doc_id == k]).tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 1]
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in packed)


def test_repeated_rows(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = spark.createDataFrame([(1, text, "s")] * 3 + [(2, "other " * 3 + text[::-1], "s")], "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in common_lines.cleaned_documents(rows).collect()) == [1, 1, 1, 2]
    assert sorted(r.doc_id for r in near_duplicates.without_near_duplicates(rows).collect()) == [1, 2]


@pytest.fixture(scope="module")
def licences(spark):
    def scan(texts):
        files = [(k, f"src{k}/x.c", text, "own", 1.0) for k, text in enumerate(texts)]
        table = spark.createDataFrame(files, "id long, path string, text string, own string, similarity double")
        return {r.id: r.license for r in license_scan.scan_licences(table).collect()}
    return scan


def test_related_licences_are_told_apart(licences):
    notice = license_scan.TEMPLATES
    gpl = notice["GPL-3.0"][1]
    texts = {
        gpl.replace(": you", "; you").replace("Foundation, either version 3", "Foundation; either version 2"): "GPL-2.0",
        gpl: "GPL-3.0",
        gpl.replace("GNU General", "GNU Affero General"): "AGPL-3.0",
        gpl.replace("program", "library").replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1"): "LGPL-2.1",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": None,
        "Released under the BSD 2-Clause License.": "BSD-2-Clause",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
    }
    assert licences(list(texts)) == dict(enumerate(texts.values()))


def test_licence_scan_of_an_empty_table(licences, spark):
    empty = spark.createDataFrame([], "id long, path string, text string")
    assert license_scan.scan_licences(empty).count() == 0
