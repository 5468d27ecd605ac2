"""Licences of the files of a source tree.

Each line and each paragraph of a file is compared with licence notices by the
cosine of sparse TF-IDF vectors. A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.bytetext import ByteText, pieces, within

# Usual short notices, by SPDX name.
TEMPLATES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
}
# A licence must be closer than every other one by this much, or none is named.
MARGIN = 0.01
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _words(text: ByteText) -> tuple[np.ndarray, np.ndarray, np.ndarray, ByteText]:
    """Hash, start and text index of words: runs of ASCII letters and digits,
    dots inside, and of other characters, in lower case."""
    data = text.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    keep = (data >= 128) | (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57)
    before, after = np.append(False, keep)[:len(data)], np.append(keep[1:], False)[:len(data)]
    filled = text.offsets[:-1] < text.offsets[1:]
    before[text.offsets[:-1][filled]] = after[text.offsets[1:][filled] - 1] = False
    inner = (data == 46) & before & after
    clean = ByteText(np.where(keep | inner, data, np.uint8(32)), text.offsets)
    start, end, doc = clean.words()
    return clean.hashes(start, end), start, doc, clean


class Notices:
    """The templates' vocabulary, and their unit vectors for given weights."""

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(name, text.encode()) for name, all_texts in sorted(templates.items()) for text in all_texts]
        self.licences, self.licence = np.unique([name for name, _ in texts], return_inverse=True)
        self.text = ByteText(np.frombuffer(b"".join(t for _, t in texts), np.uint8),
                             np.cumsum([0, *(len(t) for _, t in texts)]))
        self.hashes, _, self.doc, _ = _words(self.text)
        self.vocabulary = np.unique(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, its size for unknown words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def vectors(self, weights: np.ndarray) -> np.ndarray:
        table = np.zeros((len(self.licence), len(weights)))
        np.add.at(table, (self.doc, self.find(self.hashes)), 1)
        table *= weights
        return table / np.linalg.norm(table, axis=1, keepdims=True)


def word_weights(files: DataFrame, notices: Notices) -> np.ndarray:
    """Inverse document frequency of each vocabulary word over all files; the
    last entry is that of a word in no file. One number per word is collected."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(notices.vocabulary) + 2, np.int64)
        for batch in batches:
            total[-1] += len(batch)
            for _, text in pieces(batch.column("text")):
                word, _, doc, _ = _words(text)
                at = notices.find(word)
                pair = np.unique((doc * (len(notices.vocabulary) + 1) + at)[at < len(notices.vocabulary)])
                total[:-1] += np.bincount(pair % (len(notices.vocabulary) + 1), minlength=len(total) - 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "files"])

    found = dict(files.select("text").mapInArrow(count, "word long, files long").groupBy("word").agg(F.sum("files")).collect())
    counts = np.array([found.get(k, 0) for k in range(len(notices.vocabulary) + 2)], float)
    return np.log((1 + counts[-1]) / (1 + np.append(counts[:-2], 0))) + 1


def _closest(text: ByteText, notices: Notices, weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest licence of each text, its cosine, the largest over all lines
    and paragraphs, and how much closer it is than every other licence."""
    word, start, doc, _ = _words(text)
    line_start, line_end, owner = text.lines()
    line = np.searchsorted(line_start, start, side="right") - 1
    blank = np.bincount(line, minlength=len(line_start)) == 0
    paragraph = np.cumsum(blank | np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    cosines = np.zeros((len(notices.licences), len(text)))
    known = notices.find(word)
    for unit in (line, paragraph[line]):
        size = int(unit.max(initial=0)) + 1
        # Squared length of each unit's vector: distinct words with their counts.
        _, first, times = np.unique(within(word, unit), return_index=True, return_counts=True)
        square = np.bincount(unit[first], weights=(times * weights[known[first]]) ** 2, minlength=size)
        some = first[known[first] < len(notices.vocabulary)]
        value = times[known[first] < len(notices.vocabulary)] * weights[known[some]]
        text_of = np.zeros(size, np.int64)
        text_of[unit] = doc
        for k in range(len(vectors)):
            dot = np.bincount(unit[some], weights=value * vectors[k][known[some]], minlength=size)
            near = dot / np.sqrt(np.maximum(square, 1e-9))
            np.maximum.at(cosines[notices.licence[k]], text_of, near)
    ranked = np.sort(cosines, axis=0)
    return cosines.argmax(axis=0), ranked[-1], ranked[-1] - (ranked[-2] if len(ranked) > 1 else 0)


def own_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Add ``similarity``, the best cosine, and ``own``, that licence or NULL
    below ``least`` or next to an equally close one, to (id, path, text); the text goes."""
    notices = Notices(templates or TEMPLATES)
    weights = word_weights(files, notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, names = notices.vectors(weights), notices.licences.astype(object)
        for batch in batches:
            for first, text in pieces(batch.column("text")):
                best, cosine, ahead = _closest(text, notices, weights, vectors)
                rows = batch.slice(first, len(text))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("path"), pa.array(np.minimum(cosine, 1)),
                     pa.array(np.where((cosine >= least) & (ahead >= MARGIN), names[best], None), pa.string())],
                    names=["id", "path", "similarity", "own"])
    return files.select("id", "path", "text").mapInArrow(scan, "id long, path string, similarity double, own string")


def scan_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """The licence of every file (id, path, text).

    Returns id, path, similarity, license and license_from: the file's own
    path, or the directory whose licence file it inherits from; both NULL if
    there is none. Directories are joined, not files, so a directory with
    many files costs no more than one. If a directory has several licence
    files, the closest match counts, then the first by name. NULL text is
    empty; a NULL path has no directory and inherits nothing."""
    files = own_licences(files, templates, least)
    name, folder = F.regexp_extract("path", r"([^/]*)$", 1), F.regexp_extract("path", r"^(.*?)/?[^/]*$", 1)
    files = files.withColumn("folder", folder)
    given = (files.where(name.rlike(LICENCE_FILES) & F.col("own").isNotNull()).groupBy(F.col("folder").alias("above"))
             .agg(F.max_by("own", F.struct("similarity", "own")).alias("inherited")))
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (files.where("own is null and folder is not null").select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(ancestors)).alias("above")).join(given, "above")
               .groupBy("folder").agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("near")))
    return files.join(nearest, "folder", "left").select(
        "id", "path", "similarity", F.coalesce("own", "near.inherited").alias("license"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("license_from"))
