"""Document quality from a chain of line labels.

A linear-chain conditional random field labels every line of a text good or
bad. A line's evidence comes from its own form and that of the lines before
and after it; a coupling between neighbours makes labels run on. The marginal
probability of "good", from one forward and one backward pass, is averaged
over the lines by their length and gives the document's score."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tarn.llm.bytetext import ByteText, pieces, seen_before, within

_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "symbol": b"#*$%&|<>!{}[]\\^~=_", "stop": b".,;:?"}
_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}


def line_features(text: ByteText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, length and text index of every line.

    The own features are: length, shares of capitals, digits, symbols and
    sentence marks, words that equal the word before or an earlier word of
    the line, word length, and whether the line stood earlier in the text.
    The features of the lines before and after follow (0 at the ends)."""
    a, b, owner = text.lines()
    n, size = len(a), np.maximum(b - a, 1)
    share = {}
    for name, marks in _IS.items():
        sums = np.concatenate([[0], np.cumsum(marks[text.data], dtype=np.int64)])
        share[name] = np.minimum(10 * (sums[b] - sums[a]) / size, 1)  # a tenth of the line says it all
    start, end, _ = text.words()
    line = np.searchsorted(a, start, side="right") - 1
    word = within(text.hashes(start, end), line)
    words = np.maximum(np.bincount(line, minlength=n), 1)
    again = np.append(False, word[1:] == word[:-1])[:len(word)]
    own = np.column_stack([
        np.log1p(b - a) / 5, share["upper"], share["digit"], share["symbol"], share["stop"],
        np.bincount(line[again], minlength=n) / words, np.bincount(line[seen_before(word)], minlength=n) / words,
        np.minimum(np.bincount(line, weights=end - start, minlength=n) / words / 10, 3),
        seen_before(within(text.hashes(a, b), owner)) & (b > a),
    ]).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = owner[1:] == owner[:-1]
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    return np.column_stack([np.ones(n), own, before, after]), b - a, owner


@dataclass(frozen=True)
class LineModel:
    """Feature weights (log odds of "good") and the coupling of neighbours."""

    weights: np.ndarray
    coupling: float

    def messages(self, evidence: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each line given the lines up to it, and from the lines
        after it. All chains advance together, one line a step."""
        first = np.flatnonzero(np.append(True, chain[1:] != chain[:-1])[:len(chain)])
        length = np.diff(np.append(first, len(chain)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        alive = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
        passed = lambda x: np.logaddexp(x + self.coupling, 0) - np.logaddexp(x, self.coupling)
        forward, backward = evidence.copy(), np.zeros_like(evidence)
        for step, k in enumerate(alive[1:], 1):
            at = first[:k] + step
            forward[at] += passed(forward[at - 1])
            at = first[:k] + length[:k] - 1 - step
            backward[at] = passed(backward[at + 1] + evidence[at + 1])
        return forward, backward

    def good(self, features: np.ndarray, chain: np.ndarray) -> np.ndarray:
        """Marginal probability that each line is good."""
        forward, backward = self.messages(features @ self.weights, chain)
        return _logistic(forward + backward)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(features: np.ndarray, chain: np.ndarray, good: np.ndarray, steps: int = 300,
        penalty: float = 1e-5, rate: float = 0.3) -> LineModel:
    """Maximise the chains' mean log likelihood per line, by Adam steps."""
    theta = np.zeros(features.shape[1] + 1)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    inner = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    for t in range(1, steps + 1):
        model = LineModel(theta[:-1], theta[-1])
        evidence = features @ model.weights
        forward, backward = model.messages(evidence, chain)
        slope = features.T @ (good - _logistic(forward + backward)) / len(chain)
        left, right = forward[inner - 1], evidence[inner] + backward[inner]
        alike = _logistic(np.logaddexp(left + right, 0) + model.coupling - np.logaddexp(left, right))
        pairs = np.sum((good[inner] == good[inner - 1]) - alike) / len(chain)
        g = np.append(slope, pairs) - penalty * theta
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta = theta + rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, chosen by checksum, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> LineModel:
    """Fit the model on at most ``sample`` labelled documents per label.

    ``labels`` has doc_id and quality (1 good, 0 bad). The sample takes those
    with the smallest hash of doc_id, without the held-out ids; it bounds what
    reaches the driver. Every line carries its document's label. With labels
    of one kind only, or none, the model gives one constant."""
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("good")).where(
        F.col("good").isin(0, 1) & F.col("id").isNotNull() & ~held_out("id"))
    chosen = known.where("good = 0").orderBy(F.xxhash64("id"), "id").limit(sample).union(
        known.where("good = 1").orderBy(F.xxhash64("id"), "id").limit(sample))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text in pieces(batch.column("text")):
                x, _, owner = line_features(text)
                good = batch.column("good").to_numpy()[first:][owner]
                doc = batch.column("id").to_numpy()[first:][owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(good), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(
                        pa.list_(pa.float64()))], names=["id", "good", "x"])

    table = (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(F.broadcast(chosen), "id")
             .mapInArrow(gather, "id long, good int, x array<double>").toArrow())
    if not table.num_rows:
        return LineModel(np.zeros(28), 0.0)
    x = table.column("x").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    doc, good = table.column("id").to_numpy(), table.column("good").to_numpy()
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    # Long texts train as several chains of 64 lines, so that a step stays short.
    part = (np.arange(len(doc)) - np.searchsorted(doc, doc)) // 64
    new = np.append(True, (doc[1:] != doc[:-1]) | (part[1:] != part[:-1]))
    return fit(x[order], np.cumsum(new), good[order].astype(np.float64))


def score_documents(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    Only the text is read for the score. A NULL or empty text is one empty
    line and has its score. Columns already called score or predicted are
    replaced; all others, doubles of a row included, pass unchanged."""
    rest = [c for c in docs.columns if c not in ("score", "predicted")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text in pieces(batch.column("text")):
                x, size, owner = line_features(text)
                weight = size + 1.0
                good = np.bincount(owner, weights=weight * model.good(x, owner), minlength=len(text))
                score = np.clip(good / np.bincount(owner, weights=weight, minlength=len(text)), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(text)).columns, pa.array(score),
                     pa.array((score >= threshold).astype(np.int32))], names=[*rest, "score", "predicted"])

    kept = docs.select(*rest)
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return kept.mapInArrow(rate, schema)
