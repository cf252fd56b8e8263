"""Score documents by learned embeddings of their words and of the character sequences in them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import packed_row, unpacked_row
from tessera.llm.language import held_out
from tessera.session import ship_package
from tessera.sources.tables import read_table

# Lengths of the character sequences, the space before or after a word counting as a character.
LENGTHS = (3, 4, 5)
# Bits of a feature's number, and dimensions of its vector.
BITS, DIMENSIONS = 18, 8
# Characters looked at together.
BLOCK = 1 << 15
# Multipliers of the hashes: an odd base, and an odd number each for words, pairs of words and character sequences.
BASE = 0x9E3779B97F4A7C15
MIX_WORD, MIX_PAIR, MIX_SEQUENCE = np.array([0xD6E8FEB86659FD93, 0xE7037ED1A0B428DB, 0xA0761D6478BD642F], dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 3, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


@dataclass
class Classifier:
    """What each feature adds to the score of each label: its vector times the output layer. With the softmax
    over the average of a document's features this is the whole trained network."""

    labels: list
    weights: np.ndarray


def _blocks(text: str) -> Iterator[str]:
    """The text in stretches of at most BLOCK characters that end where a word does; only a word longer than that
    is cut."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            space = max(text.rfind(c, start + 1, end) for c in " \n")
            end = space if space > start else end
        yield text[start:end]
        start = end


def features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of a text, block by block: one for each word, pair of neighbouring words and character
    sequence within a word, and one that every text has. All hashes come from one running sum. A pair's is that of
    the difference between its words, so all repeated words share a feature."""
    shift = np.uint64(64 - BITS)
    yield np.ones(1, dtype=np.int64)
    for block in _blocks(text):
        codes = np.frombuffer(f" {block} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        space = codes <= 32
        codes[space] = 32
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * POWERS[:len(codes)], dtype=np.uint64)))
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        first, end = edges[::2], edges[1::2]
        words = (total[end] - total[first]) * INVERSES[first]
        yield (words * MIX_WORD >> shift).astype(np.int64)
        yield (np.diff(words) * MIX_PAIR >> shift).astype(np.int64)
        spaces = np.concatenate(([0], np.cumsum(space)))
        for n in LENGTHS:
            count = len(codes) - n + 1
            if count > 0:
                inside = spaces[n - 1:n - 1 + count] == spaces[1:count + 1]
                hashes = (total[n:] - total[:count]) * INVERSES[:count] * MIX_SEQUENCE >> shift
                yield hashes[inside].astype(np.int64)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max())
    return weights / weights.sum()


def train_classifier(texts: list[str], labels: list, passes: int = 5, rate: float = 0.5) -> Classifier:
    """Train by stochastic gradient descent, one text at a time in shuffled order, at a falling rate. A text's
    step is scaled by the length of its feature vector, so that long and short texts move their average alike."""
    known = sorted(set(labels))
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(known)), dtype=np.float32)
    rows = []
    for text in texts:
        found, n = np.unique(np.concatenate(list(features(text))), return_counts=True)
        rows.append((found.astype(np.int32), (n / n.sum()).astype(np.float32)))
    steps = passes * len(rows)
    for step, i in enumerate(np.concatenate([random.permutation(len(rows)) for _ in range(passes)]) if rows else ()):
        found, share = rows[i]
        hidden = share @ vectors[found]
        error = -_softmax(hidden @ output)
        error[known.index(labels[i])] += 1
        now = rate * (1 - step / steps)
        back = output @ error
        output += now * np.outer(hidden, error)
        vectors[found] += now * np.outer(share / (share @ share), back)
    return Classifier(known, (vectors @ output).T.astype(np.float32).copy())


def learn_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", rows: int = 3000, length: int = 4096) -> Classifier:
    """Fit a classifier on ``docs`` (key, text) and ``labels`` (key, label): a sample of at most ``rows`` passages of
    ``length`` characters, each from a place that depends on its key. Keys are dealt into ``rows`` cells by hash and the
    lowest hash of a cell is taken, so the sample is chosen from all labels but its size is fixed, and only its texts
    are looked up. Rows without a key or a label don't count, null texts are empty, repeated rows count once."""
    h = F.xxhash64(key)
    sample = (labels.where(F.col(key).isNotNull() & F.col("label").isNotNull()).groupBy(F.pmod(h, F.lit(rows)).alias("cell"))
              .agg(F.min(F.struct(h.alias("h"), F.col(key).alias("key"), "label")).alias("pick")).select("pick.*"))
    whole = F.coalesce("text", F.lit(""))
    start = F.pmod(F.shiftright("h", 8), F.greatest(F.length(whole) - length, F.lit(0)) + 1).cast("int") + 1
    # the sample has a fixed bound, so it may be sent to every task
    found = docs.select(F.col(key).alias("key"), "text").join(F.broadcast(sample), "key")
    picked = (found.select("h", "label", F.substring(whole, start, F.lit(length)).alias("passage"))
              .groupBy("h", "label").agg(F.min("passage").alias("passage")).orderBy("h").collect())
    return train_classifier([r["passage"] for r in picked], [r["label"] for r in picked])


def label_probabilities(classifier: Classifier, text: str) -> np.ndarray:
    total, count = np.zeros(len(classifier.labels)), 0
    for found in features(text):
        count += len(found)
        total += [weights.take(found).sum(dtype=np.float64) for weights in classifier.weights]
    return _softmax(total / count)


def score_documents(docs: DataFrame, classifier: Classifier, label, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a document has ``label``.

    Whole texts are read, in blocks. Null and empty texts get the score of a text without words; repeated rows
    get equal scores. If the classifier doesn't know the label, every score is 0, or 0.5 if it knows none. An
    input column named ``score`` is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(classifier)

    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        if label not in model.labels:
            return pa.array([0.0 if model.labels else 0.5] * len(texts), pa.float64())
        place = model.labels.index(label)
        return pa.array([float(label_probabilities(model, t.as_py() or "")[place]) for t in texts], pa.float64())

    rows = docs.select(packed_row(docs), F.arrow_udf(score, "double")(F.col(text)).alias("score"))
    return unpacked_row(rows, {"score": F.col("score")})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document as its text shows it, learned from two thirds of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marks = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    classifier = learn_classifier(docs, marks.where(~held_out("doc_id", 3)))
    scored = score_documents(docs, classifier, label=1)
    return scored.select("doc_id", held_out("doc_id", 3).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
