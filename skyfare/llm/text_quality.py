"""Score documents for quality with learned subword vectors.

Words and runs of three to five characters are hashed into buckets, each with a
small vector.  A document is the average of its vectors; a softmax over two
outputs turns that into a probability.  Vectors and outputs are trained
together by stochastic gradient descent in numpy.  A word that repeats the one
before it adds a feature of its own, so that endless repetition shows whatever
the word.

Once trained, the output is linear in the average, so every bucket is reduced
to one number and whole batches are scored without a loop.

Texts without features get the score of the learned bias alone.  Texts of any
length are scored whole, equal texts alike.  Without any labelled document
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.labelled import labelled_sample
from skyfare.llm.tables import text_chunks, texts_of
from skyfare.llm.word_codes import bytes_of, words_of

#: Most labelled documents that are fitted.
SAMPLE_ROWS = 4096
BUCKET_BITS, WIDTH, EPOCHS, STEP_SIZE = 18, 8, 6, 0.6
SHORTEST, LONGEST = 3, 5
THRESHOLD = 0.3
REPEATED = 0
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def features_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of buckets and the texts they belong to, one pair per kind of feature."""
    words = words_of(texts)
    text = words.text()
    repeats = np.flatnonzero((words.code[1:] == words.code[:-1]) & (text[1:] == text[:-1])) + 1
    yield (words.code >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), text
    yield np.full(len(repeats), REPEATED, np.int32), text[repeats]
    data, start = bytes_of(texts)
    letters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    counted = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(counted[start]))
    code = np.zeros(len(letters), np.uint32)
    for length in range(1, LONGEST + 1):
        n = max(0, len(letters) - length + 1)
        code = code[:n] + letters[length - 1 :] * _FACTORS[length - 1]
        if length >= SHORTEST:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            inside = owner[:n] == owner[length - 1 :]
            yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)[inside], owner[:n][inside]


class QualityModel(NamedTuple):
    value: np.ndarray  #: pull of each bucket toward good quality
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for bucket, text in features_of(texts):
            total += np.bincount(text, self.value[bucket], len(texts))
            count += np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-total / np.maximum(count, 1) - self.bias))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on the labels of at most ``rows`` documents."""
    texts, good = labelled_sample(docs, labels, label, rows)
    documents = []
    for batch in text_chunks([pa.record_batch([texts], ["text"])], 1 << 20):
        pairs = [np.concatenate(x) for x in zip(*features_of(batch.column("text")))]
        keys, count = np.unique(pairs[1].astype(np.int64) << BUCKET_BITS | pairs[0], return_counts=True)
        edges = np.searchsorted(keys, np.arange(batch.num_rows + 1) << BUCKET_BITS)
        bucket = (keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
        for low, high in zip(edges[:-1], edges[1:]):
            share = count[low:high] / max(1, count[low:high].sum())
            documents.append((bucket[low:high], share.astype(np.float32)[:, None]))
    random = np.random.default_rng(0)
    vector = random.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((2, WIDTH), np.float32), np.zeros(2)
    seen = np.zeros(len(vector), bool)
    steps, done = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(documents)):
            bucket, share = documents[i]
            seen[bucket] = True
            rate = STEP_SIZE * (1 - done / steps)
            average = (vector[bucket] * share).sum(axis=0)
            logit = output @ average + bias
            error = np.exp(logit - np.logaddexp(*logit))
            error[good[i]] -= 1
            back = error @ output
            output -= rate * np.outer(error, average).astype(np.float32)
            bias -= 0.1 * rate * error
            # Shares are small; scaled by the number of buckets, vectors learn as fast as the output.
            vector[bucket] -= (rate * len(bucket) * share * back).astype(np.float32)
            done += 1
    return QualityModel(np.where(seen, vector @ (output[1] - output[0]), 0).astype(np.float64), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted (1 from the threshold on) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = texts_of(docs).mapInArrow(score, f"doc_id {key}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
