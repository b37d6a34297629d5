"""Score documents for toxicity and find the sentences that cause it.

Only whole documents are labelled, yet one sentence can make a document toxic.
So a document is a bag of sentences: each sentence has its own probability,
from the sum of the weights of its words and word stems, and the document is toxic if any of
them is (noisy-or, one minus the product of the complements).  The weights are
fitted on document labels alone, by gradient steps on the likelihood, and then
tell which sentences are to blame.

Doubtful sentences add up only when they stand close together: a text scores as
its worst passage of a few sentences does.  A sentence without any weighted word
has probability 0.  So a clean text does not become toxic by its length.

Weights are never negative: words can only make a sentence worse.  A stem, the
first five to eight bytes of a longer word, lets inflected forms share a weight.

Texts without words score 0.  Texts of any length are scored whole, equal
texts alike.  Without any labelled document every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.decontamination import normal_words
from skyfare.llm.labelled import labelled_sample
from skyfare.llm.tables import text_chunks, texts_of
from skyfare.llm.word_codes import BYTE_BASE, BYTE_VALUE, mixed

#: Most labelled documents that are fitted.
SAMPLE_ROWS = 8192
BUCKET_BITS, STEM_BYTES = 20, (5, 6, 7, 8)
#: A feature needs this many documents, toxic more often than others by this factor.
LEAST_DOCUMENTS, LEAST_LIFT = 3, 2
#: Gradient steps and their size; the price of a weight, in documents.
STEPS, STEP_SIZE, PRICE = 100, 0.1, 0.5
#: Probability, in fitting, that a document is labelled toxic for no word in it.
UNEXPLAINED = 0.01
THRESHOLD = 0.3
#: Neighbouring sentences whose probabilities are joined in a score.
PASSAGE = 16
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Sentences(NamedTuple):
    """Sentences of a text column and the hashed words and stems in them."""

    bucket: np.ndarray  #: one per word or stem
    sentence: np.ndarray  #: the sentence of each
    text: np.ndarray  #: the text of each sentence
    span: np.ndarray  #: start and end of each sentence in the bytes of all texts
    data: np.ndarray
    text_start: np.ndarray


def sentences_of(texts: pa.Array) -> Sentences:
    words = normal_words(texts)
    ends = np.cumsum(SENTENCE_END[words.data], dtype=np.int32)[words.start]
    text = words.text()
    new = np.ones(len(text), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
    first, sentence = np.flatnonzero(new), np.cumsum(new) - 1
    last = np.append(first[1:], len(text))[: len(first)] - 1
    span = np.stack([words.start[first], words.stop[last]], axis=1)
    codes, owners = [words.code], [sentence]
    stem, size = np.zeros(len(text), np.uint64), words.stop - words.start
    for i in range(max(STEM_BYTES)):
        stem = (stem + BYTE_VALUE[words.data[np.minimum(words.start + i, len(words.data) - 1)]]) * np.uint64(BYTE_BASE)
        if i + 1 in STEM_BYTES:
            longer = np.flatnonzero(size > i + 1)
            codes.append(mixed(stem[longer] + np.uint64(i)))
            owners.append(sentence[longer])
    bucket = (np.concatenate(codes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return Sentences(bucket, np.concatenate(owners), text[first], span, words.data, words.text_start)


def clean_chance(total: np.ndarray, bias: float) -> np.ndarray:
    """Logarithm of the probability that a sentence with this sum of weights is clean; 0 for no weight."""
    return np.logaddexp(0, bias) - np.logaddexp(0, total + bias)


class ToxicityModel(NamedTuple):
    weight: np.ndarray  #: one per bucket
    bias: float  #: the higher, the less weight makes a sentence toxic

    def scores(self, s: Sentences, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every text, and of every sentence."""
        clean = clean_chance(np.bincount(s.sentence, self.weight[s.bucket], len(s.text)), self.bias)
        total = np.concatenate([[0], np.cumsum(clean)])
        start, end = np.arange(len(clean)), np.searchsorted(s.text, s.text, "right")
        least = np.zeros(texts)
        np.minimum.at(least, s.text, total[np.minimum(start + PASSAGE, end)] - total[start])
        return 0 - np.expm1(least), 0 - np.expm1(clean)


def _parts(texts: pa.Array) -> Iterator[tuple[int, Sentences]]:
    """Sentences of a megabyte of texts at a time, with the number of the first text."""
    first = 0
    for batch in text_chunks([pa.record_batch([texts], ["text"])], 1 << 20):
        yield first, sentences_of(batch.column("text"))
        first += batch.num_rows


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn word weights from the labels of at most ``rows`` documents."""
    texts, toxic = labelled_sample(docs, labels, label, rows)
    toxic, buckets = np.array(toxic, bool), 1 << BUCKET_BITS
    weight, found, found_toxic = np.zeros(buckets), np.zeros(buckets), np.zeros(buckets)
    # The sample is read twice, in parts, so that only the few likely features are ever held together.
    for first, s in _parts(texts):
        pairs = np.unique(s.bucket.astype(np.int64) * len(texts) + s.text[s.sentence] + first)
        found += np.bincount(pairs // len(texts), minlength=buckets)
        found_toxic += np.bincount(pairs // len(texts), toxic[pairs % len(texts)], buckets)
    likely = (found >= LEAST_DOCUMENTS) & (found_toxic > LEAST_LIFT * toxic.mean() * found) if len(toxic) else found > 0
    kept, sentences = [], 0
    for first, s in _parts(texts):
        used = likely[s.bucket]
        kept.append((s.bucket[used], s.sentence[used] + sentences, s.text + first))
        sentences += len(s.text)
    if not sentences:
        return ToxicityModel(weight, -np.inf)
    bucket, sentence, text = (np.concatenate(x) for x in zip(*kept))
    bias = float(np.log((toxic.mean() + 1e-3) * len(texts) / sentences))
    moment, square = np.zeros(buckets), np.zeros(buckets)
    for step in range(1, STEPS + 1):
        total = np.bincount(sentence, weight[bucket], sentences)
        clean = np.clip(np.bincount(text, clean_chance(total, bias), len(texts)) + np.log1p(-UNEXPLAINED), -30, None)
        # A toxic document pulls its sentences up, the less the likelier it is already; others push theirs down.
        pull = np.where(toxic, -1 / np.expm1(-clean), 1.0)
        slope = pull[text] * np.exp(-np.logaddexp(0, -total - bias)) / len(texts)
        gradient = (np.bincount(bucket, slope[sentence], buckets) + PRICE / len(texts)) * likely
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = STEP_SIZE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        weight = np.maximum(0, weight - change)
    return ToxicityModel(weight, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, predicted, and the offending sentences as character positions with their scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            s = sentences_of(batch.column("text"))
            text_score, sentence_score = shared.value.scores(s, batch.num_rows)
            offending = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(sentence_score >= THRESHOLD):
                start = s.text_start[s.text[i]]
                before, within = s.data[start : s.span[i, 0]], s.data[s.span[i, 0] : s.span[i, 1]]
                at = int(np.count_nonzero((before & 0xC0) != 0x80))
                size = int(np.count_nonzero((within & 0xC0) != 0x80))
                offending[s.text[i]].append({"start": at, "end": at + size, "score": float(sentence_score[i])})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_score), pa.array(offending, kind)], ["doc_id", "score", "offending"]
            )

    scored = texts_of(docs).mapInArrow(
        score, f"doc_id {key}, score double, offending array<struct<start: bigint, `end`: bigint, score: double>>"
    )
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    return docs.where(_score_column(docs, model)(F.coalesce(F.col("text"), F.lit(""))) < THRESHOLD)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Callable:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.float64())]
        for batch in text_chunks([pa.record_batch([texts], ["text"])]):
            parts.append(pa.array(shared.value.scores(sentences_of(batch.column("text")), batch.num_rows)[0]))
        return pa.concat_arrays(parts)

    return score
