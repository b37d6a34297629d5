"""Operators that compare documents, and all operators on odd tables."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from skyfare.llm import decontamination, line_rules, near_duplicates, packing, repeated_passages, secret_scan, text_quality, token_count, toxicity
from skyfare.llm.weighted_minhash import bag_signatures
from skyfare.llm.word_codes import mixed


def test_signatures_estimate_weighted_similarity():
    made = np.random.default_rng(1)
    member = mixed(np.arange(1, 301, dtype=np.uint64))
    left = made.integers(0, 20, 300)
    right = np.where(made.random(300) < 0.7, left, made.integers(0, 20, 300))
    a, b = np.flatnonzero(left), np.flatnonzero(right)
    signature = bag_signatures(
        np.concatenate([member[a], member[b]]), np.concatenate([left[a], right[b]]), np.repeat([0, 1], [len(a), len(b)]), 3, 8000
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((signature[0] == signature[1]).mean() - similarity) < 0.02
    assert not signature[2].any()


def variants(seed: int, count: int, words: int, edits: int) -> list[str]:
    """Copies of one random text with a few words replaced in each."""
    made = random.Random(seed)
    base = [f"w{made.randrange(10**6)}" for _ in range(words)]
    texts = []
    for _ in range(count):
        copy = list(base)
        for _ in range(made.randint(0, edits)):
            copy[made.randrange(words)] = f"v{made.randrange(10**6)}"
        texts.append(" ".join(copy))
    return texts


def test_near_copies_share_a_class(spark, monkeypatch):
    # Small limits send the larger groups through the comparison in blocks.
    monkeypatch.setattr(near_duplicates, "LISTED_MEMBERS", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    texts = variants(1, 60, 80, 4) + variants(2, 5, 60, 3) + variants(3, 1, 50, 0) * 30 + ["one two", "One, two!", "", None, "x"]
    bags = []
    for text in texts:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else None)
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and (a & b).total() >= 0.8 * (a | b).total() and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(label))
    assert all(r.is_first == (r.doc_id == r.class_id) for r in rows)


def test_passages_of_earlier_documents_go(spark):
    made = random.Random(7)
    passages = [[f"p{i}_{j}" for j in range(n)] for i, n in enumerate((49, 50, 80, 120))]
    texts = [None, ""]
    for _ in range(60):
        words = []
        for _ in range(made.randint(1, 4)):
            words += made.choice(passages) if made.random() < 0.6 else [str(made.random()) for _ in range(made.randint(1, 40))]
        texts.append(made.choice([" ", "\n", " \t "]).join(words))
    texts += texts[5:9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    first = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        kept = [True] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                kept[at : at + 50] = [False] * 50
        left = b" ".join(w for w, k in zip(words, kept) if k)
        assert tuple(rows[i])[1:4] == (len(words), kept.count(False), hashlib.sha256(left).hexdigest())
    assert sum(r.n_removed for r in rows.values()) > 500


#: Columns whose names the operators use themselves.
CLASHES = "size long, label string, score double, bucket long, at int, words1 long, low long, n_words string, part int, http string"


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (1, "a b"), (2, None), (None, "a b"), (None, None), (3, "word " * 30000), (1, "c")]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame([(*r, *[None] * 10) for r in rows], f"doc_id long, text string, {CLASHES}")
    labels = spark.createDataFrame([(1, 1, 0), (None, None, 1), (1, 1, 0), (2, 0, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "nothing of this is in there"), (None, None)], "item_id long, text string")
    results = [
        packing.pack_documents(docs, token_count.read_vocabulary("byte_bpe_50k.json").decode()).select("doc_id").distinct(),
        secret_scan.scan_secrets(docs),
        near_duplicates.near_duplicate_classes(docs),
        token_count.count_tokens(docs, token_count.read_vocabulary("piece_bpe_32k.model")),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        repeated_passages.remove_repeated_passages(docs),
        text_quality.score_quality(docs, text_quality.fit_quality(docs, labels)),
        line_rules.judge_lines(docs, line_rules.fit_lines(docs, labels)),
    ]
    assert [df.count() for df in results] == [len({r[0] for r in rows}), *[len(rows)] * 7]
    assert decontamination.find_contamination(docs, items).count() == 0


def test_pipeline_keeps_columns_until_packing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.schema.names == table.schema.names
        assert 0 < docs.count() <= before.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
