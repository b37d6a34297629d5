"""Passages under other punctuation, and toxicity of very long texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from skyfare.llm import decontamination, toxicity
from skyfare.llm.labelled import fold_of

ITEM = "the quick survey counts every seventh passenger who boards in the north and asks where each of them will travel next"


@pytest.mark.parametrize("gap", [" ", " ", " — ", "–", "” “", "’ ", "　", "...\n"])
def test_blanks_and_punctuation_hide_no_passage(spark, gap):
    words = ITEM.split()
    texts = ["before it " + gap.join(words) + " after it", gap.join(words).upper(), gap.join(reversed(words)), "ë".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(1, ITEM)], "item_id long, text string"))
    assert sorted((r.doc_id, r.n_equal) for r in found.collect()) == [(0, len(words)), (1, len(words))]


def test_length_makes_no_text_toxic(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    known = docs.join(labels.where(held_out), "doc_id").select("doc_id", "text", "toxic")
    scored = toxicity.score_toxicity(known, model).join(known, "doc_id").orderBy("doc_id").collect()
    toxic, clean = ([r for r in scored if r.toxic == label] for label in (1, 0))
    caught = [r for r in toxic if r.predicted]
    assert len(caught) >= 0.9 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)

    worst = max(caught, key=lambda r: max((s.score for s in r.offending), default=0))
    sentence = max(worst.offending, key=lambda s: s.score)
    made, harmless = random.Random(4), [r.text or "" for r in clean if not r.predicted]
    texts = ["\n".join(made.sample(harmless, len(harmless))) for _ in range(3)]
    assert len(texts[0]) > 1_000_000
    texts.append(texts[0][:500_000] + ". " + worst.text[sentence.start : sentence.end] + ". " + texts[0][500_000:])
    long = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert [r.predicted for r in long.orderBy("doc_id").collect()] == [0, 0, 0, 1]
