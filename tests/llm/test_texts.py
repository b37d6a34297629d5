"""Operators on single texts: each against a plain version of the same rule."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from skyfare.llm import decontamination, line_rules, packing, secret_scan, text_quality, token_count, toxicity, web_archive
from skyfare.llm.word_codes import words_of

ODD_TEXTS = ["", " ", "a  b", " a ", "x▁y ▁▁ z", "<s> </s>▁", "\n\n  \té漢字😀 ﬁ", "a" * 3000, "\x00a", "<0x0A>", "don't 's <|endoftext|> \n x"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_equal_the_library(spark):
    import sentencepiece

    model = token_count.read_vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = token_count.count_tokens(documents(spark, [*ODD_TEXTS, None]), model, limit=100).collect()
    for row in rows:
        text = [*ODD_TEXTS, ""][row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 100)


def test_pieces_tile_documents_and_windows(spark):
    from tokenizers import Tokenizer

    spec = token_count.read_vocabulary("byte_bpe_50k.json").decode()
    library, made = Tokenizer.from_str(spec), random.Random(3)
    texts = [*ODD_TEXTS, None] + [" ".join(made.choices(["the", "plane", "flies,", "12", "é"], k=made.randint(1, 90))) for _ in range(60)]
    rows = packing.pack_documents(documents(spark, texts), spec, window=64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    windows = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == windows.get(row.sequence_id, 0)
        windows[row.sequence_id] = row.offset + row.length
    assert max(windows.values()) <= 64


def test_best_fit_takes_the_tightest_window():
    made = random.Random(5)
    lengths, rooms, wanted = sorted((made.randint(1, 100) for _ in range(400)), reverse=True), [], []
    for length in lengths:
        fits = [room for room in rooms if room >= length]
        room = min(fits) if fits else 100
        if fits:
            rooms.remove(room)
        rooms.append(room - length)
        wanted.append(100 - room)
    assert packing.best_fit_decreasing(lengths, 100)[1] == wanted


def test_secrets_equal_plain_patterns():
    # All credentials here are made up for the test.
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    made = random.Random(2)
    parts = ["password", "PASSWD", "secret", "token", "api_key", '"', "'", " ", ":", "=", "abc123", "AKIA", "ABCDEFGH12",
             "0123456789abcdef", "deadbeef", "İ", "ſ", "é", "\n"]
    for _ in range(4000):
        text = "".join(made.choices(parts, k=made.randint(0, 12)))
        plain = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        order = lambda span: (span[1], secret_scan.KINDS.index(span[0]))
        assert secret_scan.find_secrets(text) == sorted(plain, key=order)


def test_checksums_tell_tokens_from_look_alikes(spark):
    # Both tokens are made up; only the first has the checksum of its characters.
    body = "Xy" * 15
    real, fake = f"ghp_{body}{secret_scan.checksum62(body)}", f"ghp_{body}000000"
    assert secret_scan.find_secrets(f"é {real} {fake}") == [("github", 2, 42)]
    docs = documents(spark, [f"é {real} {fake}", None, "plain"])
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == [f"é [redacted] {fake}", None, "plain"]


def test_benchmark_passages_are_found_with_words_replaced(spark):
    item = "which of the two airports lies further north and has the longer runway in winter when it snows"
    changed = item.replace("further", "farther").replace("longer", "shorter")
    docs = documents(spark, [f"Before. {item.upper()}! After", f"x {changed} y", "which of the two airports lies", None, "", "what is it"])
    items = spark.createDataFrame([(7, item), (8, "what is it"), (9, None), (10, "one two three four five")], "item_id long, text string")
    found = decontamination.find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.n_compared - r.n_equal) for r in found} == {(0, 7, 0), (1, 7, 2)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 3, 4, 5}
    assert decontamination.find_contamination(docs, items.limit(0)).count() == 0


def changed_places(made, words: int):
    """Sets of at most a fifth of the places of so many words: spread evenly, next to each other, and at random."""
    count = words // 5
    for first in range(5):
        yield list(range(first, words, 5))[:count]
    for first in range(words - count + 1):
        yield list(range(first, first + count))
    for _ in range(300):
        yield made.sample(range(words), made.randint(1, count))


@pytest.mark.parametrize("words", [*range(5, 31), 60])
def test_a_fifth_of_the_words_can_be_replaced_anywhere(words):
    made = random.Random(words)
    item = [f"w{i}" for i in range(words)]
    places = list(changed_places(made, words))
    texts = [" ".join("other" if i in changed else word for i, word in enumerate(item)) for changed in places]
    found = {text: equal for text, _, _, _, equal, _ in decontamination.Passages([(1, " ".join(item))]).leaks(pa.array(texts))}
    assert found == {i: words - len(changed) for i, changed in enumerate(places)}


def test_best_stretch_has_the_most_equal_words():
    made = random.Random(8)
    for _ in range(300):
        equal = np.array([made.random() < 0.75 for _ in range(made.randint(1, 30))])
        allowed = [equal[i:j].sum() for j in range(len(equal) + 1) for i in range(j + 1) if 5 * equal[i:j].sum() >= 4 * (j - i)]
        start, stop = decontamination.best_stretch(equal)
        assert equal[start:stop].sum() == max(allowed) and 5 * equal[start:stop].sum() >= 4 * (stop - start)


def labelled(spark, bad: str, label: str, bad_value: int):
    made = random.Random(4)
    words = ["plane", "runway", "ticket", "gate", "cloud", "wing", "pilot", "seat", "coast", "fuel"]
    rows = []
    for i in range(400):
        sentences = [" ".join(made.choices(words, k=8)).capitalize() + "." for _ in range(6)]
        is_bad = i % 4 == 0
        if is_bad:
            sentences[3] = sentences[3].replace(" ", f" {bad} ", 2)
        rows.append((i, "\n".join(sentences), bad_value if is_bad else 1 - bad_value))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    return docs.drop(label), docs.drop("text"), {i for i, _, value in rows if value == bad_value}


def test_toxic_sentences_are_learned_from_document_labels(spark):
    docs, labels, toxic = labelled(spark, "dreadfools", "toxic", 1)
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 200"))
    rows = toxicity.score_toxicity(docs.union(documents(spark, [None]).selectExpr("1000L", "text")), model).collect()
    assert {r.doc_id for r in rows if r.predicted} == toxic
    text = {r.doc_id: r.text for r in docs.collect()}
    assert all("dreadfools" in text[r.doc_id][s["start"] : s["end"]] for r in rows for s in r.offending)
    assert toxicity.drop_toxic(docs, model).count() == 300
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).agg({"score": "max"}).first()[0] == 0


def test_long_clean_texts_are_not_toxic(spark):
    docs, labels, _ = labelled(spark, "dreadfools", "toxic", 1)
    model = toxicity.fit_toxicity(docs, labels)
    clean = "The plane flies over the coast. " * 50_000
    rows = toxicity.score_toxicity(documents(spark, [clean, clean + "What dreadfools dreadfools."]), model).orderBy("doc_id").collect()
    assert [(r.predicted, len(r.offending)) for r in rows] == [(0, 0), (1, 1)] and rows[0].score == 0


def test_quality_is_learned_from_labels(spark):
    docs, labels, bad = labelled(spark, "$$#!! $$#!! $$#!!", "quality", 0)
    model = text_quality.fit_quality(docs, labels.where("doc_id < 300"))
    rows = text_quality.score_quality(docs, model).collect()
    score = {r.doc_id: r.score for r in rows}
    held = [i for i in score if i >= 300]
    assert max(score[i] for i in held if i in bad) < min(score[i] for i in held if i not in bad)
    assert all(0 <= r.score <= 1 for r in text_quality.score_quality(documents(spark, ["", None, "a"]), model).collect())


def test_line_statistics_equal_plain_counts(spark):
    made = random.Random(6)
    lines = ["a b c d e f g h i", "# * é", "", "  ", "one two", "one two ", "a b\x1cc"]
    texts = [None, ""] + ["\n".join(made.choices(lines, k=made.randint(1, 9))) for _ in range(80)]
    for row in line_rules.judge_lines(documents(spark, texts), line_rules.LineField(np.eye(1, 9)[0], np.zeros((2, 2)))).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
        assert tuple(row)[1:6] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(twice)
        )
        assert row.kept == (not row.base_failed) == (len(words) >= 20 and 100 * len(twice) <= 30 * len(words))


def test_shared_lines_are_counted_in_all_documents(spark, monkeypatch):
    texts = ["Menu\nfirst own line\nMenu", "second own line", *["Menu\nother"] * 4, None, "", "Menu  \nsecond  own line"]
    code = np.unique(line_rules.line_codes(words_of(pa.array(texts[:2])))[0])
    counts = line_rules.documents_with(documents(spark, texts).repartition(3), code)
    assert sorted(counts.tolist()) == [1, 2, 6]
    # Only the first two documents are labelled; the shared line occurs in one of them.
    wanted = []
    monkeypatch.setattr(line_rules.LineField, "gradient", lambda field, lines, labels, steps: wanted.append(labels) or field)
    line_rules.fit_lines(documents(spark, texts), spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int"))
    assert sorted(wanted[0].tolist()) == [0, 0, 1, 1]


def test_line_labels_are_the_best_ones():
    from itertools import product

    random_ = np.random.default_rng(1)
    first = np.array([0, 4, 4, 5, 11])
    features = random_.normal(size=(11, 3))
    lines = line_rules.Lines(first, np.ones(11), np.zeros(11), np.zeros(11, bool), features)
    field = line_rules.LineField(random_.normal(size=3), random_.normal(size=(2, 2)))
    own, found = features @ field.weight, field.label(lines)
    for low, high in zip(first[:-1], first[1:]):
        score = lambda path: sum(own[low + i] * x for i, x in enumerate(path)) + sum(field.change[p] for p in zip(path, path[1:]))
        assert tuple(found[low:high]) == max(product((0, 1), repeat=high - low), key=score)


def test_archives_return_every_page(spark):
    import base64
    import hashlib

    ends = "a\r\n\r\nWARC/1.1\r\nb\r\n\r\n"
    pages = [(1, None, None), (2, "http://a.b/x\r\ny", ""), (3, "x", ends), (4, "http://[", "é" + ends * 2), (5, "http://c.a.b:81/p?q", ends),
             (6, "u", "\r\n\r\n"), (7, "u", "q\n"), (8, "u", "0\r\n\r\n")]
    table = spark.createDataFrame([(*page, "extra") for page in pages], "page_id long, url string, html string, payload string")
    from pyspark.sql import functions as F

    rows = web_archive.archive_pages(table, F.timestamp_seconds("page_id")).collect()
    largest = {html or "": i for i, _, html in pages}
    assert len(rows) == len(pages)
    for row in rows:
        html = pages[row.page_id - 1][2] or ""
        other = largest[html] if largest[html] != row.page_id else None
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert tuple(row)[1:5] == (len(html.encode()), digest, "revisit" if other else "response", other)
    rows.sort(key=lambda r: r.history_order)
    assert [(r.url_key, r.captured_at) for r in rows] == sorted((r.url_key, r.captured_at) for r in rows)
    assert web_archive.archive_pages(table.limit(0), F.lit(None).cast("timestamp")).count() == 0


@pytest.mark.parametrize("runs", [[], [[]], [[1, 2]], [[3, 5, 5], [], [1, 5, 9], [4], [0, 10]]])
def test_merged_runs_are_sorted(runs):
    assert list(web_archive.merge_runs(runs)) == sorted(sum(runs, []))
