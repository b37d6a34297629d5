"""Shared lines, fixed phrases and the tree of hashes, each against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfare.llm import manifest, phrases, repeated_lines

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def left_of(rows: list[tuple], min_documents: int) -> list[tuple]:
    """(key, lines, dropped lines, hash of what stays) of every row."""

    def line_key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    held = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            if key is not None and len(line_key(line)) >= 10:
                held[line_key(line)].add(key)
    result = []
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[line_key(x)]) < min_documents or min(held[line_key(x)]) == key]
        result.append((key, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return sorted(result, key=repr)


@pytest.mark.parametrize("broadcast", [0, 2, 1000])
def test_shared_lines_stay_once(spark, monkeypatch, broadcast):
    monkeypatch.setattr(repeated_lines, "BROADCAST_LINES", broadcast)
    made = random.Random(3)
    common = ["Terms of service", "  terms of SERVICE\t\r", "ÄHNLICHE Zeile 1", "ähnliche Zeile 1", "short", "", "123456789", "0123456789"]
    rows = [(i, "\n".join(made.choice([*common, f"line number {made.randrange(60)}"]) for _ in range(made.randrange(12)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, "\n"), (5, "Terms of service\nanother version"), (5, rows[5][1]), (None, "Terms of service\nno key")]
    rows += [(83, "\n".join(["a long document", "Terms of service"] * 20_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit(1), "at": F.lit("x"), "code1": F.lit(None)})
    for least in (2, 5):
        found = repeated_lines.drop_shared_lines(docs, least)
        assert sorted((tuple(r)[:4] for r in found.collect()), key=repr) == left_of(rows, least)
        assert found.where(F.sha2("kept_text", 256) != F.col("kept_sha256")).isEmpty()


def phrases_of(rows: list[tuple], threshold: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    result = []
    for lang, count in counts.items():
        frequent, scored = [p for p in count if count[p] >= threshold and len(p) > 1], []
        longest = Counter()
        for p in frequent:
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longest[part] = max(longest[part], count[p])
        for p in frequent:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longest[p] < 80 * count[p]:
                scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, text.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("places", [None, 64])
def test_phrases_equal_plain_counts(spark, monkeypatch, places):
    if places:  # summaries that are full all the time
        monkeypatch.setattr(phrases, "PLACES", places)
        monkeypatch.setattr(phrases, "SORTED_RUNS", 500)
    made = random.Random(5)
    words = [*"aBcdefg", "ÉTÉ", "été", "über", " "]
    rows = []
    for _ in range(300):
        text = "".join(made.choice([*words, str(made.randrange(10**6))]) + made.choice([" "] * 9 + ["  ", "\t ", ". ", "\n", ",", " ;"]) for _ in range(made.randrange(40)))
        rows.append((made.choice(["en", "en", "de", None, "und"]), text))
    rows += [("fr", None), (None, ""), ("es", "ein Wort " * 20_000), *rows[:20]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit(1), "count": F.lit("x")})
    for best in (2000, 7):
        found = phrases.best_phrases(docs.repartition(5), 5, best)
        assert sorted(map(tuple, found.collect())) == phrases_of(rows, 5, best)
    assert phrases.best_phrases(docs.limit(0)).count() == 0


def test_summary_keeps_what_is_frequent():
    made = np.random.default_rng(2)
    stream = np.concatenate([np.repeat(np.arange(50), 40), made.integers(100, 10**6, 20_000)]).astype(np.uint32)
    made.shuffle(stream)
    summary = phrases.Summary(30, len(stream) // 30 + 1)
    for part in np.array_split(stream, 40):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.code) <= len(stream) // 30 + 1
    assert summary.lowered and set(range(50)) <= set(summary.frequent().tolist())


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree over the nodes, and what stands left and right of each node's path."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def leaf(*fields: object) -> str:
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_tree_confirms_only_unchanged_texts(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # few levels: many rounds over small blocks
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    made = random.Random(levels)
    sources = [None, "", "ä", "b", "B", *["hot"] * 20]
    rows = [(i, made.choice(sources), made.choice([None, "en"]), i, f"text\n{made.randrange(9)}") for i in range(130)]
    rows += [(200, "alone", None, None, None), (201, "hot", "en", 0, ""), (202, "hot", "en", 9, "long " * 50_000), (None, "hot", "en", 1, "no key"), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"copy_": F.replace("text", F.lit("\n"), F.lit("")), "node": F.lit(1), "tree": F.lit("x")})
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(*row), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    tops = {name: tree([node for *_, node, _ in sorted(groups[name])]) for name in names}
    root, above = tree([tops[name][0] for name in names])
    expected = []
    for name, rest in zip(names, above):
        top, paths = tops[name]
        for (*_, node, row), path in zip(sorted(groups[name]), paths):
            fold = leaf(*row[:4], row[4] and row[4].replace("\n", ""))
            for left, right in path + rest:
                fold = sha(left, fold, right)
            expected.append((row[0], node, top, root, sha(*(a + b for a, b in path + rest)), fold, fold == root))
    found = [tuple(row) for row in manifest.check_copies(docs, "copy_").collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {row[-1] for row in found} == {True, False}
    assert manifest.check_copies(docs.limit(0), "copy_").count() == 0
