"""Group documents that are near copies of each other.

A document is a bag of five-word shingles, each with the number of times it
occurs.  Two documents are linked when their weighted Jaccard similarity is 0.8
or more; classes are the connected groups of links, named by their smallest
document key.

1. Documents with the same words are copies; one of them stands for all.
2. BagMinHash signatures are cut into bands; equal bands share a bucket.
3. In each bucket, members are compared with one of them, exactly, by the
   shingles they share.  That joins most of a large group at once.
4. This is repeated with other members.  Where a bucket still holds several
   classes, all members of different classes are then compared: in small buckets
   pair by pair, in large ones block by block inside a task, which returns only
   the links that join classes.  So no link between classes is lost, and no list
   of all pairs of a large group is ever made.

Words are runs of letters and digits in lower case.  Texts of fewer than five
words are one shingle.  Missing texts and texts without words are copies of
nothing.  Rows with the same key count as one document; rows without a key take
the class of an equal text, or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.decontamination import normal_words
from skyfare.llm.tables import likely_among, saved, text_chunks, texts_of
from skyfare.llm.weighted_minhash import bag_signatures
from skyfare.llm.word_codes import RUN_BASES, Words, mixed, run_codes

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: At similarity 0.8 a pair shares no bucket in 7 of 10,000 cases.
BANDS, ROWS_PER_BAND = 24, 6
LEADER_ROUNDS = 2
#: Members of a bucket whose pairs are listed; larger buckets are compared in blocks of BLOCK members.
LISTED_MEMBERS, BLOCK, COLUMNS = 24, 1024, 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, counts and texts of the distinct shingles of every text."""
    text, room = words.text(), words.room()
    length = np.minimum(np.diff(words.first)[text], SHINGLE_WORDS)
    start = np.flatnonzero(room >= length)
    code, text = run_codes(words.code, length[start], start), text[start]
    owned = mixed(code ^ (text.astype(np.uint64) * _STEP))
    order = np.argsort(owned)
    new = np.flatnonzero(np.diff(owned[order], prepend=owned[order[:1]] + np.uint64(1)))
    return code[order[new]], np.diff(new, append=len(order)), text[order[new]]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        words = normal_words(batch.column("text"))
        length = np.diff(words.first)
        member, weight, text = shingle_bags(words)
        signature = bag_signatures(member, weight, text, batch.num_rows, BANDS * ROWS_PER_BAND)
        bands = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in signature.reshape(-1, BANDS, ROWS_PER_BAND).transpose(2, 0, 1):
            bands = mixed(bands * _STEP + row)
        whole = [run_codes(words.code, length, words.first[:-1], base).view(np.int64) for base in RUN_BASES]
        empty = length == 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *(pa.array(code, mask=empty) for code in whole),
                pa.array(np.maximum(length - SHINGLE_WORDS + 1, 1)),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
            ],
            ["doc_id", "words1", "words2", "size", "buckets"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles with the second, third, ... occurrence as members of their own, so that bags compare as sets."""
    for batch in text_chunks(batches):
        member, weight, text = shingle_bags(normal_words(batch.column("text")))
        entry = np.repeat(np.arange(len(member)), weight)
        nth = np.arange(len(entry)) - np.repeat(np.cumsum(weight) - weight, weight)
        code = (mixed(member[entry] + nth.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        text = text[entry]
        order = np.argsort(text, kind="stable")
        offsets = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
        shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(code[order]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), shingles], ["node", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose bags are similar enough."""
    sides = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return sides.where(shared >= SIMILARITY * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _links_in_block(members: pa.Table) -> pa.Table:
    """Links (a, b) between similar members of different labels, as few as connect the same labels."""
    sets, label = members.column("shingles").combine_chunks(), members.column("label").to_pylist()
    size = sets.value_lengths().to_numpy()
    code, column, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    number = np.cumsum(count > 1) - 1
    column, row = number[column[count[column] > 1]], row[count[column] > 1]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(size), len(size)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(size), COLUMNS), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    similar = np.triu(shared >= SIMILARITY * (size[:, None] + size - shared), 1)
    root = {x: x for x in label}

    def top(x: object) -> object:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for i, j in np.argwhere(similar).tolist():
        a, b = top(label[i]), top(label[j])
        if a != b:
            root[a] = b
            links.append((i, j))
    node = members.column("node").combine_chunks()
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table([node.take(pa.array(ends[:, 0])), node.take(pa.array(ends[:, 1]))], ["a", "b"])


def _links_in_large(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the members of large buckets (with their count ``n``) in pairs of blocks."""
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select(
        "bucket", "node", "label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    kind = members.schema["node"].dataType.simpleString()
    return dealt.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(_links_in_block, f"a {kind}, b {kind}")


def joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (node, label) after joining the classes that ``links`` (a, b) connect.

    Every class takes the smallest label it touches, then the label of that
    label, until nothing changes; long chains shrink by half each time.
    """
    ends = labels.select(F.col("node").alias("b"), F.col("label").alias("y"))
    across = links.join(labels.select(F.col("node").alias("a"), F.col("label").alias("x")), "a").join(ends, "b")
    across = across.where("x <> y").select("x", "y")
    edges = saved(across.union(across.select("y", "x")).distinct(), "links")
    roots = saved(edges.select(F.col("x").alias("node"), F.col("x").alias("root")).distinct(), "roots")
    changed = not roots.isEmpty()
    while changed:
        near = edges.join(roots.withColumnRenamed("node", "y"), "y").groupBy("x").agg(F.min("root").alias("near"))
        lower = saved(
            roots.join(near.withColumnRenamed("x", "node"), "node").select(
                "node", F.least("root", "near").alias("low"), F.col("root").alias("before")
            ),
            "lower",
        )
        jump = lower.select(F.col("node").alias("low"), F.col("low").alias("root"))
        new = saved(lower.join(jump, "low").select("node", "root", "before"), "roots")
        changed = not new.where("root <> before").isEmpty()
        roots = new.select("node", "root")
    renamed = labels.join(roots.withColumnRenamed("node", "label"), "label", "left")
    return saved(renamed.select("node", F.coalesce("root", "label").alias("label")), "labels")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (smallest key of its class) and whether it is that one."""
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = texts_of(docs)
    sketches = saved(
        texts.mapInArrow(_sketch, f"doc_id {key}, words1 long, words2 long, size long, buckets array<long>"), "sketches"
    )
    same = ["words1", "words2"]
    heads = saved(sketches.where("words1 is not null").groupBy(same).agg(F.min("doc_id").alias("doc_id")), "heads")
    distinct = sketches.join(heads.where("doc_id is not null"), [*same, "doc_id"], "left_semi")
    placed = saved(distinct.select(F.col("doc_id").alias("node"), "size", F.explode("buckets").alias("bucket")), "placed")
    shared = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = saved(placed.join(saved(shared.select("bucket"), "shared"), "bucket"), "members")
    nodes = saved(members.select("node").distinct(), "nodes")
    chosen = likely_among(texts, nodes.withColumnRenamed("node", "doc_id"))
    sets = saved(chosen.mapInArrow(_shingle_sets, f"node {key}, shingles array<int>"), "shingles")
    labels = nodes.withColumn("label", F.col("node"))

    size_fits = F.least("size", "other_size") >= SIMILARITY * F.greatest("size", "other_size")
    for turn in range(LEADER_ROUNDS + 1):
        labelled = members.join(labels, "node")
        classes = labelled.groupBy("bucket").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        several = saved(classes.where("low < high").select("bucket", "n"), "several")
        labelled = saved(labelled.join(several, "bucket"), "labelled")
        other = labelled.select(
            "bucket", F.col("node").alias("b"), F.col("size").alias("other_size"), F.col("label").alias("other_label")
        )
        if turn < LEADER_ROUNDS:
            order = F.struct(F.xxhash64("b", F.lit(turn)).alias("o"), "b", "other_size", "other_label")
            other = other.groupBy("bucket").agg(F.min(order).alias("first")).select("bucket", "first.*")
            pairs = labelled.join(saved(other, "leaders"), "bucket").where("label <> other_label")
        else:
            pairs = labelled.where(F.col("n") <= LISTED_MEMBERS).join(other, "bucket").where("label < other_label")
        pairs = pairs.where(size_fits).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
        links = _similar(saved(pairs, "pairs"), sets)
        if turn == LEADER_ROUNDS:
            links = links.union(_links_in_large(labelled.where(F.col("n") > LISTED_MEMBERS), sets))
        labels = joined_labels(labels, saved(links, "similar"))
    named = heads.withColumnRenamed("doc_id", "node").join(labels, "node", "left")
    named = saved(named.select(*same, F.coalesce("label", "node").alias("class")), "named")
    classed = sketches.join(named, same, "left").withColumn("class_id", F.coalesce("class", "doc_id"))
    return classed.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("is_first"))
