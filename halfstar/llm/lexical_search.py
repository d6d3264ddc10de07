"""Ranked lexical search: the documents that share the weightiest terms with each query.

Documents are indexed in shards. A shard holds, for every term that a query has, its documents by
falling gain. A query reads its terms' lists step by step, each from the top, and keeps for every
document a lower bound, what was read of it so far, and an upper bound, which adds the last gain
read of each list where the document has not come up yet. Documents whose upper bound falls below
the k-th best lower bound are out. Reading goes on until both bounds of all others are equal, so
that members, ties and scores are exact. The best of all shards meet in one ranking per query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.common import settled

BEST = 50
#: Queries looked up together, at most; more of them go over the documents again.
QUERIES_AT_ONCE = 5_000
#: A shard is closed at so many documents or pairs of a term and a document.
SHARD_DOCUMENTS, SHARD_PAIRS = 8_192, 2_000_000
#: Bytes of a text whose terms are taken out at once.
CHUNK = 1 << 22
#: Entries of a list that the first step reads; each step reads twice as many.
FIRST_STEP = 128
#: Separators are all of ASCII but digits and letters. The table also lower-cases A to Z.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

SHARDS = "documents long, words long, terms array<int>, lengths array<int>, ids binary, sizes binary, members binary, counts binary"


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in chunks."""
    plain = (text or b"").translate(PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + CHUNK)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def index_documents(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of ``documents`` (``doc_id``, ``text``), one per row, with the terms of ``vocabulary``.

    ``documents`` and ``words`` count documents with a term and all their terms. The arrays
    ``ids`` and ``sizes`` have the id and number of terms of each document; ``members`` and
    ``counts`` hold each term's documents and its occurrences, term after term.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        ids, sizes, lengths, terms, counts = [], [], [], [], []
        pairs = 0

        def shard() -> pa.RecordBatch:
            term = np.array(terms, np.int32)
            order = np.argsort(term, kind="stable")
            present, length = np.unique(term, return_counts=True)
            member = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)[order]
            row = {
                "documents": len(ids), "words": sum(sizes), "terms": present.tolist(), "lengths": length.tolist(),
                "ids": np.array(ids, np.int64).tobytes(), "sizes": np.array(sizes, np.int64).tobytes(),
                "members": member.tobytes(), "counts": np.array(counts, np.int32)[order].tobytes(),
            }
            for waiting in (ids, sizes, lengths, terms, counts):
                waiting.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found, size = Counter(), 0
                for chunk in terms_of(text.as_py()):
                    size += len(chunk)
                    found.update(map(number, chunk))
                found.pop(None, None)
                if not size:
                    continue
                ids.append(doc_id)
                sizes.append(size)
                lengths.append(len(found))
                terms.extend(found.keys())
                counts.extend(found.values())
                pairs += len(found)
                if len(ids) >= SHARD_DOCUMENTS or pairs >= SHARD_PAIRS:
                    yield shard()
                    pairs = 0
        if ids:
            yield shard()

    schema = pa.schema(
        [("documents", pa.int64()), ("words", pa.int64()), ("terms", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32()))]
        + [(c, pa.binary()) for c in ("ids", "sizes", "members", "counts")]
    )
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(index, SHARDS)


@dataclass(frozen=True)
class Scoring:
    """Numbers of documents and of terms in them, and the weight of each term."""

    documents: int
    words: int
    weights: dict[int, int]

    def gains(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Gains of occurrences in documents of these sizes, by which a term's weight is multiplied."""
        length = 50 + 50 * sizes * self.documents // self.words
        return 1_000_000_000 * counts // (1_000 * counts + 20 * length)


def best_documents(lists: list[tuple[int, np.ndarray, np.ndarray]], n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of ``n``, with their exact scores.

    ``lists`` has for each term its weight, its documents, and their gains, which fall. More than
    ``k`` come back if scores tie; documents without a term don't.
    """
    low = np.zeros(n)  # whole numbers far below 2**53
    missing = np.ones((len(lists), n), bool)
    ahead = np.array([float(weight * gains[0]) for weight, _, gains in lists])
    start, step = 0, FIRST_STEP
    while True:
        for i, (weight, members, gains) in enumerate(lists):
            if start < len(members):
                read = members[start : start + step]
                low[read] += weight * gains[start : start + step]
                missing[i, read] = False
                ahead[i] = weight * gains[start + step] if start + step < len(gains) else 0
        start, step = start + step, 2 * step
        high = low + sum(ahead[i : i + 64] @ missing[i : i + 64] for i in range(0, len(lists), 64))
        least = np.partition(low, n - k)[n - k] if n > k else 0
        possible = np.flatnonzero((high >= least) & (high > 0))
        if (high[possible] == low[possible]).all():
            return possible, low[possible].astype(np.int64)


def search_shards(shards: DataFrame, queries: dict[int, list[int]], scoring: Scoring, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each query's best documents in every shard."""
    shared = shards.sparkSession.sparkContext.broadcast((queries, scoring))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, scoring = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
                members, counts = np.frombuffer(row["members"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
                gains = scoring.gains(counts, sizes[members])
                lists, end = {}, 0
                for term, length in zip(row["terms"], row["lengths"]):
                    own = slice(end, end := end + length)
                    if scoring.weights[term]:
                        order = np.argsort(-gains[own], kind="stable")
                        lists[term] = scoring.weights[term], members[own][order], gains[own][order]
                for item, terms in queries.items():
                    own = [lists[t] for t in terms if t in lists]
                    if not own:
                        continue
                    found, scores = best_documents(own, len(ids), k)
                    best = np.lexsort((ids[found], -scores))[:k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(best), pa.int64()), pa.array(ids[found][best]), pa.array(scores[best])], ["item_id", "doc_id", "score"]
                    )

    return shards.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are not read. Terms are runs of letters, digits and characters beyond ASCII, with A to Z
    lower-cased. A term weighs more the fewer documents have it, and counts less in a long
    document. Equal scores rank by ``doc_id``. Only documents with a score above 0 are ranked, so
    an item with a null or empty text, or one whose terms no document has, gets no rows. Items of
    one id are taken as one text. Rows without an id are left out of the answer; documents without
    an id are also left out of all counts, and a repeated document ranks as often as it occurs.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    blocks = -(-items.count() // QUERIES_AT_ONCE)
    parts = []
    for block in range(blocks):
        numbers: dict[bytes, int] = {}
        queries: dict[int, set[int]] = {}
        own = items.where("item_id is not null").where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        for item, text in own.toLocalIterator():
            for chunk in terms_of(bytes(text or b"")):
                queries.setdefault(item, set()).update(numbers.setdefault(term, len(numbers)) for term in chunk)
        shards = settled(index_documents(documents, numbers))
        total = shards.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
        held = shards.select(F.inline(F.arrays_zip("terms", "lengths"))).groupBy("terms").agg(F.sum("lengths").alias("n")).collect()
        n = total["documents"] or 0
        weights = {r["terms"]: math.floor(1_000 * math.log((2 * n + 2) / (2 * r["n"] + 1))) for r in held}
        scoring = Scoring(n, total["words"] or 0, weights)
        parts.append(search_shards(shards, {item: sorted(terms) for item, terms in queries.items()}, scoring, k))
    if not parts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents most like each benchmark item of a folder."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
