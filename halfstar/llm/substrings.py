"""Byte strings that an earlier document already has, found by hashes in two steps.

Positions are matched by a hash of a short prefix first, and those whose prefix no other
document has drop out. Around the rest, all strings of the wanted length are compared by a
rolling hash. Two things keep this small on a large corpus. The first step only
takes marked positions, chosen by their own bytes so that every string of the wanted length
holds one at the same place wherever it occurs. And what one task sees twice is settled there:
a passage that very many documents share goes on once per task, not once per document.

Ranks are 40 bits of a hash and the number of the group of tasks that they fall into, which
grows with the corpus; the last comparison uses 64 bits over the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import settled

#: Bytes of a string that is removed where it comes again, and of the first prefix.
LENGTH, PREFIX = 50, 16
#: Bytes of text whose marked positions meet in one group of ranks.
GROUP_BYTES = 16 << 20
#: Bytes of text that a task works on at once, and positions whose surroundings it holds at once.
CHUNK_BYTES = 4 << 20
POSITIONS = 1 << 18

_TIMES = 0x9E3779B97F4A7C15
_UNDO = pow(_TIMES, -1, 2**64)
U64 = np.uint64


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... as 64-bit numbers."""
    factors = np.full(n, base, U64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest value of every window of ``width`` values."""
    done = 1
    while done * 2 <= width:
        x, done = pick(x[:-done], x[done:]), done * 2
    return pick(x[: len(x) - width + done], x[width - done :]) if width > done else x


def marked(data: np.ndarray, length: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text that are marked, and the hashes of their prefixes.

    A position is marked if its hash is the least of some ``length - prefix + 1`` in a row, so
    every string of ``length`` bytes starts at most that far before a marked one within it.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, U64)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * powers(_TIMES, len(data)), out=sums[1:])
    n = len(data) - prefix + 1
    hashes = mixed((sums[prefix:] - sums[:-prefix]) * powers(_UNDO, n))
    width = length - prefix + 1
    edge = np.zeros(width - 1, U64)
    most = slide(np.concatenate([edge, slide(hashes, width, np.minimum), edge]), width, np.maximum)
    at = np.flatnonzero(most == hashes)
    return at, hashes[at]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of the batches in lists of about CHUNK_BYTES of text (the second column)."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            size += len(row[1])
            if size >= CHUNK_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def join(values: list, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def weighed(columns: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Sum of the columns (one to a row) times their factors, without a 64-bit copy of them all."""
    total = np.zeros(columns.shape[1], U64)
    for column, factor in zip(columns, factors):
        total += column.astype(U64) * factor
    return total


def shared_positions(texts: DataFrame, groups: int, length: int, prefix: int) -> DataFrame:
    """``doc`` and ``place``: marked positions whose prefix another document has; some come twice.

    ``texts``: doc and data.
    """
    names = ["group", "known", "docs", "counts", "low", "high", "ranks"]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, rows in enumerate(chunks(batches)):
            found = [marked(np.frombuffer(data, np.uint8), length, prefix) for _, data in rows]
            docs = np.repeat(np.array([doc for doc, _ in rows], np.int64), [len(at) for at, _ in found])
            at, hashes = (np.concatenate([pair[i] for pair in found]) for i in (0, 1))
            if not len(at):
                continue
            # Prefixes that two documents of this chunk have are settled; one of each goes on for others.
            order = np.lexsort((docs, hashes))
            first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
            size = np.diff(first, append=len(order))
            several = docs[order[first]] != docs[order[first + size - 1]]
            settled = np.zeros(len(at), bool)
            settled[order] = np.repeat(several, size)
            goes_on = ~settled
            goes_on[order[first[several]]] = True
            group = (hashes >> U64(40)) % U64(groups)
            made = []
            for known, chosen in ((True, np.flatnonzero(settled)), (False, np.flatnonzero(goes_on))):
                own = np.full(len(chosen), turn % groups, U64) if known else group[chosen]
                chosen = chosen[np.argsort(own, kind="stable")]
                own = np.sort(own)
                for g in np.unique(own):
                    part = chosen[np.searchsorted(own, g) : np.searchsorted(own, g, "right")]
                    start = np.flatnonzero(np.diff(docs[part], prepend=docs[part[0]] - 1))
                    ranks = b"" if known else hashes[part].view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                    counts = np.diff(start, append=len(part)).astype(np.uint32)
                    low, high = (at[part] & 0xFFFF).astype(np.uint16), (at[part] >> 16).astype(np.uint16)
                    made.append((int(g), known, docs[part[start]].tobytes(), counts.tobytes(), low.tobytes(), high.tobytes(), ranks))
            kinds = (pa.int64(), pa.bool_(), *[pa.binary()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for known, part in rows.groupby("known"):
            docs = np.repeat(join(part.docs, np.int64), join(part.counts, np.uint32))
            at = join(part.low, np.uint16) + (join(part.high, np.uint16).astype(np.int64) << 16)
            if not known:
                ranks = np.zeros((len(at), 8), np.uint8)
                ranks[:, :5] = join(part.ranks, np.uint8).reshape(-1, 5)
                ranks = ranks.view(U64).ravel()
                order = np.argsort(ranks, kind="stable")
                first = np.flatnonzero(np.diff(ranks[order], prepend=~ranks[order[:1]]) != 0)
                own = docs[order]
                shared = np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)
                chosen = order[np.repeat(shared, np.diff(first, append=len(order)))]
                docs, at = docs[chosen], at[chosen]
            found.append((docs, at))
        return pd.DataFrame({name: np.concatenate([pair[i] for pair in found]) for i, name in enumerate(("doc", "place"))})

    ranked = texts.mapInArrow(rank, "group long, known boolean, docs binary, counts binary, low binary, high binary, ranks binary")
    return ranked.groupBy("group").applyInPandas(meet, "doc long, place int")


def covered(surroundings: np.ndarray, docs: np.ndarray, left: np.ndarray, right: np.ndarray, length: int, prefix: int) -> tuple:
    """First and last string around each marked position that a smaller document has.

    Row ``i`` of ``surroundings`` holds the bytes from ``length - prefix`` before a marked position
    to ``length`` after its start, of which ``left`` and ``right`` lie within the text. Strings are
    numbered by their start; a row without one has a last before its first.
    """
    reach = length - prefix
    columns = np.ascontiguousarray(surroundings.T)
    value = weighed(columns[:length], powers(_TIMES, length)[::-1])
    top = powers(_TIMES, length)[-1]
    first, last = np.full(len(docs), reach + 1), np.full(len(docs), -1)
    for start in range(reach + 1):
        if start:
            value = (value - columns[start - 1].astype(U64) * top) * U64(_TIMES) + columns[start + length - 1]
        usable = np.flatnonzero((start >= reach - left) & (start + length <= reach + right))
        if not len(usable):
            continue
        order = usable[np.argsort(value[usable], kind="stable")]
        groups = np.flatnonzero(np.diff(value[order], prepend=~value[order[:1]]) != 0)
        least = np.repeat(np.minimum.reduceat(docs[order], groups), np.diff(groups, append=len(order)))
        again = order[least < docs[order]]
        first[again] = np.minimum(first[again], start)
        last[again] = start
    return first, last


def repeated_spans(positions: DataFrame, groups: int, length: int, prefix: int) -> DataFrame:
    """``doc``, ``first`` and ``end``: spans of bytes whose strings a smaller document has.

    ``positions``: doc, data and places, a list of those from ``shared_positions``.
    """
    reach = length - prefix
    names = ["group", "known", "docs", "places", "more", "left", "right", "around"]

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        parts, size = [], 0
        for rows in chunks(batches):
            for doc, data, places in rows:
                every = np.unique(np.array(places, np.int64))
                every = every[every <= len(data) - prefix]  # some may be of another text with this id
                around = sliding_window_view(np.frombuffer(bytes(reach) + data + bytes(length), np.uint8), reach + length)
                for start in range(0, len(every), POSITIONS):
                    at = every[start : start + POSITIONS]
                    parts.append((np.full(len(at), doc), at, np.minimum(at, reach), np.minimum(len(data) - at, length), around[at]))
                    size += len(at)
                    if size >= POSITIONS:
                        yield parts
                        parts, size = [], 0
        if size:
            yield parts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, parts in enumerate(surroundings(batches)):
            docs, at, left, right, bytes_around = (np.concatenate([part[i] for part in parts]) for i in range(5))
            # Surroundings that a smaller document of this chunk has are settled as a whole.
            columns = np.ascontiguousarray(bytes_around.T)
            key = weighed(columns, powers(_UNDO, reach + length))
            key = mixed(key + left.astype(U64) * U64(length + 1) + right.astype(U64))
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
            least = np.empty(len(docs), np.int64)
            least[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(first, append=len(order)))
            known = least < docs
            known &= left + right >= length
            # In a repetitive text, places close together have equal surroundings, and their spans join.
            new = (np.diff(docs) != 0) | (np.diff(key) != 0) | (np.diff(at) > length)
            head = np.flatnonzero(np.concatenate([[True], new]))
            more = at[np.append(head[1:], len(at)) - 1] - at[head]
            docs, at, left, right, known, bytes_around = (values[head] for values in (docs, at, left, right, known, bytes_around))
            columns = columns[:, head]
            rank = mixed(weighed(columns[reach : reach + prefix], powers(_TIMES, prefix)))
            group = np.where(known, U64(turn % groups), rank % U64(groups))
            made = []
            for settled in (True, False):
                for g in np.unique(group[known == settled]):
                    part = np.flatnonzero((known == settled) & (group == g))
                    values = docs[part], at[part].astype(np.uint32), more[part].astype(np.uint32), left[part].astype(np.uint8), right[part].astype(np.uint8)
                    # Texts pack to half their size here, which the shuffle's quick compression doesn't reach.
                    packed = b"" if settled else pa.compress(bytes_around[part].tobytes(), "zstd", asbytes=True)
                    made.append((int(g), settled, *(v.tobytes() for v in values), packed))
            kinds = (pa.int64(), pa.bool_(), *[pa.binary()] * 6)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for known, part in rows.groupby("known"):
            docs, at = join(part.docs, np.int64), join(part.places, np.uint32).astype(np.int64)
            more = join(part.more, np.uint32)
            left, right = join(part.left, np.uint8).astype(np.int64), join(part.right, np.uint8).astype(np.int64)
            if known:
                found.append((docs, at - left, at + right + more))
                continue
            sizes = [len(d) // 8 * (reach + length) for d in part.docs]
            packed = [pa.decompress(a, n, "zstd", asbytes=True) for a, n in zip(part.around, sizes)]
            first, last = covered(join(packed, np.uint8).reshape(-1, reach + length), docs, left, right, length, prefix)
            some = last >= 0
            found.append((docs[some], (at - reach + first)[some], (at - reach + last + length + more)[some]))
        return pd.DataFrame({name: np.concatenate([part[i] for part in found]) for i, name in enumerate(("doc", "first", "end"))})

    dealt = positions.mapInArrow(cut, "group long, known boolean, docs binary, places binary, more binary, left binary, right binary, around binary")
    return dealt.groupBy("group").applyInPandas(meet, "doc long, first int, end int")


def cut_out(data: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """The bytes outside all spans, how many were removed, and in how many runs."""
    if not starts:
        return data, 0, 0
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, np.minimum(starts, len(data)), 1)
    np.add.at(steps, np.minimum(ends, len(data)), -1)
    gone = np.cumsum(steps[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def remove_repeats(documents: DataFrame, length: int = LENGTH, prefix: int = PREFIX) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every row.

    Every byte goes that lies in a string of ``length`` bytes which also starts in a document of
    smaller doc_id, judged on the texts as they came. Null texts are empty. Rows with one id
    never remove each other's bytes; if their texts differ, each loses the places of them all.
    Rows with a null id lose nothing and remove nothing.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data")
    )
    size = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    named = texts.where("doc is not null")
    # A copy of a whole earlier text goes as a whole, and has no string that the first one lacks.
    digests = named.select("doc", F.md5("data").alias("digest"), F.length("data").alias("size"))
    earliest = digests.groupBy("digest", "size").agg(F.min("doc").alias("first_doc"))
    one_text = (F.min("digest") == F.max("digest")).alias("one_text")  # an id may stand for several
    copies = settled(
        digests.join(earliest, ["digest", "size"]).groupBy("doc").agg(one_text, F.min("first_doc").alias("first_doc"), F.max("size").alias("size"))
        .where(f"one_text and doc > first_doc and size >= {length}").select("doc", "size")
    )
    # The texts are dealt by document once; all joins read the same exchange and build on the other side.
    originals = named.join(copies.select("doc").hint("shuffle_hash"), "doc", "left_anti")
    places = shared_positions(originals, groups, length, prefix).groupBy("doc").agg(F.collect_list("place").alias("places"))
    found = repeated_spans(originals.join(places.hint("shuffle_hash"), "doc").select("doc", "data", "places"), groups, length, prefix)
    whole = copies.select("doc", F.lit(0).alias("first"), F.col("size").alias("end"))
    spans = found.union(whole).groupBy("doc").agg(F.collect_list("first").alias("a"), F.collect_list("end").alias("b"))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            made = []
            for doc, data, starts, ends in rows:
                kept, removed, runs = cut_out(data, starts, ends)
                made.append((doc, len(data), removed, runs, kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    cut = named.join(spans.hint("shuffle_hash"), "doc", "left").select("doc", "data", "a", "b")
    unnamed = texts.where("doc is null").select("doc", "data", *(F.lit(None).cast("array<int>").alias(c) for c in "ab"))
    return cut.mapInArrow(remove, out).union(unnamed.mapInArrow(remove, out))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.
    """
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
