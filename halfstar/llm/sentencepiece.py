"""Texts as pieces of a SentencePiece vocabulary, and back.

The vocabulary's own order of merges decides how a word falls into pieces, so the ids equal
those that a model trained on the vocabulary expects. A task works a word out once and looks
it up from then on; texts are read whole and never leave their partition.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
#: Stands for a blank in pieces.
BLANK = "▁"
#: Characters up to which all neighbours are looked at for each merge; longer words use a heap.
SHORT = 40
#: The score of neighbours that make no piece.
NEVER = float("-inf")


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: pieces by id, their merge scores, and the ids of single bytes."""

    texts: list[str]
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    units: re.Pattern = field(repr=False)

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a word with the blanks before it."""
        parts = merge_short(unit, self.scores) if len(unit) <= SHORT else merge_long(unit, self.scores)
        ids = [self.ids.get(part, -1) for part in parts]
        if -1 not in ids:
            return ids
        return [i for part, known in zip(parts, ids) for i in ([known] if known >= 0 else [self.byte_ids[b] for b in part.encode("utf-8", "replace")])]

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode_texts`` made the ids of; U+2581 comes back as a blank."""
        first = self.byte_ids[0]
        last = self.byte_ids[-1]
        if not any(first <= i <= last for i in ids):
            text = "".join([self.texts[i] for i in ids])
        else:
            text = b"".join([bytes([i - first]) if first <= i <= last else self.texts[i].encode() for i in ids]).decode("utf-8", "replace")
        return text.replace(BLANK, " ")[1:]


def read_pieces(path: str) -> Pieces:
    """The vocabulary in a SentencePiece model file of the merging kind with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    special = {*byte_ids, *(i for i in range(len(texts)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if model.is_unknown(byte_ids[0]) or byte_ids != list(range(byte_ids[0], byte_ids[0] + 256)):
        raise ValueError(f"{path} has no byte pieces in a row")
    ids = {text: i for i, text in enumerate(texts) if i not in special}
    if any(BLANK in text.lstrip(BLANK) for text in ids):
        raise ValueError(f"{path} has pieces that reach over blanks")
    # No piece joins a line end to anything, so words may be cut there too.
    cut = "" if any("\n" in text for text in ids if len(text) > 1) else "\n"
    units = re.compile(f"{BLANK}*[^{BLANK}{cut}]+|{BLANK}+" + (f"|{cut}" if cut else ""))
    return Pieces(texts, {text: model.get_score(i) for text, i in ids.items()}, ids, byte_ids, units)


def merge_short(unit: str, scores: dict[str, float]) -> list[str]:
    """Join the two neighbours whose piece has the best score, the left ones first, as long as any do."""
    parts = list(unit)
    get = scores.get
    worth = [get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while worth and (best := max(worth)) > NEVER:
        at = worth.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del worth[at]
        if at:
            worth[at - 1] = get(parts[at - 1] + parts[at], NEVER)
        if at < len(worth):
            worth[at] = get(parts[at] + parts[at + 1], NEVER)
    return parts


def merge_long(unit: str, scores: dict[str, float]) -> list[str]:
    """The same for long words: candidates wait in a heap and are dropped once a side has changed."""
    parts: list[str | None] = list(unit)
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    heap: list[tuple[float, int, int, str]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < len(parts) and (score := scores.get(parts[i] + parts[j])) is not None:
            heapq.heappush(heap, (-score, i, j, parts[i] + parts[j]))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    while heap:
        _, i, j, joined = heapq.heappop(heap)
        if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != joined:
            continue
        parts[i], parts[j], after[i] = joined, None, after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [part for part in parts if part is not None]


class _Encoded(dict):
    """Word -> its ids as bytes of 32-bit numbers, kept for the words that a task met lately."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, unit: str) -> bytes:
        if len(self) > 400_000:
            self.clear()
        value = array("i", self.pieces.encode_unit(unit)).tobytes()
        if len(unit) <= 2 * SHORT:
            self[unit] = value
        return value


def encode_texts(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``ids`` and ``restored`` of every row of ``documents``.

    ``restored``: decoding the ids gave the text back, U+2581 read as a blank. A null text has
    null in both; an empty one has no ids. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        encoded = _Encoded(known)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found, restored = [], []
                for text in part.column(1).to_pylist():
                    if not text:
                        found.append(b"")
                        restored.append(None if text is None else True)
                        continue
                    plain = text.replace(" ", BLANK)
                    ids = b"".join(map(encoded.__getitem__, known.units.findall(BLANK + plain)))
                    found.append(ids)
                    restored.append(known.decode(np.frombuffer(ids, np.int32).tolist()) == plain.replace(BLANK, " "))
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), np.int32))
                empty = pa.array([text is None for text in restored])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), values, mask=empty), pa.array(restored, pa.bool_())],
                    ["doc_id", "ids", "restored"],
                )

    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return known.mapInArrow(run, "doc_id long, ids array<int>, restored boolean")


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``text`` made from ``ids``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("string")
    def decoded(column):
        return column.map(lambda ids: shared.value.decode(list(ids)), na_action="ignore")

    return encoded.withColumn("text", decoded("ids"))


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document; ``model`` defaults to MODEL in the folder TOKENIZER_DIR."""
    pieces = read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces)
