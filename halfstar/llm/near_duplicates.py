"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each document becomes a set of word shingles. Equal sets are one from here on.
2. Bands of MinHash minima bring similar sets into common buckets.
3. Each set is first compared in one of its buckets only, which links most copies.
4. Buckets that still hold sets of several components are compared as a whole, but only across
   components. Buckets are never joined, so a chain of similar texts makes no large task.
5. In a task, two bits of each minimum, packed in machine words, estimate the similarity of a
   set to many others at once by counting bits. What may reach the threshold is compared on the
   full sets. Sets that are already known to hang together are not compared again.
6. Large buckets are cut into parts. Each part meets the sets outside the bucket's largest
   component, so a large group of copies is not compared part by part with itself.

Two documents are in one component exactly if a chain of confirmed links joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import settled
from halfstar.llm.graph import components

#: Words in a shingle and least similarity, where a caller does not say otherwise.
SHINGLE, SIMILAR = 5, 80
#: Bands of the signature and minima in each. A pair of similarity 0.8 is missed once in 17,000.
BANDS, ROWS = 32, 6
#: Estimated similarity (percent) from which sets are compared: five standard errors below 80.
MARGIN = 20
#: Shingles in one part of a bucket.
PART = 3_000_000

_RANDOM = np.random.default_rng(20240607)
_TIMES = _RANDOM.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RANDOM.integers(0, 2**32, BANDS * ROWS, np.uint32)


class WordHashes(dict):
    """Word -> 64-bit hash, kept for the words that a task met lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``size`` words.

    A-Z are lower-cased; words are runs without blanks, tabs and line ends. A text with fewer
    words is one shingle; without words there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = mixed(found + values[i : i + len(found)])
    return np.unique(found)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Keys of the bands, and the two lowest bits of all minima packed as two bit rows."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(x), 4096):
        np.minimum(least, (x[start : start + 4096, None] * _TIMES + _PLUS).min(0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mixed(keys + column)
    return keys.view(np.int64), np.packbits(np.stack([least & 1, least >> 1 & 1]).astype(bool)).tobytes()


def sign(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key``, ``bits`` and ``bands`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                counts, set_keys, bits, bands = [], [], [], []
                for text in part.column(1):
                    shingles = shingle_set(text.as_py(), size, hashes)
                    counts.append(len(shingles))
                    keys, packed = signature(shingles) if len(shingles) else (None, None)
                    set_keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                    bits.append(packed)
                    bands.append(keys)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(set_keys, pa.binary()), pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bits", "bands"],
                )

    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return known.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bits binary, bands array<long>")


def estimate(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures, corrected for bits that agree by chance."""
    differ = own ^ others
    half = differ.shape[1] // 2
    agree = 1 - np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(1) / (BANDS * ROWS)
    return (agree - 0.25) / 0.75


def spanning_links(sets: list[np.ndarray], bits: np.ndarray, groups: np.ndarray, similar: int) -> list[tuple[int, int]]:
    """Links between sets, as many as it takes to join the groups that all links would join.

    Every set outside the largest group is compared with the sets of all groups but its own.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(known), bool)
    groups = np.unique(groups, return_inverse=True)[1]
    links = []
    for at in np.flatnonzero(groups != np.bincount(groups).argmax()):
        rest = np.flatnonzero(groups != groups[at])
        if not len(rest):
            break
        own = flat[starts[at] : starts[at + 1]]
        near = rest[estimate(bits[at], bits[rest]) * 100 >= similar - MARGIN]
        # No link is possible where one set is much larger.
        near = near[np.minimum(sizes[near], len(own)) * 100 >= similar * np.maximum(sizes[near], len(own))]
        if not len(near):
            continue
        present[own] = True
        common = np.array([np.count_nonzero(present[flat[starts[i] : starts[i + 1]]]) for i in near])
        present[own] = False
        linked = near[100 * common >= similar * (sizes[near] + len(own) - common)]
        found, first = np.unique(groups[linked], return_index=True)
        links += [(int(at), int(i)) for i in linked[first]]
        groups[np.isin(groups, found)] = groups[at]
    return links


def open_buckets(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks (``band``, ``one``, ``two``) for sets of one bucket that ``links`` leave in several components.

    Returns them with ``set_id`` and ``known`` (its component). Of buckets with the same sets, one is taken.
    """
    tagged = buckets.join(components(links), F.col("set_id") == F.col("node"), "left").select(
        "band", "set_id", "n_shingles", F.coalesce("component", "set_id").alias("known")
    )
    held = F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("held")
    several = tagged.groupBy("band").agg(F.min("known").alias("low"), F.max("known").alias("high"), *held).where("low < high")
    rows = settled(tagged.join(several.groupBy("n", "held").agg(F.min("band").alias("band")).select("band"), "band"))
    sizes = (
        rows.groupBy("band", "known").agg(F.sum("n_shingles").alias("size"))
        .groupBy("band").agg(F.sum("size").alias("total"), F.max("size").alias("most"), F.max_by("known", F.struct("size", "known")).alias("main"))
        .select("band", "main", F.ceil(F.col("total") / PART).alias("parts"), F.ceil((F.col("total") - F.col("most")) / PART).alias("loose"))
    )
    rows = rows.join(sizes, "band")
    # Every set stays in its part; those outside the main component visit all parts.
    staying = rows.withColumn("one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("loose") - 1))).withColumn(
        "two", F.pmod(F.xxhash64("set_id"), F.col("parts"))
    )
    visiting = rows.where("parts > 1 and known != main").withColumn("one", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("loose")))
    visiting = visiting.withColumn("two", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return staying.unionByName(visiting).select("band", "one", "two", "set_id", "known")


def find_near_duplicates(documents: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``documents``.

    Two documents are linked if ``100 * common shingles >= similar * all shingles``;
    ``component_id`` is the smallest doc_id that links reach, and one document of each
    component is ``kept``. Null, empty and blank texts link with nothing. Repeated rows are
    kept as rows; they share everything. Rows with a null doc_id link with nothing.
    """
    signed = settled(sign(documents, size))
    usable = signed.where("doc_id is not null and n_shingles > 0")
    lowest = usable.groupBy("set_key").agg(F.min("doc_id").alias("set_id"))
    bands = usable.select("set_key", "n_shingles", F.explode("bands").alias("band")).distinct().join(lowest, "set_key")
    bands = settled(bands.select("band", "set_id", "n_shingles"))
    hubs = bands.groupBy("band").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub")
    buckets = settled(bands.join(hubs, "band"))

    texts = documents.select(F.col("doc_id").cast("long").alias("text_id"), F.col("text").cast("string").alias("text"))
    homes = buckets.groupBy("set_id").agg(F.min("hub").alias("home"))
    members = (
        usable.join(homes, F.col("doc_id") == F.col("set_id"))
        .groupBy("set_id", "set_key")
        .agg(F.first("home").alias("home"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n_shingles"))
    )
    members = settled(members.join(texts, F.col("set_id") == F.col("text_id")).drop("text_id"))

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        ids, sets, bits, known = [], [], [], []
        seen = set()
        for set_id, key, packed, text, group in zip(rows.set_id, rows.set_key, rows.bits, rows.text, rows.known):
            shingles = shingle_set(text, size, hashes)
            # Rows may repeat, and a repeated id may stand for several texts.
            if (set_id, bytes(key)) not in seen and xxhash.xxh3_128_digest(shingles.tobytes()) == bytes(key):
                seen.add((set_id, bytes(key)))
                ids.append(set_id)
                known.append(group)
                sets.append(shingles)
                bits.append(np.frombuffer(packed, np.uint64))
        links = spanning_links(sets, np.stack(bits), np.array(known), similar) if len(ids) > 1 else []
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"]).astype("int64")

    parts = members.groupBy("home").agg(F.ceil(F.sum("n_shingles") / PART).alias("parts"))
    first = members.join(parts, "home").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts"))).withColumn("known", F.col("set_id"))
    links = settled(first.groupBy("home", "part").applyInPandas(confirm, "a long, b long"))
    second = open_buckets(buckets, links).join(members, "set_id")
    joined = components(links.union(second.groupBy("band", "one", "two").applyInPandas(confirm, "a long, b long")))
    found = lowest.join(joined, F.col("set_id") == F.col("node"), "left").select(
        F.col("set_key").alias("key"), F.coalesce("component", "set_id").alias("reached")
    )
    component = F.coalesce("reached", "doc_id")
    return signed.join(found, F.col("set_key") == F.col("key"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """One document of each near-duplicate component, with all columns; rows that repeat it go too."""
    copies = find_near_duplicates(documents, size, similar).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    kept = documents.join(copies, documents["doc_id"].cast("long") == copies["copy_id"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents, on shingles of two words at 0.8 similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=2)
