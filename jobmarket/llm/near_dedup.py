"""Near-duplicate documents: MinHash bands, odd sketches and full comparison.

Documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form groups.

1. Each distinct set gets MinHash samples.  Bands of samples give candidate
   pairs, and all samples folded into a small bitmap of parities (an odd
   sketch) give an estimate: the more bits differ between two bitmaps, the more
   samples do.
2. Per document one candidate partner is compared in full and the links are
   joined into groups.  This settles most copies, however large their group.
3. Buckets that still hold several groups are searched across groups, in
   blocks of bounded size.  A block yields one link for each two groups that it
   joins, not one for each pair of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.batches import WordCache, slices
from jobmarket.llm.storage import written
from jobmarket.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Two documents are candidates when all samples of a band agree.  At a similarity of 0.8 a pair is missed 5 times in 100,000.
BANDS, BAND_SAMPLES = 25, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
#: Bits in which the sketches of candidates may differ.  At a similarity of 0.8 the mean is 45 and the deviation 8.
MOST_DIFFERENT_BITS = 90
#: Members of a bucket compared in one block on either side.
BLOCK_MEMBERS = 2000
#: Bits of the map that tells which texts are wanted.  It is broadcast, and never larger than this.
WANTED_BITS = 1 << 27

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1 << 31, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, BAND_SAMPLES), dtype=np.uint64) | np.uint64(1)
_BIT_FACTORS = _random.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
_WORD_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]
_SIGNATURE = "id long, n_shingles long, digest binary, bands array<bigint>, " + ", ".join(f"{s} bigint" for s in _SKETCH)


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.encode().lower().split()


def shingle_set(text: str, size: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``size`` words; a shorter text is one run, a text without words has none."""
    words = split_words(text)
    return set(zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else {tuple(words)} if words else set()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Signer:
    """Hashes shingle sets and draws their MinHash samples."""

    def __init__(self, size: int):
        self.size, self.words = size, WordCache()

    def _learn(self, word: bytes) -> int:
        return self.words.keep(word, xxhash.xxh3_64_intdigest(word) | 1)

    def hashes(self, text: str) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the shingles."""
        known, learn = self.words.get, self._learn
        words = np.array([known(w) or learn(w) for w in split_words(text)], np.uint64)
        if not len(words):
            return words
        size = min(self.size, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i])
        return np.unique(total)

    def samples(self, hashes: np.ndarray) -> np.ndarray:
        """The MinHash samples of a set that isn't empty."""
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(low), 512):  # small enough for the processor's cache
            np.minimum(least, np.multiply.outer(_FACTORS, low[start : start + 512]).min(1), out=least)
        return least


def signatures(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """Per document the size and digest of its shingle set, its band keys and its odd sketch."""

    def run(batches):
        signer = Signer(size)
        for batch in slices(batches):
            counts, digests, samples = [], [], np.zeros((batch.num_rows, SAMPLES), np.uint64)
            for i, text in enumerate(batch.column("text")):
                hashes = signer.hashes(text.as_py() or "")
                counts.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                if len(hashes):
                    samples[i] = signer.samples(hashes)
            grouped = samples.reshape(-1, BANDS, BAND_SAMPLES)
            keys = _mix((_mix(grouped + np.uint64(1)) * _BAND_FACTORS).sum(2, dtype=np.uint64)).view(np.int64)
            bits = (_mix((samples + np.uint64(1)) * _BIT_FACTORS) >> np.uint64(40)) % np.uint64(SKETCH_BITS)
            flat = (bits + np.arange(len(bits), dtype=np.uint64)[:, None] * np.uint64(SKETCH_BITS)).ravel().astype(np.int64)
            odd = (np.bincount(flat, minlength=len(bits) * SKETCH_BITS) & 1).astype(np.uint8).reshape(-1, SKETCH_BITS)
            sketch = np.packbits(odd, axis=1).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), bands, *(pa.array(np.ascontiguousarray(c)) for c in sketch.T)],
                names=["id", "n_shingles", "digest", "bands", *_SKETCH],
            )

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(run, _SIGNATURE)


def _promising(a: str, b: str, percent: int):
    """Whether sizes and sketches allow the similarity."""
    x, y = (lambda name: F.col(f"{a}.{name}")), (lambda name: F.col(f"{b}.{name}"))
    different = sum((F.bit_count(x(s).bitwiseXOR(y(s))) for s in _SKETCH), F.lit(0))
    small, large = F.least(x("n_shingles"), y("n_shingles")), F.greatest(x("n_shingles"), y("n_shingles"))
    return (small * 100 >= large * percent) & (different <= MOST_DIFFERENT_BITS), different


def _texts_of(ids: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``text`` of the documents whose ids are in ``ids``.

    A bitmap of hashed ids, of bounded size, keeps most other texts out of the
    shuffle; the join then decides.
    """
    ids = written(ids.distinct())
    place = F.pmod(F.xxhash64("id"), F.lit(WANTED_BITS))
    bitmap = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    likely = (
        texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "bucket")
        .where(F.getbit(byte, (position % 8).cast("int")) == 1).select("id", "text")
    )
    return likely.join(ids, "id", "left_semi")


def confirmed(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    texts = written(_texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, id_column, text_column))
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def run(batches):
        last, last_set = None, set()
        for batch in slices(batches):
            similar = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                x, text = shingle_set(a.as_py() or "", size), b.as_py() or ""
                if text != last:
                    last, last_set = text, shingle_set(text, size)
                common = len(x & last_set)
                similar.append(common > 0 and 100 * common >= percent * (len(x) + len(last_set) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _links_across(left: DataFrame, right: DataFrame, docs: DataFrame, id_column: str, text_column: str, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that join the groups of a bucket: members of ``left`` against those of ``right``, by their full sets."""
    texts = _texts_of(left.select("id").unionByName(right.select("id")), docs, id_column, text_column)

    def hashed(batches):
        signer = Signer(size)
        for batch in slices(batches):
            sets = [(signer.hashes(t.as_py() or "") >> np.uint64(32)).astype(np.uint32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "hashes"])

    sets = texts.mapInArrow(hashed, "id long, hashes binary")

    # Every block of one side meets every block of the other; all but the largest buckets have one of each.
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias(name))

    counts = blocks(left, "lefts").join(blocks(right, "rights"), "band")
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    x = left.join(counts, "band").select("band", own("lefts").alias("i"), every("rights").alias("j"), F.lit(0).alias("side"), "id", "component")
    y = right.join(counts, "band").select("band", every("lefts").alias("i"), own("rights").alias("j"), F.lit(1).alias("side"), "id", "component")
    placed = x.unionByName(y).join(sets, "id").select("band", "i", "j", "side", "id", "component", "hashes")

    def run(batches):
        key, rows = None, []
        for batch in batches:
            found = []
            for band, i, j, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (band, i, j) != key:
                    found.extend(_joined(rows, percent))
                    key, rows = (band, i, j), []
                rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
        found = _joined(rows, percent)
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    ordered = placed.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def _joined(rows: list[list], percent: int) -> list[tuple[int, int]]:
    """Links between the groups of one block: rows of (side, id, component, hashes)."""
    xs, ys = ([r for r in rows if r[0] == side] for side in (0, 1))
    if not xs or not ys:
        return []
    sets = [np.frombuffer(r[3], np.uint32) for r in ys]
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    names = {c: k for k, c in enumerate(dict.fromkeys(r[2] for r in rows))}
    label = np.arange(len(names))  # of each component: the group that it belongs to by now
    of = np.array([names[r[2]] for r in ys])
    links = []
    for _, node, component, hashes in xs:
        own = np.frombuffer(hashes, np.uint32)
        first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        counts = last - first
        at = np.arange(int(counts.sum())) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        common = np.bincount(owners[at], minlength=len(ys))
        similar = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common))
        mine = names[component]
        groups, firsts = np.unique(label[of[similar]], return_index=True)
        for group, k in zip(groups.tolist(), similar[firsts].tolist(), strict=True):
            if group != label[mine]:
                links.append((max(node, ys[k][1]), min(node, ys[k][1])))
                label[label == group] = label[mine]
    return links


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept`` (whether that is the row's own).
    A null text or one without words has no shingles and a group of its own.
    Rows that repeat an id are all returned; a row without an id is kept and
    belongs to no group unless its text equals another's.  Further columns are
    not read.
    """
    signed = written(signatures(docs, id_column, text_column, shingle_words))
    filled = signed.where(F.col("n_shingles") > 0)
    # Equal sets are one node, named after their smallest id.
    first = F.min(F.struct("id", "n_shingles", "bands", *_SKETCH)).alias("first")
    nodes = written(filled.where(F.col("id").isNotNull()).groupBy("digest").agg(first).select("digest", "first.*"))

    banded = nodes.select("id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = written(banded.join(crowded.select("band", "low"), "band"))

    sketches = nodes.select("id", "n_shingles", *_SKETCH)
    promising, different = _promising("x", "y", percent)
    partners = (
        shared.where("id != low").select("id", "low").distinct()
        .join(sketches.alias("x"), "id")
        .join(sketches.withColumnRenamed("id", "low").alias("y"), "low")
        .where(promising)
        .groupBy("id").agg(F.min(F.struct(different.alias("d"), "low")).alias("best"))
        .select(F.col("id").alias("a"), F.col("best.low").alias("b"))
    )
    links = written(confirmed(written(partners), docs, id_column, text_column, shingle_words, percent))
    groups = connected_components(links)

    members = shared.select("band", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    members = written(members.join(mixed.select("band", "largest"), "band").join(sketches, "id"))
    outside = members.where("component != largest")
    across = F.expr("x.band = y.band AND x.component != y.component") & promising
    left = outside.alias("x").join(members.alias("y"), across, "left_semi").select("band", "id", "component")
    right = members.alias("x").join(outside.alias("y"), across, "left_semi").select("band", "id", "component")
    rest = _links_across(written(left), written(right), docs, id_column, text_column, shingle_words, percent)
    more = confirmed(written(rest), docs, id_column, text_column, shingle_words, percent)
    groups = connected_components(links.unionByName(more))

    named = nodes.select("digest", F.col("id").alias("node")).join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    own = F.coalesce("component_id", "id")
    return signed.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept")
    )
