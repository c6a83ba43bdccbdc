"""Near duplicates: documents whose shingles of a few words largely overlap.

Candidates come from PartEnum signatures.  Two sets of similar size with a high
Jaccard similarity differ in few elements.  The domain of shingles is
cut into groups, so many that one group has no more differences than can be
borne, and each group into parts.  A signature is the content of all parts of a
group but as many as may differ; enumerating which parts to leave out makes two
such sets share at least one signature.

Passages that many documents have in common would give unlike documents the same
signatures.  So the most common shingles are left out of them, which can only
take differences away, and sets with one signature are first compared by a
sketch, one bit for each shingle or so, that never differs in more bits than the
sets do in elements.  What passes forms families.  Within a family all pairs are
compared exactly, in blocks of bounded size, and each block returns its
components rather than its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesops.llm.components import connected_components
from salesops.llm.staging import staged
from salesops.llm.token_ids import chunks

_LOW = np.uint64(0xFFFFFFFF)
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered for a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _PRIMES[0]
    x = (x ^ (x >> np.uint64(29))) * _PRIMES[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: str, hashes: WordHashes, width: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; of all words together if there are fewer."""
    words = text.encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    powers = np.cumprod(np.full(width, _PRIMES[2]))
    if len(h) >= width:
        n = len(h) - width + 1
        return np.unique(_mix(sum(h[i : i + n] * powers[i] for i in range(width))))
    return _mix((h * powers[: len(h)]).sum(keepdims=True) + np.uint64(len(h))) if len(h) else h


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last size of each band; similar sets lie in one band or in neighbouring ones."""
    end = lambda low: max(low + 1, low * 100**2 // percent**2)
    first, last = [], []
    low = 1
    while low <= largest:
        high = end(low)
        first.append(low)
        last.append(high)
        low = high + 1
    return np.array([*first, low]), np.array([*last, end(low)])


#: How many bits of a signature name its size band.
_BAND_BITS = 7


def most_different(last: np.ndarray, percent: int) -> np.ndarray:
    """In how many elements two similar sets can differ if neither has more than ``last``."""
    return 2 * last * (100 - percent) // (100 + percent)


def signatures(sets: list[np.ndarray], percent: int = 90, common: np.ndarray | None = None) -> list[np.ndarray]:
    """The PartEnum signatures of each set: sets with a similarity of ``percent`` or more share one, unless they are equal.

    Elements in ``common`` (sorted) play no part in them.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    if common is not None and len(common):
        rare = common[np.minimum(np.searchsorted(common, flat), len(common) - 1)] != flat
        flat, owner = flat[rare], owner[rare]
    mixed = flat * _PRIMES[4] ^ (flat >> np.uint64(31))
    first, last = size_bands(max(1, int(sizes.max(initial=0))), percent)
    band = np.searchsorted(first, sizes, side="right") - 1
    out: list[list[np.ndarray]] = [[] for _ in sets]
    # A set also gets the signatures of the next band if a set there can be similar.
    upward = sizes * 100 // percent >= first[np.minimum(band + 1, len(first) - 1)]
    for bands, chosen in ((band, sizes > 0), (band + 1, (sizes > 0) & upward)):
        differ = most_different(last[np.minimum(bands, len(last) - 1)], percent)
        for few in (True, False):
            rows = np.flatnonzero(chosen & (differ > 0) & ((differ <= 8) == few))
            if not len(rows):
                continue
            # Few differences: three parts of five stay as they are in some group.  Many: at least a
            # fifth of the groups have none at all.
            borne, parts = (2, 5) if few else (0, 1)
            groups = differ[rows] // 3 + 1 if few else (differ[rows] + 1) * 5 // 4 + 1
            row = np.full(len(sets), -1)
            row[rows] = np.arange(len(rows))
            own = row[owner]
            mine = own >= 0
            own, shingle, mix = own[mine], flat[mine], mixed[mine]
            start = np.cumsum(groups) - groups
            place = ((shingle >> np.uint64(32)) * (groups[own] * parts).astype(np.uint64)) >> np.uint64(32)
            place = place.astype(np.int64) + start[own] * parts
            n = int(groups.sum()) * parts
            content = np.bincount(place, (mix & _LOW).astype(float), n).astype(np.uint64)
            content = _mix(content + np.bincount(place, (mix >> np.uint64(32)).astype(float), n).astype(np.uint64) * _PRIMES[2])
            content = content.reshape(-1, parts)
            of = np.repeat(np.arange(len(rows)), groups)
            number = (np.arange(len(content)) - start[of]).astype(np.uint64)
            label = number * _PRIMES[3] + bands[rows][of].astype(np.uint64) * _PRIMES[4]
            found = []
            for i, kept in enumerate(itertools.combinations(range(parts), parts - borne)):
                total = label + np.uint64(i + 1)
                for k in kept:
                    total = _mix(total + content[:, k] * _PRIMES[k])
                found.append(total)
            found = np.stack(found, 1) & ~np.uint64((1 << _BAND_BITS) - 1) | bands[rows][of].astype(np.uint64)[:, None]
            if not few:
                # Empty groups say nothing.  They are needed only by sets with so many that they might be all that is shared.
                empty = np.bincount(place, minlength=n) == 0
                needed = np.bincount(of, empty, len(rows)) >= groups - differ[rows]
                told = ~empty | needed[of]
                found, of = found[told], of[told]
            ends = np.searchsorted(of, np.arange(len(rows) + 1))
            for r, x, y in zip(rows.tolist(), ends.tolist(), ends[1:].tolist()):
                out[r].append(found[x:y].ravel())
    return [np.concatenate(o).view(np.int64) if o else np.zeros(0, np.int64) for o in out]


def sketches(shingles: np.ndarray, percent: int) -> list[bytes]:
    """For the set's size band and the next one: whether the number of elements in each of many bins is odd."""
    if not len(shingles):
        return []
    _, last = _BANDS[percent]
    band = _band(len(shingles), percent)
    high = _mix(shingles) >> np.uint64(32)
    out = []
    for size in last[band : band + 2].tolist():
        bins = (high * np.uint64(-(-size // 64) * 64)) >> np.uint64(32)
        out.append(np.packbits(np.bincount(bins.astype(np.int64), minlength=-(-size // 64) * 64) & 1).tobytes())
    return out


class _Bands(dict):
    """The size bands of a similarity, far enough for any text."""

    def __missing__(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        self[percent] = bands = size_bands(10**9, percent)
        return bands


_BANDS = _Bands()


def _band(size: int, percent: int) -> int:
    return int(np.searchsorted(_BANDS[percent][0], size, side="right")) - 1


def close_links(names: list[int], bits: list[int], most: int) -> list[tuple[int, int]]:
    """Links that join all sets whose sketches differ in at most ``most`` bits, directly or over others.

    A set that is reached is not compared again with those reached before, so
    many alike sets take little more than one comparison each.
    """
    links, left = [], list(range(len(names)))
    while left:
        queue = [left.pop()]
        for x in queue:
            near = {y for y in left if (bits[x] ^ bits[y]).bit_count() <= most}
            if near:
                left = [y for y in left if y not in near]
                links += [(names[y], names[x]) for y in near]
                queue += near
    return links


def similar_components(sets: list[np.ndarray], side: np.ndarray, percent: int = 90) -> np.ndarray:
    """For each set, the first position of its component of sets linked by a similarity of ``percent`` or more.

    If ``side`` has two values, only sets on different sides are compared.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(codes, kind="stable")
    postings, frequency = owner[order], np.bincount(codes)
    begin = np.cumsum(frequency) - frequency
    ends = np.cumsum(sizes)
    links = np.zeros((n, n), bool)
    both = side.min() != side.max()
    for i in np.flatnonzero(side == side.min()) if both else range(n):
        own = codes[ends[i] - sizes[i] : ends[i]]
        counts = frequency[own]
        upto = np.cumsum(counts)
        at = np.repeat(begin[own] - (upto - counts), counts) + np.arange(upto[-1])
        common = np.bincount(postings[at], minlength=n)
        links[i] = 100 * common >= percent * (sizes[i] + sizes - common)
    if both:
        links &= side[:, None] != side[None, :]
    links |= links.T
    np.fill_diagonal(links, True)
    label = np.arange(n)
    while True:
        lower = np.array([label[row].min() for row in links])
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


#: Shingles are counted by the first bits of their hashes.
_SLOT_BITS = 18
_SLOT_BLOCK = 1 << 15


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all ``docs`` fall in each slot; a document counts each of its shingles once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(1 << _SLOT_BITS, np.int32)
        for _, texts in chunks(batches, "text"):
            found = np.concatenate([_slots(shingles(t, hashes, width)) for t in texts])
            counts += np.bincount(found, minlength=len(counts)).astype(np.int32)
        blocks = counts.reshape(-1, _SLOT_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "counts": [b.tobytes() for b in blocks]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(_SLOT_BLOCK, np.int64), None
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                total += np.frombuffer(counts.as_buffer(), np.int32)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [total.tobytes()]})

    parts = docs.select("doc_id", "text").mapInArrow(count, "block int, counts binary")
    total = np.zeros(1 << _SLOT_BITS, np.int64).reshape(-1, _SLOT_BLOCK)
    for row in parts.groupBy("block").applyInArrow(add, "block int, counts binary").collect():
        total[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def common_slots(docs: DataFrame, width: int, share: float = 0.00125, least: int = 5) -> np.ndarray:
    """For each slot, whether it holds a shingle that more than a ``share`` of all ``docs`` have, and ``least`` at least.

    What a slot holds beyond the median of all slots is taken for one shingle.
    Common shingles only make the search slower: any choice gives the same groups.
    """
    counts = shingle_counts(docs, width)
    return counts - np.median(counts) >= max(least, share * docs.count())


def near_duplicate_groups(docs: DataFrame, block: int = 512, width: int = 3, percent: int = 90, held: int = 20_000) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents link when the sets of their shingles of ``width`` words have a
    Jaccard similarity of ``percent`` hundredths or more.
    ``component_id`` is the smallest ``doc_id`` reachable over links.  A-Z
    count as lower case.  Null texts and texts without words have no shingles
    and link with nothing, as do rows without a ``doc_id``.  Rows that repeat a
    ``doc_id`` belong to one group.  ``block`` documents are compared with as
    many others at a time, and sketches of ``held`` with as many others.
    """
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_slots(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch, texts in chunks(batches, "text"):
            sets = [shingles(t, hashes, width) for t in texts]
            digests = np.array([_mix(s * _PRIMES[1]).sum() + np.uint64(len(s)) for s in sets], np.uint64).view(np.int64)
            found = np.concatenate(sets)
            signed = signatures(sets, percent, np.unique(found[common.value[_slots(found)]]))
            offsets = pa.array(np.cumsum([0, *map(len, signed)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(digests),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(signed))),
                    pa.array([_band(len(s), percent) for s in sets], pa.int32()),
                    pa.array([sketches(s, percent) for s in sets], pa.list_(pa.binary())),
                ],
                names=["doc_id", "n_shingles", "digest", "signatures", "band", "sketches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_shingles long, digest long, signatures array<long>, band int, sketches array<binary>"
    signed = staged(docs.mapInArrow(sign, columns), "signatures")

    # Equal sets need no comparison: they have one digest, and the smallest id stands for all.
    own = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = staged(own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    links = _close_sets(own, percent, held)
    families = connected_components(links)

    # Large families are cut into blocks; every pair of blocks meets in one group.
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("n"))
    members = families.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    members = members.join(equal.withColumnRenamed("digest", "id"), "id")
    members = staged(members.select("doc_id", "component", "own", F.sequence(F.lit(0), F.col("n") - 1).alias("others")), "family-members")
    # Up to a million members are sent to where the texts are; more are met by a shuffle.
    small = members.count() <= 1_000_000
    texts = docs.join(F.broadcast(members) if small else members.hint("merge"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, side, sets = [], [], []
        for batch in batches:
            ids.append(batch.column("doc_id"))
            side += batch.column("own").to_pylist()
            sets += [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column("shingles")]
        ids = pa.chunked_array(ids).combine_chunks()
        label = similar_components(sets, np.array(side), percent)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(label[linked]))], names=["a", "b"])

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch, found in chunks(batches, "text"):
            sets = pa.array([shingles(t, hashes, width).tobytes() for t in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "component", "own", "others")), sets], names=["doc_id", "component", "own", "others", "shingles"])

    sets = texts.mapInArrow(read_sets, f"doc_id {kind}, component long, own int, others array<int>, shingles binary")
    meeting = sets.select("*", F.explode("others").alias("other")).drop("others")
    meeting = meeting.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    links = meeting.groupBy("component", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")
    groups = connected_components(links)

    first = equal.withColumnRenamed("doc_id", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(first, "digest", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _close_sets(signed: DataFrame, percent: int, held: int) -> DataFrame:
    """Links (a, b) between the digests of sets with a common signature and close sketches."""
    most = most_different(_BANDS[percent][1], percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, names, bits = None, [], []
        for batch in itertools.chain(batches, [None]):
            links = []
            rows = [] if batch is None else zip(*(batch.column(c).to_pylist() for c in ("signature", "low", "high", "digest", "sketch")))
            for *now, digest, sketch in itertools.chain(rows, [] if batch is not None else [(None, None, None, None, b"")]):
                if now != key:
                    if len(names) > 1:
                        links += close_links(names, bits, int(most[key[0] & (1 << _BAND_BITS) - 1]))
                    key, names, bits = now, [], []
                names.append(digest)
                bits.append(int.from_bytes(sketch))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    rows = signed.select(F.explode("signatures").alias("signature"), "digest")
    # Only sets that share a signature with another one go on: few of all.
    order = Window.partitionBy("signature").orderBy("digest")
    rows = rows.withColumn("before", F.lag("digest").over(order)).withColumn("after", F.lead("digest").over(order))
    rows = rows.where("before IS NULL OR before <> digest").withColumn("before", F.lag("digest").over(order)).withColumn("after", F.lead("digest").over(order))
    rows = staged(rows.where("before IS NOT NULL OR after IS NOT NULL").select("signature", "digest"), "shared-signatures")
    many = rows.groupBy("signature").count().where(F.col("count") > held)
    many = many.select("signature", F.ceil(F.col("count") / held).cast("int").alias("n"))  # one for every ``held`` rows at most
    rows = rows.join(F.broadcast(many), "signature", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("digest"), F.col("n")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    known = signed.groupBy("digest").agg(F.first("band").alias("band"), F.first("sketches").alias("sketches"))
    band = F.col("signature").bitwiseAND(F.lit((1 << _BAND_BITS) - 1))
    meeting = rows.join(known, "digest").select(
        "signature", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "digest",
        F.get("sketches", (band - F.col("band")).cast("int")).alias("sketch"),
    )
    key = ["signature", "low", "high"]
    return meeting.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a long, b long")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``."""
    copies = near_duplicate_groups(docs, **options).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
