"""Exact Jaccard join of documents on word shingles, and the groups it forms.

Shingles are put in one global order, the rare ones first. Two sets of n and m
shingles with a Jaccard similarity of at least t share s >= t / (1 + t) * (n + m)
of them, so they share one within the first n - t * n + 1 of either set, its
prefix. A prefix that is k - 1 shingles longer must hold k shared ones. Longer
prefixes cost more matches and save comparisons of whole documents, so every
document picks the k with the lowest estimated cost: documents of rare shingles
stay at one, those with popular prefixes ask for more.

A group of n similar documents has about n * n / 2 links. To find the groups
without listing them, the join runs in two steps. First each shingle ties the
documents that have it to one of them, the one with the fewest rarer shingles,
and the links found are joined into components. Then only pairs from different
components are looked up, with the full test, so that no link that could join
two groups is missed. Documents around one common passage may share popular
shingles without being similar; a short signature of each set tells most of them
apart where they meet: every shingle that only one of two sets has flips one bit
between their signatures, so linked sets never differ in more bits than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelspark.llm.components import connected_components
from labelspark.llm.rows import NUMBER, with_numbers
from labelspark.llm.sums import sum_arrays
from labelspark.llm.textarrays import SPACED, find_words, mix, text_bytes, text_slices, word_hashes, word_runs
from labelspark.session import ship_package, work_root

#: Hashed counters of shingles. Every task gets all of them, 4 MB at any corpus size.
COUNTER_BITS = 20
#: Longest prefix extension, and the cost of comparing two documents in units of one shared shingle.
MOST_MATCHES = 4
COMPARE_COST = 20
#: A shingle expected in more documents is dealt to several tasks.
HOT = 2000
SALTS = 64
#: 64-bit parts of a set's signature.
SIGNATURE = 8
#: Bits of the filter of documents to compare.
FILTER_BITS = 22


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes sorted within each text, and the bounds of the texts."""
    texts = text_bytes(batch.column("text"), lower=True)
    words = find_words(texts, SPACED)
    index, runs = word_runs(word_hashes(texts, words), words, width)
    owner = words.texts[index]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.searchsorted(owner[new], np.arange(batch.num_rows + 1))


def _classes(docs: DataFrame, width: int) -> DataFrame:
    """Size, two fingerprints and the signature of each document's set. Equal sets have equal fingerprints."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, bounds = _shingle_sets(batch, width)
            prints = [np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(runs ^ np.uint64(k)))))[bounds]).view(np.int64) for k in (1, 2)]
            bits = pa.FixedSizeListArray.from_arrays(pa.array(_signatures(runs, bounds).ravel()), SIGNATURE)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(np.diff(bounds), pa.int64()), "p": pa.array(prints[0]), "q": pa.array(prints[1]), "bits": bits.cast(pa.list_(pa.int64()))})

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, p long, q long, bits array<long>")


def _signatures(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of each set, as ``SIGNATURE`` numbers: a bit tells whether an odd number of shingles fall on it."""
    count, size = len(bounds) - 1, 64 * SIGNATURE
    places = np.repeat(np.arange(count), np.diff(bounds)) * size + (runs & np.uint64(size - 1)).astype(np.int64)
    odd = (np.bincount(places, minlength=count * size) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(count, SIGNATURE)


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """Number of documents of each hashed shingle, with those that share its counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in text_slices(batches):
            runs, _ = _shingle_sets(batch, width)
            total += np.bincount((runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        return total

    return sum_arrays(docs, count, 1 << COUNTER_BITS).astype(np.float32)


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """A row for each shingle in the chosen prefix of each document.

    ``place`` is its place in the document's order, ``matches`` the number of
    shared shingles that the document asks for. ``salt`` is 0 except for popular
    shingles, which it deals out.
    """
    counts = _shingle_counts(docs, width)
    mean = counts.mean(dtype=np.float64)
    noise = mean + 4 * np.sqrt(mean)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, bounds = _shingle_sets(batch, width)
            sizes = np.diff(bounds)
            seen = counts[(runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((runs, seen, owner))
            runs, popular = runs[order], np.maximum(seen[order] - noise, 0)
            place = np.arange(len(runs)) - bounds[owner]
            base = sizes - -(-percent * sizes // 100) + 1
            cost = np.concatenate(([0], np.cumsum(popular + 1)))
            choices = []
            for k in range(1, MOST_MATCHES + 1):
                ends = bounds[:-1] + np.minimum(base + k - 1, sizes)
                found = cost[ends] - cost[bounds[:-1]]
                choices.append(np.where(k <= sizes - base + 1, found + COMPARE_COST * (found - (ends - bounds[:-1])) / k, np.inf))
            matches = np.where(sizes > 0, np.argmin(choices, axis=0) + 1, 1)
            used = place < (base + matches - 1)[owner]
            owner, runs = owner[used], runs[used]
            ids = batch.column("doc_id").take(pa.array(owner))
            salt = np.where(popular[used] > HOT, mix(np.asarray(ids).astype(np.uint64)) % np.uint64(SALTS) + np.uint64(1), np.uint64(0))
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(runs.view(np.int64)), "salt": pa.array(salt.astype(np.int32)), "doc": ids, "size": pa.array(sizes[owner].astype(np.int32)), "place": pa.array(place[used].astype(np.int32)), "matches": pa.array(matches[owner].astype(np.int32))})

    return docs.mapInArrow(post, "shingle long, salt int, doc long, size int, place int, matches int")


def _possible(a: str, b: str, percent: int, matches: Column | int) -> Column:
    """Whether documents with a shared shingle at these places can be linked.

    True for the first ``matches`` shared shingles of every linked pair: what
    comes after them in both sets leaves room for enough shared ones.
    """
    n, m = F.col(f"{a}.size"), F.col(f"{b}.size")
    room = F.lit(matches) + F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place")) - 1
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * room >= percent * (n + m))


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    pairs = pairs.checkpoint()

    def slot(ids):
        return F.shiftrightunsigned(F.xxhash64(ids), 64 - FILTER_BITS)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc")).select(slot("doc").alias("slot"))
    words = ids.groupBy(F.shiftright("slot", 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words.toLocalIterator():
        bitmap[row.part] = row.bits
    bitmap = bitmap.view(np.uint8)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bitmap, bitorder="little").view(bool)
        for batch in batches:
            yield batch.filter(pa.array(wanted[np.asarray(batch.column("slot"))])).select(["doc", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
            sides = [_shingle_sets(pa.RecordBatch.from_pydict({"text": batch.column(name)}), width) for name in ("text_a", "text_b")]
            (x, at), (y, to) = sides
            shared = [len(np.intersect1d(x[at[i] : at[i + 1]], y[to[i] : to[i + 1]], assume_unique=True)) for i in range(batch.num_rows)]
            shared = np.array(shared, np.int64)
            union = np.diff(at) + np.diff(to) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    texts = docs.select(F.col("doc_id").alias("doc"), "text", slot("doc_id").alias("slot")).mapInArrow(choose, "doc long, text string")
    texts = texts.repartition("doc").distinct()
    first = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long").checkpoint()


def _hub_pairs(posts: DataFrame, percent: int) -> DataFrame:
    """Each document of a shingle with the one that has the fewest rarer shingles.

    Popular shingles have a hub for each salt, and the hubs a common one. Pairs
    must share as many prefix shingles as both documents ask for.
    """
    me = F.struct("place", "size", "doc", "matches")
    near = posts.where("doc <> hub.doc").select(me.alias("a"), F.col("hub").alias("b"))
    hubs = posts.where("salt > 0 and doc = hub.doc").select("shingle", me.alias("a"))
    hubs = hubs.withColumn("b", F.min("a").over(Window.partitionBy("shingle"))).where("a.doc <> b.doc").select("a", "b")
    asked = F.least("a.matches", "b.matches")
    pairs = near.unionByName(hubs).where(_possible("a", "b", percent, asked))
    pairs = pairs.groupBy(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b")).agg(F.count("*").alias("shared"), F.max(asked).alias("asked"))
    return pairs.where("shared >= asked").select("a", "b")


def _near_signatures(a: str, b: str, percent: int) -> Column:
    """False only for sets that differ in more shingles than linked ones do.

    Linked sets of n and m shingles share percent / (100 + percent) of n + m, so
    (100 - percent) / (100 + percent) of n + m at most are in only one of them.
    """
    differ = sum((F.bit_count(F.get(f"{a}.bits", F.lit(i)).bitwiseXOR(F.get(f"{b}.bits", F.lit(i)))) for i in range(SIGNATURE)), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _pairs_between(posts: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share as many prefix shingles as they ask for.

    Linked documents share a shingle early enough to be each other's first, so
    the join looks for such a shingle only. The whole prefixes are compared
    afterwards, once a pair: what they share and all shingles after them must
    add up to enough. The largest component of a shingle is only ever one side
    of the pairs.
    """
    sizes = posts.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n")).where("n > 1")
    me = F.struct("place", "size", "doc", "component", "bits")
    mixed = posts.join(largest.select("shingle", "largest"), "shingle").join(signatures, "doc").select("shingle", "largest", me.alias("x"))
    a = mixed.where("x.component <> largest").select("shingle", F.col("x").alias("a"))
    b = mixed.select("shingle", F.col("x").alias("b"), (F.col("x.component") == F.col("largest")).alias("main"))
    pairs = a.join(b, "shingle").where("a.component <> b.component and (main or a.doc < b.doc)").where(_possible("a", "b", percent, 1) & _near_signatures("a", "b", percent))
    pairs = pairs.select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b")).distinct()
    after = F.max(F.floor((F.col("size") * percent + 99) / 100) - F.col("matches"))
    for side in ("a", "b"):
        prefix = F.struct(F.max("size").alias("size"), after.alias("after"), F.collect_set("shingle").alias("shingles"))
        pairs = pairs.join(posts.groupBy(F.col("doc").alias(side)).agg(prefix.alias(f"{side}_prefix")), side)
    room = F.size(F.array_intersect("a_prefix.shingles", "b_prefix.shingles")) + F.greatest("a_prefix.after", "b_prefix.after")
    return pairs.where((100 + percent) * room >= percent * (F.col("a_prefix.size") + F.col("b_prefix.size"))).select("a", "b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words end at ASCII white space, with A-Z in lower case. A document's set
    holds its distinct runs of ``width`` words, or its whole sequence if that is
    shorter. Documents are linked if their sets' Jaccard similarity is at least
    ``percent`` percent; ``component_id`` is the smallest ``doc_id`` that links
    lead to. Null and empty texts have no shingles and no links. Rows with the
    same ``doc_id`` are one document, linked by any of its texts; rows without a
    ``doc_id`` have no component.
    """
    work_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = _classes(docs, width).checkpoint()
    docs = docs.where("doc_id is not null")

    same = ["n_shingles", "p", "q"]
    known = described.where("doc_id is not null and n_shingles > 0")
    roots = known.groupBy(*same).agg(F.min("doc_id").alias("root"))
    copies = known.join(roots, same).where("doc_id <> root").select(F.col("doc_id").alias("doc"), "root").distinct().checkpoint()

    def at_root(table: DataFrame, column: str) -> DataFrame:
        """Exact copies give way to the first of them."""
        found = table.join(copies.select(F.col("doc").alias(column), "root"), column, "left")
        return found.withColumn(column, F.coalesce("root", column)).drop("root")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = at_root(at_root(pairs, "a"), "b").where("a <> b")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return _linked(pairs, docs, width, percent)

    group = Window.partitionBy("shingle", "salt")
    posts = _prefixes(docs, width, percent).withColumns({"hub": F.min(F.struct("place", "size", "doc", "matches")).over(group), "n": F.count("*").over(group)})
    posts = posts.where("n > 1 or salt > 0").drop("n").checkpoint()

    near = links(_hub_pairs(posts, percent))
    found = connected_components(near).select(F.col("node").alias("doc"), "component")
    rest = at_root(posts.drop("hub", "salt"), "doc").distinct().join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    signatures = known.groupBy(F.col("doc_id").alias("doc")).agg(F.first("bits").alias("bits"))
    far = links(_pairs_between(rest.checkpoint(), signatures, percent))

    tied = near.unionByName(far).unionByName(copies.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    component = connected_components(tied).select(F.col("node").alias("doc_id"), "component")
    return described.join(component, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all columns.

    Every row is a document of its own, also if its ``doc_id`` is null or
    repeated; rows without one give way to the others of their group.
    """
    rows = with_numbers(docs)
    groups = similar_documents(rows.select(F.col(NUMBER).alias("doc_id"), "text"), width, percent)
    groups = groups.where("n_shingles > 0").select(F.col("doc_id").alias(NUMBER), "component_id").join(rows.select(NUMBER, "doc_id"), NUMBER)
    groups = groups.select(NUMBER, "component_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", NUMBER).alias("place"))
    stays = groups.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = groups.join(stays, "component_id").where(F.col(f"place.{NUMBER}") != F.col(f"first.{NUMBER}")).select(NUMBER)
    return rows.join(dropped, NUMBER, "left_anti").select(docs.columns)
