"""Similarity join of documents on the Jaccard similarity of their word n-grams, without loss.

Vertical partitioning: the global order of n-grams (by hash) is cut into
fragments.  Two sets that are similar enough differ in so few n-grams that at
least one fragment agrees as a whole, so documents meet on the hashes of their
fragments.  Those that met form candidate clusters.  Within a cluster the
overlaps are counted fragment by fragment and summed per pair, in blocks of
bounded size; only links that connect the cluster leave a task, not all pairs.
Equal sets are merged before, so copies cost nothing.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .components import connected_components
from .textbytes import SPACE, mix, shingle_hashes, slabs

#: Documents of a cluster that are compared at once.
BLOCK_DOCS = 512
#: Documents of small clusters that share a task.
TASK_DOCS = 1000
#: Sets in which frequent fragments are looked for, and parts that the sets with such a fragment are dealt to.
SAMPLE, PARTS = 20_000, 64
#: Documents whose n-grams are counted, and in how many of them an n-gram is frequent.
GRAM_SAMPLE, FREQUENT = 10_000, 3
#: Orders in which a set is cut without fragments of frequent n-grams alone.
TRIES = 2
#: Shares of the fragment keys that are matched one after another, so that only one share's shuffle files exist at a time.
PASSES = 4
#: N-grams of a fragment when overlaps are counted.
FRAGMENT = 4096
_U64 = np.uint64


def ngram_sets(column, k: int):
    """Number of each text in an Arrow column and its distinct n-gram hashes, sorted."""
    for slab in slabs(column):
        slab.index(fold=True)
        starts, ends, first = slab.words(SPACE == 0)
        words = slab.hashes(starts, ends)
        for i in range(len(slab)):
            yield slab.first + i, np.unique(shingle_hashes(words[first[i]:first[i + 1]], k))


@lru_cache(4096)
def _fragments(size_class: int, percent: int) -> tuple[int, int, int]:
    """For smaller sets of a size class: its largest size, number of fragments, and how many may say nothing.

    Sets of sizes up to s that reach the similarity differ in at most s * (100 - percent) / percent n-grams.
    """
    lowest, largest = int(1.5 ** size_class), int(1.5 ** (size_class + 1) - 1e-9)
    differ = largest * (100 - percent) // percent
    if not differ:
        return largest, 0, 0
    spare = int(4 * (differ + 1) * np.exp(-max(1, lowest) / (differ + 1)))
    return largest, differ + 1 + spare, spare


def fragment_keys(grams: np.ndarray, percent: int, frequent: np.ndarray | None = None) -> np.ndarray:
    """Keys of which any two different sets with at least ``percent`` per cent similarity share one.

    ``frequent`` may hold n-grams of passages that many texts share, sorted and the same for all sets.  Fragments of such
    n-grams alone would bring all these texts together, so they are left out where enough other fragments are left.
    """
    n, keys = len(grams), []
    rare = np.ones(n, bool)
    if frequent is not None and len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] != grams
    size_class = int(np.log(n) / np.log(1.5) + 1e-9) + 1 if n else -1
    while size_class >= 0:
        largest, number, spare = _fragments(size_class, percent)
        if int(1.5 ** size_class) > n and largest > n and size_class and _fragments(size_class - 1, percent)[0] >= n:
            size_class -= 1  # a class above that of the set
            continue
        if largest * 100 < n * percent:
            break  # the sets of this class are too small for this one
        # Empty fragments say nothing.  A set with too many of them is cut anew, in another order, as is its partner.
        for seed in count() if number else ():
            order, telling = grams, rare
            if seed:
                order = mix(grams + _U64(seed))
                by_value = np.argsort(order)
                order, telling = order[by_value], rare[by_value]
            if seed >= TRIES:
                telling = np.ones(n, bool)
            places = ((order >> _U64(32)) * _U64(number)) >> _U64(32)
            cuts = np.searchsorted(places, np.arange(number + 1, dtype=_U64))
            sums = np.concatenate((np.zeros(1, _U64), np.cumsum(mix(order), dtype=_U64)))
            full = np.flatnonzero(np.diff(np.append(0, np.cumsum(telling))[cuts]))
            empty = number - len(full)
            # With fewer empty fragments than allowed, similar sets agree in more than one.  The last of these follows at
            # least as many full ones in both sets as are left out here.
            full = full[max(0, spare - empty):]
            salt = _U64((size_class * 1_000_003 + seed) * 1_000_003)
            keys.append(mix(sums[cuts[full + 1]] - sums[cuts[full]] + mix(full.astype(_U64) + salt)))
            if empty <= spare or n < 2:
                break
        size_class -= 1
    return np.concatenate(keys) if keys else np.zeros(0, _U64)


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets are similar enough, from overlaps counted fragment by fragment."""
    m, sizes = len(sets), np.array([len(s) for s in sets])
    names, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    common = counts[inverse] > 1
    columns, owners = shared[inverse[common]], np.repeat(np.arange(m), sizes)[common]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    overlap = np.zeros((m, m), np.float32)
    total = int(columns[-1]) + 1 if len(columns) else 0
    for at in range(0, total, FRAGMENT):
        a, b = np.searchsorted(columns, (at, at + FRAGMENT))
        part = np.zeros((m, min(FRAGMENT, total - at)), np.float32)
        part[owners[a:b], columns[a:b] - at] = 1
        overlap += part @ part.T
    overlap = overlap.astype(np.int64)
    return 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of the matrix is connected with."""
    np.fill_diagonal(linked, True)
    while True:
        least = np.where(linked, ids[None, :], np.iinfo(np.int64).max).min(1)
        if (least == ids).all():
            return ids
        ids = least


def frequent_grams(source: DataFrame, k: int) -> np.ndarray:
    """N-grams that several documents of a sample share, sorted: at most a third of all n-grams in the sample."""
    def grams(batches):
        for batch in batches:
            found = [s.view(np.int64) for _, s in ngram_sets(batch["text"], k)]
            yield pa.record_batch([pa.array(np.concatenate((np.zeros(0, np.int64), *found)))], names=["gram"])

    sample = source.sample(min(1.0, GRAM_SAMPLE / max(1, source.count())), 1)
    shared = sample.select("text").mapInArrow(grams, "gram long").groupBy("gram").count().where(F.col("count") >= FREQUENT).select("gram")
    return np.sort(shared.toArrow()["gram"].to_numpy().view(_U64))


def _met(profiles: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all different sets with a fragment in common.

    Each fragment key is shuffled once, in one of several passes; each set then meets the smallest one with its key.  Keys
    that are frequent in a sample of the sets are dealt to parts first, whose smallest sets meet afterwards; a frequent key
    that the sample misses only takes longer.
    """
    sets = stored(profiles.groupBy("s1", "s2").agg(F.min("id").alias("root"), F.first("keys").alias("keys")).select("root", "keys"),
                  "ngram-sets")
    share = min(1.0, SAMPLE / max(1, profiles.count()))
    frequent = profiles.sample(share, 1).select(F.explode("keys").alias("key")).groupBy("key").count() \
        .where(F.col("count") > SAMPLE // 1000).select("key", F.lit(True).alias("frequent"))
    frequent = stored(frequent, "ngram-frequent")
    least = F.min("root").over(Window.partitionBy("key", "part"))

    def meet(number: int) -> DataFrame:
        keys = F.filter("keys", lambda key: F.pmod(key, F.lit(PASSES)) == number)
        keyed = sets.select(F.explode(keys).alias("key"), "root").join(F.broadcast(frequent), "key", "left") \
            .withColumn("part", F.when(F.col("frequent"), F.pmod(F.xxhash64("root"), F.lit(PARTS))).otherwise(0))
        met = keyed.select("root", "key", "frequent", least.alias("a")) \
            .select("a", F.col("root").alias("b"), F.when(F.col("frequent") & (F.col("a") == F.col("root")), F.col("key")).alias("key")) \
            .where("a < b OR key IS NOT NULL").distinct()
        return stored(met, "ngram-met")

    met = reduce(DataFrame.unionByName, map(meet, range(PASSES)))
    parts = met.where("key IS NOT NULL").select("key", "b")
    between = parts.join(parts.groupBy("key").agg(F.min("b").alias("a")), "key").where("a < b")
    return met.where("a < b").select("a", "b").unionByName(between.select("a", "b")).distinct()


def similar_documents(docs: DataFrame, k: int = 3, percent: int = 90, text_column: str = "text",
                      id_column: str = "doc_id") -> DataFrame:
    """One row for each document: id, ``n_shingles`` (size of its set) and ``component_id``.

    Documents link when their sets of ``k``-word n-grams have a Jaccard similarity of at least ``percent`` per cent;
    ``component_id`` is the smallest id that can be reached by links.  Words are runs without blanks, A-Z in lower
    case; a text with fewer than ``k`` words has its whole sequence as only n-gram.  Null texts and texts without
    words have an empty set, which links with nothing.  Ids must be integers; rows without id are left out.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")

    common = source.sparkSession.sparkContext.broadcast(frequent_grams(source, k))

    def profile(batches):
        for batch in batches:
            found = [(len(s), int(mix(s).sum(dtype=_U64).view(np.int64)), int(mix(s ^ _U64(1)).sum(dtype=_U64).view(np.int64)),
                      fragment_keys(s, percent, common.value).view(np.int64)) for _, s in ngram_sets(batch["text"], k)]
            sizes, first, second, keys = zip(*found, strict=True) if found else ((), (), (), ())
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate((np.zeros(0, np.int64), *keys))))
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int32()), pa.array(first, pa.int64()),
                                   pa.array(second, pa.int64()), keys], names=["id", "n", "s1", "s2", "keys"])

    profiles = source.mapInArrow(profile, "id long, n int, s1 long, s2 long, keys array<long>")
    profiles = stored(profiles, "ngram-profiles")
    filled = profiles.where("n > 0")
    # What is joined below grows with the documents, so it is merged at every size and never broadcast.
    candidates = stored(connected_components(_met(filled)), "ngram-candidates")

    # Clusters larger than a block are dealt to blocks, and each pair of blocks is one group.
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    tasks = max(1, candidates.count() // TASK_DOCS)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = candidates.join(sizes, "component").withColumn("own", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "blocks") \
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                    .otherwise(F.xxhash64("component", "x", "y")))

    def compare(group: pa.Table) -> pa.Table:
        sets = dict(ngram_sets(group["text"], k))
        ids = group["node"].to_numpy()
        keys = np.stack([group[c].to_numpy().astype(np.int64) for c in ("component", "x", "y")])
        order = np.lexsort(keys)
        cuts = np.flatnonzero(np.append(True, (np.diff(keys[:, order]) != 0).any(0)))
        out = [np.zeros((2, 0), np.int64)]
        for rows in np.split(order, cuts[1:]):
            if len(rows) > 1:
                out.append(np.stack((ids[rows], _roots(links([sets[i] for i in rows], percent), ids[rows]))))
        found = np.concatenate(out, axis=1)
        found = found[:, found[0] != found[1]]
        return pa.table([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    linked = stored(source.withColumnRenamed("id", "node").join(placed.hint("merge"), "node").groupBy("task")
                    .applyInArrow(compare, "a long, b long"), "ngram-links")
    found = connected_components(linked) if not linked.isEmpty() else linked.select(F.col("a").alias("node"), F.col("b").alias("component"))
    classes = filled.groupBy("s1", "s2").agg(F.min("id").alias("root"))
    roots = classes.join(found, classes["root"] == found["node"], "left") \
        .select("s1", "s2", F.coalesce("component", "root").alias("component"))
    grouped = filled.select("id", "n", "s1", "s2").join(roots, ["s1", "s2"]).select("id", "n", "component")
    return grouped.unionByName(profiles.where("n = 0").select("id", "n", F.col("id").alias("component"))) \
        .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))
