"""Groups documents whose word shingles nearly agree, by a metric-space join under Jaccard distance.

Random orders of all shingles make pivots of single shingles: a document's nearest pivot in an order is the
first of its shingles there. Documents that agree on three pivots at once form a region, and every document
is replicated to one region for each of many triples, so that two documents within the wanted distance share
a region but for a chance below one in ten million. Inside a region one document is the pivot: its exact
distances link the documents near it. Documents of a region that are not yet in one group join again on their
rarest shingles, and the triangle inequality rules out pairs whose distances to a pivot differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consigna.llm.tokens import in_small_slices
from consigna.session import checkpoint_root
from consigna.sources.tables import read_table

#: Triples of pivots per document. Two sets of similarity 0.75 share none with a chance of
#: (1 - 0.75 ** 3) ** 30, about 8e-8.
TRIPLES = 30
MIX = np.uint64(0x9E3779B97F4A7C15)
ORDERS = np.random.default_rng(20240229).integers(0, 2 ** 63, 3 * TRIPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Each text's set of ``words``-word shingles as ascending 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A shorter text is one shingle as a
    whole; a null text or one without words has none.
    """
    # ascii_lower misreads slices of large strings, so the texts get buffers of their own first.
    plain = pc.ascii_lower(pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")]))
    split = pc.split_pattern(pc.replace_substring_regex(plain, r"[\x09-\x0D]", " "), " ")
    numbered = split.flatten().dictionary_encode()
    distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    which = numbered.indices.to_numpy(zero_copy_only=False)
    real = which != (distinct.index("") if "" in distinct else -1)
    starts = split.offsets.to_numpy() - split.offsets[0].as_py()
    starts = np.append(0, np.cumsum(real))[starts]
    h = hashes[which[real]]
    runs = np.zeros(max(len(h) - words + 1, 0), np.uint64)
    for k in range(words):
        runs = runs * MIX + h[k:k + len(runs)]
    runs, out = mixed(runs), []
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for x in h[a:b]:
                whole = whole * MIX + x
            out.append(mixed(whole + np.uint64(b - a)))
    return out


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two digests of the whole set, and the document's regions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, "text"):
            sets = shingle_sets(part["text"])
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            flat = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
            cuts = (np.cumsum(sizes) - sizes)[some]
            digests, regions = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), TRIPLES), np.uint64)
            if len(some):
                digests[0, some], digests[1, some] = np.add.reduceat(flat, cuts), np.add.reduceat(mixed(flat + MIX), cuts)
                for t in range(TRIPLES):
                    region = np.full(len(some), t, np.uint64)
                    for order in ORDERS[3 * t:3 * t + 3]:
                        region = mixed(region * MIX + np.minimum.reduceat(flat * order, cuts))
                    regions[some, t] = region
            counts = np.where(sizes > 0, TRIPLES, 0)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(regions[some].ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "regions"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, regions array<long>")


def measure_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared`` (common shingles), ``n_a`` and ``n_b`` to pairs (a, b) of documents in ``sets``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), np.uint64) for v in batch[c]] for c in ("set_a", "set_b"))
            shared = [len(np.intersect1d(i, j, assume_unique=True)) for i, j in zip(x, y)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], *(pa.array(v, pa.int64()) for v in (
                shared, list(map(len, x)), list(map(len, y))))], names=["a", "b", "shared", "n_a", "n_b"])

    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a"))
    return both.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long, shared long, n_a long, n_b long")


def possible_links(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``docs`` from different components that can still be linked, every linked one included.

    ``docs`` has doc, component, and its nearest ``pivot`` with the distance ``far``. All sets are put in one
    order, rare shingles first. The first shingle that two linked sets share then stands early in both, so
    documents whose own edits fill that part meet no others. Two documents of one pivot are also ruled out
    if their distances to it differ by more than a link's distance.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, "shingles"):
            own = [np.frombuffer(v.as_buffer(), np.int64) for v in part["shingles"]]
            if own:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part["doc_id"].to_numpy(), list(map(len, own)))), pa.array(np.concatenate(own))],
                                                 names=["doc", "shingle"])

    sized = sets.join(docs.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").checkpoint()
    every = sized.mapInArrow(spread, "doc long, shingle long")
    common = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_docs")).filter("n_docs > 1")
    own = Window.partitionBy("doc")
    sizes = sized.select(F.col("doc_id").alias("doc"), (F.octet_length("shingles") / 8).cast("long").alias("n"))
    # Shingles that no other document has come first; they only count towards the places of the others.
    placed = (every.join(common, "shingle").withColumns({"n_common": F.count(F.lit(1)).over(own),
                                                         "rank": F.row_number().over(own.orderBy("n_docs", "shingle"))})
              .join(sizes, "doc").withColumn("left", F.col("n_common") - F.col("rank") + 1)
              .filter(100 * F.col("left") >= percent * F.col("n"))
              .join(docs, "doc").select("shingle", "doc", "n", "left", "component", "pivot", "far").checkpoint())
    # Of two components at a shingle one is not its largest, so members of that one need not meet each other.
    largest = (placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("n_components"))
               .filter("n_components > 1").drop("n_components"))
    met = placed.join(largest, "shingle")
    one, two = met.filter("component <> largest").alias("x"), met.alias("y")
    pairs = one.join(two, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                     & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.doc") < F.col("y.doc")))
                     & ((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n")))
                     & ((F.col("x.pivot") != F.col("y.pivot")) | (F.abs(F.col("x.far") - F.col("y.far")) <= 1 - percent / 100 + 1e-9)))
    return pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``doc`` and ``component``, the smallest document it reaches, for the documents of links (a, b).

    Every round takes the smallest component among neighbours and then that document's own component, so
    long chains shrink by more than half each time.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("doc", "other").distinct().checkpoint()
    state = both.groupBy("doc").agg(F.least(F.min("other"), F.col("doc")).alias("component")).checkpoint()
    while True:
        known = state.toDF("other", "reached")
        near = both.join(known, "other").groupBy("doc").agg(F.min("reached").alias("reached"))
        lower = state.join(near, "doc").select("doc", F.col("component").alias("old"), F.least("component", "reached").alias("via"))
        jump = state.toDF("via", "jumped")
        new = lower.join(jump, "via").select("doc", "old", F.least("via", "jumped").alias("component")).checkpoint()
        if new.filter("component < old").isEmpty():
            return new.select("doc", "component")
        state = new.select("doc", "component")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text; others are ignored).

    Two documents link when their common shingles are at least ``percent`` per cent of all their shingles;
    component_id is the smallest doc_id reachable by links. Documents without words link with nothing, not
    even each other. Rows with the same doc_id are one document in the result's groups. A null doc_id links
    with nothing.
    """
    checkpoint_root(docs.sparkSession)
    described = describe_sets(docs).checkpoint()
    # Equal sets are one class, known by its smallest document; only classes are compared.
    keys = ["n_shingles", "set_a", "set_b"]
    filled = described.filter("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*keys).agg(F.min("doc_id").alias("doc")).checkpoint()
    chosen = filled.join(classes, keys).filter("doc_id = doc").dropDuplicates(["doc"])
    placed = chosen.select("doc", F.explode("regions").alias("region"))
    pivots = placed.groupBy("region").agg(F.min("doc").alias("pivot"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    members = placed.join(pivots, "region").checkpoint()
    pairs = members.filter("doc <> pivot").select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct().checkpoint()
    used = pairs.select("a").union(pairs.select("b")).distinct().toDF("used")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_small_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())],
                                             names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(used, F.col("doc_id") == F.col("used"), "left_semi")
    sets = texts.mapInArrow(pack, "doc_id long, shingles binary").dropDuplicates(["doc_id"]).checkpoint()
    linked = 100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))
    first = measure_pairs(pairs, sets).checkpoint()
    links = first.filter(linked).select("a", "b")
    groups = components(links)

    # Members of a region that lie in different groups may still be linked.
    own = members.filter("doc <> pivot").join(groups, "doc", "left").select("region", "doc", F.coalesce("component", "doc").alias("component"))
    mixed_regions = own.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("region")
    distance = 1 - F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    nearest = first.groupBy(F.col("b").alias("doc")).agg(F.min(F.struct(distance.alias("far"), F.col("a").alias("pivot"))).alias("cell"))
    open_docs = (own.join(mixed_regions, "region", "left_semi").select("doc", "component").distinct()
                 .join(nearest, "doc").select("doc", "component", "cell.*").checkpoint())
    rest = possible_links(sets, open_docs, percent)
    more = measure_pairs(rest.join(pairs, ["a", "b"], "left_anti"), sets).filter(linked).select("a", "b").checkpoint()
    if not more.isEmpty():
        groups = components(links.union(more))
    grouped = classes.join(groups, "doc", "left").select(*[F.col(k).alias(f"class_{k}") for k in keys], F.coalesce("component", "doc").alias("component"))
    same = [described[k] == grouped[f"class_{k}"] for k in keys]
    return (described.join(grouped, same + [described["doc_id"].isNotNull()], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents of ``docs`` that are the smallest of their group; all columns are kept.

    Of rows equal in doc_id and text one stays. Rows with a null doc_id are in no group: of those, only
    equal texts are reduced to one row.
    """
    extra = near_duplicate_groups(docs, percent).filter("doc_id <> component_id").select(F.col("doc_id").alias("extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["extra"], "left_anti").dropDuplicates(["doc_id", "text"])


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
