"""Removes lines that repeat an earlier line exactly or but for a few characters.

Equal lines are found by hash. How many characters may differ grows with the length of a line. Lines that
differ by so few edits have an unchanged piece in common if they are cut into one piece more than that, at
nearly the same place. Lines that share a piece are compared by their letters, then by their texts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consigna.session import fresh_folder
from consigna.sources.tables import read_table


def split_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: ``at`` (document and place) and ``line``."""
    # The hash comes first, so that no line carries its whole text along.
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    lines = texts.select("doc_id", "version", F.posexplode("lines").alias("place", "line"))
    return (lines.filter(F.length("line") >= min_chars)
            .select(F.struct("doc_id", "version", "place").alias("at"), "line"))


def length_step(n: Column) -> Column:
    """The steps in which ``rounded`` lengths near ``n`` lie: an eighth to a quarter of it."""
    return F.greatest(F.pow(F.lit(2.0), F.floor(F.log2(n)) - 2), F.lit(1.0)).cast("int")


def rounded(n: Column) -> Column:
    """``n`` rounded down to its ``length_step``. Lines of one rounded length are cut alike."""
    return (F.floor(n / length_step(n)) * length_step(n)).cast("int")


def allowed_edits(size: Column, edits: int, min_chars: int) -> Column:
    """How many edits two lines may be apart if the shorter one has the rounded length ``size``: ``edits``, and
    one more for each doubling beyond ``min_chars``."""
    return edits + F.floor(F.log2(F.greatest(size / min_chars, F.lit(1.0)))).cast("int")


def letter_counts(text: Column, letters: str = "etaonis", others: str = "") -> Column:
    """How often seven ``letters`` and all characters but those and the ``others`` occur, up to 255 each, in one number. With
    eight letters, only these."""
    counts = [letter_count(text, c) for c in letters]
    if len(letters) < 8:
        counts.append(F.length(text) - reduce(Column.__add__, counts + [letter_count(text, c) for c in others]))
    return reduce(Column.bitwiseOR, [F.shiftleft(F.least(n, F.lit(255)).cast("long"), 8 * i) for i, n in enumerate(counts)])


def letter_count(text: Column, letter: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(letter)))


def letters_of(text: Column) -> list[Column]:
    """``whole``, the length and ``letter_counts`` of a text, and the counts of 16 more letters."""
    more = ["rhdlucmf", "ywgpbvkz"]
    whole = F.struct(F.length(text).alias("n"), letter_counts(text, others="".join(more)).alias("letters"))
    return [whole.alias("whole"), *[letter_counts(text, some).alias(f"letters{i}") for i, some in enumerate(more)]]


def counts_apart(a: Column, b: Column) -> Column:
    """The sum of the differences of two ``letter_counts``. A changed character adds at most two to it, an
    inserted or lost one at most one."""
    def count(x: Column, i: int) -> Column:
        return F.shiftrightunsigned(x, 8 * i).bitwiseAND(F.lit(255))

    return reduce(Column.__add__, [F.abs(count(a, i) - count(b, i)) for i in range(8)])


def sides_apart(side: str) -> Column:
    """At most twice the edits between the texts whose length and ``letter_counts`` are in ``side`` and ``other_<side>``."""
    a, b = F.col(side), F.col(f"other_{side}")
    return counts_apart(a["letters"], b["letters"]) + F.abs(a["n"] - b["n"])


def marks(reach: int) -> list[int]:
    """Places from 0 on, few of them, with every distance up to ``reach`` between some two."""
    known = next((m for m in ([0], [0, 1], [0, 1, 2], [0, 1, 3], [0, 1, 4, 6], [0, 1, 2, 6, 9]) if m[-1] >= reach), None)
    step = math.isqrt(reach) + 1
    return known or [*range(step), *range(step, reach + step, step)]


def cuts(allowed: int) -> list[tuple[int, ...]]:
    """Where lines with so many edits ``allowed`` are cut: per key ``allowed``, the piece ``i``, and its start as
    ``lengths`` lines + ``widths`` pieces + ``chars``; ``spare`` characters of a line are left over by the pieces.

    Of two lines that are close enough, one piece i of the first stands unchanged in the second, with at most i edits
    before it and the others after it. The first half of the pieces is counted from the start and the rest from the end,
    so it has moved by few places. Both lines look at it from several ``marks``, two of which lie that far apart.
    """
    places = [marks(min(i, allowed - i)) for i in range(allowed + 1)]
    spare = [m[-1] for m in places]
    return [(allowed, i, 0, i, sum(spare[:i]) + m, sum(spare)) if 2 * i <= allowed else
            (allowed, i, 1, i - allowed - 1, m - sum(spare[i:]), sum(spare)) for i, some in enumerate(places) for m in some]


def piece_keys(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """The columns of ``lines`` with the ``key`` of each of several pieces of ``line``. Lines that are close enough have
    a key in common.

    A line is cut into one piece more than the edits allowed, as ``cuts`` says. It takes part with each rounded length
    that a shorter partner may have.
    """
    if min_chars <= edits + cuts(edits)[0][-1]:
        raise ValueError(f"lines of {min_chars} characters are too short to be compared with {edits} edits")
    # With four bytes a character, a piece is found without counting characters from the start.
    sized = lines.withColumn("wide", F.encode("line", "UTF-32")).withColumn("n", (F.octet_length("wide") / 4).cast("int"))
    n, size = F.col("n"), F.col("size")
    shortest = F.greatest(n - allowed_edits(n, edits, min_chars), F.lit(min_chars))
    sized = sized.select("*", F.explode(F.sequence(rounded(shortest), rounded(n), length_step(shortest))).alias("size"))
    sized = sized.select("*", allowed_edits(size, edits, min_chars).alias("allowed"))
    most = edits + int(math.log2(2 ** 31 / min_chars))
    plan = lines.sparkSession.createDataFrame([c for k in range(edits, most + 1) for c in cuts(k)],
                                              "allowed int, i int, lengths int, widths int, chars int, spare int")
    width = F.floor((size - F.col("spare")) / (F.col("allowed") + 1)).cast("int")
    cut = sized.join(F.broadcast(plan), "allowed").select("*", width.alias("width"))
    start = F.col("lengths") * n + F.col("widths") * F.col("width") + F.col("chars")
    return cut.select(*lines.columns, F.xxhash64("size", "i", F.substring("wide", 4 * start + 1, 4 * F.col("width"))).alias("key"))


def in_groups(keyed: DataFrame) -> DataFrame:
    """Those rows (``key`` and ``id``) whose key another id has too, each once."""
    # Neighbours in the order of keys are compared. Runs of keys are short enough to be held in memory.
    run = Window.partitionBy(F.shiftright("key", 44)).orderBy("key", "id")
    beside = keyed.select("key", "id", *[f("key").over(run).alias(f"{name}_key") for name, f in (("last", F.lag), ("next", F.lead))],
                          *[f("id").over(run).alias(f"{name}_id") for name, f in (("last", F.lag), ("next", F.lead))])
    shared = [(F.col(f"{x}_key") == F.col("key")) & (F.col(f"{x}_id") != F.col("id")) for x in ("last", "next")]
    return beside.filter(shared[0] | shared[1]).select("key", "id").distinct()


def perhaps_among(rows: DataFrame, some: DataFrame, column: str, how: str = "left_semi", blocks: int = 4096, seed: int = 0) -> DataFrame:
    """Those of ``rows`` whose ``column`` may occur in ``some``; all that do are kept. With ``how`` left_anti,
    the others.

    Where few do, this saves the others a shuffle. ``some`` becomes a bitmap of at most ``blocks`` rows of
    4 kB, which is broadcast; the fuller it is, the more rows pass. Another ``seed`` lets others pass.
    """
    slot = F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(blocks * 32_768)) + 1
    bits = some.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(slot) == F.col("block")) & hit, how)


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and read back from a table in the shared folder."""
    path = fresh_folder(rows.sparkSession, "lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_repeats(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``at`` of every line that is few edits from an earlier line, for the first line with each text. ``lines`` holds
    ``at`` and ``line``."""
    lines = lines.select("at", "line", F.xxhash64("line").alias("id"))
    shared = stored(in_groups(piece_keys(lines.select("id", "line"), edits, min_chars)))
    # Few lines share a piece with another one. Only their texts are shuffled.
    few = perhaps_among(lines, shared.select("id").distinct(), "id")
    texts = stored(few.groupBy("id").agg(F.min(F.struct("at", "line")).alias("first"))
                   .select("id", "first.*", *letters_of(F.col("first.line")),
                           allowed_edits(rounded(F.length("first.line")), edits, min_chars).alias("allowed")))
    more = [c for c in texts.columns if c.startswith("letters")]

    def close(pairs: DataFrame) -> DataFrame:
        """``id`` of those pairs of lines that are close enough, by their texts."""
        some = texts.select("id", "line", "allowed")
        both = pairs.join(some, "id").join(some.toDF("other_id", "other_line", "other_allowed"), "other_id")
        near = F.call_function("levenshtein", F.col("line"), F.col("other_line"), F.least("allowed", "other_allowed")) >= 0
        return both.filter(near).select("id").distinct()

    def other(rows: DataFrame) -> DataFrame:
        return rows.select("key", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "key"])

    apart = reduce(Column.__add__, [counts_apart(F.col(c), F.col(f"other_{c}")) for c in more], sides_apart("whole"))
    alike = (F.col("other_at") < F.col("at")) & (apart <= 2 * F.least("allowed", "other_allowed"))
    members = shared.join(texts.drop("line"), "id")
    # Most members of a large group of near copies are close to the first line with some piece. The likeliest one is
    # tried, and only lines that are not close to it need other partners.
    first = members.groupBy("key").agg(F.min(F.struct("at", "id", "whole", "allowed", *more)).alias("first")).select("key", "first.*")
    best = F.min(F.struct(apart.alias("apart"), "other_id")).alias("best")
    settled = stored(close(members.join(other(first), "key").filter(alike).groupBy("id").agg(best).select("id", "best.other_id")))
    rest = members.join(settled, "id", "left_anti").join(other(members), "key").filter(alike).select("id", "other_id").distinct()
    return texts.join(settled.union(close(stored(rest))), "id", "left_semi").select("at")


def repeated_lines(docs: DataFrame, min_chars: int = 20, edits: int = 2) -> DataFrame:
    """Where documents repeat earlier lines: doc_id, ``version`` (a hash of the text) and the ascending
    ``places`` (from 0) of every line that equals an earlier line or is few edits from one: ``edits``
    inserted, lost or changed characters, and one more each time the length doubles beyond ``min_chars``.

    Earlier means a smaller doc_id, then a smaller place in the document. A line counts if any earlier line
    is that close, also one that is a repeat itself. Lines under ``min_chars`` characters do not take part.
    Documents without repeats, null texts included, have no row. Rows equal in doc_id and text count as one
    document.
    """
    lines = split_lines(docs, min_chars)
    # Two 64-bit hashes tell lines apart at any number of lines.
    hashed = lines.select("at", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    firsts = hashed.groupBy("h", "g").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    again = stored(hashed.join(firsts, ["h", "g"]).filter("at <> first").select("at"))
    near = near_repeats(lines, edits, min_chars)
    return (again.union(near).groupBy("at.doc_id", "at.version")
            .agg(F.sort_array(F.collect_set("at.place")).alias("places")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, edits: int = 2) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds.

    All rows and columns are kept; ``n_removed`` is added (and replaced if present). A document may lose all
    its lines: its text is then empty. Null texts stay null.
    """
    gone = repeated_lines(docs, min_chars, edits).toDF("gone_doc", "gone_version", "places")
    places = gone["places"]
    text = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains(places, i)), "\n")
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_doc"]) & (F.xxhash64(docs["text"]) == gone["gone_version"]), "left")
    return joined.select(*[F.when(places.isNull(), docs["text"]).otherwise(text).alias("text") if c == "text" else docs[c]
                           for c in docs.columns if c != "n_removed"],
                         F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_removed"))


def run_drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that earlier documents hold."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
