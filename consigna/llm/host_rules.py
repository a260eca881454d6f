"""Quality rules whose failures are judged by host.

Every document is measured and held against its own rules. Failures are then counted by host, the failure
rates of hosts with few documents are drawn towards the usual rate by a beta prior fitted to all hosts, and
documents of hosts whose rate stays too high go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consigna.session import checkpoint_root
from consigna.sources.tables import read_table

#: White space that separates words; all other characters belong to words.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas inside ``use`` refer to it."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.translate(text, SPACE[1:], " " * (len(SPACE) - 1)), " "), "")


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in the text.

    Runs are compared by 64-bit hashes; sorting brings equal runs together, so a long text of repeats
    costs no more than sorting it.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[w[i + k] for k in range(window)]))

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(o: Column) -> Column:
            again = F.filter(o, lambda x, j: ((j > 0) & (F.get(o, j - 1)["h"] == x["h"])) | (F.coalesce(F.get(o, j + 1)["h"] == x["h"], F.lit(False))))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("total"), F.lit(-window).alias("last"))
        return F.aggregate(let(ordered, twice), start, lambda a, p: F.struct(
            (a["total"] + F.least(F.lit(window), p - a["last"])).alias("total"), p.alias("last")), lambda a: a["total"])

    count = let(F.transform(words, lambda x: F.xxhash64(x)), lambda w: let(hashes(w), lambda runs: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)))
    return F.when(F.size(words) > window, count).otherwise(0).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to ``docs``; a null text has
    none of anything."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    return docs.withColumns({
        "n_words": F.size(words_of(t)).cast("long"),
        "word_chars": F.length(F.translate(t, SPACE, "")).cast("long"),
        "n_symbols": (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words_of(t), repeated_words),
    })


def apply_host_rules(docs: DataFrame, host: str = "source", text: str = "text", min_words: int = 10,
                     max_repeat_pct: int = 20, max_symbol_pct: int = 30, max_host_rate: float = 0.5) -> DataFrame:
    """Measure every document and say whether it stays.

    Returns doc_id, ``host``, the measures, ``base_failed`` (under ``min_words`` words, or over
    ``max_repeat_pct`` per cent of them in repeated runs), ``rule_failed`` (that, or over ``max_symbol_pct``
    symbols per 100 words), ``host_rate`` (the host's shrunk failure rate) and ``kept``: no rule failed and
    the host's rate is at most ``max_host_rate``. Documents without a host form one host. Repeated rows
    count as often as they occur, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    n = F.col("n_words")
    measured = measure(docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias(host), text), text).drop(text)
    measured = measured.withColumn("base_failed", (n < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * n))
    measured = measured.withColumn("rule_failed", F.col("base_failed") | (100 * F.col("n_symbols") > max_symbol_pct * n))
    measured = measured.checkpoint()  # a few numbers a document, read twice below
    return measured.join(host_rates(measured, host), host).withColumn(
        "kept", ~F.col("rule_failed") & (F.col("host_rate") <= max_host_rate))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Each host's share of failing documents, shrunk by a beta prior.

    The prior's mean is the mean rate of hosts and its strength follows from how far the rates differ
    beyond chance (method of moments); hosts that do not differ get a prior as strong as 1000 documents.
    """
    hosts = measured.groupBy(host).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rule_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("n")).alias("per_doc"))
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.col("variance") - chance * F.col("per_doc")
    strength = F.when(beyond > chance / 1001, F.greatest(chance / beyond - 1, F.lit(0.0))).otherwise(1000.0)
    prior = spread.select("mean", strength.alias("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select(  # the prior is one row
        host, ((F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("host_rate"))


def run_host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdicts for all documents, with their source as host."""
    judged = apply_host_rules(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rate")
