"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import persisted, rewritten, small_side

SPACE = r"[\x20\x09-\x0D]"
LEAST_WORDS = 50
# Shares are compared in steps of a thousandth.
STEPS = 1000
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
GOOD_PER_BAD = 10

# Shares that run high in text that is no prose; every one is a rule of its own.
RULES: dict[str, Callable[[], Column]] = {
    "symbols_per_word": lambda: F.try_divide("n_symbols", "n_words"),
    "upper_case": lambda: F.try_divide("n_upper", "word_chars"),
    "repeated_words": lambda: F.try_divide("n_repeat_words", "n_words"),
    "repeated_lines": lambda: F.try_divide("n_dup_lines", "n_lines"),
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more; linear but for one sort.

    Windows are compared by 64-bit hashes. Among sorted (hash, place) pairs a
    repeated window has a neighbour with its hash; overlapping windows count
    their words once.
    """
    windows = F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"),
                     F.slice(words, 3, F.size(words)).alias("c")),
        lambda w: F.xxhash64(w["a"], w["b"], w["c"]))
    windows = F.slice(windows, 1, F.size(words) - 2)

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _bound(pairs, lambda p: F.filter(p, lambda x, i: F.coalesce(
            (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"]),
            x["h"] == F.get(p, i - 1)["h"], x["h"] == F.get(p, i + 1)["h"], F.lit(False))))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        return _bound(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    counted = _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > 3, counted).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Counts over one whole text as a struct; NULL text has no words.

    n_words, word_chars (code points in words), n_symbols, n_upper, n_lines
    (lines with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    of_lines = _bound(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        of_words.alias("w"), of_lines.alias("l"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_upper"))


def _flat(measured: DataFrame, statistics: str) -> DataFrame:
    names = {"n_words": "w.n_words", "n_repeat_words": "w.n_repeat_words", "n_lines": "l.n_lines",
             "n_dup_lines": "l.n_dup_lines", "word_chars": "word_chars", "n_symbols": "n_symbols",
             "n_upper": "n_upper"}
    return measured.select("*", *[F.col(f"{statistics}.{path}").alias(name) for name, path in names.items()]) \
                   .drop(statistics)


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _steps(rule: str) -> Column:
    return F.coalesce(F.floor(RULES[rule]() * STEPS), F.lit(0)).cast("long")


def _tail_is_small(rejected: Column, good: Column, limit: float, tests: Column) -> Column:
    """Whether a false-rejection rate above ``limit`` is refuted by the exact binomial test.

    Sums P(X <= rejected) for X of Binomial(good, limit) in logarithms, each term
    from the one before, and compares it with the error left to one test.
    """
    odds = math.log(limit / (1 - limit))
    first = good * F.lit(math.log1p(-limit))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((good - i + 1) / i) + F.lit(odds)
        top = F.greatest(term, done["sum"])
        return F.struct(term.alias("term"),
                        (top + F.log(F.exp(term - top) + F.exp(done["sum"] - top))).alias("sum"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(terms, F.struct(first.alias("term"), first.alias("sum")), add, lambda done: done["sum"])
    # Beyond the mean the tail is over a third; the sum is not needed there.
    return (rejected <= good * limit) & (tail <= F.log(F.lit(1 - CONFIDENCE) / tests))


def _chosen_cutoffs(labelled: DataFrame, limit: float) -> DataFrame:
    """Per stratum, the cutoffs that part bad documents from good ones best, as an array with the best rule first."""
    values = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("value")) for rule in RULES]))
    counts = labelled.select("stratum", "quality", values).groupBy("stratum", "rule", "value").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    group = Window.partitionBy("stratum", "rule")
    from_top = group.orderBy(F.desc("value"))
    tried = counts.select(
        "stratum", "rule", "value", F.sum("good").over(group).alias("all_good"),
        F.sum("good").over(from_top).alias("good"), F.sum("bad").over(from_top).alias("bad"))
    gain = F.col("bad") - GOOD_PER_BAD * F.col("good")
    best = (tried.filter((gain > 0) & (F.col("good") <= F.col("all_good") * (limit / len(RULES))))
            .groupBy("stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "value")).alias("best")))
    return best.groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("best.gain")).alias("loss"), "rule", F.col("best.value").alias("cutoff")))).alias("chosen"))


def certified_cutoffs(labelled: DataFrame, limit: float = MAX_FALSE_REJECTION) -> DataFrame:
    """One row per stratum with the cutoff of each rule, in thousandths; NULL: the rule rejects nothing.

    ``labelled`` has doc_id, stratum, quality (1 good, 0 bad) and the statistics of
    documents that pass the fixed rules; repeated rows count once. One half of the documents
    chooses a cutoff for every rule, or none if good documents would go for too
    few bad ones. The other half, held out from this choice, certifies the rules together:
    the best one alone, the best two, and so on, as long as the exact binomial test refutes
    that these reject more than ``limit`` of good documents. Each set
    of rules holds the one before, so this order needs no correction; the error is shared
    among the strata. So in every stratum all rules together reject at
    most ``limit`` of good documents, with 95% confidence.
    """
    rows = persisted(labelled.select("doc_id", "stratum", "quality", *[_steps(rule).alias(rule) for rule in RULES])
                     .distinct().withColumn("chooses", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0))
    chosen = _chosen_cutoffs(rows.filter("chooses"), limit).withColumnRenamed("stratum", "of_stratum")
    strata = rows.select("stratum").distinct().agg(F.count("*").alias("tests"))
    value = F.create_map(*[x for rule in RULES for x in (F.lit(rule), F.col(rule))])
    rejecting = F.transform("chosen", lambda x: value[x["rule"]] >= x["cutoff"])
    held_out = rows.filter("NOT chooses AND quality = 1")
    tried = (held_out.join(small_side(chosen), held_out["stratum"].eqNullSafe(chosen["of_stratum"]))
             .select("stratum", "chosen", F.array_position(rejecting, True).alias("place"))
             .groupBy("stratum", "chosen").agg(F.count("*").alias("good"), *[
                 F.count_if(F.col("place").between(1, n)).alias(f"rejected_{n}") for n in range(1, len(RULES) + 1)])
             .crossJoin(F.broadcast(strata)))  # one row
    standing = F.greatest(F.lit(0), *[
        F.when(_tail_is_small(F.col(f"rejected_{n}"), F.col("good"), limit, F.col("tests")), n)
        for n in range(1, len(RULES) + 1)])
    stands = tried.select("stratum", F.slice("chosen", F.lit(1), standing).alias("chosen"))

    def cutoff(rule: str) -> Column:
        return F.get(F.filter("chosen", lambda x: x["rule"] == rule), F.lit(0))["cutoff"]

    return stands.select("stratum", *[cutoff(rule).alias(f"{rule}_cutoff") for rule in RULES])


def _verdict(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``kept``; ``measured`` has stratum and the statistics."""
    found = cutoffs.withColumnRenamed("stratum", "cutoff_stratum")
    joined = measured.join(small_side(found), measured["stratum"].eqNullSafe(found["cutoff_stratum"]), "left")
    rejected = [F.coalesce(_steps(rule) >= F.col(f"{rule}_cutoff"), F.lit(False)) for rule in RULES]
    return joined.withColumn("kept", ~F.greatest(base_failed(), *rejected)) \
                 .drop("cutoff_stratum", *[f"{rule}_cutoff" for rule in RULES])


def _labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    return measured.filter(~base_failed()).join(
        labels.select(F.col("doc_id"), "quality").filter("quality IN (0, 1)"), "doc_id")


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Statistics of every document and whether it is kept: doc_id, the counts, base_failed, kept.

    A document goes if it is too short, mostly repeated, or past a certified
    cutoff of its stratum (see :func:`certified_cutoffs`). With few or no labels
    nothing is certified and only the fixed rules act. NULL and empty texts have
    no words and go; a NULL stratum is a stratum; repeated rows are kept.
    """
    measured = persisted(_flat(docs.select("doc_id", F.col(stratum).alias("stratum"),
                                           text_statistics(F.col("text")).alias("s")), "s"))
    cutoffs = persisted(certified_cutoffs(_labelled(measured, labels)))
    return _verdict(measured, cutoffs).withColumn("base_failed", base_failed()).drop("stratum")


def accepted_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that :func:`quality_verdicts` keeps, with their columns unchanged.

    Every text is measured once: documents are written with their statistics, and read again
    when the cutoffs are known. Texts are not shuffled.
    """
    measured = rewritten(_flat(docs.select(
        F.struct("*").alias("document"), "doc_id", F.col(stratum).alias("stratum"),
        text_statistics(F.col("text")).alias("s")), "s"))
    cutoffs = persisted(certified_cutoffs(_labelled(measured, labels)))
    return _verdict(measured, cutoffs).filter("kept").select("document.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/labels.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept")
