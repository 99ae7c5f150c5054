"""Mix sources to target weights with hash thresholds instead of sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import persisted, small_side

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Hashes have 63 bits; each of the levels resolves 12 of them.
HASH_BITS, LEVEL_BITS, LEVELS = 63, 12, 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give, from one row per source (source, source_size).

    Sources in code-point order (NULL last) take the weights in turn and share
    the sum of all sizes. A source gives at most ``max_repeats`` times its own
    size; what it cannot give is shared again among the others by weight. The
    final share per unit of weight is found directly: with sources ordered by
    cap per weight, the first k are capped exactly if the rest, by weight,
    stay below their caps.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)) \
                    .withColumn("cap", F.col("source_size") * F.lit(max_repeats))
    # One row per source from here on, hence windows without keys.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = (by_cap.rowsBetween(Window.unboundedPreceding, -1),
                    by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    shares = weighted.withColumn("share", share) \
                     .withColumn("uncapped", F.col("share") * F.col("weight") <= F.col("cap"))
    level = F.min(F.when(F.col("uncapped"), F.struct(F.col("cap") / F.col("weight"), "share"))).over(everything)
    return shares.select("source", "source_size", F.least(
        F.col("cap").cast("double"),
        F.coalesce(level["share"] * F.col("weight"), F.col("cap").cast("double"))).alias("target"))


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often every document is taken and the hash below which once more.

    The part of the budget beyond whole repeats is met by documents whose hash
    lies under a threshold. Sums by hash bucket show the bucket in which the
    budget runs out; only that bucket is summed again in finer buckets. After
    the last level the remaining bucket is taken if that comes nearer to the
    budget.
    """
    repeats = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    found = targets.withColumns({
        "repeats": repeats, "budget": F.col("target") - repeats * F.col("source_size"),
        "low": F.lit(0).cast("long"), "below": F.lit(0).cast("long"), "last": F.lit(0).cast("long")})
    running = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        width = 1 << (HASH_BITS - LEVEL_BITS * level)
        upper = F.col("low") + F.lit((width << LEVEL_BITS) - 1)
        edges = found.withColumnRenamed("source", "edge_source")
        inside = sized.join(edges, sized["source"].eqNullSafe(edges["edge_source"])
                            & F.col("hash").between(F.col("low"), upper))
        sums = (inside.groupBy("source", "low", "below", "budget",
                               F.floor((F.col("hash") - F.col("low")) / F.lit(width)).alias("bucket"))
                .agg(F.sum("size").alias("words"))
                .withColumn("before", F.sum("words").over(running) - F.col("words")))
        # The first bucket that passes the budget; the sums before it are settled.
        edge = (sums.filter(F.col("below") + F.col("before") + F.col("words") > F.col("budget"))
                .groupBy("source").agg(F.min(F.struct(
                    "bucket", (F.col("low") + F.col("bucket") * F.lit(width)).alias("low"),
                    (F.col("below") + F.col("before")).alias("below"),
                    F.col("words").alias("last"))).alias("edge")))
        kept = found.drop("low", "below", "last")
        found = persisted(kept.join(edge, _same_source(kept, edge), "left").select(
            kept["*"], F.coalesce("edge.low", F.lit(0)).alias("low"),
            F.coalesce("edge.below", F.lit(0)).alias("below"),
            F.coalesce("edge.last", F.lit(0)).alias("last")))
    nearer = F.abs(F.col("below") + F.col("last") - F.col("budget")) < F.col("budget") - F.col("below")
    return found.select("source", "source_size", "target", "repeats",
                        (F.col("low") + F.when(nearer, F.lit(width)).otherwise(F.lit(0))).alias("threshold"))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _sized(docs: DataFrame) -> list[Column]:
    return [word_count(F.col("text")).alias("size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("hash")]


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
            max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many copies of each document a mix of the sources at their target words takes.

    Targets come from :func:`source_targets`; a document's size is its number of
    words. Whole repeats of a source take every document of it, the rest of its
    target those whose hash of id and text lies under the source's threshold, so
    a larger budget keeps what a smaller one took and reruns agree. No row is
    sorted; only sums per source and hash bucket are moved.

    Returns doc_id, size, source_size, target and copies (0 to ``max_repeats``).
    A NULL text has no words; documents without a source form one source, the
    last in order; repeated rows are taken alike; an empty table gives an empty
    result. Other columns of ``docs`` are not read.
    """
    sized = persisted(docs.select("doc_id", "source", *_sized(docs)))
    return _with_copies(sized, _source_thresholds(sized, weights, max_repeats), max_repeats).select(
        "doc_id", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix of :func:`mixture`, each as often as it is taken, columns unchanged."""
    sized = persisted(docs.select("source", *_sized(docs)))
    thresholds = _source_thresholds(sized, weights, max_repeats)
    packed = docs.select(F.struct("*").alias("document"), "source", *_sized(docs))
    taken = _with_copies(packed, thresholds, max_repeats).filter("copies > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def _source_thresholds(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return small_side(_thresholds(sized, persisted(source_targets(sizes, weights, max_repeats))))


def _with_copies(sized: DataFrame, thresholds: DataFrame, max_repeats: int) -> DataFrame:
    edges = thresholds.withColumnRenamed("source", "edge_source")
    return sized.join(edges, sized["source"].eqNullSafe(edges["edge_source"])).withColumn(
        "copies", F.least(F.col("repeats") + (F.col("hash") < F.col("threshold")).cast("int"),
                          F.lit(max_repeats)).cast("int"))


def run_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mix = mixture(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies")
