"""Secret scans that look at every distinct text once per version of a rule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob string, kind string, version int, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


# Assignments of credentials, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)


def _spans(text: Column, rule: Rule) -> Column:
    """Spans (code points, end exclusive) of a rule's matches, from the text between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        value = pair["match"] if rule.group == 0 else F.regexp_extract(pair["match"], rule.pattern, rule.group)
        found = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(value) >= rule.least, F.concat(done["spans"], found))
                        .otherwise(done["spans"]).alias("spans"))

    # The last gap has no match after it; arrays_zip pairs it with NULL.
    pairs = F.slice(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), 1, F.size(matches))
    spans = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the pairs of text and rule version that ``ledger`` lacks.

    ``versions`` has one row per path and historical version (doc_id, text); a
    text's address is its SHA-256. Each unseen text is read from one row that
    holds it, however many paths share it. Returns blob, kind, version, spans;
    texts without findings are listed too, so that they are not read again.
    Append the result to the ledger to make the next scan incremental.
    """
    blobs = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
                    .withColumn("blob", F.sha2("text", 256))
    unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    due = {rule: F.lit(True) for rule in rules}
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        unseen = unseen.join(seen, "blob", "left")
        due = {rule: ~F.coalesce(F.array_contains("seen", f"{rule.kind}:{rule.version}"), F.lit(False))
               for rule in rules}
        unseen = unseen.filter(F.exists(F.array(*due.values()), lambda x: x))
    else:
        unseen = unseen.withColumn("seen", F.lit(None).cast("array<string>"))
    # Ids are spread evenly, unlike addresses, so a text with many copies is no hot key here.
    texts = blobs.select("doc_id", "blob", "text").join(
        unseen.withColumnRenamed("blob", "address"),
        F.col("blob").eqNullSafe(F.col("address")) & blobs["doc_id"].eqNullSafe(unseen["doc_id"])) \
        .select("blob", "text", "seen")
    found = F.array(*[F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                               F.when(due[rule], _spans(F.col("text"), rule)).alias("spans")) for rule in rules])
    return (texts.select("blob", F.inline(found)).filter("spans IS NOT NULL")
            .dropDuplicates(["blob", "kind", "version"]))


def secrets_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of the current rules joined back to every row of ``versions``: doc_id, spans.

    ``spans`` holds kind, start and end by start, then in the order of the
    rules. Rows without secrets, NULL texts included, have an empty array;
    repeated rows are kept, and ledger rows that stand twice count once.
    """
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (f"{rule.kind}:{rule.version}", i)])
    current = (ledger.withColumn("rank", order[F.concat_ws(":", "kind", "version")])
               .filter(F.col("rank").isNotNull() & (F.size("spans") > 0)))
    per_blob = current.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_set(F.transform(
        "spans", lambda s: F.struct(s["start"], F.col("rank"), s["end"], F.col("kind")))))).alias("found"))
    paths = versions.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return paths.join(per_blob, "blob", "left").select("doc_id", F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def updated_ledger(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger kept in ``folder``, after a scan of what it lacks.

    The folder is made on first use. Findings are only ever appended, and each
    row stands for itself, so a scan that was stopped half-way is taken up by the next one.
    Let one scan at a time write to a ledger.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(folder)
    scan(versions, spark.read.schema(LEDGER).parquet(folder), rules).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; texts that the warehouse's ledger knows are not scanned again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    found = secrets_by_path(docs, updated_ledger(docs, f"{warehouse}/secret_ledger"))
    listed = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, other)) for other in (rule.kind for rule in RULES)]
    counts = [(F.size(kinds) - rest).cast("long").alias(f"n_{rule.kind}") for rule, rest in zip(RULES, counts)]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
