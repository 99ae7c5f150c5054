"""Drop lines that recur across documents, as they stand or by their template."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import joined_by_key, persisted, small_side

# The fixed depth of the template tree: number of tokens, then the leading tokens.
LEADING_TOKENS = 3
LEAST_TOKENS = 4
# Shorter lines recur by chance in a few documents; so many must hold one before it goes.
SHORT_LINE_DOCUMENTS = 7
# Longer lines may vary in so many tokens in a row after the leading ones, and in no more than a quarter of them.
LEAST_VARIABLE, OPEN_TOKENS = 11, 3
LEAST_LINES = 3


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _tokens(line: Column) -> Column:
    return F.split(F.trim(line), r"[\x20\x09-\x0D]+")


def _with_fields(line: Column, tokens: Column) -> Column:
    """The tokens with variable fields, those with a digit, as '*'."""
    field = F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), "*").otherwise(t))
    return F.when(line.rlike("[0-9]"), field).otherwise(tokens)


def _keys(line: Column) -> Column:
    """Hashes of a line: wording, form and halves.

    The form is the wording with its variable fields open. Lines of which most
    tokens are fields have none: their numbers are their content. Longer lines
    have a key for each half left open, in steps of a quarter, so lines that
    differ in a short stretch share one of the keys. Short lines have a wording
    only, and those without a letter or digit, which structure a text, no keys.
    """

    def keys(both: Column) -> Column:
        own, form = both["own"], both["form"]
        n = F.size(own)
        rest = n - LEADING_TOKENS
        edges = [LEADING_TOKENS + F.floor(rest * i / 4).cast("int") for i in range(5)]
        quarters = [F.xxhash64(F.slice(form, a + 1, b - a)) for a, b in zip(edges, edges[1:])]
        halves = [F.xxhash64(n, F.slice(form, 1, LEADING_TOKENS), F.lit(i), *quarters[:i], *quarters[i + 2:])
                  for i in range(3)]
        worded = ~line.rlike("[0-9]") | (2 * F.size(F.filter(form, lambda t: t != "*")) >= n)
        long = n >= LEAST_TOKENS
        return F.when(long | line.rlike(r"[\p{L}\p{N}]"), F.struct(
            F.xxhash64(n, own).alias("wording"), F.when(long & worded, F.xxhash64(n, form)).alias("form"),
            F.when(worded & (n >= LEAST_VARIABLE), F.array(*halves)).alias("halves"), (~long).alias("short")))

    return _once(_once(_tokens(line), lambda own: F.struct(own.alias("own"), _with_fields(line, own).alias("form"))), keys)


def _open_stretches(form: Column) -> Column:
    """Hashes of a form for every place of the open stretch."""
    n = F.size(form)
    width = F.least(F.lit(OPEN_TOKENS), F.floor((n - LEADING_TOKENS) / 4).cast("int"))

    def without(start: Column, hashes: Column) -> Column:
        return F.aggregate(hashes, start, lambda a, b: a.bitwiseXOR(b))

    def places(hashes: Column) -> Column:
        return _once(without(F.lit(0).cast("long"), hashes), lambda whole: F.transform(
            F.sequence(F.lit(LEADING_TOKENS + 1), n - width + 1),
            lambda i: F.xxhash64(n, i, without(whole, F.slice(hashes, i, width)))))

    return _once(F.transform(form, lambda t, i: F.xxhash64(i, t)), places)


def _recurring(rows: DataFrame, key: str) -> DataFrame:
    """Keys that three lines or more share, in more than one document, with the first document."""
    return (rows.groupBy(key).agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
                                  F.count("*").alias("kinds"))
            .filter((F.col("n") >= LEAST_LINES) & (F.col("first") < F.col("last"))))


def _varied_forms(docs: DataFrame, forms: DataFrame) -> DataFrame:
    """Forms that recur but for a short stretch: form, first."""
    halves = forms.select("form", F.explode("halves").alias("half"), "n", "first", "last")
    shared = _recurring(halves, "half").filter("kinds > 1").select("half")
    alike = persisted(halves.join(shared, "half").select("form", "n", "first", "last").distinct())
    # The words are read again, from one document for each form.
    holders = small_side(alike.select(F.col("first").alias("holder")).distinct())
    lines = (docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
             .select(F.explode(F.split("text", "\n")).alias("words"))
             .select("words", _keys(F.col("words"))["form"].alias("form")))
    worded = lines.join(small_side(alike), "form").dropDuplicates(["form"])
    open_ones = persisted(worded.select("form", "n", "first", "last", F.explode(_once(
        _with_fields(F.col("words"), _tokens(F.col("words"))), _open_stretches)).alias("template")))
    recurring = _recurring(open_ones, "template").filter("kinds > 1").select("template", "first")
    return open_ones.select("form", "template").join(recurring, "template").select("form", "first")


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Places of lines to drop: doc_id, text_hash, dropped (sorted line numbers from 0).

    A line of four tokens or more recurs if another document has it as well, a
    shorter one if seven documents have it. Three lines of four tokens or more,
    in more than one document, also recur if they are equal but for their
    variable fields, or but for these and up to three tokens in a row.
    The document with the least id keeps its lines, all others lose theirs; so
    all that is lost altogether is what stood in the variable places.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n")).alias("line", "words"))
    # Written before its parts are read, so the keys of a line are computed once.
    keyed = persisted(lines.select("doc_id", "text_hash", "line", _keys(F.col("words")).alias("keys")))
    every = keyed.filter("keys IS NOT NULL").select("doc_id", "text_hash", "line", "keys.*")
    short = every.filter("short").groupBy("wording").agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"), F.count("*").alias("n"))
    places = every.filter("NOT short")
    wordings = persisted(places.groupBy("wording", "form", "halves").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    forms = persisted(wordings.filter("form IS NOT NULL").groupBy("form", "halves").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    by_form = _recurring(forms, "form").select("form", "first").union(_varied_forms(docs, forms))
    recurring = (wordings.filter("first < last").select("wording", "first", "n")
                 .union(wordings.select("wording", "form", "n").join(by_form, "form").select("wording", "first", "n"))
                 .groupBy("wording").agg(F.min("first").alias("first"), F.max("n").alias("n"))
                 .union(short.filter(F.col("documents") >= SHORT_LINE_DOCUMENTS).select("wording", "first", "n")))
    return (joined_by_key(every.select("doc_id", "text_hash", "line", "wording"), recurring, "wording")
            .filter(F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("dropped")))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the recurring lines cut from its text, other columns unchanged.

    See :func:`recurring_lines`. What is left is joined as it stood. A document
    that loses all lines has an empty text; NULL and empty texts stay as they
    are; repeated rows are treated alike. A column n_chars, if there is one, is
    not adjusted.
    """
    places = recurring_lines(docs).select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "dropped")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_doc"),
                       F.xxhash64("text").alias("row_text"))
    joined = rows.join(places, F.col("row_doc").eqNullSafe(F.col("of_doc")) & (F.col("row_text") == F.col("of_text")), "left")
    lines = F.split("document.text", "\n")

    def rest(line: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda i: i + 1))
        ends = F.concat("dropped", F.array(F.size(line)))
        return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(line, a + 1, b - a)))

    text = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(
        F.array_join(F.get(F.transform(F.array(lines), rest), F.lit(0)), "\n"))
    return joined.select(*[(text if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return without_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet"))
