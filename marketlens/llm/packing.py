"""Best-fit packing planned on a histogram of lengths instead of documents."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import persisted, rewritten

CONTEXT = 4096
END_OF_TEXT = 1
# With their ids about 70 MB in each Python worker.
CACHED_WORDS = 400_000
WORDS_IN_ROW = 500
# Texts are split into words so many at a time; their words take ten times that.
BYTES_AT_ONCE = 2_000_000
SPECIAL = b"<|"
# A stop or comma between a Latin letter and white space; after anything else it may belong to a run of marks.
# The mark comes first in the pattern, since it is rarer than letters and found faster.
LONE_MARK = re.compile(rb"[.,](?=[ \n])(?:(?<=[a-z].)|(?<=\xc3[\xa0-\xb6\xb8-\xbf].))")
RANK_GROUPS = 256
ID_BYTES = 4


class WordEncoder:
    """Token ids (little-endian 32-bit) of words between ASCII white space, encoded once each.

    Exact for tokenizers that ignore case, drop white space and keep runs of
    letters and runs of marks apart, as the word-level ones do. Words of ASCII
    letters need no other step than the model's, those of any letters are encoded
    in long rows, which is faster than one by one, and a full stop or comma after
    a letter is a word of its own. Words met after the cache has
    filled up are forgotten after each call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}

    def _encode_ascii(self, words: list[bytes]) -> None:
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            self.words[word] = array("I", [token.id for token in tokenize(word.lower().decode("ascii"))]).tobytes()

    def _encode_each(self, words: list[bytes]) -> None:
        texts = [word.decode("utf-8") for word in words]
        for word, ids in zip(words, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.words[word] = array("I", ids.ids).tobytes()

    def _encode_letters(self, words: list[bytes]) -> None:
        for at in range(0, len(words), WORDS_IN_ROW):
            row = words[at:at + WORDS_IN_ROW]
            encoded = self.tokenizer.encode(b" ".join(row).decode("utf-8"), add_special_tokens=False)
            ids, groups, start = array("I", encoded.ids), encoded.word_ids, 0
            for i, word in enumerate(row):
                end = start + 1
                while end < len(groups) and groups[end] == i:
                    end += 1
                self.words[word] = ids[start:end].tobytes()
                start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_words(text.encode("utf-8", "replace")) for text in texts]
        new = set().union(*split).difference(self.words)
        plain = [word for word in new if word.isalpha()]  # of bytes, only ASCII letters are
        others = new.difference(plain)
        letters = [word for word in others if _letters_only(word)]
        self._encode_ascii(plain)
        self._encode_letters(letters)
        self._encode_each(list(others.difference(letters)))
        encoded = [b"".join(map(self.words.__getitem__, words)) for words in split]
        if len(self.words) > CACHED_WORDS:
            for word in new:
                del self.words[word]
        return encoded


def _words(text: bytes) -> list[bytes]:
    if SPECIAL in text:  # special tokens are spelt in lower case; others must stay as they are
        return text.split()
    return LONE_MARK.sub(rb" \g<0>", text.lower()).split()


def _letters_only(word: bytes) -> bool:
    """Whether the tokenizer sees one run of letters, not all ASCII, also after lower-casing."""
    return not word.isascii() and word.decode("utf-8").lower().isalpha()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that words stay known from task to task."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, context: int = CONTEXT) -> DataFrame:
    """Pieces of at most ``context`` tokens: doc_id, piece, start, length, ids_crc32, ids.

    Every text (NULL: empty) is encoded whole and ends with the id 1; only
    longer documents are cut. ``tokenizer`` is the path of a tokenizer file that
    all executors can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        step = context * ID_BYTES
        for batch in batches:
            rows = max(1, batch.num_rows * BYTES_AT_ONCE // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                pieces, of_row, numbers = [], [], []
                for row, ids in enumerate(encoder.encode([text or "" for text in part["text"].to_pylist()])):
                    ids += END_OF_TEXT.to_bytes(ID_BYTES, "little")
                    own = [ids[start:start + step] for start in range(0, len(ids), step)]
                    pieces += own
                    of_row += [row] * len(own)
                    numbers += range(len(own))
                lengths = np.array([len(piece) // ID_BYTES for piece in pieces])
                ends = np.append(0, lengths.cumsum()).astype("int32")
                lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pieces), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(of_row)), pa.array(numbers, "int32"),
                     pa.array(np.array(numbers) * context), pa.array(lengths),
                     pa.array([zlib.crc32(piece) for piece in pieces], "int64"), lists],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, ids array<int>")


def plan_sequences(counts: dict[int, int], context: int = CONTEXT) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts of lengths.

    Open sequences with equal room form runs of consecutive numbers, so one step
    fills a whole run. Returns rows (length, first_rank, ranks, first_sequence,
    per_sequence, offset): pieces of a length with ranks from first_rank on go
    to sequences from first_sequence on, per_sequence to each, from offset on.
    The number of rows depends on the number of lengths, not of documents.
    """
    plan: list[tuple[int, ...]] = []
    rooms: list[int] = []  # sorted sizes of room that open sequences have
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del rooms[at]
            else:
                room, first = context, opened
                n = -(-left // (context // length))
                opened += n
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, full * each, first, each, context - room))
                leave(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n:
                if 0 < left < each:  # the last few pieces of this length share one sequence
                    plan.append((length, rank, left, first + full, left, context - room))
                    leave(room - left * length, first + full, 1)
                    full, left = full + 1, 0
                leave(room, first + full, n - full)
    return plan


def pack(pieces: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Give every piece a sequence and an offset in it; few sequences, none over ``context``.

    Only the histogram of lengths (at most ``context`` rows) reaches the driver.
    The plan made from it says which ranks of a length go where; pieces take
    their slots by joining on their rank within their length. Ranks are counted
    in groups of rows, so a length that most pieces share is not ranked in one
    task. Needs doc_id, piece and length; keeps all columns and adds sequence_id
    and offset. Repeated rows get slots of their own.
    """
    pieces = rewritten(pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS))))
    sizes = persisted(pieces.groupBy("length", "rank_group").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "rank_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    in_group = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("place", F.row_number().over(in_group) - 1)
              .join(starts, ["length", "rank_group"])
              .withColumn("rank", F.col("ranks_before") + F.col("place")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, context),
        "length long, first_rank long, ranks long, first_sequence long, per_sequence long, first_offset long")
    within = F.col("rank") - F.col("first_rank")
    slot = ranked.join(F.broadcast(plan), "length").filter((within >= 0) & (within < F.col("ranks")))
    return slot.select(*[c for c in pieces.columns if c != "rank_group"],
                       (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                       (F.col("first_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, context: int = CONTEXT) -> DataFrame:
    """Encode, cut and pack documents: doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset.

    A sequence is the ``ids`` of its pieces joined in the order of their offsets.

    NULL and empty texts are one piece with only the end id. Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    return pack(token_pieces(docs, tokenizer, context), context)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens, with checksums of the ids by the tokenizer in TOKENIZER_DIR."""
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.drop("ids"))
