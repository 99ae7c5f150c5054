"""Aligning the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import persisted, rewritten
from marketlens.llm.words import groups_of_size

CHARS_AT_ONCE = 2_000_000
CACHED_CHUNKS = 400_000
CHUNKS_IN_ROW = 1000
# Id pairs sent to every executor, at about 50 bytes each; rarer pairs are looked up by a shuffled join.
LOOKUP_PAIRS = 500_000
# A chunk is white space and what follows it, up to the next space or line feed after a visible character.
CHUNK = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
# The same, and faster, for texts in which no other white space stands before a space or line feed.
PLAIN_CHUNK, OTHER_SPACE = re.compile(r"[ \n]+[^ \n]*"), re.compile(r"[^\S \n][ \n]")
# How the byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = ("doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All items end to end, and how many each list has."""
    count = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, count.sum()), count


def _chunks(text: str | None) -> list[str]:
    if not text:
        return []
    return (CHUNK if OTHER_SPACE.search(text) else PLAIN_CHUNK).findall(" " + text)


def _tokens(ids: np.ndarray, sizes: np.ndarray, chunk: np.ndarray) -> pd.DataFrame:
    """One row per token: its first and end byte within all chunks together, its chunk and id."""
    end = np.cumsum(sizes)
    return pd.DataFrame({"start": end - sizes, "chunk": chunk, "id": ids, "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs (id_a, id_b) of tokens that share a byte, by chunk.

    The start of each token lies in one token of the other side. Looking it up
    from both sides finds every overlap; equal starts are found twice and kept once.
    """
    from_a = pd.merge_asof(a, b, on="start", by="chunk", suffixes=("_a", "_b"))
    from_b = pd.merge_asof(b, a.assign(first=a["start"]), on="start", by="chunk", suffixes=("_b", "_a"))
    columns = ["chunk", "id_a", "id_b"]
    return pd.concat([from_a[columns], from_b.loc[from_b["first"] < from_b["start"], columns]]).sort_values(
        "chunk", kind="stable")


def _marked_groups(a: pd.DataFrame, b: pd.DataFrame, names: list[str]) -> tuple[list[str], np.ndarray]:
    """Every token's id with the mark before it, in printed order, and which tokens of ``a`` end a group."""
    cut_a, cut_b = (np.isin(x["end"].to_numpy(), y["end"].to_numpy(), assume_unique=True) for x, y in ((a, b), (b, a)))
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    shown = np.empty(len(a) + len(b), np.int64)
    n = len(names) // 3
    for own, other, side, mark, tokens in ((group_a, group_b, "left", 0, a), (group_b, group_a, "right", 2, b)):
        first = np.diff(own, prepend=-1) != 0
        shown[np.arange(len(own)) + np.searchsorted(other, own, side)] = tokens["id"] + n * np.where(first, mark, 1)
    return [names[i] for i in shown.tolist()], cut_a


def _rows(chunks: list[str]) -> Iterator[str]:
    """The chunks joined to few long rows, none with white space inside that ended a chunk."""
    start = 0
    for i, chunk in enumerate(chunks, 1):
        if chunk[-1].isspace() or i == len(chunks) or i - start == CHUNKS_IN_ROW:
            yield "".join(chunks[start:i])
            start = i


class ChunkAligner:
    """Aligned tokens of both tokenizers for chunks of text, each aligned once.

    Neither tokenizer has tokens that reach over the start of a chunk, so the
    alignment of a text is that of its chunks, one after the other. The piece tokenizer's vocabulary is
    checked for this. Chunks are forgotten when there are too many.
    """

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level, "rb") as file:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.byte_level = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.bytes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.pieces = SentencePieceProcessor(model_file=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search("[^▁]▁|\n", name) for name in names):
            raise ValueError(f"{pieces} has pieces that reach over the start of a word")
        self.text_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.bytes_b = np.array([len(text) for text in self.text_b])
        self.names = [f"{mark}{i}" for mark in ";,|" for i in range(max(len(self.bytes_a), len(names)))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.altered: set[int] = set()
        self.groups: list[str] = []
        # Per chunk: tokens of both sides, groups and links; then all id pairs end to end.
        self.figures = np.zeros((0, 4), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        texts = [chunk.encode() for chunk in chunks]
        ends = np.cumsum([len(text) for text in texts])
        # Visible ends keep chunks apart in a row; the last chunk of a text may end in white space.
        ids_a = [i for row in _rows(chunks) for i in self.byte_level.encode_ordinary(row)]
        ids_a = np.array(ids_a, np.int64)
        n_a = np.diff(np.searchsorted(np.cumsum(self.bytes_a[ids_a]), ends, "right"), prepend=0)
        # The tokenizer puts a space first; a line feed after it stays a token of its own.
        of_b = [ids[2:] for ids in self.pieces.encode(["\n" + chunk for chunk in chunks], num_threads=1)]
        ids_b, n_b = _flat(of_b)
        numbers = np.arange(len(chunks))
        a = _tokens(ids_a, self.bytes_a[ids_a], np.repeat(numbers, n_a))
        b = _tokens(ids_b, self.bytes_b[ids_b], np.repeat(numbers, n_b))
        altered = []
        if b"".join(map(self.text_b.__getitem__, ids_b.tolist())) != b"".join(texts):
            altered = [i for i, ids in enumerate(of_b) if b"".join([self.text_b[j] for j in ids]) != texts[i]]
        if altered:  # these texts will have no tokens; align the rest
            self.altered.update(len(self.known) + i for i in altered)
            a, b = a[~a["chunk"].isin(altered)], b[~b["chunk"].isin(altered)]
            a, b = (_tokens(side["id"].to_numpy(), (side["end"] - side["start"]).to_numpy(), side["chunk"].to_numpy())
                    for side in (a, b))
        shown, cut = _marked_groups(a, b, self.names)
        links = overlaps(a, b)
        n_a, n_b, n_links = (np.bincount(side["chunk"], minlength=len(chunks)) for side in (a, b, links))
        n_groups = np.bincount(a["chunk"][cut], minlength=len(chunks))
        ends = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(shown[start:end]) for start, end in zip([0, *ends], ends)]
        self.figures = np.concatenate((self.figures, np.column_stack((n_a, n_b, n_groups, n_links))))
        self.pairs = np.concatenate((self.pairs, links["id_a"].to_numpy(np.int64) * len(self.text_b) + links["id_b"].to_numpy(np.int64)))
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """The columns of ``aligned_tokens`` but doc_id."""
        if len(self.known) > CACHED_CHUNKS:
            self._forget()
        split = [_chunks(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(sorted(new))
        found = [list(map(self.known.__getitem__, chunks)) for chunks in split]
        if self.altered:
            found = [[] if self.altered.intersection(own) else own for own in found]
        chunks, per_text = _flat(found)
        text = np.repeat(np.arange(len(texts)), per_text)
        figures = np.zeros((len(texts), 4), np.int64)
        for column in range(4):
            figures[:, column] = np.bincount(text, self.figures[chunks, column], len(texts))
        count = self.figures[chunks, 3]
        first = (np.cumsum(self.figures[:, 3]) - self.figures[:, 3])[chunks]
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        n_pairs = len(self.bytes_a) * len(self.text_b)
        keys = np.sort(np.repeat(text, count) * n_pairs + self.pairs[at])
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(new, append=len(keys)).astype(np.int32)
        keys = keys[new]
        parts = np.searchsorted(keys, np.arange(1, len(texts)) * n_pairs)
        a, b = np.divmod(keys % n_pairs, len(self.text_b))
        return pd.DataFrame({
            "n_a": figures[:, 0], "n_b": figures[:, 1], "n_groups": figures[:, 2], "n_links": figures[:, 3],
            "groups": ["".join([self.groups[i] for i in own])[1:] for own in found],
            "pairs": np.split(a << 32 | b, parts), "times": np.split(times, parts)})


@lru_cache(maxsize=1)
def chunk_aligner(byte_level: str, pieces: str) -> ChunkAligner:
    """One aligner per Python worker, so that chunks stay known from task to task."""
    return ChunkAligner(byte_level, pieces)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The tokens of each text by two tokenizers, aligned by their bytes.

    ``byte_level`` (a; ranks of byte sequences) and ``pieces`` (b) are paths of
    tokenizer files that every executor can read; both encode a space and the
    text. Places where tokens of both sides end cut them into groups. Returns
    per row of ``docs``: doc_id; n_a and n_b (tokens), n_groups; n_links (pairs
    of tokens that share a byte); groups, as ``a1,a2|b1;a3|b2,b3`` in ids; and
    the id pairs (a << 32 | b) linked in the text, with how often each is.
    Texts that are NULL, empty or altered by a tokenizer have no tokens.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = chunk_aligner(byte_level, pieces)
        for batch in batches:
            for part in groups_of_size(batch["text"].str.len().fillna(0).to_numpy(np.int64), CHARS_AT_ONCE):
                rows = aligner.align(batch["text"].iloc[part].tolist())
                rows.insert(0, "doc_id", batch["doc_id"].iloc[part].to_numpy())
                yield rows

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(align, ALIGNED.format(id=id_type))


def _frequent_from(counts: DataFrame) -> int:
    """The least power of two that at most LOOKUP_PAIRS pairs reach in number of links."""
    sizes = counts.groupBy(F.floor(F.log2("links")).cast("int").alias("power")).count().collect()  # 64 rows at most
    power, total = 64, 0
    for row in sorted(sizes, reverse=True):
        total += row["count"]
        if total > LOOKUP_PAIRS:
            break
        power = row["power"]
    return 2 ** min(power, 62)


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum to stored rows of ``aligned_tokens``.

    The count of an id pair is the number of links that hold it in all rows.
    n_best counts a row's links whose count is the highest of their b id,
    count_sum adds the counts up over the row's links.
    """
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnsRenamed({"pairs": "pair"})
    counts = links.groupBy("pair").agg(F.sum("times").alias("links")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = persisted(counts)
    # One row per id of a vocabulary.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("links").alias("highest")))
    scores = persisted(counts.join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).alias("best")))
    frequent = F.col("links") >= _frequent_from(scores)

    def per_row(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("times") * F.col("links")).alias("count_sum"))

    looked_up = links.join(F.broadcast(scores.filter(frequent)), "pair", "left")
    sums = per_row(looked_up.filter("links IS NOT NULL"))
    rare = scores.filter(~frequent)
    if not rare.isEmpty():
        others = looked_up.filter("links IS NULL").select("row", "pair", "times").join(rare, "pair")
        sums = sums.union(per_row(others)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment figures of every document, with a digest of its groups; needs TOKENIZER_DIR."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                             f"{tokenizers}/byte_bpe_50k.tiktoken", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = rewritten(aligned.withColumn("groups_sha256", digest).drop("groups").withColumn(
        "row", F.monotonically_increasing_id()))
    return with_pair_counts(stored).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
