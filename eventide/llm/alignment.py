"""Align the token ids of two tokenizers over a corpus.

Both tokenizers cut the same bytes into tokens. Two tokens are *linked* where their bytes overlap; the places where
tokens of both end divide a text into *groups*. How many documents link an id of one tokenizer with an id of the
other tells which ids stand for each other, for instance to start new embeddings from old ones.

Most links join tokens of equal bytes. Those are known beforehand, so they are counted in one vector as long as the
vocabulary. Only other pairs are counted by a shuffle, after each task has added up its own.

Texts are encoded word by word, each different word once per task, with its groups and links.

Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no tokens. Rows with the same
``doc_id`` are documents of their own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, text_slices, word_pieces
from eventide.session import new_run_dir

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Different pairs up to which every task looks their counts up itself; more are joined.
LOOKED_UP = 4_000_000
_CACHED_WORDS = 300_000
_COUNTED = 1_000_000
_DOCUMENT = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for
    themselves, the others for the characters from U+0100 on, in order."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenPair:
    """Both tokenizers, the bytes of their ids, and which ids have equal bytes."""

    def __init__(self, folder: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.a = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        alphabet = byte_level_alphabet()
        entries = self.a.get_vocab()
        bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            bytes_a[i] = bytes(alphabet[c] for c in entry) if all(c in alphabet for c in entry) else entry.encode()
        bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary())
        self.length_a, self.length_b = (pc.binary_length(x).to_numpy() for x in (self.bytes_a, self.bytes_b))
        ids = {}
        for i, raw in enumerate(bytes_b):
            if raw not in ids or self.b.is_byte(ids[raw]):
                ids[raw] = i
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = np.array([ids.get(raw, -1) for raw in bytes_a], np.int64)
        # The ids as text, each with each mark that may follow it.
        self.text_a, self.text_b = (pa.array([f"{i}{mark}" for i in range(len(x)) for mark in marks])
                                    for x, marks in ((bytes_a, ",|"), (bytes_b, ",;")))


_PAIRS: dict[str, TokenPair] = {}


def token_pair(folder: str) -> TokenPair:
    """The tokenizers of ``folder``, loaded once per process."""
    if folder not in _PAIRS:
        _PAIRS[folder] = TokenPair(folder)
    return _PAIRS[folder]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for ids in lists for i in ids), np.int64, size.sum()), size


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``first`` and are ``size`` long."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)


def align_words(pair: TokenPair, words: list[str]) -> dict[str, np.ndarray | pa.Array]:
    """For words that begin with a space: whether both tokenizers keep their bytes, their numbers of tokens and groups,
    their groups as text, and their links (``a * size of B + b``), ``n_links`` each."""
    a, n_a = _flat([e.ids for e in pair.a.encode_batch_fast(words, add_special_tokens=False)])
    # B puts a space before each text itself, but not before an empty one.
    space = [pair.b.piece_to_id("▁")]
    b, n_b = _flat([ids or space for ids in pair.b.encode([w[1:] for w in words], num_threads=1)])
    raw = [w.encode() for w in words]
    size = np.array([len(x) for x in raw], np.int64)

    def keeps(ids, n, entries, lengths):
        joined = b"".join(entries.take(pa.array(ids)).to_pylist())
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(n)])].tolist()
        return np.array([joined[x:y] == w for x, y, w in zip(ends, ends[1:], raw)], bool)

    good = keeps(a, n_a, pair.bytes_a, pair.length_a) & keeps(b, n_b, pair.bytes_b, pair.length_b)
    a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
    n_a, n_b, size = n_a * good, n_b * good, size * good
    word_ends = np.cumsum(size)
    ends_a, ends_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    ends = np.union1d(ends_a, ends_b)  # between two ends lies the overlap of exactly one pair
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    both = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)] if len(ends) else ends
    links = np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)
    groups = np.diff(np.searchsorted(both, word_ends, side="right"), prepend=0)

    # Texts of groups: the ids of A, then those of B, group by group.
    group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    marked = np.empty(len(a) + len(b), np.int64)
    marked[place_a] = 2 * a + np.isin(ends_a, both)
    marked[place_b] = 2 * b + np.isin(ends_b, both) + len(pair.text_a)
    parts = pa.concat_arrays([pair.text_a, pair.text_b]).take(pa.array(marked)).cast(pa.large_string())
    letters = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy())])
    text = pa.LargeStringArray.from_buffers(
        len(words), pa.py_buffer(letters[np.concatenate([[0], np.cumsum(n_a + n_b)])]), parts.buffers()[2] or pa.py_buffer(b""))
    return {"good": good, "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": links, "text": text,
            "codes": a[at_a] * len(pair.length_b) + b[at_b]}


class Aligner:
    """Aligns whole texts from remembered words."""

    def __init__(self, folder: str):
        self.pair = token_pair(folder)
        self.numbers: dict[str, int] = {}
        self.known: dict = align_words(self.pair, [])

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Columns of each text, and which text holds which codes (in a row)."""
        there = pc.fill_null(pc.not_equal(texts, ""), False)
        spaced = pc.if_else(there, pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""), "")
        words, n = word_pieces(spaced)
        coded = words.dictionary_encode()
        kinds = coded.dictionary.to_pylist()
        if len(self.numbers) > _CACHED_WORDS:
            self.numbers, self.known = {}, align_words(self.pair, [])
        new = [w for w in kinds if w not in self.numbers]
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            found = align_words(self.pair, new)
            self.known = {k: pa.concat_arrays([v, found[k]]) if k == "text" else np.concatenate([v, found[k]])
                          for k, v in self.known.items()}
        known = self.known
        word = np.array([self.numbers[w] for w in kinds], np.int64)[coded.indices.to_numpy()] if kinds else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(n)])
        good = np.diff(np.concatenate([[0], np.cumsum(known["good"][word])])[ends]) == n
        word, n = word[np.repeat(good, n)], n * good
        ends = np.concatenate([[0], np.cumsum(n)])
        columns = {c: np.diff(np.concatenate([[0], np.cumsum(known[c][word])])[ends]) for c in ("n_a", "n_b", "n_groups", "n_links")}
        parts = known["text"].take(pa.array(word))
        letters = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy())])[ends].tolist()
        raw = memoryview(parts.buffers()[2] or b"")
        columns["groups_sha256"] = [hashlib.sha256(raw[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(letters, letters[1:])]
        size = known["n_links"][word]
        first = (np.cumsum(known["n_links"]) - known["n_links"])[word]
        return columns, np.repeat(np.arange(len(texts)), columns["n_links"]), known["codes"][_spread(first, size)]


def _aligned(folder: str):
    """Each document's columns and its different links with their numbers."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, row = Aligner(folder), TaskContext.get().partitionId() << 33
        for rows in text_slices(batches):
            columns, owner, codes = aligner.align(rows["text"])
            kinds, times = np.unique(owner << 32 | codes, return_counts=True)
            ends = pa.array(np.searchsorted(kinds, np.arange(rows.num_rows + 1) << 32), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + rows.num_rows)), rows["doc_id"], *[pa.array(x) for x in columns.values()],
                 pa.ListArray.from_arrays(ends, pa.array(kinds & 0xFFFFFFFF)), pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                ["row", "doc_id", *columns, "codes", "times"])
            row += rows.num_rows
            pa.default_memory_pool().release_unused()
    return aligned


def _document_counts(same: np.ndarray, size_b: int):
    """How many documents hold each link. Links of equal bytes are added up in a vector over the whole task."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal = np.zeros(len(same), np.int64)
        codes, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found = batch["codes"].flatten().to_numpy()
            a = found // size_b
            is_equal = same[a] == found % size_b
            equal += np.bincount(a[is_equal], minlength=len(same))
            new, times = np.unique(found[~is_equal], return_counts=True)
            codes, inverse = np.unique(np.concatenate([codes, new]), return_inverse=True)
            n = np.bincount(inverse, np.concatenate([n, times]), len(codes)).astype(np.int64)
            if len(codes) > _COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])
                codes, n = codes[:0], n[:0]
        there = np.flatnonzero(equal)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([codes, there * size_b + same[there]])),
                                          pa.array(np.concatenate([n, equal[there]]))], ["code", "n"])
    return counts


def _sums(codes: np.ndarray, n: np.ndarray, best: np.ndarray, size_b: int):
    """Add to each document the counts of those of its links that are in ``codes`` (sorted)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = batch["codes"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["codes"]).to_numpy())
            at = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
            count = np.where(codes[at] == found, n[at], 0) if len(codes) else np.zeros(len(found), np.int64)
            is_best = (count > 0) & (count == best[found // size_b])
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, owner, count * times)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:7], pa.array(np.bincount(owner, times * is_best, batch.num_rows).astype(np.int64)), pa.array(total)],
                [*batch.schema.names[:7], "n_best", "count_sum"])
    return sums


def align(docs: DataFrame, tokenizer_dir: str | None = None, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on ``docs`` (``doc_id``, ``text``).

    Returns the documents (``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``; ``n_best`` counts
    links that are their A id's most frequent ones) and the alignment (``a, b, n``: documents that link the two ids).
    ``tokenizer_dir`` must be readable on every executor.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out_dir = out_dir or new_run_dir(spark, "alignment")
    pair = token_pair(folder)
    size_b = len(pair.length_b)
    docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(_aligned(folder), f"{_DOCUMENT}, codes array<long>, times array<int>").write.parquet(f"{out_dir}/documents")
    rows = spark.read.parquet(f"{out_dir}/documents")
    rows.select("codes").mapInArrow(_document_counts(pair.same, size_b), "code long, n long") \
        .groupBy("code").agg(F.sum("n").alias("n")).write.parquet(f"{out_dir}/links")
    links = spark.read.parquet(f"{out_dir}/links")
    a, b = F.expr(f"code div {size_b}"), F.col("code") % size_b
    best = np.zeros(len(pair.length_a), np.int64)
    for r in links.groupBy(a.alias("a")).agg(F.max("n").alias("n")).collect():  # at most one row per id of A
        best[r["a"]] = r["n"]

    same = spark.createDataFrame([(i * size_b + j,) for i, j in enumerate(pair.same.tolist()) if j >= 0], "code long")
    few = links.count() <= LOOKED_UP
    known = (links if few else links.join(F.broadcast(same), "code")).toArrow().sort_by("code")
    schema = f"{_DOCUMENT}, n_best long, count_sum long"
    summed = rows.mapInArrow(_sums(known["code"].to_numpy(), known["n"].to_numpy(), best, size_b), schema)
    if not few:
        # The other links are too many for every task, so their counts come by a join.
        tops = spark.createDataFrame([(i, n) for i, n in enumerate(best.tolist()) if n], "a long, top long")
        other = links.join(F.broadcast(same), "code", "left_anti").join(F.broadcast(tops), a == F.col("a"))
        held = rows.select("row", F.explode(F.arrays_zip("codes", "times")).alias("l")).select("row", F.col("l.codes").alias("code"), "l.times")
        more = held.join(other, "code").groupBy("row").agg(
            F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
        summed = summed.join(more, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("_best", F.lit(0))) \
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("_sum", F.lit(0)))
    return (summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"),
            links.select(a.alias("a"), b.alias("b"), "n"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers' ids meet in every document, and how usual its links are in the whole corpus."""
    return align(documents(spark, data_dir))[0]
