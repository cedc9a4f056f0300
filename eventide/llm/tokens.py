"""Encode texts and store the token ids bit-packed, in document order.

File format: Parquet files, one row per block of whole documents. ``packed`` holds the block's ids one after the
other, each in the fewest bits that hold the vocabulary's largest id, lowest bit first. ``first_id`` is the number of
ids before the block in its part, ``doc_ids`` and ``ends`` say which ids belong to which document. So a reader finds
any document from the block rows alone and unpacks a block with a few numpy operations. Parts follow each other in
ascending ``doc_id``.

A null text is encoded as an empty one: its document holds the end id only. Null ids come first; rows that share a
``doc_id`` follow each other in text order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import compress
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, small_batches, text_slices, word_pieces
from eventide.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: Remembered words; beyond them, the half of them that most slices hold is kept.
_CACHED_WORDS = 250_000
#: New words encoded as one text, and such texts encoded in one call.
_JOINED, _TEXTS = 500, 8
_BLOCK_IDS = 1 << 18
#: Bytes of text that are encoded together.
_SLICE_BYTES = 1_000_000
_FILE_SCHEMA = ("part int, first_id long, n_ids long, bits int, doc_ids array<long>, ends array<long>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a packed block."""
    start, stop = first * bits, last * bits
    raw = np.frombuffer(packed, np.uint8)[start // 8:-(-stop // 8)]
    out = np.zeros((last - first, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = raw.reshape(-1, bits // 8)
    else:
        flat = np.unpackbits(raw, bitorder="little")[start % 8:][:stop - start].reshape(-1, bits)
        out = np.packbits(np.pad(flat, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little")
    return np.ascontiguousarray(out).view("<u4").ravel()


class WordEncoder:
    """Token ids of whole texts; each different word is encoded once and remembered.

    Valid for vocabularies that drop white space and mark word ends: there a text's ids are those of its words.
    Others are encoded text by text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        #: A special token never joins with its neighbours, so it can stand between words that are encoded together.
        self.between_id, self.between = special[0] if special else (None, None)
        lower = self._encode(["A"])[0].tolist() == self._encode(["a"])[0].tolist()
        #: Line ends become spaces and, where case doesn't matter, A-Z small letters. This only makes more words equal.
        self.table = bytes.maketrans(b"\n" + (ascii_uppercase.encode() if lower else b""), b" " + (ascii_lowercase.encode() if lower else b""))
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.by_word and self.tokenizer.pre_tokenizer else None
        #: Characters that never belong to the word before them.
        self.marks = "".join(c for c in punctuation if split and split(f"a{c}a")[0][0] == "a").encode()
        self.numbers: dict[str, int] = {}
        self.ids, self.size, self.used = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Forget all but the words that most slices held."""
        kept = np.zeros(len(self.size), bool)
        kept[np.argsort(-self.used, kind="stable")[:_CACHED_WORDS // 2]] = True
        self.numbers = {w: i for i, w in enumerate(compress(self.numbers, kept.tolist()))}
        self.ids = self.ids[np.repeat(kept, self.size)]
        self.size, self.used = self.size[kept], self.used[kept] // 2

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for i in range(0, len(texts), _TEXTS)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + _TEXTS], add_special_tokens=False)]

    def _remember(self, words: list[str]) -> None:
        """Encode new words, many at once; those that could hold a special token themselves go alone."""
        alone = [w for w in words if self.between is None or self.between[:2] in w]
        rest = [w for w in words if self.between is not None and self.between[:2] not in w]
        found = self._encode(alone)
        size = [np.array([len(x) for x in found], np.int64)]
        for ids in self._encode([self.between.join(rest[i:i + _JOINED]) for i in range(0, len(rest), _JOINED)]):
            cuts = np.flatnonzero(ids == self.between_id)
            size.append(np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1)
            found.append(ids[ids != self.between_id])
        self.numbers.update(zip([*alone, *rest], range(len(self.size), len(self.size) + len(words))))
        self.ids, self.size = np.concatenate([self.ids, *found]), np.concatenate([self.size, *size])
        self.used = np.concatenate([self.used, np.zeros(len(words), np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the number of ids of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            found = self._encode(texts.to_pylist())
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
        if pc.any(pc.match_substring(texts, (self.between or "")[:2])).as_py():  # special tokens must stay as they are
            words, n_words = word_pieces(texts, b" \n", b".,;:!?")
        else:
            words, n_words = word_pieces(texts, b" \n", self.marks, self.table, accented=True)
        coded = words.dictionary_encode()
        kinds = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.numbers) > _CACHED_WORDS:
            self._forget()
        found = list(map(self.numbers.get, kinds))
        new = [w for w, number in zip(kinds, found) if number is None]
        if new:
            self._remember(new)
            found = map(self.numbers.get, kinds)
        at = np.fromiter(found, np.int64, len(kinds))
        self.used[at] += 1
        at = at[coded.indices.to_numpy()]
        n = self.size[at]
        ends = np.concatenate([[0], np.cumsum(n)])
        first = (np.cumsum(self.size) - self.size)[at]
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], n)]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(n_words)])])


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that its remembered words serve all tasks."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _write_blocks(path: str, end_id: int, bits: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder, first = TaskContext.get().partitionId(), _encoder(path), 0
        for rows in text_slices(batches, _SLICE_BYTES):
            ids, n = encoder.encode(rows["text"])
            ids = np.insert(ids, np.cumsum(n), end_id)
            ends = np.cumsum(n + 1)
            cuts = np.flatnonzero(np.diff(ends // _BLOCK_IDS)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ends)]):
                if b == a:
                    continue
                start = int(ends[a - 1]) if a else 0
                size = int(ends[b - 1]) - start
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "first_id": pa.array([first], pa.int64()),
                    "n_ids": pa.array([size], pa.int64()), "bits": pa.array([bits], pa.int32()),
                    "doc_ids": pa.array([rows["doc_id"].slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    "ends": pa.array([ends[a:b] - start], pa.list_(pa.int64())),
                    "packed": pa.array([pack(ids[start:start + size], bits)], pa.binary())})
                first += size
            pa.default_memory_pool().release_unused()
    return blocks


def write_tokens(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``out_dir``; each document ends with ``end_id``.

    ``tokenizer_path`` must be readable on every executor.
    """
    from tokenizers import Tokenizer

    largest = max(*Tokenizer.from_file(tokenizer_path).get_vocab().values(), end_id)
    with small_batches(docs.sparkSession):
        (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
         .sortWithinPartitions("doc_id", "text")
         .mapInArrow(_write_blocks(tokenizer_path, end_id, largest.bit_length()), _FILE_SCHEMA)
         .write.parquet(out_dir))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _ENCODERS.clear()  # the files are written; worker processes live on and would keep the words through later jobs
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
            ends = np.array(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            raw = memoryview(ids.tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array(starts + row["part_start"] + row["first_id"], pa.int64()),
                "n_tokens": pa.array(ends - starts, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())})


def token_index(spark: SparkSession, token_dir: str) -> DataFrame:
    """Where each document's ids lie in the whole token stream, how many they are, and their checksum.

    Reads the packed ids back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.
    """
    stored = spark.read.parquet(token_dir)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # a row per file
    starts, total = [], 0
    for row in parts:
        starts.append((row["part"], total))
        total += row["n"]
    offsets = spark.createDataFrame(starts, "part int, part_start long")
    return (stored.join(F.broadcast(offsets), "part")
            .mapInArrow(_read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as packed token files under the shared folder and return their :func:`token_index`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out_dir = new_run_dir(spark, "tokens")
    write_tokens(docs, out_dir, os.path.join(folder, VOCABULARY))
    return token_index(spark, out_dir)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token files of all documents, read back as one row per document."""
    return tokenized_documents(spark, documents(spark, data_dir))
