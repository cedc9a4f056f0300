"""Tell the language of texts with a bidirectional recurrent network over bytes.

A gated recurrent unit reads each word from its first byte on, another one from its last byte back, and both states
together give every position a probability for each language. A document's probabilities pool those of all its positions.
Words are the network's sequences (longer runs are cut every ``LONGEST`` bytes), so each different word is read once
per worker and remembered, while every byte of every text counts.

The network learns by backpropagation through time from the words of labelled documents. Their number is bounded by
``TRAINING_DOCUMENTS``, chosen by a hash of the id; words are counted on the executors, and the most frequent
``TRAINING_WORDS`` of each language are learned from.

Texts that are null or hold no letter are ``und``, with score 0, and so is everything if no document has a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import documents, text_slices, word_pieces

TRAINING_DOCUMENTS, TRAINING_WORDS = 4000, 30_000
LONGEST, STATES = 32, 16
UNKNOWN = "und"
_ROUNDS, _RATE = 450, 0.01
#: Words read at once. Products of matrices this small stay on one thread, beside Spark's other tasks.
_BATCH = 320
#: Positions that count as one independent piece of evidence, since those of a word say much the same.
_ALIKE = 6.0
_CACHED_WORDS = 400_000


def sequences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of ``texts`` with the space before them, as bytes, and the number of words of each text."""
    pieces, n = word_pieces(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), b" \n\t", b".,;:!?")
    _, offsets, data = pieces.buffers()
    places = np.frombuffer(offsets, np.int64)
    size = np.diff(places)
    parts = -(-size // LONGEST)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.concatenate([np.repeat(places[:-1], parts) + within * LONGEST, places[-1:]])
    owned = np.diff(np.concatenate([[0], np.cumsum(parts)])[np.concatenate([[0], np.cumsum(n)])])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), data]), owned


def as_matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of ``words``, longest first, one row per position; how many words reach each; and the words' order."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-size, kind="stable")
    longest = int(size.max(initial=0))
    matrix = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(len(words), longest)[order].T
    return matrix, (size[None] > np.arange(longest)[:, None]).sum(axis=1), order


def _backwards(x: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each column's first ``size`` rows in reverse order."""
    at = size[None] - 1 - np.arange(len(x))[:, None]
    return np.take_along_axis(x, np.where(at < 0, 0, at).reshape(at.shape + (1,) * (x.ndim - 2)), axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(x: np.ndarray, live: np.ndarray, p: dict[str, np.ndarray], way: str, kept: list | None = None) -> np.ndarray:
    """States after each byte. ``kept`` receives what :func:`learn_back` needs."""
    n, out = x.shape[1], np.zeros((*x.shape, STATES), np.float32)
    state = np.zeros((n, STATES), np.float32)
    for t, k in enumerate(live):
        before = state[:k]
        seen, held = p[way + "bytes"][x[t, :k]], before @ p[way + "states"]
        gates = _sigmoid(seen[:, :2 * STATES] + held[:, :2 * STATES])
        update, reset = gates[:, :STATES], gates[:, STATES:]
        fresh = np.tanh(seen[:, 2 * STATES:] + reset * held[:, 2 * STATES:])
        if kept is not None:
            kept.append((before, update, reset, fresh, held[:, 2 * STATES:]))
        state = before + update * (fresh - before)
        out[t, :k] = state
    return out


def learn_back(x: np.ndarray, live: np.ndarray, p: dict[str, np.ndarray], way: str, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of one direction's weights, from those of its states, last byte first."""
    of_states, of_seen = np.zeros_like(p[way + "states"]), []
    carried = np.zeros((x.shape[1], STATES), np.float32)
    for t in range(len(live) - 1, -1, -1):
        k = live[t]
        before, update, reset, fresh, held = kept[t]
        d = slope[t, :k] + carried[:k]
        d_fresh = d * update * (1 - fresh ** 2)
        d_seen = np.concatenate([d * (fresh - before) * update * (1 - update), d_fresh * held * reset * (1 - reset), d_fresh], axis=1)
        d_held = d_seen.copy()
        d_held[:, 2 * STATES:] *= reset
        of_seen.append(d_seen)
        of_states += before.T @ d_held
        carried[:k] = d * (1 - update) + d_held @ p[way + "states"].T
    # Slopes of equal bytes are added up in sorted order.
    read_bytes = np.concatenate([x[t, :live[t]] for t in range(len(live) - 1, -1, -1)])
    order = np.argsort(read_bytes, kind="stable")
    kinds, first = np.unique(read_bytes[order], return_index=True)
    of_bytes = np.zeros_like(p[way + "bytes"])
    of_bytes[kinds] = np.add.reduceat(np.concatenate(of_seen)[order], first, axis=0)
    return {way + "bytes": of_bytes, way + "states": of_states}


def label(x: np.ndarray, live: np.ndarray, p: dict[str, np.ndarray], kept: tuple[list, list] | None = None):
    """Log probability of each language at every position, and the states behind them."""
    size = (live[:, None] > np.arange(x.shape[1])).sum(axis=0)
    ahead = read(x, live, p, "ahead_", kept and kept[0])
    back = _backwards(read(_backwards(x, size), live, p, "back_", kept and kept[1]), size)
    states = np.concatenate([ahead, back], axis=2)
    score = states @ p["out"] + p["bias"]
    score -= score.max(axis=2, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=2, keepdims=True)), states, size


def slopes(x: np.ndarray, live: np.ndarray, language: np.ndarray, p: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions, and its slope for every weight."""
    kept = ([], [])
    logs, states, size = label(x, live, p, kept)
    there = np.arange(len(x))[:, None] < size[None]
    wanted = np.eye(logs.shape[2], dtype=np.float32)[language]
    miss = (np.exp(logs) - wanted[None]) * there[..., None] / there.sum()
    d_states = miss @ p["out"].T
    d = {"out": np.einsum("tns,tnc->sc", states, miss), "bias": miss.sum(axis=(0, 1))}
    d |= learn_back(x, live, p, "ahead_", kept[0], d_states[..., :STATES])
    d |= learn_back(_backwards(x, size), live, p, "back_", kept[1], _backwards(d_states[..., STATES:], size))
    return -float((logs * wanted[None] * there[..., None]).sum() / there.sum()), d


@dataclass
class LanguageModel:
    """The languages and the network's weights."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its positions' log probabilities."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        words = np.array(words, object)
        by_size = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for at in range(0, len(words), _BATCH):
            x, live, order = as_matrix(words[by_size[at:at + _BATCH]].tolist())
            logs, _, size = label(x, live, self.weights)
            out[by_size[at + order]] = (logs * (np.arange(len(x))[:, None] < size[None])[..., None]).sum(axis=0)
        return out


def new_weights(n_languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Small random weights."""
    def some(*shape):
        return (rng.standard_normal(shape) * 0.2).astype(np.float32)
    return {**{way + name: some(n, 3 * STATES) for way in ("ahead_", "back_") for name, n in (("bytes", 256), ("states", STATES))},
            "out": some(2 * STATES, n_languages), "bias": np.zeros(n_languages, np.float32)}


def fit(words: list[bytes], language: np.ndarray, n: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """Learn from words with the number of their language and how often they occur in it; all languages weigh the same."""
    rng = np.random.default_rng(seed)
    p = new_weights(max(len(languages), 1), rng)
    if len(languages) > 1:
        share = n / np.bincount(language, n)[language]
        mean, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for i in range(1, _ROUNDS + 1):
            chosen = rng.choice(len(words), _BATCH, p=share / share.sum())
            x, live, order = as_matrix([words[w] for w in chosen])
            for k, d in slopes(x, live, language[chosen][order], p)[1].items():
                mean[k] = 0.9 * mean[k] + 0.1 * d
                spread[k] = 0.99 * spread[k] + 0.01 * d * d
                step = _RATE * (1 - i / (_ROUNDS + 1)) * np.sqrt(1 - 0.99 ** i) / (1 - 0.9 ** i)
                p[k] = (p[k] - step * mean[k] / (np.sqrt(spread[k]) + 1e-7)).astype(np.float32)
    return LanguageModel(languages, p)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        words, n = sequences(rows["text"])
        table = pa.table({"lang": rows["lang"].take(pa.array(np.repeat(np.arange(len(n)), n))), "word": words.cast(pa.binary())})
        counted = table.group_by(["lang", "word"]).aggregate([([], "count_all")])
        yield from counted.rename_columns(["lang", "word", "n"]).combine_chunks().to_batches()


def train(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from about ``limit`` documents with ``text`` and ``lang``."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", F.col("lang").cast("string"))
    share = min(1.0, limit / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counted = chosen.select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = counted.withColumn("_rank", first).where(F.col("_rank") <= TRAINING_WORDS).toPandas().sort_values(["lang", "word"])
    languages = sorted(set(rows["lang"]))
    return fit([bytes(w) for w in rows["word"]], np.array([languages.index(x) for x in rows["lang"]], np.int64),
               rows["n"].to_numpy(float), languages)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the pooled probability of that language."""
    names = pa.array([*model.languages, UNKNOWN])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        known = np.zeros((0, len(model.languages)), np.float32)
        for rows in text_slices(batches):
            words, n = sequences(rows["text"])
            coded = words.dictionary_encode()
            kinds = coded.dictionary.to_pylist()
            if len(numbers) > _CACHED_WORDS:
                numbers, known = {}, known[:0]
            new = [w for w in kinds if w not in numbers]
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
            if new:
                known = np.concatenate([known, model.evidence(new)])
            word = np.array([numbers[w] for w in kinds], np.int64)[coded.indices.to_numpy()] if kinds else np.zeros(0, np.int64)
            total = np.concatenate([np.zeros((1, known.shape[1])), np.cumsum(known[word], axis=0, dtype=float)])
            pooled = np.diff(total[np.concatenate([[0], np.cumsum(n)])], axis=0) / _ALIKE
            letters = pc.fill_null(pc.match_substring_regex(rows["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(n), len(model.languages)), np.zeros(len(n))
            if model.languages:
                best = np.where(letters, pooled.argmax(axis=1), best)
                score = np.where(letters, 1 / np.exp(pooled - pooled.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([rows["doc_id"].cast(pa.int64()), names.take(pa.array(best)), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
            pa.default_memory_pool().release_unused()
    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Documents kept out of training: a third of them, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
