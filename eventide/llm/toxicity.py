"""Score texts for toxicity with a linear-chain conditional random field over words.

Training labels whole documents only, so word labels are derived first: a word form or word beginning that toxic
training documents hold far more often than clean ones marks its words in toxic documents as toxic. The field then
learns, from forms, beginnings and endings of words and from the neighbouring tags, which words are toxic. A text's
score is a logistic function of its words' forward-backward marginals.

Null and empty texts have no words and get the score of a text without toxic words. A text is one chain, however long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, text_slices
from eventide.session import read_table

#: Labelled documents to learn from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 3000
#: Words that are worked through one after the other; pieces of this length advance together.
_PIECE = 128
_TRAINING_SLICE = 200
_STEPS = 40
#: Bytes of text that are scored together.
_SLICE_BYTES = 500_000
_NO_WORD = r"[^\pL\pN]"
_SPACED_WORD = re.compile("[^ ]+")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lower-case words of ``texts`` in a row, and the number of words of each text."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    spaced = pc.utf8_trim(pc.replace_substring_regex(texts, _NO_WORD + "+", " "), " ")
    words = pc.split_pattern(spaced, " ")
    n = np.diff(words.offsets.to_numpy())
    words, owner = words.flatten(), np.repeat(np.arange(len(n)), n)
    there = pc.not_equal(words, "")
    return words.filter(there), np.bincount(owner[there.to_numpy(zero_copy_only=False)], minlength=len(n))


def word_features(words: pa.Array) -> list[pa.Array]:
    """The form of each word, its beginnings (null for those as long as the word) and its ending."""
    def marked(sign: str, parts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(pa.scalar(sign, words.type), parts, pa.scalar("", words.type))

    size = pc.utf8_length(words)
    starts = [pc.if_else(pc.greater(size, k), marked("<", pc.utf8_slice_codeunits(words, 0, k)), None) for k in (3, 4, 5, 6)]
    return [marked("=", words), *starts, marked(">", pc.utf8_slice_codeunits(words, -3))]


def _log_sum(a, b):
    high = np.maximum(a, b)
    return high + np.log1p(np.exp(-np.abs(a - b)))


def _messages(emission: np.ndarray, first: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """Log odds of the toxic tag at each word, given that word and those before it in its text.

    ``first`` marks the first word of each text. Pieces of texts advance together, first as if each began a text; those
    that turn out to be entered with another message are run again, until every piece has had the right one.
    """
    def moved(m):
        return _log_sum(m + trans[1, 1], trans[0, 1]) - _log_sum(m + trans[1, 0], trans[0, 0])

    starts = np.flatnonzero(first | (np.arange(len(first)) % _PIECE == 0))
    length = np.diff(starts, append=len(first))
    follows = np.flatnonzero(~first[starts])
    out, entered = np.empty_like(emission), np.zeros(len(starts))
    todo = np.arange(len(starts))
    while len(todo):
        todo = todo[np.argsort(-length[todo], kind="stable")]
        live = np.searchsorted(-length[todo], -np.arange(length[todo[0]]), side="left")  # pieces longer than t
        message = entered[todo]
        for t, k in enumerate(live.tolist()):
            at = starts[todo[:k]] + t
            message = (moved(message[:k]) if t else message) + emission[at]
            out[at] = message
        right = moved(out[starts[follows] - 1])
        wrong = right != entered[follows]
        todo = follows[wrong]
        entered[todo] = right[wrong]
    return out


def _odds_to_share(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -60, 60)))


def marginals(emission: np.ndarray, n_words: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each word, and of both it and the word before it in its text being toxic.

    ``emission`` holds each word's own log odds, ``n_words`` the words of each text, and ``trans[i, j]`` scores tag j after tag i.
    """
    if not len(emission):
        return emission, emission
    ends = np.cumsum(n_words)[n_words > 0]
    first, last = np.zeros(len(emission), bool), np.zeros(len(emission), bool)
    first[np.r_[0, ends[:-1]]] = last[ends - 1] = True
    after = _messages(emission[::-1], last[::-1], trans.T)[::-1]
    p = _odds_to_share(_messages(emission, first, trans) + after - emission)
    both = np.r_[0.0, p[:-1]] * _odds_to_share(trans[1, 1] - trans[1, 0] + after)
    return p, np.where(first, 0.0, both)


@dataclass
class ToxicityModel:
    """Learned weights: of word features, of tag pairs, and of the document score."""

    features: pa.Array
    feature_weights: np.ndarray
    bias: float
    trans: np.ndarray
    document: np.ndarray

    @property
    def weights(self) -> dict[str, float]:
        """The weight of each feature that has one."""
        return dict(zip(self.features.to_pylist(), self.feature_weights.tolist()))

    def emissions(self, words: pa.Array) -> np.ndarray:
        """Each word's own log odds of the toxic tag."""
        weights = np.append(self.feature_weights, 0.0)
        parts = word_features(words)
        at = pc.fill_null(pc.index_in(pa.concat_arrays(parts), value_set=self.features), len(self.features))
        return self.bias + weights[at.to_numpy()].reshape(len(parts), -1).sum(axis=0)

    def tag(self, texts: pa.Array, cache: dict[str, float] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document scores, word marginals, and the number of words of each text.

        ``cache`` is accepted for callers that pass one; no words are remembered.
        """
        words, n_words = split_words(texts)
        coded = words.dictionary_encode()
        emission = self.emissions(coded.dictionary)
        p, _ = marginals(emission[coded.indices.to_numpy()] if len(words) else np.zeros(0), n_words, self.trans)
        return _odds_to_share(document_features(p, n_words) @ self.document), p, n_words


def document_features(p: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """For each document: 1, the log of its expected number of toxic words, and its largest marginal."""
    owner = np.repeat(np.arange(len(n_words)), n_words)
    most = np.zeros(len(n_words))
    np.maximum.at(most, owner, p)
    return np.stack([np.ones(len(n_words)), np.log1p(np.bincount(owner, p, len(n_words))), most], axis=1)


def _telling(in_toxic: np.ndarray, n: np.ndarray, rate: float) -> np.ndarray:
    """Features that toxic documents hold more often than chance explains (G-test, corrected for their number).

    ``n`` documents hold a feature, ``in_toxic`` of them toxic; ``rate`` is the share of toxic documents.
    """
    a = in_toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        g = 2 * (a * np.log(a / (n * rate)) + np.where(n > a, (n - a) * np.log((n - a) / (n * (1 - rate))), 0))
    tested = n >= 4  # rarer features can't pass
    return tested & (a > 0.8 * n) & (g > 2 * np.log(max(tested.sum(), 2)))


def _held_by(at: np.ndarray, n_words: np.ndarray, toxic: np.ndarray, first: np.ndarray, feature: np.ndarray,
             n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """How many toxic documents, and how many in all, hold each feature.

    ``at`` numbers the form of each word; form ``w`` has the features ``feature[first[w]:first[w + 1]]``.
    """
    ends, in_toxic, n = np.r_[0, np.cumsum(n_words)], np.zeros(n_features), np.zeros(n_features)
    for a in range(0, len(n_words), _TRAINING_SLICE):
        b = min(a + _TRAINING_SLICE, len(n_words))
        seen = np.unique(np.repeat(np.arange(a, b), n_words[a:b]) * len(first) + at[ends[a]:ends[b]])
        docs, forms = seen // len(first), seen % len(first)
        count = first[forms + 1] - first[forms]
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first[forms], count)
        has = np.unique(np.repeat(docs, count) * n_features + feature[rows])
        n += np.bincount(has % n_features, minlength=n_features)
        in_toxic += np.bincount(has % n_features, toxic[has // n_features], n_features)
    return in_toxic, n


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(h, x.T @ (p - y) + ridge * w)
    return w


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learn a model from whole labelled texts (``toxic``: 0 or 1). Without both labels every text scores their mean."""
    toxic = np.asarray(toxic, float)
    if not len(toxic) or toxic.min() == toxic.max():
        mean = (toxic.sum() + 0.1) / (len(toxic) + 1)
        return ToxicityModel(pa.array([], pa.large_string()), np.zeros(0), 0.0, np.zeros((2, 2)), np.array([np.log(mean / (1 - mean)), 0.0, 0.0]))
    words, n_words = split_words(texts)
    coded = words.dictionary_encode()
    at, owner = coded.indices.to_numpy(), np.repeat(np.arange(len(n_words)), n_words)
    parts = word_features(coded.dictionary)
    numbered = pa.concat_arrays(parts).dictionary_encode()
    names, n_forms, n_features = numbered.dictionary, len(coded.dictionary), len(numbered.dictionary)
    feature = pc.fill_null(numbered.indices, -1).to_numpy().reshape(len(parts), n_forms).T  # a row for each form
    count, feature = (feature >= 0).sum(axis=1), feature[feature >= 0].astype(np.int64)
    form, first = np.repeat(np.arange(n_forms), count), np.r_[0, np.cumsum(count)]

    telling = _telling(*_held_by(at, n_words, toxic, first, feature, n_features), toxic.mean())
    marked = np.bincount(form, telling[feature], n_forms) > 0
    tags = (marked[at] & (toxic[owner] == 1)).astype(float)

    def tag_pairs(p: np.ndarray, both: np.ndarray) -> np.ndarray:
        """How often each tag follows each: ``[i, j]`` counts tag j after tag i."""
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        before, here, both = p[inner].sum(), p[inner + 1].sum(), both[inner + 1].sum()
        return np.array([[len(inner) - before - here + both, here - both], [before - both, both]])

    seen = tag_pairs(tags, tags * np.r_[0.0, tags[:-1]])
    weights, trans, bias = np.zeros(n_features), np.zeros((2, 2)), np.log((tags.sum() + 1) / len(tags))
    speed, speed_trans, speed_bias = np.zeros(n_features), np.zeros((2, 2)), 0.0

    def emissions() -> np.ndarray:
        return (bias + np.bincount(form, weights[feature], n_forms))[at]

    for _ in range(_STEPS):
        p, both = marginals(emissions(), n_words, trans)
        miss = tags - p
        slope = np.bincount(feature, np.bincount(at, miss, n_forms)[form], n_features) - 0.01 * weights
        speed += slope ** 2
        weights += slope / np.sqrt(speed + 1e-3)
        slope = seen - tag_pairs(p, both) - trans
        speed_trans += slope ** 2
        trans += 0.3 * slope / np.sqrt(speed_trans + 1e-3)
        speed_bias += miss.sum() ** 2
        bias += 0.3 * miss.sum() / np.sqrt(speed_bias + 1e-3)
    document = _logistic(document_features(marginals(emissions(), n_words, trans)[0], n_words), toxic)
    kept = np.abs(weights) > 0.02
    return ToxicityModel(names.filter(pa.array(kept)), weights[kept], float(bias), trans, document)


def held_out(doc_id):
    """Documents kept out of training: a fifth of them, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents that are not held out."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text")
            .join(chosen, "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending")]))
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def word_spans(text: str, places: list[int]) -> list[list[int]]:
    """Start and end (code points) of the words of ``text`` at ``places``, counted as :func:`split_words` does."""
    # One sign stands for one here, so places in the text stay as they are.
    spaced = pc.replace_substring_regex(pc.utf8_lower(pa.scalar(text)), _NO_WORD, " ").as_py()
    found = list(_SPACED_WORD.finditer(spaced))
    return [list(found[i].span()) for i in places]


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``spans``: start and end (code points) of the words tagged toxic."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, _SLICE_BYTES):
            score, p, n_words = model.tag(part["text"])
            hits, ends = np.flatnonzero(p >= 0.5), np.cumsum(n_words)
            spans = [[] for _ in range(part.num_rows)]
            owners = np.searchsorted(ends, hits, side="right")
            for d in np.unique(owners).tolist():
                places = hits[owners == d] - (ends[d] - n_words[d])
                spans[d] = word_spans(part["text"][d].as_py(), places.tolist())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(score), pa.array(spans, pa.list_(pa.list_(pa.int32())))],
                ["doc_id", "score", "spans"])
            pa.default_memory_pool().release_unused()
    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, spans array<array<int>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs``, all columns, without the documents that score ``threshold`` or more."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, _SLICE_BYTES):
            yield part.filter(pa.array(model.tag(part["text"])[0] < threshold))
            pa.default_memory_pool().release_unused()
    return docs.mapInArrow(kept, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that are not held out."""
    docs = documents(spark, data_dir)
    scores = score_documents(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
