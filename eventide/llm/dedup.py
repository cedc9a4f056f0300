"""Remove repeated passages with suffix arrays.

A byte goes when a string of ``LENGTH`` bytes around it also starts in a document with a smaller ``doc_id``. Sorting all
suffixes of a corpus at once doesn't scale, so the work is cut into shards that can be solved alone:

1. Each string belongs to the smallest hash among its ``GRAM``-byte grams. Equal strings have equal hashes, so only
   stretches of text whose hash several documents have can repeat; the rest is left out.
2. Those stretches go to shards by that hash. Each shard sorts its suffixes (Larsson-Sadakane refinement, as deep as a
   string is long), compares neighbours, and so finds the smallest ``doc_id`` of every string.
3. A shard with much text sorts it in blocks, and merges them by binary search of one block's strings in the others'.

What repeats within one task's documents is settled there, so a passage that very many documents share reaches the shards
once per task. Null texts are empty. Rows that share a ``doc_id`` don't cover each other; those without one neither
cover others nor lose anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents

LENGTH = 50
GRAM = 17
_SLICE_BYTES = 6_000_000
_SHARD_BYTES = 4_000_000
_BLOCK_BYTES = 4_000_000
_HASHED_TOGETHER = 1 << 15
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _words(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for k in range(8):
        part = padded[k:k + (len(padded) - k) // 8 * 8].view(order + "u8")
        out[k::8] = part[:len(out[k::8])]
    return out[:len(data)]


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in order, or in order of their first ``depth`` bytes at least.

    Ranks by the first 8 bytes are refined by the ranks 8, 16, 32 ... positions on; suffixes with a rank of their own
    are left alone.
    """
    n, step = len(data), 8
    head = _words(data, ">")
    order = np.argsort(head)
    head = head[order]
    new = np.concatenate([[True], head[1:] != head[:-1]])
    rank = np.empty(n, np.int64)
    slots = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    tied = slots[~(new & np.concatenate([new[1:], [True]]))]
    while len(tied) and step < (depth or n + 8):
        at = order[tied]
        ahead = at + step
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], n - 1 - ahead)  # of two that end, the shorter is first
        key = (rank[at] << 32) | (second + step)
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[tied] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.concatenate([new[1:], [True]]))]
        step *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int | None = None) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, counted up to ``most`` or a little further."""
    n, words = len(data), _words(data)
    shared = np.zeros(len(order), np.int64)
    live, a, b = np.arange(1, len(order)), order[1:], order[:-1]
    while len(live):
        differ = words[a] ^ words[b]
        low = (differ & (~differ + np.uint64(1))).astype(np.float64)
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1)).astype(np.int64) // 8)
        shared[live] += np.minimum(same, n - np.maximum(a, b))
        on = (same == 8) & (np.maximum(a, b) + 8 < n) & (shared[live] < (most or n))
        live, a, b = live[on], a[on] + 8, b[on] + 8
    return shared


def _string_owners(data: np.ndarray, valid: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of ``valid`` strings in suffix order, a number for each different string, and its smallest document."""
    order = suffix_array(data, LENGTH)
    at = order[valid[order]]
    first = common_prefixes(data, at, LENGTH) < LENGTH
    starts = np.flatnonzero(first)
    return at, np.cumsum(first) - 1, np.minimum.reduceat(docs[at], starts) if len(starts) else docs[:0]


def smallest_documents(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each block (bytes, which positions start a string, document of each position), the smallest document of
    any block that has the string; positions that start none get their own document."""
    found = [_string_owners(*block) for block in blocks]
    if len(blocks) > 1:
        texts = []
        for (data, _, _), (at, kind, _) in zip(blocks, found):
            heads = at[np.concatenate([[True], kind[1:] != kind[:-1]])] if len(at) else at
            texts.append(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[heads]).view(f"S{LENGTH}").ravel())
        for i in range(len(blocks)):
            for j in range(len(blocks)):
                if i != j and len(texts[i]) and len(texts[j]):
                    spot = np.minimum(np.searchsorted(texts[j], texts[i]), len(texts[j]) - 1)
                    same = texts[j][spot] == texts[i]
                    found[i][2][same] = np.minimum(found[i][2][same], found[j][2][spot[same]])
    out = []
    for (_, _, docs), (at, kind, least) in zip(blocks, found):
        result = docs.copy()
        result[at] = least[kind]
        out.append(result)
    return out


def _least_hashes(data: np.ndarray) -> np.ndarray:
    """The smallest hash among the grams of the string at each position; a stretch that fits the processor's cache at a time."""
    out = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _HASHED_TOGETHER):
        size = min(_HASHED_TOGETHER, len(data) - start)
        w = _words(np.concatenate([data[start:start + size + LENGTH], np.zeros(GRAM, np.uint8)]))
        n = len(w) - GRAM
        least = (w[:n] * _ODD[0]) ^ (w[8:n + 8] * _ODD[1] >> np.uint64(7)) ^ (w[GRAM - 8:n + GRAM - 8] * _ODD[2])
        least = (least ^ (least >> np.uint64(32))) * _ODD[1]
        width, wide = LENGTH - GRAM + 1, 1
        while wide < width:
            step = min(wide, width - wide)
            least[:-step] = np.minimum(least[:-step], least[step:])
            wide += step
        out[start:start + size] = least[:size]
    return out


def _runs(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one smallest gram hash, in pieces of text of the given sizes.

    Returns the hash, piece, first position in ``data`` and number of strings of each run.
    """
    rest = np.minimum(sizes, LENGTH - 1)  # no string starts in a piece's last bytes
    at = np.flatnonzero(np.repeat(np.tile([True, False], len(sizes)), np.column_stack([sizes - rest, rest]).ravel()))
    if not len(at):
        return np.zeros(0, np.uint64), at, at, at
    key = _least_hashes(data)[at]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (np.diff(at) > 1)]))
    return key[first], np.searchsorted(np.cumsum(sizes), at[first], "right"), at[first], np.diff(np.concatenate([first, [len(at)]]))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices, with the bytes of their texts in a row and the size of each."""
    for batch in batches:
        text = batch["text"].cast(pa.large_binary())
        size = np.array([len(x or b"") for x in text.to_pylist()], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // _SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a), np.frombuffer(b"".join(x or b"" for x in text.slice(a, b - a).to_pylist()), np.uint8), size[a:b]


def _spread(least: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest document of all entries that have the same number as each entry."""
    _, kind = np.unique(least, return_inverse=True)
    low, high = np.full(len(docs), np.iinfo(np.int64).max), np.full(len(docs), np.iinfo(np.int64).min)
    np.minimum.at(low, kind, docs)
    np.maximum.at(high, kind, docs)
    return low[kind], high[kind]


#: Half a hash is enough here: two runs that share it by chance are only looked at in vain.
_RUNS = "shard long, hashes array<int>, docs array<long>, ranges array<long>"


def _mark_runs(shards: int):
    """Send each run's hash to its shard. Runs known to be shared within the slice are passed on, and one entry tells the shard."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, sizes in _texts(batches):
            key, piece, at, n = _runs(data, sizes)
            docs = rows["doc_id"].to_numpy()[piece]
            ranges = (at - (np.cumsum(sizes) - sizes)[piece]) << 32 | n
            low, high = _spread(key, docs)
            known = low < high
            told = np.flatnonzero(known & (docs == low))
            told = told[np.unique(key[told], return_index=True)[1]]
            shard = np.concatenate([(key[~known] % np.uint64(shards)).astype(np.int64), (key[told] % np.uint64(shards)).astype(np.int64),
                                    np.full(known.sum(), -1 - int(docs[0]) % shards if len(docs) else -1)])
            columns = [np.concatenate(x) for x in (((key[~known] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                                    (key[told] >> np.uint64(32)).astype(np.uint32).view(np.int32), np.zeros(known.sum(), np.int32)),
                                                   (docs[~known], docs[told], docs[known]),
                                                   (ranges[~known], np.zeros(len(told), np.int64), ranges[known]))]
            yield _by_shard(shard, columns, ["hashes", "docs", "ranges"])
    return marked


def _by_shard(shard: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per shard, with a list for each column."""
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else np.zeros(0, np.int64)
    offsets = pa.array(np.concatenate([starts, [len(shard)]]).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[starts]), *[pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]], ["shard", *names])


def _shared_runs(rows: pd.DataFrame) -> pd.DataFrame:
    docs, ranges = np.concatenate(rows["docs"].tolist()), np.concatenate(rows["ranges"].tolist())
    if rows["shard"].iloc[0] >= 0:
        low, high = _spread(np.concatenate(rows["hashes"].tolist()), docs)
        kept = (low < high) & (ranges != 0)
        docs, ranges = docs[kept], ranges[kept]
    return pd.DataFrame({"doc_id": docs, "range": ranges})


_PIECES = "shard long, docs array<long>, keys array<long>, starts array<int>, sizes array<int>, bytes binary"


def _cut_pieces(shards: int):
    """Cut the shared stretches out of the texts and send each run's bytes to its shard.

    Of equal runs in a slice only those of the smallest document go; the others are covered, and are passed on as such.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=5)
        for rows, data, sizes in _texts(batches):
            starts_of = np.cumsum(sizes) - sizes
            ranges = rows["ranges"]
            owner = np.repeat(np.arange(rows.num_rows), np.diff(ranges.offsets.to_numpy()))
            packed = ranges.flatten().to_numpy()
            begin = (packed >> 32) + starts_of[owner]
            stop = np.minimum(begin + (packed & 0xFFFFFFFF) + LENGTH - 1, (starts_of + sizes)[owner])
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, begin[begin < stop], 1)
            np.add.at(edge, stop[begin < stop], -1)
            inside = np.cumsum(edge)[:-1] > 0
            place = np.flatnonzero(inside)
            if not len(place):
                continue
            text_of = np.repeat(np.arange(len(sizes)), sizes)[place]
            parts = np.flatnonzero(np.concatenate([[True], (np.diff(place) > 1) | (np.diff(text_of) > 0)]))
            key, _, at, n = _runs(data[place], np.diff(np.concatenate([parts, [len(place)]])))
            docs, texts = rows["doc_id"].to_numpy()[text_of[at]], rows["text_key"].to_numpy()[text_of[at]]
            first, size = place[at], n + LENGTH - 1
            raw = data.tobytes()
            pieces = np.array([raw[a:a + s] for a, s in zip(first.tolist(), size.tolist())], object)
            smallest: dict[bytes, int] = {}
            for piece, doc in zip(pieces, docs.tolist()):
                if doc < smallest.get(piece, doc + 1):
                    smallest[piece] = doc
            covered = docs > np.fromiter((smallest[p] for p in pieces), np.int64, len(pieces))
            shard = np.where(covered, -1 - docs % shards, (key % np.uint64(shards)).astype(np.int64))
            pieces[covered] = b""
            order = np.argsort(shard, kind="stable")
            start = (first - starts_of[text_of[at]]).astype(np.int32)
            batch = _by_shard(shard, [docs, texts, start, size.astype(np.int32)], ["docs", "keys", "starts", "sizes"])
            ends, sent = batch["docs"].offsets.to_pylist(), pieces[order]
            joined = [codec.compress(b"".join(sent[a:b]), asbytes=True) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined, pa.binary())], [*batch.schema.names, "bytes"])
    return cut


def _covered(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of bytes that a smaller document covers: ``doc_id``, ``text_key``, ``range``."""
    docs, keys, starts, sizes = (np.concatenate(rows[c].tolist()).astype(np.int64) for c in ("docs", "keys", "starts", "sizes"))
    if rows["shard"].iloc[0] < 0:
        return pd.DataFrame({"doc_id": docs, "text_key": keys, "range": starts << 32 | sizes})
    codec, ends = pa.Codec("zstd"), np.cumsum(sizes).tolist()
    raw = b"".join(codec.decompress(b, int(s.sum()), asbytes=True) for b, s in zip(rows["bytes"], rows["sizes"]))
    pieces = [raw[a:b] for a, b in zip([0, *ends], ends)]
    firsts: dict[bytes, int] = {}
    for i, (p, d) in enumerate(zip(pieces, docs.tolist())):
        if p not in firsts or d < docs[firsts[p]]:
            firsts[p] = i
    kinds = np.fromiter(firsts.values(), np.int64, len(firsts))
    number = {p: i for i, p in enumerate(firsts)}
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes[kinds]) // _BLOCK_BYTES)) + 1
    blocks = []
    for part in np.split(kinds, cuts):
        data = np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)
        size = sizes[part]
        place = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
        blocks.append((data, place + LENGTH <= np.repeat(size, size), np.repeat(docs[part], size)))
    least = np.concatenate(smallest_documents(blocks))
    begin = np.cumsum(sizes[kinds]) - sizes[kinds]
    kind = np.fromiter((number[p] for p in pieces), np.int64, len(pieces))
    n = sizes - LENGTH + 1
    at = np.repeat(np.arange(len(pieces)), n)
    offset = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
    hit = least[begin[kind[at]] + offset] < docs[at]
    at, offset = at[hit], offset[hit]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 0) | (np.diff(offset) > 1)])) if len(at) else at
    last = np.concatenate([new[1:], [len(at)]]) - 1 if len(at) else at
    first = at[new]
    return pd.DataFrame({"doc_id": docs[first], "text_key": keys[first],
                         "range": (starts[first] + offset[new]) << 32 | (offset[last] - offset[new] + LENGTH)})


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, ranges in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "ranges"))):
            raw, kept, at, spans, removed = (text or "").encode(), hashlib.sha256(), 0, [], 0
            for start, size in sorted((r >> 32, r & 0xFFFFFFFF) for r in ranges or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + size)
                else:
                    spans.append([start, start + size])
            for start, end in spans:
                kept.update(raw[at:start])
                removed += end - start
                at = end
            kept.update(raw[at:])
            out.append((doc, len(raw), removed, kept.hexdigest(), spans))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))))],
            ["doc_id", "n_bytes", "n_removed", "kept_sha256", "spans"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``kept_sha256`` and ``spans``, the byte ranges to remove."""
    texts = docs.select("doc_id", "text")
    named = texts.where(F.col("doc_id").isNotNull())
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // _SHARD_BYTES + 8
    shared = named.mapInArrow(_mark_runs(shards), _RUNS).groupBy("shard").applyInPandas(_shared_runs, "doc_id long, range long")
    stretches = shared.groupBy("doc_id").agg(F.collect_list("range").alias("ranges"))
    pieces = (named.join(stretches, "doc_id").select("doc_id", F.xxhash64("text").alias("text_key"), "text", "ranges")
              .mapInArrow(_cut_pieces(shards), _PIECES))
    covered = (pieces.groupBy("shard").applyInPandas(_covered, "doc_id long, text_key long, range long")
               .groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "range")).alias("found")))
    # Both joins deal the same columns by doc_id, so texts are shuffled once.
    own = F.filter("found", lambda r: r["text_key"] == F.xxhash64("text"))
    joined = named.join(covered, "doc_id", "left").select("doc_id", "text", F.transform(own, lambda r: r["range"]).alias("ranges"))
    nameless = texts.where(F.col("doc_id").isNull()).select("doc_id", "text", F.lit(None).cast("array<long>").alias("ranges"))
    return joined.union(nameless).mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, kept_sha256 string, spans array<array<long>>")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats documents before it, and a checksum of what is left."""
    return find_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
