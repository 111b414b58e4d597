"""Token ids of documents in compressed files that can be read from any place.

Documents are range-sorted by id. Each task encodes its range and cuts it into blocks. Within a
block, Re-Pair replaces the most frequent pairs of neighbouring ids by new symbols, round after
round, until that saves little. A block stores these rules, how many ids each symbol
stands for, and where each document begins, so one document can be decoded alone.

The files are Parquet, one row per block, which any storage that Spark writes to can hold:

- ``shard``, ``first_token``: the writing task, in id order, and the ids that it wrote before the block
- ``doc_ids``, ``doc_tokens``, ``doc_symbols``: the documents with their numbers of ids and of symbols
- ``base``: symbols below it are token ids; symbol ``base + i`` is rule i
- ``rules``: pairs of symbols, and ``lengths``: the ids that each rule stands for (unsigned 32-bit)
- ``symbols``: the text of the block (unsigned 16-bit, or 32-bit if ``wide``)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.token_counts import read_tokenizer, worker_encoder
from reviewlens.llm.words import strings
from reviewlens.session import setting

#: Ids that a block gathers before it is closed; only a single longer document exceeds it.
BLOCK_TOKENS = 1_000_000
#: A pair must occur this often in a block to become a rule.
LEAST_PAIRS = 24
#: Pairs that one round replaces at most, and the share of the symbols that a round must save for another to follow.
ROUND_RULES = 4_000
LEAST_SAVING = 0.02
#: Texts reach the Python workers in batches of about this size, so that long ones don't pile up in memory.
BATCH_BYTES = "4194304"

_BLOCK = pa.schema([
    ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int32())), ("doc_symbols", pa.list_(pa.int32())), ("base", pa.int32()),
    ("wide", pa.bool_()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
_BLOCK_DDL = ("shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<int>, doc_symbols array<int>, "
              "base int, wide boolean, rules binary, lengths binary, symbols binary")


def _frequent_pairs(keys: np.ndarray, bits: int, room: int) -> list[int]:
    """Frequent pairs, most frequent first, such that occurrences of different ones never overlap."""
    ordered = np.sort(keys)
    at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(at, len(ordered)))
    often = np.flatnonzero(counts >= LEAST_PAIRS)
    often = often[np.argsort(-counts[often], kind="stable")][:4 * ROUND_RULES]
    lefts, rights, chosen = set(), set(), []
    for key in ordered[at[often]].tolist():
        left, right = key >> bits, key & (1 << bits) - 1
        if left not in rights and right not in lefts:
            lefts.add(left)
            rights.add(right)
            chosen.append(key)
            if len(chosen) == min(room, ROUND_RULES):
                break
    return chosen


def compress(ids: np.ndarray, doc_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``(symbols, rules, doc_symbols, base)`` of the ids of some documents; no rule reaches over the end of one."""
    base = int(ids.max(initial=0)) + 1
    # Symbols below 2**16 make keys of 32 bits, which sort twice as fast.
    bits, kind = (16, np.uint32) if base < 60_000 else (32, np.uint64)
    room = (1 << 16) - base if bits == 16 else 1 << 16
    seq = ids.astype(kind)
    last = np.zeros(len(seq), bool)
    last[np.cumsum(doc_tokens)[doc_tokens > 0] - 1] = True
    rules: list[tuple[int, int]] = []
    before = 0
    while len(seq) > 1 and room > len(rules) and (not before or len(seq) < (1 - LEAST_SAVING) * before):
        before = len(seq)
        keys = (seq[:-1] << kind(bits)) | seq[1:]
        chosen = _frequent_pairs(keys[~last[:-1]], bits, room - len(rules))
        if not chosen:
            break
        pairs = np.array(chosen, kind)
        is_left, is_right = np.zeros((2, base + len(rules)), bool)
        is_left[pairs >> kind(bits)] = True
        is_right[pairs & kind((1 << bits) - 1)] = True
        at = np.flatnonzero(is_left[seq[:-1]] & is_right[seq[1:]] & ~last[:-1])
        order = np.argsort(pairs)
        place = np.minimum(np.searchsorted(pairs[order], keys[at]), len(pairs) - 1)
        same = pairs[order][place] == keys[at]
        at, place = at[same], place[same]
        # Only a pair of one id with itself can overlap with the next: in such a run, every second one counts.
        run = np.concatenate([[True], np.diff(at) != 1]) if len(at) else np.zeros(0, bool)
        even = (at - at[run][np.cumsum(run) - 1]) % 2 == 0
        at, place = at[even], place[even]
        seq[at] = (base + len(rules) + order[place]).astype(kind)
        last[at] |= last[at + 1]
        kept = np.ones(len(seq), bool)
        kept[at + 1] = False
        seq, last = seq[kept], last[kept]
        rules += [(key >> bits, key & (1 << bits) - 1) for key in chosen]
    ends = np.flatnonzero(last) + 1
    doc_symbols = np.zeros(len(doc_tokens), np.int64)
    doc_symbols[doc_tokens > 0] = np.diff(ends, prepend=0)
    return seq, np.array(rules, np.uint32).reshape(-1, 2), doc_symbols, base


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append(sum(1 if s < base else lengths[s - base] for s in (left, right)))
    return np.array(lengths, np.uint32)


class Decoder:
    """Expands the symbols of one block."""

    def __init__(self, rules: np.ndarray, base: int):
        self.base = base
        parts: list[np.ndarray] = []
        for left, right in rules.tolist():
            parts.append(np.concatenate([
                np.array([s], np.uint32) if s < base else parts[s - base] for s in (left, right)]))
        lengths = np.array([len(p) for p in parts], np.int64)
        self.lengths = np.concatenate([np.ones(base, np.int64), lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.concatenate([np.arange(base, dtype=np.uint32), *parts])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        n = self.lengths[symbols]
        return self.ids[np.repeat(self.starts[symbols] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def _block(shard: int, first: int, doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    tokens = np.array([len(e) // 4 for e in encoded], np.int64)
    symbols, rules, doc_symbols, base = compress(np.frombuffer(b"".join(encoded), "<u4"), tokens)
    wide = base + len(rules) > 1 << 16
    values = (shard, first, int(tokens.sum()), doc_ids, tokens.tolist(), doc_symbols.tolist(), base, wide,
              rules.astype("<u4").tobytes(), rule_lengths(rules, base).astype("<u4").tobytes(),
              symbols.astype("<u4" if wide else "<u2").tobytes())
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCK, strict=True)], schema=_BLOCK)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write the ids to a new folder ``path``, in ascending order of the document ids.

    ``end_id`` follows each document. Null texts are empty. Rows without an id come first; rows
    that share one stand side by side, each as a document of its own. Special strings in a text are encoded as the tokenizer
    does by default; nothing is added or cut off.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, bytes, {})
        shard, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, encoded = [], []
        for batch in batches:
            for doc_id, ids in zip(batch[0].to_pylist(), encoder.ids(strings(batch[1])), strict=True):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(encoded[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield _block(shard, first, doc_ids, encoded)
                    first, size, doc_ids, encoded = first + size, 0, [], []
        if doc_ids:
            yield _block(shard, first, doc_ids, encoded)

    order = [F.col("id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, _BLOCK_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids in all documents before it; ``ids`` holds unsigned 32-bit little-endian integers.
    """
    blocks = spark.read.schema(_BLOCK_DDL).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("own")).select(
        "shard", (F.sum("own").over(Window.orderBy("shard")) - F.col("own")).alias("before"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                decoder = Decoder(np.frombuffer(b["rules"], "<u4").reshape(-1, 2), b["base"])
                ids = decoder.expand(np.frombuffer(b["symbols"], "<u4" if b["wide"] else "<u2"))
                n = np.array(b["doc_tokens"], np.int64)
                ends = np.cumsum(n)
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(b["doc_ids"], pa.int64()), "start": pa.array(ends - n + b["before"] + b["first_token"]),
                    "n_tokens": pa.array(n), "ids": pa.array([raw[4 * (e - k):4 * e] for e, k in zip(ends.tolist(), n.tolist())], pa.binary())})

    # There is one shard per writing task, so the table of their totals is small.
    return blocks.join(F.broadcast(shards), "shard").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_document(block: dict, i: int) -> np.ndarray:
    """The ids of document ``i`` of one block row, without decoding the others."""
    symbols = np.frombuffer(block["symbols"], "<u4" if block["wide"] else "<u2")
    start = sum(block["doc_symbols"][:i])
    decoder = Decoder(np.frombuffer(block["rules"], "<u4").reshape(-1, 2), block["base"])
    return decoder.expand(symbols[start:start + block["doc_symbols"][i]])
