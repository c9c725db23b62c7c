"""Pack tokenized documents into fixed windows with little padding.

Documents longer than a window are first cut into full windows, which need
no packing. The rest of each document goes to a packing group of bounded
size; inside a group, best-fit decreasing takes the pieces from longest to
shortest and puts each into the tightest open window, which a segment tree
over remaining capacities finds in a few steps.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.llm.storage import documents, stored

WINDOW = 2048
END_ID = 1
GROUP_PIECES = 20_000
#: How byte-level tokenizers split a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class TextEncoder:
    """Token ids of whole texts as little-endian bytes.

    Reads the vocabulary of a byte-level ``tokenizers`` file, whose ids are
    merge ranks, into the faster ``tiktoken`` encoder; both give the same ids.
    """

    def __init__(self, tokenizer_path: str):
        import tiktoken

        with open(tokenizer_path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Such files write printable Latin-1 bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = sorted(set(range(256)) - set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._path = tokenizer_path
        self._slow = None
        self._encoding = tiktoken.Encoding(os.path.basename(tokenizer_path), pat_str=WORD_PATTERN,
                                           mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> bytes:
        try:
            ids = self._encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            # Its pattern search gives up on very long runs of white space.
            if self._slow is None:
                from tokenizers import Tokenizer
                self._slow = Tokenizer.from_file(self._path)
            ids = np.array(self._slow.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False).tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``window`` ids: where it starts in its document, its length and checksum.

    A null text counts as empty and gives one piece that holds the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer_path)
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = memoryview(encode(text or "") + end)
                n = len(ids) // 4
                out += [(doc, s, min(window, n - s), zlib.crc32(ids[4 * s:4 * (s + window)]), n)
                        for s in range(0, n, window)]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, _PIECE)


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window number and offset of each piece.

    The tree's leaves are the remaining capacities 0..window; a node tells
    whether any open window below it has that much room.
    """
    size = 1 << window.bit_length()
    tree = bytearray(2 * size)
    open_at: list[list[int]] = [[] for _ in range(window + 1)]
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    n_bins = 0

    def put(room: int, number: int) -> None:
        open_at[room].append(number)
        node = room + size
        while node and not tree[node]:
            tree[node] = 1
            node >>= 1

    def tightest(least: int) -> int | None:
        node = least + size
        if tree[node]:
            return least
        while node > 1 and (node & 1 or not tree[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - size

    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if room is None:
            number, room, n_bins = n_bins, window, n_bins + 1
        else:
            number = open_at[room].pop()
            if not open_at[room]:
                node = room + size
                tree[node] = 0
                while node > 1 and not tree[node ^ 1]:
                    node >>= 1
                    tree[node] = 0
        bins[i], offsets[i] = number, window - room
        if room > length:
            put(room - length, number)
    return bins, offsets


def pack_pieces(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` ids.

    Pieces are dealt evenly to groups of about ``group_pieces``, one task
    each, so that a group's size does not depend on any key of the data.
    ``pieces`` should be a written table, as it is read twice.
    """
    n_groups = -(-pieces.where(F.col("length") < window).count() // group_pieces) or 1
    schema = pieces.select(F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "*").schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        bins, offsets = best_fit_decreasing(table["length"].to_numpy(), window)
        group = table["group"][0].as_py()
        # Full windows take the even numbers, packed ones the odd numbers.
        ids = ((group << 32) + bins) * 2 + 1
        table = table.drop_columns("group").add_column(0, "offset", pa.array(offsets)).add_column(0, "sequence_id", pa.array(ids))
        yield from table.to_batches(max_chunksize=10_000)

    full = pieces.where(F.col("length") == window).select(
        (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "*")
    rest = (pieces.where(F.col("length") < window).repartition(n_groups)
            .withColumn("group", F.spark_partition_id().cast("long")).mapInArrow(pack, schema))
    return full.unionByName(rest)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Pack all rows of ``docs``; every token id lies in exactly one piece.

    Repeated rows are packed as often as they occur, and a null id stays null.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer_path, window=window), "pieces"), window)


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    The tokenizer's file is found through the environment variable
    ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, packed."""
    return pack_corpus(spark, documents(spark, folder), folder)
