"""Packing tokenised documents into full training windows.

A document fills whole windows first. Within a block of documents the longest
tails open windows, and each gap is filled with the best fitting shorter tail;
a last gap takes a cut from the next tail. What remains at the end of a block is
cut into shorter windows, whose sizes are powers of two and which are full as
well. Blocks are packed where the documents are read, so nothing is shuffled and
a lost task only repeats its own block.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 1024
BLOCK_DOCUMENTS = 4096
BLOCK_TOKENS = 1 << 23
STEP_WINDOWS = 8
END_OF_TEXT = "<|endoftext|>"
CACHED_WORDS = 400_000
#: Splits a text into the pieces that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier int, step_id long"


class _Words(dict):
    """Ids of words as they follow a space, encoded when first met."""

    def __init__(self, bpe: tiktoken.Encoding):
        super().__init__()
        self._bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise LookupError("white space beside a space joins the next piece")
        ids = array("I", self._bpe.encode_ordinary(" " + word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Byte-level BPE ids of whole texts, as unsigned 32-bit integers in bytes.

    A space between two visible characters always starts a new piece, so words
    are encoded once and looked up afterwards. Texts with other white space
    beside a space are encoded in one go.
    """

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._words = _Words(self._bpe)

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if END_OF_TEXT not in text and first and not first[-1].isspace():
            try:
                return array("I", self._bpe.encode_ordinary(first)).tobytes() + b"".join(map(self._words.__getitem__, rest))
            except LookupError:
                pass
        return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(document, start, length)`` pieces that hold every token once.

    Every window is full, but for those of the last remainder, whose sizes are
    powers of two. Documents of length 0 give no piece.
    """
    windows = [[(d, at, window)] for d, n in enumerate(lengths) for at in range(0, n - window + 1, window)]
    tails = sorted((n % window, d, n - n % window) for d, n in enumerate(lengths) if n % window)
    last: list[tuple[int, int, int]] = []
    while tails:
        size, d, start = tails.pop()
        pieces, gap = [(d, start, size)], window - size
        while gap and tails:
            fits = bisect_right(tails, (gap, len(lengths), 0))
            size, d, start = tails.pop(fits - 1 if fits else 0)
            taken = min(size, gap)
            pieces.append((d, start, taken))
            gap -= taken
            if size > taken:
                insort(tails, (size - taken, d, start + taken))
        if gap:
            last = pieces
        else:
            windows.append(pieces)
    room, pieces = 0, []
    left = sum(size for _, _, size in last)
    for d, start, size in last:
        while size:
            if not room:
                room = 1 << left.bit_length() - 1
                windows.append(pieces := [])
            taken = min(size, room)
            pieces.append((d, start, taken))
            start, size, room, left = start + taken, size - taken, room - taken, left - taken
    return windows


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, the
    CRC-32 of its ids, the sequence's ``tier`` (its length) and ``step_id``.

    Each text is encoded whole and ended by id 0; null and empty texts give that
    one id. Null ids and repeated rows are packed like any other row.
    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every machine and
    defaults to ``TOKENIZER_DIR``. Steps gather windows of one tier, so that the
    members of a training step do equal work.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        sequence = TaskContext.get().partitionId() << 40
        steps: dict[int, list[int]] = {}
        step = sequence

        def block(ids: list, encoded: list[bytes]) -> pd.DataFrame:
            nonlocal sequence, step
            rows = []
            for pieces in pack_lengths([len(e) // 4 for e in encoded], window):
                tier, offset = sum(size for _, _, size in pieces), 0
                if steps.setdefault(tier, [0, 0])[1] % STEP_WINDOWS == 0:
                    steps[tier][0], step = step, step + 1
                steps[tier][1] += 1
                for d, start, size in pieces:
                    rows.append((ids[d], start, size, crc32(encoded[d][4 * start : 4 * (start + size)]), len(encoded[d]) // 4, sequence, offset, tier, steps[tier][0]))
                    offset += size
                sequence += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        ids, encoded, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids.append(None if pd.isna(key) else int(key))
                encoded.append(encoder.encode(text or "") + bytes(4))
                held += len(encoded[-1]) // 4
                if len(ids) == BLOCK_DOCUMENTS or held >= BLOCK_TOKENS:
                    yield block(ids, encoded)
                    ids, encoded, held = [], [], 0
        if ids:
            yield block(ids, encoded)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(pack, PIECES)
