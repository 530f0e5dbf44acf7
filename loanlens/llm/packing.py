"""Hierarchical packing: documents of many lengths into context windows of several sizes.

A document longer than the largest window fills whole windows first.  What is left
of each document is routed to the smallest window that holds it.  The windows are
packed from the largest down; gaps are filled with the longest documents of shorter
tiers that fit, and at last with the beginning of one that doesn't.  Finished
windows are dealt to step groups so that the groups need about equal work.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (256, 512, 1024, 2048)
# Tokens that a task gathers before it packs them, and tokens in a step group.
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 17

# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Strings that the vocabulary's tokenizer turns into one id of their own.
SPECIAL = {"<|endoftext|>": 50256}


def byte_encoder(path: str) -> Callable[[str], bytes]:
    """From a text to its token ids as little-endian unsigned 32-bit bytes, by the byte-pair ranks in the file ``path``."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL).encode
    return lambda text: np.array(encode(text, allowed_special="all"), "<u4").tobytes()


class Packer:
    """Packs the pieces of one task; pieces are (length, document, start)."""

    def __init__(self, windows: tuple[int, ...]):
        self.windows = sorted(windows)
        self.waiting: list[tuple[int, int, int]] = []

    def add(self, document: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        largest = self.windows[-1]
        whole = length - length % largest
        for start in range(0, whole, largest):
            yield [(largest, document, start)]
        if length > whole:
            self.waiting.append((length - whole, document, whole))

    def pack(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows of what waits.  What fills none goes on waiting, or, at last, is cut at powers of two."""
        pieces, rest = sorted(self.waiting), []
        for size, below in zip(self.windows[::-1], [*self.windows[-2::-1], 0]):
            while pieces and pieces[-1][0] > below:
                window = [pieces.pop()]
                gap = size - window[0][0]
                while gap and pieces:
                    fits = bisect_right(pieces, (gap, float("inf"), 0))
                    if fits:
                        window.append(pieces.pop(fits - 1))
                    else:
                        length, document, start = pieces.pop(0)
                        window.append((gap, document, start))
                        insort(pieces, (length - gap, document, start + gap))
                    gap -= window[-1][0]
                if gap:
                    rest += window
                else:
                    yield window
        self.waiting = rest
        if last:
            self.waiting = []
            left = sum(piece[0] for piece in rest)
            while left:
                size = min(self.windows[-1], 1 << left.bit_length() - 1)
                window, gap = [], size
                while gap:
                    length, document, start = rest.pop()
                    window.append((min(length, gap), document, start))
                    if length > gap:
                        rest.append((length - gap, document, start + gap))
                    gap -= window[-1][0]
                left -= size
                yield window


def _step_groups(windows: list[list[tuple[int, int, int]]], step_tokens: int) -> list[int]:
    """The step group of each window: groups get equal shares of each window size and of the work in attention."""
    work = [(sum(p[0] for p in w), sum(p[0] ** 2 for p in w)) for w in windows]
    groups = max(1, round(sum(size for size, _ in work) / step_tokens))
    dealt = [0] * len(windows)
    for place, i in enumerate(sorted(range(len(windows)), key=work.__getitem__, reverse=True)):
        turn, at = divmod(place, groups)
        dealt[i] = groups - 1 - at if turn % 2 else at
    return dealt


COLUMNS = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
           "sequence_id long, offset long, window int, step_group long")


def pack_documents(documents: DataFrame, ranks_path: str | None = None, windows: tuple[int, ...] = WINDOWS,
                   end_id: int = 1, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """A row for each piece of a document in a window.

    ``token_ids`` are the piece's ids (unsigned 32-bit, little-endian), ``start`` its
    place in the document's ids, ``sequence_id`` and ``offset`` its window and its
    place there, ``window`` the window's size.  Each document ends with ``end_id``, so
    an empty or null text has that id alone.  ``windows`` are powers of two.  Every
    window is full: what is left at the end of a task is cut into shorter windows
    at powers of two, down to one token.  Tasks pack the documents that they read
    and nothing is shuffled.  ``ranks_path`` is a file of byte-pair ranks,
    by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    if any(w & (w - 1) for w in windows):
        raise ValueError("window sizes must be powers of two")
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = byte_encoder(path), Packer(windows)
        end = np.array([end_id], "<u4").tobytes()
        held: dict[int, tuple[object, bytes]] = {}
        counts = {"window": 0, "group": 0, "document": 0}
        base = TaskContext.get().partitionId() << 40

        def rows(done: list[list[tuple[int, int, int]]]) -> pd.DataFrame:
            groups, out = _step_groups(done, step_tokens), []
            for window, group in zip(done, groups):
                offset, size = 0, sum(piece[0] for piece in window)
                for length, document, start in window:
                    doc_id, ids = held[document]
                    out.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                base + counts["window"], offset, size, base + counts["group"] + group))
                    offset += length
                counts["window"] += 1
            counts["group"] += max(groups, default=-1) + 1
            waiting = {document for _, document, _ in packer.waiting}
            for document in [d for d in held if d not in waiting]:
                del held[document]
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in COLUMNS.split(", ")])
            return frame.astype({"doc_id": "Int64"})

        done, pooled = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = (encode(text) if text else b"") + end
                held[counts["document"]] = (doc_id, ids)
                done += packer.add(counts["document"], len(ids) // 4)
                counts["document"] += 1
                pooled += len(ids) // 4
                if pooled >= POOL_TOKENS:
                    done += packer.pack(last=False)
                    yield rows(done)
                    done, pooled = [], 0
        done += packer.pack(last=True)
        if done:
            yield rows(done)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, COLUMNS)
