"""Tokenised documents packed into as few fixed-size training sequences as possible."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from latewing.llm.storage import stored
from latewing.llm.transducers import byte_signs

PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
MOST_WORDS = 200_000
# Turns in which parts exchange all bins with gaps, and turns in all.
EXCHANGES, MOST_TURNS = 3, 8


class WordEncoder:
    """Token ids of whole texts for a lower-casing word-end vocabulary, as little-endian 32-bit bytes.

    Each word's ids are made by the tokenizer library once and remembered while the word is
    frequent. Texts that spell a special token go to the library whole.
    """

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.model, self.signs = self.library.model, byte_signs()
        self.known: dict[str, bytes] = {}

    def _learn(self, word: str) -> bytes:
        signs = word if word.isascii() and word.isprintable() else "".join([self.signs[b] for b in word.encode()])
        ids = self.known[word] = np.array([t.id for t in self.model.tokenize(signs)], dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, without added begin or end tokens."""
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        # Letter by letter, as the library does: a sigma at a word's end has no form of its own.
        plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        words = PRETOKEN.findall(plain.lower())
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        known = self.known
        return b"".join([known.get(w) or self._learn(w) for w in words])


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document.

    A document is its whole text's ids and ``end_id``; only documents longer than
    ``capacity`` are cut, each piece but the last as long as that. ``tokenizer`` is a
    tokenizer file on every machine. Null texts are empty: one piece with ``end_id`` alone.
    """
    end = int(end_id).to_bytes(4, "little")
    width = 4 * capacity

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for rows in batches:
            out = []
            for i, text in enumerate(rows["text"]):
                ids = encoder.encode(text or "") + end
                out += [(i, at // width, at // 4, min(width, len(ids) - at) // 4, crc32(ids[at:at + width]))
                        for at in range(0, len(ids), width)]
            pieces = pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids_crc32"])
            pieces.insert(0, "id", rows["id"].take(pieces.pop("row")).array)
            yield pieces

    known = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = known.schema["id"].dataType.simpleString()
    return known.mapInPandas(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can beat.

    For each threshold t up to half the capacity, items over capacity - t count as a whole bin
    and items under t as nothing; what such dual-feasible sizes add up to bounds the bins from
    below. The best threshold counts.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1]
    size = count * np.arange(capacity + 1)
    t = np.arange(capacity // 2 + 1)
    counts, sizes = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(size))
    whole = counts[-1] - counts[capacity - t + 1]
    middle = sizes[capacity - t + 1] - sizes[t]
    return int(np.max(whole + -(-middle // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the fullest bin that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of rooms is set while some bin has room for r more
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, opened
            opened += 1
        bins[i], offsets[i] = at, capacity - room
        if left := room - length:
            free[left].append(at)
            rooms |= 1 << left
    return bins, offsets


def _part_packer(capacity: int, turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one part; ``settled`` marks the bins that need no further turn."""
    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop(columns="_part")
        part = part.sort_values(list(part.columns), ignore_index=True)  # the same result if a task runs again
        lengths = part["length"].to_numpy(dtype=np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths)
        if last:
            settled = np.ones(len(filled), dtype=bool)
        elif turn > EXCHANGES or len(filled) == fewest_bins(lengths, capacity):
            settled = np.arange(len(filled)) != filled.argmin()
        else:
            settled = filled == capacity
        ids = -((turn << 57) + (int(key[0]) << 32) + bins + 1)
        return part.assign(sequence_id=ids, offset=offsets, settled=settled[bins])

    return run


def pack(pieces: DataFrame, capacity: int = 4096, part_rows: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds more than ``capacity`` of ``length``.

    Pieces as long as a sequence get one each. The others are dealt evenly into parts of about
    ``part_rows`` and packed best-fit decreasing, part by part. A part is certified if it needs
    no more bins than its lower bound; then only its emptiest bin, else every bin with a gap,
    gives its pieces back. These are dealt anew into parts of the same size and packed again. After EXCHANGES
    turns every part keeps all but its emptiest bin, so few pieces are left, and these end in one part, or
    where they are after MOST_TURNS. ``length`` must be from 1 to ``capacity``. Rows may repeat, and equal ones
    share a part; an empty table stays empty.
    """
    whole = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = pieces.where(F.col("length") < capacity)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + \
        ", sequence_id long, offset long, settled boolean"
    done, rows, turn = [whole], left.count(), 0
    while rows:
        turn += 1
        parts = -(-rows // part_rows)
        last = parts == 1 or turn == MOST_TURNS
        mixed = F.pmod(F.xxhash64(F.lit(turn), *[F.col(f"`{c}`") for c in pieces.columns]), F.lit(parts))
        packed = stored(left.withColumn("_part", mixed).groupBy("_part").applyInPandas(_part_packer(capacity, turn, last), schema), "packed")
        done.append(packed.where("settled").drop("settled"))
        left = packed.where("not settled").select(*pieces.columns)
        rows = 0 if last else left.count()
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
