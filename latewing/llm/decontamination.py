"""Search for benchmark passages in documents, allowing a bounded number of edits."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
BLOCK_CHARS = 8_000_000
MATCHES = "array<struct<item_id:string,distance:int>>"


def plain_words(text: str | None) -> str:
    """Letters and digits in lower case, with one space for everything between them."""
    return " ".join(WORDS.findall((text or "").lower()))


def least_distance(pattern: str, text: str, budget: int) -> int | None:
    """The fewest edits that turn ``pattern`` into some part of ``text``, or None if over ``budget``.

    One column of the edit table is held as two bit vectors of rises and falls, so a
    character of ``text`` costs a few operations on whole numbers.
    """
    if not pattern:
        return 0
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls, distance = full, 0, len(pattern)
    best = distance
    for c in text:
        equal = where.get(c, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & top) - bool(down & top)
        if distance < best:
            best = distance
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
    return best if best <= budget else None


class PassageFinder:
    """Finds items in texts by exact pieces.

    An item with a budget of k edits is split into k + 1 pieces; a match leaves one of them
    untouched, and in the ring of pieces one such piece is followed by one with at most one edit.
    So after an exact hit, half of the next piece must stand in its place, or one place beside it;
    then the edit distance is computed in the stretch of text around it. Items are compared as plain words; those without any are never found.
    """

    def __init__(self, items: list[tuple[str, str]], edit_share: float) -> None:
        self.items = [(key, words, int(len(words) * edit_share)) for key, text in items if (words := plain_words(text))]
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int, str, str]]] = {}
        for i, (_, words, budget) in enumerate(self.items):
            cuts = [len(words) * n // (budget + 1) for n in range(budget + 2)]
            for a, b, c in zip(cuts, cuts[1:], [*cuts[2:], cuts[-1]]):  # nothing follows the last piece
                places.setdefault(words[a:b], []).append((i, a, words[b:(b + c) // 2], words[(b + c) // 2:c]))
        for piece, at in places.items():
            self.pieces.add_word(piece, (len(piece), at))
        if places:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[str, int]]:
        """(item, edits) for every item that ``text`` holds, each once with its fewest edits."""
        if not self.items:
            return []
        words = f" {plain_words(text)} "
        spans: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.pieces.iter(words):
            for i, offset, near, far in places:
                after = end + 1
                if not (words.startswith(near, after) or words.startswith(far, after := after + len(near))
                        or words.startswith(far, after - 1) or words.startswith(far, after + 1)):
                    continue
                _, item, budget = self.items[i]
                begin = end - size + 1 - offset - budget
                stop = begin + len(item) + 2 * budget
                known = spans.setdefault(i, [])
                if known and begin <= known[-1][1]:
                    known[-1] = [min(begin, known[-1][0]), max(stop, known[-1][1])]
                else:
                    known.append([begin, stop])
        found = []
        for i, known in spans.items():
            key, item, budget = self.items[i]
            if f" {item} " in words:
                found.append((key, 0))
            elif budget:
                near = [d for a, b in known if b - a >= len(item) and
                        (d := least_distance(item, words[max(0, a):b], budget)) is not None]
                if near:
                    found.append((key, min(near)))
        return sorted(found)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of about BLOCK_CHARS characters, so that one list fits any task."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["id"], row["text"] or ""))
        size += len(block[-1][1])
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(text: Column, benchmark: DataFrame, edit_share: float = 0.1,
                      item_id: str = "item_id", item_text: str = "text") -> Column:
    """The benchmark items that each whole text holds: an array of ``item_id`` (as text) and ``distance``.

    A text holds an item if it can be turned into a part of the text, both as plain words, by
    edits of at most ``edit_share`` of its characters. The benchmark is the query set: it is
    read in blocks of bounded size, each sent to every task. Null texts hold nothing.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{item_text}`").alias("text"))
    found = [_finder(block, edit_share)(text) for block in _blocks(items.where("id is not null"))]
    return F.concat(*found) if found else F.array().cast(MATCHES)


def _finder(block: list[tuple[str, str]], edit_share: float):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PassageFinder(block, edit_share)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in finder.find(t)] for t in texts], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, MATCHES)
