"""Token ids of whole texts for a word-end vocabulary, made from a trie of their distinct words, and back to text."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from latewing.llm.packing import PRETOKEN
from latewing.llm.transducers import byte_signs

# Texts are cut into words in groups of about this many characters; so many words and token pairs are remembered.
GROUP_CHARS = 2_000_000
MOST_WORDS, MOST_PAIRS = 300_000, 1_000_000


def trie_branches(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """The trie of distinct ``words``, depth first: each word, and the depth where its branch leaves the path before it."""
    before = ""
    for word in sorted(words):
        yield len(os.path.commonprefix((before, word))), word
        before = word


class TrieEncoder:
    """Encodes words by the merges of a byte-pair vocabulary, working on each shared prefix once.

    A token sequence is an encoding exactly if every two neighbours stay apart when they are
    encoded alone. So each prefix has one possible last token, and what comes before it is the
    encoding of a shorter prefix. A node of the trie holds that last token; a word's ids are
    read backwards along its path. The last sign of a word carries the vocabulary's word end.
    """

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        model = parsed["model"]
        self.word_end = model["end_of_word_suffix"] or ""
        ids: dict[str, int] = model["vocab"]
        self.longest = max(map(len, ids))
        # Tokens inside words and tokens that end words, each with the tokens that it was compared with before.
        inner = {t: i for t, i in ids.items() if not (self.word_end and t.endswith(self.word_end))}
        final = {t.removesuffix(self.word_end): i for t, i in ids.items() if self.word_end and t.endswith(self.word_end)} or inner
        self.inner_ids, self.final_ids = ({t: i.to_bytes(4, "little") for t, i in part.items()} for part in (inner, final))
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.added = {text: np.array([i], dtype="<u4").tobytes() for text, i in added.items()}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        names = {i: token for token, i in (ids | added).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.library, self.assigned = Tokenizer.from_str(definition), set()
        self.splitter = Split(Regex(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]), "removed", invert=True)
        self.signs = str.maketrans({chr(b): s for b, s in enumerate(byte_signs())})
        self.forget_pairs()
        self.known: dict[str, bytes] = {}

    def forget_pairs(self) -> None:
        """Drop what is known of neighbouring tokens."""
        self.pairs = 0
        self.inner: dict[str, dict[str, bool]] = {t: {} for t in self.inner_ids}
        self.final: dict[str, dict[str, bool]] = {t: {} for t in self.final_ids} if self.word_end else self.inner

    def stay_apart(self, left: str, right: str, word_end: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding (an empty ``left``: begin one)."""
        self.pairs += 1
        parts = [*left, *right[:-1], right[-1] + word_end]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == [t for t in (left, right + word_end) if t]

    def last_token(self, path: list[str], word: str, end: int, tokens: dict[str, dict[str, bool]]) -> str:
        """The last token of ``word[:end]``, one of ``tokens``; ``path`` holds those of all shorter prefixes."""
        for start in range(end - self.longest if end > self.longest else 0, end):
            before = tokens.get(word[start:end])
            if before is not None:
                left = path[start]
                fits = before.get(left)
                if fits is None:
                    word_end = self.word_end if tokens is self.final else ""
                    fits = before[left] = self.stay_apart(left, word[start:end], word_end)
                if fits:
                    return word[start:end]
        raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, written in byte signs, as little-endian 32-bit integers."""
        if self.pairs > MOST_PAIRS:
            self.forget_pairs()
        encoded, path = {}, [""]
        for depth, word in trie_branches(words):
            del path[depth + 1:]
            for end in range(len(path), len(word)):
                path.append(self.last_token(path, word, end, self.inner))
            token = self.last_token(path, word, len(word), self.final)
            ids, end = [self.final_ids[token]], len(word) - len(token)
            while end:
                token = path[end]
                ids.append(self.inner_ids[token])
                end -= len(token)
            encoded[word] = b"".join(ids[::-1])
        return encoded

    def holds_unassigned(self, text: str) -> bool:
        """Whether Python's Unicode tables lack a character, which other libraries may call a letter or digit."""
        new = set(text) - self.assigned
        self.assigned.update(c for c in new if unicodedata.category(c) != "Cn")
        return not new <= self.assigned

    def words_of(self, text: str) -> list[str]:
        """The words of a text in lower case; strings of added tokens stay whole."""
        if self.added_pattern and any(s in text for s in self.added):
            parts = self.added_pattern.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words_of(part))]
        if not text.isascii() and self.holds_unassigned(text):
            return [w for w, _ in self.splitter.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        # Each letter on its own: a sigma at a word's end has no form of its own.
        plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return PRETOKEN.findall(plain.lower())

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet, all in one trie."""
        if len(self.known) > MOST_WORDS:
            self.known = {}
        new = {w: w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.signs)
               for w in words if w not in self.known and w not in self.added}
        encoded = self.encode_words(set(new.values()))
        self.known.update({w: encoded[signs] for w, signs in new.items()})
        self.known.update(self.added)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of every text, without begin or end tokens."""
        out, group, chars = [], [], 0

        def finish() -> None:
            self.learn(set().union(*group))
            out.extend(b"".join(map(self.known.__getitem__, words)) for words in group)
            group.clear()

        for text in texts:
            group.append(self.words_of(text or ""))
            chars += len(text or "")
            if chars > GROUP_CHARS:
                finish()
                chars = 0
        finish()
        return out

    def decode(self, ids: bytes) -> str:
        """The names of all tokens, special ones included, with a space between them.

        Vocabularies that define no decoder are read so; ids without a token are left out.
        """
        names = self.names
        numbers = np.frombuffer(ids, dtype="<u4")
        if len(numbers) and int(numbers.max()) >= len(names):
            numbers = numbers[numbers < len(names)]
        return " ".join(map(names.__getitem__, numbers.tolist()))


@cache
def trie_encoder(path: str) -> TrieEncoder:
    """One encoder for each Python worker."""
    with open(path, encoding="utf-8") as file:
        return TrieEncoder(file.read())


def round_trip(text: Column, tokenizer: str) -> Column:
    """A struct of ``ids`` (little-endian 32-bit integers) and the text ``decoded`` from them.

    ``tokenizer`` is a tokenizer file on every machine. Null and empty texts have no ids and
    decode to the empty text. One function does both, so a task needs one Python process.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = trie_encoder(tokenizer)
        for texts in batches:
            ids = encoder.encode(texts)
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, "ids binary, decoded string")(text)
