"""A byte-pair vocabulary compiled into transducers that count tokens without building them."""

from __future__ import annotations

import json

import regex

LETTERS_APART = regex.compile(r"(?<=\p{L}) (?=\p{L})")
CHUNK = 1 << 16
MOST_STATES, MOST_WORDS = 300_000, 150_000


def byte_signs() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeTransducer:
    """Counts the tokens of one pre-token, reading it sign by sign.

    A token sequence is the vocabulary's encoding exactly if every two neighbours stay apart
    when encoded alone. So each prefix has one possible last token, and the machine needs to
    remember only the places where a longer token could still begin: the last token before
    each, and how many tokens stood there. Those make up a state; each transition holds the
    change in the token count. States and transitions are compiled when first met.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.tokens = {t: t for t in vocabulary}  # one string for each token, however many states hold it
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.begins = {t[:n] for t in vocabulary for n in range(1, len(t) + 1)}
        self.apart: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop compiled states; they are compiled again when needed."""
        self.apart.clear()
        # A state: the open text, and for each place in it (last token before, tokens there less tokens now).
        self.states: list[tuple[str, tuple]] = [("", ((None, 0),))]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def encode(self, signs: str) -> list[str]:
        """The tokens of a short text, by applying the merges in order."""
        parts = list(signs)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: str | None, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        key = (left or "", right)
        if key not in self.apart:
            self.apart[key] = self.encode(key[0] + right) == [t for t in key if t]
        return self.apart[key]

    def compile(self, state: int, sign: str) -> tuple[int, int]:
        """The next state and the change in the token count."""
        text, places = self.states[state]
        text += sign
        for k, place in enumerate(places):
            last = self.tokens.get(text[k:]) if place else None
            if last and self.stay_apart(place[0], last):
                change = place[1] + 1
                break
        else:
            raise ValueError(f"no token for {sign!r}")
        left = [(p[0], p[1] - change) if p and text[k:] in self.begins else None for k, p in enumerate(places)]
        skip = next((k for k, p in enumerate(left) if p), len(left))
        new = (text[skip:], (*left[skip:], (last, 0)))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
            self.moves.append({})
        self.moves[state][sign] = number, change
        return number, change

    def count(self, signs: str) -> int:
        """Tokens of one pre-token."""
        if len(self.states) > MOST_STATES:
            self.forget()
        state = total = 0
        moves = self.moves
        for sign in signs:
            state, change = moves[state].get(sign) or self.compile(state, sign)
            total += change
        return total


class TokenCounter:
    """Counts the tokens of whole texts for a byte-level vocabulary in a tokenizer's JSON file.

    A long text is cut into chunks. A chunk's map is the text before its first certain
    pre-token boundary, the count between its first and last one, and the text after that;
    maps compose associatively, so chunks are combined in pairs.
    """

    PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        if (parsed["pre_tokenizer"].get("type"), parsed["normalizer"]) != ("ByteLevel", None):
            raise ValueError("only byte-level vocabularies without a normalizer can be compiled")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in parsed["model"]["merges"]]
        self.machine = MergeTransducer(parsed["model"]["vocab"], merges)
        self.signs = byte_signs()
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.special_split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.known: dict[str, int] = {}

    def pretoken(self, word: str) -> int:
        """Tokens of one pre-token; frequent ones are remembered."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        plain = word.replace(" ", "Ġ") if word.isascii() and word.isprintable() else "".join(
            self.signs[b] for b in word.encode("utf-8", "replace"))
        n = self.known[word] = self.machine.count(plain)
        return n

    def span(self, text: str) -> int:
        """Tokens of a text that begins and ends at pre-token boundaries."""
        known = self.known
        return sum([known.get(w) or self.pretoken(w) for w in self.PRETOKEN.findall(text)])

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(text before the first sure boundary, tokens up to the last, text after it); (chunk, None, "") without one."""
        first = LETTERS_APART.search(chunk)
        if not first:
            return chunk, None, ""
        at = len(chunk)
        last = None
        while last is None:
            at = max(first.start(), at - 256)
            *_, last = [None, *LETTERS_APART.finditer(chunk, at)]
        return chunk[:first.start()], self.span(chunk[first.start():last.start()]), chunk[last.start():]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks read as one."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.span(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        """Tokens of ``text``, in which the special tokens' strings count as one each."""
        if self.special_split and any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if len(text) <= CHUNK:
            return self.span(text)
        maps = [self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return self.span(head) + (inner or 0) + self.span(tail)


def token_counter(path: str) -> TokenCounter:
    """The counter for a tokenizer file on the machine that runs this."""
    with open(path, encoding="utf-8") as file:
        return TokenCounter(file.read())
