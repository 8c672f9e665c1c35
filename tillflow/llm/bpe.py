"""Byte-level BPE encoding and decoding in linear time.

Bytes are read as Latin-1 characters, so that a text automaton can search them.
A piece of text is covered from left to right with the longest token that may
follow the one before it; where no token fits, the last choice is shortened. Two
tokens may be neighbours exactly when merging their joined bytes would give them
back, which is remembered per pair. The result equals that of merging by
rank, without the repeated scans that merging long pieces needs.
"""

from __future__ import annotations

import base64
import os
import re

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tillflow.llm.columns import with_row_results
from tillflow.llm.text import map_rows

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A lone space between two other characters always starts a new piece.
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> bytes:
    """A rank file as it is: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder for one rank file. Special tokens are ordinary text."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, remembered: int = 300_000):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.raw = {rank: token.encode("latin-1") for token, rank in self.ids.items()}
        self.pieces = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.made_of: dict[int, tuple[int, int]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.known: dict[str, tuple[int, ...]] = {}  # of stretches between lone spaces
        self.covered: dict[str, tuple[int, ...]] = {}  # of pieces
        self.remembered = remembered

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge made ``token``, which is over one byte long."""
        if token not in self.made_of:
            parts = list(self.tokens[token])
            while len(parts) > 2:
                _, at = min((self.ids.get(a + b, 2**31), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.made_of[token] = self.ids[parts[0]], self.ids[parts[1]]
        return self.made_of[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge would ever have crossed the border between two tokens.

        Undoes their merges from the last to the first. At each step the two parts at
        the border would have merged, had that merge come before the one just undone.
        """
        tokens, before = self.tokens, len(self.ids) + 2**31
        while True:
            a, b = tokens[left], tokens[right]
            if self.ids.get(a + b, before) < before:
                return False
            if len(a) == len(b) == 1:
                return True
            if len(b) == 1 or len(a) > 1 and left > right:
                before, left = left, self._halves(left)[1]
            else:  # of equal merges, the one further left comes first
                before, right = right + 1, self._halves(right)[0]

    def _prefix(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.tokens[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1)
                                        if text[:n] in self.ids), None)
        return self.shorter[token]

    def _cover(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        text = piece.encode().decode("latin-1")
        if (token := self.ids.get(text)) is not None:
            return [token]
        longest, lengths, neighbours = self.automaton.iter_long, self.lengths, self.neighbours
        found: list[int] = []
        dead: set[int] = set()
        at, last, size = 0, None, len(text)
        token = next(longest(text))[1]
        while True:
            while token is not None:
                if (end := at + lengths[token]) not in dead:
                    if last is None:
                        break
                    if (fits := neighbours.get((last, token))) is None:
                        fits = neighbours[last, token] = self._stay_apart(last, token)
                    if fits:
                        break
                token = self._prefix(token)
            if token is None:
                dead.add(at)
                token = found.pop()
                at -= lengths[token]
                last, token = found[-1] if found else None, self._prefix(token)
                continue
            found.append(token)
            if end == size:
                return found
            at, last = end, token
            token = next(longest(text, at))[1]

    def encode(self, text: str | None) -> list[int]:
        """Token ids of the whole text; null and empty texts have none."""
        if len(self.known) >= self.remembered:
            self.known.clear()
        if len(self.covered) >= self.remembered:
            self.covered.clear()
        if len(self.neighbours) >= 4 * self.remembered:
            self.neighbours.clear()
        first, *rest = _LONE_SPACE.split(text or "")
        known, out = self.known, self._stretch(first)
        for stretch in rest:
            ids = known.get(stretch)
            if ids is None:
                ids = self._stretch(" " + stretch)
                if len(stretch) <= 64:
                    known[stretch] = tuple(ids)
            out += ids
        return out

    def _stretch(self, text: str) -> list[int]:
        covered, out = self.covered, []
        for piece in self.pieces(text):
            ids = covered.get(piece)
            if ids is None:
                ids = self._cover(piece)
                if len(piece) <= 64:
                    covered[piece] = tuple(ids)
            out += ids
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.raw.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column; every other column stays.

    A column already named ``into`` is replaced. Null and empty texts get an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a rank file is under a few MB

    def make():
        bpe = ByteBpe(shared.value)
        return lambda rows: {into: [bpe.encode(t) for t in rows[text]]}

    return with_row_results(docs, [text], make, f"{into} array<int>")


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; null arrays give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        bpe = ByteBpe(shared.value)
        return lambda rows: {into: [bpe.decode(x or []) for x in rows[ids]]}

    return with_row_results(docs, [ids], make, f"{into} binary")


def round_trip_digests(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Encode and decode each text and keep only digests: a fingerprint of a tokenised corpus.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256``. Both directions run in one pass, so no ids leave the task.
    """
    from hashlib import sha256

    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        bpe = ByteBpe(shared.value)
        decimal = {k: str(k) for k in bpe.tokens}

        def step(rows):
            out = {"doc_id": rows["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for t in rows[text]:
                ids = bpe.encode(t)
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(sha256(" ".join([decimal[k] for k in ids]).encode()).hexdigest())
                out["decoded_sha256"].append(sha256(bpe.decode(ids)).hexdigest())
            return out
        return step

    return map_rows(docs.select("doc_id", text), make,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
