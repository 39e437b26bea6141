"""Token ids of whole columns of text with a public byte-level tokenizer.

A byte-level tokenizer first splits text into words, numbers, runs of other
signs and white space, then encodes each piece on its own.  Here the split is
done for a whole chunk of texts with array operations, and each distinct piece
is encoded once.  The ids equal those of the ``tokenizers`` library for the same
file; texts that hold one of the tokenizer's special strings, and all texts of
tokenizers of another kind, are encoded by that library directly.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from array import array
from functools import lru_cache

import numpy as np

from procurelake.llm.arrays import Texts

REMEMBERED = 300_000  # distinct pieces kept between chunks
SPACE, LETTER, NUMBER, OTHER = range(4)
# Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# The endings that such tokenizers split off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    categories = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    kinds[categories == "L"], kinds[categories == "N"] = LETTER, NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the rest follow from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenEncoder:
    """Encodes with the tokenizers file at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and model["type"] == "BPE"
                         and not split.get("add_prefix_space") and not spec.get("normalizer"))
        if self.by_piece:
            import tiktoken

            letters = byte_alphabet()
            ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()
                     if token not in self.special}
            self.pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
            self.kinds = character_kinds()
            self.known: dict[int, bytes] = {}

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def piece_starts(self, text: str, cuts: np.ndarray) -> np.ndarray:
        """Where pieces begin, in characters; ``cuts`` are the starts of texts."""
        char = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.kinds[char]
        n = len(char)
        first = np.zeros(n + 1, bool)
        first[cuts] = True
        begins, ends = first[:n], first[1:].copy()
        ends[-1] = True
        before, after = np.empty_like(kind), np.empty_like(kind)
        before[1:], after[:-1], before[0], after[-1] = kind[:-1], kind[1:], OTHER, SPACE
        blank = kind == SPACE
        joined = np.zeros(n, bool)  # a plain space before this character belongs to its piece
        joined[1:] = (char[:-1] == 0x20) & ~begins[1:]
        start = np.where(blank, (before != SPACE) | (after != SPACE) & ~ends, (kind != before) & ~joined) | begins
        mark = np.flatnonzero(char == 0x27)
        if len(mark):
            alone = begins[mark] | (before[mark] == LETTER) | (before[mark] == NUMBER) | (
                (before[mark] == SPACE) & ~joined[mark])
            for at in mark[alone].tolist():
                for ending in ENDINGS:
                    stop = at + 1 + len(ending)
                    if text.startswith(ending, at + 1) and not begins[at + 1:stop].any():
                        start[at + 1:stop] = False
                        if stop < n:
                            # A space keeps its own rule; anything else begins a piece here.
                            start[stop] = True
                        break
        return np.flatnonzero(start)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the bounds of each text's ids."""
        raw = texts.data.tobytes()
        spans = list(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()))
        if not self.by_piece or any(s.encode() in raw for s in self.special):
            ids = [self.whole(raw[a:b].decode("utf-8", "replace")) for a, b in spans]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        if not raw:
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        points = texts.code_points
        cuts = points[texts.offsets]
        start = self.piece_starts(raw.decode("utf-8"), cuts[cuts < points[-1]])
        start = np.flatnonzero((texts.data & 0xC0) != 0x80)[start]
        end = np.append(start[1:], len(raw))
        distinct, index, inverse = np.unique(texts.hashes(start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = []
        for key, a, b in zip(distinct.tolist(), start[index].tolist(), end[index].tolist()):
            found = self.known.get(key)
            if found is None:
                found = self.known[key] = array("I", self.pieces.encode_ordinary(raw[a:b].decode("utf-8"))).tobytes()
            ids.append(found)
        many = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        place, count = (np.cumsum(many) - many)[inverse], many[inverse]
        bounds = np.concatenate([[0], np.cumsum(count)])
        out = flat[np.arange(bounds[-1]) + np.repeat(place - bounds[:-1], count)]
        return out, bounds[np.searchsorted(start, texts.offsets)]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TokenEncoder:
    """One encoder per worker process, with the pieces that earlier tasks met."""
    return TokenEncoder(path)
