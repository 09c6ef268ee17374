"""Exact token ids of a BPE tokenizer file, with each distinct word merged once.

Both kinds of tokenizer served here cut texts at white space before they
merge, so a word with the white space before it always gets the same ids.
Those are kept per worker, keyed by a hash of the word.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from tablewright.llm.texts import ragged, span_hashes, text_blocks, word_spans

#: The split of byte-level tokenizer files that name no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space beyond ASCII; it can join the white space after it, so such texts are encoded whole.
RARE_SPACES = "[\u0085   -     　]"
#: Words of other characters, or with control characters, are left to the tokenizer library.
PLAIN = regex.compile("[ \t\n\r!-~¡-įı-ɏ‐-‧€]*")
#: Distinct words kept per worker before the table starts anew.
MAX_WORDS = 3_000_000

_PIECE_END, _WORD_END = "\x00", "\x01"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class WordEncoder:
    """Pieces and token ids of single words."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.library = Tokenizer.from_str(content)
        model, split = spec["model"], spec["pre_tokenizer"]
        patterns = [p["pattern"]["Regex"] for p in split.get("pretokenizers", []) if p["type"] == "Split"]
        self.pattern = regex.compile(patterns[0] if patterns else BYTE_LEVEL_PATTERN)
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.special = [token["content"] for token in spec["added_tokens"]]
        suffix = model["end_of_word_suffix"] or ""
        self.suffixed = bool(suffix)
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            body = token.removesuffix(suffix) if suffix else token
            return bytes(letters[c] for c in body) + _PIECE_END.encode() * (len(body) < len(token))

        # Ranks follow the order of merging: bytes, bytes that end a word, then the merges.
        ranks = {bytes([b]): b for b in range(256)}
        names = {b: letter for letter, b in letters.items()}
        if suffix:
            ranks |= {bytes([b, 0]): 256 + b for b in range(256)}
            names |= {256 + b: letter + suffix for letter, b in letters.items()}
        for merge in model["merges"]:
            token = "".join(merge if isinstance(merge, list) else merge.split(" "))
            if ranks.setdefault(as_bytes(token), len(ranks)) == len(ranks) - 1:
                names[len(ranks) - 1] = token
        self.ids = np.array([model["vocab"].get(names[rank], 0) for rank in range(len(ranks))], np.uint32)
        ends = f"[^{_PIECE_END}{_WORD_END}]+{_PIECE_END}|{_WORD_END}" if suffix else f"[^{_PIECE_END}{_WORD_END}]+|{_PIECE_END}|{_WORD_END}"
        self.merger = tiktoken.Encoding("words", pat_str=ends, mergeable_ranks=ranks, special_tokens={})

    def plain(self, word: str) -> bool:
        """Whether ``pieces`` and ``merge`` hold for this word, or for many joined ones."""
        return PLAIN.fullmatch(word) is not None and not any(s in word for s in self.special)

    def all_plain(self, words: list[str]) -> list[bool]:
        """``plain`` of each word, mostly from one look at all of them."""
        return [True] * len(words) if self.plain(" ".join(words)) else [self.plain(word) for word in words]

    def pieces(self, word: str) -> list[str]:
        """The parts of a plain word that are merged apart from each other."""
        return self.pattern.findall(word.lower() if self.lower else word)

    def merge(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given as pieces, one word after the other, and the tokens of each word."""
        text = "".join([_PIECE_END.join(pieces) + (_PIECE_END if pieces else "") + _WORD_END for pieces in words])
        ranks = np.array(self.merger.encode_ordinary(text), np.int64)
        if not self.suffixed:
            ranks = ranks[ranks != ord(_PIECE_END)]
        ends = np.flatnonzero(ranks == ord(_WORD_END))
        return self.ids[ranks[ranks != ord(_WORD_END)]], np.diff(ends, prepend=-1) - 1

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, and the tokens of each."""
        plain = np.array(self.all_plain(words), bool)
        ids, lengths = self.merge([self.pieces(word) for word, ok in zip(words, plain) if ok])
        if plain.all():
            return ids, lengths
        merged = iter(np.split(ids, np.cumsum(lengths)[:-1]))
        rest = iter(self.library.encode_batch_fast([w for w, ok in zip(words, plain) if not ok], add_special_tokens=False))
        every = [next(merged) if ok else np.array(next(rest).ids, np.uint32) for ok in plain]
        return np.concatenate(every).astype(np.uint32), np.array([len(own) for own in every], np.int64)


class HashIndex:
    """Row numbers by 64-bit hash, in arrays (open addressing, at most half full)."""

    def __init__(self, bits: int = 16):
        self.bits, self.size = bits, 0
        self.keys, self.rows = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        open_ = np.arange(len(hashes))
        while len(open_):
            keys, wanted = self.keys[at], hashes[open_]
            hit = keys == wanted
            found[open_[hit]] = self.rows[at[hit]]
            on = ~hit & (keys != 0)
            open_, at = open_[on], (at[on] + 1) & ((1 << self.bits) - 1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Give new, distinct hashes the next rows."""
        rows = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        if 2 * (self.size + len(hashes)) > 1 << self.bits:
            used = self.keys != 0
            hashes, rows = np.concatenate([self.keys[used], hashes]), np.concatenate([self.rows[used], rows])
            self.bits = max(self.bits + 1, (2 * len(hashes)).bit_length())
            self.keys, self.rows = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
        self.size = int(rows.max(initial=-1)) + 1
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            placed = free & (self.keys[at] == hashes)
            self.rows[at[placed]] = rows[placed]
            hashes, rows, at = hashes[~placed], rows[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)


class WordTable:
    """A value per distinct word: its token ids, or what ``encode`` makes of it."""

    def __init__(self, encode):
        self.encode, self.largest = encode, 0
        self._clear()

    def _clear(self) -> None:
        self.index = HashIndex()
        self.starts, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.flat, self.used = np.zeros(1 << 18, np.uint32), 0

    def rows(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The table's row for each span between neighbouring cuts."""
        hashes = span_hashes(data, cuts[:-1], cuts[1:])
        hashes[hashes == 0] = 1
        rows = self.index.find(hashes)
        if (rows < 0).any():
            if self.index.size > MAX_WORDS:
                self._clear()
                rows[:] = -1
            new, first = np.unique(np.where(rows < 0, hashes, 0), return_index=True)
            new, first = (new[1:], first[1:]) if new[0] == 0 else (new, first)
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[first].tolist(), cuts[first + 1].tolist())]
            self._store(*self.encode(words))
            self.index.add(new)
            rows = self.index.find(hashes)
        return rows

    def _store(self, values: np.ndarray, lengths: np.ndarray) -> None:
        first, total = self.index.size, len(values)
        while len(self.starts) < first + len(lengths):
            self.starts, self.lengths = np.concatenate([self.starts, self.starts]), np.concatenate([self.lengths, self.lengths])
        if len(self.flat) < self.used + total:
            self.flat = np.concatenate([self.flat, np.zeros(max(total, len(self.flat)), np.uint32)])
        self.starts[first : first + len(lengths)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(lengths)] = lengths
        self.flat[self.used : self.used + total] = values
        self.used += total


def word_cuts(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where texts are cut: after each word, and between rows; rows marked ``whole`` stay uncut."""
    _, ends, first = word_spans(data, offsets)
    if whole.any():
        ends = ends[~np.repeat(whole, np.diff(first))]
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = cut[offsets] = True
    return np.flatnonzero(cut)


def token_blocks(column: pa.Array, table: WordTable):
    """(first row, tokens up to each row's start and the end, token ids) of runs of texts."""
    whole = pc.fill_null(pc.match_substring_regex(column, RARE_SPACES), False).to_numpy(zero_copy_only=False)
    for row, data, offsets in text_blocks(column):
        if not len(data):
            yield row, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint32)
            continue
        cuts = word_cuts(data, offsets, whole[row : row + len(offsets) - 1])
        rows = table.rows(data, cuts)
        lengths = table.lengths[rows]
        before = np.concatenate([[0], np.cumsum(lengths)])
        yield row, before[np.searchsorted(cuts, offsets)], table.flat[ragged(table.starts[rows], lengths)]


@lru_cache(maxsize=2)
def id_table(content: str) -> WordTable:
    """The worker's table of token ids for a tokenizer file's content."""
    encoder = WordEncoder(content)
    table = WordTable(encoder.encode)
    table.largest = encoder.library.get_vocab_size(with_added_tokens=True) - 1
    return table
