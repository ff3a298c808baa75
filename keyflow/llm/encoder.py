"""Token ids of whole texts by the tokenizers library, each distinct piece encoded once per worker.

A text is cut where no token of the supported tokenizers crosses: before white
space, and between a letter or digit and the full stop or comma behind it. The
ids of a text are then the ids of its pieces in order. Pieces are found,
hashed and looked up on the bytes of many texts at once. A text that may hold
a special token goes to the library whole, since such tokens also decide what
happens to the white space around them.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keyflow.llm.words import hash_runs, slices, text_bytes

# The characters with Unicode's White_Space property.
_SPACE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Those of several bytes.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Special tokens start like this in every supported file, also once their text is lower-cased.
SPECIAL = b"<|"
# Pieces remembered by one Python worker (about 50 bytes each); then the older half goes.
REMEMBERED = 1 << 20
# Pieces encoded in one call.
_TOGETHER = 20_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces_of(text: str) -> list[str]:
    """The text in pieces that are encoded independently of each other."""
    return _PIECE.findall(text)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of texts, whose own starts are among them."""
    space = _IS_SPACE[data]
    if (data >= 0xC2).any():
        whole = data.tobytes()
        for wide in (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80"):
            at = whole.find(wide)
            while at >= 0:
                # Dashes and quotes share their first bytes with the thin spaces.
                n = 2 if wide[0] == 0xC2 else 3
                if n == 2 or _WIDE_SPACE.match(whole[at : at + 3].decode("utf-8", "replace")):
                    space[at : at + n] = True
                at = whole.find(wide, at + n)
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1]
    # An accented Latin letter is C3 and a second byte; only the signs for times and division are not letters.
    marks = np.flatnonzero((data == 46) | (data == 44))
    marks = marks[marks > 1]
    before = data[marks - 1]
    accented = (data[marks - 2] == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    cut[marks[_ALNUM[before] | accented]] = True
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class _Memory:
    """Ids of pieces by the hashes of their bytes: an open-addressing table over one array of ids."""

    def __init__(self, most: int):
        self.bits = (2 * most - 1).bit_length()
        self.hashes = np.zeros(1 << self.bits, np.uint64)
        self.place = np.zeros((1 << self.bits, 2), np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, -1 for an unknown one."""
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        there = self.hashes[slot]
        out = np.where(there == hashes, slot, -1)
        open_ = np.flatnonzero((there != hashes) & (there != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.hashes) - 1)
            there = self.hashes[slot[open_]]
            same = there == hashes[open_]
            out[open_[same]] = slot[open_[same]]
            open_ = open_[~same & (there != 0)]
        return out

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Remember distinct unknown hashes with their ids, one after the other."""
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.size += len(hashes)
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.hashes[slot[left]] == 0]
            self.hashes[slot[free]] = hashes[free]
            # Of several that chose a slot one has it, the others go on.
            own = self.hashes[slot[left]] == hashes[left]
            done = left[own]
            self.place[slot[done], 0], self.place[slot[done], 1] = starts[done], lengths[done]
            left = left[~own]
            slot[left] = (slot[left] + 1) & (len(self.hashes) - 1)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class PieceEncoder:
    """Encodes texts piece by piece, with the ids of pieces remembered so far.

    A tokenizer says where its pieces start and what ids new ones have.
    """

    def __init__(self):
        self.young = self.old = _Memory(REMEMBERED // 2)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start in the UTF-8 bytes of texts, whose own starts are among them."""
        raise NotImplementedError

    def learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as UTF-8 bytes and offsets, one after the other, and how many each text has."""
        starts = self.starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = hash_runs(data, starts)
        slots = self.young.find(hashes)
        if (slots < 0).any():
            self._remember(data, starts, ends, hashes, slots < 0)
            slots = self.young.find(hashes)
        lengths = self.young.place[slots, 1].astype(np.int64)
        ids = gather(self.young.ids, self.young.place[slots, 0].astype(np.int64), lengths)
        before = np.append(0, np.cumsum(lengths))
        return ids, np.diff(before[np.searchsorted(starts, offsets)])

    def _remember(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, new: np.ndarray) -> None:
        """Put the ``new`` pieces into the younger memory, from the older one or by encoding them."""
        fresh, first = np.unique(hashes[new], return_index=True)
        if self.young.size + len(fresh) > REMEMBERED // 2:
            self.old, self.young = self.young, _Memory(max(REMEMBERED // 2, len(starts)))
            fresh, first = np.unique(hashes, return_index=True)
            new = np.ones(len(hashes), bool)
        at = self.old.find(fresh) if self.old is not self.young else np.full(len(fresh), -1)
        known = at >= 0
        place = self.old.place[at[known]].astype(np.int64)
        self.young.add(fresh[known], gather(self.old.ids, place[:, 0], place[:, 1]), place[:, 1])
        which = np.flatnonzero(new)[first[~known]]
        whole = data.tobytes()
        ids = self.learn([whole[a:b].decode() for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)])
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        self.young.add(fresh[~known], np.frombuffer(b"".join(ids), np.uint32), lengths)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        out = []
        for a, b in slices(offsets):
            ids, counts = self.encode_bytes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            whole, ends = ids.tobytes(), np.append(0, np.cumsum(counts) * 4).tolist()
            out += [whole[x:y] for x, y in zip(ends[:-1], ends[1:], strict=True)]
        return out


class Encoder(PieceEncoder):
    """Encodes with one tokenizer file, without truncation, padding or added special tokens.

    With ``plain``, the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        # A special token between pieces keeps their ids apart when many are encoded as one text.
        self.mark, self.between = special[0] if special else (None, None)
        self.plain = plain
        # How the tokenizer spells single letters before it merges them; a word of such letters can go
        # straight to the merging, which is most of the texts and half of the work.
        self.spelling = {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            spelled = self._spelled(letter)
            if len(spelled) == 1:
                self.spelling[ord(letter)] = spelled[0]
        blank = self._spelled(" a")
        self.spelling[32] = blank[0].removesuffix(self.spelling[97]) if len(blank) == 1 else ""
        self.word = re.compile(f" ?[{''.join(map(chr, sorted(self.spelling.keys() - {32})))}]+")

    def _spelled(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [name for name, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids that the library gives whole texts."""
        self.tokenizer.encode_special_tokens = self.plain
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self.tokenizer.encode_special_tokens = False
        return [np.array(encoding.ids, np.uint32) for encoding in found]

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return piece_starts(data, offsets)

    def learn(self, pieces: list[str]) -> list[bytes]:
        merge, spelling, is_word = self.tokenizer.model.tokenize, self.spelling, self.word.fullmatch
        found, odd, new = {}, [], []
        for piece in pieces:
            if is_word(piece):
                found[piece] = array("I", [token.id for token in merge(piece.translate(spelling))]).tobytes()
            elif self.between is None or "<" in piece or ">" in piece or "|" in piece:
                odd.append(piece)
            else:
                new.append(piece)
        found.update(zip(odd, map(bytes, self.whole(odd)), strict=True))
        for at in range(0, len(new), _TOGETHER):
            some = new[at : at + _TOGETHER]
            text = self.between.join(some)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark)
            data = ids.tobytes()
            starts = [0, *((cuts + 1) * 4).tolist()]
            ends = [*(cuts * 4).tolist(), len(data)]
            found.update(zip(some, (data[a:b] for a, b in zip(starts, ends, strict=True)), strict=True))
        return [found[p] for p in pieces]

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = super().encode_bytes(data, offsets)
        whole = data.tobytes()
        if whole.find(SPECIAL) < 0:
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            if whole.find(SPECIAL, a, b) >= 0:
                parts[k] = self.whole([whole[a:b].decode()])[0]
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


@cache
def encoder(path: str, plain: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path, plain)
