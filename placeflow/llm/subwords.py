"""Encoding of texts with the subword vocabularies of the ``tokenizers`` library.

A vocabulary file decides every id, and ids equal those of the library. Word
vocabularies encode every distinct word once; byte-level ones merge by the ranks
in the file.

Unsplit text that is very long (no white space, one kind of character) is encoded
as a tree: the text is halved until its parts are short, all parts are encoded in
one parallel batch, and neighbouring parts are joined upwards. A join encodes a
window around the seam and widens it until the window and both sides have a token
in common at the same place. Merges only depend on adjacent tokens, so from a
common token on both encodings agree, and the joined ids are those of the whole.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from placeflow.llm import textbytes as tb

BYTE_LEVEL = "byte_bpe_50k.json"
LOWER_CASE_WORDS = "word_bpe_49k.json"

#: Distinct pieces that a task remembers before it starts anew.
REMEMBERED = 600_000
#: Unsplit text beyond this many characters is encoded as a tree; its parts have half as many at least.
LONG = 1024
#: Parts of long text that are encoded at the same time.
PARALLEL = 2
#: Characters on either side of a seam that are encoded first.
SEAM = 16

# Unicode's White_Space characters, as the vocabularies' patterns see them.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(r"\S{1024}|\s{1024}").search
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# How byte-level vocabularies split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# How word vocabularies split text, and line ends.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
_END, _END_BYTE = "</w>", "\x7f"
_LATIN = re.compile(r"(?:(?!<\|)[!-~\xc0-\u024f])+").fullmatch


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(vocabulary: str | bytes) -> Tokenizer:
    """A tokenizer from its file's path or content, without truncation or padding."""
    text = vocabulary if isinstance(vocabulary, str) and vocabulary.lstrip().startswith("{") else open(vocabulary, encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_alphabet() -> dict[str, int]:
    """Byte of each character in byte-level vocabularies: visible Latin-1 characters stand for themselves, other bytes for 256, 257, .."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Ids under a vocabulary of lower-case words that drops white space and marks word ends.

    Every distinct word is encoded once. Words of Latin letters and ASCII signs
    are merged together in one call, with a byte that no such word holds as the
    word end; the library encodes all others.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = load(vocabulary)
        special = self.tokenizer.get_added_tokens_decoder()
        alphabet = byte_alphabet()
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if i not in special:
                ranks[bytes(map(alphabet.__getitem__, token.removesuffix(_END))) + _END_BYTE.encode() * token.endswith(_END)] = i
        self._merger = tiktoken.Encoding("words", pat_str=f"[^{_END_BYTE}]+{_END_BYTE}", mergeable_ranks=ranks, special_tokens={})
        self._line = ranks[b"\n" + _END_BYTE.encode()]
        self._forget()

    def _forget(self) -> None:
        self._index = _Numbers()
        self._ids = np.zeros(1 << 20, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, first id of each text and the end of the last)."""
        if len(self._index) > REMEMBERED:
            self._forget()
        words = [t.replace("\n", " ").split(" ") for t in texts]
        counts = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
        at = np.fromiter(map(self._index.__getitem__, chain.from_iterable(words)), np.int64, counts[-1])
        self._learn()
        sizes = np.diff(self._starts)[at]
        ids = self._ids[tb.ragged(self._starts[at], sizes)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[counts]

    def _learn(self) -> None:
        new, self._index.new = self._index.new, []
        latin = [w if _LATIN(w) else "" for w in new]
        ids, ends = self._merged(latin)
        other = [k for k, w in enumerate(new) if w and not latin[k]]
        if other:
            parts = np.split(ids, ends[:-1])
            for k, e in zip(other, self.tokenizer.encode_batch_fast([new[k] for k in other], add_special_tokens=False), strict=True):
                parts[k] = np.array(e.ids, np.uint32)
            ids, ends = np.concatenate(parts), np.cumsum([len(x) for x in parts])
        first = int(self._starts[-1])
        if first + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[:first], np.zeros(max(first, len(ids)), np.uint32)])
        self._ids[first:first + len(ids)] = ids
        self._starts = np.concatenate([self._starts, first + ends])

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, end of each word's ids); a line end marks where a word ends."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        tokens = _WORDS.findall("\n".join(words).lower() + "\n")
        ids = self._merger.encode_to_numpy(_END_BYTE.join(tokens) + _END_BYTE)
        line = ids == self._line
        ends = np.flatnonzero(line)
        return ids[~line], ends - np.arange(len(ends))


class _Numbers(dict):
    """Numbers words as they are looked up; ``new`` lists those not seen before."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class ByteEncoder:
    """Ids under a byte-level vocabulary, and the bytes that ids stand for.

    The vocabulary numbers its tokens in the order of its merges, so tiktoken can
    merge by these numbers; it gives the library's ids in a quarter of the time.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = load(vocabulary)
        self._special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {x: i for i, x in enumerate(self.token_bytes) if i not in self._special.values()}
        self._merger = tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=self._special)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, first id of each text and the end of the last)."""
        ids = [self._long_text(t) if _LONG_RUN(t) else self._merger.encode_to_numpy(t, allowed_special="all") for t in texts]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])

    # Long unsplit text

    def _long_text(self, text: str) -> np.ndarray:
        out: list[int] = []
        for piece in _PIECES.findall(text):
            out += self._long_piece(piece) if len(piece) > LONG else self._merger.encode(piece, allowed_special="all")
        return np.array(out, np.uint32)

    def _long_piece(self, piece: str) -> list[int]:
        out: list[int] = []
        special = "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        for part in re.split(f"({special})", piece) if special else [piece]:
            if part in self._special or not part:
                out += [self._special[part]] if part else []
                continue
            for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                out += self.encode_unsplit(part[a:b])
        return out

    def encode_unsplit(self, text: str) -> list[int]:
        """Ids of one run of text that the vocabulary does not split."""
        parts = [text]
        while len(parts[0]) > LONG:
            parts = [half for p in parts for half in (p[:(len(p) + 1) // 2], p[(len(p) + 1) // 2:])]
        ids = self._merger.encode_ordinary_batch(parts, num_threads=PARALLEL)
        while len(parts) > 1:
            ids = [self._join(*parts[k:k + 2], *ids[k:k + 2]) for k in range(0, len(parts), 2)]
            parts = [parts[k] + parts[k + 1] for k in range(0, len(parts), 2)]
        return ids[0]

    def _places(self, ids: list[int], start: int) -> dict[tuple[int, int], int]:
        """Number of each token by (its first byte, its id)."""
        ends = start + np.cumsum([len(self.token_bytes[i]) for i in ids])
        return {(int(e) - len(self.token_bytes[i]), i): k for k, (e, i) in enumerate(zip(ends, ids, strict=True))}

    def _join(self, left: str, right: str, left_ids: list[int], right_ids: list[int]) -> list[int]:
        reach = SEAM
        while True:
            a, b = left[-reach:], right[:reach]
            window = self._merger.encode_ordinary(a + b)
            before, seam = len(a.encode()), len(left.encode())
            # Only tokens within reach can agree with the window: look at twice as many bytes at most.
            tail, head = left_ids[-before:], right_ids[:len(b.encode())]
            tail_bytes = sum(len(self.token_bytes[i]) for i in tail)
            places = self._places(window, seam - before)
            old = self._places(tail, seam - tail_bytes)
            new = self._places(head, seam)
            first = 0 if len(a) == len(left) else next((places[k] for k in old if k in places), None)
            last = len(window) if len(b) == len(right) else next((places[k] for k in reversed(new) if k in places), None)
            if first is not None and last is not None:
                kept = [] if len(a) == len(left) else left_ids[:len(left_ids) - len(tail) + next(old[k] for k in old if k in places)]
                rest = [] if len(b) == len(right) else right_ids[next(new[k] for k in reversed(new) if k in places):]
                return kept + window[first:last] + rest
            reach *= 2

    # Decoding

    @property
    def token_bytes(self) -> list[bytes]:
        """Bytes of every id of a byte-level vocabulary."""
        if not hasattr(self, "_token_bytes"):
            alphabet = byte_alphabet()
            size = self.tokenizer.get_vocab_size(with_added_tokens=True)
            self._token_bytes = [bytes(map(alphabet.__getitem__, self.tokenizer.id_to_token(i) or "")) for i in range(size)]
        return self._token_bytes

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The UTF-8 bytes that ``ids`` stand for."""
        if not hasattr(self, "_flat"):
            self._flat = np.frombuffer(b"".join(self.token_bytes), np.uint8)
            self._lengths = np.array([len(x) for x in self.token_bytes])
            self._firsts = np.cumsum(self._lengths) - self._lengths
        return self._flat[tb.ragged(self._firsts[ids], self._lengths[ids])]
