"""Exact, fast encoding with the `tokenizers` library by remembering the ids of text pieces.

Encoding is dominated by words that were seen before. A text is cut where a non-space character
meets white space: no token and no split rule of these tokenizers spans such a place, so the ids
of the pieces, joined, are the ids of the text. Each distinct piece, told apart by a 64-bit hash,
goes through the library once per Python process and is then looked up. The table of pieces is
bounded; when it is full, it starts afresh.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from amicus.llm.words import Words, pieces

MAX_PIECES = 1_500_000
_JOINED_PIECES = 1_000


class PieceEncoder:
    """Encodes texts to ids without added special tokens.

    Special strings inside a text are handled as the library does by default.
    """

    _cut = staticmethod(pieces)

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_pieces = max_pieces
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int32)
        self._pool = np.zeros(1 << 16, dtype="<u4")
        self._used = 0

    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size(with_added_tokens=True)

    def library_ids(self, text: str) -> np.ndarray:
        """The ids of a text as one call of the library gives them."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _encode_joined(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and id counts of pieces that begin with white space and end without it."""
        encoding = self._tokenizer.encode("".join(found), add_special_tokens=False)
        ids = np.array(encoding.ids, dtype="<u4")
        starts = np.fromiter((x[0] for x in encoding.offsets), dtype=np.int64, count=len(ids))
        ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        return ids, np.diff(np.searchsorted(starts, ends), prepend=0)

    def _learn(self, cut: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        """Encode new pieces, each given by its hash and the place of one occurrence."""
        data = cut.data.tobytes() if len(first) > 1000 else cut.data
        texts = [bytes(data[s:e]).decode("utf-8", "replace")
                 for s, e in zip(cut.starts[first].tolist(), cut.ends[first].tolist(), strict=True)]
        plain = np.fromiter((x[0] in " \n" and x[-1] > " " and (x[-1] < "\x7f" or x[-1].isalnum()) for x in texts),
                            dtype=bool, count=len(texts))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        ids, counts = [], []
        joined = [texts[i] for i in order[:plain.sum()]]
        for i in range(0, len(joined), _JOINED_PIECES):
            got, n = self._encode_joined(joined[i:i + _JOINED_PIECES])
            ids.append(got)
            counts.append(n)
        for i in order[plain.sum():]:
            ids.append(self.library_ids(texts[i]))
            counts.append(np.array([len(ids[-1])]))
        new, lengths = np.concatenate(ids), np.concatenate(counts)
        while self._used + len(new) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._used:self._used + len(new)] = new
        starts = self._used + np.cumsum(lengths) - lengths
        self._used += len(new)
        # Both the table and the new pieces are in order of their hashes, so these are slotted in.
        by_hash = np.argsort(order)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, starts[by_hash])
        self._lengths = np.insert(self._lengths, at, lengths[by_hash])

    def _places(self, cut: Words) -> np.ndarray:
        """For each piece, its row in the table."""
        distinct, first, back = np.unique(cut.hashes, return_index=True, return_inverse=True)

        def unknown() -> np.ndarray:
            at = np.searchsorted(self._hashes, distinct)
            at[at == len(self._hashes)] = 0
            return self._hashes[at] != distinct if len(self._hashes) else np.ones(len(distinct), dtype=bool)

        new = unknown()
        if new.any():
            if len(self._hashes) + new.sum() > self._max_pieces:
                self._clear()
                new = unknown()
            self._learn(cut, distinct[new], first[new])
        return np.searchsorted(self._hashes, distinct)[back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, joined, and the offset of each text's ids in them."""
        cut = self._cut(texts)
        if not len(cut.hashes):
            return np.zeros(0, dtype="<u4"), np.zeros(len(texts) + 1, dtype=np.int64)
        at = self._places(cut)
        lengths = self._lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._pool[np.repeat(self._starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[cut.text_offsets]

    def piece_counts(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The pieces of all texts of a column and the number of ids of each."""
        cut = self._cut(texts)
        if not len(cut.hashes):
            return cut, np.zeros(0, dtype=np.int64)
        at = self._places(cut)
        return cut, self._lengths[at]


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per tokenizer file and Python process, kept while the process is reused."""
    return PieceEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
