"""Token ids of whole texts, computed inside Arrow batches.

Byte-level BPE never merges across the start of a blank run, so a text can be cut before
each blank and its pieces encoded apart.  Words repeat far more often than texts do, so
each worker encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k.json"

# White space as the tokenizer's own pattern defines it, beyond space and tab to return.
_WIDE = "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SPACE = "\t-\r " + _WIDE
_SPACE_SET = "\t\n\x0b\x0c\r " + _WIDE
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A blank behind other white space: the tokenizer may join the two, so a text with one is
#: cut by the pattern above and not simply at every blank.
_JOINED = f"[{_SPACE}] "


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TokenEncoder:
    """Encodes batches of texts with a vocabulary of the tokenizers library.

    Keeps the ids of up to ``remember`` distinct words and forgets all of them beyond
    that, which bounds the memory and never changes a result."""

    _shared: dict[str, TokenEncoder] = {}

    def __init__(self, path: str, remember: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a character stands for a byte
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.remember = remember
        self._forget()

    @classmethod
    def shared(cls, path: str, remember: int = 600_000) -> TokenEncoder:
        """The worker's encoder for a vocabulary, with what it has learnt in earlier tasks."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        cls._shared[path].remember = remember
        return cls._shared[path]

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint16)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _remember(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, ids.astype(np.uint16)])

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Places of distinct pieces in the pool of known ids."""
        new = [p for p in pieces if p not in self.places]
        if new and len(self.places) + len(new) > self.remember:
            self._forget()
            new = pieces
        # Pieces of one blank and more join up to a text that the tokenizer cuts just there;
        # the tokens' bytes tell how many belong to each.  One long text is encoded faster.
        plain = [p for p in new if p[:1] == " " and p[1:2].strip(_SPACE_SET)]
        for i in range(0, len(plain), 10_000):  # the tokenizer's results take far more room than the ids
            part = plain[i : i + 10_000]
            texts = ["".join(part[k : k + 1000]) for k in range(0, len(part), 1000)]
            coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(c.ids, np.int64) for c in coded])
            ends = np.cumsum(np.fromiter((len(p.encode()) for p in part), np.int64, len(part)))
            upto = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
            self._remember(part, ids, np.diff(upto, prepend=0))
        odd = [p for p in new if p not in self.places]
        if odd:
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)]
            lengths = np.array([len(c) for c in coded], np.int64)
            self._remember(odd, np.array([i for c in coded for i in c], np.int64), lengths)
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row (uint16) and the number of ids of each; a NULL
        text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return np.zeros(0, np.uint16), np.zeros(0, np.int64)
        joined = np.asarray(pc.match_substring_regex(texts, _JOINED))
        order = np.concatenate([np.flatnonzero(~joined), np.flatnonzero(joined)])
        plain = pc.split_pattern(texts.filter(pa.array(~joined)), " ")
        sizes = [np.diff(np.asarray(plain.offsets))]
        pieces = [plain.flatten()]
        cut = [_PIECE.findall(t) for t in texts.filter(pa.array(joined)).to_pylist()]
        sizes.append(np.array([len(c) for c in cut], np.int64))
        # The pattern's pieces carry their white space; the others are owed a blank each,
        # but for the first of every text.
        coded = pieces[0].dictionary_encode() if len(pieces[0]) else None
        place = np.zeros(int(sizes[0].sum() + sizes[1].sum()), np.int64)
        first = np.concatenate([[0], np.cumsum(sizes[0])[:-1]]).astype(np.int64) if len(sizes[0]) else np.zeros(0, np.int64)
        words = [" " + w for w in coded.dictionary.to_pylist()] if coded is not None else []
        starts = pieces[0].take(pa.array(first)).to_pylist() if len(first) else []
        rest = [p for c in cut for p in c]
        distinct = list(dict.fromkeys([*words, *starts, *rest]))
        known = self._learn(distinct)
        where = dict(zip(distinct, known.tolist())) if starts or rest else {}
        if coded is not None:
            place[: len(pieces[0])] = known[: len(words)][np.asarray(coded.indices)]
            place[first] = [where[s] for s in starts]
        place[len(pieces[0]) :] = [where[p] for p in rest]
        # Gather the ids of all pieces, then put the texts back in their order.
        lengths = self.lengths[place]
        ends = np.cumsum(lengths)
        ids = self.pool[np.repeat(self.starts[place] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        upto = np.concatenate([[0], ends])[bounds]
        counts = np.zeros(len(texts), np.int64)
        counts[order] = np.diff(upto)
        if joined.any():
            begin = np.zeros(len(texts), np.int64)
            begin[order] = upto[:-1]
            ends = np.cumsum(counts)
            ids = ids[np.repeat(begin - (ends - counts), counts) + np.arange(ends[-1])]
        return ids, counts


def portions(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices of at most ``most`` bytes of text in ``column``, a longer text alone."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)), dtype=np.int64)
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last
