"""Exact token counts of every prefix of a text, by dynamic programming over byte pairs.

The tokenizer cuts a text into pieces (words with their leading space, digits,
punctuation, white space) and merges bytes only within a piece, so the count
of a prefix is the count of the pieces before its end plus that of the part of
the last piece. Within a piece, the tokens of a prefix are those of a shorter
prefix plus one last token: the only vocabulary entry ending there that the
merge rules leave apart from the token before it. Remembering that last token
for every position gives the counts of all prefixes in one pass, and counts
are kept for each distinct piece, so a repeated word costs one lookup.

Pieces of many texts are found at once with character classes in NumPy.
"""

from __future__ import annotations

import json
import os
import sys

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm import words as W

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Pieces whose counts a task remembers; older ones are computed anew.
REMEMBERED = 1_000_000
SUFFIXES = ["s", "t", "m", "d", "re", "ve", "ll"]


def _classes() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    text = "".join(map(chr, (c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, text):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def piece_starts(points: np.ndarray, edge: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts given as code points; ``edge`` marks the first character of each text."""
    kind = kinds[points]
    change = edge.copy()
    change[1:] |= kind[1:] != kind[:-1]
    start = change.copy()
    space = kind == SPACE
    last = np.ones(len(points), bool)  # the last character of its run
    last[:-1] = change[1:]
    final = np.ones(len(points), bool)  # the last character of its text
    final[:-1] = edge[1:]
    # White space before a word: its last character leaves the run, and joins the word if it is U+0020.
    parts = space & last & ~final
    start |= parts
    joins = np.flatnonzero(parts & (points == 0x20)) + 1
    start[joins] = False
    # Contractions are pieces of their own when the apostrophe begins one.
    quotes = np.flatnonzero((points == ord("'")) & start & last & ~final)
    for suffix in SUFFIXES:
        at = quotes
        for k, c in enumerate(suffix, 1):
            at = at[at + k < len(points)]
            at = at[(points[at + k] == ord(c)) & ~edge[at + k]]
        start[at + 1] = False
        after = at + len(suffix) + 1
        after = after[after < len(points)]
        # The rest of the letters begins a piece; a space that was to join it stays as it is.
        start[after[(kind[after] == LETTER) & (kind[after - 1] == LETTER)]] = True
    return np.flatnonzero(start)


class PrefixCounter:
    """Token counts for all prefixes, after the vocabulary of a byte-level BPE ``.json`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        # Byte-level vocabularies write the 188 printable Latin-1 bytes as themselves and the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        self.ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.longest = max(map(len, self.ranks))
        self.pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})
        self.special = regex.compile(b"|".join(regex.escape(t.encode()) for t in sorted(special, key=len, reverse=True)) or b"(?!)")
        self.kinds = _classes()
        self.apart: dict[tuple[int, int], bool] = {}
        self.seen: dict[int, bytes | np.ndarray] = {}
        self.bytes_of = {i: t for t, i in self.ranks.items()}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merge rules leave two neighbouring tokens as they are."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        pieces = self.pieces._encode_single_piece(self.bytes_of[left] + self.bytes_of[right])
        self.apart[left, right] = stay = pieces == [left, right]
        return stay

    def tables(self, pieces: list[bytes]) -> list[bytes | np.ndarray]:
        """For each piece, given in sorted order, the tokens of its first 1, 2, ... bytes.

        Neighbours in this order begin alike, and what they share is not computed again.
        """
        ranks, longest, apart = self.ranks, self.longest, self.apart
        found, text, last, count = [], b"", [-1], [0]
        for piece in pieces:
            if self.special.fullmatch(piece):
                found.append(np.ones(len(piece), np.int32))
                continue
            same = min(len(text), len(piece))
            if text[:same] != piece[:same]:
                same = next(i for i in range(same) if text[i] != piece[i])
            del last[same + 1:], count[same + 1:]
            text = piece
            for end in range(same + 1, len(piece) + 1):
                for begin in range(max(0, end - longest), end):
                    token = ranks.get(piece[begin:end])
                    if token is not None:
                        pair = last[begin], token
                        stay = begin == 0 or apart.get(pair)
                        if stay is None:
                            stay = self._stay_apart(*pair)
                        if stay:
                            last.append(token)
                            count.append(count[begin] + 1)
                            break
            # Counts of short pieces fit in bytes, which take little memory.
            found.append(bytes(count[1:]) if count[-1] < 256 else np.array(count[1:], np.int32))
        return found

    def pieces_of(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray, list]:
        """Byte starts of all pieces, the distinct piece of each, and the prefix counts of the distinct ones."""
        data = texts.data
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        edge = np.zeros(len(data) + 1, bool)
        edge[texts.offsets] = True
        raw = data.tobytes()
        special = [m.span() for m in self.special.finditer(raw) if not edge[m.start() + 1:m.end()].any()]
        edge[[at for span in special for at in span]] = True
        starts = lead[piece_starts(points, edge[lead], self.kinds)]
        for a, b in special:  # one token each, whatever the characters
            starts = starts[(starts <= a) | (starts >= b)]
        ends = np.append(starts[1:], len(data))
        hashes = W.span_hashes(W.prefix_sums(data), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        seen, distinct = self.seen, distinct.tolist()
        new = sorted((raw[a:b], h) for h, a, b in zip(distinct, starts[first].tolist(), ends[first].tolist()) if h not in seen)
        seen.update(zip((h for _, h in new), self.tables([piece for piece, _ in new])))
        return starts, which, [seen[h] for h in distinct]

    def totals(self, texts: W.Texts) -> np.ndarray:
        """Tokens of each whole text: the count at its last prefix."""
        if not len(texts.data):
            return np.zeros(len(texts), np.int64)
        starts, which, tables = self.pieces_of(texts)
        sums = np.concatenate(([0], np.cumsum(np.array([t[-1] for t in tables])[which])))
        return np.diff(sums[np.searchsorted(starts, texts.offsets)])

    def prefixes(self, text: str) -> np.ndarray:
        """``n[i]``: tokens of the first ``i`` bytes as they are cut in ``text``, for i from 0 to its length.

        At the end of a piece this is what encoding the prefix alone gives;
        within one, it is the count of the piece's first bytes.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        if not len(data):
            return np.zeros(1, np.int64)
        starts, which, tables = self.pieces_of(W.Texts(0, data, np.array([0, len(data)])))
        before = np.concatenate(([0], np.cumsum([tables[w][-1] for w in which])[:-1]))
        return np.concatenate(([0], *(b + np.array(list(tables[w])) for b, w in zip(before, which)))).astype(np.int64)


_counters: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, loaded once for each Python process."""
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def longest_prefix(prefixes: np.ndarray, budget: int) -> int:
    """Bytes of the longest prefix of at most ``budget`` tokens, from ``PrefixCounter.prefixes``."""
    return int(np.flatnonzero(prefixes <= budget)[-1])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 budget: int | None = None) -> DataFrame:
    """``(doc id, n_bytes, n_tokens, fits_bytes)`` for each row, without special tokens or truncation.

    ``fits_bytes`` is how many bytes of the text fit in ``budget`` tokens (NULL
    without a budget). NULL and empty texts have no tokens. Repeated rows stay,
    an empty table gives an empty result, other columns are ignored.
    """
    path = vocabulary or default_vocabulary()
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            n_bytes, n_tokens, fits = [], [], []
            for texts in W.slices(batch.column("text"), W.SLICE_BYTES * 2):
                n_bytes.append(np.diff(texts.offsets))
                n_tokens.append(counter(path).totals(texts))
                if budget is not None:
                    raw = texts.data.tobytes()
                    fits += [longest_prefix(counter(path).prefixes(raw[a:b].decode()), budget) if n > budget else int(b - a)
                             for a, b, n in zip(texts.offsets[:-1], texts.offsets[1:], n_tokens[-1])]
            if n_bytes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.concatenate(n_bytes), pa.int64()),
                     pa.array(np.concatenate(n_tokens), pa.int64()),
                     pa.array(fits if budget is not None else [None] * batch.num_rows, pa.int64())],
                    ["id", "n_bytes", "n_tokens", "fits_bytes"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, fits_bytes long").withColumnRenamed("id", id_col))
