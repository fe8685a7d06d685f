"""Byte-level BPE encoding and decoding against a fixed rank file.

Each match of the split pattern is merged on its own. Merging keeps a queue of
neighbouring pairs in buckets by merge rank: a two-level bitmap over all
ranks finds the lowest occupied bucket with two find-first-set steps, and
a bucket holds positions in a linked list of the piece's current parts. Entries
whose pair has changed since are skipped when they surface. A piece of n bytes
costs O(n log n), so a megabyte without a single space is no special case.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces up to this many bytes are merged together. Different pieces are remembered
# per Python worker; the rare ones are forgotten when there are too many.
SHORT_PIECE = 100
LEARNED_AT_ONCE = 100_000
REMEMBERED_PIECES = 120_000
ROWS_AT_ONCE = 256
SPLIT_CHARACTERS = 500_000  # of texts split at once; a longer text is split alone


class RankQueue:
    """Entries by merge rank, the lowest rank first.

    A word marks 256 ranks and the summary marks the words in use, so two
    find-first-set steps lead to the lowest bucket that is not empty."""

    def __init__(self):
        self._buckets: dict[int, list] = {}
        self._words: dict[int, int] = {}
        self._summary = 0

    def bucket(self, rank: int) -> list:
        """The entries of a rank, to add to."""
        found = self._buckets.get(rank)
        if found is None:
            found = self._buckets[rank] = []
            word = rank >> 8
            self._words[word] = self._words.get(word, 0) | 1 << (rank & 255)
            self._summary |= 1 << word
        return found

    def __bool__(self) -> bool:
        return self._summary != 0

    def lowest(self) -> int:
        word = (self._summary & -self._summary).bit_length() - 1
        bits = self._words[word]
        return word << 8 | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> list:
        """Take a whole bucket out."""
        word = rank >> 8
        self._words[word] &= ~(1 << (rank & 255))
        if not self._words[word]:
            self._summary &= ~(1 << word)
        return self._buckets.pop(rank)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of any length."""
    find = ranks.get
    whole = find(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after = list(range(1, n + 1))  # start of the next part
    before = list(range(-1, n - 1))
    pair = [find(piece[i:i + 2], -1) for i in range(n - 1)]  # rank of a part with the next one
    pair.append(-1)
    queue = RankQueue()
    for i, rank in enumerate(pair):
        if rank >= 0:
            queue.bucket(rank).append(i)
    while queue:
        rank = queue.lowest()
        bucket = queue.bucket(rank)
        i = heappop(bucket)  # the leftmost
        if not bucket:
            queue.close(rank)
        if pair[i] != rank:
            continue  # a neighbour has changed since
        gone = after[i]
        end = after[i] = after[gone]
        pair[gone] = pair[i] = -1
        if end < n:
            before[end] = i
            pair[i] = find(piece[i:after[end]], -1)
            if pair[i] >= 0:
                heappush(queue.bucket(pair[i]), i)
        left = before[i]
        if left >= 0:
            pair[left] = find(piece[left:end], -1)
            if pair[left] >= 0:
                heappush(queue.bucket(pair[left]), left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class PairRanks:
    """Rank of the token that two neighbouring tokens make together, for arrays of both."""

    def __init__(self, ranks: dict[bytes, int]):
        self._size = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * self._size + right] = rank
        self._keys = np.array(sorted(found))
        self._ranks = np.array([found[k] for k in self._keys.tolist()])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], -1)


def merge_together(pieces: list[bytes], pair_ranks: PairRanks) -> list[bytes]:
    """Packed token ids of many short pieces, merged side by side.

    All pieces share one list of parts and one queue. A bucket then holds the
    positions of its rank in every piece, and each piece merges its leftmost."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    n = len(text)
    owner = np.append(np.repeat(np.arange(len(pieces)), sizes), -1)  # also answers for -1 and n
    token = np.append(pair_ranks.of_byte[text], 0)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    alive = np.ones(n, bool)
    pair = np.full(n + 1, -1)
    queue = RankQueue()

    def look(at: np.ndarray) -> None:
        """Rank the parts at these positions with their next ones, and queue them."""
        ranks = pair_ranks(token[at], token[after[at]])
        pair[at] = ranks
        good = ranks >= 0
        at, ranks = at[good], ranks[good]
        if len(at) > 1:
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            edges = [0, *cuts.tolist(), len(at)]
            for (i, j), rank in zip(pairwise(edges), ranks[edges[:-1]].tolist()):
                queue.bucket(rank).append(at[i:j])
        elif len(at):
            queue.bucket(int(ranks[0])).append(at)

    look(np.flatnonzero(owner[:-1] == owner[1:]))
    while queue:
        rank = queue.lowest()
        parts = queue.close(rank)
        at = parts[0] if len(parts) == 1 else np.concatenate(parts)
        at = at[pair[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            at = np.sort(at)
            first = np.ones(len(at), bool)
            first[1:] = owner[at[1:]] != owner[at[:-1]]
            if not first.all():
                queue.bucket(rank).append(at[~first])
                at = at[first]
        gone = after[at]
        end = after[gone]
        after[at], before[end] = end, at
        token[at] = rank
        alive[gone] = False
        pair[at] = pair[gone] = -1
        left = before[at]
        look(np.concatenate([at[owner[end] == owner[at]], left[owner[left] == owner[at]]]))
    ids = token[:-1][alive].astype("<u4").tobytes()
    ends = (np.cumsum(alive)[np.cumsum(sizes) - 1] * 4).tolist()
    return [ids[i:j] for i, j in pairwise([0, *ends])]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Kind of each code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    kinds = np.full(0x110000, 3, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in enumerate((r"\s", r"\p{L}", r"\p{N}")):
        found = "".join(regex.findall(pattern, every))
        kinds[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return kinds


def split_points(text: str) -> np.ndarray:
    """Where the matches of ``SPLIT_PATTERN`` start, in code points.

    Matches follow one another without gaps, so each ends where the next
    starts. Runs of one character kind are found for the whole text at once,
    which is several times faster than matching piece by piece."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(points):
        return np.zeros(0, np.int64)
    kind = _character_kinds()[points]
    space = kind == 0
    start = np.ones(len(points), bool)
    # A run starts a piece, unless a plain space before it has done so.
    start[1:] = (kind[1:] != kind[:-1]) & (space[1:] | (points[:-1] != 32))
    # The last white space before other text stands apart from those before it.
    start[:-1] |= space[:-1] & ~space[1:]
    quotes = np.flatnonzero((points[:-1] == 39) & start[:-1] & (kind[1:] == 1))
    for i in quotes.tolist():
        ending = text[i + 1:i + 3]
        size = 3 if ending in ("re", "ve", "ll") else 2 if ending[0] in "stmd" else 0
        if size:
            start[i + 1:i + size] = False
            if i + size < len(points):
                start[i + size] = True
    return np.flatnonzero(start)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._length = np.array([len(t) for t in tokens])
        self._offset = np.cumsum(self._length) - self._length
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._pair_ranks = PairRanks(self.ranks)
        self._numbers: dict[bytes, int] = {}  # of all pieces met
        self._ids: list[bytes] = []  # of the pieces merged so far, by their numbers
        self._uses = np.zeros(0, np.int64)  # of the same pieces

    def _forget_rare(self) -> None:
        """Keep the pieces used most, and none used only once; older uses count half from then on."""
        often = np.argsort(-self._uses, kind="stable")[:REMEMBERED_PIECES // 2]
        kept = np.sort(often[self._uses[often] > 1])
        pieces = list(self._numbers)
        self._numbers = {pieces[i]: number for number, i in enumerate(kept.tolist())}
        self._ids = [self._ids[i] for i in kept.tolist()]
        self._uses = self._uses[kept] // 2

    def _learn(self) -> None:
        """Find the ids of the pieces met since the last time."""
        new = list(islice(self._numbers, len(self._ids), None))
        whole = [self.ranks.get(piece) for piece in new]
        short = [piece for piece, rank in zip(new, whole) if rank is None and len(piece) <= SHORT_PIECE]
        merged = iter(merge_together(short, self._pair_ranks) if short else ())
        for piece, rank in zip(new, whole):
            if rank is not None:
                self._ids.append(rank.to_bytes(4, "little"))
            elif len(piece) <= SHORT_PIECE:
                self._ids.append(next(merged))
            else:
                self._ids.append(array("I", merge_piece(piece, self.ranks)).tobytes())

    def _split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(numbers of the pieces of several texts, number of pieces in each text)."""
        starts = [split_points(text) for text in texts]
        counts = np.fromiter(map(len, starts), np.int64, len(texts))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        together = "".join(texts)
        points = np.frombuffer(together.encode("utf-32-le"), "<u4")
        byte = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
        data = together.encode("utf-8")
        start = byte[np.concatenate(starts) + np.repeat(np.cumsum(sizes) - sizes, counts)]
        size = np.diff(start, append=len(data))
        number = np.empty(len(start), np.int32)
        numbers = self._numbers
        # Up to seven bytes and their number fit into one integer, so most pieces are told apart at once.
        small = size <= 7
        eight = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))[start[small]]
        bits = (8 * size[small]).astype(np.uint64)
        keys = eight & ((np.uint64(1) << bits) - np.uint64(1)) | bits << np.uint64(53)
        _, first, same = np.unique(keys, return_index=True, return_inverse=True)
        at, to = start[small][first].tolist(), (start + size)[small][first].tolist()
        number[small] = np.array([numbers.setdefault(data[i:j], len(numbers)) for i, j in zip(at, to)], np.int32)[same]
        at, to = start[~small].tolist(), (start + size)[~small].tolist()
        number[~small] = [numbers.setdefault(data[i:j], len(numbers)) for i, j in zip(at, to)]
        return number, counts

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as consecutive little-endian unsigned 32-bit integers."""
        waiting, together, size = [], [], 0
        for text in texts:
            together.append(text)
            size += len(text)
            if size >= SPLIT_CHARACTERS:
                waiting.append(self._split(together))
                together, size = [], 0
                if len(self._numbers) - len(self._ids) >= LEARNED_AT_ONCE:
                    yield from self._written(waiting)
                    waiting = []
        if together:
            waiting.append(self._split(together))
        if waiting:
            yield from self._written(waiting)

    def _written(self, split: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[bytes]:
        self._learn()
        known = np.frombuffer(b"".join(self._ids), "<u4")
        count = np.fromiter(map(len, self._ids), np.int64, len(self._ids)) // 4
        first = np.cumsum(count) - count
        self._uses = np.append(self._uses, np.zeros(len(self._ids) - len(self._uses), np.int64))
        for number, _ in split:
            self._uses += np.bincount(number, minlength=len(self._ids))
        if len(self._ids) > REMEMBERED_PIECES:
            self._forget_rare()
        for number, pieces in split:
            n = count[number]
            ends = np.append(0, np.cumsum(n))
            ids = known[np.repeat(first[number] - ends[:-1], n) + np.arange(ends[-1])].tobytes()
            edges = 4 * ends[np.append(0, np.cumsum(pieces))]
            yield from (ids[i:j] for i, j in pairwise(edges.tolist()))

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        length = self._length[tokens]
        shift = self._offset[tokens] - (np.cumsum(length) - length)
        return self._bytes[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


def _in_parts(values: Iterable[bytes]) -> pa.Array:
    """A column from an iterator, of which only a few values exist apart from the column at any time."""
    parts = [pa.array(part, pa.binary()) for part in batched(values, ROWS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def read_rank_file(path: str) -> bytes:
    """The rank file (a few MB at most), read where the job is started."""
    with open(path, "rb") as f:
        return f.read()


def encode_text(spark: SparkSession, rank_file: bytes, text: Column) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers.

    A NULL text counts as empty and has no tokens. Strings that look like
    special tokens are ordinary text."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return _in_parts(_codec(shared.value).encode(t.as_py() or "" for t in texts))

    return encode(text)


def decode_ids(spark: SparkSession, rank_file: bytes, ids: Column) -> Column:
    """The bytes that packed token ids stand for; NULL ids give no bytes."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf(BinaryType())
    def decode(packed: pa.Array) -> pa.Array:
        decode_one = _codec(shared.value).decode
        return _in_parts(decode_one(x.as_py() or b"") for x in packed)

    return decode(ids)
