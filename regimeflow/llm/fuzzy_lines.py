"""Remove lines that repeat another line of the corpus, exactly or nearly.

Each distinct line gets a SimHash of its words and is cut into blocks where a
word's hash is smaller than its neighbours' hashes. An edit changes only the block
it falls in, and later cuts stay with their words; so, by the pigeonhole
principle, lines with fewer edits than blocks share one. Lines that share a block
and have close SimHashes are candidates; the edit distance of their words decides.
One occurrence of each connected group stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regimeflow.llm.common import (
    WORD_TABLE,
    block_pairs,
    connected_components,
    membership_bits,
    pass_small_batches,
    read_documents,
    spaced,
    staged,
    staged_alone,
    which_may,
)

#: Blocks by which a line is found: those with the smallest hashes, so that similar
#: lines keep the same ones.
BLOCKS = 8

#: Bits in which the SimHashes of candidates may differ. Of lines with a fifth of
#: their words replaced, 13 of 64 differ on average, of unrelated ones 32.
SIMHASH_BITS = 20

#: Lines up to this length are cut in a second way too, and those in which one edit
#: is all that can be also found by what is left without any one word.
SHORT_WORDS, ONE_EDIT_WORDS = 30, 9

#: Lines with less in common seldom share a block.
LEAST_PERCENT = 80

#: 64-bit parts of the word parities that lines are compared by, before and with
#: their texts. An edited word changes two bits at most.
LINE_PARTS, TEXT_PARTS = 4, 16

#: Lines with one key that are compared at once. With a more frequent key, only lines of
#: similar length are: unrelated lines share frequent words, and more so in a larger corpus.
FREQUENT_KEY = 2_000

#: Keys in one range on average, and the most that stay in one part.
RANGE_KEYS, TASK_KEYS = 250_000, 500_000

#: Lines in groups that one task, on average, compares by their words.
TASK_TEXTS = 5_000

#: Bytes of text whose lines are hashed at once.
BATCH_BYTES = 1 << 20

#: Characters in one part of a group; two parts are compared in one task.
PART_CHARS = 4_000_000

_WEIGHTS = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: The bits of every byte, each as a byte of a 64-bit number.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()

#: As WORD_TABLE, but line breaks stay.
_KEEP_BREAKS = WORD_TABLE[:10] + b"\n" + WORD_TABLE[11:]


def xxh3_hashes(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``xxhash.xxh3_64_intdigest`` of many parts of ``text``, none of them empty nor
    within eight bytes of its end. Those of up to 16 bytes, as most words are, are
    hashed together, by the formulas that xxh3 has for such lengths."""
    u = np.uint64
    eight = np.ndarray(len(text) - 7, u, text, strides=(1,))  # the eight bytes from any place on
    out = np.empty(len(starts), u)

    few = np.flatnonzero(lengths <= 3)
    start, n = starts[few], lengths[few]
    first, middle, last = (eight[start + at] & u(0xFF) for at in (0, n >> 1, n - 1))
    h = (first << u(16) | middle << u(24) | last | n.astype(u) << u(8)) ^ u(0x87275A9B)
    h = (h ^ h >> u(33)) * u(0xC2B2AE3D27D4EB4F)
    h = (h ^ h >> u(29)) * u(0x165667B19E3779F9)
    out[few] = h ^ h >> u(32)

    some = np.flatnonzero((lengths > 3) & (lengths <= 8))
    start, n = starts[some], lengths[some]
    h = ((eight[start + n - 4] & u(0xFFFFFFFF)) + (eight[start] << u(32))) ^ u(0xC73AB174C5ECD5A2)
    h = (h ^ (h << u(49) | h >> u(15)) ^ (h << u(24) | h >> u(40))) * u(0x9FB21C651E98DF25)
    h = (h ^ (h >> u(35)) + n.astype(u)) * u(0x9FB21C651E98DF25)
    out[some] = h ^ h >> u(28)

    more = np.flatnonzero((lengths > 8) & (lengths <= 16))
    start, n = starts[more], lengths[more]
    a, b = eight[start] ^ u(0x6782737BEA4239B9), eight[start + n - 8] ^ u(0xAF56BC3B0996523A)
    # The upper half of the 128-bit product a * b, from products of 32-bit halves.
    (a0, a1), (b0, b1) = ((x & u(0xFFFFFFFF), x >> u(32)) for x in (a, b))
    cross = (a0 * b0 >> u(32)) + (a1 * b0 & u(0xFFFFFFFF)) + a0 * b1
    upper = (a1 * b0 >> u(32)) + (cross >> u(32)) + a1 * b1
    h = n.astype(u) + a.byteswap() + b + (a * b ^ upper)
    h = (h ^ h >> u(37)) * u(0x165667919E3779F9)
    out[more] = h ^ h >> u(32)

    for n in np.flatnonzero(lengths > 16).tolist():
        out[n] = xxhash.xxh3_64_intdigest(text[starts[n] : starts[n] + lengths[n]])
    return out


class Lines:
    """The lines of ``texts`` that have a word, all worked on at once: the ``text`` each
    is from, its ``number`` in it (both from 0) and its number of words (``sizes``)."""

    def __init__(self, texts: Sequence[bytes | None]) -> None:
        texts = [spaced((text or b"").translate(_KEEP_BREAKS)) for text in texts]
        chars = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        in_word = chars > ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        breaks = np.flatnonzero(chars == ord("\n"))
        sizes = np.diff(np.searchsorted(edges[::2], breaks))
        found = np.flatnonzero(sizes)
        first = np.searchsorted(breaks, np.cumsum([0, *(len(text) + 1 for text in texts)]))
        self.text = np.searchsorted(first, found, side="right") - 1
        self.number, self.sizes = found - first[self.text], sizes[found]
        # Every word with one character after it, and room to read eight from any.
        in_word[1:] |= in_word[:-1]
        self._words = chars[in_word].tobytes() + bytes(8)
        self._lengths = edges[1::2] - edges[::2]
        self._starts = np.cumsum(self._lengths + 1) - self._lengths - 1

    def joined(self) -> list[bytes]:
        """The words of each line with a space between them."""
        last = np.cumsum(self.sizes) - 1
        starts, ends = self._starts[last - self.sizes + 1], self._starts[last] + self._lengths[last]
        return [self._words[start:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]

    def word_hashes(self) -> np.ndarray:
        """The xxh3 hash of every word, line after line."""
        return xxh3_hashes(self._words, self._starts, self._lengths)


def line_words(text: bytes | None) -> tuple[list[int], list[list[bytes]]]:
    """Numbers (from 0) and words of the lines that have any."""
    lines = Lines([text])
    return lines.number.tolist(), [line.split() for line in lines.joined()]


def exact_hashes(lines: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)


def text_runs(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """All texts in runs of about BATCH_BYTES, each with the place of its first text."""
    start, run, size = 0, [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1] or b"")
        if size >= BATCH_BYTES:
            yield start, run
            start, run, size = start + len(run), [], 0
    if run:
        yield start, run


def parities(hashes: np.ndarray, sizes: np.ndarray, parts: int) -> np.ndarray:
    """For each line ``parts`` 64-bit numbers: a bit is set if an odd number of the
    line's words fall on it."""
    out = np.zeros((len(sizes), parts), np.uint64)
    starts = np.cumsum(sizes) - sizes
    bits, part = np.uint64(1) << (hashes & np.uint64(63)), (hashes >> np.uint64(6)) % np.uint64(parts)
    for n in range(parts if len(sizes) else 0):
        out[:, n] = np.bitwise_xor.reduceat(np.where(part == n, bits, np.uint64(0)), starts)
    return out


def simhashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64 bits for each line: a bit is set if it is in most of the words' hashes."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    long = sizes >= 256
    if long.any() and not long.all():
        out, of_long = np.zeros(len(sizes), np.int64), np.repeat(long, sizes)
        out[long], out[~long] = simhashes(hashes[of_long], sizes[long]), simhashes(hashes[~of_long], sizes[~long])
        return out
    starts = np.cumsum(sizes) - sizes
    if not long.any():  # eight counters of a byte each in one number
        places = hashes.view(np.uint8).reshape(-1, 8).T
        counts = np.stack([np.add.reduceat(_BYTE_BITS[place], starts) for place in places], axis=1).view(np.uint8)
    else:
        counts = np.add.reduceat(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), starts, axis=0, dtype=np.int64)
    return np.packbits(2 * counts.astype(np.int64) > sizes[:, None], axis=1).view(np.int64).ravel()


def cut_blocks(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of every block of words. A block ends after a word whose hash
    is smaller than both neighbours'; its hash covers the word after it too."""
    first, last = np.diff(owner, prepend=-1) != 0, np.diff(owner, append=-1) != 0
    top = np.iinfo(np.uint64).max
    before, after = np.roll(hashes, 1), np.roll(hashes, -1)
    least = (hashes < np.where(first, top, before)) & (hashes < np.where(last, top, after))
    starts = np.flatnonzero(first | np.roll(least & ~last, 1))
    place = np.arange(len(hashes)) - np.repeat(starts, np.diff(starts, append=len(hashes)))
    weights = _WEIGHTS[np.minimum(place, len(_WEIGHTS) - 1)]
    blocks = np.add.reduceat(hashes * weights, starts)
    ends = np.append(starts[1:], len(hashes)) - 1
    return owner[starts], blocks + np.where(last[ends], np.uint64(0), after[ends]) * _WEIGHTS[-1]


def find_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which similar lines meet, line after line, and how many each line
    has. Lines that allow no edit have none."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if not len(owner):
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    keys = [cut_blocks(hashes, owner)]
    short = (sizes < SHORT_WORDS)[owner]
    if short.any():
        keys.append(cut_blocks(~hashes[short], owner[short]))
    lines, values = (np.concatenate(x) for x in zip(*keys, strict=True))
    # By line, then value; one number holds the line and the value's first bits.
    bits = np.uint64(len(sizes).bit_length())
    order = np.argsort((lines.astype(np.uint64) << (np.uint64(64) - bits)) | (values >> bits))
    lines, values = lines[order], values[order]
    rank = np.arange(len(lines)) - np.searchsorted(lines, lines)
    lines, values = lines[rank < BLOCKS], values[rank < BLOCKS]
    single = (sizes <= ONE_EDIT_WORDS)[owner]
    if single.any():
        # The whole line's hash, and the same without each word in turn.
        mine, words = owner[single], hashes[single]
        starts = np.searchsorted(mine, mine)
        place = np.arange(len(mine)) - starts
        own = words * _WEIGHTS[place]
        moved = np.where(place > 0, words * _WEIGHTS[place - 1], np.uint64(0))
        up_to, shifted = np.cumsum(own), np.cumsum(moved)
        line_start = np.where(starts > 0, up_to[starts - 1], np.uint64(0))
        ends = np.searchsorted(mine, mine, side="right") - 1
        without = up_to - own - line_start + shifted[ends] - shifted
        whole = np.flatnonzero(place == 0)
        lines = np.concatenate([lines, mine, mine[whole]])
        values = np.concatenate([values, without, up_to[ends[whole]] - line_start[whole]])
        order = np.argsort(lines, kind="stable")
        lines, values = lines[order], values[order]
    allowed = (sizes + 1) * (100 - percent) >= 100
    return values[allowed[lines]], np.bincount(lines, minlength=len(sizes)) * allowed


def as_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``counts`` 64-bit numbers each as one binary value."""
    offsets = np.concatenate([[0], np.cumsum(counts * 8)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def line_marks(docs: DataFrame, percent: int) -> DataFrame:
    """A row for each line of ``docs`` (``key``, ``text``): ``key``, ``row`` of the
    text, ``line``, the ``exact`` hash of its words, their number (``size``) and
    what similar lines are found by. Lines of many texts are worked on at once."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_runs(batch.column(2)):
                lines = Lines(texts)
                hashes, sizes = lines.word_hashes(), lines.sizes
                marks = [
                    pa.array(lines.number, pa.int32()),
                    pa.array(exact_hashes(lines.joined())),
                    pa.array(sizes, pa.int32()),
                    pa.array(simhashes(hashes, sizes)),
                    as_binary(parities(hashes, sizes, LINE_PARTS), np.full(len(sizes), LINE_PARTS)),
                    as_binary(*find_keys(hashes, sizes, percent)),
                ]
                of_text = [c.take(pa.array(start + lines.text)) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*of_text, *marks], names)

    pass_small_batches(docs.sparkSession)
    source = docs.select("key", F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").cast("binary").alias("text"))
    made = StructType.fromDDL("line int, exact long, size int, simhash long, parity binary, keys binary")
    schema = StructType(source.schema.fields[:2] + made.fields)
    names = schema.names
    return source.mapInArrow(measure, schema)


def without_common_ends(a: list[bytes], b: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Both word lists without their common start and end, which no edit touches."""
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    return a[: len(a) - end], b[: len(b) - end]


def edit_distance(a: Sequence, b: Sequence, limit: int) -> int:
    """Levenshtein distance of two sequences, or any larger number than ``limit`` if it
    exceeds that; a column of the table is held as two bit sets of where its values
    rise and fall by one."""
    places = defaultdict(int)
    for i, item in enumerate(a):
        places[item] |= 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << max(0, len(a) - 1), len(a)
    if not a:
        return len(b)
    rise, fall = every, 0
    for left, item in zip(range(len(b), 0, -1), b, strict=True):
        if distance - left > limit:  # each further column takes away one at most
            return distance - left
        same = places.get(item, 0)
        diagonal = (((same & rise) + rise) ^ rise) | same | fall
        up, down = fall | (every & ~(diagonal | rise)), rise & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 | 1, down << 1
        rise, fall = (down | ~(diagonal | up)) & every, up & diagonal & every
    return distance


def similar(a: list[bytes], b: list[bytes], percent: int) -> bool:
    """Whether an edit of words turns one line into the other and leaves at least
    ``percent`` of the longer one."""
    longer = max(len(a), len(b))
    allowed = (100 - percent) * longer
    if 100 * abs(len(a) - len(b)) > allowed:
        return False
    return edit_distance(*without_common_ends(a, b), allowed // 100) <= allowed // 100


def group_numbers(columns: list[np.ndarray]) -> np.ndarray:
    """Numbers from 0 for the stretches of equal rows in sorted ``columns``."""
    return np.cumsum(np.any([np.diff(c, prepend=c[:1]) != 0 for c in columns], axis=0))


def first_connected(
    group: np.ndarray, sizes: np.ndarray, parity: np.ndarray, percent: int, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each place the first one of its group that it is connected to, itself
    included, directly or through others: by numbers of words and parities that a
    similarity of ``percent`` allows, and by ``alike``, which tells it for arrays of
    places. ``group`` counts up from 0.

    All groups are searched at once, one centre each at a time. A centre is
    compared only with the places that its group's search has not reached yet.
    """
    waiting, root = np.arange(len(group)), np.arange(len(group))
    # Places reached but not yet compared: a linked list for each group.
    head, following = np.full(len(group), -1), np.full(len(group), -1)
    while len(waiting):
        own = group[waiting]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        active = own[first]
        centre = np.where(head[active] < 0, waiting[first], head[active])
        head[active] = following[centre]
        centre = np.repeat(centre, np.diff(first, append=len(own)))
        rest = centre != waiting
        one, two = sizes[waiting], sizes[centre]
        edits = np.maximum(one, two) * (100 - percent) // 100
        near = rest & (np.abs(one - two) <= edits)
        maybe = np.flatnonzero(near)
        changed = np.bitwise_count(parity[waiting[maybe]] ^ parity[centre[maybe]]).sum(axis=1, dtype=np.int64)
        near[maybe] = changed <= 2 * edits[maybe]
        near[near] = alike(centre[near], waiting[near])
        reached, own = waiting[near], own[near]
        root[reached] = root[centre[near]]
        last = np.diff(own, append=-1) != 0
        following[reached] = np.where(last, head[own], np.roll(reached, -1))
        lead = np.diff(own, prepend=-1) != 0
        head[own[lead]] = reached[lead]
        waiting = waiting[rest & ~near]
    return root


def keys_by_length(keys: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Two keys for each given one, from it and the line's number of words, and their
    places in ``keys``. Lines whose lengths a similarity of ``percent`` allows have at
    least one in common: the step between two levels of length is as large."""
    level = (np.log(sizes) / np.log(100.1 / percent)).astype(np.uint64)
    levels = np.concatenate([level, level + np.uint64(1)])
    mixed = (np.tile(keys.view(np.uint64), 2) ^ (levels * _WEIGHTS[0])) * _WEIGHTS[1]
    return mixed.view(np.int64), np.tile(np.arange(len(keys)), 2)


def _links(names: np.ndarray, root: np.ndarray) -> pa.Table:
    """A link from every connected place to the first one."""
    joined = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": names[root[joined]], "b": names[joined]})


def _candidates(lines: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of distinct lines that connect all lines which share a key and
    have close SimHashes and parities: at most one for each line and key. Only keys
    of several lines are dealt out, frequent ones by the lines' lengths. Many of them
    share a range of keys; one with too many lines is cut into parts."""

    def spread(columns: list[str], wanted: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Callable:
        """Rows of ``key`` and ``columns`` for the keys that ``wanted`` makes of the
        lines' keys and numbers of words."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch["keys"].to_pylist()
                row = np.repeat(np.arange(len(lists)), [len(k) // 8 for k in lists])
                key, place = wanted(np.frombuffer(b"".join(lists), np.int64), batch["size"].to_numpy()[row])
                row = pa.array(row[place])
                yield pa.RecordBatch.from_arrays([pa.array(key), *(batch[c].take(row) for c in columns)], ["key", *columns])

        return run

    def of_frequent(key: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.flatnonzero(np.isin(key, frequent))
        made, own = keys_by_length(key[place], size[place], percent)
        return made, place[own]

    def of_shared(key: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        made, own = of_frequent(key, size)
        key, place = np.concatenate([key, made]), np.concatenate([np.arange(len(key)), own])
        found = which_may(bits, key)
        return key[found], place[found]

    def counted(wanted: Callable) -> DataFrame:
        keys = lines.select("keys", "size").mapInArrow(spread([], wanted), "key long")
        return keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")

    every = staged(counted(lambda key, size: (key, np.arange(len(key)))), "keys")
    often = F.col("n") > FREQUENT_KEY
    frequent = np.array([r["key"] for r in every.where(often).select("key").collect()], np.int64)
    shared = staged(every.where(~often).union(counted(of_frequent)), "shared_keys") if len(frequent) else every
    bits = membership_bits(shared, F.col("key"))
    ranges = (shared.agg(F.sum("n")).first()[0] or 0) // RANGE_KEYS + 1
    place = F.pmod("key", F.lit(ranges)).alias("range")
    sizes = shared.groupBy(place).agg(F.ceil(F.sum("n") / TASK_KEYS).alias("parts"))
    columns = ["exact", "size", "simhash", "parity"]
    made = "key long, exact long, size int, simhash long, parity binary"
    found = lines.select("keys", *columns).mapInArrow(spread(columns, of_shared), made)
    keyed = block_pairs(found.select("*", place).join(F.broadcast(sizes), "range"), "exact", "parts").drop("parts")

    def compare(table: pa.Table) -> pa.Table:
        key, exact, size, simhash = (table[c].to_numpy() for c in ("key", "exact", "size", "simhash"))
        order = np.lexsort((exact, key))
        order = order[(np.diff(key[order], prepend=0) != 0) | (np.diff(exact[order], prepend=0) != 0)]  # a line may have a key twice
        same = np.diff(key[order]) == 0
        order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        parity = np.frombuffer(b"".join(table["parity"].take(pa.array(order)).to_pylist()), np.uint64).reshape(-1, LINE_PARTS)
        simhash = simhash[order].view(np.uint64)
        close = lambda x, y: np.bitwise_count(simhash[x] ^ simhash[y]) <= SIMHASH_BITS
        return _links(exact[order], first_connected(group_numbers([key[order]]), size[order].astype(np.int64), parity, percent, close))

    return keyed.groupBy("range", "low", "high").applyInArrow(compare, "a long, b long")


def _verified(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect the near-duplicates in each group of candidates.

    Many groups share a task; a large one is cut into parts. A tight group takes
    about one comparison for each member.
    """
    bits = membership_bits(groups, F.col("node"))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in text_runs(batch.column(0)):
                lines = Lines(run).joined()
                node, place = np.unique(exact_hashes(lines), return_index=True)
                found = which_may(bits, node)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[found]), pa.array([lines[n] for n in place[found]], pa.binary())], ["node", "line"]
                )

    pass_small_batches(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(wanted, "node long, line binary")
    members = staged(texts.join(groups, "node").dropDuplicates(["node"]), "lines")
    sizes = members.groupBy("root").agg(F.ceil(F.sum(F.length("line")) / PART_CHARS).alias("parts"))
    paired = block_pairs(members.join(sizes, "root"), "node", "parts").drop("parts")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("root", "low", "high", "node")])
        joined = table["line"].to_pylist()
        found, lines = Lines(joined), [line.split() for line in joined]
        group = group_numbers([table[c].to_numpy() for c in ("root", "low", "high")])
        alike = lambda x, y: np.array([similar(lines[a], lines[b], percent) for a, b in zip(x.tolist(), y.tolist(), strict=True)], bool)
        root = first_connected(group, found.sizes, parities(found.word_hashes(), found.sizes, TEXT_PARTS), percent, alike)
        return _links(table["node"].to_numpy(), root)

    tasks = members.count() // TASK_TEXTS + 1
    task = F.pmod(F.xxhash64("root", "low", "high"), F.lit(tasks))
    placed = paired.withColumn("task", task).repartition(tasks, "task")
    # Grouped by the parts too, so that a task holds two parts of a large group at a time.
    return placed.groupBy("task", "low", "high").applyInArrow(compare, "a long, b long")


def repeated_lines(docs: DataFrame, key: str, percent: int = 80) -> DataFrame:
    """Every occurrence of a line that the corpus repeats: ``key``, ``line`` (its
    number in the text, from 0), ``group_id`` and ``kept``.

    Lines are compared by their words, ASCII letters in lower case; in scripts
    without spaces each character is a word. Lines without a word are ignored.
    Two distinct lines belong together if their edit similarity, in words, is
    ``percent`` (80 at least) or more, directly or through others. Of each group the
    occurrence with the smallest key and line stays (a null key comes last);
    rows repeated with the same key count as separate texts. Null and empty
    texts have no lines.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100: less similar lines would often be missed")
    source = docs.select(F.col(key).alias("key"), "text")
    lines = staged(line_marks(source, percent), "line_hashes")
    distinct = lines.where(F.length("keys") > 0).select("exact", "size", "simhash", "parity", "keys").dropDuplicates(["exact"])
    spark = docs.sparkSession
    groups = staged_alone(spark, lambda: connected_components(_candidates(staged(distinct, "distinct"), percent)), "groups")
    roots = staged_alone(spark, lambda: connected_components(_verified(source, groups, percent)), "roots")
    placed = lines.join(roots, F.col("exact") == F.col("node"), "left").select(
        "key", "row", "line", F.coalesce("root", "exact").alias("group_id")
    )
    order = F.struct(F.col("key").isNull().alias("no_key"), "key", "line", "row")
    firsts = placed.groupBy("group_id").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = staged(firsts, "firsts")  # so that the join may split a frequent line
    kept = (F.col("row") == F.col("first.row")) & (F.col("line") == F.col("first.line"))
    return placed.join(firsts, "group_id").select(F.col("key").alias(key), "line", "group_id", kept.alias("kept"))


def without_lines(docs: DataFrame, key: str, removed: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``removed`` (``key``, ``line``). Texts that
    lose every line are left out; those that lose none stay as they are. Keys
    must be unique."""
    lists = removed.groupBy(key).agg(F.collect_set("line").alias("_gone"))
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    text = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    cut = docs.join(lists, key, "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text))
    return cut.where(F.col("_gone").isNull() | F.col("text").rlike(r"\S")).select(docs.columns)


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All repeated lines of the documents, with the occurrence that stays."""
    return repeated_lines(read_documents(spark, data_dir), "doc_id")
