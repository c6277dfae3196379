"""Turn texts into fill-in-the-middle training examples.

A text is cut into prefix, middle and suffix, and the middle is moved to the end
behind sentinels. Cuts are made in characters while the text stays in UTF-8: an
index of the characters with more than one byte, usually few, converts between
the two, so stretches of ASCII cost nothing and no text is decoded.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from regimeflow.llm.common import over_texts, read_documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Percent of the texts that stay as they are, and of the others that start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


class CharacterIndex:
    """Where the characters of more than one byte are in a UTF-8 text."""

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        self._bytes = np.flatnonzero(codes >= 0xC0) if not text.isascii() else np.zeros(0, np.int64)
        first = codes[self._bytes]
        extra = 1 + (first >= 0xE0) + (first >= 0xF0)
        #: Bytes beyond one for each character, of all such characters before the n-th.
        self._excess = np.concatenate([[0], np.cumsum(extra)])
        self._characters = self._bytes - self._excess[:-1]
        self.length = len(text) - int(self._excess[-1])

    def to_bytes(self, character: int) -> int:
        """Byte at which the character of this number starts (the text's end included)."""
        return character + int(self._excess[np.searchsorted(self._characters, character)])

    def to_characters(self, byte: int) -> int:
        """Number of the character that this byte belongs to."""
        before = int(np.searchsorted(self._bytes, byte))
        found = byte - int(self._excess[before])
        return max(found, int(self._characters[before - 1])) if before else found


def draws(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the key and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def rearranged(text: bytes, key: int | None, seed: int = 1) -> tuple[int, str, int | None, int | None, bytes]:
    """Length in characters, form, characters in prefix and in middle, and the example."""
    index = CharacterIndex(text)
    one, two, keep, order = draws(key, seed)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or keep % 100 >= 100 - PLAIN_PERCENT:
        return index.length, "plain", None, None, text
    low, high = sorted((one % (index.length + 1), two % (index.length + 1)))
    start, end = index.to_bytes(low), index.to_bytes(high)
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return index.length, "spm", low, high - low, suffix + prefix + middle
    return index.length, "psm", low, high - low, prefix + suffix + middle


def restored(example: bytes, form: str) -> bytes:
    """The text that an example was made from."""
    if form == "plain":
        return example
    rest, middle = example.split(MIDDLE)
    first, second = rest[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX)
    return first + middle + second if form == "psm" else second + middle + first


def fill_in_middle(docs: DataFrame, columns: list[str], key: str, seed: int = 1, digests: bool = False) -> DataFrame:
    """``columns`` of ``docs`` with ``n`` (characters), ``form`` (``plain``, ``psm``
    or ``spm``), ``prefix_chars``, ``middle_chars`` and the example ``output``.

    The cuts and the form depend on ``key`` and ``seed`` alone, so a task that
    runs again gives the same examples, and rows repeated with a key are cut
    alike; all null keys count as one. A null text counts as empty; empty texts
    and texts that contain a sentinel stay plain, with null lengths.
    ``columns`` must not have the names of the results. With ``digests`` the
    last columns are the SHA-256 of the example and of the text rebuilt from it,
    for checking the round trip without moving texts.
    """

    def measure(text: bytes | None, row_key: int | None) -> tuple:
        *lengths, example = rearranged(text or b"", row_key, seed)
        if not digests:
            return *lengths, example.decode("utf-8", "replace")
        back = restored(example, lengths[1])
        return *lengths, hashlib.sha256(example).hexdigest(), hashlib.sha256(back).hexdigest()

    made = "output_sha256 string, restored_sha256 string" if digests else "output string"
    fields = f"n long, form string, prefix_chars long, middle_chars long, {made}"
    return over_texts(docs, columns, fields, lambda: measure, key=key)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of the example made from every document."""
    return fill_in_middle(read_documents(spark, data_dir), ["doc_id"], "doc_id", digests=True)
