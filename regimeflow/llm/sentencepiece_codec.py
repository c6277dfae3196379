"""Encode texts to SentencePiece ids and decode them again.

Pieces of the model never run across the start of a marked word (white space
markers, then the characters up to the next marker), so words can be segmented
on their own. Each task keeps a table of the distinct marked words it has met,
segments a word once, and joins the ids back by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.common import over_texts, read_documents

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: Distinct words that a task's table holds before it starts anew. It bounds
#: memory only: a word met again later is segmented again.
TABLE_WORDS = 1_000_000


def word_encoder(model: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers,
    begin and end ids included. ``model`` is the content of a model file."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
        raise ValueError("a piece of this model runs across words, so words cannot be segmented on their own")
    pack = lambda ids: np.array(ids, "<u4").tobytes()
    begin, end = pack([processor.bos_id()]), pack([processor.eos_id()])
    words = re.compile(f"{MARK}+[^{MARK}]*")
    table: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        if not text:
            return begin + end
        found = words.findall(MARK + text.replace(" ", MARK))
        new = list({word for word in found if word not in table})
        if len(table) + len(new) > TABLE_WORDS:
            table.clear()
            new = list(set(found))
        # One thread: the task has one core, and handing out words costs more than encoding them.
        # The processor puts a marker of its own before what it encodes; to an
        # empty text it does not, so a lone marker is looked up.
        table.update(zip(new, map(pack, processor.encode([word[1:] for word in new], num_threads=1)), strict=True))
        if MARK in new:
            table[MARK] = pack([processor.piece_to_id(MARK)])
        return b"".join([begin, *map(table.__getitem__, found), end])

    return encode


def encode_texts(docs: DataFrame, model_path: str, columns: list[str], digests: bool = False) -> DataFrame:
    """``columns`` of ``docs`` with ``ids`` (array of int, begin and end ids
    included) and ``decoded`` (what the model's decoder makes of them).

    A null text counts as empty: its ids are the begin and end ids, its decoded
    text is empty. With ``digests`` the columns are ``n_tokens`` and the SHA-256
    of the ids (little-endian 32-bit integers) and of the decoded UTF-8 text,
    for comparing runs without moving texts.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def start():
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        encode = word_encoder(model)

        def measure(text: bytes | None) -> tuple:
            packed = encode((text or b"").decode("utf-8", "replace"))
            ids = np.frombuffer(packed, "<u4")
            decoded = processor.decode(ids.tolist())
            if digests:
                return len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
            return ids, decoded

        return measure

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return over_texts(docs, columns, fields, start)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_texts(read_documents(spark, data_dir), model, ["doc_id"], digests=True)
