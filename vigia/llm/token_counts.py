"""Token counts of texts of any length, exactly as the tokenizer gives them.

A huge document is encoded in chunks that overlap. Each chunk starts at a token
boundary of the one before, and the two are joined at the first token that both
contain. Such a join is exact: byte-pair encoding gives a token sequence if and
only if it gives each pair of neighbours for that pair's own text, and every
pair around a shared token comes from one of the two encodings. If the overlap
holds no shared token, it is widened, at worst back to the document's start.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from vigia.llm.frames import id_and_text, read_documents

MODEL = "piece_bpe_32k.model"
#: Stands before a chunk, so that the mark for a text's start cannot join its first token.
GUARD = "\n"


@lru_cache(maxsize=1)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """A byte-pair model that reads texts as they are; chunks could not be joined under another."""
    with open(path, "rb") as stored:
        spec = sentencepiece_model_pb2.ModelProto.FromString(stored.read())
    changes_text = spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces
    if spec.trainer_spec.model_type != spec.trainer_spec.BPE or changes_text:
        raise ValueError(f"{path} is not a byte-pair model without normalisation")
    if any(GUARD in piece.piece and len(piece.piece) > 1 for piece in spec.pieces):
        raise ValueError(f"{path} has tokens that continue over line breaks")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _encoded(model: sentencepiece.SentencePieceProcessor, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
    """Ids and end offsets of the tokens of ``text[start:end]``."""
    guard = GUARD if start else ""
    lead = len(model.encode(guard))
    found = model.encode(guard + text[start:end], return_type="offset_mapping")
    return found["ids"][lead:], [start - len(guard) + stop for _, stop in found["offsets"][lead:]]


def count_long(model: sentencepiece.SentencePieceProcessor, text: str, chunk: int, overlap: int) -> int:
    """The number of tokens of ``text``, encoded in chunks of about ``chunk`` characters."""
    first_ids, first_ends = _encoded(model, text, 0, chunk)
    ids, ends, done = array("i", first_ids), array("q", first_ends), chunk
    while done < len(text):
        until, back = done + chunk - overlap, overlap
        while True:
            before = bisect_left(ends, done - back) if back < done else -1
            start = ends[before] if before >= 0 else 0
            new_ids, new_ends = _encoded(model, text, start, until)
            if start == 0:
                keep, skip = 0, 0
                break
            shared = _shared_token(ids, ends, before, new_ids, new_ends)
            if shared:
                keep, skip = shared
                break
            back *= 2
        del ids[keep:], ends[keep:]
        ids.extend(new_ids[skip:])
        ends.extend(new_ends[skip:])
        done = until
    return len(ids)


def _shared_token(ids: array, ends: array, before: int, new_ids: list[int], new_ends: list[int]) -> tuple[int, int] | None:
    """How many old and new tokens there are up to the first one in both encodings.

    The bytes of a character outside the vocabulary are tokens without a length
    but for the last, so only tokens that end further on than the one before count.
    """
    old, new, start = before + 1, 0, ends[before]
    old_start = new_start = start
    while old < len(ends) and new < len(new_ends):
        if ends[old] == new_ends[new]:
            if ids[old] == new_ids[new] and old_start == new_start < ends[old]:
                return old + 1, new + 1
            old_start = new_start = ends[old]
            old, new = old + 1, new + 1
        elif ends[old] < new_ends[new]:
            old_start, old = ends[old], old + 1
        else:
            new_start, new = new_ends[new], new + 1
    return None


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, chunk: int = 16_384, overlap: int = 256) -> DataFrame:
    """Count the tokens of every whole text, without marks for its start or end.

    Texts of more than ``chunk`` characters are encoded in chunks that share
    ``overlap`` characters or more; the counts do not depend on either number.
    ``model_path`` names a byte-pair sentencepiece model that every executor can
    read. Written-out control tokens are ordinary text.

    Returns one row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens). A null or empty text has no
    tokens. Repeated rows and null ids are counted like any others. Other
    columns are ignored.
    """

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        model = load_model(model_path)
        counts = []
        for at in range(0, len(texts), 200):
            part = texts.iloc[at : at + 200].tolist()
            short = iter(model.encode([text for text in part if len(text) <= chunk], num_threads=1))
            counts += [len(next(short)) if len(text) <= chunk else count_long(model, text, chunk, overlap) for text in part]
        return pd.Series(counts, dtype="int64")

    counted = id_and_text(docs).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts(read_documents(spark, folder), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))
