"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two characters and its parts are reordered behind marks. The
cuts are given in characters but made in UTF-8 bytes, for a whole Arrow batch at
once: eight bytes are read as one 64-bit word, arithmetic marks the last byte of
each character, the marks are counted per word, and a search over the running
count finds the word, then the byte, in which the wanted character ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LOW_BITS = np.uint64(0x0101010101010101)


class CharacterEnds:
    """Finds characters in a run of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(data)] = data
        # Bytes 10xxxxxx continue a character; one ends where the next byte does not continue it.
        continues = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & LOW_BITS
        following = (continues >> np.uint64(8)) | (np.append(continues[1:], np.uint64(0)) << np.uint64(56))
        self.marks = ~following & LOW_BITS
        self.counts = np.bitwise_count(self.marks).astype(np.int64)
        self.running = np.cumsum(self.counts)

    def before(self, byte: np.ndarray) -> np.ndarray:
        """The number of characters that end before each byte."""
        word, inside = byte >> 3, (byte & 7).astype(np.uint64) << np.uint64(3)
        lower = self.marks[word] & ((np.uint64(1) << inside) - np.uint64(1))
        return self.running[word] - self.counts[word] + np.bitwise_count(lower)

    def after(self, characters: np.ndarray) -> np.ndarray:
        """The byte that follows the first so many characters (one or more)."""
        word = np.searchsorted(self.running, characters)
        rank = characters - self.running[word] + self.counts[word]
        # The product holds in each byte the number of marks up to it.
        up_to = (self.marks[word] * LOW_BITS).astype("<u8").view(np.uint8).reshape(-1, 8)
        return 8 * word + (up_to < rank[:, None]).sum(axis=1) + 1


def _bytes_and_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def rearranged(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, suffix_first_percent: int) -> pa.StructArray:
    """Cut and reorder ``texts`` by four draws each: two cuts, whether to, and in which order."""
    data, bounds = _bytes_and_bounds(texts)
    ends = CharacterEnds(data)
    so_far = ends.before(bounds)
    length = np.diff(so_far)
    cuts = np.sort([draws[0] % (length + 1), draws[1] % (length + 1)], axis=0)
    first, second = (np.where(cut == 0, bounds[:-1], ends.after(np.maximum(so_far[:-1] + cut, 1))) for cut in cuts)
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    stays = (length == 0) | (draws[2] % 100 >= 100 - plain_percent)
    turned = draws[3] % 100 < suffix_first_percent
    forms, outputs = [], []
    for i in range(len(length)):
        text = data[bounds[i] : bounds[i + 1]].tobytes()
        if stays[i] or any(mark in text for mark in marks):
            forms.append("plain")
            outputs.append(text)
            continue
        a, b = first[i] - bounds[i], second[i] - bounds[i]
        front, back = marks[0] + text[:a], marks[1] + text[b:]
        forms.append("spm" if turned[i] else "psm")
        outputs.append((back + front if turned[i] else front + back) + marks[2] + text[a:b])
    plain = np.array([form == "plain" for form in forms], bool)
    fields = {
        "n": pa.array(length, pa.int64()),
        "form": pa.array(forms, pa.string()),
        "prefix_chars": pa.array(cuts[0], pa.int64(), mask=plain),
        "middle_chars": pa.array(cuts[1] - cuts[0], pa.int64(), mask=plain),
        "output": pa.array(outputs, pa.binary()).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Move the middle of each text behind its prefix and suffix.

    The draws come from a hash of ``seed`` and the id, so a rerun changes
    nothing. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first; ``suffix_first_percent`` of the rearranged texts) or ``plain`` (as it
    was: ``plain_percent`` of all texts, empty ones, and those that already hold
    a mark). Texts are cut between code points, wherever the draws fall.

    Returns one row per document: ``doc_id``, ``n`` (code points), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``. A
    null text is empty. Rows with the same id are cut by the same draws; a null
    id counts as an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def rearrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        return rearranged(texts, [draw.to_numpy() for draw in (a, b, c, d)], plain_percent, suffix_first_percent)

    return id_and_text(docs).select("doc_id", rearrange("text", *draws).alias("made")).select("doc_id", "made.*")


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The original text of a rearranged one."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # Before the first mark there is nothing; the three parts follow.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    front, back = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(front, parts[3], back))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(read_documents(spark, folder))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
