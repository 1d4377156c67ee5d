"""Quality rules from how a public vocabulary cuts a text.

Text that a vocabulary was made for needs few tokens. Noise, broken encodings
and boilerplate show as short tokens, as bytes that no piece covers, or as few
distinct tokens. What is usual differs between languages and with the length
of a text, so every language has its own bands per length class, set by the
quartiles over its distinct texts: copies count once. Where a length class has
few distinct texts, the bands of the whole language hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.pieces import PieceCodec, codec_for
from caseload.llm.staging import stage
from caseload.llm.texts import strings

SYMBOLS = b"#*$%&|<>"
#: Words of a window that counts as repeated when it comes twice.
WINDOW = 8
#: Room that a band has at least beside its quartiles, so that equal texts do not make it a point.
LEAST_ROOM = 0.02
#: Distinct texts that a length class needs for bands of its own.
LEAST_TEXTS = 20
MEASURES = ("chars_per_token", "byte_share", "entropy")
FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64(), "n_tokens": pa.int64(), "chars_per_token": pa.float64(),
          "byte_share": pa.float64(), "entropy": pa.float64()}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight words that the list holds twice or more."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(numbers) > len(words) - WINDOW:
        return 0  # a repeated window repeats eight words
    for width in (1, 2, 4):  # number the windows of 2, 4 and 8 words by the pairs that they consist of
        pairs = codes[:-width] * np.int64(len(words)) + codes[width:]
        _, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) > len(pairs) - 1:
            return 0
    starts = np.flatnonzero(counts[codes] > 1)
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + WINDOW, -1)
    return int((np.cumsum(inside)[:-1] > 0).sum())


def measure(text: str | None, ids: np.ndarray, codec: PieceCodec) -> tuple:
    """The values of FIELDS for one text and its piece ids; a text without words or tokens has zeros."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = np.unique(ids, return_counts=True)[1] / max(1, len(ids))
    fallback = int(codec.is_byte[ids].sum()) - text.count("\n")  # line ends are bytes in any text
    return (len(words), len(b"".join(words).decode("utf-8", "surrogatepass")),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(ids),
            len(text) / max(1, len(ids)), fallback / max(1, len(ids)),
            float(-(counts * np.log2(counts)).sum()))


def judge_fertility(docs: DataFrame, model: bytes, text_col: str = "text", language_col: str = "lang",
                    width: float = 3.0) -> DataFrame:
    """The documents without their text, with the values of FIELDS, base_failed and kept.

    base_failed marks texts of fewer than 20 words and those with over 30 % of
    their words in repeated windows. A text is kept if it passes that and no
    measure leaves its band: the quartiles of the distinct texts of its language and length class,
    widened by `width` times their distance, or by LEAST_ROOM if that is more. Too few characters per token, too
    many bytes and too little entropy count as leaving. Length classes with under
    LEAST_TEXTS distinct texts use the bands of the whole language. As entropy
    grows with length, it must there be too little both as it is and as a share
    of the most that the text's length allows. Texts without a
    language share a band. Null and empty texts fail.
    """
    @F.arrow_udf(f"struct<{','.join(f'{n}:{"bigint" if t == pa.int64() else "double"}' for n, t in FIELDS.items())}>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model)
        for batch in batches:
            rows = [measure(text, ids, codec) for text, ids in zip(strings(batch), codec.encode(batch), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(FIELDS)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values(), strict=True)],
                                             list(FIELDS))

    others = [c for c in docs.columns if c != text_col and c not in FIELDS and c not in ("base_failed", "kept")]
    found = stage(docs.select(*others, F.coalesce(F.col(language_col).cast("string"), F.lit("")).alias("_language"),
                              F.xxhash64(text_col).alias("_text"), measured(text_col).alias("_measured"))
                  .select(*others, "_language", "_text", "_measured.*")
                  .withColumn("_evenness", F.col("entropy") / F.log2(F.greatest("n_tokens", F.lit(2)).cast("double")))
                  .withColumn("_length", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))), "fertility")

    def quartiles(prefix: str) -> list[Column]:
        return [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{prefix}{m}") for m in (*MEASURES, "_evenness")]

    distinct = found.select("_language", "_length", "_text", *MEASURES, "_evenness").distinct()
    bands = stage(distinct.groupBy("_language", "_length").agg(F.count("*").alias("_texts"), *quartiles("_class_"))
                  .join(distinct.groupBy("_language").agg(*quartiles("_all_")), "_language"), "bands")

    def outside(name: str, high: bool) -> Column:
        band = F.when(F.col("_texts") >= LEAST_TEXTS, F.col(f"_class_{name}")).otherwise(F.col(f"_all_{name}"))
        low_quartile, high_quartile = band[0], band[1]
        room = F.greatest(width * (high_quartile - low_quartile), F.lit(LEAST_ROOM))
        return F.col(name) > high_quartile + room if high else F.col(name) < low_quartile - room

    little = outside("entropy", False) & ((F.col("_texts") >= LEAST_TEXTS) | outside("_evenness", False))
    odd = outside("chars_per_token", False) | outside("byte_share", True) | little
    return (found.join(bands, ["_language", "_length"])
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~odd)
            .select(*others, *FIELDS, "base_failed", "kept"))
