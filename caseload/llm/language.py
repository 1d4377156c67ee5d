"""Language identification with string kernels.

The kernel of two texts counts the character n-grams of one to three
characters that both contain, however often, divided by the geometric mean of
their numbers. Some labelled texts serve as landmarks: the Nystrom map turns
the kernel values against them into features, on which one ridge regression
per language separates its texts from all others.

The map is linear in the n-grams that a text contains. So landmarks, map and
regression multiply into one matrix of n-grams by languages, and a batch of
texts is scored by one product with it.

The scores of all languages add up to the same sum for any text, so even noise
has a best language. What tells noise and other languages apart is the share
of a text's n-grams that are common in any of the languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.texts import strings

#: N-grams are told apart by 15 bits of their hash.
BITS = 15
LONGEST = 3
NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"

#: Characters of a text whose n-grams are told apart together; more of them would set nearly every flag in
#: languages with thousands of letters. Longer texts are scored part by part.
PART_CHARS = 4_000
#: Distinct texts at which a language's own limit for texts unlike it has half its weight.
HALF_SURE = 5


def parts_of(text: str | None) -> list[str]:
    """The text's letters in parts of equal length; none for a text without letters.

    Capitals count as small letters, and everything between letters as one space.
    """
    letters = NO_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, letters)):  # numerals such as fractions are no letters
        return []
    size = -(-len(letters) // -(-len(letters) // PART_CHARS))
    return [letters[i:i + size] for i in range(0, len(letters), size)]


def grams_of(letters: str) -> np.ndarray:
    """Which n-grams a part of a text contains, as flags."""
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    flags = np.zeros(1 << BITS, dtype=np.uint8)
    rolled = np.zeros(len(codes), dtype=np.uint64)
    for n in range(LONGEST):
        rolled = rolled[:len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(n)
        flags[(rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)] = 1
    return flags


@dataclass
class LanguageModel:
    """Languages, and the matrix and offsets that score a text's normalised n-gram flags.

    `common` flags the n-grams common in any of the languages; texts with a
    share of them under their best language's `least_common` are like none.
    """

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    common: np.ndarray
    least_common: np.ndarray

    def predict(self, texts: list[str | None], reject_unlike: bool = False) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1; `und` and 0 without letters.

        With `reject_unlike`, texts that are like none of the languages have `und` and 0 as well.
        """
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        margins, common, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts))
        parts = ((i, part, 1 / len(found)) for i, found in enumerate(map(parts_of, texts)) for part in found)
        for some in batched(parts, 64) if self.languages else ():
            rows, letters, shares = map(list, zip(*some, strict=True))
            x = np.stack([grams_of(part) for part in letters]).astype(np.float32)
            size = x.sum(1)
            np.add.at(common, rows, x @ self.common)
            np.add.at(count, rows, size)
            x /= np.sqrt(size)[:, None]
            np.add.at(margins, rows, (x @ self.weights + self.offsets) * np.array(shares)[:, None])
        have = np.flatnonzero(count)
        if len(have):
            best = margins[have].argmax(1)
            scores[have] = np.clip((margins[have].max(1) + 1) / 2, 0, 1)
            for i, k in zip(have, best, strict=True):
                names[i] = self.languages[k]
            if reject_unlike:
                # In a short text the share varies more by chance.
                least = self.least_common[best]
                unlike = common[have] / count[have] < least - 2 * np.sqrt(least * (1 - least) / count[have])
                for i in have[unlike]:
                    names[i], scores[i] = UNKNOWN, 0.0
        return names, scores


def _likeness(packed: dict[str, list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams common in any of the languages, and per language the share below which a text is like none.

    The limit lies midway between the share of texts that took no part in
    finding the common n-grams and that of texts whose language was left out,
    but not above what nearly all of the former have. The fewer distinct texts a
    language has, the less of its n-grams is known, and the lower is its limit.
    """
    draw = np.random.default_rng(2)
    flags = {}
    for name, rows in packed.items():
        distinct = sorted(set(rows))
        flags[name] = np.unpackbits(np.frombuffer(b"".join(distinct), np.uint8)).reshape(len(distinct), -1)[
            draw.permutation(len(distinct))]

    def common(texts: np.ndarray) -> np.ndarray:
        return texts.sum(0, dtype=np.int64) >= max(2, len(texts) / 100)

    def shares(texts: np.ndarray, known: np.ndarray) -> np.ndarray:
        return texts @ known.astype(np.float32) / texts.sum(1, dtype=np.int64)

    by_language = {name: common(texts) for name, texts in flags.items()}
    everything = np.any(list(by_language.values()), axis=0)
    sizes = np.array([len(texts) for texts in flags.values()])
    own, foreign = [], []
    for name, texts in flags.items():
        others = np.any([np.zeros_like(everything), *(c for n, c in by_language.items() if n != name)], axis=0)
        own += [shares(texts[::2], others | common(texts[1::2])), shares(texts[1::2], others | common(texts[::2]))]
        foreign.append(np.median(shares(texts, others)))
    own = np.concatenate(own)
    limit = min((np.median(own) + np.average(foreign, weights=sizes)) / 2, np.quantile(own, 0.02))
    return everything, limit * sizes / (sizes + HALF_SURE)


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                       per_language: int = 300, landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Learn from about `per_language` texts of each language, from one part of each very long one.

    The texts are those with the smallest hashes, so a repeated fit takes the
    same. Rows without a label or without letters teach nothing; without any
    usable row the model knows no language and answers `und`.
    """
    rows = labelled.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")).dropna()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    nothing = LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0), np.zeros(1 << BITS), np.zeros(0))
    if not counts:
        return nothing
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = reduce(Column.__or__, [(F.col("label") == name) & (place < per_language / n)
                                    for name, n in counts.items()])

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = ((found, len(found) // 2) for found in map(parts_of, strings(batch)))
            yield pa.array([np.packbits(grams_of(found[k])).tobytes() if found else None for found, k in parts], pa.binary())

    sample = rows.where(chosen).select("label", packed("text").alias("flags")).dropna().collect()
    sample.sort()
    languages = sorted({r["label"] for r in sample})
    if not languages:
        return nothing
    x = np.unpackbits(np.frombuffer(b"".join(r["flags"] for r in sample), np.uint8)).reshape(len(sample), -1)
    x = x.astype(np.float32)
    x /= np.sqrt(x.sum(1, keepdims=True))
    marks = x[np.random.default_rng(1).permutation(len(x))[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    nystrom = vectors[:, kept] / np.sqrt(values[kept])
    features = (x @ marks.T) @ nystrom
    targets = np.array([[1.0 if r["label"] == name else -1.0 for name in languages] for r in sample])
    center, offset = features.mean(0), targets.mean(0)
    centred = features - center
    gram = centred.T @ centred + ridge * np.eye(len(center))
    solved = np.linalg.solve(gram, centred.T @ (targets - offset))
    common, least = _likeness({name: [r["flags"] for r in sample if r["label"] == name] for name in languages})
    return LanguageModel(languages, (marks.T @ (nystrom @ solved)).astype(np.float32), offset - center @ solved,
                         common.astype(np.float32), least)


def predict_language(text: Column, model: LanguageModel, reject_unlike: bool = False) -> Column:
    """struct(lang, score) per text; the score runs from 0 to 1. `und` and 0 for null texts and those without letters.

    With `reject_unlike` they also stand for noise and for languages that the
    model never saw: texts with few n-grams that are common in any of its
    languages. A language learned from few distinct texts accepts more.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for texts in batched(strings(batch), 64):
                some, values = model.predict(texts, reject_unlike)
                names += some
                scores += values.tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return predict(text)
