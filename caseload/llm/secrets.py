"""Finds credentials in texts with built-in SQL functions only.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. Other long strings are tested for randomness, unless they
are put together from words and numbers, as addresses, paths and names in code
are. Each test compares a string with what ordinary words of its length would give:

- uniformity: the chi-squared statistic over the alphabet of the string's
  encoding, which for random strings is lower than for words;
- runs: how often small letters, capitals, digits and signs take turns;
- serial correlation: whether neighbours tend to be of one such class.

The three chances are combined, and a threshold per length class holds the
expected share of ordinary strings among the reported ones below a given rate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from caseload.llm.staging import stage

#: Kinds in their order of report, with the pattern of each.
PATTERNS = {
    "assign": r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]{24,})",
}
#: Least length of what the pattern's group holds.
LEAST = {"assign": 6, "access": 20, "hex": 24}
RANDOM = r"([A-Za-z0-9+/_=-]{20,})"

#: What words and numbers joined by signs consist of, such as 2021, my, NewPost, parseURL and python3.
WORDLIKE = r"^[a-z]{0,25}+(?:[A-Z]{1,5}+[a-z]{2,24}+)*+[A-Z]{0,25}+[0-9]{0,4}+$|^[0-9]+$"
UUID = r"^(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

#: Places in this string are the values of characters; each class of characters stands together.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
#: Chance that two letters of an ordinary word agree, and that the next character is of another class.
SAME_LETTER, OTHER_CLASS = 0.066, 0.08
#: Serial correlation of the classes in ordinary strings that mix them.
CORRELATION = 0.4
#: Steps of the scores, minus natural logarithms of chances, in which thresholds are set.
STEP = 0.25

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _found(text: Column, kind: str, rank: int, pattern: str, least: int) -> Column:
    """The leftmost matches that do not overlap, with their places, from the texts between them."""
    pattern = F.lit(pattern)
    matches = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                           F.regexp_extract_all(text, pattern, F.lit(1)).alias("value"),
                           F.transform(F.split(text, pattern, -1), F.length).alias("before"))
    none = F.array().cast(SPANS)

    def add(seen: Column, match: Column) -> Column:
        start = seen["at"] + match["before"]
        end = start + F.length(match["whole"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(kind).alias("kind"), match["value"].alias("value"))).cast(SPANS)
        return F.struct(F.when(match["whole"].isNull(), seen["at"]).otherwise(end).alias("at"),
                        F.when(F.length(match["value"]) >= least, F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(matches, start, add)["spans"]).otherwise(none)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body's result for a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _evidence(z: Column) -> Column:
    """Minus the logarithm of the chance that a standard normal value exceeds z, by its logistic approximation.

    It stays finite for any z, where the chance itself would round to zero.
    """
    return _with(z, lambda z: _with(1.5976 * z + 0.070566 * z * z * z, lambda odds: (
        F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds))))))


def randomness(value: Column) -> Column:
    """Minus the logarithm of the chance that an ordinary string looks as random as this one."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def uniformity(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        size = F.when(F.regexp_like(value, F.lit("^[0-9]+$")), 10.0).when(
            F.regexp_like(value, F.lit("^([0-9a-f]+|[0-9A-F]+)$")), 16.0).when(
            F.regexp_like(value, F.lit("^[A-Z2-7]+=*$")), 32.0).otherwise(64.0)
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, code: total + F.pow(
            F.size(F.filter(codes, lambda other: other == code)).cast("double"), F.lit(2.0)))
        chi_squared = size * squares / n - n
        # An ordinary word's expected statistic, and its spread from that of the number of equal pairs.
        pairs = n * (n - 1) / 2
        expected = size * (1 + (n - 1) * SAME_LETTER) - n
        spread = 2 * size / n * F.sqrt(pairs * SAME_LETTER * (1 - SAME_LETTER))
        return _evidence((expected - chi_squared) / spread)

    def changes(classes: Column) -> Column:
        n, last = F.size(classes).cast("double"), F.size(classes) - 1
        runs = F.size(F.filter(F.zip_with(F.slice(classes, 1, last), F.slice(classes, 2, last), lambda a, b: a != b),
                               lambda changes: changes)).cast("double")
        return _evidence((runs - (n - 1) * OTHER_CLASS) / F.sqrt((n - 1) * OTHER_CLASS * (1 - OTHER_CLASS)))

    def correlation(classes: Column, mean: Column) -> Column:
        last = F.size(classes) - 1
        spread_of = F.aggregate(classes, F.lit(0.0), lambda total, c: total + (c - mean) * (c - mean))
        together = F.aggregate(
            F.zip_with(F.slice(classes, 1, last), F.slice(classes, 2, last), lambda a, b: (a - mean) * (b - mean)),
            F.lit(0.0), lambda total, product: total + product)
        # Strings of one class have no such correlation, and give no evidence.
        return _with(spread_of, lambda spread_of: F.when(spread_of > 0, _evidence(
            (CORRELATION - together / spread_of) * F.sqrt(F.size(classes).cast("double")))).otherwise(0.0))

    def by_class(classes: Column) -> Column:
        mean = F.aggregate(classes, F.lit(0.0), lambda total, c: total + c) / F.size(classes)
        return changes(classes) + _with(mean, lambda mean: correlation(classes, mean))

    def score(codes: Column) -> Column:
        classes = F.transform(codes, lambda c: F.when(c <= 26, 0).when(c <= 52, 1).when(c <= 62, 2).otherwise(3))
        # Fisher's sum of three logarithms, whose upper tail has a closed form.
        return _with(uniformity(codes) + _with(classes, by_class),
                     lambda total: total - F.log(1 + total + total * total / 2))

    return _with(codes, score)


def is_ordinary(value: Column) -> Column:
    """Whether a string consists of words and numbers joined by signs, or is an id of the usual form."""
    parts = F.split(value, F.lit("[-_/+=]+"))
    return F.forall(parts, lambda part: F.regexp_like(part, F.lit(WORDLIKE))) | F.regexp_like(value, F.lit(UUID))


def find_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """The documents with a column `secrets`, an array of (start, rank, end, kind, value) in order.

    Places count code points and ends are exclusive. The kinds are assign,
    access, hex and random; random strings are those that no pattern covers.
    At most about `false_share` of the random ones should be ordinary strings.
    Null and empty texts have none; an older column `secrets` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_pattern = F.array_sort(F.concat(*(_found(text, kind, rank, pattern, LEAST[kind])
                                         for rank, (kind, pattern) in enumerate(PATTERNS.items()))))
    scored = F.transform(
        F.filter(_found(text, "random", len(PATTERNS), RANDOM, 0),
                 lambda s: ~is_ordinary(s["value"]) & ~F.exists(
                     "secrets", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))),
        lambda s: F.struct(s.alias("span"), F.floor(F.log2(F.length(s["value"]).cast("double"))).alias("class"),
                           F.floor(F.greatest(randomness(s["value"]), F.lit(0.0)) / STEP).alias("steps")))
    tested = stage(docs.withColumn("secrets", by_pattern).withColumn("_tested", scored), "secrets")

    # One row per length class and step: for each class, the lowest step that keeps the rate.
    steps = tested.select(F.inline("_tested")).groupBy("class", "steps").count()
    total, above = W.partitionBy("class"), W.partitionBy("class").orderBy(F.desc("steps"))
    limits = (steps.withColumn("all", F.sum("count").over(total)).withColumn("passing", F.sum("count").over(above))
              .where(F.col("all") * F.exp(-STEP * F.col("steps")) <= false_share * F.col("passing"))
              .groupBy("class").agg(F.min("steps")).collect())
    least = F.create_map(*(F.lit(x) for row in limits for x in row)) if limits else None
    random = F.filter("_tested", lambda t: t["steps"] >= least[t["class"]]) if limits else F.filter(
        "_tested", lambda t: F.lit(False))
    return (tested.withColumn("secrets", F.array_sort(F.concat("secrets", F.transform(random, lambda t: t["span"]))))
            .drop("_tested"))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans become one."""
    def cut(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.when(new, F.concat(done["text"], kept, F.lit(mark))).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = F.aggregate(secrets, start, cut, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)
