"""Secrets in texts: known forms, and strings that look random.

Assignments to secret-like names, access keys and long hex runs are found by
pattern. Besides these, long unbroken strings are tested for randomness if they
hold a digit or turn from small to capital letters at least twice, which ordinary
long words do not; random letters of one case alone are not tested. Each
is read in the narrowest encoding its characters allow, and three tests ask
whether its symbols could be random draws: chi-squared for equal use of the
alphabet, the number of runs above and below its middle, and correlation of
neighbours. Their combined p-value is judged by the Benjamini-Hochberg rule
among strings of similar length, so that short strings, where the tests say
less, do not set the bar for long ones. A string that is not shown to be
structured is reported. Everything is DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, read_documents, stored

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
UNBROKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|(?:[A-Za-z+/_-]*?[a-z][A-Z]){2})[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", string.ascii_uppercase + "234567"),
    (r"^[0-9a-z]+$", string.digits + string.ascii_lowercase),
    (r"^[A-Za-z0-9]+$", string.ascii_uppercase + string.ascii_lowercase + string.digits),
    (r"_|-", string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_"),
    (r"", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
)
#: P-values are counted by tenths of a decade, down to this many.
P_BINS = 400


def _spans(text: str, pattern: str, kind: int) -> Column:
    """All matches as (start, kind, end, value): places follow from the lengths of matches and gaps."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def placed(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("value"), F.length(g).alias("gap")))

        def step(state: Column, s: Column) -> Column:
            start = state["end"] + s["gap"]
            end = start + F.length(s["value"])
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), s["value"].alias("value"))
            return F.struct(end.alias("end"), F.array_append(state["spans"], span).alias("spans"))

        return F.aggregate(steps, F.struct(F.lit(0).alias("end"), empty.alias("spans")), step)["spans"]

    return F.when(F.regexp_like(text, F.lit(pattern)), placed(found)).otherwise(empty)


def _log_tail(z: Column) -> Column:
    """Minus the natural logarithm of the two-sided normal tail (Lin's approximation)."""
    size = F.abs(z)
    return 0.717 * size + 0.416 * size * size


def structure_evidence(value: Column) -> Column:
    """-log10 of the probability that random symbols look as structured as ``value``."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.regexp_like(value, F.lit(pattern)), F.lit(letters)).otherwise(alphabet)
    n, k = F.length(value).cast("double"), F.length(alphabet).cast("double")
    squares = F.aggregate(
        F.split(alphabet, ""), F.lit(0.0), lambda total, c: total + F.pow(F.length(value) - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0))
    )
    # Wilson and Hilferty: the cube root of chi-squared over its degrees is nearly normal.
    spread = 2 / (9 * (k - 1))
    uniformity = F.greatest((F.cbrt((squares * k / n - n) / (k - 1)) - (1 - spread)) / F.sqrt(spread), F.lit(0.0))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    turns = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0))
    runs = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    products = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + p["a"] * p["b"])
    serial = products / (F.sqrt(n - 1) * (k * k - 1) / 12)
    # Fisher: the sum of three such logarithms has this closed tail.
    total = _log_tail(uniformity) + _log_tail(runs) + _log_tail(serial)
    return (total - F.log(1 + total + total * total / 2)) / F.log(F.lit(10.0))


def structured_from(tests: DataFrame, rate: float) -> dict[int, float]:
    """Per length class, the evidence from which a string counts as structured.

    The Benjamini-Hochberg rule on p-values counted in ``P_BINS`` bins; classes
    are powers of two, so what reaches the driver is bounded.
    """
    counted = tests.groupBy("length_class", F.least(F.floor(F.col("evidence") * 10), F.lit(P_BINS)).cast("int").alias("bin")).count()
    bins: dict[int, dict[int, int]] = {}
    for length_class, at, count in counted.collect():
        bins.setdefault(length_class, {})[at] = count
    limits = {}
    for length_class, counts in bins.items():
        tested, seen, limit = sum(counts.values()), 0, float("inf")
        for at in sorted(counts, reverse=True):
            seen += counts[at]
            if 10 ** (-at / 10) <= rate * seen / tested:
                limit = at / 10
        limits[length_class] = limit
    return limits


def secret_spans(docs: DataFrame, false_rate: float = 0.01) -> DataFrame:
    """Find secrets in every text.

    Returns ``doc_id`` and ``spans``, an array of (start, kind, end, value)
    ordered by start, then kind: places count code points, ends are exclusive,
    and ``kind`` is a position in ``KINDS``. Spans of kind ``random`` are added
    where no pattern has matched. ``false_rate`` is the share of random strings
    among those taken for structured. Null and empty texts have no spans;
    repeated rows and null ids are scanned like others; other columns are
    ignored.
    """
    texts = id_and_text(docs)
    length_class = lambda value: F.floor(F.log2(F.length(value))).cast("int")
    long_enough = F.filter(
        _spans("text", ASSIGNMENT, 0),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 8,
    )
    known = texts.select(
        "doc_id",
        F.concat(long_enough, _spans("text", ACCESS_KEY, 1), _spans("text", LONG_HEX, 2)).alias("known"),
        _spans("text", UNBROKEN, 3).alias("unbroken"),
    )
    tested = F.transform(
        F.filter("unbroken", lambda u: ~F.exists("known", lambda b: (b["start"] < u["end"]) & (u["start"] < b["end"]))),
        lambda u: F.struct(u.alias("span"), length_class(u["value"]).alias("length_class"), structure_evidence(u["value"]).alias("evidence")),
    )
    scanned = stored(known.select("doc_id", "known", tested.alias("tested")), "secret-candidates")
    limits = structured_from(scanned.select(F.inline("tested")), false_rate)
    classes = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,double>")
    random = F.transform(F.filter("tested", lambda t: t["evidence"] < classes[t["length_class"]]), lambda t: t["span"])
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of these and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return secret_spans(read_documents(spark, folder)).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
