"""Secrets in texts: known formats, and strings that pass for random.

Passwords in assignments, cloud access keys and long hexadecimal strings are found by their
format.  Any other token of TOKEN_LENGTH or more characters is tested for randomness.  The
smallest usual alphabet that holds its characters is taken for its encoding, and three tests look
for what random strings lack: uneven use of the alphabet (chi-squared), too few or too many
runs of its halves, and correlation of neighbours.  Long tokens give themselves away more easily than
short ones, so tokens are compared with others of about their length: within each length
class, the Benjamini-Hochberg procedure dismisses tokens as ordinary words while at most
FALSE_DISMISSALS of the dismissed are random.  The rest are reported.

Everything is a DataFrame expression and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.texts import stored

TOKEN_LENGTH = 20
FALSE_DISMISSALS = 0.05
LENGTH_CLASS = 8
LENGTH_CLASSES = 32

# Kind, pattern, group whose length counts, and its least length.  Where a minimum is written into the
# pattern instead, that finds the same matches as dropping short ones afterwards.
FORMATS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
TOKEN = rf"[A-Za-z0-9+/_-]{{{TOKEN_LENGTH},}}"

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER,
    _UPPER,
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _UPPER + _LOWER,
    _DIGITS + _UPPER + _LOWER,
    _UPPER + _LOWER + _DIGITS + "+/_-",
]


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches: array of start, end (code points), kind, match.

    The text between matches tells where each one starts.
    """
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.transform(between, F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("size"),
    )
    span = "struct<start: int, end: int, kind: string, match: string>"

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + F.length(m["match"])
        new = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(m["size"] >= least, F.array_append(done["spans"], new)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{span}>")
    # The last piece has no match after it.
    pairs = F.filter(found, lambda m: m["match"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds z (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def chance_if_random(token: Column) -> Column:
    """The p-value of the battery: how likely a random string looks as little random as this one."""
    alphabet = F.coalesce(*(F.when(F.translate(token, a, "") == "", F.lit(a)) for a in ALPHABETS))

    def battery(a: Column) -> Column:
        n, k = F.length(token).cast("double"), F.length(a).cast("double")
        squares = F.aggregate(F.split(a, ""), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

        codes = F.transform(F.split(token, ""), lambda c: F.instr(a, c).cast("double") - (k + 1) / 2)
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.length(token) - 1), F.slice(codes, F.lit(2), F.length(token) - 1), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        changes = F.size(F.filter(pairs, lambda p: (p["x"] > 0) != (p["y"] > 0)))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["x"] * p["y"])
        serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)

        least = F.least(_upper_tail(uneven), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial)))
        return F.least(3 * least, F.lit(1.0))

    return F.element_at(F.transform(F.array(alphabet), battery), 1)


def _dismissed_up_to(tokens: DataFrame) -> dict[int, float]:
    """Per length class, the largest p-value that Benjamini-Hochberg still rejects.

    P-values are counted in steps of a tenth of a power of ten, so that a few hundred rows a
    class are enough at any corpus size; a whole step is rejected or none of it.
    """
    step = F.least(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-30)))), F.lit(300))
    counts = tokens.groupBy("length_class", step.alias("step")).agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("length_class")
    ranked = counts.withColumn("rank", F.sum("n").over(of_class.orderBy(F.desc("step")))).withColumn("all", F.sum("n").over(of_class))
    largest = F.pow(F.lit(10.0), -F.col("step") / 10)
    rejected = ranked.where(largest <= FALSE_DISMISSALS * F.col("rank") / F.col("all"))
    return {r[0]: r[1] for r in rejected.groupBy("length_class").agg(F.max(largest)).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``known`` and ``random``, both arrays of spans.

    A span has ``start`` and ``end`` in code points (end exclusive) and ``kind``: assign, access, hex
    or random.  ``known`` is ordered by start, then by the order of the kinds.  A random token inside
    a known secret is not reported again.  A null text has no secrets.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.array_sort(
        F.concat(*(_matches(text, *f) for f in FORMATS)),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(_order(a["kind"]) - _order(b["kind"])),
    )
    found = docs.select("doc_id", known.alias("known"), _matches(text, "random", TOKEN, 0, TOKEN_LENGTH).alias("tokens"))
    new = F.filter("tokens", lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])))
    length_class = lambda t: F.least(F.floor((t["end"] - t["start"]) / LENGTH_CLASS), F.lit(LENGTH_CLASSES)).cast("int")
    tested = F.transform(new, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["kind"].alias("kind"), length_class(t).alias("length_class"), chance_if_random(t["match"]).alias("p")))
    found = stored(found.select("doc_id", F.transform("known", _span).alias("known"), tested.alias("tokens")))

    limits = _dismissed_up_to(found.select(F.inline("tokens")))
    limit = lambda t: F.coalesce(*(F.when(t["length_class"] == k, F.lit(p)) for k, p in limits.items()), F.lit(0.0))
    return found.select("doc_id", "known", F.transform(F.filter("tokens", lambda t: t["p"] > limit(t)), _span).alias("random"))


def _order(kind: Column) -> Column:
    return F.array_position(F.array(*(F.lit(f[0]) for f in FORMATS)), kind).cast("int")


def _span(s: Column) -> Column:
    return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
