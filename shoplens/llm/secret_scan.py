"""Secrets in texts: known forms, and long tokens that look random.

Known forms are assignments to password-like names, cloud access keys and
long hexadecimal strings.  Other long tokens go through a battery of
randomness tests in the alphabet of the encoding they seem to use:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: do characters of its upper and lower half alternate as by chance?
* serial correlation: does a character say nothing about the next one?

Ordinary words fail.  Which p-values are failures is settled over all tokens
of the corpus by the Benjamini-Hochberg rule, separately by length, so that
few random tokens are passed over however many tokens there are.  A token must
also be long enough for its encoding that a word of its length would fail.

All of this is Spark SQL expressions; texts are never shuffled.  Each text is
scanned in short pieces that end where no secret can go on, so that the work
grows with its length, not with the square of its matches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 6
#: Equal to runs of [A-Z0-9] after AKIA, and of [0-9a-f], that reach 20 and 24 characters in all.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{24,}"
#: A piece of text ends behind a character that no form above holds, or behind a space that no colon, equals sign or
#: other space adjoins: assignments have spaces nowhere else.  Only text without such places makes longer pieces.
PIECE = r"""(?s).{4096,}?(?:(?<=[^A-Za-z0-9+/_.=\-"':\x20])|(?<=[^\x20:=]\x20)(?=[^\x20:=])|\z)|.+"""
#: Order of kinds at one start.
KINDS = ("assign", "access", "hex", "random")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encoding: pattern of its tokens, alphabet, and the length from which ordinary strings fail its tests.
ENCODINGS = {
    "hex": ("^([0-9A-F]+|[0-9a-f]+)$", DIGITS + "abcdef", 24),
    "base32": ("^[A-Z2-7]+$", UPPER + "234567", 32),
    "base62": ("^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS, 24),
    "base64": ("^[A-Za-z0-9+/_-]+$", UPPER + LOWER + DIGITS + "+/", 24),
}
#: p-values are counted in steps of a twentieth of a power of ten, down to 1e-30.
STEPS, SMALLEST = 20, 1e-30
#: A p-value of 0.01 fails whatever the rest of the corpus looks like.
ALWAYS_FAILS = 2 * STEPS
SPAN = "array<struct<start:int,end:int,value:string>>"


def _pieces(text: Column) -> Column:
    """A text as pieces, each with its place ``at``; null and empty texts have none."""
    def add(state: Column, piece: Column) -> Column:
        return F.struct((state["at"] + F.length(piece)).alias("at"), F.concat(state["pieces"], F.array(F.struct(
            state["at"].alias("at"), piece.alias("text")))).alias("pieces"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,text:string>>").alias("pieces"))
    return F.aggregate(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), zero, add, lambda s: s["pieces"])


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """Spans of a pattern's leftmost, non-overlapping matches; value is the group's text."""
    between = F.split(text, pattern, -1)
    zipped = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), item["value"].alias("value")))).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(F.filter(zipped, lambda x: x["match"].isNotNull()), zero, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def _upper_tail(z: Column) -> Column:
    """P(Z >= z) of a standard normal variable, by a logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def _randomness(token: Column, alphabet: str) -> Column:
    """Smallest of the three p-values of a token, times three; 1 looks random, 0 does not."""
    size, n = len(alphabet), F.length(token).cast("double")
    chars = F.split(token, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                          lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
    chi = squares * size / n - n
    df = size - 1.0
    # Wilson and Hilferty: the cube root of chi-squared over its mean is close to normal.
    uniform = _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df)))
                          / math.sqrt(2 / (9 * df)))
    codes = F.transform(chars, lambda c: F.instr(F.lit(alphabet), c).cast("double") - (size + 1) / 2)

    def step(s: Column, x: Column) -> Column:
        return F.struct(x.alias("last"), (s["sum"] + x).alias("sum"), (s["squares"] + x * x).alias("squares"),
                        (s["products"] + F.coalesce(s["last"], F.lit(0.0)) * x).alias("products"),
                        (s["high"] + (x > 0).cast("double")).alias("high"),
                        (s["runs"] + (s["last"].isNull() | ((s["last"] > 0) != (x > 0))).cast("double")).alias("runs"))

    zero = F.struct(F.lit(None).cast("double").alias("last"),
                    *[F.lit(0.0).alias(name) for name in ("sum", "squares", "products", "high", "runs")])

    def tests(s: Column) -> Column:
        high, low = s["high"], n - s["high"]
        mean = 2 * high * low / n + 1
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
        runs = 2 * _upper_tail(F.abs(s["runs"] - mean) / spread)
        centre = s["sum"] / n
        around = F.greatest(s["squares"] / n - centre * centre, F.lit(1e-9))
        serial = 2 * _upper_tail(F.abs((s["products"] / n - centre * centre) / around) * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    return F.aggregate(codes, zero, step, tests)


def _tested(text: Column) -> Column:
    """Spans of tokens long enough for their encoding, with length class and p-value step."""
    def test(x: Column) -> Column:
        p = F.lit(None).cast("double")
        for pattern, alphabet, shortest in reversed(ENCODINGS.values()):
            token = F.translate(x["value"], "-_", "+/") if "+" in alphabet else (
                F.lower(x["value"]) if alphabet.endswith("f") else x["value"])
            p = F.when(x["value"].rlike(pattern), F.when(F.length(x["value"]) >= shortest, _randomness(token, alphabet))
                       ).otherwise(p)
        # Adding, unlike greatest(), keeps the null of a token too short to test.
        step = F.floor(-F.log10(p + SMALLEST) * STEPS).cast("int")
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), step.alias("step"),
                        F.least(F.lit(12), F.floor(F.log2(x["end"] - x["start"])).cast("int")).alias("size"))

    # Encoded data mixes capitals, small letters and digits, two of them at least; numbers and plain words do not.
    sorts = ("[A-Z]", "[a-z]", "[0-9]")
    tokens = F.filter(_found(text, TOKEN), lambda x: sum(x["value"].rlike(c).cast("int") for c in sorts) >= 2)
    return F.filter(F.transform(tokens, test), lambda x: x["step"].isNotNull())


def failing_steps(docs: DataFrame, rate: float) -> dict[int, int]:
    """Per length class, the p-value step from which tokens fail, by Benjamini and Hochberg.

    The corpus comes down to a count per class and step, some thousands at most.
    """
    counts = (docs.select(F.explode(F.flatten(F.transform(_pieces(F.col("text")), lambda p: _tested(p["text"])))).alias("t"))
              .groupBy("t.size", "t.step").count().collect())
    classes = defaultdict(dict)
    for size, step, count in counts:
        classes[size][step] = count
    limits = {}
    for size, steps in classes.items():
        total, below = sum(steps.values()), 0
        limits[size] = ALWAYS_FAILS
        for step in sorted(steps, reverse=True):
            below += steps[step]
            if 10 ** (-step / STEPS) <= rate * below / total:
                limits[size] = min(step, ALWAYS_FAILS)
    return limits


def _scanned(docs: DataFrame, rate: float) -> Column:
    """The pieces of ``text``, each with its secrets (start, rank, end) in order, counted from the piece's start."""
    limits = failing_steps(docs, rate)

    def kind(spans: Column, of: str) -> Column:
        return F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(of)).alias("rank"), x["end"].alias("end")))

    def known(text: Column) -> Column:
        assigned = F.filter(_found(text, ASSIGNMENT, 2), lambda x: F.length(x["value"]) >= MIN_ASSIGNED)
        return F.concat(kind(assigned, "assign"), kind(_found(text, ACCESS_KEY), "access"), kind(_found(text, HEX_RUN), "hex"))

    def with_random(piece: Column) -> Column:
        limit = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])
        random = F.filter(_tested(piece["text"]), lambda x: (x["step"] < limit[x["size"]]) & ~F.exists(
            piece["spans"], lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
        return F.concat(piece["spans"], kind(random, "random"))

    def pieces_with(pieces: Column, spans: Callable[[Column], Column]) -> Column:
        return F.transform(pieces, lambda p: F.struct(p["at"].alias("at"), p["text"].alias("text"), spans(p).alias("spans")))

    found = pieces_with(_pieces(F.col("text")), lambda p: known(p["text"]))
    if limits:
        found = pieces_with(found, with_random)
    return pieces_with(found, lambda p: F.array_sort(p["spans"]))


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, end, kind), by start and then kind.

    ``docs`` needs ``text``; all other columns are kept, but for one called
    ``secrets``, which is replaced.  Positions count characters from 0, ends
    are exclusive.  ``kind`` is ``assign``, ``access``, ``hex`` or ``random``;
    a random token that overlaps a known form is not listed again.  A null or
    empty text has an empty array.  ``rate`` is the share of random tokens
    among those that the randomness tests may wrongly rule out.
    """
    names = F.array(*map(F.lit, KINDS))
    return docs.withColumn("secrets", F.flatten(F.transform(_scanned(docs, rate), lambda p: F.transform(
        p["spans"], lambda x: F.struct((p["at"] + x["start"]).alias("start"), (p["at"] + x["end"]).alias("end"),
                                       names[x["rank"]].alias("kind"))))))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rate: float = 0.05) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask.

    All columns are kept; a text without secrets, null included, stays as it is.
    """
    def masked(piece: Column) -> Column:
        def cut(state: Column, span: Column) -> Column:
            gap = F.substring(piece["text"], state["at"] + 1, span["start"] - state["at"])
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"))

        zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(piece["spans"], zero, cut, lambda s: F.concat(
            s["out"], F.substring(piece["text"], s["at"] + 1, F.length(piece["text"]))))

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(F.transform(_scanned(docs, rate), masked), "")))
