"""Secrets in documents, by fixed patterns and by character Markov models.

Two models hold how often one character follows another: one learned from
random strings, one from ordinary words. A long token is a secret if the first
explains it better than the second by a wide margin. Everything runs as column
expressions: a text is split once into gaps and matches, whose lengths give the
positions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import read_table

#: Name, pattern and the least length of a value that the pattern itself doesn't bound.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"(AKIA[A-Z0-9]{12,})", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
]
#: Tokens that the models judge.
TOKEN = ("random", r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,})", 20)

#: Shorter ones, from which the ordinary model learns.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{4,19})(?![A-Za-z0-9+/_=-])"

#: Characters of tokens; any other one has number 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIZE = len(ALPHABET) + 1

#: The models learn from a window of each of at most so many different texts.
SAMPLE_ROWS = 20_000
WINDOW_CHARS = 2_000

#: How many observations it takes to outweigh what is assumed without any.
PRIOR = 20

#: Mean log-likelihood ratio per character from which a token is a secret.
MARGIN = 0.5

MASK = "[secret]"
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


#: Values that ``running`` handles in one go.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, first: Column, item: str, step: Callable, context: Callable | None = None) -> Column:
    """All outputs of ``step`` over ``values``, which carries a number along.

    ``step(at, value, shared)`` gives the next number and an array of outputs of
    type ``item``. ``context(at, block)`` is what a block of values shares.
    Adding to an array copies it, so outputs gather in blocks first; thousands
    of values then take no more time each than a few.
    """
    none = F.array().cast(f"array<{item}>")

    def take(block: Column, at: Column, shared: Column) -> Column:
        def add(done: Column, value: Column) -> Column:
            now, out = step(done["at"], value, shared)
            return F.struct(now.cast("int").alias("at"), F.concat(done["out"], out).alias("out"))

        return F.aggregate(block, F.struct(at.alias("at"), none.alias("out")), add)

    def join(done: Column, block: Column) -> Column:
        shared = context(done["at"], block) if context else F.lit(0)
        return let(let(shared, lambda x: take(block, done["at"], x)), lambda r: F.struct(r["at"].alias("at"), F.concat(done["out"], F.array(r["out"])).alias("out")))

    def blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK))
        start = F.struct(first.cast("int").alias("at"), F.array().cast(f"array<array<{item}>>").alias("out"))
        return F.aggregate(F.transform(starts, lambda i: F.slice(v, i, BLOCK)), start, join, lambda done: F.flatten(done["out"]))

    return let(values, blocks)


def matches(text: Column, rank: int, kind: str, pattern: str, least: int) -> Column:
    """Spans of a pattern's leftmost matches that don't overlap, with values of ``least`` characters or more.

    The pattern is extended to take the gap before each match along, up to the
    end of the text; positions are sums of lengths, in code points.
    """
    whole = F.lit(f"(?s)(.*?)(?:({pattern})|\\z)")
    gap, match, value = (F.regexp_extract_all(text, whole, F.lit(i)) for i in (1, 2, 3))
    parts = F.arrays_zip(gap.alias("gap"), match.alias("match"), value.alias("value"))

    def add(at: Column, part: Column, _: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return end, F.when(F.length(part["value"]) >= least, F.array(span.cast(SPAN))).otherwise(none())

    return F.when(text.rlike(pattern), running(parts, F.lit(0), SPAN, add)).otherwise(none())


def none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def fixed_patterns(text: Column) -> Column:
    return F.concat(*(matches(text, rank, *kind) for rank, kind in enumerate(KINDS)))


def steps(token: Column) -> Column:
    """A number for each pair of neighbouring characters of a token."""

    def code(letter: Column) -> Column:
        return F.instr(F.lit(ALPHABET), letter)

    def pairs(letters: Column) -> Column:
        n = F.size(letters) - 1
        return F.zip_with(F.slice(letters, 1, n), F.slice(letters, 2, n), lambda a, b: code(a) * SIZE + code(b))

    return let(F.regexp_extract_all(token, F.lit("(?s)."), F.lit(0)), pairs)


def below(marks: Column, places: Column) -> Column:
    """For each of the ascending ``places``, how many ``marks`` lie before it."""

    def step(count: Column, event: Column, _: Column) -> tuple[Column, Column]:
        is_mark = event["mark"] == 1
        return count + event["mark"], F.when(is_mark, F.array().cast("array<int>")).otherwise(F.array(count))

    def events(at: Column, mark: int) -> Column:
        return F.transform(at, lambda x: F.struct(x.alias("at"), F.lit(mark).alias("mark")))

    return running(F.array_sort(F.concat(events(places, 0), events(marks, 1))), F.lit(0), "int", step)


def apart(found: Column, others: Column) -> Column:
    """The spans of ``found``, ascending and free of overlaps, that overlap none of ``others``.

    Then as many others begin before a span's end as end by its start.
    """
    begun = below(F.transform(others, lambda o: o["start"]), F.transform(found, lambda s: s["end"]))
    ended = below(F.transform(others, lambda o: o["end"] - 1), F.transform(found, lambda s: s["start"]))
    counts = F.struct(begun.alias("begun"), ended.alias("ended"))
    return let(counts, lambda c: F.filter(found, lambda _, i: F.get(c["begun"], i) == F.get(c["ended"], i)))


def log_ratios(docs: DataFrame, rows: int = SAMPLE_ROWS) -> list[float]:
    """For each pair of characters, how much likelier the second follows the first in random strings.

    Learned from windows of at most ``rows`` different texts, however many copies
    each has: values that the fixed patterns find are labelled random, shorter
    words outside them ordinary. A pair that is rare after its first character
    falls back on how common the second is at all. Without any sample no token
    stands out.
    Only the counts, at most two for each pair, reach the driver.
    """
    draw = F.xxhash64("text")
    begin = F.pmod(draw, F.greatest(F.length("text") - WINDOW_CHARS, F.lit(1))).cast("int") + 1
    texts = docs.filter("text is not null")
    last = texts.select(draw.alias("draw")).distinct().orderBy("draw").limit(rows).agg(F.max("draw")).first()[0]
    # Copies share their window, so each task passes on one of them.
    windows = texts.filter(draw <= F.lit(last)).select(draw.alias("draw"), F.substr("text", begin, F.lit(WINDOW_CHARS)).alias("text")).distinct()
    secrets = F.transform(fixed_patterns(F.col("text")), lambda s: s["value"])
    words = F.filter(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(1)), lambda w: ~F.exists("secrets", lambda s: F.contains(s, w)))
    labelled = windows.select("text", F.explode(F.array(secrets)).alias("secrets"))
    tokens = labelled.select(F.inline(F.array(
        F.struct(F.lit(True).alias("random"), F.col("secrets").alias("tokens")), F.struct(F.lit(False).alias("random"), words.alias("tokens"))
    ))).select("random", F.explode("tokens").alias("token"))
    pairs = tokens.filter(F.length("token") > 1).select("random", F.explode(steps(F.col("token"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}

    def chances(random: bool) -> list[float]:
        table = [[counts.get((random, a * SIZE + b), 0) for b in range(SIZE)] for a in range(SIZE)]
        single = [sum(row[b] for row in table) + PRIOR for b in range(SIZE)]
        share = [n / sum(single) for n in single]
        return [log((row[b] + PRIOR * share[b]) / (sum(row) + PRIOR)) for row in table for b in range(SIZE)]

    return [a - b for a, b in zip(chances(True), chances(False), strict=True)]


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc`` (all columns), ``text``, ``base`` and ``spans`` of every document.

    The last two are arrays of (start, rank, end, kind, value).

    ``base`` has the matches of the fixed patterns; ``spans`` also those tokens
    that the models call random and that overlap none of these. Both are sorted
    by start and kind. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    ratio = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def is_random(span: Column) -> Column:
        total = F.aggregate(steps(span["value"]), F.lit(0.0), lambda done, pair: done + F.get(ratio, pair))
        return total >= MARGIN * F.length(span["value"])

    # Generating one row from one keeps the optimizer from scanning the text again for each use.
    found = docs.select(F.struct(*docs.columns).alias("doc"), text.alias("text"), F.explode(F.array(F.array_sort(fixed_patterns(text)))).alias("base"))
    tokens = matches(F.col("text"), len(KINDS), *TOKEN)
    free = let(tokens, lambda t: F.when(F.size("base") > 0, apart(t, F.col("base"))).otherwise(t))
    more = F.filter(free, is_random)
    return found.select("*", F.explode(F.array(F.array_sort(F.concat("base", more)))).alias("spans"))


def listed(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each fixed kind, and where all of them are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.sha2(listed("base"), 256).alias("base_sha256")
    return find_secrets(docs, log_ratios(docs)).select("doc.doc_id", *(count(k) for k, _, _ in KINDS), base, listed("spans").alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts with a mark; all documents stay."""

    def part(at: Column, block: Column) -> Column:
        """The text that a block of spans cuts, and where it begins."""
        end = F.array_max(F.transform(block, lambda s: s["end"]))
        return F.struct(F.substr("text", at + 1, F.greatest(end - at, F.lit(0))).alias("text"), at.alias("at"))

    def cut(at: Column, span: Column, part: Column) -> tuple[Column, Column]:
        before = F.substr(part["text"], at - part["at"] + 1, span["start"] - at)
        pieces = F.when(span["start"] >= at, F.array(before, F.lit(MASK))).otherwise(F.array().cast("array<string>"))
        return F.greatest(at, span["end"]), pieces

    rest = F.substr("text", F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length("text"))
    masked = F.concat(F.array_join(running(F.col("spans"), F.lit(0), "string", cut, part), ""), rest)
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    found = find_secrets(docs, log_ratios(docs))
    return found.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
