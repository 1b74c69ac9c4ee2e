"""Personal data in texts: fixed patterns, and identifiers found through the contexts they share.

Everything is a DataFrame expression.  The patterns find e-mail addresses, IP
addresses, card and phone numbers.  Those seed a bootstrap: the words before
them are patterns, every identifier-like token after such words is an instance,
and the two score each other over a few rounds.  Instances that are sure by then
seed further patterns.  Tokens in contexts that almost always introduce personal
data are personal data too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.storage import stored

KINDS = ("email", "ip", "card", "phone")
FOUND_KIND = "id"       # what the bootstrap finds

# Possessive quantifiers and look-behinds match exactly what the plain forms would, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A token with a digit or an at sign: letters, digits and the marks that join them.
IDENTIFIER = r"(?:(?<![\p{L}\p{N}_@.%+-])|\G)[\p{L}_.%+-]*+[\p{N}@][\p{L}\p{N}_@.%+-]*+"


def _luhn(match: Column) -> Column:
    """Whether 12 to 19 digits have a valid check digit."""
    digits = F.split(F.reverse(F.regexp_replace(match, "[^0-9]", "")), "")
    worth = F.transform(digits, lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2))
    total = F.aggregate(worth, F.lit(0), lambda acc, x: acc + x - F.when(x > 9, 9).otherwise(0))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    n_digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(n_digits.between(12, 19), _luhn(match)).otherwise(False)
    if kind == "phone":
        return n_digits.between(9, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals, or maxima, of an array.

    Each step combines every entry with the one 1, 2, 4, ... places before it,
    so the time hardly grows faster than the array.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int"))

    def step(totals: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(totals, lambda x, i: F.when(i >= back, combine(x, F.get(totals, i - back))).otherwise(x))

    return F.aggregate(steps, numbers, step)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value, before)``, in code points.

    ``before`` is the text since the match before; its lengths tell where the matches are.
    """
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                          F.split(text, pattern, -1).alias("before"))

    def placed(spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: F.length(s["before"]) + F.length(s["value"])), lambda a, b: a + b)
        return F.transform(F.arrays_zip(spans.alias("span"), ends.alias("end")), lambda s: F.struct(
            (s["end"] - F.length(s["span"]["value"])).alias("start"), s["end"].alias("end"),
            s["span"]["value"].alias("value"), s["span"]["before"].alias("before")))

    return _with(F.filter(pieces, lambda s: s["value"].isNotNull()), placed)


def base_spans(text: Column) -> Column:
    """All valid matches of the fixed patterns as ``(start, kind_no, end)``, sorted."""

    def of(number: int, kind: str) -> Column:
        found = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind_no"), m["end"].alias("end")))

    return F.array_sort(F.concat(*[of(number, kind) for number, kind in enumerate(KINDS)]))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in (*KINDS, FOUND_KIND)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def _hopeful(text: Column) -> Column:
    """Whether there is a digit or an at sign, without which there is nothing to find."""
    return F.coalesce(text.rlike("[0-9@]"), F.lit(False))


@dataclass(frozen=True)
class Bootstrap:
    """How sure the bootstrap must be: rounds, different seeds per context, and confidence."""

    rounds: int = 3
    least_seeds: int = 5
    confidence: float = 0.9


def _tokens(text: Column, spans: Column) -> Column:
    """Identifier-like tokens as ``(start, end, value, before, seed)``.

    ``seed`` tells whether one of ``spans`` overlaps the token.  An earlier token
    right before this one stands in ``before`` as a single 0.
    """
    tokens = F.transform(_matches(text, IDENTIFIER), lambda m, i: F.struct(
        m["end"].alias("at"), F.lit(0).alias("reach"), m["start"].alias("start"), m["value"].alias("value"),
        F.concat(F.when(i > 0, "0").otherwise(""), m["before"]).alias("before")))
    marks = F.transform(spans, lambda s: F.struct(
        s["start"].alias("at"), s["end"].alias("reach"), F.lit(0).alias("start"),
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("before")))

    def seeded(events: Column) -> Column:
        # of the spans that start before a token's end, one overlaps it if the furthest does
        reach = _running(F.transform(events, lambda e: e["reach"]), F.greatest)
        return F.transform(
            F.filter(F.arrays_zip(events.alias("e"), reach.alias("reach")), lambda x: x["e"]["value"].isNotNull()),
            lambda x: F.struct(
                x["e"]["start"].alias("start"), x["e"]["at"].alias("end"), x["e"]["value"].alias("value"),
                x["e"]["before"].alias("before"), (x["reach"] > x["e"]["start"]).alias("seed")))

    return _with(F.array_sort(F.concat(tokens, marks)), seeded)


def _discovered(marked: DataFrame, plan: Bootstrap) -> DataFrame:
    """``doc_id, extra``: spans of identifiers that the fixed patterns miss."""
    tokens = marked.select("doc_id", F.explode(_tokens(F.col("text"), F.col("spans"))).alias("m"))
    context = F.regexp_extract(F.lower(F.reverse("m.before")), r"^\s*+\S*+\s++\S++|^\s*+\S++", 0)
    # the last two words before the token, read backwards; their digits don't matter
    instances = stored(tokens.select(
        "doc_id", "m.start", "m.end", F.lower("m.value").alias("value"),
        F.regexp_replace(F.regexp_replace(context, r"\s+", " "), "[0-9]", "0").alias("context"), "m.seed")
        .where("trim(context) <> ''"), "identifier-tokens")
    edges = stored(instances.groupBy("context", "value").agg(F.max("seed").alias("seed")), "identifier-graph")
    score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
    scored = edges.select("context", F.col("seed").cast("double").alias("score"))
    for round_ in range(plan.rounds + 1):
        # what earlier rounds made sure of counts as a seed, so new contexts can become patterns
        patterns = stored(scored.groupBy("context").agg(
            F.avg("score").alias("trust"), F.count_if(F.col("score") >= plan.confidence).alias("seeds"))
            .where(F.col("seeds") >= plan.least_seeds).select("context", "trust"), "identifier-patterns")
        if round_ < plan.rounds:
            trusted = edges.where("not seed").join(patterns, "context").groupBy("value").agg(F.max("trust").alias("trust"))
            scored = edges.join(trusted, "value", "left").select("context", score.alias("score"))
    sure = patterns.where(F.col("trust") >= plan.confidence).select("context")
    return instances.where("not seed").join(sure, "context", "left_semi").groupBy("doc_id").agg(
        F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind_no"), "end")).alias("extra"))


def find_personal_data(docs: DataFrame, plan: Bootstrap = Bootstrap()) -> DataFrame:
    """``doc_id``, counts per kind, ``base_sha256`` and ``spans`` of every document.

    ``spans`` lists ``kind:start:end`` by start, in code points with the end
    exclusive; ``base_sha256`` is the hash of the same list without what the
    bootstrap added, and the counts leave that out too.  A null text counts as
    empty.  Rows that repeat a ``doc_id`` share what the bootstrap finds in them.
    """
    numbers = F.transform("spans", lambda s: s["kind_no"])
    return span_table(docs, plan).select(
        "doc_id", *[(F.size(numbers) - F.size(F.array_remove(numbers, i))).cast("long").alias(f"n_{kind}")
                    for i, kind in enumerate(KINDS)],
        F.sha2(_joined(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("all_spans")).alias("spans"))


def span_table(docs: DataFrame, plan: Bootstrap = Bootstrap()) -> DataFrame:
    """``doc_id, spans, all_spans``: spans of the fixed patterns, and those with the discovered ones."""
    span = "array<struct<start:int,kind_no:int,end:int>>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hopeful = _hopeful(F.col("text"))
    none = F.from_json(F.lit("[]"), span)
    marked = stored(texts.where(hopeful).withColumn("spans", base_spans(F.col("text")).cast(span)), "marked-texts")
    extra = _discovered(marked, plan)
    found = marked.select("doc_id", "spans").join(extra, "doc_id", "left").select(
        "doc_id", "spans", F.array_sort(F.concat("spans", F.coalesce(F.col("extra").cast(span), none))).alias("all_spans"))
    return found.unionAll(texts.where(~hopeful).select("doc_id", none.alias("spans"), none.alias("all_spans")))


def mask_personal_data(docs: DataFrame, plan: Bootstrap = Bootstrap()) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets.

    Of overlapping spans the first one counts and reaches to the end of the last.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in (*KINDS, FOUND_KIND)])
    spans = span_table(docs, plan).where(F.size("all_spans") > 0) \
        .groupBy(F.col("doc_id").alias("span_doc")).agg(F.first("all_spans").alias("all_spans"))
    reach = _running(F.transform("all_spans", lambda s: s["end"]), F.greatest)

    def spliced(wide: Column) -> Column:
        # four bytes for every code point, so that each part is found without reading what is before it
        part = lambda start, size: F.decode(F.substring(wide, 4 * start + 1, 4 * size), "UTF-32")
        pieces = lambda reach: F.concat(
            F.transform("all_spans", lambda s, i: _with(
                F.when(i > 0, F.get(reach, i - 1)).otherwise(0),
                lambda at: F.when(s["start"] >= at, F.concat(part(at, s["start"] - at), F.get(names, s["kind_no"])))
                .otherwise(""))),
            F.array(part(F.element_at(reach, -1), F.length("text"))))
        return F.array_join(_with(reach, pieces), "")

    masked = _with(F.encode("text", "UTF-32"), spliced)
    changed = F.when(F.col("all_spans").isNull(), F.col("text")).otherwise(masked)
    hopeful = _hopeful(F.col("text"))
    return docs.where(hopeful).join(spans, F.col("doc_id") == F.col("span_doc"), "left") \
        .select(*[changed.alias("text") if c == "text" else F.col(c) for c in docs.columns]) \
        .unionAll(docs.where(~hopeful))
