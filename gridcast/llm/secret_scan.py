"""Find credentials in texts: known forms, and tokens that pass a battery of randomness tests.

Everything is an expression over one text column, so a scan is one pass
without a shuffle. Positions count characters (code points) from 0; ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import stage

#: Known forms in the order used for ties: name, pattern, group to measure, its least length.
KNOWN_FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
#: Runs of characters that an encoded secret may consist of.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the narrowest: what a token must look like, and its alphabet in order.
ENCODINGS = (
    (r"^[0-9a-f]+$", _DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", _LOWER.upper() + "234567"),
    (r"^[0-9a-z]+$", _DIGITS + _LOWER),
    (r"^[0-9A-Z]+$", _DIGITS + _LOWER.upper()),
    (r"^[0-9A-Za-z]+$", _LOWER.upper() + _LOWER + _DIGITS),
    (r"^[0-9A-Za-z+/]+$", _LOWER.upper() + _LOWER + _DIGITS + "+/"),
    (r"^[0-9A-Za-z_-]+$", _LOWER.upper() + _LOWER + _DIGITS + "-_"),
)
#: Share of the dismissed tokens that may be random after all.
FALSE_DISMISSALS = 0.05
#: Steps of the base-10 logarithm in which p-values are counted, and the smallest that is told apart.
P_STEPS, P_LEAST = 20, 20
#: Values that are combined one by one; longer arrays are combined in blocks of this size.
BLOCK = 256
#: More than any position in a text.
BEYOND = (1 << 31) - 1


def _running(values: Column, combine: Callable[[Column, Column], Column], first: int = 0) -> Column:
    """For each value of an array, ``first`` and all values up to it, combined.

    Appending copies an array, so one pass over a long array would take time
    that grows with its square. Blocks keep the copies short.
    """
    def pass_over(array: Column, start: Column) -> Column:
        return F.aggregate(
            array, F.array(start), lambda seen, value: F.array_append(seen, combine(F.element_at(seen, -1), value)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(first), lambda total, value: combine(total, value)))
        before = F.slice(pass_over(totals, F.lit(first)), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda block, start: F.slice(pass_over(block, start), 2, BLOCK)))

    def cut(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, BLOCK))

    return _once(values, lambda array: _once(cut(array), joined))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(text: Column, pattern: str, tokens: Column) -> Column:
    """Array of (start, end, token) for ``tokens``, all matches of ``pattern`` in ``text`` from the left."""
    lengths = F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.size(tokens)), tokens, lambda gap, own: F.length(gap) + F.length(own))
    spans = F.zip_with(tokens, _running(lengths, lambda end, length: end + length), lambda token, end: F.struct(
        (end - F.length(token)).alias("start"), end.alias("end"), token.alias("token")))
    none = F.array().cast("array<struct<start: int, end: int, token: string>>")
    return F.when(F.size(tokens) > 0, spans).otherwise(none)


def _with_spans(rows: DataFrame, name: str, text: str, pattern: str) -> DataFrame:
    """``rows`` with column ``name``: the places of all matches, without overlaps."""
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    return rows.withColumn(name, found).withColumn(name, _places(F.col(text), pattern, F.col(name)))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about two digits."""
    tail = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _battery(token: Column, alphabet: Column) -> Column:
    """How far a token is from characters drawn evenly from ``alphabet``, in standard deviations.

    Three tests: chi-squared of the character counts (with the exact mean and
    variance for short tokens), the number of runs above and below the middle
    of the alphabet, and the correlation of neighbouring characters. The
    last two count in both directions.
    """
    k, n = F.length(alphabet), F.length(token).cast("double")
    squares = F.aggregate(
        F.split(alphabet, ""), F.lit(0.0),
        lambda s, c: s + F.pow((F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"), F.lit(2)),
    )
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    def next_character(seen: Column, c: Column) -> Column:
        place = (F.position(c, alphabet) - (k + 1) / 2).cast("double")
        return F.struct(
            place.alias("last"), (seen["product"] + seen["last"] * place).alias("product"),
            (seen["turns"] + F.when(seen["last"] * place < 0, 1.0).otherwise(0.0)).alias("turns"))

    none = F.struct(*[F.lit(0.0).alias(x) for x in ("last", "product", "turns")])
    sideways = F.aggregate(F.split(token, ""), none, next_character, lambda s: F.greatest(
        F.abs(s["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4),
        F.abs(s["product"]) / ((k * k - 1) / 12 * F.sqrt(n - 1))))
    return F.struct(uneven.alias("uneven"), sideways.alias("sideways"))


def _alphabet(token: Column) -> Column:
    """The narrowest encoding's alphabet; null for words, numbers and names in letters alone."""
    alphabet = F.when(~token.rlike("[0-9]") | ~token.rlike("[A-Za-z]"), None)
    for form, characters in ENCODINGS:
        alphabet = alphabet.when(token.rlike(form), characters)
    return alphabet


def _band(length: Column) -> Column:
    """Tokens of similar length are judged together: bands widen by half."""
    return F.least(F.floor(F.log(length / 20.0) / F.log(F.lit(1.5))), F.lit(12)).cast("int")


def _form(spans: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    if group:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["token"], pattern, group)) >= least)
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _scan(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``_known`` (spans of known forms) and ``_candidates`` (other tokens with a p-value).

    The columns build on each other one step at a time, which keeps each
    expression small.
    """
    for kind, pattern, *_ in KNOWN_FORMS:
        rows = _with_spans(rows, f"_{kind}", text, pattern)
    known = F.concat(*[_form(F.col(f"_{form[0]}"), rank, *form) for rank, form in enumerate(KNOWN_FORMS)])
    rows = _with_spans(rows.withColumn("_known", F.array_sort(known)), "_candidates", text, CANDIDATE)
    rows = rows.withColumn("_candidates", F.transform(_apart(F.col("_candidates"), F.col("_known")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["token"].alias("token"), _alphabet(s["token"]).alias("alphabet"))))
    rows = rows.withColumn("_candidates", F.transform(
        F.filter("_candidates", lambda s: s["alphabet"].isNotNull()), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), _battery(s["token"], s["alphabet"]).alias("off"))))
    p = lambda off: F.least(F.lit(1.0), 3 * F.least(_upper_tail(off["uneven"]), 2 * _upper_tail(off["sideways"])))
    rows = rows.withColumn("_candidates", F.transform("_candidates", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), p(s["off"]).alias("p"))))
    return rows.drop(*[f"_{form[0]}" for form in KNOWN_FORMS])


def _apart(candidates: Column, known: Column) -> Column:
    """The candidates that overlap no known span, from one look at all spans in order."""
    def free(spans: Column) -> Column:
        is_known = lambda s: s["token"].isNull()
        ends = _running(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(spans), lambda s: F.when(is_known(s), s["start"]).otherwise(BEYOND))
        room = F.zip_with(ends, F.reverse(_running(starts, F.least, BEYOND)), lambda last, following: F.struct(
            last.alias("last"), following.alias("following")))
        fits = lambda s, r: ~is_known(s) & (r["last"] <= s["start"]) & (r["following"] >= s["end"])
        return F.filter(F.zip_with(spans, room, lambda s, r: F.when(fits(s, r), s)), lambda s: s.isNotNull())

    bare = F.transform(known, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("string").alias("token")))
    some = (F.size(candidates) > 0) & (F.size(known) > 0)
    return F.when(some, _once(F.sort_array(F.concat(bare, candidates)), free)).otherwise(candidates)


def _p_step(p: Column) -> Column:
    return F.floor(F.least(-F.log10(F.greatest(p, F.lit(1e-300))), F.lit(P_LEAST)) * P_STEPS).cast("int")


def dismissal_limits(scans: DataFrame) -> dict[int, int]:
    """For each length band, the p-value step from which tokens are dismissed as not random.

    Short tokens give weak tests, so the limit is set within each band by the
    false-discovery rate: of the tokens dismissed there, at most
    ``FALSE_DISMISSALS`` are expected to be random strings. The counts that
    reach Spark's driver are bounded by bands times steps.
    """
    counts: dict[int, dict[int, int]] = {}
    rows = (
        scans.select(F.explode("_candidates").alias("c"))
        .groupBy(_band(F.col("c.end") - F.col("c.start")).alias("band"), _p_step(F.col("c.p")).alias("step")).count()
    )
    for r in rows.collect():
        counts.setdefault(r["band"], {})[r["step"]] = r["count"]
    limits = {}
    for band, steps in counts.items():
        total, seen = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            seen += steps[step]
            if 10 ** (-step / P_STEPS) <= FALSE_DISMISSALS * seen / total:
                limits[band] = step
    return limits


def _accepted(candidates: Column, limits: dict[int, int]) -> Column:
    def random(s: Column) -> Column:
        band = _band(s["end"] - s["start"])
        limit = F.lit(P_LEAST * P_STEPS + 1)
        for b, step in limits.items():
            limit = F.when(band == b, F.lit(step)).otherwise(limit)
        return _p_step(s["p"]) < limit

    return F.transform(F.filter(candidates, random), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KNOWN_FORMS)).alias("rank"), s["end"].alias("end"),
        F.lit("random").alias("kind")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text: one row (id, ``known``, ``random``) per row of ``docs``.

    Both are arrays of (start, rank, end, kind) in order. ``known`` holds the
    forms above; ``random`` holds further tokens that mix letters and digits
    and are not dismissed by the randomness tests. A null text is empty.
    Repeated rows and null ids keep a row each; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    scans = stage(_scan(texts, "text").drop("text"), "secret-scan")
    return scans.select(
        F.col("id").alias(id_col), F.col("_known").alias("known"),
        _accepted(F.col("_candidates"), dismissal_limits(scans)).alias("random"))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span found in ``text_col`` replaced by ``mask``; all rows and columns stay."""
    text = F.col(text_col)
    limits = dismissal_limits(_scan(docs.select(text.alias("text")), "text"))
    starts = F.transform("_spans", lambda s: s["start"])
    ends = F.concat(F.array(F.lit(0)), _running(F.transform("_spans", lambda s: s["end"]), F.greatest))
    pieces = F.zip_with(F.concat(starts, F.array(F.length(text))), ends, lambda start, end: F.when(
        start >= end, F.substring(text, end + 1, start - end)))
    return (
        _scan(docs, text_col)
        .withColumn("_spans", F.array_sort(F.concat("_known", _accepted(F.col("_candidates"), limits))))
        .withColumn(text_col, F.when(F.size("_spans") > 0, F.array_join(pieces, mask)).otherwise(text))
        .drop("_known", "_candidates", "_spans")
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
