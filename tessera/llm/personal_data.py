"""Finds personal data in texts: patterns propose spans, checksums and other
validators confirm them, and words nearby adjust the score.

The four base kinds (e-mail address, IP address, card number, international
phone number) count whenever their validator agrees.  The added kinds (IBAN,
social security number, phone number without a country code) need a score of
at least ``MIN_SCORE``, which a checksum or a telling word near the match
gives them.  A word before a match speaks for it alone ("ssn ..., code ..."),
but in a list the match passes it on to the next one.

The patterns run in the JVM.  Those that start with a run of characters only
try a match at the start of the run or where the last match ended, and use
possessive repeats, so a very long run costs linear time and no deep recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SCORE = 0.6
#: Characters before and after a match in which context words count.
CONTEXT_CHARS = 40
#: How the text between two matches of one list ends, if it is not blank.
LIST_GAP = r"(?i)(?:^|[,;/|&]|\b(?:and|or))\s*$"

_LOCAL = "A-Za-z0-9._%+-"


@dataclass(frozen=True)
class Kind:
    """``needs``: a character without which the pattern cannot match.
    ``base_score``: for a match that its validator accepts; ``words``: a
    pattern of context words that add 0.4."""

    name: str
    pattern: str
    base: bool
    base_score: float
    words: str
    needs: str = ""


KINDS = [
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True, 0.8, r"(?i)\b(e-?mail|contact|write)\b", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", True, 0.6, r"(?i)\b(ip|host|server|address)\b", "."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", True, 0.8, r"(?i)\b(card|visa|mastercard|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", True, 0.6, r"(?i)\b(tel|phone|call|mobile|fax)\b", "+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b", False, 0.8, r"(?i)\b(iban|account|bank)\b"),
    Kind("ssn", r"\b(?!000|666|9[0-9]{2})[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b", False, 0.3, r"(?i)\b(ssn|social security)\b", "-"),
    Kind("local_phone", r"(?<![0-9+(] ?)\(?\b[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b", False, 0.3, r"(?i)\b(tel|phone|call|mobile|fax)\b"),
]


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits is a multiple of ten."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod_97(iban: Column) -> Column:
    """Whether an IBAN, its first four characters moved to the end and letters
    read as 10 to 35, leaves 1 when divided by 97."""
    moved = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = rest * 100 + F.ascii(c) - 55
        return F.when(F.ascii(c) > 57, letter).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def _valid(kind: Column, match: Column) -> Column:
    digits = F.translate(match, "+ ().-", "")
    byte = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "ip", match.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == "iban", _mod_97(F.translate(match, " ", "")))
        .otherwise(True)
    )


def _found(text: Column, kind: Kind) -> Column:
    """The kind's matches and the gaps around them (one more than matches);
    of a gap, its length in code points and its end, where context words are."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    if kind.needs:
        found = F.when(F.contains(text, F.lit(kind.needs)), found)
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), found.alias("found"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (kind, start, end, base, score) ordered by kind as in ``KINDS``, then
    start.  Positions count code points; ``end`` is exclusive.

    Matches of one kind are leftmost and do not overlap; a match that its
    validator rejects is dropped and not tried again in part.  NULL and empty
    texts have no spans.  Other columns are ignored."""
    t = F.col("t")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("d"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    found = source.select("row", "d", "t", F.array(*[_found(t, k) for k in KINDS]).alias("kinds"))
    gaps = F.split(t, F.element_at(F.array(*[F.lit(k.pattern) for k in KINDS]), F.col("k.kind") + 1), -1)
    gap = F.transform(
        gaps,
        lambda g: F.struct(F.length(g).alias("len"), F.right(g, F.lit(CONTEXT_CHARS)).alias("last"), F.left(g, F.lit(CONTEXT_CHARS)).alias("first")),
    )
    some = F.filter("kinds", lambda k: F.size(k["found"]) > 0)
    each = (
        found.select("row", "d", "t", F.explode_outer(some).alias("k"))
        .select("row", "d", F.col("k.kind").alias("kind"), F.when(F.col("k").isNotNull(), F.arrays_zip(F.col("k.found").alias("match"), gap.alias("gap"))).alias("m"))
        .select("row", "d", "kind", F.posexplode_outer("m").alias("i", "m"))
        .select("row", "d", "kind", "i", F.col("m.match").alias("match"), F.col("m.gap.len").alias("gap"), F.col("m.gap.last").alias("last"), F.col("m.gap.first").alias("first"))
    )
    before = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(before)
    name = F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), F.col("kind") + 1)
    base = F.col("kind") < sum(k.base for k in KINDS)
    pick = lambda values: F.element_at(F.array(*values), F.col("kind") + 1)
    by_kind = lambda value: F.coalesce(*[F.when(F.col("kind") == i, value(k.words)) for i, k in enumerate(KINDS)])
    before_it = by_kind(lambda words: F.col("last").rlike(words))
    # The length to the end of the first context word of a gap; 0 without one.
    first = by_kind(lambda words: F.length(F.regexp_extract("first", rf"(?s)^.*?{words}", 0)))
    start = F.col("end") - F.coalesce(F.length("match"), F.lit(0))
    # A match has two characters at least, so no more of them fit into the context.
    following = before.rowsBetween(1, CONTEXT_CHARS // 2)
    placed = (
        each.withColumn("end", end)
        .withColumn("start", start)
        .withColumn("word_end", F.when(first > 0, F.col("start") - F.col("gap") + first))
        .withColumn("name", name)
        .withColumn("valid", F.col("match").isNotNull() & _valid(F.col("name"), F.col("match")))
    )
    told = before_it | (F.min("word_end").over(following) - F.col("end") <= CONTEXT_CHARS)
    # The last match with a word of its own, if no gap since then ends its list.
    source_of_word = F.max(F.when(F.col("valid") & F.col("told"), F.col("i"))).over(before)
    new_list = F.max(F.when((F.col("gap") > CONTEXT_CHARS) | ~F.col("last").rlike(LIST_GAP), F.col("i"))).over(before)
    near = F.col("told") | (source_of_word >= F.coalesce(new_list, F.lit(0)))
    score = pick([F.lit(k.base_score) for k in KINDS]) + F.when(near, 0.4).otherwise(0.0)
    scored = (
        placed.withColumn("told", F.coalesce(told, F.lit(False)))
        .withColumn("score", F.least(score, F.lit(1.0)))
        .withColumn("ok", F.col("valid") & (base | (F.col("score") >= MIN_SCORE)))
    )
    span = F.struct(
        F.col("kind").alias("order"), "start", "end", F.col("name").alias("kind"), base.alias("base"), "score"
    )
    return (
        scored.groupBy("row", "d")
        .agg(F.array_sort(F.collect_list(F.when(F.col("ok"), span))).alias("s"))
        .select(
            F.col("d").alias(doc_id),
            F.transform("s", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"), s["score"].alias("score"))).alias("spans"),
        )
    )
