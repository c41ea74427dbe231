"""Personal data: fixed patterns, and identifiers that only their context gives away.

E-mail addresses, IP addresses, payment cards and phone numbers in their
usual form are found by pattern. They seed a bootstrapped search for others:
the two words before a seed form a lexical pattern, and patterns and
instances score each other over a bipartite graph for a few rounds. A
pattern is trusted unless it also introduces identifiers of other kinds or
ordinary tokens with digits; values it alone could explain do not speak
against it.
Tokens of a fitting shape that trusted patterns introduce, or that are known
identifiers from elsewhere, are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import NOT_SPACE, let, many_spans_of, total, whole_text, words_of
from roadwatch.sources.storage import stored

KINDS = ["email", "ip", "card", "phone"]

#: What each kind looks like. Lookbehinds and possessive repeats keep the search linear in very long words.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word with a digit or an at sign.
TOKEN = rf"(?<!{NOT_SPACE})[^\x20\x09-\x0D0-9@]*+[0-9@]{NOT_SPACE}*+"
#: Longer words are no identifiers of these kinds.
MAX_IDENTIFIER = 254
#: Characters of a text that are searched for one position.
CHUNK = 512
CONTEXT_WORDS = 2
CONTEXT_CHARACTERS = 80
ROUNDS = 3
#: A pattern needs this many different known identifiers behind it.
MIN_SEEDS = 5
MIN_SCORE = 0.9
#: The kind of tokens that have no identifier's shape.
ORDINARY = "ordinary"
#: Share of ordinary numbers that look like an identifier by chance: one in ten passes a card's check digit.
CHANCE = 0.1


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def add(backwards: Column) -> Column:
        def value(i: Column) -> Column:
            digit = F.substring(backwards, i, F.lit(1)).cast("long")
            return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

        return total(F.transform(F.sequence(F.lit(1), F.length(backwards)), value))

    return let(F.reverse(digits), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return let(_digits(found), lambda d: F.length(d).between(14, 19) & F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """The spans of all kinds that their form alone identifies: an array of (kind, start, end, found)."""
    per_kind = [
        F.transform(
            F.filter(many_spans_of(text, PATTERNS[kind]), lambda s: _valid(kind, s["found"])),
            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found")),
        )
        for kind in KINDS
    ]
    return F.concat(*per_kind)


def _shape(value: Column) -> Column:
    """The kind that a token could be an odd form of, or null."""
    n = F.length(_digits(value))
    return (
        F.when(value.rlike(r"^[^@]+@[^@]+$"), "email")
        .when(value.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "ip")
        .when(value.rlike(r"^[0-9-]+$") & n.between(14, 19), "card")
        .when(value.rlike(r"^[+(]?[0-9][0-9().-]+$") & n.between(7, 15), "phone")
    )


def _chunks(text: Column) -> Column:
    """The text in pieces of ``CHUNK`` characters, so that no search for a position starts at its beginning."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _piece(chunks: Column, start: Column, size: Column | int) -> Column:
    """Up to ``size`` characters, at most ``CHUNK``, from a position."""
    index = F.floor(start / CHUNK).cast("int")
    around = F.concat(*[F.coalesce(F.get(chunks, index + i), F.lit("")) for i in (0, 1)])
    return F.substring(around, start - index * CHUNK + 1, size)


def _before(chunks: Column, start: Column, most: int) -> Column:
    size = F.least(start, F.lit(most))
    return _piece(chunks, start - size, size)


def _context(chunks: Column, start: Column) -> Column:
    """The last words before a position, lower-cased; empty at the start of a text."""
    before = F.lower(_before(chunks, start, CONTEXT_CHARACTERS))
    return let(words_of(before), lambda w: F.array_join(F.slice(w, F.greatest(F.lit(1), F.size(w) - CONTEXT_WORDS + 1), F.lit(CONTEXT_WORDS)), " "))


def _word_part(text: Column, which: int) -> Column:
    """Length of the part before the first space of a text (1) or after its last one (-1)."""
    return F.length(F.substring_index(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " ", which))


def mentions(text: Column, known: Column) -> Column:
    """Every identifier and every other token with a digit or an at sign: (kind, start, end, value, context, seed).

    The work grows with the text's length, however many of them it holds.
    """

    def mention(chunks: Column, kind: Column, start: Column, value: Column, seed: bool) -> Column:
        return F.struct(
            kind.alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), F.lower(value).alias("value"),
            _context(chunks, start).alias("context"), F.lit(seed).alias("seed"),
        )

    def bare(found: Column, start: Column) -> Column:
        """A token without the punctuation around it."""
        lead = F.length(found) - F.length(F.regexp_replace(found, r"^[^A-Za-z0-9+(]++", ""))
        value = F.regexp_replace(F.substring(found, lead + 1, F.length(found)), r"[^A-Za-z0-9]+$", "")
        return F.struct((start + lead).alias("start"), value.alias("value"))

    def token(chunks: Column, start: Column) -> Column:
        return let(_piece(chunks, start, F.lit(MAX_IDENTIFIER)), lambda p: let(F.substring(p, F.lit(1), _word_part(p, 1)), lambda found: bare(found, start)))

    def taken(chunks: Column, span: Column) -> Column:
        """Where a word that overlaps the span can start."""
        first = span["start"] - _word_part(_before(chunks, span["start"], MAX_IDENTIFIER), -1)
        return F.array_append(F.sequence(span["start"], span["end"] - 1), first)

    def collect(chunks: Column) -> Column:
        words = F.filter(many_spans_of(text, TOKEN), lambda t: t["end"] - t["start"] <= MAX_IDENTIFIER)
        free = F.array_except(F.transform(words, lambda t: t["start"]), F.flatten(F.transform(known, lambda k: taken(chunks, k))))
        tokens = F.filter(F.transform(free, lambda start: token(chunks, start)), lambda t: t["value"] != "")
        return F.concat(
            F.transform(known, lambda k: mention(chunks, k["kind"], k["start"], k["found"], True)),
            F.transform(tokens, lambda t: mention(chunks, F.coalesce(_shape(t["value"]), F.lit(ORDINARY)), t["start"], t["value"], False)),
        )

    return let(_chunks(text), collect)


def score_instances(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of instances (kind, value) and of patterns (kind, context), from 0 to 1.

    ``found`` has one row per mention. Each pair counts once, however often
    it occurs. A pattern's score is the share of its known instances among
    these and its errors: identifiers of other kinds, ordinary tokens, and as
    many as chance explains, at least one. Unseen instances are no errors,
    but if they far outnumber the known ones, those may be known by chance.
    An instance's score is the chance that at least one of its trusted
    patterns is right. Seeds keep the score 1.
    """
    pairs = stored(found.groupBy("kind", "context", "value").agg(F.max("seed").alias("seed")), "identifier-graph")
    instances = pairs.groupBy("kind", "value").agg(F.max("seed").cast("double").alias("score"))
    settled = pairs.where((F.col("context") != "") & (F.col("seed") | (F.col("kind") == ORDINARY))).groupBy("context").agg(F.count("*").alias("settled"))
    errors = F.col("settled") - F.col("seeds") + F.greatest(F.lit(1.0), CHANCE * (F.col("n") - F.col("known")))
    for _ in range(ROUNDS):
        patterns = (
            pairs.where(F.col("context") != "")
            .join(instances, ["kind", "value"])
            .groupBy("kind", "context")
            .agg(F.sum("score").alias("known"), F.count("*").alias("n"), F.count_if("seed").alias("seeds"))
            .where(F.col("seeds") >= MIN_SEEDS)
            .join(settled, "context")
            .select("kind", "context", "seeds", (F.col("known") / (F.col("known") + errors)).alias("trust"))
            .where(F.col("trust") >= MIN_SCORE)
        )
        doubt = F.exp(F.sum(F.log(1 - F.coalesce("trust", F.lit(0.0)))))
        instances = (
            pairs.join(patterns, ["kind", "context"], "left")
            .groupBy("kind", "value")
            .agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("score"))
        )
    return instances, patterns


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the columns base and added: arrays of (kind, start, end).

    Offsets are code points, ends exclusive. ``base`` holds what the fixed
    patterns find, ``added`` what only the context search finds. A null text
    is empty. Repeated rows are separate rows with equal results. Columns of
    ``docs`` called base or added are replaced.
    """
    whole = whole_text(text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "base", "added")]).alias("row"), whole.alias("whole"))
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, found: string>>)")
    rows = rows.withColumn("base", F.when(F.col("whole").rlike("[0-9@]"), pattern_spans(F.col("whole"))).otherwise(none))
    rows = rows.withColumn("mentions", F.when(F.col("whole").rlike("[0-9@]"), mentions(F.col("whole"), F.col("base"))))
    found = stored(rows.withColumn("id", F.monotonically_increasing_id()).drop("whole"), "identifiers")

    each = found.where(F.size("mentions") > 0).select("id", F.explode("mentions").alias("m")).select("id", "m.*")
    scores, _ = score_instances(each.drop("id", "start", "end"))
    span = F.struct("kind", "start", "end")
    added = (
        each.where(~F.col("seed"))
        .join(scores.where(F.col("score") >= MIN_SCORE), ["kind", "value"])
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(span)).alias("added"))
    )
    bare = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    result = found.join(added, "id", "left")
    return result.select("row.*", bare.alias("base"), F.coalesce("added", F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>)")).alias("added"))
