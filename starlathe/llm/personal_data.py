"""Personal data: fixed formats, and identifiers that are learned from where those stand.

Mail and network addresses, card and phone numbers of known formats are found by expression and
check.  Together with values that are assigned to names such as ``token``, they are also the seeds of
a search for others: each seed induces lexical patterns, its own shape alone and after the word
before it.  A graph links patterns with the identifiers they
extract, and both are scored in turn: a pattern by its share of good identifiers, an identifier by
the best pattern that was trusted before.  So no pattern confirms itself, not even by way of others.
Identifiers that only high-confidence patterns find are added, such as a card
number with a typing error among cards that pass their check, or a key without the name that others
are assigned to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starlathe.llm.batches import let, stored

# Formats by kind.  Possessive quantifiers and the conditions at the start keep the search linear in
# long runs of letters or digits; they don't change what is found.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words with a digit or an @, together with the groups of digits that follow them.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[(+]?[0-9]\S*+)*+"
# What stands before an identifier within its word: an opening quote, a name and its sign, or a bracket
# around the whole identifier, but not around the first digits of a phone number.
LEAD = r"^[^0-9@]*[=:\"'`<\[{]|^\((?=[^)]*\)?[^A-Za-z0-9)]*$)"
# The last word before an identifier, with the sign that assigns to it.
WORD_BEFORE = r"[\p{L}_-]{1,30}[\"'`]?\s*[=:]?(?=[^\p{L}]*$)"
# Names that secrets are assigned to, and long words of letters and digits, as secrets are.
SECRET_NAME = r"(?:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)[=:]$"
SECRET = r"^(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/=-]{16,}$"
KINDS = [*FORMATS, "secret"]
SPAN = "array<struct<start: int, end: int, kind: string, base: boolean, covered: int>>"


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+(?=.)", "")) <= 3) & F.forall(
            F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False))
        )
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return found != ""


def _places(texts: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Every place of each format: ``(doc_id, text_key, kind, start, end, value, before)``, where
    ``before`` is the end of the text since the last place of that format.

    A text is cut at the matches, and the lengths of all parts before give a match its place."""
    each = [
        F.struct(
            F.lit(kind).alias("kind"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"),
            F.split("text", pattern, -1).alias("gaps"),
        )
        for kind, pattern in formats.items()
    ]
    part = F.struct(F.length("gap").alias("gap"), F.col("value"), F.right("gap", F.lit(64)).alias("before"))
    matches = (
        texts.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text_key", F.inline(F.array(*each)))
        .where(F.size("values") > 0)
        .select("doc_id", "text_key", "kind", F.posexplode(F.arrays_zip(F.col("values").alias("value"), F.slice("gaps", F.lit(1), F.size("values")).alias("gap"))))
        .select("doc_id", "text_key", "kind", "pos", "col.*")
        .select("doc_id", "text_key", "kind", "pos", part.alias("part")).select("doc_id", "text_key", "kind", "pos", "part.*")
        .distinct()
    )
    until = W.partitionBy("doc_id", "text_key", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("value")).over(until).cast("int")
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("pos", "gap")


def _patterns(identifiers: DataFrame, rounds: int, least_score: float, least_seeds: int) -> DataFrame:
    """``(pattern, kind, score)`` of the trusted patterns in the graph of patterns and identifiers.

    First these are the patterns whose seeds alone give them ``least_score``.  What they find then
    counts, at their score, for patterns not yet trusted.  A shape alone holds all that its patterns
    after a word find, so it is scored by seeds only and raises none of them."""
    links = stored(
        identifiers.select("value", "seed", F.explode(_patterns_of(F.col("value"), F.col("word_before"))).alias("pattern"))
        .groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-links",
    )
    patterns = links.groupBy("pattern").agg(
        F.mode("seed", True).alias("kind"), F.count("seed").alias("seeds"), (F.count("*") + 1).alias("size")
    ).where(F.col("seeds") >= least_seeds).withColumn("score", F.col("seeds") / F.col("size"))
    after_word = links.where("seed is null and not startswith(pattern, '* ')").drop("seed")
    trusted = F.col("score") >= least_score
    for _ in range(rounds - 1):
        patterns = stored(patterns, "patterns")
        best = after_word.join(patterns.where(trusted), "pattern").groupBy("value").agg(F.max("score").alias("best"))
        raised = after_word.join(best, "value").groupBy("pattern").agg(F.sum("best").alias("raised"))
        score = F.when(trusted, F.col("score")).otherwise((F.col("seeds") + F.coalesce("raised", F.lit(0.0))) / F.col("size"))
        patterns = patterns.join(raised, "pattern", "left").withColumn("score", score).drop("raised")
    return patterns.where(trusted).select("pattern", "kind", "score")


def _patterns_of(value: Column, word_before: Column) -> Column:
    """The lexical patterns around an identifier: its shape, and the shape after the word before.  The
    shape of a long word of letters and digits is its length; others are described by their kinds of
    signs in order and the number of digits."""
    signs = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]+", "9")
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")).cast("string")
    shape = F.when(value.rlike(SECRET), F.concat(F.lit("x"), F.length(value).cast("string"))).otherwise(F.concat_ws(" ", signs, digits))
    return F.array(F.concat(F.lit("* "), shape), F.concat(word_before, F.lit(" "), shape))


def _identifiers(places: DataFrame) -> DataFrame:
    """The words that may be identifiers, without the signs around them: ``(doc_id, text_key, start,
    value, word_before, seed)``, where ``seed`` is the kind of those that are known."""
    lead = F.regexp_extract("value", LEAD, 0)
    word = F.regexp_extract(F.right(F.concat("before", lead), F.lit(64)), WORD_BEFORE, 0)
    core = F.regexp_replace(F.substr("value", F.length(lead) + 1), r"[^A-Za-z0-9]+$", "")
    rows = places.where("kind = 'identifier'").select(
        "doc_id", "text_key", (F.col("start") + F.length(lead)).alias("start"), core.alias("value"), F.lower(F.regexp_replace(word, r"[\s\"'`]", "")).alias("word_before")
    ).where("value <> ''")
    known = [F.when(_is_valid(kind, m := F.regexp_extract("value", p, 0)) & (m != ""), F.lit(kind)) for kind, p in FORMATS.items()]
    secret = F.when(F.col("word_before").rlike(SECRET_NAME) & F.col("value").rlike(SECRET), F.lit("secret"))
    return rows.withColumn("seed", F.coalesce(*known, secret))


def find(
    documents: DataFrame, rounds: int = 3, least_score: float = 0.6, least_seeds: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, text_key, spans)`` for every text with personal data.

    ``spans`` are (start, end, kind, base, covered) in characters, end exclusive, in order of their
    place.  ``base`` tells those of a known format from secrets and from what patterns with
    ``least_score`` found, which have at least ``least_seeds`` different seeds.  Spans can overlap:
    earlier ones reach as far as ``covered``.  ``text_key`` tells apart texts that share an id.  Null and empty texts and those without any have no row.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).withColumn("text_key", F.xxhash64("text"))
    places = stored(_places(texts, {**FORMATS, "identifier": IDENTIFIER}), "identifiers")
    valid = F.coalesce(*[F.when(F.col("kind") == kind, _is_valid(kind, F.col("value"))) for kind in FORMATS])
    base = places.where(valid).select("doc_id", "text_key", "start", "end", "kind", F.lit(True).alias("base"))
    identifiers = _identifiers(places)
    patterns = _patterns(identifiers, rounds, least_score, least_seeds)
    found = (
        identifiers.where("seed is null").withColumn("pattern", F.explode(_patterns_of(F.col("value"), F.col("word_before"))))
        .join(patterns, "pattern").groupBy("doc_id", "text_key", "start").agg(F.max_by(F.struct("value", "kind"), F.struct("score", "kind")).alias("best"))
        .select("doc_id", "text_key", "start", "best.*")
    )
    secrets = identifiers.where("seed = 'secret'").select("doc_id", "text_key", "start", "value", F.col("seed").alias("kind"))
    added = found.union(secrets).select("doc_id", "text_key", "start", (F.col("start") + F.length("value")).alias("end"), "kind", F.lit(False).alias("base"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    earlier = W.partitionBy("doc_id", "text_key").orderBy("start", order, "end").rowsBetween(W.unboundedPreceding, -1)
    spans = base.union(added).withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    span = F.struct(F.col("start"), order.alias("order"), *[F.col(c) for c in ("end", "kind", "base", "covered")])
    in_order = F.transform(F.array_sort(F.collect_list(span)), lambda s: F.struct(*[s[c] for c in ("start", "end", "kind", "base", "covered")]))
    return spans.groupBy("doc_id", "text_key").agg(in_order.cast(SPAN).alias("spans"))


def with_spans(documents: DataFrame, **options) -> DataFrame:
    """Every document with its ``spans`` (see :func:`find`), an empty list where there are none.
    An input column ``spans`` is replaced; rows with a null id or text stay."""
    rows = documents.drop("spans").withColumn("_text_key", F.xxhash64("text"))
    found = find(documents, **options).select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_key"), F.col("spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_key") == F.col("_key"))
    none = F.array().cast(SPAN)
    return rows.join(found, same, "left").withColumn("spans", F.coalesce("spans", none)).drop("_doc_id", "_key", "_text_key")


def redact(documents: DataFrame, **options) -> DataFrame:
    """The documents with all personal data replaced by its kind, such as ``<email>``; other columns
    stay.  Of spans that overlap, the first is named and all are removed."""
    mark = F.lit(bytes([0, 0, 254, 255]))  # else a text part that starts with this sign would lose it

    def redacted(wide: Column) -> Column:
        """The text from its form with four bytes for each character, where any place is found at once."""

        def part(start: Column, *length: Column) -> Column:
            return F.decode(F.concat(mark, F.substr(wide, 4 * start + 1, *[4 * n for n in length])), "UTF-32")

        named = F.transform("spans", lambda s: F.when(
            s["start"] >= s["covered"], F.concat(part(s["covered"], s["start"] - s["covered"]), F.lit("<"), s["kind"], F.lit(">"))
        ).otherwise(""))
        last = F.element_at("spans", -1)
        return F.concat(F.array_join(named, ""), part(F.greatest(last["end"], last["covered"])))

    text = F.when(F.size("spans") > 0, let(F.encode("text", "UTF-32"), redacted)).otherwise(F.col("text")).alias("text")
    return with_spans(documents, **options).select(*[text if c == "text" else F.col(c) for c in documents.columns])
