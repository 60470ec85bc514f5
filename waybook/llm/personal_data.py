"""PII detection by format and by context, using only Spark SQL functions.

Well-formed emails, IP addresses, card numbers and phone numbers are detected by rule. They also
seed Snowball-style bootstrapping (Agichtein and Gravano, 2000). The words around each
identifier-like token yield context patterns, such as "call me _", and patterns and tokens form a
bipartite graph. A pattern's confidence for a PII kind reflects the share of its tokens of that
kind, and a token is scored by its best pattern. High-confidence patterns then detect what the rules
miss, such as a phone number without its country code. Kinds compete, so a context common to all of
them is never accepted.

Offsets are zero-based and count code points. End offsets are exclusive.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.llm.columns import (
    partition_point,
    id_column,
    let,
    prefix_scan,
    text_column,
)
from waybook.operators.joins import broadcast_if_few, splittable_join
from waybook.sources.scratch import checkpoint

# Regexes for the four PII kinds. Lookbehinds and possessive quantifiers do not change the matches,
# but keep matching linear and avoid stack overflows on very long runs.
PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# At least six characters, including a digit or an @, starting and ending with a letter or digit.
IDENTIFIER_PATTERN = (
    r"(?<![\w@./+-])(?=[A-Za-z_./+-]*+[0-9@])[A-Za-z0-9][\w@./+-]{4,}[A-Za-z0-9]"
)

# Six or more digits in groups, as in "202 555 0143" or "(017) 555-7713". A group of eight or more
# characters ends the number, so that consecutive numbers in a list are not merged.
_DIGIT_GROUP_PATTERN = (
    r"(?:\([0-9]++\)[\x20./-]?)?[0-9]++(?:[./-][0-9]++)*+(?![_@./+-]*+[A-Za-z0-9])"
)
GROUPED_NUMBER_PATTERN = (
    r"(?=[0-9(])(?<![\w@./+-])(?=(?:[\x20()./-]{0,2}[0-9]){6})"
    rf"{_DIGIT_GROUP_PATTERN}(?:(?<![0-9./-]{{8}})(?:\x20|[.-]?(?=\()){_DIGIT_GROUP_PATTERN})*+"
)

# Matches access keys, but also checksums, so matches are used only as seeds, and only when quoted.
SECRET_KEY_PATTERN = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]{32,}$"

CONTEXT_CHARS = 40

# Smoothing: a pseudocount of unlabeled tokens added to each pattern to penalize low support.
PRIOR_INSTANCES = 1.0

# Confidence decays by this factor with each step away from the seeds, which limits semantic drift.
DECAY = 0.9

_SPANS_TYPE = (
    "ARRAY<STRUCT<start: INT, rank: INT, end: INT, kind: STRING, confidence: DOUBLE>>"
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    min_support: int = 3,
    max_steps: int = 4,
) -> DataFrame:
    """Return the PII `spans` in the full text of each row of `docs` (`doc_id`, `text`).

    A span has `kind`, `start`, `end`, `confidence` and `by_form`. Rule-based (`by_form`) spans have
    confidence 1 and may overlap across kinds; context-based spans overlap no others. Spans are
    sorted by start, then by `PII_PATTERNS` order. `seeds` (`value`, `kind`) may add known
    identifiers of any kind. For the other options, see `learn_patterns`.

    Null or empty texts have no spans. Null ids and duplicate rows are kept, but duplicates add no
    weight to a pattern. Confidence ties are broken by kind name. Empty input returns no rows.
    """
    extracted = docs.select(
        id_column("doc_id").alias("doc_id"),
        _extract_spans_and_mentions(text_column("text")).alias("found"),
    )
    extracted = checkpoint(extracted.withColumn("row", F.monotonically_increasing_id()))
    mentions = extracted.select("row", F.inline("found.mentions")).withColumn(
        "pattern", F.explode("patterns")
    )
    patterns = learn_patterns(mentions, seeds, min_confidence, min_support, max_steps)
    span = F.struct(
        "start", F.lit(len(PII_PATTERNS)), "end", "best.kind", "best.confidence"
    )
    context_spans = (
        splittable_join(
            mentions.filter("NOT by_form").drop("kind"), patterns, "pattern"
        )
        .groupBy("row", "start", "end")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .groupBy("row")
        .agg(F.collect_list(span).cast(_SPANS_TYPE).alias("discovered"))
        .withColumn("discovered", _drop_nested_spans("discovered"))
    )
    spans = F.concat(
        "found.spans", F.coalesce("discovered", F.array().cast(_SPANS_TYPE))
    )

    def to_output_span(span: Column) -> Column:
        fields = [
            span[name].alias(name) for name in ("kind", "start", "end", "confidence")
        ]
        return F.struct(*fields, (span["rank"] < len(PII_PATTERNS)).alias("by_form"))

    return extracted.join(context_spans, "row", "left").select(
        "doc_id", F.transform(F.sort_array(spans), to_output_span).alias("spans")
    )


def learn_patterns(
    mentions: DataFrame,
    seeds: DataFrame | None,
    min_confidence: float,
    min_support: int,
    max_steps: int,
) -> DataFrame:
    """Return the accepted context patterns, each with its `kind` and `confidence`.

    Each row of `mentions` has a `pattern`, a `value` and, if the value is a seed, its `kind`. A
    pattern's confidence for a kind is the smoothed mean trust score of its distinct values. It is
    accepted with at least `min_confidence` and `min_support` values of that kind. Scores propagate
    from values to patterns and back until no pattern is added, for at most `max_steps` iterations.
    """
    if not 0.5 < min_confidence <= 1 or max_steps < 1:
        raise ValueError(
            "min_confidence must be above 0.5 and at most 1, and max_steps positive"
        )
    edges = mentions.select("pattern", "value").distinct()
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    frequent_patterns = pattern_counts.filter(F.col("instances") >= min_support)
    edges = checkpoint(splittable_join(edges, frequent_patterns, "pattern"))
    seed_values = mentions.select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(
            seeds.selectExpr("string(value)", "string(kind)")
        )
    seed_values = checkpoint(
        seed_values.dropna().distinct().withColumn("trust", F.lit(1.0))
    )

    scored_values, prev_count = seed_values, 0
    for _ in range(max_steps):
        confidence = F.sum("trust") / (F.max("instances") + PRIOR_INSTANCES)
        patterns = broadcast_if_few(
            splittable_join(edges, scored_values, "value")
            .groupBy("pattern", "kind")
            .agg(
                F.round(confidence, 6).alias("confidence"),
                F.count("*").alias("support"),
            )
            .filter(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= min_support)
            )
            .drop("support")
        )
        count = patterns.count()
        if count == prev_count:
            break
        propagated = splittable_join(edges, patterns, "pattern").select(
            "value", "kind", (F.col("confidence") * DECAY).alias("trust")
        )
        scored_values = (
            seed_values.union(propagated)
            .groupBy("value", "kind")
            .agg(F.max("trust").alias("trust"))
        )
        prev_count = count
    return patterns


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with `<kind>`. Overlapping spans merge into the first one."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            prefix = F.array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            segment = F.concat(prefix, F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span["start"] >= prev_end, segment)

        suffix = F.slice(
            characters,
            F.coalesce(F.array_max(max_ends), F.lit(0)) + 1,
            F.size(characters),
        )
        return F.array_join(F.concat(F.transform(spans, render_segment), suffix), "")

    return let(
        F.split(text_column(text), ""),
        lambda characters: let(
            _running_max_ends(spans),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )


def _extract_spans_and_mentions(text: Column) -> Column:
    """Extract the rule-based `spans`, plus `mentions` for them and other candidate identifiers."""

    def build_result(text: Column, rule_matches: Column, max_ends: Column) -> Column:
        def has_no_overlap(token: Column) -> Column:
            num_preceding = partition_point(
                rule_matches, lambda match: match["start"] < token["end"]
            )
            return (
                F.coalesce(F.get(max_ends, num_preceding - 1), F.lit(0))
                <= token["start"]
            )

        def to_span(match: Column) -> Column:
            return F.struct(
                *(match[name] for name in ("start", "rank", "end", "kind")), F.lit(1.0)
            )

        tokens = _find_matches(text, IDENTIFIER_PATTERN, len(PII_PATTERNS), None)
        numbers = _find_matches(text, GROUPED_NUMBER_PATTERN, len(PII_PATTERNS), None)
        grouped_numbers = F.filter(
            numbers, lambda match: match["value"].rlike(r"[\x20(]")
        )
        grouped_numbers = F.filter(
            grouped_numbers, lambda match: F.length(_digits(match)) >= 6
        )
        candidates = F.filter(F.concat(tokens, grouped_numbers), has_no_overlap)
        return F.struct(
            F.transform(rule_matches, to_span).cast(_SPANS_TYPE).alias("spans"),
            F.transform(F.concat(rule_matches, candidates), _build_mention).alias(
                "mentions"
            ),
        )

    def scan(text: Column) -> Column:
        matches_by_kind = [
            F.filter(_find_matches(text, regex, rank, kind), _VALIDATORS[kind])
            for rank, (kind, regex) in enumerate(PII_PATTERNS.items())
        ]
        return let(
            F.sort_array(F.concat(*matches_by_kind)),
            lambda matches: let(
                _running_max_ends(matches),
                lambda max_ends: build_result(text, matches, max_ends),
            ),
        )

    # Every match contains a digit or an @, so skip the majority of texts that have neither.
    return let(F.when(text.rlike("[0-9@]"), text).otherwise(""), scan)


def _find_matches(text: Column, regex: str, rank: int, kind: str | None) -> Column:
    """Return every match with its context and offsets, computed from match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind).cast("string").alias("kind"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    matches = F.regexp_extract_all(text, F.lit(regex), 0)
    return let(
        matches,
        lambda values: let(
            F.split(text, regex), lambda gaps: locate_matches(values, gaps)
        ),
    )


def _build_mention(match: Column) -> Column:
    """Build a mention with its context patterns: one word before, two before, one on each side."""

    def extract_context(side: str, regex: str) -> Column:
        normalized = F.regexp_replace(F.lower(match[side]), r"\s+", " ")
        return F.regexp_substr(normalized, F.lit(regex))

    prev_word = extract_context("before", r"\p{L}+\P{L}*$")
    prev_two_words = extract_context("before", r"\p{L}+\P{L}+\p{L}+\P{L}*$")
    next_word = extract_context("after", r"^\P{L}*\p{L}+")
    placeholder = F.lit("_")
    surrounding = F.concat(prev_word, placeholder, next_word)
    patterns = F.array(
        F.concat(prev_word, placeholder),
        F.concat(prev_two_words, placeholder),
        surrounding,
    )
    is_secret_key = match["value"].rlike(SECRET_KEY_PATTERN) & match["before"].rlike(
        "[\"']$"
    )
    return F.struct(
        *(match[name].alias(name) for name in ("start", "end", "value")),
        F.coalesce(match["kind"], F.when(is_secret_key, "key")).alias("kind"),
        match["kind"].isNotNull().alias("by_form"),
        F.filter(patterns, lambda pattern: pattern.isNotNull()).alias("patterns"),
    )


def _running_max_ends(spans: Column | str) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)


def _drop_nested_spans(spans: Column | str) -> Column:
    """Drop spans contained in another span, such as one digit group within a full number."""

    def filter_outermost(sorted_spans: Column, max_ends: Column) -> Column:
        def is_outermost(span: Column, index: Column) -> Column:
            has_longer = F.get(sorted_spans, index + 1)["start"].eqNullSafe(
                span["start"]
            )
            return ~has_longer & (
                span["end"] > F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            )

        return F.filter(sorted_spans, is_outermost)

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            _running_max_ends(sorted_spans),
            lambda max_ends: filter_outermost(sorted_spans, max_ends),
        ),
    )


def _digits(match: Column) -> Column:
    return F.regexp_replace(match["value"], "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    octets = F.split(match["value"], r"\.")
    return F.forall(
        octets, lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")
    )


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (index % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(F.split(F.reverse(_digits(match)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(F.length(_digits(match)).between(12, 19), passes_luhn).otherwise(
        False
    )


_VALIDATORS = {
    "email": lambda match: F.lit(True),
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
}
