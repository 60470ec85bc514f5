"""Parse Spanish addresses such as "Av. Mayor 12 bis, piso 3º B, local 4, CP 1234 - notes"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Road types and their usual abbreviations.
ROAD_TYPES = {
    "Avenida": ("av", "avda"),
    "Bulevar": ("bv", "blvd", "bulevard"),
    "Calle": ("c", "cl"),
    "Callejón": ("cjon", "callejon"),
    "Camino": ("cno",),
    "Carretera": ("ctra",),
    "Pasaje": ("pje", "psje"),
    "Paseo": ("pº",),
    "Plaza": ("pl", "pza"),
}
_ROAD_TYPE_PATTERN = "|".join(ROAD_TYPES)

# Spanish diacritics as (combining mark, base letters, precomposed characters).
ACCENTS = (
    ("\N{COMBINING ACUTE ACCENT}", "aeiouAEIOU", "áéíóúÁÉÍÓÚ"),
    ("\N{COMBINING TILDE}", "nN", "ñÑ"),
    ("\N{COMBINING DIAERESIS}", "uU", "üÜ"),
)

NOTES_SEPARATOR = " - "

# (pattern, replacement) pairs that fix a missing or transposed space or comma.
SEPARATOR_FIXES = (
    (r"º(\d) ", "$1º "),  # piso º3 B
    (r"(?<=\p{L}{2})(\d) (\d++)", " $1$2"),  # Mayor1 25
    (r"(?<=\p{L}) (\p{L})(\d)", "$1 $2"),  # Mayo r125
    (r"(?<=\d),(\d) ", "$1, "),  # Mayor 12,5 CP 1234
    (r"º ,(\p{L}) ", "º $1, "),  # piso 3º ,B CP 1234
    (r",(\p{L}) (\p{L})", ", $1$2"),  # Mayor 125,C P 1234
    (
        rf"^(?!(?:{_ROAD_TYPE_PATTERN}) )(\p{{L}}++) (\p{{Ll}})(\p{{Lu}})",
        "$1$2 $3",
    ),  # Call eMayor
    (
        rf"^({_ROAD_TYPE_PATTERN})(\p{{Lu}}) ?(?=\p{{Ll}})",
        "$1 $2",
    ),  # CalleMayor, CalleM ayor
)

# Fast path: most addresses match this pattern and skip the separator fixes.
WELL_FORMED_PATTERN = (
    r"^[\p{L}.]++ \p{Lu}\p{L}++ \d++(, piso \d++º \p{L})?(, CP \d++)?\z"
)

ADDRESS_PARTS = (
    "road_type",
    "street",
    "number",
    "flat",
    "unit",
    "postal_code",
    "notes",
)

# Named capture groups in the address pattern. One group per road type identifies which matched.
_TYPE_GROUPS = {name: f"type{n}" for n, name in enumerate(ROAD_TYPES)}
_PART_GROUPS = ("street", "number", "letter", "bis", "floor", "door", "unit", "code")
_GROUPS = (*_TYPE_GROUPS.values(), *_PART_GROUPS)


def with_address_parts(df: DataFrame) -> DataFrame:
    """Parse `address` into the `ADDRESS_PARTS` columns and add `tidy`, its normalized text.

    Missing parts are null. All parts are null unless the address has both a street and a number.
    """
    normalized = F.trim(F.regexp_replace("address", r"[\s\p{Z}]++", " "))
    without_notes = F.substring_index("tidy", NOTES_SEPARATOR, 1)
    repaired = without_notes
    for pattern, replacement in SEPARATOR_FIXES:
        repaired = F.regexp_replace(repaired, pattern, replacement)
    repaired = F.when(
        without_notes.rlike(WELL_FORMED_PATTERN), without_notes
    ).otherwise(repaired)
    # Extract all groups in one match. Tab is a safe delimiter because `tidy` contains no tabs.
    groups = F.regexp_replace(
        repaired,
        _build_address_pattern(),
        "\t".join(f"${{{name}}}" for name in _GROUPS),
    )
    captures = {
        name: F.nullif(F.get("groups", n), F.lit("")) for n, name in enumerate(_GROUPS)
    }

    road_types = [
        F.when(captures[group].isNotNull(), name)
        for name, group in _TYPE_GROUPS.items()
    ]
    floor = F.concat(captures["floor"], F.lit("º"))
    notes = F.substr("tidy", F.length(without_notes) + len(NOTES_SEPARATOR) + 1)
    number = F.concat_ws("", F.lower(captures["number"]), F.upper(captures["letter"]))
    parts = {
        "road_type": F.coalesce(*road_types),
        "street": captures["street"],
        "number": F.concat_ws(" ", number, F.lower(captures["bis"])),
        "flat": F.when(
            floor.isNotNull(), F.concat_ws(" ", floor, F.upper(captures["door"]))
        ),
        "unit": F.lower(captures["unit"]),
        "postal_code": captures["code"],
        "notes": F.nullif(notes, F.lit("")),
    }
    matched = F.size("groups") == len(_GROUPS)
    return (
        df.withColumn("tidy", F.nullif(normalized, F.lit("")))
        .withColumn("tidy", _compose_accents(F.col("tidy")))
        .withColumn("groups", F.split(groups, "\t"))
        .withColumns({name: F.when(matched, part) for name, part in parts.items()})
        .drop("groups")
    )


def format_address() -> Column:
    """Format the `ADDRESS_PARTS` columns as a standardized address, excluding notes."""
    return F.concat_ws(
        ", ",
        F.concat_ws(" ", "road_type", "street", "number"),
        F.concat(F.lit("piso "), "flat"),
        "unit",
        F.concat(F.lit("CP "), "postal_code"),
    )


def _build_address_pattern() -> str:
    """Build the address regex.

    Matching takes linear time because a run of digits or separators is only tried from its start.
    """
    road_type = "|".join(
        f"(?<{_TYPE_GROUPS[name]}>{'|'.join([_typo_tolerant_pattern(name), *abbreviations])})"
        for name, abbreviations in ROAD_TYPES.items()
    )
    return (
        rf"(?iu)^(?:(?:{road_type})(?:[./] ?| ))?"
        r"(?<street>[^,]+?)"
        r"(?:,? (?:n[º°] ?)?|(?<=\p{L}))(?<number>\d++|s/n)"
        r"(?:[ -]?(?:(?<bis>bis|ter)|(?<letter>[a-z]))(?!\p{L}))??"
        rf"(?:[ ,]*+(?:{_typo_tolerant_pattern('piso')}) ?(?<floor>\d++) ?[º°]? ?(?<door>\p{{L}}(?!\p{{L}}))?)?"
        r"(?: ?, ?(?<unit>.*?))??"
        r"(?:(?<![ ,])[ ,]*+(?:c\.?p\.?|pc|c|p) ?(?<code>\d++))?\z"
    )


def _typo_tolerant_pattern(word: str) -> str:
    """Build a regex matching `word` with at most one deletion or adjacent transposition."""
    deletions = [word[:i] + word[i + 1 :] for i in range(len(word))]
    transpositions = [
        word[:i] + word[i + 1] + word[i] + word[i + 2 :] for i in range(len(word) - 1)
    ]
    return "|".join(dict.fromkeys([word, *deletions, *transpositions]))


def _compose_accents(text: Column) -> Column:
    composed = text
    for mark, letters, accented in ACCENTS:
        for letter, precomposed in zip(letters, accented):
            composed = F.replace(composed, F.lit(letter + mark), F.lit(precomposed))
    return F.when(text.rlike(r"\p{M}"), composed).otherwise(text)
