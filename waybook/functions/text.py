"""Text normalization for matching regardless of case, spacing or accents."""

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllable code points encode a leading consonant, a vowel and an optional final consonant.
FIRST_SYLLABLE, LAST_SYLLABLE = 0xAC00, 0xD7A3
HANGUL_LEADS = [chr(0x1100 + offset) for offset in range(19)]
HANGUL_VOWELS = [chr(0x1161 + offset) for offset in range(21)]
HANGUL_FINALS = ["", *(chr(0x11A8 + offset) for offset in range(27))]


def match_key(text: str | Column) -> Column:
    """Lowercase and trim the text and collapse repeated spaces. Return null if it is blank."""
    trimmed = F.trim(text)
    # The regex costs several times more than the other steps, so run it only where needed.
    collapsed = F.when(
        trimmed.contains("  "), F.regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)
    return F.when(trimmed != "", F.lower(collapsed))


def fold_case_and_accents(text: Column) -> Column:
    """Apply NFD, strip combining marks and lowercase: "Núñez" becomes "nunez".

    Spark has no Unicode normalization, so the decompositions are derived from `unicodedata`.
    """
    unaccented = F.regexp_replace(
        F.translate(text, *_build_base_letter_mapping()), r"\p{M}", ""
    )
    has_hangul = text.rlike(f"[{chr(FIRST_SYLLABLE)}-{chr(LAST_SYLLABLE)}]")
    decomposed = F.array_join(
        F.transform(F.split(unaccented, ""), _decompose_hangul_syllable), ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.lower(
        F.when(is_ascii, text).when(has_hangul, decomposed).otherwise(unaccented)
    )


@functools.cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Build `translate` arguments for characters that decompose to one base plus optional marks."""
    bases = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        parts = unicodedata.normalize("NFD", character)
        base = "".join(
            part for part in parts if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            bases[character] = base
    return "".join(bases), "".join(bases.values())


def _decompose_hangul_syllable(character: Column) -> Column:
    code_point = F.ascii(character)
    syllable_index = code_point - FIRST_SYLLABLE

    def get_jamo(jamo: list[str], stride: int) -> Column:
        jamo_array = F.split(F.lit(",".join(jamo)), ",")
        return F.get(
            jamo_array, (F.floor(syllable_index / stride) % len(jamo)).cast("int")
        )

    decomposed = F.concat(
        get_jamo(HANGUL_LEADS, len(HANGUL_VOWELS) * len(HANGUL_FINALS)),
        get_jamo(HANGUL_VOWELS, len(HANGUL_FINALS)),
        get_jamo(HANGUL_FINALS, 1),
    )
    return F.when(
        code_point.between(FIRST_SYLLABLE, LAST_SYLLABLE), decomposed
    ).otherwise(character)
