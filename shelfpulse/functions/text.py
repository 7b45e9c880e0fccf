"""Text normalization using Unicode classes for letters, digits and whitespace (including no-break space)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    trim,
)

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


def normalize_text_key(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text), f"{SPACE}+", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or whitespace-only. Return null for null input."""
    return ~regexp_like(text, lit(NON_SPACE))


def words(text: Column | str) -> Column:
    """Tokenize the text into runs of letters, digits and underscores, preserving order."""
    return regexp_extract_all(text, lit(f"{WORD_CHAR}+"), 0)


def canonical_store_id(
    platform: Column | str = "platform_name", zone: Column | str = "zone_code"
) -> Column:
    """Build a stable store id such as ``nimbel_pantry_VLM_KET``, independent of the platform's own store names."""
    return concat(replace(lower(platform), lit(" "), lit("_")), lit("_"), zone)
