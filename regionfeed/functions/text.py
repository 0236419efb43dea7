"""Text column functions: normalization, tokenization and hashing."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionfeed.functions.times import as_column

_WHITESPACE_PATTERN = r"[ \t\r\n]+"


def nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, so composed and decomposed Hangul compare equal.

    Spark has no built-in function for this, but it bundles ICU, which keeps the work in the JVM.
    """
    text = as_column(text)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    compatibility_forms = F.lit(False)
    return F.when(
        text.isNotNull(),
        F.reflect(normalizer, F.lit("compose"), text, compatibility_forms),
    )


def collapse_blanks(text: Column | str) -> Column:
    """Replace each run of spaces, tabs and line breaks with a single space, then trim."""
    return F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " "))


def split_terms(text: Column | str) -> Column:
    """Split text on spaces, tabs and line breaks, dropping empty tokens."""
    return F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")


def words(nfc_text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters; digits and punctuation act as delimiters."""
    return F.regexp_extract_all(F.lower(nfc_text), F.lit(r"\p{L}+"), 0)


def count_occurrences(nfc_text: Column | str, term: str) -> Column:
    """Count non-overlapping occurrences of ``term`` in NFC text, ignoring ASCII case."""
    pattern = re.escape(unicodedata.normalize("NFC", term))
    return F.regexp_count(nfc_text, F.lit(f"(?i){pattern}"))


def hash_columns(*columns: Column | str) -> Column:
    """Hash compare-only columns into a 32-byte SHA-256 digest to reduce shuffle size."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
