"""Parse recipient lists into (primary, secondary) region pairs.

A recipient list contains comma-separated entries, each a space-separated path from province to
district. There are two parsing rules. The *token rule*, used for published snapshots, takes the
first two tokens of the raw entry. The *path rule* trims whitespace and keeps deeper levels.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionfeed.functions.times import as_column
from regionfeed.schema import ALL_REGIONS, RECIPIENTS_COLUMN

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def split_recipients(
    recipients: Column | str = RECIPIENTS_COLUMN, separator: str = ","
) -> Column:
    """Split a recipient list, keeping empty and duplicate entries. Only the whole list is trimmed."""
    return F.split(F.trim(recipients), re.escape(separator))


def parse_token_pair(
    recipient: Column | str, all_label: str = ALL_REGIONS
) -> tuple[Column, Column]:
    """Apply the token rule: return the first two tokens, with the second defaulting to ``all_label``."""
    tokens = F.split(recipient, " ")
    return F.get(tokens, 0), F.coalesce(F.get(tokens, 1), F.lit(all_label))


def strip_whitespace(recipient: Column | str) -> Column:
    return F.btrim(recipient, F.lit(_WHITESPACE_CHARS))


def parse_path_pair(
    path: Column | str, all_label: str = ALL_REGIONS
) -> tuple[Column, Column]:
    """Apply the path rule to a trimmed entry: return the first token and the rest of the path.

    If the path contains ``all_label`` anywhere, the secondary region is that label. A single-token
    path uses its token for both regions.
    """
    path = as_column(path)
    remainder = F.substr(path, F.instr(path, " ") + 1)
    secondary = F.when(path.contains(all_label), F.lit(all_label)).otherwise(remainder)
    return F.substring_index(path, " ", 1), secondary


def distinct_addresses(recipients: Column | str = RECIPIENTS_COLUMN) -> Column:
    """Return a recipient list's distinct token-rule pairs as ``"<primary> <secondary>"`` strings.

    Tokens contain no spaces, so the string uniquely identifies the pair and is cheaper to compare
    than a struct.
    """
    all_regions_suffix = F.lit(f" {ALL_REGIONS}")
    addresses = F.transform(
        split_recipients(recipients),
        lambda recipient: F.substring_index(
            F.concat(recipient, all_regions_suffix), " ", 2
        ),
    )
    return F.array_distinct(addresses)


def distinct_primaries(recipients: Column | str = RECIPIENTS_COLUMN) -> Column:
    """Return a recipient list's distinct primary regions under the token rule."""
    return F.array_distinct(F.transform(split_recipients(recipients), primary_of))


def format_address(primary: Column | str, secondary: Column | str) -> Column:
    return F.concat(primary, F.lit(" "), secondary)


def primary_of(address: Column | str) -> Column:
    return F.substring_index(address, " ", 1)


def split_address(address: Column | str) -> list[Column]:
    """Split an address into ``primary_region`` and ``secondary_region`` columns."""
    return [
        primary_of(address).alias("primary_region"),
        F.substring_index(address, " ", -1).alias("secondary_region"),
    ]
