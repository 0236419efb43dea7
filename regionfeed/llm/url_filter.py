"""Classify URLs with site rules, falling back to a weighted vocabulary when no rule matches.

An Aho-Corasick automaton finds vocabulary terms in the URL. A match counts only if it has no
adjacent letter, so "sex" does not match "essex". A URL is blocked by any strict term, or by
distinct soft terms whose total weight reaches the threshold.
"""

import csv
import json
import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.texts import apply_text_udf, text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"
# Terms from adult, gambling, pharma, piracy and spam sites, grouped by frequency of benign use.
DEFAULT_TERMS_PATH = Path(__file__).with_name("url_terms.csv")
# At the default threshold, two "common" terms block a URL, as does a "rare" term plus any other.
_TERM_WEIGHTS = {"none": math.inf, "rare": 1.5, "common": 1.0, "usual": 0.5}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TERM_MATCH_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase terms. Two or more soft terms block if their total weight reaches ``threshold``."""

    strict: tuple[str, ...]
    soft: Mapping[str, float]
    threshold: float = 2.0

    @classmethod
    def from_file(cls, path: str | Path = DEFAULT_TERMS_PATH) -> "Vocabulary":
        """Load a CSV file of ``terms`` and their ``innocent_use``: none, rare, common or usual.

        The ratings are subjective, not measured. Terms rated "none" are strict; for the rest, more
        benign use means a lower weight. A numeric rating is used directly as the weight.
        """
        with open(path, encoding="utf-8", newline="") as file:
            weights = {
                term: _TERM_WEIGHTS.get(row["innocent_use"])
                or float(row["innocent_use"])
                for row in csv.DictReader(file)
                for term in row["terms"].lower().split()
            }
        soft_weights = {
            term: weight for term, weight in weights.items() if weight < math.inf
        }
        return cls(
            tuple(term for term in weights if term not in soft_weights), soft_weights
        )


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the matched terms and ``verdict`` for each row's ``url``.

    The host spans from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII
    letters lowercased; the path continues to ``?``, ``#`` or the end. ``rules`` maps a host and
    path prefix, such as ``example.com/en/``, to allow or block. A rule matches its host and all
    subdomains and overrides the vocabulary. The longest matching rule takes precedence, with ties
    broken by the longer host.

    All rows are preserved, including duplicates, and URLs are never truncated. A null URL or one
    without ``://`` gets an empty host and path. Existing columns with the same names as the output
    columns are overwritten. Empty input produces empty output.
    """
    rules = rules or {}
    vocabulary = vocabulary or Vocabulary.from_file()
    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    matched_df = with_struct_fields(pages_df, _match_terms(url, vocabulary))
    parsed_df = matched_df.withColumns({"host": lowercase_host, "path": path})

    meets_threshold = (F.size("soft_terms") > 1) & (
        F.col("soft_weight") >= vocabulary.threshold
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_threshold, BLOCK
    ).otherwise(ALLOW)
    return parsed_df.withColumn("rule", _match_longest_rule(rules)).withColumns(
        {
            "rule": F.col("rule.name"),
            "verdict": F.coalesce("rule.verdict", term_verdict),
        }
    )


def _match_terms(url: Column, vocabulary: Vocabulary) -> Column:
    automaton = ahocorasick.Automaton()
    strict_terms = set(vocabulary.strict)
    for term in (*vocabulary.strict, *vocabulary.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_batch(urls: pa.Array) -> dict:
        matches = [
            _find_whole_word_terms(automaton, unquote(url).lower())
            for url in urls.to_pylist()
        ]
        soft_matches = [
            [term for term in terms if term in vocabulary.soft] for terms in matches
        ]
        return {
            "strict_terms": [
                [term for term in terms if term in strict_terms] for terms in matches
            ],
            "soft_terms": soft_matches,
            "soft_weight": [
                sum(map(vocabulary.soft.get, terms)) for terms in soft_matches
            ],
        }

    return apply_text_udf(match_batch, _TERM_MATCH_SCHEMA, url)


def _find_whole_word_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    matches = automaton.iter(url) if len(automaton) else ()
    padded = f" {url} "
    return sorted(
        {
            term
            for end_idx, term in matches
            if not padded[end_idx + 1 - len(term)].isalpha()
            and not padded[end_idx + 2].isalpha()
        }
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching the row's ``host`` and ``path`` as a struct, or null."""
    records = []
    for name, verdict in rules.items():
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The verdict of {name} must be {ALLOW} or {BLOCK}, not {verdict}"
            )
        host, slash, path = name.partition("/")
        records.append(
            {"name": name, "verdict": verdict, "host": f".{host}", "path": slash + path}
        )
    records.sort(key=lambda rule: (len(rule["name"]), len(rule["host"])), reverse=True)
    schema = "array<struct<name: string, verdict: string, host: string, path: string>>"
    dotted_host = F.concat(F.lit("."), "host")
    matching_rules = F.filter(
        F.from_json(F.lit(json.dumps(records)), schema),
        lambda rule: dotted_host.endswith(rule["host"])
        & F.col("path").startswith(rule["path"]),
    )
    return F.get(matching_rules, 0)
