"""Licence detection by sentence matching.

A text is split into sentences, and those with a legal keyword are normalised and mapped to the
identifiers of known licence sentences. Ordered rules then map identifier sequences to licences,
which distinguishes licences that differ in a single clause. See German, Manabe and Inoue, "A
Sentence-Matching Method for Automatic License Identification of Source Code Files" (2010).
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import make_text_udf
from tickloom.llm.corpus import read_input
from tickloom.llm.license_rules import (
    KEYWORD_PATTERN,
    LICENSE_NAME_PATTERNS,
    NOTICE_PREFIX_PATTERN,
    LICENSE_RULES,
    SYNONYMS,
    SENTENCE_PATTERNS,
)

UNKNOWN_SENTENCE = "unknown"
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNRECOGNISED_LICENSE = "NOASSERTION"

_KEYWORD_RE = re.compile(KEYWORD_PATTERN, re.IGNORECASE)
_LEGAL_TERM_RE = re.compile(r"\b(?:license|warrant(?:y|ies)|redistribution|liable)")
_COMMENT_PREFIX_RE = re.compile(
    r"^[ \t]*(?:[#*/;%!-]+|rem\b|dnl\b)", re.MULTILINE | re.IGNORECASE
)
_SENTENCE_END_RE = re.compile(r"(?<!\b[vV])(?<!\b[vV]er)[.!?](?=\s)|\n[ \t\r]*\n")
_LICENSE_FIELD_RE = re.compile(r"""\blicen[cs]e(?:-expression)?["']?[ \t]*[:=]""")
_WORD_RE = re.compile(r"\d+(?:\.\d+)*|[al]?gpl(?=v\d)|[^\W\d_]+|©")

_LICENSE_NAME_PATTERN = "|".join(
    f"({pattern})" for pattern in LICENSE_NAME_PATTERNS.values()
)
_ARTICLE_PATTERN = "(?: (?:either|the|an?))*"
_KNOWN_SENTENCE_RE = re.compile(
    f" (?:{NOTICE_PREFIX_PATTERN}{_ARTICLE_PATTERN} (?:{_LICENSE_NAME_PATTERN})|"
    + "|".join(f"({pattern})" for pattern in SENTENCE_PATTERNS.values())
    + ")(?= )"
)
_ADDITIONAL_LICENSE_RE = re.compile(
    f"(?: license| only)? (?:or|and){_ARTICLE_PATTERN} (?:{_LICENSE_NAME_PATTERN})(?= )"
)
# Sentence identifier for each capture group index in the two regexes above.
_IDENTIFIERS_BY_GROUP = [
    None,
    *(f"notice:{license_id}" for license_id in LICENSE_NAME_PATTERNS),
    *SENTENCE_PATTERNS,
]


def normalise_sentence(sentence: str) -> str:
    """Return the sentence as lower-case words in canonical spelling, with a space around each.

    A package metadata licence field is rewritten as the equivalent SPDX tag.
    """
    tagged = _LICENSE_FIELD_RE.sub("license spdx license identifier ", sentence.lower())
    words = _WORD_RE.findall(re.sub(r"(?<=\d)\+", " or later", tagged))
    return f" {' '.join(SYNONYMS.get(word, word) for word in words)} "


def extract_sentence_identifiers(text: str) -> list[str]:
    """Return known sentence identifiers in order, with ``unknown`` for other legal sentences."""
    identifiers = []
    for sentence in _SENTENCE_END_RE.split(_COMMENT_PREFIX_RE.sub("", text)):
        if _KEYWORD_RE.search(sentence):
            normalised = normalise_sentence(sentence)
            matches = list(_match_known_sentences(normalised))
            identifiers += matches or [UNKNOWN_SENTENCE] * bool(
                _LEGAL_TERM_RE.search(normalised)
            )
    return identifiers


def _match_known_sentences(sentence: str) -> Iterator[str]:
    """Yield the identifier of every known pattern in a normalised sentence.

    There may be several, since clauses can run together and a notice can list multiple licences.
    """
    match = _KNOWN_SENTENCE_RE.search(sentence)
    while match:
        yield _IDENTIFIERS_BY_GROUP[match.lastindex]
        additional_match = match.lastindex <= len(
            LICENSE_NAME_PATTERNS
        ) and _ADDITIONAL_LICENSE_RE.match(sentence, match.end())
        match = additional_match or _KNOWN_SENTENCE_RE.search(sentence, match.end())


def match_rules(identifiers: list[str]) -> list[str]:
    """Return the distinct licences whose rules match the identifiers, in order of appearance."""
    licenses, pos = {}, 0
    while pos < len(identifiers):
        for license_id, rule_identifiers in LICENSE_RULES:
            if (
                tuple(identifiers[pos : pos + len(rule_identifiers)])
                == rule_identifiers
            ):
                licenses[license_id] = None
                pos += len(rule_identifiers)
                break
        else:
            pos += 1
    if licenses or not identifiers:
        return list(licenses)
    # Many open licences start with "all rights reserved", so report it only if no rule matched.
    return [
        RIGHTS_RESERVED if "rights_reserved" in identifiers else UNRECOGNISED_LICENSE
    ]


def scan_licenses(text: Column | str) -> Column:
    """Scan each full text and return a struct of its ``licenses`` and legal ``sentences``.

    A text whose legal sentences match no rule gets ``NOASSERTION``. Both arrays are empty if the
    text is null, empty or has no legal sentences. Line breaks and comment markers are ignored.
    """
    return make_text_udf(
        _scan_block, "licenses array<string>, sentences array<string>"
    )(text)


def _scan_block(texts: pa.Array) -> list[tuple[list[str], list[str]]]:
    has_keyword = pc.match_substring_regex(texts, KEYWORD_PATTERN, ignore_case=True)
    identifiers_per_text = (
        extract_sentence_identifiers(text)
        for text in pc.if_else(has_keyword, texts, "").to_pylist()
    )
    return [
        (match_rules(identifiers), identifiers) for identifiers in identifiers_per_text
    ]


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and the sentence identifiers used to detect them."""
    scanned_df = read_input(spark, data_dir).select(
        "doc_id", scan_licenses("text").alias("found")
    )
    return scanned_df.select(
        "doc_id",
        F.size("found.licenses").alias("n_licenses"),
        F.array_join("found.licenses", ",").alias("licenses"),
        F.array_join("found.sentences", ",").alias("sentences"),
    )
