"""Secret detection using three regex rules and token formats learned from known credentials.

A probabilistic automaton is trained for each labelled credential kind, plus a baseline for long
non-secret words. Every long token is scored against these models and reported if it is much more
likely under a credential format than under the baseline, with or without a preceding keyword.
"""

import re
import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import make_text_udf
from tickloom.llm.corpus import (
    bounded_sample,
    bounded_sample_per_group,
    read_input,
    settle,
)
from tickloom.llm.grammar import ProbabilisticAutomaton

NON_SECRET_KIND = "ordinary"
INFERRED_FORMAT_KIND = "format"

# Regex rules by kind: (pattern, capture group containing the secret, minimum secret length).
SECRET_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

_TOKEN_ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
_TOKEN_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{%d,}[A-Za-z0-9+/_-]={0,2}"
)
_CANDIDATE, _LONG_WORD = (
    re.compile(_TOKEN_PATTERN % (length - 2)) for length in (16, 12)
)
_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, format string, evidence double>>"
)
# Maximum bits per character by which a matching token may exceed a format's training average.
_TOLERANCE = 1.0


def _find_rule_matches(text: str) -> list[tuple[str, re.Match, str]]:
    """Return (kind, match, secret) for each rule's non-overlapping matches of sufficient length."""
    return [
        (kind, match, match[group])
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def extract_labelled_tokens(docs: DataFrame, sample_docs: int = 10_000) -> DataFrame:
    """Extract (``kind``, ``token``) training examples from at most ``sample_docs`` document IDs.

    Secrets are labelled by the regex rules. Long words outside any match are labelled ``ordinary``.
    """

    def label_tokens(text: str) -> list[tuple[str, str]]:
        matches = _find_rule_matches(text)
        is_secret = bytearray(len(text))
        for _, match, _ in matches:
            is_secret[slice(*match.span())] = b"\1" * len(match[0])
        words = [
            w[0]
            for w in _LONG_WORD.finditer(text)
            if not any(is_secret[slice(*w.span())])
        ]
        return [(kind, secret) for kind, _, secret in matches] + [
            (NON_SECRET_KIND, w) for w in words
        ]

    sampled_ids = bounded_sample(docs.select("doc_id"), sample_docs, ["doc_id"])
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    label_udf = make_text_udf(
        lambda block: list(map(label_tokens, block.to_pylist())),
        "array<struct<kind string, token string>>",
    )
    return settle(texts.select(F.inline(label_udf("text"))).distinct())


class SecretScanner:
    """Detects secrets with regex rules, one automaton per format and a non-secret baseline."""

    def __init__(self, examples: dict[str, list[str]], min_evidence: float = 16.0):
        """``min_evidence`` is the minimum format-to-baseline log-likelihood ratio, in bits."""
        self._min_evidence = min_evidence
        self._ordinary = ProbabilisticAutomaton(
            examples.get(NON_SECRET_KIND) or [string.ascii_lowercase], _TOKEN_ALPHABET
        )
        self._formats = {}
        for kind in sorted(examples.keys() - {NON_SECRET_KIND}):
            automaton = ProbabilisticAutomaton(examples[kind], _TOKEN_ALPHABET)
            tokens = examples[kind]
            avg_bits_per_char = sum(map(automaton.bits, sorted(tokens))) / sum(
                map(len, tokens)
            )
            self._formats[kind] = automaton, avg_bits_per_char + _TOLERANCE

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_rows: int = 1_000,
        max_length: int = 256,
        max_kinds: int = 200,
    ) -> "SecretScanner":
        """Train on ``kind`` and ``token`` columns, where the kind ``ordinary`` marks non-secrets.

        Collects up to ``sample_rows`` distinct tokens per kind, for up to ``max_kinds`` kinds.
        Ignores nulls, tokens over ``max_length`` and tokens with characters outside the alphabet.
        """
        is_valid_token = F.col("token").rlike(
            rf"\A[{_TOKEN_ALPHABET}]{{1,{max_length}}}\z"
        )
        valid_df = labelled_df.select("kind", "token").filter(is_valid_token).distinct()
        sample_df = bounded_sample_per_group(
            valid_df, "kind", sample_rows, ["token"], max_kinds
        )
        examples = defaultdict(list)
        for kind, token in sample_df.collect():
            examples[kind].append(token)
        return cls(examples)

    def scan(self, text: Column | str) -> Column:
        """Return the secret spans in each full text, sorted by start, then ``SECRET_RULES`` order.

        Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Tokens that
        match an inferred format have the kind ``format``, sort last among spans with the same start
        and include the ``format`` name and ``evidence`` in bits. Spans of different kinds may
        overlap. Null and empty texts have no spans. If no formats were learned, only the regex
        rules apply.
        """
        return make_text_udf(
            lambda block: list(map(self.spans, block.to_pylist())), _SPANS_SCHEMA
        )(text)

    def spans(self, text: str) -> list[tuple]:
        """Return the secret spans in a single string, as described in ``scan``."""
        spans = [
            (kind, *match.span(), None, None)
            for kind, match, _ in _find_rule_matches(text)
        ]
        for candidate in _CANDIDATE.finditer(text):
            if format_match := self._best_format(candidate[0]):
                spans.append((INFERRED_FORMAT_KIND, *candidate.span(), *format_match))
        return sorted(spans, key=lambda span: span[1])

    def _best_format(self, token: str) -> tuple[str, float] | None:
        matching_formats = [
            (bits, kind)
            for kind, (automaton, max_bits_per_char) in self._formats.items()
            if (bits := automaton.bits(token)) <= max_bits_per_char * len(token)
        ]
        if not matching_formats:
            return None
        bits, kind = min(matching_formats)
        # Also score all-caps tokens in lowercase, so uppercase words are not flagged as secrets.
        normalized = token.lower() if token.isupper() else token
        evidence = (
            min(self._ordinary.bits(token), self._ordinary.bits(normalized)) - bits
        )
        return (kind, evidence) if evidence >= self._min_evidence else None


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets, using formats learned from the regex rule matches."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_input(spark, data_dir)
    secret_spans = SecretScanner.fit(extract_labelled_tokens(docs)).scan("text")
    counts = {
        kind: F.size(filter_by_kind(kind)).cast("bigint")
        for kind in (*SECRET_RULES, INFERRED_FORMAT_KIND)
    }
    return docs.select("doc_id", secret_spans.alias("found")).select(
        "doc_id",
        *(counts[kind].alias(f"n_{kind}") for kind in SECRET_RULES),
        F.sha2(serialize_spans(filter_by_kind(*SECRET_RULES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("found")).alias("spans"),
        counts[INFERRED_FORMAT_KIND].alias(f"n_{INFERRED_FORMAT_KIND}"),
    )
