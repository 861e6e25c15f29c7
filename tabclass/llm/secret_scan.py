"""Credential detection and redaction in pure Spark SQL, without a shuffle.

Three regexes detect secrets by context or format. Any other long token is flagged if it is far more
likely under a character-level Markov model of random strings than under a model of identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabclass.functions.sql_text import literal, string_array
from tabclass.llm import corpus, spans
from tabclass.llm.markov import RandomnessModel, build_labelled_samples

# Tie-break order for spans with the same start. The last kind is detected by the Markov models.
KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = KINDS[:-1]

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"(?<![0-9a-f])[0-9a-f]{24,}+"


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with a fitted randomness model and thresholds on token length and log-likelihood ratio."""

    model: RandomnessModel
    min_length: int = 16
    min_log_ratio: float = 10.0

    @classmethod
    def fit(cls, docs: DataFrame) -> SecretScanner:
        """Fit a scanner using the words in ``docs`` as non-secret examples. See ``markov.build_labelled_samples``."""
        return cls(RandomnessModel.fit(build_labelled_samples(docs)))

    def scan(self, docs: DataFrame, whole_assignments: bool = False) -> DataFrame:
        """Return ``doc_id, spans`` for every row, with ``kind, start, end`` per secret, sorted by start and kind.

        ``assign`` is a value of six or more characters assigned to a password, secret, token or API key.
        ``access`` is an access key id, and ``hex`` is 24 or more lowercase hex digits. Spans of different kinds
        may overlap, but a ``random`` span never duplicates another span. Null or empty text has no spans.

        With ``whole_assignments``, an ``assign`` span starts at the key name instead of the value.
        """
        return corpus.select_texts(docs).selectExpr(
            "doc_id", f"{self._spans('text', whole_assignments)} AS spans"
        )

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace each run of overlapping or adjacent secrets with one placeholder. Null text stays null."""
        merged_spans = spans.bind(
            "secrets", self._spans("given"), spans.merge_spans("secrets")
        )
        redacted_text = f"IF(given IS NULL, NULL, {spans.replace_spans('given', merged_spans, literal(placeholder))})"
        return docs.withColumn(
            "text", expr(spans.bind("given", "CAST(text AS STRING)", redacted_text))
        )

    def _spans(self, text: str, whole_assignments: bool = False) -> str:
        # A value that is too short still consumes its match, so filter on length after matching.
        value_start = f"found.end - length(regexp_extract(found.value, {literal(_ASSIGNMENT_PATTERN)}, 2))"
        assignment_spans = _numbered(
            spans.find_match_spans(text, _ASSIGNMENT_PATTERN), "assign", value_start
        )
        pattern_spans = f"""filter({assignment_spans}, span -> span.end - span.start >= {_MIN_ASSIGNED_LENGTH})
                         || {_numbered(spans.find_match_spans(text, _ACCESS_KEY_PATTERN), "access")}
                         || {_numbered(spans.find_match_spans(text, _HEX_PATTERN), "hex")}"""

        token_pattern = (
            f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{self.min_length},}}+={{0,2}}"
        )
        log_ratio = self.model.log_likelihood_ratio("replace(found.value, '=')")
        is_random = (
            f"found.value RLIKE '[A-Za-z]' AND {log_ratio} >= {self.min_log_ratio}D"
        )
        model_spans = _numbered(
            f"filter({spans.find_match_spans(text, token_pattern)}, found -> {is_random})",
            "random",
        )

        n_patterns = len(PATTERN_KINDS)
        preceding_spans = f"slice(listed, greatest(0, no - {n_patterns}) + 1, least(no, {n_patterns}))"
        should_keep = f"""span.kind < {n_patterns}
                     OR NOT exists({preceding_spans}, other -> other.start = span.start AND other.end = span.end)"""
        deduplicated_spans = f"filter(listed, (span, no) -> {should_keep})"
        if whole_assignments:
            full_match_span = (
                "(span.match_start AS start, span.kind AS kind, span.end AS end)"
            )
            deduplicated_spans = f"sort_array(transform({deduplicated_spans}, span -> {full_match_span}))"
        labelled_spans = f"""transform({deduplicated_spans}, span ->
                        ({string_array(KINDS)}[span.kind] AS kind, span.start AS start, span.end AS end))"""
        return spans.bind(
            "listed", f"sort_array({pattern_spans} || {model_spans})", labelled_spans
        )


def _numbered(matches: str, kind: str, start: str = "found.start") -> str:
    """Convert matches to ``start, kind, end, match_start`` structs, whose field order defines the span sort order."""
    fields = f"{start} AS start, {KINDS.index(kind)} AS kind, found.end AS end, found.start AS match_start"
    return f"transform({matches}, found -> ({fields}))"
