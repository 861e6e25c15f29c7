"""Detect the license of every file in a collection of source trees, using only Spark SQL.

Passages are matched to license templates by cosine similarity of sparse TF-IDF vectors. A file without
its own notice inherits the license of the nearest ancestor directory that contains a license file.

Document frequencies come from the templates, so a file's license never depends on what else is
scanned. Out-of-vocabulary terms get the highest IDF, lowering a passage's similarity to every template.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, md5

from tabclass.functions.sql_text import literal
from tabclass.llm import corpus
from tabclass.llm.license_texts import SIMILAR_LICENSES, ALL_RIGHTS_RESERVED, TEMPLATES
from tabclass.llm.spans import bind
from tabclass.operators import joins
from tabclass.session import get_shuffle_partitions
from tabclass.storage.scratch import checkpoint

# Assigned to a license file that matches no template. It still overrides licenses in ancestor directories.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]+(\.\d)?|\.lesser)?(\.(txt|md|rst))?$"
)
_DELIMITER_CHARS = r"\x00-\x2f\x3a-\x60\x7b-\xbf\u2000-\u206f"
# A version number such as 2.0 is tokenized as a single term.
_TERM_PATTERN = rf"[0-9]++(?:\.[0-9]++)?+|[^{_DELIMITER_CHARS}]++"
# A line containing only whitespace or comment markers ends a paragraph.
_PARAGRAPH_END_PATTERN = r"\n[ \t\r#*/;%-]*\n"
_SENTENCE_END_PATTERN = r"\n|[.!?] "
# Upper bound on the squared TF weight per occurrence, (1 + ln n) ** 2 / n, for a term count n.
_MAX_WEIGHT_PER_OCCURRENCE = 4 / math.e
# Number of leading terms used to locate a full license embedded in other text.
_N_PREFIX_TERMS = 8


class LicenseTemplates:
    """``(license, text)`` templates represented as L2-normalized TF-IDF vectors.

    A template with multiple paragraphs is treated as a full license text.
    """

    def __init__(self, license_texts: Sequence[tuple[str, str]] = TEMPLATES):
        self.terms = [
            re.findall(_TERM_PATTERN, text.lower()) for _, text in license_texts
        ]
        self.is_whole = [
            bool(re.search(_PARAGRAPH_END_PATTERN, text)) for _, text in license_texts
        ]
        term_counts = list(map(Counter, self.terms))
        if not term_counts or not all(term_counts):
            raise ValueError("there must be templates, and each must have words")
        # Including full licenses would lower the IDF of a notice's other terms until its name alone matched it.
        notice_counts = [
            terms for terms, is_whole in zip(term_counts, self.is_whole) if not is_whole
        ] or term_counts
        doc_freqs = Counter(term for terms in notice_counts for term in terms)
        self.licenses = [name for name, _ in license_texts]
        self.unknown_idf = 1 + math.log(1 + len(notice_counts))
        vocabulary = sorted(set().union(*term_counts))
        self.idf = {
            term: self.unknown_idf - math.log(1 + doc_freqs[term])
            for term in vocabulary
        }
        weights = [
            {term: (1 + math.log(n)) * self.idf[term] for term, n in tf.items()}
            for tf in term_counts
        ]
        self.vectors = [
            {term: w / math.hypot(*vec.values()) for term, w in vec.items()}
            for vec in weights
        ]

    def key_terms(self, min_cosine: float) -> list[str]:
        """Return terms of which any match must contain at least one. Longer terms are rarer, so are preferred."""
        selected: set[str] = set()
        for vector in sorted(self.vectors, key=len):
            remaining = sorted(
                vector.keys() - selected,
                key=lambda term: (len(term) * vector[term], term),
            )
            while math.hypot(*(vector[term] for term in remaining)) >= min_cosine:
                selected.add(remaining.pop())
        return sorted(selected)

    def by_term(self, spark: SparkSession) -> DataFrame:
        """Return ``term, idf, template, license, n_terms, is_whole, weight`` for each term of each template."""
        rows = [
            (
                term,
                self.idf[term],
                template_id,
                name,
                len(vector),
                self.is_whole[template_id],
                weight,
            )
            for template_id, (name, vector) in enumerate(
                zip(self.licenses, self.vectors)
            )
            for term, weight in vector.items()
        ]
        columns = [
            "term",
            "idf",
            "template",
            "license",
            "n_terms",
            "is_whole",
            "weight",
        ]
        return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def scan_licenses(
    files: DataFrame, templates: LicenseTemplates | None = None, min_cosine: float = 0.8
) -> DataFrame:
    """Return ``doc_id, path, license, cosine, origin, origin_path`` for every row of ``doc_id, path, text``.

    A header can appear anywhere, so the candidates are each sentence within a line, each paragraph and
    the entire text. Wherever a full license's prefix occurs, an excerpt of that license's length is also
    a candidate. The first full license found this way takes precedence, because licenses of bundled
    dependencies follow the project's own. Otherwise matches are ranked by longest template, then highest
    similarity, then license name. A bare "all rights reserved" is used only if nothing else matches.

    ``origin`` is ``own`` or ``inherited``, and ``origin_path`` is the file containing the license text.
    All four result columns are null if neither applies. Paths are split on slashes, ignoring empty segments.
    A file without a path inherits nothing, and rows with the same path are evaluated independently.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    templates = templates or LicenseTemplates()
    normalized = files.selectExpr(
        corpus.DOC_ID, "CAST(path AS STRING) AS path", f"lower({corpus.TEXT}) AS text"
    )
    scanned = checkpoint(
        normalized.selectExpr(
            "monotonically_increasing_id() AS file",
            "doc_id",
            "path",
            f"{_candidate_passages(templates, min_cosine)} AS passages",
        )
    )
    path_parts = "filter(split(path, '/'), part -> part != '')"
    is_license_file = f"path RLIKE {literal(_LICENSE_FILE_PATTERN)}"
    fallback_match = (
        f"struct(2 AS tier, 0L AS brevity, 1D AS distance, '{UNRECOGNISED}' AS license)"
    )
    classified = checkpoint(
        scanned.join(
            _find_best_matches(scanned, templates, min_cosine), "file", "left"
        ).selectExpr(
            "doc_id",
            "path",
            f"{bind('parts', path_parts, 'slice(parts, 1, greatest(0, size(parts) - 1))')} AS directory",
            f"{is_license_file} AS is_license_file",
            f"coalesce(best, IF({is_license_file}, {fallback_match}, NULL)) AS own",
        )
    )
    return joins.lookup_join(
        classified, checkpoint(_resolve_inherited_licenses(classified)), ["directory"]
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(own, above.own).license AS license",
        "1 - coalesce(own, above.own).distance AS cosine",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' END AS origin",
        "IF(own IS NULL, above.path, path) AS origin_path",
    )


def _candidate_passages(templates: LicenseTemplates, min_cosine: float) -> str:
    """Build a SQL expression for the passages of ``text`` that survive pruning by two exact cosine bounds.

    Each passage is serialized as its sorted terms. An excerpt is suffixed with a colon and its start position.
    """
    is_key_term = (
        f"term IN ({', '.join(map(literal, templates.key_terms(min_cosine)))})"
    )
    is_known = f"term IN ({', '.join(map(literal, sorted(templates.idf)))})"
    # The cosine is bounded by the fraction of the passage's norm that lies in the template vocabulary.
    known_weight = (
        _MAX_WEIGHT_PER_OCCURRENCE
        * max(templates.idf.values()) ** 2
        * (1 - min_cosine**2)
    )
    unknown_weight = (templates.unknown_idf * min_cosine) ** 2
    is_mostly_known = bind(
        "unknown",
        f"filter(passage.terms, term -> NOT {is_known})",
        f"""{known_weight}D * (size(passage.terms) - size(unknown))
            >= {unknown_weight}D * size(array_distinct(unknown))""",
    )
    paragraphs = f"""transform(split(text, {literal(_PARAGRAPH_END_PATTERN)}), paragraph ->
                         transform(split(paragraph, {literal(_SENTENCE_END_PATTERN)}), sentence ->
                             regexp_extract_all(sentence, {literal(_TERM_PATTERN)}, 0)))"""
    segments = """transform(flatten(paragraphs) || transform(paragraphs, sentences -> flatten(sentences))
                             || IF(size(paragraphs) > 1, array(terms), array()),
                             own -> struct(own AS terms, CAST(NULL AS INT) AS start))"""
    candidates = f"IF(exists(terms, term -> {is_key_term}), {segments} || {_full_license_excerpts(templates)}, array())"
    passages = bind(
        "paragraphs",
        paragraphs,
        bind("terms", "flatten(flatten(paragraphs))", candidates),
    )
    filtered = f"filter({passages}, passage -> exists(passage.terms, term -> {is_key_term}) AND {is_mostly_known})"
    # Serialize first: array_distinct runs in linear time on strings, but not on structs.
    serialized = (
        "concat_ws(':', array_join(sort_array(passage.terms), ' '), passage.start)"
    )
    return f"array_distinct(transform({filtered}, passage -> {serialized}))"


def _full_license_excerpts(templates: LicenseTemplates) -> str:
    """Build a SQL expression for slices of ``terms`` with a full license's prefix and length, ignoring layout."""
    full_licenses = [
        terms
        for terms, is_whole in zip(templates.terms, templates.is_whole)
        if is_whole
    ]
    if not full_licenses:
        return "array()"
    first_terms = ", ".join(literal(terms[0]) for terms in full_licenses)
    starts = f"array_compact(transform(terms, (term, no) -> IF(term IN ({first_terms}), no + 1, NULL)))"
    excerpts = []
    for terms in full_licenses:
        prefix = terms[:_N_PREFIX_TERMS]
        matches_prefix = f"slice(terms, start, {len(prefix)}) = array({', '.join(map(literal, prefix))})"
        excerpt = f"struct(slice(terms, start, {len(terms)}) AS terms, start AS start)"
        excerpts.append(
            f"transform(filter(starts, start -> {matches_prefix}), start -> {excerpt})"
        )
    return bind("starts", starts, " || ".join(excerpts))


def _find_best_matches(
    scanned: DataFrame, templates: LicenseTemplates, min_cosine: float
) -> DataFrame:
    """Return ``file, best`` for each file that matches a template. Match structs sort from best to worst."""
    passages = (
        scanned.selectExpr(
            "file",
            "explode(transform(passages, passage -> split(passage, ':'))) AS parts",
        )
        .selectExpr("file", "parts[0] AS terms", "int(get(parts, 1)) AS start")
        .withColumn("passage", md5("terms"))
    )
    # The same header appears in many files, so deduplicate passages to score each only once.
    distinct_passages = passages.select("passage", "terms").distinct()
    nearest = checkpoint(
        _find_nearest_templates(distinct_passages, templates, min_cosine)
    )
    tier = f"IF(license = '{ALL_RIGHTS_RESERVED}', 1, 0) AS tier"
    match = f"struct({tier}, -n_terms AS brevity, distance, license)"
    position = "coalesce(IF(is_whole, start, NULL), double('inf'))"
    best_match = expr(f"min_by({match}, struct({position}, {match})) AS best")
    similar_pairs = ", ".join(
        literal(" ".join(pair)) for pair in SIMILAR_LICENSES.items()
    )
    return (
        joins.lookup_join(passages.drop("terms"), nearest, ["passage"], "inner")
        .groupBy("file")
        .agg(best_match, expr(f"min({match}) FILTER (WHERE NOT is_whole) AS notice"))
        .selectExpr(
            "file",
            f"IF(notice.license || ' ' || best.license IN ({similar_pairs}), notice, best) AS best",
        )
    )


def _find_nearest_templates(
    passages: DataFrame, templates: LicenseTemplates, min_cosine: float
) -> DataFrame:
    """Return ``passage, distance, license, n_terms, is_whole`` for each passage that reaches ``min_cosine``."""
    template_terms = templates.by_term(passages.sparkSession)
    # Repartition by passage before exploding, so the many terms of a full license need no further shuffle.
    partitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "passage"
    )
    terms = partitioned.selectExpr("passage", "explode(split(terms, ' ')) AS term")
    counts = terms.groupBy("passage", "term").count()
    tfidf = joins.lookup_join(
        counts, template_terms.select("term", "idf").coalesce(1).distinct(), ["term"]
    ).selectExpr(
        "passage",
        "term",
        f"(1 + ln(count)) * coalesce(idf, {templates.unknown_idf}D) AS own_weight",
    )
    norm = "sqrt(sum(own_weight * own_weight) OVER (PARTITION BY passage))"
    normalized = tfidf.selectExpr("passage", "term", f"own_weight / {norm} AS share")
    return (
        joins.lookup_join(normalized, template_terms, ["term"], "inner")
        .groupBy("passage", "template", "license", "n_terms", "is_whole")
        .agg(expr("round(sum(share * weight), 9) AS cosine"))
        .filter(f"cosine >= {min_cosine}D")
        .groupBy("passage")
        .agg(
            expr(
                "min(struct(1 - cosine AS distance, license, n_terms, is_whole)) AS closest"
            )
        )
        .select("passage", "closest.*")
    )


def _resolve_inherited_licenses(classified: DataFrame) -> DataFrame:
    """Return ``directory, above``: the match and path of the nearest license file in or above each directory."""
    declared_licenses = (
        classified.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(expr("min(struct(own, path)) AS declared"))
    )
    ancestor_paths = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = (
        classified.select("directory").filter("directory IS NOT NULL").distinct()
    )
    ancestors = directories.selectExpr("*", f"explode({ancestor_paths}) AS ancestor")
    return (
        joins.lookup_join(
            ancestors, checkpoint(declared_licenses), ["ancestor"], "inner"
        )
        .groupBy("directory")
        .agg(expr("max_by(declared, size(ancestor)) AS above"))
    )
