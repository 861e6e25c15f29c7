"""Distinguish random strings from ordinary identifiers with two character-level Markov models in Spark SQL."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabclass.functions.sql_text import literal, string_array
from tabclass.llm import corpus
from tabclass.llm.spans import bind

# Characters used in keys and identifiers. State 0 represents the start of a string or any other character.
ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/_-"
_STATES = range(len(ALPHABET) + 1)
_STATE = f"instr({literal(ALPHABET)}, letter)"
# Interpolation weight of the unigram distribution in each transition probability.
_SMOOTHING = 0.05

# Encodings of generated keys: hexadecimal, base32, base36, base62, and standard or URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "_-",
)
# Words common in source code, so the model learns identifiers even when the corpus is only prose.
_CODE_WORDS = """
    abstract access account action adapter address application argument array async attribute authentication
    backup batch binary block buffer builder button cache callback channel check child class client column
    command component config connection container content context controller count create current custom
    database debug default delete description dialog directory display document download element encoding
    engine entry environment error event exception execute export factory field file filter format framework
    function generate get global group handler header helper identifier image import index information input
    instance interface item json key label layout length library listener load local logger manager mapping
    maximum memory message method model module name network number object option output package page parameter
    parser path payment policy position process product project property provider public query queue reader
    register remove render repository request resource response result schema search security server service
    session set settings size source state static status storage stream string system table task template test
    thread timeout transaction type update user validate value version view widget window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Likelihood ratios of each character transition in random versus ordinary strings.

    ``log_ratios`` holds the log-likelihood ratios, scaled by 100, in row-major order.
    """

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit both models on all rows of ``sample, is_secret``, ignoring rows with nulls.

        Only transition counts are collected to the driver, so the result size is bounded by the alphabet.
        A class with no samples gets a uniform distribution.
        """
        states = f"transform(split(sample, ''), letter -> {_STATE})"
        bigram = "struct(coalesce(get(states, no - 1), 0) AS before, state AS after)"
        bigrams = bind("states", states, f"transform(states, (state, no) -> {bigram})")
        transitions = (
            samples.filter("sample != '' AND is_secret IS NOT NULL")
            .selectExpr("boolean(is_secret) AS is_secret", f"inline_outer({bigrams})")
            .groupBy("is_secret", "before", "after")
            .count()
        )
        counts = {True: Counter(), False: Counter()}
        for is_secret, from_state, to_state, n in transitions.collect():
            counts[is_secret][from_state, to_state] = n
        prob_pairs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(100 * math.log(p_random / p_ordinary))
                for p_random, p_ordinary in prob_pairs
            )
        )

    def log_likelihood_ratio(self, token: str) -> str:
        """Build a SQL expression for the natural log-likelihood ratio of ``token`` being random versus ordinary."""
        # A single string literal parses much faster than thousands of numeric literals.
        lookup_table = (
            f"CAST(split('{' '.join(map(str, self.log_ratios))}', ' ') AS ARRAY<INT>)"
        )
        total = f"sofar.total + log_ratios[sofar.before * {len(_STATES)} + state]"
        step = bind("state", _STATE, f"struct(state AS before, {total} AS total)")
        score = f"""aggregate(split({token}, ''), struct(0 AS before, 0L AS total),
                             (sofar, letter) -> {step}, sofar -> sofar.total / 100)"""
        return bind("log_ratios", lookup_table, score)


def _transition_probabilities(counts: Counter) -> list[float]:
    from_counts = Counter()
    to_counts = Counter(_STATES)
    for (from_state, to_state), n in counts.items():
        from_counts[from_state] += n
        to_counts[to_state] += n
    unigram_probs = [to_counts[to_state] / to_counts.total() for to_state in _STATES]
    return [
        (1 - _SMOOTHING)
        * (counts[from_state, to_state] + unigram_probs[to_state])
        / (from_counts[from_state] + 1)
        + _SMOOTHING * unigram_probs[to_state]
        for from_state in _STATES
        for to_state in _STATES
    ]


def build_labelled_samples(
    docs: DataFrame, n_documents: int = 200, n_generated: int = 20_000
) -> DataFrame:
    """Build synthetic ``sample, is_secret`` training data for a corpus with no hand-labelled samples.

    Positives are ``n_generated`` random keys that mimic a key generator's output. Negatives are words
    joined in common identifier styles: ``n_generated`` from source code vocabulary, and the rest from
    the words of about ``n_documents`` documents sampled by hash.
    """
    spark = docs.sparkSession
    sample_modulus = max(1, -(-docs.count() // n_documents))
    word_pattern = literal(r"(?<![A-Za-z0-9])[A-Za-z][a-z]{0,29}+(?![A-Za-z0-9])")
    word_triples = (
        "transform(sequence(1, size(words) + 1, 3), first -> slice(words, first, 3))"
    )
    corpus_words = (
        corpus.select_keyed_texts(docs)
        .filter(f"pmod(xxhash64(doc), {sample_modulus}) = 0")
        .selectExpr(f"regexp_extract_all(text, {word_pattern}, 0) AS words")
        .selectExpr(f"explode({word_triples}) AS words")
    )
    random_word = f"{string_array(_CODE_WORDS)}[int(pmod(xxhash64(id, place), {len(_CODE_WORDS)}))]"
    code_words = spark.range(n_generated).selectExpr(
        f"transform(sequence(1, 3), place -> {random_word})"
    )
    negatives = corpus_words.union(code_words).selectExpr(
        f"{_synthetic_identifier()} AS sample", "false AS is_secret"
    )
    return negatives.union(
        generate_random_keys(spark, n_generated).selectExpr("sample", "true")
    )


def generate_random_keys(spark: SparkSession, n_keys: int, seed: int = 0) -> DataFrame:
    """Generate a ``sample`` column of reproducible 24-character random strings in common key encodings."""
    alphabet = f"{string_array(_KEY_ALPHABETS)}[int(id % {len(_KEY_ALPHABETS)})]"
    random_char = f"substr(alphabet, int(pmod(xxhash64({seed}, id, place), length(alphabet))) + 1, 1)"
    key = bind(
        "alphabet",
        alphabet,
        f"array_join(transform(sequence(1, 24), place -> {random_char}), '')",
    )
    return spark.range(n_keys).selectExpr(f"{key} AS sample")


def _synthetic_identifier() -> str:
    """Build a SQL expression that joins ``words`` into an identifier or path.

    The hash of the words selects the naming style and whether a numeric suffix is appended.
    """
    pascal_case = "replace(initcap(array_join(words, ' ')), ' ')"
    styles = (
        "lower(array_join(words, ''))",
        "upper(array_join(words, ''))",
        "lower(array_join(words, '_'))",
        "upper(array_join(words, '_'))",
        "lower(array_join(words, '-'))",
        "array_join(words, '/')",
        pascal_case,
        f"lower(left({pascal_case}, 1)) || substr({pascal_case}, 2)",
    )
    numeric_suffix = "elt(pmod(hash(words, 1), 4) + 1, '', '_', '-', '/') || pmod(hash(words, 2), 2100)"
    suffix = f"IF(pmod(hash(words, 3), 8) = 0, {numeric_suffix}, '')"
    return f"elt(pmod(hash(words), {len(styles)}) + 1, {', '.join(styles)}) || {suffix}"
