"""Format-preserving pseudonymization of PII (personal numbers, dates and addresses), using only Spark SQL.

Each value is validated, then encoded as a mixed-radix vector of symbols, such that every possible
vector decodes to a valid value. A keyed Feistel network permutes the vectors (Bellare et al., 2009).
Equal values therefore get the same pseudonym across documents, distinct values get distinct pseudonyms,
and the mapping is reversible with the key. No lookup table or shuffle is required.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabclass.functions.sql_text import literal, string_array
from tabclass.llm import corpus, spans
from tabclass.llm.spans import bind

FEISTEL_ROUNDS = 10
# The derived key appears in query plans. Set spark.sql.redaction.string.regex to this pattern to redact it.
KEY_PATTERN = "pseudonym-key:[0-9a-f]+"


@dataclass(frozen=True)
class PiiFormat:
    """One format of a PII kind, defined by SQL expressions over the matched ``value`` and its ``digits``.

    ``written`` decodes the permuted symbols, bound as ``moved``, back into text.
    """

    kind: str
    pattern: str
    is_valid: str
    symbols: str
    radixes: str
    written: str


def _replace_digits(new_digits: str) -> str:
    """Build a SQL expression that replaces the digits of ``value``, leaving all other characters in place."""
    separators = "split(value, '[0-9]')"
    digits = f"split({new_digits}, '')"
    return f"array_join(zip_with({separators}, {digits}, (gap, digit) -> concat_ws('', gap, digit)), '')"


def _split_to_ints(text: str, separator: str = "") -> str:
    return f"CAST(split({text}, '{separator}') AS ARRAY<INT>)"


def _luhn_checksum(digits: str) -> str:
    """Build a SQL expression for the Luhn checksum of ``digits``, which is 0 for a valid number."""
    terms = f"transform(reverse({_split_to_ints(digits)}), (d, no) -> IF(no % 2 = 0, d, 2 * d - IF(d > 4, 9, 0)))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _make_date_format(pattern: str, to_iso: str, from_iso: str) -> PiiFormat:
    """Create a format for dates from 1900 to 2099, a range of exactly 17 * 4297 days."""
    parts_pattern = "'([0-9]+).([0-9]+).([0-9]+)'"
    day_offset = f"datediff(try_cast(regexp_replace(value, {parts_pattern}, '{to_iso}') AS DATE), DATE '1900-01-01')"
    permuted_date = "string(date_add(DATE '1900-01-01', 4297 * moved[0] + moved[1]))"
    return PiiFormat(
        "date",
        pattern,
        is_valid=f"{day_offset} BETWEEN 0 AND 17 * 4297 - 1",
        symbols=f"array(int({day_offset} DIV 4297), {day_offset} % 4297)",
        radixes="array(17, 4297)",
        written=f"regexp_replace({permuted_date}, {parts_pattern}, '{from_iso}')",
    )


# Octets keep their digit count. These give the minimum value and range size for one, two or three digits.
_OCTET_MINIMUMS = (
    "transform(split(value, '[.]'), octet -> array(0, 10, 100)[length(octet) - 1])"
)
_OCTET_RANGE_SIZES = (
    "transform(split(value, '[.]'), octet -> array(10, 90, 156)[length(octet) - 1])"
)

# Each character of an email address is permuted within its alphabet. Any other character maps to itself.
_ALPHABETS = string_array(
    [string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"]
)
_LETTER_ALPHABET = f"nvl(get(filter({_ALPHABETS}, letters -> contains(letters, lower(letter))), 0), lower(letter))"
_EMAIL_CHARS = "split(regexp_replace(value, '[.][^.]+$', ''), '')"
_PERMUTED_LETTER = bind(
    "new",
    f"substr({_LETTER_ALPHABET}, place + 1, 1)",
    "IF(letter = lower(letter), new, upper(new))",
)

_AREA = "int(left(digits, 3))"
_GROUP = "int(substr(digits, 4, 2))"
_SERIAL = "int(right(digits, 4))"

_EMAIL_FORMAT = PiiFormat(
    "email",
    r"(?<![\wÀ-ÿ.%+-])[\wÀ-ÿ.%+-]++@(?:[\wÀ-ÿ-]{1,63}\.){1,10}[A-Za-z]{2,24}",
    is_valid="length(value) <= 254",
    symbols=f"transform({_EMAIL_CHARS}, letter -> instr({_LETTER_ALPHABET}, lower(letter)) - 1)",
    radixes=f"transform({_EMAIL_CHARS}, letter -> length({_LETTER_ALPHABET}))",
    written=f"""array_join(zip_with({_EMAIL_CHARS}, moved, (letter, place) -> {_PERMUTED_LETTER}), '')
                || '.' || substring_index(value, '.', -1)""",
)
_NUMERIC_FORMATS = (
    # The first digit identifies the card network and is preserved. The last is the recomputed Luhn check digit.
    PiiFormat(
        "card",
        r"[1-9](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
        is_valid=f"{_luhn_checksum('digits')} = 0",
        symbols=_split_to_ints("substr(digits, 2, length(digits) - 2)"),
        radixes="array_repeat(10, length(digits) - 2)",
        written=bind(
            "body",
            "left(digits, 1) || array_join(moved, '')",
            _replace_digits(
                f"body || string((10 - {_luhn_checksum("body || '0'")}) % 10)"
            ),
        ),
    ),
    # A North American number gets the same pseudonym with or without its country code.
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
        is_valid="true",
        symbols=_split_to_ints("substr(digits, IF(startswith(value, '+'), 2, 1))"),
        radixes="array_repeat(10, length(digits) - IF(startswith(value, '+'), 1, 0))",
        written=_replace_digits(
            "left(digits, length(digits) - size(moved)) || array_join(moved, '')"
        ),
    ),
    # A valid SSN has no all-zero field, and its area number is neither 666 nor above 899.
    PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        is_valid=f"{_AREA} BETWEEN 1 AND 899 AND {_AREA} != 666 AND {_GROUP} > 0 AND {_SERIAL} > 0",
        symbols=f"array({_AREA} - IF({_AREA} > 666, 2, 1), {_GROUP} - 1, {_SERIAL} - 1)",
        radixes="array(898, 99, 9999)",
        written="printf('%03d-%02d-%04d', moved[0] + IF(moved[0] < 665, 1, 2), moved[1] + 1, moved[2] + 1)",
    ),
    PiiFormat(
        "ipv4",
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        is_valid=f"array_max({_split_to_ints('value', '[.]')}) <= 255",
        symbols=f"zip_with({_split_to_ints('value', '[.]')}, {_OCTET_MINIMUMS}, (octet, least) -> octet - least)",
        radixes=_OCTET_RANGE_SIZES,
        written=f"array_join(zip_with(moved, {_OCTET_MINIMUMS}, (place, least) -> least + place), '.')",
    ),
    _make_date_format(r"\d{4}-\d{2}-\d{2}", "$1-$2-$3", "$1-$2-$3"),
    _make_date_format(r"\d{2}\.\d{2}\.\d{4}", "$3-$2-$1", "$3.$2.$1"),
    _make_date_format(r"\d{2}/\d{2}/\d{4}", "$3-$1-$2", "$2/$3/$1"),
)
FORMATS = (_EMAIL_FORMAT, *_NUMERIC_FORMATS)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# A numeric match must not be part of a word or a longer dotted number. A date may be followed by a time.
_NUMERIC_PATTERN = "|".join(fmt.pattern for fmt in _NUMERIC_FORMATS)
_PII_PATTERN = rf"{_EMAIL_FORMAT.pattern}|(?=[\d+(])(?<![^\W_])(?<!\d\.)(?:{_NUMERIC_PATTERN})(?:(?=T\d)|(?![^\W_]|\.\d))"


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace each valid value of ``kinds`` and return ``doc_id, text, n_replaced, spans`` for every row.

    A pseudonym preserves the original's length, separators and case, and is itself valid. ``spans`` lists
    each replacement's ``kind, start, end``, which apply to both the input and output text. Matches that fail
    validation, such as a wrong check digit or 30 February, are left unchanged. Null text stays null.
    """
    return _replace_pii(docs, key, kinds, direction=1)


def depseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and kinds."""
    return _replace_pii(docs, key, kinds, direction=-1)


def _replace_pii(
    docs: DataFrame, key: str, kinds: Collection[str], direction: int
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"kinds must be some of {KINDS}, not {kinds}")
    derived_key = literal(f"pseudonym-key:{hashlib.sha256(key.encode()).hexdigest()}")
    cases = " ".join(
        f"""WHEN value RLIKE {literal(f"^(?:{fmt.pattern})$")} AND {fmt.is_valid}
            THEN struct('{fmt.kind}' AS kind, found.start AS start, found.end AS end,
                        {bind("moved", _feistel_permute(fmt, derived_key, direction), fmt.written)} AS pseudonym)"""
        for fmt in FORMATS
        if fmt.kind in kinds
    )
    replacement = bind(
        "digits", "regexp_replace(value, '[^0-9]', '')", f"CASE {cases} END"
    )
    # Every format contains a digit or "@", so prefilter on those, which is much cheaper than the full regex.
    candidates = f"IF(text RLIKE '[0-9@]', {spans.find_match_spans('text', _PII_PATTERN)}, array())"
    valid_spans = f"array_compact(transform({candidates}, found -> {bind('value', 'found.value', replacement)}))"
    return (
        docs.selectExpr(corpus.DOC_ID, "CAST(text AS STRING) AS text")
        .selectExpr("*", f"{valid_spans} AS valid")
        .selectExpr(
            "doc_id",
            f"{spans.replace_spans('text', 'valid', 'span.pseudonym')} AS text",
            "bigint(size(valid)) AS n_replaced",
            "transform(valid, span -> (span.kind AS kind, span.start AS start, span.end AS end)) AS spans",
        )
    )


def _feistel_permute(fmt: PiiFormat, derived_key: str, direction: int) -> str:
    """Build a SQL expression for an alternating Feistel network over the even- and odd-indexed symbols.

    Each round adds a keyed hash of one half to every symbol of the other, modulo the symbol's radix.
    Running the rounds in reverse order and subtracting gives the inverse.
    """
    rounds = ", ".join(map(str, range(FEISTEL_ROUNDS)[::direction]))
    source_half = (
        "array_join(filter(state, (symbol, place) -> place % 2 != step % 2), ',')"
    )
    seed = f"sha2(concat_ws('|', {derived_key}, '{fmt.kind}', array_join(radixes, ','), step, {source_half}), 256)"
    round_hash = "bigint(conv(left(sha2(seed || string(place), 256), 15), 16, 10))"
    shifted = f"int(pmod(symbol + {direction} * {round_hash}, radixes[place]))"
    next_state = f"transform(state, (symbol, place) -> IF(place % 2 = step % 2, {shifted}, symbol))"
    network = f"aggregate(array({rounds}), {fmt.symbols}, (state, step) -> {bind('seed', seed, next_state)})"
    return bind("radixes", fmt.radixes, network)
