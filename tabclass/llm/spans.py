"""SQL expression builders that find and replace text spans in time linear in the text length."""

from __future__ import annotations

from tabclass.functions.sql_text import literal

# Appending to an array copies it, so cumulative sums are computed in blocks of this size.
_BLOCK_SIZE = 256


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def cumulative_sums(numbers: str) -> str:
    """Compute the inclusive prefix sums of an array."""
    block_sums = f"""transform(sequence(0, size(_numbers), {_BLOCK_SIZE}),
                           _first -> {_prefix_sums_from_zero(f"slice(_numbers, _first + 1, {_BLOCK_SIZE})")})"""
    block_offsets = _prefix_sums_from_zero(
        "transform(_blocks, _block -> element_at(_block, -1))"
    )
    global_sums = f"""flatten(transform(_blocks, (_block, _no) ->
                      transform(slice(_block, 2, {_BLOCK_SIZE}), _sum -> _before[_no] + _sum)))"""
    return bind(
        "_blocks",
        bind("_numbers", numbers, block_sums),
        bind("_before", block_offsets, global_sums),
    )


def _prefix_sums_from_zero(numbers: str) -> str:
    return f"aggregate({numbers}, array(0), (_sums, _n) -> array_append(_sums, element_at(_sums, -1) + _n))"


def find_match_spans(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches as ``start, end, value``. Matches must never be empty."""
    gaps = f"IF(size(_found) > 0, slice(split({text}, {literal(pattern)}), 1, size(_found)), array())"
    ends = cumulative_sums(
        f"zip_with({gaps}, _found, (_gap, _match) -> length(_gap) + length(_match))"
    )
    spans = f"""zip_with(_found, {ends}, (_match, _end) ->
                    struct(_end - length(_match) AS start, _end AS end, _match AS value))"""
    return bind("_found", f"regexp_extract_all({text}, {literal(pattern)}, 0)", spans)


def merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent ``start, end`` spans into a sorted array of disjoint spans."""
    # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    merged_starts = (
        "filter(_starts, (_start, _no) -> _no = 0 OR _ends[_no - 1] < _start)"
    )
    merged_ends = (
        "filter(_ends, (_end, _no) -> coalesce(_end < get(_starts, _no + 1), true))"
    )
    merged_spans = f"zip_with({merged_starts}, {merged_ends}, (_start, _end) -> struct(_start AS start, _end AS end))"
    return bind(
        "_starts",
        f"sort_array({spans}.start)",
        bind("_ends", f"sort_array({spans}.end)", merged_spans),
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each span in ``text``. Spans must be sorted and disjoint; ``replacement`` may reference ``span``."""
    preceding_text = _utf32_substring(
        "coalesce(get(_spans, _no - 1).end, 0)", "span.start"
    )
    trailing_text = _utf32_substring("element_at(_spans, -1).end", f"length({text})")
    concatenated = f"array_join(transform(_spans, (span, _no) -> {preceding_text} || {replacement}), '') || {trailing_text}"
    # Taking a UTF-8 substring scans from the start of the string, whereas UTF-32 allows constant-time indexing.
    replaced_text = bind("_wide", f"encode({text}, 'UTF-32')", concatenated)
    return bind("_spans", spans, f"IF(size(_spans) > 0, {replaced_text}, {text})")


def _utf32_substring(start: str, end: str) -> str:
    # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    return f"decode(X'0000FEFF' || substring(_wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"
