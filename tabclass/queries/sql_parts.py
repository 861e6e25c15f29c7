"""DuckDB SQL fragments, mostly CTEs, shared by the ``*_SQL`` statements."""

from __future__ import annotations

from collections.abc import Sequence

from tabclass.campaign import CATEGORICAL, ROLES
from tabclass.schema import Field

NUMERIC = ROLES.numeric

ALL_NUMERIC_FINITE = (
    "(" + " AND ".join(f"isfinite({name}::DOUBLE) IS TRUE" for name in NUMERIC) + ")"
)

COMPLETE_ROWS_CTE = f"""complete AS (
    SELECT * FROM contacts
    WHERE {ALL_NUMERIC_FINITE} AND {" AND ".join(f"{name} IS NOT NULL" for name in (*CATEGORICAL, "y"))})"""

TRAIN_TEST_SPLIT_CTE = f"""{COMPLETE_ROWS_CTE}, split AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || row_id), row_id)
              <= (count(*) OVER () + 4) // 5 AS is_test
    FROM complete)"""

DISTINCT_REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM prospects)"

LATEST_REQUESTS_CTE = """latest AS (
    SELECT * FROM prospects WHERE prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY sent_at DESC NULLS LAST, request_id DESC) = 1)"""

LABELLED_REQUESTS_CTE = """current_outcomes AS (
    SELECT * FROM outcomes
    WHERE prospect_id IS NOT NULL AND y IS NOT NULL AND decided_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY decided_at DESC, outcome_id DESC) = 1
), labelled AS (
    SELECT p.* EXCLUDE (y), o.outcome_id, o.y
    FROM prospects p
    JOIN current_outcomes o ON p.prospect_id = o.prospect_id AND p.sent_at <= o.decided_at
    QUALIFY row_number() OVER (
        PARTITION BY p.prospect_id ORDER BY sent_at DESC, request_id DESC) = 1)"""

VALID_LABEL_PAIRS_CTE = """judged AS (
    SELECT DISTINCT * FROM label_pairs WHERE actual IS NOT NULL AND guess IS NOT NULL)"""

BIGINT_PATTERN = r" *[+-]?[0-9]{1,18}(\.0)? *"
DOUBLE_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'

CSV_FIELDS_CTE = f"""lines AS (
    SELECT DISTINCT file_id, line_no,
           IF(line_no = 0 AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
    FROM csv_lines
), fields AS (
    SELECT *, IF(regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
                 [IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                  FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)], NULL) AS cells
    FROM lines WHERE line != ''
), headers AS (
    SELECT file_id, cells AS names FROM fields WHERE line_no = 0 AND cells IS NOT NULL)"""


def unpivot_categorical(source: str, columns: Sequence[str] = CATEGORICAL) -> str:
    """Build a subquery that unpivots ``columns`` of ``source`` into ``column_name`` and ``category``."""
    selects = (
        f"SELECT *, {index} AS column_no, '{name}' AS column_name, {name} AS category FROM {source}"
        for index, name in enumerate(columns)
    )
    return "(" + " UNION ALL ".join(selects) + ")"


def unpivot_numeric(source: str) -> str:
    """Build a subquery that unpivots the numeric features of ``source`` into ``slot, feature, value``."""
    selects = (
        f"SELECT *, {slot}::BIGINT AS slot, '{name}' AS feature, {name}::DOUBLE AS value FROM {source}"
        for slot, name in enumerate(NUMERIC)
    )
    return "(" + " UNION ALL ".join(selects) + ")"


VOCABULARY_CTE = f"""vocabulary AS (
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS category_index,
           row_number() OVER (ORDER BY column_no, category) + {len(NUMERIC) - 1} AS slot,
           count(*) AS n
    FROM {unpivot_categorical("complete")} GROUP BY column_no, column_name, category)"""


def split_value_expr(row_alias: str, node_alias: str) -> str:
    numeric_cases = (
        f"WHEN '{name}' THEN {row_alias}.{name}::DOUBLE" for name in NUMERIC
    )
    one_hot_cases = (
        f"WHEN '{name}' THEN IF({row_alias}.{name} = {node_alias}.category, 1, 0)"
        for name in CATEGORICAL
    )
    return f"CASE {node_alias}.feature {' '.join([*numeric_cases, *one_hot_cases])} END"


def build_routing_ctes(source: str, key: str, all_trees: bool = False) -> str:
    """Build the tree traversal CTEs: ``walk`` lists each row's visited nodes; ``routed`` adds its final node."""
    latest_model_id = "(SELECT max(model_id) FROM saved_trees WHERE node_path = 'T')"
    return f"""walk AS (
    SELECT {key}, model_id, node_path
    FROM (SELECT {key}, 'T' AS node_path FROM {source} WHERE {ALL_NUMERIC_FINITE})
    JOIN saved_trees USING (node_path)
    WHERE {"true" if all_trees else f"model_id = {latest_model_id}"}
    UNION ALL
    SELECT w.{key}, w.model_id, child.node_path
    FROM walk w
    JOIN {source} r ON r.{key} = w.{key}
    JOIN saved_trees t ON t.model_id = w.model_id AND t.node_path = w.node_path
    JOIN saved_trees child ON child.model_id = t.model_id AND child.node_path[:-2] = t.node_path
    WHERE ({split_value_expr("r", "t")} <= t.threshold) = (child.node_path[-1] = 'L')
), routed AS (
    SELECT r.*, model_id, node_path, node_class, yes_share
    FROM {source} r
    LEFT JOIN (SELECT {key}, model_id, max(node_path) AS node_path FROM walk GROUP BY ALL) USING ({key})
    LEFT JOIN saved_trees USING (model_id, node_path))"""


def number(text_expr: str, data_type: str) -> str:
    """Build an expression that parses a string as the numeric ``data_type``, or is null if invalid."""
    if data_type == "bigint":
        cast_expr = f"TRY_CAST(split_part(trim({text_expr}), '.', 1) AS BIGINT)"
        return (
            f"IF(regexp_full_match({text_expr}, '{BIGINT_PATTERN}'), {cast_expr}, NULL)"
        )
    cast_expr = f"TRY_CAST(trim({text_expr}) AS DOUBLE)"
    return f"IF(regexp_full_match({text_expr}, '{DOUBLE_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def has_invalid_number(fields: Sequence[Field]) -> str:
    """Build a predicate that is true if any numeric field's string column is non-null but unparseable."""
    checks = (
        f"({field.name} IS NOT NULL AND {number(field.name, field.data_type)} IS NULL)"
        for field in fields
        if field.is_number
    )
    return "(" + " OR ".join(checks) + ")"


def cast_columns(fields: Sequence[Field], condition: str = "true") -> str:
    """Build a select list casting each field's string column to its type; null unless ``condition`` holds."""
    return ", ".join(
        f"IF({condition}, {number(f.name, f.data_type) if f.is_number else f.name}, NULL) AS {f.name}"
        for f in fields
    )
