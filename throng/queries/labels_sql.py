"""DuckDB reference SQL for the row-level queries."""

from throng.queries.office_sql import (
    CUT_LABELS_CTES,
    NODES_CTES,
    QID_LIST,
    expand_template,
    build_query,
    trim,
)

_MATCH_CONDITION = f"attribute = '#' AND depth > 0 AND node = {trim('census.#')}"

_STANDARD_LABEL = f"""(
    SELECT label FROM nodes JOIN cut_labels USING (attribute, node) WHERE cut_name = 'standard' AND {_MATCH_CONDITION})"""

GENERALIZE_BY_CUT = build_query(
    NODES_CTES,
    CUT_LABELS_CTES,
    f"SELECT record_id, {QID_LIST}, income, {expand_template(f'{_STANDARD_LABEL} AS #_generalized')} FROM census",
)

_LEVEL_TWO_LABEL = (
    f"(SELECT coalesce(path[3], path[1]) FROM nodes WHERE {_MATCH_CONDITION})"
)

GENERALIZE_BY_LEVEL = build_query(
    NODES_CTES,
    f"SELECT record_id, {expand_template(f'{_LEVEL_TWO_LABEL} AS #_generalized')} FROM census",
)

SUBTREE_LOOKUP = build_query(
    NODES_CTES,
    """branch AS (
        SELECT node, path[list_position(path, 'Employed'):] AS path
        FROM nodes WHERE attribute = 'workclass' AND list_contains(path, 'Employed') AND node != 'Employed')""",
    f"""SELECT record_id, workclass, path[1] AS level_0, coalesce(path[2], path[1]) AS level_1,
           coalesce(path[3], path[1]) AS level_2
    FROM census LEFT JOIN branch ON node = {trim("workclass")}""",
)

SUPPRESS_INCOMPLETE = build_query(
    NODES_CTES,
    f"""SELECT record_id, {QID_LIST}, income FROM census
    WHERE income IS NOT NULL AND {expand_template(f"EXISTS (FROM nodes WHERE {_MATCH_CONDITION})", separator=" AND ")}""",
)
