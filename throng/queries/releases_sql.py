"""DuckDB reference SQL for the release jobs."""

from throng.queries.office_sql import (
    CUT_GROUPS_CTES,
    MATCHED_CTES,
    QID_LIST,
    matched,
    build_query,
)
from throng.queries.searches_sql import CHOSEN_STEP_CTE, nodes_from_paths, steps, stop

ANONYMIZE_CENSUS_TABLE = build_query(
    MATCHED_CTES,
    steps(),
    CHOSEN_STEP_CTE,
    f"SELECT {QID_LIST}, income FROM step_rows JOIN chosen USING (part, step_no)",
)

ANONYMIZE_LAGGED_ROLLBACK = build_query(
    MATCHED_CTES,
    steps(is_candidate="true"),
    f"chosen AS (SELECT {stop(rollback=2)} AS step_no FROM step_figures)",
    f"SELECT {QID_LIST}, row_count, step_no AS cut_step FROM step_groups JOIN chosen USING (step_no)",
)

_SAVED_CUT_OR_ROOTS = """
    CASE WHEN (SELECT min(row_count) FROM cut_groups WHERE cut_name = 'coarse') >= 100
         THEN list_contains((SELECT chosen FROM cuts WHERE cut_name = 'coarse'), [attribute, node])
         ELSE depth = 0 END"""

ANONYMIZE_RESUME_FROM_CUT = build_query(
    CUT_GROUPS_CTES,
    steps(is_start=_SAVED_CUT_OR_ROOTS),
    CHOSEN_STEP_CTE,
    f"SELECT {QID_LIST}, row_count, step_no AS new_splits FROM step_groups JOIN chosen USING (part, step_no)",
)

ANONYMIZE_PER_QUARTER = build_query(
    MATCHED_CTES,
    steps(part="date_trunc('quarter', surveyed_at)::DATE"),
    CHOSEN_STEP_CTE,
    f"""SELECT part AS quarter_start, {QID_LIST}, row_count, step_no AS splits
    FROM step_groups JOIN chosen USING (part, step_no)""",
)

_ORDER_QIDS = ("nation", "segment", "priority", "status")

_ORDER_PATHS = """
    SELECT 'nation' AS attribute, ['Any', r_name, n_name] AS path FROM nation JOIN region ON n_regionkey = r_regionkey
    UNION ALL SELECT 'segment', ['Any', 'Home', unnest(['FURNITURE', 'HOUSEHOLD'])]
    UNION ALL SELECT 'segment', ['Any', 'Industry', unnest(['AUTOMOBILE', 'BUILDING', 'MACHINERY'])]
    UNION ALL SELECT 'priority', ['Any', 'Expedited', unnest(['1-URGENT', '2-HIGH'])]
    UNION ALL SELECT 'priority', ['Any', 'Routine', unnest(['3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'])]
    UNION ALL SELECT 'status', ['Any', 'Active', unnest(['O', 'P'])]
    UNION ALL SELECT 'status', ['Any', 'F']"""

ANONYMIZE_ORDERS = build_query(
    f"""nodes AS ({nodes_from_paths(_ORDER_PATHS)}),
    microdata AS (
        SELECT n_name AS nation, c_mktsegment AS segment, o_orderpriority AS priority, o_orderstatus AS status,
               CASE WHEN NOT isnan(o_totalprice) THEN if(o_totalprice > 250000, 'high', 'low') END AS income
        FROM orders
        JOIN customer ON o_custkey = c_custkey
        JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey)""",
    matched("microdata", _ORDER_QIDS),
    steps(_ORDER_QIDS),
    CHOSEN_STEP_CTE,
    """SELECT nation, segment, priority, status, income AS value_band, count(*) AS order_count
    FROM step_rows JOIN chosen USING (part, step_no) GROUP BY ALL""",
)

RELEASE_WITHOUT_SMALL_GROUPS = build_query(
    CUT_GROUPS_CTES,
    f"""SELECT {QID_LIST}, income FROM cut_rows JOIN cut_groups USING (cut_name, {QID_LIST})
    WHERE cut_name = 'standard' AND row_count >= 100""",
)
