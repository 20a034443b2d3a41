"""DuckDB reference SQL for the exact risk audits."""

from throng.datasets.census import QIDS
from throng.queries.office import REGISTER_QIDS
from throng.queries.office_sql import (
    IS_APPROVED_CUT,
    CUT_GROUPS_CTES,
    MATCHED_CTES,
    QID_LIST,
    expand_template,
    labelled,
    build_query,
    trim,
)

EQUIVALENCE_CLASSES = build_query(
    CUT_GROUPS_CTES,
    f"SELECT {QID_LIST}, row_count FROM cut_groups WHERE cut_name = 'standard'",
)

MEASURE_K_BY_CUT = build_query(
    CUT_GROUPS_CTES,
    """SELECT cut_name, min(row_count) AS k, count(row_count) AS group_count,
           count(*) FILTER (WHERE row_count < 100) AS small_groups,
           sum(if(row_count < 100, row_count, 0))::BIGINT AS rows_at_risk,
           count(row_count) / sum(row_count) AS mean_risk
    FROM cuts LEFT JOIN cut_groups USING (cut_name) GROUP BY cut_name""",
)

SPLIT_K_IMPACT = build_query(
    CUT_GROUPS_CTES,
    """trials AS (
        SELECT DISTINCT [attribute, node] AS trial
        FROM cut_nodes JOIN nodes USING (attribute, node) WHERE cut_name = 'coarse' AND NOT is_leaf),
    trial_labels AS (
        SELECT trial, attribute, node,
               if(trial = [attribute, label], coalesce(path[list_position(path, label) + 1], node), label) AS label
        FROM trials, (FROM cut_labels JOIN nodes USING (attribute, node) WHERE cut_name = 'coarse'))""",
    labelled("trial_rows", "FROM trials, complete", "trial_labels", ["trial"]),
    f"""SELECT trial[1] AS attribute, trial[2] AS node,
           (SELECT min(row_count) FROM cut_groups WHERE cut_name = 'coarse') AS k_before,
           min(n) AS k_after, count(n) AS group_count, sum(if(n < 100, n, 0))::BIGINT AS rows_at_risk,
           rows_at_risk = 0 AS is_safe
    FROM trials LEFT JOIN (SELECT trial, count(*) AS n FROM trial_rows GROUP BY trial, {QID_LIST}) USING (trial)
    GROUP BY trial""",
)

COMBINED_RELEASE_RISK = build_query(
    CUT_GROUPS_CTES,
    f"""names AS (SELECT cut_name FROM cuts WHERE {IS_APPROVED_CUT}),
    members AS (
        SELECT cut_name, record_id, [{QID_LIST}] AS labels, row_count, count(*) AS copies
        FROM cut_rows JOIN cut_groups USING (cut_name, {QID_LIST}) WHERE {IS_APPROVED_CUT} GROUP BY ALL),
    joint AS (
        SELECT a.cut_name AS cut_a, b.cut_name AS cut_b, a.row_count AS size_a, b.row_count AS size_b,
               sum(a.copies)::BIGINT AS n
        FROM members a JOIN members b USING (record_id)
        GROUP BY cut_a, cut_b, size_a, size_b, a.labels, b.labels)""",
    """SELECT cut_a, cut_b, min(size_a) AS k_a, min(size_b) AS k_b, min(n) AS joint_k, count(n) AS joint_groups,
           sum(if(n < 100 AND size_a >= 100 AND size_b >= 100, n, 0))::BIGINT AS newly_exposed_rows
    FROM (FROM names a(cut_a) JOIN names b(cut_b) ON cut_a < cut_b) LEFT JOIN joint USING (cut_a, cut_b)
    GROUP BY ALL""",
)

AT_RISK_RECORDS = build_query(
    CUT_GROUPS_CTES,
    f"""SELECT DISTINCT record_id, row_count AS group_size, records AS group_records, 1 / records AS risk
    FROM cut_rows JOIN cut_groups USING (cut_name, {QID_LIST}) WHERE cut_name = 'fine' AND row_count < 100""",
)

GROUP_INCOME_DISCLOSURE = build_query(
    CUT_GROUPS_CTES,
    f"""classes AS (SELECT income, count(*) / (SELECT count(*) FROM complete) AS overall FROM complete GROUP BY income),
    shares AS (
        SELECT {QID_LIST}, row_count, overall, n / row_count AS share
        FROM (FROM cut_groups, classes WHERE cut_name = 'standard')
        LEFT JOIN (SELECT cut_name, {QID_LIST}, income, count(*) AS n FROM cut_rows GROUP BY ALL)
            USING (cut_name, {QID_LIST}, income))""",
    f"""SELECT {QID_LIST}, row_count, count(share)::INT AS class_count, max(share) AS top_share,
           sum(-share * log2(share)) + 0 AS entropy, sum(abs(coalesce(share, 0) - overall)) / 2 AS distance
    FROM shares GROUP BY ALL""",
)

K_BY_COLUMN_SUBSET = build_query(
    MATCHED_CTES,
    f"""subsets AS (
        SELECT hidden, list_filter({list(QIDS)}, lambda name, i: hidden >> (8 - i) & 1 = 0) AS names
        FROM range(255) masks(hidden)),
    groups AS (SELECT grouping({QID_LIST}) AS hidden, count(*) AS n FROM complete GROUP BY CUBE ({QID_LIST}))""",
    """SELECT array_to_string(names, ',') AS column_set, len(names)::INT AS column_count, min(n) AS k,
           count(n) AS group_count, count(*) FILTER (WHERE n = 1) AS unique_rows
    FROM subsets LEFT JOIN groups USING (hidden) GROUP BY names""",
)

_VARIED_QIDS = QIDS[:4]
_DEPTH_COLUMNS = expand_template("#_depth", _VARIED_QIDS)

K_BY_DEPTH_COMBINATION = build_query(
    MATCHED_CTES,
    f"""depths AS (FROM {expand_template("unnest([0, 1, 2, 3]) #_choices(#_depth)", _VARIED_QIDS)}),
    profiles AS (
        SELECT {expand_template("#_node.path AS #", _VARIED_QIDS)}, count(*) AS n
        FROM complete c {expand_template("JOIN nodes #_node ON #_node.attribute = '#' AND #_node.node = c.#", _VARIED_QIDS, " ")}
        GROUP BY ALL),
    groups AS (
        SELECT {_DEPTH_COLUMNS}, sum(n)::BIGINT AS n FROM depths, profiles
        GROUP BY {_DEPTH_COLUMNS}, {expand_template("coalesce(#[#_depth + 1], #[-1])", _VARIED_QIDS)}),
    figures AS (
        SELECT {_DEPTH_COLUMNS}, min(n) AS k, count(n) AS group_count, coalesce(min(n) >= 100, false) AS is_safe
        FROM depths LEFT JOIN groups USING ({_DEPTH_COLUMNS}) GROUP BY ALL)""",
    f"""SELECT *, is_safe AND 1 = (
        SELECT count(*) FROM figures other
        WHERE other.is_safe AND {expand_template("other.#_depth >= f.#_depth", _VARIED_QIDS, " AND ")}) AS is_finest
    FROM figures f""",
)

REGISTER_LINKAGE_RAW = build_query(
    MATCHED_CTES,
    f"""SELECT entry_id, count(DISTINCT m.record_id) AS candidate_count,
           CASE WHEN candidate_count = 1 THEN max(m.record_id) END AS record_id,
           CASE WHEN candidate_count = 1 THEN max(m.income) END AS income
    FROM public_register p
    LEFT JOIN (SELECT DISTINCT * FROM matched) m
        ON m.area_id = p.area_id AND m.age = p.age AND {expand_template(f"m.# = {trim('p.#')}", REGISTER_QIDS, " AND ")}
    GROUP BY entry_id""",
)

_ENTRY_LABEL = f"""(
    SELECT label FROM nodes JOIN cut_labels USING (attribute, node)
    WHERE cut_name = 'standard' AND attribute = '#' AND depth > 0 AND node = {trim("p.#")}) AS #"""

REGISTER_LINKAGE_RELEASE = build_query(
    CUT_GROUPS_CTES,
    f"""SELECT entry_id, coalesce(sum(row_count), 0)::BIGINT AS candidate_rows,
           sum(high_income_rows) / sum(row_count) AS high_income_share
    FROM (SELECT entry_id, {expand_template(_ENTRY_LABEL, REGISTER_QIDS)} FROM public_register p)
    LEFT JOIN (FROM cut_groups WHERE cut_name = 'standard' AND row_count >= 100) USING ({expand_template("#", REGISTER_QIDS)})
    GROUP BY entry_id""",
)
