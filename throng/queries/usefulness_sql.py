"""DuckDB reference SQL for the data utility queries."""

from throng.queries.office_sql import (
    IS_APPROVED_CUT,
    CUT_GROUPS_CTES,
    QID_LIST,
    build_query,
)

_LEAF_COUNTS_CTE = "leaf_counts AS (SELECT attribute, node AS label, count(*) AS leaves FROM leaves_below GROUP BY ALL)"

INFORMATION_LOSS = build_query(
    CUT_GROUPS_CTES,
    _LEAF_COUNTS_CTE,
    f"""losses AS (
        SELECT *, coalesce((leaves - 1) / nullif(max(leaves) OVER (PARTITION BY attribute) - 1, 0), 0) AS loss
        FROM leaf_counts),
    answers AS (
        FROM (UNPIVOT complete ON {QID_LIST} INTO NAME attribute VALUE node)
        JOIN cut_labels USING (attribute, node) JOIN losses USING (attribute, label))""",
    f"""SELECT cut_name, attribute, avg(loss) AS mean_loss, count(DISTINCT label)::INT AS labels_used,
           count(*) FILTER (WHERE label = node) AS unchanged_rows
    FROM (SELECT DISTINCT cut_name, attribute FROM cut_labels WHERE {IS_APPROVED_CUT})
    LEFT JOIN answers USING (cut_name, attribute) GROUP BY ALL""",
)

RETAINED_INCOME_INFORMATION = build_query(
    CUT_GROUPS_CTES,
    f"""classes AS (SELECT count(*) / sum(count(*)) OVER () AS p FROM complete GROUP BY income),
    cells AS (
        SELECT cut_name, {QID_LIST}, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY cut_name, {QID_LIST}) AS p
        FROM cut_rows GROUP BY cut_name, {QID_LIST}, income),
    mixes AS (
        SELECT cut_name, sum(n) AS size, max(n) AS majority, sum(-p * log2(p)) AS h
        FROM cells GROUP BY cut_name, {QID_LIST})""",
    f"""SELECT cut_name, entropy, coalesce(sum(size * h) / sum(size), 0) AS group_entropy,
           entropy - group_entropy AS info_gain, coalesce(sum(size - majority), 0)::BIGINT AS minority_rows
    FROM (FROM cuts, (SELECT coalesce(sum(-p * log2(p)), 0) AS entropy FROM classes) WHERE {IS_APPROVED_CUT})
    LEFT JOIN mixes USING (cut_name) GROUP BY cut_name, entropy""",
)

COUNT_ESTIMATE_ERROR = build_query(
    CUT_GROUPS_CTES,
    _LEAF_COUNTS_CTE,
    """spread AS (
        SELECT c.attribute, c.node, leaf, 1 / leaves AS share
        FROM cut_labels c JOIN leaf_counts USING (attribute, label)
        JOIN leaves_below b ON b.attribute = c.attribute AND b.node = c.label
        WHERE cut_name = 'standard'),
    counts AS (SELECT education, occupation, count(*) AS n FROM complete GROUP BY ALL),
    estimates AS (
        SELECT e.leaf AS education, o.leaf AS occupation, sum(n * e.share * o.share) AS estimate
        FROM counts c
        JOIN spread e ON e.attribute = 'education' AND e.node = c.education
        JOIN spread o ON o.attribute = 'occupation' AND o.node = c.occupation
        GROUP BY ALL),
    pairs AS (
        FROM (SELECT node AS education FROM nodes WHERE attribute = 'education' AND is_leaf),
             (SELECT node AS occupation FROM nodes WHERE attribute = 'occupation' AND is_leaf))""",
    """SELECT education, occupation, coalesce(n, 0) AS true_rows, coalesce(estimate, 0) AS estimated_rows,
           round(abs(estimated_rows - true_rows) / greatest(true_rows, 1), 9) AS relative_error
    FROM pairs LEFT JOIN counts USING (education, occupation) LEFT JOIN estimates USING (education, occupation)""",
)

RELEASE_CROSSTAB = build_query(
    CUT_GROUPS_CTES,
    """SELECT coalesce(education, '*') AS education, coalesce(occupation, '*') AS occupation,
           coalesce(sex, '*') AS sex, sum(row_count)::BIGINT AS row_count,
           sum(high_income_rows) / sum(row_count) AS high_income_share
    FROM cut_groups WHERE cut_name = 'standard' AND row_count >= 100
    GROUP BY CUBE (education, occupation, sex) HAVING count(*) > 0""",
)

INCOME_MODEL_BY_CUT = build_query(
    CUT_GROUPS_CTES,
    f"""examples AS (
        SELECT DISTINCT cut_name, record_id, record_id % 5 = 0 AS is_test, income = '>50K' AS is_high, {QID_LIST}
        FROM (FROM cut_rows WHERE {IS_APPROVED_CUT} UNION ALL BY NAME SELECT 'raw' AS cut_name, * FROM complete)
        WHERE income IN ('<=50K', '>50K')),
    features AS (FROM (UNPIVOT examples ON {QID_LIST} INTO NAME attribute VALUE label)),
    priors AS (
        SELECT cut_name, count_if(is_high) AS highs, count_if(NOT is_high) AS lows
        FROM examples WHERE NOT is_test GROUP BY ALL),
    chances AS (
        SELECT cut_name, attribute, label, count(*) OVER (PARTITION BY cut_name, attribute) AS labels,
               (count_if(NOT is_test AND is_high) + 1) / (highs + labels) AS if_high,
               (count_if(NOT is_test AND NOT is_high) + 1) / (lows + labels) AS if_low
        FROM features JOIN priors USING (cut_name) GROUP BY cut_name, attribute, label, highs, lows),
    predictions AS (
        SELECT cut_name, is_high,
               highs * product(if_high) / (highs * product(if_high) + lows * product(if_low)) AS p
        FROM features JOIN chances USING (cut_name, attribute, label) JOIN priors USING (cut_name)
        WHERE is_test GROUP BY cut_name, record_id, is_high, highs, lows)""",
    f"""SELECT cut_name, coalesce(highs + lows, 0)::BIGINT AS train_rows, count(p) AS test_rows,
           avg(-ln(if(is_high, p, 1 - p))) AS log_loss, avg((is_high = (p > 0.5))::INT) AS accuracy
    FROM (SELECT cut_name FROM cuts WHERE {IS_APPROVED_CUT} UNION ALL SELECT 'raw')
    LEFT JOIN priors USING (cut_name) LEFT JOIN predictions USING (cut_name) GROUP BY ALL""",
)
