"""DuckDB SQL equivalent of `prefix_trie`, representing each prefix as a list of its turns."""


def build_trie_sql(members_table: str, turns_table: str) -> str:
    """Build the query that returns the trie nodes.

    `members_table` needs `conv_id`; `turns_table` needs `conv_id`, `place`, `role` and `text`.
    """
    return f"""
WITH paths AS (
    SELECT conv_id, coalesce(list(kind ORDER BY place) FILTER (place IS NOT NULL), []) AS path,
           list(strlen(text) ORDER BY place) AS sizes
    FROM {members_table}
    LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY role, text) AS kind FROM {turns_table})
    USING (conv_id) GROUP BY conv_id
), nodes AS (
    SELECT path[1:depth] AS node, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           (count(*) - 1) * coalesce(max(sizes[depth]), 0) AS saved,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(path)) AS ended
    FROM (SELECT *, unnest(generate_series(0, len(path))) AS depth FROM paths) GROUP BY node, depth
), linked AS (
    SELECT child.*, parent.node AS parent, parent.conv_id AS parent_conv_id
    FROM nodes child
    LEFT JOIN nodes parent ON parent.node = if(child.depth > 0, child.node[:-2], NULL)
), counted AS (
    SELECT linked.*, coalesce(children, 0) AS n_children
    FROM linked LEFT JOIN (SELECT parent AS node, count(*) AS children FROM linked GROUP BY parent)
    USING (node)
), subtrees AS (
    SELECT node[1:above] AS top, count(*) FILTER (n_children = 0) AS n_leaves,
           sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(generate_series(0, depth)) AS above FROM counted) GROUP BY top
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
       sha256(coalesce(ended, '')) AS ends_sha256
FROM counted JOIN subtrees ON node = top"""


NORMALIZED_TURNS = """
filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), ids AS (SELECT DISTINCT conv_id FROM filled)"""

CONVERSATION_TRIE = f"""
WITH {NORMALIZED_TURNS},
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id
        ORDER BY turn NULLS FIRST, role, sha256(concat_ws(':', strlen(role), role, text))) AS place
    FROM filled
)
FROM ({build_trie_sql("ids", "placed")})"""
