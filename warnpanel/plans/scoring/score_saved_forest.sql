WITH RECURSIVE cells AS MATERIALIZED (SELECT row_id, indicator_name, finite FROM dated_cells),
visits AS (
    SELECT row_id, unnest((SELECT list(tree_no) FROM forest_nodes WHERE node_no = 1)) AS tree_no,
           1 AS node_no
    FROM dated_rows
    UNION ALL
    SELECT v.row_id, v.tree_no, 2 * v.node_no + if(c.finite <= n.threshold, 0, 1)
    FROM visits v
    JOIN forest_nodes n USING (tree_no, node_no)
    LEFT JOIN cells c ON c.row_id = v.row_id AND c.indicator_name = n.indicator_name
    WHERE n.indicator_name IS NOT NULL AND n.threshold IS NOT NULL
),
stops AS (
    SELECT row_id, arg_max(recession_share, node_no) AS share
    FROM visits JOIN forest_nodes USING (tree_no, node_no)
    GROUP BY row_id, tree_no
)
SELECT row_id, area_id, date, (avg(share) > 0.5)::INT::DOUBLE AS prediction,
       1 - avg(share) AS prob_no_recession, avg(share) AS prob_recession
FROM dated_rows JOIN stops USING (row_id)
GROUP BY ALL
