WITH last_revisions AS (
    FROM readable_revisions
    QUALIFY row_number() OVER (PARTITION BY area_id, date, indicator_name
                               ORDER BY published_at DESC, revision_id DESC) = 1
),
changes AS (
    SELECT indicator_name, c.finite AS first,
           if(isfinite(r.value), r.value - c.finite, NULL) AS change
    FROM (FROM dated_cells SEMI JOIN current_rows USING (row_id)) c
    JOIN last_revisions r USING (area_id, date, indicator_name)
    WHERE c.finite IS NOT NULL AND r.published_at > c.received_at
)
SELECT indicator_name, count(change) AS revised, count(first) - count(change) AS withdrawn,
       avg(change) AS mean_revision, avg(abs(change)) AS mean_absolute_revision,
       sum(abs(change)) / nullif(sum(abs(first)) FILTER (change IS NOT NULL), 0)
           AS relative_revision
FROM raw_names LEFT JOIN changes USING (indicator_name)
GROUP BY ALL
