SELECT area_id, date, indicator_name, count(*) AS revisions,
       last(r.revision_id ORDER BY published_at, r.revision_id) AS revision_id,
       first(value ORDER BY published_at, r.revision_id) AS earliest_value,
       last(value ORDER BY published_at, r.revision_id) AS latest_value
FROM readable_revisions r JOIN indicator_catalog USING (indicator_name)
GROUP BY ALL
