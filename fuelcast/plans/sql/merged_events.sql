-- Stored silver after the merge of the raw delivery, without load times.
-- uses: dedupe_latest, curated_reports
WITH applied AS (
    SELECT event_id, CASE WHEN o.event_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
    FROM dedupe_latest d LEFT JOIN observations o USING (event_id)
    WHERE o.event_id IS NULL OR d.collected_at_ts > o.collected_at_ts
)
SELECT * EXCLUDE (ingested_at), 'kept' AS change_type FROM observations ANTI JOIN applied USING (event_id)
UNION ALL
SELECT * FROM curated_reports JOIN applied USING (event_id)
