-- uses: listing_history_replay
WITH newest AS (SELECT max(snapshot_date) FROM stage_listings)
SELECT
    *,
    CASE
        WHEN min(valid_from) OVER (PARTITION BY listing_id) = (FROM newest) THEN 'inserted'
        WHEN valid_from = (FROM newest) THEN 'changed'
        WHEN valid_to = (FROM newest) THEN 'closed'
        ELSE 'kept'
    END AS action
FROM listing_history_replay
