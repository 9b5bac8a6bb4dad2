SELECT * EXCLUDE (cutoff),
       CASE WHEN valid_from >= cutoff THEN 'inserted'
            WHEN valid_to >= cutoff THEN 'closed'
            ELSE 'kept' END AS merge_action
FROM (
    SELECT *, (SELECT date_trunc('quarter', max(snapshot_date::DATE)) FROM dim_property) AS cutoff
    FROM property_history
)
