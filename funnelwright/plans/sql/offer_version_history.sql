WITH states AS (
    SELECT * FROM offer_states WHERE NOT is_deleted
    UNION ALL BY NAME
    SELECT change_id, changed_at, is_deleted, offer_id FROM offer_states WHERE is_deleted
), versions AS (
    SELECT *, to_json((is_deleted, candidate_id, offer_date, offer_expiry, accepted, join_date, salary_band)) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY offer_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT offer_id, (row_number() OVER w)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       is_deleted, candidate_id, offer_date, offer_expiry, accepted, join_date, salary_band
FROM versions
WINDOW w AS (PARTITION BY offer_id ORDER BY changed_at NULLS FIRST, change_id)
