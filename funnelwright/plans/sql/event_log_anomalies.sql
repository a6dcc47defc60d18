WITH steps AS (
    SELECT event_id, candidate_id, event_date, stage_order, max(stage_order) OVER w AS furthest,
           bool_or(outcome IN ('fail', 'withdrawn')) OVER w AS exited
    FROM timeline LEFT JOIN funnel_stages USING (stage_name)
    WINDOW w AS (PARTITION BY candidate_id ORDER BY event_date, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), flagged AS (
    SELECT event_id, candidate_id, (event_date < application_date) IS TRUE AS before_application,
           exited IS TRUE AS after_exit, stage_order IS NULL AS unknown_stage,
           (stage_order < furthest) IS TRUE AS went_back,
           EXISTS (SELECT 1 FROM funnel_stages f
                   WHERE f.stage_order < s.stage_order AND (f.stage_order > furthest) IS NOT FALSE) AS skipped_stage
    FROM steps s LEFT JOIN applicants USING (candidate_id)
)
SELECT * FROM flagged WHERE before_application OR after_exit OR unknown_stage OR went_back OR skipped_stage
