SELECT offer_id, candidate_id, channel AS source_channel, department, days::INT AS days_to_hire,
       (join_date < offer_date) IS TRUE AS date_inversion_flag
FROM hires
