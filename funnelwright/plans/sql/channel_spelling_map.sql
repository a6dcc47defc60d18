SELECT source_channel AS raw_channel, channel, count(*) AS candidates,
       (sum(count(*)) OVER (PARTITION BY channel))::BIGINT AS channel_candidates,
       channel IS DISTINCT FROM source_channel AS changed
FROM applicants
GROUP BY source_channel, channel
