WITH RECURSIVE spellings AS (
    SELECT lower(regexp_replace(source_channel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS spelling,
           count(*) AS uses
    FROM candidates WHERE spelling <> '' GROUP BY ALL
), deletions AS (
    SELECT spelling, place, left(spelling, place - 1) || substr(spelling, place + 1) AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS place FROM spellings)
    WHERE length(spelling) >= 5
), links AS (
    SELECT a.spelling AS one, b.spelling AS other FROM deletions a JOIN deletions b USING (place, rest)
    UNION SELECT spelling, rest FROM deletions WHERE rest IN (SELECT spelling FROM deletions)
    UNION SELECT rest, spelling FROM deletions WHERE rest IN (SELECT spelling FROM deletions)
), reached (origin, spelling) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT origin, other FROM reached JOIN links ON one = spelling
)
SELECT origin AS spelling, any_value(uses) FILTER (s.spelling = origin) AS uses,
       first(s.spelling ORDER BY uses DESC, s.spelling) AS suggested, count(*) AS cluster_size
FROM reached JOIN spellings s USING (spelling)
GROUP BY origin
