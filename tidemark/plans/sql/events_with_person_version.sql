WITH facts AS (SELECT *, row_number() OVER () AS nth FROM events),
versions AS (SELECT DISTINCT *, CAST(floor((id - 100000) / 7.0) AS BIGINT) AS linked FROM person_history WHERE id IS NOT NULL),
found AS (
  SELECT f.nth, count(*) AS versions, any_value(v) AS v
  FROM facts f JOIN versions v
    ON v.linked = f.user_id AND v.start_date__ <= CAST(f.ts AS DATE) AND CAST(f.ts AS DATE) < v.end_date__
  GROUP BY f.nth
)
SELECT f.event_id, f.ts, f.user_id, f.event_type, f.value, coalesce(g.versions, 0) AS versions,
       CASE WHEN g.versions = 1 THEN g.v.id END AS id, CASE WHEN g.versions = 1 THEN g.v.name END AS name,
       CASE WHEN g.versions = 1 THEN g.v.age END AS age, CASE WHEN g.versions = 1 THEN g.v.address END AS address,
       CASE WHEN g.versions = 1 THEN g.v.start_date__ END AS start_date__
FROM facts f LEFT JOIN found g ON g.nth = f.nth
