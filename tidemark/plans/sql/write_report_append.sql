WITH r AS (SELECT area_code, CAST(count(licence_holders) AS VARCHAR) AS count_licence_holders FROM census_areas GROUP BY area_code)
SELECT * FROM r UNION ALL SELECT * FROM r
