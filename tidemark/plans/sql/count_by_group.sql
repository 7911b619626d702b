SELECT area_code, count(licence_holders) AS count_licence_holders FROM census_areas GROUP BY area_code
