WITH cur AS (SELECT * FROM person_history WHERE end_date__ = DATE '9999-12-31')
SELECT coalesce(CAST(id AS VARCHAR), '\N') || '|' ||
       CASE WHEN name IS NULL THEN '\N' WHEN name = '' OR regexp_matches(name, '[|"\\\n\r]') THEN '"' || replace(name, '"', '""') || '"' ELSE name END || '|' ||
       coalesce(CAST(age AS VARCHAR), '\N') || '|' ||
       CASE WHEN address IS NULL THEN '\N' WHEN address = '' OR regexp_matches(address, '[|"\\\n\r]') THEN '"' || replace(address, '"', '""') || '"' ELSE address END || '|' ||
       strftime(start_date__, '%Y-%m-%d') || '|' || strftime(end_date__, '%Y-%m-%d') AS line
FROM cur
