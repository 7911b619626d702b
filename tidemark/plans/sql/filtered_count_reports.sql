SELECT 'sex' AS dimension, sex AS value, count(sex) AS count FROM passengers WHERE survived = 1 GROUP BY sex
UNION ALL
SELECT 'pclass', CAST(pclass AS VARCHAR), count(pclass) FROM passengers WHERE survived = 1 GROUP BY pclass
