SELECT sex, count(sex) AS count FROM passengers WHERE survived = 1 GROUP BY sex
