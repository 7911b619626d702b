SELECT pclass, count(pclass) AS count FROM passengers WHERE survived = 1 GROUP BY pclass
