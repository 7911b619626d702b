SELECT * FROM passengers WHERE survived = 1
