SELECT * FROM reviews WHERE rating IN (1, 2, 3, 4, 5)
