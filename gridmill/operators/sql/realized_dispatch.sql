SELECT * FROM realized
