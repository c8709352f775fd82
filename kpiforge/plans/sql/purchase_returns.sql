SELECT * FROM (SELECT DISTINCT * FROM purchases) WHERE quantity < 0
