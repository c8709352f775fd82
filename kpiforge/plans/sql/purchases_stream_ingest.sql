SELECT DISTINCT * FROM purchases
