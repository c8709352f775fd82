SELECT * FROM purchases
WHERE CAST(('0x' || substr(md5('42|sample|' || order_id), 1, 8)) AS BIGINT) < 0.01 * 4294967296
