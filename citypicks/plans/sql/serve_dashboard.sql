WITH $common
SELECT * FROM served
