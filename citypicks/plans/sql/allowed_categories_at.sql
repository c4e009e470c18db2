WITH $common
SELECT kategori FROM instant_allowed
