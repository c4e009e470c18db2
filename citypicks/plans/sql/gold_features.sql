WITH $common
SELECT archetype, jumlah FROM gold_features
