WITH $common
SELECT archetype, position FROM options
