WITH $common
SELECT main, temp, description FROM instant_weather
