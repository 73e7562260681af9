-- The distance between centres "a" and "b", which the enclosing statement provides.
2 * 6371 * asin(sqrt(
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)
))
