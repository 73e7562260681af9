-- The unquoted fields of a "record" that the enclosing statement provides; null for broken quoting.
CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
    regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
    lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
) END
