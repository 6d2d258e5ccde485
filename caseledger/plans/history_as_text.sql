-- The rows in `typed` as a CSV reader finds them.
SELECT left(COLUMNS('(Principal|SUB|_em)$')::VARCHAR, 19),
       nullif(COLUMNS(lambda name: NOT regexp_matches(name, '(Principal|SUB|_em)$'))::VARCHAR, '')
FROM typed
