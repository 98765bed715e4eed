-- Every document scored for every benchmark item by the words they share.
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), frequencies AS (
    SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY ALL
), lengths AS (
    SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY ALL
), totals AS (
    SELECT count(*) AS documents, sum(n)::BIGINT AS words FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM frequencies, totals GROUP BY term
), impacts AS (
    SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // words))) AS impact
    FROM frequencies JOIN lengths USING (doc_id) JOIN weights USING (term), totals
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score FROM item_terms JOIN impacts USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER best)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 20
