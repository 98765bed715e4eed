-- Five text filters in every order, judged document by document.
WITH read AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS part,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), firsts AS (
    SELECT text, min(doc_id) AS first_id FROM read GROUP BY text
), marks AS (
    SELECT doc_id, coalesce(bool_or(quality = 1), false) AS good, coalesce(bool_or(toxic = 1), false) AS toxic
    FROM labels GROUP BY doc_id
), judged AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
           map {
               'A': len(words) < 200,
               'B': 100 * len(list_distinct(words)) < 50 * len(words),
               'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * len(text),
               'D': regexp_matches(text, '[#$%&*|]'),
               'E': coalesce(doc_id > first_id, false)
           } AS fails
    FROM read JOIN firsts USING (text) LEFT JOIN marks USING (doc_id)
), kinds AS (
    SELECT part, good, toxic, fails, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
    SELECT filter_order, step, substr(filter_order, step, 1) AS filter,
           string_split(filter_order, '')[1:step - 1] AS earlier
    FROM orders, (SELECT unnest(range(1, 6)) AS step)
), counted AS (
    SELECT part, filter_order, step, any_value(filter) AS filter,
           sum(n) FILTER (WHERE NOT fails[filter] AND NOT gone) AS kept,
           sum(n) FILTER (WHERE fails[filter] AND NOT gone) AS removed,
           sum(n) FILTER (WHERE fails[filter] AND gone) AS redundant,
           sum(n) FILTER (WHERE fails[filter] AND len(list_filter(map_values(fails), lambda x: x)) = 1) AS unique_fails,
           sum(n) FILTER (WHERE fails[filter] AND NOT gone AND good) AS good_lost,
           sum(n) FILTER (WHERE fails[filter] AND NOT gone AND toxic) AS toxic_lost
    FROM (SELECT *, len(list_filter(earlier, lambda x: fails[x])) > 0 AS gone FROM kinds, steps)
    GROUP BY part, filter_order, step
)
SELECT part, filter_order, step::INTEGER AS step,
       coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, filter), 0)::BIGINT AS shapley
FROM counted
