WITH texts AS (
    SELECT doc_id,
           row_number() OVER (ORDER BY doc_id NULLS LAST, sha256(coalesce(text, ''))) AS turn,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT turn, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY turn ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT turn, place, word,
           is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY turn, place) > 1 AS is_repeat
    FROM windows
),
kept AS (
    SELECT turn, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (
        FROM repeats
        QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY turn ORDER BY place ROWS 19 PRECEDING)
    )
    GROUP BY turn
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (turn)
