WITH names AS (
    SELECT DISTINCT
        power_plant_name,
        regexp_extract(power_plant_name, '(?s)^(.*)-[^-]*-([0-9]+)$', 1) AS text,
        try_cast(regexp_extract(power_plant_name, '-[^-]*-([0-9]+)$', 1) AS BIGINT) AS market_id
    FROM feed_rows
    WHERE market_id IS NOT NULL
),
words AS (
    SELECT *, count(*) OVER (PARTITION BY text) AS n_words
    FROM (
        SELECT DISTINCT
            text, unnest(regexp_extract_all(strip_accents(upper(text)), '\pL{4,}')) AS word
        FROM (SELECT text FROM names UNION SELECT plant_name FROM plants)
    )
),
scores AS (
    SELECT a.text, b.text AS plant_name, count(*) / (a.n_words + b.n_words - count(*)) AS score
    FROM words a
    JOIN words b USING (word)
    GROUP BY a.text, b.text, a.n_words, b.n_words
)
SELECT
    power_plant_name,
    market_id,
    plant_id,
    score,
    CASE
        WHEN plant_id IS NULL THEN 'unmatched'
        WHEN plant_id = market_id THEN 'confirmed'
        WHEN market_id IN (SELECT plant_id FROM plants) THEN 'conflict'
        ELSE 'candidate'
    END AS verdict
FROM names
LEFT JOIN (SELECT * FROM scores JOIN plants USING (plant_name) WHERE score >= 0.5) USING (text)
QUALIFY 1 = row_number() OVER (
    PARTITION BY power_plant_name ORDER BY score DESC, plant_id != market_id, plant_id
)
