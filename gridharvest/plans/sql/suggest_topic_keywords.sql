WITH words AS (
    SELECT DISTINCT doc, page_no, table_name, unnest(regexp_extract_all(lower(text), '[a-z]{4,}')) AS word
    FROM page_text JOIN (${listed_page_topics}) USING (doc, page_no)
), scored AS (
    SELECT table_name, word, pages_in, all_pages - pages_in AS pages_out, pages_in / (pages_out + 10) AS score
    FROM (SELECT table_name, word, count(*) AS pages_in FROM words GROUP BY ALL)
    JOIN (SELECT word, count(DISTINCT (doc, page_no)) AS all_pages FROM words GROUP BY ALL) USING (word)
    WHERE pages_in >= 2
)
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY score DESC, word))::INT AS word_rank,
    word, pages_in, pages_out, score, list_contains(keywords, word) AS is_keyword
FROM scored JOIN topic_spec USING (table_name)
QUALIFY word_rank <= 10
