"""Reference DuckDB SQL that computes the expected results of selected corpus queries for testing."""

HOST_QUALITY_RULES_SQL = r"""
WITH split AS (
    SELECT
        doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([{'place': n, 'phrase': words[n:n + 2]}
        FOR n IN range(1, len(words) - 1)]) AS w
    FROM split
), repeated AS (
    SELECT doc_id, w.place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w.phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), signals AS (
    SELECT
        doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines) AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, sum(failed::INTEGER)::DOUBLE AS k
    FROM signals WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT
        sum(k) / sum(n) AS mean,
        (sum(k * k / n) - sum(n) * mean * mean) / nullif(count(*) - 1, 0) AS across,
        (sum(k) - sum(k * k / n)) / nullif(sum(n) - count(*), 0) AS inside,
        (sum(n) - sum(n * n) / sum(n)) / (count(*) - 1) AS usual,
        if(across > inside, least(greatest(usual * inside / (across - inside), 1), 1000), 1000)
            AS worth
    FROM hosts
), rates AS (
    SELECT host, (k + (SELECT mean * worth FROM prior)) / (n + (SELECT worth FROM prior)) AS rate
    FROM hosts
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(rate, 0) <= 0.6 AS kept, host, rate AS host_failure_rate
FROM signals LEFT JOIN rates USING (host)
"""

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    page_id, host, path, rule_host || rule_path AS rule,
    coalesce(verdict, if(list_has_any(regexp_extract_all(host, '[a-z]+'), [
        'ads', 'adult', 'bets', 'betting', 'casino', 'pills', 'poker',
        'porn', 'spam', 'viagra', 'xxx'
    ]), 'block', 'allow')) AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""
