"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
),
digits AS (
    SELECT *,
           [('0x' || substr(digest, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5) & 31
            FOR i IN range(32)] AS digits
    FROM hashed
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[d + 1] FOR d IN digits], '')
           AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM digits
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(8) AS steps (step)
    GROUP BY doc_id
),
counted AS (
    SELECT *, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeated, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
signals AS (
    SELECT doc_id, lang, source, hash(body) AS body_hash, base_failed, unnest(range(6)) AS number,
           unnest(['word_length', 'symbols', 'capitals', 'non_letters', 'duplicate_lines',
                   'echoes']) AS signal,
           unnest([0.75, 0.04, 0.08, 0.12, 0.17, 0.08])::DOUBLE AS least_spread,
           unnest([word_chars / n_words, n_symbols / n_words,
                   len(regexp_extract_all(body, '\p{Lu}')) / word_chars,
                   len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) / word_chars,
                   n_dup_lines / len(lines),
                   len([1 FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) / n_words
           ]) AS value
    FROM counted WHERE n_words > 0
),
bucketed AS (
    SELECT DISTINCT lang, source, body_hash, signal,
           coalesce(0.99 * pow(1.01 / 0.99, ceil(log(1.01 / 0.99, nullif(value, 0)))), 0) AS value
    FROM signals WHERE NOT base_failed
),
quartiles AS (
    SELECT signal, lang, source, grouping(lang, source) AS pooled,
           count(*) / (count(*) + 50) AS trust,
           unnest(quantile_disc(value, [0.25, 0.75])) AS value, unnest([false, true]) AS is_upper
    FROM bucketed GROUP BY signal, ROLLUP (lang, source)
),
blended AS (
    SELECT signal, own.lang, own.source,
           own.trust * own.value + (1 - own.trust)
               * (wider.trust * wider.value + (1 - wider.trust) * corpus.value) AS value
    FROM quartiles own
    JOIN quartiles wider USING (signal, is_upper)
    JOIN quartiles corpus USING (signal, is_upper)
    WHERE (own.pooled, wider.pooled, corpus.pooled) = (0, 1, 3)
      AND own.lang IS NOT DISTINCT FROM wider.lang
),
fences AS (
    SELECT signal, lang, source, min(value) AS q1, max(value) AS q3 FROM blended GROUP BY ALL
),
beyond AS (
    SELECT doc_id, string_agg(signal, ',' ORDER BY number) AS outliers
    FROM signals JOIN fences USING (signal)
    WHERE signals.lang IS NOT DISTINCT FROM fences.lang
      AND signals.source IS NOT DISTINCT FROM fences.source
      AND greatest(value - q3, if(signal = 'word_length', q1 - value, 0))
          > 3 * greatest(q3 - q1, least_spread)
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND outliers IS NULL AS kept, coalesce(outliers, '') AS outliers
FROM counted LEFT JOIN beyond USING (doc_id)
"""
