WITH texts AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT
        row_id,
        unnest(range(1, len(words) - 1)) AS place,
        unnest([words[first:first + 2] FOR first IN range(1, len(words) - 1)]) AS three_words
    FROM texts
),
repeated_places AS (
    SELECT row_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, three_words) > 1)
),
counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM repeated_places WHERE row_id = texts.row_id) AS n_repeat_words,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len([word FOR word IN words IF list_contains(string_split(
            'the of and to in a is that it for was on are as with be have this by from '
            || 'der die und den von zu das mit sich des auf für ist im dem nicht ein eine als '
            || 'de la que el en y los del se las por un para con no una su al lo '
            || 'le les et du une est qui dans pour pas au sur par', ' '), lower(word))]) AS n_stop_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines
    FROM texts
),
judged AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeat_word_share' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'mean_word_length' END,
        CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols_per_word' END,
        CASE WHEN 100 * n_stop_words < 3 * n_words THEN 'stop_word_share' END,
        CASE WHEN 100 * n_capitals > 40 * word_chars THEN 'capital_share' END,
        CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'duplicate_line_share' END,
        CASE WHEN 100 * n_bullet_lines > 90 * n_lines THEN 'bullet_line_share' END,
        CASE WHEN 100 * n_ellipsis_lines > 30 * n_lines THEN 'ellipsis_line_share' END
    ) AS failed_rules
    FROM counts
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept,
    failed_rules
FROM judged
