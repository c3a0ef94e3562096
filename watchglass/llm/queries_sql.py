"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

BASE_LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next
    FROM placed
), phrases (phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
        ('cc by', 'cc-by'), ('mit license', 'mit')
), found AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(next || ' ', phrase || ' ')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

# Water-filling: treat each prefix of the ranked sources as capped and take the maximum words per unit weight.
SOURCE_TARGETS = r"""
WITH sizes AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER fuller, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

BASE_RULE_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Two words are at edit distance 1 if substituting a wildcard in one matches substituting or inserting it in the other.
SPELLING_VARIANTS = r"""
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
    WHERE length(run) >= 6 GROUP BY word HAVING n >= 5
), blanked AS (
    SELECT word, n, skipped, left(word, place) || '_' || substr(word, place + skipped + 1) AS pattern
    FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM words), (VALUES (0), (1)) AS ways (skipped)
    WHERE place + skipped <= length(word)
), near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
    FROM blanked a JOIN blanked b USING (pattern) WHERE a.word != b.word AND a.skipped + b.skipped > 0
), formed AS (
    SELECT word, n, count(other) AS n_near, if(max(other_n) >= 5 * n, max(other_n), NULL) AS form_n,
        if(max(other_n) >= 5 * n, first(other ORDER BY other_n DESC, other), NULL) AS form
    FROM words LEFT JOIN near USING (word) GROUP BY word, n
), walks (word, reached, next) AS (
    SELECT word, word, form FROM formed
    UNION ALL
    SELECT walks.word, formed.word, formed.form FROM walks JOIN formed ON walks.next = formed.word
)
SELECT word, form, reached AS root, n, n_near, form_n FROM formed JOIN walks USING (word) WHERE next IS NULL
"""
