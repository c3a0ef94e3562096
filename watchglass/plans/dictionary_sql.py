"""DuckDB reference SQL for the queries in :mod:`watchglass.plans.dictionary`."""

from watchglass.functions.entity_types import ENTITY_TYPES
from watchglass.plans.inputs_sql import (
    TOKEN_PATTERN,
    SANCTIONED_UPDATES,
    TERMS,
    split_csv_line,
    parse_csv_records,
    get_csv_field,
    match_phrases,
    expand_legal_suffixes,
    clean_name,
    trim_whitespace,
    strip_punctuation,
    words,
)

SANCTION_LIST_ENTRIES = f"""
    SELECT line_id, list_code,
           list_code || '-' || coalesce(id, (row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1)::VARCHAR)
               AS entity_id,
           entity_name,
           CASE WHEN list_code = 'UKCH' THEN 'INDIVIDUAL'
                WHEN wording IS NULL THEN 'GENERIC'
                WHEN regexp_matches(wording, 'INDIVIDUAL|PERSON') THEN 'INDIVIDUAL'
                WHEN regexp_matches(wording, 'BANK|FINANCIAL') THEN 'FINANCIAL_INSTITUTION'
                WHEN regexp_matches(wording, 'COMPANY|CORPORATION') THEN 'CORPORATE_ENTITY'
                WHEN regexp_matches(wording, 'GOVERNMENT|MINISTRY') THEN 'GOVERNMENT_BODY'
                WHEN regexp_matches(wording, 'VESSEL|SHIP') THEN 'VESSEL'
                WHEN regexp_matches(wording, 'AIRCRAFT') THEN 'AIRCRAFT'
                WHEN regexp_matches(wording, 'PEP|POLITICAL') THEN 'PEP'
                ELSE 'SANCTIONED_ENTITY' END AS entity_type,
           if(list_code = 'UKCH', 'GB', '') AS jurisdiction, true AS is_sanctioned, 'HIGH' AS risk_level
    FROM (SELECT *, {get_csv_field("NAME")} AS entity_name, upper({get_csv_field("ENTITY_TYPE")}) AS wording,
                 if(list_code = 'UKCH', {get_csv_field("DIRECTOR_ID")}, {get_csv_field("ID")}) AS id
          FROM ({parse_csv_records("(FROM sanction_lines WHERE list_code IN ('UKCH', 'FCDO', 'HMTOFSI'))")}))
    WHERE entity_name IS NOT NULL AND (list_code <> 'UKCH' OR id IS NOT NULL)"""

_KEYED_ENTRIES = f"""
    SELECT *, coalesce({expand_legal_suffixes("bare", "WHEN 'PLC' THEN 'PUBLIC LIMITED COMPANY'")}, '') AS name_key
    FROM (SELECT *, regexp_replace({clean_name("entity_name")}, '[^A-Z0-9 ]', '', 'g') AS bare
          FROM ({SANCTION_LIST_ENTRIES}))"""

SANCTIONS_DICTIONARY = f"""
    SELECT name_key, entity_id, entity_name, entity_type, list_code,
           count(*) OVER (PARTITION BY name_key) AS entry_count,
           entity_name || '|' || entity_type || '|' || entity_id AS dictionary_line
    FROM ({_KEYED_ENTRIES})
    QUALIFY row_number() OVER (
        PARTITION BY name_key ORDER BY list_position(['UKCH', 'FCDO', 'HMTOFSI'], list_code), line_id) = 1"""

SANCTION_LIST_OVERLAP = f"""
    SELECT name_key, list_sort(list(DISTINCT list_code)) AS list_codes,
           list_sort(list(DISTINCT entity_type)) AS entity_types, count(*) AS entry_count,
           count(DISTINCT entity_name) AS spelling_count,
           count(DISTINCT nullif(entity_type, 'GENERIC')) > 1 AS type_conflict
    FROM ({_KEYED_ENTRIES}) WHERE trim(name_key) <> '' GROUP BY name_key HAVING count(DISTINCT list_code) > 1"""

LOADED_DICTIONARY = f"""
    SELECT lower(f[1]) AS term_key, f[1] AS term, f[2] AS entity_type,
           if(layout = 'csv' AND regexp_full_match(f[3], '[0-9]{{1,9}}'), try_cast(f[3] AS INT), 1) AS frequency,
           if(layout = 'pipe', nullif(f[3], ''), NULL) AS list_ref,
           count(*) OVER (PARTITION BY lower(f[1])) AS line_count
    FROM (SELECT line_id, layout, [{trim_whitespace("x")} FOR x IN CASE layout
                     WHEN 'csv' THEN {split_csv_line("line_text")}
                     WHEN 'pipe' THEN string_split(line_text, '|')
                     WHEN 'tab' THEN string_split(line_text, chr(9))
                     WHEN 'words' THEN [regexp_extract(line_text, '{TOKEN_PATTERN}'), 'GENERIC'] END] AS f
          FROM dictionary_lines QUALIFY layout <> 'csv' OR line_id > min(line_id) OVER (PARTITION BY file_name))
    WHERE f[1] <> '' AND f[2] <> ''
    QUALIFY row_number() OVER (PARTITION BY lower(f[1]) ORDER BY line_id DESC) = 1"""

EXTENDED_DICTIONARY = f"""
    SELECT term_key, if(is_added, 'SANCTIONED_ENTITY', entity_type) AS entity_type,
           if(is_added, 1, frequency) AS frequency,
           CASE WHEN term IS NULL THEN 'added' WHEN is_added THEN 'overwritten' ELSE 'kept' END AS outcome
    FROM ({TERMS}) FULL JOIN (
        SELECT DISTINCT lower({trim_whitespace("name")}) AS term_key, true AS is_added
        FROM (SELECT unnest(list_append(aliases, entity_name)) AS name FROM ({SANCTIONED_UPDATES})) WHERE term_key <> ''
    ) USING (term_key)"""

_ENTITY_TYPES_SQL = str(list(ENTITY_TYPES))

DICTIONARY_TYPE_TOTALS = f"""
    SELECT entity_type, coalesce(list_position({_ENTITY_TYPES_SQL}, entity_type) - 1, 0) AS type_code,
           {_ENTITY_TYPES_SQL}[type_code + 1] AS code_name, count(*) AS term_count, sum(frequency)::BIGINT AS total_frequency,
           max(frequency) AS max_frequency, first(term ORDER BY frequency DESC, term) AS top_term
    FROM ({TERMS}) GROUP BY entity_type"""

DICTIONARY_TERM_USAGE = f"""
    SELECT term, entity_type, coalesce(MAP {ENTITY_TYPES}[entity_type], entity_type) AS type_description,
           {strip_punctuation("term")} = term AND regexp_full_match(term, '{TOKEN_PATTERN}( {TOKEN_PATTERN}){{0,2}}') AS can_match,
           coalesce(c, 0) AS complaint_count, coalesce(p, 0) AS payment_count
    FROM ({TERMS})
    LEFT JOIN (SELECT term_key, count(*) AS c FROM ({match_phrases("complaints", "complaint_text")}) GROUP BY 1)
        USING (term_key)
    LEFT JOIN (SELECT term_key, count(*) AS p FROM ({match_phrases("payments", "description")}) GROUP BY 1)
        USING (term_key)"""

TERM_FREQUENCY = f"""
    SELECT term, count(*) AS frequency, (sum(count(*)) OVER ())::BIGINT AS total_words,
           max(count(*)) OVER () AS max_frequency
    FROM (SELECT unnest({words("complaint_text")}) AS term FROM complaints) GROUP BY term"""

_RANK = (
    "(row_number() OVER (PARTITION BY lookup_id ORDER BY frequency DESC, term))::INT"
)

PREFIX_COMPLETIONS = f"""
    SELECT lookup_id, {_RANK} AS rank_no, term, frequency
    FROM term_lookups JOIN ({TERMS}) ON starts_with(term_key, lower(prefix_text))
    WHERE prefix_text <> '' QUALIFY rank_no <= 5"""

TYPED_PREFIX_COMPLETIONS = f"""
    SELECT lookup_id, {_RANK} AS rank_no, term, entity_type, frequency
    FROM term_lookups JOIN ({TERMS}) ON starts_with(term, prefix_text)
    WHERE coalesce(type_code, 0) = 0 OR type_code = list_position({_ENTITY_TYPES_SQL}, entity_type) - 1
    QUALIFY rank_no <= 5"""
