"""Shared DuckDB SQL fragments for the reference queries."""

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

WHITESPACE_PATTERN = r"[\t-\r ]"
TOKEN_PATTERN = r"[^\t-\r ]+"
EVENT_MS = "CASE WHEN timestamp_ms > 0 THEN timestamp_ms WHEN ts_ms > 0 THEN ts_ms ELSE epoch_ms(ingest_time) END"
TIMESTAMPED_MENTIONS = (
    "SELECT * FROM mentions WHERE entity IS NOT NULL AND timestamp_ms > 0"
)
SANCTIONED_UPDATES = (
    "SELECT * FROM entity_updates WHERE entity_type = 'SANCTIONED_ENTITY'"
)
IS_LISTED = f"coalesce(lower(entity) IN (SELECT lower(entity_name) FROM ({SANCTIONED_UPDATES})), false)"
TERMS = """
    SELECT lower(term) AS term_key, term, entity_type, coalesce(frequency, 1) AS frequency FROM watch_terms
    QUALIFY row_number() OVER (PARTITION BY lower(term) ORDER BY entry_id DESC) = 1"""


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def strip_punctuation(expr: str) -> str:
    return rf"regexp_replace({expr}, '[!-&(-/:-@\[-`{{-~]', '', 'g')"


def words(expr: str) -> str:
    return (
        f"regexp_extract_all({strip_punctuation(f'lower({expr})')}, '{TOKEN_PATTERN}')"
    )


def expand_legal_suffixes(expr: str, extra_cases: str = "") -> str:
    return rf"""array_to_string([
        CASE part WHEN 'LTD' THEN 'LIMITED' WHEN 'CORP' THEN 'CORPORATION' WHEN 'INC' THEN 'INCORPORATED'
        {extra_cases} ELSE part END FOR part IN regexp_extract_all({expr}, '[\pL\pN_]+|[^\pL\pN_]+')], '')"""


def clean_name(expr: str) -> str:
    return f"regexp_replace(upper({trim_whitespace(expr)}), '{WHITESPACE_PATTERN}+', ' ', 'g')"


def normal_name(expr: str) -> str:
    return f"coalesce({expand_legal_suffixes(clean_name(expr))}, '')"


def level(score: str) -> str:
    return f"CASE WHEN {score} >= 0.7 THEN 'HIGH' WHEN {score} >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END"


def parse_date_ms(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN epoch_ms(try_cast({expr} AS DATE)) END"


def parse_decimal(expr: str) -> str:
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_integer(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def parse_json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^{WHITESPACE_PATTERN}*[{{]') THEN try_cast({expr} AS JSON) END"


def tokenize_with_offsets(source: str, text_col: str) -> str:
    """Build SQL that selects ``(msg_id, start_pos, end_pos, word)`` for each token in ``text_col``."""
    return f"""
        SELECT msg_id, (reach - length(piece))::INT AS start_pos, reach::INT AS end_pos, {strip_punctuation("piece")} AS word
        FROM (SELECT *, sum(length(piece)) OVER (PARTITION BY msg_id ORDER BY place) AS reach
              FROM (SELECT msg_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
                    FROM (SELECT msg_id, regexp_extract_all({text_col}, '{WHITESPACE_PATTERN}+|{TOKEN_PATTERN}') AS pieces FROM {source})))
        WHERE regexp_full_match(word, '{TOKEN_PATTERN}')"""


def match_phrases(source: str, text_col: str, terms_sql: str = TERMS) -> str:
    """Build SQL that selects distinct ``(msg_id, term_key, entity_type, word_count)`` for terms in ``text_col``."""
    return f"""
        SELECT DISTINCT msg_id, term_key, entity_type, word_count
        FROM (SELECT msg_id, unnest([a, a || ' ' || b, a || ' ' || b || ' ' || c]) AS term_key,
                     unnest([1, 2, 3]) AS word_count
              FROM (SELECT msg_id, unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c
                    FROM (SELECT msg_id, {words(text_col)} AS w FROM {source})))
        JOIN ({terms_sql}) USING (term_key)"""


def split_csv_line(expr: str) -> str:
    """Build SQL that splits a CSV line on unquoted commas.

    Splitting on quotes first yields alternating unquoted and quoted segments.
    """
    segments = f"""list_transform(string_split({expr}, '"'), lambda s, i: if(i % 2 = 1, replace(s, ',', chr(1)), s))"""
    return f"string_split(array_to_string({segments}, ''), chr(1))"


def parse_csv_records(source: str) -> str:
    """Build SQL that selects each non-header row with its trimmed ``fields`` and the file's ``header``."""
    return f"""
        SELECT *, first(fields) OVER file AS header
        FROM (SELECT *, [{trim_whitespace("f")} FOR f IN {split_csv_line("line_text")}] AS fields FROM {source})
        WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY row_number() OVER file > 1"""


def get_csv_field(field_name: str) -> str:
    return f"fields[list_position(header, '{field_name}')]"
