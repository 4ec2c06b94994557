"""Shared DuckDB SQL fragments for stopwords, tokenization, categories and record parsing."""

_WHITESPACE = r"[\t-\r\x1c-\x1f\x85\pZ]+"

YEAR = "CAST(nullif(regexp_extract(date, '^[0-9]{4}'), '') AS INTEGER)"
DAY = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%' "
    "THEN TRY_CAST(date[1:10] AS DATE) END"
)
FINITE_STARS = "CASE WHEN isfinite(stars) THEN stars END"
TOKENS = r"regexp_extract_all(coalesce(text, ''), '\pL+')"
WORDS = f"[lower(token) FOR token IN {TOKENS}]"
CATEGORY_LIST = f"""
    CASE WHEN categories <> '' THEN [
        regexp_replace(piece, '^{_WHITESPACE}|{_WHITESPACE}$', '', 'g')
        FOR piece IN string_split(categories, ',')
    ] ELSE [] END"""
FIRST_CHAR = "unicode(business_id)"
FIRST_LAST = "(31 * unicode(business_id) + unicode(business_id[-1]))"

RATED_REVIEWS = "(FROM reviews WHERE isfinite(stars))"
LINKS = """(
    SELECT DISTINCT user_id, business_id FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"""
STOPWORDS = (
    f"(SELECT regexp_replace(line, '{_WHITESPACE}$', '') AS word FROM stopword_lines)"
)


def occurrences(source: str = "reviews") -> str:
    """Build a subquery with one row per ``word`` occurrence in each review, excluding stopwords."""
    return f"""(
        FROM (SELECT * EXCLUDE (text), unnest({WORDS}) AS word FROM {source})
        WHERE word NOT IN {STOPWORDS})"""


def pieces(source: str = "businesses") -> str:
    """Build a subquery that explodes listings into ``category`` rows, indexed by ``piece_no``."""
    return f"""(
        SELECT *, unnest(list) AS category, generate_subscripts(list, 1)::INTEGER AS piece_no
        FROM (SELECT *, {CATEGORY_LIST} AS list FROM {source}))"""


def round_to_one_decimal(expr: str) -> str:
    """Build SQL that rounds the exact binary value of ``expr`` to one decimal, ties to even."""
    return f"CAST(printf('%.1f', {expr}) AS DOUBLE)"


MEMBERSHIPS = f"(SELECT DISTINCT business_id, category FROM {pieces()})"

# DuckDB accepts NaN, Infinity and trailing commas in JSON, so reject them outside string literals.
_STRICT_JSON_VALUE = r"""
    CASE WHEN json_valid(line) AND NOT regexp_matches(
        regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN line END"""


def _parse_records(
    source: str, fields: tuple[str, ...], select_modifier: str = ""
) -> str:
    """Build a subquery that parses JSON lines.

    Each row has the JSON type of the line and of each field, plus the value of each string field.
    """
    json_cols = ", ".join(f"""list_last([
            json_extract(value, '$.*')[place] FOR key, place IN json_keys(value) IF key = '{field}'
        ]) AS {field}_json""" for field in fields)
    typed_cols = ", ".join(
        f"""CASE WHEN list_contains(json_keys(value), '{field}')
                THEN coalesce(json_type({field}_json), 'NULL') END AS {field}_type,
            CASE WHEN {field}_type = 'VARCHAR' THEN {field}_json ->> '$' END AS {field}"""
        for field in fields
    )
    return f"""(
        SELECT * {select_modifier} FROM (
            SELECT *, json_type(value) AS line_type, {typed_cols}
            FROM (SELECT *, {json_cols} FROM (SELECT *, {_STRICT_JSON_VALUE} AS value FROM {source}))))"""


REVIEW_RECORDS = _parse_records(
    "review_lines",
    ("review_id", "user_id", "business_id", "stars", "date", "text"),
    """REPLACE (
        CASE WHEN (stars_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(stars, '-?[0-9]+([.][0-9]+)?'))
                  AND isfinite(TRY_CAST(stars_json ->> '$' AS DOUBLE))
             THEN TRY_CAST(stars_json ->> '$' AS DOUBLE) END AS stars)""",
)
BUSINESS_RECORDS = _parse_records(
    "business_lines", ("business_id", "name", "city", "categories")
)

HAS_PROFILE_FIELDS = (
    f"user_id_type IN ('VARCHAR', 'NULL') AND {YEAR} IS NOT NULL AND text IS NOT NULL"
)
IS_GOOD_REVIEW = (
    f"{HAS_PROFILE_FIELDS} AND business_id IS NOT NULL AND stars IS NOT NULL"
)
GOOD_REVIEWS = f"""(
    SELECT line_id, review_id, user_id, business_id, stars, date, text
    FROM {REVIEW_RECORDS} WHERE {IS_GOOD_REVIEW})"""
GOOD_BUSINESSES = f"""(
    SELECT line_id, business_id, name, city, categories FROM {BUSINESS_RECORDS}
    WHERE business_id IS NOT NULL AND coalesce(categories_type, 'NULL') IN ('VARCHAR', 'NULL'))"""
