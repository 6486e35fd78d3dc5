"""DuckDB reference query for `decontamination`, using an exhaustive join on shingles."""

from chargebook.llm.hashing import UNSPACED_SCRIPT_RANGES

_UNSPACED_CHAR_CLASS = "".join(
    rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in UNSPACED_SCRIPT_RANGES
)
_NORMALIZED_TEXT = (
    rf"regexp_replace(lower(text), '[{_UNSPACED_CHAR_CLASS}]', ' \0 ', 'g')"
)
_WORDS = rf"regexp_extract_all({_NORMALIZED_TEXT}, '[\pL\pN]+') AS words"
_SHINGLES = """unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle"""

CONTAMINATED_DOCUMENTS = f"""
WITH worded AS (
    SELECT item_id, {_WORDS}, least(len(words), 5) AS width FROM benchmark WHERE width > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM (SELECT DISTINCT item_id, {_SHINGLES} FROM worded)
), texts AS (
    SELECT DISTINCT doc_id, {_SHINGLES}
    FROM (SELECT doc_id, {_WORDS} FROM documents), (SELECT DISTINCT width FROM worded)
)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles,
       count(*) / item_shingles AS containment
FROM texts JOIN items USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING containment >= 0.8
"""
