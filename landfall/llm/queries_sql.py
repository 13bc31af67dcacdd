"""DuckDB reference SQL for the parts of `queries` that SQL can express. Not designed to scale."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_METRICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           list_filter(string_split(whole, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest([{{start: n, content: words[n:n + 2]}} FOR n IN range(1, len(words) - 1)], max_depth := 2)
    FROM split),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(3) steps (step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE grams AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS gram
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING similarity >= 0.8),
reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = member),
own AS (
    SELECT doc_id, count(*) AS n, min(other) FILTER (similarity = 1) AS twin FROM links GROUP BY doc_id)
SELECT doc_id, min(member) AS class_id, coalesce(n, 0) AS n_links, count(*) AS class_size,
       least(doc_id, twin) AS copy_of
FROM reached LEFT JOIN own USING (doc_id) GROUP BY doc_id, n, twin"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""

ARCHIVED_PAYLOADS = """
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
             IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
      FROM pages)"""
