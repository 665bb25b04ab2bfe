"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_MEASURES = rf"""
    WITH worded AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
               list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest(list_transform(range(1, len(words) - 3), lambda i: (i, words[i : i + 4]))) AS found
        FROM worded),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, found[2]) > 1),
    covered AS (SELECT doc_id, count(DISTINCT found[1] + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM worded LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, {_WORDS_SQL} AS words
        FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
              FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                                      lambda i: array_to_string(words[i : i + 4], ' '))) AS shingle
        FROM worded WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id"""

SOURCE_DIVERGENCES = r"""
    WITH filled AS (
        SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents),
    occurrences AS (
        SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM filled),
    kept AS (
        SELECT lang, term, count(*) AS n,
               1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
        FROM occurrences GROUP BY lang, term HAVING count(DISTINCT document) >= 10),
    sources AS (SELECT DISTINCT lang, source FROM filled),
    counts AS (SELECT lang, source, term, count(*) AS found FROM occurrences GROUP BY ALL),
    shares AS (
        SELECT lang, source, term, q, coalesce(found, 0) AS times,
               1 + 1000000000::HUGEINT * (times + 2) // sum(times + 2) OVER (PARTITION BY lang, source) AS p
        FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
    distances AS (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS total
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
    findings AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(total, 0) AS value
        FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
             LEFT JOIN distances USING (lang, source, item)
        WHERE source != item
        UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE times > 0 AND p > q)
    SELECT * REPLACE (value::BIGINT AS value),
           row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM findings QUALIFY part = 'pair' OR rank <= 10"""
