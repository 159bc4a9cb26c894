"""DuckDB reference SQL that tests compare the text queries against, limited to the columns SQL can express."""

import string

_LOWERCASE_SQL = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXTS_SQL = "SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents"

QUALITY_MEASURES = rf"""
    WITH texts AS MATERIALIZED (SELECT *, {_WORDS_SQL.format("text")} AS words FROM ({_TEXTS_SQL})),
    words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT row_no, place, word, lead(word, 1) OVER along AS second, lead(word, 2) OVER along AS third
        FROM words WINDOW along AS (PARTITION BY row_no ORDER BY place) QUALIFY third IS NOT NULL
    ),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, word, second, third) > 1),
    covered AS (
        SELECT row_no, count(DISTINCT place + step) AS covered FROM repeated, range(3) AS steps(step) GROUP BY row_no
    )
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM (SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM texts)
    LEFT JOIN covered USING (row_no)
"""

ARCHIVED_PAGES = """
    SELECT
        page_id,
        strlen(payload) AS payload_bytes,
        sha256(payload) AS payload_digest,
        if(strlen(payload) < 100 OR page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
        if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id FROM pages)
"""

DEDUPLICATED_LINES = rf"""
    WITH lines AS (
        SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM ({_TEXTS_SQL}))
    ),
    keyed AS (
        SELECT *, regexp_replace({_LOWERCASE_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
        FROM lines
    ),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM keyed
    )
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY row_no, doc_id
"""

# DuckDB has no CRC-32 function, so compute it bit by bit. 3988292384 is the reversed polynomial.
_CRC32_SQL = """xor(4294967295, list_reduce(
    [4294967295] || flatten(
        [[('0x' || pair)::BIGINT >> shift & 1 FOR shift IN range(8)] FOR pair IN regexp_extract_all(hex(word), '..')]),
    lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384)))"""
_FEATURES_SQL = rf"regexp_extract_all({_LOWERCASE_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

IMPORTANCE_SAMPLE = f"""
    WITH texts AS MATERIALIZED ({_TEXTS_SQL}),
    features AS MATERIALIZED (
        SELECT row_no, unnest({_FEATURES_SQL}) AS word
        FROM (SELECT row_no, text FROM texts UNION ALL SELECT NULL, text FROM benchmark)
    ),
    hashed AS MATERIALIZED (
        FROM features
        JOIN (SELECT word, {_CRC32_SQL} % 10000 AS bucket FROM (SELECT DISTINCT word FROM features)) USING (word)
    ),
    gains AS (
        SELECT bucket, floor(1000 * ln(
            (in_target + 1) * (sum(in_source) OVER () + 10000) / ((in_source + 1) * (sum(in_target) OVER () + 10000))
        )) AS gain
        FROM (SELECT bucket, count(row_no) AS in_source, count(*) - in_source AS in_target FROM hashed GROUP BY bucket)
    ),
    scored AS (
        SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
            weight + floor(-1000 * ln(-ln(
                (('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
            )))::BIGINT AS score
        FROM texts LEFT JOIN (hashed JOIN gains USING (bucket)) USING (row_no) GROUP BY row_no, doc_id
    )
    SELECT * EXCLUDE (place, drawn), if(n_features >= 20 AND place <= drawn, place, NULL) AS rank, n_features AS n_words
    FROM (SELECT *, row_number() OVER (alike ORDER BY score DESC, doc_id) AS place, count(*) OVER alike // 10 AS drawn
          FROM scored WINDOW alike AS (PARTITION BY n_features >= 20))
"""

FILTER_INTERACTIONS = f"""
    WITH RECURSIVE orders(filter_order) AS (
        SELECT '' UNION ALL SELECT filter_order || letter
        FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter) WHERE NOT contains(filter_order, letter)
    ),
    judged AS (
        SELECT doc_id, part, concat(
            if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
        FROM (SELECT *, {_WORDS_SQL.format("text")} AS words
              FROM (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents))
    ),
    steps AS (
        SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
            translate(failed, left(filter_order, step - 1), '') != failed AS is_gone, fails AND NOT is_gone AS goes
        FROM (FROM judged LEFT JOIN labels USING (doc_id)), orders, range(1, 6) AS numbers(step)
        WHERE length(filter_order) = 5
    )
    SELECT
        part,
        filter_order,
        step::INT AS step,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (goes) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (goes AND quality = 1) AS good_lost,
        count(*) FILTER (goes AND toxic = 1) AS toxic_lost,
        (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
    FROM steps GROUP BY part, filter_order, step, letter
"""
