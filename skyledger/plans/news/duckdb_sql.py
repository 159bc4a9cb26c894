"""DuckDB reference SQL for the expected results of the news queries over the input tables."""

from skyledger.functions.duckdb_sql import parse_publication_time, to_utc


def valid_entries(items_sql: str) -> str:
    """Build SQL that keeps items with a valid publication time and replaces null text fields with empty strings."""
    text_columns = ("title", "summary", "url", "image_url", "news_site")
    coalesce_exprs = ", ".join(
        f"coalesce({name}, '') AS {name}" for name in text_columns
    )
    return f"""
        SELECT * REPLACE ({coalesce_exprs}), {parse_publication_time("published_at")} AS published_ts,
            date_trunc('minute', published_ts) AS published_minute
        FROM ({items_sql}) WHERE published_ts IS NOT NULL
    """


def scored_words(entries_sql: str) -> str:
    """Build SQL that returns one row per scored word of each distinct summary in ``entries_sql``."""
    return rf"""
        WITH texts AS (
            SELECT md5(summary) AS text_id,
                regexp_extract_all(replace(lower(summary), '’', ''''), '\pL+(''\pL+)*') AS words
            FROM (SELECT DISTINCT summary FROM ({entries_sql}))),
        tokens AS (
            SELECT text_id, word, lag(word, 1, '') OVER text AS before, lag(word, 2, '') OVER text AS two_before
            FROM (SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
            WINDOW text AS (PARTITION BY text_id ORDER BY place))
        SELECT text_id, tokens.word,
            regexp_full_match(if(modifier.word IS NULL, before, two_before), 'no|not|never|.*n''t') AS is_negated,
            least(1, greatest(-1, scored.polarity * coalesce(modifier.intensity, 1))) * if(is_negated, -0.5, 1) AS value
        FROM tokens
        JOIN sentiment_lexicon AS scored ON scored.word = tokens.word AND NOT scored.is_modifier
        LEFT JOIN (FROM sentiment_lexicon WHERE is_modifier) AS modifier ON modifier.word = before
    """


def with_scores(entries_sql: str) -> str:
    """Build SQL that adds each summary's sentiment ``score`` to the rows of ``entries_sql``."""
    return f"""
        SELECT entries.*, coalesce(mean, 0) AS score FROM ({entries_sql}) AS entries
        LEFT JOIN (SELECT text_id, sum(value) / count(*) AS mean FROM ({scored_words(entries_sql)}) GROUP BY text_id)
            ON text_id = md5(summary)
    """


def star_facts(entries_sql: str) -> str:
    """Build SQL for the fact rows derived from valid entries. The input needs an ``arrival`` column."""
    return f"""
        SELECT DISTINCT title, summary, news_site AS source_name, category AS category_name, published_minute,
            arg_max(url, arrival) OVER story AS url, arg_max(image_url, arrival) OVER story AS img_url, score
        FROM ({with_scores(entries_sql)}) WINDOW story AS (PARTITION BY title, summary)
    """


_ITEMS = f"SELECT * REPLACE ({to_utc('fetched_at')} AS fetched_at), (fetched_at, entry_id) AS arrival FROM news_items"

VALID_ENTRIES = valid_entries(f"SELECT DISTINCT * FROM ({_ITEMS})")

NEWS_STAR_IMPORT = star_facts(VALID_ENTRIES)

DIM_CATEGORY = f"SELECT DISTINCT category AS category_name FROM ({VALID_ENTRIES})"
DIM_SOURCE = f"SELECT DISTINCT news_site AS source_name FROM ({VALID_ENTRIES})"
DIM_SENTIMENT = f"SELECT DISTINCT score FROM ({NEWS_STAR_IMPORT})"
DIM_NEWS_DETAIL = (
    f"SELECT DISTINCT title, summary, url, img_url FROM ({NEWS_STAR_IMPORT})"
)

NEWS_STAR_CHANGE_FEED = f"""
    WITH entries AS MATERIALIZED (
        SELECT *, least(greatest(fetched_at::DATE - DATE '2024-12-30', 0), 3)::INT AS load_no,
            row_number() OVER (PARTITION BY title, summary, news_site, category, published_minute ORDER BY arrival) = 1
                AS is_new_fact
        FROM ({VALID_ENTRIES})),
    after AS (
        SELECT load_no, title, summary, arg_max(url, arrival) AS url, arg_max(image_url, arrival) AS img_url,
            count(*) FILTER (is_new_fact) AS facts_added
        FROM entries GROUP BY ALL),
    compared AS (
        SELECT *, lag(url) OVER story AS old_url, lag(img_url) OVER story AS old_img_url
        FROM after WINDOW story AS (PARTITION BY title, summary ORDER BY load_no))
    SELECT load_no, title, summary,
        CASE WHEN old_url IS NULL THEN 'inserted' WHEN (url, img_url) != (old_url, old_img_url) THEN 'updated'
            WHEN facts_added > 0 THEN 'extended' END AS action,
        old_url, old_img_url, url, img_url, facts_added
    FROM compared WHERE action IS NOT NULL
"""

NEWS_LOAD_JOURNAL = f"""
    SELECT *, (sum(facts_added) OVER (ORDER BY load_no))::BIGINT AS facts
    FROM (SELECT load_no::INT AS load_no, 1 AS attempts, coalesce(sum(facts_added), 0)::BIGINT AS facts_added
          FROM range(4) AS loads(load_no) LEFT JOIN ({NEWS_STAR_CHANGE_FEED}) USING (load_no) GROUP BY ALL)
"""

NEWS_STAR_AS_OF = star_facts(
    f"FROM ({VALID_ENTRIES}) WHERE fetched_at < TIMESTAMP '2024-12-31'"
)

NEWS_QUARANTINE = f"""
    SELECT DISTINCT entry_id, category, news_site, published_at,
        if(coalesce(published_at, '') = '', 'missing', 'invalid') AS reason
    FROM news_items WHERE {parse_publication_time("published_at")} IS NULL
"""

NEWS_SENTIMENT_TREND = f"""
    SELECT entry_id, published_ts, category, score AS sentiment FROM ({with_scores(VALID_ENTRIES)})
    ORDER BY published_ts, entry_id
"""

NEWS_SENTIMENT_DAILY = f"""
    SELECT DISTINCT category_name AS category, day, count(*) OVER today AS facts,
        count(*) FILTER (score > 0) OVER today AS positive, count(*) FILTER (score < 0) OVER today AS negative,
        avg(score) OVER today AS mean_score, count(*) OVER week AS facts_7d, avg(score) OVER week AS mean_score_7d
    FROM (SELECT *, published_minute::DATE AS day FROM ({NEWS_STAR_IMPORT}))
    WINDOW today AS (PARTITION BY category_name, day),
        week AS (PARTITION BY category_name ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

NEWS_SENTIMENT_DRIVERS = f"""
    SELECT date_trunc('week', published_ts)::DATE AS week_start, word, count(*) AS occurrences,
        count(*) FILTER (is_negated) AS negated, count(DISTINCT entry_id) AS entries, sum(part) AS contribution
    FROM ({VALID_ENTRIES})
    JOIN (SELECT *, value / count(*) OVER (PARTITION BY text_id) AS part FROM ({scored_words(VALID_ENTRIES)}))
        ON text_id = md5(summary)
    GROUP BY ALL
"""

NEWS_SOURCE_SCORECARD = f"""
    WITH facts AS (
        SELECT title, summary, news_site, category, published_minute, score,
            min(epoch_us(fetched_at) - epoch_us(published_minute)) / 60e6 AS delay
        FROM ({with_scores(VALID_ENTRIES)}) GROUP BY ALL)
    SELECT news_site AS source_name, count(*) AS facts, count(*) / (SELECT count(*) FROM facts) AS share,
        count(DISTINCT (title, summary)) AS stories, avg(score) AS mean_score, median(delay) AS median_delay_minutes,
        count(*) FILTER (delay > 720) AS late_facts
    FROM facts GROUP BY news_site
"""

NEWS_SOURCE_ALIASES = rf"""
    SELECT site, count(*) AS spellings, first(news_site ORDER BY uses DESC, news_site) AS usual_name,
        sum(uses)::BIGINT AS entries, max(uses) / sum(uses) AS usual_share
    FROM (SELECT news_site, array_to_string(regexp_extract_all(lower(news_site), '\S+'), ' ') AS site, count(*) AS uses
          FROM ({VALID_ENTRIES}) GROUP BY news_site)
    GROUP BY site HAVING spellings > 1
"""

NEWS_SYNDICATED_STORIES = f"""
    SELECT title, summary, count(DISTINCT news_site) AS sources, count(*) AS entries,
        first(news_site ORDER BY published_ts, news_site) AS first_source,
        min(published_ts) AS first_published, max(published_ts) AS last_published
    FROM ({VALID_ENTRIES}) GROUP BY ALL HAVING sources > 1
"""

EXACT_DIMENSION_GROWTH = f"""
    SELECT DISTINCT fetch_date, count(*) OVER today AS delivered,
        count(DISTINCT (title, summary)) OVER today AS stories,
        count(DISTINCT (title, summary)) OVER so_far AS stories_to_date,
        count(DISTINCT news_site) OVER so_far AS sources_to_date
    FROM (SELECT *, fetched_at::DATE AS fetch_date FROM ({valid_entries(_ITEMS)}))
    WINDOW today AS (PARTITION BY fetch_date), so_far AS (ORDER BY fetch_date)
"""

MERGED_STORIES_WITHOUT_NEW_IDS = f"""
    WITH stories AS (
        SELECT title, summary, arg_max(url, arrival) AS url, arg_max(image_url, arrival) AS img_url,
            (SELECT min(news_id) FROM stored_news_details AS stored
             WHERE coalesce(stored.title, '') = entries.title
                 AND coalesce(stored.summary, '') = entries.summary) AS news_id
        FROM ({VALID_ENTRIES}) AS entries GROUP BY title, summary)
    SELECT news_id AS stored_id, stored.title, stored.summary, stories.url, stories.img_url, 'matched' AS action
    FROM stored_news_details AS stored JOIN stories USING (news_id)
    UNION ALL SELECT *, 'kept' FROM stored_news_details ANTI JOIN stories USING (news_id)
    UNION ALL SELECT NULL, title, summary, url, img_url, 'inserted' FROM stories WHERE news_id IS NULL
"""

STORED_SOURCE_IDS = f"""
    SELECT entry_id, news_site AS source_name,
        (SELECT min(source_id) FROM stored_sources AS stored
            WHERE coalesce(stored.source_name, '') = news_site) AS stored_id
    FROM ({VALID_ENTRIES})
"""

NEWS_FACT_APPEND = f"""
    SELECT entry_id, title, news_site AS source_name, category AS category_name, published_minute, score
    FROM ({with_scores(VALID_ENTRIES)})
    ANTI JOIN (
        SELECT coalesce(title, '') AS title, coalesce(summary, '') AS summary, coalesce(source_name, '') AS news_site,
            category_name AS category, {to_utc("published_minute")} AS published_minute
        FROM stored_news_facts JOIN stored_news_details USING (news_id) JOIN stored_sources USING (source_id))
        USING (title, summary, news_site, category, published_minute)
    QUALIFY row_number() OVER (PARTITION BY title, summary, news_site, category, published_minute ORDER BY arrival) = 1
"""
