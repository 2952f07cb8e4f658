"""Expected results of the jobs stated as SQL, in DuckDB's dialect, over the landed tables.

These statements restate what each job returns as plain SQL over the source tables
(``dim_users``, ``dim_artists``, ``dim_tracks``, ``dim_date``, ``fact_streams``,
``load_specs``, ``cdc_marks``), independently of the Spark code, and the tests compare
the jobs' output with them. Jobs whose result is open by design (the stratified
split, the models, the sketches) have none.

Full Unicode upper-casing maps ``ß`` to ``SS``; DuckDB's ``upper`` maps characters
one to one, so the SQL spells that mapping out before upper-casing.
"""

from __future__ import annotations

# --------------------------------------------------------------- gold as CTEs

GOLD_FACT_CTE = """
gold_fact AS (
  SELECT stream_id, user_id, track_id, date_key, listen_duration, stream_timestamp
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY stream_id
      ORDER BY stream_timestamp DESC, user_id DESC NULLS LAST, track_id DESC NULLS LAST,
               date_key DESC NULLS LAST, listen_duration DESC NULLS LAST) AS rn
    FROM fact_streams
    WHERE stream_id IS NOT NULL AND stream_timestamp IS NOT NULL)
  WHERE rn = 1)"""

SILVER_TRACK_CTE = """
silver_track AS (
  SELECT track_id, replace(track_name, '-', ' ') AS track_name, artist_id, duration_sec,
         release_date, explicit,
         CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium'
              ELSE 'high' END AS durationFlag,
         updated_at, landed_at
  FROM dim_tracks)"""

GOLD_TRACK_CTE = SILVER_TRACK_CTE + """,
gold_track AS (
  SELECT *, updated_at AS start_date,
         lead(updated_at) OVER (PARTITION BY track_id ORDER BY updated_at) AS end_date
  FROM (
    SELECT track_id, track_name, artist_id, duration_sec, release_date, explicit,
           durationFlag, updated_at
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY track_id, updated_at
        ORDER BY track_name DESC NULLS LAST, artist_id DESC NULLS LAST,
                 duration_sec DESC NULLS LAST, release_date DESC NULLS LAST,
                 explicit DESC NULLS LAST, durationFlag DESC NULLS LAST) AS rn
      FROM silver_track WHERE track_id IS NOT NULL AND updated_at IS NOT NULL)
    WHERE rn = 1))"""

GOLD_ARTIST_CTE = """
gold_artist AS (
  SELECT *, updated_at AS start_date,
         lead(updated_at) OVER (PARTITION BY artist_id ORDER BY updated_at) AS end_date
  FROM (
    SELECT artist_id, artist_name, genre, country, updated_at
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY artist_id, updated_at
        ORDER BY artist_name DESC NULLS LAST, genre DESC NULLS LAST,
                 country DESC NULLS LAST) AS rn
      FROM dim_artists WHERE artist_id IS NOT NULL AND updated_at IS NOT NULL)
    WHERE rn = 1))"""

SILVER_USER_CTE = """
silver_user AS (
  SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name, email, country,
         subscription_type, updated_at, landed_at
  FROM dim_users)"""

GOLD_USER_CTE = SILVER_USER_CTE + """,
gold_user AS (
  SELECT *, updated_at AS start_date,
         lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS end_date
  FROM (
    SELECT user_id, user_name, email, country, subscription_type, updated_at
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY user_id, updated_at
        ORDER BY user_name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST,
                 subscription_type DESC NULLS LAST) AS rn
      FROM silver_user WHERE user_id IS NOT NULL AND updated_at IS NOT NULL)
    WHERE rn = 1))"""

GOLD_DATE_CTE = """
gold_date AS (
  SELECT *, date AS start_date,
         lead(date) OVER (PARTITION BY date_key ORDER BY date) AS end_date
  FROM (
    SELECT date_key, date, year, month, day, day_name, is_weekend
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY date_key, date
        ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
                 day_name DESC NULLS LAST, is_weekend DESC NULLS LAST) AS rn
      FROM dim_date WHERE date_key IS NOT NULL AND date IS NOT NULL)
    WHERE rn = 1))"""

FEATURES_CTE = """
features AS (
  SELECT t.track_id, coalesce(t.duration_sec, 0) AS duration_sec, t.release_date,
         a.genre, a.country AS artist_country,
         coalesce(c.total_streams, 0) AS total_streams,
         CAST(year(t.release_date) AS INTEGER) AS release_year
  FROM gold_track t
  JOIN gold_artist a ON t.artist_id = a.artist_id AND a.end_date IS NULL
  LEFT JOIN (SELECT track_id, count(stream_id) AS total_streams FROM gold_fact
             GROUP BY track_id) c ON c.track_id = t.track_id
  WHERE t.end_date IS NULL)"""

LABELS_CTE = """
labels AS (
  SELECT track_id, total_streams, release_year,
         CAST(total_streams > (SELECT median(CAST(total_streams AS DOUBLE)) FROM features)
              AS INTEGER) AS is_hit
  FROM features),
predictions AS (
  SELECT *, CAST(release_year IS NOT NULL AND release_year >= 2020 AS INTEGER) AS prediction
  FROM labels)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_MODEL_CTES = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE, FEATURES_CTE)

# ------------------------------------------------------------------ reports

TOP_ARTISTS_BY_STREAMS = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE, """
per_artist AS (
  SELECT a.artist_id, a.artist_name, count(*) AS streams
  FROM gold_fact f
  JOIN gold_track t ON f.track_id = t.track_id AND t.end_date IS NULL
  JOIN gold_artist a ON t.artist_id = a.artist_id AND a.end_date IS NULL
  GROUP BY a.artist_id, a.artist_name)""") + """
SELECT CAST(row_number() OVER (ORDER BY streams DESC, artist_id) AS INTEGER) AS rank,
       artist_id, artist_name, streams
FROM per_artist ORDER BY streams DESC, artist_id LIMIT 3"""

STREAMS_AND_LISTENERS_PER_ARTIST = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE) + """
SELECT a.artist_id, a.artist_name, count(f.stream_id) AS streams,
       count(DISTINCT f.user_id) AS listeners
FROM gold_artist a
LEFT JOIN gold_track t ON t.artist_id = a.artist_id AND t.end_date IS NULL
LEFT JOIN gold_fact f ON f.track_id = t.track_id
WHERE a.end_date IS NULL
GROUP BY a.artist_id, a.artist_name"""

AVERAGE_POP_TRACK_DURATION = _with(GOLD_TRACK_CTE, GOLD_ARTIST_CTE) + """
SELECT 'Pop' AS genre, count(*) AS track_count, avg(duration_sec) AS avg_duration_sec
FROM gold_track t
WHERE t.end_date IS NULL
  AND t.artist_id IN (SELECT artist_id FROM gold_artist WHERE end_date IS NULL AND genre = 'Pop')"""

POP_DURATION_GROUPED = _with(GOLD_TRACK_CTE, GOLD_ARTIST_CTE) + """
SELECT a.genre, count(*) AS track_count, avg(t.duration_sec) AS avg_duration_sec
FROM gold_track t JOIN gold_artist a ON t.artist_id = a.artist_id AND a.end_date IS NULL
WHERE t.end_date IS NULL AND a.genre = 'Pop'
GROUP BY a.genre"""

STREAMS_PER_TRACK = _with(GOLD_FACT_CTE) + """
SELECT track_id, count(stream_id) AS total_streams FROM gold_fact GROUP BY track_id"""

HIT_FEATURE_TABLE = _MODEL_CTES + """
SELECT * FROM features"""

MEDIAN_STREAMS_PER_TRACK = _MODEL_CTES + """
SELECT median(CAST(total_streams AS DOUBLE)) AS median_streams FROM features"""

DURATION_BAND_COUNTS = _with(GOLD_TRACK_CTE) + """
SELECT durationFlag, count(*) AS tracks FROM gold_track WHERE end_date IS NULL
GROUP BY durationFlag"""

DAILY_LISTENING = _with(GOLD_FACT_CTE, GOLD_DATE_CTE) + """
SELECT d.date_key, d.date, count(*) AS streams, sum(f.listen_duration) AS listen_seconds
FROM gold_fact f JOIN gold_date d ON f.date_key = d.date_key AND d.end_date IS NULL
GROUP BY d.date_key, d.date"""

STREAMS_WITH_USER_VERSION = _with(GOLD_FACT_CTE, GOLD_USER_CTE) + """
SELECT f.stream_id, f.user_id, f.stream_timestamp, u.subscription_type, u.country,
       u.start_date AS version_start
FROM gold_fact f
LEFT JOIN gold_user u ON f.user_id = u.user_id AND u.start_date <= f.stream_timestamp
     AND (u.end_date IS NULL OR f.stream_timestamp < u.end_date)"""

EVENTS_AS_THEY_WERE = _with(GOLD_FACT_CTE, GOLD_USER_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE, GOLD_DATE_CTE) + """
SELECT f.stream_id, f.stream_timestamp, f.listen_duration, u.user_id, u.subscription_type,
       t.track_id, t.track_name, a.artist_id, a.genre, d.date_key, d.is_weekend
FROM gold_fact f
LEFT JOIN gold_user u ON f.user_id = u.user_id AND u.start_date <= f.stream_timestamp
     AND (u.end_date IS NULL OR f.stream_timestamp < u.end_date)
LEFT JOIN gold_track t ON f.track_id = t.track_id AND t.start_date <= f.stream_timestamp
     AND (t.end_date IS NULL OR f.stream_timestamp < t.end_date)
LEFT JOIN gold_artist a ON t.artist_id = a.artist_id AND a.start_date <= f.stream_timestamp
     AND (a.end_date IS NULL OR f.stream_timestamp < a.end_date)
LEFT JOIN gold_date d ON d.date = CAST(f.stream_timestamp AS DATE)"""

CURRENT_TRACK_CATALOG = _with(GOLD_TRACK_CTE, GOLD_ARTIST_CTE) + """
SELECT t.track_id, t.track_name, t.duration_sec, t.durationFlag, t.release_date,
       a.artist_id, a.artist_name, a.genre, a.country AS artist_country
FROM gold_track t JOIN gold_artist a ON t.artist_id = a.artist_id AND a.end_date IS NULL
WHERE t.end_date IS NULL"""

TRACK_PLAY_COUNTS = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE) + """
SELECT t.track_id, coalesce(c.n, 0) AS total_streams
FROM gold_track t
LEFT JOIN (SELECT track_id, count(stream_id) AS n FROM gold_fact GROUP BY track_id) c
  ON c.track_id = t.track_id
WHERE t.end_date IS NULL"""

STAR_VIEW = _with(SILVER_TRACK_CTE, SILVER_USER_CTE, """
first_user AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY landed_at, user_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
               subscription_type NULLS FIRST, updated_at NULLS FIRST) AS rn
    FROM silver_user) WHERE rn = 1)""") + """
SELECT f.stream_id, f.listen_duration, u.user_id, u.user_name, t.track_id, t.track_name
FROM fact_streams f
LEFT JOIN first_user u ON f.user_id = u.user_id
LEFT JOIN silver_track t ON f.track_id = t.track_id"""

# --------------------------------------------------------------- hit model

HIT_LABELS = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE, FEATURES_CTE,
                   LABELS_CTE) + """
SELECT track_id, total_streams, is_hit FROM labels"""

HIT_LABEL_COUNTS = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE, FEATURES_CTE,
                         LABELS_CTE) + """
SELECT is_hit, count(*) AS tracks FROM labels GROUP BY is_hit"""

RULE_BASED_HIT_ACCURACY = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE,
                                FEATURES_CTE, LABELS_CTE) + """
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = is_hit) AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE prediction = is_hit)) / count(*) END AS accuracy
FROM predictions"""

RULE_BASED_HIT_REPORT = _with(GOLD_FACT_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE, FEATURES_CTE,
                              LABELS_CTE, """
counts AS (
  SELECT c,
         count(*) FILTER (WHERE prediction = c AND is_hit = c) AS tp,
         count(*) FILTER (WHERE prediction = c) AS pp,
         count(*) FILTER (WHERE is_hit = c) AS support
  FROM predictions, (VALUES (0), (1)) v(c) GROUP BY c),
per_class AS (
  SELECT c, support,
         CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM counts),
scored AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM per_class)""") + """
SELECT CAST(c AS VARCHAR) AS label, precision, recall, f1, support FROM scored
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM scored
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       sum(support)
FROM scored"""

# ------------------------------------------------------- cleaning and rules

UPPER_USER_NAMES = """
SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name FROM dim_users"""

CLEAN_TRACK_NAMES = """
SELECT track_id, updated_at, replace(track_name, '-', ' ') AS track_name FROM dim_tracks"""

DURATION_FLAGS = """
SELECT track_id, duration_sec,
       CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium'
            ELSE 'high' END AS durationFlag
FROM dim_tracks"""

VALID_EMAILS = r"""
SELECT user_id, email,
       coalesce(regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?$'),
                false) AS is_valid_email
FROM dim_users"""

RELEASE_YEARS = """
SELECT track_id, release_date, CAST(year(release_date) AS INTEGER) AS release_year
FROM dim_tracks"""

TRACKS_NUMERIC_NULLS_AS_ZERO = """
SELECT coalesce(track_id, 0) AS track_id, track_name, coalesce(artist_id, 0) AS artist_id,
       coalesce(duration_sec, 0) AS duration_sec, release_date, explicit, updated_at,
       landed_at
FROM dim_tracks"""

TRACKS_WITHOUT_EXPLICIT = """
SELECT track_id, track_name, artist_id, duration_sec, release_date, updated_at, landed_at
FROM dim_tracks"""

USERS_PASSING_KEY_RULE = """
SELECT * FROM dim_users WHERE coalesce(user_id IS NOT NULL, false)"""

KEY_RULE_COUNTS = """
SELECT 'dim_users' AS table_name, 'rule no 1' AS rule_name,
       count(*) FILTER (WHERE user_id IS NOT NULL) AS passed,
       count(*) FILTER (WHERE user_id IS NULL) AS failed
FROM dim_users
UNION ALL
SELECT 'dim_artists', 'rule no 1',
       count(*) FILTER (WHERE artist_id IS NOT NULL), count(*) FILTER (WHERE artist_id IS NULL)
FROM dim_artists"""

# ------------------------------------------------------------------- gold

GOLD_USER_HISTORY = _with(GOLD_USER_CTE) + "\nSELECT * FROM gold_user"
GOLD_ARTIST_HISTORY = _with(GOLD_ARTIST_CTE) + "\nSELECT * FROM gold_artist"
GOLD_TRACK_HISTORY = _with(GOLD_TRACK_CTE) + "\nSELECT * FROM gold_track"
GOLD_DATE_HISTORY = _with(GOLD_DATE_CTE) + "\nSELECT * FROM gold_date"
GOLD_FACT_LATEST = _with(GOLD_FACT_CTE) + "\nSELECT * FROM gold_fact"

# ------------------------------------------------------ reports by catalog name

_ALL_GOLD = _with(GOLD_FACT_CTE, GOLD_USER_CTE, GOLD_TRACK_CTE, GOLD_ARTIST_CTE, GOLD_DATE_CTE)

_REFERENCES = [("factstream", "gold_fact", "user_id", "dimuser", "gold_user"),
               ("factstream", "gold_fact", "track_id", "dimtrack", "gold_track"),
               ("factstream", "gold_fact", "date_key", "dimdate", "gold_date"),
               ("dimtrack", "(SELECT * FROM gold_track WHERE end_date IS NULL)", "artist_id", "dimartist", "gold_artist")]

ROWS_WITHOUT_REFERENCE = _ALL_GOLD + " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{key}' AS key_column, '{parent}' AS parent_table, count(*) AS child_rows,
       count(*) FILTER (c.{key} IS NULL) AS null_refs,
       count(*) FILTER (c.{key} IS NOT NULL AND p.{key} IS NULL) AS unknown_refs,
       count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS unknown_keys
FROM {rows} c LEFT JOIN (SELECT DISTINCT {key} FROM {known}) p ON c.{key} = p.{key}"""
    for child, rows, key, parent, known in _REFERENCES)

PLAN_SWITCHES_PER_MONTH = _with(GOLD_USER_CTE, """
plans AS (
  SELECT start_date, upper(trim(subscription_type, ' ')) AS to_plan,
         lag(upper(trim(subscription_type, ' '))) OVER w AS from_plan, row_number() OVER w AS version
  FROM gold_user WINDOW w AS (PARTITION BY user_id ORDER BY start_date))""") + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, from_plan, to_plan, count(*) AS switches
FROM plans WHERE version > 1 AND from_plan IS DISTINCT FROM to_plan GROUP BY ALL"""

LISTENING_PER_MONTH_GENRE_AND_PLAN = _ALL_GOLD + """
SELECT CAST(date_trunc('month', f.stream_timestamp) AS DATE) AS month, a.genre, u.subscription_type,
       count(*) AS streams, count(DISTINCT f.user_id) AS listeners, sum(f.listen_duration) AS listen_seconds
FROM gold_fact f
LEFT JOIN gold_track t ON f.track_id = t.track_id AND t.end_date IS NULL
LEFT JOIN gold_artist a ON t.artist_id = a.artist_id AND a.end_date IS NULL
LEFT JOIN gold_user u ON f.user_id = u.user_id AND u.start_date <= f.stream_timestamp
     AND (u.end_date IS NULL OR f.stream_timestamp < u.end_date)
GROUP BY ALL"""

RETENTION_PER_COHORT = _with(GOLD_FACT_CTE, """
heard AS (SELECT DISTINCT user_id, date_trunc('month', stream_timestamp) AS month FROM gold_fact WHERE user_id IS NOT NULL)""", """
cohorts AS (SELECT user_id, min(month) AS cohort FROM heard GROUP BY user_id)""", """
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)""") + """
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS listeners, any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM heard JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY ALL"""

# ----------------------------------------------------------------- extract

TRACKS_IN_SINK_TYPES = """
SELECT track_id, left(track_name, 30) AS track_name, artist_id, CAST(duration_sec AS BIGINT) AS duration_sec,
       CAST(release_date AS TIMESTAMP) AS release_date, explicit, updated_at, CAST(landed_at AS DATE) AS landed_at
FROM dim_tracks"""

FACTS_ABOVE_MARK = """
SELECT f.* FROM fact_streams f
WHERE f.stream_timestamp > (SELECT CAST(cdc AS TIMESTAMP) FROM cdc_marks
                            WHERE source_table = 'fact_streams')"""

TRACKS_FROM_BACKFILL_DATE = """
SELECT t.* FROM dim_tracks t
WHERE t.updated_at > (SELECT CAST(from_date AS TIMESTAMP) FROM load_specs
                      WHERE source_table = 'dim_tracks')"""

ALL_DATES = "SELECT * FROM dim_date"

USERS_ABOVE_MARK = """
SELECT u.* FROM dim_users u
WHERE u.updated_at > (SELECT CAST(cdc AS TIMESTAMP) FROM cdc_marks
                      WHERE source_table = 'dim_users')"""


def _load_row(table: str, col: str, is_date: bool = False) -> str:
    fmt = "'%Y-%m-%d'" if is_date else "'%Y-%m-%d %H:%M:%S.%f'"
    cast = "DATE" if is_date else "TIMESTAMP"
    return f"""
SELECT '{table}' AS source_table, count(x.{col}) AS rows_landed, m.cdc AS old_mark,
       CASE WHEN count(x.{col}) = 0 THEN m.cdc
            ELSE strftime(greatest(max(x.{col}), coalesce(CAST(m.cdc AS {cast}), max(x.{col}))),
                          {fmt}) END AS new_mark
FROM (SELECT (SELECT cdc FROM cdc_marks WHERE source_table = '{table}') AS cdc) m
LEFT JOIN {table} x ON x.{col} > coalesce(
    CAST(nullif((SELECT from_date FROM load_specs WHERE source_table = '{table}'), '') AS {cast}),
    CAST(m.cdc AS {cast}),
    CAST('0001-01-01' AS {cast}))
GROUP BY m.cdc"""


LOAD_LOOP_RESULTS = " UNION ALL ".join([
    _load_row("dim_users", "updated_at"), _load_row("dim_tracks", "updated_at"),
    _load_row("dim_date", "date", True), _load_row("dim_artists", "updated_at"),
    _load_row("fact_streams", "stream_timestamp")])

# ---------------------------------------------------------- silver streams

ALL_FACTS = "SELECT * FROM fact_streams"

SILVER_TRACKS = _with(SILVER_TRACK_CTE) + """
SELECT track_id, track_name, artist_id, duration_sec, release_date, explicit, updated_at,
       landed_at, durationFlag FROM silver_track"""

FIRST_SEEN_USERS = _with(SILVER_USER_CTE) + """
SELECT user_id, user_name, email, country, subscription_type, updated_at, landed_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY landed_at, user_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
             subscription_type NULLS FIRST, updated_at NULLS FIRST) AS rn
  FROM silver_user) WHERE rn = 1"""

FIRST_SEEN_USER_VERSIONS = _with(SILVER_USER_CTE) + """
SELECT user_id, user_name, email, country, subscription_type, updated_at, landed_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, updated_at
    ORDER BY landed_at, user_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
             subscription_type NULLS FIRST) AS rn
  FROM silver_user) WHERE rn = 1"""

FIRST_SEEN_ARTISTS = """
SELECT artist_id, artist_name, genre, country, updated_at, landed_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY landed_at, artist_name NULLS FIRST, genre NULLS FIRST, country NULLS FIRST,
             updated_at NULLS FIRST) AS rn
  FROM dim_artists) WHERE rn = 1"""

FIRST_SEEN_STREAMS = """
SELECT stream_id, user_id, track_id, date_key, listen_duration, stream_timestamp, landed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY stream_id
    ORDER BY landed_at, user_id::VARCHAR NULLS FIRST, track_id::VARCHAR NULLS FIRST, date_key::VARCHAR NULLS FIRST,
             listen_duration::VARCHAR NULLS FIRST, stream_timestamp NULLS FIRST) AS rn
  FROM fact_streams) WHERE rn = 1"""

STAGED_USERS = FIRST_SEEN_USERS.replace(
    "FROM silver_user) WHERE rn = 1", "FROM silver_user) WHERE rn = 1 AND user_id IS NOT NULL")

TRACKS_WITH_EVOLVED_SCHEMA = "SELECT * FROM dim_tracks"

TRACKS_WITH_RESCUED_EXPLICIT = """
SELECT track_id, track_name, artist_id, duration_sec, release_date, updated_at, landed_at,
       CASE WHEN explicit IS NULL THEN NULL
            WHEN explicit THEN '{"explicit":true}' ELSE '{"explicit":false}' END AS _rescued_data
FROM dim_tracks"""

# Whole minutes and seconds, as text, do not fit the integer column.
_LONG_TEXT = "landed_at >= TIMESTAMP '2025-01-01' AND duration_sec >= 300"

TRACKS_WITH_RESCUED_DURATIONS = f"""
SELECT * REPLACE (CASE WHEN {_LONG_TEXT} THEN NULL ELSE duration_sec END AS duration_sec),
       CASE WHEN {_LONG_TEXT}
            THEN '{{"duration_sec":"' || duration_sec // 60 || ':' || lpad(CAST(duration_sec % 60 AS VARCHAR), 2, '0') || '"}}'
       END AS _rescued_data
FROM dim_tracks"""

# ------------------------------------------------------------------ audits

_CHANGE_COLUMNS = [("dim_users", "updated_at"), ("dim_artists", "updated_at"),
                   ("dim_tracks", "updated_at"), ("fact_streams", "stream_timestamp")]

RUNS_PER_TABLE = " UNION ALL ".join(f"""
SELECT '{t}' AS source_table, landed_at, count(*) AS rows, min({c}) AS min_change,
       max({c}) AS max_change
FROM {t} GROUP BY landed_at""" for t, c in _CHANGE_COLUMNS)

LATE_ROWS_PER_TABLE = " UNION ALL ".join(f"""
SELECT '{t}' AS source_table, count(*) AS rows,
       count(*) FILTER (WHERE landed_at > {c} + INTERVAL 24 HOUR) AS late_rows,
       CAST(max(floor(date_diff('microsecond', {c}, landed_at) / 86400000000.0)) AS INTEGER)
         AS max_days_late
FROM {t}""" for t, c in _CHANGE_COLUMNS)

GOLD_ROW_COUNTS = _with(GOLD_USER_CTE, GOLD_ARTIST_CTE, GOLD_TRACK_CTE, GOLD_DATE_CTE,
                        GOLD_FACT_CTE) + """
SELECT 'gold_dim_user' AS gold_table, count(*) AS rows FROM gold_user
UNION ALL SELECT 'gold_dim_artist', count(*) FROM gold_artist
UNION ALL SELECT 'gold_dim_track', count(*) FROM gold_track
UNION ALL SELECT 'gold_dim_date', count(*) FROM gold_date
UNION ALL SELECT 'gold_fact_stream', count(*) FROM gold_fact"""

STAGED_USER_RULE_COUNTS = FIRST_SEEN_USERS.replace(
    "SELECT user_id, user_name, email, country, subscription_type, updated_at, landed_at FROM (",
    "SELECT 'dim_users' AS table_name, 'rule no 1' AS rule_name,\n"
    "       count(*) FILTER (WHERE user_id IS NOT NULL) AS passed,\n"
    "       count(*) FILTER (WHERE user_id IS NULL) AS failed FROM (", 1)


def _mark_of_max(table: str, col: str, fmt: str) -> str:
    return f"""
SELECT '{table}' AS source_table, CAST(0 AS BIGINT) AS rows_landed,
       strftime(max({col}), '{fmt}') AS mark_before, strftime(max({col}), '{fmt}') AS mark_after
FROM {table}"""


_TS, _DAY = "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d"
LOADS_AT_GREATEST_MARKS = " UNION ALL ".join([
    _mark_of_max("dim_users", "updated_at", _TS), _mark_of_max("dim_tracks", "updated_at", _TS),
    _mark_of_max("dim_date", "date", _DAY), _mark_of_max("dim_artists", "updated_at", _TS),
    _mark_of_max("fact_streams", "stream_timestamp", _TS)])
