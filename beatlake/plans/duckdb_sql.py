"""The same queries stated in DuckDB SQL over the landed tables, as an independent check.

Each constant is one statement over views named like the stored tables
(``page_view_topic``, ``run_history``, ...).  Validity is restated with
DuckDB's JSON functions: the value must decode as UTF-8, be valid JSON of
type OBJECT, and every present field must have a JSON type that fits its
declared type (integers in range, numbers, booleans, any scalar as text).
"""

from __future__ import annotations

from beatlake.functions.payload import LISTENS, LOGINS, PAGE_VIEWS, STATUS_CHANGES, Topic
from pyspark.sql import types as T


def _fits(field: str, dtype: T.DataType) -> str:
    jt = f"try(json_type(txt, '$.{field}'))"
    raw = f"try(json_extract_string(txt, '$.{field}'))"
    if isinstance(dtype, T.LongType):
        ok = f"({jt} = 'BIGINT' OR ({jt} = 'UBIGINT' AND TRY_CAST({raw} AS UBIGINT) <= 9223372036854775807))"
    elif isinstance(dtype, T.IntegerType):
        ok = (f"(({jt} = 'BIGINT' AND TRY_CAST({raw} AS BIGINT) >= -2147483648) OR "
              f"({jt} = 'UBIGINT' AND TRY_CAST({raw} AS UBIGINT) <= 2147483647))")
    elif isinstance(dtype, T.DoubleType):
        ok = f"{jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    elif isinstance(dtype, T.BooleanType):
        ok = f"{jt} = 'BOOLEAN'"
    else:
        return "TRUE"
    return f"({jt} IS NULL OR {jt} = 'NULL' OR {ok})"


def _extract(field: str, dtype: T.DataType) -> str:
    raw = f"try(json_extract_string(txt, '$.{field}'))"
    sql_type = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE", T.BooleanType: "BOOLEAN"}
    for cls, name in sql_type.items():
        if isinstance(dtype, cls):
            return f'TRY_CAST({raw} AS {name}) AS "{field}"'
    return f'{raw} AS "{field}"'


def classified_sql(topic: Topic) -> str:
    """Every delivery of a topic with ``valid`` and, for valid ones, the typed payload fields."""
    checks = " AND ".join(_fits(n, t) for n, t in topic.fields)
    fields = ", ".join(
        f"CASE WHEN valid THEN {_extract(n, t).rsplit(' AS ', 1)[0]} END AS \"{n}\"" for n, t in topic.fields
    )
    return f"""
    (SELECT kafka_partition, kafka_offset, ingested_at, valid, {fields}
     FROM (SELECT *, coalesce(is_obj AND {checks}, FALSE) AS valid
           FROM (SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS ingested_at, txt,
                        coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', FALSE) AS is_obj
                 FROM (SELECT *, try(decode(value)) AS txt FROM {topic.table}))))"""


def valid_once_sql(topic: Topic) -> str:
    """Valid events of a topic, one per (partition, offset)."""
    return f"""
    (SELECT * FROM {classified_sql(topic)} WHERE valid
     QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY ingested_at) = 1)"""


def _bucket(ts: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


def _health(source: str, ts: str) -> str:
    return f"""
    SELECT {_bucket(ts, 300)} AS window_start, {_bucket(ts, 300)} + INTERVAL 5 MINUTE AS window_end,
           count(DISTINCT "userId") AS active_users,
           count(DISTINCT CASE WHEN "level" = 'paid' THEN "userId" END) AS paid_users,
           count(DISTINCT CASE WHEN "level" = 'free' THEN "userId" END) AS free_users,
           count(*) FILTER (WHERE "page" = 'NextSong') AS total_listens,
           count(*) AS total_page_views,
           count(*) FILTER (WHERE "status" >= 400) AS total_errors
    FROM {source} WHERE {ts} IS NOT NULL GROUP BY 1, 2"""


PLATFORM_HEALTH_BY_ARRIVAL_WINDOW = _health(valid_once_sql(PAGE_VIEWS), "ingested_at")

PLATFORM_HEALTH_BY_EVENT_WINDOW = _health(
    f"(SELECT *, make_timestamp(ts * 1000) AS event_time FROM {valid_once_sql(PAGE_VIEWS)})", "event_time"
)

HEALTH_RATIOS_BY_WINDOW = f"""
    SELECT window_start, window_end, paid_users, free_users,
           CASE WHEN free_users = 0 THEN NULL ELSE paid_users / free_users END AS paid_free_ratio,
           100.0 * total_errors / total_page_views AS error_rate
    FROM ({PLATFORM_HEALTH_BY_ARRIVAL_WINDOW})"""


def _plays(ts: str) -> str:
    source = f"(SELECT *, make_timestamp(ts * 1000) AS event_time FROM {valid_once_sql(LISTENS)})"
    return f"""
    SELECT {_bucket(ts, 300)} AS window_start, {_bucket(ts, 300)} + INTERVAL 5 MINUTE AS window_end,
           md5("artist" || '||' || "song") AS song_id, count(*) AS play_count
    FROM {source} WHERE "artist" IS NOT NULL AND "song" IS NOT NULL AND {ts} IS NOT NULL GROUP BY 1, 2, 3"""


SONG_PLAYS_BY_ARRIVAL_WINDOW = _plays("ingested_at")
SONG_PLAYS_BY_EVENT_WINDOW = _plays("event_time")

SONG_PLAYS_ADDED_TO_STORED = f"""
    SELECT window_start, max(window_end) AS window_end, song_id, sum(play_count) AS play_count
    FROM (SELECT * FROM ({SONG_PLAYS_BY_ARRIVAL_WINDOW})
          UNION ALL SELECT window_start, window_end, song_id, CAST(play_count AS BIGINT) FROM song_plays_prior)
    GROUP BY window_start, song_id"""

USER_ACTIVITY_BY_ARRIVAL_WINDOW = f"""
    SELECT {_bucket('ingested_at', 300)} AS window_start, {_bucket('ingested_at', 300)} + INTERVAL 5 MINUTE AS window_end,
           sha256(CAST("userId" AS VARCHAR) || 'test-salt') AS user_pseudo_id,
           count(DISTINCT "song") FILTER (WHERE is_view = 0) AS songs_played,
           coalesce(sum("duration") FILTER (WHERE is_view = 0), 0.0) AS listen_duration,
           count(*) FILTER (WHERE is_view = 1) AS page_views
    FROM (SELECT ingested_at, "userId", "song", "duration", 0 AS is_view FROM {valid_once_sql(LISTENS)}
          UNION ALL SELECT ingested_at, "userId", NULL, NULL, 1 FROM {valid_once_sql(PAGE_VIEWS)})
    GROUP BY 1, 2, 3"""


def _dlq_counts(topics: tuple[Topic, ...]) -> str:
    parts = [
        f"""SELECT '{t.name}' AS topic, count(*) FILTER (WHERE valid) AS valid_count,
                   count(*) FILTER (WHERE NOT valid) AS dead_count
            FROM {classified_sql(t)}
            WHERE ingested_at BETWEEN TIMESTAMPTZ '2026-03-05 11:00:00+00' AND TIMESTAMPTZ '2026-03-05 12:00:00+00'"""
        for t in topics
    ]
    union = " UNION ALL ".join(parts)
    return f"""
    SELECT topic, valid_count, dead_count,
           CASE WHEN valid_count + dead_count = 0 THEN NULL ELSE 100.0 * dead_count / (valid_count + dead_count) END AS error_rate,
           coalesce(100.0 * dead_count / nullif(valid_count + dead_count, 0) > 20, FALSE) AS alert
    FROM ({union})"""


DEAD_LETTER_RATE_LAST_HOUR = _dlq_counts((LISTENS, PAGE_VIEWS))
DEAD_LETTER_RATE_LAST_HOUR_ALL_TOPICS = _dlq_counts((LISTENS, PAGE_VIEWS, LOGINS, STATUS_CHANGES))

DEAD_LETTER_RATE_BY_HOUR = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS topic, {_bucket('ingested_at', 3600)} AS hour_start,
               count(*) FILTER (WHERE valid) AS valid_count, count(*) FILTER (WHERE NOT valid) AS dead_count,
               100.0 * count(*) FILTER (WHERE NOT valid) / count(*) AS error_rate,
               100.0 * count(*) FILTER (WHERE NOT valid) / count(*) > 20 AS alert
        FROM {classified_sql(t)} GROUP BY 1, 2"""
    for t in (LISTENS, PAGE_VIEWS)
)

DELIVERIES_PER_ARRIVAL_MINUTE = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS topic, {_bucket('"timestamp"', 60)} AS window_start,
               {_bucket('"timestamp"', 60)} + INTERVAL 1 MINUTE AS window_end,
               count(*) AS deliveries, count(DISTINCT ("partition", "offset")) AS distinct_records
        FROM {t.table} GROUP BY 1, 2, 3"""
    for t in (PAGE_VIEWS, LISTENS, LOGINS, STATUS_CHANGES)
)

LATE_EVENTS_BY_ARRIVAL_DAY = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS topic, CAST(to_timestamp(floor(epoch(ingested_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
               count(*) AS records,
               count(*) FILTER (WHERE epoch_us(ingested_at) - ts * 1000 > 60000000) AS late_records,
               count(*) FILTER (WHERE epoch_us(ingested_at) < ts * 1000) AS early_records,
               100.0 * count(*) FILTER (WHERE epoch_us(ingested_at) - ts * 1000 > 60000000) / count(*) AS late_pct
        FROM {valid_once_sql(t)} WHERE ts IS NOT NULL GROUP BY 1, 2"""
    for t in (PAGE_VIEWS, LISTENS, LOGINS, STATUS_CHANGES)
)

RESUME_MARKERS = """
    SELECT bucket_name, table_name,
           coalesce(arg_max(CASE WHEN ok THEN marker END, CASE WHEN ok THEN (processed_at, marker) END),
                    TIMESTAMPTZ '1900-02-03 00:00:00+00') AS marker,
           max(CASE WHEN ok THEN processed_at END) AS marker_logged_at
    FROM (SELECT bucket_name, table_name, processed_at, status = 'SUCCESS' AS ok,
                 CASE WHEN regexp_full_match(max_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                      THEN CAST(max_timestamp || '+00' AS TIMESTAMPTZ) END AS marker
          FROM run_history)
    GROUP BY bucket_name, table_name"""

SHARED_SONG_KEYS = f"""
    SELECT song_id, artist_name, song_name, plays FROM (
        SELECT md5("artist" || '||' || "song") AS song_id, "artist" AS artist_name, "song" AS song_name, count(*) AS plays,
               count(*) OVER (PARTITION BY md5("artist" || '||' || "song")) AS pairs
        FROM {valid_once_sql(LISTENS)} WHERE "artist" IS NOT NULL AND "song" IS NOT NULL GROUP BY "artist", "song")
    WHERE pairs > 1"""

# Query name -> statement.
BY_QUERY = {
    "platform_health_windows": PLATFORM_HEALTH_BY_ARRIVAL_WINDOW,
    "platform_health_event_time": PLATFORM_HEALTH_BY_EVENT_WINDOW,
    "health_ratios": HEALTH_RATIOS_BY_WINDOW,
    "song_plays_windows": SONG_PLAYS_BY_ARRIVAL_WINDOW,
    "song_plays_event_time": SONG_PLAYS_BY_EVENT_WINDOW,
    "user_activity_windows": USER_ACTIVITY_BY_ARRIVAL_WINDOW,
    "dlq_rate_alert": DEAD_LETTER_RATE_LAST_HOUR,
    "dlq_rate_alert_all_topics": DEAD_LETTER_RATE_LAST_HOUR_ALL_TOPICS,
    "dlq_rate_hourly": DEAD_LETTER_RATE_BY_HOUR,
    "ingest_rate_per_minute": DELIVERIES_PER_ARRIVAL_MINUTE,
    "late_event_share": LATE_EVENTS_BY_ARRIVAL_DAY,
    "batch_resume_markers": RESUME_MARKERS,
    "song_id_collisions": SHARED_SONG_KEYS,
}


def _vault(topics: tuple[Topic, ...]) -> str:
    parts = " UNION ALL ".join(
        f"""SELECT "userId", "firstName", "lastName", "zip", "lon", "lat",
                   ("ts" IS NOT NULL, coalesce("ts", 0), kafka_partition, kafka_offset, {rank}) AS ord
            FROM {valid_once_sql(t)} WHERE "userId" IS NOT NULL"""
        for rank, t in enumerate(topics)
    )
    return f"""
    SELECT "userId", v.firstName AS "firstName", v.lastName AS "lastName", v.zip AS "zip", v.lon AS "lon", v.lat AS "lat",
           sha256(CAST("userId" AS VARCHAR) || 'test-salt') AS user_pseudo_id,
           TIMESTAMPTZ '2026-03-07 00:00:00+00' AS updated_at
    FROM (SELECT "userId", arg_max({{'firstName': "firstName", 'lastName': "lastName", 'zip': "zip", 'lon': "lon", 'lat': "lat"}}, ord) AS v
          FROM ({parts}) GROUP BY "userId")"""


IDENTITY_VAULT_CONSUMED_TOPICS = _vault((PAGE_VIEWS, LISTENS))
IDENTITY_VAULT_ALL_TOPICS = _vault((PAGE_VIEWS, LISTENS, LOGINS, STATUS_CHANGES))

SONG_CATALOG_FIRST_PLAYS = f"""
    SELECT song_id, v.song AS song_name, v.artist AS artist_name, v.duration AS song_duration
    FROM (SELECT md5("artist" || '||' || "song") AS song_id,
                 arg_min({{'song': "song", 'artist': "artist", 'duration': "duration"}},
                         ("ts" IS NULL, coalesce("ts", 0), kafka_partition, kafka_offset)) AS v
          FROM {valid_once_sql(LISTENS)} WHERE "artist" IS NOT NULL AND "song" IS NOT NULL GROUP BY 1)"""

SONG_DIMENSION_WITH_NEW_SONGS = f"""
    SELECT song_id, song_name, artist_name, song_duration FROM dim_song_prior
    UNION ALL
    SELECT c.* FROM ({SONG_CATALOG_FIRST_PLAYS}) c WHERE c.song_id NOT IN (SELECT song_id FROM dim_song_prior)"""

REFINED_TOPIC_QUALITY = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS topic, count(*) AS row_count, count(*) FILTER (WHERE "userId" IS NULL) AS null_pseudo_rows,
               CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE "userId" IS NULL) / count(*) END AS null_pct,
               coalesce(count(*) >= 1 AND 100.0 * count(*) FILTER (WHERE "userId" IS NULL) / nullif(count(*), 0) <= 10, FALSE) AS passed
        FROM {valid_once_sql(t)}"""
    for t in (LISTENS, PAGE_VIEWS)
)

BY_QUERY.update(
    {
        "quality_gate": REFINED_TOPIC_QUALITY,
    }
)


TOP_TEN_SONGS_PER_WINDOW = f"""
    SELECT r.window_start, r.window_end, CAST(r.rank AS INTEGER) AS rank, r.song_id,
           coalesce(d.song_name, c.song_name) AS song_name, coalesce(d.artist_name, c.artist_name) AS artist_name,
           r.play_count
    FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY play_count DESC, song_id) AS rank
          FROM ({SONG_PLAYS_BY_ARRIVAL_WINDOW})) r
    LEFT JOIN dim_song_prior d ON d.song_id = r.song_id
    LEFT JOIN ({SONG_CATALOG_FIRST_PLAYS}) c ON c.song_id = r.song_id
    WHERE r.rank <= 10"""

PLAN_PERIODS = f"""
    WITH l AS (
        SELECT sha256(CAST("userId" AS VARCHAR) || 'test-salt') AS user_pseudo_id, lower(trim("level")) AS level,
               "ts", kafka_partition, kafka_offset
        FROM {valid_once_sql(LISTENS)}
        WHERE "userId" IS NOT NULL AND "ts" IS NOT NULL AND lower(trim("level")) IN ('free', 'paid')),
    f AS (
        SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS new_run
        FROM l WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY "ts", kafka_partition, kafka_offset)),
    g AS (
        SELECT *, sum(new_run) OVER (PARTITION BY user_pseudo_id ORDER BY "ts", kafka_partition, kafka_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM f),
    v AS (
        SELECT user_pseudo_id, version, any_value(level) AS level, min("ts") AS start_ms, count(*) AS listen_count
        FROM g GROUP BY user_pseudo_id, version)
    SELECT user_pseudo_id, level, make_timestamp(start_ms * 1000) AS start_ts,
           make_timestamp(lead(start_ms) OVER (PARTITION BY user_pseudo_id ORDER BY version) * 1000) AS end_ts,
           lead(start_ms) OVER (PARTITION BY user_pseudo_id ORDER BY version) IS NULL AS is_current,
           listen_count
    FROM v"""


def _kpi_fields() -> str:
    obj = "coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', FALSE)"

    def field(name: str) -> str:
        return f"CASE WHEN {obj} THEN try(json_extract_string(txt, '$.{name}')) END"

    return f"""
    (SELECT "timestamp" AS arrival, {field('userId')} AS userId, {field('song')} AS song,
            TRY_CAST({field('duration')} AS DOUBLE) AS duration, lower(trim({field('level')})) AS level
     FROM (SELECT *, try(decode(value)) AS txt FROM {LISTENS.table}))"""


SLIDING_LISTEN_KPIS_EXACT = f"""
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
           count(DISTINCT userId) AS active_user, avg(duration) AS avg_duration,
           100.0 * count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_users_ratio,
           count(DISTINCT song) AS total_songs
    FROM (SELECT *, {_bucket('arrival', 30)} - INTERVAL (30 * k) SECOND AS window_start
          FROM {_kpi_fields()}, range(10) t(k))
    GROUP BY window_start"""

LATEST_LISTEN_KPI_WINDOW = f"""
    SELECT window_start, window_end, active_user, coalesce(avg_duration, 0) AS avg_duration,
           coalesce(paid_users_ratio, 0) AS paid_users_ratio, total_songs
    FROM ({SLIDING_LISTEN_KPIS_EXACT}) ORDER BY window_end DESC LIMIT 1"""

BY_QUERY.update(
    {
        "trending_songs": TOP_TEN_SONGS_PER_WINDOW,
        "sliding_kpis_exact": SLIDING_LISTEN_KPIS_EXACT,
        "latest_kpi_window": LATEST_LISTEN_KPI_WINDOW,
    }
)


def _activity(ts_expr: str) -> str:
    listens = f"(SELECT *, {ts_expr} AS t FROM {valid_once_sql(LISTENS)})"
    views = f"(SELECT *, {ts_expr} AS t FROM {valid_once_sql(PAGE_VIEWS)})"
    return f"""
    SELECT {_bucket('t', 300)} AS window_start, {_bucket('t', 300)} + INTERVAL 5 MINUTE AS window_end,
           sha256(CAST("userId" AS VARCHAR) || 'test-salt') AS user_pseudo_id,
           count(DISTINCT "song") FILTER (WHERE is_view = 0) AS songs_played,
           coalesce(sum("duration") FILTER (WHERE is_view = 0), 0.0) AS listen_duration,
           count(*) FILTER (WHERE is_view = 1) AS page_views
    FROM (SELECT t, "userId", "song", "duration", 0 AS is_view FROM {listens} WHERE t IS NOT NULL
          UNION ALL SELECT t, "userId", NULL, NULL, 1 FROM {views} WHERE t IS NOT NULL)
    GROUP BY 1, 2, 3"""


USER_ACTIVITY_BY_EVENT_WINDOW = _activity("make_timestamp(\"ts\" * 1000)")

USER_ACTIVITY_ADDED_TO_STORED = f"""
    SELECT window_start, max(window_end) AS window_end, user_pseudo_id, sum(songs_played) AS songs_played,
           sum(listen_duration) AS listen_duration, sum(page_views) AS page_views
    FROM (SELECT * FROM ({USER_ACTIVITY_BY_ARRIVAL_WINDOW})
          UNION ALL SELECT window_start, window_end, user_pseudo_id, CAST(songs_played AS BIGINT), listen_duration,
                           CAST(page_views AS BIGINT) FROM user_activity_prior)
    GROUP BY window_start, user_pseudo_id"""

PLATFORM_HEALTH_ADDED_TO_STORED = f"""
    SELECT window_start, max(window_end) AS window_end, sum(active_users) AS active_users, sum(paid_users) AS paid_users,
           sum(free_users) AS free_users, sum(total_listens) AS total_listens,
           sum(total_page_views) AS total_page_views, sum(total_errors) AS total_errors
    FROM (SELECT * FROM ({PLATFORM_HEALTH_BY_ARRIVAL_WINDOW})
          UNION ALL SELECT window_start, window_end, CAST(active_users AS BIGINT), CAST(paid_users AS BIGINT),
                           CAST(free_users AS BIGINT), CAST(total_listens AS BIGINT), CAST(total_page_views AS BIGINT),
                           CAST(total_errors AS BIGINT) FROM platform_health_prior)
    GROUP BY window_start"""

LATEST_COMPLETE_LISTEN_KPI_WINDOW = f"""
    SELECT window_start, window_end, active_user, coalesce(avg_duration, 0) AS avg_duration,
           coalesce(paid_users_ratio, 0) AS paid_users_ratio, total_songs
    FROM ({SLIDING_LISTEN_KPIS_EXACT}) WHERE window_end <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
    ORDER BY window_end DESC LIMIT 1"""

SESSIONS = f"""
    SELECT sha256(CAST("userId" AS VARCHAR) || 'test-salt') AS user_pseudo_id, "sessionId",
           make_timestamp(min("ts") * 1000) AS session_start, make_timestamp(max("ts") * 1000) AS session_end,
           (max("ts") - min("ts")) / 1000.0 AS duration_seconds, count(*) AS page_views,
           count(*) FILTER (WHERE "page" = 'NextSong') AS songs_started,
           count(*) FILTER (WHERE "status" >= 400) AS errors
    FROM {valid_once_sql(PAGE_VIEWS)} WHERE "sessionId" IS NOT NULL AND "ts" IS NOT NULL
    GROUP BY "userId", "sessionId\""""

BY_QUERY.update(
    {
        "user_activity_event_time": USER_ACTIVITY_BY_EVENT_WINDOW,
        "latest_complete_kpi_window": LATEST_COMPLETE_LISTEN_KPI_WINDOW,
        "session_summary": SESSIONS,
    }
)
