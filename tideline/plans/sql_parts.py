"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

_TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"


def _time(field: str) -> str:
    cast_expr = f"try_cast(left({field}, 26) AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match({field}, '{_TIMESTAMP_PATTERN}') THEN {cast_expr} END"


def _parse_age_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS INT) END"


def _records(feed: str, **fields: str) -> str:
    return f"""(
    FROM (SELECT line_id, delivery, received_at, feeder,
                 {", ".join(f"{sql} AS {name}" for name, sql in fields.items())}
          FROM (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM {feed}))
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in fields)})"""


def _validate_feed_sql(
    feed: str, min_fields: int, age: str = "0", time: str = "0"
) -> str:
    return f"""
    SELECT '{feed}' AS feed, line_id, delivery, feeder, value,
           CASE WHEN value IS NULL THEN 'null_line' WHEN len(f) < {min_fields} THEN 'missing_field'
                WHEN {age} IS NULL THEN 'bad_age' WHEN {time} IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM {feed})"""


def sliding_windows_sql(source: str, time: str) -> str:
    """Build a subquery that repeats each ``source`` row per sliding window containing ``time``."""
    return f"""(
    SELECT *, time_bucket(INTERVAL 2 MINUTE, {time}) - i * INTERVAL 2 MINUTE AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end
    FROM (SELECT *, unnest(range(5)) AS i FROM {source}))"""


def split_words_cte(source: str = "text_lines", text_column: str = "value") -> str:
    """Build a ``words`` CTE that explodes ``source`` into one row per word, including empty tokens."""
    return rf"""words AS (
    SELECT *, unnest(regexp_extract_all({text_column}, '\w+')) AS word FROM {source}
    UNION ALL
    SELECT *, '' FROM {source} WHERE {text_column} = '' OR regexp_matches({text_column}, '^\W+\w'))"""


PERSONS_CTE = "persons AS " + _records("person_lines", name="f[1]", sex="f[2]")
TIMED_CTE = "timed AS " + _records(
    "timed_lines", t=_time("f[1]"), name="f[2]", sex="f[3]"
)
LEFT_RECORDS_CTE = "lefts AS " + _records(
    "left_lines", name="f[1]", sex="f[2]", t=_time("f[3]")
)
RIGHT_RECORDS_CTE = "rights AS " + _records(
    "right_lines", name="f[1]", age=_parse_age_sql("f[2]"), t=_time("f[3]")
)

CHECKED_LINES_CTE = f"""checked AS ({_validate_feed_sql("person_lines", 2)}
    UNION ALL {_validate_feed_sql("timed_lines", 3, time=_time("f[1]"))}
    UNION ALL {_validate_feed_sql("left_lines", 3, time=_time("f[3]"))}
    UNION ALL {_validate_feed_sql("right_lines", 3, age=_parse_age_sql("f[2]"), time=_time("f[3]"))})"""

WORDS_CTE = split_words_cte()
ASCII_WORDS_CTE = r"""words AS (
    SELECT *, unnest(regexp_extract_all(value, '\w+')) AS word FROM text_lines)"""
TOKENS_CTE = """tokens AS (
    SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS value
    FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')"""

# Timed records with their sliding windows and the maximum event time of earlier batches.
WINDOWED_CTES = f"""{TIMED_CTE},
batches AS (
    SELECT delivery, (SELECT max(t) FROM timed WHERE delivery < d.delivery) AS reached
    FROM (SELECT DISTINCT delivery FROM timed_lines) d),
marked AS (
    SELECT *, reached - INTERVAL 2 MINUTE AS watermark FROM timed JOIN batches USING (delivery)),
windowed AS (
    SELECT *, coalesce(window_end <= watermark, false) AS missed FROM {sliding_windows_sql("marked", "t")}),
final_watermark AS (SELECT max(t) - INTERVAL 2 MINUTE FROM timed),
closed AS (
    SELECT window_start, window_end, name, count(*) AS count FROM windowed
    WHERE NOT missed AND window_end <= (FROM final_watermark) GROUP BY ALL)"""

# Left and right records filtered by the global watermark, and their one-minute interval join.
JOINED_CTES = f"""{LEFT_RECORDS_CTE}, {RIGHT_RECORDS_CTE},
ends AS (
    SELECT delivery,
           (SELECT max(t) FROM lefts WHERE delivery < d.delivery) - INTERVAL 2 MINUTE AS l,
           (SELECT max(t) FROM rights WHERE delivery < d.delivery) - INTERVAL 1 MINUTE AS r
    FROM (SELECT delivery FROM left_lines UNION SELECT delivery FROM right_lines
          UNION SELECT 4294967296) d),
batches AS (
    SELECT delivery,
           date_trunc('millisecond', CASE WHEN l < r THEN l WHEN r <= l THEN r END) AS watermark
    FROM ends),
final_watermark AS (SELECT watermark FROM batches ORDER BY delivery DESC LIMIT 1),
kept_lefts AS (FROM lefts JOIN batches USING (delivery) WHERE coalesce(t > watermark, true)),
kept_rights AS (FROM rights JOIN batches USING (delivery) WHERE coalesce(t > watermark, true)),
pairs AS (
    SELECT l.line_id AS left_id, r.line_id AS right_id, name, sex, l.t AS timestamp1, age,
           r.t AS timestamp2, greatest(l.delivery, r.delivery)::INT AS delivery
    FROM kept_lefts l JOIN kept_rights r USING (name)
    WHERE r.t BETWEEN l.t AND l.t + INTERVAL 1 MINUTE),
unanswered AS (
    SELECT line_id AS left_id, name, sex, t AS timestamp1
    FROM kept_lefts WHERE line_id NOT IN (SELECT left_id FROM pairs))"""
