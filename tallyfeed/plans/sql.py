"""SQL statements of job results, used by the tests as an independent check.

Each statement is DuckDB SQL over views named after the feed's tables
(rating_messages, rating_snapshot, rating_lines, consumer_offsets,
message_producers) and states what the job of the same name returns. Jobs whose
result is an estimate, a random sample or the solution of equations have no
statement; their tests check them otherwise.
"""

from __future__ import annotations

from tallyfeed.functions.records import decimal_digits

# Shared pieces. A value's fields after trailing commas are dropped; a field
# is an integer when it is a sign and ASCII digits that fit in 32 bits.
_FIELDS = "string_split(regexp_replace(value, ',+$', ''), ',')"


def _int_ok(i: int) -> str:
    return f"coalesce(regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL, false)"


_REASON = (
    "CASE WHEN f IS NULL OR len(f) < 4 THEN 'too_few_fields' "
    f"WHEN NOT {_int_ok(2)} THEN 'bad_season' "
    f"WHEN NOT {_int_ok(3)} THEN 'bad_episode' "
    f"WHEN NOT {_int_ok(4)} THEN 'bad_rating' END"
)
_UTC_DAY = "(DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER))"

# Distinct messages, their validation, their typed records, and the keyed table.
MESSAGE_CTES = f"""
msgs AS (SELECT DISTINCT ON (seq) * FROM rating_messages),
split AS (SELECT *, {_FIELDS} AS f FROM msgs),
checked AS (SELECT *, {_REASON} AS reason FROM split),
recs AS (
  SELECT seq, topic, created_at, f[1] AS program, CAST(f[2] AS INTEGER) AS season,
         CAST(f[3] AS INTEGER) AS episode, CAST(f[4] AS INTEGER) AS rating
  FROM checked WHERE reason IS NULL
),
snap AS (
  SELECT program, season, episode, rating, seq FROM rating_snapshot
  QUALIFY row_number() OVER (PARTITION BY program, season, episode ORDER BY seq DESC) = 1
),
kt AS (
  SELECT program, season, episode, rating, seq FROM (
    SELECT program, season, episode, rating, seq FROM snap
    UNION ALL SELECT program, season, episode, rating, seq FROM recs)
  QUALIFY row_number() OVER (PARTITION BY program, season, episode ORDER BY seq DESC) = 1
),
totals AS (SELECT program, CAST(sum(rating) AS BIGINT) AS total FROM kt GROUP BY program),
shares AS (
  SELECT program, total,
         CAST(total AS DOUBLE) * 100 / nullif((SELECT sum(total) FROM totals), 0) AS pct
  FROM totals
),
labelled AS (
  SELECT program, total, pct,
         CASE WHEN pct IS NOT NULL THEN program || '(' || CAST(CAST(round(pct) AS BIGINT) AS VARCHAR) || '%)' END AS label
  FROM shares
),
pts AS (SELECT program, episode, rating FROM kt WHERE rating IS NOT NULL)
"""

LINE_CTES = f"""
numbered AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS seq FROM rating_lines),
lsplit AS (SELECT *, {_FIELDS} AS f FROM numbered),
lchecked AS (SELECT *, {_REASON} AS reason FROM lsplit),
lrecs AS (
  SELECT seq, f[1] AS program, CAST(f[2] AS INTEGER) AS season,
         CAST(f[3] AS INTEGER) AS episode, CAST(f[4] AS INTEGER) AS rating
  FROM lchecked WHERE reason IS NULL
),
lkt AS (
  SELECT program, season, episode, rating, seq FROM lrecs
  QUALIFY row_number() OVER (PARTITION BY program, season, episode ORDER BY seq DESC) = 1
),
ltotals AS (SELECT program, CAST(sum(rating) AS BIGINT) AS total FROM lkt GROUP BY program),
lshares AS (
  SELECT program, total,
         CAST(total AS DOUBLE) * 100 / nullif((SELECT sum(total) FROM ltotals), 0) AS pct
  FROM ltotals
)
"""

COMMIT_CTES = """
latest_commit AS (
  SELECT * FROM consumer_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, topic_partition ORDER BY committed_at DESC, next_offset DESC) = 1
),
ends AS (
  SELECT topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
  FROM rating_messages GROUP BY topic, topic_partition
)
"""

MIDPOINT_CTES = """
dseq AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS pos FROM (SELECT DISTINCT seq FROM rating_messages)),
mid AS (SELECT seq AS m FROM dseq WHERE pos = (SELECT count(*) // 2 FROM dseq))
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


# What each valid message found under its key: whether there was a row, and its rating.
CHANGE_CTES = """
applied AS (
  SELECT seq, program, season, episode, rating, false AS is_message FROM snap
  UNION ALL
  SELECT r.seq, program, season, episode, r.rating, true FROM recs r LEFT JOIN snap s USING (program, season, episode)
  WHERE s.seq IS NULL OR r.seq > s.seq),
steps AS (
  SELECT *, row_number() OVER k > 1 AS known, lag(rating) OVER k AS old_rating FROM applied
  WINDOW k AS (PARTITION BY program, season, episode ORDER BY seq))
"""

# The repair of rejected values: other separators, white space and digits of other scripts.
_DIGITS, _ASCII_DIGITS = decimal_digits()


def _tidy(i: int) -> str:
    trimmed = f"regexp_replace(g[{i}], '^[\\s\\v\\x{{85}}\\p{{Z}}]+|[\\s\\v\\x{{85}}\\p{{Z}}]+$', '', 'g')"
    return f"translate({trimmed}, '{_DIGITS}', '{_ASCII_DIGITS}')"


REPAIR_CTES = f"""
tried AS (
  SELECT seq, value, string_split(regexp_replace(
    CASE WHEN contains(value, ',') THEN value ELSE translate(value, chr(9) || ';', ',,') END, ',+$', ''), ',') AS g
  FROM checked WHERE reason IS NOT NULL),
tidied AS (SELECT seq, value, CASE WHEN len(g) >= 4 THEN [g[1], {_tidy(2)}, {_tidy(3)}, {_tidy(4)}] END AS f FROM tried),
retested AS (SELECT *, {_REASON} IS NULL AS repaired FROM tidied),
typed AS (
  SELECT seq, value, repaired, CASE WHEN repaired THEN f[1] END AS program,
         CASE WHEN repaired THEN CAST(f[2] AS INTEGER) END AS season,
         CASE WHEN repaired THEN CAST(f[3] AS INTEGER) END AS episode,
         CASE WHEN repaired THEN CAST(f[4] AS INTEGER) END AS rating
  FROM retested),
last_seq AS (
  SELECT program, season, episode, max(seq) AS seq FROM (
    SELECT program, season, episode, seq FROM kt
    UNION ALL SELECT program, season, episode, seq FROM typed WHERE repaired)
  GROUP BY program, season, episode)
"""

KEYED_TABLE_SQL = _with(MESSAGE_CTES) + "SELECT * FROM kt"
LOG_ONLY_TABLE_SQL = _with(MESSAGE_CTES) + """
SELECT program, season, episode, rating, seq FROM recs
QUALIFY row_number() OVER (PARTITION BY program, season, episode ORDER BY seq DESC) = 1"""
QUARANTINE_SQL = _with(MESSAGE_CTES) + "SELECT seq, value, reason FROM checked WHERE reason IS NOT NULL"
PROGRAM_TOTALS_SQL = _with(MESSAGE_CTES) + "SELECT * FROM totals ORDER BY program"
LABELLED_SHARES_SQL = _with(MESSAGE_CTES) + "SELECT * FROM labelled"

STATEMENTS: dict[str, str] = {
    "ingest_message_log": KEYED_TABLE_SQL,
    "full_refresh_keyed_table": LOG_ONLY_TABLE_SQL,
    "latest_rating_per_key": LOG_ONLY_TABLE_SQL,
    "run_ratings_report": LABELLED_SHARES_SQL,
    "quarantine_invalid_messages": QUARANTINE_SQL,
    "program_totals": PROGRAM_TOTALS_SQL,
    "split_raw_fields": _with(MESSAGE_CTES)
    + "SELECT seq, f[1] AS program, f[2] AS season, f[3] AS episode, f[4] AS rating FROM split WHERE len(f) >= 4",
    "parse_typed_records": _with(MESSAGE_CTES) + "SELECT seq, program, season, episode, rating FROM recs",
    "read_keyed_table": _with(MESSAGE_CTES) + "SELECT * FROM snap",
    "project_episode_ratings": _with(MESSAGE_CTES) + "SELECT program, episode, rating FROM kt",
    "program_series": _with(MESSAGE_CTES)
    + "SELECT program, list({'episode': episode, 'rating': rating} ORDER BY episode, rating) AS points FROM pts GROUP BY program",
    "series_points": _with(MESSAGE_CTES)
    + "SELECT program, CAST(row_number() OVER (PARTITION BY program ORDER BY episode, rating) - 1 AS INTEGER) AS pos, episode, rating FROM pts",
    "grand_total": _with(MESSAGE_CTES) + "SELECT CAST(coalesce(sum(rating), 0) AS BIGINT) AS grand_total FROM kt",
    "program_shares": _with(MESSAGE_CTES) + "SELECT program, total, pct FROM shares",
    "share_labels": _with(MESSAGE_CTES) + "SELECT program, label FROM labelled",
    "message_count": "SELECT count(DISTINCT seq) AS messages FROM rating_messages",
    "sorted_episode_ratings": _with(MESSAGE_CTES)
    + "SELECT program, episode, rating FROM kt ORDER BY program NULLS FIRST, episode NULLS FIRST, rating NULLS FIRST",
    "upsert_micro_batch": _with(MESSAGE_CTES) + """
SELECT program, season, episode, rating, seq FROM (
  SELECT program, season, episode, rating, seq FROM snap
  UNION ALL SELECT program, season, episode, rating, seq FROM recs WHERE topic = 'ratings-backfill')
QUALIFY row_number() OVER (PARTITION BY program, season, episode ORDER BY seq DESC) = 1""",
    "season_totals": _with(MESSAGE_CTES) + """
SELECT program, season, CAST(sum(rating) AS BIGINT) AS total, count(rating) AS rated, count(*) AS episodes
FROM kt GROUP BY program, season""",
    "program_average_rating": _with(MESSAGE_CTES)
    + "SELECT program, avg(rating) AS avg_rating, count(rating) AS rated FROM kt GROUP BY program",
    "rating_histogram": _with(MESSAGE_CTES)
    + "SELECT program, rating, count(*) AS episodes FROM kt GROUP BY program, rating",
    "top_programs_by_total": _with(MESSAGE_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, program) AS INTEGER) AS rank, program, total
FROM totals WHERE total IS NOT NULL ORDER BY total DESC, program LIMIT 10""",
    "top_episodes_per_program": _with(MESSAGE_CTES) + """
SELECT program, CAST(rn AS INTEGER) AS rank, season, episode, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY program ORDER BY rating DESC, season, episode) AS rn
  FROM kt WHERE rating IS NOT NULL) WHERE rn <= 3""",
    "season_over_season_change": _with(MESSAGE_CTES) + """
SELECT program, season, avg_rating, prev_avg, avg_rating - prev_avg AS change FROM (
  SELECT program, season, avg_rating, lag(avg_rating) OVER (PARTITION BY program ORDER BY season) AS prev_avg
  FROM (SELECT program, season, avg(rating) AS avg_rating FROM kt WHERE rating IS NOT NULL GROUP BY program, season))""",
    "running_total_by_episode": _with(MESSAGE_CTES) + """
SELECT program, CAST(row_number() OVER w - 1 AS INTEGER) AS pos, episode, rating,
       CAST(sum(rating) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM pts WINDOW w AS (PARTITION BY program ORDER BY episode, rating)""",
    "moving_average_rating": _with(MESSAGE_CTES) + """
SELECT program, CAST(row_number() OVER w - 1 AS INTEGER) AS pos, episode,
       avg(rating) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM pts WINDOW w AS (PARTITION BY program ORDER BY episode, rating)""",
    "episode_coverage_gaps": _with(MESSAGE_CTES) + """
SELECT program, season, max_episode, present, max_episode - present AS missing FROM (
  SELECT program, season, max(episode) AS max_episode, count(DISTINCT episode) AS present
  FROM kt WHERE episode >= 1 GROUP BY program, season) WHERE max_episode - present > 0""",
    "rating_history_per_key": _with(MESSAGE_CTES) + """
SELECT program, season, episode, seq, rating,
       CAST(row_number() OVER (PARTITION BY program, season, episode ORDER BY seq) AS INTEGER) AS version,
       row_number() OVER (PARTITION BY program, season, episode ORDER BY seq)
         = count(*) OVER (PARTITION BY program, season, episode) AS final
FROM recs""",
    "overwrite_counts": _with(MESSAGE_CTES) + """
SELECT program, season, episode, count(*) AS versions, count(DISTINCT rating) AS distinct_ratings,
       max_by(rating, seq) AS final_rating
FROM recs GROUP BY program, season, episode HAVING count(*) > 1""",
    "upsert_change_summary": _with(MESSAGE_CTES) + """
, touched AS (SELECT DISTINCT program, season, episode FROM recs)
SELECT action, count(*) AS keys FROM (
  SELECT CASE WHEN s.program IS NULL THEN 'inserted'
              WHEN t.program IS NULL THEN 'untouched'
              WHEN k.rating IS DISTINCT FROM s.rating THEN 'updated'
              ELSE 'unchanged' END AS action
  FROM kt k
  LEFT JOIN snap s USING (program, season, episode)
  LEFT JOIN touched t USING (program, season, episode)) GROUP BY action""",
    "changed_keys_since_snapshot": _with(MESSAGE_CTES) + """
SELECT k.program, k.season, k.episode, s.rating AS old_rating, k.rating AS new_rating
FROM kt k LEFT JOIN snap s USING (program, season, episode)
WHERE s.seq IS NULL OR k.rating IS DISTINCT FROM s.rating""",
    "table_as_of_seq": _with(MESSAGE_CTES, MIDPOINT_CTES) + """
SELECT program, season, episode, rating, seq FROM (
  SELECT program, season, episode, rating, seq FROM snap
  UNION ALL SELECT program, season, episode, rating, seq FROM recs WHERE seq < (SELECT m FROM mid))
QUALIFY row_number() OVER (PARTITION BY program, season, episode ORDER BY seq DESC) = 1""",
    "share_shift_after_ingest": _with(MESSAGE_CTES) + """
, before_t AS (SELECT program, sum(rating) AS total FROM snap GROUP BY program),
before_s AS (SELECT program, CAST(total AS DOUBLE) * 100 / nullif((SELECT sum(total) FROM before_t), 0) AS pct FROM before_t)
SELECT coalesce(b.program, a.program) AS program, b.pct AS pct_before, a.pct AS pct_after, a.pct - b.pct AS delta
FROM before_s b FULL OUTER JOIN shares a USING (program)""",
    "out_of_range_ratings": _with(MESSAGE_CTES)
    + "SELECT * FROM kt WHERE rating IS NOT NULL AND (rating < 1 OR rating > 10)",
    "null_rating_keys": _with(MESSAGE_CTES)
    + "SELECT program, season, episode, seq FROM kt WHERE rating IS NULL",
    "program_name_variants": _with(MESSAGE_CTES) + """
, per_name AS (SELECT program, count(*) AS n FROM recs GROUP BY program)
SELECT norm, list_sort(list(program)) AS names, count(*) AS variants, CAST(sum(n) AS BIGINT) AS messages
FROM (SELECT program, n, lower(trim(nfc_normalize(program))) AS norm FROM per_name)
GROUP BY norm HAVING count(*) >= 2""",
    "key_value_mismatch": _with(MESSAGE_CTES) + """
SELECT seq, key, value FROM split
WHERE key IS NOT NULL AND key <> value
  AND (f IS NULL OR len(f) < 4 OR key <> f[1] || ',' || f[2] || ',' || f[3])""",
    "producer_retry_duplicates": _with(MESSAGE_CTES) + """
SELECT min(seq) AS first_seq, count(*) AS copies, topic, value FROM msgs
GROUP BY topic, key, value, created_at HAVING count(*) >= 2""",
    "replayed_message_rows": "SELECT seq, count(*) AS copies FROM rating_messages GROUP BY seq HAVING count(*) > 1",
    "partition_offset_summary": _with(MESSAGE_CTES) + """
SELECT topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) AS messages,
       max(msg_offset) + 1 - min(msg_offset) - count(DISTINCT msg_offset) AS gaps
FROM msgs GROUP BY topic, topic_partition""",
    "consumer_group_lag": _with(COMMIT_CTES) + """
SELECT c.group_id, c.topic, c.topic_partition, e.end_offset, c.next_offset AS committed,
       e.end_offset - c.next_offset AS lag
FROM latest_commit c JOIN ends e USING (topic, topic_partition)""",
    "out_of_range_commits": _with(COMMIT_CTES) + """
SELECT c.group_id, c.topic, c.topic_partition, c.next_offset AS committed,
       coalesce(e.end_offset, 0) AS end_offset, c.committed_at
FROM latest_commit c LEFT JOIN ends e USING (topic, topic_partition)
WHERE c.next_offset > coalesce(e.end_offset, 0)""",
    "latest_commit_per_partition": _with(COMMIT_CTES)
    + "SELECT group_id, topic, topic_partition, next_offset, committed_at, metadata FROM latest_commit",
    "resume_from_committed_offsets": _with(COMMIT_CTES) + """
, pos AS (
  SELECT e.topic, e.topic_partition,
         CASE WHEN c.next_offset IS NULL OR c.next_offset > e.end_offset THEN e.first_offset ELSE c.next_offset END AS start_offset
  FROM ends e LEFT JOIN (SELECT * FROM latest_commit WHERE group_id = 'ratings-ingest') c USING (topic, topic_partition))
SELECT DISTINCT ON (m.seq) m.seq, m.topic, m.topic_partition, m.msg_offset
FROM rating_messages m JOIN pos p USING (topic, topic_partition) WHERE m.msg_offset >= p.start_offset""",
    "daily_message_volume": _with(MESSAGE_CTES) + f"""
SELECT {_UTC_DAY} AS day, topic, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
FROM checked GROUP BY ALL""",
    "late_messages": _with(MESSAGE_CTES) + """
, w AS (
  SELECT *, max(created_at) OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM msgs)
SELECT seq, topic, topic_partition, created_at,
       CAST((epoch_us(seen) - epoch_us(created_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM w WHERE epoch_us(seen) - epoch_us(created_at) > 300000000""",
    "hot_program_load": _with(MESSAGE_CTES) + """
SELECT program, count(*) AS messages, count(DISTINCT (season, episode)) AS keys,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM recs) AS share
FROM recs GROUP BY program""",
    "approx_distinct_episodes_per_program": _with(MESSAGE_CTES)
    + "SELECT program, count(DISTINCT (season, episode)) AS est_keys FROM recs GROUP BY program",
    "backfill_live_conflicts": _with(MESSAGE_CTES) + """
, live AS (SELECT program, season, episode, max_by(rating, seq) AS live_rating, max(seq) AS ls
           FROM recs WHERE topic = 'ratings' GROUP BY ALL),
back AS (SELECT program, season, episode, max_by(rating, seq) AS backfill_rating, max(seq) AS bs
         FROM recs WHERE topic = 'ratings-backfill' GROUP BY ALL)
SELECT program, season, episode, live_rating, backfill_rating,
       CASE WHEN ls > bs THEN 'ratings' ELSE 'ratings-backfill' END AS winner
FROM live JOIN back USING (program, season, episode)
WHERE live_rating IS DISTINCT FROM backfill_rating""",
    "rating_corrections_by_day": _with(MESSAGE_CTES) + f"""
, all_rows AS (
  SELECT program, season, episode, rating, seq, CAST(NULL AS DATE) AS day FROM snap
  UNION ALL SELECT program, season, episode, rating, seq, {_UTC_DAY} FROM recs),
w AS (
  SELECT *, row_number() OVER k AS rn, lag(rating) OVER k AS prev FROM all_rows
  WINDOW k AS (PARTITION BY program, season, episode ORDER BY seq))
SELECT day, count(*) AS messages, count(*) FILTER (WHERE rn > 1 AND rating IS DISTINCT FROM prev) AS corrections
FROM w WHERE day IS NOT NULL GROUP BY day""",
    "scan_line_files": _with(LINE_CTES) + "SELECT value, seq FROM numbered",
    "publish_line_files": _with(LINE_CTES) + """
SELECT seq, CASE WHEN len(f) >= 4 THEN f[1] || ',' || f[2] || ',' || f[3] END AS key, value FROM lsplit""",
    "ingest_line_files": _with(LINE_CTES) + "SELECT * FROM lkt",
    "quarantine_invalid_lines": _with(LINE_CTES)
    + "SELECT file_name, line_no, value, reason FROM lchecked WHERE reason IS NOT NULL",
    "line_file_manifest": _with(LINE_CTES) + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
       bool_or(value = 'program,season,episode,rating') AS header,
       count(*) FILTER (WHERE suffix(value, chr(13))) AS cr_lines
FROM lchecked GROUP BY file_name""",
    "duplicate_lines": """
SELECT value, count(*) AS occurrences, min(file_name) AS first_file FROM rating_lines
WHERE value <> '' GROUP BY value HAVING count(*) >= 2""",
    "compact_keyed_table": KEYED_TABLE_SQL,
    "merge_program_variants": _with(MESSAGE_CTES) + """
, named AS (SELECT *, lower(trim(nfc_normalize(program))) AS norm FROM kt),
names AS (
  SELECT norm, program AS name FROM named
  QUALIFY row_number() OVER (PARTITION BY norm ORDER BY seq DESC, program) = 1)
SELECT name AS program, season, episode, rating, seq FROM named JOIN names USING (norm)
QUALIFY row_number() OVER (PARTITION BY norm, season, episode ORDER BY seq DESC, program) = 1""",
    "share_rank_changes": _with(MESSAGE_CTES) + """
, before_t AS (SELECT program, sum(rating) AS total FROM snap GROUP BY program),
before_s AS (SELECT program, CAST(total AS DOUBLE) * 100 / nullif((SELECT sum(total) FROM before_t), 0) AS pct FROM before_t),
before_r AS (SELECT *, CASE WHEN pct IS NOT NULL THEN CAST(rank() OVER (ORDER BY pct DESC NULLS LAST) AS INTEGER) END AS r FROM before_s),
after_r AS (SELECT *, CASE WHEN pct IS NOT NULL THEN CAST(rank() OVER (ORDER BY pct DESC NULLS LAST) AS INTEGER) END AS r FROM shares)
SELECT coalesce(b.program, a.program) AS program, b.pct AS pct_before, a.pct AS pct_after, b.r AS rank_before, a.r AS rank_after
FROM before_r b FULL OUTER JOIN after_r a USING (program) WHERE b.r IS DISTINCT FROM a.r""",
    "reprocess_quarantine": _with(MESSAGE_CTES, REPAIR_CTES) + """
SELECT t.seq, value, CASE WHEN NOT repaired THEN 'rejected' WHEN t.seq = l.seq THEN 'applied' ELSE 'superseded' END AS status,
       program, season, episode, rating
FROM typed t LEFT JOIN last_seq l USING (program, season, episode)""",
    "consumer_time_lag": """
SELECT c.*, last_created_at, CAST(floor((epoch_us(committed_at) - epoch_us(last_created_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT group_id, topic, topic_partition, next_offset, committed_at FROM consumer_offsets) c
LEFT JOIN (
  SELECT o.topic, o.topic_partition, next_offset, arg_max(created_at, (msg_offset, seq)) AS last_created_at
  FROM (SELECT DISTINCT topic, topic_partition, next_offset FROM consumer_offsets) o JOIN rating_messages m
  ON o.topic = m.topic AND o.topic_partition = m.topic_partition AND msg_offset < next_offset
  GROUP BY ALL) m USING (topic, topic_partition, next_offset)""",
    "program_totals_over_time": _with(MESSAGE_CTES) + """
, steps AS (
  SELECT program, seq, coalesce(rating, 0) - coalesce(lag(rating) OVER (PARTITION BY program, season, episode ORDER BY seq), 0) AS change
  FROM (SELECT program, season, episode, rating, seq FROM snap UNION ALL SELECT program, season, episode, rating, seq FROM recs)),
changes AS (SELECT program, seq, sum(change) AS change FROM steps GROUP BY ALL HAVING sum(change) <> 0)
SELECT program, seq, CAST(sum(change) OVER w AS BIGINT) AS total, lead(seq) OVER w AS until_seq
FROM changes WINDOW w AS (PARTITION BY program ORDER BY seq)""",
    "recent_form": _with(MESSAGE_CTES) + f"""
, days AS (SELECT DISTINCT program, {_UTC_DAY} AS day FROM recs),
aged AS (
  SELECT d.program, day, rating, pow(0.5, (epoch_us(CAST(day AS TIMESTAMP)) + 86400000000 - epoch_us(created_at)) / (7 * 86400000000.0)) AS weight
  FROM days d JOIN recs r ON d.program = r.program AND epoch_us(created_at) < epoch_us(CAST(day AS TIMESTAMP)) + 86400000000)
SELECT program, day, sum(rating * weight) / sum(weight) AS form FROM aged GROUP BY ALL""",
    "program_level_shifts": _with(MESSAGE_CTES) + """
, sums AS (
  SELECT program, season, episode, CAST(count(*) OVER b AS HUGEINT) AS n1, CAST(sum(rating) OVER b AS HUGEINT) AS s1,
         CAST(count(*) OVER p AS HUGEINT) AS n, CAST(sum(rating) OVER p AS HUGEINT) AS s, CAST(sum(rating * rating) OVER p AS HUGEINT) AS q
  FROM kt WHERE rating IS NOT NULL
  WINDOW p AS (PARTITION BY program),
         b AS (PARTITION BY program ORDER BY season, episode ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
gains AS (SELECT *, CAST((n * s1 - n1 * s) * (n * s1 - n1 * s) AS DOUBLE) / CAST(n1 * (n - n1) AS DOUBLE) AS gain FROM sums WHERE n1 > 0 AND n * q > s * s)
SELECT program, season, episode, s1 / n1 AS mean_before, (s - s1) / (n - n1) AS mean_after, gain / CAST(n * q - s * s AS DOUBLE) AS explained
FROM gains QUALIFY row_number() OVER (PARTITION BY program ORDER BY gain DESC, n1) = 1""",
    "similar_programs": _with(MESSAGE_CTES) + """
, profile AS (SELECT DISTINCT program, season, episode, rating FROM kt WHERE rating IS NOT NULL),
sizes AS (SELECT program, count(*) AS n FROM profile GROUP BY program),
shared AS (
  SELECT a.program AS program_a, b.program AS program_b, count(*) AS shared
  FROM profile a JOIN profile b USING (season, episode, rating) WHERE a.program < b.program GROUP BY ALL)
SELECT program_a, program_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM shared JOIN sizes a ON a.program = program_a JOIN sizes b ON b.program = program_b
WHERE shared / (a.n + b.n - shared) >= 0.2""",
    "undo_backfill": _with(MESSAGE_CTES) + """
, remaining AS (
  SELECT program, season, episode, rating, seq FROM (
    SELECT program, season, episode, rating, seq FROM snap
    UNION ALL SELECT program, season, episode, rating, seq FROM recs WHERE topic <> 'ratings-backfill')
  QUALIFY row_number() OVER (PARTITION BY program, season, episode ORDER BY seq DESC) = 1)
SELECT program, season, episode, kt.rating AS removed_rating,
       CASE WHEN r.seq IS NULL THEN 'deleted' ELSE 'restored' END AS action, r.rating, r.seq
FROM kt SEMI JOIN (SELECT seq FROM recs WHERE topic = 'ratings-backfill') b ON kt.seq = b.seq
LEFT JOIN remaining r USING (program, season, episode)""",
    "publish_missing_lines": """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY file_name, line_no) AS place FROM rating_lines),
sent AS (SELECT value, count(DISTINCT seq) AS messages FROM rating_messages WHERE topic = 'ratings' GROUP BY value)
SELECT file_name, line_no, value FROM numbered LEFT JOIN sent USING (value) WHERE place > coalesce(messages, 0)""",
    "audit_producer_delivery": """
WITH found AS (
  SELECT producer_id, send_no, seq, count(*) AS n FROM rating_messages JOIN message_producers USING (seq) GROUP BY ALL),
sends AS (SELECT producer_id, send_no, min(seq) AS arrived, count(*) AS messages, sum(n) AS n FROM found GROUP BY ALL),
placed AS (
  SELECT *, max(arrived) OVER (
    PARTITION BY producer_id ORDER BY send_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM sends)
SELECT producer_id, count(*) AS sends, max(send_no) - min(send_no) + 1 - count(*) AS lost,
       CAST(sum(messages - 1) AS BIGINT) AS retries, CAST(sum(n - messages) AS BIGINT) AS replays,
       count(*) FILTER (arrived < latest) AS out_of_order
FROM placed GROUP BY producer_id""",
}


def statements() -> dict[str, str]:
    """Job name to DuckDB SQL of its result."""
    return dict(STATEMENTS)
