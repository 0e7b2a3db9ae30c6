WITH entries AS (
    SELECT line_no, e ->> 'job' AS job, timezone('UTC', (e ->> 'time')::TIMESTAMPTZ) AS logged_at,
           (e ->> 'severity') IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY') AS is_error,
           e ->> 'state' AS state, e ->> 'text' AS message
    FROM (SELECT line_no, TRY_CAST(line AS JSON) AS e
          FROM file_lines WHERE file_name = 'job_log.ndjson')
    WHERE logged_at IS NOT NULL
), checks AS (
    SELECT check_date, check_date + TIME '11:30:00' AS checked_at,
           unnest(['catchup', 'web_ingest', 'fact', 'revenue', 'capacity', 'campaign']) AS job
    FROM (SELECT DISTINCT logged_at::DATE AS check_date FROM entries)
), seen AS (
    SELECT check_date, checks.job, checks.job IN ('catchup', 'web_ingest') AS is_function,
           last(entries ORDER BY logged_at, line_no) AS latest,
           last(entries ORDER BY logged_at, line_no) FILTER (is_error) AS latest_error,
           bool_or(contains(message, 'Complete:')) AS completed
    FROM checks LEFT JOIN entries
      ON entries.job = checks.job AND logged_at <= checked_at
     AND (checks.job NOT IN ('catchup', 'web_ingest') OR logged_at >= checked_at - INTERVAL 3 HOUR)
    GROUP BY check_date, checks.job
)
SELECT check_date, job, if(is_function, 'function', 'transform') AS job_type,
       CASE WHEN if(is_function, latest_error.is_error, latest.state = 'FAILED') THEN 'FAILED'
            WHEN if(is_function, completed, latest.line_no IS NOT NULL) THEN 'OK'
            ELSE 'NO_RUN' END AS status,
       CASE WHEN status = 'FAILED'
            THEN left(if(is_function, latest_error.message, latest.message), 200) END AS error
FROM seen
