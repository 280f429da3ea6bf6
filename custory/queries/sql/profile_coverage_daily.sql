-- uses: keyed
WITH dated AS (
    SELECT *, timezone('UTC', record_ts)::DATE AS day FROM keyed
), status AS (
    SELECT report_day, min(day) = report_day AS is_new,
           arg_max_null(coalesce(person.first_name, person.last_name), seq) FILTER (kind = 'name') IS NOT NULL AS named,
           contains(arg_max_null(email.address, seq) FILTER (kind = 'email'), '@') AS mailable,
           arg_max_null(digits, seq) FILTER (kind = 'phone') <> '' AS callable
    FROM dated JOIN (SELECT DISTINCT day AS report_day FROM dated) ON day <= report_day
    GROUP BY report_day, record_key
)
SELECT report_day, count(*) AS profiles, count(*) FILTER (is_new) AS new_profiles, count(*) FILTER (named) AS with_name,
       count(*) FILTER (mailable) AS with_email, count(*) FILTER (callable) AS with_phone,
       count(*) FILTER (named AND mailable AND callable) AS complete
FROM status GROUP BY report_day
