"""The report rules restated as plain SQL (DuckDB dialect), one statement per table.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare the rows with the Spark jobs. They are a second,
independent statement of the rules, written for clarity rather than speed.
"""

ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
PLAIN = "aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC"

# Current export rows, sprint issues, sprint bounds, rollover overrides and credited logs.
REPORT_BASE = rf"""
WITH files AS (
    SELECT DISTINCT source_path,
           regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS sprint_id,
           regexp_extract(source_path, '([^/]*)$', 1) AS fname
    FROM issue_rows
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(fname, 'Jira_[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}\.csv')
                   THEN try_strptime(regexp_extract(fname, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 1) || '/'
                                     || regexp_extract(fname, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 2) || '/20'
                                     || regexp_extract(fname, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 3), '%d/%m/%Y')::DATE
              END AS snapshot_date
    FROM files
),
cur AS (
    SELECT sprint_id, source_path, snapshot_date FROM dated WHERE snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sprint_id ORDER BY snapshot_date DESC, source_path) = 1
),
export_rows AS (
    SELECT DISTINCT ON (c.sprint_id, r.row_pos) c.sprint_id, r.*
    FROM issue_rows r JOIN cur c USING (source_path)
),
sprint_issues AS (
    SELECT * FROM export_rows
    WHERE coalesce(list_bool_or(list_transform(sprint_labels, lambda l: coalesce(contains(l, sprint_id), false))), false)
),
hdr AS (SELECT workbook_path, sheet, col_no, value AS header FROM sheet_cells WHERE row_no = 0),
cells AS (
    SELECT regexp_extract(c.workbook_path, '([^/]*)/[^/]*$', 1) AS sprint_id, c.sheet, c.row_no - 1 AS row_pos,
           c.col_no, c.kind, c.value, h.header
    FROM sheet_cells c LEFT JOIN hdr h USING (workbook_path, sheet, col_no)
    WHERE c.row_no >= 1
),
cap_dates AS (
    SELECT sprint_id, row_pos, DATE '1899-12-30' + CAST(floor(TRY_CAST(value AS DOUBLE)) AS INTEGER) AS day
    FROM cells WHERE sheet = 'Assignee Sprint Time' AND header = 'Data' AND TRY_CAST(value AS DOUBLE) IS NOT NULL
),
bounds AS (
    SELECT * FROM (SELECT sprint_id, arg_min(day, row_pos) AS start_date, arg_max(day, row_pos) AS end_date
                   FROM cap_dates GROUP BY sprint_id)
    WHERE start_date <= end_date
),
ov AS (
    SELECT assignee, day,
           CAST(regexp_extract(cutoff, '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER) * 60
         + CAST(regexp_extract(cutoff, '^([01]?[0-9]|2[0-3]):([0-5][0-9])$', 2) AS INTEGER) AS m
    FROM cutoff_overrides
    WHERE assignee IS NOT NULL AND regexp_full_match(cutoff, '([01]?[0-9]|2[0-3]):([0-5][0-9])')
),
ovd AS (SELECT assignee, day, min(m) AS m FROM ov WHERE day IS NOT NULL GROUP BY ALL),
ovs AS (SELECT assignee, min(m) AS m FROM ov WHERE day IS NULL GROUP BY ALL),
log_cells_long AS (
    SELECT sprint_id, row_pos, issue_key, assignee, unnest(log_cells) AS cell,
           unnest(range(len(log_cells))) AS slot
    FROM sprint_issues
),
parsed AS (
    SELECT *, regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 2) AS t,
              regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 4) AS sec_t,
              regexp_matches(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$') AS has_fields
    FROM log_cells_long WHERE cell IS NOT NULL AND cell <> ''
),
logs AS (
    SELECT sprint_id, row_pos, issue_key, assignee, CAST(slot AS INTEGER) AS slot,
           try_strptime(t, '%d/%m/%Y %H:%M') AS logged_at, CAST(sec_t AS BIGINT) AS seconds
    FROM parsed
    WHERE has_fields AND regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
      AND regexp_full_match(sec_t, '[0-9]+') AND try_strptime(t, '%d/%m/%Y %H:%M') IS NOT NULL
),
credited AS (
    SELECT l.*, b.start_date, b.end_date,
           CASE WHEN hour(l.logged_at) * 60 + minute(l.logged_at) >
                     CASE WHEN l.assignee IS NOT NULL AND CAST(l.logged_at AS DATE) BETWEEN b.start_date AND b.end_date
                          THEN coalesce(ovd.m, ovs.m, 720) ELSE 720 END
                THEN CAST(l.logged_at AS DATE) ELSE CAST(l.logged_at AS DATE) - 1 END AS work_day
    FROM logs l JOIN bounds b USING (sprint_id)
    LEFT JOIN ovd ON ovd.assignee = l.assignee AND ovd.day = CAST(l.logged_at AS DATE)
    LEFT JOIN ovs ON ovs.assignee = l.assignee
),
inside AS (SELECT * FROM credited WHERE work_day BETWEEN start_date AND end_date),
facts AS (
    SELECT s.sprint_id, s.row_pos, s.issue_key,
           coalesce(translate(s.assignee, '{ACCENTED}', '{PLAIN}'), 'Time') AS assignee,
           s.summary, s.issue_type, s.status,
           coalesce(s.original_estimate, 0) / 3600.0 AS estimate_h,
           coalesce(ss.seconds, 0) / 3600.0 AS sprint_spent_h,
           coalesce(s.time_spent, 0) / 3600.0 AS total_spent_h,
           fl.first_logged_date,
           CASE WHEN s.sprint_labels[1] IS NOT NULL
                THEN array_to_string(string_split(s.sprint_labels[1], ' ')[-3:], ' ') END AS origin_sprint
    FROM sprint_issues s JOIN bounds b USING (sprint_id)
    LEFT JOIN (SELECT sprint_id, row_pos, sum(seconds) AS seconds FROM inside GROUP BY ALL) ss USING (sprint_id, row_pos)
    LEFT JOIN (SELECT sprint_id, row_pos, CAST(arg_min(logged_at, slot) AS DATE) AS first_logged_date
               FROM logs GROUP BY ALL) fl USING (sprint_id, row_pos)
),
calendar AS (
    SELECT sprint_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM bounds
),
daily AS (
    SELECT p.sprint_id, p.assignee, c.day, coalesce(d.seconds, 0) / 3600.0 AS hours
    FROM (SELECT DISTINCT sprint_id, assignee FROM facts) p JOIN calendar c USING (sprint_id)
    LEFT JOIN (SELECT sprint_id, coalesce(translate(assignee, '{ACCENTED}', '{PLAIN}'), 'Time') AS assignee,
                      work_day AS day, sum(seconds) AS seconds
               FROM inside GROUP BY ALL) d USING (sprint_id, assignee, day)
)
"""

FILTER_SPRINT_SQL = REPORT_BASE + "SELECT sprint_id, source_path, row_pos, issue_key FROM sprint_issues"

ORIGIN_SPRINT_SQL = (
    REPORT_BASE
    + """SELECT sprint_id, row_pos, issue_key,
       CASE WHEN sprint_labels[1] IS NOT NULL
            THEN array_to_string(string_split(sprint_labels[1], ' ')[-3:], ' ') END AS origin_sprint
FROM sprint_issues"""
)

FIRST_LOGGED_DATE_SQL = (
    REPORT_BASE
    + """SELECT s.sprint_id, s.row_pos, s.issue_key, f.first_logged_date
FROM sprint_issues s LEFT JOIN (
    SELECT sprint_id, row_pos, CAST(arg_min(logged_at, slot) AS DATE) AS first_logged_date FROM logs GROUP BY ALL
) f USING (sprint_id, row_pos)"""
)

CUTOFF_CALENDAR_SQL = (
    REPORT_BASE
    + """SELECT p.sprint_id, p.assignee, c.day, CAST(coalesce(ovd.m, ovs.m, 720) AS INTEGER) AS cutoff_min
FROM (SELECT DISTINCT sprint_id, assignee FROM export_rows WHERE assignee IS NOT NULL) p
JOIN calendar c USING (sprint_id)
LEFT JOIN ovd ON ovd.assignee = p.assignee AND ovd.day = c.day
LEFT JOIN ovs ON ovs.assignee = p.assignee"""
)

ASSIGN_WORK_DAY_SQL = (
    REPORT_BASE + "SELECT sprint_id, row_pos, slot, issue_key, logged_at, seconds, work_day FROM credited"
)

SPRINT_WORKLOGS_SQL = (
    REPORT_BASE + "SELECT sprint_id, row_pos, slot, issue_key, logged_at, seconds, work_day FROM inside"
)

ISSUE_DAILY_HOURS_SQL = (
    REPORT_BASE
    + """SELECT sprint_id, row_pos, issue_key, work_day, sum(seconds) AS seconds, sum(seconds) / 3600.0 AS hours
FROM inside GROUP BY ALL"""
)

ISSUE_SPRINT_HOURS_SQL = (
    REPORT_BASE + "SELECT sprint_id, row_pos, issue_key, sprint_spent_h, total_spent_h FROM facts"
)

ISSUE_FACTS_SQL = REPORT_BASE + "SELECT * FROM facts"

ASSIGNEE_DAILY_HOURS_SQL = REPORT_BASE + "SELECT sprint_id, assignee, day, hours FROM daily"

HOURS_SERIES_SQL = (
    REPORT_BASE + "SELECT sprint_id, assignee, day, hours FROM daily WHERE assignee = 'Celeste Ambrosio Varanda'"
)

FOLD_ACCENTS_SQL = f"""
SELECT assignee, translate(assignee, '{ACCENTED}', '{PLAIN}') AS folded
FROM (SELECT DISTINCT assignee FROM issue_rows WHERE assignee IS NOT NULL)
"""

# Plan and capacity sheets, bounds-independent.
SHEETS_BASE = r"""
WITH hdr AS (
    SELECT regexp_extract(workbook_path, '([^/]*)/[^/]*$', 1) AS sprint_id, sheet, col_no, value AS header
    FROM sheet_cells WHERE row_no = 0
),
cells AS (
    SELECT regexp_extract(c.workbook_path, '([^/]*)/[^/]*$', 1) AS sprint_id, c.sheet, c.row_no - 1 AS row_pos,
           c.col_no, c.kind, c.value
    FROM sheet_cells c WHERE c.row_no >= 1
),
long AS (SELECT c.*, h.header FROM cells c LEFT JOIN hdr h USING (sprint_id, sheet, col_no)),
plan_width AS (SELECT sprint_id, count(DISTINCT col_no) AS width FROM hdr WHERE sheet = 'Original Plan' GROUP BY ALL),
plan_rows AS (
    SELECT sprint_id, row_pos,
           count(DISTINCT CASE WHEN header IS NOT NULL THEN col_no END) AS filled,
           max(CASE WHEN header = 'Task' THEN value END) AS task,
           max(CASE WHEN header = 'Assignee' THEN value END) AS owner,
           max(CASE WHEN header = 'Original estimate' THEN TRY_CAST(value AS DOUBLE) END) AS estimate_h
    FROM long WHERE sheet = 'Original Plan' GROUP BY ALL
),
plan_checked AS (
    SELECT p.*, coalesce(p.filled = w.width AND p.estimate_h IS NOT NULL AND p.task IS NOT NULL
                         AND p.owner IS NOT NULL, false) AS complete
    FROM plan_rows p LEFT JOIN plan_width w USING (sprint_id)
),
plan AS (
    SELECT sprint_id, row_number() OVER (PARTITION BY sprint_id ORDER BY row_pos) - 1 AS plan_pos,
           task AS issue_key, owner, estimate_h
    FROM plan_checked WHERE complete
),
cap AS (SELECT * FROM long WHERE sheet = 'Assignee Sprint Time'),
person_cells AS (
    SELECT sprint_id, row_pos, col_no, header AS person, value,
           CASE WHEN value = '-' THEN 0.0 ELSE TRY_CAST(value AS DOUBLE) END AS hours
    FROM cap WHERE header IS NOT NULL AND header NOT IN ('Data', 'Dia Semana')
),
rejected AS (SELECT DISTINCT sprint_id FROM person_cells WHERE hours IS NULL),
cap_dates AS (
    SELECT sprint_id, row_pos, DATE '1899-12-30' + CAST(floor(TRY_CAST(value AS DOUBLE)) AS INTEGER) AS day
    FROM cap WHERE header = 'Data' AND TRY_CAST(value AS DOUBLE) IS NOT NULL
),
bounds AS (
    SELECT * FROM (SELECT sprint_id, arg_min(day, row_pos) AS start_date, arg_max(day, row_pos) AS end_date
                   FROM cap_dates GROUP BY sprint_id)
    WHERE start_date <= end_date
),
people AS (
    SELECT sprint_id, col_no, header AS person FROM hdr
    WHERE sheet = 'Assignee Sprint Time' AND header NOT IN ('Data', 'Dia Semana')
),
capacity AS (
    SELECT r.sprint_id, CAST(r.row_pos AS INTEGER) AS day_pos, d.day, p.person, pc.hours
    FROM (SELECT DISTINCT sprint_id, row_pos FROM cap) r
    JOIN people p USING (sprint_id)
    LEFT JOIN cap_dates d ON d.sprint_id = r.sprint_id AND d.row_pos = r.row_pos
    LEFT JOIN person_cells pc ON pc.sprint_id = r.sprint_id AND pc.row_pos = r.row_pos AND pc.col_no = p.col_no
    WHERE r.sprint_id NOT IN (SELECT sprint_id FROM rejected)
),
weeks AS (
    SELECT sprint_id, person,
           coalesce(sum(CASE WHEN day_pos BETWEEN 0 AND 5 THEN hours END), 0.0) AS w1,
           coalesce(sum(CASE WHEN day_pos BETWEEN 7 AND 12 THEN hours END), 0.0) AS w2,
           coalesce(sum(CASE WHEN day_pos BETWEEN 14 AND 17 THEN hours END), 0.0) AS w3
    FROM capacity GROUP BY ALL
),
cumulative AS (
    SELECT sprint_id, person, 1 AS week_no, w1 AS cum_hours FROM weeks
    UNION ALL SELECT sprint_id, person, 2, w1 + w2 FROM weeks
    UNION ALL SELECT sprint_id, person, 3, w1 + w2 + w3 FROM weeks
)
"""

CLEAN_PLAN_SQL = SHEETS_BASE + "SELECT sprint_id, CAST(plan_pos AS BIGINT) AS plan_pos, issue_key, owner, estimate_h FROM plan"

CLEAN_CAPACITY_SQL = SHEETS_BASE + "SELECT sprint_id, day_pos, day, person, hours FROM capacity"

SPRINT_BOUNDS_SQL = SHEETS_BASE + "SELECT sprint_id, start_date, end_date FROM bounds"

SPRINT_CALENDAR_SQL = (
    SHEETS_BASE
    + """SELECT sprint_id, CAST(date_diff('day', start_date, day) AS INTEGER) AS day_pos, day
FROM (SELECT sprint_id, start_date,
             CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)"""
)

CUMULATIVE_CAPACITY_SQL = SHEETS_BASE + "SELECT sprint_id, person, CAST(week_no AS INTEGER) AS week_no, cum_hours FROM cumulative"

TEAM_CAPACITY_SQL = (
    SHEETS_BASE
    + """SELECT sprint_id, person, CAST(week_no AS INTEGER) AS week_no, cum_hours FROM cumulative
UNION ALL
SELECT sprint_id, 'All', CAST(week_no AS INTEGER), sum(cum_hours) FROM cumulative GROUP BY sprint_id, week_no"""
)

LIST_SPRINTS_SQL = "SELECT DISTINCT folder AS sprint_id FROM export_catalog"

# Catalog files with the date their export name carries (null when the name is not a valid export).
_CATALOG_DATES = r"""
WITH f AS (
    SELECT folder AS sprint_id, path, file_name,
           CASE WHEN regexp_full_match(file_name, 'Jira_[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\.csv')
                THEN try_strptime(regexp_extract(file_name, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 1) || '/'
                                  || regexp_extract(file_name, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 2) || '/20'
                                  || regexp_extract(file_name, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 3), '%d/%m/%Y')::DATE
           END AS snapshot_date
    FROM export_catalog
)
"""

LATEST_SNAPSHOT_SQL = (
    _CATALOG_DATES
    + """SELECT sprint_id, path, file_name, snapshot_date FROM f WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sprint_id ORDER BY snapshot_date DESC, path) = 1"""
)

UNPARSED_SNAPSHOT_NAMES_SQL = (
    _CATALOG_DATES
    + """SELECT path, sprint_id AS folder, file_name FROM f
WHERE contains(file_name, 'Jira') AND ends_with(file_name, '.csv') AND snapshot_date IS NULL"""
)

DUPLICATE_ISSUE_ROWS_SQL = """
SELECT source_path, issue_key, count(DISTINCT row_pos) AS n_rows, min(row_pos) AS first_row_pos
FROM issue_rows GROUP BY ALL HAVING count(DISTINCT row_pos) > 1
"""

DOUBLE_LANDED_FILES_SQL = """
SELECT source_path, count(*) AS n_rows, count(DISTINCT row_pos) AS n_distinct, count(DISTINCT landed_at) AS n_landings
FROM issue_rows GROUP BY ALL HAVING count(*) > count(DISTINCT row_pos)
"""

NAME_VARIANTS_SQL = (
    REPORT_BASE
    + """SELECT sprint_id, name, CAST(len(spellings) AS BIGINT) AS n_spellings, spellings
FROM (SELECT sprint_id, trim(translate(assignee, '{ACCENTED}', '{PLAIN}')) AS name,
             list_sort(list_distinct(list(assignee))) AS spellings
      FROM export_rows WHERE assignee IS NOT NULL GROUP BY ALL)
WHERE len(spellings) > 1""".replace("{ACCENTED}", ACCENTED).replace("{PLAIN}", PLAIN)
)

STATUS_COUNTS_SQL = (
    REPORT_BASE
    + """SELECT sp.sprint_id, s.status, count(f.status) AS n
FROM (SELECT DISTINCT sprint_id FROM facts) sp
CROSS JOIN (VALUES ('Done'), ('In Progress'), ('Review'), ('To Do')) s(status)
LEFT JOIN facts f ON f.sprint_id = sp.sprint_id AND f.status = s.status
GROUP BY ALL"""
)

# The plan and the task board, on top of REPORT_BASE.
BOARD_CTES = r""",
plan_hdr AS (
    SELECT regexp_extract(workbook_path, '([^/]*)/[^/]*$', 1) AS sprint_id, col_no
    FROM sheet_cells WHERE row_no = 0 AND sheet = 'Original Plan'
),
plan_width AS (SELECT sprint_id, count(DISTINCT col_no) AS width FROM plan_hdr GROUP BY ALL),
plan_rows AS (
    SELECT sprint_id, row_pos,
           count(DISTINCT CASE WHEN header IS NOT NULL THEN col_no END) AS filled,
           max(CASE WHEN header = 'Task' THEN value END) AS task,
           max(CASE WHEN header = 'Assignee' THEN value END) AS owner,
           max(CASE WHEN header = 'Original estimate' THEN TRY_CAST(value AS DOUBLE) END) AS estimate_h
    FROM cells WHERE sheet = 'Original Plan' GROUP BY ALL
),
plan AS (
    SELECT p.sprint_id, row_number() OVER (PARTITION BY p.sprint_id ORDER BY p.row_pos) - 1 AS plan_pos,
           p.task AS issue_key, p.owner, p.estimate_h
    FROM plan_rows p LEFT JOIN plan_width w USING (sprint_id)
    WHERE p.filled = w.width AND p.estimate_h IS NOT NULL AND p.task IS NOT NULL AND p.owner IS NOT NULL
),
plan_key AS (
    SELECT sprint_id, issue_key, arg_min(estimate_h, plan_pos) AS plan_estimate_h, max(plan_pos) AS last_plan_pos
    FROM plan GROUP BY ALL
),
ranked AS (
    SELECT f.*, coalesce(pk.plan_estimate_h, f.estimate_h) AS sprint_estimate_h,
           CASE WHEN f.row_pos = min(f.row_pos) OVER (PARTITION BY f.sprint_id, f.issue_key)
                THEN coalesce(pk.last_plan_pos, 0) ELSE 0 END AS plan_rank
    FROM facts f LEFT JOIN plan_key pk USING (sprint_id, issue_key)
),
board AS (
    SELECT *, row_number() OVER (PARTITION BY sprint_id ORDER BY plan_rank, row_pos) - 1 AS board_pos FROM ranked
)
"""

TASK_BOARD_SQL = (
    REPORT_BASE
    + BOARD_CTES
    + """SELECT sprint_id, CAST(board_pos AS BIGINT) AS board_pos, row_pos, assignee, summary, issue_key, issue_type,
       status, estimate_h, sprint_estimate_h, sprint_spent_h, total_spent_h, first_logged_date, origin_sprint
FROM board"""
)

PLAN_ORDER_SQL = (
    REPORT_BASE
    + BOARD_CTES
    + "SELECT sprint_id, row_pos, issue_key, CAST(plan_rank AS BIGINT) AS plan_rank, CAST(board_pos AS BIGINT) AS board_pos FROM board"
)

SPRINT_ESTIMATE_SQL = (
    REPORT_BASE + BOARD_CTES + "SELECT sprint_id, row_pos, issue_key, estimate_h, sprint_estimate_h FROM board"
)

STATUS_ROLLUP_SQL = (
    REPORT_BASE
    + BOARD_CTES
    + """, counts AS (
    SELECT sprint_id,
           count(*) FILTER (status = 'Done') AS d, count(*) FILTER (status = 'In Progress') AS p,
           count(*) FILTER (status = 'Review') AS r, count(*) FILTER (status = 'To Do') AS t
    FROM board GROUP BY ALL
)
SELECT sprint_id, sprint_id || ' - N° tasks' AS label, NULL AS parent, d + p + r + t AS n, CAST(NULL AS DOUBLE) AS share_of_parent FROM counts
UNION ALL SELECT sprint_id, 'Done', sprint_id || ' - N° tasks', d, CASE WHEN d + p + r + t > 0 THEN d / (d + p + r + t) END FROM counts
UNION ALL SELECT sprint_id, 'Not Done', sprint_id || ' - N° tasks', p + r + t, CASE WHEN d + p + r + t > 0 THEN (p + r + t) / (d + p + r + t) END FROM counts
UNION ALL SELECT sprint_id, 'In Progress', 'Not Done', p, CASE WHEN p + r + t > 0 THEN p / (p + r + t) END FROM counts
UNION ALL SELECT sprint_id, 'Review', 'Not Done', r, CASE WHEN p + r + t > 0 THEN r / (p + r + t) END FROM counts
UNION ALL SELECT sprint_id, 'To Do', 'Not Done', t, CASE WHEN p + r + t > 0 THEN t / (p + r + t) END FROM counts"""
)

STATUS_TAGS_SQL = (
    REPORT_BASE
    + BOARD_CTES
    + """SELECT sprint_id, CAST(board_pos AS BIGINT) AS board_pos, status,
       CASE WHEN contains(status, 'Done') THEN 'forestgreen' WHEN contains(status, 'Review') THEN 'lightblue'
            WHEN contains(status, 'In Progress') THEN 'royalblue' ELSE '' END AS tag
FROM board"""
)

ESTIMATE_ACCURACY_SQL = (
    REPORT_BASE
    + BOARD_CTES
    + """SELECT sprint_id, assignee, count(*) AS n_tasks, sum(sprint_estimate_h) AS estimate_h, sum(sprint_spent_h) AS spent_h,
       CASE WHEN sum(sprint_estimate_h) <> 0 THEN sum(sprint_spent_h) / sum(sprint_estimate_h) END AS ratio
FROM board GROUP BY ALL"""
)

UNPLANNED_WORK_SQL = (
    REPORT_BASE
    + BOARD_CTES
    + """, flagged AS (
    SELECT b.*, b.issue_key IN (SELECT issue_key FROM plan p WHERE p.sprint_id = b.sprint_id) AS planned FROM board b
), missing AS (
    SELECT sprint_id, count(*) AS n_missing FROM (SELECT DISTINCT sprint_id, issue_key FROM plan WHERE issue_key <> 'Review') k
    WHERE NOT EXISTS (SELECT 1 FROM board b WHERE b.sprint_id = k.sprint_id AND b.issue_key = k.issue_key)
    GROUP BY ALL
)
SELECT f.sprint_id, count(*) FILTER (NOT planned) AS n_added, count(*) FILTER (planned) AS n_planned,
       coalesce(sum(sprint_spent_h) FILTER (NOT planned), 0.0) AS added_spent_h,
       coalesce(sum(sprint_spent_h) FILTER (planned), 0.0) AS planned_spent_h,
       CAST(coalesce(any_value(m.n_missing), 0) AS BIGINT) AS n_missing
FROM flagged f LEFT JOIN missing m USING (sprint_id) GROUP BY f.sprint_id"""
)

# Every non-empty log cell of every landed file row (each row once), with its parse.
_ALL_CELLS = r"""
WITH u AS (SELECT DISTINCT ON (source_path, row_pos) * FROM issue_rows),
l AS (SELECT source_path, row_pos, issue_key, unnest(log_cells) AS cell, unnest(range(len(log_cells))) AS slot FROM u),
p AS (
    SELECT *, regexp_matches(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$') AS has_fields,
           regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 1) AS comment,
           regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 2) AS t,
           regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 3) AS author,
           regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 4) AS sec_t
    FROM l WHERE cell IS NOT NULL AND cell <> ''
),
v AS (
    SELECT *, has_fields AND regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              AND try_strptime(t, '%d/%m/%Y %H:%M') IS NOT NULL AND regexp_full_match(sec_t, '[0-9]+') AS valid
    FROM p
)
"""

EXPLODE_WORKLOGS_SQL = (
    _ALL_CELLS
    + """SELECT source_path, row_pos, CAST(slot AS INTEGER) AS slot, issue_key, comment,
       try_strptime(t, '%d/%m/%Y %H:%M') AS logged_at, author, CAST(sec_t AS BIGINT) AS seconds
FROM v WHERE valid"""
)

MALFORMED_WORKLOGS_SQL = _ALL_CELLS + "SELECT source_path, row_pos, CAST(slot AS INTEGER) AS slot, issue_key, cell FROM v WHERE NOT valid"

READ_PLANNING_SHEETS_SQL = r"""
SELECT regexp_extract(c.workbook_path, '([^/]*)/[^/]*$', 1) AS sprint_id, c.sheet, CAST(c.row_no - 1 AS INTEGER) AS row_pos,
       c.col_no, h.value AS header, c.kind, c.value
FROM sheet_cells c
LEFT JOIN (SELECT workbook_path, sheet, col_no, value FROM sheet_cells WHERE row_no = 0) h USING (workbook_path, sheet, col_no)
WHERE c.row_no >= 1
"""

LOGS_OUTSIDE_SPRINT_SQL = (
    REPORT_BASE
    + """SELECT sprint_id, coalesce(translate(assignee, '{ACCENTED}', '{PLAIN}'), 'Time') AS assignee,
       count(*) FILTER (work_day < start_date) AS n_before,
       coalesce(sum(seconds) FILTER (work_day < start_date), 0) / 3600.0 AS hours_before,
       count(*) FILTER (work_day > end_date) AS n_after,
       coalesce(sum(seconds) FILTER (work_day > end_date), 0) / 3600.0 AS hours_after
FROM credited GROUP BY ALL
HAVING count(*) FILTER (work_day < start_date OR work_day > end_date) > 0""".replace("{ACCENTED}", ACCENTED).replace("{PLAIN}", PLAIN)
)

# Landed exports with a valid name date, and their rows that belong to the sprint by the label rule.
_SNAPSHOT_ROWS = r"""
WITH files AS (
    SELECT DISTINCT source_path, regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS sprint_id,
           regexp_extract(source_path, '([^/]*)$', 1) AS fname
    FROM issue_rows
),
exports AS (
    SELECT sprint_id, source_path,
           try_strptime(regexp_extract(fname, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 1) || '/'
                        || regexp_extract(fname, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 2) || '/20'
                        || regexp_extract(fname, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 3), '%d/%m/%Y')::DATE AS snapshot_date
    FROM files WHERE regexp_full_match(fname, 'Jira_[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\.csv')
),
belonging AS (
    SELECT e.sprint_id, e.snapshot_date, r.*
    FROM issue_rows r JOIN exports e USING (source_path)
    WHERE e.snapshot_date IS NOT NULL
      AND coalesce(list_bool_or(list_transform(r.sprint_labels, lambda l: coalesce(contains(l, e.sprint_id), false))), false)
)
"""

TIME_TO_DONE_SQL = (
    _SNAPSHOT_ROWS
    + """SELECT sprint_id, issue_key, min(snapshot_date) AS first_seen,
       min(snapshot_date) FILTER (status = 'Done') AS first_done,
       CAST(date_diff('day', min(snapshot_date), min(snapshot_date) FILTER (status = 'Done')) AS INTEGER) AS days_to_done
FROM belonging GROUP BY ALL"""
)

PERSON_SPRINT_TOTALS_SQL = (
    REPORT_BASE
    + """SELECT assignee, count(*) FILTER (h > 0) AS n_sprints, sum(h) AS total_hours, max(m) AS max_day_hours
FROM (SELECT assignee, sprint_id, sum(hours) AS h, max(hours) AS m FROM daily GROUP BY ALL) GROUP BY ALL"""
)

# Current work-log state: per log its change with the greatest (recorded_at, change_id), unless a deletion.
_WORKLOG_STATE = """
WITH latest AS (
    SELECT * FROM worklog_feed
    QUALIFY row_number() OVER (PARTITION BY worklog_id ORDER BY recorded_at DESC, change_id DESC) = 1
),
state AS (SELECT * FROM latest WHERE action <> 'deleted')
"""

STREAM_WORKLOG_STATE_SQL = (
    _WORKLOG_STATE + "SELECT worklog_id, change_id, issue_key, author, started, seconds, comment, recorded_at FROM state"
)

STREAM_ISSUE_SPENT_SQL = (
    _WORKLOG_STATE
    + """SELECT issue_key, count(*) AS n_logs, sum(seconds) AS seconds, min(started) AS first_started, max(started) AS last_started
FROM state GROUP BY ALL"""
)

STREAM_AUTHOR_DAILY_HOURS_SQL = (
    _WORKLOG_STATE
    + """SELECT author, CASE WHEN CAST(started AS TIME) > TIME '12:00:00' THEN CAST(started AS DATE)
                    ELSE CAST(started AS DATE) - 1 END AS work_day,
       count(*) AS n_logs, sum(seconds) AS seconds, sum(seconds) / 3600.0 AS hours
FROM state GROUP BY ALL"""
)

STREAM_LATE_CHANGES_SQL = """
SELECT DISTINCT change_id, worklog_id, issue_key, action, author, started, recorded_at,
       CAST(floor(date_diff('second', started, recorded_at) / 86400) AS INTEGER) AS lag_days
FROM worklog_feed WHERE recorded_at > started + INTERVAL 7 DAY
"""

# Person timelines on top of REPORT_BASE + BOARD_CTES.
TIMELINE_CTES = r""",
owners AS (SELECT DISTINCT sprint_id, owner AS fragment FROM plan),
names AS (SELECT DISTINCT sprint_id, assignee FROM board),
resolved AS (
    SELECT o.sprint_id, o.fragment, min(n.assignee) AS full_name
    FROM owners o JOIN names n ON n.sprint_id = o.sprint_id AND contains(n.assignee, o.fragment)
    GROUP BY ALL
),
subj AS (
    SELECT r.fragment, b.*,
           row_number() OVER (PARTITION BY r.sprint_id, r.fragment ORDER BY b.board_pos) - 1 AS subject_pos
    FROM resolved r JOIN board b ON b.sprint_id = r.sprint_id AND contains(b.assignee, r.full_name)
),
first_names AS (
    SELECT sprint_id, fragment, split_part(arg_min(assignee, subject_pos), ' ', 1) AS first_name FROM subj GROUP BY ALL
),
situated AS (
    SELECT s.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM plan p WHERE p.sprint_id = s.sprint_id AND p.issue_key = s.issue_key) THEN 'Added'
        WHEN NOT EXISTS (SELECT 1 FROM plan p WHERE p.sprint_id = s.sprint_id AND p.issue_key = s.issue_key
                                                AND p.owner = f.first_name) THEN 'Relocated'
        ELSE 'Original' END AS situation
    FROM subj s JOIN first_names f USING (sprint_id, fragment)
),
moved AS (
    SELECT f.sprint_id, f.fragment, p.plan_pos, p.issue_key, p.estimate_h
    FROM first_names f JOIN plan p ON p.sprint_id = f.sprint_id AND p.owner = f.first_name
    WHERE NOT EXISTS (SELECT 1 FROM subj s WHERE s.sprint_id = f.sprint_id AND s.fragment = f.fragment
                                              AND s.issue_key = p.issue_key)
),
spent AS (
    SELECT sprint_id, fragment,
           row_number() OVER (PARTITION BY sprint_id, fragment ORDER BY first_logged_date NULLS LAST, board_pos) - 1 AS seq,
           'S_' || issue_key AS label, situation,
           coalesce(sum(sprint_spent_h) OVER (PARTITION BY sprint_id, fragment ORDER BY first_logged_date NULLS LAST, board_pos
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_h,
           sprint_spent_h AS duration_h
    FROM situated
),
est_parts AS (
    SELECT sprint_id, fragment, 0 AS part, subject_pos AS pos, issue_key AS label, situation, sprint_estimate_h AS duration_h
    FROM situated
    UNION ALL SELECT sprint_id, fragment, 1, plan_pos, issue_key, 'Relocated', estimate_h FROM moved
),
est AS (
    SELECT sprint_id, fragment, row_number() OVER (PARTITION BY sprint_id, fragment ORDER BY part, pos) - 1 AS seq, label,
           CASE WHEN label = 'Review' THEN 'Original' ELSE situation END AS situation,
           coalesce(sum(duration_h) OVER (PARTITION BY sprint_id, fragment ORDER BY part, pos
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_h,
           duration_h
    FROM est_parts
),
cap_people AS (
    SELECT regexp_extract(workbook_path, '([^/]*)/[^/]*$', 1) AS sprint_id, col_no, value AS person
    FROM sheet_cells WHERE row_no = 0 AND sheet = 'Assignee Sprint Time' AND value NOT IN ('Data', 'Dia Semana')
),
cap_cells AS (
    SELECT sprint_id, row_pos, col_no, CASE WHEN value = '-' THEN 0.0 ELSE TRY_CAST(value AS DOUBLE) END AS hours
    FROM cells WHERE sheet = 'Assignee Sprint Time' AND header IS NOT NULL AND header NOT IN ('Data', 'Dia Semana')
),
cap_weeks AS (
    SELECT p.sprint_id, p.person,
           coalesce(sum(c.hours) FILTER (c.row_pos BETWEEN 0 AND 5), 0.0) AS w1,
           coalesce(sum(c.hours) FILTER (c.row_pos BETWEEN 7 AND 12), 0.0) AS w2,
           coalesce(sum(c.hours) FILTER (c.row_pos BETWEEN 14 AND 17), 0.0) AS w3
    FROM cap_people p JOIN cap_cells c ON c.sprint_id = p.sprint_id AND c.col_no = p.col_no
    WHERE p.sprint_id NOT IN (SELECT sprint_id FROM cap_cells WHERE hours IS NULL)
    GROUP BY ALL
),
totals AS (
    SELECT r.sprint_id, r.fragment, (SELECT count(*) FROM est e WHERE e.sprint_id = r.sprint_id AND e.fragment = r.fragment) AS seq,
           'Total' AS label, CAST(NULL AS VARCHAR) AS situation, 0.0 AS start_h, coalesce(w.w1 + w.w2 + w.w3, 0.0) AS duration_h
    FROM resolved r LEFT JOIN cap_weeks w ON w.sprint_id = r.sprint_id AND w.person = r.fragment
)
"""

_TIMELINE = REPORT_BASE + BOARD_CTES + TIMELINE_CTES

RESOLVE_ASSIGNEE_SQL = _TIMELINE + "SELECT sprint_id, fragment, full_name FROM resolved"

ASSIGNEE_ISSUES_SQL = (
    _TIMELINE + "SELECT sprint_id, fragment, CAST(subject_pos AS BIGINT) AS subject_pos, CAST(board_pos AS BIGINT) AS board_pos, issue_key, assignee FROM subj"
)

TASK_SITUATION_SQL = _TIMELINE + "SELECT sprint_id, fragment, CAST(board_pos AS BIGINT) AS board_pos, issue_key, situation FROM situated"

MOVED_AWAY_TASKS_SQL = (
    _TIMELINE
    + "SELECT sprint_id, fragment, CAST(plan_pos AS BIGINT) AS plan_pos, issue_key, estimate_h, 'Relocated' AS situation, 0.0 AS spent_h FROM moved"
)

SPENT_TIMELINE_SQL = _TIMELINE + "SELECT sprint_id, fragment, CAST(seq AS BIGINT) AS seq, label, situation, start_h, duration_h FROM spent"

ESTIMATE_TIMELINE_SQL = (
    _TIMELINE
    + """SELECT sprint_id, fragment, CAST(seq AS BIGINT) AS seq, label, situation, start_h, duration_h FROM est
UNION ALL SELECT sprint_id, fragment, CAST(seq AS BIGINT), label, situation, start_h, duration_h FROM totals"""
)

LOAD_REPORT_SQL = TASK_BOARD_SQL

COMPACT_ISSUE_ROWS_SQL = """
SELECT source_path, row_pos, issue_key, summary, description, issue_type, status, assignee, original_estimate,
       time_spent, sprint_labels, log_cells, landed_at
FROM issue_rows
QUALIFY row_number() OVER (PARTITION BY source_path, row_pos ORDER BY landed_at) = 1
"""

LANDING_BACKLOG_SQL = (
    REPORT_BASE
    + r""", latest AS (
    SELECT folder AS sprint_id, path AS latest_path, d AS latest_date FROM (
        SELECT folder, path, CASE WHEN regexp_full_match(file_name, 'Jira_[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\.csv')
            THEN try_strptime(regexp_extract(file_name, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 1) || '/'
                              || regexp_extract(file_name, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 2) || '/20'
                              || regexp_extract(file_name, 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 3), '%d/%m/%Y')::DATE END AS d
        FROM export_catalog)
    WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY d DESC, path) = 1
)
SELECT l.sprint_id, l.latest_path, l.latest_date, c.source_path AS landed_path, c.snapshot_date AS landed_date,
       CAST(date_diff('day', c.snapshot_date, l.latest_date) AS INTEGER) AS days_behind
FROM latest l LEFT JOIN cur c USING (sprint_id)
WHERE c.snapshot_date IS NULL OR l.latest_date > c.snapshot_date"""
)

SPRINT_LOAD_SQL = (
    _TIMELINE
    + """SELECT b.sprint_id,
       any_value(w.w1 + w.w2 + w.w3) AS capacity_h,
       coalesce(any_value(pl.planned_h), 0.0) AS planned_h,
       sum(b.sprint_estimate_h) AS board_estimate_h, sum(b.sprint_spent_h) AS spent_h,
       count(*) AS n_tasks, count(*) FILTER (b.status = 'Done') AS n_done
FROM board b
LEFT JOIN (SELECT sprint_id, sum(w1) AS w1, sum(w2) AS w2, sum(w3) AS w3 FROM cap_weeks GROUP BY ALL) w USING (sprint_id)
LEFT JOIN (SELECT sprint_id, sum(estimate_h) AS planned_h FROM plan GROUP BY ALL) pl USING (sprint_id)
GROUP BY b.sprint_id"""
)

CARRYOVER_ISSUES_SQL = (
    REPORT_BASE
    + """, own AS (
    SELECT sprint_id, sprint_labels,
           list_filter(range(1, len(sprint_labels) + 1),
                       lambda i: coalesce(sprint_labels[i] = sprint_id OR ends_with(sprint_labels[i], ' ' || sprint_id), false))[1] AS p
    FROM sprint_issues
)
SELECT sprint_id, count(*) AS n_issues,
       count(*) FILTER (p IS NOT NULL AND len(list_filter(range(1, p), lambda i: sprint_labels[i] IS NOT NULL)) > 0) AS n_carried_in,
       count(*) FILTER (p IS NOT NULL AND len(list_filter(range(p + 1, len(sprint_labels) + 1),
                                                          lambda i: sprint_labels[i] IS NOT NULL)) > 0) AS n_carried_on
FROM own GROUP BY ALL"""
)

SPENT_RECONCILIATION_SQL = (
    REPORT_BASE
    + """, cellwise AS (
    SELECT sprint_id, row_pos, unnest(log_cells) AS cell FROM sprint_issues
), checked AS (
    SELECT sprint_id, row_pos,
           regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 2) AS t,
           regexp_extract(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$', 4) AS sec_t,
           regexp_matches(cell, '(?s)^(.*);([^;]*);([^;]*);([^;]*)$') AS has_fields
    FROM cellwise WHERE cell IS NOT NULL AND cell <> ''
), judged AS (
    SELECT sprint_id, row_pos, sec_t,
           has_fields AND regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           AND try_strptime(t, '%d/%m/%Y %H:%M') IS NOT NULL AND regexp_full_match(sec_t, '[0-9]+') AS valid
    FROM checked
), per_row AS (
    SELECT sprint_id, row_pos, coalesce(sum(TRY_CAST(sec_t AS BIGINT)) FILTER (valid), 0) AS listed_s,
           count(*) FILTER (NOT valid) AS n_malformed
    FROM judged GROUP BY ALL
)
SELECT s.sprint_id, s.row_pos, s.issue_key, CAST(coalesce(s.time_spent, 0) AS BIGINT) AS exported_s,
       CAST(coalesce(r.listed_s, 0) AS BIGINT) AS listed_s,
       CAST(coalesce(s.time_spent, 0) - coalesce(r.listed_s, 0) AS BIGINT) AS diff_s,
       CAST(coalesce(r.n_malformed, 0) AS BIGINT) AS n_malformed
FROM sprint_issues s LEFT JOIN per_row r USING (sprint_id, row_pos)
WHERE coalesce(s.time_spent, 0) <> coalesce(r.listed_s, 0) OR coalesce(r.n_malformed, 0) > 0"""
)

SNAPSHOT_SCOPE_CHANGES_SQL = (
    _SNAPSHOT_ROWS
    + """, numbered AS (
    SELECT sprint_id, source_path, snapshot_date,
           row_number() OVER (PARTITION BY sprint_id ORDER BY snapshot_date, source_path) AS idx,
           lag(snapshot_date) OVER (PARTITION BY sprint_id ORDER BY snapshot_date, source_path) AS prev_date
    FROM exports WHERE snapshot_date IS NOT NULL
), keys AS (
    SELECT n.sprint_id, n.idx, b.issue_key, arg_min(b.status, b.row_pos) AS status, arg_min(b.assignee, b.row_pos) AS assignee,
           min(b.row_pos) AS first_row
    FROM belonging b JOIN numbered n USING (source_path) GROUP BY ALL
), cmp AS (
    SELECT n.sprint_id, n.idx, n.snapshot_date, n.prev_date,
           (SELECT count(*) FROM keys k WHERE k.sprint_id = n.sprint_id AND k.idx = n.idx
              AND NOT EXISTS (SELECT 1 FROM keys o WHERE o.sprint_id = n.sprint_id AND o.idx = n.idx - 1 AND o.issue_key = k.issue_key)) AS n_added,
           (SELECT count(*) FROM keys o WHERE o.sprint_id = n.sprint_id AND o.idx = n.idx - 1
              AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.sprint_id = n.sprint_id AND k.idx = n.idx AND k.issue_key = o.issue_key)) AS n_removed,
           (SELECT count(*) FROM keys k JOIN keys o ON o.sprint_id = k.sprint_id AND o.idx = k.idx - 1 AND o.issue_key = k.issue_key
              WHERE k.sprint_id = n.sprint_id AND k.idx = n.idx AND k.status IS DISTINCT FROM o.status) AS n_status_changed,
           (SELECT count(*) FROM keys k JOIN keys o ON o.sprint_id = k.sprint_id AND o.idx = k.idx - 1 AND o.issue_key = k.issue_key
              WHERE k.sprint_id = n.sprint_id AND k.idx = n.idx AND k.assignee IS DISTINCT FROM o.assignee) AS n_reassigned
    FROM numbered n WHERE n.idx > 1
)
SELECT sprint_id, snapshot_date, prev_date, CAST(n_added AS BIGINT) AS n_added, CAST(n_removed AS BIGINT) AS n_removed,
       CAST(n_status_changed AS BIGINT) AS n_status_changed, CAST(n_reassigned AS BIGINT) AS n_reassigned
FROM cmp"""
)

TIMELINE_SEGMENTS_SQL = (
    _TIMELINE
    + """, weeks AS (
    SELECT r.sprint_id, r.fragment, wk.week_no, wk.label,
           coalesce(CASE wk.week_no WHEN 1 THEN w.w1 WHEN 2 THEN w.w1 + w.w2 ELSE w.w1 + w.w2 + w.w3 END, 0.0) AS cum
    FROM resolved r
    CROSS JOIN (VALUES (1, '1° Semana End'), (2, '2° Semana End'), (3, '3° Semana End')) wk(week_no, label)
    LEFT JOIN cap_weeks w ON w.sprint_id = r.sprint_id AND w.person = r.fragment
)
SELECT sprint_id, fragment, 'estimate' AS lane, CAST(seq AS BIGINT) AS seq, label, situation,
       'Estimate - ' || situation AS series, start_h, duration_h FROM est
UNION ALL SELECT sprint_id, fragment, 'total', 0, label, situation, 'Total Time', start_h, duration_h FROM totals
UNION ALL SELECT sprint_id, fragment, 'spent', CAST(seq AS BIGINT), label, situation, 'Spent - ' || situation, start_h, duration_h FROM spent
UNION ALL SELECT sprint_id, fragment, 'deadline', week_no - 1, label, NULL, label, cum, 0.0 FROM weeks"""
)

TEAM_TIMELINE_SEGMENTS_SQL = (
    _TIMELINE
    + """, t_first AS (SELECT sprint_id, split_part(arg_min(assignee, board_pos), ' ', 1) AS first_name FROM board GROUP BY ALL),
t_rows AS (
    SELECT b.*, CASE WHEN EXISTS (SELECT 1 FROM plan p WHERE p.sprint_id = b.sprint_id AND p.issue_key = b.issue_key)
                     THEN 'Original' ELSE 'Added' END AS situation
    FROM board b
),
t_moved AS (
    SELECT p.sprint_id, p.plan_pos, p.issue_key, p.estimate_h
    FROM t_first f JOIN plan p ON p.sprint_id = f.sprint_id AND p.owner = f.first_name
    WHERE NOT EXISTS (SELECT 1 FROM board b WHERE b.sprint_id = p.sprint_id AND b.issue_key = p.issue_key)
),
t_parts AS (
    SELECT sprint_id, 0 AS part, board_pos AS pos, issue_key AS label, situation, sprint_estimate_h AS duration_h FROM t_rows
    UNION ALL SELECT sprint_id, 1, plan_pos, issue_key, 'Relocated', estimate_h FROM t_moved
),
t_est AS (
    SELECT sprint_id, row_number() OVER (PARTITION BY sprint_id ORDER BY part, pos) - 1 AS seq, label,
           CASE WHEN label = 'Review' THEN 'Original' ELSE situation END AS situation,
           coalesce(sum(duration_h) OVER (PARTITION BY sprint_id ORDER BY part, pos
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_h, duration_h
    FROM t_parts
),
t_spent AS (
    SELECT sprint_id, row_number() OVER (PARTITION BY sprint_id ORDER BY first_logged_date NULLS LAST, board_pos) - 1 AS seq,
           'S_' || issue_key AS label, situation,
           coalesce(sum(sprint_spent_h) OVER (PARTITION BY sprint_id ORDER BY first_logged_date NULLS LAST, board_pos
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_h,
           sprint_spent_h AS duration_h
    FROM t_rows
),
t_cap AS (SELECT sprint_id, sum(w1) AS w1, sum(w2) AS w2, sum(w3) AS w3 FROM cap_weeks GROUP BY ALL),
t_weeks AS (
    SELECT s.sprint_id, wk.week_no, wk.label,
           coalesce(CASE wk.week_no WHEN 1 THEN c.w1 WHEN 2 THEN c.w1 + c.w2 ELSE c.w1 + c.w2 + c.w3 END, 0.0) AS cum
    FROM (SELECT DISTINCT sprint_id FROM board) s
    CROSS JOIN (VALUES (1, '1° Semana End'), (2, '2° Semana End'), (3, '3° Semana End')) wk(week_no, label)
    LEFT JOIN t_cap c USING (sprint_id)
)
SELECT sprint_id, 'estimate' AS lane, CAST(seq AS BIGINT) AS seq, label, situation, 'Estimate - ' || situation AS series,
       start_h, duration_h FROM t_est
UNION ALL SELECT sprint_id, 'total', 0, 'Total', NULL, 'Total Time', 0.0, cum FROM t_weeks WHERE week_no = 3
UNION ALL SELECT sprint_id, 'spent', CAST(seq AS BIGINT), label, situation, 'Spent - ' || situation, start_h, duration_h FROM t_spent
UNION ALL SELECT sprint_id, 'deadline', week_no - 1, label, NULL, label, cum, 0.0 FROM t_weeks"""
)

PLAN_VALIDATION_SQL = (
    SHEETS_BASE
    + r""", cur_keys AS (
    SELECT DISTINCT regexp_extract(r.source_path, '([^/]*)/[^/]*$', 1) AS sprint_id, r.issue_key
    FROM issue_rows r
    WHERE r.source_path IN (
        SELECT source_path FROM (
            SELECT source_path, regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS sid,
                   try_strptime(regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 1) || '/'
                                || regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 2) || '/20'
                                || regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), 'Jira_([0-9]+)-([0-9]+)-([0-9]+)', 3), '%d/%m/%Y')::DATE AS d
            FROM (SELECT DISTINCT source_path FROM issue_rows)
            WHERE regexp_full_match(regexp_extract(source_path, '([^/]*)$', 1), 'Jira_[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\.csv')
        ) WHERE d IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sid ORDER BY d DESC, source_path) = 1
    )
)
SELECT sprint_id, CAST(row_pos AS INTEGER) AS row_pos, task, 'incomplete' AS reason FROM plan_checked WHERE NOT complete
UNION ALL
SELECT sprint_id, CAST(row_pos AS INTEGER), task, 'repeated' FROM plan_checked k
WHERE complete AND (SELECT count(*) FROM plan_checked o WHERE o.complete AND o.sprint_id = k.sprint_id AND o.task = k.task) > 1
UNION ALL
SELECT sprint_id, CAST(row_pos AS INTEGER), task, 'unknown_key' FROM plan_checked k
WHERE complete AND task <> 'Review'
  AND NOT EXISTS (SELECT 1 FROM cur_keys c WHERE c.sprint_id = k.sprint_id AND c.issue_key = k.task)"""
)

CAPACITY_VALIDATION_SQL = (
    SHEETS_BASE
    + """, stats AS (
    SELECT r.sprint_id, r.n_rows,
           coalesce(pp.n_people, 0) AS n_people,
           coalesce(pc.junk, 0) AS junk, coalesce(pc.n_cells, 0) AS n_cells,
           coalesce(d.dated, 0) AS dated, coalesce(d.bad_order, 0) AS bad_order
    FROM (SELECT sprint_id, count(DISTINCT row_pos) AS n_rows FROM cap GROUP BY ALL) r
    LEFT JOIN (SELECT sprint_id, count(*) AS n_people FROM people GROUP BY ALL) pp USING (sprint_id)
    LEFT JOIN (SELECT sprint_id, count(*) FILTER (hours IS NULL) AS junk, count(*) AS n_cells FROM person_cells GROUP BY ALL) pc USING (sprint_id)
    LEFT JOIN (
        SELECT sprint_id, count(*) AS dated, count(*) FILTER (prev IS NOT NULL AND day <> prev + 1) AS bad_order
        FROM (SELECT sprint_id, day, lag(day) OVER (PARTITION BY sprint_id ORDER BY row_pos) AS prev FROM cap_dates)
        GROUP BY ALL
    ) d USING (sprint_id)
)
SELECT sprint_id, 'junk_hours' AS problem, CAST(junk AS BIGINT) AS n FROM stats WHERE junk > 0
UNION ALL SELECT sprint_id, 'row_count', CAST(dated AS BIGINT) FROM stats WHERE dated <> 19
UNION ALL SELECT sprint_id, 'date_order', CAST(bad_order AS BIGINT) FROM stats WHERE bad_order > 0
UNION ALL SELECT sprint_id, 'blank_cells', CAST(n_rows * n_people - n_cells AS BIGINT) FROM stats WHERE n_rows * n_people - n_cells > 0"""
)

SPRINT_BURNDOWN_SQL = (
    REPORT_BASE
    + BOARD_CTES
    + """, per_day AS (SELECT sprint_id, day, sum(hours) AS day_h FROM daily GROUP BY ALL),
planned AS (SELECT sprint_id, sum(sprint_estimate_h) AS estimate_h FROM board GROUP BY ALL)
SELECT d.sprint_id, d.day, d.day_h,
       sum(d.day_h) OVER (PARTITION BY d.sprint_id ORDER BY d.day) AS done_h, p.estimate_h,
       p.estimate_h - sum(d.day_h) OVER (PARTITION BY d.sprint_id ORDER BY d.day) AS remaining_h
FROM per_day d JOIN planned p USING (sprint_id)"""
)

# Issues as each export date shows them, and the periods in which they stayed the same.
_OBSERVATIONS = r"""
shown AS (
    SELECT *, try_strptime(regexp_extract(source_path, 'Jira_([0-9]{2}-[0-9]{2}-[0-9]{2})[.]csv$', 1), '%d-%m-%y')::DATE AS day
    FROM issue_rows
),
seen AS (
    SELECT issue_key, day, status, trim(strip_accents(assignee)) AS assignee, original_estimate FROM shown WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issue_key, day ORDER BY source_path, row_pos) = 1
)"""

OVERLAPPING_WORKLOGS_SQL = (
    _WORKLOG_STATE
    + """, timed AS (SELECT *, epoch(started) AS s, epoch(started) + seconds AS e FROM state WHERE seconds > 0),
met AS (
    SELECT a.worklog_id, count(*) AS n_overlaps, list({'s': greatest(a.s, b.s), 'e': least(a.e, b.e)} ORDER BY greatest(a.s, b.s)) AS parts
    FROM timed a JOIN timed b ON a.author = b.author AND a.worklog_id <> b.worklog_id AND a.s < b.e AND b.s < a.e
    GROUP BY a.worklog_id
),
part AS (SELECT worklog_id, unnest(parts) AS p FROM met),
ahead AS (
    SELECT worklog_id, p.s AS s, p.e AS e,
           max(p.e) OVER (PARTITION BY worklog_id ORDER BY p.s, p.e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM part
),
shared AS (SELECT worklog_id, sum(greatest(0, e - greatest(s, coalesce(covered, s)))) AS shared_s FROM ahead GROUP BY worklog_id)
SELECT worklog_id, author, issue_key, started, seconds, n_overlaps, CAST(shared_s AS DOUBLE) AS shared_s
FROM timed JOIN met USING (worklog_id) JOIN shared USING (worklog_id)"""
)

LOGGING_SESSIONS_SQL = (
    _WORKLOG_STATE
    + """, timed AS (SELECT *, greatest(coalesce(seconds, 0), 0) AS s, started + to_seconds(s) AS ended FROM state),
marked AS (
    SELECT *, coalesce(started > INTERVAL 30 MINUTE + max(ended) OVER (
        PARTITION BY author ORDER BY started, worklog_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM timed
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY author ORDER BY started, worklog_id) AS session FROM marked)
SELECT author, min(started) AS session_start, max(ended) AS session_end, count(*) AS n_logs,
       count(DISTINCT issue_key) AS n_issues, CAST(sum(s) AS BIGINT) AS logged_s
FROM numbered GROUP BY author, session"""
)

HOURS_AS_KNOWN_ON_SQL = """
WITH day AS (SELECT DISTINCT CAST(recorded_at AS DATE) AS k FROM worklog_feed),
known AS (
    SELECT k, w.* FROM day JOIN worklog_feed w ON CAST(w.recorded_at AS DATE) <= k
    QUALIFY row_number() OVER (PARTITION BY k, worklog_id ORDER BY recorded_at DESC, change_id DESC) = 1
),
total AS (
    SELECT k, author, CASE WHEN CAST(started AS TIME) > TIME '12:00:00' THEN CAST(started AS DATE) ELSE CAST(started AS DATE) - 1 END AS work_day,
           count(*) AS n_logs, sum(coalesce(seconds, 0)) AS seconds
    FROM known WHERE action <> 'deleted' GROUP BY ALL
),
every AS (
    SELECT day.k, d.author, d.work_day, coalesce(n_logs, 0) AS n_logs, coalesce(seconds, 0) AS seconds
    FROM (SELECT author, work_day, min(k) AS first FROM total GROUP BY ALL) d
    JOIN day ON day.k >= d.first LEFT JOIN total t ON t.k = day.k AND t.author = d.author AND t.work_day = d.work_day
),
starts AS (
    SELECT * FROM every
    QUALIFY (n_logs, seconds) IS DISTINCT FROM lag((n_logs, seconds)) OVER (PARTITION BY author, work_day ORDER BY k)
)
SELECT author, work_day, k AS known_from, lead(k) OVER (PARTITION BY author, work_day ORDER BY k) AS known_to,
       n_logs, CAST(seconds AS BIGINT) AS seconds
FROM starts
"""

OWNER_WHEN_LOGGED_SQL = (
    _WORKLOG_STATE
    + ","
    + _OBSERVATIONS
    + """, now AS (SELECT issue_key, arg_max({'a': assignee}, day).a AS assignee_now FROM seen GROUP BY issue_key)
SELECT worklog_id, state.issue_key, author, started, seconds, seen.status AS status_then, seen.assignee AS assignee_then, assignee_now
FROM state ASOF LEFT JOIN seen ON state.issue_key = seen.issue_key AND CAST(state.started AS DATE) >= seen.day
LEFT JOIN now ON now.issue_key = state.issue_key"""
)

COMPLETION_CURVE_SQL = (
    "WITH "
    + _OBSERVATIONS
    + """, followed AS (
    SELECT CASE WHEN contains(issue_key, '-') THEN regexp_extract(issue_key, '^(.*)-', 1, 's') ELSE issue_key END AS project,
           min(day) FILTER (status = 'Done') AS done, coalesce(done, max(day)) - min(day) AS age
    FROM seen GROUP BY issue_key
),
risk AS (
    SELECT project, age, count(done) AS n_done, sum(count(*)) OVER (PARTITION BY project ORDER BY age DESC) AS n_at_risk
    FROM followed GROUP BY project, age
)
SELECT project, CAST(age AS INTEGER) AS n_days, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_done,
       1 - product(1 - n_done / n_at_risk) OVER (PARTITION BY project ORDER BY age) AS share_done
FROM risk WHERE n_done > 0"""
)
