"""Reference SQL for DuckDB, an independent statement of what each job
returns, used by the tests to check the Spark plans.

Each constant is a SELECT over the raw export tables registered as views
under their table names. The helpers below spell the cleaning rules as
DuckDB expressions; DuckDB's regular expressions are RE2, whose ``\\s``
misses Unicode spaces, so white space is listed explicitly.
"""

from __future__ import annotations

from staffgap.config import MONTH_NAMES

# Unicode white space as Python counts it.
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TIME = r"(?:[ T]+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}(?:[.][0-9]{1,6})?))?)?"
_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"


def ID(x):
    return f"regexp_replace(upper(coalesce({x}, '')), '[^0-9K]', '', 'g')"


def T(x):
    return f"trim(regexp_replace(upper(coalesce({x}, '')), '{WS}+', ' ', 'g'), ' ')"


def TRIMWS(x):
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def K(x):
    unprefixed = (
        f"regexp_replace(strip_accents({T(x)}), "
        f"'^(OKM {WS}*)?(OXXO {WS}*)?(TIENDA {WS}*)?(LOCAL {WS}*)?', '')"
    )
    return f"trim(regexp_replace({unprefixed}, '[^A-Z0-9]+', ' ', 'g'), ' ')"


def DISPLAY(x):
    return f"regexp_replace({T(x)}, '^(OKM {WS}*)?(OXXO {WS}*)?', '')"


def NUM(x):
    t = TRIMWS(f"CAST({x} AS VARCHAR)")
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,6)) END)"
    )


def NUMC(x):
    return NUM(f"replace(CAST({x} AS VARCHAR), ',', '.')")


def _g(x, pattern, i):
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{pattern}', {i}), '') AS INTEGER)"


def _secs(x, pattern, i):
    return f"coalesce(TRY_CAST(NULLIF(regexp_extract({x}, '{pattern}', {i}), '') AS DOUBLE), 0)"


_SEP = "^" + WS + r"*([0-9]{1,2})([/.-])([0-9]{1,2})([/.-])([0-9]{4})" + _TIME + WS + "*$"
_SLASH = "^" + WS + r"*([0-9]{1,2})(/)([0-9]{1,2})(/)([0-9]{4})" + _TIME + WS + "*$"
_ISO = "^" + WS + r"*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + WS + "*$"


def DF(x):
    """Day-first date, month-first fallback, ISO; time ignored."""
    same_sep = f"regexp_extract({x}, '{_SEP}', 2) = regexp_extract({x}, '{_SEP}', 4)"
    a, b, y = _g(x, _SEP, 1), _g(x, _SEP, 3), _g(x, _SEP, 5)
    return (
        f"coalesce(CASE WHEN {same_sep} THEN coalesce(try(make_date({y}, {b}, {a})), try(make_date({y}, {a}, {b}))) END, "
        f"try(make_date({_g(x, _ISO, 1)}, {_g(x, _ISO, 2)}, {_g(x, _ISO, 3)})))"
    )


def MF(x):
    """Month-first timestamp (time kept), day-first fallback, ISO."""
    h, mi, s = _g(x, _ISO, 4), _g(x, _ISO, 5), _secs(x, _ISO, 6)
    iso = (f"try(make_timestamp({_g(x, _ISO, 1)}, {_g(x, _ISO, 2)}, {_g(x, _ISO, 3)}, "
           f"coalesce({h}, 0), coalesce({mi}, 0), {s}))")
    a, b, y = _g(x, _SLASH, 1), _g(x, _SLASH, 3), _g(x, _SLASH, 5)
    sh, smi, ss = _g(x, _SLASH, 6), _g(x, _SLASH, 7), _secs(x, _SLASH, 8)
    mdy = f"try(make_timestamp({y}, {a}, {b}, coalesce({sh}, 0), coalesce({smi}, 0), {ss}))"
    dmy = f"try(make_timestamp({y}, {b}, {a}, coalesce({sh}, 0), coalesce({smi}, 0), {ss}))"
    return f"coalesce({iso}, {mdy}, {dmy})"


def PERIOD(name):
    """(year, month) parts of a dated sheet name, as two expressions."""
    parts = f"string_split(upper({name}), '_')"
    month = f"coalesce(list_position({_MONTHS}, {parts}[1]), 0)"
    dated = f"(len({parts}) >= 2 AND {month} > 0 AND regexp_full_match({parts}[2], '[0-9]{{2}}'))"
    year = f"(CASE WHEN {dated} THEN 2000 + CAST({parts}[2] AS INTEGER) END)"
    mon = f"(CASE WHEN {dated} THEN {month} END)"
    return year, mon


def _sheet_order(name, position):
    year, mon = PERIOD(name)
    tier = f"(CASE WHEN {year} IS NOT NULL THEN 0 WHEN contains({name}, '_') THEN 1 ELSE 2 END)"
    dated_name = f"(CASE WHEN {year} IS NOT NULL THEN {name} END)"
    return (f"{tier} ASC, {year} DESC NULLS LAST, {mon} DESC NULLS LAST, "
            f"{dated_name} DESC NULLS LAST, {position} ASC")


# Leaves as the cleaner types them.
LEAVES_CTE = f"""
leaves AS (
  SELECT source_row, {ID('rut')} AS person_id, {T('tipo_permiso')} AS leave_type,
         {DF('fecha_inicio')} AS start_date, {DF('fecha_fin')} AS end_date,
         CAST(date_diff('day', {DF('fecha_inicio')}, {DF('fecha_fin')}) + 1 AS INTEGER) AS duration_days
  FROM leave_records WHERE {DF('fecha_inicio')} IS NOT NULL
)"""

CHOSEN_CTE = LEAVES_CTE + """,
flagged AS (
  SELECT *, coalesce(start_date <= DATE '2026-02-05' AND (end_date IS NULL OR end_date >= DATE '2026-02-05'), false)
         AS is_current FROM leaves
),
chosen AS (
  SELECT person_id, source_row, leave_type, start_date, end_date, duration_days, is_current FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY is_current DESC, duration_days DESC NULLS LAST,
                                 start_date DESC NULLS LAST, source_row ASC) AS rn FROM flagged) WHERE rn = 1
)"""

# Stores of the budget's latest month sheet, cleaned.
STORES_CTE = f"""
sheet AS (
  SELECT sheet_name FROM (SELECT sheet_name, min(source_row) AS pos FROM budget_monthly GROUP BY sheet_name)
  ORDER BY {_sheet_order('sheet_name', 'pos')} LIMIT 1
),
budget_rows AS (
  SELECT b.source_row, b.ceco, upper({TRIMWS('b.ceco')}) AS cost_center, {T('b.nombre_maestra')} AS master_name,
         {NUM('b.fte_aut')} AS authorized_fte
  FROM budget_monthly b JOIN sheet s ON b.sheet_name = s.sheet_name
),
valid_budget AS (
  SELECT * FROM budget_rows WHERE regexp_full_match(cost_center, '[A-Z0-9]{{4,6}}') AND master_name <> ''
    AND authorized_fte BETWEEN 0 AND 500
),
stores AS (
  SELECT cost_center, master_name, authorized_fte, {K('master_name')} AS store_key, {DISPLAY('master_name')} AS store_name
  FROM (SELECT *, row_number() OVER (PARTITION BY cost_center ORDER BY source_row DESC) AS rn FROM valid_budget)
  WHERE rn = 1 AND regexp_full_match(cost_center, '50[A-Z0-9]{{3}}')
)"""

ROSTER_CTE = f"""
roster AS (
  SELECT source_row, {ID('identificador')} AS person_id, {T('grupo')} AS store_label, {K('grupo')} AS store_key
  FROM staff_roster
)"""

TITLE_MAP_CTE = f"""
title_map_clean AS (
  SELECT title, title_group, title_fte FROM (
    SELECT {T('cargo')} AS title, {T('agrupa_cargo_2')} AS title_group, {NUMC('fte_teorico')} AS title_fte,
           row_number() OVER (PARTITION BY {T('cargo')} ORDER BY source_row DESC) AS rn
    FROM title_map WHERE {NUMC('fte_teorico')} BETWEEN 0 AND 1.2) WHERE rn = 1
),
composition_clean AS (
  SELECT title_group, group_fte FROM (
    SELECT {T('cargo_grupo')} AS title_group, {NUM('factor')} AS group_fte,
           row_number() OVER (PARTITION BY {T('cargo_grupo')} ORDER BY source_row DESC) AS rn
    FROM fte_composition WHERE {NUM('factor')} IS NOT NULL
      AND {T('cargo_grupo')} NOT IN ('', 'FTE AUTORIZADO', 'CARGO')) WHERE rn = 1
)"""

TITLES_CTE = f"""
titles AS (
  SELECT person_id, title FROM (
    SELECT {ID('rut')} AS person_id, {T('cargo')} AS title,
           row_number() OVER (PARTITION BY {ID('rut')} ORDER BY source_row DESC) AS rn FROM hr_master) WHERE rn = 1
)"""

OVERRIDES_CTE = f"""
overrides AS (
  SELECT person_id, override_fte FROM (
    SELECT {ID('rut')} AS person_id, {NUM('fte_inclusion')} AS override_fte,
           row_number() OVER (PARTITION BY {ID('rut')} ORDER BY source_row DESC) AS rn
    FROM hr_master WHERE {NUM('fte_inclusion')} IS NOT NULL) WHERE rn = 1
)"""

CLEAN_BUDGET_SQL = f"""WITH {STORES_CTE}
SELECT cost_center, master_name, CAST(authorized_fte AS DOUBLE) AS authorized_fte, store_key, store_name FROM stores"""

CLEAN_ROSTER_SQL = f"""
SELECT source_row, {ID('identificador')} AS person_id, {T('grupo')} AS store_label, {K('grupo')} AS store_key,
       {T('cargo')} AS roster_title, nombre, tipo, turno
FROM staff_roster"""

CLEAN_HIRES_SQL = f"SELECT {ID('chile_run')} AS person_id, {MF('hire_date')} AS hired_at FROM hire_records"

CLEAN_TERMINATIONS_SQL = (
    f"SELECT {ID('chile_run')} AS person_id, {MF('termination_date')} AS terminated_at FROM termination_records"
)

CLEAN_OVERRIDES_SQL = f"""WITH {OVERRIDES_CTE}
SELECT person_id, CAST(override_fte AS DOUBLE) AS override_fte FROM overrides"""

CLEAN_TITLES_SQL = f"WITH {TITLES_CTE} SELECT person_id, title FROM titles"

CLEAN_LEAVES_SQL = f"WITH {LEAVES_CTE} SELECT * FROM leaves"

CLEAN_TITLE_MAP_SQL = f"""WITH {TITLE_MAP_CTE}
SELECT title, title_group, CAST(title_fte AS DOUBLE) AS title_fte FROM title_map_clean"""

CLEAN_TITLE_MAP_LENIENT_SQL = f"""
SELECT title, title_group, CAST(nominal_fte AS DOUBLE) AS nominal_fte FROM (
  SELECT {T('cargo')} AS title, {T('agrupa_cargo_2')} AS title_group, {NUM('fte_teorico')} AS nominal_fte,
         row_number() OVER (PARTITION BY {T('cargo')} ORDER BY source_row DESC) AS rn
  FROM title_map WHERE {NUM('fte_teorico')} BETWEEN 0 AND 1.2) WHERE rn = 1"""

CLEAN_COMPOSITION_SQL = f"""WITH {TITLE_MAP_CTE}
SELECT title_group, CAST(group_fte AS DOUBLE) AS group_fte FROM composition_clean"""

LEAVE_FLAGS_SQL = f"""WITH {CHOSEN_CTE}
SELECT source_row, person_id, is_current, contains(leave_type, 'LICEN') AS is_medical,
       contains(leave_type, 'VAC') AS is_vacation FROM flagged"""

CHOSEN_LEAVE_SQL = f"WITH {CHOSEN_CTE} SELECT * FROM chosen"

LONG_MEDICAL_LEAVE_PEOPLE_SQL = f"""WITH {CHOSEN_CTE}
SELECT person_id, source_row, leave_type, start_date, end_date, duration_days FROM chosen
WHERE is_current AND contains(leave_type, 'LICEN') AND duration_days > 15"""

HIDDEN_MEDICAL_LEAVES_SQL = f"""WITH {CHOSEN_CTE},
hidden AS (
  SELECT person_id, count(*) AS hidden_leaves, max(duration_days) AS longest_hidden FROM flagged
  WHERE is_current AND contains(leave_type, 'LICEN') AND duration_days > 15 GROUP BY person_id
)
SELECT c.person_id, c.leave_type AS chosen_type, c.duration_days AS chosen_duration, h.hidden_leaves, h.longest_hidden
FROM chosen c JOIN hidden h USING (person_id) WHERE NOT contains(c.leave_type, 'LICEN')"""

OPEN_ENDED_MEDICAL_LEAVES_SQL = f"""WITH {LEAVES_CTE}
SELECT source_row, person_id, leave_type, start_date FROM leaves
WHERE start_date <= DATE '2026-02-05' AND end_date IS NULL AND contains(leave_type, 'LICEN')"""

LEAVE_EPISODES_SQL = f"""WITH {LEAVES_CTE},
med AS (
  SELECT person_id, start_date, end_date FROM leaves
  WHERE contains(leave_type, 'LICEN') AND person_id <> '' AND end_date IS NOT NULL AND end_date >= start_date
),
marked AS (
  SELECT *, CASE WHEN max(end_date) OVER (PARTITION BY person_id ORDER BY start_date, end_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= start_date
            THEN 0 ELSE 1 END AS opens FROM med
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY person_id ORDER BY start_date, end_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM marked
)
SELECT person_id, min(start_date) AS episode_start, max(end_date) AS episode_end,
       CAST(date_diff('day', min(start_date), max(end_date)) + 1 AS INTEGER) AS episode_days, count(*) AS leaves
FROM numbered GROUP BY person_id, episode"""

_CATEGORY = ("CASE WHEN contains(leave_type, 'LICEN') THEN 'medical' WHEN contains(leave_type, 'VAC') "
             "THEN 'vacation' ELSE 'other' END")

MONTHLY_LEAVE_DAYS_SQL = f"""WITH {LEAVES_CTE},
d AS (
  SELECT DISTINCT person_id, leave_type, start_date, end_date FROM leaves
  WHERE person_id <> '' AND end_date IS NOT NULL AND end_date >= start_date
),
m AS (
  SELECT person_id, {_CATEGORY} AS category, start_date, end_date,
         CAST(unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM d
)
SELECT month, category, CAST(sum(date_diff('day', greatest(start_date, month), least(end_date, last_day(month))) + 1)
       AS BIGINT) AS leave_days, count(DISTINCT person_id) AS people
FROM m GROUP BY month, category"""

LEAVE_TYPE_CLASSIFICATION_SQL = f"""
SELECT leave_type, count(*) AS rows, contains(leave_type, 'LICEN') AS is_medical, contains(leave_type, 'VAC') AS is_vacation
FROM (SELECT {T('tipo_permiso')} AS leave_type FROM leave_records) GROUP BY leave_type"""

LEAVE_QUARANTINE_SQL = f"""
SELECT source_row, reason FROM (
  SELECT source_row, CASE
    WHEN {DF('fecha_inicio')} IS NULL THEN 'no_start'
    WHEN {T('fecha_fin')} <> '' AND {DF('fecha_fin')} IS NULL THEN 'bad_end'
    WHEN {DF('fecha_fin')} < {DF('fecha_inicio')} THEN 'end_before_start'
    WHEN {ID('rut')} = '' THEN 'blank_id' END AS reason
  FROM leave_records) WHERE reason IS NOT NULL"""

LEAVE_REGISTRATION_LAG_SQL = f"""
SELECT registered_on, category, count(*) AS leaves, CAST(sum(CASE WHEN lag_days >= 15 THEN 1 ELSE 0 END) AS BIGINT)
       AS late_leaves, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (
  SELECT CAST(registrado_en AS DATE) AS registered_on,
         CASE WHEN contains({T('tipo_permiso')}, 'LICEN') THEN 'medical' WHEN contains({T('tipo_permiso')}, 'VAC')
              THEN 'vacation' ELSE 'other' END AS category,
         date_diff('day', {DF('fecha_inicio')}, CAST(registrado_en AS DATE)) AS lag_days
  FROM leave_records WHERE registrado_en IS NOT NULL AND {DF('fecha_inicio')} IS NOT NULL)
GROUP BY registered_on, category"""

ROSTER_STORE_MATCH_SQL = f"""WITH {STORES_CTE}, {ROSTER_CTE}
SELECT r.source_row, r.person_id, r.store_key, s.cost_center, CAST(s.authorized_fte AS DOUBLE) AS authorized_fte
FROM roster r LEFT JOIN stores s ON r.store_key = s.store_key"""

ROSTER_HEADCOUNT_BY_STORE_SQL = f"""WITH {STORES_CTE}, {ROSTER_CTE}
SELECT s.cost_center, CAST(s.authorized_fte AS DOUBLE) AS authorized_fte, count(DISTINCT r.person_id) AS headcount,
       count(*) AS roster_rows
FROM roster r JOIN stores s ON r.store_key = s.store_key GROUP BY s.cost_center, s.authorized_fte"""

SHARED_STORE_KEYS_SQL = f"""WITH {STORES_CTE}
SELECT store_key, count(*) AS stores, list_sort(list(cost_center)) AS cost_centers FROM stores
GROUP BY store_key HAVING count(*) >= 2"""

UNMATCHED_STORE_LABELS_SQL = f"""WITH {STORES_CTE}, {ROSTER_CTE}
SELECT store_label, store_key, count(*) AS roster_rows, count(DISTINCT person_id) AS people
FROM roster r WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_key = r.store_key)
GROUP BY store_label, store_key"""

ROSTER_PEOPLE_MULTIPLE_STORES_SQL = f"""WITH {ROSTER_CTE}
SELECT person_id, list_sort(list(DISTINCT store_key)) AS store_keys, count(*) AS roster_rows
FROM roster WHERE person_id <> '' GROUP BY person_id HAVING count(DISTINCT store_key) >= 2"""

_P_YEAR, _P_MONTH = PERIOD("sheet_name")
BUDGET_MONTH_OVER_MONTH_SQL = f"""
WITH dated AS (
  SELECT *, make_date({_P_YEAR}, {_P_MONTH}, 1) AS period FROM budget_monthly WHERE {_P_YEAR} IS NOT NULL
),
counted AS (
  SELECT * FROM dated d WHERE sheet_name = (SELECT max(sheet_name) FROM dated x WHERE x.period = d.period)
),
rows AS (
  SELECT source_row, sheet_name, period, upper({TRIMWS('ceco')}) AS cost_center, {NUM('fte_aut')} AS fte
  FROM counted WHERE regexp_full_match(upper({TRIMWS('ceco')}), '50[A-Z0-9]{{3}}') AND {T('nombre_maestra')} <> ''
    AND {NUM('fte_aut')} BETWEEN 0 AND 500
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cost_center, period ORDER BY source_row DESC) AS rn
                 FROM rows) WHERE rn = 1
)
SELECT cost_center, period, sheet_name, CAST(fte AS DOUBLE) AS authorized_fte,
       CAST(lag(fte) OVER (PARTITION BY cost_center ORDER BY period) AS DOUBLE) AS previous_fte,
       CAST(fte AS DOUBLE) - CAST(lag(fte) OVER (PARTITION BY cost_center ORDER BY period) AS DOUBLE) AS change
FROM last"""


BUDGET_STORE_CHURN_SQL = BUDGET_MONTH_OVER_MONTH_SQL.split("SELECT cost_center, period, sheet_name, CAST(fte")[0] + """,
months AS (SELECT period, lag(period) OVER (ORDER BY period) AS previous_period FROM (SELECT DISTINCT period FROM last))
SELECT m.period, m.previous_period, l.cost_center, 'added' AS change, CAST(l.fte AS DOUBLE) AS authorized_fte
FROM last l JOIN months m ON m.period = l.period
WHERE m.previous_period IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM last p WHERE p.cost_center = l.cost_center AND p.period = m.previous_period)
UNION ALL
SELECT m.period, m.previous_period, l.cost_center, 'dropped', CAST(l.fte AS DOUBLE)
FROM last l JOIN months m ON m.previous_period = l.period
WHERE NOT EXISTS (SELECT 1 FROM last n WHERE n.cost_center = l.cost_center AND n.period = m.period)"""

BUDGET_QUARANTINE_SQL = f"""WITH {STORES_CTE},
checked AS (
  SELECT *, CASE
    WHEN cost_center IS NULL OR NOT regexp_full_match(cost_center, '[A-Z0-9]{{4,6}}') THEN 'bad_code'
    WHEN master_name = '' THEN 'blank_name'
    WHEN authorized_fte IS NULL THEN 'bad_fte'
    WHEN NOT authorized_fte BETWEEN 0 AND 500 THEN 'fte_out_of_range' END AS early
  FROM budget_rows
),
reasons AS (
  SELECT source_row, ceco, CASE
    WHEN early IS NOT NULL THEN early
    WHEN source_row < max(CASE WHEN early IS NULL THEN source_row END) OVER (PARTITION BY cost_center) THEN 'superseded'
    WHEN NOT regexp_full_match(cost_center, '50[A-Z0-9]{{3}}') THEN 'not_a_store' END AS reason
  FROM checked
)
SELECT source_row, ceco, reason FROM reasons WHERE reason IS NOT NULL"""


def _id_profile(table, column):
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {ID(column)} = '') AS blank_rows,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM {table} GROUP BY {ID(column)})) / count(*) AS top_share
FROM {table}"""


BLANK_ID_ROWS_SQL = " UNION ALL ".join(
    _id_profile(t, c) for t, c in (("staff_roster", "identificador"), ("hr_master", "rut"),
                                   ("hire_records", "chile_run"), ("termination_records", "chile_run"),
                                   ("leave_records", "rut"))
)


def _repeats(table, has_row=True):
    cols = f"(SELECT * EXCLUDE (source_row) FROM {table})" if has_row else table
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {cols})) "
            f"AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {cols})) AS repeated_rows "
            f"FROM {table}")


DUPLICATE_EXPORT_ROWS_SQL = " UNION ALL ".join(
    _repeats(t, t not in ("hire_records", "termination_records"))
    for t in ("staff_roster", "hr_master", "hire_records", "termination_records", "leave_records", "budget_monthly")
)

CROSS_FEED_ID_COVERAGE_SQL = f"""
WITH r AS (SELECT {ID('identificador')} AS person_id, count(*) AS roster_rows FROM staff_roster
           WHERE {ID('identificador')} <> '' GROUP BY 1),
h AS (SELECT {ID('rut')} AS person_id, count(*) AS n FROM hr_master GROUP BY 1),
hi AS (SELECT {ID('chile_run')} AS person_id, count(*) AS n FROM hire_records GROUP BY 1),
te AS (SELECT {ID('chile_run')} AS person_id, count(*) AS n FROM termination_records GROUP BY 1),
le AS (SELECT {ID('rut')} AS person_id, count(*) AS n FROM leave_records GROUP BY 1)
SELECT r.person_id, r.roster_rows, coalesce(h.n, 0) AS hr_rows, coalesce(hi.n, 0) AS hire_rows,
       coalesce(te.n, 0) AS termination_rows, coalesce(le.n, 0) AS leave_rows
FROM r LEFT JOIN h USING (person_id) LEFT JOIN hi USING (person_id) LEFT JOIN te USING (person_id)
LEFT JOIN le USING (person_id)"""

PEOPLE_MISSING_FROM_HR_MASTER_SQL = f"""
SELECT {ID('identificador')} AS person_id, count(*) AS roster_rows FROM staff_roster
WHERE {ID('identificador')} <> '' AND {ID('identificador')} NOT IN (SELECT {ID('rut')} FROM hr_master)
GROUP BY 1"""

LEAVERS_ON_ROSTER_SQL = f"""
WITH r AS (SELECT {ID('identificador')} AS person_id, count(*) AS roster_rows FROM staff_roster
           WHERE {ID('identificador')} <> '' GROUP BY 1),
t AS (SELECT {ID('chile_run')} AS person_id, max({MF('termination_date')}) AS t FROM termination_records
      WHERE CAST({MF('termination_date')} AS DATE) <= DATE '2026-02-05' GROUP BY 1),
h AS (SELECT {ID('chile_run')} AS person_id, max({MF('hire_date')}) AS h FROM hire_records GROUP BY 1)
SELECT r.person_id, t.t AS latest_terminated_at, h.h AS latest_hired_at, r.roster_rows
FROM r JOIN t USING (person_id) LEFT JOIN h USING (person_id) WHERE h.h IS NULL OR h.h <= t.t"""

OVERRIDE_PEOPLE_SQL = f"""WITH {OVERRIDES_CTE},
r AS (SELECT {ID('identificador')} AS person_id, count(*) AS roster_rows FROM staff_roster
      WHERE {ID('identificador')} <> '' GROUP BY 1)
SELECT r.person_id, CAST(o.override_fte AS DOUBLE) AS override_fte, r.roster_rows FROM r JOIN overrides o USING (person_id)"""

PERSON_EMPLOYMENT_DATES_SQL = f"""
WITH h AS (SELECT {ID('chile_run')} AS person_id, count(*) AS n, max({MF('hire_date')}) AS d FROM hire_records GROUP BY 1),
t AS (SELECT {ID('chile_run')} AS person_id, count(*) AS n, max({MF('termination_date')}) AS d
      FROM termination_records GROUP BY 1)
SELECT person_id, coalesce(h.n, 0) AS hire_rows, coalesce(t.n, 0) AS termination_rows, h.d AS latest_hired_at,
       t.d AS latest_terminated_at
FROM h FULL OUTER JOIN t USING (person_id)"""

TITLE_NOMINAL_FTE_SQL = f"""WITH {TITLES_CTE}, {TITLE_MAP_CTE},
u AS (SELECT title FROM titles UNION SELECT '')
SELECT u.title, m.title_group, CAST(m.title_fte AS DOUBLE) AS title_fte, CAST(c.group_fte AS DOUBLE) AS group_fte,
       CAST(coalesce(c.group_fte, m.title_fte, 1.0) AS DOUBLE) AS nominal_fte
FROM u LEFT JOIN title_map_clean m USING (title) LEFT JOIN composition_clean c ON c.title_group = m.title_group"""

_H1 = r"\bPT\s*-?\s*(\d{1,2})\b"
_H2 = r"\bPT\s*-?\s*(\d{1,2})\s*(?:HRS|HORAS)?\b"
_H3 = r"\bPART\s*TIME\s*(\d{1,2})\b"
PART_TIME_TITLE_FTE_SQL = f"""
SELECT title, hours, CASE WHEN hours BETWEEN 1 AND 44 THEN round(hours / 44.0, 6) ELSE 1.0 END AS part_time_fte
FROM (
  SELECT title, TRY_CAST(coalesce(NULLIF(regexp_extract(title, '{_H1}', 1), ''),
                                  NULLIF(regexp_extract(title, '{_H2}', 1), ''),
                                  NULLIF(regexp_extract(title, '{_H3}', 1), '')) AS INTEGER) AS hours
  FROM (SELECT DISTINCT {T('cargo')} AS title FROM hr_master))"""

UNMAPPED_HR_TITLES_SQL = f"""WITH {TITLES_CTE},
mt AS (SELECT DISTINCT {T('cargo')} AS title FROM title_map WHERE {NUMC('fte_teorico')} BETWEEN 0 AND 1.2),
r AS (SELECT DISTINCT {ID('identificador')} AS person_id FROM staff_roster)
SELECT t.title, count(*) AS people, count(r.person_id) AS roster_people
FROM titles t LEFT JOIN r USING (person_id)
WHERE t.title <> '' AND t.title NOT IN (SELECT title FROM mt) GROUP BY t.title"""

# The person table, following the rules step by step with the fan-out of
# hire and termination records materialized.
def person_cte(latest_dates: bool = False, drop_blank_ids: bool = False) -> str:
    """The person table CTEs; the options mirror the report's rules."""
    blank = " WHERE person_id <> ''" if drop_blank_ids else ""
    hires = (f"SELECT person_id FROM (SELECT {ID('chile_run')} AS person_id FROM hire_records) GROUP BY person_id"
             if latest_dates else f"SELECT {ID('chile_run')} AS person_id FROM hire_records")
    terms = (f"SELECT person_id FROM (SELECT {ID('chile_run')} AS person_id FROM termination_records) GROUP BY person_id"
             if latest_dates else f"SELECT {ID('chile_run')} AS person_id FROM termination_records")
    heads = ("count(DISTINCT CASE WHEN person_id <> '' THEN person_id END) + count(*) FILTER (WHERE person_id = '')"
             if drop_blank_ids else "count(DISTINCT person_id)")
    return f"""{STORES_CTE}, {TITLES_CTE}, {TITLE_MAP_CTE}, {OVERRIDES_CTE}, {CHOSEN_CTE},
roster_c AS (SELECT source_row, {ID('identificador')} AS person_id, {K('grupo')} AS store_key FROM staff_roster),
hires AS (SELECT * FROM ({hires}){blank}),
terms AS (SELECT * FROM ({terms}){blank}),
base AS (
  SELECT r.source_row, r.person_id, s.cost_center, coalesce(t.title, '') AS title, m.title_group,
         coalesce(c.group_fte, m.title_fte, 1.0) AS nominal_fte,
         ch.leave_type, ch.is_current, ch.duration_days, o.override_fte
  FROM roster_c r LEFT JOIN stores s ON r.store_key = s.store_key
  LEFT JOIN hires h ON h.person_id = r.person_id
  LEFT JOIN terms tt ON tt.person_id = r.person_id
  LEFT JOIN (SELECT * FROM titles{blank}) t ON t.person_id = r.person_id
  LEFT JOIN title_map_clean m ON m.title = coalesce(t.title, '')
  LEFT JOIN composition_clean c ON c.title_group = m.title_group
  LEFT JOIN (SELECT * FROM chosen{blank}) ch ON ch.person_id = r.person_id
  LEFT JOIN (SELECT * FROM overrides{blank}) o ON o.person_id = r.person_id
),
fte AS (
  SELECT *, coalesce(override_fte,
    CASE WHEN contains(coalesce(leave_type, ''), 'LICEN') AND coalesce(is_current, false) AND duration_days > 15
         THEN 0 ELSE nominal_fte END, 0) AS actual_fte FROM base
),
totals AS (SELECT cost_center, {heads} AS headcount, sum(actual_fte) AS actual_fte FROM fte
           WHERE cost_center IS NOT NULL GROUP BY cost_center),
summary AS (
  SELECT s.cost_center, s.store_name, t.headcount, s.authorized_fte, t.actual_fte,
         t.actual_fte - s.authorized_fte AS fte_gap
  FROM stores s JOIN totals t USING (cost_center) WHERE t.headcount > 0
)"""


PERSON_CTE = person_cte()

def _summary_sql(cte: str) -> str:
    return f"""WITH {cte}
SELECT cost_center, store_name, headcount, CAST(authorized_fte AS DOUBLE) AS authorized_fte,
       CAST(actual_fte AS DOUBLE) AS actual_fte, CAST(fte_gap AS DOUBLE) AS fte_gap FROM summary"""


STORE_FTE_SUMMARY_SQL = _summary_sql(PERSON_CTE)
STORE_FTE_SUMMARY_LATEST_DATES_SQL = _summary_sql(person_cte(latest_dates=True))
STORE_FTE_SUMMARY_DROP_BLANK_IDS_SQL = _summary_sql(person_cte(drop_blank_ids=True))

STORE_FTE_PIVOT_SQL = f"""WITH {PERSON_CTE}
SELECT cost_center, store_name, CAST(sum(fte_gap) AS DOUBLE) AS fte_gap, CAST(sum(actual_fte) AS DOUBLE) AS actual_fte,
       CAST(sum(authorized_fte) AS DOUBLE) AS authorized_fte FROM summary GROUP BY cost_center, store_name"""

STORE_TOTALS_SQL = f"""WITH {PERSON_CTE}
SELECT cost_center, headcount, CAST(actual_fte AS DOUBLE) AS actual_fte FROM totals"""

NOMINAL_FTE_VALUE_COUNTS_SQL = f"""WITH {PERSON_CTE}
SELECT CAST(nominal_fte AS DOUBLE) AS nominal_fte, count(*) AS rows FROM fte GROUP BY nominal_fte"""

TOP_NOMINAL_FTE_VALUES_SQL = f"""WITH {PERSON_CTE}
SELECT CAST(nominal_fte AS DOUBLE) AS nominal_fte, rows, CAST(row_number() OVER (ORDER BY rows DESC, nominal_fte)
       AS INTEGER) AS rank
FROM (SELECT nominal_fte, count(*) AS rows FROM fte GROUP BY nominal_fte) ORDER BY rows DESC, nominal_fte LIMIT 15"""

DISTINCT_TITLE_MAPPINGS_SQL = f"""WITH {PERSON_CTE}
SELECT title, title_group, CAST(nominal_fte AS DOUBLE) AS nominal_fte, min(source_row) AS first_row
FROM fte GROUP BY title, title_group, nominal_fte"""

SAMPLE_TITLE_MAPPINGS_SQL = f"""WITH {PERSON_CTE}
SELECT title, title_group, CAST(nominal_fte AS DOUBLE) AS nominal_fte, min(source_row) AS first_row
FROM fte GROUP BY title, title_group, nominal_fte ORDER BY first_row LIMIT 25"""

TOP_UNMAPPED_TITLES_SQL = f"""WITH {PERSON_CTE}
SELECT title, rows, CAST(row_number() OVER (ORDER BY rows DESC, title) AS INTEGER) AS rank
FROM (SELECT title, count(*) AS rows FROM fte WHERE title <> '' AND title_group IS NULL GROUP BY title)
ORDER BY rows DESC, title LIMIT 20"""

STORE_ABSENCE_TODAY_SQL = f"""WITH {PERSON_CTE},
flags AS (
  SELECT *, coalesce(is_current, false) AND contains(coalesce(leave_type, ''), 'LICEN') AS med,
         coalesce(is_current, false) AND NOT contains(coalesce(leave_type, ''), 'LICEN')
           AND contains(coalesce(leave_type, ''), 'VAC') AS vac,
         coalesce(is_current, false) AND NOT contains(coalesce(leave_type, ''), 'LICEN')
           AND NOT contains(coalesce(leave_type, ''), 'VAC') AS oth
  FROM fte WHERE cost_center IS NOT NULL
),
agg AS (
  SELECT cost_center, count(DISTINCT person_id) AS headcount,
         count(DISTINCT CASE WHEN med THEN person_id END) AS on_medical_leave,
         count(DISTINCT CASE WHEN vac THEN person_id END) AS on_vacation,
         count(DISTINCT CASE WHEN oth THEN person_id END) AS on_other_leave,
         count(DISTINCT CASE WHEN med AND duration_days > 15 THEN person_id END) AS long_medical_leave,
         coalesce(sum(CASE WHEN med AND duration_days > 15 AND override_fte IS NULL THEN nominal_fte END), 0) AS lost
  FROM flags GROUP BY cost_center
)
SELECT s.cost_center, s.store_name, a.headcount, a.on_medical_leave, a.on_vacation, a.on_other_leave,
       a.long_medical_leave, CAST(a.lost AS DOUBLE) AS fte_lost_to_long_medical
FROM stores s JOIN agg a USING (cost_center) WHERE a.headcount > 0"""


PERSON_BASE_CTE = f"""{STORES_CTE}, {TITLES_CTE}, {TITLE_MAP_CTE}, {OVERRIDES_CTE}, {CHOSEN_CTE},
hires AS (SELECT {ID('chile_run')} AS person_id, {MF('hire_date')} AS hired_at FROM hire_records),
terms AS (SELECT {ID('chile_run')} AS person_id, {MF('termination_date')} AS terminated_at FROM termination_records),
pbase AS (
  SELECT r.source_row, {ID('r.identificador')} AS person_id, {T('r.grupo')} AS store_label, {K('r.grupo')} AS store_key,
         {T('r.cargo')} AS roster_title, r.nombre, r.tipo, r.turno, s.cost_center, s.authorized_fte,
         h.hired_at, tt.terminated_at, coalesce(t.title, '') AS title, m.title_group, m.title_fte, c.group_fte,
         coalesce(c.group_fte, m.title_fte, 1.0) AS nominal_fte,
         CASE WHEN {ID('r.identificador')} <> '' THEN 1
              ELSE greatest((SELECT count(*) FROM hires WHERE person_id = ''), 1)
                   * greatest((SELECT count(*) FROM terms WHERE person_id = ''), 1) END AS weight,
         ch.leave_type, ch.is_current, ch.duration_days, o.override_fte
  FROM staff_roster r LEFT JOIN stores s ON {K('r.grupo')} = s.store_key
  LEFT JOIN hires h ON h.person_id = {ID('r.identificador')} AND h.person_id <> ''
  LEFT JOIN terms tt ON tt.person_id = {ID('r.identificador')} AND tt.person_id <> ''
  LEFT JOIN titles t ON t.person_id = {ID('r.identificador')}
  LEFT JOIN title_map_clean m ON m.title = coalesce(t.title, '')
  LEFT JOIN composition_clean c ON c.title_group = m.title_group
  LEFT JOIN chosen ch ON ch.person_id = {ID('r.identificador')}
  LEFT JOIN overrides o ON o.person_id = {ID('r.identificador')}
)"""

_BASE_SELECT = """source_row, person_id, store_label, store_key, roster_title, nombre, tipo, turno, cost_center,
       CAST(authorized_fte AS DOUBLE) AS authorized_fte, hired_at, terminated_at, title, title_group,
       CAST(title_fte AS DOUBLE) AS title_fte, CAST(group_fte AS DOUBLE) AS group_fte,
       CAST(nominal_fte AS DOUBLE) AS nominal_fte, weight"""

PERSON_BASE_SQL = f"WITH {PERSON_BASE_CTE} SELECT {_BASE_SELECT} FROM pbase"

PERSON_FTE_DETAIL_SQL = f"""WITH {PERSON_BASE_CTE}
SELECT {_BASE_SELECT}, leave_type, is_current, duration_days, CAST(override_fte AS DOUBLE) AS override_fte,
       override_fte IS NOT NULL AS has_override, contains(coalesce(leave_type, ''), 'LICEN') AS is_medical_leave,
       contains(coalesce(leave_type, ''), 'VAC') AS is_vacation,
       CAST(coalesce(override_fte, CASE WHEN contains(coalesce(leave_type, ''), 'LICEN') AND coalesce(is_current, false)
            AND duration_days > 15 THEN 0 ELSE nominal_fte END, 0) AS DOUBLE) AS actual_fte
FROM pbase"""


# Every day of the 31 days ending on the snapshot date, recomputed by brute
# force: the chosen current leave of each person on each day.
FTE_GAP_BACKFILL_SQL = f"""WITH {PERSON_CTE},
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-06', DATE '2026-02-05', INTERVAL 1 DAY)) AS DATE) AS d),
cur AS (SELECT l.*, days.d FROM leaves l JOIN days ON l.start_date <= days.d
        AND (l.end_date IS NULL OR l.end_date >= days.d)),
best AS (SELECT person_id, d, leave_type, duration_days FROM (
           SELECT *, row_number() OVER (PARTITION BY person_id, d ORDER BY duration_days DESC NULLS LAST,
                                        start_date DESC, source_row) AS rn FROM cur) WHERE rn = 1),
zeroed AS (SELECT person_id, d FROM best WHERE contains(leave_type, 'LICEN') AND duration_days > 15),
daily AS (
  SELECT days.d, b.cost_center, b.person_id,
         coalesce(b.override_fte, CASE WHEN z.person_id IS NOT NULL THEN 0 ELSE b.nominal_fte END) AS actual_fte
  FROM base b CROSS JOIN days LEFT JOIN zeroed z ON z.person_id = b.person_id AND z.d = days.d
  WHERE b.cost_center IS NOT NULL
),
per_day AS (SELECT d, cost_center, count(DISTINCT person_id) AS headcount, sum(actual_fte) AS actual_fte
            FROM daily GROUP BY d, cost_center)
SELECT p.d AS as_of, s.cost_center, s.store_name, p.headcount, CAST(s.authorized_fte AS DOUBLE) AS authorized_fte,
       CAST(p.actual_fte AS DOUBLE) AS actual_fte, CAST(p.actual_fte - s.authorized_fte AS DOUBLE) AS fte_gap
FROM stores s JOIN per_day p USING (cost_center) WHERE p.headcount > 0"""


NOMINAL_FTE_DESCRIBE_SQL = f"""WITH {PERSON_CTE}
SELECT 'nominal_fte' AS measure, count(*) AS rows, round(avg(CAST(nominal_fte AS DOUBLE)), 12) AS mean,
       round(stddev_samp(CAST(nominal_fte AS DOUBLE)), 12) AS std, min(CAST(nominal_fte AS DOUBLE)) AS min,
       quantile_cont(CAST(nominal_fte AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(nominal_fte AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(nominal_fte AS DOUBLE), 0.75) AS p75, max(CAST(nominal_fte AS DOUBLE)) AS max
FROM fte"""

# The sink holds the snapshot date and the day before; row counts do not
# depend on the date.
DAILY_REPORT_SINK_SQL = f"""WITH {PERSON_CTE},
n AS (SELECT (SELECT count(*) FILTER (WHERE person_id <> '')
                     + count(DISTINCT (source_row, cost_center)) FILTER (WHERE person_id = '') FROM fte) AS detail,
              (SELECT count(*) FROM summary) AS stores),
dates AS (SELECT * FROM (VALUES (DATE '2026-02-05'), (DATE '2026-02-04')) v(as_of))
SELECT 'person_detail' AS table_name, as_of, detail AS rows FROM dates, n
UNION ALL SELECT 'store_summary', as_of, stores FROM dates, n
UNION ALL SELECT 'store_pivot', as_of, stores FROM dates, n"""


STAFFING_BY_CONTRACT_SQL = f"""WITH {PERSON_BASE_CTE},
f AS (
  SELECT cost_center, person_id, weight, coalesce(upper(trim(tipo)), '') AS contract_type,
         coalesce(upper(trim(turno)), '') AS shift,
         coalesce(override_fte, CASE WHEN contains(coalesce(leave_type, ''), 'LICEN') AND coalesce(is_current, false)
                  AND duration_days > 15 THEN 0 ELSE nominal_fte END, 0) AS actual_fte
  FROM pbase WHERE cost_center IS NOT NULL
)
SELECT s.cost_center, s.store_name, f.contract_type, f.shift, count(DISTINCT f.person_id) AS headcount,
       CAST(sum(f.actual_fte * f.weight) AS DOUBLE) AS actual_fte
FROM stores s JOIN f USING (cost_center) GROUP BY s.cost_center, s.store_name, f.contract_type, f.shift"""

CURRENT_LEAVE_CONFLICTS_SQL = f"""WITH {CHOSEN_CTE},
per AS (
  SELECT person_id, count(*) AS current_leaves, count(DISTINCT leave_type) AS leave_types,
         bool_or(contains(leave_type, 'LICEN')) AS has_medical
  FROM flagged WHERE is_current AND person_id <> '' GROUP BY person_id HAVING count(*) >= 2
)
SELECT p.person_id, p.current_leaves, p.leave_types, p.has_medical, c.leave_type AS chosen_type,
       c.duration_days AS chosen_duration
FROM per p JOIN chosen c USING (person_id)"""

# Cell-table jobs ------------------------------------------------------------------


def _name_like(regex):
    return f"regexp_full_match(regexp_extract(path, '[^/]*$', 0), '{regex}')"


_CELL_V = f"upper({TRIMWS('value')})"


def _hdr(x):
    return f"upper({TRIMWS(f'replace({x}, chr(160), chr(32))')})"


WORKBOOK_SHEET_INVENTORY_SQL = """
SELECT path, sheet, min(sheet_index) AS sheet_index, count(value) AS cells,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN "row" END) AS data_rows,
       max(CASE WHEN value IS NOT NULL THEN "row" END) AS last_row, count(value) = 0 AS is_empty
FROM sheet_cells GROUP BY path, sheet"""

_SY, _SM = PERIOD("sheet")
LATEST_PERIOD_SHEET_SQL = f"""
SELECT path, sheet, make_date({_SY}, {_SM}, 1) AS period FROM (
  SELECT path, sheet, row_number() OVER (PARTITION BY path ORDER BY {_sheet_order('sheet', 'sheet_index')}) AS rn
  FROM (SELECT DISTINCT path, sheet, sheet_index FROM sheet_cells)) WHERE rn = 1"""

HEADER_ROW_DETECTION_SQL = f"""
WITH flags AS (
  SELECT path, sheet, "row",
         bool_or(coalesce({_CELL_V} = 'CECO', false)) AS ceco,
         bool_or(coalesce(contains({_CELL_V}, 'NOMBRE MAESTRA'), false)) AS maestra,
         bool_or(coalesce({_CELL_V} = 'CARGO', false)) AS cargo,
         bool_or(coalesce(contains({_CELL_V}, 'FTE'), false)) AS fte,
         bool_or(coalesce(col = 1 AND kind = 'text' AND {_CELL_V} = 'CARGO', false)) AS comp
  FROM sheet_cells GROUP BY path, sheet, "row"
),
found AS (
  SELECT path, sheet,
         min(CASE WHEN ceco AND maestra AND "row" < 200 THEN "row" END) AS budget,
         min(CASE WHEN cargo AND fte AND "row" < 200 THEN "row" END) AS title_map,
         min(CASE WHEN comp AND "row" < 50 THEN "row" END) AS composition
  FROM flags GROUP BY path, sheet
)
SELECT path, sheet, 'budget' AS rule, budget AS header_row FROM found
UNION ALL SELECT path, sheet, 'title_map', title_map FROM found
UNION ALL SELECT path, sheet, 'composition', composition FROM found"""

_LAYOUT = f"""
CASE WHEN {_name_like('GestionAsistencia.*')} AND sheet = 'Sheet1' THEN 1
     WHEN {_name_like('Agrupador 5.*')} AND sheet = 'AGRUPADOR' THEN 4
     WHEN {_name_like('Agrupador 5.*')} AND sheet = 'INCLS' THEN 3
     WHEN ({_name_like('Activos_inactivos.*')} OR {_name_like('Copia_de_bajas.*')}
           OR {_name_like('Lista.*Empleados_Talana.*')} OR {_name_like('PermisosAsignados.*')}) AND sheet_index = 0 THEN 0
END"""

PROMOTE_HEADER_ROWS_SQL = f"""
WITH laid AS (SELECT *, {_LAYOUT} AS header_row FROM sheet_cells),
headers AS (SELECT DISTINCT ON (path, sheet, col) path, sheet, col, {_hdr('value')} AS header
            FROM laid WHERE "row" = header_row AND value IS NOT NULL)
SELECT d.path, d.sheet, d."row", d.col, h.header, d.value
FROM laid d JOIN headers h ON h.path = d.path AND h.sheet = d.sheet AND h.col = d.col
WHERE d.header_row IS NOT NULL AND d."row" > d.header_row AND d.value IS NOT NULL"""


def _resolve_sql(file_regex, fields):
    """fields: (name, exact or None, tokens)."""
    parts = []
    for name, exact, tokens in fields:
        whens = ([f"WHEN header = '{exact}' THEN 0"] if exact else []) + [
            f"WHEN contains(header, '{tok}') THEN {i}" for i, tok in enumerate(tokens, start=1)]
        parts.append(f"SELECT path, '{name}' AS field, col, header, CASE {' '.join(whens)} END AS priority FROM headers")
    candidates = " UNION ALL ".join(parts)
    names = ", ".join(f"('{f[0]}')" for f in fields)
    return f"""
WITH headers AS (
  SELECT DISTINCT ON (path, col) path, col, upper({TRIMWS('value')}) AS header FROM sheet_cells
  WHERE {_name_like(file_regex)} AND sheet_index = 0 AND "row" = 0 AND value IS NOT NULL
),
files AS (SELECT DISTINCT path FROM sheet_cells WHERE {_name_like(file_regex)}),
cand AS (SELECT * FROM ({candidates}) WHERE priority IS NOT NULL),
best AS (SELECT path, field, arg_min(col, (priority, col)) AS col, arg_min(header, (priority, col)) AS header
         FROM cand GROUP BY path, field)
SELECT f.path, x.field, b.col, b.header FROM files f CROSS JOIN (VALUES {names}) x(field)
LEFT JOIN best b ON b.path = f.path AND b.field = x.field"""


RESOLVE_LEAVE_COLUMNS_SQL = _resolve_sql("PermisosAsignados.*", [
    ("person_id", "RUT", ("RUT", "RUN", "NATIONAL ID", "IDENTIFICADOR")),
    ("leave_type", "TIPO PERMISO", ("TIPO", "MOTIVO", "PERMISO", "AUSENCIA", "CLASE")),
    ("start_date", "FECHA INICIO", ("INICIO", "DESDE", "START")),
    ("end_date", "FECHA FIN", ("TERMINO", "HASTA", "FIN", "END")),
])

RESOLVE_HR_MASTER_COLUMNS_SQL = _resolve_sql("Lista.*Empleados_Talana.*", [
    ("person_id", None, ("RUT", "RUN", "NATIONAL ID", "IDENTIFICADOR")),
    ("title", None, ("CARGO", "PUESTO", "POSICION", "POSITION", "JOB")),
    ("override_fte", None, ("FTE INCLUSION", "INCLUSION FTE", "INCLUSION")),
])


def _violations(feed, file_regex, sheet_cond, header_row, names, policy):
    listed = ", ".join(f"('{n}')" for n in names)
    return f"""
SELECT f.path, '{feed}' AS feed, n.name AS missing_column, '{policy}' AS on_missing
FROM (SELECT DISTINCT path FROM sheet_cells WHERE {_name_like(file_regex)}) f CROSS JOIN (VALUES {listed}) n(name)
WHERE NOT EXISTS (SELECT 1 FROM sheet_cells c WHERE c.path = f.path AND {sheet_cond} AND c."row" = {header_row}
                  AND c.value IS NOT NULL AND {_hdr('c.value')} = n.name)"""


FEED_SCHEMA_VIOLATIONS_SQL = " UNION ALL ".join([
    _violations("roster", "GestionAsistencia.*", "c.sheet = 'Sheet1'", 1, ("IDENTIFICADOR", "GRUPO"), "error"),
    _violations("hires", "Activos_inactivos.*", "c.sheet_index = 0", 0,
                ("CHILE RUN - ROL ÚNICO NACIONAL NATIONAL ID INFORMATION", "EMPLOYMENT DETAILS HIRE DATE"), "empty"),
    _violations("terminations", "Copia_de_bajas.*", "c.sheet_index = 0", 0,
                ("CHILE RUN - ROL ÚNICO NACIONAL NATIONAL ID INFORMATION", "EMPLOYMENT DETAILS TERMINATION DATE"),
                "empty"),
    _violations("title_map", "Agrupador 5.*", "c.sheet = 'AGRUPADOR'", 4,
                ("CARGO", "AGRUPA CARGO_2", "FTE TEORICO"), "error"),
])

COMPOSITION_FROM_CELLS_SQL = f"""
WITH sheet AS (SELECT * FROM sheet_cells WHERE {_name_like('00 - FTE AUTORIZADO.*')} AND sheet = 'COMPOSICION FTE'),
hdr AS (SELECT path, min("row") AS header_row FROM sheet
        WHERE col = 1 AND kind = 'text' AND {_CELL_V} = 'CARGO' AND "row" < 50 GROUP BY path),
rows AS (
  SELECT s.path, s."row", max(CASE WHEN col = 0 THEN value END) AS factor, max(CASE WHEN col = 1 THEN value END) AS grp
  FROM sheet s JOIN hdr h ON h.path = s.path WHERE s."row" > h.header_row GROUP BY s.path, s."row"
),
typed AS (SELECT path, "row", {T('grp')} AS title_group, {NUM('factor')} AS group_fte FROM rows)
SELECT path, title_group, CAST(group_fte AS DOUBLE) AS group_fte FROM (
  SELECT *, row_number() OVER (PARTITION BY path, title_group ORDER BY "row" DESC) AS rn FROM typed
  WHERE group_fte IS NOT NULL AND title_group NOT IN ('', 'FTE AUTORIZADO', 'CARGO')) WHERE rn = 1"""

OVERRIDE_SHEET_FROM_CELLS_SQL = f"""
WITH sheet AS (SELECT * FROM sheet_cells WHERE {_name_like('Agrupador 5.*')} AND sheet = 'INCLS'),
headers AS (SELECT DISTINCT ON (path, col) path, col, {_hdr('value')} AS header FROM sheet
            WHERE "row" = 3 AND value IS NOT NULL),
cand AS (
  SELECT path, 'person_id' AS field, col, CASE WHEN header = 'IDENTIFICADOR' THEN 0
         WHEN contains(header, 'IDENTIFICADOR') THEN 1 WHEN contains(header, 'RUT') THEN 2
         WHEN contains(header, 'RUN') THEN 3 END AS priority FROM headers
  UNION ALL
  SELECT path, 'override_fte', col, CASE WHEN header = 'FTE INCLS' THEN 0 WHEN contains(header, 'FTE INCLS') THEN 1
         WHEN contains(header, 'INCLS') THEN 2 WHEN contains(header, 'FTE') THEN 3 END FROM headers
),
best AS (SELECT path, field, arg_min(col, (priority, col)) AS col FROM cand WHERE priority IS NOT NULL
         GROUP BY path, field),
rows AS (
  SELECT s.path, s."row", max(CASE WHEN b.field = 'person_id' THEN s.value END) AS id_value,
         max(CASE WHEN b.field = 'override_fte' THEN s.value END) AS fte_value
  FROM sheet s JOIN best b ON b.path = s.path AND b.col = s.col WHERE s."row" > 3 GROUP BY s.path, s."row"
),
typed AS (SELECT path, "row", {ID('id_value')} AS person_id, {NUM('fte_value')} AS override_fte FROM rows)
SELECT path, person_id, CAST(override_fte AS DOUBLE) AS override_fte FROM (
  SELECT *, row_number() OVER (PARTITION BY path, person_id ORDER BY "row" DESC) AS rn FROM typed
  WHERE override_fte IS NOT NULL) WHERE rn = 1"""

_EXPORT_FEED = """
CASE WHEN regexp_full_match(name, 'GestionAsistencia.*[.]xls.*') THEN 'roster'
     WHEN regexp_full_match(name, 'Copia_de_bajas.*[.]xls.*') THEN 'terminations'
     WHEN regexp_full_match(name, 'Activos_inactivos.*[.]xls.*') THEN 'hires'
     WHEN regexp_full_match(name, 'Lista.*Empleados_Talana.*[.]xls.*') THEN 'hr_master'
     WHEN regexp_full_match(name, 'PermisosAsignados.*[.]xls.*') THEN 'leaves'
     WHEN regexp_full_match(name, '00 - FTE AUTORIZADO.*[.]xls.*') THEN 'budget'
     WHEN regexp_full_match(name, 'Agrupador 5.*[.]xls.*') THEN 'title_map' END"""

LATEST_EXPORT_FILES_SQL = f"""
WITH f AS (SELECT path, modified_at, regexp_extract(path, '[^/]*$', 0) AS name,
                  regexp_extract(path, '^(.*/)[^/]*$', 1) AS dir FROM export_files),
top AS (SELECT arg_min(dir, len(string_split(dir, '/'))) AS dir FROM f),
c AS (SELECT *, {_EXPORT_FEED} AS feed FROM f WHERE dir = (SELECT dir FROM top))
SELECT feed, path, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, path DESC) AS rn FROM c
  WHERE feed IS NOT NULL) WHERE rn = 1"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "clean_budget": CLEAN_BUDGET_SQL,
    "clean_roster": CLEAN_ROSTER_SQL,
    "clean_hires": CLEAN_HIRES_SQL,
    "clean_terminations": CLEAN_TERMINATIONS_SQL,
    "clean_overrides": CLEAN_OVERRIDES_SQL,
    "clean_titles": CLEAN_TITLES_SQL,
    "clean_leaves": CLEAN_LEAVES_SQL,
    "clean_title_map": CLEAN_TITLE_MAP_SQL,
    "clean_title_map_lenient": CLEAN_TITLE_MAP_LENIENT_SQL,
    "clean_composition": CLEAN_COMPOSITION_SQL,
    "leave_flags": LEAVE_FLAGS_SQL,
    "chosen_leave": CHOSEN_LEAVE_SQL,
    "stream_chosen_leave": CHOSEN_LEAVE_SQL,
    "long_medical_leave_people": LONG_MEDICAL_LEAVE_PEOPLE_SQL,
    "hidden_medical_leaves": HIDDEN_MEDICAL_LEAVES_SQL,
    "open_ended_medical_leaves": OPEN_ENDED_MEDICAL_LEAVES_SQL,
    "leave_episodes": LEAVE_EPISODES_SQL,
    "monthly_leave_days": MONTHLY_LEAVE_DAYS_SQL,
    "leave_type_classification": LEAVE_TYPE_CLASSIFICATION_SQL,
    "leave_quarantine": LEAVE_QUARANTINE_SQL,
    "leave_registration_lag": LEAVE_REGISTRATION_LAG_SQL,
    "roster_store_match": ROSTER_STORE_MATCH_SQL,
    "roster_headcount_by_store": ROSTER_HEADCOUNT_BY_STORE_SQL,
    "shared_store_keys": SHARED_STORE_KEYS_SQL,
    "unmatched_store_labels": UNMATCHED_STORE_LABELS_SQL,
    "roster_people_multiple_stores": ROSTER_PEOPLE_MULTIPLE_STORES_SQL,
    "budget_month_over_month": BUDGET_MONTH_OVER_MONTH_SQL,
    "budget_quarantine": BUDGET_QUARANTINE_SQL,
    "budget_store_churn": BUDGET_STORE_CHURN_SQL,
    "blank_id_rows": BLANK_ID_ROWS_SQL,
    "duplicate_export_rows": DUPLICATE_EXPORT_ROWS_SQL,
    "cross_feed_id_coverage": CROSS_FEED_ID_COVERAGE_SQL,
    "people_missing_from_hr_master": PEOPLE_MISSING_FROM_HR_MASTER_SQL,
    "leavers_on_roster": LEAVERS_ON_ROSTER_SQL,
    "override_people": OVERRIDE_PEOPLE_SQL,
    "person_employment_dates": PERSON_EMPLOYMENT_DATES_SQL,
    "title_nominal_fte": TITLE_NOMINAL_FTE_SQL,
    "part_time_title_fte": PART_TIME_TITLE_FTE_SQL,
    "unmapped_hr_titles": UNMAPPED_HR_TITLES_SQL,
    "store_fte_summary": STORE_FTE_SUMMARY_SQL,
    "store_fte_pivot": STORE_FTE_PIVOT_SQL,
    "person_base": PERSON_BASE_SQL,
    "staffing_by_contract": STAFFING_BY_CONTRACT_SQL,
    "current_leave_conflicts": CURRENT_LEAVE_CONFLICTS_SQL,
    "nominal_fte_describe": NOMINAL_FTE_DESCRIBE_SQL,
    "daily_report_sink": DAILY_REPORT_SINK_SQL,
    "fte_gap_backfill": FTE_GAP_BACKFILL_SQL,
    "person_fte_detail": PERSON_FTE_DETAIL_SQL,
    "daily_fte_report": STORE_FTE_SUMMARY_SQL,
    "daily_fte_report_latest_dates": STORE_FTE_SUMMARY_LATEST_DATES_SQL,
    "daily_fte_report_drop_blank_ids": STORE_FTE_SUMMARY_DROP_BLANK_IDS_SQL,
    "stream_store_fte_gap": STORE_FTE_SUMMARY_SQL,
    "store_totals": STORE_TOTALS_SQL,
    "nominal_fte_value_counts": NOMINAL_FTE_VALUE_COUNTS_SQL,
    "top_nominal_fte_values": TOP_NOMINAL_FTE_VALUES_SQL,
    "distinct_title_mappings": DISTINCT_TITLE_MAPPINGS_SQL,
    "sample_title_mappings": SAMPLE_TITLE_MAPPINGS_SQL,
    "top_unmapped_titles": TOP_UNMAPPED_TITLES_SQL,
    "store_absence_today": STORE_ABSENCE_TODAY_SQL,
    "workbook_sheet_inventory": WORKBOOK_SHEET_INVENTORY_SQL,
    "latest_period_sheet": LATEST_PERIOD_SHEET_SQL,
    "header_row_detection": HEADER_ROW_DETECTION_SQL,
    "promote_header_rows": PROMOTE_HEADER_ROWS_SQL,
    "resolve_leave_columns": RESOLVE_LEAVE_COLUMNS_SQL,
    "resolve_hr_master_columns": RESOLVE_HR_MASTER_COLUMNS_SQL,
    "feed_schema_violations": FEED_SCHEMA_VIOLATIONS_SQL,
    "composition_from_cells": COMPOSITION_FROM_CELLS_SQL,
    "override_sheet_from_cells": OVERRIDE_SHEET_FROM_CELLS_SQL,
    "latest_export_files": LATEST_EXPORT_FILES_SQL,
}
