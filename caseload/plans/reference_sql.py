"""DuckDB SQL stating what each exactly determined job returns, over the same tables.

The tables are registered as views under their names.  Each constant is a
complete query; shared steps (the cleaned panel, the cross-section, the
cohorts, the wage table) are common table expressions composed below.
Tests run a job in Spark and its SQL in DuckDB and compare the results.
Jobs whose output is open (surrogate ids, sketches, fitted models) have no SQL.
"""

from __future__ import annotations

from caseload.sources.files import RAW_CLAIM_COLUMNS

_FINGERPRINT = "md5(concat_ws('|', " + ", ".join(f"coalesce({c}, '')" for c in RAW_CLAIM_COLUMNS) + "))"


def _d(col: str, fmt: str) -> str:
    return f"CAST(try_strptime({col}, '{fmt}') AS DATE)"


def _flag(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = 'Y' THEN 1 ELSE 0 END"


STANDARDIZED_CTE = f"""
std_all AS (
  SELECT {_FINGERPRINT} AS row_fingerprint,
    social_security_number AS ssn,
    TRY_CAST(claimant_id_number AS BIGINT) AS id_number,
    {_d('week_end_date', '%Y%m%d')} AS week_end_date,
    {_d('week', '%m%d%y')} AS certification_week,
    {_d('claimant_birth_date', '%Y-%m-%d')} AS birth_date,
    TRY_CAST(gender AS INTEGER) AS gender,
    TRY_CAST(race AS INTEGER) AS race,
    TRY_CAST(ethnic AS INTEGER) AS ethnicity,
    TRY_CAST(claimant_disability AS INTEGER) AS disability,
    TRY_CAST(claimant_education_ AS INTEGER) AS education,
    {_flag('veteran_status')} AS veteran_status,
    substr(CASE WHEN length(claimant_county_resident) < 3 THEN lpad(claimant_county_resident, 3, '0')
                ELSE claimant_county_resident END, 1, 3) AS county_fips_code,
    substr(claimant_state, 1, 2) AS state,
    substr(city, 1, 20) AS city,
    substr(zip_code, 1, 10) AS zip_code,
    substr(industry, 1, 6) AS naics_code,
    TRY_CAST(standard_occupation_code AS INTEGER) AS occupation_system_code,
    substr(last_employer_name, 1, 50) AS last_employer_name,
    substr(last_employer_account_number, 1, 8) AS last_employer_account_number,
    {_d('date_filed', '%Y-%m-%d')} AS date_filed,
    {_d('benefit_year_end', '%Y%m%d')} AS byr_end_date,
    TRY_CAST(sub_program_type AS INTEGER) AS sub_program_type,
    TRY_CAST(program_type AS INTEGER) AS program_type,
    TRY_CAST(claim_type AS INTEGER) AS claim_type,
    TRY_CAST(payment_type AS INTEGER) AS payment_type,
    TRY_CAST(certification_status AS INTEGER) AS certification_status,
    TRY_CAST(weekly_benefit_amount AS INTEGER) AS weekly_benefit_amount,
    TRY_CAST(max_benefit_amount AS INTEGER) AS max_benefit_amount,
    TRY_CAST(earned_income AS INTEGER) AS earned_income,
    TRY_CAST(total_pay AS INTEGER) AS total_pay,
    TRY_CAST(mba_balance AS INTEGER) AS mba_balance_orig,
    {_flag('last_payment_indicator')} AS last_payment_indicator,
    week_end_date IS NOT DISTINCT FROM '19691231' AS bad_week
  FROM claim_certifications
),
std AS (SELECT * EXCLUDE (bad_week) FROM std_all WHERE NOT bad_week)"""

PANEL_CTE = STANDARDIZED_CTE + """,
numbered AS (
  SELECT *,
    CAST(rank() OVER (PARTITION BY ssn, certification_week ORDER BY week_end_date DESC NULLS LAST) AS INTEGER)
      AS certification_order,
    CAST(rank() OVER (PARTITION BY ssn, date_filed ORDER BY week_end_date ASC NULLS LAST) AS INTEGER)
      AS claim_sequence,
    row_number() OVER (PARTITION BY ssn, week_end_date
                       ORDER BY certification_week DESC NULLS LAST, row_fingerprint DESC) AS pick
  FROM std
),
deduped AS (
  SELECT * EXCLUDE (pick, row_fingerprint),
    CAST(byr_end_date - INTERVAL 1 YEAR + INTERVAL 1 DAY AS DATE) AS byr_start_date
  FROM numbered WHERE pick = 1
),
calendar AS (
  SELECT *, CAST(byr_start_date + CAST(7 - ((dayofweek(byr_start_date) + 1) % 7) AS INTEGER) AS DATE) AS byr_start_week
  FROM deduped
),
panel AS (
  SELECT c.* EXCLUDE (occupation_system_code),
    CAST(trunc(date_diff('day', c.byr_start_week, c.week_end_date) / 7.0) AS INTEGER) + 1 AS byr_sequence,
    o.occupation_major_code,
    current_date AS date_updated
  FROM calendar c LEFT JOIN occupation_codes o ON o.system_occ_code = c.occupation_system_code
)"""

WAGES_CTE = """
wage_rows AS (
  SELECT year, quarter, ssn, substr(empr_no, 1, 10) AS empr_no, wage
  FROM wage_records
  WHERE year = TRY_CAST(substr(file_period, 1, 4) AS INTEGER)
    AND quarter = TRY_CAST(substr(file_period, 6, 1) AS INTEGER) AND ssn IS NOT NULL
),
wage_keys AS (
  SELECT year, quarter, ssn, empr_no,
    count(DISTINCT wage) + max(CASE WHEN wage IS NULL THEN 1 ELSE 0 END) AS n_values,
    count(*) AS n_rows, max(wage) AS wage
  FROM wage_rows GROUP BY year, quarter, ssn, empr_no
),
wages AS (SELECT year, quarter, ssn, empr_no, wage FROM wage_keys WHERE n_values = 1),
annual AS (SELECT ssn, CAST(sum(wage) AS DECIMAL(28,2)) AS wages FROM wages WHERE year = 2019 GROUP BY ssn)"""

ANALYSIS_CTE = PANEL_CTE + "," + WAGES_CTE + """,
analysis AS (
  SELECT p.* EXCLUDE (occupation_major_code), p.occupation_major_code AS occupation_code, a.wages AS wages_2019
  FROM panel p LEFT JOIN annual a ON a.ssn = p.ssn
  WHERE p.week_end_date >= DATE '2020-01-01'
),
stock AS (
  SELECT * FROM analysis
  WHERE program_type = 1 AND sub_program_type = 1 AND week_end_date >= DATE '2020-03-07'
)"""

INDUSTRY_STOCK_CTE = ANALYSIS_CTE + """,
industry_stock AS (
  SELECT s.*, g.naics_maj_code_rv AS industry_group, g.naics_maj_desc_rv AS industry_desc
  FROM stock s LEFT JOIN industry_groups g ON g.naics_maj_code = substr(s.naics_code, 1, 2)
  WHERE coalesce(substr(s.naics_code, 1, 2) NOT IN ('0', '00', '99'), TRUE)
),
by_industry AS (
  SELECT week_end_date, industry_group, industry_desc, count(DISTINCT ssn) AS n_people
  FROM industry_stock GROUP BY ALL
)"""

REGION_CTE = """
county_region AS (
  SELECT substr(lpad(CAST(fips AS VARCHAR), 5, '0'), 3, 3) AS county, min(region) AS region
  FROM county_regions GROUP BY 1
)"""

REGION_STOCK_CTE = ANALYSIS_CTE + "," + REGION_CTE + """,
region_stock AS (
  SELECT s.*, r.region FROM stock s LEFT JOIN county_region r ON r.county = s.county_fips_code
),
by_region AS (
  SELECT week_end_date, region, count(DISTINCT ssn) AS n_people FROM region_stock GROUP BY ALL
)"""

COHORT_CTE = ANALYSIS_CTE + """,
members AS (
  SELECT *,
    CASE WHEN byr_start_week IN (DATE '2020-03-28', DATE '2020-04-04') THEN 'cohort1' ELSE 'cohort2' END AS cohort,
    CAST(trunc(date_diff('day', byr_start_week, week_end_date) / 7.0) AS INTEGER) + 1 AS week_number
  FROM analysis
  WHERE program_type = 1 AND sub_program_type = 1 AND claim_type = 1
    AND byr_start_week IN (DATE '2020-03-28', DATE '2020-04-04', DATE '2020-06-27', DATE '2020-07-04')
),
first_cohort AS (SELECT * FROM members WHERE cohort = 'cohort1'),
repaired AS (
  SELECT * EXCLUDE (week_number),
    CAST(trunc(date_diff('day', entry_week, week_end_date) / 7.0) AS INTEGER) + 1 AS week_number
  FROM (SELECT *, min(byr_start_week) OVER (PARTITION BY ssn, cohort) AS entry_week FROM members)
),
labels AS (
  SELECT ssn, cohort, count(*) FILTER (WHERE week_number <= 13) AS stay_weeks,
    CASE WHEN count(*) FILTER (WHERE week_number <= 13) >= 13 THEN 1 ELSE 0 END AS label
  FROM repaired GROUP BY ssn, cohort
)"""


def _labels(col: str) -> str:
    if col == "gender":
        return "CASE WHEN gender = 1 THEN 'Male' WHEN gender = 2 THEN 'Female' ELSE 'Unknown' END"
    if col == "race":
        return ("CASE WHEN race = 1 THEN 'White' WHEN race = 2 THEN 'African_American' "
                "WHEN race IN (3, 4, 6) THEN 'Other_race' ELSE 'Unknown' END")
    if col == "ethnicity":
        return "CASE WHEN ethnicity = 1 THEN 'Hispanic' WHEN ethnicity = 2 THEN 'Not_Hispanic' ELSE 'Unknown' END"
    if col == "disability":
        return ("CASE WHEN disability = 1 THEN 'Disabled' WHEN disability = 2 THEN 'Not_Disabled' "
                "ELSE 'Unknown' END")
    return ("CASE WHEN education BETWEEN 1 AND 13 THEN 'Less_than_HS' "
            "WHEN education BETWEEN 14 AND 18 THEN 'HS_graduate_or_some_college' "
            "WHEN education BETWEEN 19 AND 20 THEN 'Associate' WHEN education BETWEEN 21 AND 22 THEN 'Bachelor' "
            "WHEN education >= 23 THEN 'Master_or_higher' ELSE 'Other' END")


SNAPSHOT_CTE = COHORT_CTE + f""",
firsts AS (
  SELECT ssn, cohort,
    arg_min(struct_pack(gender := gender, race := race, ethnicity := ethnicity, disability := disability,
                        education := education, naics_code := naics_code, occupation_code := occupation_code,
                        wages_2019 := wages_2019, county_fips_code := county_fips_code,
                        birth_date := birth_date), week_end_date) AS f,
    min(entry_week) AS entry_week,
    count(*) FILTER (WHERE week_number <= 13) AS n_win,
    count(*) FILTER (WHERE week_number <= 13 AND total_pay IS NULL) AS n_null,
    avg(total_pay) FILTER (WHERE week_number <= 13) AS avg_win
  FROM repaired GROUP BY ssn, cohort
),
snap_raw AS (SELECT ssn, cohort, entry_week, n_win, n_null, avg_win, unnest(f) FROM firsts),
snapshot AS (
  SELECT s.ssn, s.cohort,
    {_labels('gender')} AS gender, {_labels('race')} AS race, {_labels('ethnicity')} AS ethnicity,
    {_labels('disability')} AS disability, {_labels('education')} AS education,
    CASE WHEN s.naics_code IS NULL OR substr(s.naics_code, 1, 2) IN ('0', '00', '99') OR g.naics_maj_code_rv IS NULL
         THEN 'Unknown' ELSE g.naics_maj_code_rv END AS industry,
    coalesce(s.occupation_code, 'Unknown') AS occupation_code,
    s.county_fips_code,
    CASE WHEN CAST(trunc(date_diff('day', s.birth_date, s.entry_week) / 365.25) AS INTEGER) < 14 THEN 14
         ELSE CAST(trunc(date_diff('day', s.birth_date, s.entry_week) / 365.25) AS INTEGER) END AS age,
    CASE WHEN s.n_win > 0 AND s.n_null = 0 THEN CAST(s.avg_win AS DOUBLE) END AS avg_total_pay,
    CAST(s.wages_2019 AS DECIMAL(28,2)) AS wages_2019,
    s.entry_week
  FROM snap_raw s LEFT JOIN industry_groups g ON g.naics_maj_code = substr(s.naics_code, 1, 2)
)"""

SPEND_CTE = """
spend AS (
  SELECT substr(lpad(CAST(county_fips AS VARCHAR), 5, '0'), 3, 3) AS county_fips_code,
    make_date(year, month, day) AS d, spend_all
  FROM daily_spend WHERE substr(lpad(CAST(county_fips AS VARCHAR), 5, '0'), 1, 2) = '52'
),
weekly_spend AS (
  SELECT county_fips_code,
    CAST(d + CAST((6 - dayofweek(d)) % 7 AS INTEGER) AS DATE) AS week_end_date,
    CASE WHEN count(spend_all) = count(*) THEN avg(spend_all) END AS avg_spend,
    count(*) AS n_days
  FROM spend GROUP BY 1, 2
)"""

FEATURE_CTE = SNAPSHOT_CTE + "," + SPEND_CTE + """,
lag_weeks AS (
  SELECT * FROM (VALUES ('cohort1', 1, DATE '2020-03-28' - 7), ('cohort1', 4, DATE '2020-03-28' - 28),
                        ('cohort1', 8, DATE '2020-03-28' - 56), ('cohort2', 1, DATE '2020-06-27' - 7),
                        ('cohort2', 4, DATE '2020-06-27' - 28), ('cohort2', 8, DATE '2020-06-27' - 56))
    AS t(cohort, lag, week_end_date)
),
area_lags AS (
  SELECT l.cohort, w.county_fips_code,
    max(CASE WHEN l.lag = 1 THEN w.avg_spend END) AS avg_spend_1,
    max(CASE WHEN l.lag = 4 THEN w.avg_spend END) AS avg_spend_4,
    max(CASE WHEN l.lag = 8 THEN w.avg_spend END) AS avg_spend_8
  FROM lag_weeks l JOIN weekly_spend w ON w.week_end_date = l.week_end_date
  GROUP BY 1, 2 HAVING count(*) = 3
),
lagged AS (
  SELECT s.ssn, s.cohort, a.avg_spend_1, a.avg_spend_4, a.avg_spend_8
  FROM snapshot s JOIN area_lags a ON a.cohort = s.cohort AND a.county_fips_code = s.county_fips_code
),
imputed AS (
  SELECT s.*, coalesce(CAST(s.wages_2019 AS DOUBLE), m.gm) AS wages_2019_filled, s.wages_2019 IS NULL AS was_missing
  FROM snapshot s LEFT JOIN (SELECT education, CAST(avg(wages_2019) AS DOUBLE) AS gm FROM snapshot GROUP BY 1) m
    ON m.education = s.education
),
feat AS (
  SELECT i.ssn, i.cohort, CAST(i.age AS DOUBLE) AS age, i.avg_total_pay, l.avg_spend_1, l.avg_spend_4,
    l.avg_spend_8, i.wages_2019_filled AS wages_2019
  FROM imputed i JOIN lagged l ON l.ssn = i.ssn AND l.cohort = i.cohort
),
stats AS (
  SELECT cohort,
    avg(age) AS m_age, stddev_samp(age) AS s_age,
    avg(avg_total_pay) AS m_pay, stddev_samp(avg_total_pay) AS s_pay,
    avg(avg_spend_1) AS m_s1, stddev_samp(avg_spend_1) AS s_s1,
    avg(avg_spend_4) AS m_s4, stddev_samp(avg_spend_4) AS s_s4,
    avg(avg_spend_8) AS m_s8, stddev_samp(avg_spend_8) AS s_s8,
    avg(wages_2019) AS m_w, stddev_samp(wages_2019) AS s_w
  FROM feat GROUP BY cohort
),
scaled AS (
  SELECT f.ssn, f.cohort,
    CASE WHEN s_age > 0 THEN (age - m_age) / s_age END AS age_scaled,
    CASE WHEN s_pay > 0 THEN (avg_total_pay - m_pay) / s_pay END AS avg_total_pay_scaled,
    CASE WHEN s_s1 > 0 THEN (avg_spend_1 - m_s1) / s_s1 END AS avg_spend_1_scaled,
    CASE WHEN s_s4 > 0 THEN (avg_spend_4 - m_s4) / s_s4 END AS avg_spend_4_scaled,
    CASE WHEN s_s8 > 0 THEN (avg_spend_8 - m_s8) / s_s8 END AS avg_spend_8_scaled,
    CASE WHEN s_w > 0 THEN (wages_2019 - m_w) / s_w END AS wages_2019_scaled
  FROM feat f JOIN stats s ON s.cohort = f.cohort
),
training AS (
  SELECT c.ssn, c.cohort, l.label, s.entry_week, s.gender, s.race, s.ethnicity, s.disability, s.education,
    s.industry, s.occupation_code, c.age_scaled, c.avg_total_pay_scaled, c.avg_spend_1_scaled,
    c.avg_spend_4_scaled, c.avg_spend_8_scaled, c.wages_2019_scaled
  FROM scaled c JOIN labels l ON l.ssn = c.ssn AND l.cohort = c.cohort
  JOIN snapshot s ON s.ssn = c.ssn AND s.cohort = c.cohort
)"""

SCORED_CTE = SNAPSHOT_CTE + """,
scored AS (
  SELECT l.ssn, l.label, coalesce(s.avg_total_pay / 1000, 0.0) AS score
  FROM labels l LEFT JOIN snapshot s ON s.ssn = l.ssn AND s.cohort = l.cohort
  WHERE l.cohort = 'cohort2'
),
ranked AS (
  SELECT ssn, label, score, row_number() OVER (ORDER BY score DESC, ssn ASC) AS rank,
    sum(label) OVER (ORDER BY score DESC, ssn ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits,
    count(*) OVER () AS n, sum(label) OVER () AS pos
  FROM scored
),
pr AS (
  SELECT ssn, rank, label, score, hits / rank AS precision, CASE WHEN pos > 0 THEN hits / pos END AS recall,
    rank / n AS k
  FROM ranked
),
cut AS (SELECT CAST(trunc(0.1 * count(*)) AS BIGINT) AS cutoff FROM scored)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


# ---- loading ---------------------------------------------------------------------------------------

SELECT_NEW_BATCHES_SQL = """
SELECT claimant_id_number, social_security_number, week_end_date, week, total_pay, program_type, claim_type
FROM claim_certifications
WHERE week_end_date IS DISTINCT FROM '19691231'
  AND coalesce(CAST(try_strptime(week, '%m%d%y') AS DATE) >= DATE '2020-07-01', TRUE)"""

STANDARDIZE_CLAIMS_SQL = _with(STANDARDIZED_CTE, """
SELECT ssn, week_end_date, certification_week, birth_date, date_filed, byr_end_date, gender, education,
  veteran_status, county_fips_code, city, zip_code, naics_code, last_employer_name,
  last_employer_account_number, total_pay, weekly_benefit_amount, last_payment_indicator
FROM std_all""")

DEDUPE_CLAIM_WEEKS_SQL = _with(PANEL_CTE, """
SELECT ssn, week_end_date, certification_week, certification_order, claim_sequence, total_pay, payment_type
FROM panel""")

BENEFIT_CALENDAR_SQL = """
WITH b AS (
  SELECT DISTINCT social_security_number AS ssn, CAST(try_strptime(week_end_date, '%Y%m%d') AS DATE) AS week_end_date,
    CAST(try_strptime(benefit_year_end, '%Y%m%d') AS DATE) AS byr_end_date
  FROM claim_certifications WHERE week_end_date IS DISTINCT FROM '19691231'
),
s AS (
  SELECT *, CAST(byr_end_date - INTERVAL 1 YEAR + INTERVAL 1 DAY AS DATE) AS byr_start_date
  FROM b WHERE week_end_date IS NOT NULL AND byr_end_date IS NOT NULL
),
w AS (SELECT *, CAST(byr_start_date + CAST(7 - ((dayofweek(byr_start_date) + 1) % 7) AS INTEGER) AS DATE) AS byr_start_week FROM s)
SELECT ssn, week_end_date, byr_end_date, byr_start_date, byr_start_week,
  CAST(trunc(date_diff('day', byr_start_week, week_end_date) / 7.0) AS INTEGER) + 1 AS byr_sequence
FROM w"""

UPSERT_CLAIM_WEEKS_SQL = _with(PANEL_CTE, """
SELECT ssn, week_end_date, certification_week, total_pay, payment_type, byr_start_week FROM panel""")

QUARANTINE_BAD_CLAIMS_SQL = """
WITH c AS (
  SELECT social_security_number, week_end_date, week, benefit_year_end, total_pay, weekly_benefit_amount,
    CAST(try_strptime(week_end_date, '%Y%m%d') AS DATE) AS wk
  FROM claim_certifications
),
r AS (
  SELECT *, CASE
    WHEN week_end_date = '19691231' OR wk IS NULL THEN 'bad_week_date'
    WHEN dayofweek(wk) <> 6 THEN 'not_saturday'
    WHEN try_strptime(week, '%m%d%y') IS NULL THEN 'bad_batch'
    WHEN try_strptime(benefit_year_end, '%Y%m%d') IS NULL THEN 'bad_year_end'
    WHEN NOT coalesce(regexp_full_match(total_pay, '[+-]?[0-9]+') AND TRY_CAST(total_pay AS INTEGER) IS NOT NULL, FALSE)
      OR NOT coalesce(regexp_full_match(weekly_benefit_amount, '[+-]?[0-9]+')
                      AND TRY_CAST(weekly_benefit_amount AS INTEGER) IS NOT NULL, FALSE)
      THEN 'bad_amount' END AS reason
  FROM c
)
SELECT social_security_number, week_end_date, week, reason FROM r WHERE reason IS NOT NULL"""

CHECK_PANEL_KEY_SQL = _with(STANDARDIZED_CTE, """
SELECT ssn, week_end_date, count(*) AS n_rows FROM std GROUP BY ssn, week_end_date
HAVING count(*) > 1 OR ssn IS NULL OR week_end_date IS NULL""")

WAGE_KEY_CONFLICTS_SQL = _with(WAGES_CTE, """
SELECT year, quarter, ssn, empr_no, n_values, n_rows FROM wage_keys WHERE n_values >= 2""")

ANNUAL_WAGES_SQL = _with(WAGES_CTE, "SELECT ssn, wages FROM annual")

SAMPLE_CLAIMANTS_SQL = _with(ANALYSIS_CTE, """,
people AS (SELECT DISTINCT ssn FROM analysis),
ranked AS (SELECT ssn, row_number() OVER (ORDER BY md5('42:' || ssn), ssn) AS r FROM people),
m AS (SELECT CAST(round_even(count(*) * 0.01, 0) AS BIGINT) AS m FROM people)
SELECT a.ssn, a.week_end_date, a.total_pay, a.wages_2019 FROM analysis a
WHERE a.ssn IN (SELECT ssn FROM ranked, m WHERE r <= m.m)""")

NULL_PROFILE_SQL = ("SELECT column_name, n_null, n_rows FROM (SELECT count(*) AS n_rows, "
                    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_CLAIM_COLUMNS)
                    + " FROM claim_certifications) UNPIVOT (n_null FOR column_name IN ("
                    + ", ".join(RAW_CLAIM_COLUMNS) + "))")

CODE_FREQUENCIES_SQL = _with(PANEL_CTE, """
SELECT column_name, value, count(*) AS n FROM (
  SELECT column_name, CAST(v AS VARCHAR) AS value FROM panel
  UNPIVOT (v FOR column_name IN (gender, race, ethnicity, disability, education, program_type,
                                 sub_program_type, claim_type, payment_type))
) WHERE value IS NOT NULL GROUP BY 1, 2""")

READ_COUNTY_AREAS_SQL = """
SELECT DISTINCT COUNTYFP AS county_fips_code, NAME AS name, TRY_CAST(INTPTLAT AS DOUBLE) AS lat,
  TRY_CAST(INTPTLON AS DOUBLE) AS lon, geometry
FROM county_areas WHERE STATEFP = '52'"""

# ---- cross-sections -------------------------------------------------------------------------------

CHECK_WEEKLY_GRAIN_SQL = _with(ANALYSIS_CTE, """
SELECT week_end_date, count(*) AS n_rows, count(DISTINCT ssn) AS n_people, count(*) = count(DISTINCT ssn) AS same_grain
FROM stock GROUP BY 1""")

WEEKLY_CLAIMANTS_SQL = _with(ANALYSIS_CTE, """
SELECT week_end_date, count(DISTINCT ssn) AS n_people FROM stock GROUP BY 1""")

WEEKLY_CLAIMANTS_BY_INDUSTRY_SQL = _with(INDUSTRY_STOCK_CTE, "SELECT * FROM by_industry")

WEEKLY_CLAIMANTS_BY_REGION_SQL = _with(REGION_STOCK_CTE, "SELECT * FROM by_region")

WEEKLY_CLAIMANTS_BY_AGE_BAND_SQL = _with(ANALYSIS_CTE, """,
aged AS (SELECT ssn, week_end_date, CAST(trunc(date_diff('day', birth_date, week_end_date) / 365.25) AS INTEGER) AS age
         FROM stock)
SELECT week_end_date, CASE WHEN age <= 24 THEN '14-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
  WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65-99' END AS age_band,
  count(DISTINCT ssn) AS n_people
FROM aged WHERE age BETWEEN 14 AND 99 GROUP BY 1, 2""")

WEEKLY_CLAIMANTS_BY_OCCUPATION_SQL = _with(ANALYSIS_CTE, """
SELECT week_end_date, occupation_code, count(DISTINCT ssn) AS n_people FROM stock GROUP BY 1, 2""")

WEEKLY_CLAIMANTS_BY_DEMOGRAPHIC_SQL = _with(ANALYSIS_CTE, f""",
long AS (
  SELECT ssn, week_end_date, 'gender' AS attribute, {_labels('gender')} AS label FROM stock
  UNION ALL SELECT ssn, week_end_date, 'race', {_labels('race')} FROM stock
  UNION ALL SELECT ssn, week_end_date, 'ethnicity', {_labels('ethnicity')} FROM stock
  UNION ALL SELECT ssn, week_end_date, 'disability', {_labels('disability')} FROM stock
  UNION ALL SELECT ssn, week_end_date, 'education', {_labels('education')} FROM stock
)
SELECT week_end_date, attribute, label, count(DISTINCT ssn) AS n_people FROM long GROUP BY 1, 2, 3""")

WEEKLY_MEAN_PAY_SQL = _with(ANALYSIS_CTE, """
SELECT week_end_date, CASE WHEN count(total_pay) = count(*) THEN avg(total_pay) END AS mean_pay, count(*) AS n_rows
FROM stock GROUP BY 1""")

WEEKLY_MEAN_PAY_BY_INDUSTRY_SQL = _with(INDUSTRY_STOCK_CTE, """
SELECT week_end_date, industry_group, CASE WHEN count(total_pay) = count(*) THEN avg(total_pay) END AS mean_pay,
  count(DISTINCT ssn) AS n_people
FROM industry_stock GROUP BY 1, 2""")

PEAK_WEEK_SQL = _with(REGION_STOCK_CTE, """,
counts AS (
  SELECT TRUE AS is_all, 'ALL' AS region, week_end_date, count(DISTINCT ssn) AS n_people FROM stock GROUP BY 3
  UNION ALL SELECT FALSE, region, week_end_date, n_people FROM by_region
)
SELECT region, week_end_date, n_people FROM (
  SELECT *, row_number() OVER (PARTITION BY is_all, region ORDER BY n_people DESC, week_end_date) AS rn FROM counts
) WHERE rn = 1""")

TOP_INDUSTRIES_AT_WEEK_SQL = _with(INDUSTRY_STOCK_CTE, """
SELECT CAST(rank AS INTEGER) AS rank, industry_group, industry_desc, n_people FROM (
  SELECT *, row_number() OVER (ORDER BY n_people DESC, industry_group ASC NULLS LAST) AS rank
  FROM by_industry WHERE week_end_date = DATE '2020-04-11'
) WHERE rank <= 5""")

TOP_INDUSTRY_TRENDS_SQL = _with(INDUSTRY_STOCK_CTE, """,
top AS (
  SELECT industry_group, rank FROM (
    SELECT *, row_number() OVER (ORDER BY n_people DESC, industry_group ASC NULLS LAST) AS rank
    FROM by_industry WHERE week_end_date = DATE '2020-04-11'
  ) WHERE rank <= 5
)
SELECT b.week_end_date, b.industry_group, CAST(t.rank AS INTEGER) AS rank, b.n_people
FROM by_industry b JOIN top t ON b.industry_group IS NOT DISTINCT FROM t.industry_group""")

COUNTY_RATES_CTE = ANALYSIS_CTE + """,
week_counts AS (
  SELECT county_fips_code, count(DISTINCT ssn) AS n_people FROM stock
  WHERE week_end_date = DATE '2020-05-09' GROUP BY 1
),
lf AS (
  SELECT DISTINCT substr(FIPS, length(FIPS) - 2, 3) AS county_fips_code, LABOR_FORCE AS labor_force
  FROM labor_force WHERE YEAR = 2019 AND starts_with(FIPS, '52')
),
rates AS (
  SELECT lf.county_fips_code, CAST(coalesce(c.n_people, 0) AS BIGINT) AS n_people, lf.labor_force,
    CASE WHEN lf.labor_force > 0 THEN coalesce(c.n_people, 0) / (lf.labor_force * 1.0) END AS claimant_rate
  FROM lf LEFT JOIN week_counts c ON c.county_fips_code = lf.county_fips_code
)"""

COUNTY_CLAIMANT_RATES_SQL = _with(COUNTY_RATES_CTE, "SELECT * FROM rates")

COUNTY_RATE_MAP_SQL = _with(COUNTY_RATES_CTE, """,
areas AS (
  SELECT DISTINCT COUNTYFP AS county_fips_code, NAME AS name, TRY_CAST(INTPTLAT AS DOUBLE) AS lat,
    TRY_CAST(INTPTLON AS DOUBLE) AS lon, geometry
  FROM county_areas WHERE STATEFP = '52'
),
j AS (
  SELECT a.*, CASE WHEN r.n_people >= 10 THEN r.claimant_rate END AS rate
  FROM areas a LEFT JOIN rates r ON r.county_fips_code = a.county_fips_code
),
span AS (SELECT min(rate) AS lo, max(rate) AS hi FROM j)
SELECT county_fips_code, name, lat, lon, rate,
  CASE WHEN rate IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (rate - lo) / (hi - lo) END AS color_pos, geometry
FROM j, span""")

WEEKLY_CLAIMANTS_LINE_SQL = _with(ANALYSIS_CTE, """,
w AS (SELECT week_end_date, count(DISTINCT ssn) AS n_people FROM stock GROUP BY 1),
kept AS (SELECT * FROM w WHERE week_end_date < (SELECT max(week_end_date) FROM w))
SELECT week_end_date, n_people,
  row_number() OVER (ORDER BY n_people DESC, week_end_date) = 1 AS is_peak,
  date_diff('day', (SELECT min(week_end_date) FROM kept), week_end_date) % 14 = 0 AS tick
FROM kept""")

INDUSTRY_BAR_TABLE_SQL = _with(INDUSTRY_STOCK_CTE, """,
w AS (SELECT * FROM by_industry WHERE week_end_date = DATE '2020-04-11'),
s AS (SELECT *, n_people / sum(n_people) OVER () AS share,
        row_number() OVER (ORDER BY n_people DESC, industry_group ASC NULLS LAST) AS bar_order FROM w)
SELECT CAST(bar_order AS INTEGER) AS bar_order, industry_group, industry_desc, n_people, share,
  printf('%.1f%%', round_even(share * 100, 1)) AS label
FROM s""")

WEEKLY_CLAIMANTS_TWO_WEEK_SQL = _with(REGION_STOCK_CTE, """
SELECT CAST(DATE '2020-03-07' + 14 * CAST(floor(date_diff('day', DATE '2020-03-07', week_end_date) / 14.0) AS INTEGER)
            AS DATE) AS period_start,
  region, count(DISTINCT ssn) AS n_people
FROM region_stock GROUP BY 1, 2""")

WEEKLY_COUNTS_SECONDARY_SUPPRESSED_SQL = _with(REGION_STOCK_CTE, """,
c AS (
  SELECT *, n_people < 10 AS prim,
    sum(CASE WHEN n_people < 10 THEN 1 ELSE 0 END) OVER (PARTITION BY week_end_date) AS nprim,
    row_number() OVER (PARTITION BY week_end_date, n_people < 10 ORDER BY n_people, region ASC NULLS LAST) AS rn
  FROM by_region
),
s AS (
  SELECT *, CASE WHEN prim THEN 'primary' WHEN nprim = 1 AND rn = 1 THEN 'secondary' ELSE 'shown' END AS status
  FROM c
)
SELECT week_end_date, region, CASE WHEN status = 'shown' THEN n_people END AS shown_n, status FROM s""")

FUZZY_MEDIAN_PAY_SQL = _with(ANALYSIS_CTE, """
SELECT week_end_date, quantile_cont(total_pay, 0.45) AS p45, quantile_cont(total_pay, 0.55) AS p55,
  (quantile_cont(total_pay, 0.45) + quantile_cont(total_pay, 0.55)) / 2 AS fuzzy_median,
  count(DISTINCT ssn) AS n_people
FROM stock WHERE total_pay IS NOT NULL GROUP BY 1""")

PAY_SUPPORT_COUNTS_SQL = _with(INDUSTRY_STOCK_CTE, """
SELECT week_end_date, industry_group, count(DISTINCT CASE WHEN total_pay IS NOT NULL THEN ssn END) AS n_support,
  count(DISTINCT CASE WHEN total_pay IS NOT NULL THEN ssn END) >= 10 AS passes
FROM industry_stock GROUP BY 1, 2""")

SUPPRESS_SMALL_CELLS_SQL = _with(INDUSTRY_STOCK_CTE, "SELECT * FROM by_industry WHERE n_people >= 10")

AUDIT_CELLS_SQL = _with(REGION_STOCK_CTE, """
SELECT count(*) AS n_cells, count(*) FILTER (WHERE NOT coalesce(n_people >= 10, FALSE)) AS n_failing,
  count(*) FILTER (WHERE NOT coalesce(n_people >= 10, FALSE)) = 0 AS all_pass
FROM by_region""")

MASK_COUNTY_RATES_SQL = _with(COUNTY_RATES_CTE, """
SELECT county_fips_code, CASE WHEN n_people >= 10 THEN n_people END AS n_people, labor_force,
  CASE WHEN n_people >= 10 THEN claimant_rate END AS claimant_rate
FROM rates""")

PUBLISHABLE_MEAN_PAY_SQL = _with(INDUSTRY_STOCK_CTE, """
SELECT week_end_date, industry_group,
  CASE WHEN count(DISTINCT CASE WHEN total_pay IS NOT NULL THEN ssn END) >= 10
       AND count(total_pay) = count(*) THEN avg(total_pay) END AS mean_pay,
  count(DISTINCT CASE WHEN total_pay IS NOT NULL THEN ssn END) AS n_support
FROM industry_stock GROUP BY 1, 2""")

# ---- cohorts --------------------------------------------------------------------------------------

COHORT_MEMBERS_SQL = _with(COHORT_CTE, """
SELECT ssn, week_end_date, byr_start_week, cohort, week_number, total_pay FROM members""")

COHORT_SIZES_SQL = _with(COHORT_CTE, """
SELECT cohort, count(DISTINCT ssn) AS n_people, count(*) AS n_rows FROM members GROUP BY 1""")


def _curve(source: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    on = f"ON c.{group} IS NOT DISTINCT FROM s.{group}" if group else "ON TRUE"
    return f""",
sizes AS (SELECT {g}count(DISTINCT ssn) AS cohort_start_pop FROM {source} GROUP BY ALL),
counts AS (SELECT {g}week_number, count(DISTINCT ssn) AS n FROM {source} WHERE week_number >= 1 GROUP BY ALL),
curve AS (
  SELECT {('c.' + group + ', ') if group else ''}c.week_number,
    CASE WHEN c.week_number = 1 THEN s.cohort_start_pop ELSE c.n END AS claimant_count, s.cohort_start_pop,
    (CASE WHEN c.week_number = 1 THEN s.cohort_start_pop ELSE c.n END) / s.cohort_start_pop AS stay_pct
  FROM counts c JOIN sizes s {on}
)"""


COHORT_EXIT_CURVE_SQL = "WITH " + COHORT_CTE.strip() + _curve("first_cohort", None) + """
SELECT week_number, claimant_count, cohort_start_pop, stay_pct, 1 - stay_pct AS exit_pct FROM curve"""

_INDUSTRY_COHORT = """,
industry_cohort AS (
  SELECT f.*, g.naics_maj_code_rv AS industry_group
  FROM first_cohort f LEFT JOIN industry_groups g ON g.naics_maj_code = substr(f.naics_code, 1, 2)
  WHERE coalesce(substr(f.naics_code, 1, 2) NOT IN ('0', '00', '99'), TRUE)
)"""

EXIT_CURVE_BY_INDUSTRY_SQL = ("WITH " + COHORT_CTE.strip() + _INDUSTRY_COHORT
                              + _curve("industry_cohort", "industry_group") + """
SELECT industry_group, week_number, claimant_count, cohort_start_pop, stay_pct, 1 - stay_pct AS exit_pct FROM curve""")

_REGION_COHORT = "," + REGION_CTE + """,
region_cohort AS (
  SELECT f.*, r.region FROM first_cohort f LEFT JOIN county_region r ON r.county = f.county_fips_code
)"""

_REGION_CURVE = "WITH " + COHORT_CTE.strip() + _REGION_COHORT + _curve("region_cohort", "region")

_AGE_COHORT = """,
age_cohort AS (
  SELECT *, CASE WHEN age <= 24 THEN '14-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
    WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65-99' END AS age_band
  FROM (SELECT *, CAST(trunc(date_diff('day', birth_date, byr_start_week) / 365.25) AS INTEGER) AS age
        FROM first_cohort)
  WHERE age BETWEEN 14 AND 99
)"""

EXIT_CURVE_BY_AGE_BAND_SQL = ("WITH " + COHORT_CTE.strip() + _AGE_COHORT + _curve("age_cohort", "age_band") + """
SELECT age_band, week_number, claimant_count, cohort_start_pop, stay_pct, 1 - stay_pct AS exit_pct FROM curve""")

EXIT_CURVE_BY_REGION_SQL = _REGION_CURVE + """
SELECT region, week_number, claimant_count, cohort_start_pop, stay_pct, 1 - stay_pct AS exit_pct FROM curve"""

TOP_EXIT_CURVES_SQL = ("WITH " + COHORT_CTE.strip() + _INDUSTRY_COHORT + _curve("industry_cohort", "industry_group")
                       + """,
top AS (
  SELECT industry_group, row_number() OVER (ORDER BY claimant_count DESC, industry_group ASC NULLS LAST) AS rank
  FROM curve WHERE week_number = 1
)
SELECT c.industry_group, CAST(t.rank AS INTEGER) AS rank, c.week_number, c.claimant_count, c.stay_pct
FROM curve c JOIN top t ON c.industry_group IS NOT DISTINCT FROM t.industry_group WHERE t.rank <= 5""")

_PUBLISHABLE = """
SELECT region, week_number, claimant_count, cohort_start_pop, cohort_start_pop - claimant_count AS total_exits,
  stay_pct, 1 - stay_pct AS exit_pct
FROM curve
WHERE claimant_count >= 10 AND cohort_start_pop >= 10
  AND (cohort_start_pop - claimant_count = 0 OR cohort_start_pop - claimant_count >= 10)"""

PUBLISHABLE_EXIT_CURVE_SQL = _REGION_CURVE + _PUBLISHABLE

EXIT_CURVE_EXPORT_SQL = _REGION_CURVE + ", pub AS (" + _PUBLISHABLE + """
) SELECT region, week_number, stay_pct, exit_pct FROM pub"""

CROSS_SECTION_VS_COHORT_SQL = _with(ANALYSIS_CTE, """,
r AS (SELECT * FROM analysis WHERE program_type = 1 AND sub_program_type = 1 AND claim_type = 1)
SELECT 'cross_section' AS view, count(*) AS n_rows, count(DISTINCT ssn) AS n_people FROM r
WHERE week_end_date = DATE '2020-03-28'
UNION ALL
SELECT 'cohort', count(*), count(DISTINCT ssn) FROM r WHERE byr_start_week = DATE '2020-03-28'""")

# ---- features -------------------------------------------------------------------------------------

WEEKLY_COUNTY_SPEND_SQL = "WITH " + SPEND_CTE.strip() + "\nSELECT * FROM weekly_spend"

REPAIR_ENTRY_WEEK_SQL = _with(COHORT_CTE, "SELECT ssn, cohort, week_end_date, entry_week, week_number FROM repaired")

DURATION_LABELS_SQL = _with(COHORT_CTE, "SELECT ssn, cohort, stay_weeks, label FROM labels")

LABEL_BALANCE_SQL = _with(COHORT_CTE, """
SELECT cohort, label, count(*) AS n,
  round_even(count(*) / sum(count(*)) OVER (PARTITION BY cohort), 3) AS share
FROM labels GROUP BY 1, 2""")

CLAIMANT_SNAPSHOT_SQL = _with(SNAPSHOT_CTE, """
SELECT ssn, cohort, gender, race, ethnicity, disability, education, industry, occupation_code, county_fips_code,
  age, avg_total_pay, wages_2019
FROM snapshot""")

LAGGED_SPEND_FEATURES_SQL = _with(FEATURE_CTE, "SELECT * FROM lagged")

IMPUTE_PRIOR_WAGES_SQL = _with(FEATURE_CTE, "SELECT ssn, cohort, wages_2019_filled, was_missing FROM imputed")

STANDARDIZE_FEATURES_SQL = _with(FEATURE_CTE, "SELECT * FROM scaled")

TRAINING_TABLE_SQL = _with(FEATURE_CTE, "SELECT * FROM training")

DUMMY_COUNTS_SQL = _with(FEATURE_CTE, """,
t AS (SELECT *, CASE WHEN cohort = 'cohort1' THEN 'train' ELSE 'test' END AS split FROM training),
long AS (
  SELECT split, 'gender' AS variable, gender AS level FROM t
  UNION ALL SELECT split, 'race', race FROM t
  UNION ALL SELECT split, 'ethnicity', ethnicity FROM t
  UNION ALL SELECT split, 'disability', disability FROM t
  UNION ALL SELECT split, 'education', education FROM t
  UNION ALL SELECT split, 'industry', industry FROM t
  UNION ALL SELECT split, 'occupation_code', occupation_code FROM t
  UNION ALL SELECT split, 'label', CAST(label AS VARCHAR) FROM t
),
tot AS (SELECT split, count(*) AS total FROM t GROUP BY 1)
SELECT l.split, l.variable, l.level, count(*) AS n_one, max(tot.total) - count(*) AS n_zero
FROM long l JOIN tot ON tot.split = l.split GROUP BY 1, 2, 3""")

# ---- evaluation -----------------------------------------------------------------------------------

CONFUSION_MATRIX_SQL = _with(SCORED_CTE, """,
m AS (
  SELECT count(*) FILTER (WHERE score > 0.8 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.8 AND label <> 1) AS fp,
    count(*) FILTER (WHERE NOT score > 0.8 AND label <> 1) AS tn, count(*) FILTER (WHERE NOT score > 0.8 AND label = 1) AS fn
  FROM scored
),
r AS (
  SELECT *, tp + fp + tn + fn AS n,
    CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
    CASE WHEN tp + fp + tn + fn > 0
         THEN ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / ((tp + fp + tn + fn) * (tp + fp + tn + fn)) END AS pe
  FROM m
)
SELECT tp, fp, tn, fn, accuracy, sensitivity, specificity, ppv, npv, (sensitivity + specificity) / 2 AS balanced_accuracy,
  CASE WHEN 1 - pe <> 0 THEN (accuracy - pe) / (1 - pe) END AS kappa
FROM r""")

PRECISION_RECALL_TABLE_SQL = _with(SCORED_CTE, "SELECT * FROM pr")

PRECISION_AT_K_SQL = _with(SCORED_CTE, """
SELECT 0.1 AS k, cut.cutoff, pr.precision, pr.recall FROM cut LEFT JOIN pr ON pr.rank = cut.cutoff""")

BASELINE_COMPARISON_SQL = _with(SCORED_CTE, """,
rnd AS (
  SELECT row_number() OVER (ORDER BY md5('42:' || ssn), ssn) AS rank,
    sum(label) OVER (ORDER BY md5('42:' || ssn), ssn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits
  FROM scored
)
SELECT 'model' AS ranking, pr.precision FROM cut LEFT JOIN pr ON pr.rank = cut.cutoff
UNION ALL SELECT 'random', rnd.hits / rnd.rank FROM cut LEFT JOIN rnd ON rnd.rank = cut.cutoff
UNION ALL SELECT 'base_rate', avg(label) FROM scored""")

ACCURACY_AT_K_SQL = _with(SCORED_CTE, """,
th AS (SELECT cut.cutoff, pr.score AS threshold FROM cut LEFT JOIN pr ON pr.rank = cut.cutoff)
SELECT 0.1 AS k, th.threshold,
  CASE WHEN th.cutoff > 0 THEN avg(CASE WHEN (CASE WHEN s.score > th.threshold THEN 1 ELSE 0 END) = s.label
                                        THEN 1.0 ELSE 0.0 END) END AS accuracy
FROM scored s, th GROUP BY th.cutoff, th.threshold""")

PRECISION_RECALL_CURVE_SQL = _with(SCORED_CTE, """,
grid AS (SELECT g / 100.0 AS k, CAST(trunc(g / 100.0 * (SELECT count(*) FROM scored)) AS BIGINT) AS rank
         FROM range(1, 101) t(g))
SELECT grid.k, grid.rank, pr.precision, pr.recall FROM grid LEFT JOIN pr ON pr.rank = grid.rank
WHERE grid.rank >= 1""")

SCORE_HISTOGRAM_SAFE_SQL = _with(SCORED_CTE, """,
b AS (
  SELECT ssn, CASE WHEN score >= 1.0 THEN 9 ELSE
    (SELECT max(g) FROM range(0, 10) t(g) WHERE score >= g / 10.0) END AS bin
  FROM scored
),
c AS (SELECT bin, count(DISTINCT ssn) AS n_people FROM b WHERE bin IS NOT NULL GROUP BY 1)
SELECT CAST(g AS INTEGER) AS bin, g / 10.0 AS bin_start, coalesce(c.n_people, 0) AS n_people,
  CASE WHEN coalesce(c.n_people, 0) >= 10 THEN c.n_people END AS shown_n
FROM range(0, 10) t(g) LEFT JOIN c ON c.bin = t.g""")

BENEFIT_EXHAUSTION_CURVE_SQL = _with(COHORT_CTE, """,
people AS (
  SELECT ssn, cohort, min(week_number) FILTER (WHERE last_payment_indicator = 1) AS exhausted_from
  FROM repaired GROUP BY ssn, cohort
),
weeks AS (SELECT DISTINCT cohort, week_number FROM repaired WHERE week_number >= 1)
SELECT w.cohort, w.week_number, count(*) AS cohort_size,
  count(*) FILTER (WHERE p.exhausted_from <= w.week_number) AS n_exhausted,
  count(*) FILTER (WHERE p.exhausted_from <= w.week_number) / count(*) AS exhausted_share
FROM weeks w JOIN people p ON p.cohort = w.cohort GROUP BY w.cohort, w.week_number""")

ALL_WAGES_CTE = COHORT_CTE + """,
every_wage_row AS (
  SELECT *, substr(empr_no, 1, 10) AS employer
  FROM (SELECT * FROM wage_records UNION ALL BY NAME SELECT * FROM later_wage_records)
  WHERE year = TRY_CAST(substr(file_period, 1, 4) AS INTEGER)
    AND quarter = TRY_CAST(substr(file_period, 6, 1) AS INTEGER) AND ssn IS NOT NULL
),
every_wage AS (
  SELECT year * 4 + quarter - 1 AS q, ssn, employer, max(wage) AS wage
  FROM every_wage_row GROUP BY ALL
  HAVING count(DISTINCT wage) + max(CASE WHEN wage IS NULL THEN 1 ELSE 0 END) = 1
),
covered AS (SELECT DISTINCT q FROM every_wage)"""

WAGE_RECOVERY_AFTER_EXIT_SQL = _with(ALL_WAGES_CTE, """,
people AS (
  SELECT ssn, cohort, max(year(week_end_date) * 4 + quarter(week_end_date) - 1) AS last_q FROM members GROUP BY ssn, cohort
)
SELECT p.cohort, CAST(c.q - p.last_q AS INTEGER) AS quarters_after, count(*) AS n_people,
  count(*) FILTER (WHERE (p.ssn, c.q) IN (SELECT (ssn, q) FROM every_wage WHERE wage > 0)) AS n_with_wages,
  n_with_wages / n_people AS wage_share
FROM people p JOIN covered c ON c.q > p.last_q GROUP BY 1, 2""")

EARNINGS_AROUND_ENTRY_SQL = _with(ALL_WAGES_CTE, """,
people AS (
  SELECT ssn, cohort, min(year(entry_week) * 4 + quarter(entry_week) - 1) AS entry_q FROM repaired GROUP BY ssn, cohort
),
person_quarters AS (
  SELECT p.cohort, c.q - p.entry_q AS distance, coalesce(e.earnings, 0) AS earnings
  FROM people p CROSS JOIN covered c
  LEFT JOIN (SELECT ssn, q, sum(wage) AS earnings FROM every_wage GROUP BY ssn, q) e ON e.ssn = p.ssn AND e.q = c.q
)
SELECT cohort, CAST(distance AS INTEGER) AS quarters_from_entry, count(*) AS n_people,
  count(*) FILTER (WHERE earnings > 0) AS n_earning, CAST(sum(earnings) AS DOUBLE) / count(*) AS mean_earnings
FROM person_quarters GROUP BY 1, 2""")

WEEKLY_COUNT_COMPLETENESS_SQL = _with(ANALYSIS_CTE, f""",
known AS (
  SELECT social_security_number AS ssn, {_d('week_end_date', '%Y%m%d')} AS week_end_date,
    min({_d('week', '%m%d%y')}) AS known_from
  FROM claim_certifications GROUP BY 1, 2
),
late AS (
  SELECT s.week_end_date, CAST(trunc(date_diff('day', s.week_end_date, k.known_from) / 7.0) AS INTEGER) AS weeks_late
  FROM stock s LEFT JOIN known k ON k.ssn = s.ssn AND k.week_end_date = s.week_end_date
)
SELECT a.week_end_date, a.weeks_late, count(*) FILTER (WHERE b.weeks_late = a.weeks_late) AS n_new,
  count(*) FILTER (WHERE b.weeks_late <= a.weeks_late) AS n_known, count(*) AS n_total, n_known / n_total AS known_share
FROM (SELECT DISTINCT week_end_date, weeks_late FROM late WHERE weeks_late IS NOT NULL) a
JOIN late b ON b.week_end_date = a.week_end_date GROUP BY 1, 2""")

_LEAK_FREE = ["age", "first_pay", "avg_spend_1", "avg_spend_4", "avg_spend_8", "wages_2019"]
LEAK_FREE_TRAINING_TABLE_SQL = _with(FEATURE_CTE, f""",
pay AS (
  SELECT ssn, cohort, arg_min(struct_pack(pay := total_pay), week_end_date).pay AS first_pay FROM repaired GROUP BY ssn, cohort
),
means AS (SELECT education, CAST(avg(wages_2019) AS DOUBLE) AS mean FROM snapshot WHERE cohort = 'cohort1' GROUP BY 1),
rows AS (
  SELECT s.* EXCLUDE (wages_2019), coalesce(CAST(s.wages_2019 AS DOUBLE), m.mean) AS wages_2019, p.first_pay,
    l.avg_spend_1, l.avg_spend_4, l.avg_spend_8, b.label
  FROM snapshot s JOIN pay p ON p.ssn = s.ssn AND p.cohort = s.cohort JOIN lagged l ON l.ssn = s.ssn AND l.cohort = s.cohort
  JOIN labels b ON b.ssn = s.ssn AND b.cohort = s.cohort LEFT JOIN means m ON m.education = s.education
),
scales AS (
  SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _LEAK_FREE)} FROM rows WHERE cohort = 'cohort1'
)
SELECT ssn, cohort, label, entry_week, gender, race, ethnicity, disability, education, industry, occupation_code,
  {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS {c}_scaled" for c in _LEAK_FREE)}
FROM rows CROSS JOIN scales""")

REGIONAL_TRAINING_TABLE_SQL = _with(REGION_CTE, "," + _with(FEATURE_CTE, "SELECT * FROM training").removeprefix(
    "WITH ").replace("AS entry_week FROM members)", "AS entry_week FROM members WHERE county_fips_code IN "
                     "(SELECT county FROM county_region WHERE region = 'Metro Core'))"))

BENEFIT_REPLACEMENT_RATES_SQL = _with(ANALYSIS_CTE, """,
rates AS (
  SELECT week_end_date, CASE WHEN wages_2019 > 0 THEN total_pay * 52 / CAST(wages_2019 AS DOUBLE) END AS rate FROM stock
),
q AS (
  SELECT week_end_date, quantile_cont(rate, [0.2, 0.3, 0.45, 0.55, 0.7, 0.8]) AS p, count(rate) AS n_people
  FROM rates GROUP BY 1
)
SELECT week_end_date, CASE WHEN n_people >= 10 THEN (p[1] + p[2]) / 2 END AS fuzzy_q25,
  CASE WHEN n_people >= 10 THEN (p[3] + p[4]) / 2 END AS fuzzy_median,
  CASE WHEN n_people >= 10 THEN (p[5] + p[6]) / 2 END AS fuzzy_q75, n_people FROM q""")

ORACLE_SQL = {
    "benefit_replacement_rates": BENEFIT_REPLACEMENT_RATES_SQL,
    "leak_free_training_table": LEAK_FREE_TRAINING_TABLE_SQL,
    "regional_training_table": REGIONAL_TRAINING_TABLE_SQL,
    "benefit_exhaustion_curve": BENEFIT_EXHAUSTION_CURVE_SQL,
    "wage_recovery_after_exit": WAGE_RECOVERY_AFTER_EXIT_SQL,
    "earnings_around_entry": EARNINGS_AROUND_ENTRY_SQL,
    "weekly_count_completeness": WEEKLY_COUNT_COMPLETENESS_SQL,
    "select_new_batches": SELECT_NEW_BATCHES_SQL,
    "standardize_claims": STANDARDIZE_CLAIMS_SQL,
    "dedupe_claim_weeks": DEDUPE_CLAIM_WEEKS_SQL,
    "benefit_calendar": BENEFIT_CALENDAR_SQL,
    "upsert_claim_weeks": UPSERT_CLAIM_WEEKS_SQL,
    "quarantine_bad_claims": QUARANTINE_BAD_CLAIMS_SQL,
    "check_panel_key": CHECK_PANEL_KEY_SQL,
    "wage_key_conflicts": WAGE_KEY_CONFLICTS_SQL,
    "annual_wages": ANNUAL_WAGES_SQL,
    "sample_claimants": SAMPLE_CLAIMANTS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "code_frequencies": CODE_FREQUENCIES_SQL,
    "read_county_areas": READ_COUNTY_AREAS_SQL,
    "check_weekly_grain": CHECK_WEEKLY_GRAIN_SQL,
    "weekly_claimants": WEEKLY_CLAIMANTS_SQL,
    "weekly_claimants_by_industry": WEEKLY_CLAIMANTS_BY_INDUSTRY_SQL,
    "weekly_claimants_by_region": WEEKLY_CLAIMANTS_BY_REGION_SQL,
    "weekly_claimants_by_age_band": WEEKLY_CLAIMANTS_BY_AGE_BAND_SQL,
    "weekly_claimants_by_occupation": WEEKLY_CLAIMANTS_BY_OCCUPATION_SQL,
    "exit_curve_by_age_band": EXIT_CURVE_BY_AGE_BAND_SQL,
    "weekly_claimants_by_demographic": WEEKLY_CLAIMANTS_BY_DEMOGRAPHIC_SQL,
    "weekly_mean_pay": WEEKLY_MEAN_PAY_SQL,
    "weekly_mean_pay_by_industry": WEEKLY_MEAN_PAY_BY_INDUSTRY_SQL,
    "peak_week": PEAK_WEEK_SQL,
    "top_industries_at_week": TOP_INDUSTRIES_AT_WEEK_SQL,
    "top_industry_trends": TOP_INDUSTRY_TRENDS_SQL,
    "county_claimant_rates": COUNTY_CLAIMANT_RATES_SQL,
    "county_rate_map": COUNTY_RATE_MAP_SQL,
    "weekly_claimants_line": WEEKLY_CLAIMANTS_LINE_SQL,
    "industry_bar_table": INDUSTRY_BAR_TABLE_SQL,
    "weekly_claimants_two_week": WEEKLY_CLAIMANTS_TWO_WEEK_SQL,
    "weekly_counts_secondary_suppressed": WEEKLY_COUNTS_SECONDARY_SUPPRESSED_SQL,
    "fuzzy_median_pay": FUZZY_MEDIAN_PAY_SQL,
    "pay_support_counts": PAY_SUPPORT_COUNTS_SQL,
    "suppress_small_cells": SUPPRESS_SMALL_CELLS_SQL,
    "audit_cells": AUDIT_CELLS_SQL,
    "mask_county_rates": MASK_COUNTY_RATES_SQL,
    "publishable_mean_pay": PUBLISHABLE_MEAN_PAY_SQL,
    "cohort_members": COHORT_MEMBERS_SQL,
    "cohort_sizes": COHORT_SIZES_SQL,
    "cohort_exit_curve": COHORT_EXIT_CURVE_SQL,
    "exit_curve_by_industry": EXIT_CURVE_BY_INDUSTRY_SQL,
    "exit_curve_by_region": EXIT_CURVE_BY_REGION_SQL,
    "top_exit_curves": TOP_EXIT_CURVES_SQL,
    "publishable_exit_curve": PUBLISHABLE_EXIT_CURVE_SQL,
    "exit_curve_export": EXIT_CURVE_EXPORT_SQL,
    "cross_section_vs_cohort": CROSS_SECTION_VS_COHORT_SQL,
    "weekly_county_spend": WEEKLY_COUNTY_SPEND_SQL,
    "repair_entry_week": REPAIR_ENTRY_WEEK_SQL,
    "duration_labels": DURATION_LABELS_SQL,
    "label_balance": LABEL_BALANCE_SQL,
    "claimant_snapshot": CLAIMANT_SNAPSHOT_SQL,
    "lagged_spend_features": LAGGED_SPEND_FEATURES_SQL,
    "impute_prior_wages": IMPUTE_PRIOR_WAGES_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "dummy_counts": DUMMY_COUNTS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "precision_recall_table": PRECISION_RECALL_TABLE_SQL,
    "precision_at_k": PRECISION_AT_K_SQL,
    "baseline_comparison": BASELINE_COMPARISON_SQL,
    "accuracy_at_k": ACCURACY_AT_K_SQL,
    "precision_recall_curve": PRECISION_RECALL_CURVE_SQL,
    "score_histogram_safe": SCORE_HISTOGRAM_SAFE_SQL,
}
