"""DuckDB SQL for the exact (non-approximate) reports."""

from starloom.plans.sql import FACTS_CTE, PAID, total

REVENUE_ROLLUP = f"""
WITH {FACTS_CTE}
SELECT CASE grouping(cal_year, cal_month, typename)
            WHEN 0 THEN 'type' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       cal_year, cal_month, typename AS table_type, count(*) AS sessions,
       count(DISTINCT customerid) AS customers, coalesce(sum(totaltimehours), 0) AS hours,
       {total("amountbilled")} AS billed
FROM (SELECT *, year(starttime)::INT AS cal_year, month(starttime)::INT AS cal_month FROM facts)
WHERE starttime IS NOT NULL
GROUP BY ROLLUP (cal_year, cal_month, typename) HAVING count(*) > 0
"""

DAILY_BALANCE = f"""
WITH {FACTS_CTE},
bills AS (SELECT start_date AS full_date, count(*) AS n, sum(amountbilled) AS amount
          FROM facts GROUP BY 1),
receipts AS (SELECT paymentdate AS full_date, count(*) AS n, sum(paymentamount) AS amount
             FROM oltp_payments SEMI JOIN facts USING (sessionid) WHERE {PAID} GROUP BY 1)
SELECT *, (sum(billed - paid) OVER (ORDER BY full_date))::DECIMAL(20, 2) AS balance
FROM (SELECT full_date, coalesce(b.n, 0) AS sessions, coalesce(r.n, 0) AS payments,
             coalesce(b.amount, 0)::DECIMAL(20, 2) AS billed,
             coalesce(r.amount, 0)::DECIMAL(20, 2) AS paid
      FROM bills b FULL JOIN receipts r USING (full_date) WHERE full_date IS NOT NULL)
"""

RECEIVABLES = f"""
WITH {FACTS_CTE},
debts AS (
    SELECT customerid, DATE '2025-03-01' - start_date AS age,
           amountbilled - (SELECT {total("paymentamount")} FROM oltp_payments
                           WHERE sessionid = f.sessionid AND {PAID}) AS debt
    FROM facts f WHERE starttime < '2025-03-01'
)
SELECT customerid AS customer_id, count(*) AS owing_sessions,
       {total("if(age <= 30, debt, 0)")} AS due_30,
       {total("if(age > 30 AND age <= 60, debt, 0)")} AS due_60,
       {total("if(age > 60 AND age <= 90, debt, 0)")} AS due_90,
       {total("if(age > 90, debt, 0)")} AS due_older, {total("debt")} AS due_total
FROM debts WHERE debt > 0 GROUP BY 1
"""

SERVICE_REVENUE = f"""
WITH {FACTS_CTE}
SELECT serviceid AS service_id, start_month, servicename AS service_name, count(*) AS uses,
       {total("servicecost")} AS service_revenue, sum(share) AS allocated_billed
FROM (SELECT *, coalesce(amountbilled, 0)::DOUBLE / count(*) OVER (PARTITION BY sessionid) AS share
      FROM facts JOIN oltp_session_services USING (sessionid) JOIN oltp_services USING (serviceid)
      WHERE starttime IS NOT NULL)
GROUP BY ALL
"""

STAFF_PERFORMANCE = f"""
WITH {FACTS_CTE},
months AS (
    SELECT staffid AS staff_id, start_month, staffrole AS staff_role, count(*) AS sessions,
           {total("amountbilled")} AS billed, date_trunc('month', min(starttime)) AS first_day
    FROM facts WHERE starttime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.* EXCLUDE (first_day),
       rank() OVER (PARTITION BY m.start_month, m.staff_role ORDER BY m.billed DESC) AS role_rank,
       (m.billed - p.billed)::DECIMAL(20, 2) AS billed_change
FROM months m
LEFT JOIN months p ON p.staff_id = m.staff_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
"""

TOP_CUSTOMERS = f"""
WITH {FACTS_CTE}
SELECT start_month, tabletypeid,
       (row_number() OVER (PARTITION BY start_month, tabletypeid
                           ORDER BY {total("amountbilled")} DESC, customerid))::INT AS place,
       customerid AS customer_id, customername AS customer_name, count(*) AS sessions,
       {total("amountbilled")} AS billed
FROM facts WHERE starttime IS NOT NULL
GROUP BY start_month, tabletypeid, customerid, customername QUALIFY place <= 10
"""

COHORT_RETENTION = f"""
WITH {FACTS_CTE},
firsts AS (
    SELECT customerid, min(start_month) AS cohort_month, min(start_date) AS first_date,
           count(*) OVER (PARTITION BY min(start_month)) AS cohort_size
    FROM facts GROUP BY 1
)
SELECT cohort_month, date_diff('month', first_date, start_date)::INT AS months_since, cohort_size,
       count(DISTINCT customerid) AS active_customers, active_customers / cohort_size AS retention,
       {total("amountbilled")} AS billed
FROM facts JOIN firsts USING (customerid) WHERE starttime IS NOT NULL GROUP BY 1, 2, 3
"""

TABLE_OCCUPANCY = """
WITH spans AS (
    SELECT sessionid, tablenumber, date_trunc('second', starttime) AS a,
           date_trunc('second', endtime) AS b
    FROM oltp_sessions WHERE tablenumber IS NOT NULL AND b > a
),
pieces AS (
    SELECT sessionid, tablenumber, midnight::DATE AS full_date,
           greatest(a, midnight) AS opens, least(b, midnight + INTERVAL 1 DAY) AS closes
    FROM (SELECT *, unnest(range(a::DATE::TIMESTAMP, b, INTERVAL 1 DAY)) AS midnight FROM spans)
),
stretches AS (
    SELECT *, lead(moment) OVER (PARTITION BY tablenumber, full_date ORDER BY moment) AS until
    FROM (SELECT DISTINCT tablenumber, full_date, unnest([opens, closes]) AS moment FROM pieces)
),
busy AS (
    SELECT tablenumber, full_date, moment, date_diff('second', moment, until) AS seconds,
           count(*) AS n
    FROM stretches JOIN pieces USING (tablenumber, full_date)
    WHERE opens <= moment AND moment < closes GROUP BY ALL
)
SELECT tablenumber, full_date, sessions, sum(seconds)::BIGINT AS busy_seconds,
       max(n) AS peak_sessions
FROM busy
NATURAL JOIN (SELECT tablenumber, full_date, count(*) AS sessions FROM pieces GROUP BY ALL)
GROUP BY ALL
"""
